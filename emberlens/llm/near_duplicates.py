"""Near-duplicate documents by order-preserving MinHash.

A text's k-mers are its runs of five words, each labelled with its occurrence
number, so repeats count. A sketch takes the two k-mers with the smallest hashes
and keeps them in text order; two texts share it if both k-mers and their order
agree, which makes it follow edit similarity rather than set overlap. Texts that
share a sketch are candidates, and a banded alignment of their words decides.

Candidates first meet a few leaders of their sketch, which links nearly all copies.
Then all texts that share one of their sampled k-mers but are still in different groups
are compared by their lengths and word counts, and those that can be similar enough are
aligned. With a fifth of the words changed at random places, about a fifth of all k-mers
are shared, so 32 samples miss such a pair once in a thousand times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.llm.components import components, contracted
from emberlens.llm.tables import discard, joined_with_few, read_table, written
from emberlens.llm.words import byte_values, mix, shingles, starts_in_rows, text_slices, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 16
#: K-mers in a sketch.
MINIMA = 2
#: K-mers sampled from a text, each the smallest one in an order of its own.
SAMPLES = 32
#: Classes of words that are counted for each text.
WORD_CLASSES = 512
#: Texts whose words are counted at once.
TEXTS_AT_ONCE = 1 << 12
#: Texts of one bucket that are compared in one block with as many others.
BLOCK_TEXTS = 2048
#: Pairs whose word counts are held in memory at once.
PAIRS_AT_ONCE = 1 << 15
#: What the alignment takes for white space besides the separators of :mod:`emberlens.llm.words`.
_OTHER_SPACES = r"[\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _labelled(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that tell a text's second, third ... occurrence of a k-mer from its first."""
    key = hashes ^ mix(row.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    new = np.ones(len(key), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    at = np.arange(len(key))
    occurrence = np.empty(len(key), np.uint64)
    occurrence[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return mix(hashes + occurrence)


def _sketches(row: np.ndarray, labels: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``n`` sketches and the sampled k-mers of each text that has k-mers; ``row`` is sorted."""
    first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    size = np.diff(np.append(first, len(row)))
    most = np.uint64(2**64 - 1)
    out, samples = np.empty((len(first), n), np.uint64), np.empty((len(first), SAMPLES), np.uint64)
    for i in range(max(n, SAMPLES)):
        seed = mix(np.array([i + 1], np.uint64))[0]
        rank = (labels ^ seed) * np.uint64(0xD6E8FEB86659FD93)
        rank ^= rank >> np.uint64(32)
        minima = MINIMA if i < n else 1
        at = np.empty((len(first), minima), np.int64)
        for k in range(minima):
            low = np.minimum.reduceat(rank, first)
            found = np.flatnonzero(rank == np.repeat(low, size))
            at[:, k] = found[np.searchsorted(found, first)]
            rank[at[:, k]] = most
            at[size <= k, k] = -1
        if i < SAMPLES:
            samples[:, i] = labels[at[:, 0]]
        if i >= n:
            continue
        at.sort(axis=1)
        sketch = np.full(len(first), seed)
        for k in range(MINIMA):
            sketch = mix(sketch ^ np.where(at[:, k] < 0, np.uint64(0), labels[at[:, k]]))
        out[:, i] = sketch
    return out, samples


def _class_counts(row: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """How many words of each class the ``n`` texts have, 255 at most; ``row`` is sorted."""
    at = row * WORD_CLASSES + (hashes % np.uint64(WORD_CLASSES)).astype(np.int64)
    out = np.empty((n, WORD_CLASSES), np.uint8)
    for first in range(0, n, TEXTS_AT_ONCE):
        part = out[first : first + TEXTS_AT_ONCE]
        low, high = np.searchsorted(row, [first, first + len(part)])
        part[:] = np.minimum(np.bincount(at[low:high] - first * WORD_CLASSES, minlength=part.size), 255).reshape(part.shape)
    return out


def _sketch_texts(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    values = byte_values()
    for batch in batches:
        for row, past, data, limits in text_slices(pc.replace_substring_regex(batch.column(1), _OTHER_SPACES, " ")):
            words = words_of(data, limits, values)
            of, _, hashes = shingles(words, SHINGLE_WORDS)
            if not len(of):
                continue
            sketches, samples = _sketches(of, _labelled(of, hashes), n)
            used = np.unique(of)
            counts = _class_counts(np.repeat(np.arange(past - row), words.count), words.hash, past - row)[used]
            text = data.tobytes()
            copies = [hashlib.blake2b(text[limits[r] : limits[r + 1]], digest_size=16).digest() for r in used]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, past - row).take(pa.array(used)),
                    pa.array(copies, pa.binary()),
                    *(pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel().view(np.int64))) for x in (sketches, samples)),
                    pa.array(words.count[used].astype(np.int32)),
                    pa.array([x.tobytes() for x in counts], pa.binary()),
                ],
                ["doc", "text_key", "sketches", "samples", "words", "counts"],
            )


def within_distance(a: Sequence[str], b: Sequence[str], most: int) -> bool:
    """Whether at most ``most`` insertions, deletions and substitutions turn ``a`` into ``b``.

    The alignment is banded: only cells within ``most`` of the diagonal exist, a
    column's differences being the bits of one integer (the bit-vector method of
    Myers and Hyyrö). A word's places are kept from the first one in the band on, so
    memory grows with the words and not with their square.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most:
        return False
    head, shorter = 0, len(b)
    while head < shorter and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < shorter - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    a, b = a[head : len(a) - tail], b[head : len(b) - tail]
    if len(a) <= most:
        return True
    if not most:
        return False
    places: dict[str, tuple[int, int]] = {}
    entered = 0
    width = 2 * most + 2
    mask, diagonal, row = (1 << width) - 1, 1 << width - 1, 1 << width - 2
    up, down = mask ^ ((1 << width - most - 1) - 1), 0
    distance, shift = most, most + 1 - width
    for i, word in enumerate(b):
        for at in range(entered, min(len(a), shift + width)):
            start, bits = places.get(a[at], (at, 0))
            if start < shift:
                start, bits = shift, bits >> shift - start
            places[a[at]] = start, bits | 1 << at - start
        entered = max(entered, shift + width)
        start, bits = places.get(word, (shift, 0))
        same = (bits >> shift - start if shift >= start else bits << start - shift) & mask
        level = ((((same & up) + up) ^ up) | same | down) & mask
        plus, minus = down | (mask ^ (level | up)), level & up
        if i < len(a) - most:
            distance += not level & diagonal
        else:
            distance += bool(plus & row) - bool(minus & row)
            row >>= 1
        level >>= 1
        up, down = minus | (mask ^ (level | plus)), level & plus
        shift += 1
        # What is left of b can lower the distance by one for each word.
        if distance - (len(b) - i - 1) > most and i >= len(a) - most:
            return False
    return distance <= most


def _aligned(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = []
        for left, right in zip(batch.column(2), batch.column(3), strict=True):
            a, b = left.as_py().split(), right.as_py().split()
            near.append(within_distance(a, b, int((1 - similarity) * max(len(a), len(b)) + 1e-9)))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(near, pa.bool_())], ["a", "b", "near"])


def _candidates(buckets: DataFrame, step: str) -> DataFrame:
    """(doc, leader, shared): texts that meet in ``shared`` buckets.

    Each text meets three leaders of its bucket: the smallest id and the two ends
    of a random order. A large group of copies is so linked through its leaders
    instead of by all pairs. The order is the same everywhere, so the same few texts
    lead most buckets of a group. Buckets without a ``wanted`` text are left out.
    """
    order = F.struct(F.xxhash64("doc").alias("h"), "doc")
    leaders = buckets.groupBy("bucket").agg(F.min("doc").alias("x"), F.min(order)["doc"].alias("y"), F.max(order)["doc"].alias("z"), F.max("wanted").alias("wanted"))
    leaders = written(leaders.where("wanted and (x <> y or x <> z)").drop("wanted"), f"{step}-leaders")
    met = buckets.join(leaders, "bucket").select("doc", F.explode(F.array_distinct(F.array("x", "y", "z"))).alias("leader"))
    return written(met.where("doc <> leader").groupBy("doc", "leader").agg(F.count("*").alias("shared")), f"{step}-candidates")


def _pairs(candidates: DataFrame) -> DataFrame:
    """Candidates as different pairs with a < b."""
    return candidates.select(F.least("doc", "leader").alias("a"), F.greatest("doc", "leader").alias("b")).distinct()


def _apart(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs whose texts aren't known to be in one group; aligning the others can't change a group."""
    home = links.groupBy("a").agg(F.min("b").alias("home"))
    for end in ("a", "b"):
        pairs = pairs.join(home.select(F.col("a").alias(end), F.col("home").alias(f"{end}_home")), end, "left")
    return pairs.where("coalesce(a_home, a) <> coalesce(b_home, b)").select("a", "b")


def _verified(pairs: DataFrame, texts: DataFrame, kind: str, similarity: float, step: str) -> DataFrame:
    """Candidate pairs with the verdict of the alignment."""
    pairs = written(pairs, f"{step}-pairs")
    # Only texts that are in a pair move on, so the whole corpus is shuffled once.
    members = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    needed = written(joined_with_few(texts, members, "doc", f"{step}-members"), f"{step}-texts")
    both = pairs.join(needed.select(F.col("doc").alias("a"), F.col("text").alias("text_a")), "a").join(needed.select(F.col("doc").alias("b"), F.col("text").alias("text_b")), "b")
    verified = written(both.select("a", "b", "text_a", "text_b").mapInArrow(partial(_aligned, similarity=similarity), f"a {kind}, b {kind}, near boolean"), f"{step}-verified")
    discard(pairs, needed)
    return verified


def _outside_largest_group(block: np.ndarray, home: np.ndarray) -> np.ndarray:
    """Texts that aren't in the group which most texts of their block are in."""
    order = np.lexsort((home, block))
    new = np.ones(len(order), bool)
    new[1:] = (block[order][1:] != block[order][:-1]) | (home[order][1:] != home[order][:-1])
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(order)))
    by_size = np.lexsort((size, block[order][first]))
    last = np.append(np.diff(block[order][first][by_size]) != 0, True)
    outside = np.ones(len(first), bool)
    outside[by_size[last]] = False
    out = np.empty(len(order), bool)
    out[order] = np.repeat(outside, size)
    return out


def _comparable_in(rows: pa.RecordBatch, similarity: float) -> pa.RecordBatch:
    """The pairs of whole blocks; in a block, texts are ordered by length."""
    block, words, own, other, home = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("block", "words", "own", "other", "home"))
    counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), np.uint8).reshape(-1, WORD_CLASSES)
    # A few wide classes rule out most pairs before the narrow ones are looked at.
    levels = [counts.reshape(len(counts), n, -1).sum(axis=2, dtype=np.int16) for n in (8, 64, WORD_CLASSES)]
    words = words.astype(np.int64)
    most = ((1 - similarity) * words + 1e-9).astype(np.int64)
    # Texts of the largest group needn't meet each other, so only the others look for partners.
    outside = _outside_largest_group(block, home)
    seekers = np.flatnonzero(outside)
    base = np.append(0, np.cumsum(block[1:] != block[:-1])) << 32
    low = np.searchsorted(base + words, (base + words - most)[seekers])
    high = np.searchsorted(base + words - most, (base + words)[seekers], "right")
    low = np.maximum(low, np.searchsorted(base, base[seekers]))
    found, done = [np.zeros((2, 0), np.int64)], 0
    ends = np.cumsum(high - low)
    while done < len(seekers):
        past = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + PAIRS_AT_ONCE, "right")))
        at, b = starts_in_rows(low[done:past], (high - low)[done:past])
        a = seekers[done:past][at]
        apart = (home[a] != home[b]) & ((a < b) | ~outside[b]) & ((own[a] != own[b]) | (own[a] == other[a]))
        a, b = a[apart], b[apart]
        # An edit adds at most one word to the counts and takes at most one away.
        for classes in levels:
            more = classes[a] - classes[b]
            total = more.sum(axis=1, dtype=np.int64)
            fits = (np.abs(more).sum(axis=1, dtype=np.int64) + np.abs(total)) // 2 <= np.maximum(most[a], most[b])
            a, b = a[fits], b[fits]
        found.append(np.stack([a, b]))
        done = past
    a, b = np.concatenate(found, axis=1)
    return pa.RecordBatch.from_arrays([*(rows.column("doc").take(pa.array(x)) for x in (a, b)), *(pa.array(home[x]) for x in (a, b))], ["doc", "other", "home", "other_home"])


def _comparable(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Pairs of texts in one block but different groups whose lengths and word counts allow
    the similarity. Rows come in the order of block and length."""
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if rest is None else pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        block = rows.column("block").to_numpy()
        whole = int(np.searchsorted(block, block[-1]))
        if whole:
            yield _comparable_in(rows.slice(0, whole), similarity)
        rest = rows.slice(whole)
    if rest is not None:
        yield _comparable_in(rest, similarity)


def _remaining(copies: DataFrame, links: DataFrame, kind: str, similarity: float) -> DataFrame:
    """All pairs (a, b) that share a sampled k-mer, aren't known to be in one group and can be
    similar enough, with their groups (x, y) and the number of shared k-mers.

    A large bucket is dealt into parts, and every two parts meet in a block of their own.
    """
    homes = copies.select("doc", F.explode(F.array_distinct("samples")).alias("bucket")).join(links.groupBy(F.col("a").alias("doc")).agg(F.min("b").alias("smallest")), "doc", "left")
    homes = written(homes.select("bucket", "doc", F.xxhash64(F.coalesce("smallest", "doc")).alias("home")), "text-buckets")
    mixed = written(homes.groupBy("bucket").agg(F.count("*").alias("n"), F.min("home").alias("low"), F.max("home").alias("high")).where("low <> high").select("bucket", F.ceil(F.col("n") / BLOCK_TEXTS).cast("int").alias("parts")), "mixed-buckets")
    met = homes.join(mixed, "bucket").withColumn("own", F.pmod(F.xxhash64("doc", F.lit(1)), "parts").cast("int"))
    met = met.select("bucket", "doc", "home", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    block = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    rows = met.select(block.alias("block"), "doc", "home", "own", "other").join(copies.select("doc", "words", "counts"), "doc")
    rows = rows.repartition("block").sortWithinPartitions("block", "words")
    pairs = rows.mapInArrow(partial(_comparable, similarity=similarity), f"doc {kind}, other {kind}, home long, other_home long")
    ends = [f("doc", "other").alias(name) for f, name in ((F.least, "a"), (F.greatest, "b"))] + [f("home", "other_home").alias(name) for f, name in ((F.least, "x"), (F.greatest, "y"))]
    pairs = written(pairs.select(*ends).groupBy("a", "b", "x", "y").agg(F.count("*").alias("shared")), "remaining-candidates")
    discard(homes, mixed)
    return pairs


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY, sketches: int = SKETCHES) -> DataFrame:
    """The group of near duplicates that every document belongs to.

    Two texts are near duplicates if their word alignment leaves at most
    ``1 - similarity`` of the longer one changed; groups are the connected
    components. Returns ``id_col``, group_id (the smallest id of the group) and
    group_size. A document without words (null, empty, only white space) is a
    group of its own, and so is one without a near duplicate. Ids must be unique.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    sketched = written(texts.mapInArrow(partial(_sketch_texts, n=sketches), f"doc {kind}, text_key binary, sketches array<bigint>, samples array<bigint>, words int, counts binary"), "sketches")
    # Exact copies are one text from here on.
    distinct_texts = written(sketched.groupBy("text_key").agg(F.min(F.struct("doc", "sketches", "samples", "words", "counts")).alias("one"), F.count("*").alias("n")), "texts")
    copies = distinct_texts.select("text_key", "one.*", "n")
    candidates = _candidates(copies.select("doc", F.explode("sketches").alias("bucket"), F.lit(True).alias("wanted")), "near")
    # Every text first meets the leader that it shares most sketches with. This links
    # nearly all copies, and only pairs between different groups are left to align.
    closest = candidates.groupBy("doc").agg(F.max(F.struct("shared", "leader"))["leader"].alias("leader"))
    first = _verified(_pairs(closest), texts, kind, similarity, "closest")
    links = contracted(contracted(first.where("near").select("a", "b")))
    others = _verified(_apart(_pairs(candidates), links).join(first, ["a", "b"], "left_anti"), texts, kind, similarity, "near")
    verdicts = first.unionByName(others)
    # A text that a leader turned down may resemble another one in that bucket:
    # these meet again by two neighbouring sketches, which unlike texts rarely share.
    turned_down = written(verdicts.where("not near").select(F.explode(F.array("a", "b")).alias("doc")).distinct().withColumn("wanted", F.lit(True)), "turned-down")
    pairs_of_sketches = F.explode(F.expr("transform(sketches, (s, i) -> xxhash64(s, sketches[(i + 1) % size(sketches)]))"))
    finer = copies.join(turned_down, "doc", "left").select("doc", pairs_of_sketches.alias("bucket"), F.coalesce("wanted", F.lit(False)).alias("wanted"))
    again = _verified(_apart(_pairs(_candidates(finer, "finer")), links).join(verdicts, ["a", "b"], "left_anti"), texts, kind, similarity, "finer")
    links = contracted(contracted(links.unionByName(others.unionByName(again).where("near").select("a", "b"))))
    # What still lies apart meets every text that shares a sample with it, so no link depends
    # on the choice of leaders. Again the closest pair of every two groups comes first.
    comparable = _remaining(copies, links, kind, similarity)
    remaining = written(comparable.join(verdicts.unionByName(again), ["a", "b"], "left_anti"), "remaining")
    discard(comparable)
    nearest = remaining.groupBy("x", "y").agg(F.max(F.struct("shared", "a", "b")).alias("one")).select("one.a", "one.b")
    bridges = _verified(nearest, texts, kind, similarity, "bridge")
    links = contracted(contracted(links.unionByName(bridges.where("near").select("a", "b"))))
    last = _verified(_apart(remaining.select("a", "b"), links).join(bridges, ["a", "b"], "left_anti"), texts, kind, similarity, "last")
    discard(candidates, remaining)
    linked = components(links.unionByName(last.where("near").select("a", "b")))
    group_of = written(copies.select("text_key", "doc").join(linked.withColumnRenamed("node", "doc"), "doc", "left").select("text_key", F.coalesce("component", "doc").alias("group_id")), "groups")
    members = written(sketched.select("doc", "text_key").join(group_of, "text_key").select("doc", "group_id"), "members")
    discard(sketched, distinct_texts, group_of)
    sizes = written(members.groupBy("group_id").agg(F.count("*").alias("group_size")).where("group_size > 1"), "group-sizes")
    grouped = members.join(sizes, "group_id").select(F.col("doc").alias(id_col), "group_id", "group_size")
    return docs.select(id_col).join(grouped, id_col, "left").select(id_col, F.coalesce("group_id", id_col).alias("group_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates; keep the rows whose doc_id is the group_id."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
