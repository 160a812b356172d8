"""Removal of repeated byte strings with a distributed suffix array.

A suffix matters up to ``size`` bytes: a string repeats when an equal one starts in
a document with a smaller id. Suffixes are told apart by their leading token, the run
of bytes with the smallest hash among the first ``size`` bytes, so equal strings have
equal tokens and neighbouring suffixes mostly share theirs. Neighbours with one token
travel together as a single piece of text.

1. Whole texts that equal an earlier one repeat from end to end and are set aside.
2. Tokens are dealt to tasks by range, with splitters taken from a sample of documents,
   and sorted. A token that only one document holds settles all of its suffixes at once.
3. Pieces of text under the other tokens are dealt out and sorted the same way. Each
   task cuts them into suffixes, sorts these by multikey quicksort and compares
   neighbours: of equal strings all but those of the smallest document repeat.
4. A token whose pieces lie on both sides of a boundary is compared again across it,
   with one suffix for each string and side.

Splitters hold the document id next to the token. Text that very many documents share
is therefore spread over many tasks, and only its firsts meet in the last step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.llm.tables import read_table, written
from emberlens.llm.words import byte_values, running, spans, starts_in_rows, text_slices

STRING_BYTES = 50
#: Bytes in a leading token. Longer ones are less often shared by chance, but there are more of them.
TOKEN_BYTES = 20
#: Bytes of text behind each range of tokens, ranges for each core at least, and sampled tokens for each range.
RANGE_BYTES = 256 << 20
RANGES_PER_CORE = 4
SAMPLED_TOKENS = 20
#: Most suffixes in a piece of text, and most suffixes sorted at once.
PIECE_SUFFIXES = 1024
SORTED_SUFFIXES = 1 << 18
TOKENS = "range int, token long, doc long, head long, n int"


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def _pieces(data: np.ndarray, limits: np.ndarray, size: int, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, first suffix, suffixes, token) of neighbouring suffixes that share their token."""
    none = np.zeros(0, np.int64)
    row, start = starts_in_rows(limits[:-1], np.maximum(0, np.diff(limits) - size + 1))
    if not len(start):
        return none, none, none, none
    token_bytes = min(TOKEN_BYTES, size)
    sums = running(values[data])
    past = len(sums) - token_bytes
    tokens = spans(sums, slice(0, past), slice(token_bytes, None))
    token = _sliding_min(tokens, size - token_bytes + 1)[start]
    new = np.ones(len(start), bool)
    new[1:] = (row[1:] != row[:-1]) | (token[1:] != token[:-1]) | ((start[1:] - limits[row[1:]]) % PIECE_SUFFIXES == 0)
    head = np.flatnonzero(new)
    return row[head], start[head] - limits[row[head]], np.diff(np.append(head, len(start))), token[head].view(np.int64)


@dataclass
class Splitters:
    """Sorted (token, doc) pairs that limit the ranges."""

    token: np.ndarray
    doc: np.ndarray

    def range_of(self, token: np.ndarray, doc: np.ndarray) -> pa.Array:
        """The range of every pair; a token that is a splitter itself is split by document."""
        out, past = (np.searchsorted(self.token, token, side) for side in ("left", "right"))
        among = np.flatnonzero(out < past)
        for value in np.unique(token[among]):
            own = among[token[among] == value]
            out[own] += np.searchsorted(self.doc[self.token == value], doc[own])
        return pa.array(out.astype(np.int32))


def _splitters(texts: DataFrame, size: int) -> Splitters:
    """Limits of ranges with about equally many tokens, from a sample of the documents."""
    n_docs, n_bytes = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    n = max(RANGES_PER_CORE * texts.sparkSession.sparkContext.defaultParallelism, n_bytes // RANGE_BYTES)
    some = texts.sample(min(1.0, SAMPLED_TOKENS * n / max(1, n_docs)), seed=0)
    tokens = some.mapInArrow(partial(_find_tokens, size=size, splitters=Splitters(np.zeros(0, np.int64), np.zeros(0, np.int64))), TOKENS)
    found = tokens.select("token", "doc").orderBy(F.rand(0)).limit(SAMPLED_TOKENS * n).toArrow()
    token, doc = (found.column(i).to_numpy() for i in range(2))
    order = np.lexsort((doc, token))[SAMPLED_TOKENS - 1 : -1 : SAMPLED_TOKENS]
    return Splitters(token[order], doc[order])


def _by_range(rows: DataFrame, splitters: Splitters) -> DataFrame:
    return rows.repartitionById(len(splitters.token) + 1, "range").drop("range").sortWithinPartitions("token", "doc")


def _find_tokens(batches: Iterator[pa.RecordBatch], size: int, splitters: Splitters) -> Iterator[pa.RecordBatch]:
    values = byte_values(np.zeros(0, np.int64))
    for batch in batches:
        for row, past, data, limits in text_slices(batch.column(1)):
            of, head, n, token = _pieces(data, limits, size, values)
            doc = batch.column(0).to_numpy(zero_copy_only=False)[row:past][of]
            yield pa.RecordBatch.from_arrays(
                [splitters.range_of(token, doc), pa.array(token), pa.array(doc), pa.array(head), pa.array(n.astype(np.int32))], ["range", "token", "doc", "head", "n"]
            )


def _groups(x: np.ndarray) -> np.ndarray:
    """First positions of the groups of equal neighbours."""
    return np.flatnonzero(np.append(True, x[1:] != x[:-1])) if len(x) else np.zeros(0, np.int64)


def _keep_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces whose token occurs in several documents. A token at the edge of a batch may go on beyond it, so it stays."""
    for batch in batches:
        if not batch.num_rows:
            continue
        token, doc = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        first = _groups(token)
        past = np.append(first[1:], len(token))
        several = doc[first] != doc[past - 1]
        several[[0, -1]] = True
        yield batch.filter(pa.array(np.repeat(several, past - first)))


def _cut_pieces(batches: Iterator[pa.RecordBatch], size: int, splitters: Splitters) -> Iterator[pa.RecordBatch]:
    """The text of every listed piece."""
    for batch in batches:
        for row, past, data, limits in text_slices(batch.column(1)):
            part = batch.column(2).slice(row, past - row)
            token, head, n = (part.flatten().field(k).to_numpy(zero_copy_only=False) for k in ("token", "head", "n"))
            of = np.repeat(np.arange(past - row), part.value_lengths().to_numpy(zero_copy_only=False))
            length = n.astype(np.int64) + size - 1
            _, at = starts_in_rows(limits[of] + head, length)
            offsets = np.append(0, np.cumsum(length)).astype(np.int32)
            text = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(data[at])])
            doc = batch.column(0).to_numpy(zero_copy_only=False)[row:past][of]
            yield pa.RecordBatch.from_arrays([splitters.range_of(token, doc), pa.array(token), pa.array(doc), pa.array(head), text], ["range", "token", "doc", "head", "text"])


def sorted_suffixes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of ``keys`` (one column for every eight bytes) by multikey
    quicksort, and whether each row of that order differs from the one before.

    Rows are sorted by their first column. Only groups of rows that agree there, but
    differ further on, are sorted by the next.
    """
    order = np.argsort(keys[:, 0])
    first = keys[order, 0]
    new = np.append(np.ones(min(1, len(keys)), bool), first[1:] != first[:-1])
    tied = np.arange(len(keys))
    for column in keys.T[1:]:
        group = np.cumsum(new)[tied]
        other = np.flatnonzero((keys[order[tied[1:]]] != keys[order[tied[:-1]]]).any(axis=1) & (group[1:] == group[:-1]))
        mixed = np.isin(group, group[other])
        tied, group = tied[mixed], group[mixed]
        if not len(tied):
            break
        order[tied] = order[tied][np.lexsort((column[order[tied]], group))]
        value = column[order[tied]]
        new[tied[1:]] |= value[1:] != value[:-1]
    return order, new


def _compare(token: np.ndarray, doc: np.ndarray, head: np.ndarray, offsets: np.ndarray, data: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
    """Spans of repeated strings, and the firsts of tokens that may go on beyond these pieces."""
    row, at = starts_in_rows(offsets[:-1], np.diff(offsets) - size + 1)
    width = -(-size // 8) * 8
    padded = np.append(data, np.zeros(width, np.uint8))
    strings = np.lib.stride_tricks.sliding_window_view(padded, width)[at]
    strings[:, size:] = 0
    order, new = sorted_suffixes(strings.view(">u8").astype(np.uint64))
    group = np.flatnonzero(new)
    first_doc = np.empty(len(at), doc.dtype)
    first_doc[order] = np.repeat(np.minimum.reduceat(doc[row[order]], group), np.diff(np.append(group, len(at))))
    again = doc[row] > first_doc
    place = head[row] + at - offsets[row]

    began = again.copy()
    began[1:] &= ~(again[:-1] & (row[1:] == row[:-1]))
    ended = again.copy()
    ended[:-1] &= ~(again[1:] & (row[1:] == row[:-1]))
    began, ended = np.flatnonzero(began), np.flatnonzero(ended)
    yield _spans(doc[row[began]], place[began], place[ended] + size, pa.nulls(len(began), pa.binary()))

    edge = np.flatnonzero(~again & ((token == token[0]) | (token == token[-1]))[row])
    first_bytes = np.ascontiguousarray(strings[edge, :size])
    text = pa.Array.from_buffers(pa.binary(), len(edge), [None, pa.py_buffer((np.arange(len(edge) + 1) * size).astype(np.int32)), pa.py_buffer(first_bytes)])
    yield _spans(doc[row[edge]], place[edge], place[edge] + size, text)


def _spans(doc: np.ndarray, begin: np.ndarray, past: np.ndarray, string: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(begin), pa.array(past), string], ["doc", "begin", "past", "string"])


def _compare_pieces(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        token, doc, head = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        text = batch.column(3).cast(pa.large_binary())
        offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
        data = np.frombuffer(text.buffers()[2], np.uint8)
        part = (offsets[:-1] - offsets[0]) // SORTED_SUFFIXES
        limits = np.append(_groups(part), len(token))
        for a, b in zip(limits[:-1], limits[1:]):
            yield from _compare(token[a:b], doc[a:b], head[a:b], offsets[a : b + 1] - offsets[a], data[offsets[a] : offsets[b]], size)


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = STRING_BYTES) -> DataFrame:
    """Spans of bytes covered by strings that an earlier document holds.

    Returns doc, begin and past; spans of one document may touch or overlap. Texts are
    UTF-8 bytes; null and shorter texts have no spans. Ids are unique longs; rows
    without one are not compared.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    long_texts = texts.where(F.octet_length("text") >= size).select("doc", F.octet_length("text").cast("long").alias("past"), F.sha2(F.col("text").cast("binary"), 256).alias("digest"))
    digests = written(long_texts, "text-digests")
    first_texts = written(digests.groupBy("digest").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc")).where("first_doc < last_doc"), "first-texts")
    copies = written(digests.join(first_texts, "digest").where("first_doc < doc").select("doc", F.lit(0).cast("long").alias("begin"), "past"), "copied-texts")
    texts = texts.join(copies, "doc", "left_anti")

    splitters = _splitters(texts, size)
    tokens = texts.mapInArrow(partial(_find_tokens, size=size, splitters=splitters), TOKENS)
    shared = written(_by_range(tokens, splitters).mapInArrow(_keep_shared, TOKENS.removeprefix("range int, ")), "shared-tokens")
    listed = shared.groupBy("doc").agg(F.collect_list(F.struct("token", "head", "n")).alias("pieces"))
    pieces = texts.join(listed, "doc").select("doc", "text", "pieces").mapInArrow(partial(_cut_pieces, size=size, splitters=splitters), "range int, token long, doc long, head long, text binary")
    compared = written(_by_range(pieces, splitters).mapInArrow(partial(_compare_pieces, size=size), "doc long, begin long, past long, string binary"), "compared-suffixes")
    across = compared.where("string is not null")
    first = written(across.groupBy("string").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc")).where("first_doc < last_doc"), "firsts-across-boundaries")
    late = across.join(first, "string").where("first_doc < doc")
    found = compared.where("string is null").unionByName(late.select(compared.columns)).select("doc", "begin", "past")
    return found.unionByName(copies)


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, past, data, limits in text_slices(batch.column(1)):
            part = batch.column(2).slice(row, past - row)
            change = np.zeros(len(data) + 1, np.int64)
            of = np.repeat(np.arange(past - row), part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            begin, end = (part.flatten().field(k).to_numpy(zero_copy_only=False) for k in ("begin", "past"))
            np.add.at(change, limits[of] + begin, 1)
            np.add.at(change, limits[of] + end, -1)
            gone = np.cumsum(change[:-1]) > 0
            began = gone.copy()
            inner = limits[(limits > 0) & (limits < len(data))]
            began[1:] &= ~gone[:-1]
            began[inner] = gone[inner]
            before = np.append(0, np.cumsum(gone))[limits]
            begun = np.append(0, np.cumsum(began))[limits]
            kept = pa.Array.from_buffers(pa.large_binary(), past - row, [None, pa.py_buffer(limits - before), pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, past - row), pa.array(np.diff(limits)), pa.array(np.diff(before)), pa.array(np.diff(begun)), kept.cast(pa.binary())],
                ["doc", "n_bytes", "n_removed", "n_spans", "kept"],
            )


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = STRING_BYTES) -> DataFrame:
    """Every document without the bytes of strings of ``size`` bytes that start in a
    document with a smaller id too.

    Returns ``id_col``, n_bytes, n_removed, n_spans (longest stretches removed) and
    kept, the remaining bytes; a cut may fall inside a character, so these are binary.
    A null text is empty. Of equal texts the one with the smallest id stays whole.
    """
    cut = repeated_spans(docs, id_col, text_col, size).groupBy("doc").agg(F.collect_list(F.struct("begin", "past")).alias("cut"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    schema = "doc long, n_bytes long, n_removed long, n_spans long, kept binary"
    return texts.join(cut, "doc", "left").select("doc", "text", "cut").mapInArrow(_keep_rest, schema).withColumnRenamed("doc", id_col)


def string_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without repeated strings of 50 bytes: counts and the digest of what stays."""
    kept = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
