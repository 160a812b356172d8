"""Deduplication, quality counts and encoding against plain Python versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from emberlens.llm import bpe, near_duplicates, passages, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed: int = 1) -> dict[int, str | None]:
    """Texts with copies, near copies, shared passages and lines, and odd ones."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdeéß") for _ in range(r.randint(1, 5))) for _ in range(400)]
    text = lambda n: "".join(r.choice(words) + r.choice([" ", " ", " ", "\n", "  "]) for _ in range(n))
    docs: dict[int, str | None] = {i: text(r.randint(1, 200)) for i in range(30)}
    passage = text(60)
    docs |= {30 + i: text(40) + passage + text(40) for i in range(5)}
    docs |= {40 + i: docs[3] for i in range(4)}
    docs |= {50 + i: " ".join(w for w in docs[31].split() if r.random() > 0.01) for i in range(5)}
    return docs | {60: None, 61: "", 62: " \t\n ", 63: "x", 64: "a b " * 300, 65: "x y z", 66: text(20_000), 67: "\n" * 500 + "x", 68: "x"}


@pytest.fixture(scope="module")
def docs():
    return made_up_texts()


@pytest.fixture(scope="module")
def table(spark, docs):
    # Columns that clash with names the operators use inside.
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "s", i) for i, t in docs.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long")


def shingles(words: list[str]) -> frozenset:
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_repeated_passages(table, docs):
    seen, want = {}, {}
    for i in sorted(docs):
        words = WORD.findall(docs[i] or "")
        cut = set()
        for at in range(len(words) - 49):
            if seen.setdefault(tuple(words[at : at + 50]), i) < i:
                cut |= set(range(at, at + 50))
        want[i] = (len(words), len(cut), " ".join(w for at, w in enumerate(words) if at not in cut))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in passages.remove_repeated_passages(table).collect()}
    assert got == want and any(n for _, n, _ in want.values())


def test_near_duplicates(table, docs):
    words = {i: (t or "").split() for i, t in docs.items()}
    group = {i: i for i in docs}
    for a in sorted(docs):
        for b in sorted(docs):
            if a < b and words[a] and words[b] and shingles(words[a]) & shingles(words[b]):
                if near_duplicates.within_distance(words[a], words[b], int(0.2 * max(len(words[a]), len(words[b])) + 1e-9)):
                    old, new = max(group[a], group[b]), min(group[a], group[b])
                    group = {i: new if g == old else g for i, g in group.items()}
    sizes = Counter(group.values())
    got = {r.doc_id: (r.group_id, r.group_size) for r in near_duplicates.near_duplicate_groups(table).collect()}
    assert got == {i: (g, sizes[g]) for i, g in group.items()}


def test_near_duplicates_of_a_text_that_leads_no_bucket(spark):
    r = random.Random(7)
    words = [f"w{i}" for i in range(5000)]
    original = r.choices(words, k=200)
    docs = {}
    for i in range(300):
        copy = list(original)
        for at in r.sample(range(200), 24):
            copy[at] = r.choice(words)
        docs[i] = copy
    # Copies are near the original only, which has the largest id.
    docs[300] = original
    assert not any(near_duplicates.within_distance(docs[i], docs[i + 1], 40) for i in range(0, 298, 7))
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in docs.items()], "doc_id long, text string")
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(table).collect()}
    assert len(set(got.values())) == 1


def test_near_duplicates_with_scattered_changes(spark):
    r = random.Random(9)
    words = [f"w{i}" for i in range(5000)]
    docs = []
    for i in range(400):
        text = r.choices(words, k=200)
        copy = list(text)
        for at in r.sample(range(200), 20 + i % 21):
            copy[at] = r.choice(words)
        docs += [text, copy]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(docs)], "doc_id long, text string")
    sizes = Counter(r.group_size for r in near_duplicates.near_duplicate_groups(table).collect())
    # Every pair has 10 to 20% of its words changed.
    assert set(sizes) <= {1, 2} and sizes[2] >= 0.99 * len(docs)


def test_alignment_is_exact():
    r = random.Random(5)
    for _ in range(2000):
        a, b = ([r.choice("abc") for _ in range(r.randint(0, 10))] for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        assert [near_duplicates.within_distance(a, b, n) for n in range(8)] == [row[-1] <= n for n in range(8)]


def test_text_statistics(table, docs):
    for row in quality.quality_verdicts(table).collect():
        text = docs[row.doc_id] or ""
        words, kept = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(runs)
        repeated = {i + k for i, x in enumerate(runs) if times[x] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), len(kept) - len(set(kept)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row.base_failed and row.kept)


def test_encoding_equals_the_tokenizer(table, docs):
    from tokenizers import Tokenizer

    path = bpe.default_tokenizer()
    reference = Tokenizer.from_file(path)
    r = random.Random(2)
    parts = ["the", " ", "  ", "\n", "'s", "é", "<|endoftext|>", "12", "ing", "==", "\x85", "\x1c", "漢", "😀", "²", " The"]
    texts = [t or "" for t in docs.values()] + ["".join(r.choices(parts, k=r.randint(0, 30))) for _ in range(500)]
    rows = table.sparkSession.createDataFrame(list(enumerate(texts)), "i int, text string")
    out = bpe.encoded_documents(rows, path).select("i", "token_ids", bpe.decode("token_ids", path).alias("back")).collect()
    for row in out:
        ids = reference.encode(texts[row.i], add_special_tokens=False).ids
        assert list(row.token_ids) == ids and row.back == texts[row.i]
