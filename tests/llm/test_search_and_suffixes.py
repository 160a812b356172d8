"""Ranked search, whitening and string deduplication against plain versions.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from emberlens.llm import ranking, suffixes, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def plain_ranking(docs: dict, queries: dict, k: int) -> dict:
    counts = {i: Counter(terms(t)) for i, t in docs.items()}
    n_docs = sum(bool(c) for c in counts.values())
    n_all = sum(sum(c.values()) for c in counts.values())
    out = {}
    for q, text in queries.items():
        scores = Counter()
        for term in terms(text):
            df = sum(term in c for c in counts.values())
            w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            for i, c in counts.items():
                if term in c:
                    m = 25 + (75 * sum(c.values()) * n_docs) // n_all
                    scores[i] += w * ((10**9 * c[term]) // (1000 * c[term] + 8 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("block_pairs", [1 << 20, 7])
def test_ranked_search(spark, monkeypatch, block_pairs):
    monkeypatch.setattr(ranking, "BLOCK_PAIRS", block_pairs)
    r = random.Random(5)
    words = [f"w{int(r.paretovariate(0.7)) % 300}" for _ in range(3000)] + ["É", "é", "Naïve", "MIXED", "mixed"]
    text = lambda n: "".join(r.choice(words) + r.choice([" ", "-", "\x00", ", "]) for _ in range(n))
    docs: dict = {i: text(r.randint(1, 60)) for i in range(400)} | {400: None, 401: "", 402: " ?! ", 403: text(20_000), -5: "w1 w2"}
    docs |= {500 + i: docs[7] for i in range(40)}
    queries = {i: text(r.randint(1, 30)) for i in range(12)} | {20: None, 21: "", 22: "nowhere", 23: "É mixed mixed", 24: docs[7], 25: "w1"}
    table = spark.createDataFrame([(i, t, 1.5) for i, t in docs.items()], "doc_id long, text string, score double").repartition(5)
    asked = spark.createDataFrame(list(queries.items()) + [(24, docs[7])], "item_id long, text string")
    got = {(x.query_id, x["rank"]): (x.doc_id, x.score) for x in ranking.ranked_matches(table, asked).collect()}
    assert got == plain_ranking(docs, queries, 10)


def test_search_stops_before_the_end_of_its_lists():
    n = 50_000
    lists = ranking.impact_lists(np.full(n, 2), np.tile([0, 1], n), np.repeat(np.arange(n)[::-1], 2) + 1, 2)
    read = []

    class Listed(np.ndarray):
        def __getitem__(self, at):
            read.append(np.size(at))
            return np.asarray(super().__getitem__(at))

    lists.listed = lists.listed.view(Listed)
    ids, scores = ranking.best_positions_search(lists, np.arange(n), np.array([0, 1]), np.array([1, 1]), 5, (np.zeros(0, int), np.zeros(0, int)))
    assert ids.tolist() == [0, 1, 2, 3, 4] and scores.tolist() == [2 * (n - i) for i in range(5)]
    assert sum(read) < 100


def test_search_without_documents_or_queries(spark):
    docs, none = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.ranked_matches(none, items).count() == 0
    assert ranking.ranked_matches(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("dim,rank", [(24, 24), (24, 3), (3, 3), (90, 90)])
def test_whitening(spark, dim, rank):
    r = np.random.default_rng(dim + rank)
    vectors = (r.standard_normal((500, rank)) * np.linspace(3, 1, rank)) @ r.standard_normal((rank, dim))
    if rank < dim:
        vectors = (r.integers(-5, 6, (500, rank)) @ r.integers(-3, 4, (rank, dim))).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600 + i, vectors[3].tolist()) for i in range(200)]
    odd = [(900, None), (901, []), (902, [float("nan")] * dim), (903, [None] * dim), (904, [float("inf")] * dim), (905, [1.0] * (dim + 1))]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = whitening.whitened_vectors(table).orderBy("vec_id", "component").collect()

    x = np.floor(64 * np.array([v for _, v in rows])).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1][: min(16, rank)], directions[:, ::-1][:, : min(16, rank)]
    white = np.array([g.whitened for g in got]).reshape(len(rows), -1)
    assert white.shape[1] == len(values) and {g.n for g in got} == {n}
    want = (x - sums / n) @ directions / np.sqrt(values)
    assert np.allclose(np.abs(white), np.abs(want), atol=1e-6)
    assert np.allclose([g.explained for g in got[: len(values)]], values / np.cov(fit.T, bias=True).trace())
    assert [g.deviation for g in got[:: len(values)]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert max(g.identity_error for g in got) < 1e-9


def test_eigenpairs_reach_double_precision_in_a_narrow_subspace():
    r = np.random.default_rng(2)
    basis = np.linalg.qr(r.standard_normal((400, 400)))[0]
    spectrum = np.sort(r.uniform(0, 1, 400))[::-1] + np.where(np.arange(400) < 3, 1, 0)
    matrix = (basis * spectrum) @ basis.T
    products = []
    values, vectors = whitening.leading_eigenpairs(lambda w: products.append(w.shape[1]) or matrix @ w, 400, 8)
    assert np.allclose(values, spectrum[:8], atol=1e-13)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 and np.abs(vectors.T @ vectors - np.eye(8)).max() < 1e-13
    assert len(products) < 200


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whitened_vectors(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whitened_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0


def plain_string_dedup(docs: dict, size: int = 50) -> dict:
    seen, out = {}, {}
    for i in sorted(docs):
        data = (docs[i] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - size + 1):
            if seen.setdefault(data[at : at + size], i) < i:
                gone[at : at + size] = b"\x01" * size
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = (len(data), sum(gone), len(re.findall(b"\x01+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("batch", [7, 10_000])
def test_repeated_strings(spark, batch):
    r = random.Random(11)
    text = lambda n: "".join(r.choice("abcdé ß\n") for _ in range(n))
    passage = text(80)
    docs: dict = {i: text(r.randint(0, 300)) for i in range(40)}
    docs |= {100 + i: text(30) + passage[r.randint(0, 25) :] + text(30) for i in range(60)}
    docs |= {200 + i: docs[101] for i in range(30)}
    docs |= {300: None, 301: "", 302: "a" * 5000, 303: "a" * 49, 304: "a" * 50, 305: "b" + "a" * 2500, 306: "ab" * 900, 307: text(30_000) + passage, -1: passage[:60]}
    docs |= {400: docs[307][500:20_000], 401: "\x00" * 70, 402: "\x00" * 60}
    table = spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id long, text string, token string").repartition(4)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = suffixes.remove_repeated_strings(table).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert {x.doc_id: (x.n_bytes, x.n_removed, x.n_spans, hashlib.sha256(x.kept).hexdigest()) for x in got} == plain_string_dedup(docs)


def test_ranges_split_a_common_token_by_document():
    splitters = suffixes.Splitters(np.array([3, 5, 5, 9]), np.array([7, 2, 8, 1]))
    pairs = [(1, 9), (3, 7), (3, 8), (4, 0), (5, 1), (5, 3), (5, 9), (6, 0), (9, 0), (9, 2)]
    token, doc = (np.array(x) for x in zip(*pairs))
    limits = list(zip(splitters.token, splitters.doc))
    assert splitters.range_of(token, doc).to_pylist() == [sum(limit < pair for limit in limits) for pair in pairs]


def test_suffixes_are_sorted_column_by_column():
    keys = np.random.default_rng(1).integers(0, 3, (2000, 5)).astype(np.uint64)
    order, new = suffixes.sorted_suffixes(keys)
    rows = keys[order].tolist()
    assert rows == sorted(keys.tolist())
    assert new.tolist() == [i == 0 or rows[i] != rows[i - 1] for i in range(len(rows))]
