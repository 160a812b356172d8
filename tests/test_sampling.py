"""Exact seeded sampling and splitting: sizes, determinism, hot copies."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from emberlens.operators import sampling


def _rows(spark, n_distinct=300, hot_copies=200):
    # Made-up rows: label 1 for every seventh id, plus one row copied many times.
    rows = [(f"E{i:05d}", i % 7 == 0, float(i % 13)) for i in range(n_distinct)]
    rows += [("HOT", False, 1.0)] * hot_copies
    df = spark.createDataFrame(rows, "id string, positive boolean, v double")
    return df.withColumn("label", F.col("positive").cast("int")).drop("positive")


def test_largest_remainder_quotas():
    assert sampling.largest_remainder_quotas({0: 16519, 1: 2071}, 4648) == {0: 4130, 1: 518}
    assert sampling.largest_remainder_quotas({0: 1, 1: 1}, 1) == {0: 1, 1: 0}
    assert sampling.largest_remainder_quotas({}, 0) == {}


def test_split_sizes_and_partition_independence(spark):
    df = _rows(spark)
    a = sampling.stratified_split(df, "label", 0.25, 42)
    b = sampling.stratified_split(df.repartition(7).orderBy(F.rand(3)), "label", 0.25, 42)
    ca = Counter(tuple(r) for r in a.collect())
    cb = Counter(tuple(r) for r in b.collect())
    assert ca == cb
    n = df.count()
    test = [r for r in a.collect() if r.split == "test"]
    assert len(test) == -(-n // 4)
    counts = Counter(r.label for r in df.collect())
    quotas = sampling.largest_remainder_quotas(dict(counts), -(-n // 4))
    assert Counter(r.label for r in test) == Counter({k: v for k, v in quotas.items() if v})
    assert Counter((r.id, r.v, r.label) for r in a.collect()) == Counter(tuple(r) for r in df.collect())


def test_seed_changes_assignment(spark):
    df = _rows(spark, hot_copies=0)
    pick = lambda s: {r.id for r in sampling.stratified_split(df, "label", 0.25, s).where("split = 'test'").collect()}
    assert pick(42) != pick(7)


def test_hot_copies_split_exactly(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_EXPAND_CHUNK", 16)
    df = _rows(spark, n_distinct=10, hot_copies=500)
    out = sampling.stratified_split(df, "label", 0.5, 1)
    rows = out.collect()
    assert len(rows) == 510
    assert sum(r.split == "test" for r in rows) == 255
    assert sum(r.id == "HOT" for r in rows) == 500


def test_every_copy_has_the_same_chance(spark):
    # Made-up rows: half of the table are copies of one row.
    df = spark.createDataFrame([("HOT",)] * 2000 + [(f"E{i}",) for i in range(2000)], "id string")
    hot = sum(sampling.sample_n(df, 100, seed).where("id = 'HOT'").count() for seed in range(8))
    assert 320 < hot < 480


def test_sample_n(spark):
    df = _rows(spark, n_distinct=50, hot_copies=5)
    s = sampling.sample_n(df, 20, 42)
    assert s.count() == 20
    assert sampling.sample_n(df, 1000, 42).count() == 55
    assert Counter(tuple(r) for r in s.collect()) == Counter(tuple(r) for r in sampling.sample_n(df.repartition(3), 20, 42).collect())


def test_bad_quota(spark):
    df = _rows(spark, n_distinct=5, hot_copies=0)
    with pytest.raises(ValueError):
        sampling.exact_hash_select(df, "label", {0: 99}, 1).collect()
