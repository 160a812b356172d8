"""Statistics on small made-up columns, checked against direct computation."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emberlens.functions.numeric import exact_mean_rounded, ratio_rounded
from emberlens.operators import stats


def test_constant_column_gives_null_correlation_and_wide_bins(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], "a double, b double")
    rows = {(r.col_a, r.col_b): r.r for r in stats.corr_matrix(df, ["a", "b"]).collect()}
    assert rows[("a", "b")] is None and rows[("a", "a")] is None and rows[("b", "b")] == 1.0
    hist = stats.histogram(spark, df, "a", 30).collect()
    assert len(hist) == 30 and sum(r.n for r in hist) == 3
    assert math.isclose(hist[0].bin_lo, 0.5) and math.isclose(hist[-1].bin_hi, 1.5)


def test_all_null_column(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "a double, b double")
    assert stats.linear_trend(df, "a", "b").first().slope is None
    assert stats.corr_matrix(df, ["a", "b"]).where("col_a = 'a' and col_b = 'b'").first().r is None


def test_histogram_last_bin_closed(spark):
    df = spark.createDataFrame([(float(x),) for x in range(31)], "v double")
    hist = stats.histogram(spark, df, "v", 30).collect()
    assert hist[-1].n == 2 and all(r.n == 1 for r in hist[:-1])


def test_trend_line_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.uniform(0, 10, 200)
    y = 0.1 * x - 0.03 + rng.normal(0, 0.05, 200)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    row = stats.linear_trend(df, "x", "y").first()
    slope, intercept = np.polyfit(x, y, 1)
    assert math.isclose(row.slope, slope, rel_tol=1e-9) and math.isclose(row.intercept, intercept, rel_tol=1e-9, abs_tol=1e-12)
    assert math.isclose(row.r, np.corrcoef(x, y)[0, 1], rel_tol=1e-9) and row.n == 200


def test_box_whiskers_are_observed_values(spark):
    vals = [1.0, 2.0, 2.0, 3.0, 3.0, 3.0, 4.0, 20.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    row = stats.box_stats(df, ["v"]).first()
    q1, med, q3 = np.percentile(vals, [25, 50, 75])
    assert (row.q1, row.median, row.q3) == (q1, med, q3)
    assert row.whisker_lo == 1.0 and row.whisker_hi == 4.0
    out = stats.box_outliers(df, ["v"]).collect()
    assert [(r.value, r.n) for r in out] == [(20.0, 1)]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-300, max_value=300), min_size=1, max_size=40), st.integers(0, 5))
def test_exact_rounded_mean(spark, values, places):
    df = spark.createDataFrame([(Decimal(v) / 100,) for v in values], "x decimal(5,2)")
    got = df.agg(exact_mean_rounded("x", df.schema["x"].dataType, places)).first()[0]
    exact = Decimal(sum(values)) / 100 / len(values)
    want = float(exact.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))
    assert got == want


def test_ratio_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 1000), (1, 3), (0, 0)], "n long, d long")
    got = [r[0] for r in df.select(ratio_rounded(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [0.13, -0.13, 0.01, 0.33, None]


def test_selection_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.lognormal(0, 2, 3000), np.full(500, 7.25), [1e-300, 1e6]])
    df = spark.createDataFrame([(float(x),) for x in values] + [(None,)], "v double")
    row = stats.box_stats(df, ["v"]).first()
    q1, med, q3 = np.percentile(values, [25, 50, 75])
    assert math.isclose(row.q1, q1, rel_tol=1e-12) and math.isclose(row.median, med, rel_tol=1e-12)
    assert math.isclose(row.q3, q3, rel_tol=1e-12)


def test_selection_equals_percentile_on_decimals(spark, sf01):
    from emberlens.schemas import MEASURES
    from emberlens.sources.tables import read_raw

    raw = read_raw(spark, sf01)
    a = {r.metric: r for r in stats.iqr_fences(raw, MEASURES, method="exact").collect()}
    b = {r.metric: r for r in stats.iqr_fences(raw, MEASURES, method="select").collect()}
    for m in MEASURES:
        assert math.isclose(a[m].q1, b[m].q1, rel_tol=1e-12, abs_tol=1e-12)
        assert math.isclose(a[m].q3, b[m].q3, rel_tol=1e-12, abs_tol=1e-12)


def test_selection_with_deep_narrowing(spark, monkeypatch):
    monkeypatch.setattr(stats, "_SELECT_DIRECT_ROWS", 1)
    monkeypatch.setattr(stats, "_SELECT_BUCKETS", 4)
    values = [2.0 ** -k for k in range(60)] + [3.0] * 10
    df = spark.createDataFrame([(x,) for x in values], "v double")
    got = stats.box_stats(df, ["v"]).first()
    q1, med, q3 = np.percentile(values, [25, 50, 75])
    assert (got.q1, got.median, got.q3) == (q1, med, q3)
