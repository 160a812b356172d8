"""Counts beyond many bounds against NumPy."""

from __future__ import annotations

import numpy as np

from emberlens.operators.bounds import counts_beyond


def test_many_bounds_equal_numpy(spark):
    r = np.random.default_rng(1)
    values = np.concatenate([r.normal(size=20_000).round(3), np.full(10_000, 0.5)])
    bounds = np.concatenate([r.normal(size=10_000), values[:500], [0.5, 0.5, -99.0, 99.0]])
    table = lambda x: spark.createDataFrame([(float(v),) for v in x] + [(None,)], "x double")
    found = {b: (lo, hi) for b, lo, hi in counts_beyond(table(values), "x", table(bounds), "x").collect()}
    ordered = np.sort(values)
    assert found == {b: (int(np.searchsorted(ordered, b)), len(ordered) - int(np.searchsorted(ordered, b, "right"))) for b in set(bounds.tolist())}


def test_no_values_and_no_bounds(spark):
    none, one = spark.createDataFrame([], "x double"), spark.createDataFrame([(1.0,)], "x double")
    assert [tuple(r) for r in counts_beyond(none, "x", one, "x").collect()] == [(1.0, 0, 0)]
    assert counts_beyond(one, "x", none, "x").count() == counts_beyond(none, "x", none, "x").count() == 0
