"""Distances of the quality rules against a NumPy version, on statistics made up for the tests."""

from __future__ import annotations

from math import ceil

import numpy as np
import pytest

from emberlens.llm import quality

FLOORS = np.array(list(quality.FEATURES.values()))


def _quantile(x, p):
    """Smallest value that at least a share ``p`` doesn't exceed."""
    return np.sort(x, axis=0)[max(ceil(p * len(x)) - 1, 0)]


def _distances(x, mean, cov):
    factor = np.linalg.cholesky(cov + np.diag(FLOORS**2))
    return (np.linalg.solve(factor, (x - mean).T) ** 2).sum(axis=0)


def _core_estimate(x, language=None):
    spread = np.maximum(_quantile(x, 0.75) - _quantile(x, 0.25), FLOORS)
    d2 = (((x - _quantile(x, 0.5)) / spread) ** 2).sum(axis=1)
    for _ in range(quality.CORE_STEPS):
        core = x[d2 <= _quantile(d2, quality.CORE)]
        mean, cov = core.mean(axis=0), np.cov(core.T, bias=True)
        if language:
            w, apart = len(core) / (len(core) + quality.LANGUAGE_WEIGHT), mean - language[0]
            mean, cov = language[0] + w * apart, w * cov + (1 - w) * language[1] + w * (1 - w) * np.outer(apart, apart)
        d2 = _distances(x, mean, cov)
    return mean, cov


def _expected(groups):
    """Scaled distances of the sources of one language."""
    language = _core_estimate(np.concatenate(list(groups.values())))
    d2 = {s: _distances(x, *_core_estimate(x, language)) for s, x in groups.items()}
    common = _quantile(np.concatenate(list(d2.values())), 0.5)
    out = {}
    for s, d in d2.items():
        middle = common + len(d) / (len(d) + quality.LANGUAGE_WEIGHT) * (_quantile(d, 0.5) - common)
        out[s] = d * quality.MEDIAN_DISTANCE / max(middle, quality.MEDIAN_DISTANCE)
    return out


def _groups(sizes):
    r = np.random.default_rng(4)
    return {f"s{i}": r.normal(i, 1.0 + 0.2 * i, (n, 5)) + r.normal(0, 1, (n, 1)) for i, n in enumerate(sizes)}


def _measured(spark, languages):
    rows = [(f"{lang}/{s}/{i}", lang, s, *map(float, x)) for lang, groups in languages.items() for s, xs in groups.items() for i, x in enumerate(xs)]
    points = spark.createDataFrame(rows, f"doc string, lang_key string, source_key string, {', '.join(f'{c} double' for c in quality.FEATURES)}")
    return {r.doc: r.d2 for r in quality.robust_distances(points).collect()}


def test_distances_equal_numpy(spark):
    languages = {"a": _groups([300, 40, 5, 1]), "b": _groups([60, 1])}
    found = _measured(spark, languages)
    want = {f"{lang}/{s}/{i}": d for lang, groups in languages.items() for s, ds in _expected(groups).items() for i, d in enumerate(ds)}
    assert found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k], rel=1e-6, abs=1e-9) for k in want)


def test_lone_outlier_is_far_and_growth_is_smooth():
    groups = _groups([400, 400])
    groups["junk"] = np.full((1, 5), 90.0)
    assert _expected(groups)["junk"][0] > quality.MAX_DISTANCE
    fewer = {**groups, "s1": groups["s1"][:399]}
    before, after = _expected(fewer)["s1"], _expected(groups)["s1"][:399]
    assert np.abs(before - after).max() < 0.05 * (1 + before.max())
