"""Folds that keep every employee on one side, and the models tested on them.

The rows of the first test are made up.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from emberlens.operators.sampling import balanced_folds
from emberlens.plans import modeling


@pytest.mark.parametrize("partitions", [1, 7])
def test_folds_are_balanced_and_keep_keys_together(spark, partitions):
    r = np.random.default_rng(6)
    keys = [None if k > 900 else f"e{k}" for k in r.zipf(1.5, 6000).clip(max=1000) + r.integers(0, 700, 6000)]
    rows = [(i, k, int(r.random() < 0.15)) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "i int, k string, label int").repartition(partitions)
    got = balanced_folds(df, "k", "label", 4).collect()
    assert sorted(x.i for x in got) == list(range(6000))
    folds, counts = defaultdict(set), Counter()
    for x in got:
        folds[x.k].add(x.fold)
        counts[x.label, x.fold] += 1
    assert all(len(f) == 1 for k, f in folds.items() if k is not None) and folds[None] == {1, 2, 3, 4}
    largest = max(n for k, n in Counter(keys).items() if k is not None)
    for label in (0, 1):
        total = sum(x.label == label for x in got)
        assert all(abs(counts[label, fold] - total / 4) <= 0.01 * total + 4 * largest for fold in range(1, 5))
    again = balanced_folds(df.orderBy("label", "i"), "k", "label", 4).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_cross_validation(spark, sf001):
    result = modeling.cross_validate_models(spark, sf001).collect()
    assert {(r.model, r.fold) for r in result} == {(m, f) for m in modeling.MODEL_NAMES for f in range(1, 5)}
    sizes = {(r.fold, r.n_test, r.n_high_risk) for r in result}
    modeled = modeling.labelled_clean_rows(spark, sf001).where("designation is not null")
    assert len(sizes) == 4 and sum(n for _, n, _ in sizes) == modeled.count()
    assert all(r.roc_auc >= 0.90 for r in result)
