"""Evaluation against brute force on small made-up scores."""

from __future__ import annotations

import itertools
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from emberlens.operators import evaluation


def _brute_auc(rows):
    pos = [s for a, s in rows if a == 1]
    neg = [s for a, s in rows if a == 0]
    if not pos or not neg:
        return None
    credit = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return credit / (len(pos) * len(neg))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 12)), min_size=1, max_size=60))
def test_auc_matches_pair_count(spark, rows):
    data = [(a, s / 4.0) for a, s in rows]
    df = spark.createDataFrame(data, "actual int, score double")
    got = evaluation.roc_auc(df, "actual", "score").first().roc_auc
    want = _brute_auc(data)
    if want is None:
        assert got is None
    else:
        assert math.isclose(got, want, rel_tol=1e-12)


def test_metrics_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "actual int, predicted int")
    m = evaluation.classification_metrics(df, "actual", "predicted").first()
    assert (m.accuracy, m.precision, m.recall, m.f1) == (1.0, 0.0, 0.0, 0.0)
    cells = {(r.actual, r.predicted): r.n for r in evaluation.confusion_matrix(df, "actual", "predicted").collect()}
    assert cells == {(0, 0): 2, (0, 1): 0, (1, 0): 0, (1, 1): 0}


def test_published_confusion_gives_published_metrics(spark):
    # TN 3855, FP 275, FN 13, TP 505 must give 0.9380 / 0.6474 / 0.9749 / 0.7781.
    counts = spark.createDataFrame([(3855, 275, 13, 505)], "tn long, fp long, fn long, tp long")
    m = evaluation.metrics_from_counts(counts).first()
    assert (m.accuracy, m.precision, m.recall, m.f1) == (0.938, 0.6474, 0.9749, 0.7781)


def test_watchlist_order_and_flag_rate(spark):
    df = spark.createDataFrame(
        [("b", 1, 1, 0.9), ("a", 0, 1, 0.9), (None, 1, 1, 0.95), ("c", 0, 0, 0.2)],
        "employee_id string, actual int, predicted int, p double",
    )
    wl = evaluation.watchlist(df, ["employee_id"], "actual", "predicted", "p").collect()
    assert [r.employee_id for r in wl] == [None, "a", "b"]
    fr = evaluation.flag_rate(df, "predicted").first()
    assert (fr.n_flagged, fr.n_scored, fr.flagged_pct) == (3, 4, 75.0)


def test_threshold_sweep_matches_brute_force(spark):
    rows = [(1, 0.95), (1, 0.6), (0, 0.55), (0, 0.2), (1, 0.2), (0, 0.9)]
    df = spark.createDataFrame(rows, "actual int, p double")
    got = {r.threshold: r for r in evaluation.threshold_sweep(df, "actual", "p", [0.5, 0.9, 0.99]).collect()}
    for t, r in got.items():
        flagged = [a for a, p in rows if p > t]
        tp = sum(flagged)
        assert r.n_flagged == len(flagged)
        assert r.precision == (round(tp / len(flagged), 4) if flagged else 0.0)
        assert r.recall == round(tp / 3, 4)
