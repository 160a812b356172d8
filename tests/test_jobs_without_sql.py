"""Jobs whose results SQL cannot state exactly, checked against brute force,
bounds or the jobs they summarise."""

from __future__ import annotations

import bisect
import math

import numpy as np
from pyspark.sql import functions as F

from emberlens.plans import audit, explore, modeling, prepare
from emberlens.schemas import FEATURE_NAMES, MEASURES
from emberlens.sources.tables import read_raw


def test_approx_fences_within_rank_error(spark, sf01):
    raw = read_raw(spark, sf01)
    for row in audit.approx_iqr_fences(spark, sf01).collect():
        values = sorted(float(r[0]) for r in raw.select(row.metric).dropna().collect())
        n = len(values)
        for q, p in ((row.q1, 0.25), (row.q3, 0.75)):
            assert q in values
            lo, hi = bisect.bisect_left(values, q), bisect.bisect_right(values, q) - 1
            target = p * n
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi
        assert math.isclose(row.lower_bound, row.q1 - 1.5 * (row.q3 - row.q1))


def test_approx_distinct_ids_within_five_percent(spark, sf01):
    row = audit.approx_distinct_employee_ids(spark, sf01).first()
    exact = audit.employee_id_audit(spark, sf01).first()
    assert row.total_ids == exact.total_ids
    assert abs(row.approx_unique_ids - exact.unique_ids) <= 0.05 * exact.unique_ids


def test_schema_profiles(spark, sf001):
    raw = [(r.column_name, r.data_type, r.is_nullable) for r in audit.schema_profile(spark, sf001).orderBy("position").collect()]
    assert [t for _, t, _ in raw] == ["string", "date", "string", "string", "string", "int", "decimal(3,1)", "decimal(3,1)", "decimal(3,2)"]
    assert all(n for _, _, n in raw)
    clean = [(r.position, r.column_name, r.data_type) for r in prepare.clean_schema_profile(spark, sf001).collect()]
    assert [c for _, c, _ in clean][2] == "joining_month" and clean[-1] == (11, "risk", "string")
    assert [t for _, _, t in clean][7:10] == ["decimal(3,1)", "decimal(3,1)", "decimal(3,2)"]


def test_audit_report_agrees_with_the_audits(spark, odd):
    report = {(r.section, r.item): r.value for r in audit.raw_table_audit(spark, odd).collect()}
    ids = audit.employee_id_audit(spark, odd).first()
    assert report[("employee_id", "unique_ids")] == str(ids.unique_ids)
    assert report[("employee_id", "non_conforming_ids")] == str(ids.non_conforming_ids)
    for r in audit.null_profile(spark, odd).collect():
        assert report[("missing", r.column_name)] == str(r.n_missing)
    for r in audit.designation_value_counts(spark, odd).collect():
        key = None if r.designation is None else str(r.designation)
        assert report[("designation", key)] == str(r.n)
    for r in audit.categorical_domains(spark, odd).collect():
        assert (r.column_name, r.value) in report
    dups = audit.duplicate_employee_ids(spark, odd).collect()
    assert report[("duplicates", "repeated_ids")] == str(len(dups))
    for r in audit.iqr_outlier_counts(spark, odd).collect():
        assert report[("iqr_fences", f"{r.metric}|n_low")] == str(r.n_low)


def test_chart_data_written_and_consistent(spark, sf001):
    index = {r.dataset: r for r in explore.exploratory_chart_data(spark, sf001).collect()}
    assert len(index) == 12 and sorted({r.chart for r in index.values()}) == list(range(1, 10))
    hist = spark.read.parquet(index["burn_rate_histogram"].path)
    assert sorted(map(tuple, hist.collect())) == sorted(map(tuple, explore.burn_rate_histogram(spark, sf001).collect()))
    assert index["mean_burn_by_wfh"].title == "Mean Burn By Wfh"
    assert index["scatter_sample"].n_rows == 3000 or index["scatter_sample"].n_rows == prepare.clean_rows(spark, sf001).count()


def _newton(x, y, w, iters=60):
    xb = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(xb.shape[1])
    pen = np.eye(xb.shape[1])
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = xb.T @ (w * (p - y)) + pen @ beta
        hess = xb.T @ (xb * (w * p * (1 - p))[:, None]) + pen
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_job_matches_newton_on_its_rows(spark, sf001):
    fv = modeling.feature_vectors(spark, sf001).where(~F.exists("features", lambda v: v.isNull()))
    rows = fv.collect()
    x = np.array([r.features for r in rows], dtype=float)
    y = np.array([r.label for r in rows], dtype=float)
    mean, std = x.mean(axis=0), x.std(axis=0)
    std[std == 0] = 1.0
    z = (x - mean) / std
    n1 = y.sum()
    n0 = len(y) - n1
    w = np.where(y == 1, len(y) / (2 * n1), len(y) / (2 * n0))
    want = _newton(z, y, w)
    got = {r.term: r.coefficient for r in modeling.logistic_regression_fit(spark, sf001).collect()}
    got_vec = np.array([got["intercept"]] + [got[n] for n in FEATURE_NAMES])
    assert np.allclose(got_vec, want, atol=1e-3), (got_vec, want)
