"""Audits, checks and the clean table on hand-built edge-case rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emberlens.operators import cleaning, quality, sampling
from emberlens.plans import audit
from emberlens.plans.prepare import clean_checks
from emberlens.schemas import CATEGORICALS, EMPLOYEE_ID_PATTERN, MEASURES, RAW_SCHEMA
from tests.fixtures import raw_frame


def test_id_audit(spark):
    row = quality.id_audit(raw_frame(spark), "employee_id", EMPLOYEE_ID_PATTERN).first()
    assert (row.total_ids, row.unique_ids, row.min_len, row.max_len, row.non_conforming_ids) == (12, 9, 6, 9, 1)


def test_id_pattern_rejects_trailing_newline_and_case(spark):
    # Invented ids: a trailing newline, lower case, an edge space, a note.
    ids = ["EMP123", "EMP123\n", "emp123", " EMP123", "EMP123 note", "EMP000000000"]
    df = spark.createDataFrame([(i,) for i in ids], "employee_id string")
    row = quality.id_audit(df, "employee_id", EMPLOYEE_ID_PATTERN).first()
    assert row.non_conforming_ids == 4


def test_null_profile(spark):
    prof = {r.column_name: r.n_missing for r in quality.null_profile(raw_frame(spark)).collect()}
    assert prof == {
        "employee_id": 1, "date_of_joining": 1, "gender": 0, "company_type": 0, "wfh_setup_available": 0,
        "designation": 0, "resource_allocation": 1, "mental_fatigue_score": 1, "burn_rate": 1,
    }


def test_duplicates(spark):
    raw = raw_frame(spark)
    keys = {r.employee_id: r.cnt for r in quality.duplicate_keys(raw, ["employee_id"]).collect()}
    assert keys == {"EMP000001": 2, "EMP000002": 2}
    rows = quality.duplicate_rows(raw).collect()
    assert len(rows) == 1 and rows[0].cnt == 2 and rows[0].employee_id == "EMP000001"


def _counted_before_the_shuffle(df):
    """Whether a scan's tasks hold rows to count them."""
    return "Aggregate" in df._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]


def test_scans_do_not_hold_whole_rows_to_count_them(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("b", None), ("b", 2)], "x string, y int")
    repeated = quality.duplicate_rows(df)
    assert {tuple(r) for r in repeated.collect()} == {("a", 1, 2), ("b", None, 2)}
    assert not _counted_before_the_shuffle(repeated)


def test_audit_does_not_hold_whole_rows_to_count_them(spark, sf001):
    plan = audit.raw_table_audit(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan


def test_distinct_values_keep_variants(spark):
    vals = quality.distinct_values(raw_frame(spark), CATEGORICALS).where(F.col("column_name") == "gender")
    assert sorted(r.value for r in vals.collect()) == ["Female", "Male", "male"]


def test_range_checks_differ_on_null(spark):
    raw = raw_frame(spark)
    assert quality.range_violations(raw, "burn_rate", "0", "1").first()[0] == 1
    report = {r.check: r.n_violations for r in quality.expectation_report(
        raw, [("range", quality.expect_between("burn_rate", "0", "1")), ("unique", quality.expect_unique("employee_id"))]
    ).collect()}
    assert report == {"range": 2, "unique": 2}


def test_clean_table(spark):
    clean = cleaning.clean_table(raw_frame(spark))
    rows = clean.collect()
    assert len(rows) == 9
    assert clean.columns[2] == "joining_month" and clean.columns[-1] == "risk"
    assert sum(r.risk == "High Risk" for r in rows) == 3
    assert any(r.employee_id is None for r in rows)
    assert any(r.date_of_joining is None and r.joining_month is None for r in rows)
    feb = [r for r in rows if r.employee_id == "EMP000004"][0]
    assert feb.joining_month == "February"
    exactly = [r for r in rows if r.burn_rate == Decimal("0.70")][0]
    assert exactly.risk == "High Risk"


def test_checks_fail_loudly(spark):
    report = clean_checks(cleaning.clean_table(raw_frame(spark)))
    got = {r.check: (r.n_violations, r.passed) for r in report.collect()}
    # 9 clean rows, 7 distinct ids counting NULL once: EMP000001 and EMP000002 repeat.
    assert got == {"unique_employee_id": (2, False), "burn_rate_in_range": (1, False), "inputs_complete": (0, True)}
    with pytest.raises(quality.ChecksFailed, match="unique_employee_id.*burn_rate_in_range"):
        quality.raise_on_failures(report)


def test_top_two_breaks_ties_by_id(spark):
    clean = cleaning.clean_table(raw_frame(spark))
    top = sampling.top_k(clean, [F.desc("mental_fatigue_score"), F.asc_nulls_last("employee_id")], 2, ["employee_id"])
    assert [r.employee_id for r in top.collect()] == ["EMP000002", "EMP000004"]


def test_empty_table(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    assert quality.id_audit(empty, "employee_id", EMPLOYEE_ID_PATTERN).first().total_ids == 0
    assert cleaning.clean_table(empty).count() == 0
    shape = {r.table_name: r.n_rows for r in quality.table_shape_before_after(empty, cleaning.is_complete(MEASURES), 11).collect()}
    assert shape == {"raw": 0, "clean": 0}


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(float("nan"), 1.0, 1.0), (0.8, 1.0, 1.0)], "burn_rate double, resource_allocation double, mental_fatigue_score double")
    assert cleaning.complete_cases(df, MEASURES).count() == 1
