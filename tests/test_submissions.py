"""Survey responses: latest record, upsert, copies and monthly indicators.

All responses below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberlens.operators import submissions as ops
from emberlens.schemas import RAW_SCHEMA, SUBMISSION_SCHEMA
from emberlens.sources import sinks
from emberlens.sources.tables import conform

UTC = dt.timezone.utc


def _resp(sid, emp, ts, rate):
    return (sid, emp, ts, dt.date(2016, 1, 1), "Male", "Service", "No", 2, Decimal("5.0"), Decimal("6.0"),
            None if rate is None else Decimal(rate))


def _frame(spark, rows):
    return spark.createDataFrame(rows, SUBMISSION_SCHEMA)


def test_latest_wins_by_time_then_id(spark):
    t = dt.datetime(2026, 3, 1, tzinfo=UTC)
    rows = [
        _resp(1, "EMP1", t, "0.10"),
        _resp(5, "EMP1", t - dt.timedelta(days=50), "0.90"),  # late row: older time, larger id
        _resp(2, "EMP2", t, "0.20"),
        _resp(3, "EMP2", t, "0.30"),                          # same time: larger id wins
        _resp(3, "EMP2", t, "0.30"),                          # a second delivery
        _resp(4, None, t, "0.40"),                            # no id: left out
        _resp(6, "emp1", t, None),                            # case matters; NULLs kept
    ]
    latest = {r.employee_id: r for r in ops.latest_submission_per_employee(_frame(spark, rows)).collect()}
    assert set(latest) == {"EMP1", "EMP2", "emp1"}
    assert latest["EMP1"].submission_id == 1 and latest["EMP2"].submission_id == 3
    assert latest["emp1"].burn_rate is None


def test_upsert_replaces_every_row_of_an_id(spark):
    raw_rows = [
        ("EMP1", None, "Male", "Service", "No", 1, Decimal("1.0"), Decimal("1.0"), Decimal("0.10")),
        ("EMP1", None, "Male", "Service", "No", 1, Decimal("1.0"), Decimal("1.0"), Decimal("0.10")),
        ("EMP2", None, "Male", "Service", "No", 1, Decimal("1.0"), Decimal("1.0"), Decimal("0.20")),
        (None, None, "Male", "Service", "No", 1, Decimal("1.0"), Decimal("1.0"), Decimal("0.30")),
    ]
    raw = spark.createDataFrame(raw_rows, RAW_SCHEMA)
    t = dt.datetime(2026, 3, 1, tzinfo=UTC)
    latest = ops.latest_submission_per_employee(_frame(spark, [_resp(1, "EMP1", t, "0.55"), _resp(2, "EMP9", t, "0.65")]))
    updates = latest.select(*RAW_SCHEMA.fieldNames())
    merged = ops.upsert_latest(raw, updates, "employee_id")
    got = sorted((r.employee_id or "", float(r.burn_rate)) for r in merged.collect())
    assert got == [("", 0.3), ("EMP1", 0.55), ("EMP2", 0.2), ("EMP9", 0.65)]
    again = ops.upsert_latest(merged, updates, "employee_id")
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)


def test_upsert_neither_sorts_the_table_nor_sends_all_ids_to_every_task(spark):
    table = spark.createDataFrame([("EMP1", 1), (None, 2)], "employee_id string, n int")
    plan = ops.upsert_latest(table, table.where("n = 1"), "employee_id")._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan
    assert "Sort" not in plan and "Broadcast" not in plan


def test_merge_job_replaces_table_in_place(spark, sf001):
    from emberlens.plans.submissions import merge_submissions_into_raw

    path = tempfile.mkdtemp(prefix="emberlens-merge-") + "/burnout_raw"
    first = sorted(map(tuple, merge_submissions_into_raw(spark, sf001, table_path=path).collect()), key=repr)
    second = sorted(map(tuple, merge_submissions_into_raw(spark, sf001, table_path=path).collect()), key=repr)
    assert second == first


def test_failed_merge_leaves_the_old_table_readable(spark):
    path = tempfile.mkdtemp(prefix="emberlens-switch-") + "/table"
    assert sinks.switch_table(spark.range(3), path) is None
    failing = spark.read.parquet(path).select(F.when(F.col("id") < 2, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        sinks.switch_table(failing, path)
    assert spark.read.parquet(path).count() == 3
    before = sinks.switch_table(spark.read.parquet(path).where("id > 0"), path)
    assert spark.read.parquet(path).count() == 2 and spark.read.parquet(before).count() == 3


def test_values_that_do_not_fit_their_declared_type_are_an_error(spark):
    rows = lambda rate: spark.createDataFrame([(Decimal(rate), "2018-01-02")], "burn_rate decimal(6,3), date_of_joining string")
    declared = StructType([RAW_SCHEMA["burn_rate"], RAW_SCHEMA["date_of_joining"]])
    assert tuple(conform(rows("0.690"), declared).first()) == (Decimal("0.69"), dt.date(2018, 1, 2))
    with pytest.raises(Exception, match="0.696 does not fit decimal"):
        conform(rows("0.696"), declared).collect()


def test_duplicates_and_monthly_kpis(spark):
    jan = dt.datetime(2026, 1, 31, 23, 30, tzinfo=UTC)
    feb = dt.datetime(2026, 2, 1, 0, 30, tzinfo=UTC)
    rows = [_resp(1, "A", jan, "0.70"), _resp(1, "A", jan, "0.70"), _resp(2, "B", feb, None), _resp(3, "C", feb, "0.20")]
    df = _frame(spark, rows)
    dup = ops.duplicate_deliveries(df, "submission_id", ["employee_id", "submitted_at"]).collect()
    assert [(r.submission_id, r.n_copies) for r in dup] == [(1, 2)]
    kpis = {r.month: r for r in ops.monthly_kpis(ops.dedupe_deliveries(df, "submission_id")).collect()}
    assert kpis[dt.date(2026, 1, 1)].n_responses == 1 and kpis[dt.date(2026, 1, 1)].high_risk_pct == 100.0
    feb_row = kpis[dt.date(2026, 2, 1)]
    assert (feb_row.n_responses, feb_row.n_scored, feb_row.avg_burn_rate, feb_row.n_high_risk) == (2, 1, 0.2, 0)


def test_utc_month_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 2, 1, 3, 0, tzinfo=UTC),)], "ts timestamp")
        assert df.select(ops.utc_month(F.col("ts"))).first()[0] == dt.date(2026, 2, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
