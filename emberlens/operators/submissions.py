"""Survey responses: current record per employee, upsert into the employee
table, repeated deliveries and monthly indicators.

"Latest per key" is a ``max`` over a struct that leads with the ordering
columns. It is an ordinary aggregate, so each task reduces its rows per key
before the shuffle; a key held by a third of all rows (a placeholder id) adds
one row per task to the shuffle, not a third of the table to one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlens.functions.labels import as_decimal_literal
from emberlens.functions.numeric import exact_mean
from emberlens.operators.timelines import with_previous


def latest_per_key(
    df: DataFrame, key: str, order: Sequence[str], drop_null_keys: bool = True
) -> DataFrame:
    """One row per key: the row greatest in ``order`` (later columns break
    ties); all columns of that row are kept unchanged."""
    rest = [c for c in df.columns if c != key and c not in order]
    src = df.where(F.col(key).isNotNull()) if drop_null_keys else df
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_best")
    return src.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c != key]).select(*df.columns)


def latest_submission_per_employee(submissions: DataFrame) -> DataFrame:
    """Each employee's latest response by submission time, ties by the greater
    submission id; NULL ids are left out. Repeated deliveries of a response are
    identical rows, so they cannot change the result."""
    latest = latest_per_key(submissions, "employee_id", ["submitted_at", "submission_id"])
    return latest.select("employee_id", "submission_id", "submitted_at", *[c for c in submissions.columns if c not in ("employee_id", "submission_id", "submitted_at")])


def upsert_latest(table: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Rows of ``table`` whose key matches no update (NULL keys included) plus
    one row per update, in ``table``'s columns.

    The anti join shuffles both sides on the key and looks the table's rows up in a
    hash table of each task's own update keys. No task sorts its rows or holds all
    keys, so a key with very many rows takes no memory.
    """
    # An equality join never matches a NULL key, so rows with NULL keys stay.
    kept = table.join(updates.select(key).where(F.col(key).isNotNull()).hint("shuffle_hash"), on=key, how="left_anti")
    return kept.unionByName(updates.select(*table.columns))


def duplicate_deliveries(df: DataFrame, key: str, cols: Sequence[str], count_col: str = "n_copies") -> DataFrame:
    """Keys delivered more than once, with the (identical) columns of the
    delivery and the number of copies."""
    return (
        df.groupBy(key)
        .agg(*[F.max(c).alias(c) for c in cols], F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
        .select(key, *cols, count_col)
    )


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp, whatever the
    session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(utc_day, "month")


def monthly_kpis(
    responses: DataFrame, ts_col: str = "submitted_at", rate_col: str = "burn_rate",
    cutoff: float | str | Decimal = Decimal("0.70"),
) -> DataFrame:
    """Per UTC month with responses: n_responses, n_scored, avg_burn_rate
    (unrounded), n_high_risk (rate at or above ``cutoff``) and high_risk_pct
    (NULL when nothing is scored). Deduplicate deliveries before calling."""
    rate = F.col(rate_col)
    grouped = responses.groupBy(utc_month(ts_col).alias("month")).agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count(rate).alias("n_scored"),
        exact_mean(rate_col, responses.schema[rate_col].dataType).alias("avg_burn_rate"),
        F.count_if(rate >= as_decimal_literal(cutoff)).alias("n_high_risk"),
    )
    return grouped.select(
        "month", "n_responses", "n_scored", "avg_burn_rate", "n_high_risk",
        F.when(F.col("n_scored") > 0, F.col("n_high_risk") * 100.0 / F.col("n_scored")).alias("high_risk_pct"),
    ).orderBy("month")


def dedupe_deliveries(df: DataFrame, key: str) -> DataFrame:
    """One row per delivery key. Rows sharing the key are copies, so keeping
    any one keeps the content; combined on each task before the shuffle."""
    return df.dropDuplicates([key])


def risk_transitions(
    responses: DataFrame, key: str = "employee_id", order: Sequence[str] = ("submitted_at", "submission_id"),
    rate_col: str = "burn_rate", cutoff: float | str | Decimal = Decimal("0.70"),
) -> DataFrame:
    """Per UTC month: comparisons of a response with the same employee's previous
    one, moves to and from high risk, employees compared and employees moved.
    Leave out responses without a key or rate, and repeated deliveries, before calling."""
    high = F.col(rate_col) >= as_decimal_literal(cutoff)
    steps = with_previous(responses, key, order[0], order[1:], F.struct(high.alias("high")), "before")
    steps = steps.select(key, utc_month(order[0]).alias("month"), high.alias("high"), F.col("before.high").alias("was_high"))
    per_employee = steps.where("was_high is not null").groupBy("month", key).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.expr("high and not was_high")).alias("up"), F.count_if(F.expr("was_high and not high")).alias("down"))
    return per_employee.groupBy("month").agg(
        F.sum("n").alias("n_compared"), F.sum("up").alias("n_to_high"), F.sum("down").alias("n_to_low"),
        F.count(F.lit(1)).alias("n_employees"), F.count_if(F.expr("up + down > 0")).alias("n_employees_moved"),
    ).orderBy("month")
