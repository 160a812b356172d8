"""Report tables for the three dashboard pages: overview, drivers, prediction.

Each is one aggregate over the clean or scored rows, computed with the same
exact rules as the descriptive operators so the figures agree.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlens.functions.labels import as_decimal_literal, month_label
from emberlens.functions.numeric import exact_mean, exact_mean_rounded, ratio_rounded
from emberlens.operators.evaluation import confusion_counts


def workforce_overview(
    clean: DataFrame, rate_col: str = "burn_rate", fatigue_col: str = "mental_fatigue_score",
    allocation_col: str = "resource_allocation", cutoff: float | str | Decimal = Decimal("0.70"),
) -> DataFrame:
    """One row: headcount, high-risk count and share (2 places), and the mean of
    each measure (4 places), all rounded half away from zero from exact values."""
    s = clean.schema
    one = clean.agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count_if(F.col(rate_col) >= as_decimal_literal(cutoff)).alias("high_risk_count"),
        exact_mean_rounded(rate_col, s[rate_col].dataType, 4).alias("avg_burn_rate"),
        exact_mean_rounded(fatigue_col, s[fatigue_col].dataType, 4).alias("avg_mental_fatigue"),
        exact_mean_rounded(allocation_col, s[allocation_col].dataType, 4).alias("avg_resource_allocation"),
    )
    return one.select(
        "headcount",
        "high_risk_count",
        ratio_rounded(F.col("high_risk_count") * 100, F.col("headcount"), 2).alias("high_risk_pct"),
        "avg_burn_rate",
        "avg_mental_fatigue",
        "avg_resource_allocation",
    )


def _level_text(df: DataFrame, col: str):
    dt = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dt, T.StringType):
        return c
    return c.cast("string")


def drivers_report(clean: DataFrame, dims: Sequence[str], measure: str = "burn_rate") -> DataFrame:
    """(dimension, level, n, avg_<measure>): the unrounded mean of ``measure``
    for every stored level of each dimension, levels as text, in one pass."""
    long = clean.select(
        F.col(measure),
        F.inline(
            F.array(*[F.struct(F.lit(d).alias("dimension"), _level_text(clean, d).alias("level")) for d in dims])
        ),
    )
    return long.groupBy("dimension", "level").agg(
        F.count(F.lit(1)).alias("n"),
        exact_mean(measure, clean.schema[measure].dataType).alias(f"avg_{measure}"),
    )


def by_joining_month(
    clean: DataFrame, date_col: str = "date_of_joining", rate_col: str = "burn_rate",
    cutoff: float | str | Decimal = Decimal("0.70"),
) -> DataFrame:
    """(joining_month, n, avg_burn_rate, n_high_risk) per month name of the
    joining date (all years together), calendar order, NULL last."""
    grouped = clean.groupBy(month_label(date_col).alias("joining_month")).agg(
        F.count(F.lit(1)).alias("n"),
        exact_mean(rate_col, clean.schema[rate_col].dataType).alias("avg_burn_rate"),
        F.count_if(F.col(rate_col) >= as_decimal_literal(cutoff)).alias("n_high_risk"),
        F.min(F.month(date_col)).alias("_m"),
    )
    return grouped.orderBy(F.asc_nulls_last("_m")).drop("_m")


def prediction_summary(scored: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row: n_test, tn, fp, fn, tp, accuracy, recall (4 places, 0 on a zero
    denominator), n_flagged and flagged_pct (1 place)."""
    counts = confusion_counts(scored, actual, predicted)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    return counts.select(
        n.alias("n_test"), "tn", "fp", "fn", "tp",
        F.coalesce(ratio_rounded(tp + tn, n, 4), F.lit(0.0)).alias("accuracy"),
        F.coalesce(ratio_rounded(tp, tp + fn, 4), F.lit(0.0)).alias("recall"),
        (tp + fp).alias("n_flagged"),
        ratio_rounded((tp + fp) * 100, n, 1).alias("flagged_pct"),
    )


def by_joining_year(
    clean: DataFrame, date_col: str = "date_of_joining", rate_col: str = "burn_rate",
    cutoff: float | str | Decimal = Decimal("0.70"),
) -> DataFrame:
    """(joining_year, n, avg_burn_rate, n_high_risk, high_risk_pct) per year of
    joining, oldest first, NULL last: burnout by tenure cohort."""
    grouped = clean.groupBy(F.year(date_col).alias("joining_year")).agg(
        F.count(F.lit(1)).alias("n"),
        exact_mean(rate_col, clean.schema[rate_col].dataType).alias("avg_burn_rate"),
        F.count_if(F.col(rate_col) >= as_decimal_literal(cutoff)).alias("n_high_risk"),
    )
    return grouped.select(
        "joining_year", "n", "avg_burn_rate", "n_high_risk",
        ratio_rounded(F.col("n_high_risk") * 100, F.col("n"), 2).alias("high_risk_pct"),
    ).orderBy(F.asc_nulls_last("joining_year"))


def two_way_grid(
    clean: DataFrame, row_col: str, col_col: str, rate_col: str = "burn_rate",
    cutoff: float | str | Decimal = Decimal("0.70"),
) -> DataFrame:
    """(row, column, n, avg_burn_rate, n_high_risk) per pair of values of two
    dimensions, NULL as its own value: the data for a heatmap."""
    return clean.groupBy(row_col, col_col).agg(
        F.count(F.lit(1)).alias("n"),
        exact_mean(rate_col, clean.schema[rate_col].dataType).alias("avg_burn_rate"),
        F.count_if(F.col(rate_col) >= as_decimal_literal(cutoff)).alias("n_high_risk"),
    ).orderBy(F.asc_nulls_last(row_col), F.asc_nulls_last(col_col))
