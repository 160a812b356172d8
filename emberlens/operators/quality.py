"""Profiling and data-quality checks.

Each audit is one aggregate over the table: Spark combines partial results on
every task before the shuffle, so a value held by a third of all rows (such as
a placeholder id) costs one map entry per task, never one huge group.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlens.functions.labels import as_decimal_literal


def _stack(pairs: Sequence[tuple[str, Column]], name_col: str, value_col: str) -> Column:
    """A column that ``inline`` turns into one row per (name, value) pair."""
    return F.inline(
        F.array(*[F.struct(F.lit(n).alias(name_col), v.alias(value_col)) for n, v in pairs])
    )


def table_shape_before_after(raw: DataFrame, keep: Column, n_cols_after: int) -> DataFrame:
    """Row and column counts before and after a row filter, in one scan."""
    one = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(keep).alias("clean"),
    )
    return one.select(
        F.inline(
            F.array(
                F.struct(F.lit("raw").alias("table_name"), F.col("raw").alias("n_rows"),
                         F.lit(len(raw.columns)).cast("int").alias("n_cols")),
                F.struct(F.lit("clean").alias("table_name"), F.col("clean").alias("n_rows"),
                         F.lit(n_cols_after).cast("int").alias("n_cols")),
            )
        )
    )


def schema_profile(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """(position, column_name, data_type, is_nullable) in stored order."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), bool(f.nullable))
        for i, f in enumerate(schema.fields)
    ]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string, is_nullable boolean"
    )


def id_audit(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """One-pass key audit: totals, distinct non-null ids, length range and
    non-conforming ids (``pattern`` is a Java regex; anchor it with ``\\z``)."""
    c = F.col(col)
    return df.agg(
        F.count(F.lit(1)).alias("total_ids"),
        F.count_distinct(c).alias("unique_ids"),
        F.min(F.length(c)).cast("int").alias("min_len"),
        F.max(F.length(c)).cast("int").alias("max_len"),
        F.count_if(c.isNotNull() & ~c.rlike(pattern)).alias("non_conforming_ids"),
    )


def approx_id_audit(df: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """Row count and a HyperLogLog++ estimate of distinct non-null ids.

    With ``rsd`` = 0.01 the estimate is within 5% of the exact count with far
    more than 95% probability. It is clamped to [1, non-null ids], and is 0
    when every id is NULL.
    """
    c = F.col(col)
    agg = df.agg(
        F.count(F.lit(1)).alias("total_ids"),
        F.count(c).alias("_non_null"),
        F.approx_count_distinct(c, rsd).alias("_est"),
    )
    est = F.when(
        F.col("_non_null") == 0, F.lit(0)
    ).otherwise(F.least(F.col("_non_null"), F.greatest(F.lit(1), F.col("_est"))))
    return agg.select("total_ids", est.cast("long").alias("approx_unique_ids"))


def value_counts(df: DataFrame, col: str, count_col: str = "n") -> DataFrame:
    """Frequency of each stored value, NULL as its own group; value order, NULL last."""
    return (
        df.groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_col))
        .orderBy(F.asc_nulls_last(col))
    )


def null_profile(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """(column_name, n_missing) for every column, from one aggregate."""
    names = list(cols) if cols is not None else df.columns
    one = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(names)])
    return one.select(
        _stack([(c, F.col(f"_n{i}")) for i, c in enumerate(names)], "column_name", "n_missing")
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "cnt") -> DataFrame:
    """Key values occurring in more than one row, with their row count.

    Exact comparison; all NULL keys form one group. Reports, removes nothing.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def spread_rows(df: DataFrame) -> DataFrame:
    """``df`` dealt to tasks by the content of whole rows.

    Equal rows meet, while rows that only share a frequent key are spread. Counting many
    different values afterwards takes little memory, however many rows a scan's tasks read.
    The number of tasks is given, because Spark would else merge small ones into large ones.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *df.columns)


def duplicate_rows(df: DataFrame, count_col: str = "cnt") -> DataFrame:
    """Rows identical in every column, with how often each occurs.

    Nearly all rows differ, so counting them before the shuffle would combine little and
    hold every row of a scan in memory. Equal rows meet first and are then counted.
    """
    return duplicate_keys(spread_rows(df), df.columns, count_col)


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value): the exact distinct stored values of text columns."""
    long = df.select(
        _stack([(c, F.col(c).cast("string")) for c in cols], "column_name", "value")
    )
    return long.distinct()


def range_violations(df: DataFrame, col: str, lo, hi, out_col: str = "n_invalid") -> DataFrame:
    """Rows whose value lies outside [lo, hi]; NULL is not a violation."""
    c = F.col(col)
    lo_l, hi_l = _bound(lo), _bound(hi)
    return df.agg(F.count_if((c < lo_l) | (c > hi_l)).alias(out_col))


def _bound(value) -> Column:
    if isinstance(value, (float, str, Decimal)):
        return as_decimal_literal(value)
    return F.lit(value)


# ---------------------------------------------------------------- expectations

def expectation_report(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """(check, n_violations, passed) for aggregate violation counts, one scan.

    ``checks`` pairs a name with an aggregate expression counting violations.
    """
    one = df.agg(*[expr.alias(f"_c{i}") for i, (_, expr) in enumerate(checks)])
    rows = one.select(
        _stack([(name, F.col(f"_c{i}").cast("long")) for i, (name, _) in enumerate(checks)],
               "check", "n_violations")
    )
    return rows.withColumn("passed", F.col("n_violations") == 0)


def expect_unique(col: str) -> Column:
    """Violations: rows minus distinct values, where NULL counts as one value."""
    return F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(col)))


def expect_between(col: str, lo, hi) -> Column:
    """Violations: values that are NULL or outside [lo, hi]."""
    c = F.col(col)
    return F.count_if(c.isNull() | (c < _bound(lo)) | (c > _bound(hi)))


def expect_complete(cols: Sequence[str]) -> Column:
    """Violations: the number of NULL values across ``cols``."""
    total = F.lit(0).cast("long")
    for c in cols:
        total = total + F.count_if(F.col(c).isNull())
    return total


class ChecksFailed(AssertionError):
    """Raised when one or more data checks fail; names the failed checks."""


def raise_on_failures(report: DataFrame) -> None:
    """Stop the run with an error naming every failed check of ``report``."""
    failed = [
        (r["check"], r["n_violations"])
        for r in report.where(~F.col("passed")).select("check", "n_violations").collect()
    ]
    if failed:
        detail = ", ".join(f"{name} ({n} violations)" for name, n in failed)
        raise ChecksFailed(f"data checks failed: {detail}")
