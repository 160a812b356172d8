"""Projection, complete-case filtering and the clean analytical table."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlens.functions.labels import month_label, threshold_label
from emberlens.schemas import HIGH_RISK, LOW_RISK, MEASURES, RISK_CUTOFF


def complete_cases(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Rows where every column in ``cols`` is present; NULLs elsewhere survive.

    Floating NaN counts as missing too, since Spark's NaN compares greater than
    every number and would pass any cutoff. The test is a conjunction of
    IS NOT NULL predicates, which Parquet scans receive as pushed filters.
    """
    return df.where(is_complete(cols, df.schema))


def is_complete(cols: Iterable[str], schema: T.StructType | None = None) -> Column:
    """Predicate: every column in ``cols`` is non-null (and not NaN when
    ``schema`` says it is floating)."""
    cond = None
    for c in cols:
        part = F.col(c).isNotNull()
        if schema is not None and isinstance(schema[c].dataType, (T.FloatType, T.DoubleType)):
            part = part & ~F.isnan(F.col(c))
        cond = part if cond is None else cond & part
    return cond if cond is not None else F.lit(True)


def clean_table(
    raw: DataFrame,
    cutoff: float | str | Decimal = RISK_CUTOFF,
    measures: Iterable[str] = MEASURES,
    date_col: str = "date_of_joining",
    rate_col: str = "burn_rate",
) -> DataFrame:
    """The clean analytical table in one pass.

    Keeps the complete cases on the three measures and nothing else is removed
    or altered: repeated ids, duplicate rows, spelling variants and
    out-of-range values stay. Adds ``joining_month`` (full month name, third
    column) and ``risk`` ('High Risk' at or above ``cutoff``, last column).
    Outliers are kept and nothing is imputed.
    """
    kept = complete_cases(raw, measures)
    cols: list[Column] = []
    for name in raw.columns:
        cols.append(F.col(name))
        if name == date_col:
            cols.append(month_label(date_col).alias("joining_month"))
    cols.append(threshold_label(rate_col, cutoff, HIGH_RISK, LOW_RISK).alias("risk"))
    return kept.select(cols)


def stack_rows(*frames: DataFrame) -> DataFrame:
    """Stacks result tables with the same columns, matching columns by name."""
    if not frames:
        raise ValueError("stack_rows needs at least one DataFrame")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
