"""Label expressions: month names and threshold classes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_decimal_literal(value: float | str | Decimal) -> Column:
    """A literal that compares exactly with DECIMAL columns (0.70 stays 0.70)."""
    return F.lit(Decimal(str(value)))


def month_label(date_col: str | Column) -> Column:
    """Full English month name without padding ('September'); NULL stays NULL."""
    return F.date_format(_col(date_col), "MMMM")


def threshold_label(
    col: str | Column, cutoff: float | str | Decimal, high: str, low: str
) -> Column:
    """``high`` when the value is at least ``cutoff``, else ``low``.

    The comparison is exact on decimals. A NULL value falls to ``low``, so
    callers drop incomplete rows first.
    """
    return F.when(_col(col) >= as_decimal_literal(cutoff), F.lit(high)).otherwise(F.lit(low))


def binary_label(col: str | Column, cutoff: float | str | Decimal) -> Column:
    """1 when the value is at least ``cutoff``, else 0 (NULL gives 0)."""
    return F.when(_col(col) >= as_decimal_literal(cutoff), F.lit(1)).otherwise(F.lit(0))


def binary_target(col: str | Column, positive: str) -> Column:
    """1 when the label equals ``positive`` exactly, else 0 (NULL gives 0)."""
    return _col(col).eqNullSafe(F.lit(positive)).cast("int")


def display_name(col: str | Column) -> Column:
    """A metric's display name: underscores to spaces, words capitalised
    ('burn_rate' -> 'Burn Rate')."""
    return F.initcap(F.translate(_col(col), "_", " "))
