"""Exact means, half-away-from-zero rounding and a divide-safe correlation.

Spark's decimal ``avg`` keeps only four extra digits of scale, so rounding its
result again can round twice. These helpers keep sums as exact integers and do
the final rounding with integer division, which gives the correctly rounded
decimal for any input size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int_div(a: Column, b: Column) -> Column:
    """Integral division of non-negative exact integers."""
    return F.call_function("div", a, b)


def ratio_rounded(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as DOUBLE.

    ``num`` and ``den`` are exact integers (longs or scale-0 decimals); ``den``
    must be positive. NULL when ``den`` is 0 or NULL.
    """
    n = num.cast(T.DecimalType(38, 0)) * F.lit(10**places).cast(T.DecimalType(38, 0))
    d = den.cast(T.DecimalType(38, 0))
    q = _int_div(F.abs(n) * 2 + d, d * 2).cast(T.DecimalType(38, 0))
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, signed.cast(T.DoubleType()) / F.lit(float(10**places)))


def _unscaled(col: Column, dtype: T.DataType) -> tuple[Column, int]:
    """The value as an exact integer and the power of ten it was scaled by."""
    if isinstance(dtype, T.DecimalType):
        scale = dtype.scale
        return (col * F.lit(10**scale)).cast(T.DecimalType(38, 0)), scale
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return col.cast(T.DecimalType(38, 0)), 0
    raise TypeError(f"exact mean needs a decimal or integer column, not {dtype.simpleString()}")


def exact_mean_rounded(col: str | Column, dtype: T.DataType, places: int) -> Column:
    """Aggregate: the mean of non-null values, rounded half away from zero.

    Exact for decimal and integer columns; floating columns fall back to
    ``round(avg)``. NULL when there are no values.
    """
    c = _col(col)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.round(F.avg(c), places)
    unscaled, scale = _unscaled(c, dtype)
    total = F.sum(unscaled)
    count = F.count(c) * F.lit(10**scale)
    return ratio_rounded(total, count, places)


def exact_mean(col: str | Column, dtype: T.DataType) -> Column:
    """Aggregate: the mean of non-null values as the DOUBLE nearest the exact mean."""
    c = _col(col)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.avg(c)
    unscaled, scale = _unscaled(c, dtype)
    total = F.sum(unscaled)
    count = F.count(c)
    # The exact sum and count divide once, so the result is correctly rounded.
    return F.when(
        count > 0,
        total.cast(T.DoubleType()) / (count.cast(T.DoubleType()) * F.lit(float(10**scale))),
    )


def safe_corr(y: str | Column, x: str | Column) -> Column:
    """Aggregate: Pearson correlation over rows where both are non-null.

    NULL (not an error) when fewer than two rows exist or either side is
    constant; clamped to [-1, 1] against floating error.
    """
    yc, xc = _col(y).cast("double"), _col(x).cast("double")
    r = F.try_divide(F.regr_sxy(yc, xc), F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc)))
    # least/greatest skip NULLs, so keep an undefined r NULL explicitly.
    return F.when(r.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))
