"""Rows of one key in order of time: the row before, and running numbers.

A plain window sends all rows of a key to one task. Here each key's timeline is
cut into days first. Rows are ordered within their day, and only one summary row
for each key and day is ordered over the whole timeline, so a key that holds a
large share of all rows is spread over as many tasks as it has days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DAY = "_day"


def _by_day(rows: DataFrame, time: str) -> DataFrame:
    return rows.withColumn(_DAY, F.floor(F.unix_micros(time) / F.lit(86_400_000_000)))


def in_order(rows: DataFrame, key: str, time: str, ties: Sequence[str], value: Column, previous: str, position: str) -> DataFrame:
    """Adds ``previous``, the ``value`` of the key's row before by ``time`` and then ``ties``,
    and ``position``: 1, 2, ... for the key's rows in that order.

    ``previous`` is NULL for a key's first row; let ``value`` be a struct to tell that from a
    missing value. Keys and times aren't NULL, and ``ties`` leave no two rows equal. ``rows``
    are read twice, so write them first if they are costly.
    """
    days = _by_day(rows, time).withColumn("_value", value)
    own, timeline = Window.partitionBy(key, _DAY).orderBy(time, *ties), Window.partitionBy(key).orderBy(_DAY)
    summary = days.groupBy(key, _DAY).agg(F.max_by("_value", F.struct(time, *ties)).alias("_last"), F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(timeline.rowsBetween(Window.unboundedPreceding, -1))
    carried = summary.select(key, _DAY, F.lag("_last").over(timeline).alias("_carried"), F.coalesce(earlier, F.lit(0)).alias("_offset"))
    ordered = days.withColumns({"_before": F.lag("_value").over(own), "_number": F.row_number().over(own)})
    before = F.when(F.col("_number") == 1, F.col("_carried")).otherwise(F.col("_before"))
    return ordered.join(carried, [key, _DAY]).select(*rows.columns, before.alias(previous), (F.col("_offset") + F.col("_number")).alias(position))


def with_previous(rows: DataFrame, key: str, time: str, ties: Sequence[str], value: Column, name: str) -> DataFrame:
    """Adds only the ``previous`` of :func:`in_order`, as ``name``."""
    return in_order(rows, key, time, ties, value, name, "_position").drop("_position")


def numbered(rows: DataFrame, key: str, time: str, name: str) -> DataFrame:
    """Adds ``name``: 1, 2, ... for a key's rows by ``time``, which is unique for each key."""
    return in_order(rows, key, time, [], F.lit(None), "_previous", name).drop("_previous")
