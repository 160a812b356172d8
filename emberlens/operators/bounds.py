"""Counts of rows beyond many bounds at once.

Values and bounds are reduced to one row per distinct value, which quantile
buckets spread over tasks. A running total inside each bucket, added to the
total of all earlier buckets, answers every bound: the work grows with values
plus bounds, never with their product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS = 256


def counts_beyond(values: DataFrame, value_col: str, bounds: DataFrame, bound_col: str) -> DataFrame:
    """(bound, n_below, n_above) for every distinct bound: the rows of ``values``
    strictly on each side. NULLs are no bounds and count on neither side; NaN is
    above every number."""
    held = values.groupBy(F.col(value_col).alias("bound")).agg(F.count(F.lit(1)).alias("n"), F.lit(False).alias("asked"))
    asked = bounds.select(F.col(bound_col).alias("bound"), F.lit(0).cast("long").alias("n"), F.lit(True).alias("asked")).distinct()
    points = held.unionByName(asked).where(F.col("bound").isNotNull()).groupBy("bound").agg(F.sum("n").alias("n"), F.max("asked").alias("asked"))
    probs = F.array(*[F.lit(i / _BUCKETS) for i in range(1, _BUCKETS)])
    # At most _BUCKETS - 1 numbers, fixed here so that every task cuts at the same places.
    found = points.agg(F.percentile_approx("bound", probs, 10000)).first()[0]
    edges = F.array(*[F.lit(x) for x in sorted(set(found or []))]).cast(f"array<{points.schema['bound'].dataType.simpleString()}>")
    bucketed = points.withColumn("bucket", F.size(F.filter(edges, lambda e: e < F.col("bound"))))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = bucketed.groupBy("bucket").agg(F.sum("n").alias("total")).select(
        "bucket", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"), F.sum("total").over(Window.partitionBy()).alias("everything")
    )
    inside = Window.partitionBy("bucket").orderBy("bound").rowsBetween(Window.unboundedPreceding, -1)
    placed = bucketed.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(F.broadcast(totals), "bucket")
    below = F.col("before") + F.col("inside")
    return placed.where("asked").select("bound", below.alias("n_below"), (F.col("everything") - below - F.col("n")).alias("n_above"))
