"""Model inputs: category codes, feature columns, scaling statistics, class weights.

Fitted state (category labels, means and scales, class weights) is small and
bounded by the number of categories, features and classes; it lives on the
driver as model parameters and is applied to the rows as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def fit_category_encoder(df: DataFrame, cols: Sequence[str]) -> StringIndexerModel:
    """Codes 0..k-1 per column in ascending value order; NULL (and values not
    seen when fitting) get the last code k. How often a value occurs doesn't matter,
    so only the distinct combinations are read."""
    return StringIndexer(
        inputCols=list(cols),
        outputCols=[f"{c}__code" for c in cols],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    ).fit(df.select(*cols).distinct())


def category_codes(spark: SparkSession, df: DataFrame, encoder: StringIndexerModel) -> DataFrame:
    """(column_name, value, code) for every fitted value, plus NULL with the
    last code for columns where ``df`` holds a NULL."""
    cols = encoder.getInputCols()
    null_counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    rows = []
    for c, labels in zip(cols, encoder.labelsArray):
        rows += [(c, v, i) for i, v in enumerate(labels)]
        if null_counts[c]:
            rows.append((c, None, len(labels)))
    return spark.createDataFrame(rows, "column_name string, value string, code int")


def feature_columns(df: DataFrame, encoder: StringIndexerModel, features: Sequence[tuple[str, str]]) -> DataFrame:
    """Adds one DOUBLE column per (output column, source column): category
    codes for encoded columns, the value itself otherwise."""
    encoded = encoder.transform(df)
    enc_in = set(encoder.getInputCols())
    out = encoded
    for name, src in features:
        value = F.col(f"{src}__code") if src in enc_in else F.col(src)
        out = out.withColumn(name, value.cast("double"))
    return out.drop(*[f"{c}__code" for c in enc_in])


def scaling_stats(df: DataFrame, names: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """(feature, mean, stddev, scale): mean, population standard deviation, and
    the divisor used for standardising (the deviation, or 1 when it is 0).

    ``names`` label the rows; ``cols`` are the columns (default: the names).
    """
    cols = list(cols or names)
    one = df.agg(
        *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(cols)],
    )
    rows = one.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(n).alias("feature"), F.col(f"_m{i}").alias("mean"), F.col(f"_s{i}").alias("stddev"))
                    for i, n in enumerate(names)
                ]
            )
        )
    )
    return rows.withColumn(
        "scale", F.when(F.col("stddev") == 0, F.lit(1.0)).otherwise(F.col("stddev"))
    )


def standardize(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Replaces each column by (x - mean) / scale, from fitted ``stats`` keyed
    by column name."""
    out = df
    for name, (mean, scale) in stats.items():
        out = out.withColumn(name, (F.col(name) - F.lit(mean)) / F.lit(scale))
    return out


def collect_scaling(stats_df: DataFrame, cols_by_name: dict[str, str] | None = None) -> dict[str, tuple[float, float]]:
    """Fitted scaler parameters (one pair per feature, a handful of numbers)
    keyed by column name."""
    rename = cols_by_name or {}
    return {rename.get(r["feature"], r["feature"]): (r["mean"], r["scale"]) for r in stats_df.collect()}


def counted_scaling(df: DataFrame, cols: Sequence[str], count_col: str) -> dict[str, tuple[float, float]]:
    """Mean and scale of each column, as :func:`scaling_stats` defines them, where a
    row stands for ``count_col`` equal rows."""
    n = F.col(count_col)
    ends = df.agg(F.sum(n), *[f(c) for c in cols for f in (F.min, F.max)], *[F.sum(F.col(c) * n) for c in cols]).first()
    total, bounds, sums = ends[0], ends[1 : 1 + 2 * len(cols)], ends[1 + 2 * len(cols) :]
    # The mean of equal values is that value, free of rounding, so that their deviation is 0.
    means = [low if low == high else s / total for low, high, s in zip(bounds[::2], bounds[1::2], sums)]
    squares = df.agg(*[F.sum(n * (F.col(c) - F.lit(m)) * (F.col(c) - F.lit(m))) for c, m in zip(cols, means)]).first()
    return {c: (m, (s / total) ** 0.5 if s else 1.0) for c, m, s in zip(cols, means, squares)}


def balanced_weights(df: DataFrame, label_col: str, count_col: str | None = None) -> DataFrame:
    """(label, n, weight): weight = N / (k * n) so every label carries the same
    total weight; one row per label present. With ``count_col`` each row stands for
    that many."""
    grouped = df.groupBy(label_col).agg((F.sum(count_col) if count_col else F.count(F.lit(1))).alias("n"))
    whole = Window.partitionBy()
    total = F.sum("n").over(whole)
    k = F.count(F.lit(1)).over(whole)
    return grouped.select(
        F.col(label_col).alias("label"), "n", (total.cast("double") / (k * F.col("n"))).alias("weight")
    )


def with_weights(df: DataFrame, label_col: str, weights: dict, weight_col: str = "weight") -> DataFrame:
    """Adds ``weight_col`` from fitted per-label weights."""
    w = F.lit(None).cast("double")
    for label, value in weights.items():
        w = F.when(F.col(label_col) == F.lit(label), F.lit(float(value))).otherwise(w)
    return df.withColumn(weight_col, w)
