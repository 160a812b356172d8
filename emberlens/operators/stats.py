"""Descriptive statistics: fences, summaries, group means, correlation, bins.

Multi-column statistics are computed in one aggregate over the table, so every
task combines its rows before anything is shuffled. Values computed in a first
pass (fences, bin ranges, a fitted line) reach the second pass as a scalar
subquery: Spark runs the small aggregate once and folds its result into the
main plan as a literal, with no join and nothing collected by Python.

Exact quartiles use Spark's ``percentile`` when the column type bounds the
number of distinct values: its state is one counter per value, merged in one
final task. The measures here are DECIMAL(3, x), at most 2,000 values whatever
the row count. Other types use a distributed selection that narrows bucket
histograms to the needed ranks, so no task holds the values. ``approx``
variants use a fixed-size sketch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlens.functions.numeric import exact_mean, exact_mean_rounded, ratio_rounded, safe_corr

FENCE_DIGITS = 9


def _dtype(df: DataFrame, col: str) -> T.DataType:
    return df.schema[col].dataType


# Bucket count per narrowing step of the distributed selection, and the range
# size below which the remaining candidates are ranked directly.
_SELECT_BUCKETS = 4096
_SELECT_DIRECT_ROWS = 100_000


def bounded_domain(dtype: T.DataType) -> bool:
    """Whether a column type has few enough distinct values (at most about
    200,000) for an exact quantile that keeps one counter per value."""
    if isinstance(dtype, T.DecimalType):
        return dtype.precision <= 5
    return isinstance(dtype, (T.BooleanType, T.ByteType, T.ShortType))


def _select_ranks(df: DataFrame, col: str, ranks: Sequence[int], lo: float, hi: float) -> dict[int, float]:
    """The values at 0-based ``ranks`` of the sorted non-null values of ``col``.

    Each step counts the candidates of every pending rank in equal-width
    buckets of its current range (one aggregate, at most buckets x ranks rows
    returned), then narrows each range to the observed bounds of the bucket
    holding its rank. Small ranges are ranked directly. No step moves more
    than a bounded number of rows to one task or to the driver.
    """
    v = F.col(col).cast("double")
    base = df.select(v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan(F.col("_v")))
    state = {r: [lo, hi, 0, None] for r in ranks}  # lo, hi, values below lo, rows in range
    found: dict[int, float] = {r: lo for r in ranks} if lo == hi else {}
    while len(found) < len(state):
        pending = [r for r in state if r not in found]
        direct = [r for r in pending if state[r][3] is not None and state[r][3] <= _SELECT_DIRECT_ROWS]
        for r in direct:
            r_lo, r_hi, below, _ = state[r]
            w = Window.orderBy("_v")
            pick = (
                base.where((F.col("_v") >= r_lo) & (F.col("_v") <= r_hi))
                .select("_v", F.row_number().over(w).alias("_rank"))
                .where(F.col("_rank") == r - below + 1)
                .first()
            )
            found[r] = pick["_v"]
        pending = [r for r in pending if r not in found]
        if not pending:
            break
        items = []
        for r in pending:
            r_lo, r_hi, _, _ = state[r]
            width = (r_hi - r_lo) / _SELECT_BUCKETS
            bucket = F.least(F.floor((F.col("_v") - F.lit(r_lo)) / F.lit(width)), F.lit(_SELECT_BUCKETS - 1))
            items.append(
                F.when((F.col("_v") >= r_lo) & (F.col("_v") <= r_hi), F.struct(F.lit(r).alias("t"), bucket.cast("int").alias("b")))
            )
        long = base.select("_v", F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("_tb"))
        hist = (
            long.groupBy(F.col("_tb.t").alias("t"), F.col("_tb.b").alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi"))
            .collect()
        )
        by_target: dict[int, list] = {}
        for row in hist:
            by_target.setdefault(row["t"], []).append(row)
        for r in pending:
            below = state[r][2]
            for row in sorted(by_target[r], key=lambda x: x["b"]):
                if below + row["n"] > r:
                    state[r] = [row["lo"], row["hi"], below, row["n"]]
                    if row["lo"] == row["hi"]:
                        found[r] = row["lo"]
                    break
                below += row["n"]
    return found


def _selected_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> Column:
    """Exact interpolated quantiles of a column by distributed selection, as a
    literal array (NULLs when the column has no values)."""
    v = F.col(col).cast("double")
    present = v.isNotNull() & ~F.isnan(v)
    stats_row = df.agg(F.count_if(present).alias("n"), F.min(F.when(present, v)).alias("lo"),
                       F.max(F.when(present, v)).alias("hi")).first()
    n = stats_row["n"]
    if n == 0:
        return F.array(*[F.lit(None).cast("double") for _ in probs])
    positions = [p * (n - 1) for p in probs]
    ranks = sorted({int(math.floor(x)) for x in positions} | {int(math.ceil(x)) for x in positions})
    values = _select_ranks(df, col, ranks, stats_row["lo"], stats_row["hi"])
    out = []
    for pos in positions:
        lower, higher = math.floor(pos), math.ceil(pos)
        if lower == higher:
            out.append(values[lower])
        else:
            out.append((higher - pos) * values[lower] + (pos - lower) * values[higher])
    return F.array(*[F.lit(float(x)) for x in out])


def _quantile_agg(c: Column, probs: Sequence[float], method: str, accuracy: int) -> Column:
    p = F.array(*[F.lit(float(x)) for x in probs])
    if method == "exact":
        return F.percentile(c.cast("double"), p)
    if method == "approx":
        return F.percentile_approx(c.cast("double"), p, accuracy)
    raise ValueError(f"method must be 'exact', 'select' or 'approx', not {method!r}")


def quantile_arrays(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], method: str = "exact", accuracy: int = 1000
) -> dict[str, Column]:
    """One array-of-quantiles column per input column.

    ``exact`` interpolates linearly at position p * (n - 1): with Spark's
    ``percentile`` (one scalar subquery for all columns) when the type bounds
    the number of distinct values, else by distributed selection.
    ``select`` always uses selection; ``approx`` a fixed-size sketch whose
    rank error is at most n / ``accuracy``.
    """
    out: dict[str, Column] = {}
    in_agg = []
    for c in cols:
        if method == "select" or (method == "exact" and not bounded_domain(df.schema[c].dataType)):
            out[c] = _selected_quantiles(df, c, probs)
        else:
            in_agg.append(c)
    if in_agg:
        one = df.agg(*[_quantile_agg(F.col(c), probs, method, accuracy).alias(c) for c in in_agg])
        sub = one.select(F.struct(*[F.col(c) for c in in_agg])).scalar()
        for c in in_agg:
            out[c] = sub.getField(c)
    return out


def iqr_fences(
    df: DataFrame, cols: Sequence[str], k: float = 1.5, method: str = "exact", accuracy: int = 1000
) -> DataFrame:
    """(metric, q1, q3, iqr, lower_bound, upper_bound) per column.

    Each column skips only its own NULLs. ``exact`` interpolates linearly at
    position p * (n - 1) of the sorted values; ``approx`` returns observed
    values whose rank is within n / ``accuracy`` of the exact position.
    """
    qs = quantile_arrays(df, cols, (0.25, 0.75), method, accuracy)
    rows = df.sparkSession.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("metric"), qs[c].alias("q")) for c in cols]))
    )
    q1, q3 = F.col("q")[0], F.col("q")[1]
    iqr = q3 - q1
    return rows.select(
        "metric",
        q1.alias("q1"),
        q3.alias("q3"),
        iqr.alias("iqr"),
        (q1 - F.lit(k) * iqr).alias("lower_bound"),
        (q3 + F.lit(k) * iqr).alias("upper_bound"),
    )


def _fences(q: Column, k: float) -> tuple[Column, Column]:
    """Tukey fences from a [q1, q3] array, rounded so float error never flips
    a value that sits exactly on a fence."""
    q1, q3 = q[0], q[1]
    iqr = q3 - q1
    lo = F.round(q1 - F.lit(k) * iqr, FENCE_DIGITS)
    hi = F.round(q3 + F.lit(k) * iqr, FENCE_DIGITS)
    return lo, hi


def iqr_outliers(
    df: DataFrame, cols: Sequence[str], k: float = 1.5, method: str = "exact", accuracy: int = 1000
) -> DataFrame:
    """(metric, lower_bound, upper_bound, n_low, n_high): rows strictly beyond
    the fences on each side. NULLs count on neither side; nothing is removed."""
    qs = quantile_arrays(df, cols, (0.25, 0.75), method, accuracy)
    aggs, pairs = [], []
    for i, c in enumerate(cols):
        lo, hi = _fences(qs[c], k)
        v = F.col(c).cast("double")
        aggs += [F.count_if(v < lo).alias(f"_l{i}"), F.count_if(v > hi).alias(f"_h{i}")]
        pairs.append((c, lo, hi, i))
    one = df.agg(*aggs)
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("metric"),
                        lo.alias("lower_bound"),
                        hi.alias("upper_bound"),
                        F.col(f"_l{i}").alias("n_low"),
                        F.col(f"_h{i}").alias("n_high"),
                    )
                    for c, lo, hi, i in pairs
                ]
            )
        )
    )


def box_stats(df: DataFrame, cols: Sequence[str], k: float = 1.5, method: str = "exact") -> DataFrame:
    """(metric, whisker_lo, q1, median, q3, whisker_hi) per column.

    Whiskers are the most extreme observed values inside the Tukey fences.
    """
    qs = quantile_arrays(df, cols, (0.25, 0.5, 0.75), method)
    aggs, parts = [], []
    for i, c in enumerate(cols):
        q = qs[c]
        lo, hi = _fences(F.array(q[0], q[2]), k)
        v = F.col(c).cast("double")
        aggs += [F.min(F.when(v >= lo, v)).alias(f"_lo{i}"), F.max(F.when(v <= hi, v)).alias(f"_hi{i}")]
        parts.append((c, q, i))
    one = df.agg(*aggs)
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("metric"),
                        F.col(f"_lo{i}").alias("whisker_lo"),
                        q[0].alias("q1"),
                        q[1].alias("median"),
                        q[2].alias("q3"),
                        F.col(f"_hi{i}").alias("whisker_hi"),
                    )
                    for c, q, i in parts
                ]
            )
        )
    )


def box_outliers(df: DataFrame, cols: Sequence[str], k: float = 1.5, method: str = "exact") -> DataFrame:
    """(metric, value, n): each distinct value beyond the whiskers' fences and
    how many rows hold it."""
    qs = quantile_arrays(df, cols, (0.25, 0.75), method)
    long = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in cols])
        )
    )
    lo_of = F.lit(None).cast("double")
    hi_of = F.lit(None).cast("double")
    for c in reversed(cols):
        lo, hi = _fences(qs[c], k)
        lo_of = F.when(F.col("metric") == c, lo).otherwise(lo_of)
        hi_of = F.when(F.col("metric") == c, hi).otherwise(hi_of)
    return (
        long.where((F.col("value") < lo_of) | (F.col("value") > hi_of))
        .groupBy("metric", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def describe(df: DataFrame, cols: Sequence[str], places: int = 4) -> DataFrame:
    """(metric, min_val, avg_val, max_val, n) per column, rounded half away from
    zero; the mean is exact before rounding."""
    aggs = []
    for i, c in enumerate(cols):
        dt = _dtype(df, c)
        aggs += [
            F.round(F.min(c), places).cast("double").alias(f"_min{i}"),
            exact_mean_rounded(c, dt, places).alias(f"_avg{i}"),
            F.round(F.max(c), places).cast("double").alias(f"_max{i}"),
            F.count(c).alias(f"_n{i}"),
        ]
    one = df.agg(*aggs)
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("metric"),
                        F.col(f"_min{i}").alias("min_val"),
                        F.col(f"_avg{i}").alias("avg_val"),
                        F.col(f"_max{i}").alias("max_val"),
                        F.col(f"_n{i}").alias("n"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
    )


def class_share(df: DataFrame, col: str, count_col: str = "n", pct_col: str = "pct", places: int = 2) -> DataFrame:
    """Count and percentage of all rows per class, rounded half away from zero.

    The total comes from a window over the grouped rows, one per class.
    """
    grouped = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    total = F.sum(count_col).over(_whole())
    return grouped.select(col, count_col, ratio_rounded(F.col(count_col) * 100, total, places).alias(pct_col))


def class_balance(df: DataFrame, col: str, out_col: str = "proportion") -> DataFrame:
    """Unrounded share of each non-null class, largest first, ties by class."""
    grouped = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(_whole())
    return grouped.select(col, (F.col("_n") / total).alias(out_col)).orderBy(
        F.desc(out_col), F.asc_nulls_last(col)
    )


def _whole():
    """A window over all rows, used only on grouped tables of a few rows."""
    return Window.partitionBy()


def group_mean(
    df: DataFrame,
    by: str,
    measure: str,
    places: int | None = 4,
    order: str = "desc",
    out_col: str = "avg_burn_rate",
) -> DataFrame:
    """Mean of ``measure`` per value of ``by`` (NULL is a group).

    ``places`` rounds half away from zero after an exact mean (None keeps it
    unrounded). ``order`` is 'desc' (highest mean first, ties by group, NULL
    last) or 'level' (group order, NULL last).
    """
    dt = _dtype(df, measure)
    mean = exact_mean_rounded(measure, dt, places) if places is not None else exact_mean(measure, dt)
    grouped = df.groupBy(by).agg(mean.alias(out_col))
    if order == "desc":
        return grouped.orderBy(F.desc_nulls_last(out_col), F.asc_nulls_last(by))
    if order == "level":
        return grouped.orderBy(F.asc_nulls_last(by))
    raise ValueError(f"order must be 'desc' or 'level', not {order!r}")


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(col_a, col_b, r) for every ordered pair, diagonal included.

    Pearson correlation over rows where both columns are non-null; NULL when
    undefined (fewer than two rows or a constant side). One aggregate computes
    each unordered pair once.
    """
    aggs = {}
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            aggs[(i, j)] = safe_corr(F.col(b), F.col(a)).alias(f"_r{i}_{j}")
    one = df.agg(*aggs.values())
    structs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            key = (i, j) if i <= j else (j, i)
            structs.append(
                F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"_r{key[0]}_{key[1]}").alias("r"))
            )
    return one.select(F.inline(F.array(*structs)))


def histogram(spark: SparkSession, df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """(bin, bin_lo, bin_hi, n): equal-width bins over the observed range.

    Bins are 1-based, empty bins are kept, the last bin is closed (holds the
    maximum), and a constant column is widened by 0.5 on each side.
    """
    v = F.col(col).cast("double")
    rng = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).select(
        F.struct(
            F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
            F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
        )
    ).scalar()
    lo = rng.getField("lo")
    width = (rng.getField("hi") - lo) / F.lit(float(bins))
    bin_of = F.least(F.floor((v - lo) / width) + 1, F.lit(bins)).cast("int")
    binned = df.where(v.isNotNull()).select(bin_of.alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    # Both sides hold at most ``bins`` rows.
    joined = all_bins.join(F.broadcast(counts), "bin", "left")
    b = F.col("bin").cast("double")
    return joined.select(
        "bin",
        (lo + (b - 1) * width).alias("bin_lo"),
        (lo + b * width).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    ).orderBy("bin")


def linear_trend(df: DataFrame, x: str, y: str) -> DataFrame:
    """(slope, intercept, r, n): least-squares line of ``y`` on ``x`` over rows
    where both are present; NULL slope, intercept and r when undefined."""
    yc, xc = F.col(y).cast("double"), F.col(x).cast("double")
    slope = F.try_divide(F.regr_sxy(yc, xc), F.regr_sxx(yc, xc))
    return df.agg(
        slope.alias("slope"),
        (F.regr_avgy(yc, xc) - slope * F.regr_avgx(yc, xc)).alias("intercept"),
        safe_corr(yc, xc).alias("r"),
        F.regr_count(yc, xc).alias("n"),
    )


def trend_points(spark: SparkSession, fit: DataFrame, lo: float = 0.0, hi: float = 10.0, n: int = 100) -> DataFrame:
    """(point, x, y_hat): a fitted line at ``n`` evenly spaced x values, both
    ends included; ``fit`` is one row with ``slope`` and ``intercept``."""
    line = fit.select(F.struct("slope", "intercept")).scalar()
    p = F.col("id")
    x = F.lit(float(lo)) + F.lit(float(hi - lo)) * p.cast("double") / F.lit(float(n - 1))
    return spark.range(n).select(
        p.cast("int").alias("point"),
        x.alias("x"),
        (line.getField("slope") * x + line.getField("intercept")).alias("y_hat"),
    )
