"""Evaluation of scored rows: confusion counts, metrics, exact ROC AUC, exports.

Metrics come from four confusion counts computed in one aggregate. They are
unweighted, for class 1, rounded half away from zero from the exact ratios, and
0 when a denominator is 0.

The ROC AUC is exact (no binning): the rank-sum statistic over distinct scores.
Rows are first reduced to one row per distinct score with its positive and
negative counts; distinct scores are then split into quantile buckets, running
totals are taken over the small bucket table, and ranks are resolved within
buckets. No task ever holds more than one bucket of distinct scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlens.functions.numeric import ratio_rounded

_AUC_BUCKETS = 1024


def rows_where(condition: Column, count_col: str | None = None) -> Column:
    """Aggregate: how many rows meet ``condition``. With ``count_col`` each row stands
    for that many equal rows."""
    if count_col is None:
        return F.count_if(condition)
    return F.coalesce(F.sum(F.when(condition, F.col(count_col))), F.lit(0)).cast("long")


def confusion_counts(scored: DataFrame, actual: str, predicted: str, count_col: str | None = None) -> DataFrame:
    """One row: tn, fp, fn, tp."""
    a, p = F.col(actual), F.col(predicted)
    return scored.agg(
        rows_where((a == 0) & (p == 0), count_col).alias("tn"),
        rows_where((a == 0) & (p == 1), count_col).alias("fp"),
        rows_where((a == 1) & (p == 0), count_col).alias("fn"),
        rows_where((a == 1) & (p == 1), count_col).alias("tp"),
    )


def confusion_matrix(scored: DataFrame, actual: str, predicted: str) -> DataFrame:
    """(actual, predicted, n): four rows, 0 for an empty cell."""
    counts = confusion_counts(scored, actual, predicted)
    cells = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("n"))
                    for a, p, c in cells
                ]
            )
        )
    )


def _ratio_or_zero(num: Column, den: Column, places: int) -> Column:
    return F.coalesce(ratio_rounded(num, den, places), F.lit(0.0))


def metrics_from_counts(counts: DataFrame, places: int = 4) -> DataFrame:
    """accuracy, precision, recall, f1 from a (tn, fp, fn, tp) row."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return counts.select(
        _ratio_or_zero(tp + tn, tn + fp + fn + tp, places).alias("accuracy"),
        _ratio_or_zero(tp, tp + fp, places).alias("precision"),
        _ratio_or_zero(tp, tp + fn, places).alias("recall"),
        _ratio_or_zero(tp * 2, tp * 2 + fp + fn, places).alias("f1"),
    )


def classification_metrics(scored: DataFrame, actual: str, predicted: str, places: int = 4) -> DataFrame:
    """One row: accuracy, precision, recall and f1 for class 1."""
    return metrics_from_counts(confusion_counts(scored, actual, predicted), places)


def roc_auc_parts(scored: DataFrame, actual: str, score: str, count_col: str | None = None) -> DataFrame:
    """One row (num, den, n_pos, n_neg) with AUC = num / den exactly:
    num counts each positive-negative pair where the positive scores higher
    twice and each tie once; den = 2 * n_pos * n_neg."""
    a, s = F.col(actual), F.col(score).cast("double")
    per_score = scored.where(s.isNotNull() & a.isNotNull()).groupBy(s.alias("s")).agg(
        rows_where(a == 1, count_col).alias("pos"), rows_where(a == 0, count_col).alias("neg")
    )
    probs = [i / _AUC_BUCKETS for i in range(1, _AUC_BUCKETS)]
    # The bucket bounds are a fixed-size sketch result (_AUC_BUCKETS - 1 numbers).
    found = per_score.agg(F.percentile_approx("s", F.array(*[F.lit(p) for p in probs]), 10000)).first()[0]
    bounds = F.array(*[F.lit(float(b)) for b in sorted(set(found or []))]).cast("array<double>")
    bucketed = per_score.withColumn("bucket", F.size(F.filter(bounds, lambda b: b < F.col("s"))))
    bucket_totals = bucketed.groupBy("bucket").agg(F.sum("neg").alias("bneg"))
    # At most _AUC_BUCKETS rows: a running total over them is cheap.
    running = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_totals.select("bucket", F.coalesce(F.sum("bneg").over(running), F.lit(0)).alias("neg_before_bucket"))
    within = Window.partitionBy("bucket").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.withColumn("neg_before", F.coalesce(F.sum("neg").over(within), F.lit(0)))
    joined = ranked.join(F.broadcast(offsets), "bucket")
    dec = T.DecimalType(38, 0)
    below = (F.col("neg_before_bucket") + F.col("neg_before")).cast(dec)
    pair_credit = F.col("pos").cast(dec) * (below * 2 + F.col("neg").cast(dec))
    return joined.agg(
        F.sum(pair_credit).alias("num"),
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
    ).select(
        F.coalesce(F.col("num"), F.lit(0).cast(dec)).alias("num"),
        (F.col("n_pos").cast(dec) * F.col("n_neg").cast(dec) * 2).alias("den"),
        F.coalesce(F.col("n_pos"), F.lit(0)).alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).alias("n_neg"),
    )


def roc_auc(scored: DataFrame, actual: str, score: str, places: int | None = None, count_col: str | None = None) -> DataFrame:
    """One row ``roc_auc``: exact area under the ROC curve, ties counted as one
    half; NULL when either class is absent. ``places`` rounds half away from
    zero from the exact ratio. With ``count_col`` each row stands for that many."""
    parts = roc_auc_parts(scored, actual, score, count_col)
    den = F.col("den")
    if places is None:
        value = F.when(den > 0, F.col("num").cast("double") / den.cast("double"))
    else:
        value = F.when(den > 0, ratio_rounded(F.col("num"), den, places))
    return parts.select(value.alias("roc_auc"))


def flag_rate(scored: DataFrame, predicted: str, places: int = 1) -> DataFrame:
    """One row: n_flagged, n_scored and flagged_pct (NULL when nothing is scored)."""
    counts = scored.agg(F.count_if(F.col(predicted) == 1).alias("n_flagged"), F.count(F.lit(1)).alias("n_scored"))
    return counts.select(
        "n_flagged", "n_scored", ratio_rounded(F.col("n_flagged") * 100, F.col("n_scored"), places).alias("flagged_pct")
    )


def prediction_table(
    scored: DataFrame, id_col: str, actual: str, predicted: str, probability: str
) -> DataFrame:
    """(employee_id, actual_risk, predicted_risk, burnout_probability) per scored row."""
    return scored.select(
        F.col(id_col).alias("employee_id"),
        F.col(actual).cast("int").alias("actual_risk"),
        F.col(predicted).cast("int").alias("predicted_risk"),
        F.col(probability).cast("double").alias("burnout_probability"),
    )


def watchlist(
    scored: DataFrame,
    record_cols: Sequence[str],
    actual: str,
    predicted: str,
    probability: str,
    id_col: str = "employee_id",
    extra_order: Sequence[Column] = (),
) -> DataFrame:
    """Rows predicted positive, most probable first (ties by id, NULL last),
    with their own record columns and the three score columns. No limit."""
    rows = scored.where(F.col(predicted) == 1).select(
        *record_cols,
        F.col(actual).cast("int").alias("actual_risk"),
        F.col(predicted).cast("int").alias("predicted_risk"),
        F.col(probability).cast("double").alias("burnout_probability"),
    )
    # A per-row tiebreak lets the sort's range partitioning split rows that
    # tie on every stated key (one id with equal scores) across tasks.
    cols = rows.columns
    return (
        rows.withColumn("_tiebreak", F.monotonically_increasing_id())
        .orderBy(F.desc("burnout_probability"), F.asc_nulls_last(id_col), *extra_order, "_tiebreak")
        .select(*cols)
    )


def threshold_sweep(scored: DataFrame, actual: str, probability: str, thresholds, places: int = 4) -> DataFrame:
    """(threshold, n_flagged, flagged_pct, precision, recall) when rows are
    flagged at probability > threshold, for every threshold in one scan."""
    a, p = F.col(actual), F.col(probability)
    aggs = [F.count(F.lit(1)).alias("_n"), F.count_if(a == 1).alias("_pos")]
    for i, t in enumerate(thresholds):
        aggs += [F.count_if(p > F.lit(float(t))).alias(f"_f{i}"), F.count_if((p > F.lit(float(t))) & (a == 1)).alias(f"_tp{i}")]
    one = scored.agg(*aggs)
    rows = [
        F.struct(
            F.lit(float(t)).alias("threshold"),
            F.col(f"_f{i}").alias("n_flagged"),
            ratio_rounded(F.col(f"_f{i}") * 100, F.col("_n"), 1).alias("flagged_pct"),
            _ratio_or_zero(F.col(f"_tp{i}"), F.col(f"_f{i}"), places).alias("precision"),
            _ratio_or_zero(F.col(f"_tp{i}"), F.col("_pos"), places).alias("recall"),
        )
        for i, t in enumerate(thresholds)
    ]
    return one.select(F.inline(F.array(*rows)))
