"""Scoring people outside the training table with the models trained on it: survey
responses, the model's performance over time, and what would help those at risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.functions.labels import as_decimal_literal
from emberlens.operators import features, models
from emberlens.operators.submissions import dedupe_deliveries, latest_submission_per_employee, utc_month
from emberlens.plans.modeling import COLUMN_OF, FEATURE_SOURCES, INPUTS, PREDICTED, PROBABILITY, TrainedModels, train_models
from emberlens.plans.prepare import clean_rows
from emberlens.schemas import CATEGORICALS, RISK_CUTOFF
from emberlens.session import new_run_dir
from emberlens.sources import csv_files, sinks
from emberlens.sources.tables import read_submissions

FOREST = "Random Forest"


def _coded(spark: SparkSession, data_dir: str, trained: TrainedModels) -> Column:
    """Whether training gave a code to the value of every category, NULL included."""
    known: dict = {c: [] for c in CATEGORICALS}
    for column, value, _ in features.category_codes(spark, clean_rows(spark, data_dir), trained.encoder).collect():
        known[column].append(value)
    out = F.lit(True)
    for c, values in known.items():
        stored = F.coalesce(F.col(c).isin([v for v in values if v is not None]), F.lit(None in values))
        out = out & stored
    return out


def score_rows(spark: SparkSession, data_dir: str, rows: DataFrame, trained: TrainedModels) -> DataFrame:
    """Adds the forest's probability of High Risk and its prediction to rows with the
    record columns. Both are NULL where an input is missing or a category has a value
    that training never saw."""
    usable = _coded(spark, data_dir, trained)
    for _, source in FEATURE_SOURCES:
        usable = usable & (F.col(source).isNotNull() if source not in CATEGORICALS else F.lit(True))
    inputs = features.feature_columns(rows.select(*INPUTS).distinct().withColumn("_usable", usable), trained.encoder, FEATURE_SOURCES)
    inputs = inputs.fillna(0.0, subset=trained.columns)
    scored = models.score(trained.model(FOREST), models.assemble(inputs, trained.columns), PROBABILITY, PREDICTED)
    scores = scored.select(*INPUTS, *[F.when(F.col("_usable"), F.col(c)).alias(c) for c in (PREDICTED, PROBABILITY)])
    return models.with_scores(rows, sinks.stored(scores, "input_scores"), INPUTS)


def score_latest_submissions(spark: SparkSession, data_dir: str, out_dir: str | None = None, trained: TrainedModels | None = None) -> DataFrame:
    """Early warning: the forest's score of every surveyed employee's latest response,
    also where the burn rate is unknown. Written as CSV with a header."""
    out_dir = out_dir or new_run_dir(spark, "score_latest_submissions")
    latest = latest_submission_per_employee(read_submissions(spark, data_dir))
    scored = score_rows(spark, data_dir, latest, trained or train_models(spark, data_dir))
    actual = F.when(F.col("burn_rate").isNotNull(), (F.col("burn_rate") >= as_decimal_literal(RISK_CUTOFF)).cast("int"))
    rows = scored.select("employee_id", "submission_id", "submitted_at", "burn_rate", actual.alias("actual_risk"), PREDICTED, PROBABILITY)
    csv_files.write_csv(rows, f"{out_dir}/scores_csv")
    return rows


def monthly_model_performance(spark: SparkSession, data_dir: str, trained: TrainedModels | None = None) -> DataFrame:
    """Accuracy, precision and recall of the forest on the survey responses of each
    month (UTC). Repeated deliveries count once; responses without a score or a burn
    rate are left out."""
    responses = dedupe_deliveries(read_submissions(spark, data_dir).where("burn_rate is not null"), "submission_id")
    scored = score_rows(spark, data_dir, responses, trained or train_models(spark, data_dir)).where(F.col(PROBABILITY).isNotNull())
    high, flagged = F.col("burn_rate") >= as_decimal_literal(RISK_CUTOFF), F.col(PREDICTED) == 1
    counts = scored.groupBy(utc_month("submitted_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_scored"), F.count_if(high).alias("n_high_risk"), F.count_if(flagged).alias("n_flagged"), F.count_if(high & flagged).alias("n_hit")
    )
    share = lambda part, whole: F.coalesce(F.expr(f"try_divide(cast({part} as double), {whole})"), F.lit(0.0))
    return counts.select(
        "*", share("n_scored - n_flagged - n_high_risk + 2 * n_hit", "n_scored").alias("accuracy"),
        share("n_hit", "n_flagged").alias("precision"), share("n_hit", "n_high_risk").alias("recall"),
    ).orderBy("month")


def watchlist_what_if(spark: SparkSession, data_dir: str, trained: TrainedModels | None = None) -> DataFrame:
    """For everyone on the watchlist: the forest's probability with a normal workload,
    with less fatigue and with remote work, each change by itself.

    Normal is the median of the clean rows at low risk; values at or below it stay.
    ``best_change`` names the change with the lowest probability, if any lowers it.
    """
    trained = trained or train_models(spark, data_dir)
    usual = clean_rows(spark, data_dir).where(F.col("burn_rate") < as_decimal_literal(RISK_CUTOFF)).agg(F.median("resource_allocation"), F.median("mental_fatigue_score")).first()
    load, fatigue, remote = (COLUMN_OF[n] for n in ("ResourceAllocation", "MentalFatigueScore", "WFH_Setup"))
    setups = trained.encoder.labelsArray[CATEGORICALS.index("wfh_setup_available")]
    changes = {
        "p_workload": (load, F.least(F.col(load), F.lit(usual[0]))),
        "p_fatigue": (fatigue, F.least(F.col(fatigue), F.lit(usual[1]))),
        "p_remote": (remote, F.lit(float(setups.index("Yes"))) if "Yes" in setups else None),
    }
    listed = trained.test_scores(FOREST).where(F.col(PREDICTED) == 1)
    rows = features.feature_columns(listed, trained.encoder, FEATURE_SOURCES)
    for name, (column, value) in changes.items():
        if value is None:
            rows = rows.withColumn(name, F.lit(None).cast("double"))
            continue
        changed = rows.withColumn("_own", F.col(column)).withColumn(column, value)
        scored = models.score(trained.model(FOREST), models.assemble(changed, trained.columns), name, "_flag")
        rows = scored.withColumn(column, F.col("_own")).drop("_own", "_flag", "features")
    lowest = F.least(*[F.col(c) for c in changes])
    best = F.when(lowest < F.col(PROBABILITY), F.coalesce(*[F.when(F.col(c) == lowest, c.removeprefix("p_")) for c in changes]))
    return rows.select("employee_id", "resource_allocation", "mental_fatigue_score", "wfh_setup_available", PROBABILITY, *changes, best.alias("best_change"))
