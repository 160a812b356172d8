"""Forecast of the next survey response: how likely it is to be High Risk."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.functions.labels import as_decimal_literal
from emberlens.operators import models
from emberlens.operators.submissions import dedupe_deliveries, latest_per_key
from emberlens.operators.timelines import with_previous
from emberlens.schemas import PLACEHOLDER_ID, RISK_CUTOFF
from emberlens.session import new_run_dir
from emberlens.sources import sinks
from emberlens.sources.tables import read_submissions

AS_OF = datetime(2026, 10, 1, tzinfo=timezone.utc)
SCORES = ("burn_rate", "mental_fatigue_score", "resource_allocation")
INPUTS = (*SCORES, "designation", "high", "no_burn_rate")


def _with_inputs(responses: DataFrame) -> DataFrame:
    """Adds a struct of the model inputs of every response. A missing score is taken
    from the employee's response before, else from the mean of all."""
    earlier = with_previous(responses, "employee_id", "submitted_at", ["submission_id"], F.struct(*SCORES, "designation"), "earlier")
    means = responses.agg(*[F.coalesce(F.avg(c), F.lit(0)).cast("double").alias(c) for c in (*SCORES, "designation")]).first()
    known = {c: F.coalesce(F.col(c), F.col(f"earlier.{c}")).cast("double") for c in means.asDict()}
    inputs = [F.coalesce(value, F.lit(means[c])).alias(c) for c, value in known.items()]
    high = F.coalesce((known["burn_rate"] >= float(RISK_CUTOFF)).cast("double"), F.lit(0.0)).alias("high")
    return earlier.withColumn("inputs", F.struct(*inputs, high, F.col("burn_rate").isNull().cast("double").alias("no_burn_rate"))).drop("earlier")


def next_response_risk_forecast(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, out_dir: str | None = None) -> DataFrame:
    """For every employee surveyed before ``as_of``: the chance that the next response is
    High Risk, and what that response turned out to be, where there is one.

    A logistic regression learns from pairs of responses in a row of one employee, both
    before ``as_of``; nothing later enters the forecast. Repeated deliveries count once.
    The placeholder id stands for many people and is left out.
    """
    out_dir = out_dir or new_run_dir(spark, "next_response_risk_forecast")
    responses = dedupe_deliveries(read_submissions(spark, data_dir).where(F.col("employee_id") != PLACEHOLDER_ID), "submission_id")
    responses = responses.select("employee_id", "submitted_at", "submission_id", *SCORES, "designation")
    sinks.replace_table(_with_inputs(responses.where(F.col("submitted_at") < F.lit(as_of))), f"{out_dir}/known_responses")
    known = spark.read.parquet(f"{out_dir}/known_responses")
    label = (F.col("burn_rate") >= as_decimal_literal(RISK_CUTOFF)).cast("int")

    pairs = with_previous(known, "employee_id", "submitted_at", ["submission_id"], F.col("inputs"), "before").where("before is not null and burn_rate is not null")
    train = pairs.select("before.*", label.alias("label"), F.lit(1.0).alias("weight"))
    latest = latest_per_key(known, "employee_id", ["submitted_at", "submission_id"]).select("employee_id", "submitted_at", F.col("burn_rate").alias("last_burn_rate"), "inputs.*")
    if train.select("label").distinct().count() == 2:
        model = models.fit_logistic(models.assemble(models.collapse_weighted(train, INPUTS, "label", "weight"), INPUTS), "label", "weight")
        scored = models.score(model, models.assemble(latest, INPUTS), "burnout_probability")
    else:
        # Without both outcomes to learn from, everyone gets the share of High Risk responses so far.
        scored = latest.withColumn("burnout_probability", F.lit(float(known.agg(F.coalesce(F.avg(label), F.lit(0.0))).first()[0])))

    after = responses.where((F.col("submitted_at") >= F.lit(as_of)) & F.col("burn_rate").isNotNull())
    following = after.groupBy("employee_id").agg(F.min(F.struct("submitted_at", "submission_id", label.alias("actual_risk"))).alias("next"))
    return scored.join(following, "employee_id", "left").select(
        "employee_id", "submitted_at", F.col("last_burn_rate").alias("burn_rate"), "burnout_probability",
        F.col("next.submitted_at").alias("next_submitted_at"), F.col("next.actual_risk").alias("actual_risk"),
    )
