"""What moves burnout: the effect of each driver with the others held constant, and
how burn rates change when an employee's workload does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.functions.labels import threshold_label
from emberlens.functions.numeric import ratio_rounded
from emberlens.operators import repair
from emberlens.operators.regression import least_squares
from emberlens.operators.submissions import dedupe_deliveries
from emberlens.operators.timelines import with_previous
from emberlens.plans.prepare import clean_rows
from emberlens.plans.sqlparts import round_ratio
from emberlens.schemas import CATEGORICALS, FEATURES, HIGH_RISK, LOW_RISK, PLACEHOLDER_ID, RISK_CUTOFF
from emberlens.sources.tables import read_submissions


def burn_rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient and standard error of every driver of the burn rate.

    Ordinary least squares over the clean rows, drivers unscaled. Categories are read
    as their repaired labels and coded 0 and 1 in alphabetical order; rows with a
    category beyond repair or without a designation are left out.
    """
    rows = clean_rows(spark, data_dir)
    codes = {c: F.when(repair.repaired_label(c) == min(repair.LABELS[c]), 0).when(repair.repaired_label(c) == max(repair.LABELS[c]), 1) for c in CATEGORICALS}
    return least_squares(rows.withColumns(codes).dropna(subset=[c for _, c in FEATURES]), "burn_rate", dict(FEATURES))


def workload_relief_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How burn rates move from one response of an employee to the next when the
    workload was lowered, unchanged or raised in between, by the risk before.

    Repeated deliveries count once; the placeholder id stands for many people, so its
    responses are left out, as are those without an id, workload or burn rate.
    """
    known = F.col("employee_id").isNotNull() & (F.col("employee_id") != PLACEHOLDER_ID) & F.col("resource_allocation").isNotNull() & F.col("burn_rate").isNotNull()
    responses = dedupe_deliveries(read_submissions(spark, data_dir).where(known), "submission_id")
    responses = responses.select("employee_id", "submitted_at", "submission_id", "resource_allocation", "burn_rate")
    steps = with_previous(responses, "employee_id", "submitted_at", ["submission_id"], F.struct("resource_allocation", "burn_rate"), "before").where("before is not null")
    workload = F.when(F.col("resource_allocation") < F.col("before.resource_allocation"), "lowered").when(F.col("resource_allocation") > F.col("before.resource_allocation"), "raised").otherwise("unchanged")
    steps = steps.select("employee_id", "burn_rate", threshold_label("before.burn_rate", RISK_CUTOFF, HIGH_RISK, LOW_RISK).alias("risk_before"), workload.alias("workload"), (F.col("burn_rate") - F.col("before.burn_rate")).alias("change"))
    # Counted per employee first, so that employees are distinct without a second shuffle of all steps.
    each = steps.groupBy("risk_before", "workload", "employee_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("burn_rate") >= F.lit(RISK_CUTOFF)).alias("high"), F.sum((F.col("change") * 100).cast("long")).alias("hundredths")
    )
    return each.groupBy("risk_before", "workload").agg(
        F.sum("n").alias("n_compared"), F.count(F.lit(1)).alias("n_employees"), F.sum("high").alias("n_high_risk_after"),
        ratio_rounded(F.sum("hundredths"), F.sum("n") * 100, 4).alias("avg_burn_change"),
    )


WORKLOAD_RELIEF_EFFECT_SQL = f"""
WITH steps AS (
  SELECT employee_id, burn_rate, resource_allocation, lag(burn_rate) OVER w AS burn_before, lag(resource_allocation) OVER w AS load_before
  FROM (SELECT DISTINCT * FROM burnout_submissions)
  WHERE employee_id <> 'EMP000000000' AND resource_allocation IS NOT NULL AND burn_rate IS NOT NULL
  WINDOW w AS (PARTITION BY employee_id ORDER BY submitted_at, submission_id)
)
SELECT CASE WHEN burn_before >= 0.70 THEN 'High Risk' ELSE 'Low Risk' END AS risk_before,
       CASE WHEN resource_allocation < load_before THEN 'lowered' WHEN resource_allocation > load_before THEN 'raised' ELSE 'unchanged' END AS workload,
       count(*) AS n_compared, count(DISTINCT employee_id) AS n_employees, count(*) FILTER (WHERE burn_rate >= 0.70) AS n_high_risk_after,
       {round_ratio('sum(burn_rate - burn_before) * 100', 'count(*) * 100', 4)} AS avg_burn_change
FROM steps WHERE burn_before IS NOT NULL GROUP BY 1, 2
"""
