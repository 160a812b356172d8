"""Survey responses: current records, the upsert into the employee table,
repeated deliveries and monthly burnout indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.operators import submissions as ops
from emberlens.operators.bounds import counts_beyond
from emberlens.plans.sqlparts import exact_mean
from emberlens.schemas import PLACEHOLDER_ID
from emberlens.session import new_run_dir
from emberlens.sources import sinks
from emberlens.sources.tables import read_raw, read_submissions

RECORD_COLUMNS = (
    "date_of_joining", "gender", "company_type", "wfh_setup_available", "designation",
    "resource_allocation", "mental_fatigue_score", "burn_rate",
)


def latest_submission_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's current record: the latest response wins."""
    return ops.latest_submission_per_employee(read_submissions(spark, data_dir))


LATEST_SUBMISSION_PER_EMPLOYEE_SQL = """
SELECT employee_id, submission_id, submitted_at, date_of_joining, gender, company_type,
       wfh_setup_available, designation, resource_allocation, mental_fatigue_score, burn_rate
FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY submitted_at DESC, submission_id DESC) AS rn
  FROM burnout_submissions WHERE employee_id IS NOT NULL
) WHERE rn = 1
"""


def latest_response_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each surveyed employee stands in the workforce: how many rows of the employee
    table have a lower and a higher burn rate than the employee's latest response.
    Both counts are NULL where that response has no burn rate."""
    latest = latest_submission_per_employee(spark, data_dir).select("employee_id", "submission_id", "burn_rate")
    counts = counts_beyond(read_raw(spark, data_dir), "burn_rate", latest, "burn_rate")
    return latest.join(counts, F.col("burn_rate") == F.col("bound"), "left").select(
        "employee_id", "submission_id", "burn_rate", F.col("n_below").alias("n_lower"), F.col("n_above").alias("n_higher")
    )


LATEST_RESPONSE_STANDING_SQL = f"""
WITH latest AS ({LATEST_SUBMISSION_PER_EMPLOYEE_SQL}),
counts AS (
  SELECT b.burn_rate, count_if(r.burn_rate < b.burn_rate) AS n_lower, count_if(r.burn_rate > b.burn_rate) AS n_higher
  FROM (SELECT DISTINCT burn_rate FROM latest WHERE burn_rate IS NOT NULL) b CROSS JOIN burnout_raw r
  GROUP BY b.burn_rate
)
SELECT l.employee_id, l.submission_id, l.burn_rate, c.n_lower::BIGINT AS n_lower, c.n_higher::BIGINT AS n_higher
FROM latest l LEFT JOIN counts c ON l.burn_rate = c.burn_rate
"""


def merge_submissions_into_raw(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Upserts the latest response per employee into the employee table.

    The employee table lives at ``table_path``; where there is none yet, the data
    folder's raw table is merged. The merged table is complete before it takes the old
    one's place, and running the merge again with the same responses changes nothing.
    """
    if table_path is None:
        table_path = f"{new_run_dir(spark, 'merge_submissions_into_raw')}/burnout_raw"
    table = spark.read.parquet(table_path) if sinks.path_exists(spark, table_path) else read_raw(spark, data_dir)
    # Written before the join: adaptive execution can't split a hot id above an aggregate.
    latest_path = f"{new_run_dir(spark, 'latest_submissions')}/latest"
    sinks.replace_table(ops.latest_submission_per_employee(read_submissions(spark, data_dir)), latest_path)
    latest = spark.read.parquet(latest_path)
    sinks.switch_table(ops.upsert_latest(table, latest.select("employee_id", *RECORD_COLUMNS), "employee_id"), table_path)
    return spark.read.parquet(table_path)


MERGE_SUBMISSIONS_INTO_RAW_SQL = f"""
WITH latest AS ({LATEST_SUBMISSION_PER_EMPLOYEE_SQL})
SELECT r.* FROM burnout_raw r
WHERE r.employee_id IS NULL OR r.employee_id NOT IN (SELECT employee_id FROM latest)
UNION ALL
SELECT employee_id, date_of_joining, gender, company_type, wfh_setup_available, designation,
       resource_allocation, mental_fatigue_score, burn_rate FROM latest
"""


def duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses delivered more than once, with the number of copies."""
    return ops.duplicate_deliveries(read_submissions(spark, data_dir), "submission_id", ["employee_id", "submitted_at"])


DUPLICATE_SUBMISSIONS_SQL = """
SELECT submission_id, max(employee_id) AS employee_id, max(submitted_at) AS submitted_at, count(*) AS n_copies
FROM burnout_submissions GROUP BY submission_id HAVING count(*) > 1
"""


def monthly_burnout_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month of response: responses, scored responses, mean burn rate
    and high-risk share; repeated deliveries count once."""
    responses = ops.dedupe_deliveries(read_submissions(spark, data_dir), "submission_id")
    return ops.monthly_kpis(responses)


MONTHLY_BURNOUT_KPIS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM burnout_submissions)
SELECT date_trunc('month', timezone('UTC', submitted_at))::DATE AS month,
       count(*) AS n_responses, count(burn_rate) AS n_scored,
       {exact_mean('burn_rate', 2)} AS avg_burn_rate,
       count(*) FILTER (WHERE burn_rate >= 0.70) AS n_high_risk,
       CASE WHEN count(burn_rate) > 0
            THEN 100.0 * count(*) FILTER (WHERE burn_rate >= 0.70) / count(burn_rate) END AS high_risk_pct
FROM d GROUP BY 1 ORDER BY 1
"""


def submission_risk_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, how many surveyed employees moved between low and high risk.
    The placeholder id stands for many people, so its responses are left out."""
    known = read_submissions(spark, data_dir).where((F.col("employee_id") != PLACEHOLDER_ID) & F.col("burn_rate").isNotNull())
    return ops.risk_transitions(ops.dedupe_deliveries(known, "submission_id"))


SUBMISSION_RISK_TRANSITIONS_SQL = """
WITH steps AS (
  SELECT employee_id, date_trunc('month', timezone('UTC', submitted_at))::DATE AS month, burn_rate >= 0.70 AS high,
         lag(burn_rate >= 0.70) OVER (PARTITION BY employee_id ORDER BY submitted_at, submission_id) AS was_high
  FROM (SELECT DISTINCT * FROM burnout_submissions)
  WHERE employee_id <> 'EMP000000000' AND burn_rate IS NOT NULL
)
SELECT month, count(*) AS n_compared, count(*) FILTER (WHERE high AND NOT was_high) AS n_to_high,
       count(*) FILTER (WHERE was_high AND NOT high) AS n_to_low, count(DISTINCT employee_id) AS n_employees,
       count(DISTINCT employee_id) FILTER (WHERE high <> was_high) AS n_employees_moved
FROM steps WHERE was_high IS NOT NULL GROUP BY month ORDER BY month
"""
