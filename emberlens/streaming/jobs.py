"""The streaming jobs, and runs of them that process all available input.

Each ``start_*`` function returns a configured ``DataStreamWriter`` so callers
choose the trigger (continuous micro-batches in production, available-now for
catch-up runs). Each job function of (spark, data_dir) runs its stream over
everything present, stops, and returns the current result table; calling it
again with the same ``out_dir`` resumes from the checkpoint.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from emberlens.functions.labels import as_decimal_literal
from emberlens.functions.numeric import ratio_rounded
from emberlens.operators import cleaning
from emberlens.operators.submissions import utc_month
from emberlens.schemas import MEASURES, RAW_COLUMNS, RISK_CUTOFF, SUBMISSION_SCHEMA
from emberlens.session import new_run_dir
from emberlens.sources import csv_lines, sinks
from emberlens.sources.tables import CSV_LINES_TABLE, RAW_TABLE, SUBMISSIONS_TABLE, stream_table
from emberlens.streaming.sinks import MergeLatest, current_rows, keep_batches, run_available


_SUBMISSION_DDL = (
    "employee_id string, submission_id bigint, submitted_at timestamp, date_of_joining date, gender string, "
    "company_type string, wfh_setup_available string, designation int, resource_allocation decimal(3,1), "
    "mental_fatigue_score decimal(3,1), burn_rate decimal(3,2)"
)


def _dirs(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return (out_dir or new_run_dir(spark, job)).rstrip("/")


# ----------------------------------------------------------------- clean table

def start_clean_table(spark: SparkSession, data_dir: str, target: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, cutoff=RISK_CUTOFF) -> DataStreamWriter:
    """Appends the clean rows of arriving raw rows to the clean table through
    the exactly-once file sink."""
    raw = stream_table(spark, data_dir, RAW_TABLE, max_files_per_trigger)
    return (
        cleaning.clean_table(raw, cutoff)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


def stream_clean_table(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Builds the clean table incrementally from the raw table read as a stream."""
    base = _dirs(spark, "stream_clean_table", out_dir)
    run_available(start_clean_table(spark, data_dir, f"{base}/clean_table", f"{base}/checkpoint", max_files_per_trigger))
    return spark.read.parquet(f"{base}/clean_table")


# --------------------------------------------------------------- null profile

def start_null_profile(spark: SparkSession, data_dir: str, updates: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """Running NULL counts per raw column (one state row)."""
    raw = stream_table(spark, data_dir, RAW_TABLE, max_files_per_trigger)
    counts = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in RAW_COLUMNS])
    long = counts.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_missing")) for c in RAW_COLUMNS]))
    )
    return long.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(keep_batches(updates))


def stream_null_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps the raw table's per-column NULL counts current."""
    base = _dirs(spark, "stream_null_profile", out_dir)
    updates = f"{base}/null_counts"
    run_available(start_null_profile(spark, data_dir, updates, f"{base}/checkpoint", max_files_per_trigger))
    return current_rows(spark, updates, ["column_name"], "column_name string, n_missing long")


# ---------------------------------------------------------------- risk counts

def start_risk_counts(spark: SparkSession, data_dir: str, updates: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, cutoff=RISK_CUTOFF) -> DataStreamWriter:
    """Running headcount per risk class of the clean rows."""
    raw = stream_table(spark, data_dir, RAW_TABLE, max_files_per_trigger)
    counts = cleaning.clean_table(raw, cutoff).groupBy("risk").agg(F.count(F.lit(1)).alias("employee_count"))
    return counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(keep_batches(updates))


def stream_risk_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps the High/Low Risk headcount and percentage current."""
    base = _dirs(spark, "stream_risk_counts", out_dir)
    updates = f"{base}/risk_counts"
    run_available(start_risk_counts(spark, data_dir, updates, f"{base}/checkpoint", max_files_per_trigger))
    current = current_rows(spark, updates, ["risk"], "risk string, employee_count long")
    total = F.sum("employee_count").over(Window.partitionBy())
    return current.select("risk", "employee_count", ratio_rounded(F.col("employee_count") * 100, total, 2).alias("pct"))


# -------------------------------------------------------- duplicate employee ids

def start_id_counts(spark: SparkSession, data_dir: str, updates: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """Running row count per exact employee id (NULL ids as one key); the
    counts live in the checkpointed state store."""
    raw = stream_table(spark, data_dir, RAW_TABLE, max_files_per_trigger)
    counts = raw.groupBy("employee_id").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(keep_batches(updates))


def stream_duplicate_employee_ids(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Ids seen in more than one raw row so far, however far apart they arrive."""
    base = _dirs(spark, "stream_duplicate_employee_ids", out_dir)
    updates = f"{base}/id_counts"
    run_available(start_id_counts(spark, data_dir, updates, f"{base}/checkpoint", max_files_per_trigger))
    current = current_rows(spark, updates, ["employee_id"], "employee_id string, cnt long")
    return current.where(F.col("cnt") > 1)


# ------------------------------------------------------------- monthly KPIs

def start_monthly_kpis(spark: SparkSession, data_dir: str, updates: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, cutoff=RISK_CUTOFF,
                       dedupe_horizon: str | None = None) -> DataStreamWriter:
    """Running monthly sums of the survey responses.

    A repeated delivery of a submission id counts once: seen ids are kept in
    state. By default they are kept for good, which is exact for any delay
    between copies; ``dedupe_horizon`` (such as '90 days') bounds that state
    when the source guarantees copies arrive within that event-time window.
    No watermark limits the months, so a late response always counts in its
    own month.
    """
    responses = stream_table(spark, data_dir, SUBMISSIONS_TABLE, max_files_per_trigger)
    if dedupe_horizon:
        unique = responses.withWatermark("submitted_at", dedupe_horizon).dropDuplicatesWithinWatermark(["submission_id"])
    else:
        unique = responses.dropDuplicates(["submission_id"])
    rate = F.col("burn_rate")
    scale = SUBMISSION_SCHEMA["burn_rate"].dataType.scale
    sums = unique.groupBy(utc_month("submitted_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count(rate).alias("n_scored"),
        F.sum((rate * F.lit(10**scale)).cast("decimal(38,0)")).alias("rate_units"),
        F.count_if(rate >= as_decimal_literal(cutoff)).alias("n_high_risk"),
    )
    return sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(keep_batches(updates))


def stream_monthly_burnout_kpis(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps the monthly burnout indicators current from the response stream."""
    base = _dirs(spark, "stream_monthly_burnout_kpis", out_dir)
    updates = f"{base}/monthly_sums"
    run_available(start_monthly_kpis(spark, data_dir, updates, f"{base}/checkpoint", max_files_per_trigger))
    current = current_rows(
        spark, updates, ["month"],
        "month date, n_responses long, n_scored long, rate_units decimal(38,0), n_high_risk long",
    )
    scale = SUBMISSION_SCHEMA["burn_rate"].dataType.scale
    avg = F.when(
        F.col("n_scored") > 0,
        F.col("rate_units").cast("double") / (F.col("n_scored").cast("double") * F.lit(float(10**scale))),
    )
    pct = F.when(F.col("n_scored") > 0, F.col("n_high_risk") * 100.0 / F.col("n_scored"))
    return current.select(
        "month", "n_responses", "n_scored", avg.alias("avg_burn_rate"), "n_high_risk", pct.alias("high_risk_pct")
    ).orderBy("month")


# ------------------------------------------------------------ current records

def start_submission_upsert(spark: SparkSession, data_dir: str, target: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """Merges each batch of responses into the table at ``target``, which holds every
    employee's latest response (by submission time, then id) after every batch."""
    responses = stream_table(spark, data_dir, SUBMISSIONS_TABLE, max_files_per_trigger)
    return responses.writeStream.option("checkpointLocation", checkpoint).foreachBatch(MergeLatest(target))


def stream_submission_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps one current record per employee from the response stream."""
    base = _dirs(spark, "stream_submission_upsert", out_dir)
    target = f"{base}/current_records"
    run_available(start_submission_upsert(spark, data_dir, target, f"{base}/checkpoint", max_files_per_trigger))
    return spark.read.parquet(target) if sinks.path_exists(spark, target) else spark.createDataFrame([], _SUBMISSION_DDL)


# ----------------------------------------------------------------- CSV lines

class _LoadLines:
    """``foreachBatch`` step: parse a batch of lines and write accepted rows,
    the quarantine and the raw-table append, each replaced per batch id."""

    def __init__(self, base: str):
        self.base = base

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = csv_lines.parse_csv_lines(batch).persist()
        try:
            sinks.write_batch(csv_lines.accepted_rows(parsed), f"{self.base}/accepted", batch_id)
            sinks.write_batch(csv_lines.quarantined_lines(parsed), f"{self.base}/quarantine", batch_id)
            sinks.write_batch(csv_lines.accepted_rows(parsed).select(*RAW_COLUMNS), f"{self.base}/burnout_raw", batch_id)
        finally:
            parsed.unpersist()


def start_load_csv_lines(spark: SparkSession, data_dir: str, base: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """Parses arriving lines batch by batch; no state, so late or re-delivered
    files load like any other."""
    lines = stream_table(spark, data_dir, CSV_LINES_TABLE, max_files_per_trigger)
    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_LoadLines(base))


def stream_load_csv_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Loads delivered CSV lines incrementally; returns the accepted rows."""
    base = _dirs(spark, "stream_load_csv_lines", out_dir)
    run_available(start_load_csv_lines(spark, data_dir, base, f"{base}/checkpoint", max_files_per_trigger))
    accepted = f"{base}/accepted"
    if not sinks.path_exists(spark, accepted):
        return spark.createDataFrame([], csv_lines.ACCEPTED_SCHEMA)
    return spark.read.parquet(accepted).drop("batch_id")
