"""Raw table to clean analytical table, its export, and the pre-model checks.

The clean table keeps the complete cases on the three measures, adds the month
name of the joining date and the risk class, and is written to a table folder
(replacing any earlier version) and exported as CSV for downstream tools.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.operators import cleaning, quality
from emberlens.schemas import CLEAN_SCHEMA, MEASURES, RISK_CUTOFF
from emberlens.session import new_run_dir
from emberlens.sources import csv_files, sinks
from emberlens.sources.tables import read_raw


def clean_rows(spark: SparkSession, data_dir: str, cutoff: float | str | Decimal = RISK_CUTOFF) -> DataFrame:
    """The clean rows of the raw table (lazy; nothing written)."""
    return cleaning.clean_table(read_raw(spark, data_dir), cutoff)


@dataclass(frozen=True)
class CleanOutputs:
    """Where one preparation run wrote its outputs."""

    table: str
    csv: str


def write_clean_table(clean: DataFrame, out_dir: str) -> CleanOutputs:
    """Writes the clean table (replacing an earlier version) and its CSV export
    ordered by employee id (NULL last)."""
    outputs = CleanOutputs(table=f"{out_dir}/clean_table", csv=f"{out_dir}/clean_table_csv")
    # Both outputs are computed from the same deterministic rows, so they are
    # written at the same time.
    sinks.run_concurrently([
        lambda: sinks.replace_table(clean, outputs.table),
        lambda: csv_files.write_csv(clean, outputs.csv, order_by=[F.asc_nulls_last("employee_id")]),
    ])
    return outputs


def _exported(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The clean rows as downstream steps read them: from their CSV export."""
    path = f"{out_dir}/clean_table_csv"
    csv_files.write_csv(clean_rows(spark, data_dir), path, order_by=[F.asc_nulls_last("employee_id")])
    return csv_files.read_csv(spark, path, CLEAN_SCHEMA)


def prepare_clean_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: float | str | Decimal = RISK_CUTOFF
) -> DataFrame:
    """Builds, writes and exports the clean table; returns the written table."""
    out_dir = out_dir or new_run_dir(spark, "prepare_clean_table")
    outputs = write_clean_table(clean_rows(spark, data_dir, cutoff), out_dir)
    return spark.read.parquet(outputs.table)


PREPARE_CLEAN_TABLE_SQL = """
SELECT employee_id, date_of_joining, strftime(date_of_joining, '%B') AS joining_month, gender,
       company_type, wfh_setup_available, designation, resource_allocation, mental_fatigue_score,
       burn_rate, CASE WHEN burn_rate >= 0.70 THEN 'High Risk' ELSE 'Low Risk' END AS risk
FROM burnout_raw
WHERE burn_rate IS NOT NULL AND resource_allocation IS NOT NULL AND mental_fatigue_score IS NOT NULL
"""


def read_clean_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exports the clean table as CSV, then reads the export back with its
    header and the declared eleven-column schema."""
    return _exported(spark, data_dir, out_dir or new_run_dir(spark, "read_clean_csv_export"))


READ_CLEAN_CSV_EXPORT_SQL = PREPARE_CLEAN_TABLE_SQL


def clean_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the clean table as read back from the
    export by the analysis step."""
    return quality.null_profile(read_clean_csv_export(spark, data_dir))


CLEAN_NULL_PROFILE_SQL = """
SELECT column_name, n_missing FROM (
  SELECT count(*) FILTER (WHERE employee_id IS NULL) AS employee_id,
         count(*) FILTER (WHERE date_of_joining IS NULL) AS date_of_joining,
         count(*) FILTER (WHERE date_of_joining IS NULL) AS joining_month,
         count(*) FILTER (WHERE gender IS NULL) AS gender,
         count(*) FILTER (WHERE company_type IS NULL) AS company_type,
         count(*) FILTER (WHERE wfh_setup_available IS NULL) AS wfh_setup_available,
         count(*) FILTER (WHERE designation IS NULL) AS designation,
         0::BIGINT AS resource_allocation, 0::BIGINT AS mental_fatigue_score,
         0::BIGINT AS burn_rate, 0::BIGINT AS risk
  FROM burnout_raw
  WHERE burn_rate IS NOT NULL AND resource_allocation IS NOT NULL AND mental_fatigue_score IS NOT NULL
) UNPIVOT (n_missing FOR column_name IN (employee_id, date_of_joining, joining_month, gender,
  company_type, wfh_setup_available, designation, resource_allocation, mental_fatigue_score,
  burn_rate, risk))
"""


def clean_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written clean table's columns in order with their types."""
    path = f"{new_run_dir(spark, 'clean_schema_profile')}/clean_table"
    sinks.replace_table(clean_rows(spark, data_dir), path)
    return quality.schema_profile(spark, spark.read.parquet(path).schema).select("position", "column_name", "data_type")


def clean_checks(clean: DataFrame) -> DataFrame:
    """(check, n_violations, passed) for the three pre-model checks."""
    return quality.expectation_report(
        clean,
        [
            ("unique_employee_id", quality.expect_unique("employee_id")),
            ("burn_rate_in_range", quality.expect_between("burn_rate", "0", "1")),
            ("inputs_complete", quality.expect_complete(["resource_allocation", "mental_fatigue_score"])),
        ],
    )


def validate_clean_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, raise_on_failure: bool = True
) -> DataFrame:
    """Checks the clean rows, read back from the CSV export, before modeling.

    The check report is written first (``<out_dir>/checks``). If a check failed,
    the run then stops with an error naming it; with ``raise_on_failure=False``
    the report is returned all the same.
    """
    out_dir = out_dir or new_run_dir(spark, "validate_clean_table")
    sinks.replace_table(clean_checks(_exported(spark, data_dir, out_dir)), f"{out_dir}/checks")
    report = spark.read.parquet(f"{out_dir}/checks")
    if raise_on_failure:
        quality.raise_on_failures(report)
    return report


VALIDATE_CLEAN_TABLE_SQL = """
WITH c AS (
  SELECT * FROM burnout_raw
  WHERE burn_rate IS NOT NULL AND resource_allocation IS NOT NULL AND mental_fatigue_score IS NOT NULL
), r AS (
  SELECT count(*) - count(DISTINCT employee_id) - (CASE WHEN count(*) FILTER (WHERE employee_id IS NULL) > 0 THEN 1 ELSE 0 END) AS unique_employee_id,
         count(*) FILTER (WHERE burn_rate IS NULL OR burn_rate < 0 OR burn_rate > 1) AS burn_rate_in_range,
         count(*) FILTER (WHERE resource_allocation IS NULL) + count(*) FILTER (WHERE mental_fatigue_score IS NULL) AS inputs_complete
  FROM c
)
SELECT "check", n_violations, n_violations = 0 AS passed
FROM r UNPIVOT (n_violations FOR "check" IN (unique_employee_id, burn_rate_in_range, inputs_complete))
"""
