"""Loading the delivered CSV extract lines into the employee table.

Good lines become typed rows appended to the employee table; malformed lines
go to a quarantine table with their reason, and a report counts them per
delivered file so the source team can fix its extracts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlens.schemas import RAW_COLUMNS
from emberlens.session import new_run_dir
from emberlens.sources import csv_lines, sinks
from emberlens.sources.tables import read_csv_lines


def spread_lines(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Parsing is CPU work per line; when the scan yields fewer partitions than
    the cluster has cores (a few large files), spread the lines evenly first."""
    cores = spark.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def load_csv_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, raw_table: str | None = None
) -> DataFrame:
    """Parses every delivered line; writes accepted rows (with their file,
    delivery time and line number) and the quarantine under ``out_dir``,
    appends the accepted rows to the employee table at ``raw_table``, and
    returns the accepted rows."""
    out_dir = out_dir or new_run_dir(spark, "load_csv_lines")
    # Parsed once and kept (memory, spilling to disk) for the three writes.
    lines = spread_lines(spark, read_csv_lines(spark, data_dir))
    parsed = csv_lines.parse_csv_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.run_concurrently([
            lambda: sinks.replace_table(csv_lines.quarantined_lines(parsed), f"{out_dir}/quarantine"),
            lambda: sinks.replace_table(csv_lines.accepted_rows(parsed), f"{out_dir}/accepted"),
        ])
    finally:
        parsed.unpersist()
    accepted = spark.read.parquet(f"{out_dir}/accepted")
    sinks.append_table(accepted.select(*RAW_COLUMNS), raw_table or f"{out_dir}/burnout_raw")
    return accepted


def csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file and delivery time: lines, accepted, skipped and
    rejected counts, and which delivery of that file name it is (1 = first),
    so re-deliveries stand out."""
    parsed = csv_lines.parse_csv_lines(spread_lines(spark, read_csv_lines(spark, data_dir)))
    status = F.col("status")
    per_delivery = parsed.groupBy("file_name", "received_at").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(status == "accepted").alias("n_accepted"),
        F.count_if(status == "skipped").alias("n_skipped"),
        F.count_if(status == "rejected").alias("n_rejected"),
    )
    # One row per delivery: a window over deliveries of one file name is small.
    order = Window.partitionBy("file_name").orderBy("received_at")
    return per_delivery.withColumn("delivery_number", F.row_number().over(order))


def csv_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per delivered file, delivery time and reason."""
    parsed = csv_lines.parse_csv_lines(spread_lines(spark, read_csv_lines(spark, data_dir)))
    return csv_lines.quarantine_report(parsed)


_PARSED_LINES_SQL = r"""
WITH t AS (
  SELECT file_name, received_at, line_no, line,
         regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS txt
  FROM burnout_csv_lines
), q AS (
  SELECT *, list_transform(string_split(txt, ','), lambda x: regexp_replace(x, '^ *"(.*)" *$', '\1', 's')) AS q FROM t
), f AS (
  SELECT *, list_transform(q, lambda x: CASE WHEN trim(x, ' ') NOT IN ('', 'NA', 'na', 'NaN', 'null', 'N/A') THEN x END) AS v FROM q
), v AS (
  SELECT file_name, received_at, line_no, line, txt, len(v) AS n,
         v[1] AS v1, trim(v[2], ' ') AS v2, v[3] AS v3, v[4] AS v4, v[5] AS v5,
         trim(v[6], ' ') AS v6, trim(v[7], ' ') AS v7, trim(v[8], ' ') AS v8, trim(v[9], ' ') AS v9
  FROM f
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(v2, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(v2, '%Y-%m-%d')::DATE END AS d,
    CASE WHEN regexp_full_match(v6, '[+-]?[0-9]+') THEN TRY_CAST(v6 AS INTEGER) END AS des,
    CASE WHEN regexp_full_match(v7, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(v7 AS DECIMAL(38,18)) END AS ra_w,
    CASE WHEN regexp_full_match(v8, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(v8 AS DECIMAL(38,18)) END AS mf_w,
    CASE WHEN regexp_full_match(v9, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(v9 AS DECIMAL(38,18)) END AS br_w
  FROM v
), classified AS (
  SELECT *,
    CASE WHEN txt = '' OR txt = 'employee_id,date_of_joining,gender,company_type,wfh_setup_available,designation,resource_allocation,mental_fatigue_score,burn_rate' THEN 'skipped'
         WHEN n <> 9 THEN 'field_count'
         WHEN v2 IS NOT NULL AND d IS NULL THEN 'bad_date'
         WHEN v6 IS NOT NULL AND des IS NULL THEN 'bad_designation'
         WHEN (v7 IS NOT NULL AND (TRY_CAST(ra_w AS DECIMAL(3,1)) IS NULL OR TRY_CAST(ra_w AS DECIMAL(3,1)) <> ra_w))
           OR (v8 IS NOT NULL AND (TRY_CAST(mf_w AS DECIMAL(3,1)) IS NULL OR TRY_CAST(mf_w AS DECIMAL(3,1)) <> mf_w))
           OR (v9 IS NOT NULL AND (TRY_CAST(br_w AS DECIMAL(3,2)) IS NULL OR TRY_CAST(br_w AS DECIMAL(3,2)) <> br_w))
         THEN 'bad_number'
    END AS outcome
  FROM typed
)
"""

LOAD_CSV_LINES_SQL = _PARSED_LINES_SQL + """
SELECT file_name, received_at, line_no, v1 AS employee_id, d AS date_of_joining, v3 AS gender,
       v4 AS company_type, v5 AS wfh_setup_available, des AS designation,
       ra_w::DECIMAL(3,1) AS resource_allocation, mf_w::DECIMAL(3,1) AS mental_fatigue_score,
       br_w::DECIMAL(3,2) AS burn_rate
FROM classified WHERE outcome IS NULL
"""

CSV_QUARANTINE_REPORT_SQL = _PARSED_LINES_SQL + """
SELECT file_name, received_at, outcome AS reason, count(*) AS n_lines
FROM classified WHERE outcome IS NOT NULL AND outcome <> 'skipped'
GROUP BY file_name, received_at, outcome
"""

CSV_DELIVERY_AUDIT_SQL = _PARSED_LINES_SQL + """
SELECT file_name, received_at, count(*) AS n_lines,
       count(*) FILTER (WHERE outcome IS NULL) AS n_accepted,
       count(*) FILTER (WHERE outcome = 'skipped') AS n_skipped,
       count(*) FILTER (WHERE outcome IS NOT NULL AND outcome <> 'skipped') AS n_rejected,
       row_number() OVER (PARTITION BY file_name ORDER BY received_at)::INTEGER AS delivery_number
FROM classified GROUP BY file_name, received_at
"""
