"""Data-quality audit of the raw employee table, before cleaning.

Shape, schema, id format, value counts, missing values, duplicates, text
domains, range checks and IQR outlier fences. Nothing is removed: audits
report, cleaning decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.operators import cleaning, quality, stats
from emberlens.schemas import CATEGORICALS, CLEAN_COLUMNS, EMPLOYEE_ID_PATTERN, MEASURES
from emberlens.sources.tables import RAW_TABLE, read_raw, table_path


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the raw table and of its complete-case rows."""
    raw = read_raw(spark, data_dir)
    return quality.table_shape_before_after(raw, cleaning.is_complete(MEASURES), len(CLEAN_COLUMNS))


TABLE_SHAPE_SQL = """
SELECT 'raw' AS table_name, count(*) AS n_rows, 9 AS n_cols FROM burnout_raw
UNION ALL
SELECT 'clean', count(*), 11 FROM burnout_raw
WHERE burn_rate IS NOT NULL AND resource_allocation IS NOT NULL AND mental_fatigue_score IS NOT NULL
"""


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table's columns as stored, in order, with type and nullability."""
    return quality.schema_profile(spark, spark.read.parquet(table_path(data_dir, RAW_TABLE)).schema)


def employee_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals, distinct ids, length range and ids breaking the EMP-digits format."""
    return quality.id_audit(read_raw(spark, data_dir), "employee_id", EMPLOYEE_ID_PATTERN)


EMPLOYEE_ID_AUDIT_SQL = r"""
SELECT count(*) AS total_ids,
       count(DISTINCT employee_id) AS unique_ids,
       min(length(employee_id))::INTEGER AS min_len,
       max(length(employee_id))::INTEGER AS max_len,
       count(*) FILTER (WHERE employee_id IS NOT NULL
                        AND NOT regexp_full_match(employee_id, 'EMP[0-9]+')) AS non_conforming_ids
FROM burnout_raw
"""


def approx_distinct_employee_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and a sketch estimate of distinct ids, for cheap audits at scale."""
    return quality.approx_id_audit(read_raw(spark, data_dir), "employee_id")


def wfh_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each stored remote-work setup value."""
    return quality.value_counts(read_raw(spark, data_dir), "wfh_setup_available", "employee_count")


WFH_VALUE_COUNTS_SQL = """
SELECT wfh_setup_available, count(*) AS employee_count
FROM burnout_raw GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def designation_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each stored seniority level, out-of-range levels included."""
    return quality.value_counts(read_raw(spark, data_dir), "designation", "n")


DESIGNATION_VALUE_COUNTS_SQL = """
SELECT designation, count(*) AS n FROM burnout_raw GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in every column of the raw table, in one pass."""
    return quality.null_profile(read_raw(spark, data_dir))


NULL_PROFILE_SQL = """
SELECT column_name, n_missing FROM (
  SELECT count(*) FILTER (WHERE employee_id IS NULL) AS employee_id,
         count(*) FILTER (WHERE date_of_joining IS NULL) AS date_of_joining,
         count(*) FILTER (WHERE gender IS NULL) AS gender,
         count(*) FILTER (WHERE company_type IS NULL) AS company_type,
         count(*) FILTER (WHERE wfh_setup_available IS NULL) AS wfh_setup_available,
         count(*) FILTER (WHERE designation IS NULL) AS designation,
         count(*) FILTER (WHERE resource_allocation IS NULL) AS resource_allocation,
         count(*) FILTER (WHERE mental_fatigue_score IS NULL) AS mental_fatigue_score,
         count(*) FILTER (WHERE burn_rate IS NULL) AS burn_rate
  FROM burnout_raw
) UNPIVOT (n_missing FOR column_name IN (employee_id, date_of_joining, gender, company_type,
  wfh_setup_available, designation, resource_allocation, mental_fatigue_score, burn_rate))
"""


def duplicate_employee_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids occurring in more than one raw row; nothing is removed."""
    return quality.duplicate_keys(read_raw(spark, data_dir), ["employee_id"], "cnt")


DUPLICATE_EMPLOYEE_IDS_SQL = """
SELECT employee_id, count(*) AS cnt FROM burnout_raw GROUP BY 1 HAVING count(*) > 1
"""


def duplicate_full_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows identical in all nine columns, with how often each occurs."""
    return quality.duplicate_rows(read_raw(spark, data_dir), "cnt")


DUPLICATE_FULL_ROWS_SQL = """
SELECT employee_id, date_of_joining, gender, company_type, wfh_setup_available, designation,
       resource_allocation, mental_fatigue_score, burn_rate, count(*) AS cnt
FROM burnout_raw GROUP BY ALL HAVING count(*) > 1
"""


def categorical_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct stored values of the three text categories."""
    return quality.distinct_values(read_raw(spark, data_dir), CATEGORICALS)


CATEGORICAL_DOMAINS_SQL = """
SELECT DISTINCT 'gender' AS column_name, gender AS value FROM burnout_raw
UNION
SELECT DISTINCT 'company_type', company_type FROM burnout_raw
UNION
SELECT DISTINCT 'wfh_setup_available', wfh_setup_available FROM burnout_raw
"""


def burn_rate_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw burn rates outside [0, 1]; NULL is not a violation."""
    return quality.range_violations(read_raw(spark, data_dir), "burn_rate", "0", "1", "invalid_burn_rate")


BURN_RATE_RANGE_VIOLATIONS_SQL = """
SELECT count(*) FILTER (WHERE burn_rate < 0 OR burn_rate > 1) AS invalid_burn_rate FROM burnout_raw
"""


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and 1.5 IQR fences of the three raw measures."""
    return stats.iqr_fences(read_raw(spark, data_dir), MEASURES)


IQR_FENCES_SQL = """
WITH q AS (
  SELECT 'burn_rate' AS metric,
         quantile_cont(burn_rate::DOUBLE, 0.25) AS q1, quantile_cont(burn_rate::DOUBLE, 0.75) AS q3
  FROM burnout_raw
  UNION ALL
  SELECT 'resource_allocation', quantile_cont(resource_allocation::DOUBLE, 0.25),
         quantile_cont(resource_allocation::DOUBLE, 0.75) FROM burnout_raw
  UNION ALL
  SELECT 'mental_fatigue_score', quantile_cont(mental_fatigue_score::DOUBLE, 0.25),
         quantile_cont(mental_fatigue_score::DOUBLE, 0.75) FROM burnout_raw
)
SELECT metric, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_bound,
       q3 + 1.5 * (q3 - q1) AS upper_bound
FROM q
"""


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles (rank error at most n / 1000) and their fences."""
    return stats.iqr_fences(read_raw(spark, data_dir), MEASURES, method="approx", accuracy=1000)


def iqr_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values strictly beyond the IQR fences on each side; kept in the data."""
    return stats.iqr_outliers(read_raw(spark, data_dir), MEASURES)


IQR_OUTLIER_COUNTS_SQL = """
WITH q AS (
  SELECT 'burn_rate' AS metric,
         quantile_cont(burn_rate::DOUBLE, 0.25) AS q1, quantile_cont(burn_rate::DOUBLE, 0.75) AS q3
  FROM burnout_raw
  UNION ALL
  SELECT 'resource_allocation', quantile_cont(resource_allocation::DOUBLE, 0.25),
         quantile_cont(resource_allocation::DOUBLE, 0.75) FROM burnout_raw
  UNION ALL
  SELECT 'mental_fatigue_score', quantile_cont(mental_fatigue_score::DOUBLE, 0.25),
         quantile_cont(mental_fatigue_score::DOUBLE, 0.75) FROM burnout_raw
), f AS (
  SELECT metric, round(q1 - 1.5 * (q3 - q1), 9) AS lower_bound,
         round(q3 + 1.5 * (q3 - q1), 9) AS upper_bound FROM q
), v AS (
  SELECT 'burn_rate' AS metric, burn_rate::DOUBLE AS value FROM burnout_raw
  UNION ALL SELECT 'resource_allocation', resource_allocation::DOUBLE FROM burnout_raw
  UNION ALL SELECT 'mental_fatigue_score', mental_fatigue_score::DOUBLE FROM burnout_raw
)
SELECT f.metric, f.lower_bound, f.upper_bound,
       count(*) FILTER (WHERE v.value < f.lower_bound) AS n_low,
       count(*) FILTER (WHERE v.value > f.upper_bound) AS n_high
FROM f JOIN v USING (metric)
GROUP BY f.metric, f.lower_bound, f.upper_bound
"""


def raw_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole pre-cleaning audit as one long report (section, item, value).

    Six passes over the raw table: one aggregate for the shape, id, missing
    value and range figures; one grouping of (column, stored value) that gives
    both every stored value's count and the number of values; one each for repeated
    ids and repeated rows; and the two passes of the outlier fences. Every
    pass combines rows on each task before shuffling.
    """
    raw = read_raw(spark, data_dir)
    # Ids and whole rows are counted after one shuffle that all these counts share.
    rows = quality.spread_rows(raw)
    keep = cleaning.is_complete(MEASURES)
    idc = F.col("employee_id")
    singles = [
        ("shape", "raw", F.count(F.lit(1))),
        ("shape", "clean", F.count_if(keep)),
        ("shape", "columns", F.lit(len(raw.columns))),
        ("employee_id", "total_ids", F.count(F.lit(1))),
        ("employee_id", "unique_ids", F.count_distinct(idc)),
        ("employee_id", "min_len", F.min(F.length(idc))),
        ("employee_id", "max_len", F.max(F.length(idc))),
        ("employee_id", "non_conforming_ids", F.count_if(idc.isNotNull() & ~idc.rlike(EMPLOYEE_ID_PATTERN))),
        ("out_of_range", "burn_rate", F.count_if((F.col("burn_rate") < 0) | (F.col("burn_rate") > 1))),
    ] + [("missing", c, F.count_if(F.col(c).isNull())) for c in raw.columns]
    one = rows.agg(*[expr.cast("string").alias(f"_s{i}") for i, (_, _, expr) in enumerate(singles)])
    part_singles = one.select(F.inline(F.array(*[
        F.struct(F.lit(sec).alias("section"), F.lit(item).alias("item"), F.col(f"_s{i}").alias("value"))
        for i, (sec, item, _) in enumerate(singles)
    ])))

    per_value = raw.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
        for c in (*CATEGORICALS, "designation")
    ]))).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    # A missing value has a NULL item, which tells it from the text 'NULL'.
    value_counts = per_value.select(F.col("column_name").alias("section"), F.col("v").alias("item"), F.col("n").cast("string").alias("value"))
    domains = per_value.where(F.col("column_name").isin(*CATEGORICALS)).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n")
    ).select(F.lit("distinct_values").alias("section"), F.col("column_name").alias("item"), F.col("n").cast("string").alias("value"))

    def repeats(repeated, label):
        """Number of repeated values and of rows holding them."""
        dup = repeated.agg(
            F.count(F.lit(1)).alias("keys"), F.coalesce(F.sum("cnt"), F.lit(0)).alias("rows"))
        return dup.select(F.inline(F.array(
            F.struct(F.lit("duplicates").alias("section"), F.lit(f"repeated_{label}").alias("item"), F.col("keys").cast("string").alias("value")),
            F.struct(F.lit("duplicates").alias("section"), F.lit(f"rows_in_repeated_{label}").alias("item"), F.col("rows").cast("string").alias("value")),
        )))

    fences = stats.iqr_outliers(raw, MEASURES)
    fences_long = fences.select(F.inline(F.array(*[
        F.struct(F.lit("iqr_fences").alias("section"), F.concat_ws("|", F.col("metric"), F.lit(c)).alias("item"),
                 F.col(c).cast("string").alias("value"))
        for c in ("lower_bound", "upper_bound", "n_low", "n_high")
    ])))
    schema = schema_profile(spark, data_dir).select(
        F.lit("schema").alias("section"), F.col("column_name").alias("item"), F.col("data_type").alias("value"))
    parts = [part_singles, schema, value_counts, domains, repeats(quality.duplicate_keys(rows, ["employee_id"]), "ids"), repeats(quality.duplicate_rows(raw), "rows"), fences_long]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
