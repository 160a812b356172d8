"""Employee records: repaired ids and labels, one current record for each employee
from all sources, and the history of every employee's record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.operators import repair, timelines
from emberlens.operators.cleaning import stack_rows
from emberlens.operators.spellings import suggest_spellings
from emberlens.plans.ingest import LOAD_CSV_LINES_SQL, spread_lines
from emberlens.plans.submissions import RECORD_COLUMNS
from emberlens.schemas import CATEGORICALS, RAW_COLUMNS
from emberlens.session import new_run_dir
from emberlens.sources import csv_lines, sinks
from emberlens.sources.tables import read_csv_lines, read_raw, read_submissions

EXTRACT, RESPONSE, RAW = "extract", "response", "raw"
_LINEAGE = ("submission_id", "file_name", "line_no")


def _written(df: DataFrame, path: str) -> DataFrame:
    sinks.replace_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repair_raw_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The raw table with repaired ids and labels, one row for each employee.

    Writes ``<out_dir>/repaired`` and, in ``<out_dir>/quarantine``, every row that
    can't be repaired or contradicts another of its employee, as delivered and with
    the reason. The raw table stays as it is.
    """
    out_dir = out_dir or new_run_dir(spark, "repair_raw_table")
    marked = repair.with_repairs(read_raw(spark, data_dir))
    records = _written(repair.one_record_per_employee(marked), f"{out_dir}/records")
    sinks.run_concurrently([
        lambda: sinks.replace_table(records.where("not conflicting").select("record.*"), f"{out_dir}/repaired"),
        lambda: sinks.replace_table(repair.rejected_rows(marked, records, RAW_COLUMNS), f"{out_dir}/quarantine"),
    ])
    return spark.read.parquet(f"{out_dir}/repaired")


def dated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the extracts and the survey responses with their source, date,
    lineage, repaired values and reason for rejection."""
    parsed = csv_lines.parse_csv_lines(spread_lines(spark, read_csv_lines(spark, data_dir)))
    extracts = csv_lines.accepted_rows(parsed).select(
        F.lit(EXTRACT).alias("source"), F.col("received_at").alias("recorded_at"), F.lit(None).cast("long").alias("submission_id"), "file_name", "line_no", *RAW_COLUMNS
    )
    responses = read_submissions(spark, data_dir).select(
        F.lit(RESPONSE).alias("source"), F.col("submitted_at").alias("recorded_at"), "submission_id",
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_no"), *RAW_COLUMNS,
    )
    return repair.with_repairs(extracts.unionByName(responses))


def _winning(records: DataFrame, *keys: str) -> DataFrame:
    """Of each key's records the latest. On one date a response wins over an extract
    line, then the greatest lineage."""
    # 'response' sorts after 'extract'.
    order = F.struct("recorded_at", "source", *_LINEAGE)
    best = records.groupBy(*keys).agg(F.max(F.struct(order.alias("order"), F.col("repaired").alias("record"))).alias("_best"))
    return best.select(*keys, "_best.order.source", *([] if "recorded_at" in keys else ["_best.order.recorded_at"]), *[f"_best.record.{c}" for c in RECORD_COLUMNS])


def consolidate_employee_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One repaired, current record for each employee from extracts, survey responses
    and the raw table.

    The latest extract line or response counts; employees without one keep their row
    of the repaired raw table, which has no date. Missing values stay missing. Writes
    ``<out_dir>/employees`` and ``<out_dir>/quarantine`` (rejected records with their
    source and reason).
    """
    out_dir = out_dir or new_run_dir(spark, "consolidate_employee_sources")
    repaired = repair_raw_table(spark, data_dir, f"{out_dir}/raw")
    dated = _written(dated_records(spark, data_dir), f"{out_dir}/dated_records")
    sound = dated.where("reason is null").withColumn("employee_id", F.col("repaired.employee_id"))
    current = _written(_winning(sound, "employee_id"), f"{out_dir}/dated_employees")
    undated = repaired.join(current.select("employee_id").hint("shuffle_hash"), "employee_id", "left_anti").select(
        "employee_id", F.lit(RAW).alias("source"), F.lit(None).cast("timestamp").alias("recorded_at"), *RECORD_COLUMNS
    )
    lineage = ("source", "recorded_at", *_LINEAGE, *RAW_COLUMNS, "reason")
    rejected = dated.where("reason is not null").select(*lineage)
    raw_rejected = spark.read.parquet(f"{out_dir}/raw/quarantine").withColumn("source", F.lit(RAW))
    sinks.run_concurrently([
        lambda: sinks.replace_table(current.unionByName(undated), f"{out_dir}/employees"),
        lambda: sinks.replace_table(rejected.unionByName(raw_rejected, allowMissingColumns=True), f"{out_dir}/quarantine"),
    ])
    return spark.read.parquet(f"{out_dir}/employees")


def employee_record_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which version of an employee's record held from when until when.

    Neighbouring records with equal values form one version; ``valid_to`` is the start
    of the next one and NULL for the last. Written to ``<out_dir>/history``.
    """
    out_dir = out_dir or new_run_dir(spark, "employee_record_history")
    sound = dated_records(spark, data_dir).where("reason is null").withColumn("employee_id", F.col("repaired.employee_id"))
    # Every step reads the one before more than once, so each is written.
    records = _winning(sound, "employee_id", "recorded_at").select("employee_id", "recorded_at", F.struct(*RECORD_COLUMNS).alias("record"))
    records = _written(records, f"{out_dir}/dated_records")
    compared = timelines.in_order(records, "employee_id", "recorded_at", [], F.struct("record"), "previous", "position")
    changes = _written(compared.where("previous is null or not (previous.record <=> record)").drop("previous"), f"{out_dir}/changes")
    starts = _written(timelines.numbered(changes, "employee_id", "recorded_at", "version"), f"{out_dir}/version_starts")
    following = starts.select("employee_id", (F.col("version") - 1).alias("version"), F.col("recorded_at").alias("valid_to"), F.col("position").alias("_next"))
    counts = records.groupBy("employee_id").agg(F.count(F.lit(1)).alias("_last"))
    history = starts.join(following, ["employee_id", "version"], "left").join(counts, "employee_id").select(
        "employee_id", F.col("version").cast("int").alias("version"), F.col("recorded_at").alias("valid_from"), "valid_to",
        (F.coalesce(F.col("_next"), F.col("_last") + 1) - F.col("position")).alias("n_records"), "record.*",
    )
    return _written(history, f"{out_dir}/history")


def suggest_label_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard spelling proposed for every category value that the three sources
    deliver, new typos included, to keep the repair rules up to date."""
    extracts = csv_lines.accepted_rows(csv_lines.parse_csv_lines(spread_lines(spark, read_csv_lines(spark, data_dir))))
    rows = [table.select(*CATEGORICALS) for table in (read_raw(spark, data_dir), read_submissions(spark, data_dir), extracts)]
    labels = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORICALS]))
    return suggest_spellings(stack_rows(*rows).select(labels))


# ------------------------------------------------------------- reference SQL

def _comparable(text: str) -> str:
    return f"translate(regexp_replace({text}, '^[{repair.WHITE_SPACE}]+|[{repair.WHITE_SPACE}]+$', '', 'g'), '{repair.LOWER}', '{repair.UPPER}')"


def _label(col: str) -> str:
    whens = " ".join(f"WHEN {_comparable(col)} IN ({', '.join(map(repr, spellings))}) THEN '{label}'" for label, spellings in repair.LABELS[col].items())
    return f"CASE {whens} END"


def repaired_rows_sql(table: str) -> str:
    """Rows of ``table`` with repaired columns (r_...) and the reason for rejection."""
    units = "list_transform(range(5, len(t), 4), lambda i: chr(('0x' || substr(t, i + 2, 2) || substr(t, i, 2))::INTEGER))"
    return f"""
SELECT *, CASE WHEN r_id IS NULL THEN 'bad_id' WHEN r_id = 'EMP000000000' THEN 'placeholder_id'
       WHEN (gender IS NOT NULL AND r_gender IS NULL) OR (company_type IS NOT NULL AND r_company IS NULL)
         OR (wfh_setup_available IS NOT NULL AND r_wfh IS NULL) THEN 'bad_label'
       WHEN designation NOT BETWEEN 0 AND 5 OR burn_rate NOT BETWEEN 0 AND 1 THEN 'out_of_range' END AS reason
FROM (
  SELECT *, CASE WHEN regexp_full_match(d, 'EMP[0-9]+')
                 THEN 'EMP' || CASE WHEN len(d) < 12 THEN lpad(substr(d, 4), 9, '0') ELSE substr(d, 4) END END AS r_id,
         {_label('gender')} AS r_gender, {_label('company_type')} AS r_company, {_label('wfh_setup_available')} AS r_wfh
  FROM (SELECT *, CASE WHEN regexp_full_match(t, 'FFFE([0-9A-F][0-9A-F][0-9A-F][0-9A-F])+') THEN {_comparable(f"array_to_string({units}, '')")} ELSE t END AS d
        FROM (SELECT *, {_comparable('employee_id')} AS t FROM {table})))
"""


_RECORD_SQL = """date_of_joining, r_gender AS gender, r_company AS company_type, r_wfh AS wfh_setup_available,
       designation, resource_allocation, mental_fatigue_score, burn_rate"""

REPAIR_RAW_TABLE_SQL = f"""
WITH sound AS (SELECT DISTINCT r_id AS employee_id, {_RECORD_SQL} FROM ({repaired_rows_sql('burnout_raw')}) WHERE reason IS NULL)
SELECT * FROM sound WHERE employee_id IN (SELECT employee_id FROM sound GROUP BY employee_id HAVING count(*) = 1)
"""

_DATED_SQL = f"""
SELECT r_id AS employee_id, source, recorded_at, submission_id, file_name, line_no, {_RECORD_SQL} FROM ({repaired_rows_sql('''(
    SELECT 'extract' AS source, received_at AS recorded_at, NULL::BIGINT AS submission_id, file_name, line_no, * EXCLUDE (file_name, received_at, line_no) FROM extracts
    UNION ALL BY NAME
    SELECT 'response' AS source, submitted_at AS recorded_at, * EXCLUDE (submitted_at) FROM (SELECT DISTINCT * FROM burnout_submissions))''')}) WHERE reason IS NULL
"""

CONSOLIDATE_EMPLOYEE_SOURCES_SQL = f"""
WITH extracts AS ({LOAD_CSV_LINES_SQL}), dated AS ({_DATED_SQL}), latest AS (
  SELECT * EXCLUDE (submission_id, file_name, line_no) FROM dated
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY recorded_at DESC, source DESC, submission_id DESC, file_name DESC, line_no DESC) = 1
)
SELECT employee_id, source, recorded_at, * EXCLUDE (employee_id, source, recorded_at) FROM latest
UNION ALL BY NAME
SELECT *, 'raw' AS source, NULL::TIMESTAMPTZ AS recorded_at FROM ({REPAIR_RAW_TABLE_SQL}) WHERE employee_id NOT IN (SELECT employee_id FROM latest)
"""

EMPLOYEE_RECORD_HISTORY_SQL = f"""
WITH extracts AS ({LOAD_CSV_LINES_SQL}), dated AS ({_DATED_SQL}), one AS (
  SELECT employee_id, recorded_at, row(date_of_joining, gender, company_type, wfh_setup_available, designation,
         resource_allocation, mental_fatigue_score, burn_rate)::VARCHAR AS rec,
         date_of_joining, gender, company_type, wfh_setup_available, designation, resource_allocation, mental_fatigue_score, burn_rate
  FROM dated
  QUALIFY row_number() OVER (PARTITION BY employee_id, recorded_at ORDER BY source DESC, submission_id DESC, file_name DESC, line_no DESC) = 1
), marked AS (
  SELECT *, (lag(rec) OVER w IS DISTINCT FROM rec)::INTEGER AS fresh FROM one WINDOW w AS (PARTITION BY employee_id ORDER BY recorded_at)
), versions AS (
  SELECT *, sum(fresh) OVER (PARTITION BY employee_id ORDER BY recorded_at)::INTEGER AS version FROM marked
)
SELECT employee_id, version, min(recorded_at) AS valid_from,
       lead(min(recorded_at)) OVER (PARTITION BY employee_id ORDER BY version) AS valid_to, count(*) AS n_records,
       any_value(date_of_joining) AS date_of_joining, any_value(gender) AS gender, any_value(company_type) AS company_type,
       any_value(wfh_setup_available) AS wfh_setup_available, any_value(designation) AS designation,
       any_value(resource_allocation) AS resource_allocation, any_value(mental_fatigue_score) AS mental_fatigue_score, any_value(burn_rate) AS burn_rate
FROM versions GROUP BY employee_id, version
"""

_LABEL_COLUMNS = "gender, company_type, wfh_setup_available"

SUGGEST_LABEL_CORRECTIONS_SQL = f"""
WITH extracts AS ({LOAD_CSV_LINES_SQL}), labels AS (
  SELECT column_name, value, count(*) AS n, {_comparable('value')} AS form
  FROM (SELECT {_LABEL_COLUMNS} FROM burnout_raw UNION ALL SELECT {_LABEL_COLUMNS} FROM burnout_submissions UNION ALL SELECT {_LABEL_COLUMNS} FROM extracts)
       UNPIVOT (value FOR column_name IN ({_LABEL_COLUMNS}))
  GROUP BY column_name, value
), forms AS (
  SELECT column_name, form, sum(n) AS weight, first(value ORDER BY n DESC, value) AS usual FROM labels GROUP BY column_name, form
), typos AS (
  SELECT a.column_name, a.form, b.form AS other, b.weight, b.usual FROM forms a JOIN forms b USING (column_name)
  WHERE len(a.form) >= 4 AND len(b.form) >= 4 AND b.weight >= 100 * a.weight AND damerau_levenshtein(a.form, b.form) = 1
), best AS (
  SELECT column_name, form, first(usual ORDER BY weight DESC, usual) AS usual FROM typos t
  WHERE NOT EXISTS (FROM typos x WHERE x.column_name = t.column_name AND x.form = t.other) GROUP BY column_name, form
)
SELECT l.column_name, l.value, l.n, coalesce(b.usual, f.usual) AS suggestion
FROM labels l JOIN forms f USING (column_name, form) LEFT JOIN best b USING (column_name, form)
"""
