"""Typed scans of the employee tables.

A data folder holds one Parquet file or folder per table, named
``<table>.parquet``. Scans select the declared columns by name, so Parquet
column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlens.schemas import CSV_LINES_SCHEMA, RAW_SCHEMA, SUBMISSION_SCHEMA

RAW_TABLE = "burnout_raw"
SUBMISSIONS_TABLE = "burnout_submissions"
CSV_LINES_TABLE = "burnout_csv_lines"

DECLARED = {
    RAW_TABLE: RAW_SCHEMA,
    SUBMISSIONS_TABLE: SUBMISSION_SCHEMA,
    CSV_LINES_TABLE: CSV_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _exact_cast(name: str, stored: T.DataType, declared: T.DataType) -> Column:
    """The column in its declared type; reading a value that this would change is an error."""
    c = F.col(name)
    typed = c.try_cast(declared)
    message = F.concat(F.lit(f"column {name}: "), c.cast("string"), F.lit(f" does not fit {declared.simpleString()}"))
    return F.when(typed.try_cast(stored).eqNullSafe(c), typed).otherwise(F.raise_error(message).cast(declared))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order.

    Columns stored in another type are cast. A value that the declared type can't
    hold exactly (a burn rate of 0.696 as DECIMAL(3,2)) stops the run instead of being
    rounded.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"columns {missing} are missing; found {sorted(present)}")
    return df.select([
        (F.col(f.name) if present[f.name] == f.dataType else _exact_cast(f.name, present[f.name], f.dataType)).alias(f.name) for f in schema.fields
    ])


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Full scan of a table, typed by its declared schema when it has one."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = DECLARED.get(name)
    return conform(df, schema) if schema is not None else df


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw employee table, typed by its declared nine-column schema."""
    return scan_table(spark, data_dir, RAW_TABLE)


def read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey responses, typed by their declared schema."""
    return scan_table(spark, data_dir, SUBMISSIONS_TABLE)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered CSV extract lines: file, delivery time, line number, text."""
    return scan_table(spark, data_dir, CSV_LINES_TABLE)


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream: every Parquet file that appears under the table's
    name in ``data_dir`` (a file ``<name>.parquet`` or files inside a folder of
    that name) becomes input once."""
    schema = DECLARED[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    # A single file: watch its folder and admit only that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
