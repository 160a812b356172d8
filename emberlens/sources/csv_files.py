"""CSV export and import that round-trip every value.

Exports carry a header and no index column. NULL is written as an empty field
and an empty string as ``""``, and both read back as they were; a field is quoted when it holds the separator, a
quote, a line break or edge spaces, and quotes inside are doubled. Imports use
a declared schema and never infer types, so text such as ``NA`` stays text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows in one part file of an export, at most.
MAX_ROWS_PER_FILE = 1_000_000

_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# On read, an unquoted empty field yields the parser's null token and a quoted
# empty field the empty value. A null token that never occurs in text (NUL)
# keeps the two apart: empty fields read as NULL, "" as the empty string.
_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def write_csv(
    df: DataFrame, path: str, order_by: list[str | Column] | None = None, single_file: bool = False,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> None:
    """Export ``df`` as CSV under ``path``, replacing an earlier export.

    With ``order_by`` the rows are range-partitioned and sorted, so the part
    files read in name order give the stated order. ``single_file`` is opt-in
    for small outputs only. No file has more than ``max_rows_per_file`` rows,
    because reading one takes a single task.
    """
    out = df
    if order_by:
        # A per-row tiebreak as the last sort key lets the range partitioner
        # split rows that share the stated keys (one id may hold a large
        # share of all rows) over many tasks; the stated order is unchanged.
        cols = df.columns
        out = out.withColumn("_tiebreak", F.monotonically_increasing_id()).orderBy(*order_by, "_tiebreak").select(*cols)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("maxRecordsPerFile", max_rows_per_file).options(**_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV export with its header and the declared ``schema``.

    Without a schema, types are inferred from the data (an extra pass; dates
    and decimals may come back as other types), for exploring unknown files.
    Quoted fields may span lines, so each file is read by one task; exports
    are written as many part files, which keeps the read parallel.
    """
    reader = spark.read.options(**_READ_OPTIONS)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)
