"""Parse delivered CSV extract lines into the typed raw employee schema.

The input is one row per text line of a delivered file (file name, delivery
time, line number, text). Every line is parsed with built-in column
expressions only (no Python code per line), so the work is spread over the
tasks that hold the lines and grows with them.

Rules per line: drop one trailing carriage return, then a leading byte-order
mark. Blank lines and repeated headers are skipped. The line splits on every
comma and must give exactly nine fields. A field in double quotes means what
stands between them, any other all its text; one that is a null token, surrounding
ASCII spaces aside, reads as NULL. Text columns keep their spaces, the others
ignore them. The date must be ISO ``yyyy-MM-dd``, the designation an
integer, and each measure a plain decimal that fits its declared DECIMAL type
without rounding. A line failing any rule is quarantined with one reason: the
field count first, else the first failing field in column order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlens.schemas import CSV_HEADER, CSV_NULL_TOKENS, RAW_SCHEMA

LINEAGE = ("file_name", "received_at", "line_no")

# Accepted rows: the delivery lineage and the nine typed raw columns.
ACCEPTED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("line_no", T.LongType(), True),
    ]
    + list(RAW_SCHEMA.fields)
)

REASON_FIELD_COUNT = "field_count"
REASON_BAD_DATE = "bad_date"
REASON_BAD_DESIGNATION = "bad_designation"
REASON_BAD_NUMBER = "bad_number"

# Anchored with \z: Java's $ would also match before a final line terminator.
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _clean_line(line: Column) -> Column:
    """Drop one trailing carriage return, then one leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, r"\r\z", ""), "^\ufeff", "")


def _field_values(text: Column) -> Column:
    """Split on every comma; per field drop one pair of enclosing double quotes and
    map the null tokens to NULL.

    The per-field work runs inside ``transform`` lambdas, so the line is
    referenced once however many fields and checks use the result.
    """
    unquoted = F.transform(F.split(text, ",", -1), lambda x: F.regexp_replace(x, r'(?s)^ *"(.*)" *\z', "$1"))
    return F.transform(unquoted, lambda y: F.when(~F.trim(y).isin(*CSV_NULL_TOKENS), y))


def _read(v: Column, dtype: T.DataType) -> Column:
    """A field's text as a value; NULL when it isn't one. Decimals stay wide, so that
    rounding shows."""
    if isinstance(dtype, T.StringType):
        return v
    if isinstance(dtype, T.DateType):
        return F.when(v.rlike(_ISO_DATE), F.try_to_date(v, "yyyy-MM-dd"))
    if isinstance(dtype, T.IntegerType):
        return F.when(v.rlike(_INTEGER), v.try_cast(T.IntegerType()))
    if isinstance(dtype, T.DecimalType):
        return F.when(v.rlike(_DECIMAL), v.try_cast(T.DecimalType(38, 18)))
    raise TypeError(f"unsupported column type {dtype}")


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Classify and type every line.

    Returns the lineage columns, the original ``line``, a ``status`` of
    'accepted', 'skipped' or 'rejected', the ``reason`` of a rejection and the
    nine typed raw columns (NULL unless accepted).
    """
    fields = list(RAW_SCHEMA.fields)
    staged = lines.select(*LINEAGE, "line", _clean_line(F.col("line")).alias("_text")).select(
        *LINEAGE, "line", "_text", _field_values(F.col("_text")).alias("_vals")
    )
    # Each step names what the next one uses more than once: Spark then computes it once
    # for a line, while one nested expression would repeat it for every mention.
    texts = [F.get("_vals", i) if isinstance(f.dataType, T.StringType) else F.trim(F.get("_vals", i)) for i, f in enumerate(fields)]
    split = staged.select(*LINEAGE, "line", "_text", F.size("_vals").alias("_size"), *[text.alias(f"_v{i}") for i, text in enumerate(texts)])
    read = split.select("*", *[_read(F.col(f"_v{i}"), f.dataType).alias(f"_r{i}") for i, f in enumerate(fields)])
    typed = read.select("*", *[F.col(f"_r{i}").try_cast(f.dataType).alias(f"_t{i}") for i, f in enumerate(fields)])
    ok = {f.name: F.col(f"_v{i}").isNull() | F.coalesce(F.col(f"_t{i}") == F.col(f"_r{i}"), F.lit(False)) for i, f in enumerate(fields)}
    skipped = (F.col("_text") == F.lit("")) | (F.col("_text") == F.lit(CSV_HEADER))
    reason = (
        F.when(F.col("_size") != len(fields), F.lit(REASON_FIELD_COUNT))
        .when(~ok["date_of_joining"], F.lit(REASON_BAD_DATE))
        .when(~ok["designation"], F.lit(REASON_BAD_DESIGNATION))
        .when(
            ~(ok["resource_allocation"] & ok["mental_fatigue_score"] & ok["burn_rate"]),
            F.lit(REASON_BAD_NUMBER),
        )
    )
    typed_cols = [f"_t{i}" for i in range(len(fields))]
    judged = typed.select(*LINEAGE, "line", skipped.alias("_skipped"), F.when(~skipped, reason).alias("reason"), *typed_cols)
    status = (
        F.when(F.col("_skipped"), F.lit("skipped"))
        .when(F.col("reason").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("accepted"))
    )
    classified = judged.select(*LINEAGE, "line", status.alias("status"), "reason", *typed_cols)
    accepted = F.col("status") == F.lit("accepted")
    out_cols = [
        *[F.col(c) for c in (*LINEAGE, "line", "status", "reason")],
        *[F.when(accepted, F.col(f"_t{i}")).cast(f.dataType).alias(f.name) for i, f in enumerate(fields)],
    ]
    # Emitting the row through a one-element generator keeps later filters on
    # status or reason from being pushed into the parse, where they would
    # re-run the per-field work once per reference.
    return classified.select(F.inline(F.array(F.struct(*out_cols))))


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Accepted lines with their lineage and the nine raw columns."""
    return parsed.where(F.col("status") == "accepted").select(*LINEAGE, *[f.name for f in RAW_SCHEMA.fields])


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their lineage, original text and reason."""
    return parsed.where(F.col("status") == "rejected").select(*LINEAGE, "line", "reason")


def quarantine_report(parsed: DataFrame) -> DataFrame:
    """Rejected lines counted per delivered file, delivery time and reason."""
    return (
        quarantined_lines(parsed)
        .groupBy("file_name", "received_at", "reason")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
