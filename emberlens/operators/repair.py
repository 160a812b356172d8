"""Repair of employee ids and category labels, and of ids that stand for several records.

Texts are compared without surrounding white space and without regard to the
case of ASCII letters. Every row gets its repaired values and, if it can't be
repaired, the first reason that applies.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlens.functions.labels import as_decimal_literal
from emberlens.schemas import EMPLOYEE_ID_PATTERN, PLACEHOLDER_ID, RAW_COLUMNS

BAD_ID, PLACEHOLDER, BAD_LABEL, OUT_OF_RANGE, CONFLICTING_ID = "bad_id", "placeholder_id", "bad_label", "out_of_range", "conflicting_id"

# Unicode white space, as the inside of a regular expression's character class.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Standard labels and the spellings, in capitals, that stand for them.
LABELS = {
    "gender": {"Female": ("F", "FEMALE"), "Male": ("M", "MALE")},
    "company_type": {"Product": ("PRODUCT",), "Service": ("SERVICE", "SERVCIE")},
    "wfh_setup_available": {"No": ("N", "NO"), "Yes": ("Y", "YES", "TRUE")},
}
ID_DIGITS = 9
_SOUND_ID = rf"^EMP[0-9]{{{ID_DIGITS},}}+\z"
# Ids from an old system: this mark, then UTF-16 code units in hexadecimal, low byte first.
# Surrogates can't be part of an id, and decoding half a pair would fail.
_CODED_ID = r"^FFFE([0-9A-F]{2}([0-9A-C][0-9A-F]|D[0-7]|[EF][0-9A-F]))++\z"


def comparable(text: str | Column) -> Column:
    """``text`` without surrounding white space, ASCII letters in capitals."""
    return F.translate(F.regexp_replace(text, rf"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+\z", ""), LOWER, UPPER)


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often ``then`` names it."""
    return F.transform(F.array(value), then)[0]


def _decoded(text: Column) -> Column:
    return F.when(text.rlike(_CODED_ID), comparable(F.decode(F.unhex(F.substr(text, F.lit(5))), "UTF-16LE"))).otherwise(text)


def _padded(text: Column) -> Column:
    digits = F.substr(text, F.lit(4))
    padded = F.concat(F.lit("EMP"), F.when(F.length(digits) < ID_DIGITS, F.lpad(digits, ID_DIGITS, "0")).otherwise(digits))
    return F.when(text.rlike(EMPLOYEE_ID_PATTERN), padded)


def repaired_id(col: str | Column) -> Column:
    """'EMP' and at least nine digits; NULL when the text holds no such id. Ids that are
    sound already, nearly all of them, are told by one look and stay as they are."""
    stored = F.col(col) if isinstance(col, str) else col
    return F.when(stored.rlike(_SOUND_ID), stored).otherwise(_once(_once(comparable(stored), _decoded), _padded))


def repaired_label(col: str) -> Column:
    """The standard label that a stored value stands for; NULL when there is none."""
    meant = lambda text: F.coalesce(*[F.when(text.isin(*spellings), label) for label, spellings in LABELS[col].items()])
    return F.when(F.col(col).isin(*LABELS[col]), F.col(col)).otherwise(_once(comparable(col), meant))


def with_repairs(rows: DataFrame) -> DataFrame:
    """Adds ``repaired``, a struct of the nine raw columns, and ``reason``, NULL for
    rows that are sound after repair. Conflicts between rows are left to
    :func:`one_record_per_employee`."""
    fixes = {"employee_id": repaired_id("employee_id")} | {c: repaired_label(c) for c in LABELS}
    staged = rows.withColumns({f"_{c}": fix for c, fix in fixes.items()})
    outside = lambda c, low, high: (F.col(c) < as_decimal_literal(low)) | (F.col(c) > as_decimal_literal(high))
    bad_label = F.lit(False)
    for c in LABELS:
        bad_label = bad_label | (F.col(c).isNotNull() & F.col(f"_{c}").isNull())
    reason = (
        F.when(F.col("_employee_id").isNull(), BAD_ID)
        .when(F.col("_employee_id") == PLACEHOLDER_ID, PLACEHOLDER)
        .when(bad_label, BAD_LABEL)
        .when(outside("designation", 0, 5) | outside("burn_rate", 0, 1), OUT_OF_RANGE)
    )
    repaired = F.struct(*[F.col(f"_{c}" if c in fixes else c).alias(c) for c in RAW_COLUMNS])
    # The generator keeps later filters on the reason from repeating all repairs in front of them.
    return staged.select(F.inline(F.array(F.struct(*rows.columns, repaired.alias("repaired"), reason.alias("reason")))))


def one_record_per_employee(marked: DataFrame) -> DataFrame:
    """(employee_id, record, conflicting) of the sound rows of :func:`with_repairs`.

    Equal records count once; ids with several have no record. The smallest and the
    greatest value of each column tell whether an id has several. Labels are compared by
    their number, so that each task can reduce its rows in a hash table of numbers
    instead of sorting them.
    """
    columns = [c for c in RAW_COLUMNS if c != "employee_id"]
    number = {c: F.array_position(F.array(*map(F.lit, LABELS[c])), F.col(c)).cast("int") if c in LABELS else F.col(c) for c in columns}
    missing = sum((F.col(c).isNull().cast("int") * 2**i for i, c in enumerate(columns)), F.lit(0))
    rows = marked.where("reason is null").select("repaired.*").select("employee_id", missing.alias("_missing"), *[number[c].alias(c) for c in columns])
    ends = rows.groupBy("employee_id").agg(*[f(c).alias(f"{name}_{c}") for c in ("_missing", *columns) for name, f in (("low", F.min), ("high", F.max))])
    conflicting = F.lit(False)
    for c in ("_missing", *columns):
        conflicting = conflicting | ~F.col(f"low_{c}").eqNullSafe(F.col(f"high_{c}"))
    value = {c: F.get(F.array(*map(F.lit, LABELS[c])), F.col(f"low_{c}") - 1) if c in LABELS else F.col(f"low_{c}") for c in columns}
    record = F.struct(*[(value[c] if c in value else F.col(c)).alias(c) for c in RAW_COLUMNS])
    return ends.select("employee_id", F.when(~conflicting, record).alias("record"), conflicting.alias("conflicting"))


def rejected_rows(marked: DataFrame, records: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Rows that have no repaired record, as they were delivered, with their reason."""
    conflicts = records.where("conflicting").select(F.col("employee_id").alias("_id"))
    clashing = marked.where("reason is null").join(conflicts, F.col("repaired.employee_id") == F.col("_id"), "left_semi")
    return marked.where("reason is not null").select(*keep, "reason").unionByName(clashing.select(*keep, F.lit(CONFLICTING_ID).alias("reason")))
