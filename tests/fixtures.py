"""Small hand-built tables in the raw schema for edge-case tests.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from emberlens.schemas import RAW_SCHEMA


def _d(s):
    return None if s is None else Decimal(s)


def _date(s):
    return None if s is None else dt.date.fromisoformat(s)


# Twelve rows: duplicates, a variant spelling, an out-of-range rate, NULLs in
# each measure, a malformed id and a NULL id (all invented).
EDGE_ROWS = [
    ("EMP000001", "2020-01-15", "Female", "Service", "No", 2, "3.0", "3.6", "0.18"),
    ("EMP000002", "2020-05-01", "Male", "Product", "Yes", 3, "7.0", "7.5", "0.70"),
    ("EMP000003", "2020-09-30", "Female", "Service", "Yes", 3, "6.0", "7.4", "0.69"),
    ("EMP000004", "2020-02-29", "Male", "Service", "No", 5, "10.0", "10.0", "1.00"),
    ("EMP000005", None, "Female", "Product", "Yes", 0, "1.0", "0.0", "0.00"),
    ("EMP000006", "2020-03-03", "Male", "Service", "No", 2, None, "5.0", "0.40"),
    ("EMP000007", "2020-04-04", "Female", "Service", "Yes", 1, "2.0", None, "0.20"),
    ("EMP000008", "2020-06-06", "Male", "Product", "No", 4, "8.0", "8.0", None),
    ("EMP000001", "2020-01-15", "Female", "Service", "No", 2, "3.0", "3.6", "0.18"),
    ("EMP000002", "2020-07-07", "male", "Product", "Yes", 4, "9.0", "10.0", "1.20"),
    ("bad-id", "2020-08-08", "Female", "Service", "No", 1, "4.0", "5.5", "0.35"),
    (None, "2020-12-31", "Male", "Service", "Yes", 2, "5.0", "6.0", "0.45"),
]


def raw_frame(spark, rows=EDGE_ROWS):
    typed = [
        (r[0], _date(r[1]), r[2], r[3], r[4], r[5], _d(r[6]), _d(r[7]), _d(r[8]))
        for r in rows
    ]
    return spark.createDataFrame(typed, RAW_SCHEMA)
