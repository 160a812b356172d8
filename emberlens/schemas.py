"""Declared schemas and the domain constants of the employee tables.

Column names, the risk cutoff and the model feature order live here, so that the
generic operators never hard-code them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

# The nine columns of the raw employee table, in stored order.
RAW_COLUMNS = (
    "employee_id",
    "date_of_joining",
    "gender",
    "company_type",
    "wfh_setup_available",
    "designation",
    "resource_allocation",
    "mental_fatigue_score",
    "burn_rate",
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.StringType(), True),
        T.StructField("date_of_joining", T.DateType(), True),
        T.StructField("gender", T.StringType(), True),
        T.StructField("company_type", T.StringType(), True),
        T.StructField("wfh_setup_available", T.StringType(), True),
        T.StructField("designation", T.IntegerType(), True),
        T.StructField("resource_allocation", T.DecimalType(3, 1), True),
        T.StructField("mental_fatigue_score", T.DecimalType(3, 1), True),
        T.StructField("burn_rate", T.DecimalType(3, 2), True),
    ]
)

# The clean table: the raw columns with joining_month third and risk last.
CLEAN_COLUMNS = (
    "employee_id",
    "date_of_joining",
    "joining_month",
    "gender",
    "company_type",
    "wfh_setup_available",
    "designation",
    "resource_allocation",
    "mental_fatigue_score",
    "burn_rate",
    "risk",
)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.StringType(), True),
        T.StructField("date_of_joining", T.DateType(), True),
        T.StructField("joining_month", T.StringType(), True),
        T.StructField("gender", T.StringType(), True),
        T.StructField("company_type", T.StringType(), True),
        T.StructField("wfh_setup_available", T.StringType(), True),
        T.StructField("designation", T.IntegerType(), True),
        T.StructField("resource_allocation", T.DecimalType(3, 1), True),
        T.StructField("mental_fatigue_score", T.DecimalType(3, 1), True),
        T.StructField("burn_rate", T.DecimalType(3, 2), True),
        T.StructField("risk", T.StringType(), True),
    ]
)

SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField("submission_id", T.LongType(), True),
        T.StructField("employee_id", T.StringType(), True),
        T.StructField("submitted_at", T.TimestampType(), True),
    ]
    + [f for f in RAW_SCHEMA.fields if f.name != "employee_id"]
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# The three measures; a row is a complete case when all three are present.
MEASURES = ("burn_rate", "resource_allocation", "mental_fatigue_score")

# The three text categories encoded for the models.
CATEGORICALS = ("gender", "company_type", "wfh_setup_available")

# Burn rate at or above this value marks an employee as High Risk.
RISK_CUTOFF = Decimal("0.70")
HIGH_RISK = "High Risk"
LOW_RISK = "Low Risk"

# Model features in order: display name and the clean-table column behind it.
FEATURES = (
    ("Gender", "gender"),
    ("CompanyType", "company_type"),
    ("WFH_Setup", "wfh_setup_available"),
    ("Designation", "designation"),
    ("ResourceAllocation", "resource_allocation"),
    ("MentalFatigueScore", "mental_fatigue_score"),
)
FEATURE_NAMES = tuple(name for name, _ in FEATURES)
# Column holding each feature's value in model inputs. Spark resolves column
# names case-insensitively, so 'Gender' would collide with 'gender'.
FEATURE_COLUMNS = tuple(f"feature_{name}" for name in FEATURE_NAMES)

# Employee ids are "EMP" followed by ASCII digits over the whole string.
# \z anchors at the true end, so an id with a trailing newline does not conform.
EMPLOYEE_ID_PATTERN = r"^EMP[0-9]+\z"
PLACEHOLDER_ID = "EMP000000000"

# Header line of the delivered CSV extracts.
CSV_HEADER = ",".join(RAW_COLUMNS)

# Field values of the CSV extracts that mean "missing".
CSV_NULL_TOKENS = ("", "NA", "na", "NaN", "null", "N/A")

MODEL_NAMES = ("Logistic Regression", "Decision Tree", "Random Forest")
