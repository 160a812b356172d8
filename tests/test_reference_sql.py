"""Every job with reference SQL returns exactly what the SQL returns, on the
regular tables and on the odd copy (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from emberlens.plans import audit, explore, ingest, modeling, prepare, reports, submissions
from tests.oracle import assert_same_rows


def clean_table_checks(spark, data_dir):
    """The check report of tables that fail their checks."""
    return prepare.validate_clean_table(spark, data_dir, raise_on_failure=False)


CASES = [
    (prepare.prepare_clean_table, prepare.PREPARE_CLEAN_TABLE_SQL, False),
    (prepare.read_clean_csv_export, prepare.READ_CLEAN_CSV_EXPORT_SQL, False),
    (prepare.clean_null_profile, prepare.CLEAN_NULL_PROFILE_SQL, False),
    (clean_table_checks, prepare.VALIDATE_CLEAN_TABLE_SQL, False),
    (audit.table_shape, audit.TABLE_SHAPE_SQL, False),
    (audit.employee_id_audit, audit.EMPLOYEE_ID_AUDIT_SQL, False),
    (audit.wfh_value_counts, audit.WFH_VALUE_COUNTS_SQL, True),
    (audit.designation_value_counts, audit.DESIGNATION_VALUE_COUNTS_SQL, True),
    (audit.null_profile, audit.NULL_PROFILE_SQL, False),
    (audit.duplicate_employee_ids, audit.DUPLICATE_EMPLOYEE_IDS_SQL, False),
    (audit.duplicate_full_rows, audit.DUPLICATE_FULL_ROWS_SQL, False),
    (audit.categorical_domains, audit.CATEGORICAL_DOMAINS_SQL, False),
    (audit.burn_rate_range_violations, audit.BURN_RATE_RANGE_VIOLATIONS_SQL, False),
    (audit.iqr_fences, audit.IQR_FENCES_SQL, False),
    (audit.iqr_outlier_counts, audit.IQR_OUTLIER_COUNTS_SQL, False),
    (explore.describe_measures, explore.DESCRIBE_MEASURES_SQL, False),
    (explore.risk_class_share, explore.RISK_CLASS_SHARE_SQL, False),
    (explore.class_balance, explore.CLASS_BALANCE_SQL, True),
    (explore.mean_burn_by_company_type, explore.MEAN_BURN_BY_COMPANY_TYPE_SQL, True),
    (explore.mean_burn_by_wfh, explore.MEAN_BURN_BY_WFH_SQL, True),
    (explore.mean_burn_by_designation, explore.MEAN_BURN_BY_DESIGNATION_SQL, True),
    (explore.mean_burn_by_gender, explore.MEAN_BURN_BY_GENDER_SQL, True),
    (explore.mean_burn_by_allocation, explore.MEAN_BURN_BY_ALLOCATION_SQL, True),
    (explore.correlation_matrix, explore.CORRELATION_MATRIX_SQL, False),
    (explore.burn_rate_histogram, explore.BURN_RATE_HISTOGRAM_SQL, True),
    (explore.fatigue_trend_line, explore.FATIGUE_TREND_LINE_SQL, False),
    (explore.trend_line_points, explore.TREND_LINE_POINTS_SQL, True),
    (explore.box_summary, explore.BOX_SUMMARY_SQL, False),
    (explore.box_outliers, explore.BOX_OUTLIERS_SQL, False),
    (explore.top_fatigue_employees, explore.TOP_FATIGUE_EMPLOYEES_SQL, True),
    (reports.workforce_overview, reports.WORKFORCE_OVERVIEW_SQL, False),
    (reports.burnout_drivers, reports.BURNOUT_DRIVERS_SQL, False),
    (reports.burnout_by_joining_month, reports.BURNOUT_BY_JOINING_MONTH_SQL, True),
    (submissions.latest_submission_per_employee, submissions.LATEST_SUBMISSION_PER_EMPLOYEE_SQL, False),
    (submissions.latest_response_standing, submissions.LATEST_RESPONSE_STANDING_SQL, False),
    (submissions.merge_submissions_into_raw, submissions.MERGE_SUBMISSIONS_INTO_RAW_SQL, False),
    (submissions.duplicate_submissions, submissions.DUPLICATE_SUBMISSIONS_SQL, False),
    (submissions.monthly_burnout_kpis, submissions.MONTHLY_BURNOUT_KPIS_SQL, True),
    (submissions.submission_risk_transitions, submissions.SUBMISSION_RISK_TRANSITIONS_SQL, True),
    (ingest.load_csv_lines, ingest.LOAD_CSV_LINES_SQL, False),
    (ingest.csv_quarantine_report, ingest.CSV_QUARANTINE_REPORT_SQL, False),
    (modeling.label_encoding, modeling.LABEL_ENCODING_SQL, False),
    (modeling.feature_vectors, modeling.FEATURE_VECTORS_SQL, False),
    (modeling.feature_scaling_stats, modeling.FEATURE_SCALING_STATS_SQL, False),
    (modeling.balanced_class_weights, modeling.BALANCED_CLASS_WEIGHTS_SQL, False),
    (reports.burnout_by_joining_year, reports.BURNOUT_BY_JOINING_YEAR_SQL, True),
    (ingest.csv_delivery_audit, ingest.CSV_DELIVERY_AUDIT_SQL, False),
    (reports.burnout_by_driver_grid, reports.BURNOUT_BY_DRIVER_GRID_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_job_matches_reference_sql(spark, request, tables, job, sql, ordered):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, data_dir), sql, data_dir, ordered=ordered)
