"""Registry of the runnable jobs by name, for the command line."""

from __future__ import annotations

from emberlens.plans import audit, effects, explore, forecast, ingest, modeling, prepare, records, reports, scoring, submissions
from emberlens.streaming import jobs as streams

JOBS = {
    fn.__name__: fn
    for fn in (
        audit.table_shape, audit.schema_profile, audit.employee_id_audit, audit.approx_distinct_employee_ids,
        audit.wfh_value_counts, audit.designation_value_counts, audit.null_profile, audit.duplicate_employee_ids,
        audit.duplicate_full_rows, audit.categorical_domains, audit.burn_rate_range_violations, audit.iqr_fences,
        audit.approx_iqr_fences, audit.iqr_outlier_counts, audit.raw_table_audit,
        prepare.prepare_clean_table, prepare.read_clean_csv_export, prepare.clean_null_profile,
        prepare.clean_schema_profile, prepare.validate_clean_table,
        explore.describe_measures, explore.risk_class_share, explore.class_balance,
        explore.mean_burn_by_company_type, explore.mean_burn_by_wfh, explore.mean_burn_by_designation,
        explore.mean_burn_by_gender, explore.mean_burn_by_allocation, explore.correlation_matrix,
        explore.burn_rate_histogram, explore.fatigue_trend_line, explore.trend_line_points, explore.box_summary,
        explore.box_outliers, explore.top_fatigue_employees, explore.scatter_sample, explore.exploratory_chart_data,
        reports.workforce_overview, reports.burnout_drivers, reports.burnout_by_joining_month,
        reports.burnout_by_joining_year, reports.burnout_by_driver_grid,
        modeling.stratified_split, modeling.label_encoding, modeling.feature_vectors,
        modeling.feature_scaling_stats, modeling.balanced_class_weights, modeling.logistic_regression_fit,
        modeling.model_comparison, modeling.forest_predictions_export, modeling.high_risk_watchlist,
        modeling.forest_feature_importance, modeling.forest_confusion_matrix, modeling.prediction_summary,
        modeling.forest_threshold_sweep, modeling.raw_to_watchlist,
        submissions.latest_submission_per_employee, submissions.merge_submissions_into_raw,
        submissions.duplicate_submissions, submissions.monthly_burnout_kpis, submissions.submission_risk_transitions,
        ingest.load_csv_lines, ingest.csv_quarantine_report, ingest.csv_delivery_audit,
        records.repair_raw_table, records.consolidate_employee_sources, records.employee_record_history,
        records.suggest_label_corrections, modeling.cross_validate_models,
        scoring.score_latest_submissions, scoring.monthly_model_performance, scoring.watchlist_what_if,
        forecast.next_response_risk_forecast,
        effects.burn_rate_regression, effects.workload_relief_effect,
        streams.stream_clean_table, streams.stream_null_profile, streams.stream_risk_counts,
        streams.stream_duplicate_employee_ids, streams.stream_monthly_burnout_kpis,
        streams.stream_submission_upsert, streams.stream_load_csv_lines,
    )
}
