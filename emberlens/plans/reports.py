"""Report tables for the workforce-overview and burnout-drivers pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlens.operators import reports
from emberlens.plans.prepare import clean_rows
from emberlens.plans.sqlparts import exact_mean, round_mean, round_ratio

_CLEAN = """(SELECT * FROM burnout_raw WHERE burn_rate IS NOT NULL AND resource_allocation IS NOT NULL
             AND mental_fatigue_score IS NOT NULL)"""

DRIVER_DIMENSIONS = ("company_type", "wfh_setup_available", "gender", "designation", "resource_allocation")


def workforce_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount, high-risk count and share, and the mean of each measure."""
    return reports.workforce_overview(clean_rows(spark, data_dir))


WORKFORCE_OVERVIEW_SQL = f"""
SELECT count(*) AS headcount,
       count(*) FILTER (WHERE burn_rate >= 0.70) AS high_risk_count,
       {round_ratio('100 * count(*) FILTER (WHERE burn_rate >= 0.70)', 'count(*)', 2)} AS high_risk_pct,
       {round_mean('burn_rate', 2, 4)} AS avg_burn_rate,
       {round_mean('mental_fatigue_score', 1, 4)} AS avg_mental_fatigue,
       {round_mean('resource_allocation', 1, 4)} AS avg_resource_allocation
FROM {_CLEAN}
"""


def burnout_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean burn rate for every level of the five driver dimensions."""
    return reports.drivers_report(clean_rows(spark, data_dir), DRIVER_DIMENSIONS, "burn_rate")


BURNOUT_DRIVERS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dimension, {d}::VARCHAR AS level, count(*) AS n, {exact_mean('burn_rate', 2)} AS avg_burn_rate "
    f"FROM {_CLEAN} GROUP BY {d}"
    for d in DRIVER_DIMENSIONS
)


def burnout_by_joining_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount, mean burn rate and high-risk count per joining month name."""
    return reports.by_joining_month(clean_rows(spark, data_dir))


BURNOUT_BY_JOINING_MONTH_SQL = f"""
SELECT strftime(date_of_joining, '%B') AS joining_month, count(*) AS n,
       {exact_mean('burn_rate', 2)} AS avg_burn_rate,
       count(*) FILTER (WHERE burn_rate >= 0.70) AS n_high_risk
FROM {_CLEAN}
GROUP BY 1 ORDER BY min(month(date_of_joining)) NULLS LAST
"""


def burnout_by_joining_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount, mean burn rate and high-risk count and share per year of
    joining: is burnout concentrated in newer or longer-serving cohorts?"""
    return reports.by_joining_year(clean_rows(spark, data_dir))


BURNOUT_BY_JOINING_YEAR_SQL = f"""
SELECT year(date_of_joining)::INTEGER AS joining_year, count(*) AS n,
       {exact_mean('burn_rate', 2)} AS avg_burn_rate,
       count(*) FILTER (WHERE burn_rate >= 0.70) AS n_high_risk,
       {round_ratio('100 * count(*) FILTER (WHERE burn_rate >= 0.70)', 'count(*)', 2)} AS high_risk_pct
FROM {_CLEAN}
GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def burnout_by_driver_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount, mean burn rate and high-risk count per seniority level and
    workload level: how workload and seniority combine."""
    return reports.two_way_grid(clean_rows(spark, data_dir), "designation", "resource_allocation")


BURNOUT_BY_DRIVER_GRID_SQL = f"""
SELECT designation, resource_allocation, count(*) AS n, {exact_mean('burn_rate', 2)} AS avg_burn_rate,
       count(*) FILTER (WHERE burn_rate >= 0.70) AS n_high_risk
FROM {_CLEAN}
GROUP BY designation, resource_allocation
ORDER BY designation NULLS LAST, resource_allocation NULLS LAST
"""
