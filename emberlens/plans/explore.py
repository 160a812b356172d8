"""Exploratory statistics of the clean rows, and the data behind the charts.

Every job reads the raw table and derives the clean rows itself (complete
cases on the three measures), so each can run alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.functions.labels import binary_label
from emberlens.functions.labels import display_name
from emberlens.operators import sampling, stats
from emberlens.plans.prepare import clean_rows
from emberlens.plans.sqlparts import round_mean, round_ratio
from emberlens.schemas import MEASURES, RISK_CUTOFF
from emberlens.session import new_run_dir
from emberlens.sources import sinks

_CLEAN = """(SELECT * FROM burnout_raw WHERE burn_rate IS NOT NULL AND resource_allocation IS NOT NULL
             AND mental_fatigue_score IS NOT NULL)"""

CORRELATED = ("designation", "resource_allocation", "mental_fatigue_score", "burn_rate")


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, exact mean, maximum (4 places) and count of the three measures."""
    return stats.describe(clean_rows(spark, data_dir), MEASURES)


DESCRIBE_MEASURES_SQL = f"""
SELECT 'burn_rate' AS metric, round(min(burn_rate), 4)::DOUBLE AS min_val,
       {round_mean('burn_rate', 2, 4)} AS avg_val, round(max(burn_rate), 4)::DOUBLE AS max_val,
       count(burn_rate) AS n FROM {_CLEAN}
UNION ALL
SELECT 'mental_fatigue_score', round(min(mental_fatigue_score), 4)::DOUBLE,
       {round_mean('mental_fatigue_score', 1, 4)}, round(max(mental_fatigue_score), 4)::DOUBLE,
       count(mental_fatigue_score) FROM {_CLEAN}
UNION ALL
SELECT 'resource_allocation', round(min(resource_allocation), 4)::DOUBLE,
       {round_mean('resource_allocation', 1, 4)}, round(max(resource_allocation), 4)::DOUBLE,
       count(resource_allocation) FROM {_CLEAN}
"""


def risk_class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean employees per risk class and their percentage (2 places)."""
    return stats.class_share(clean_rows(spark, data_dir), "risk", "employee_count", "pct", 2)


RISK_CLASS_SHARE_SQL = f"""
SELECT risk, count(*) AS employee_count,
       {round_ratio('100 * count(*)', 'sum(count(*)) OVER ()', 2)} AS pct
FROM (SELECT CASE WHEN burn_rate >= 0.70 THEN 'High Risk' ELSE 'Low Risk' END AS risk FROM {_CLEAN})
GROUP BY risk
"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded share of each model label (1 = High Risk), largest first."""
    clean = clean_rows(spark, data_dir).select(binary_label("burn_rate", RISK_CUTOFF).alias("label"))
    return stats.class_balance(clean, "label")


CLASS_BALANCE_SQL = f"""
SELECT label, count(*) / sum(count(*)) OVER () AS proportion
FROM (SELECT CASE WHEN burn_rate >= 0.70 THEN 1 ELSE 0 END AS label FROM {_CLEAN})
GROUP BY label ORDER BY proportion DESC, label
"""


def _mean_burn_by(spark: SparkSession, data_dir: str, by: str, order: str) -> DataFrame:
    return stats.group_mean(clean_rows(spark, data_dir), by, "burn_rate", places=4, order=order)


def mean_burn_by_company_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean burn rate (4 places) per stored company type, highest first."""
    return _mean_burn_by(spark, data_dir, "company_type", "desc")


def mean_burn_by_wfh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean burn rate (4 places) per stored remote-work setup, highest first."""
    return _mean_burn_by(spark, data_dir, "wfh_setup_available", "desc")


def mean_burn_by_designation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean burn rate (4 places) per seniority level, highest first."""
    return _mean_burn_by(spark, data_dir, "designation", "desc")


def mean_burn_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean burn rate (4 places) per stored gender value, highest first."""
    return _mean_burn_by(spark, data_dir, "gender", "desc")


def mean_burn_by_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean burn rate (4 places) per workload level, in level order."""
    return _mean_burn_by(spark, data_dir, "resource_allocation", "level")


def _mean_by_sql(by: str, order: str) -> str:
    order_by = "avg_burn_rate DESC, {0} ASC NULLS LAST" if order == "desc" else "{0} ASC NULLS LAST"
    return f"""
SELECT {by}, {round_mean('burn_rate', 2, 4)} AS avg_burn_rate FROM {_CLEAN}
GROUP BY {by} ORDER BY {order_by.format(by)}
"""


MEAN_BURN_BY_COMPANY_TYPE_SQL = _mean_by_sql("company_type", "desc")
MEAN_BURN_BY_WFH_SQL = _mean_by_sql("wfh_setup_available", "desc")
MEAN_BURN_BY_DESIGNATION_SQL = _mean_by_sql("designation", "desc")
MEAN_BURN_BY_GENDER_SQL = _mean_by_sql("gender", "desc")
MEAN_BURN_BY_ALLOCATION_SQL = _mean_by_sql("resource_allocation", "level")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among designation and the three measures."""
    return stats.corr_matrix(clean_rows(spark, data_dir), CORRELATED)


def _corr_sql() -> str:
    parts = []
    for a in CORRELATED:
        for b in CORRELATED:
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
                f"CASE WHEN regr_sxx({b}::DOUBLE, {a}::DOUBLE) > 0 AND regr_syy({b}::DOUBLE, {a}::DOUBLE) > 0 "
                f"THEN greatest(-1.0, least(1.0, corr({b}::DOUBLE, {a}::DOUBLE))) END AS r FROM {_CLEAN}"
            )
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()


def burn_rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of clean burn rates with their counts."""
    return stats.histogram(spark, clean_rows(spark, data_dir), "burn_rate", 30)


BURN_RATE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT burn_rate::DOUBLE AS v FROM {_CLEAN}),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
w AS (SELECT lo, (hi - lo) / 30.0 AS width FROM r),
b AS (SELECT least(floor((v - lo) / width) + 1, 30)::INTEGER AS bin FROM v, w)
SELECT g.bin::INTEGER AS bin, lo + (g.bin - 1) * width AS bin_lo, lo + g.bin * width AS bin_hi,
       count(b.bin) AS n
FROM range(1, 31) g(bin) CROSS JOIN w LEFT JOIN b ON b.bin = g.bin
GROUP BY g.bin, lo, width ORDER BY g.bin
"""


def fatigue_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of burn rate on fatigue over all clean rows."""
    return stats.linear_trend(clean_rows(spark, data_dir), "mental_fatigue_score", "burn_rate")


FATIGUE_TREND_LINE_SQL = f"""
SELECT CASE WHEN regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN corr(y, x) END AS r,
       regr_count(y, x) AS n
FROM (SELECT burn_rate::DOUBLE AS y, mental_fatigue_score::DOUBLE AS x FROM {_CLEAN})
"""


def trend_line_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted line at 100 evenly spaced fatigue values from 0 to 10."""
    fit = stats.linear_trend(clean_rows(spark, data_dir), "mental_fatigue_score", "burn_rate")
    return stats.trend_points(spark, fit, 0.0, 10.0, 100)


TREND_LINE_POINTS_SQL = f"""
WITH f AS (
  SELECT CASE WHEN regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope,
         CASE WHEN regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept
  FROM (SELECT burn_rate::DOUBLE AS y, mental_fatigue_score::DOUBLE AS x FROM {_CLEAN})
)
SELECT p::INTEGER AS point, 10.0 * p / 99.0 AS x, slope * (10.0 * p / 99.0) + intercept AS y_hat
FROM range(0, 100) t(p), f ORDER BY p
"""


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot quartiles, median and whiskers of the three clean measures."""
    return stats.box_stats(clean_rows(spark, data_dir), MEASURES)


def _box_sql(tail: str) -> str:
    return f"""
WITH v AS (
  SELECT 'burn_rate' AS metric, burn_rate::DOUBLE AS value FROM {_CLEAN}
  UNION ALL SELECT 'resource_allocation', resource_allocation::DOUBLE FROM {_CLEAN}
  UNION ALL SELECT 'mental_fatigue_score', mental_fatigue_score::DOUBLE FROM {_CLEAN}
), q AS (
  SELECT metric, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3 FROM v GROUP BY metric
), f AS (
  SELECT *, round(q1 - 1.5 * (q3 - q1), 9) AS lo, round(q3 + 1.5 * (q3 - q1), 9) AS hi FROM q
)
{tail}
"""


BOX_SUMMARY_SQL = _box_sql("""
SELECT f.metric, min(v.value) FILTER (WHERE v.value >= f.lo) AS whisker_lo, f.q1, f.median, f.q3,
       max(v.value) FILTER (WHERE v.value <= f.hi) AS whisker_hi
FROM f JOIN v USING (metric) GROUP BY f.metric, f.q1, f.median, f.q3
""")


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values beyond the whisker fences per measure, with their row counts."""
    return stats.box_outliers(clean_rows(spark, data_dir), MEASURES)


BOX_OUTLIERS_SQL = _box_sql("""
SELECT v.metric, v.value, count(*) AS n
FROM f JOIN v USING (metric) WHERE v.value < f.lo OR v.value > f.hi GROUP BY v.metric, v.value
""")


def top_fatigue_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five clean rows with the highest mental fatigue (ties broken fully)."""
    clean = clean_rows(spark, data_dir)
    order = [
        F.desc("mental_fatigue_score"),
        F.asc_nulls_last("employee_id"),
        F.desc("burn_rate"),
        F.asc_nulls_last("designation"),
    ]
    return sampling.top_k(clean, order, 5, ["employee_id", "mental_fatigue_score", "burn_rate", "designation"])


TOP_FATIGUE_EMPLOYEES_SQL = f"""
SELECT employee_id, mental_fatigue_score, burn_rate, designation FROM {_CLEAN}
ORDER BY mental_fatigue_score DESC, employee_id ASC NULLS LAST, burn_rate DESC, designation ASC NULLS LAST
LIMIT 5
"""


def scatter_sample(spark: SparkSession, data_dir: str, n: int = 3000, seed: int = 42) -> DataFrame:
    """A reproducible sample of ``n`` clean rows for the fatigue scatter chart."""
    clean = clean_rows(spark, data_dir)
    return sampling.sample_n(clean.select("employee_id", "mental_fatigue_score", "burn_rate"), n, seed)


def exploratory_chart_data(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the data behind the nine exploratory charts, one table each, and
    returns an index (chart, dataset, title, path, n_rows).

    1 burn-rate histogram; 2-4 mean burn rate by company type, remote work and
    gender; 5 by workload level; 6 fatigue scatter sample, fitted line and its
    points; 7 by seniority level; 8 correlations; 9 box summaries and outliers.
    The clean rows are written once and every dataset reads that table.
    """
    out_dir = out_dir or new_run_dir(spark, "exploratory_chart_data")
    sinks.replace_table(clean_rows(spark, data_dir), f"{out_dir}/clean_rows")
    clean = spark.read.parquet(f"{out_dir}/clean_rows")
    fit = stats.linear_trend(clean, "mental_fatigue_score", "burn_rate")
    datasets = [
        (1, "burn_rate_histogram", stats.histogram(spark, clean, "burn_rate", 30)),
        (2, "mean_burn_by_company_type", stats.group_mean(clean, "company_type", "burn_rate")),
        (3, "mean_burn_by_wfh", stats.group_mean(clean, "wfh_setup_available", "burn_rate")),
        (4, "mean_burn_by_gender", stats.group_mean(clean, "gender", "burn_rate")),
        (5, "mean_burn_by_allocation", stats.group_mean(clean, "resource_allocation", "burn_rate", order="level")),
        (6, "scatter_sample", sampling.sample_n(clean.select("employee_id", "mental_fatigue_score", "burn_rate"), 3000, 42)),
        (6, "fatigue_trend_line", fit),
        (6, "trend_line_points", stats.trend_points(spark, fit)),
        (7, "mean_burn_by_designation", stats.group_mean(clean, "designation", "burn_rate")),
        (8, "correlation_matrix", stats.corr_matrix(clean, CORRELATED)),
        (9, "box_summary", stats.box_stats(clean, MEASURES)),
        (9, "box_outliers", stats.box_outliers(clean, MEASURES)),
    ]
    # The datasets are independent small jobs; writing them concurrently keeps
    # the cluster busy instead of waiting on each in turn.
    sinks.run_concurrently(
        [lambda df=df, name=name: sinks.replace_table(df, f"{out_dir}/{name}") for _, name, df in datasets]
    )
    index = None
    for chart, name, _ in datasets:
        path = f"{out_dir}/{name}"
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(chart).alias("chart"), F.lit(name).alias("dataset"), display_name(F.lit(name)).alias("title"), F.lit(path).alias("path"), "n_rows"
        )
        index = part if index is None else index.unionByName(part)
    return index
