"""emberlens: employee burnout analytics on Apache Spark.

The package takes a table of employee well-being records from raw data to a
ranked risk watchlist: data-quality audits, cleaning, descriptive statistics,
outlier fences, correlation, reproducible sampling and splitting, class-weighted
MLlib classifiers with exact evaluation, report tables, CSV ingestion and
Structured Streaming jobs that keep the same figures current.

Operators are plain functions from DataFrame to DataFrame, parameterised by
column names, so they run unchanged on any table. Jobs that compose them for
the employee tables live in :mod:`emberlens.plans`.
"""

__version__ = "0.1.0"
