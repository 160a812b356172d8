"""Streaming sinks: one folder for each batch, and a table that every batch merges into.

Aggregates run in update mode: a batch holds the keys whose values changed, with
their new values. Its rows replace ``batch_id=<n>`` only, so a batch replayed after a
failure lands once, and a key's current values are those of its latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.operators.submissions import latest_submission_per_employee
from emberlens.sources import sinks


def keep_batches(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` step that keeps every batch's rows under ``path``."""
    return lambda batch, batch_id: sinks.write_batch(batch, path, batch_id)


def current_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Per key, the row of the latest batch under ``path``; empty before the first batch."""
    if not sinks.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(path)
    cols = [c for c in rows.columns if c != "batch_id"]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_latest")).select("_latest.*")


class MergeLatest:
    """A ``foreachBatch`` step that merges responses into a table with one current row
    for each employee. Late, repeated and replayed responses change nothing, because
    the greatest response wins whatever the order of arrival."""

    def __init__(self, target: str):
        self.target = target
        self._wrote_target = False

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = spark.read.parquet(self.target) if sinks.path_exists(spark, self.target) else None
        rows = batch if known is None else known.unionByName(batch)
        replaced = sinks.switch_table(latest_submission_per_employee(rows), self.target)
        if self._wrote_target:
            # The replaced version is this run's own.
            path = spark._jvm.org.apache.hadoop.fs.Path(replaced)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        self._wrote_target = True


def run_available(writer) -> None:
    """Start ``writer`` with an available-now trigger and wait until it has
    processed everything that was present at start (in one or more batches)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
