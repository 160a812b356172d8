"""Writing tables: replace, append and batch-idempotent writes."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from emberlens.session import new_run_dir


def replace_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as the table at ``path``, replacing any earlier version.

    A rerun with the same input gives the same table. ``df`` must not read from
    ``path`` itself; use :func:`switch_table` for that.
    """
    df.write.mode("overwrite").parquet(path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df``, written once to a fresh folder of ``job`` and read back. Later steps don't
    repeat its work and know its size."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def switch_table(df: DataFrame, path: str) -> str | None:
    """Put ``df`` in the place of the table at ``path``, which ``df`` may read.

    The new table is written completely before the old one is touched, so a run that
    fails leaves the old table readable. The old version is kept next to the new one;
    its path is returned (None when there was none).
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    upcoming, before = f"{path}.next-{run}", f"{path}.before-{run}"
    df.write.parquet(upcoming)
    replaced = path_exists(spark, path)
    if replaced:
        _rename(spark, path, before)
    _rename(spark, upcoming, path)
    return before if replaced else None


def _rename(spark: SparkSession, source: str, target: str) -> None:
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    if not new_path(source).getFileSystem(spark._jsc.hadoopConfiguration()).rename(new_path(source), new_path(target)):
        raise OSError(f"could not rename {source} to {target}")


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path`` (created when absent)."""
    df.write.mode("append").parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch under ``path/batch_id=<id>``, replacing that batch only.

    A batch replayed after a failure overwrites its own earlier attempt, so each
    batch lands exactly once.
    """
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def run_concurrently(steps: Sequence[Callable[[], None]], max_workers: int = 4) -> None:
    """Run independent write steps at the same time; each is its own Spark
    job, so small outputs no longer wait on each other. Re-raises the first
    failure."""
    if len(steps) <= 1:
        for step in steps:
            step()
        return
    with ThreadPoolExecutor(max_workers=min(max_workers, len(steps))) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()
