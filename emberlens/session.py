"""Session settings and the shared folders jobs write to.

Jobs never pick a machine-local temporary folder. Outputs, checkpoints and
streaming state go under the folder named by ``spark.emberlens.output.dir`` or, when
that is unset, under the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs at any scale: adaptive execution re-plans joins
# and coalesces small shuffles at run time, and splits skewed join partitions
# (one employee id may hold a large share of all rows); timestamps are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Scan splits and post-shuffle partitions of about 256 MB keep tasks
    # large enough to amortise scheduling yet small enough to fit in memory.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "emberlens", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's reliable checkpoint folder, as configured on the session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``spark.emberlens.output.dir`` or the checkpoint folder."""
    configured = spark.conf.get("spark.emberlens.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/emberlens"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex}"
