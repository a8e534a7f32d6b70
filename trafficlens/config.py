"""Session settings and shared storage locations.

Jobs that write tables (ingest, stored profiles, the training set, streaming
outputs) and jobs that cut lineage need a folder that every executor can
reach. That folder is the one the cluster names in ``spark.checkpoint.dir``.
It is read from the session; only a local session without it gets a fresh
private folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC for all date arithmetic, adaptive
# execution for runtime join selection, partition coalescing and skew splits.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def local_session(app_name: str = "trafficlens", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (for tests, benches and laptops)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` (or a checkpoint dir already set on the
    context). A local session without one gets a private folder; a cluster
    session without one is a configuration error, because a machine-local
    folder would be lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="trafficlens-")
        sc.setCheckpointDir(folder)
        return folder
    raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
