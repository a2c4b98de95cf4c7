"""Session settings and the shared work folder of the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
# Broadcasts are left to Spark (a side is broadcast only when its measured
# size is under spark.sql.autoBroadcastJoinThreshold).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Let Spark remove checkpoint files (the refresh's transaction aggregate)
    # once nothing references them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, app_name: str = "bankmarts", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED_CONF`, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is unset and the session runs in local mode, a fresh
    temporary folder is taken and set for the session; on a cluster the
    setting must name storage that every executor can reach.
    """
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return str(current).rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="bankmarts-")
    spark.sparkContext.setCheckpointDir(folder)
    return str(spark.sparkContext.getCheckpointDir() or folder).rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run, inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
