"""Spark session helpers and the shared scratch folder for written state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "starmart") -> SparkSession:
    """A session tuned for the jobs in this package.

    Adaptive execution stays on so Spark coalesces small shuffle partitions,
    splits skewed ones and turns joins into broadcasts when a side proves small
    at run time.  The web UI is off: batch jobs do not need it.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and written state.

    Taken from ``spark.checkpoint.dir``.  Only a local-mode session without that
    setting gets a fresh temporary folder; on a cluster a machine-local folder
    would not be visible to the executors, so the setting is required there.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="starmart-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run's written tables."""
    return f"{shared_root(spark)}/starmart/{purpose}-{uuid.uuid4().hex[:12]}"
