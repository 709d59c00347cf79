"""Session settings every job relies on, and where jobs put their output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Order times are UTC; every date, hour and window is taken in UTC.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Date-partitioned writes keep one open file per date in a task instead of
    # sorting the task's rows by date first.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # A batch of texts for Python is held several times over, by the executor and its workers.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def ensure_session(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and fill in execution settings the session leaves unset.

    Only the time zone is forced; the other settings are applied when the
    session has not set them, so a cluster's own tuning wins.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in SESSION_DEFAULTS.items():
        if conf.get(key, None) is None:
            conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names as its checkpoint directory."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared folder; use a private one.
        root = tempfile.mkdtemp(prefix="shopstream-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
