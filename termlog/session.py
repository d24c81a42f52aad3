"""Session set-up and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "termlog",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs are written for.

    Adaptive execution stays on so that shuffle sizes, join strategies and skewed
    partitions are decided from runtime statistics. The session time zone is UTC,
    although the jobs never rely on it for dates.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their stored stages, snapshots and stream checkpoints below it, so
    it must be a file system every executor sees. A session without the setting
    is refused rather than given a machine-local default.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stored jobs")
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/termlog/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the checkpoint root when the context has no folder yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/termlog/rdd-checkpoints")
