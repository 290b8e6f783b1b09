"""Session defaults and the shared folder that stored tables and checkpoints use."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "pulsemart",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI.

    checkpoint_dir is applied only when the cluster does not already name one in
    spark.checkpoint.dir.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if checkpoint_dir and not shared_dir(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster's shared folder for checkpoints, from spark.checkpoint.dir.

    Stored tables of a run and reliable checkpoints live below it, so they survive the
    loss of any executor.
    """
    found = None
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found and required:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return found.rstrip("/") if found else None


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for the stored tables of one run."""
    return f"{shared_dir(spark)}/pulsemart-runs/{label}-{uuid.uuid4().hex[:12]}"
