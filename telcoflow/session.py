"""Session settings for large runs, and the shared work folder of a session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings suited to large feeds on a cluster: adaptive execution re-plans
# joins and partition counts from real shuffle sizes and splits skewed
# partitions; broadcast only below a measured size.  The broadcast limits are
# kept moderate because both measures are of compressed bytes, and a side
# can grow several times as an in-memory hash table.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    # Published tables are wide and repetitive: zstd stores them in much less space than the default.
    "spark.sql.parquet.compression.codec": "zstd",
    # Published layouts reach 131 columns; keep whole-stage code generation on for them.
    "spark.sql.codegen.maxFields": "300",
}


def apply_scale_settings(spark: SparkSession) -> None:
    """Apply those ``SCALE_SETTINGS`` that the caller has not set (runtime SQL settings only)."""
    given = set(spark.conf.getAll)
    for k, v in SCALE_SETTINGS.items():
        if k not in given:
            spark.conf.set(k, v)


def work_folder(spark: SparkSession, name: str) -> str:
    """A folder for written intermediate and published tables of this session.

    It lies in the shared checkpoint folder the cluster names in
    ``spark.checkpoint.dir``.  Only when that is unset (a local session) is a
    private temporary folder created and set as the checkpoint folder; on a
    cluster that is an error, because executors do not share local disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="telcoflow-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{name}-{_next_id()}"


def set_checkpoint_folder(spark: SparkSession) -> None:
    """Let ``checkpoint()`` write to the session's shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_folder(spark, "checkpoints"))


def _next_id() -> str:
    return uuid.uuid4().hex[:12]
