"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest table, in bytes of its serialised rows, that an operator sends to every executor.
BROADCAST_BYTES = 32 << 20
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from `spark.checkpoint.dir` if need be.

    A local session without that setting gets a temporary folder; on a cluster the setting is required,
    because executors do not share local disks.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        shared = context.getConf().get("spark.checkpoint.dir")
        if shared is None and not re.match(r"local(\[|$)", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(shared or tempfile.mkdtemp(prefix="telcoflow-"))
    return context.getCheckpointDir()


def durable(df: DataFrame) -> DataFrame:
    """Cut the lineage of `df` with a reliable checkpoint in the shared folder."""
    _checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def shared_folder(spark: SparkSession) -> str:
    """A new path for tables of one run, which all executors can reach."""
    return f"{_checkpoint_folder(spark).rstrip('/')}/corpus-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """Write `df` as a Parquet table in the shared folder and read it: `durable` for tables with many rows.

    Shuffle files that the write needed are released when it ends, so steps that follow find that disk space free.
    """
    spark, path = df.sparkSession, shared_folder(df.sparkSession)
    before = spark.conf.get(RELEASE_SHUFFLES, "false")
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(RELEASE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast of `df` only when its measured size is below `limit`; Spark decides otherwise."""
    width = sum((F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) + 16 for c in df.columns), F.lit(0))
    size = df.agg(F.sum(width)).first()[0] or 0
    return F.broadcast(df) if size < limit else df


def let(value: Column, use) -> Column:
    """`use(value)` with `value` computed once per row, however often `use` refers to it."""
    return F.transform(F.array(value), use)[0]


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def fold(doc_id: Column, folds: int = 5) -> Column:
    """Stable fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
