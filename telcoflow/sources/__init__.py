"""Readers and writers: delimited feed text, declared Parquet, catalogue tables and sinks."""

from telcoflow.sources.delimited import number_lines, read_batch, read_delimited, read_feed_files, write_delimited
from telcoflow.sources.parquet import read_feed_table, read_parquet_declared
from telcoflow.sources.tables import (
    CatalogSink,
    FolderSink,
    overwrite_partitions,
    publish_outputs,
    read_stage_typed,
    refresh_table,
    snapshot_table,
)

__all__ = [
    "CatalogSink",
    "FolderSink",
    "number_lines",
    "overwrite_partitions",
    "publish_outputs",
    "read_batch",
    "read_delimited",
    "read_feed_files",
    "read_feed_table",
    "read_parquet_declared",
    "read_stage_typed",
    "refresh_table",
    "snapshot_table",
    "write_delimited",
]
