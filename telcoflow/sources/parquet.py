"""Columnar inputs read through declared layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telcoflow.layouts import feed_schema, string_schema


def read_parquet_declared(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read Parquet through a declared list of text columns.

    Columns bind by name (case-insensitively, as Spark resolves Parquet
    fields), so reordered files still load and a declared column missing from
    the files reads as NULL.  Only the declared columns are scanned.
    """
    return spark.read.schema(string_schema(columns)).parquet(path)


def read_feed_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a feed stored as Parquet: its declared fields plus ``file_name`` and ``line_no``."""
    return spark.read.schema(feed_schema(columns)).parquet(path)
