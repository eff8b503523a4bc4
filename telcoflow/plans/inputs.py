"""The feeds and dimensions a run reads, bound to their declared layouts."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from telcoflow import layouts as L
from telcoflow.sources.delimited import read_delimited, read_feed_files
from telcoflow.sources.parquet import read_feed_table, read_parquet_declared

MM_HISTORY = ["mm_date" if c == "trx_date" else c for c in L.LOCATION_HISTORY]


@dataclasses.dataclass
class Inputs:
    """Feeds (large, growing) and dimensions of one run, each read lazily by declared columns."""

    usage: DataFrame
    recharges: DataFrame
    payments: DataFrame
    subscribers: DataFrame
    location_mtd: DataFrame
    location_mm: DataFrame
    cells: DataFrame
    products: DataFrame
    bonus: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Inputs":
        """Read ``<folder>/<table>.parquet`` for every table of a run."""
        root = folder.rstrip("/")

        def p(name: str) -> str:
            return f"{root}/{name}.parquet"

        return cls(
            usage=read_feed_table(spark, p("usage_records"), L.USAGE_FEED),
            recharges=read_feed_table(spark, p("recharges"), L.RECHARGE_FEED),
            payments=read_feed_table(spark, p("payments"), L.PAYMENT_FEED),
            subscribers=read_parquet_declared(spark, p("subscribers"), L.SUBSCRIBERS),
            location_mtd=read_parquet_declared(spark, p("location_mtd"), L.LOCATION_HISTORY),
            location_mm=read_parquet_declared(spark, p("location_mm"), MM_HISTORY),
            cells=read_parquet_declared(spark, p("cells"), L.CELLS),
            products=read_parquet_declared(spark, p("products"), L.PRODUCTS),
            bonus=read_parquet_declared(spark, p("bonus_catalogue"), L.BONUS_CATALOGUE),
        )

    def with_feed_files(self, spark: SparkSession, sep: str = "|", **paths: str | list[str]) -> "Inputs":
        """These inputs with feeds read from delimited files instead of tables.

        ``paths`` names ``usage``, ``recharges`` or ``payments``, each with a file, a folder, a glob or a list of them.
        """
        layouts = {"usage": L.USAGE_FEED, "recharges": L.RECHARGE_FEED, "payments": L.PAYMENT_FEED}
        return dataclasses.replace(self, **{name: read_feed_files(spark, path, layouts[name], sep) for name, path in paths.items()})

    def with_dimension_files(self, spark: SparkSession, sep: str, **paths: str | list[str]) -> "Inputs":
        """These inputs with ``cells`` or ``bonus`` read from delimited files instead of tables."""
        layouts = {"cells": L.CELLS, "bonus": L.BONUS_CATALOGUE}
        return dataclasses.replace(self, **{name: read_delimited(spark, path, layouts[name], sep) for name, path in paths.items()})
