"""Published tables: catalogue and folder sinks, refresh, typed read-back."""

from __future__ import annotations

import datetime
import uuid
import zlib
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _release_id() -> str:
    """A name that sorts after those of all earlier releases and is never used twice."""
    return f"{datetime.datetime.now(datetime.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class FolderSink:
    """Tables as Parquet folders under one root (a shared file system or object store path).

    Each write goes to a folder of its own. A row in the small table ``releases`` then makes it the current one, so
    a write that fails, at any moment, leaves readers what they had. Earlier folders stay until somebody removes them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _current(self) -> DataFrame:
        """Name and folder of every table."""
        releases = self.spark.read.schema("name string, release string").parquet(f"{self.root}/releases")
        folder = F.concat(F.lit(f"{self.root}/"), "name", F.lit("/release="), F.max("release"))
        return releases.groupBy("name").agg(folder.alias("folder"))

    def path(self, name: str) -> str:
        """Folder that holds the current rows of a table."""
        found = self._current().filter(F.col("name") == name).first()
        if found is None:
            raise ValueError(f"no table {name} under {self.root}")
        return found.folder

    def names(self) -> list[str]:
        return sorted(r.name for r in self._current().select("name").collect())

    def has(self, name: str) -> bool:
        return self._current().filter(F.col("name") == name).count() > 0

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        self.publish({name: df}, partition_by)

    def publish(self, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()) -> None:
        """Replace several tables in one step; ``partition_by`` holds for those that have such columns."""
        release = _release_id()
        for name, df in tables.items():
            folders = [c for c in partition_by if c in df.columns]
            df.write.mode("error").partitionBy(*folders).parquet(f"{self.root}/{name}/release={release}")
        rows = self.spark.createDataFrame([(name, release) for name in tables], "name string, release string")
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/releases")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def read_parts(self, name: str, schema: str, before: str | None = None) -> DataFrame:
        """All tables named ``<name>/run=<run>`` as one, or those of runs that sort before ``before``."""
        try:
            parts = self._current().filter(F.col("name").startswith(f"{name}/run=")).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            parts = []
        folders = [p.folder for p in parts if before is None or p.name < f"{name}/run={before}"]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*folders).drop("run", "release")


class CatalogSink:
    """Tables in a catalogue database that are replaced all at once, or not at all.

    The rows of every release go to a partition of their own in a table ``<name>_<layout>``. A reader's table
    ``<name>`` is a view of the latest partition that the table ``releases`` lists. All tables of a release enter that
    list in a single write of one file, which is the moment when readers move on; a release that fails before leaves no
    trace for them. Earlier releases stay readable in ``<name>_<layout>`` until their partitions are dropped.

    ``location`` places a new database's managed tables under a chosen
    (shared) folder instead of the warehouse folder.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.path('releases')} (history string, release string) USING parquet")

    def path(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def publish(self, tables: Mapping[str, DataFrame]) -> str:
        """Replace the tables named in ``tables`` together; returns the name of the release.

        A table whose columns have changed gets a new history, and its view is replaced after all others have moved on. A
        plain table of the same name is renamed to ``<name>_before_<release>``, never dropped.
        """
        release, histories = _release_id(), {}
        for name, df in tables.items():
            layout = zlib.crc32(df.schema.simpleString().encode())
            histories[name] = f"{name}_{layout:08x}"
            rows = df.withColumn("catalogue_release", F.lit(release))
            rows.write.mode("append").format("parquet").partitionBy("catalogue_release").saveAsTable(self.path(histories[name]))
        changed = [name for name in tables if not self._shows(name, histories[name])]
        listed = self.spark.createDataFrame([(h, release) for h in histories.values()], "history string, release string")
        listed.coalesce(1).write.mode("append").format("parquet").saveAsTable(self.path("releases"))
        for name in changed:
            if self._kind(name) not in (None, "VIEW"):
                self.spark.sql(f"ALTER TABLE {self.path(name)} RENAME TO {self.path(name + '_before_' + release.replace('-', '_'))}")
            columns = ", ".join(f"`{c}`" for c in tables[name].columns)
            latest = f"SELECT max(release) FROM {self.path('releases')} WHERE history = '{histories[name]}'"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.path(name)} TBLPROPERTIES ('history' = '{histories[name]}') AS "
                f"SELECT {columns} FROM {self.path(histories[name])} WHERE catalogue_release = ({latest})"
            )
        return release

    def _kind(self, name: str) -> str | None:
        return self.spark.catalog.getTable(self.path(name)).tableType if self.spark.catalog.tableExists(self.path(name)) else None

    def _shows(self, name: str, history: str) -> bool:
        """Whether readers of ``name`` already see the latest release of ``history``."""
        if self._kind(name) != "VIEW":
            return False
        return self.spark.sql(f"SHOW TBLPROPERTIES {self.path(name)}").filter((F.col("key") == "history") & (F.col("value") == history)).count() > 0

    def write(self, name: str, df: DataFrame) -> None:
        self.publish({name: df})

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.path(name))


def refresh_table(df: DataFrame, table: str) -> None:
    """Repeatable full refresh: create the table's database if needed, then replace its rows in one step."""
    *database, name = table.replace("`", "").split(".")
    CatalogSink(df.sparkSession, database[-1] if database else df.sparkSession.catalog.currentDatabase()).write(name, df)


def snapshot_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Replace a catalogue table with the current Parquet files at ``path``, in the files' own schema."""
    refresh_table(spark.read.parquet(path), table)
    return spark.table(table)


def read_stage_typed(df: DataFrame, types: Mapping[str, T.DataType]) -> DataFrame:
    """Give hand-off columns their intended types; text that does not convert becomes NULL.

    Surrounding spaces are ignored.  Columns not named keep their type.
    """
    cols = []
    for name in df.columns:
        if name in types and not isinstance(df.schema[name].dataType, type(types[name])):
            cols.append(F.trim(F.col(name).cast("string")).try_cast(types[name]).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def publish_outputs(
    labelled: DataFrame,
    outputs: Mapping[str, tuple[object, Sequence[str]]],
    sink,
    label: str = "outcome",
    keep: bool = True,
) -> dict[str, int]:
    """Publish several tables from one labelled result, computing that result once.

    ``outputs`` maps a table name to ``(condition, columns)``: the rows for
    which the condition (a Column, or a label value) holds, in that column
    layout.  The labelled result is kept (memory, then local disk) while the
    tables are written, then released; lost cached blocks are recomputed from
    lineage.  ``keep=False`` is for a result that is only read from a stored
    table: reading it again costs less than keeping it.  Returns the row
    count written per table, taken from one aggregate over the result.
    """
    kept = labelled.persist(StorageLevel.MEMORY_AND_DISK) if keep else labelled
    try:
        conds = {}
        for name, (cond, columns) in outputs.items():
            cond = F.col(label) == F.lit(cond) if isinstance(cond, str) else cond
            conds[name] = cond
            sink.write(name, kept.filter(cond).select(*columns))
        counts = kept.agg(
            *[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in conds.items()]
        ).first()
        return {n: int(counts[n]) for n in conds}
    finally:
        if keep:
            kept.unpersist()


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it contains."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
