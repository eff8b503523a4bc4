"""Readers and writers: delimited text, declared Parquet, table refresh and typed read-back."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from telcoflow import layouts as L
from telcoflow.sources import (
    CatalogSink,
    FolderSink,
    overwrite_partitions,
    read_batch,
    read_delimited,
    read_parquet_declared,
    read_stage_typed,
    refresh_table,
    write_delimited,
)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="telcoflow-io-")


def write_lines(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_read_delimited_keeps_blank_apart_from_missing(spark):
    folder = scratch()
    path = write_lines(folder, "feed.dat", ["1||\\N", "4", "7|8|9|surplus"])
    rows = read_delimited(spark, path, ["a", "b", "c"], "|").collect()
    assert [tuple(r) for r in rows] == [("1", "", None), ("4", None, None), ("7", "8", "9")]


def test_read_batch_numbers_lines_per_file(spark):
    folder = scratch()
    write_lines(folder, "A_1.dat", [f"{i}|x" for i in range(1, 6)])
    write_lines(folder, "B_2.dat", [f"{i}|y" for i in range(1, 4)])
    rows = read_batch(spark, os.path.join(folder, "*.dat"), ["n", "v"], "|").collect()
    assert sorted((r.filename, r.line, r.n) for r in rows) == sorted(
        [("A_1.dat", i, str(i)) for i in range(1, 6)] + [("B_2.dat", i, str(i)) for i in range(1, 4)]
    )


def test_read_batch_numbers_lines_across_splits(spark):
    folder = scratch()
    write_lines(folder, "big.dat", [f"{i}|{'z' * 50}" for i in range(1, 3001)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        df = read_batch(spark, os.path.join(folder, "big.dat"), ["n", "v"], "|")
        rows = df.select("line", "n").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert all(r.line == int(r.n) for r in rows) and len(rows) == 3000


def test_write_delimited_round_trip_and_refuses_overwrite(spark):
    # Made-up rows with blanks, NULLs and inner spaces.
    df = spark.createDataFrame([("a", "", None), (" b ", "x", "y"), (None, None, None)], "p string, q string, r string")
    path = os.path.join(scratch(), "out")
    write_delimited(df, path, sep="~")
    back = read_delimited(spark, path, ["p", "q", "r"], "~")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    with pytest.raises(Exception):
        write_delimited(df, path, sep="~")
    assert read_delimited(spark, path, ["p", "q", "r"], "~").count() == 3


def test_read_parquet_declared_binds_by_name(spark):
    path = os.path.join(scratch(), "subs")
    spark.createDataFrame([("m1", "S1")], "MSISDN string, subs_id string").write.parquet(path)
    rows = read_parquet_declared(spark, path, ["subs_id", "msisdn", "cust_type_desc"]).collect()
    assert [tuple(r) for r in rows] == [("S1", "m1", None)]


def test_read_stage_typed_turns_bad_text_into_null(spark):
    df = spark.createDataFrame([(" 12 ", "1.5"), ("N/A", ""), ("99999999999999999999", "abc")], "n string, m string")
    rows = read_stage_typed(df, {"n": L.USAGE_TYPES["rec_id"], "m": L.MONEY}).collect()
    assert [r.n for r in rows] == [12, None, None]
    assert [r.m is None for r in rows] == [False, True, True]


def test_refresh_table_replaces_rows(spark):
    df = spark.createDataFrame([("a",), ("b",)], "v string")
    refresh_table(df, "telcoflow_test.refreshed")
    refresh_table(df, "telcoflow_test.refreshed")
    assert spark.table("telcoflow_test.refreshed").count() == 2


def test_sinks_write_and_read(spark):
    df = spark.createDataFrame([("a", 1)], "v string, n int")
    folder = FolderSink(spark, scratch())
    folder.write("t", df)
    folder.write("t", df)
    assert folder.read("t").count() == 1
    catalog = CatalogSink(spark, "telcoflow_test_sink")
    catalog.write("t", df)
    assert catalog.read("t").count() == 1


def failing(df):
    """Made to fail while it is written, after its first rows."""
    return df.union(df.select(*(F.raise_error(F.lit("made to fail")).cast(f.dataType).alias(f.name) for f in df.schema)))


def test_failed_writes_leave_the_old_rows(spark):
    old, new = spark.createDataFrame([("a", 1)], "v string, n int"), spark.createDataFrame([("b", 2), ("c", 3)], "v string, n int")
    for sink in (FolderSink(spark, scratch()), CatalogSink(spark, "telcoflow_test_failing", f"{scratch()}/db")):
        sink.write("t", old)
        with pytest.raises(Exception, match="made to fail"):
            sink.write("t", failing(new))
        assert [tuple(r) for r in sink.read("t").collect()] == [("a", 1)]
        sink.write("t", new)
        assert sorted(r.v for r in sink.read("t").collect()) == ["b", "c"]


def test_tables_are_released_together_or_not_at_all(spark):
    sink = CatalogSink(spark, "telcoflow_test_release", f"{scratch()}/db")
    first = spark.createDataFrame([(1,)], "n int")
    sink.publish({"a": first, "b": first})
    with pytest.raises(Exception, match="made to fail"):
        sink.publish({"a": first.union(first), "b": failing(first)})
    assert [sink.read(t).count() for t in "ab"] == [1, 1]
    held = sink.read("a")
    sink.publish({"a": first.union(first), "b": first.limit(0)})
    assert [sink.read(t).count() for t in "ab"] == [2, 0]
    assert held.count() in (1, 2)


def test_refresh_with_other_columns_and_over_a_plain_table(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS telcoflow_test")
    plain = f"telcoflow_test.plain_{os.path.basename(scratch()).replace('-', '_')}"
    spark.createDataFrame([(1,)], "n int").write.saveAsTable(plain)
    refresh_table(spark.createDataFrame([("a", "b")], "v string, w string"), plain)
    assert spark.table(plain).collect() == [("a", "b")]
    refresh_table(spark.createDataFrame([(2.5,)], "x double"), plain)
    assert spark.table(plain).columns == ["x"] and spark.table(plain).count() == 1


def test_readers_scan_the_current_release_only(spark):
    sink = CatalogSink(spark, "telcoflow_test_pruning", f"{scratch()}/db")
    for n in (1, 2, 3):
        sink.write("t", spark.range(n * 10))
    assert sink.read("t").count() == 30
    plan = sink.read("t")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(catalogue_release" in plan and "(catalogue_release" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]


def test_overwrite_partitions_touches_only_written_days(spark):
    path = os.path.join(scratch(), "by_day")
    df = spark.createDataFrame([("2026-11-14", "a"), ("2026-11-15", "b"), (None, "c")], "d string, v string").withColumn(
        "d", F.to_date("d")
    )
    overwrite_partitions(df, path, ["d"])
    overwrite_partitions(df.filter(F.col("d") == F.lit("2026-11-15").cast("date")), path, ["d"])
    rows = spark.read.parquet(path).groupBy("d").count().collect()
    assert sorted((str(r.d), r["count"]) for r in rows) == [("2026-11-14", 1), ("2026-11-15", 1), ("None", 1)]


def test_lines_of_a_text_in_parts_are_numbered_through(spark, tmp_path):
    path = str(tmp_path / "text")
    spark.range(1, 1001, 1, 7).selectExpr("concat(id, '|x')").write.text(path)
    rows = read_batch(spark, path, ["a", "b"], in_parts=True).select("line", F.col("a").cast("long")).collect()
    assert sorted(rows) == [(n, n) for n in range(1, 1001)]
