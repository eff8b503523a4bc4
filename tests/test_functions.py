"""Column functions on hand-made rows, including malformed ones."""

import datetime

import pytest
from pyspark.sql import functions as F

from telcoflow.functions import (
    activity_id,
    parse_compact_time,
    payment_cell_keys,
    prefix_before,
    recharge_cell_key,
    service_prefix,
    split_network_code,
    to_long,
    to_money,
    usage_cell_keys,
)


def one(spark, rows, schema, *cols):
    return spark.createDataFrame(rows, schema).select(*cols).collect()


@pytest.mark.parametrize(
    "cell,radio,display,key",
    [
        ("001010123456007FF", "129", "56007FF_", "56007FF|"),  # too short for the 4G layout
        ("00101000000123456007FF", "129", "123456_007", "123456|007"),
        ("001010012300456FF", "0", "123_00456", "123|00456"),
        ("001010012300456FF", " 130 ", "456FF_", "456FF|"),
        ("", "0", "_", "|"),
        (None, "129", None, None),
    ],
)
def test_usage_cell_keys(spark, cell, radio, display, key):
    d, k = usage_cell_keys("c", "r")
    row = one(spark, [(cell, radio)], "c string, r string", d.alias("d"), k.alias("k"))[0]
    assert (row.d, row.k) == (display, key)


@pytest.mark.parametrize(
    "cell,radio,key",
    [
        ("001010012300456", "128", "001010012300456"),
        ("", "0", "|"),
        ("", "131", ""),
        ("  001010012300456  ", "0", "123|00456"),
        (None, "0", None),
    ],
)
def test_recharge_cell_key(spark, cell, radio, key):
    assert one(spark, [(cell, radio)], "c string, r string", recharge_cell_key("c", "r").alias("k"))[0].k == key


def test_payment_cell_keys(spark):
    d, k = payment_cell_keys("c", "r")
    rows = one(
        spark,
        [("01010012300456", "0"), ("001010012300456", "128"), ("", "0"), (None, "129")],
        "c string, r string",
        d.alias("d"),
        k.alias("k"),
    )
    assert [(r.d, r.k) for r in rows] == [
        ("0123_0456", "0123|0456"),
        ("001010012300456", "001010012300456"),
        ("_", "|"),
        (None, None),
    ]


def test_parse_compact_time_rejects_impossible_times(spark):
    rows = one(
        spark,
        [("20240102030405",), ("20240230101010",), ("20261131101010",), ("2026-11-01 10:10",), ("",), (None,), ("20261101106000",)],
        "t string",
        parse_compact_time("t").alias("ts"),
    )
    assert [r.ts for r in rows] == [datetime.datetime(2024, 1, 2, 3, 4, 5), None, None, None, None, None, None]


def test_parse_compact_time_keeps_wall_time_in_a_daylight_saving_gap(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = one(spark, [("20260308023000",)], "t string", parse_compact_time("t").alias("ts"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0].ts == datetime.datetime(2026, 3, 8, 2, 30)


def test_prefix_before_hash(spark):
    rows = one(spark, [("SA00012#5",), ("SA00012",), (None,), ("#x",)], "b string", prefix_before("b").alias("o"))
    assert [r.o for r in rows] == ["SA00012", "", None, ""]


def test_split_network_code(spark):
    mcc, mnc = split_network_code("m")
    rows = one(spark, [("001-01",), ("00101",), ("",), (None,)], "m string", mcc.alias("a"), mnc.alias("b"))
    assert [(r.a, r.b) for r in rows] == [("001", "01"), ("001", "1"), ("", ""), (None, None)]


def test_service_prefix_is_literal(spark):
    rows = one(spark, [("1_VOICE",), ("1XVOICE",), (" 2_SMS",), (None,), ("5_VAS",)], "s string", service_prefix("s").alias("p"))
    assert [r.p for r in rows] == ["1_", None, None, None, "5_"]


def test_amounts_never_fail(spark):
    rows = one(
        spark,
        [(" 12.5 ",), ("abc",), ("",), (None,), ("99999999999999999999999",)],
        "a string",
        to_money("a").alias("m"),
        to_long("a").alias("n"),
    )
    assert [r.m for r in rows][:4] == [pytest.approx(12.5), None, None, None]
    assert rows[4].m is None and rows[4].n is None


def test_activity_id_needs_both_parts(spark):
    ts = F.lit(datetime.datetime(2026, 11, 1, 0, 1, 38)).cast("timestamp_ntz")
    rows = one(spark, [("E1",), (None,)], "e string", activity_id(ts, "e").alias("a"))
    assert [r.a for r in rows] == ["2026-11-01 00:01:38-E1", None]
