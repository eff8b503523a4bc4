"""Monthly jobs, sketches and stream history on small made-up rows."""

import datetime
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telcoflow.operators.location import substitute_cell_key
from telcoflow.plans.monthly import HIERARCHIES, busy_hours, current_subscribers, fee_levels, fee_totals
from telcoflow.plans.reports import cell_day_sketches, returning_subscribers, subscribers_per_cell_day
from telcoflow.session import SCALE_SETTINGS, apply_scale_settings

SUBSCRIBER = "msisdn string, trx_date string, subs_id string, status string, cust_type_desc string, cust_subtype_desc string"


def test_current_subscribers_do_not_depend_on_the_order_of_updates(spark):
    old = spark.createDataFrame([("1", "d1", "a", "ON", None, "x"), ("2", "d1", "b", "ON", "t", "x"), ("2", "d0", "c", "OFF", "t", "x")], SUBSCRIBER)
    new = spark.createDataFrame([("2", "d2", "b", "OFF", "t", "x"), ("3", "d2", "d", "ON", "t", "x"), ("1", "d2", "a", "ON", None, "x")], SUBSCRIBER)
    once = current_subscribers(old, new)
    assert {(r.msisdn, r.subs_id, r.status, r.change) for r in once.collect()} == {("1", "a", "ON", "SAME"), ("2", "b", "OFF", "CHANGED"), ("3", "d", "ON", "NEW")}
    twice = current_subscribers(once.drop("change"), new).drop("change")
    assert sorted(twice.collect()) == sorted(once.drop("change").collect())
    assert {r.change for r in current_subscribers(old, new.limit(0)).collect()} == {"SAME"}


def test_busy_hours_break_ties_by_events_then_hour(spark):
    rows = [("c", "2026-11-01", h, v) for h, v in [(5, " 10 "), (5, None), (7, "6"), (7, "4"), (9, "10"), (3, "1.5")]]
    events = spark.createDataFrame(rows, "lacci_id string, trx_date string, trx_hour int, total_volume string")
    assert [tuple(r)[2:] for r in busy_hours(events).collect()] == [(5, 10, 2, 30, 6)]


def test_fee_totals_keep_missing_groups_apart(spark):
    rows = [("RCG_GOOD", "2026-11-01", r, "L", 1, "2.5") for r in (None, "", "UNKNOWN", "")] + [("RCG_REJECT", "2026-11-01", "", "L", 1, "9")]
    mart = spark.createDataFrame(rows, "source string, trx_date string, region_sales string, l4_name string, trx long, rev string")
    mart = mart.withColumns({"trx_date": F.to_date("trx_date"), "rev": F.col("rev").cast("decimal(20,4)")})
    assert {(r.month, r.region_sales, r.trx, float(r.rev)) for r in fee_totals(mart).collect()} == {("2026-11", None, 1, 2.5), ("2026-11", "", 2, 5.0), ("2026-11", "UNKNOWN", 1, 2.5)}


def test_override_replaces_all_keys_but_a_bare_separator(spark):
    payments = spark.createDataFrame([(i, s, k) for i, (s, k) in enumerate([("a", "e"), ("a", "|"), ("b", None), ("-99", "e"), ("-99", "")])], "line_no long, subs_id string, trx_lacci string")
    mtd = spark.createDataFrame([("a", "d", "mtd"), ("b", "d", "mtd"), ("-99", "d", "x")], "subs_id string, trx_date string, lacci_id string")
    mm = spark.createDataFrame([("a", "d", "mm"), ("-99", "d", "x")], "subs_id string, mm_date string, lacci_id string")
    found = {r.line_no: (r.cell_key, r.key_source) for r in substitute_cell_key(payments, mtd, mm, mode="override").collect()}
    assert found == {0: ("mm", "MM"), 1: ("|", "NONE"), 2: ("mtd", "MTD"), 3: ("e", "EVENT"), 4: ("", "NONE")}


def test_distinct_subscribers_are_exact_for_small_groups(spark):
    good = spark.range(3000).selectExpr("date'2026-11-01' AS trx_date", "'c' || id % 2 AS lacci_id", "cast(id % 500 AS string) AS msisdn")
    assert {(r.lacci_id, r.subscribers_est) for r in subscribers_per_cell_day(good).collect()} == {("c0", 250.0), ("c1", 250.0)}


def test_scale_settings_leave_the_callers_choice(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "-1")
        apply_scale_settings(spark)
        assert spark.conf.get(name) == "-1" and name in SCALE_SETTINGS
    finally:
        spark.conf.set(name, before)


def test_fee_levels_against_plain_counting(spark):
    rng, names = random.Random(4), [c for h in HIERARCHIES.values() for c in h]
    rows = [(rng.choice("AB"), rng.choice(["2026-11-30", "2026-12-01", None]), rng.choice([None, *"123"]), 1, 1.5, *(rng.choice([None, "x", "y"]) for _ in names)) for _ in range(60)]
    mart = spark.createDataFrame(rows, "source string, trx_date string, msisdn string, trx long, rev double, " + ", ".join(f"{n} string" for n in names))
    expected = {}
    for source, day, number, trx, rev, *places in rows:
        place = dict(zip(names, places))
        for hierarchy, columns in HIERARCHIES.items():
            for level in range(len(columns) + 1):
                key = (source, day and day[:7], hierarchy, level, *([place[c] for c in columns[:level]] + [None] * (5 - level)))
                total = expected.setdefault(key, [0, 0, set()])
                total[0], total[1] = total[0] + trx, total[1] + rev
                total[2] |= {number} - {None}
    found = {tuple(r)[:9]: (r.trx, float(r.rev), r.subscribers) for r in fee_levels(mart).collect()}
    assert found == {k: (n, rev, len(who)) for k, (n, rev, who) in expected.items()}


def test_returning_subscribers_against_sets(spark):
    rng, first = random.Random(6), datetime.date(2026, 11, 1)
    # Cell "far" skips a week; cell "big" outgrows what a summary holds exactly.
    rows = [(rng.choice(["a", "b", None]), first + datetime.timedelta(rng.randrange(30)), str(rng.randrange(60))) for _ in range(400)]
    rows += [("far", first + datetime.timedelta(d), "1") for d in (0, 1, 15)] + [("a", None, "1")]
    rows += [("big", first + datetime.timedelta(1 + 7 * w), str(n)) for w in (0, 1) for n in range(20_000 * w, 20_000 * w + 40_000)]
    good = spark.createDataFrame(rows, "lacci_id string, trx_date date, msisdn string")
    weeks = {}
    for cell, day, number in rows:
        if day:
            weeks.setdefault((cell, day - datetime.timedelta(day.weekday())), set()).add(number)
    found = {(r.lacci_id, r.week_start): (r.subscribers_est, r.returning_est) for r in returning_subscribers(cell_day_sketches(good)).collect()}
    assert set(found) == set(weeks)
    for (cell, week), now in weeks.items():
        before = weeks.get((cell, week - datetime.timedelta(7)), set())
        slack = 0.05 * len(now | before) if cell == "big" else 0
        assert abs(found[cell, week][0] - len(now)) <= slack and abs(found[cell, week][1] - len(now & before)) <= slack
