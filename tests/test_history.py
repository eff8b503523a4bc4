"""Dimension versions by date, and duplicates across daily runs."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from telcoflow import jobs
from telcoflow.operators.history import in_force, latest, versions


def day(text):
    for form in ("%Y-%m-%d", "%Y%m%d"):
        try:
            return datetime.datetime.strptime(text or "", form).date()
        except ValueError:
            pass
    return datetime.date(1, 1, 1)


def chosen(rows, when):
    """Rows are (key, date text, value); the plain rule for one event."""
    order = sorted(rows, key=lambda r: (day(r[1]), tuple((v is not None, v or "") for v in r)))
    first = {}
    for row in order:
        first.setdefault(day(row[1]), row)
    past = [d for d in first if when is None or d <= when]
    return first[max(past) if past else min(first)][2]


def test_versions_against_the_plain_rule(spark):
    rng = random.Random(2)
    dates = ["2026-11-01", "20261101", "2026-11-10", "2026-11-31", "", None, "2026-12-05", "2026-11-20"]
    rows = list({(str(rng.randrange(30)), rng.choice(dates), rng.choice(["a", "b", None])) for _ in range(120)}) + [(None, "2026-11-01", "x")]
    found = versions(spark.createDataFrame(rows, "k string, d string, v string"), ["k"], "d", ["v"])
    days = [None, *(datetime.date(2026, 11, n) for n in (1, 9, 10, 30)), datetime.date(2026, 12, 31), datetime.date(2020, 1, 1)]
    events = spark.createDataFrame([(d,) for d in days], "day date")
    picked = found.join(events, F.lit(True), "full").select("k", "day", in_force(F.col("versions"), F.col("day"))["v"], latest(F.col("versions"))["v"])
    by_key = {}
    for row in rows:
        by_key.setdefault(row[0], []).append(row)
    by_key.pop(None)
    assert {tuple(r) for r in picked.collect()} == {(k, d, chosen(v, d), chosen(v, None)) for k, v in by_key.items() for d in days}


def test_as_of_agrees_with_todays_lookups_where_nothing_changed(spark, tiny_dir):
    rows = jobs.usage_dimensions_as_of_event(spark, tiny_dir)
    assert rows.count() == spark.read.parquet(f"{tiny_dir}/usage_records.parquet").dropna(subset=["timestamp", "a_party", "account_delta"]).count()
    assert 0 < rows.filter("restated").count() < rows.count()
    labels = jobs.usage_product_guarded(spark, tiny_dir).unionByName(jobs.usage_product_cascade(spark, tiny_dir).drop("matched_on"))
    both = rows.filter("not restated").join(labels.withColumnRenamed("l4_name", "now"), ["file_name", "line_no"])
    assert both.filter("l4_name <> now").isEmpty() and both.count() > 0


@pytest.fixture(scope="module")
def feed(spark, tiny_dir):
    """The feed, and one day of it sent again in a file without a date."""
    rows = spark.read.parquet(f"{tiny_dir}/usage_records.parquet")
    last = rows.agg(F.max("file_name")).first()[0]
    return rows.unionByName(rows.filter(F.col("file_name") == last).withColumn("file_name", F.lit("late")))
