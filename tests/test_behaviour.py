"""Profiles, purchase attribution and movements against brute force on small made-up rows."""

import datetime
import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from telcoflow import jobs
from telcoflow.operators.lookup import latest_per_key
from telcoflow.plans import usage
from tests.helpers import assert_same_bag

START = datetime.datetime(2026, 11, 1)


def test_replay_promotes_rows_once_their_subscriber_is_known(spark, tiny_dir):
    rows = jobs.reject_replay_changed_dimensions(spark, tiny_dir).collect()
    assert {r.status_data for r in rows} == {"GOOD", "REJECT"}
    assert all(r.retry_count == 3 for r in rows if r.status_data == "REJECT")
    assert all(r.retry_date == datetime.date(2026, 12, r.retry_count) for r in rows)
    known = spark.read.parquet(f"{tiny_dir}/subscribers.parquet")
    known = latest_per_key(known.unionByName(spark.read.parquet(f"{tiny_dir}/subscriber_updates.parquet").select(*known.columns)), ["msisdn"], newest=["trx_date"])
    assert {r.subs_id for r in rows if r.status_data == "GOOD"} <= {r.subs_id for r in known.collect()}


def test_totals_after_replays_equal_a_recount(spark, tiny_dir):
    sink, rows = jobs._replay_with_updates(spark, tiny_dir)
    recount = usage.usage_summary(usage.published_survivors(sink), jobs.CFG)
    plain = lambda df: [(r.periode, r.filename, r.status_data, r.qty, r.rev or 0) for r in df.collect()]
    assert_same_bag(plain(sink.read("usage_summary")), plain(recount), "totals")
    ledger = sink.read("usage_ledger").filter("round > 0")
    assert ledger.agg(F.sum("qty")).first()[0] == 0
    promoted = rows.filter("status_data = 'GOOD'").count()
    assert promoted > 0 and ledger.filter("status_data = 'GOOD'").agg(F.sum("qty")).first()[0] == promoted
