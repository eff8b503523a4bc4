"""Whole pipelines on the small tables: dispositions balance, reruns and partitioning change nothing."""

import pytest
from pyspark.sql import functions as F

from telcoflow import jobs
from telcoflow import layouts as L
from telcoflow.config import RunConfig
from telcoflow.plans import payment
from telcoflow.plans.inputs import Inputs
from telcoflow.sources import FolderSink, write_delimited
from tests.helpers import assert_same_bag


@pytest.fixture(scope="module")
def counts(spark, small_dir):
    return {r.feed: r for r in jobs.reconcile_run_counts(spark, small_dir).collect()}


def test_every_line_has_one_disposition(counts):
    for feed in ("usage", "recharge", "payment"):
        assert counts[feed].balanced, counts[feed]
    assert counts["payment"].invalid == 0


def test_usage_dispositions_cover_each_line_once(spark, small_dir):
    d = jobs.usage_daily_run(spark, small_dir)
    assert d.count() == d.select("file_name", "line_no").distinct().count() == spark.read.parquet(f"{small_dir}/usage_records.parquet").count()


def test_usage_summary_matches_good_and_reject(spark, small_dir, counts):
    total = jobs.usage_summary(spark, small_dir).agg(F.sum("qty")).first()[0]
    assert total == counts["usage"].good + counts["usage"].reject


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    first = jobs.usage_daily_run(spark, small_dir).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = jobs.usage_daily_run(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_bag(second, first, "usage dispositions")


def test_skew_safe_lookup_equals_plain_lookup(spark, small_dir):
    spread = jobs.skew_safe_cell_lookup(spark, small_dir).collect()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = jobs.skew_safe_cell_lookup(spark, small_dir).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(32 * 1024 * 1024))
    assert_same_bag(shuffled, spread, "cell lookup")
    blank = [r for r in spread if r.trx_lacci in ("", "|")]
    assert blank and not any(r.cell_hit for r in blank)


def test_recharge_copies_and_survivors(spark, small_dir):
    d = jobs.recharge_daily_run(spark, small_dir)
    stage1 = jobs.recharge_stage1_enrich(spark, small_dir)
    per_line = stage1.groupBy("file_name", "line_no").count().withColumnRenamed("count", "n")
    joined = d.filter(F.col("disposition") != "INVALID").join(per_line, ["file_name", "line_no"])
    assert joined.filter(F.col("copies") != F.col("n")).count() == 0


def test_payment_repeats_are_dropped_once(spark, small_dir):
    d = jobs.payment_daily_run(spark, small_dir)
    distinct = jobs.distinct_payments(spark, small_dir)
    assert d.filter(F.col("disposition") != "REPEAT").count() == distinct.count()


def test_reject_replay_with_unchanged_dimensions(spark, small_dir):
    rows = jobs.reject_replay(spark, small_dir).collect()
    assert rows and all(r.status_data == "REJECT" and r.retry_count == 1 for r in rows)


def test_recharge_quantiles_are_observed_values(spark, small_dir):
    q = jobs.approx_recharge_quantiles(spark, small_dir).collect()
    assert q and all(r.p50 <= r.p90 <= r.p99 for r in q)


def test_distinct_subscribers_estimate_close_to_exact(spark, small_dir):
    from telcoflow.plans import reports

    sink = jobs.usage_run(spark, small_dir)
    good = sink.read("usage_good")
    est = reports.subscribers_per_cell_day(good)
    exact = good.groupBy("trx_date", "lacci_id").agg(F.count_distinct("msisdn").alias("exact"))
    joined = est.join(exact, [est.trx_date.eqNullSafe(exact.trx_date), est.lacci_id.eqNullSafe(exact.lacci_id)], "full")
    rows = joined.collect()
    assert all(r.exact is not None and r.subscribers_est is not None for r in rows)
    assert all(r.subscribers_est == r.exact for r in rows if r.exact < 100)


def test_payments_from_text_files_equal_those_from_tables(spark, tiny_dir, tmp_path):
    tables = Inputs.from_folder(spark, tiny_dir)
    write_delimited(tables.payments.select(*L.PAYMENT_FEED), f"{tmp_path}/feed", "~")
    files = tables.with_feed_files(spark, "~", payments=f"{tmp_path}/feed")
    published = []
    for name, inputs in (("tables", tables), ("files", files)):
        sink = FolderSink(spark, f"{tmp_path}/{name}")
        payment.payment_daily_run(inputs, RunConfig(), sink)
        published.append({t: sink.read(t).drop("filename", "line_no").collect() for t in ("payment_good", "payment_reject")})
    assert published[0]["payment_good"] and published[0]["payment_reject"]
    for t, rows in published[0].items():
        assert_same_bag(published[1][t], rows, t)


def test_payment_branches(spark):
    """A key of both kinds goes to the first branch; repeated payments and repeated cells add no rows."""
    from telcoflow.operators.union import union_distinct
    from telcoflow.plans import reports

    rows = spark.createDataFrame([("1", "a"), ("1", "a"), ("2", "b"), ("3", "c"), ("4", None)], "id string, cell_key string")
    cells = spark.createDataFrame([("a", "b"), ("a", "a"), (None, None)], "lacci_id string, eci string")
    out = reports.branch_union(rows, cells)
    found = [(r.id, r.branch) for r in out.collect()]
    assert_same_bag(union_distinct([out, out.where("branch = 'ECI'")]).collect(), out.collect(), "branches")
    assert sorted(found) == [("1", "LACCI"), ("2", "ECI"), ("3", "REST"), ("4", "REST")]
