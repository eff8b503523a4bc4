"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

Every job reads the feeds and dimensions as ``<folder>/<table>.parquet`` and
returns a DataFrame.  Jobs that publish tables write them under the
session's work folder (see ``telcoflow.session.work_folder``) and return what
they read back.
"""

from __future__ import annotations

import datetime
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoflow.config import RunConfig
from telcoflow.functions.cellkeys import payment_cell_keys, recharge_cell_key, usage_cell_keys
from telcoflow.functions.numbers import to_long, to_money
from telcoflow.functions.tags import pack_location_tag, unpack_location_tag
from telcoflow.functions.text import activity_id, clean_code, has_prefix, prefix_before, service_prefix, split_network_code
from telcoflow.functions.timefmt import in_previous_month, parse_compact_time, period_key, slice_payment_time
from telcoflow.operators import clean
from telcoflow.operators.dedup import USAGE_KEY, assign_record_ids, collapse_fanout, distinct_rows, mark_duplicates, usage_dedup_key
from telcoflow.operators.location import (
    attach_cell,
    attach_history,
    cell_cascade,
    payment_location,
    propagate_unknown_region,
    radio_route,
    substitute_cell_key,
)
from telcoflow.operators.lookup import attach, latest_per_key, subscriber_types
from telcoflow.operators.marts import is_transfer_fee, shape_fee_rows
from telcoflow.operators.products import (
    bonus_product_line,
    label_if_listed,
    normalise_taxonomy,
    one_per_key,
    payment_products,
    usage_products,
)
from telcoflow.operators.quality import gate_sentinel
from telcoflow.operators.union import union_all
from telcoflow.plans import as_of, behaviour, catalogue, communities, daily_duplicates, erasure, forecast, monthly, payment, recall, recharge, reports, usage
from telcoflow.plans.inputs import Inputs
from telcoflow.session import apply_scale_settings, set_checkpoint_folder, work_folder
from telcoflow.sources.delimited import read_delimited, write_delimited
from telcoflow.sources.parquet import read_parquet_declared
from telcoflow.sources.tables import CatalogSink, FolderSink, overwrite_partitions, refresh_table, snapshot_table

CFG = RunConfig()
KEY = ["file_name", "line_no"]


def _inputs(spark: SparkSession, folder: str) -> Inputs:
    apply_scale_settings(spark)
    return Inputs.from_folder(spark, folder)


def _sink(spark: SparkSession, name: str) -> FolderSink:
    return FolderSink(spark, work_folder(spark, name))


def _lineage(df: DataFrame) -> DataFrame:
    """Name the source-file column of published tables ``file_name`` again."""
    return df.withColumnRenamed("filename", "file_name")


# Runs of whole pipelines ---------------------------------------------------------------


def usage_run(spark: SparkSession, folder: str, cfg: RunConfig = CFG) -> FolderSink:
    sink = _sink(spark, "usage")
    usage.usage_daily_run(_inputs(spark, folder), cfg, sink)
    return sink


def recharge_run(spark: SparkSession, folder: str, cfg: RunConfig = CFG) -> FolderSink:
    sink = _sink(spark, "recharge")
    recharge.recharge_daily_run(_inputs(spark, folder), cfg, sink)
    return sink


def payment_run(spark: SparkSession, folder: str, cfg: RunConfig = CFG) -> FolderSink:
    sink = _sink(spark, "payment")
    payment.payment_daily_run(_inputs(spark, folder), cfg, sink)
    return sink


def _usage_stage1(spark: SparkSession, folder: str) -> FolderSink:
    """Usage stage 1 alone: writes invalid rows and the enriched hand-off."""
    inp = _inputs(spark, folder)
    sink = _sink(spark, "usage1")
    stage1 = usage.usage_enrich(inp.usage, inp.subscribers, inp.location_mtd, inp.location_mm, inp.cells, CFG)
    sink.write("usage_invalid", stage1["invalid"])
    sink.write("usage_enriched", stage1["enriched"])
    return sink


def usage_stage1_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Main columns of the usage hand-off, as stage 1 writes it."""
    sink = _usage_stage1(spark, folder)
    cols = ["rec_id", "msisdn", "trx_date", "subs_id", "trx_lacci", "lacci_id", "lacci_closing_flag", "rev"]
    return _lineage(sink.read("usage_enriched")).select(*KEY, *cols)


def usage_stage2_finalise(spark: SparkSession, folder: str) -> DataFrame:
    """Usage stage 2 from the written hand-off: good, reject and duplicate rows with their labels."""
    sink = usage_run(spark, folder)
    cols = [*["l1_name", "l2_name", "l3_name", "l4_name"], "productline_bonus_l4", "status", "status_data"]
    good = sink.read("usage_good").withColumns({"status": F.lit("NODUP"), "status_data": F.lit("GOOD")})
    reject = sink.read("usage_reject").withColumns({"status": F.lit("NODUP"), "status_data": F.lit("REJECT")})
    dups = sink.read("usage_duplicates")
    parts = [_lineage(p).select(*KEY, *cols) for p in (good, reject, dups)]
    return union_all(parts)


def usage_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    return usage.usage_dispositions(usage_run(spark, folder))


def usage_summary(spark: SparkSession, folder: str) -> DataFrame:
    return usage_run(spark, folder).read("usage_summary")


def recharge_stage1_enrich(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    sink = _sink(spark, "recharge1")
    stage1 = recharge.recharge_enrich(inp.recharges, inp.subscribers, inp.location_mtd, inp.location_mm, inp.cells, CFG)
    sink.write("recharge_invalid", stage1["invalid"])
    sink.write("recharge_enriched", stage1["enriched"])
    cols = ["rec_id", "trx_date", "msisdn", "subs_id", "cust_type_desc", "trx_lacci", "lacci_id", "lacci_closing_flag", "flag_status"]
    return _lineage(sink.read("recharge_enriched")).select(*KEY, *cols)


def _recharge_outcomes(sink: FolderSink) -> DataFrame:
    parts = []
    for name, outcome in [
        ("recharge_dup1", "DUP1"),
        ("recharge_dup2", "DUP2"),
        ("recharge_dup3", "DUP3"),
        ("recharge_good", "GOOD"),
        ("recharge_reject", "REJECT"),
    ]:
        parts.append(_lineage(sink.read(name)).select(*KEY, "rec_id", "lacci_id", F.lit(outcome).alias("outcome")))
    return union_all(parts)


def recharge_stage2_finalise(spark: SparkSession, folder: str) -> DataFrame:
    return _recharge_outcomes(recharge_run(spark, folder))


def recharge_dedup_stages(spark: SparkSession, folder: str) -> DataFrame:
    out = _recharge_outcomes(recharge_run(spark, folder))
    return out.select(*KEY, F.when(F.col("outcome").startswith("DUP"), F.col("outcome")).alias("dup_reason"))


def recharge_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    return recharge.recharge_dispositions(recharge_run(spark, folder))


def recharge_summary(spark: SparkSession, folder: str) -> DataFrame:
    return recharge_run(spark, folder).read("recharge_summary")


def transfer_fee_mart(spark: SparkSession, folder: str) -> DataFrame:
    sink = recharge_run(spark, folder)
    cols = [
        "source", "trx_date", "msisdn", "subs_id", "lacci_id", "lacci_closing_flag", "node_type", "area_sales",
        "region_sales", "branch", "subbranch", "cluster_sales", "provinsi", "kabupaten", "kecamatan", "kelurahan",
        "indicator_4g", "l1_name", "l2_name", "l3_name", "l4_name", "offer_id", "trx", "rev", "dur", "vol",
    ]
    return sink.read("fee_mart_good").unionByName(sink.read("fee_mart_reject")).select(*cols)


def fee_mart_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Month-to-date transfer-fee revenue per sales region and product label, for finance."""
    return monthly.fee_totals(transfer_fee_mart(spark, folder))


def apply_subscriber_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The subscriber table after its daily updates, written as a new table, and what changed for each number."""
    inp = _inputs(spark, folder)
    current = monthly.current_subscribers(inp.subscribers, spark.read.parquet(f"{folder}/subscriber_updates.parquet"))
    sink = _sink(spark, "subscribers")
    sink.write("subscribers_with_change", current)
    sink.write("subscribers", sink.read("subscribers_with_change").drop("change"))
    columns = ["msisdn", "trx_date", "subs_id", "status", "cust_type_desc", "cust_subtype_desc", "change"]
    return sink.read("subscribers_with_change").select(*columns)


def cell_busy_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Each cell's busiest hour per day by data volume, from first copies of valid usage events."""
    inp = _inputs(spark, folder)
    located = reports.in_known_cells(usage.first_copies(inp.usage).filter("trx_date IS NOT NULL"), inp.cells)
    return monthly.busy_hours(located.select(F.col("cell.lacci_id").alias("lacci_id"), "trx_date", "trx_hour", "total_volume"))


def regency_mobility_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Daily subscriber movements between regencies, from consecutive located usage events."""
    inp = _inputs(spark, folder)
    events = usage.first_copies(inp.usage).filter("trx_date IS NOT NULL AND trim(a_party) <> ''")
    return behaviour.regency_moves(behaviour.place_events(events, inp.cells))


def subscriber_month_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each subscriber's month across usage, top-ups and purchases, for customer value and churn work."""
    return behaviour.month_profile(_good_events(spark, folder), month="2026-11")


def purchase_topup_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """The top-up that each good plan purchase was most likely paid from."""
    purchases = payment_run(spark, folder).read("payment_good")
    return behaviour.attribute_purchases(purchases, recharge_run(spark, folder).read("recharge_good"))


def publish_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every detail table one recharge stage-2 run publishes."""
    sink = recharge_run(spark, folder)
    names = ["recharge_dup1", "recharge_dup2", "recharge_dup3", "recharge_good", "recharge_reject"]
    counts = [sink.read(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n in names]
    return union_all(counts)


def payment_stage1_enrich(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    sink = _sink(spark, "payment1")
    sink.write("payment_enriched", payment.payment_enrich(inp.payments, inp.subscribers, CFG))
    cols = ["trx_date", "trx_hour", "msisdn", "offer_id", "plan_price", "bundling_id", "trx_lacci", "subs_id", "cust_type_desc", "cust_subtype_desc"]
    return _lineage(sink.read("payment_enriched")).select(*KEY, *cols)


def payment_stage2_finalise(spark: SparkSession, folder: str) -> DataFrame:
    sink = payment_run(spark, folder)
    cols = ["lacci_id", "lacci_closing_flag", "l4_name", "l1_name"]
    good = _lineage(sink.read("payment_good")).select(*KEY, *cols, F.lit("GOOD").alias("status"))
    reject = _lineage(sink.read("payment_reject")).select(*KEY, *cols, F.col("status_reject").alias("status"))
    return good.unionByName(reject)


def payment_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    return payment.payment_dispositions(payment_run(spark, folder))


def all_runs(spark: SparkSession, inputs: Inputs) -> list[FolderSink]:
    """The usage, recharge and payment pipelines over ``inputs``, each in a new folder of its own."""
    apply_scale_settings(spark)
    runs = []
    for feed, run in (("usage", usage.usage_daily_run), ("recharge", recharge.recharge_daily_run), ("payment", payment.payment_daily_run)):
        runs.append(_sink(spark, feed))
        run(inputs, CFG, runs[-1])
    return runs


def daily_runs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run all three pipelines on ``inputs``; returns what became of every feed line."""
    usage_sink, recharge_sink, payment_sink = all_runs(spark, inputs)
    parts = {
        "usage": usage.usage_dispositions(usage_sink),
        "recharge": recharge.recharge_dispositions(recharge_sink),
        "payment": payment.payment_dispositions(payment_sink),
    }
    return union_all([d.select(F.lit(feed).alias("feed"), "file_name", F.col("line_no").alias("line"), "disposition") for feed, d in parts.items()])


def reconcile_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    parts = [
        (usage_daily_run(spark, folder), "usage", inp.usage),
        (recharge_daily_run(spark, folder), "recharge", inp.recharges),
        (payment_daily_run(spark, folder), "payment", inp.payments),
    ]
    return union_all([reports.reconcile(d, feed, name) for d, name, feed in parts])


# Building blocks on the raw feeds --------------------------------------------------------


def parse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    u = _inputs(spark, folder).usage
    ts = parse_compact_time("timestamp")
    return u.select(*KEY, ts.alias("timestamp_r")).withColumns(
        {"trx_date": F.to_date("timestamp_r"), "trx_hour": F.hour("timestamp_r")}
    )


def require_fields(spark: SparkSession, folder: str) -> DataFrame:
    u = _inputs(spark, folder).usage
    ok = usage.is_valid(u)
    return u.select(*KEY, F.when(ok, F.lit("OK")).otherwise(F.lit("MISSING")).alias("check"))


def assign_record_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    u = _inputs(spark, folder).usage
    return assign_record_ids(u.filter(usage.is_valid(u)).select(*KEY)).select(*KEY, "rec_id")


def usage_cell_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    u = _inputs(spark, folder).usage
    display, key = usage_cell_keys("cell_id", "future_string3")
    return u.select(*KEY, display.alias("cell_id_out"), key.alias("trx_lacci"))


def recharge_cell_key_job(spark: SparkSession, folder: str) -> DataFrame:
    r = _inputs(spark, folder).recharges
    return r.select(*KEY, recharge_cell_key("a_number_location", "indicator_4g").alias("trx_lacci"))


def payment_cell_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    p = _inputs(spark, folder).payments
    display, key = payment_cell_keys("cell_id", "indicator_4g")
    return p.select(*KEY, display.alias("cell_id_out"), key.alias("trx_lacci"))


def split_network_code_job(spark: SparkSession, folder: str) -> DataFrame:
    mcc, mnc = split_network_code("mcc_mnc")
    return _inputs(spark, folder).usage.select(*KEY, mcc.alias("mcc"), mnc.alias("mnc"))


def offer_from_bonus(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).usage.select(*KEY, prefix_before("bonus_consumed").alias("offer_id"))


def network_activity_id(spark: SparkSession, folder: str) -> DataFrame:
    u = _inputs(spark, folder).usage
    return u.select(*KEY, activity_id(parse_compact_time("timestamp"), "event_id").alias("network_activity_id"))


def clean_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    r = _inputs(spark, folder).recharges
    return r.select(
        *KEY,
        clean_code("recharge_method").alias("recharge_method_clean"),
        clean_code("credit_indicator").alias("credit_indicator_clean"),
        clean_code("indicator_4g", upper=False).alias("indicator_4g_clean"),
    )


def usage_event_kind(spark: SparkSession, folder: str) -> DataFrame:
    u = _inputs(spark, folder).usage
    return u.select(
        *KEY,
        F.coalesce(F.col("service_filter").contains("GPRS"), F.lit(False)).alias("is_data"),
        service_prefix("service_filter").alias("prefix"),
    )


def parse_amounts(spark: SparkSession, folder: str) -> DataFrame:
    r = _inputs(spark, folder).recharges
    return r.select(
        *KEY,
        to_money("recharge_amount").alias("recharge_amount"),
        to_money("deltabalance").alias("deltabalance"),
        to_long("balance_before").alias("balance_before"),
    )


def period_key_job(spark: SparkSession, folder: str) -> DataFrame:
    r = _inputs(spark, folder).recharges
    return r.select(*KEY, period_key(F.to_date(parse_compact_time("timestamp"))).alias("period"))


def slice_payment_time_job(spark: SparkSession, folder: str) -> DataFrame:
    d, t = slice_payment_time("payment_timestamp")
    return _inputs(spark, folder).payments.select(*KEY, d.alias("trx_date"), t.alias("trx_hour"), d.alias("event_date"))


def previous_month_history(spark: SparkSession, folder: str, run_date=None) -> DataFrame:
    mtd = _inputs(spark, folder).location_mtd
    day = F.try_to_timestamp(F.col("trx_date"), F.lit("yyyy-MM-dd")).cast("date")
    keep = F.coalesce(in_previous_month(day, run_date or CFG.run_date), F.lit(False))
    return mtd.filter(keep).select("trx_date", "subs_id", "msisdn", "lacci_id")


def conform_usage_layout(spark: SparkSession, folder: str) -> DataFrame:
    u = _inputs(spark, folder).usage
    layout = ["msisdn", "a_party", "account_owner", "vlr_num", "rated_date_time", "location_number_a", "location_number_b"]
    return clean.conform(u, KEY + layout, clean.USAGE_RENAMES)


def stamp_run_fields(spark: SparkSession, folder: str) -> DataFrame:
    u = clean.stamp(_inputs(spark, folder).usage, clean.usage_run_fields(CFG))
    cols = ["brand", "sitename", "load_user", "number_of_reroutings", "discount_amount", "retry_count", "pre_post_flag", "retry_ts"]
    return u.select(*KEY, *cols)


def fill_usage_defaults(spark: SparkSession, folder: str) -> DataFrame:
    u = clean.fill_usage_defaults(_inputs(spark, folder).usage)
    return u.select(*KEY, "imsi", "call_duration", "charging_id", "cifa", "account_balance", "rounded_duration")


def recode_usage_fields(spark: SparkSession, folder: str) -> DataFrame:
    u = clean.recode_usage_fields(_inputs(spark, folder).usage)
    return u.select(*KEY, "roaming_flag", "b_party")


def route_usage_by_service(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).usage.select(*KEY, clean.route_by_service().alias("service"))


def filter_transfer_fee(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    fees = inp.recharges.filter(is_transfer_fee()).select(F.lit("recharge").alias("kind"), F.col("recharge_id").alias("code"))
    bonus = inp.bonus.filter(clean.code_equals("source", "PAYD")).select(F.lit("bonus").alias("kind"), F.col("l4").alias("code"))
    return fees.unionByName(bonus)


def signed_usage_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return clean.signed_amounts(_inputs(spark, folder).usage).select(*KEY, "rev", "unapplied_amount")


def resolve_payment_offer(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).payments.select(*KEY, clean.resolve_offer(CFG.special_plan).alias("offer_id"))


def union_feed_events(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    parts = [
        inp.usage.select(F.lit("usage").alias("feed"), *KEY, F.col("a_party").alias("msisdn"), F.col("timestamp").alias("event_text")),
        inp.recharges.select(F.lit("recharge").alias("feed"), *KEY, "msisdn", F.col("timestamp").alias("event_text")),
        inp.payments.select(F.lit("payment").alias("feed"), *KEY, F.col("msisdn_1").alias("msisdn"), F.col("payment_timestamp").alias("event_text")),
    ]
    return union_all(parts)


def distinct_payments(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_rows(_inputs(spark, folder).payments)


def one_product_per_key(spark: SparkSession, folder: str) -> DataFrame:
    p = one_per_key(_inputs(spark, folder).products)
    return p.select("rkey", "updated_date", "service_type", "mapping_key_type", "product_name", "l1_name", "l2_name", "l3_name", "l4_name")


def normalise_product_labels(spark: SparkSession, folder: str) -> DataFrame:
    p = normalise_taxonomy(_inputs(spark, folder).products)
    return p.select("rkey", "updated_date", "l1_name", "l2_name", "l3_name", "l4_name")


# Lookups ----------------------------------------------------------------------------------


def subscriber_lookup(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    out = subscriber_types(inp.recharges, inp.subscribers)
    return out.select(*KEY, "subs_id", "cust_type_desc", "cust_subtype_desc")


def payment_subscriber_lookup(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    out = subscriber_types(inp.payments, inp.subscribers, number="msisdn_1", unknown_on_null=True)
    return out.select(*KEY, "subs_id", "cust_type_desc", "cust_subtype_desc")


def attach_location_history(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    out = subscriber_types(inp.recharges, inp.subscribers)
    out = attach_history(out, inp.location_mtd, "mtd", "trx_date")
    out = attach_history(out, inp.location_mm, "mm", "mm_date")
    return out.select(
        *KEY,
        F.col("mtd").isNotNull().alias("mtd_hit"),
        F.col("mtd.lacci_id").alias("mtd_lacci_id"),
        F.coalesce(F.col("mtd.area"), F.lit("UNKNOWN")).alias("mtd_area"),
        F.col("mtd.lac").alias("mtd_lac"),
        F.col("mm").isNotNull().alias("mm_hit"),
        F.col("mm.lacci_id").alias("mm_lacci_id"),
        F.coalesce(F.col("mm.area"), F.lit("UNKNOWN")).alias("mm_area"),
        F.col("mm.region_sales").alias("mm_region_sales"),
    )


def cell_lookup_by_radio(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    r = inp.recharges.withColumn("trx_lacci", recharge_cell_key("a_number_location", "indicator_4g"))
    key = F.col("trx_lacci")
    out = attach_cell(r, inp.cells, key, radio_route(F.col("indicator_4g")), never_matches=key.isNull(), salt_from=KEY)
    return out.select(
        *KEY,
        "trx_lacci",
        F.col("cell").isNotNull().alias("cell_hit"),
        F.col("cell.lacci_id").alias("cell_lacci_id"),
        F.col("cell.area").alias("cell_area_sales"),
        F.col("cell.node_type").alias("cell_node"),
    )


def resolve_location(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    r = recharge.normalise(inp.recharges, CFG)
    out = recharge.locate(r, inp.subscribers, inp.location_mtd, inp.location_mm, inp.cells, unique=True)
    return out.select(*KEY, "lacci_id", "lacci_closing_flag", "lac", "ci", "node_type", "area_sales", "region_sales", "branch", "kelurahan")


def skew_safe_cell_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.usage_cell_lookup(_inputs(spark, folder)).select(*KEY, "trx_lacci", "cell_hit", "cell_lacci_id")


def split_by_cell_match(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    _, key = payment_cell_keys("cell_id", "indicator_4g")
    p = inp.payments.withColumn("trx_lacci", key)
    cells = latest_per_key(inp.cells.select("lacci_id", "file_date", "lac", "area_sales"), ["lacci_id"], newest=["file_date"])
    out = attach(p, cells, [F.col("trx_lacci")], ["lacci_id"], ["lac", "area_sales"], "_cell")
    return out.select(*KEY, F.col("_cell").isNotNull().alias("matched"), F.col("_cell.lac").alias("lac"), F.col("_cell.area_sales").alias("area_sales"))


def _payment_stage1(spark: SparkSession, folder: str) -> tuple[Inputs, DataFrame]:
    inp = _inputs(spark, folder)
    return inp, _lineage(payment.payment_enrich(inp.payments, inp.subscribers, CFG))


def payment_cell_key_substitution(spark: SparkSession, folder: str) -> DataFrame:
    inp, p = _payment_stage1(spark, folder)
    return substitute_cell_key(p, inp.location_mtd, inp.location_mm).select(*KEY, "cell_key", "key_source")


def payment_cell_key_override(spark: SparkSession, folder: str) -> DataFrame:
    """Payment cell keys replaced by the subscriber's usual cell even where the event has its own."""
    inp, p = _payment_stage1(spark, folder)
    return substitute_cell_key(p, inp.location_mtd, inp.location_mm, mode="override").select(*KEY, "cell_key", "key_source")


def _payment_cascade(spark: SparkSession, folder: str) -> DataFrame:
    inp, p = _payment_stage1(spark, folder)
    out = substitute_cell_key(p, inp.location_mtd, inp.location_mm)
    return payment_location(cell_cascade(out, inp.cells))


def payment_cell_cascade(spark: SparkSession, folder: str) -> DataFrame:
    return _payment_cascade(spark, folder).select(*KEY, "lacci_id", "lacci_closing_flag", "area_sales", "region_sales", "branch")


def location_tag(spark: SparkSession, folder: str) -> DataFrame:
    out = _payment_cascade(spark, folder)
    tag = pack_location_tag("lacci_closing_flag", "lacci_id")
    flag, ident = unpack_location_tag(tag)
    return out.select(*KEY, tag.alias("lacci_id_flag"), flag.alias("lacci_closing_flag_out"), ident.alias("lacci_id_out"))


def payment_branch_union(spark: SparkSession, folder: str) -> DataFrame:
    inp, p = _payment_stage1(spark, folder)
    rows = substitute_cell_key(p, inp.location_mtd, inp.location_mm).drop("file_name", "line_no", "_mtd_key", "_mm_key")
    return reports.branch_union(rows, inp.cells).select("msisdn", "bss_order_id", "cell_key", "branch")


def payment_product_lookup(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    p = inp.payments.withColumn("offer_id", clean.resolve_offer(CFG.special_plan))
    return payment_products(p, inp.products).select(*KEY, "l1_name", "l2_name", "l3_name", "l4_name")


def payment_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    inp, p = _payment_stage1(spark, folder)
    kept = payment.mark_repeats(p.withColumnRenamed("file_name", "filename")).filter(~F.col("repeat")).drop("repeat")
    out = payment.resolve(kept, inp.location_mtd, inp.location_mm, inp.cells, inp.products)
    return _lineage(out).select(*KEY, "status")


def _usage_products_input(spark: SparkSession, folder: str) -> tuple[Inputs, DataFrame]:
    inp = _inputs(spark, folder)
    u = clean.recode_usage_fields(inp.usage).withColumn("offer_id", prefix_before("bonus_consumed"))
    return inp, u


def usage_product_guarded(spark: SparkSession, folder: str) -> DataFrame:
    inp, u = _usage_products_input(spark, folder)
    u = u.filter(has_prefix("service_filter", "1_") | has_prefix("service_filter", "5_"))
    return usage_products(u, inp.products).select(*KEY, "l1_name", "l2_name", "l3_name", "l4_name")


def usage_product_cascade(spark: SparkSession, folder: str) -> DataFrame:
    inp, u = _usage_products_input(spark, folder)
    u = u.filter(has_prefix("service_filter", "2_") | has_prefix("service_filter", "3_"))
    return usage_products(u, inp.products).select(*KEY, "matched_on", "l1_name", "l2_name", "l3_name", "l4_name")


def usage_bonus_lookup(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    u = inp.usage.withColumn("offer_id", prefix_before("bonus_consumed"))
    return bonus_product_line(u, inp.bonus).select(*KEY, "offer_id", "productline_bonus_l4")


# Stage-1 based steps -------------------------------------------------------------------------


def _usage_handoff(spark: SparkSession, folder: str) -> tuple[Inputs, DataFrame]:
    inp = _inputs(spark, folder)
    stage1 = usage.usage_enrich(inp.usage, inp.subscribers, inp.location_mtd, inp.location_mm, inp.cells, CFG)
    return inp, stage1["enriched"]


def usage_duplicate_key(spark: SparkSession, folder: str) -> DataFrame:
    _, h = _usage_handoff(spark, folder)
    return _lineage(usage_dedup_key(h)).select(*KEY, *USAGE_KEY)


def usage_mark_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    _, h = _usage_handoff(spark, folder)
    out = mark_duplicates(usage_dedup_key(h.drop("status")), USAGE_KEY, ["filename", "rec_id"])
    return _lineage(out).select(*KEY, "rangking", "status")


def rank_usage_copies(spark: SparkSession, folder: str) -> DataFrame:
    _, h = _usage_handoff(spark, folder)
    out = mark_duplicates(usage_dedup_key(h.drop("status")), USAGE_KEY, ["filename", "rec_id"], first_cols=["filename", "line_no"])
    out = out.filter(F.col("rangking") > 1)
    return _lineage(out).select(*KEY, "rangking", F.col("first_filename").alias("first_file_name"), "first_line_no")


def usage_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    inp, h = _usage_handoff(spark, folder)
    out = usage.label(h, inp.products, inp.bonus)
    return _lineage(out).select(*KEY, "status_data", F.col("reasons").cast("int").alias("reasons"))


def _recharge_handoff(spark: SparkSession, folder: str) -> tuple[Inputs, DataFrame]:
    inp = _inputs(spark, folder)
    stage1 = recharge.recharge_enrich(inp.recharges, inp.subscribers, inp.location_mtd, inp.location_mm, inp.cells, CFG)
    return inp, stage1["enriched"]


def recharge_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    _, h = _recharge_handoff(spark, folder)
    return _lineage(gate_sentinel(h.drop("status_data"))).select(*KEY, "lacci_id", "status_data")


def propagate_unknown_region_job(spark: SparkSession, folder: str) -> DataFrame:
    _, h = _recharge_handoff(spark, folder)
    return _lineage(propagate_unknown_region(h)).select(*KEY, "lacci_id", "lac", "area_sales", "branch", "kelurahan")


def collapse_join_fanout(spark: SparkSession, folder: str) -> DataFrame:
    _, h = _recharge_handoff(spark, folder)
    return _lineage(collapse_fanout(h, recharge.HANDOFF)).select(*KEY, "lacci_id", "kept")


def _fee_input(spark: SparkSession, folder: str) -> tuple[Inputs, DataFrame]:
    inp = _inputs(spark, folder)
    sink = recharge_run(spark, folder)
    survivors = recharge.published_survivors(sink)
    return inp, shape_fee_rows(survivors.filter(is_transfer_fee()), CFG)


def shape_fee_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    _, rows = _fee_input(spark, folder)
    return _lineage(rows).select(*KEY, "offer_id", "source", "trx", "rev", "dur", "vol", "event_date", "mm_closing_flag")


def fee_bonus_labels(spark: SparkSession, folder: str) -> DataFrame:
    inp, rows = _fee_input(spark, folder)
    return _lineage(label_if_listed(rows, inp.bonus, CFG.fee_labels)).select(*KEY, "listed", "l4_name")


# Sources and sinks -----------------------------------------------------------------------------


def read_parquet_declared_job(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["subs_id", "msisdn", "cust_type_desc", "cust_subtype_desc", "price_plan_id"]
    return read_parquet_declared(spark, f"{folder.rstrip('/')}/subscribers.parquet", cols)


def write_delimited_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export payments as ``~``-separated text to a new path and read it back by position."""
    p = _inputs(spark, folder).payments
    path = work_folder(spark, "payments-text")
    write_delimited(p, path, sep="~")
    back = read_delimited(spark, path, p.columns, sep="~").withColumn("line_no", F.col("line_no").cast("bigint"))
    return back.select("payment_timestamp", "msisdn_1", "plan_id", "plan_price", "cell_id", "file_name", "line_no")


def _run_database(spark: SparkSession, name: str) -> CatalogSink:
    """A catalogue database of this run, stored in the session's work folder."""
    location = work_folder(spark, name)
    return CatalogSink(spark, f"{name}_{location.rsplit('-', 1)[-1]}", location)


def snapshot_table_job(spark: SparkSession, folder: str) -> DataFrame:
    sink = _run_database(spark, "telcoflow_dims")
    t = snapshot_table(spark, f"{folder.rstrip('/')}/location_mtd.parquet", sink.path("location_mtd"))
    return t.select("trx_date", "subs_id", "lacci_id", "msisdn", "area_sales")


def refresh_table_job(spark: SparkSession, folder: str) -> DataFrame:
    cells = _inputs(spark, folder).cells
    table = _run_database(spark, "telcoflow_out").path("cells")
    refresh_table(cells, table)
    refresh_table(cells, table)
    return spark.table(table).select("lacci_id", "eci", "cgi_post", "area_sales")


def daily_partition_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    sink = usage_run(spark, folder)
    good = sink.read("usage_good")
    path = work_folder(spark, "usage-good-by-day")
    overwrite_partitions(good, path, ["trx_date"])
    overwrite_partitions(good.filter(F.col("trx_date") == F.lit("2026-11-15").cast("date")), path, ["trx_date"])
    back = spark.read.parquet(path)
    return back.groupBy(F.col("trx_date").cast("date").alias("trx_date")).agg(F.count(F.lit(1)).alias("rows"))


# Reports ------------------------------------------------------------------------------------------


def reject_reason_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reject_reasons(usage_run(spark, folder).read("usage_reject"))


def _good_events(spark: SparkSession, folder: str) -> DataFrame:
    return reports.good_events(usage_run(spark, folder), recharge_run(spark, folder), payment_run(spark, folder))


def daily_revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_revenue(_good_events(spark, folder))


def usual_cell_month_to_date(spark: SparkSession, folder: str) -> DataFrame:
    return reports.usual_cell(_inputs(spark, folder), month="2026-11")


def approx_subscribers_per_cell_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.subscribers_per_cell_day(usage_run(spark, folder).read("usage_good"))


def returning_subscribers_by_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Returning subscribers per cell and week, from summaries stored by day; a day that is run again replaces its own."""
    path = work_folder(spark, "cell-subscribers")
    overwrite_partitions(reports.cell_day_sketches(usage_run(spark, folder).read("usage_good")), path, ["trx_date"])
    stored = spark.read.schema("lacci_id string, subscribers binary, trx_date date").parquet(path)
    return reports.returning_subscribers(stored)


def approx_recharge_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.recharge_quantiles(recharge_run(spark, folder).read("recharge_good"))


def dimension_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.key_audit(_inputs(spark, folder))


def unmatched_reference_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct keys that miss the subscriber, cell or product dimension, per feed."""
    inp = _inputs(spark, folder)
    usage_rows = usage_stage1_enrich(spark, folder)
    cells = skew_safe_cell_lookup(spark, folder)
    _, u = _usage_products_input(spark, folder)
    products = usage_products(u.filter(service_prefix("service_filter").isNotNull()), inp.products)
    first_key = F.when(F.col("product_route") == "1_", F.col("offer_id")).when(F.col("product_route") == "5_", F.col("vas_code")).otherwise(F.col("b_party"))
    rcells = cell_lookup_by_radio(spark, folder)
    pay = _inputs(spark, folder).payments
    pay_sub = subscriber_types(pay, inp.subscribers, number="msisdn_1", unknown_on_null=True)
    pcells = split_by_cell_match(spark, folder).join(payment_cell_keys_job(spark, folder).select(*KEY, "trx_lacci"), KEY)
    pprod = payment_products(pay.withColumn("offer_id", clean.resolve_offer(CFG.special_plan)), inp.products)
    rsub = subscriber_types(inp.recharges, inp.subscribers)
    frames = [
        ("usage", "subscriber", usage_rows.select((F.col("subs_id") == "-99").alias("miss"), F.col("msisdn").alias("key"))),
        ("usage", "cell", cells.select((~F.col("cell_hit") & ~F.col("trx_lacci").isin("", "|")).alias("miss"), F.col("trx_lacci").alias("key"))),
        ("usage", "product", products.select((F.col("l4_name") == "NQ").alias("miss"), first_key.alias("key"))),
        ("recharge", "subscriber", rsub.select((F.col("subs_id") == "-99").alias("miss"), F.col("msisdn").alias("key"))),
        ("recharge", "cell", rcells.select((~F.col("cell_hit")).alias("miss"), F.col("trx_lacci").alias("key"))),
        ("payment", "subscriber", pay_sub.select((F.col("subs_id") == "-99").alias("miss"), F.col("msisdn_1").alias("key"))),
        ("payment", "cell", pcells.select((~F.col("matched")).alias("miss"), F.col("trx_lacci").alias("key"))),
        ("payment", "product", pprod.select(F.col("l4_name").isNull().alias("miss"), F.col("offer_id").alias("key"))),
    ]
    return reports.unmatched(frames)


def late_record_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_records(_inputs(spark, folder).usage)


def revenue_forecast_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_forecast(daily_revenue_by_region(spark, folder))


def revenue_forecast_all_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue forecasts per feed and region, and their totals, for the last week of November 2026 and the one after it."""
    return forecast.forecast_levels(daily_revenue_by_region(spark, folder), datetime.date(2026, 11, 1), datetime.date(2026, 12, 1))


def usage_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    return reports.anomaly_scores(_usage_stage1(spark, folder).read("usage_enriched"))


def reject_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected usage enriched again with the current dimensions, until a round promotes nothing."""
    out = usage.replay_rejects(_inputs(spark, folder), usage_run(spark, folder))
    return out.select(*KEY, "status_data", "retry_count")


# Days on which newer subscriber snapshots arrive and rejected usage is tried again.
REPLAY_DAYS = [datetime.datetime(2026, 12, day) for day in (1, 2, 3)]


def _subscriber_updates(spark: SparkSession, folder: str, inp: Inputs) -> DataFrame:
    return read_parquet_declared(spark, f"{folder.rstrip('/')}/subscriber_updates.parquet", inp.subscribers.columns)


def _replay_with_updates(spark: SparkSession, folder: str) -> tuple[FolderSink, DataFrame]:
    """A usage run whose rejects were tried again after each day's subscriber updates, and what became of them."""
    inp = _inputs(spark, folder)
    updates = _subscriber_updates(spark, folder, inp)

    def subscribers_at(day: datetime.datetime) -> DataFrame:
        return inp.subscribers.unionByName(updates.filter(F.col("trx_date") <= day.strftime("%Y-%m-%d")))

    sink = usage_run(spark, folder)
    return sink, usage.replay_rejects(inp, sink, REPLAY_DAYS, len(REPLAY_DAYS), subscribers_at, CFG)


def reject_replay_changed_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected usage tried again after each day's subscriber updates, promoted once its subscriber is known."""
    _, out = _replay_with_updates(spark, folder)
    return out.select(*KEY, "status_data", "retry_count", F.to_date("retry_ts").alias("retry_date"), "subs_id")


def usage_totals_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The usage totals and every correction that three replays booked."""
    sink, _ = _replay_with_updates(spark, folder)
    return sink.read("usage_ledger")


def fee_mart_geography_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly transfer-fee revenue and payers at every level of the sales and administrative geography."""
    return monthly.fee_levels(transfer_fee_mart(spark, folder))


def usage_dimensions_as_of_event(spark: SparkSession, folder: str) -> DataFrame:
    """Usage with the subscriber, cell and product in force on the day of the event."""
    inp = _inputs(spark, folder)
    return as_of.usage_as_of_event(inp.usage, inp.subscribers.unionByName(_subscriber_updates(spark, folder, inp)), inp.cells, inp.products)


def usage_duplicates_across_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every day's usage files as a run of its own, with copies found among all earlier days."""
    sink = _sink(spark, "usage-days")
    return daily_duplicates.mark_days(_inputs(spark, folder).usage, sink)


def calling_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers grouped by whom they call and text."""
    set_checkpoint_folder(spark)
    found = communities.find_communities(communities.contacts(_inputs(spark, folder).usage))
    return found.withColumnRenamed("number", "msisdn")


def usage_file_recall(spark: SparkSession, folder: str, file_name: str | None = None) -> DataFrame:
    """What became of every usage line when one file, by default the first, was withdrawn from the published tables."""
    inp = _inputs(spark, folder)
    sink = usage_run(spark, folder)
    before = usage.usage_dispositions(sink).withColumnRenamed("disposition", "before")
    withdrawn = file_name or inp.usage.agg(F.min("file_name")).first()[0]
    recall.recall_usage_file(sink, withdrawn, inp.products, inp.bonus, CFG)
    after = usage.usage_dispositions(sink).withColumnRenamed("disposition", "after")
    return before.join(after, KEY, "left").select(*KEY, "before", F.coalesce("after", F.lit("WITHDRAWN")).alias("after"))


def subscriber_erasure(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Erase subscribers who have left from all feeds, dimensions and published tables; returns what was replaced where.

    Pass the same ``secret`` each time if replacements have to match those of earlier erasures; by default nobody knows it.
    """
    inp = _inputs(spark, folder)
    set_checkpoint_folder(spark)
    tables = {
        "usage_records": inp.usage,
        "recharges": inp.recharges,
        "payments": inp.payments,
        "subscribers": inp.subscribers,
        "subscriber_updates": _subscriber_updates(spark, folder, inp),
        "location_mtd": inp.location_mtd,
        "location_mm": inp.location_mm,
    }
    people = tables["subscribers"].unionByName(tables["subscriber_updates"])
    values = erasure.departed(people, secret or secrets.token_hex(32)).checkpoint()
    for run in all_runs(spark, inp):
        erasure.erase_tables(run, values)
    _sink(spark, "erased").publish({name: erasure.erase(table, values) for name, table in tables.items()})
    return erasure.erasure_report(tables, values)


def publish_runs_to_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Run all three pipelines and publish their results as catalogue tables; returns each table's width and rows."""
    return catalogue.publish_runs(all_runs(spark, _inputs(spark, folder)), _run_database(spark, "telcoflow_published"))
