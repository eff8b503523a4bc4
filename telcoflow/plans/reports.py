"""Reports over the feeds and the published tables: reconciliation, audits and analytics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telcoflow.functions.cellkeys import usage_cell_keys
from telcoflow.functions.numbers import to_money
from telcoflow.functions.timefmt import parse_compact_time
from telcoflow.layouts import MONEY
from telcoflow.operators.location import attach_cell, radio_route
from telcoflow.operators.lookup import attach
from telcoflow.operators.marts import recharge_amount
from telcoflow.operators.quality import failing_columns
from telcoflow.operators.union import union_all
from telcoflow.plans.usage import first_copies

_DUPLICATE = ["DUP", "DUP1", "DUP2", "REPEAT"]


def reconcile(dispositions: DataFrame, feed: DataFrame, name: str) -> DataFrame:
    """Input line count against the count of each disposition class, for one feed."""
    marked = feed.select(F.lit("INPUT").alias("disposition")).unionByName(dispositions.select("disposition"))
    d = F.col("disposition")
    counts = marked.agg(
        F.count_if(d == "INPUT").alias("input_rows"),
        F.count_if(d == "INVALID").alias("invalid"),
        F.count_if(d.isin(_DUPLICATE)).alias("duplicate"),
        F.count_if(d == "REJECT").alias("reject"),
        F.count_if(d == "GOOD").alias("good"),
    )
    balanced = F.col("input_rows") == F.col("invalid") + F.col("duplicate") + F.col("reject") + F.col("good")
    return counts.select(F.lit(name).alias("feed"), "input_rows", "invalid", "duplicate", "reject", "good", balanced.alias("balanced"))


def usage_cell_lookup(inp) -> DataFrame:
    """Usage cell lookup that keeps blank keys and hot cells from piling onto one task.

    Blank and NULL keys never match; they are given private spreading values
    (their published ``trx_lacci`` stays the computed key).  4G radio types
    look up the 4G id, all others the lac-ci id.
    """
    _, key = usage_cell_keys("cell_id", "future_string3")
    out = _attach_usage_cell(inp.usage.withColumn("trx_lacci", key), inp.cells)
    return out.withColumns({"cell_hit": F.col("cell").isNotNull(), "cell_lacci_id": F.col("cell.lacci_id")})


def in_known_cells(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Usage rows (with their key ``trx_lacci``) whose cell is found, with the struct ``cell``."""
    return _attach_usage_cell(rows, cells).filter(F.col("cell").isNotNull())


def _attach_usage_cell(rows: DataFrame, cells: DataFrame) -> DataFrame:
    k = F.col("trx_lacci")
    return attach_cell(
        rows,
        cells,
        k,
        radio_route(F.col("future_string3"), with_cgi=False),
        never_matches=k.isNull() | k.isin("", "|"),
        salt_from=["file_name", "line_no"],
    )


def branch_union(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Payments split by the cell key that matches them (LACCI, else ECI, else REST), then unioned distinct.

    Membership in each key set comes from left joins to the distinct keys,
    so no payment row is multiplied by repeated cells.
    """
    lacci = cells.select(F.col("lacci_id").alias("k")).distinct().withColumn("hit", F.lit(True))
    eci = cells.filter(F.col("eci").isNotNull()).select(F.col("eci").alias("k")).distinct().withColumn("hit", F.lit(True))
    out = attach(rows, lacci, [F.col("cell_key")], ["k"], ["hit"], "_lacci")
    out = attach(out, eci, [F.col("cell_key")], ["k"], ["hit"], "_eci")
    branch = F.when(F.col("_lacci").isNotNull(), "LACCI").when(F.col("_eci").isNotNull(), "ECI").otherwise("REST")
    return out.withColumn("branch", branch).drop("_lacci", "_eci").distinct()


def reject_reasons(rejects: DataFrame) -> DataFrame:
    """Rejected rows per day and failing attribute; a row counts once per attribute it fails."""
    exploded = rejects.select("trx_date", F.explode(failing_columns()).alias("column_name"))
    return exploded.groupBy("trx_date", "column_name").agg(F.count(F.lit(1)).alias("rows"))


def good_events(usage_sink, recharge_sink, payment_sink) -> DataFrame:
    """Good rows of all three feeds with ``feed``, number, day, sales region, ``amount`` and data volume."""
    nothing = F.lit(None).cast("string").alias("total_volume")
    u = usage_sink.read("usage_good").select(
        F.lit("usage").alias("feed"), "msisdn", "trx_date", "region_sales", F.col("rev").cast(MONEY).alias("amount"), "total_volume"
    )
    r = (
        recharge_sink.read("recharge_good")
        .dropDuplicates(["filename", "line_no"])
        .select(F.lit("recharge").alias("feed"), "msisdn", "trx_date", "region_sales", recharge_amount().alias("amount"), nothing)
    )
    p = payment_sink.read("payment_good").select(
        F.lit("payment").alias("feed"),
        "msisdn",
        F.try_to_timestamp(F.col("trx_date"), F.lit("yyyy-MM-dd")).cast("date").alias("trx_date"),
        "region_sales",
        F.coalesce(to_money("plan_price"), F.lit(0).cast(MONEY)).alias("amount"),
        nothing,
    )
    return union_all([u, r, p])


def daily_revenue(events: DataFrame) -> DataFrame:
    """Good events and revenue per feed, day and sales region."""
    return events.groupBy("feed", "trx_date", "region_sales").agg(
        F.count(F.lit(1)).alias("events"), F.sum("amount").cast(MONEY).alias("revenue")
    )


def usual_cell(inp, month: str) -> DataFrame:
    """Each subscriber's most used resolved cell in ``month`` (``yyyy-MM``) from non-duplicate valid usage."""
    rows = first_copies(inp.usage)
    rows = rows.filter(F.date_format("trx_date", "yyyy-MM") == month)
    a = F.col("a_party")
    rows = rows.filter(a.isNotNull() & (F.trim(a) != ""))
    located = in_known_cells(rows, inp.cells)
    per_cell = located.groupBy(F.col("a_party").alias("msisdn"), F.col("cell.lacci_id").alias("lacci_id")).agg(
        F.count(F.lit(1)).alias("trx"),
        F.sum(F.coalesce(to_money("call_duration"), F.lit(0).cast(MONEY))).cast("bigint").alias("dur"),
    )
    w = Window.partitionBy("msisdn").orderBy(F.col("trx").desc(), F.col("lacci_id").asc())
    ranked = per_cell.withColumns(
        {"_rn": F.row_number().over(w), "cells_seen": F.count(F.lit(1)).over(Window.partitionBy("msisdn"))}
    )
    return ranked.filter("_rn = 1").select("msisdn", "lacci_id", "trx", "dur", F.col("cells_seen").cast("bigint"))


# Base-2 logarithm of the entries a distinct-count sketch keeps: exact below that, then about 1% relative error.
SKETCH_ENTRIES_LOG2 = 14


def subscribers_per_cell_day(good: DataFrame) -> DataFrame:
    """Distinct subscribers per cell and day, estimated by theta sketches that are merged before the shuffle."""
    sketch = F.theta_sketch_agg("msisdn", SKETCH_ENTRIES_LOG2)
    return good.groupBy("trx_date", "lacci_id").agg(F.theta_sketch_estimate(sketch).cast("double").alias("subscribers_est"))


def cell_day_sketches(good: DataFrame) -> DataFrame:
    """One small summary of the distinct subscribers of each cell and day, for storage by day."""
    dated = good.filter(F.col("trx_date").isNotNull())
    return dated.groupBy("lacci_id", "trx_date").agg(F.theta_sketch_agg("msisdn", SKETCH_ENTRIES_LOG2).alias("subscribers"))


def returning_subscribers(sketches: DataFrame) -> DataFrame:
    """Subscribers per cell and week, and how many of them were there in the week before, from stored daily summaries alone.

    Weeks begin on Monday. Both figures are exact while a week's summary has room for all its subscribers.
    """
    week = F.to_date(F.date_trunc("week", "trx_date")).alias("week_start")
    weeks = sketches.groupBy("lacci_id", week).agg(F.theta_union_agg("subscribers", SKETCH_ENTRIES_LOG2).alias("now"))
    order = Window.partitionBy("lacci_id").orderBy("week_start")
    adjacent = F.lag("week_start").over(order) == F.date_sub("week_start", 7)
    weeks = weeks.withColumn("before", F.when(adjacent, F.lag("now").over(order)))
    returning = F.when(F.col("before").isNotNull(), F.theta_sketch_estimate(F.theta_intersection("now", "before"))).otherwise(0)
    return weeks.select(
        "lacci_id", "week_start", F.theta_sketch_estimate("now").cast("double").alias("subscribers_est"), returning.cast("double").alias("returning_est")
    )


def recharge_quantiles(good: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Daily median, 90th and 99th percentile of good top-up amounts (rank error about 1/accuracy)."""
    amounts = good.dropDuplicates(["filename", "line_no"]).select("trx_date", to_money("recharge_amount").cast("double").alias("amount"))
    amounts = amounts.filter(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = amounts.groupBy("trx_date").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select("trx_date", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def key_audit(inp) -> DataFrame:
    """Lookup keys held by two or more dimension rows, with their row and distinct-row counts."""
    specs: list[tuple[str, str, DataFrame, Column]] = [
        ("subscribers", "msisdn", inp.subscribers, F.col("msisdn")),
        ("location_mtd", "subs_id|msisdn", inp.location_mtd, F.concat(F.col("subs_id"), F.lit("|"), F.col("msisdn"))),
        ("location_mm", "subs_id|msisdn", inp.location_mm, F.concat(F.col("subs_id"), F.lit("|"), F.col("msisdn"))),
        ("cells", "lacci_id", inp.cells, F.col("lacci_id")),
        ("cells", "eci", inp.cells, F.col("eci")),
        ("cells", "cgi_post", inp.cells, F.col("cgi_post")),
        ("products", "rkey", inp.products, F.col("rkey")),
    ]
    parts = []
    for table, key_name, df, key in specs:
        cols = df.columns
        keyed = df.withColumn("_key", key).filter(F.col("_key").isNotNull())
        rows_ = keyed.groupBy("_key", *cols).agg(F.count(F.lit(1)).alias("_n"))
        per_key = rows_.groupBy("_key").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("variants"))
        parts.append(
            per_key.filter(F.col("rows") >= 2).select(
                F.lit(table).alias("table_name"),
                F.lit(key_name).alias("key_name"),
                F.col("_key").alias("key_value"),
                F.col("rows").cast("bigint"),
                F.col("variants").cast("bigint"),
            )
        )
    return union_all(parts)


def unmatched(frames: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Missing rows and distinct non-NULL missing keys per (feed, lookup).

    Each frame has ``miss`` (boolean) and ``key``.
    """
    parts = []
    for feed, lookup, df in frames:
        misses = df.filter(F.coalesce(F.col("miss"), F.lit(False)))
        parts.append(
            misses.agg(F.count(F.lit(1)).alias("missing_rows"), F.count_distinct("key").alias("missing_keys")).select(
                F.lit(feed).alias("feed"), F.lit(lookup).alias("lookup"), "missing_rows", "missing_keys"
            )
        )
    return union_all(parts)


def late_records(feed: DataFrame) -> DataFrame:
    """Files holding events more than a day older than the file's date (characters 5-12 of its name)."""
    file_date = F.try_to_timestamp(F.substring("file_name", 5, 8), F.lit("yyyyMMdd")).cast("date")
    event_date = F.to_date(parse_compact_time("timestamp"))
    days = F.datediff(file_date, event_date)
    late = feed.select("file_name", days.alias("days")).filter(F.col("days") > 1)
    return late.groupBy("file_name").agg(F.count(F.lit(1)).alias("late_rows"), F.max("days").cast("int").alias("max_days_late"))


# Horizon of the revenue forecast, and the month of history it is fitted on, in days.
FORECAST_DAYS = 7
HISTORY_DAYS = 30


def revenue_forecast(daily: DataFrame, horizon: int = FORECAST_DAYS) -> DataFrame:
    """Next days' good revenue per sales region: linear trend times a day-of-week factor.

    The history is the latest ``HISTORY_DAYS`` days, from the first to the last with revenue anywhere; days on which a region earned
    nothing count as 0. Each region (all feeds together) is fitted with a least-squares line over the day number; each weekday's factor is its mean
    revenue over the region's overall mean.  All fitting is done by Spark
    aggregates, per region, so it scales with the number of regions.
    """
    hist = (
        daily.filter(F.col("trx_date").isNotNull())
        .groupBy("region_sales", "trx_date")
        .agg(F.sum("revenue").cast("double").alias("revenue"))
    )
    last = hist.agg(F.max("trx_date").alias("last"))
    month = hist.join(F.broadcast(last), F.col("trx_date") > F.date_sub("last", HISTORY_DAYS)).drop("last")
    span = month.agg(F.sequence(F.min("trx_date"), F.max("trx_date")).alias("days"))
    regions = month.select("region_sales").distinct()
    every_day = regions.join(F.broadcast(span)).select("region_sales", F.explode("days").alias("trx_date"))
    zero = every_day.withColumn("revenue", F.lit(0.0))
    hist = month.unionByName(zero).groupBy("region_sales", "trx_date").agg(F.sum("revenue").alias("revenue"))
    hist = hist.withColumns({"t": F.unix_date("trx_date").cast("double"), "dow": F.dayofweek("trx_date")})
    fit = hist.groupBy("region_sales").agg(
        F.regr_slope("revenue", "t").alias("slope"),
        F.regr_intercept("revenue", "t").alias("intercept"),
        F.avg("revenue").alias("mean"),
        F.count(F.lit(1)).alias("days"),
        F.max("trx_date").alias("last_date"),
    )
    season = hist.groupBy("region_sales", "dow").agg(F.avg("revenue").alias("dow_mean"))
    future = fit.withColumn("forecast_date", F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon))))
    future = future.withColumn("dow", F.dayofweek("forecast_date"))
    out = future.join(season, [future["region_sales"].eqNullSafe(season["region_sales"]), future["dow"] == season["dow"]], "left")
    t = F.unix_date("forecast_date").cast("double")
    trend = F.coalesce(F.col("intercept") + F.col("slope") * t, F.col("mean"))
    factor = F.when(F.col("mean") > 0, F.coalesce(F.col("dow_mean"), F.col("mean")) / F.col("mean")).otherwise(F.lit(1.0))
    forecast = F.greatest(trend * factor, F.lit(0.0))
    return out.select(
        future["region_sales"].alias("region_sales"),
        "forecast_date",
        forecast.cast("decimal(20,4)").alias("revenue_forecast"),
        F.col("days").alias("history_days"),
    )


# Score above which a subscriber-day is flagged, the least history needed, and
# the least spread assumed (absolute, and as a share of the mean).
ANOMALY_Z = 3.0
ANOMALY_MIN_DAYS = 4
SPREAD_FLOOR = 1.0
SPREAD_FLOOR_SHARE = 0.05


def anomaly_scores(enriched: DataFrame) -> DataFrame:
    """Score subscriber-days whose events, revenue or cell spread stand out from the subscriber's other days.

    Each measure's z-score is taken against the mean and standard deviation
    of the same subscriber's other days (leave one out), from running sums
    over a per-subscriber window of daily rows.  A hot subscriber contributes
    at most one row per day, so no task holds raw events of one number.
    Rows without a parsed date or with a NULL or blank number are not scored.
    """
    number = F.col("msisdn")
    scored = enriched.filter(F.col("trx_date").isNotNull() & number.isNotNull() & (F.trim(number) != ""))
    per_cell = scored.groupBy("msisdn", "trx_date", "lacci_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rev").alias("rev")
    )
    daily = per_cell.groupBy("msisdn", "trx_date").agg(
        F.sum("n").cast("double").alias("events"),
        F.coalesce(F.sum("rev"), F.lit(0)).cast("double").alias("revenue"),
        F.count(F.lit(1)).cast("double").alias("cells"),
    )
    w = Window.partitionBy("msisdn")
    out = daily.withColumn("days", F.count(F.lit(1)).over(w))
    zs = []
    for m in ("events", "revenue", "cells"):
        s, ss = F.sum(m).over(w), F.sum(F.col(m) * F.col(m)).over(w)
        n_o = F.col("days") - 1
        mean_o = (s - F.col(m)) / n_o
        var_o = (ss - F.col(m) * F.col(m)) / n_o - mean_o * mean_o
        # A floor on the spread keeps a flat history from hiding (or exploding) a change.
        sd = F.greatest(F.sqrt(F.greatest(var_o, F.lit(0.0))), F.lit(SPREAD_FLOOR), F.abs(mean_o) * SPREAD_FLOOR_SHARE)
        z = F.when(n_o >= 1, (F.col(m) - mean_o) / sd).otherwise(F.lit(0.0))
        out = out.withColumn(f"z_{m}", z)
        zs.append(F.abs(F.col(f"z_{m}")))
    out = out.withColumn("score", F.greatest(*zs))
    return out.withColumn("flagged", (F.col("score") > ANOMALY_Z) & (F.col("days") >= ANOMALY_MIN_DAYS)).select(
        "msisdn", "trx_date", "events", "revenue", "cells", "days", "z_events", "z_revenue", "z_cells", "score", "flagged"
    )
