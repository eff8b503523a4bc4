"""Month-level results: subscriber table upkeep, fee totals and busy hours of cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcoflow.functions.numbers import whole_number
from telcoflow.operators.lookup import latest_per_key

COMPARED = ("subs_id", "status", "cust_type_desc", "cust_subtype_desc")


def current_subscribers(subscribers: DataFrame, updates: DataFrame) -> DataFrame:
    """One current row per number with all subscriber columns, and ``change``: NEW, SAME or CHANGED.

    The latest ``trx_date`` wins; equal dates are settled by the least remaining columns in layout order, so the order
    in which updates are applied, or applying them twice, makes no difference.
    """
    columns = subscribers.columns
    old = latest_per_key(subscribers, ["msisdn"], newest=["trx_date"])
    now = latest_per_key(subscribers.unionByName(updates.select(*columns)), ["msisdn"], newest=["trx_date"])
    before = old.select(F.col("msisdn").alias("_number"), F.struct(*COMPARED).alias("_before"))
    joined = now.join(before, F.col("msisdn") == F.col("_number"), "left")
    same = F.struct(*COMPARED).eqNullSafe(F.col("_before"))
    change = F.when(F.col("_number").isNull(), "NEW").when(same, "SAME").otherwise("CHANGED")
    return joined.select(*columns, change.alias("change"))


def fee_totals(mart: DataFrame) -> DataFrame:
    """Transactions and revenue of the good fee mart per month, sales region and product label."""
    month = F.date_format("trx_date", "yyyy-MM").alias("month")
    good = mart.filter(F.col("source") == "RCG_GOOD")
    return good.groupBy(month, "region_sales", "l4_name").agg(
        F.sum("trx").cast("bigint").alias("trx"), F.sum("rev").cast("decimal(20,4)").alias("rev")
    )


# Place names from the top of each geography downwards.
HIERARCHIES = {
    "SALES": ("area_sales", "region_sales", "branch", "subbranch", "cluster_sales"),
    "ADMIN": ("provinsi", "kabupaten", "kecamatan", "kelurahan"),
}


def fee_levels(mart: DataFrame) -> DataFrame:
    """Monthly fee revenue and payers at every level of both geographies, from the whole network downwards.

    ``level`` says by how many names a row is broken down, which tells a missing name from a total. Payers are counted
    exactly: the mart is first reduced to one row per number, place and month, then to one per number and level.
    """
    month = F.date_format("trx_date", "yyyy-MM").alias("month")
    places = [c for names in HIERARCHIES.values() for c in names]
    payers = mart.groupBy("source", month, "msisdn", *places).agg(F.sum("trx").alias("trx"), F.sum("rev").alias("rev"))
    levels = [
        F.struct(
            F.lit(hierarchy).alias("hierarchy"),
            F.lit(level).alias("level"),
            *[(F.col(names[i]) if i < level else F.lit(None).cast("string")).alias(f"name_{i + 1}") for i in range(5)],
        )
        for hierarchy, names in HIERARCHIES.items()
        for level in range(len(names) + 1)
    ]
    key = ["source", "month", "hierarchy", "level", *(f"name_{i}" for i in range(1, 6))]
    spread = payers.select("source", "month", "msisdn", "trx", "rev", F.explode(F.array(*levels)).alias("place")).select("*", "place.*").drop("place")
    each = spread.groupBy(*key, "msisdn").agg(F.sum("trx").alias("trx"), F.sum("rev").alias("rev"))
    return each.groupBy(*key).agg(
        F.sum("trx").cast("bigint").alias("trx"), F.sum("rev").cast("decimal(20,4)").alias("rev"), F.count("msisdn").alias("subscribers")
    )


def busy_hours(events: DataFrame) -> DataFrame:
    """Each cell's busiest hour per day, from events with ``lacci_id``, ``trx_date``, ``trx_hour`` and ``total_volume``.

    The greatest volume counts, then the most events, then the earlier hour. A volume that isn't a whole number is 0.
    """
    hours = events.groupBy("lacci_id", "trx_date", "trx_hour").agg(
        F.sum(whole_number("total_volume")).alias("volume"), F.count(F.lit(1)).alias("events")
    )
    best = F.max(F.struct("volume", "events", (-F.col("trx_hour")).alias("early")))
    days = hours.groupBy("lacci_id", "trx_date").agg(
        best.alias("best"), F.sum("volume").alias("day_volume"), F.sum("events").alias("day_events")
    )
    return days.select(
        "lacci_id",
        "trx_date",
        (-F.col("best.early")).cast("int").alias("busy_hour"),
        F.col("best.volume").alias("busy_volume"),
        F.col("best.events").alias("busy_events"),
        "day_volume",
        "day_events",
    )
