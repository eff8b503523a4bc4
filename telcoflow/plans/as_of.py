"""Usage with the dimension rows that were in force when the event happened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcoflow.functions.cellkeys import usage_cell_keys
from telcoflow.functions.text import prefix_before, service_prefix
from telcoflow.functions.timefmt import parse_compact_time
from telcoflow.operators.clean import recode_usage_fields
from telcoflow.operators.history import in_force, latest, versions
from telcoflow.operators.location import KEY_ECI, KEY_LACCI, radio_route
from telcoflow.operators.lookup import SUBSCRIBER_FIELDS, attach
from telcoflow.operators.products import by_route, usage_keys
from telcoflow.plans.usage import is_valid


def _cell_versions(cells: DataFrame) -> DataFrame:
    keys = F.array(*[F.struct(F.lit(t).alias("key_type"), F.col(c).alias("cell_key")) for t, c in ((KEY_ECI, "eci"), (KEY_LACCI, "lacci_id"))])
    keyed = cells.select(F.explode(keys).alias("key"), "*").select("key.key_type", "key.cell_key", *cells.columns)
    return versions(keyed, ["key_type", "cell_key"], "file_date", ["branch"])


def usage_as_of_event(usage: DataFrame, subscribers: DataFrame, cells: DataFrame, products: DataFrame) -> DataFrame:
    """Subscriber, branch and product of each valid usage row on the day of its event.

    ``subscribers`` may hold snapshots of many days. Each dimension is reduced to one row per key that lists its versions,
    so an event is never multiplied, however often its subscriber changed, and later snapshots leave past results
    as they are. ``restated`` tells whether today's dimensions would give another answer.
    """
    rows = recode_usage_fields(usage.filter(is_valid(usage)).withColumn("offer_id", prefix_before("bonus_consumed")))
    _, cell_key = usage_cell_keys("cell_id", "future_string3")
    route = service_prefix("service_filter")
    out = rows.select(
        "file_name",
        "line_no",
        F.to_date(parse_compact_time("timestamp")).alias("trx_date"),
        F.col("a_party").alias("msisdn"),
        cell_key.alias("cell_key"),
        radio_route(F.col("future_string3"), with_cgi=False).alias("key_type"),
        route.alias("route"),
        *[k.alias(f"product{i}") for i, k in enumerate(usage_keys())],
    )
    out = attach(out, versions(subscribers, ["msisdn"], "trx_date", SUBSCRIBER_FIELDS), [F.col("msisdn")], ["msisdn"], ["versions"], "subscriber")
    blank = F.col("cell_key").isNull() | F.col("cell_key").isin("", "|")
    keys = [F.col("cell_key"), F.col("key_type")]
    out = attach(out, _cell_versions(cells), keys, ["cell_key", "key_type"], ["versions"], "cell", blank, ["file_name", "line_no"])
    candidates = versions(by_route(products), ["route", "rkey"], "updated_date", ["l4_name"])
    for i in range(3):
        out = attach(out, candidates, [F.col(f"product{i}"), F.col("route")], ["rkey", "route"], ["versions"], f"label{i}")
    product = F.coalesce(*[F.col(f"label{i}.versions") for i in range(3)])

    def values(pick) -> dict[str, Column]:
        subscriber, cell = F.col("subscriber.versions"), F.col("cell.versions")
        found = {c: F.when(subscriber.isNull(), "-99" if c == "subs_id" else "NQ").otherwise(pick(subscriber)[c]) for c in SUBSCRIBER_FIELDS}
        found["branch"] = F.when(cell.isNull(), "NQ").otherwise(pick(cell)["branch"])
        found["l4_name"] = F.when(F.col("route").isNull(), "").when(product.isNull(), "NQ").otherwise(pick(product)["l4_name"])
        return found

    then, now = values(lambda v: in_force(v, F.col("trx_date"))), values(latest)
    same = F.struct(*then.values()).eqNullSafe(F.struct(*now.values()))
    return out.select("file_name", "line_no", "trx_date", *[c.alias(name) for name, c in then.items()], (~same).alias("restated"))
