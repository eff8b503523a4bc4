"""Payment (plan purchase) pipeline.

Stage 1 normalises purchases, derives the offer and the cell key and attaches
the subscriber's type.  Stage 2 drops repeated rows, substitutes a missing
cell key from the subscriber's history, resolves it against the cell table,
attaches product labels and splits good from rejected payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcoflow import layouts as L
from telcoflow.config import RunConfig
from telcoflow.functions.cellkeys import payment_cell_keys
from telcoflow.functions.tags import pack_location_tag
from telcoflow.functions.timefmt import slice_payment_time
from telcoflow.operators.clean import conform, resolve_offer, stamp
from telcoflow.operators.dedup import group_first
from telcoflow.operators.location import cell_cascade, payment_location, substitute_cell_key
from telcoflow.operators.lookup import subscriber_types
from telcoflow.operators.products import payment_products
from telcoflow.operators.quality import gate_first_present
from telcoflow.sources.tables import publish_outputs

HANDOFF = L.PAYMENT_ENRICHED + ["line_no"]
GOOD = L.PAYMENT_GOOD + ["filename", "line_no"]
REJECT = L.PAYMENT_REJECT + ["line_no"]
# Hand-off columns that identify a line rather than describe the purchase.
LINEAGE = ["filename", "line_no"]


def payment_enrich(feed: DataFrame, subscribers: DataFrame, cfg: RunConfig) -> DataFrame:
    """Stage 1: one hand-off row per feed row (there is no validity check)."""
    trx_date, trx_hour = slice_payment_time("payment_timestamp")
    display, key = payment_cell_keys("cell_id", "indicator_4g")
    price = F.col("plan_price")
    out = feed.withColumns(
        {
            "trx_date": trx_date,
            "trx_hour": trx_hour,
            "msisdn": F.col("msisdn_1"),
            "offer_id": resolve_offer(cfg.special_plan),
            "plan_price": F.when(price.isNull() | (price == "NQ"), F.lit("")).otherwise(price),
            "bundling_id": F.col("future_string_4"),
            "cell_id": display,
            "trx_lacci": key,
            "filename": F.col("file_name"),
        }
    )
    out = stamp(
        out,
        {
            "event_date": F.col("trx_date"),
            "brand": cfg.brand,
            "site_name": cfg.payment_site,
            "pre_post_flag": "1",
            "retry_count": "0",
        },
    )
    out = subscriber_types(out, subscribers, unknown_on_null=True)
    return conform(out, HANDOFF)


def mark_repeats(df: DataFrame) -> DataFrame:
    """``repeat`` is true for rows equal to an earlier row in every column but file and line.

    The first occurrence of each content is found by an aggregate combined
    map-side, so a purchase repeated very many times is never gathered into
    one task.
    """
    content = [c for c in df.columns if c not in LINEAGE]
    out = group_first(df, content, ["filename", "line_no"], "_first")
    first = F.struct(F.col("filename").alias("filename"), F.col("line_no").alias("line_no"))
    return out.withColumn("repeat", ~first.eqNullSafe(F.col("_first"))).drop("_first")


def first_occurrences(df: DataFrame) -> DataFrame:
    """One row per distinct content (all columns but file and line), at its least ``(filename, line_no)``.

    A single map-side-combined aggregate: no window, and no join back.
    """
    content = [c for c in df.columns if c not in LINEAGE]
    first = F.min(F.struct(F.col("filename").alias("filename"), F.col("line_no").alias("line_no"))).alias("_first")
    kept = df.groupBy(*content).agg(first)
    return kept.select(*[c if c not in LINEAGE else F.col(f"_first.{c}").alias(c) for c in df.columns])


def resolve(df: DataFrame, mtd: DataFrame, mm: DataFrame, cells: DataFrame, products: DataFrame, mode: str = "fallback") -> DataFrame:
    """Cell key substitution and cascade, location tag, product labels and gate result."""
    out = substitute_cell_key(df, mtd, mm, mode=mode)
    out = cell_cascade(out, cells)
    out = payment_location(out)
    out = out.withColumns(
        {"lacci_id_flag": pack_location_tag("lacci_closing_flag", "lacci_id"), "trx_lacci": F.col("cell_key")}
    )
    out = payment_products(out, products)
    return gate_first_present(out)


def payment_finalise(enriched: DataFrame, mtd: DataFrame, mm: DataFrame, cells: DataFrame, products: DataFrame, cfg: RunConfig, sink, mode: str = "fallback") -> dict[str, int]:
    """Stage 2: good (52 columns) and reject (57 columns) tables; repeats are dropped."""
    kept = first_occurrences(enriched)
    labelled = resolve(kept, mtd, mm, cells, products, mode)
    labelled = stamp(
        labelled,
        {"file_id": "", "load_ts": cfg.load_ts, "load_user": cfg.load_user, "status_reject": F.col("status")},
    )
    return publish_outputs(
        labelled,
        {"payment_good": ("GOOD", GOOD), "payment_reject": ("REJECT", REJECT)},
        sink,
        label="status",
    )


def payment_daily_run(inputs, cfg: RunConfig, sink) -> None:
    sink.write("payment_enriched", payment_enrich(inputs.payments, inputs.subscribers, cfg))
    payment_finalise(sink.read("payment_enriched"), inputs.location_mtd, inputs.location_mm, inputs.cells, inputs.products, cfg, sink)


def payment_dispositions(sink) -> DataFrame:
    """One row per feed line: REPEAT, GOOD or REJECT."""
    handoff = sink.read("payment_enriched").select(F.col("filename").alias("file_name"), "line_no")
    decided = sink.read("payment_good").select(F.col("filename").alias("file_name"), "line_no", F.lit("GOOD").alias("disposition")).unionByName(
        sink.read("payment_reject").select(F.col("filename").alias("file_name"), "line_no", F.lit("REJECT").alias("disposition"))
    )
    out = handoff.join(decided, ["file_name", "line_no"], "left")
    return out.select("file_name", "line_no", F.coalesce("disposition", F.lit("REPEAT")).alias("disposition"))
