"""Recharge (top-up) pipeline.

Stage 1 checks, normalises and locates each top-up.  Dimension joins are not
reduced to one row per key here: every combination of matching subscriber,
history and cell rows yields a row, and stage 2 collapses those join copies
(DUP3) before it removes business-key duplicates (DUP2), gates quality and
publishes detail tables, a control summary and the transfer-fee marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcoflow import layouts as L
from telcoflow.config import RunConfig
from telcoflow.functions.cellkeys import recharge_cell_key
from telcoflow.functions.timefmt import parse_compact_time
from telcoflow.operators.clean import by_line
from telcoflow.operators.clean import conform, require_fields, stamp
from telcoflow.operators.dedup import assign_record_ids, staged_duplicates
from telcoflow.operators.location import attach_cell, attach_history, propagate_unknown_region, radio_route, resolve_location
from telcoflow.operators.lookup import subscriber_types
from telcoflow.operators.marts import fee_mart, is_transfer_fee, recharge_summary, shape_fee_rows
from telcoflow.operators.products import label_if_listed
from telcoflow.operators.quality import gate_sentinel
from telcoflow.sources.tables import publish_outputs

REQUIRED = ["timestamp", "msisdn", "deltabalance"]

HANDOFF = L.RECHARGE_ENRICHED + ["line_no"]
PUBLISHED = L.RECHARGE_PUBLISHED + ["line_no"]
DUP_STAGES = ["DUP1", "DUP2", "DUP3"]


def is_valid(df: DataFrame):
    return require_fields(df, REQUIRED)


def normalise(df: DataFrame, cfg: RunConfig) -> DataFrame:
    ts = parse_compact_time("timestamp")
    out = df.withColumns(
        {
            "timestamp_r": ts,
            "trx_lacci": recharge_cell_key("a_number_location", "indicator_4g"),
            "filename": F.col("file_name"),
        }
    )
    out = out.withColumns({"trx_date": F.to_date("timestamp_r"), "trx_hour": F.hour("timestamp_r")})
    return stamp(
        out,
        {
            "event_date": F.col("trx_date"),
            "brand": cfg.brand,
            "load_ts": cfg.load_ts,
            "load_user": cfg.load_user,
            "sitename": cfg.recharge_site,
            "retry_count": "0",
            "status_data": "",
            "status": "",
            "flag_status": "NODUP",
        },
    )


def locate(df: DataFrame, subscribers: DataFrame, mtd: DataFrame, mm: DataFrame, cells: DataFrame, unique: bool = False) -> DataFrame:
    """Subscriber, history and routed cell lookups, then the resolved location.

    With ``unique=False`` every combination of matching dimension rows gives
    a row (join copies); the radio type routes the key to the 4G id, the
    global cell id or the lac-ci id.
    """
    out = subscriber_types(df, subscribers, unique=unique)
    out = attach_history(out, mtd, "mtd", "trx_date", unique=unique)
    out = attach_history(out, mm, "mm", "mm_date", unique=unique)
    key = F.col("trx_lacci")
    out = attach_cell(
        out,
        cells,
        key,
        radio_route(F.col("indicator_4g")),
        unique=unique,
        never_matches=key.isNull(),
        salt_from=["file_name", "line_no"],
    )
    return resolve_location(out)


# Columns that stage-1 lookups add to a top-up row.
ENRICHMENT = ["rec_id", "subs_id", "cust_type_desc", "cust_subtype_desc", "lacci_id", "lacci_closing_flag", *L.GEO12]


def enrichment(rows: DataFrame, subscribers: DataFrame, mtd: DataFrame, mm: DataFrame, cells: DataFrame, unique: bool = False) -> DataFrame:
    """Record ids and lookups on a narrow projection; one row per combination of matching dimension rows."""
    narrow = rows.select(
        "file_name",
        "line_no",
        "msisdn",
        recharge_cell_key("a_number_location", "indicator_4g").alias("trx_lacci"),
        "indicator_4g",
    )
    narrow = assign_record_ids(narrow)
    return locate(narrow, subscribers, mtd, mm, cells, unique=unique).select("file_name", "line_no", *ENRICHMENT)


def recharge_enrich(feed: DataFrame, subscribers: DataFrame, mtd: DataFrame, mm: DataFrame, cells: DataFrame, cfg: RunConfig) -> dict[str, DataFrame]:
    """Stage 1: ``invalid`` rows and the ``enriched`` hand-off rows, join copies included."""
    valid = is_valid(feed)
    invalid = feed.filter(~valid)
    rows = feed.filter(valid)
    extra = enrichment(rows, subscribers, mtd, mm, cells)
    wide = normalise(by_line(rows), cfg).join(extra.hint("merge"), ["file_name", "line_no"], "inner")
    return {"invalid": invalid, "enriched": conform(wide, HANDOFF)}


def label(enriched: DataFrame) -> DataFrame:
    """Duplicate stages and gate result of hand-off rows; adds ``dup_reason`` and ``outcome``."""
    df = staged_duplicates(enriched, HANDOFF, varying=ENRICHMENT)
    df = gate_sentinel(df.drop("status_data"))
    return df.withColumns(
        {
            "outcome": F.coalesce(F.col("dup_reason"), F.col("status_data")),
            "status": F.coalesce(F.col("dup_reason"), F.lit("NODUP")),
            "event_date": F.col("trx_date"),
            "retry_ts": F.col("trx_date").cast("string"),
        }
    )


def fee_rows(survivors: DataFrame, bonus: DataFrame, cfg: RunConfig) -> DataFrame:
    """Transfer-fee fact rows: shaped, labelled by the bonus notes, with UNKNOWN regions propagated."""
    rows = shape_fee_rows(survivors.filter(is_transfer_fee()), cfg)
    rows = label_if_listed(rows, bonus, cfg.fee_labels)
    return propagate_unknown_region(rows)


def recharge_finalise(enriched: DataFrame, bonus: DataFrame, cfg: RunConfig, sink) -> dict[str, int]:
    """Stage 2: duplicate, good, reject, summary and fee-mart tables; returns detail row counts."""
    labelled = label(enriched)
    labelled = labelled.select(*dict.fromkeys([*HANDOFF, *PUBLISHED, "outcome"]))
    outputs = {f"recharge_{d.lower()}": (d, HANDOFF) for d in DUP_STAGES}
    outputs["recharge_good"] = ("GOOD", PUBLISHED)
    outputs["recharge_reject"] = ("REJECT", PUBLISHED)
    counts = publish_outputs(labelled, outputs, sink)
    survivors = published_survivors(sink)
    sink.write("recharge_summary", recharge_summary(survivors, cfg))
    mart = fee_mart(fee_rows(survivors, bonus, cfg))
    sink.write("fee_mart_good", mart.filter(F.col("source") == "RCG_GOOD"))
    sink.write("fee_mart_reject", mart.filter(F.col("source") == "RCG_REJECT"))
    return counts


def published_survivors(sink) -> DataFrame:
    """Good and rejected survivors read back from their tables, with ``status_data``."""
    good = sink.read("recharge_good").withColumn("status_data", F.lit("GOOD"))
    return good.unionByName(sink.read("recharge_reject").withColumn("status_data", F.lit("REJECT")))


def recharge_daily_run(inputs, cfg: RunConfig, sink) -> None:
    stage1 = recharge_enrich(inputs.recharges, inputs.subscribers, inputs.location_mtd, inputs.location_mm, inputs.cells, cfg)
    sink.write("recharge_invalid", stage1["invalid"])
    sink.write("recharge_enriched", stage1["enriched"])
    recharge_finalise(sink.read("recharge_enriched"), inputs.bonus, cfg, sink)


def recharge_dispositions(sink) -> DataFrame:
    """One row per feed line: INVALID, or the outcome of its least surviving copy; with ``copies``.

    Copies removed as join duplicates (DUP3) do not decide the disposition.
    """
    invalid = sink.read("recharge_invalid").select(
        "file_name", "line_no", F.lit("INVALID").alias("disposition"), F.lit(0).cast("bigint").alias("copies")
    )
    staged = None
    for name, label_ in [("recharge_dup1", "DUP1"), ("recharge_dup2", "DUP2"), ("recharge_dup3", "DUP3"), ("recharge_good", "GOOD"), ("recharge_reject", "REJECT")]:
        part = sink.read(name).select(F.col("filename").alias("file_name"), "line_no", F.lit(label_).alias("d"))
        staged = part if staged is None else staged.unionByName(part)
    # Rank dispositions so that a surviving copy decides; DUP3 only when nothing survived.
    rank = F.when(F.col("d") == "DUP3", F.lit(1)).otherwise(F.lit(0))
    per_line = staged.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct(rank.alias("r"), F.col("d").alias("d"))).alias("_best"),
    )
    return invalid.unionByName(per_line.select("file_name", "line_no", F.col("_best.d").alias("disposition"), "copies"))
