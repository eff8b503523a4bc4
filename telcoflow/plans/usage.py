"""Usage (rated call and data event) pipeline.

Stage 1 checks, normalises and locates each event and writes the enriched
hand-off table; stage 2 classifies the product, marks duplicates, gates
quality and publishes good, reject, duplicate and summary tables.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcoflow import layouts as L
from telcoflow.config import RunConfig
from telcoflow.functions.cellkeys import usage_cell_keys
from telcoflow.functions.text import activity_id, prefix_before, split_network_code
from telcoflow.functions.timefmt import parse_compact_time
from telcoflow.operators.clean import by_line
from telcoflow.operators.clean import (
    USAGE_RENAMES,
    conform,
    fill_usage_defaults,
    recode_usage_fields,
    require_fields,
    signed_amounts,
    stamp,
    usage_run_fields,
)
from telcoflow.operators.dedup import USAGE_KEY, assign_record_ids, mark_duplicates, repeated, usage_dedup_key
from telcoflow.operators.location import attach_cell, attach_subscriber, radio_route, resolve_location
from telcoflow.operators.marts import LEDGER, balance, promotion_bookings, summary_layout, usage_summary
from telcoflow.operators.products import bonus_product_line, usage_products
from telcoflow.operators.quality import gate_null_or_sentinel
from telcoflow.sources.tables import publish_outputs

REQUIRED = ["timestamp", "a_party", "account_delta"]

# Hand-off layout: the 131 enriched columns, then the feed line for lineage.
HANDOFF = L.USAGE_ENRICHED + ["line_no"]
PUBLISHED = L.USAGE_PUBLISHED + ["line_no"]
DUPLICATES = L.USAGE_DUPLICATES + ["line_no", "first_filename", "first_line_no"]
LINE = ["file_name", "line_no"]
LABELS = [*L.PROD4, "productline_bonus_l4"]
JUDGED = [*LABELS, "rangking", "first_filename", "first_line_no"]


def is_valid(df: DataFrame):
    return require_fields(df, REQUIRED)


def normalise(df: DataFrame, cfg: RunConfig) -> DataFrame:
    """Parse, derive and default the fields of valid usage rows (no lookups)."""
    ts = parse_compact_time("timestamp")
    display, key = usage_cell_keys("cell_id", "future_string3")
    mcc, mnc = split_network_code("mcc_mnc")
    out = df.withColumns(
        {
            "timestamp_r": ts,
            "msisdn": F.col("a_party"),
            "cell_id": display,
            "trx_lacci": key,
            "mcc": mcc,
            "mnc": mnc,
            "offer_id": prefix_before("bonus_consumed"),
            "filename": F.col("file_name"),
        }
    )
    out = out.withColumns(
        {
            "trx_date": F.to_date("timestamp_r"),
            "trx_hour": F.hour("timestamp_r"),
            "network_activity_id": activity_id("timestamp_r", "event_id"),
        }
    ).withColumn("event_date", F.col("trx_date"))
    out = fill_usage_defaults(out)
    out = recode_usage_fields(out)
    out = signed_amounts(out)
    return stamp(out, usage_run_fields(cfg))


def locate(df: DataFrame, subscribers: DataFrame, mtd: DataFrame, mm: DataFrame, cells: DataFrame) -> DataFrame:
    """Subscriber, history and cell lookups, then the resolved location.

    Dimensions are reduced to one row per key, so no event is multiplied.
    Usage has no global-cell route: 4G radio types look up the 4G id, all
    others the lac-ci id.  Blank or NULL keys never match and are spread.
    """
    out = attach_subscriber(df, subscribers, mtd, mm)
    key = F.col("trx_lacci")
    out = attach_cell(
        out,
        cells,
        key,
        radio_route(F.col("future_string3"), with_cgi=False),
        never_matches=key.isNull() | key.isin("", "|"),
        salt_from=["file_name", "line_no"],
    )
    return resolve_location(out)


# Columns that stage-1 lookups add to a usage row.
ENRICHMENT = ["rec_id", "subs_id", "cust_type_desc", "cust_subtype_desc", "lacci_id", "lacci_closing_flag", *L.GEO12]


def enrichment(rows: DataFrame, subscribers: DataFrame, mtd: DataFrame, mm: DataFrame, cells: DataFrame) -> DataFrame:
    """Record ids and lookups computed on a narrow projection of valid rows.

    Only the line identity, the number, the cell key and the radio type take
    part in the numbering window and the dimension joins, so the shuffles of
    those steps move a few columns per event instead of the whole record.
    """
    _, key = usage_cell_keys("cell_id", "future_string3")
    narrow = rows.select("file_name", "line_no", F.col("a_party").alias("msisdn"), key.alias("trx_lacci"), "future_string3")
    narrow = assign_record_ids(narrow)
    return locate(narrow, subscribers, mtd, mm, cells).select("file_name", "line_no", *ENRICHMENT)


def judgements(rows: DataFrame, products: DataFrame, bonus: DataFrame, cfg: RunConfig) -> DataFrame:
    """Struct ``judged`` of every valid feed row: its product labels, its rank among copies and the first of these.

    Like the enrichment, it is computed on a few columns of each event, so neither a large product table nor the search for
    duplicates moves whole records.
    """
    events = usage_dedup_key(normalise(rows, cfg).drop("status"))
    labels = bonus_product_line(usage_products(events.select(*LINE, "service_filter", "vas_code", "b_party", "offer_id"), products), bonus)
    copies = mark_duplicates(repeated(events.select(*LINE, *USAGE_KEY), USAGE_KEY), USAGE_KEY, LINE, first_cols=LINE)
    both = labels.select(*LINE, *LABELS).join(copies.select(*LINE, "rangking", "first_file_name", "first_line_no"), LINE, "left")
    both = both.withColumns(
        {
            "rangking": F.coalesce("rangking", F.lit(1).cast("bigint")),
            "first_filename": F.coalesce("first_file_name", "file_name"),
            "first_line_no": F.coalesce("first_line_no", "line_no"),
        }
    )
    return both.select(*LINE, F.struct(*JUDGED).alias("judged"))


def usage_enrich(
    feed: DataFrame, subscribers: DataFrame, mtd: DataFrame, mm: DataFrame, cells: DataFrame, cfg: RunConfig, judge=None
) -> dict[str, DataFrame]:
    """Stage 1: ``invalid`` rows (a required field is NULL) and the ``enriched`` hand-off rows.

    The enrichment is computed narrow and joined back to the normalised
    record once, on its unique ``(file_name, line_no)``.  With ``judge``, a
    function from the valid rows to their `judgements`, the same join adds
    these to the hand-off as a last column.
    """
    valid = is_valid(feed)
    invalid = feed.filter(~valid)
    rows = feed.filter(valid)
    extra = enrichment(rows, subscribers, mtd, mm, cells)
    if judge:
        extra = extra.join(judge(rows), LINE)
    wide = normalise(by_line(rows), cfg).join(extra.hint("merge"), ["file_name", "line_no"], "inner")
    placeholders = {c: F.lit("") for c in [*L.PROD4, "productline_bonus_l4", "status_data"]}
    wide = stamp(wide, {**placeholders, "status": F.lit("NODUP")})
    return {"invalid": invalid, "enriched": conform(wide, [*HANDOFF, "judged"] if judge else HANDOFF, USAGE_RENAMES)}


def first_copies(feed: DataFrame) -> DataFrame:
    """Valid usage rows without later copies of the same event, normalised but not looked up."""
    rows = assign_record_ids(feed.filter(is_valid(feed)))
    rows = usage_dedup_key(normalise(rows, RunConfig()).drop("status"))
    return mark_duplicates(rows, USAGE_KEY, ["filename", "rec_id"]).filter(F.col("status") == "NODUP")


def duplicate_marks(enriched: DataFrame) -> DataFrame:
    """Rank, status and first copy of every hand-off row, by ``(filename, line_no)``.

    Only the key members are read and shuffled, not the whole record.
    """
    narrow = usage_dedup_key(enriched.drop("status")).select("filename", "line_no", "rec_id", *USAGE_KEY)
    marked = mark_duplicates(narrow, USAGE_KEY, ["filename", "rec_id"], first_cols=["filename", "line_no"])
    return marked.select("filename", "line_no", "rangking", "status", "first_filename", "first_line_no")


def label(enriched: DataFrame, products: DataFrame, bonus: DataFrame) -> DataFrame:
    """Product labels, bonus product line and gate result (``status_data``, ``reasons``) of hand-off rows."""
    df = enriched.drop(*L.PROD4, "productline_bonus_l4", "status_data")
    return gate_null_or_sentinel(bonus_product_line(usage_products(df, products), bonus))


def classify(enriched: DataFrame, products: DataFrame, bonus: DataFrame) -> DataFrame:
    """Hand-off rows with labels, gate result and duplicate marks; ``outcome`` is DUP, GOOD or REJECT."""
    marks = duplicate_marks(enriched).hint("merge")
    return with_outcome(label(enriched.drop("status"), products, bonus).join(marks, ["filename", "line_no"]))


def with_outcome(df: DataFrame) -> DataFrame:
    return df.withColumn("outcome", F.when(F.col("status") == "DUP", F.lit("DUP")).otherwise(F.col("status_data")))


def classify_judged(enriched: DataFrame) -> DataFrame:
    """The rows of `classify` from a hand-off that carries its `judgements`: no row is moved."""
    df = enriched.drop(*LABELS, "status_data", "status").select("*", "judged.*").drop("judged")
    status = F.when(F.col("rangking") == 1, F.lit("NODUP")).otherwise(F.lit("DUP"))
    return with_outcome(gate_null_or_sentinel(df).withColumn("status", status))


def usage_finalise(enriched: DataFrame, cfg: RunConfig, sink) -> dict[str, int]:
    """Stage 2: publish good, reject, duplicate and summary tables from the judged hand-off; returns row counts."""
    labelled = classify_judged(enriched)
    outputs = {
        "usage_good": ("GOOD", PUBLISHED),
        "usage_reject": ("REJECT", PUBLISHED),
        "usage_duplicates": ("DUP", DUPLICATES),
    }
    counts = publish_outputs(labelled, outputs, sink, keep=False)
    sink.write("usage_summary", usage_summary(published_survivors(sink), cfg))
    return counts


def published_survivors(sink) -> DataFrame:
    """Good and rejected non-duplicates read back from their tables, with ``status_data``."""
    good = sink.read("usage_good").withColumn("status_data", F.lit("GOOD"))
    return good.unionByName(sink.read("usage_reject").withColumn("status_data", F.lit("REJECT")))


def usage_daily_run(inputs, cfg: RunConfig, sink) -> None:
    """Both stages, from the feed to published tables; the hand-off is written between them.

    Whole records are shuffled once, to meet all that was found out about them.
    """
    dimensions = (inputs.subscribers, inputs.location_mtd, inputs.location_mm, inputs.cells)
    stage1 = usage_enrich(inputs.usage, *dimensions, cfg, lambda rows: judgements(rows, inputs.products, inputs.bonus, cfg))
    sink.write("usage_invalid", stage1["invalid"])
    sink.write("usage_enriched", stage1["enriched"])
    usage_finalise(sink.read("usage_enriched"), cfg, sink)


def usage_dispositions(sink) -> DataFrame:
    """One row per feed line from the published tables: INVALID, DUP, GOOD or REJECT."""
    parts = [
        sink.read("usage_invalid").select("file_name", "line_no", F.lit("INVALID").alias("disposition")),
        sink.read("usage_duplicates").select(F.col("filename").alias("file_name"), "line_no", F.lit("DUP").alias("disposition")),
        sink.read("usage_good").select(F.col("filename").alias("file_name"), "line_no", F.lit("GOOD").alias("disposition")),
        sink.read("usage_reject").select(F.col("filename").alias("file_name"), "line_no", F.lit("REJECT").alias("disposition")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def replay_rejects(inputs, sink, run_times=None, max_rounds: int = 3, subscribers_at=None, cfg: RunConfig | None = None) -> DataFrame:
    """Re-enrich rejected non-duplicate usage against the current dimensions, in rounds.

    Each round looks up subscriber, location and product again for every
    still-rejected row, adds 1 to ``retry_count`` and stamps ``retry_ts``
    with the round's time; rows that now pass leave as GOOD.  Rounds stop
    when one promotes nothing, or after ``max_rounds``.  With
    ``subscribers_at``, a function from a round's time to the subscriber
    table of that time, dimensions differ between rounds and all of them run.

    Each round's result is checkpointed to the shared checkpoint folder, which
    cuts the lineage.  Good and rejected rows, the usage summary and its ledger
    change together once all rounds are done; a replay that fails before leaves
    all of them as they were and can be run again.  The ledger ``usage_ledger``
    opens with the summary as round 0, and each round books what it promoted, so
    every earlier state of the totals can be recounted.  Returns file, line, final status, retry count,
    time of the last round and subscriber id per starting row.
    """
    handoff = sink.read("usage_enriched").select("filename", "line_no", "trx_lacci")
    rows = sink.read("usage_reject").join(handoff, ["filename", "line_no"], "left")
    rows = rows.withColumns(
        {"retry_count": F.col("retry_count").cast("int"), "status_data": F.lit("REJECT"), "file_name": F.col("filename")}
    )
    columns = rows.columns
    for n in range(max_rounds):
        now = run_times[n] if run_times else datetime.datetime.now(datetime.timezone.utc)
        subscribers = subscribers_at(now) if subscribers_at else inputs.subscribers
        pending = rows.filter(F.col("status_data") == "REJECT")
        settled = rows.filter(F.col("status_data") != "REJECT")
        redo = locate(pending, subscribers, inputs.location_mtd, inputs.location_mm, inputs.cells)
        redo = usage_products(redo, inputs.products)
        redo = gate_null_or_sentinel(redo.drop("status_data"))
        redo = redo.withColumns(
            {
                "retry_count": F.col("retry_count") + 1,
                "retry_ts": F.lit(now.strftime("%Y-%m-%d %H:%M:%S")),
                "_promoted": F.col("status_data") == "GOOD",
            }
        )
        rows = settled.withColumn("_promoted", F.lit(False)).unionByName(redo.select(*columns, "_promoted")).checkpoint()
        unchanged = rows.filter("_promoted").isEmpty()
        rows = rows.drop("_promoted")
        if unchanged and not subscribers_at:
            break
    text = rows.withColumn("retry_count", F.col("retry_count").cast("string"))
    good = text.filter(F.col("status_data") == "GOOD").select(*PUBLISHED)
    kept = sink.read("usage_good").join(good.select("filename", "line_no"), ["filename", "line_no"], "left_anti")
    summary = sink.read("usage_summary")
    opening = sink.read("usage_ledger") if sink.has("usage_ledger") else summary.withColumn("round", F.lit(0)).select(*LEDGER)
    bookings = promotion_bookings(rows.filter(F.col("status_data") == "GOOD").withColumn("round", F.col("retry_count")))
    ledger = opening.unionByName(bookings.select(*LEDGER))
    sink.publish(
        {
            "usage_good": kept.select(*PUBLISHED).unionByName(good),
            "usage_reject": text.filter(F.col("status_data") == "REJECT").select(*PUBLISHED),
            "usage_ledger": ledger,
            "usage_summary": summary_layout(balance(ledger), cfg or RunConfig()),
        }
    )
    return rows.select(F.col("filename").alias("file_name"), "line_no", "status_data", "retry_count", "retry_ts", "subs_id")
