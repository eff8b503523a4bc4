"""Operators on small hand-made tables that cover each rule and its edge cases."""

import pytest
from pyspark.sql import functions as F

from telcoflow import layouts as L
from telcoflow.operators import dedup
from telcoflow.operators.dedup import assign_record_ids, collapse_fanout, distinct_rows, mark_duplicates, staged_duplicates
from telcoflow.operators.location import attach_cell, attach_history, attach_subscriber, radio_route, resolve_location, substitute_cell_key
from telcoflow.operators.lookup import latest_per_key, subscriber_types
from telcoflow.operators.products import label_if_listed, normalise_taxonomy, usage_products
from telcoflow.operators.quality import gate_first_present, gate_null_or_sentinel, gate_sentinel


def frame(spark, columns, rows):
    return spark.createDataFrame(rows, L.string_schema(columns, {"line_no": L.USAGE_TYPES["line_no"], "rec_id": L.USAGE_TYPES["rec_id"]}))


def dim(spark, columns, rows):
    return spark.createDataFrame(rows, L.string_schema(columns))


def test_latest_per_key_prefers_latest_then_least(spark):
    d = dim(spark, ["k", "d", "v"], [("a", "2026-01-01", "x"), ("a", "2026-02-01", "z"), ("a", "2026-02-01", "y"), (None, "2027", "n")])
    rows = latest_per_key(d, ["k"], newest=["d"], then=["v"]).collect()
    assert [(r.k, r.v) for r in rows] == [("a", "y")]


def test_subscriber_miss_and_matched_null(spark):
    fact = frame(spark, ["file_name", "line_no", "msisdn"], [("f", 1, "1"), ("f", 2, "2"), ("f", 3, None)])
    subs = dim(spark, ["msisdn", "trx_date", "subs_id", "cust_type_desc", "cust_subtype_desc"], [("1", "2026-11-30", "S1", None, "")])
    strict = {r.line_no: (r.subs_id, r.cust_type_desc, r.cust_subtype_desc) for r in subscriber_types(fact, subs).collect()}
    assert strict == {1: ("S1", None, ""), 2: ("-99", "NQ", "NQ"), 3: ("-99", "NQ", "NQ")}
    lenient = {r.line_no: (r.subs_id, r.cust_type_desc, r.cust_subtype_desc) for r in subscriber_types(fact, subs, unknown_on_null=True).collect()}
    assert lenient == {1: ("S1", "UNKNOWN", ""), 2: ("-99", "UNKNOWN", "UNKNOWN"), 3: ("-99", "UNKNOWN", "UNKNOWN")}


HISTORY = L.LOCATION_HISTORY


def history_row(subs, msisdn, lacci, area, branch="B", date="2026-11-30"):
    values = {c: None for c in HISTORY}
    values.update(
        trx_date=date, subs_id=subs, msisdn=msisdn, lacci_id=lacci, lacci_area_name=area, lacci_lac="L" + lacci,
        lacci_ci="C", lacci_node="4G", lacci_region_sales="R", lacci_branch=branch,
    )
    return tuple(values[c] for c in HISTORY)


def cell_row(lac, ci, area, branch="CB", eci=None, date="20261031"):
    values = {c: None for c in L.CELLS}
    values.update(lac=lac, ci=ci, lacci_id=f"{lac}|{ci}", cgi_post=f"00101{lac}{ci}", eci=eci, area_sales=area,
                  region_sales="RS", branch=branch, node="3G", file_date=date)
    return tuple(values[c] for c in L.CELLS)


def locate(spark, facts, cells, mtd, mm=()):
    fact = frame(spark, ["file_name", "line_no", "subs_id", "msisdn", "trx_lacci", "radio"], facts)
    cells_df = dim(spark, L.CELLS, list(cells))
    mtd_df = dim(spark, HISTORY, list(mtd))
    mm_df = dim(spark, ["mm_date" if c == "trx_date" else c for c in HISTORY], list(mm))
    out = attach_history(fact, mtd_df, "mtd", "trx_date")
    out = attach_history(out, mm_df, "mm", "mm_date")
    out = attach_cell(out, cells_df, F.col("trx_lacci"), radio_route(F.col("radio")))
    return {r.line_no: r for r in resolve_location(out).collect()}


def test_resolve_location_tiers(spark):
    cells = [cell_row("1", "1", "UNKNOWN"), cell_row("2", "2", "A2", branch=None), cell_row("3", "3", "A3")]
    mtd = [history_row("S1", "m1", "9|9", "AREA")]
    got = locate(
        spark,
        [("f", 1, "S1", "m1", "1|1", "0"), ("f", 2, "S1", "m1", "2|2", "0"), ("f", 3, "S2", "m2", "7|7", "0")],
        cells,
        mtd,
    )
    # Cell hit with an UNKNOWN area: id from history, attributes from the cell.
    assert (got[1].lacci_id, got[1].lacci_closing_flag, got[1].branch) == ("9|9", "1", "CB")
    # Cell hit with a NULL branch: the cell places the event and the NULL stays.
    assert (got[2].lacci_id, got[2].lacci_closing_flag, got[2].branch) == ("2|2", "0", None)
    # Nothing matched: sentinels.
    assert (got[3].lacci_id, got[3].lacci_closing_flag, got[3].branch, got[3].lac) == ("-99", "-1", "NQ", "NQ")


def test_radio_routes_to_alternate_keys(spark):
    cells = [cell_row("1", "1", "A1", eci="100001|101"), cell_row("2", "2", "A2")]
    got = locate(
        spark,
        [("f", 1, "S", "m", "100001|101", "129"), ("f", 2, "S", "m", "0010122", "128"), ("f", 3, "S", "m", "100001|101", "0")],
        cells,
        [],
    )
    assert [got[i].lacci_id for i in (1, 2, 3)] == ["1|1", "2|2", "-99"]


def test_substitute_cell_key_modes(spark):
    fact = frame(spark, ["file_name", "line_no", "subs_id", "trx_lacci"], [("f", 1, "S1", "A"), ("f", 2, "S1", "|"), ("f", 3, "S9", "")])
    mtd = dim(spark, ["trx_date", "subs_id", "lacci_id"], [("2026-11-30", "S1", "B")])
    mm = dim(spark, ["mm_date", "subs_id", "lacci_id"], [("202610", "S1", "C")])
    fallback = {r.line_no: (r.cell_key, r.key_source) for r in substitute_cell_key(fact, mtd, mm).collect()}
    assert fallback == {1: ("A", "EVENT"), 2: ("B", "MTD"), 3: ("", "NONE")}
    override = {r.line_no: r.cell_key for r in substitute_cell_key(fact, mtd, mm, mode="override").collect()}
    assert override == {1: "C", 2: "|", 3: ""}


def product_rows(spark):
    cols = ["rkey", "mapping_key_type", "service_type", "l1_name", "l2_name", "l3_name", "l4_name", "updated_date", "product_name"]
    rows = [
        ("B1", None, "2_", "b", "b", "b", "b", "2026-01-01", "P"),
        ("O1", None, "2_", "o", "o", "o", "o", "2026-01-01", "P"),
        ("O1", None, "2_", "o2", "o2", "o2", "o2", "2026-02-01", "P"),
        ("O2", "", "1_", "g", "g", "g", "g", "2026-01-01", "P"),
        ("O3", None, "1_", "v", "v", "v", "v", "2026-01-01", "P"),
        ("2_SMS", None, "2_", "s", "s", "s", "s", "2026-01-01", None),
    ]
    return dim(spark, cols, rows)


def test_usage_product_routes(spark):
    cols = ["file_name", "line_no", "service_filter", "offer_id", "vas_code", "b_party"]
    fact = frame(
        spark,
        cols,
        [
            ("f", 1, "2_SMS", "O1", None, "B1"),  # other party and offer both match: other party wins
            ("f", 2, "2_SMS", "O1", None, "X"),  # offer matches; latest revision wins
            ("f", 3, "2_SMS", "X", None, "X"),  # service filter row lacks a product name
            ("f", 4, "1_VOICE", "O2", None, "X"),  # blank mapping key fails the guard
            ("f", 5, "1_VOICE", "O3", None, "X"),
            ("f", 6, "9_OTHER", "O3", None, "X"),
            ("f", 7, None, "O3", None, "X"),
        ],
    )
    got = {r.line_no: (r.l4_name, r.matched_on) for r in usage_products(fact, product_rows(spark)).collect()}
    assert got == {1: ("b", "b_party"), 2: ("o2", "offer_id"), 3: ("NQ", None), 4: ("NQ", None), 5: ("v", "offer_id"), 6: ("", None), 7: ("", None)}


def test_label_if_listed_does_not_multiply(spark):
    bonus = dim(spark, L.BONUS_CATALOGUE, [(None, None, None, None, None, "x", " 12345 ", "payd"), (None, None, None, None, None, "y", "12345", "PAYD"), (None, None, None, None, None, "z", "", "PayD")])
    fact = frame(spark, ["file_name", "line_no", "offer_id"], [("f", 1, "PK12345678"), ("f", 2, "PK99999999"), ("f", 3, "")])
    got = {r.line_no: (r.listed, r.l1_name) for r in label_if_listed(fact, bonus, ("A", "B", "C", "D")).collect()}
    assert got == {1: (True, "A"), 2: (False, "Others"), 3: (True, "A")}


def test_normalise_taxonomy_rules(spark):
    df = dim(spark, ["l1_name", "l2_name", "l3_name", "l4_name"], [
        ("UNKNOWN", "UNKNOWN", "Local", "x"),
        ("Digital Service", "Voice P2P", "Local", "y"),
        ("a", "Others", "b", "z"),
        (None, "SMS Non P to P", None, None),
    ])
    got = [tuple(r) for r in normalise_taxonomy(df).collect()]
    assert got == [
        ("others", "others", "Local", "x"),
        ("Digital ServiceS", "Voice P2P", "Local (On-Net)", "y"),
        ("a", "Others", "b", "Others"),
        (None, "SMS Non P2P", None, None),
    ]


def gate_frame(spark, **values):
    cols = ["subs_id", "cust_type_desc", "cust_subtype_desc", "lacci_id", "lacci_closing_flag", *L.GEO12, *L.PROD4]
    base = {c: "v" for c in cols}
    base.update(values)
    return dim(spark, cols, [tuple(base[c] for c in cols)])


def test_gates_differ_on_null_and_trim(spark):
    only_branch_null = gate_frame(spark, branch=None)
    assert gate_null_or_sentinel(only_branch_null).first().status_data == "REJECT"
    assert gate_sentinel(only_branch_null).first().status_data == "GOOD"
    padded = gate_frame(spark, lac=" NQ ")
    assert gate_null_or_sentinel(padded).first().status_data == "REJECT"
    assert gate_sentinel(padded).first().status_data == "GOOD"
    weak = gate_frame(spark, subs_id="S1", lacci_id="-99")
    assert gate_first_present(weak).first().status == "GOOD"
    unknown = gate_frame(spark, subs_id="-99")
    assert gate_first_present(unknown).first().status == "REJECT"


def test_mark_duplicates_orders_record_ids_as_numbers(spark):
    df = frame(spark, ["k", "filename", "rec_id", "line_no"], [("a", "f", 10, 10), ("a", "f", 2, 2), (None, "f", 3, 3), (None, "f", 4, 4)])
    got = {r.rec_id: (r.rangking, r.status) for r in mark_duplicates(df, ["k"], ["filename", "rec_id"]).collect()}
    assert got == {2: (1, "NODUP"), 10: (2, "DUP"), 3: (1, "NODUP"), 4: (2, "DUP")}


def test_repeated_keeps_all_copies_and_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", None, 2), ("a", "x", 3), (None, "x", 4), ("b", "y", 5), ("b", "y", 6), ("b", "y", 7)], "k string, v string, n int")
    assert {r.n for r in dedup.repeated(df, ["k", "v"]).collect()} == {1, 2, 5, 6, 7}


def test_collapse_fanout_keeps_least_copy(spark):
    df = frame(spark, ["filename", "rec_id", "line_no", "lacci_id"], [("f", 1, 1, "B"), ("f", 1, 1, "A"), ("f", 1, 1, "A"), ("f", 2, 2, None)])
    got = sorted((r.rec_id, r.lacci_id, r.kept) for r in collapse_fanout(df, ["filename", "rec_id", "line_no", "lacci_id"]).collect())
    assert got == [(1, "A", True), (1, "A", True), (1, "B", False), (2, None, True)]


def test_staged_duplicates(spark):
    cols = ["filename", "rec_id", "line_no", "flag_status", "timestamp_r", "msisdn", "account", "deltabalance", "event_date", "lacci_id"]
    df = frame(spark, cols, [
        ("f", 1, 1, "NODUP", "t", "m", "a", "1", "d", "A"),
        ("f", 1, 1, "NODUP", "t", "m", "a", "1", "d", "B"),
        ("f", 2, 2, "NODUP", "t", "m", "a", "1", "d", "A"),
        ("f", 3, 3, "OLD", "t", "m", "a", "1", "d", "A"),
        ("f", 4, 4, "NODUP", None, "m", "a", "1", "d", "A"),
    ])
    got = sorted((r.rec_id, r.lacci_id, r.dup_reason) for r in staged_duplicates(df, cols).collect())
    assert got == [(1, "A", None), (1, "B", "DUP3"), (2, "A", "DUP2"), (3, "A", "DUP1"), (4, "A", None)]


def test_record_ids_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(dedup, "_BLOCK_LINES", 4)
    rows = [("a", n) for n in range(1, 20) if n % 3] + [("b", n) for n in (5, 100, 7)]
    df = frame(spark, ["file_name", "line_no"], rows)
    got = sorted((r.file_name, r.line_no, r.rec_id) for r in assign_record_ids(df).collect())
    expected = sorted([(f, n, i + 1) for f in ("a", "b") for i, n in enumerate(sorted(n for g, n in rows if g == f))])
    assert got == expected


def test_distinct_rows_counts_copies(spark):
    df = frame(spark, ["file_name", "line_no", "v"], [("b", 1, "x"), ("a", 9, "x"), ("a", 2, None), ("a", 3, None)])
    got = sorted((r.v or "", r.copies, r.first_file_name, r.first_line_no) for r in distinct_rows(df).collect())
    assert got == [("", 2, "a", 2), ("x", 2, "a", 9)]


def test_rank_in_group_with_a_hot_group_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(dedup, "_BLOCK_LINES", 3)
    rows = [("hot", f, i, i) for f in ("f1", "f2") for i in range(1, 12)] + [("cold", "f1", 5, 5), (None, "f2", 2, 2), (None, "f1", 9, 9)]
    df = frame(spark, ["k", "filename", "rec_id", "line_no"], rows)
    got = {(r.k, r.filename, r.rec_id): (r.rangking, r.status, r.first_filename, r.first_line_no)
           for r in mark_duplicates(df, ["k"], ["filename", "rec_id"], first_cols=["filename", "line_no"]).collect()}
    assert got[("hot", "f1", 1)] == (1, "NODUP", "f1", 1)
    assert got[("hot", "f1", 11)][0] == 11
    assert got[("hot", "f2", 1)][0] == 12 and got[("hot", "f2", 11)] == (22, "DUP", "f1", 1)
    assert got[("cold", "f1", 5)] == (1, "NODUP", "f1", 5)
    assert got[(None, "f1", 9)][:2] == (1, "NODUP") and got[(None, "f2", 2)][:2] == (2, "DUP")


def test_split_by_match_partitions_the_input(spark):
    from telcoflow.operators.lookup import split_by_match

    fact = frame(spark, ["file_name", "line_no", "k"], [("f", 1, "a"), ("f", 2, "b"), ("f", 3, None)])
    cells = dim(spark, ["lacci_id", "lac"], [("a", "L1")])
    hit, miss = split_by_match(fact, cells, "k", "lacci_id", ["lac"])
    assert [(r.line_no, r.lac) for r in hit.collect()] == [(1, "L1")]
    assert sorted(r.line_no for r in miss.collect()) == [2, 3]


MM_HISTORY = ["mm_date" if c == "trx_date" else c for c in HISTORY]
SUBSCRIBERS = ["msisdn", "trx_date", "subs_id", "cust_type_desc", "cust_subtype_desc"]


@pytest.fixture
def shuffled_joins(spark):
    """Joins as for dimensions that are too large to send round, with limits that suit small tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def hot_events(spark, key):
    """Events of which every second one has the key value ``hot``."""
    value = F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.concat(F.lit("n"), "id"))
    return spark.range(0, 20000, 1, 8).select(F.lit("f").alias("file_name"), F.col("id").alias("line_no"), value.alias(key))


def test_hot_number_is_split(spark, shuffled_joins, capsys):
    subs = dim(spark, SUBSCRIBERS, [("hot", "2026-11-30", "S1", "T", "U"), ("n1", "2026-11-30", "-99", "T", "U")])
    mtd = dim(spark, HISTORY, [history_row("S1", "hot", "1|1", "A"), history_row("-99", "n1", "2|2", "A")])
    mm = dim(spark, MM_HISTORY, [history_row("S1", "other", "3|3", "A")])
    out = attach_subscriber(hot_events(spark, "msisdn"), subs, mtd, mm)
    rows = out.collect()
    assert len(rows) == 20000
    assert {(r.subs_id, r.mtd.lacci_id, r.mm) for r in rows if r.msisdn == "hot"} == {("S1", "1|1", None)}
    assert {(r.subs_id, r.cust_type_desc, r.mtd, r.mm) for r in rows if r.msisdn != "hot"} == {("-99", "T", None, None), ("-99", "NQ", None, None)}
    out.explain()
    assert "skew=true" in capsys.readouterr().out


def test_hot_subscriber_is_split(spark, shuffled_joins, capsys):
    events = hot_events(spark, "subs_id").withColumn("trx_lacci", F.lit("|"))
    mtd = dim(spark, HISTORY, [history_row("n1", "1", "1|1", "A")])
    mm = dim(spark, MM_HISTORY, [history_row("hot", "1", "3|3", "A"), history_row("n1", "1", "4|4", "A")])
    out = substitute_cell_key(events, mtd, mm)
    rows = out.collect()
    assert len(rows) == 20000
    assert {(r.cell_key, r.key_source) for r in rows if r.subs_id == "hot"} == {("3|3", "MM")}
    assert {(r.cell_key, r.key_source) for r in rows if r.subs_id == "n1"} == {("1|1", "MTD")}
    assert {(r.cell_key, r.key_source) for r in rows if r.subs_id not in ("hot", "n1")} == {("|", "NONE")}
    out.explain()
    assert "skew=true" in capsys.readouterr().out
