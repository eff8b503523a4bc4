"""Locating an event: its own cell, else the subscriber's usual cell from history.

Three tiers can place an event: the cell named in the record (looked up in
the cell table on the key its radio type selects), the subscriber's usual
cell this month to date (MTD) and last month (MM).  Every tier is packed into
a struct of the same shape, so resolution is a coalesce over whole structs:
id and attributes are never mixed field by field within a tier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcoflow.functions.cellkeys import RADIO_4G, RADIO_CGI
from telcoflow.layouts import GEO12
from telcoflow.operators.lookup import SUBSCRIBER_FIELDS, attach, fill_subscriber, latest_per_key, subscriber_index

# Cell-table key types, in the order the payment cascade tries them.
KEY_LACCI, KEY_ECI, KEY_CGI = "LACCI", "ECI", "CGI"
_CELL_KEY_COLUMN = {KEY_LACCI: "lacci_id", KEY_ECI: "eci", KEY_CGI: "cgi_post"}

# Where each geography attribute comes from in the cell table and in history rows.
_CELL_GEO = {g: ("node" if g == "node_type" else g) for g in GEO12}
_HISTORY_GEO = {
    "lac": "lacci_lac",
    "ci": "lacci_ci",
    "node_type": "lacci_node",
    "area_sales": "lacci_area_name",
    "region_sales": "lacci_region_sales",
    "branch": "lacci_branch",
    "subbranch": "lacci_subbranch",
    "cluster_sales": "lacci_cluster_sales",
    "provinsi": "lacci_provinsi",
    "kabupaten": "lacci_kabupaten",
    "kecamatan": "lacci_kecamatan",
    "kelurahan": "lacci_kelurahan",
}

# Values of an area that does not place an event.
_BAD_AREA = "UNKNOWN"


def cell_index(cells: DataFrame, key_types: Sequence[str] = (KEY_LACCI, KEY_ECI, KEY_CGI), unique: bool = True) -> DataFrame:
    """The cell table keyed by ``(key_type, cell_key)`` for all alternate keys, in one scan.

    Each cell row appears once per non-NULL alternate key.  With ``unique``,
    a key held by several rows keeps the one with the latest ``file_date``,
    then the least ``lacci_id``.
    """
    keys = F.array(*[F.struct(F.lit(t).alias("key_type"), F.col(_CELL_KEY_COLUMN[t]).alias("cell_key")) for t in key_types])
    payload = sorted({"lacci_id", "file_date", *_CELL_GEO.values()})
    idx = cells.select(F.explode(keys).alias("_k"), *payload).select("_k.key_type", "_k.cell_key", *payload)
    idx = idx.filter(F.col("cell_key").isNotNull())
    if unique:
        idx = latest_per_key(idx, ["key_type", "cell_key"], newest=["file_date"], then=["lacci_id"])
    return idx


def _cell_tier() -> list[Column]:
    return [F.col("lacci_id"), F.col("area_sales").alias("area")] + [F.col(src).alias(g) for g, src in _CELL_GEO.items()]


def _history_tier() -> list[Column]:
    return [F.col("lacci_id"), F.coalesce(F.col("lacci_area_name"), F.lit(_BAD_AREA)).alias("area")] + [
        F.col(src).alias(g) for g, src in _HISTORY_GEO.items()
    ]


def radio_route(radio: Column, with_cgi: bool = True) -> Column:
    """The cell-table key type a record's radio type selects."""
    r = F.trim(radio)
    route = F.when(r.isin(RADIO_4G), F.lit(KEY_ECI))
    if with_cgi:
        route = route.when(r.isin(RADIO_CGI), F.lit(KEY_CGI))
    return route.otherwise(F.lit(KEY_LACCI))


def attach_cell(
    df: DataFrame,
    cells: DataFrame,
    key: Column,
    route: Column,
    name: str = "cell",
    unique: bool = True,
    never_matches: Column | None = None,
    salt_from: Sequence[str] = (),
) -> DataFrame:
    """Add struct ``name`` (lacci_id, area and the twelve geography columns) from the routed cell."""
    idx = cell_index(cells, unique=unique)
    return attach(
        df,
        idx,
        [key, route],
        ["cell_key", "key_type"],
        _cell_tier(),
        name,
        never_matches=never_matches,
        salt_from=salt_from,
    )


def history_index(history: DataFrame, keys: Sequence[str], date_col: str, unique: bool = True) -> DataFrame:
    """History rows reduced to one per key (latest date, then least ``lacci_id``) unless ``unique`` is off."""
    cols = sorted({*keys, date_col, "lacci_id", "lacci_area_name", *_HISTORY_GEO.values()})
    h = history.select(*cols)
    if unique:
        h = latest_per_key(h, list(keys), newest=[date_col], then=["lacci_id"])
    return h


def attach_history(
    df: DataFrame,
    history: DataFrame,
    name: str,
    date_col: str = "trx_date",
    keys: Sequence[str] = ("subs_id", "msisdn"),
    unique: bool = True,
) -> DataFrame:
    """Add struct ``name`` from the history row of the subscriber.

    The fact's ``subs_id`` (and ``msisdn`` unless ``keys`` says otherwise)
    must equal the history row's; ``-99`` and NULL never match.
    """
    idx = history_index(history, keys, date_col, unique)
    fact_keys = [F.when(F.col(k) != "-99", F.col(k)) if k == "subs_id" else F.col(k) for k in keys]
    return attach(df, idx, fact_keys, list(keys), _history_tier(), name)


def attach_subscriber(df: DataFrame, subscribers: DataFrame, mtd: DataFrame, mm: DataFrame) -> DataFrame:
    """Add the subscriber's type and the structs ``mtd`` and ``mm`` of their usual cells, by ``msisdn``.

    The rows equal those of `subscriber_types` followed by `attach_history` for
    both histories.  A number decides its subscriber and history, so these are
    joined to each other first, and the events are shuffled once instead of
    three times.
    """
    dim = attach_history(subscriber_index(subscribers), mtd, "mtd", "trx_date")
    dim = attach_history(dim, mm, "mm", "mm_date")
    out = attach(df, dim.hint("rebalance"), [F.col("msisdn")], ["msisdn"], [*SUBSCRIBER_FIELDS, "mtd", "mm"], "_sub")
    return fill_subscriber(out).withColumns({"mtd": F.col("_sub.mtd"), "mm": F.col("_sub.mm")}).drop("_sub")


def _placed(tier: str) -> Column:
    area = F.col(f"{tier}.area")
    return F.col(tier).isNotNull() & area.isNotNull() & (area != _BAD_AREA)


def resolve_location(df: DataFrame, tiers: Sequence[str] = ("cell", "mtd", "mm"), drop: bool = True) -> DataFrame:
    """Choose the location from the first tier that placed the event.

    ``lacci_id`` and ``lacci_closing_flag`` come from the first tier that
    matched with an area that is neither NULL nor ``UNKNOWN`` (flag = the
    tier's position), else ``-99`` and ``-1``.  The twelve geography columns
    come from the first tier that matched at all, else ``NQ``; a matched
    NULL stays NULL, so id and attributes may come from different tiers.
    """
    ident = F.coalesce(
        *[
            F.when(_placed(t), F.struct(F.col(f"{t}.lacci_id").alias("i"), F.lit(str(n)).alias("f")))
            for n, t in enumerate(tiers)
        ],
        F.struct(F.lit("-99").alias("i"), F.lit("-1").alias("f")),
    )
    geo = F.coalesce(
        *[F.when(F.col(t).isNotNull(), F.struct(*[F.col(f"{t}.{g}").alias(g) for g in GEO12])) for t in tiers],
        F.struct(*[F.lit("NQ").alias(g) for g in GEO12]),
    )
    out = df.withColumns({"_ident": ident, "_geo": geo})
    out = out.withColumns(
        {"lacci_id": F.col("_ident.i"), "lacci_closing_flag": F.col("_ident.f"), **{g: F.col(f"_geo.{g}") for g in GEO12}}
    ).drop("_ident", "_geo")
    return out.drop(*tiers) if drop else out


def propagate_unknown_region(df: DataFrame) -> DataFrame:
    """When ``region_sales`` is exactly ``UNKNOWN``, mark the cell id and finer geography ``UNKNOWN``.

    ``lac``, ``ci`` and ``region_sales`` keep their values; a NULL region changes nothing.
    """
    cols = ["lacci_id", "node_type", "area_sales", "branch", "subbranch", "cluster_sales", "provinsi", "kabupaten", "kecamatan", "kelurahan"]
    hit = F.coalesce(F.col("region_sales") == _BAD_AREA, F.lit(False))
    return df.withColumns({c: F.when(hit, F.lit(_BAD_AREA)).otherwise(F.col(c)) for c in cols})


def _lineage_columns(df: DataFrame) -> list[str]:
    """Columns that tell the rows of one hot key apart."""
    return [c for c in ("file_name", "filename", "line_no", "msisdn") if c in df.columns]


def substitute_cell_key(df: DataFrame, mtd: DataFrame, mm: DataFrame, key: str = "trx_lacci", mode: str = "fallback") -> DataFrame:
    """Payment cell key, replaced by the subscriber's usual cell where the event's own is missing.

    History is joined on ``subs_id`` alone (MTD: latest ``trx_date``, then
    least ``lacci_id``; MM: latest ``mm_date``, then least ``lacci_id``) and
    both ids stay available as ``_mtd_key`` and ``_mm_key`` for the closing
    flag.  ``fallback`` keeps a present event key, else takes MTD, then MM;
    ``override`` lets MTD replace any event key but a bare ``|``, and MM any
    key then held but a bare ``|``.  Adds ``cell_key`` and ``key_source``.
    """
    def by_subscriber(h: DataFrame, date_col: str, name: str) -> DataFrame:
        h = latest_per_key(h.select("subs_id", date_col, "lacci_id"), ["subs_id"], newest=[date_col], then=["lacci_id"])
        return h.select("subs_id", F.col("lacci_id").alias(name))

    # Payments without a subscriber have no history; they are spread instead of meeting on one key.
    nobody = F.col("subs_id").isNull() | (F.col("subs_id") == "-99")
    usual = by_subscriber(mtd, "trx_date", "mtd").join(by_subscriber(mm, "mm_date", "mm"), "subs_id", "full")
    out = attach(df, usual.hint("rebalance"), [F.col("subs_id")], ["subs_id"], ["mtd", "mm"], "_usual", nobody, _lineage_columns(df))
    out = out.withColumns({"_mtd_key": F.col("_usual.mtd"), "_mm_key": F.col("_usual.mm")}).drop("_usual")
    event = F.col(key)
    missing = event.isNull() | event.isin("", "|")
    if mode == "fallback":
        chosen = (
            F.when(~missing, F.struct(event.alias("k"), F.lit("EVENT").alias("s")))
            .when(F.col("_mtd_key").isNotNull(), F.struct(F.col("_mtd_key").alias("k"), F.lit("MTD").alias("s")))
            .when(F.col("_mm_key").isNotNull(), F.struct(F.col("_mm_key").alias("k"), F.lit("MM").alias("s")))
            .otherwise(F.struct(event.alias("k"), F.lit("NONE").alias("s")))
        )
    elif mode == "override":
        stays = F.coalesce(event == "|", F.lit(False))
        first = F.when(~stays, F.col("_mtd_key"))
        final = F.coalesce(first, event) == "|"
        chosen = (
            F.when(F.col("_mm_key").isNotNull() & ~F.coalesce(final, F.lit(False)), F.struct(F.col("_mm_key").alias("k"), F.lit("MM").alias("s")))
            .when(first.isNotNull(), F.struct(first.alias("k"), F.lit("MTD").alias("s")))
            .when(missing, F.struct(event.alias("k"), F.lit("NONE").alias("s")))
            .otherwise(F.struct(event.alias("k"), F.lit("EVENT").alias("s")))
        )
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return out.withColumn("_chosen", chosen).withColumns(
        {"cell_key": F.col("_chosen.k"), "key_source": F.col("_chosen.s")}
    ).drop("_chosen")


def cell_cascade(df: DataFrame, cells: DataFrame, key: str = "cell_key", order: Sequence[str] = (KEY_LACCI, KEY_ECI, KEY_CGI)) -> DataFrame:
    """Try one key against several cell-table keys in turn; the first key type with a hit wins.

    Adds struct ``cell`` (NULL when nothing matched) and ``cell_type``, the key type that hit.
    """
    idx = cell_index(cells, key_types=order)
    out = df
    names = []
    for t in order:
        n = f"_cell_{t.lower()}"
        names.append(n)
        out = attach(out, idx, [F.col(key), F.lit(t)], ["cell_key", "key_type"], _cell_tier(), n, F.col(key).isNull(), _lineage_columns(df))
    hit_type = F.coalesce(*[F.when(F.col(n).isNotNull(), F.lit(t)) for n, t in zip(names, order)])
    return out.withColumns({"cell": F.coalesce(*[F.col(n) for n in names]), "cell_type": hit_type}).drop(*names)


def payment_location(df: DataFrame) -> DataFrame:
    """Payment ``lacci_id``, closing flag and geography from the cascade's ``cell`` hit.

    No hit, the key ``-99``, or a NULL or ``UNKNOWN`` area gives ``-99`` and
    ``-1``; otherwise the cell's id, with flag ``1`` if the key is the
    subscriber's MTD cell, ``2`` if it is the MM cell, else ``0``.  Geography
    is the hit cell's, NULL without a hit.
    """
    placed = _placed("cell") & (F.col("cell_key") != "-99")
    flag = (
        F.when(F.col("cell_key") == F.col("_mtd_key"), F.lit("1"))
        .when(F.col("cell_key") == F.col("_mm_key"), F.lit("2"))
        .otherwise(F.lit("0"))
    )
    return df.withColumns(
        {
            "lacci_id": F.when(placed, F.col("cell.lacci_id")).otherwise(F.lit("-99")),
            "lacci_closing_flag": F.when(placed, flag).otherwise(F.lit("-1")),
            **{g: F.col(f"cell.{g}") for g in GEO12},
        }
    )
