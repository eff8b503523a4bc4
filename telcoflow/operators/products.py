"""Product classification: hierarchy labels from the product and bonus catalogues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcoflow.functions.text import service_prefix, substr
from telcoflow.operators.lookup import attach, latest_per_key

_LABELS = ["l1_name", "l2_name", "l3_name", "l4_name"]


def one_per_key(products: DataFrame, key: str = "rkey") -> DataFrame:
    """One product row per key: greatest ``updated_date`` (text order), then the least row in layout order."""
    return latest_per_key(products, [key], newest=["updated_date"])


def usage_candidates(products: DataFrame) -> DataFrame:
    """Products usable by each usage service route, one per ``(route, rkey)``.

    Route ``1_`` takes rows without a mapping key (NULL only; blank fails),
    ``5_`` rows of service type ``5_``, and ``2_``/``3_`` rows of that
    service type with a product name.  Several candidates for one key keep
    the latest ``updated_date``, then the least ``l4_name``.  One scan tags
    each product row with every route it serves.
    """
    tagged = by_route(products).select("route", "rkey", "updated_date", *_LABELS)
    return latest_per_key(tagged, ["route", "rkey"], newest=["updated_date"], then=["l4_name"])


def by_route(products: DataFrame) -> DataFrame:
    """Product rows with every usage service route that they can serve as ``route``."""
    st = F.col("service_type")
    routes = F.array(
        F.when(F.col("mapping_key_type").isNull(), F.lit("1_")),
        F.when(st == "5_", F.lit("5_")),
        F.when(st.isin("2_", "3_") & F.col("product_name").isNotNull(), st),
    )
    return products.select(F.explode(F.filter(routes, lambda r: r.isNotNull())).alias("route"), "*")


def usage_keys(offer: str = "offer_id") -> list[Column]:
    """Product keys of a usage row in the order in which they are tried; NULL where the service has none."""
    route = service_prefix("service_filter")
    cascade = route.isin("2_", "3_")
    first = F.when(route == "1_", F.col(offer)).when(route == "5_", F.col("vas_code")).when(cascade, F.col("b_party"))
    return [first, F.when(cascade, F.col(offer)), F.when(cascade, F.col("service_filter"))]


def usage_products(df: DataFrame, products: DataFrame, offer: str = "offer_id") -> DataFrame:
    """Label usage rows with the product hierarchy by service route.

    ``1_`` looks up the offer and ``5_`` the VAS code; ``2_`` and ``3_`` try
    the other party, then the offer, then the service filter, and the first
    key with a candidate wins.  A miss gives ``NQ`` for all four labels; any
    other or NULL route gives ``''``.  Adds the four labels, ``product_route``
    and ``matched_on``.
    """
    cand = usage_candidates(products)
    route = service_prefix("service_filter")
    cascade = route.isin("2_", "3_")
    out = df.withColumn("product_route", route)
    names = ["_p1", "_p2", "_p3"]
    for k, n in zip(usage_keys(offer), names):
        out = attach(out, cand, [k, F.col("product_route")], ["rkey", "route"], _LABELS, n)
    hit = F.coalesce(*[F.col(n) for n in names])
    matched_on = (
        F.when(F.col("_p1").isNotNull(), F.when(cascade, F.lit("b_party")).otherwise(F.when(route == "1_", F.lit("offer_id")).otherwise(F.lit("vas_code"))))
        .when(F.col("_p2").isNotNull(), F.lit("offer_id"))
        .when(F.col("_p3").isNotNull(), F.lit("service_filter"))
    )
    labels = {
        c: F.when(F.col("product_route").isNull(), F.lit("")).when(hit.isNull(), F.lit("NQ")).otherwise(hit[c])
        for c in _LABELS
    }
    return out.withColumns({**labels, "matched_on": matched_on}).drop(*names)


def bonus_product_line(df: DataFrame, bonus: DataFrame, offer: str = "offer_id") -> DataFrame:
    """Add ``productline_bonus_l4``: the bonus ``l4`` whose digits match the offer's, else ``''``.

    Characters 4-11 of the trimmed ``l4`` are compared with characters 3-10
    of the trimmed offer id; several matches give the least ``l4``.
    """
    catalogue = bonus.filter(F.col("l4").isNotNull()).groupBy(substr(F.trim("l4"), 4, 8).alias("bkey")).agg(
        F.min("l4").alias("l4")
    )
    out = attach(df, catalogue, [substr(F.trim(F.col(offer)), 3, 8)], ["bkey"], ["l4"], "_bonus")
    return out.withColumn("productline_bonus_l4", F.coalesce(F.col("_bonus.l4"), F.lit(""))).drop("_bonus")


def listed_notes(bonus: DataFrame) -> DataFrame:
    """Distinct trimmed notes of pay-as-you-go bonus entries (source ``PAYD`` in any case)."""
    return bonus.filter(F.upper("source") == "PAYD").select(F.trim("note").alias("note")).distinct()


def label_if_listed(df: DataFrame, bonus: DataFrame, labels: tuple[str, str, str, str], offer: str = "offer_id") -> DataFrame:
    """Fixed labels for rows whose offer (characters 3-7) is a listed note, else ``Others`` for all four.

    Repeated notes are collapsed first, so no row is multiplied.  Adds ``listed``.
    """
    notes = listed_notes(bonus).filter(F.col("note").isNotNull()).withColumn("hit", F.lit(True))
    out = attach(df, notes, [substr(F.col(offer), 3, 5)], ["note"], ["hit"], "_note")
    listed = F.col("_note").isNotNull()
    return out.withColumns(
        {
            "listed": listed,
            **{c: F.when(listed, F.lit(v)).otherwise(F.lit("Others")) for c, v in zip(_LABELS, labels)},
        }
    ).drop("_note")


def effective_key(products: DataFrame) -> Column:
    """A product's payment match key: its mapping key, or ``rkey`` when that is NULL or blank."""
    m = F.col("mapping_key_type")
    return F.when(m.isNull() | (m == ""), F.col("rkey")).otherwise(m)


def payment_products(df: DataFrame, products: DataFrame, offer: str = "offer_id") -> DataFrame:
    """Add the four labels of the product whose match key equals the offer; NULL on a miss."""
    keyed = products.select(effective_key(products).alias("mkey"), "updated_date", *_LABELS)
    keyed = latest_per_key(keyed, ["mkey"], newest=["updated_date"], then=["l4_name"])
    out = attach(df, keyed, [F.col(offer)], ["mkey"], _LABELS, "_prod")
    return out.withColumns({c: F.col(f"_prod.{c}") for c in _LABELS}).drop("_prod")


# Ordered clean-up of product labels: (level, value, replacement).
TAXONOMY_RULES = [
    ("l1_name", "UNKNOWN", "others"),
    ("l1_name", "Digital Service", "Digital ServiceS"),
    ("l2_name", "UNKNOWN", "others"),
    ("l2_name", "Other VAS Services", "Other VAS Service"),
    ("l2_name", "SMS Non P to P", "SMS Non P2P"),
]
# Level-3 value rewritten only under these level-2 values.
LOCAL_L2 = ["Voice P2P", "Internal MO Call"]


def normalise_taxonomy(df: DataFrame) -> DataFrame:
    """Clean the four product labels, level by level, with exact case-sensitive matches.

    l1 and l2 values are rewritten by ``TAXONOMY_RULES``; l3 ``Local`` becomes
    ``Local (On-Net)`` under the ``LOCAL_L2`` level-2 values; l4 becomes
    ``Others`` when the new l1 is ``UNKNOWN`` or the new l2 is ``Others``.
    """
    new = {
        level: _first_match(level, [(o, r) for lv, o, r in TAXONOMY_RULES if lv == level])
        for level in ("l1_name", "l2_name")
    }
    new["l3_name"] = F.when(
        (F.col("l3_name") == "Local") & F.col("l2_name").isin(LOCAL_L2), F.lit("Local (On-Net)")
    ).otherwise(F.col("l3_name"))
    out = df.withColumns(new)
    return out.withColumn(
        "l4_name",
        F.when((F.col("l1_name") == "UNKNOWN") | (F.col("l2_name") == "Others"), F.lit("Others")).otherwise(F.col("l4_name")),
    )


def _first_match(col: str, pairs: list[tuple[str, str]]) -> Column:
    expr = None
    for old, rep in pairs:
        expr = (F.when(F.col(col) == old, F.lit(rep)) if expr is None else expr.when(F.col(col) == old, F.lit(rep)))
    return expr.otherwise(F.col(col))

