"""Dimension lookups: one row per key, left joins that return a struct, skew-safe keys.

Every enrichment here is a left outer equi-join of a large fact table to a
dimension.  The dimension is first reduced to one row per lookup key (unless
the caller asks to keep join copies), and its payload is packed into one
struct column, so a miss is simply a NULL struct and no dimension column can
clash with a fact column.

Join strategy is left to Spark: a dimension whose measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (or its adaptive counterpart, which
uses the real shuffle size at run time) is broadcast, any other is joined
with a shuffle, where adaptive execution splits a hot fact key over several
tasks.  Fact keys that can never match (NULL, or blank where the caller says
blanks never match) are replaced by a private spreading value so that they do
not all hash to one shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Private prefix of spreading keys; dimension keys never start with this control character.
_SPREAD_PREFIX = "\u0001"

SUBSCRIBER_FIELDS = ["subs_id", "cust_type_desc", "cust_subtype_desc"]


def latest_per_key(
    dim: DataFrame,
    keys: Sequence[str],
    newest: Sequence[str] = (),
    then: Sequence[str] = (),
) -> DataFrame:
    """One row per key: greatest ``newest`` columns (NULL least), then least ``then`` columns.

    Remaining ties are broken by the other columns in layout order, NULLs
    first, so the choice is deterministic.  Rows with a NULL key are dropped:
    they can never be looked up.  ``row_number() == 1`` lets Spark keep only
    the best row per key inside each task before the shuffle.

    The result is dealt out anew: a join right above the window would keep the
    window's partitioning, and adaptive execution can split a hot fact key only
    where both sides of the join are shuffled for it.
    """
    rest = [c for c in dim.columns if c not in keys and c not in newest and c not in then]
    order = [F.col(c).desc_nulls_last() for c in newest] + [F.col(c).asc_nulls_first() for c in [*then, *rest]]
    w = Window.partitionBy(*keys).orderBy(*order)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return dim.filter(not_null).withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn").hint("rebalance")


def spread_key(key: Column, never_matches: Column, salt_from: Sequence[str]) -> Column:
    """Replace keys that cannot match by distinct private values, spreading them over partitions."""
    salt = F.xxhash64(*[F.col(c) for c in salt_from]).cast("string")
    return F.when(never_matches, F.concat(F.lit(_SPREAD_PREFIX), salt)).otherwise(key)


def attach(
    fact: DataFrame,
    dim: DataFrame,
    fact_keys: Sequence[Column],
    dim_keys: Sequence[str],
    payload: Sequence[Column | str],
    name: str,
    never_matches: Column | None = None,
    salt_from: Sequence[str] = (),
) -> DataFrame:
    """Left-join ``dim`` on equal keys and add its ``payload`` as one struct column ``name``.

    The struct is NULL when no dimension row matches.  ``dim`` should already
    be unique per key unless the caller wants one output row per match.  When
    ``never_matches`` is given, those fact rows get a spreading key built from
    ``salt_from`` (or, if that is empty, from ``fact_keys``' source columns).
    """
    kcols = [f"_{name}_k{i}" for i in range(len(dim_keys))]
    right = dim.select(
        *[F.col(d).alias(k) for d, k in zip(dim_keys, kcols)],
        F.struct(*[F.col(p) if isinstance(p, str) else p for p in payload]).alias(name),
    )
    exprs = list(fact_keys)
    if never_matches is not None:
        exprs[0] = spread_key(exprs[0], never_matches, salt_from)
    left = fact.withColumns(dict(zip(kcols, exprs)))
    return left.join(right, kcols, "left").drop(*kcols)


def split_by_match(
    fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, payload: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Enriched matches and untouched misses of ``fact`` against ``dim`` (unique per key)."""
    right = dim.select(F.col(dim_key).alias("_match_key"), *payload)
    hit = fact.join(right, fact[fact_key] == right["_match_key"], "inner").drop("_match_key")
    miss = fact.join(right, fact[fact_key] == right["_match_key"], "left_anti")
    return hit, miss


def subscriber_types(
    fact: DataFrame,
    subscribers: DataFrame,
    number: str = "msisdn",
    unknown_on_null: bool = False,
    unique: bool = True,
) -> DataFrame:
    """Add ``subs_id``, ``cust_type_desc`` and ``cust_subtype_desc`` by exact number match.

    A miss gives ``-99`` and ``NQ``, ``NQ``; a matched NULL stays NULL.  With
    ``unknown_on_null`` a miss, or a NULL value, gives ``-99`` and
    ``UNKNOWN``, ``UNKNOWN`` (blanks stay blank).  A number listed more than
    once uses its row with the latest ``trx_date``, then the least
    ``subs_id``; ``unique=False`` keeps one output row per listed row instead.
    """
    out = attach(fact, subscriber_index(subscribers, unique), [F.col(number)], ["msisdn"], SUBSCRIBER_FIELDS, "_sub")
    return fill_subscriber(out, unknown_on_null).drop("_sub")


def subscriber_index(subscribers: DataFrame, unique: bool = True) -> DataFrame:
    """The subscriber table as looked up: by ``msisdn``, one row per number unless ``unique`` is off."""
    dim = subscribers.select("msisdn", "trx_date", *SUBSCRIBER_FIELDS)
    return latest_per_key(dim, ["msisdn"], newest=["trx_date"], then=["subs_id"]) if unique else dim


def fill_subscriber(out: DataFrame, unknown_on_null: bool = False) -> DataFrame:
    """Set the subscriber columns from the looked-up struct ``_sub``, with the defaults of a miss."""
    miss = F.col("_sub").isNull()
    if unknown_on_null:
        fill = {
            "subs_id": F.coalesce(F.col("_sub.subs_id"), F.lit("-99")),
            "cust_type_desc": F.coalesce(F.col("_sub.cust_type_desc"), F.lit("UNKNOWN")),
            "cust_subtype_desc": F.coalesce(F.col("_sub.cust_subtype_desc"), F.lit("UNKNOWN")),
        }
    else:
        fill = {
            "subs_id": F.when(miss, F.lit("-99")).otherwise(F.col("_sub.subs_id")),
            "cust_type_desc": F.when(miss, F.lit("NQ")).otherwise(F.col("_sub.cust_type_desc")),
            "cust_subtype_desc": F.when(miss, F.lit("NQ")).otherwise(F.col("_sub.cust_subtype_desc")),
        }
    return out.withColumns(fill)
