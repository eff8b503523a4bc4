"""Dimension rows as they were in force on the day of an event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OLDEST = "0001-01-01"


def snapshot_date(c: Column) -> Column:
    """The day of a snapshot, from ``yyyy-MM-dd`` or ``yyyyMMdd`` text; anything else counts as the oldest."""
    digits = F.when(c.rlike(r"^([0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2})$"), F.replace(c, F.lit("-"), F.lit("")))
    return F.coalesce(F.to_date(F.try_to_timestamp(digits, F.lit("yyyyMMdd"))), F.lit(_OLDEST).cast("date"))


def versions(dim: DataFrame, keys: Sequence[str], dated: str, payload: Sequence[str]) -> DataFrame:
    """One row per key with its ``versions``: an array of ``since`` and ``value`` (the payload), oldest first.

    Of several rows of one day, the least in layout order counts (NULLs first). Days that change nothing add no
    version, so the array grows with the changes of a key, not with the number of snapshots. Rows with a NULL key are dropped.
    """
    known = dim.dropna(subset=list(keys))
    daily = known.groupBy(*keys, snapshot_date(F.col(dated)).alias("since")).agg(F.min(F.struct(*dim.columns)).alias("row"))
    value = F.struct(*[F.col(f"row.{c}").alias(c) for c in payload]).alias("value")
    ordered = daily.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("since", value))).alias("all"))
    changes = F.filter("all", lambda v, i: (i == 0) | ~v["value"].eqNullSafe(F.get("all", i - 1)["value"]))
    return ordered.select(*keys, changes.alias("versions"))


def in_force(found: Column, day: Column) -> Column:
    """The value in force on ``day``: the latest one since then or before, else the earliest; without a day, the latest."""
    past = F.filter(found, lambda v: day.isNull() | (v["since"] <= day))
    return F.coalesce(F.get(past, F.size(past) - 1), F.get(found, F.lit(0)))["value"]


def latest(found: Column) -> Column:
    return F.get(found, F.size(found) - 1)["value"]
