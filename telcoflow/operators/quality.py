"""Quality gates: decide GOOD or REJECT from enrichment attributes and their sentinels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcoflow.layouts import GEO12, PROD4

# Value that marks an unresolved attribute: -99 for the two ids, -1 for the closing flag, NQ otherwise.
SENTINELS = {"subs_id": "-99", "lacci_id": "-99", "lacci_closing_flag": "-1"}
DEFAULT_SENTINEL = "NQ"

SUB3 = ["subs_id", "cust_type_desc", "cust_subtype_desc"]
LOC2 = ["lacci_id", "lacci_closing_flag"]

USAGE_GATE = SUB3 + LOC2 + GEO12 + PROD4
RECHARGE_GATE = SUB3 + LOC2 + GEO12
PAYMENT_GATE = SUB3 + PROD4 + LOC2 + GEO12


def sentinel(col: str) -> str:
    return SENTINELS.get(col, DEFAULT_SENTINEL)


def fails(col: str, null_fails: bool = True, trim: bool = True) -> Column:
    """Whether one attribute fails: its sentinel (after trimming) or, if ``null_fails``, NULL."""
    c = F.col(col)
    v = F.trim(c) if trim else c
    bad = v == sentinel(col)
    return (c.isNull() | bad) if null_fails else F.coalesce(bad, F.lit(False))


def gate_null_or_sentinel(df: DataFrame, cols: Sequence[str] = USAGE_GATE, out: str = "status_data") -> DataFrame:
    """REJECT when any column is NULL or, trimmed, its sentinel; adds ``reasons``, the failing count."""
    flags = [fails(c).cast("int") for c in cols]
    reasons = flags[0]
    for f in flags[1:]:
        reasons = reasons + f
    return df.withColumn("reasons", reasons).withColumn(
        out, F.when(F.col("reasons") > 0, F.lit("REJECT")).otherwise(F.lit("GOOD"))
    )


def gate_sentinel(df: DataFrame, cols: Sequence[str] = RECHARGE_GATE, out: str = "status_data") -> DataFrame:
    """REJECT when any column equals its sentinel exactly; NULL passes."""
    bad = F.lit(False)
    for c in cols:
        bad = bad | fails(c, null_fails=False, trim=False)
    return df.withColumn(out, F.when(bad, F.lit("REJECT")).otherwise(F.lit("GOOD")))


def gate_first_present(df: DataFrame, cols: Sequence[str] = PAYMENT_GATE, out: str = "status") -> DataFrame:
    """Test only the first non-NULL attribute: REJECT when there is none or it is ``NQ`` or ``-99``."""
    first = F.coalesce(*[F.col(c) for c in cols])
    bad = first.isNull() | first.isin("NQ", "-99")
    return df.withColumn(out, F.when(bad, F.lit("REJECT")).otherwise(F.lit("GOOD")))


def failing_columns(cols: Sequence[str] = USAGE_GATE) -> Column:
    """Array of the names of columns that fail the usage gate."""
    return F.filter(
        F.array(*[F.when(fails(c), F.lit(c)) for c in cols]), lambda x: x.isNotNull()
    )
