"""Control totals and revenue marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcoflow.config import RunConfig
from telcoflow.functions.numbers import to_money
from telcoflow.functions.timefmt import period_key
from telcoflow.layouts import FEE_MART, MONEY
from telcoflow.operators.clean import code_equals


def usage_summary(df: DataFrame, cfg: RunConfig) -> DataFrame:
    """Row count and revenue of non-duplicate usage per event day, file and gate result."""
    totals = df.groupBy(period_key("trx_date").alias("periode"), "filename", "status_data")
    return summary_layout(totals.agg(F.count(F.lit(1)).alias("qty"), F.sum("rev").cast(MONEY).alias("rev")), cfg)


def summary_layout(totals: DataFrame, cfg: RunConfig) -> DataFrame:
    return totals.select(
        "periode",
        "filename",
        F.lit(cfg.job_id).alias("job_id"),
        F.lit(1).alias("group_process"),
        "status_data",
        F.lit("NODUP").alias("status"),
        "qty",
        "rev",
        F.lit("SA_USAGE_OCS_CHG").alias("filetype"),
    )


LEDGER = ["round", "periode", "filename", "status_data", "qty", "rev"]


def promotion_bookings(promoted: DataFrame) -> DataFrame:
    """Bookings for rows that a replay's ``round`` promoted: their totals enter GOOD and leave REJECT."""
    totals = promoted.groupBy("round", period_key("trx_date").alias("periode"), "filename").agg(F.count(F.lit(1)).alias("qty"), F.sum("rev").alias("rev"))
    sides = F.array(*[F.struct(F.lit(status).alias("status_data"), F.lit(sign).alias("sign")) for status, sign in (("GOOD", 1), ("REJECT", -1))])
    booked = totals.withColumn("side", F.explode(sides))
    return booked.select(
        "round", "periode", "filename", "side.status_data", (F.col("qty") * F.col("side.sign")).alias("qty"), (F.col("rev") * F.col("side.sign")).cast(MONEY).alias("rev")
    )


def balance(ledger: DataFrame) -> DataFrame:
    """Totals after all bookings; a day and file of which nothing is left has no row."""
    sums = ledger.groupBy("periode", "filename", "status_data").agg(F.sum("qty").alias("qty"), F.sum("rev").cast(MONEY).alias("rev"))
    return sums.filter("qty <> 0")


def recharge_amount(c: str = "recharge_amount"):
    """Top-up amount as a decimal; NULL, blank or non-numeric text counts 0."""
    return F.coalesce(to_money(c), F.lit(0).cast(MONEY))


def recharge_summary(df: DataFrame, cfg: RunConfig) -> DataFrame:
    """Count and summed amount of non-duplicate top-ups per day, file and gate result."""
    return (
        df.groupBy(period_key("event_date").alias("period"), "filename", "status_data")
        .agg(F.count(F.lit(1)).alias("qty"), F.sum(recharge_amount()).cast(MONEY).alias("rev"))
        .select(
            "period",
            "filename",
            F.lit(cfg.job_id).alias("job_id"),
            F.lit(2).alias("group_process"),
            "status_data",
            "qty",
            "rev",
            F.lit("SA_USAGE_OCS_RCG").alias("filetype"),
            F.lit("NODUP").alias("status"),
        )
    )


def is_transfer_fee(c: str = "recharge_method"):
    """Credit-transfer fee top-ups: the method upper-cased is ``TPFEE`` (spaces count)."""
    return code_equals(c, "TPFEE")


def shape_fee_rows(df: DataFrame, cfg: RunConfig) -> DataFrame:
    """Fee-mart fact rows of gated top-ups: offer, source and date follow the gate result."""
    good = F.col("status_data") == "GOOD"
    source = F.when(good, F.lit("RCG_GOOD")).otherwise(F.lit("RCG_REJECT"))
    return df.withColumns(
        {
            "offer_id": F.when(good, F.col("providerid")).otherwise(F.lit("")),
            "source": source,
            "source_name": source,
            "trx": F.lit(1).cast("bigint"),
            "rev": recharge_amount(),
            "dur": F.lit(0).cast("bigint"),
            "vol": F.lit(0).cast("bigint"),
            "event_date": F.col("trx_date"),
            "mm_closing_flag": F.lit("1"),
            "offer_name": F.lit(cfg.fee_offer_name),
            "brand": F.lit(cfg.fee_brand),
            "cust_type_desc": F.lit(cfg.fee_cust_type),
            "cust_subtype_desc": F.lit(cfg.fee_cust_subtype),
            "service_filter": F.lit(""),
            "payment_channel": F.lit(""),
            "load_ts": F.lit(cfg.load_ts),
            "job_id": F.lit(cfg.job_id),
            "load_date": F.lit(cfg.fee_load_date),
        }
    )


def fee_mart(rows: DataFrame) -> DataFrame:
    """Sum ``trx``, ``rev``, ``dur`` and ``vol`` over the 34 mart dimensions (NULLs group together)."""
    dims = [c for c in FEE_MART if c not in ("trx", "rev", "dur", "vol")]
    out = rows.groupBy(*dims).agg(
        F.sum("trx").cast("bigint").alias("trx"),
        F.sum("rev").cast(MONEY).alias("rev"),
        F.sum("dur").cast("bigint").alias("dur"),
        F.sum("vol").cast("bigint").alias("vol"),
    )
    return out.select(*FEE_MART)
