"""Record checks and normalisation of feed rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcoflow.config import RunConfig
from telcoflow.functions.numbers import to_money
from telcoflow.functions.text import SERVICE_PREFIXES, has_prefix


def by_line(df: DataFrame) -> DataFrame:
    """Hash-partition feed rows by their line identity ``(file_name, line_no)``.

    Enrichment computed on a narrow projection is joined back on these keys;
    a sort-merge join needs exactly this distribution, so on large feeds it
    adds no shuffle, and it spreads record-level work over all tasks even
    when a feed file cannot be split.  The partition count is the session's
    ``spark.sql.shuffle.partitions``, given explicitly so that small inputs
    are not merged back into a single task.
    """
    setting = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    n = int(setting) if setting.isdigit() else df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n, "file_name", "line_no")


def conform(df: DataFrame, layout: Sequence[str], sources: Mapping[str, Column | str] | None = None) -> DataFrame:
    """Select ``layout`` in order; each column is taken from ``sources`` (a column name or
    expression) when given there, else from the column of the same name."""
    sources = sources or {}
    cols = []
    for name in layout:
        src = sources.get(name, name)
        cols.append((F.col(src) if isinstance(src, str) else src).alias(name))
    return df.select(*cols)


# Renamed or copied usage fields: enriched layout name -> feed field.
USAGE_RENAMES = {
    "msisdn": "a_party",
    "account_owner": "event_source",
    "vlr_num": "vlr_number",
    "rated_date_time": "rateddatetime",
    "negotiated_qos": "negotiatedqos",
    "requested_qos": "requestedqos",
    "subscribed_qos": "subscribedqos",
    "location_number_type_a": "locationnumbertypea",
    "location_number_a": "locationnumbera",
    "location_number_type_b": "locationnumbertypeb",
    "location_number_b": "locationnumberb",
}


def usage_run_fields(cfg: RunConfig) -> dict[str, Column]:
    """Constant fields of a usage run and the blank placeholders of the enriched layout."""
    return {
        "brand": F.lit(cfg.brand),
        "sitename": F.lit(cfg.usage_site),
        "load_user": F.lit(cfg.load_user),
        "load_ts": F.lit(cfg.load_ts),
        "job_id": F.lit(cfg.job_id),
        "number_of_reroutings": F.lit("0"),
        "discount_amount": F.lit("0"),
        "retry_count": F.lit("0"),
        "pre_post_flag": F.lit("1"),
        "number_of_network_reroutings": F.lit(""),
        "redirecting_party_id": F.lit(""),
        "pre_call_duration": F.lit(""),
        "file_id": F.lit(""),
        "retry_ts": F.lit(""),
    }


def stamp(df: DataFrame, constants: Mapping[str, Column | str]) -> DataFrame:
    """Add constant columns (literals or expressions) to every row."""
    return df.withColumns({k: (v if isinstance(v, Column) else F.lit(v)) for k, v in constants.items()})


def require_fields(df: DataFrame, cols: Sequence[str], blank_ok: bool = True) -> Column:
    """True when every required column is present.

    Values are trimmed before the test, which never makes a value NULL, so
    blanks pass; ``blank_ok=False`` is the strict form that rejects blanks too.
    """
    ok = F.lit(True)
    for c in cols:
        v = F.col(c)
        # Trimming never turns a value into NULL, so the lenient test reads the
        # column as is, which lets the NULL test reach the Parquet scan.
        ok = ok & (v.isNotNull() if blank_ok else (v.isNotNull() & (F.trim(v) != "")))
    return ok


def fill_usage_defaults(df: DataFrame) -> DataFrame:
    """Default missing usage measures and identifiers to ``'0'``.

    ``imsi`` when NULL; ``call_duration``, ``charging_id``, ``cifa``,
    ``account_balance`` and ``rounded_duration`` when NULL or blank after
    trimming (the untrimmed value is kept otherwise).
    """
    def zero_if_blank(src: str) -> Column:
        c = F.col(src)
        return F.when(c.isNull() | (F.trim(c) == ""), F.lit("0")).otherwise(c)

    return df.withColumns(
        {
            "imsi": F.coalesce(F.col("imsi"), F.lit("0")),
            "call_duration": zero_if_blank("callduration"),
            "charging_id": zero_if_blank("chargingid"),
            "cifa": zero_if_blank("charge_including_free_allowance"),
            "account_balance": zero_if_blank("account_balance"),
            "rounded_duration": zero_if_blank("rounded_duration"),
        }
    )


def recode_usage_fields(df: DataFrame) -> DataFrame:
    """Roaming flag ``Y`` to ``'1'`` (else ``'0'``); ``b_party`` to ``'0'`` for GPRS events or when missing."""
    b = F.col("b_party")
    return df.withColumns(
        {
            "roaming_flag": F.when(F.col("roamingflag") == "Y", F.lit("1")).otherwise(F.lit("0")),
            "b_party": F.when(
                F.coalesce(F.col("eventtype") == "GPRS", F.lit(False)) | b.isNull() | (b == ""), F.lit("0")
            ).otherwise(b),
        }
    )


def route_by_service(c: Column | str = "service_filter") -> Column:
    """Exactly one service class per row by literal prefix: SERVICE1/2/3/5, else SERVICE_REJECT."""
    expr = None
    for p in SERVICE_PREFIXES:
        cond, label = has_prefix(c, p), F.lit(f"SERVICE{p[0]}")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit("SERVICE_REJECT"))


def code_equals(c: Column | str, value: str) -> Column:
    """Case-insensitive code test (spaces count); NULL is false."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.upper(col) == value.upper(), F.lit(False))


def is_credit(c: Column | str = "credit_indicator") -> Column:
    return code_equals(c, "C")


def signed_amounts(df: DataFrame) -> DataFrame:
    """Signed revenue and unapplied amount of usage events, as decimals.

    ``rev``: 0 when ``account_delta`` is NULL or empty, negated for credits.
    ``unapplied_amount``: 0 when NULL or empty; for a credit the negated
    ``account_delta`` (the fee), else itself.  Text that is not a number
    gives NULL.
    """
    delta = F.col("account_delta")
    unapplied = F.col("unapplied_amount")
    zero = F.lit(0).cast("decimal(20,4)")
    neg = -to_money(delta)
    return df.withColumns(
        {
            "rev": F.when(delta.isNull() | (delta == ""), zero).when(is_credit(), neg).otherwise(to_money(delta)),
            "unapplied_amount": F.when(unapplied.isNull() | (unapplied == ""), zero)
            .when(is_credit(), neg)
            .otherwise(to_money(unapplied)),
        }
    )


def resolve_offer(special_plan: str) -> Column:
    """Payment offer id: ``future_string_1`` for the special plan, else the plan, else the topping."""
    plan = F.col("plan_id")
    return F.when(F.coalesce(plan == special_plan, F.lit(False)), F.col("future_string_1")).otherwise(
        F.coalesce(plan, F.col("topping_id"))
    )
