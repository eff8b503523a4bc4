"""Record numbering and duplicate handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lines per numbering block: a file is numbered in blocks of this many lines so
# that no single task has to order a whole (possibly huge) file.
_BLOCK_LINES = 1 << 20


def assign_record_ids(df: DataFrame, group: str = "file_name", order: str = "line_no", out: str = "rec_id") -> DataFrame:
    """Number rows densely from 1 per ``group`` in ``order`` (which must be unique in a group).

    Rows are cut into blocks of consecutive ``order`` values; only the
    per-block counts are gathered to give each block its starting number, and
    rows are then numbered inside their block.  A file holding a third of
    all rows is therefore spread over many tasks, and the result does not
    depend on partitioning.
    """
    block = F.floor(F.col(order) / _BLOCK_LINES)
    blocked = df.withColumn("_block", block)
    counts = blocked.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    inside = Window.partitionBy(group, "_block").orderBy(order)
    numbered = blocked.join(offsets, [group, "_block"], "inner")
    return numbered.withColumn(out, (F.col("_start") + F.row_number().over(inside)).cast("bigint")).drop("_block", "_start")


def usage_dedup_key(df: DataFrame, is_data: Column | None = None) -> DataFrame:
    """Add the eight ``key_*`` members of a usage event's business key.

    Data events (by default: ``service_filter`` contains ``GPRS``) are keyed
    by charging id and volume, others by other party and duration.
    """
    if is_data is None:
        is_data = F.coalesce(F.col("service_filter").contains("GPRS"), F.lit(False))
    return df.withColumns(
        {
            "key_timestamp_r": F.col("timestamp_r"),
            "key_a_party": F.col("a_party"),
            "key_b_party": F.when(is_data, F.lit("")).otherwise(F.col("b_party")),
            "key_call_duration": F.when(is_data, F.lit("0")).otherwise(F.col("call_duration")),
            "key_charging_id": F.when(is_data, F.col("charging_id")).otherwise(F.lit("")),
            "key_total_volume": F.when(is_data, F.col("total_volume")).otherwise(F.lit("0")),
            "key_account_delta": F.col("account_delta"),
            "key_bonus_consumed": F.col("bonus_consumed"),
        }
    )


USAGE_KEY = [
    "key_timestamp_r",
    "key_a_party",
    "key_b_party",
    "key_call_duration",
    "key_charging_id",
    "key_total_volume",
    "key_account_delta",
    "key_bonus_consumed",
]


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on equal keys where NULL equals NULL; the right side's key columns are dropped."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def group_first(df: DataFrame, key: Sequence[str], order: Sequence[str], name: str = "_first", eligible: Column | None = None) -> DataFrame:
    """Add struct ``name``: the least ``order`` tuple (NULLs first) of the row's key group.

    The least value is found by an aggregate, which Spark combines inside
    each task before the shuffle, and joined back; a group that holds a
    large share of all rows therefore never has to sit in one task (the
    join back is split by adaptive skew handling).  With ``eligible`` only
    those rows take part.
    """
    value = F.struct(*[F.col(c).alias(c) for c in order])
    agg_value = value if eligible is None else F.when(eligible, value)
    firsts = df.groupBy(*key).agg(F.min(agg_value).alias(name))
    return null_safe_join(df, firsts, key)


def repeated(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """All rows whose key (NULL members equal) occurs more than once, and perhaps a few others.

    Keys are counted by a hash, which Spark combines inside each task, so
    that rows without copies take no part in later, dearer steps.
    """
    coded = df.withColumn("_code", F.xxhash64(*key))
    often = coded.groupBy("_code").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_code")
    return coded.join(often, "_code", "left_semi").drop("_code")


def rank_in_group(
    df: DataFrame,
    key: Sequence[str],
    file_col: str = "filename",
    id_col: str = "rec_id",
    rank_col: str = "rangking",
    first_cols: Sequence[str] = (),
) -> DataFrame:
    """1-based position of each row within its key group, ordered by ``(file_col, id_col)``.

    Rows are cut into blocks of consecutive ids per file.  Per ``(key,
    file, block)`` counts are aggregated map-side and turned into each
    block's starting position by a window over those counts (one row per
    block), so a group holding a third of all rows still needs only
    bounded tasks; rows are then numbered inside their block.  The order
    must be unique within a group.  ``first_cols`` (the file column, or
    columns that grow with the id inside a file, such as the line number)
    are copied from the group's first row as ``first_<name>``.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(id_col) / _BLOCK_LINES))
    # Only fixed-width aggregates, so Spark keeps a hash aggregate; within a
    # file the least id is also the least line, which identifies the first row.
    counts = blocked.groupBy(*key, file_col, "_blk").agg(
        F.count(F.lit(1)).alias("_n"), *[F.min(c).alias(f"_lo_{c}") for c in first_cols if c != file_col]
    )
    w = Window.partitionBy(*key).orderBy(F.col(file_col).asc_nulls_first(), "_blk")
    offsets = counts.withColumn("_start", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    if first_cols:
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        offsets = offsets.withColumns(
            {f"first_{c}": F.first(F.col(file_col if c == file_col else f"_lo_{c}")).over(whole) for c in first_cols}
        )
    offsets = offsets.drop("_n", *[f"_lo_{c}" for c in first_cols if c != file_col])
    joined = null_safe_join(blocked, offsets, [*key, file_col, "_blk"], "inner")
    inside = Window.partitionBy(*key, file_col, "_blk").orderBy(id_col)
    return joined.withColumn(rank_col, (F.col("_start") + F.row_number().over(inside)).cast("bigint")).drop("_blk", "_start")


def mark_duplicates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    rank_col: str = "rangking",
    first_cols: Sequence[str] = (),
) -> DataFrame:
    """Rank rows within each business key (NULL members equal) by ``order`` = (file, id); rank 1 is ``NODUP``.

    Adds ``rank_col`` (1 + the rows before it) and ``status``; ``first_cols``
    are copied from the key's first row as ``first_<name>``.
    """
    file_col, id_col = order
    out = rank_in_group(df, key, file_col, id_col, rank_col, first_cols)
    return out.withColumn("status", F.when(F.col(rank_col) == 1, F.lit("NODUP")).otherwise(F.lit("DUP")))


def least_copy(df: DataFrame, group: Sequence[str], layout: Sequence[str], eligible: Column | None = None) -> DataFrame:
    """Add ``kept``: true for rows equal to their group's least row (``layout`` columns in order, NULLs first).

    Tied equal copies are all kept.  With ``eligible``, only those rows take
    part and the others get NULL.
    """
    out = group_first(df, group, layout, "_least", eligible)
    row = F.struct(*[F.col(c).alias(c) for c in layout])
    kept = row.eqNullSafe(F.col("_least"))
    return out.withColumn("kept", kept if eligible is None else F.when(eligible, kept)).drop("_least")


def collapse_fanout(df: DataFrame, layout: Sequence[str], group: Sequence[str] = ("filename", "rec_id")) -> DataFrame:
    """Add ``kept``: of the copies that dimension joins made of one record, keep the least."""
    return least_copy(df, group, layout)


def staged_duplicates(
    df: DataFrame,
    layout: Sequence[str],
    key: Sequence[str] = ("timestamp_r", "msisdn", "account", "deltabalance"),
    order: Sequence[str] = ("event_date", "filename", "rec_id"),
    group: Sequence[str] = ("filename", "rec_id"),
    varying: Sequence[str] | None = None,
) -> DataFrame:
    """Recharge duplicates in three stages; adds ``dup_reason`` (NULL for survivors).

    ``DUP1``: the upstream flag is not ``NODUP``.  ``DUP3``: among the rest,
    join copies that are not the least copy of their record.  ``DUP2``:
    among the remaining rows, rows not first by ``order`` within their
    business key (rows tied with the first all survive).  Each stage sees
    only what the earlier ones kept.  Both decisions compare a row with its
    group's least value, found by map-side-combined aggregates.  Copies of
    one record differ only in the columns dimension joins fill; passing
    those as ``varying`` (in layout order) compares just them, which orders
    the copies the same way as the whole layout.
    """
    dup1 = F.coalesce(F.col("flag_status") != "NODUP", F.lit(True))
    out = df.withColumn("_dup1", dup1)
    compared = [c for c in layout if varying is None or c in varying]
    out = least_copy(out, group, compared, eligible=~F.col("_dup1")).withColumnRenamed("kept", "_kept")
    out = out.withColumn("_survivor", F.coalesce(F.col("_kept"), F.lit(False)))
    out = group_first(out, key, order, "_first2", eligible=F.col("_survivor"))
    later = ~F.struct(*[F.col(c).alias(c) for c in order]).eqNullSafe(F.col("_first2"))
    reason = (
        F.when(F.col("_dup1"), F.lit("DUP1"))
        .when(~F.col("_survivor"), F.lit("DUP3"))
        .when(later, F.lit("DUP2"))
    )
    return out.withColumn("dup_reason", reason).drop("_dup1", "_kept", "_survivor", "_first2")


def distinct_rows(df: DataFrame, ignore: Sequence[str] = ("file_name", "line_no"), order: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Whole-row distinct over all columns but ``ignore``, with ``copies`` and the least ``order`` values.

    Aggregates map-side before the shuffle, so repeated rows are combined
    where they are read.
    """
    cols = [c for c in df.columns if c not in ignore]
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("_first")
    out = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"), first)
    return out.select(*cols, "copies", *[F.col(f"_first.{c}").alias(f"first_{c}") for c in order])
