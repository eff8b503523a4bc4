"""Dense comparison within groups of any size: members are dealt into blocks, and blocks meet in pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(entries: DataFrame, group: list[str], member: str, block_rows: int) -> DataFrame:
    """Give each row of a group with two or more rows a `cell` for every block that its own block meets.

    A group has as many blocks of about `block_rows` rows as it needs. Two rows of a group share exactly one cell:
    that of their blocks. `part` is 0 where a block meets itself, else 1 for the lesser block and 2 for the greater. Only the last column of `group` may hold text.
    """
    sizes = entries.groupBy(*group).agg(F.count("*").alias("group_rows")).where("group_rows > 1")
    blocks = F.ceil(F.col("group_rows") / block_rows)
    met = entries.join(sizes, group).withColumn("own", F.pmod(F.xxhash64(member), blocks))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    cell = F.concat_ws(" ", F.least("own", "other"), F.greatest("own", "other"), *group)
    part = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    return met.select(*entries.columns, cell.alias("cell"), part.alias("part"))


def in_cells(rows: DataFrame) -> DataFrame:
    return rows.repartition("cell").sortWithinPartitions("cell")


def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one cell after the other, from batches in order of `cell`."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = batch["cell"]
        starts = np.flatnonzero(np.r_[True, cell[1:].to_numpy(zero_copy_only=False) != cell[:-1].to_numpy(zero_copy_only=False)])
        for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows]):
            if held and held[-1]["cell"][-1] != cell[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


def meeting(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the two sides of a cell; both sides are the same if a block meets itself."""
    rows = np.arange(len(part))
    return (rows, rows) if part[0] == 0 else (rows[part == 1], rows[part == 2])
