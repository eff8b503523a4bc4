"""Near-duplicate vectors: random-hyperplane signs in several tables, exact cosines, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoflow.llm.blocks import block_pairs, cells, in_cells, meeting
from telcoflow.llm.common import read_table, stored
from telcoflow.llm.components import connected_components

#: A pair at cosine 0.98 shares a code of 20 signs in one table with probability 0.27, and in one of 20 with 0.998.
BITS, TABLES = 20, 20
BLOCK_ROWS = 2048


def sign_codes(vectors: np.ndarray, bits: int = BITS, tables: int = TABLES) -> np.ndarray:
    """One code a table for each row: the sides of `bits` random hyperplanes on which it lies. Equal in every task."""
    planes = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], tables * bits))
    sides = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return (sides @ (1 << np.arange(bits))).astype(np.int32)


def unit_rows(lists: pa.ListArray, width: int) -> np.ndarray:
    """Rows of length one in double precision; scaling by the largest part first keeps squares from overflowing."""
    rows = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        widths = batch["width"].to_numpy()
        for width in np.unique(widths).tolist():
            part = batch.filter(pa.array(widths == width))
            codes = sign_codes(unit_rows(part["embedding"], width))
            offsets = np.arange(len(codes) + 1, dtype=np.int32) * codes.shape[1]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(offsets, codes.ravel())], [*part.schema.names, "codes"])


def least_linked(size: int, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """For each of `size` nodes, the least node that the links `u, v` reach from it."""
    root = np.arange(size)
    while True:
        low, before = np.minimum(root[u], root[v]), root.copy()
        for ends in (root[u], root[v], u, v):
            np.minimum.at(root, ends, low)
        root = root[root]
        if (root == before).all():
            return root


def _linker(threshold: float):
    """Link the vectors of each cell. A pair counts in the first table only in which its codes are equal.

    Links are not handed on one by one: each vector gets their number and the least vector they lead to within the cell.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells(batches):
            cell = cell.combine_chunks()
            a, b = meeting(cell["part"].to_numpy())
            if not len(a) or not len(b):
                continue
            rows = unit_rows(cell["embedding"].chunk(0), cell["width"][0].as_py())
            codes = cell["codes"].chunk(0).flatten().to_numpy().reshape(len(rows), -1)
            copies, ids = cell["copies"].to_numpy(), cell["class_id"].to_numpy()
            near = rows[a] @ rows[b].T >= threshold
            if a is b:
                near = np.triu(near, 1)
            for earlier in range(cell["table"][0].as_py()):
                near &= codes[a, None, earlier] != codes[None, b, earlier]
            u, v = np.nonzero(near)
            u, v = a[u], b[v]
            if not len(u):
                continue
            links = np.bincount(u, copies[v], len(rows)) + np.bincount(v, copies[u], len(rows))
            hit = np.flatnonzero(links)
            columns = [ids[hit], links[hit].astype(np.int64), ids[least_linked(len(rows), u, v)[hit]]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["class_id", "links", "other"])

    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """`vec_id, n_links, component_id, kept`: vectors of equal `label` linked at a cosine of `threshold` or more.

    Exact copies are one class and count as linked with each other. Classes whose codes agree in a table are compared exactly.
    Vectors that are NULL, empty, all zero or hold a NULL or non-finite part, and those without a label, link with
    nothing; so do vectors of different lengths. Repeated rows are copies. One row comes back for each row of `vectors`;
    its other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding", usable.alias("usable"))
    alike = rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
    alike = alike.select("label", F.size("embedding").alias("width"), "embedding", "least_id", "copies", F.monotonically_increasing_id().alias("class_id"))
    parts = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in alike.schema)
    classes = stored(alike.mapInArrow(_with_codes, f"{parts}, codes array<int>"))

    entries = classes.select("class_id", F.posexplode("codes").alias("table", "code"), "width", "label")
    met = block_pairs(entries, ["table", "code", "width", "label"], "class_id", BLOCK_ROWS).select("cell", "part", "table", "class_id")
    compared = in_cells(met.join(classes.select("class_id", "width", "embedding", "copies", "codes"), "class_id"))
    found = stored(compared.mapInArrow(_linker(threshold), "class_id long, links long, other long"))

    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("class_id").alias("u"), F.col("other").alias("v"))).withColumnRenamed("node", "class_id")
    named = classes.join(links, "class_id", "left").join(roots, "class_id", "left").withColumn("root", F.coalesce("root", "class_id"))
    least = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = named.join(least, "root").select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")

    linked = rows.where("usable").join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return near_vectors(read_table(spark, folder, "embeddings"))
