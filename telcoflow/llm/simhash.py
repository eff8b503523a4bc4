"""Near-duplicate detection with SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoflow.llm.common import durable, read_table
from telcoflow.llm.components import connected_components

SEED = 42
#: Buckets with more fingerprints than this are resolved by common neighbours instead of by pairs.
CROWDED = 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text, as a signed integer.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased; every shingle counts as often as
    it occurs. A text with fewer words than a shingle is one shingle; one without words, or NULL, gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    votes, total = np.zeros(64, dtype=np.int64), max(1, len(words) - shingle_words + 1)
    for first in range(0, total, 65536):
        part = zip(starts[first : min(first + 65536, total)], ends[first + min(shingle_words, len(words)) - 1 :])
        hashes = np.array([digest(line[a:b], SEED) for a, b in part], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """`doc_id, fp` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def _ball(width: int, radius: int, shift: int = 0) -> list[int]:
    """Signed 64-bit masks that flip up to `radius` of `width` bits, `shift` bits from the right."""
    masks = [sum(1 << b for b in bits) << shift for r in range(radius + 1) for bits in combinations(range(width), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _flipped(fps: DataFrame, column: str, masks: list[int]) -> DataFrame:
    """Every fingerprint with `column` XOR each mask, as `z`."""
    return fps.select("fp", column, F.explode(F.array(*map(F.lit, masks))).alias("mask")).withColumn(
        "z", F.col(column).bitwiseXOR(F.col("mask"))
    )


def near_links(fps: DataFrame, max_distance: int = 2, segments: int = 2) -> DataFrame:
    """Links `u, v` that join all fingerprints `fp` (distinct) at `max_distance` differing bits or fewer.

    Two such fingerprints agree in one segment up to a small radius. So each looks up the ball of that
    radius round its own segment value in the table of segment values, and whole distances are verified.
    A crowded bucket would give a pair for every two members. Its members, and whoever reaches it, are
    linked through common neighbours instead: two fingerprints are near exactly if half-way values lie in the
    balls of both, and one link to the least fingerprint of a half-way value replaces all pairs.
    """
    width, radius = 64 // segments, max_distance // segments
    wide = max_distance - segments * radius + 1
    parts = []
    for k in range(segments):
        r = radius if k < wide else radius - 1
        if r < 0:
            continue
        shift, size = k * width, (64 - k * width if k == segments - 1 else width)
        value = F.shiftrightunsigned("fp", shift).bitwiseAND(F.lit((1 << size) - 1 if size < 64 else -1))
        parts.append((k, r, size, fps.select("fp", value.alias("part"))))
    table = [part.select(F.lit(k).alias("segment"), F.col("part").alias("z"), F.col("fp").alias("other")) for k, _, _, part in parts]
    probes = [_flipped(part, "part", _ball(size, r)).select(F.lit(k).alias("segment"), "z", "fp", "mask") for k, r, size, part in parts]
    entries, lookups = table[0], probes[0]
    for t, p in zip(table[1:], probes[1:]):
        entries, lookups = entries.union(t), lookups.union(p)
    sizes = entries.groupBy("segment", "z").agg(F.count("*").alias("n"))
    met = durable(lookups.join(sizes, ["segment", "z"]).where("mask <> 0 or n > 1"))
    pairs = met.where(F.col("n") <= CROWDED).join(entries, ["segment", "z"])
    verified = pairs.where(F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))).between(1, max_distance))
    links = verified.select(F.least("fp", "other").alias("u"), F.greatest("fp", "other").alias("v")).distinct()

    crowded = met.where(F.col("n") > CROWDED)
    members = entries.join(crowded.select("segment", "z").distinct(), ["segment", "z"], "left_semi").select(F.col("other").alias("fp"))
    dense = crowded.select("fp").union(members).distinct()
    inner, outer = max_distance // 2, max_distance - max_distance // 2
    around = _flipped(dense.withColumn("whole", F.col("fp")), "whole", _ball(64, outer))
    hub = F.min(F.when(F.bit_count("mask") <= inner, F.col("fp")))
    hubs = around.groupBy("z").agg(hub.alias("u"), F.count("*").alias("n")).where("u is not null and n > 1")
    return links.union(hubs.join(around.select("z", F.col("fp").alias("v")), "z").where("u <> v").select("u", "v").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """`doc_id, fp, component_id`: groups of documents linked by fingerprints at most `max_distance` bits apart.

    `component_id` is the least document id of the group. Equal fingerprints are joined before any search,
    so thousands of copies cost one entry. Documents without words share fingerprint 0 and are linked like others.
    """
    prints = durable(fingerprints(docs, shingle_words))
    distinct = durable(prints.groupBy("fp").agg(F.min("doc_id").alias("least_doc")))
    roots = connected_components(near_links(distinct.select("fp"), max_distance)).withColumnRenamed("node", "fp")
    named = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = named.groupBy("root").agg(F.min("least_doc").alias("component_id"))
    return prints.join(named.join(groups, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
