"""Removal of long byte strings that occur earlier in the corpus, by a hash-compared suffix sort.

Sorting all suffixes of a large corpus would move every byte many times over. So only places that can matter are
sorted. Every string of `least` bytes contains an anchor: a `GRAM`-byte string whose hash is the lowest in it. Equal
strings have equal anchors at equal places, so repeats can only lie round anchors that occur more than once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoflow.llm.common import broadcast_if_small, read_table, stored

LEAST_BYTES = 100
GRAM = 32
BASE = 0x9E3779B97F4A7C15
#: Contexts that one sort handles at a time; anchors with more of them are compared by Spark's aggregation.
SORTED_CONTEXTS = 50_000


class Powers:
    """Powers of the hash base and of its inverse modulo 2^64, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 16)
            grown = [np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)]) for b in (BASE, pow(BASE, -1, 1 << 64))]
            self.up, self.down = grown
        return self.up[:n], self.down[:n]


POWERS = Powers()


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """`pick` (minimum or maximum) over every run of `width` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(data: np.ndarray, least: int = LEAST_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and hashes of the anchors in `data`, and the hash of all bytes that share a string of `least` bytes with each."""
    width = least - GRAM + 1
    if len(data) < least:
        return (np.empty(0, np.int64), *np.empty((2, 0), np.uint64))
    up, down = POWERS.get(len(data) + 1)
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1])]
    grams = (sums[GRAM:] - sums[:-GRAM]) * down[: len(data) - GRAM + 1]
    grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(32)
    lowest, edge = _slide(grams, width, np.minimum), np.zeros(width - 1, np.uint64)
    places = np.flatnonzero(grams == _slide(np.r_[edge, lowest, edge], width, np.maximum))
    low, high = np.maximum(places - width + 1, 0), np.minimum(places + least, len(data))
    context = (sums[high] - sums[low]) * down[low] + (places - low).astype(np.uint64) * np.uint64(0x94D049BB133111EB)
    return places, grams[places], context


def _anchor_rows(docs: DataFrame, least: int) -> DataFrame:
    """`anchor, context, doc_id, place, after` for all anchors; `after` bytes follow the place, up to `least`.

    Where a document repeats itself, later anchors with an equal context are known to be repeats. They become ranges,
    marked by a negative `after`, under keys of their own, so a text of one word over and over loads no single task.
    """
    schema = pa.schema([("anchor", pa.int64()), ("context", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int32()), ("after", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                places, grams, contexts = anchors(data, least)
                if len(places):
                    after = np.minimum(len(data) - places, least)
                    _, first = np.unique(contexts, return_index=True)
                    if len(first) < len(places):
                        later = np.ones(len(places), bool)
                        later[first] = False
                        low, high = np.maximum(places[later] - (least - GRAM), 0), (places + after)[later]
                        gap = np.flatnonzero(low[1:] > high[:-1])
                        low, high = low[np.r_[0, gap + 1]], high[np.r_[gap, len(high) - 1]]
                        places, after = np.r_[places[first], low + least - GRAM], np.r_[after[first], low + least - GRAM - high]
                        own = (low.astype(np.uint64) + contexts[0]) * np.uint64(BASE)
                        grams, contexts = np.r_[grams[first], own], np.r_[contexts[first], own]
                    columns = (grams.view(np.int64), contexts.view(np.int64), np.full(len(places), doc_id.as_py()), places, after)
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) if c.dtype == np.int64 and f.type == pa.int64() else pa.array(c.astype(np.int32)) for c, f in zip(columns, schema)], schema=schema)

    return docs.mapInArrow(run, "anchor long, context long, doc_id long, place int, after int")


def _classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read anchors in order and keep those that repeat.

    `settled` rows have an earlier row with the same anchor and context. The others are the first of their context,
    and their anchor has several contexts. Only one row is held back between batches, however large a group is.
    """
    names = ["anchor", "doc_id", "place", "after", "settled"]
    last, held, linked = None, None, False
    for batch in batches:
        known = batch.column(4).to_numpy() < 0
        if known.any():
            ranges = batch.filter(pa.array(known))
            after = pa.array(-ranges.column(4).to_numpy())
            yield pa.RecordBatch.from_arrays([ranges.column(0), ranges.column(2), ranges.column(3), after, pa.array(np.ones(ranges.num_rows, bool))], names)
            batch = batch.filter(pa.array(~known))
        if not batch.num_rows:
            continue
        anchor, context = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        before = [np.r_[x[0] if last is None else y, x[:-1]] for x, y in zip((anchor, context), last or (0, 0))]
        first = (anchor != before[0]) | (context != before[1])
        first[0] |= last is None
        last = (anchor[-1], context[-1])
        rest = batch.select(["anchor", "doc_id", "place", "after"])
        if (~first).any():
            again = rest.filter(pa.array(~first))
            yield pa.RecordBatch.from_arrays([*again.columns, pa.array(np.ones(again.num_rows, bool))], names)
        leaders = rest.filter(pa.array(first))
        if held is not None:
            leaders = pa.Table.from_batches([held, leaders]).combine_chunks().to_batches()[0]
        if leaders.num_rows:
            keys = leaders.column(0).to_numpy()
            same = keys[1:] == keys[:-1]
            several = np.r_[linked, same] | np.r_[same, False]
            held, linked = leaders.slice(leaders.num_rows - 1), bool(np.r_[linked, same][-1])
            found = leaders.slice(0, leaders.num_rows - 1).filter(pa.array(several[:-1]))
            yield pa.RecordBatch.from_arrays([*found.columns, pa.array(np.zeros(found.num_rows, bool))], names)
    if held is not None and linked:
        yield pa.RecordBatch.from_arrays([*held.columns, pa.array([False])], names)


def _contexts(docs: DataFrame, least: int) -> DataFrame:
    """`anchor, doc_id, place, before, bytes` for the `places` of each document: the bytes round an anchor."""
    schema = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int32()), ("before", pa.int32()), ("bytes", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, rows in zip(*batch.columns):
                data = text.as_py().encode()
                cut = [(r["anchor"], doc_id.as_py(), r["place"], min(r["place"], least - GRAM)) for r in rows.as_py()]
                parts = [data[place - before : place + least] for _, _, place, before in cut]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip([*zip(*cut), parts], schema)], schema=schema)

    return docs.mapInArrow(run, "anchor long, doc_id long, place int, before int, bytes binary")


class Suffixes:
    """Strings compared through the hashes of their prefixes."""

    def __init__(self, strings: list[bytes], width: int) -> None:
        self.width, self.lengths = width, np.fromiter(map(len, strings), np.int64, len(strings))
        padded = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in strings), np.uint8).reshape(-1, width)
        self.values = np.zeros((len(strings), width + 1), np.uint16)
        self.values[:, :width] = np.where(np.arange(width) < self.lengths[:, None], padded.astype(np.uint16) + 1, 0)
        self.hashes = np.zeros((len(strings), width + 1), np.uint64)
        np.cumsum(self.values[:, :width] * POWERS.get(width)[0], axis=1, out=self.hashes[:, 1:])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix, by binary search on equal prefix hashes."""
        length = np.zeros(len(a), np.int64)
        step = 1 << (self.width.bit_length() - 1)
        while step:
            longer = np.minimum(length + step, self.width)
            length = np.where(self.hashes[a, longer] == self.hashes[b, longer], longer, length)
            step >>= 1
        return length

    def less(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        at = self.common(a, b)
        return self.values[a, at] < self.values[b, at]

    def sort(self, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Merge sort within groups; `start` and `size` give the group of each slot. Returns the string in each slot.

        All merges of a level run at once: each string finds its place in the neighbouring run by binary search.
        """
        slots = np.arange(len(start))
        order, rank, run = slots.copy(), slots - start, 1
        while run < size.max(initial=0):
            block = rank // (2 * run) * (2 * run)
            right = rank - block >= run
            moving = np.flatnonzero(size > block + run)
            item, second, base = order[moving], right[moving], (start + block)[moving]
            first = np.where(second, base, base + run)
            low, high = first.copy(), np.where(second, base + run, np.minimum(base + 2 * run, (start + size)[moving]))
            while len(todo := np.flatnonzero(low < high)):
                middle = (low[todo] + high[todo]) // 2
                other, own, late = order[middle], item[todo], second[todo]
                goes = self.less(np.where(late, own, other), np.where(late, other, own)) ^ late
                low[todo], high[todo] = np.where(goes, middle + 1, low[todo]), np.where(goes, high[todo], middle)
            own_place = rank[moving] - block[moving] - np.where(second, run, 0)
            order[base + own_place + low - first] = item
            run *= 2
        return order

    def neighbours(self, order: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Common prefix of each slot's string with the one before it; -1 where a group starts.

        Lengths found by hash are verified on the bytes themselves.
        """
        a, b = order[:-1], order[1:]
        found = self.common(a, b)
        differs = self.values[a] != self.values[b]
        differs[:, -1] = True
        if (differs.argmax(axis=1) != found).any():
            raise ArithmeticError("two strings share a prefix hash; sort again with another base")
        found = np.minimum(found, np.minimum(self.lengths[a], self.lengths[b]))
        return np.where(np.arange(len(order)) == start, -1, np.r_[-1, found])


def repeated_runs(anchor: np.ndarray, before: np.ndarray, parts: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and byte range, relative to the anchor, of strings that an earlier row of the same anchor also has.

    Rows are in order of anchor and of place in the corpus. A string that begins `k` bytes before the anchor
    repeats one of another row if their bytes agree `k` to the left and `least - k` to the right.
    """
    fresh = np.r_[True, anchor[1:] != anchor[:-1]]
    start = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    size = np.bincount(start, minlength=len(anchor))[start]
    sides = []
    for strings, width in (([p[:b][::-1] for p, b in zip(parts, before)], least - GRAM), ([p[b:] for p, b in zip(parts, before)], least)):
        suffixes = Suffixes(strings, width)
        order = suffixes.sort(start, size)
        sides.append((order, suffixes.neighbours(order, start), suffixes.lengths))
    repeated = np.zeros((len(anchor), least - GRAM + 3), np.int8)
    for k in range(least - GRAM + 1):
        groups, possible = [], np.ones(len(anchor), bool)
        for (order, common, lengths), need in zip(sides, (k, least - k)):
            group, shared = np.empty(len(anchor), np.int64), np.empty(len(anchor), bool)
            group[order] = np.cumsum(common < need)
            shared[order] = (common >= need) | np.r_[common[1:] >= need, False]
            groups.append(group)
            possible &= shared & (lengths >= need)
        rows = np.flatnonzero(possible)
        keys = groups[0][rows] * (len(anchor) + 1) + groups[1][rows]
        by_key = np.argsort(keys, kind="stable")
        later = np.r_[False, np.diff(keys[by_key]) == 0][: len(rows)]
        repeated[rows[by_key[later]], k + 1] = 1
    edges = np.diff(repeated, axis=1)
    row, first = np.nonzero(edges == 1)
    last = np.nonzero(edges == -1)[1] - 1
    return row, -last, least - first


def _sorted_repeats(least: int):
    """Ranges of repeated bytes from contexts in order of anchor, sorted in chunks that end with an anchor."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])

    def solve(table: pa.Table) -> pa.RecordBatch:
        anchor, doc_id, place, before = (table[c].to_numpy() for c in ("anchor", "doc_id", "place", "before"))
        row, low, high = repeated_runs(anchor, before, table["bytes"].to_pylist(), least)
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (doc_id[row], place[row] + low, place[row] + high)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            kept.append(batch)
            if sum(b.num_rows for b in kept) >= SORTED_CONTEXTS // 2:
                table = pa.Table.from_batches(kept)
                keys = table["anchor"].to_numpy()
                cut = int(np.argmax(keys == keys[-1]))
                if cut:
                    yield solve(table.slice(0, cut))
                    kept = table.slice(cut).to_batches()
        if kept:
            yield solve(pa.Table.from_batches(kept))

    return run


def _counted_repeats(contexts: DataFrame, least: int) -> DataFrame:
    """The same ranges for anchors with very many contexts: strings are grouped, and combined before the shuffle."""
    places = F.sequence(F.lit(0), F.octet_length("bytes") - least)
    strings = contexts.where(F.octet_length("bytes") >= least).select("doc_id", "place", "before", "bytes", F.explode(places).alias("at"))
    strings = strings.select("doc_id", (F.col("place") - F.col("before") + F.col("at")).cast("long").alias("start"), F.substring("bytes", F.col("at") + 1, F.lit(least)).alias("string"))
    first = strings.groupBy("string").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    later = strings.join(first, "string").where(F.struct("doc_id", "start") != F.col("first"))
    return later.select("doc_id", "start", (F.col("start") + least).alias("end"))


def repeated_ranges(docs: DataFrame, least: int = LEAST_BYTES, sorted_contexts: int = SORTED_CONTEXTS) -> DataFrame:
    """`doc_id, ranges`: the bytes (`start`, `end`) covered by a string of `least` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or further left in the same one; overlaps count. Texts are
    taken as UTF-8; NULL, empty and shorter ones have no ranges.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = _anchor_rows(docs, least).repartition("anchor").sortWithinPartitions("anchor", "context", "doc_id", "place")
    found = stored(ordered.mapInArrow(_classify, "anchor long, doc_id long, place int, after int, settled boolean"))
    low = F.greatest(F.col("place") - (least - GRAM), F.lit(0)).cast("long")
    settled = found.where("settled").select("doc_id", low.alias("start"), (F.col("place") + F.col("after")).cast("long").alias("end"))

    open_ = found.where("not settled")
    places = open_.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "place")).alias("places"))
    contexts = _contexts(docs.join(places, "doc_id").select("doc_id", "text", "places"), least)
    crowded = stored(open_.groupBy("anchor").count().where(F.col("count") > sorted_contexts).select("anchor"))
    usual = contexts.join(broadcast_if_small(crowded), "anchor", "left_anti")
    usual = usual.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "place")
    ranges = settled.union(usual.mapInArrow(_sorted_repeats(least), "doc_id long, start long, end long"))
    if not crowded.isEmpty():
        ranges = ranges.union(_counted_repeats(contexts.join(broadcast_if_small(crowded), "anchor", "left_semi"), least))
    ranges = ranges.where(F.col("end") - F.col("start") >= least)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for rows in batch.column(1).to_pylist():
                out: list[dict] = []
                for r in sorted(rows, key=lambda r: r["start"]):
                    if out and r["start"] <= out[-1]["end"]:
                        out[-1]["end"] = max(out[-1]["end"], r["end"])
                    else:
                        out.append(r)
                merged.append(out)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(merged, batch.column(1).type)], ["doc_id", "ranges"])

    by_doc = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return by_doc.mapInArrow(merge, "doc_id long, ranges array<struct<start: long, end: long>>")


def remove_repeats(docs: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """`doc_id, n_bytes, ranges, kept` of every document; `kept` holds the bytes outside the repeated `ranges`."""
    ranges = stored(repeated_ranges(docs, least))
    joined = docs.select(F.col("doc_id").cast("long"), "text").join(broadcast_if_small(ranges), "doc_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, kept = [], []
            for text, ranges in zip(batch.column(1), batch.column(2)):
                data, parts, at = (text.as_py() or "").encode(), [], 0
                for r in ranges.as_py() or ():
                    parts.append(data[at : r["start"]])
                    at = r["end"]
                sizes.append(len(data))
                kept.append(b"".join([*parts, data[at:]]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), batch.column(2), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "ranges", "kept"])

    return joined.mapInArrow(run, "doc_id long, n_bytes long, ranges array<struct<start: long, end: long>>, kept binary")


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document repeat earlier text of 100 bytes or more, and a digest of the rest."""
    found = remove_repeats(read_table(spark, folder, "documents"))
    spans = F.coalesce("ranges", F.array().cast("array<struct<start: long, end: long>>"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
