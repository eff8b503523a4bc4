"""Long passages that documents share, found by chaining common word sequences."""

from __future__ import annotations

import itertools
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcoflow.llm.common import read_table, stored

SHINGLE_WORDS = 5
MIN_WORDS, MIN_SIMILARITY = 50, 0.8
#: Runs of so many neighbouring shared seeds are matched as a whole too; the longest hold MIN_WORDS words.
RUNS = (4, 8, 16, MIN_WORDS - SHINGLE_WORDS + 1)
#: The low bits of a hash tell how many words it covers. The 48 bits above them compress well in shuffles.
WIDTH_BITS = 16
#: Words beyond a chain's ends into which a passage may extend.
REACH = 60
#: Words of a match that one unmatched word between two matches costs.
GAP_COST = 0.1
#: Least rows that are handled together, so that work on arrays outweighs its overhead.
BATCH_ROWS = 1 << 16

Match = tuple[int, int, int]


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = (a * np.uint64(0x9E3779B97F4A7C15)) ^ (b + (a >> np.uint64(29)))
    return mixed * np.uint64(0xBF58476D1CE4E5B9) ^ (mixed >> np.uint64(32))


def _with_width(hashes: np.ndarray, words: int) -> np.ndarray:
    return (hashes >> np.uint64(WIDTH_BITS) << np.uint64(WIDTH_BITS) | np.uint64(words)).view(np.int64)


def seeds(words: list[bytes], shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all shingles, in order of place."""
    if len(words) < shingle:
        return np.empty(0, np.int64)
    codes = np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(1)
    hashes = np.zeros(len(words) - shingle + 1, np.uint64)
    for k in range(shingle):
        hashes = (hashes + codes[k : len(hashes) + k]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(31)
    return _with_width(hashes, shingle)


def _seed_batch(ids: list[int], texts: list[list[bytes]]) -> pa.RecordBatch:
    """Seeds of several documents, hashed in one go; those that would span two documents are left out."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found = seeds(list(itertools.chain.from_iterable(texts)))
    inside = np.flatnonzero((place + SHINGLE_WORDS <= np.repeat(sizes, sizes))[: len(found)])
    doc = np.repeat(np.array(ids, np.int64), sizes)
    return pa.RecordBatch.from_arrays([pa.array(c[inside]) for c in (doc, found, place)], ["doc_id", "seed", "place"])


def _seed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            words = words_of(text.as_py())
            if len(words) >= SHINGLE_WORDS:
                ids.append(doc_id.as_py())
                texts.append(words)
                held += len(words)
            if held >= BATCH_ROWS:
                yield _seed_batch(ids, texts)
                ids, texts, held = [], [], 0
    if ids:
        yield _seed_batch(ids, texts)


def _whole_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of rows that come in order of their first one, the document; no document is cut in two."""
    parts, held = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [c.to_numpy() for c in batch.columns]
        if held >= BATCH_ROWS and rows[0][-1] != parts[-1][0][-1]:
            last = np.searchsorted(rows[0], rows[0][-1])
            yield [np.concatenate(c) for c in zip(*parts, [c[:last] for c in rows])]
            parts, held, rows = [], 0, [c[last:] for c in rows]
        parts.append(rows)
        held += len(rows[0])
    if parts:
        yield [np.concatenate(c) for c in zip(*parts)]


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the runs of neighbouring seeds; rows come in order of document.

    A seed is known by its first occurrence. Where those of a whole run follow each other in one document, that
    document is also the first to hold the run, which the seeds tell already; such runs are left out.
    """
    for rows in _whole_documents(batches):
        order = np.lexsort((rows[1], rows[0]))
        doc, place, source, source_place = (c[order] for c in rows)
        seed = _mix(source.view(np.uint64), source_place.view(np.uint64))
        breaks = np.r_[0, np.cumsum((np.diff(source) != 0) | (np.diff(source_place) != 1))]
        for run in RUNS:
            starts = max(len(seed) - run + 1, 0)
            if not starts:
                continue
            whole = (doc[run - 1 :] == doc[:starts]) & (place[run - 1 :] - place[:starts] == run - 1)
            at = np.flatnonzero(whole & (breaks[run - 1 :] != breaks[:starts]))
            if len(at):
                found = _with_width(_slide(seed, run, _mix)[at], run + SHINGLE_WORDS - 1)
                yield pa.RecordBatch.from_arrays([pa.array(doc[at]), pa.array(found), pa.array(place[at])], ["doc_id", "seed", "place"])


def _first_places(rows: DataFrame) -> DataFrame:
    """Pair every place of a seed that several documents hold with its first one, and leave out other seeds.

    Most seeds occur in one document only and are gone before places are compared. Rows are dealt out before the
    windows, which would otherwise add their own columns to what is shuffled.
    """
    holders = Window.partitionBy("seed")
    ends = {"source_id": F.min("doc_id").over(holders), "last_id": F.max("doc_id").over(holders)}
    shared = rows.repartition("seed").withColumns(ends).where("source_id <> last_id")
    first = F.min(F.when(F.col("doc_id") == F.col("source_id"), F.col("place"))).over(holders)
    words = F.col("seed").bitwiseAND((1 << WIDTH_BITS) - 1)
    return shared.select("doc_id", "source_id", "place", first.alias("source_place"), words.alias("words"))


def segments(place: np.ndarray, source: np.ndarray, words: np.ndarray) -> list[Match]:
    """Matches of two documents, joined to (place, source place, words) where they overlap or touch evenly.

    Text that repeats itself without a break matches one source place again and again; of such matches that
    overlap, one is enough.
    """
    order = np.lexsort((place, source, words))
    place, source, words = place[order], source[order], words[order]
    again = (np.diff(source) == 0) & (np.diff(words) == 0) & (np.diff(place // words) == 0)
    once = np.r_[True, ~again]
    place, source, words = place[once], source[once], words[once]
    order = np.lexsort((place, place - source))
    place, source, words = place[order], source[order], words[order]
    turn = np.r_[0, np.cumsum(np.diff(place - source) != 0)] * (int((place + words).max()) + 1)
    ends = np.maximum.accumulate(turn + place + words)
    first = np.flatnonzero(np.r_[True, turn[1:] + place[1:] > ends[:-1]])
    last = np.r_[first[1:] - 1, len(place) - 1]
    return list(zip(place[first].tolist(), source[first].tolist(), (ends[last] - turn[last] - place[first]).tolist()))


class Fenwick:
    """Greatest value among the first n places, with updates in logarithmic time."""

    def __init__(self, size: int) -> None:
        self.best = [(0.0, -1)] * (size + 1)

    def put(self, at: int, value: tuple[float, int]) -> None:
        at += 1
        while at < len(self.best):
            self.best[at] = max(self.best[at], value)
            at += at & -at

    def top(self, n: int) -> tuple[float, int]:
        found = (0.0, -1)
        while n:
            found = max(found, self.best[n])
            n -= n & -n
        return found


def chains(matches: list[Match]) -> list[list[Match]]:
    """Best chains of matches that rise in both documents; a chain's score is its words less the cost of its gaps.

    A gap costs the same for every word, so the best predecessor has the greatest score plus cost up to its own end,
    among the matches that end before this one begins in both documents.
    """
    matches = sorted(matches)
    ends = sorted(range(len(matches)), key=lambda i: matches[i][0] + matches[i][2])
    stops = sorted({m[1] + m[2] for m in matches})
    tree, scores, before, ready = Fenwick(len(stops)), [0.0] * len(matches), [-1] * len(matches), 0
    for i, (place, source, words) in enumerate(matches):
        while ready < len(ends) and matches[ends[ready]][0] + matches[ends[ready]][2] <= place:
            j = ends[ready]
            p, s, n = matches[j]
            tree.put(bisect_left(stops, s + n), (scores[j] + GAP_COST * (p + s + 2 * n), j))
            ready += 1
        value, j = tree.top(bisect_right(stops, source))
        gain = value - GAP_COST * (place + source) if j >= 0 else 0.0
        scores[i], before[i] = words + max(gain, 0.0), j if gain > 0 else -1
    used, found = [False] * len(matches), []
    for i in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(matches[i])
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def _common(a: list[bytes], b: list[bytes]) -> int:
    """Words in the longest common subsequence of two gaps.

    Each word of `a` has a bit; those bits are off after which the subsequence grows, for all of `b` read so far.
    """
    places = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    every = (1 << len(a)) - 1
    row = every
    for y in b:
        same = row & places.get(y, 0)
        row = (row + same | row - same) & every
    return len(a) - row.bit_count()


def _further(words: list[bytes], source: list[bytes]) -> tuple[int, int]:
    """How far two texts agree from their start, and in how many words; single changed words are passed over."""
    at = same = 0
    while at < min(len(words), len(source)):
        if words[at] == source[at]:
            same += 1
        elif words[at + 1 : at + SHINGLE_WORDS] != source[at + 1 : at + SHINGLE_WORDS] or min(len(words), len(source)) < at + SHINGLE_WORDS:
            break
        at += 1
    while at and words[at - 1] != source[at - 1]:
        at -= 1
    return at, same


def align(words: list[bytes], source: list[bytes], chain: list[Match]) -> tuple[int, int, int, int, float]:
    """Ends of the passage in both documents and its similarity: aligned words by the longer side.

    Matches are verified word by word, gaps are aligned, and the chain is extended while the texts go on alike.
    """
    (place, other, _), (p, s, n) = chain[0], chain[-1]
    left, same = _further(words[:place][::-1], source[:other][::-1])
    right, more = _further(words[p + n :], source[s + n :])
    same, at, to = same + more, place, other
    for p, s, n in chain:
        same += _common(words[at:p], source[to:s]) + sum(x == y for x, y in zip(words[p : p + n], source[s : s + n]))
        at, to = p + n, s + n
    place, other, at, to = place - left, other - left, at + right, to + right
    return place, at, other, to, same / max(at - place, to - other)


def _chain_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the matches of each pair of documents; rows come in order of the later document."""
    least = 3 * SHINGLE_WORDS
    item = pa.list_(pa.list_(pa.int64()))
    schema = pa.schema([("doc_id", pa.int64()), ("source_id", pa.int64()), ("chain", item)])
    for rows in _whole_documents(batches):
        order = np.lexsort((rows[1], rows[0]))
        doc, source, place, source_place, words = (c[order] for c in rows)
        starts = np.flatnonzero(np.r_[True, (np.diff(doc) != 0) | (np.diff(source) != 0)])
        stops = np.r_[starts[1:], len(doc)]
        wide = np.maximum.reduceat(place + words, starts) - np.minimum.reduceat(place, starts) >= least
        found = [
            (int(doc[a]), int(source[a]), [list(m) for m in matches])
            for a, b in zip(starts[wide], stops[wide])
            for matches in chains(segments(place[a:b], source_place[a:b], words[a:b]))
            if matches[-1][0] + matches[-1][2] - matches[0][0] >= least
        ]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)


def _split_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    """The words of every text; one that comes several times in a row is split once."""
    last, words = None, []
    for text in texts:
        text = text.as_py()
        if text != last:
            last, words = text, words_of(text)
        yield words


def _cut_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the source's text by the words round the chain, and count the chain's source places from there."""
    names = ["doc_id", "source_id", "chain", "first", "source_words"]
    for batch in batches:
        chains_, firsts, parts = [], [], []
        for chain, words in zip(batch.column(2).to_pylist(), _split_texts(batch.column(3))):
            first = max(chain[0][1] - REACH, 0)
            parts.append(b" ".join(words[first : chain[-1][1] + chain[-1][2] + REACH]))
            firsts.append(first)
            chains_.append([[p, s - first, n] for p, s, n in chain])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(chains_, batch.column(2).type), pa.array(firsts, pa.int64()), pa.array(parts, pa.binary())], names)


def _align_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "source_id", "start", "end", "source_start", "source_end", "similarity"]
    for batch in batches:
        rows = []
        for doc_id, source_id, chain, first, part, words in zip(*batch.columns[:5], _split_texts(batch.column(5))):
            start, end, low, high, similarity = align(words, part.as_py().split(), chain.as_py())
            if end - start >= MIN_WORDS and similarity >= MIN_SIMILARITY:
                at = first.as_py()
                rows.append((doc_id.as_py(), source_id.as_py(), start, end, at + low, at + high, similarity))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)


def shared_passages(docs: DataFrame) -> DataFrame:
    """`doc_id, source_id, start, end, source_start, source_end, similarity`: passages taken up from earlier documents.

    Places count words. Documents are compared through seeds, all their shingles of five words. Each seed is matched
    with the first document that has it, so a passage in many documents gives one match for each of them and
    not one for every two. The parts of a passage may each have an earlier owner, so runs of neighbouring seeds are
    matched with the first document that has the whole run. A passage that a document holds several times is
    found at each place. The matches of two documents are chained in order, and chains are aligned word by word.
    Passages have 50 words or more and a similarity of 0.8 or more. Texts that are NULL or shorter share nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    shared = stored(_first_places(docs.mapInArrow(_seed_rows, "doc_id long, seed long, place long")))
    ordered = shared.select("doc_id", "place", "source_id", "source_place").repartition("doc_id").sortWithinPartitions("doc_id")
    runs = _first_places(ordered.mapInArrow(_run_rows, "doc_id long, seed long, place long"))
    matches = shared.union(runs).where("doc_id <> source_id")
    pairs = matches.repartition("doc_id").sortWithinPartitions("doc_id")
    chained = stored(pairs.mapInArrow(_chain_rows, "doc_id long, source_id long, chain array<array<long>>"))
    sources = docs.withColumnsRenamed({"doc_id": "source_id", "text": "source_text"})
    cut = chained.join(sources, "source_id").select("doc_id", "source_id", "chain", "source_text")
    cut = cut.mapInArrow(_cut_sources, "doc_id long, source_id long, chain array<array<long>>, first long, source_words binary")
    both = cut.join(docs, "doc_id").select("doc_id", "source_id", "chain", "first", "source_words", "text")
    return both.mapInArrow(_align_rows, "doc_id long, source_id long, start long, end long, source_start long, source_end long, similarity double")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy passages that documents share with earlier ones."""
    return shared_passages(read_table(spark, folder, "documents"))
