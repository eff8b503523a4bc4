"""Tokenised documents packed into training sequences by hierarchical best fit."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from telcoflow.llm.common import durable, read_table

CAPACITY = 4096
END_ID = 1
#: Words whose ids a task remembers, words it encodes at once, and texts it holds before it hands rows on, in bytes.
KEPT_WORDS, NEW_WORDS, SLICE_BYTES = 600_000, 20_000, 4_000_000
#: Items that one task packs, and free places below which a sequence counts as full.
TASK_ITEMS, NEARLY_FULL = 50_000, 8


def _strings(column: pa.Array) -> list[str]:
    """The values of a column without NULLs, many times faster than one by one."""
    return column.to_numpy(zero_copy_only=False).tolist()


class WordIds:
    """Token ids of words, as bytes, with lower-cased words remembered.

    New words made of letters are encoded together: each gives one token that ends a word, which marks where its ids
    stop. A punctuation mark after the letters has ids of its own. All other words are encoded one by one.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[str, bytes] = {"": b""}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str], letters: bool) -> None:
        new = [w for w in words if w not in self.known]
        for at in range(0, len(new) if letters else 0, NEW_WORDS):
            part = new[at : at + NEW_WORDS]
            ids = self._encode(" ".join(part))
            stops = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
            if len(stops) == len(part):  # else lower-casing has split a word
                data = ids.tobytes()
                self.known.update((w, data[a:b]) for w, a, b in zip(part, [0, *stops[:-1].tolist()], stops.tolist()))
        self.known.update((w, self._encode(w).tobytes()) for w in new if w not in self.known)

    def _of_distinct(self, words: pa.Array) -> list[bytes]:
        """Ids of each word: those of its letters, then those of the mark behind them."""
        if len(self.known) > KEPT_WORDS:
            self.known = {"": b""}
        lower = pc.utf8_lower(words)
        stems = pc.utf8_rtrim(lower, ".,;:!?")
        marks = pc.subtract(pc.binary_length(words), pc.binary_length(stems))
        # The capital dotted I is the one letter that becomes two characters, of which one is no letter.
        plain = pc.and_(pc.and_(pc.utf8_is_alpha(stems), pc.less_equal(marks, 1)), pc.invert(pc.match_substring(words, "\u0130")))
        plain = pc.and_(plain, pc.equal(pc.binary_length(lower), pc.binary_length(words)))
        stems = pc.if_else(plain, stems, words)
        tails = pc.if_else(pc.and_(plain, pc.equal(marks, 1)), pc.utf8_slice_codeunits(words, -1), "")
        self._learn(_strings(stems.filter(plain).unique()), letters=True)
        self._learn(_strings(stems.filter(pc.invert(plain))) + _strings(tails.unique()), letters=False)
        known = self.known
        return [known[stem] + known[tail] for stem, tail in zip(_strings(stems), _strings(tails))]

    def of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after the other, and how many each word has; equal words are looked up once."""
        coded = words.dictionary_encode()
        ids = self._of_distinct(coded.dictionary)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        data, starts = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(sizes) - sizes
        places = coded.indices.to_numpy()
        counts = sizes[places]
        shift = starts[places] - (np.cumsum(counts) - counts)
        return data[np.repeat(shift, counts) + np.arange(counts.sum())], counts


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Neighbouring texts of about SLICE_BYTES together, or one longer text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(ends):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE_BYTES, "right")))
        yield at, stop
        at = stop


def tokenise(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """`doc_id, piece, start, length, ids`: the token ids of each document, cut every `capacity` tokens.

    Ids are little-endian unsigned 32-bit numbers. Every document ends with id 1, so NULL and empty texts have one
    token. The tokenizer must split at white space, as the distinct words of many texts are encoded at once. It is loaded for
    each task and freed, with the words it remembers, when the task ends.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = WordIds(tokenizer_file)
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).fill_null("")
            for first, last in _slices(texts):
                words = pc.ascii_split_whitespace(texts[first:last])
                ids, counts = word_ids.of(words.flatten())
                ends = np.r_[0, np.cumsum(counts)][words.offsets.to_numpy() - words.offsets[0].as_py()]
                cut = []
                for doc_id, a, b in zip(doc_ids[first:last], ends[:-1], ends[1:]):
                    whole = np.r_[ids[a:b], np.uint32(END_ID)].astype("<u4")
                    cut += [(doc_id, k, at, len(whole[at : at + capacity]), whole[at : at + capacity].tobytes()) for k, at in enumerate(range(0, len(whole), capacity))]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*cut), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number of each item; items come in falling order and go where the least room is left over."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, bins, used = 0, np.empty(len(lengths), np.int64), 0
    for i, length in enumerate(lengths.tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, number, used = capacity, used, used + 1
        bins[i] = number
        room -= length
        if not open_bins[room]:
            rooms |= 1 << room
        open_bins[room].append(number)
    return bins


def _packer(capacity: int):
    """Pack the sequences of one partition into fewer; each holds its `members` in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        sizes, keys = table["size"].to_numpy(), table["key"].to_numpy()
        order = np.lexsort((keys, -sizes))
        bins = best_fit(sizes[order], capacity)
        order = order[np.argsort(bins, kind="stable")]
        first = np.flatnonzero(np.diff(np.sort(bins), prepend=-1))
        members = table["members"].combine_chunks()
        members = members.chunk(0) if isinstance(members, pa.ChunkedArray) else members
        counts = np.diff(members.offsets.to_numpy())[order]
        offsets = np.concatenate([[0], np.cumsum(np.add.reduceat(counts, first))]).astype(np.int32)
        packed = pa.ListArray.from_arrays(pa.array(offsets), members.take(pa.array(order)).flatten())
        columns = [pa.array(keys[order][first]), pa.array(np.add.reduceat(sizes[order], first)), packed]
        yield from pa.Table.from_arrays(columns, ["key", "size", "members"]).to_batches(max_chunksize=2000)

    return run


def pack(items: DataFrame, capacity: int = CAPACITY, task_items: int = TASK_ITEMS) -> DataFrame:
    """Add `sequence_id` and `offset` to `items` (column `length`, from 1 to `capacity`; `doc_id`, `piece` name an item).

    Tasks pack their items by best fit and set nearly full sequences aside. Underfull ones are
    packed again as whole items, in ever fewer and larger groups. This ends with a single group, or when a
    round saves less than one sequence in a hundred, so no task ever holds more than `task_items` sequences. Ties
    are broken by a hash of the item, so a repeated task gives the same rows. No item is left out.
    """
    key = F.xxhash64("doc_id", "piece")
    columns = [F.col(f"`{c}`") for c in items.columns]
    open_ = durable(items.select(key.alias("key"), F.col("length").cast("long").alias("size"), F.array(F.struct(*columns)).alias("members")))
    full, schema = [open_.where(F.col("size") > capacity - NEARLY_FULL)], open_.schema
    open_ = open_.where(F.col("size") <= capacity - NEARLY_FULL)
    left = open_.count()
    while left:
        groups = -(-left // task_items)
        packed = durable(open_.repartition(groups, "key").mapInArrow(_packer(capacity), schema))
        if groups == 1:
            full.append(packed)
            break
        full.append(packed.where(F.col("size") > capacity - NEARLY_FULL))
        open_ = packed.where(F.col("size") <= capacity - NEARLY_FULL)
        before, left = left, open_.count()
        if left > 0.99 * before:
            full.append(open_)
            break
    sequences = full[0]
    for more in full[1:]:
        sequences = sequences.union(more)
    sizes = F.transform("members", lambda m: m["length"].cast("long"))
    starts = F.aggregate(
        sizes,
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<long>").alias("all")),
        lambda a, n: F.struct((a["at"] + n).alias("at"), F.concat(a["all"], F.array(a["at"])).alias("all")),
        lambda a: a["all"],
    )
    numbered = sequences.select(F.monotonically_increasing_id().alias("sequence_id"), F.arrays_zip("members", starts.alias("offset")).alias("m"))
    placed = numbered.select("sequence_id", F.explode("m").alias("m"))
    return placed.select("m.members.*", "sequence_id", "m.offset")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Place every piece of every document in a sequence; ids are reduced to their CRC-32.

    `tokenizer_file` defaults to the word tokenizer in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenise(docs, tokenizer_file, capacity)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document piece in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
