"""Language identification with interpolated Kneser-Ney character models."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoflow.llm.common import fold, read_table, stored
from telcoflow.llm.gram_tables import GramTables

WORD = re.compile(r"[^\W\d_]+")
START, END = "\x02", "\x03"
ORDER = 4
#: Up to so many n-grams the models are held in memory. Beyond, they stay in tables and only the most frequent n-grams are held.
MAX_GRAMS, FREQUENT_GRAMS = 600_000, 100_000
#: Texts are scored in slices of about this many characters, and word scores kept for this many words.
SLICE_CHARS, KEPT_WORDS = 2_000_000, 400_000
UNKNOWN = "und"
#: Rejection starts so many interquartile ranges above the median entropy of a band with at least MIN_TEXTS texts.
SPREADS, MIN_TEXTS, BANDS = 3, 10, 32


def _grams(words: Counter, order: int) -> Counter:
    found: Counter = Counter()
    for word, n in words.items():
        padded = START * (order - 1) + word + END
        for i in range(len(word) + 1):
            found[padded[i : i + order]] += n
    return found


def gram_counts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """`lang, gram, n`: character n-grams of the words of all documents with a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}

        def flush() -> pa.RecordBatch:
            rows = [(lang, gram, n) for lang, seen in words.items() for gram, n in _grams(seen, order).items()]
            words.clear()
            return pa.RecordBatch.from_pylist([dict(zip(("lang", "gram", "n"), r)) for r in rows], schema)

        schema = pa.schema([("lang", pa.string()), ("gram", pa.string()), ("n", pa.int64())])
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                words.setdefault(lang.as_py(), Counter()).update(WORD.findall(text.as_py().lower()))
                if sum(map(len, words.values())) > KEPT_WORDS:
                    yield flush()
        yield flush()

    known = docs.where("lang is not null and text is not null").select("lang", "text")
    return known.mapInArrow(run, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _codes(grams: list[str]) -> np.ndarray:
    """Code points of equally long strings, one row each."""
    return np.frombuffer("".join(grams).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(grams), -1)


def _hashes(codes: np.ndarray) -> np.ndarray:
    """Polynomial 64-bit hash of each row."""
    total = np.full(len(codes), codes.shape[1], np.uint64)
    for column in codes.T:
        total = total * np.uint64(0x9E3779B97F4A7C15) + column + np.uint64(1)
    return total


def _windows(words: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the n-gram that ends at each character and at the end of each word, and where each word's begin."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    pad = START * (order - 1)
    codes = np.frombuffer((pad + (END + pad).join(words) + END).encode("utf-32-le", "surrogatepass"), "<u4")
    windows = np.lib.stride_tricks.sliding_window_view(codes, order)
    ends, starts = np.cumsum(lengths + order - 1), np.cumsum(lengths) - lengths
    first = np.repeat(ends - lengths - order + 1, lengths)
    return windows[first + np.arange(lengths.sum()) - np.repeat(starts, lengths)], starts


@dataclass
class SortedTable:
    """Rows of per-language values behind a sorted array of hashes."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def build(cls, grams: pd.Index, values: np.ndarray) -> SortedTable:
        keys = _hashes(_codes(list(grams)))
        order = np.argsort(keys)
        return cls(keys[order], values[order].astype(np.float32))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return at, self.keys[at] == hashes


@dataclass
class LanguageModels:
    """Interpolated Kneser-Ney models of all languages over shared n-gram tables."""

    languages: list[str]
    order: int
    floor: float
    logs: dict[int, SortedTable]
    backoffs: dict[int, SortedTable]
    limits: dict[str, list[float]] = field(default_factory=dict)
    seen: dict[str, int] = field(default_factory=dict)
    scores: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def fit(cls, counts: pd.DataFrame, order: int = ORDER) -> LanguageModels:
        """Fit from `lang, gram, n`. Lower orders use the number of distinct characters seen before a gram."""
        languages = sorted(counts["lang"].unique())
        level = counts.assign(lang=counts["lang"].map({x: i for i, x in enumerate(languages)}))
        levels = {order: level}
        for k in range(order - 1, 0, -1):
            level = level.assign(gram=level["gram"].str[1:]).groupby(["lang", "gram"], as_index=False).size()
            levels[k] = level = level.rename(columns={"size": "n"})
        symbols = levels[1]["gram"].nunique() + 1
        index, lower = pd.Index([""]), np.full((1, len(languages)), 1 / symbols)
        logs, backoffs = {}, {}
        for k in range(1, order + 1):
            level = levels[k]
            grams = pd.Index(level["gram"].unique())
            contexts = pd.Index(grams.str[:-1].unique())
            once, twice = (level["n"] == 1).sum(), (level["n"] == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            at = contexts.get_indexer(level["gram"].str[:-1])
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, (at, level["lang"]), level["n"])
            np.add.at(kinds, (at, level["lang"]), 1)
            backoff = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            context = contexts.get_indexer(grams.str[:-1])
            here = backoff[context] * lower[index.get_indexer(grams.str[1:])]
            row = grams.get_indexer(level["gram"])
            np.add.at(here, (row, level["lang"]), (level["n"] - discount) / total[at, level["lang"]])
            logs[k], backoffs[k] = SortedTable.build(grams, np.log(here)), SortedTable.build(contexts, np.log(backoff))
            index, lower = grams, here
        return cls(languages, order, -np.log(symbols), logs, backoffs)

    def _add(self, words: list[str]) -> None:
        """Score words not met before: the log-probability of each word per language."""
        windows, starts = _windows(words, self.order)
        logs = np.zeros((len(windows), len(self.languages)), np.float32)
        open_ = np.arange(len(windows))
        for k in range(self.order, 0, -1):
            grams = windows[open_, self.order - k :]
            at, hit = self.logs[k].find(_hashes(grams))
            logs[open_[hit]] += self.logs[k].values[at[hit]]
            open_, grams = open_[~hit], grams[~hit]
            at, hit = self.backoffs[k].find(_hashes(grams[:, :-1]))
            logs[open_[hit]] += self.backoffs[k].values[at[hit]]
        logs[open_] += self.floor
        base = len(self.seen)
        self.seen.update((w, base + i) for i, w in enumerate(words))
        self.scores.append(np.add.reduceat(logs, starts))

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Characters scored in each text, and its cross-entropy per character in each language."""
        found = [WORD.findall(text.lower()) for text in texts]
        if len(self.seen) > KEPT_WORDS:
            self.seen.clear()
            self.scores.clear()
        if new := list(set().union(*found) - self.seen.keys()):
            self._add(new)
        self.scores[:] = [np.concatenate(self.scores)] if self.scores else []
        chars, sums = np.zeros(len(texts)), np.zeros((len(texts), len(self.languages)))
        for i, words in enumerate(found):
            if words:
                chars[i] = sum(map(len, words)) + len(words)
                sums[i] = self.scores[0][[self.seen[w] for w in words]].sum(axis=0, dtype=np.float64)
        return chars, -sums / np.maximum(chars, 1)[:, None]


def _slices(texts: list[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size > SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


@dataclass
class LargeLanguageModels:
    """Models whose n-grams stay in `tables`; `frequent` holds the log-probabilities of the most frequent ones in memory."""

    tables: GramTables
    frequent: SortedTable
    limits: dict[str, list[float]] = field(default_factory=dict)

    @classmethod
    def fit(cls, counts: DataFrame, order: int = ORDER) -> LargeLanguageModels:
        tables = GramTables.fit(counts, order)
        often = counts.groupBy("gram").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "gram").limit(FREQUENT_GRAMS)
        found = tables.values(often.select("gram")).toPandas()
        return cls(tables, SortedTable.build(pd.Index(found["gram"]), np.stack(found["values"])))

    @property
    def languages(self) -> list[str]:
        return self.tables.languages

    def log_probabilities(self, docs: DataFrame) -> DataFrame:
        """`doc_id, chars, logs` of each `doc_id, text`: characters scored and the text's log-probability per language.

        Frequent n-grams are added up where the text is read. The others are looked up in the tables, each one once.
        """
        shared, order = docs.sparkSession.sparkContext.broadcast(self.frequent), self.tables.order
        width = len(self.languages)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            frequent = shared.value
            for batch in batches:
                done = 0
                for texts in _slices([t.as_py() or "" for t in batch.column(1)]):
                    found = [WORD.findall(text.lower()) for text in texts]
                    place = {word: i for i, word in enumerate(set().union(*found))}
                    scores, others = np.zeros((0, width)), [[] for _ in place]
                    if place:
                        windows, starts = _windows(list(place), order)
                        at, hit = frequent.find(_hashes(windows))
                        scores = np.add.reduceat(np.where(hit[:, None], frequent.values[at], 0), starts, dtype=np.float64)
                        missed = np.flatnonzero(~hit)
                        grams = np.ascontiguousarray(windows[missed]).view(f"<U{order}").ravel().tolist()
                        for word, gram in zip(np.searchsorted(starts, missed, "right") - 1, grams):
                            others[word].append(gram)
                    words = [[place[w] for w in text] for text in found]
                    columns = [
                        batch.column(0).slice(done, len(texts)),
                        pa.array([sum(map(len, text)) + len(text) for text in found], pa.int64()),
                        pa.array([scores[text].sum(axis=0) for text in words], pa.list_(pa.float64())),
                        pa.array([[gram for word in text for gram in others[word]] for text in words], pa.list_(pa.string())),
                    ]
                    done += len(texts)
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "chars", "logs", "others"])

        read = docs.mapInArrow(run, "doc_id long, chars long, logs array<double>, others array<string>")
        read = stored(read.withColumn("row", F.monotonically_increasing_id()))
        others = read.select("row", F.explode("others").alias("gram")).groupBy("row", "gram").agg(F.count("*").alias("n"))
        values = self.tables.values(others.select("gram").distinct())
        sums = others.join(values, "gram").groupBy("row").agg(*[F.sum(F.col("n") * F.col("values")[i]).alias(f"log{i}") for i in range(width)])
        logs = F.array(*[F.col("logs")[i] + F.coalesce(f"log{i}", F.lit(0.0)) for i in range(width)])
        return read.join(sums, "row", "left").select("doc_id", "chars", logs.alias("logs"))


VERDICT = "doc_id long, lang_pred string, score double, entropy double, band int"


def _verdicts(ids: pa.Array, languages: list[str], chars: np.ndarray, entropy: np.ndarray) -> pa.RecordBatch:
    """Rows of `score_languages` from the characters scored and the cross-entropy in each language."""
    least = entropy.min(axis=1)
    share = 1 / np.exp(20 * (least[:, None] - entropy)).sum(axis=1)
    best = np.array(languages, object)[entropy.argmin(axis=1)]
    frame = pd.DataFrame({"lang_pred": best, "score": share, "entropy": least, "band": np.log2(chars + 1).astype(np.int32)})
    frame.loc[chars == 0, ["lang_pred", "score", "entropy"]] = [UNKNOWN, 0.0, None]
    types = {"lang_pred": pa.string(), "score": pa.float64(), "entropy": pa.float64(), "band": pa.int32()}
    return pa.RecordBatch.from_arrays([ids, *(pa.array(frame[c], t, from_pandas=True) for c, t in types.items())], ["doc_id", *types])


def score_languages(docs: DataFrame, models: LanguageModels | LargeLanguageModels) -> DataFrame:
    """`doc_id, lang_pred, score, entropy, band` of every document.

    `lang_pred` has the lowest cross-entropy per character; `score` is its share when the languages'
    likelihoods over 20 average characters are compared. A text that is NULL or has no letter gets 'und', score 0
    and a NULL entropy. `band` is the logarithm of the number of characters, by which rejection is calibrated.
    """
    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    texts = docs.select(F.col("doc_id").cast("long"), lettered.alias("text"))
    if isinstance(models, LargeLanguageModels):
        languages = models.languages

        def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                chars = batch.column(1).to_numpy()
                logs = batch.column(2).flatten().to_numpy().reshape(len(chars), len(languages))
                if len(chars):
                    yield _verdicts(batch.column(0), languages, chars, -logs / np.maximum(chars, 1)[:, None])

        return models.log_probabilities(texts).mapInArrow(judge, VERDICT)
    shared = docs.sparkSession.sparkContext.broadcast(models)  # at most MAX_GRAMS n-grams

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in batches:
            done = 0
            for part in _slices([t.as_py() or "" for t in batch.column(1)]):
                yield _verdicts(batch.column(0).slice(done, len(part)), models.languages, *models.entropies(part))
                done += len(part)

    return texts.mapInArrow(run, VERDICT)


def _limits(rows: list, languages: list[str], slack: float) -> dict[str, list[float]]:
    """Greatest accepted entropy by language and length band, from `lang_pred, band, quartiles, n`.

    A band with too few texts takes the nearest one that has enough. The spread of a mean over characters grows as
    texts get shorter, so it is widened for shorter bands. A language without such bands takes the loosest limits.
    """
    known: dict[str, dict[int, tuple[float, float]]] = {}
    for lang, band, (low, middle, high), n in rows:
        if n >= MIN_TEXTS:
            known.setdefault(lang, {})[band] = middle, high - low

    def limit(bands: dict[int, tuple[float, float]], band: int) -> float:
        near = min(bands, key=lambda b: abs(b - band))
        middle, spread = bands[near]
        return middle + SPREADS * spread * 2 ** (max(near - band, 0) / 2) + slack

    found = {lang: [limit(bands, band) for band in range(BANDS)] for lang, bands in known.items()}
    loosest = [max(x) for x in zip(*found.values())] or [float("inf")] * BANDS
    return {lang: found.get(lang, loosest) for lang in languages}


def learn_languages(docs: DataFrame, slack: float = 0.1) -> LanguageModels | LargeLanguageModels | None:
    """Fit the models on documents with `lang`, and calibrate rejection; None if no document has a language.

    All n-grams count, however many there are. One document in four is kept out of the counts. For each language and
    length band, `limits` lies well above the usual cross-entropy of these, by quartiles, so that single mislabelled
    texts don't move it.
    """
    spare = fold(F.col("doc_id"), 4) == 0
    counts = stored(gram_counts(docs.where(~spare)))
    found = counts.count()
    if not found:
        return None
    models = LanguageModels.fit(counts.toPandas()) if found <= MAX_GRAMS else LargeLanguageModels.fit(counts)
    held = docs.where(spare).where("lang is not null").select("doc_id", "text")
    quartiles = F.percentile_approx("entropy", [0.25, 0.5, 0.75])
    usual = score_languages(held, models).where("entropy is not null").groupBy("lang_pred", "band").agg(quartiles, F.count("*"))
    models.limits = _limits(usual.collect(), models.languages, slack)  # a row per language and band
    return models


def identify_languages(docs: DataFrame, training: DataFrame) -> DataFrame:
    """`doc_id, lang_pred, score, accepted` of every row of `docs`, learned from `training`.

    `accepted` is false for texts without letters and for texts that fit their best language much worse
    than calibration texts of similar length do.
    """
    models = learn_languages(training)
    if models is None:
        return docs.select(F.col("doc_id").cast("long"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    limits = [F.when(F.col("lang_pred") == lang, F.get(F.lit(limits), F.col("band"))) for lang, limits in models.limits.items()]
    accepted = F.col("entropy").isNotNull() & (F.col("entropy") <= F.coalesce(*limits))
    return score_languages(docs, models).select("doc_id", "lang_pred", "score", accepted.alias("accepted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one fold in five is held out from learning."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, docs.where(fold(F.col("doc_id")) != 0))
    return found.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "lang_pred", "score", "accepted")
