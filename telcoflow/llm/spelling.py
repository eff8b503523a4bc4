"""Spelling variants: frequent words one edit apart, found by dense comparison of padded code-point matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcoflow.llm.blocks import block_pairs, cells, in_cells, meeting
from telcoflow.llm.common import lower_ascii, stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Rows of a block, and letters that one comparison holds in memory.
BLOCK_ROWS, TILE_LETTERS = 1024, 4_000_000


def word_counts(docs: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """`word, n`: runs of Latin letters in `text`, with A-Z lower-cased, and how often each occurs."""
    words = docs.select(F.explode(F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _matrix(words: list[str], width: int, pad: int) -> np.ndarray:
    letters = np.array(words, f"<U{width}").view("<u4").reshape(len(words), width)
    return np.where(letters == 0, pad, letters).astype(np.uint16 if letters.max() < 65536 else np.uint32)


def single_edits(left: list[str], right: list[str], side: str = "p") -> np.ndarray:
    """Matrix that tells which words of `left` and `right` differ by one inserted, deleted or replaced letter.

    That is so if common prefix and suffix together reach the longer length minus one. With `side` "s", pairs are left out
    whose common prefix covers half of that: a search by prefixes finds them.
    """
    a_len, b_len = np.char.str_len(left), np.char.str_len(right)
    width = int(max(a_len.max(), b_len.max())) + 1
    heads, tails = _matrix(right, width, 1), _matrix([w[::-1] for w in right], width, 1)
    found, step = np.zeros((len(left), len(right)), bool), max(1, TILE_LETTERS // (width * len(right)))
    for at in range(0, len(left), step):
        part = left[at : at + step]
        prefix = (_matrix(part, width, 0)[:, None] != heads[None]).argmax(-1)
        suffix = (_matrix([w[::-1] for w in part], width, 0)[:, None] != tails[None]).argmax(-1)
        mine = a_len[at : at + step, None]
        needed = np.maximum(mine, b_len[None]) - 1
        near = (prefix + suffix >= needed) & (abs(mine - b_len[None]) <= 1) & ((prefix < mine) | (mine != b_len[None]))
        found[at : at + step] = near & (2 * prefix < needed) if side == "s" else near
    return found


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a cell, how many near words it meets there and the most frequent one."""
    for cell in cells(batches):
        cell = cell.sort_by([("n", "descending"), ("word", "ascending")])
        words, n, longer = cell["word"].to_pylist(), cell["n"].to_numpy(), cell["longer"][0].as_py()
        full = np.char.str_len(words) == longer
        one, other = meeting(cell["part"].to_numpy())
        out = []
        for mine, theirs in [(one, other)] if one is other else [(one, other), (other, one)]:
            if not len(mine) or not len(theirs):
                continue
            near = single_edits([words[i] for i in mine], [words[i] for i in theirs], cell["side"][0].as_py())
            near &= full[mine, None] | full[None, theirs]
            count = near.sum(1)
            hit = np.flatnonzero(count)
            best = theirs[near[hit].argmax(1)]
            out += zip([words[i] for i in mine[hit]], count[hit].tolist(), n[best].tolist(), [words[i] for i in best])
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["word", "n_near", "form_n", "form"])


def near_words(words: DataFrame) -> DataFrame:
    """`word, n_near, form_n, form` for each word that has near ones; `form` is the most frequent, then the least.

    Of two words one edit apart, the common prefix or the common suffix covers half of the longer one. So words meet only others
    with an equal half, in tiles of bounded size; words that have no such partner are not compared.
    """
    entries = None
    for more in (0, 1):
        half = F.ceil((F.length("word") + more - 1) / 2).cast("int")
        halves = {"p": F.substr("word", F.lit(1), half), "s": F.right("word", half)}
        for side, key in halves.items():
            part = words.select((F.length("word") + more).alias("longer"), F.lit(side).alias("side"), key.alias("half"), "word", "n")
            entries = part if entries is None else entries.union(part)
    met = in_cells(block_pairs(entries, ["longer", "side", "half"], "word", BLOCK_ROWS))
    found = met.mapInArrow(_neighbours, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.less")).alias("form_n"), "best.form"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """`word, root`: where `word, form` links lead. Every step doubles the distance looked ahead."""
    ahead = forms.select("word", F.col("form").alias("root"))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        ahead = step.drop("moved")
        if step.where("moved").isEmpty():
            return ahead


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """`word, form, root, n, n_near, form_n` for every frequent word in the column `text`.

    A word is a variant of its most frequent near word if that occurs `ratio` times as often or more; `root` is where such
    links end. Words without one have a NULL `form` and are their own root. Missing and empty texts have no words, and
    repeated documents count as often as they occur. Other columns are ignored.
    """
    words = stored(word_counts(docs, least_letters, least_count))
    near = near_words(words)
    judged = words.join(near, "word", "left").withColumn("is_variant", F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False)))
    judged = stored(
        judged.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *(F.when(F.col("is_variant"), F.col(c)).alias(c) for c in ("form", "form_n")))
    )
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
