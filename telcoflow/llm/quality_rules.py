"""Quality rules whose cutoffs carry a proven limit on wrongly rejected documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcoflow.llm.common import broadcast_if_small, durable, let, read_table

SPACE = " \t\n\x0b\x0c\r"
SPACES = r"[\x20\x09-\x0D]+"
#: Candidate cutoffs of every share, from lenient to strict.
CUTOFFS = (0.8, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.12, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03, 0.02, 0.01, 0.005)
#: Where rules are tested together, each enters after so many steps: good texts have capitals and repeats, but few symbols.
ENTRY = {"symbols": 0, "bangs": 0, "upper": 9, "repeats": 9, "dup_lines": 9}


def _repeat_words(words: Column, window: int) -> Column:
    """Number of words inside windows of `window` words that occur more than once in `words`."""
    spans = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - window + 1, F.lit(0))),
        lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, window))),
    )

    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            ranked,
            lambda s: F.filter(
                s,
                lambda e, k: F.coalesce(e["h"] == F.get(s, k - 1)["h"], F.lit(False))
                | F.coalesce(e["h"] == F.get(s, k + 1)["h"], F.lit(False)),
            ),
        )
        start = F.struct(F.lit(-window).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda e: e["i"])),
            start,
            lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(window), p - a["last"])).alias("n")),
            lambda a: a["n"],
        )

    return let(spans, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def text_statistics(docs: DataFrame, window: int = 5) -> DataFrame:
    """Counts over the whole text of each document, with `stratum` (its `lang`, '' if missing).

    Words are runs of characters other than ASCII white space. NULL and empty texts have no words and only
    zero counts. Repeated windows are compared by a 64-bit hash within one document.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.split(F.btrim(text, F.lit(SPACE)), SPACES)
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    by_word = let(
        words,
        lambda w: F.struct(
            F.when(F.element_at(w, 1) == "", 0).otherwise(F.size(w)).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            _repeat_words(w, window).alias("n_repeat_words"),
        ),
    )
    by_line = let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    found = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("stratum"),
        by_word.alias("w"),
        by_line.alias("l"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_upper"),
        (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).alias("n_bangs"),
    )
    return found.select("doc_id", "stratum", "w.*", "l.*", "n_symbols", "n_upper", "n_bangs")


def _shares() -> dict[str, Column]:
    """The statistics that the rules cut: a document is rejected above the cutoff."""
    return {
        "symbols": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "bangs": F.col("n_bangs") / F.greatest("word_chars", F.lit(1)),
        "upper": F.col("n_upper") / F.greatest("word_chars", F.lit(1)),
        "repeats": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
        "dup_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }


def _log_binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """Log of the exact chance of at most `k` events in `n` trials of probability `rate`."""
    odds = math.log(rate) - math.log1p(-rate)

    def add(a: Column, i: Column) -> Column:
        term = a["term"] + F.log((n - i + 1) / i) + odds
        top = F.greatest(term, a["total"])
        return F.struct(term.alias("term"), (top + F.log1p(F.exp(F.least(term, a["total"]) - top))).alias("total"))

    first = n * math.log1p(-rate)
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(steps, F.struct(first.alias("term"), first.alias("total")), add, lambda a: a["total"])


def _joint_cutoffs(labelled: DataFrame, strata: DataFrame, risk: float, confidence: float) -> DataFrame:
    """`stratum, rule, cutoff` from one nested sequence of cutoffs for all rules, for strata too small to test each rule.

    Whether a stratum is too small depends on its number of documents alone, so the choice needs no correction.
    """
    shares, grid, steps = _shares(), F.array(*map(F.lit, CUTOFFS)), len(CUTOFFS) + max(ENTRY.values())

    def first_loss(name: str) -> Column:
        kept = F.size(F.filter(grid, lambda g: shares[name] <= g))
        return F.when(kept < len(CUTOFFS), kept + ENTRY[name]).otherwise(steps)

    counts = labelled.select("stratum", F.least(*map(first_loss, shares)).alias("first")).groupBy("stratum", "first").agg(F.count("*").alias("n"))
    tested = counts.select("*", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step")).groupBy("stratum", "step").agg(
        F.sum("n").alias("good"), F.sum(F.when(F.col("first") <= F.col("step"), F.col("n")).otherwise(0)).alias("lost")
    )
    level = F.log((1 - confidence) / F.col("strata"))
    small = F.col("good") * math.log1p(-risk / len(shares)) > level - math.log(len(shares))
    tail = F.when(F.col("lost") < F.col("good") * risk, _log_binomial_tail(F.col("lost"), F.col("good"), risk))
    last = tested.join(F.broadcast(strata)).where(small & (tail <= level)).groupBy("stratum").agg(F.max("step").alias("step"))
    at = F.array(*(F.struct(F.lit(name).alias("rule"), (F.col("step") - entry).alias("at")) for name, entry in ENTRY.items()))
    rules = last.select("stratum", F.explode(at).alias("r")).where("r.at >= 0")
    return rules.select("stratum", "r.rule", F.get(grid, F.least("r.at", F.lit(len(CUTOFFS) - 1))).alias("cutoff"))


def controlled_cutoffs(labelled: DataFrame, risk: float = 0.02, confidence: float = 0.95) -> DataFrame:
    """`stratum, rule, cutoff`: the strictest cutoffs proven to reject few good documents.

    `labelled` holds the statistics of documents known to be good. For every stratum, all rules together
    reject at most a share `risk` of good documents, with probability `confidence` over all strata. The
    risk is split evenly between the rules. A cutoff passes if so few rejections among the labelled documents would
    be too unlikely at the allowed rate (exact binomial tail). Error probability is divided by the
    number of strata and rules (Bonferroni); the cutoffs of one rule are tested from lenient to strict and end
    at the first failure, which needs no further correction. A stratum with too few labelled documents
    to pass so has all rules tested together, against the whole risk. Where even that can't pass, there is no cutoff.
    """
    shares, grid = _shares(), F.array(*map(F.lit, CUTOFFS))
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), value.alias("value")) for name, value in shares.items()))
    hits = labelled.select("stratum", F.explode(rules).alias("r")).select(
        "stratum", "r.rule", F.size(F.filter(grid, lambda g: F.col("r.value") > g)).alias("passed")
    )
    counts = hits.groupBy("stratum", "rule", "passed").agg(F.count("*").alias("n"))
    # A value above the j-th cutoff of the falling grid is above all the len - j cutoffs from there on.
    tested = counts.select("*", F.posexplode(grid).alias("j", "cutoff")).groupBy("stratum", "rule", "cutoff").agg(
        F.sum("n").alias("good"), F.sum(F.when(F.col("passed") >= len(CUTOFFS) - F.col("j"), F.col("n")).otherwise(0)).alias("lost")
    )
    strata = labelled.agg(F.greatest(F.count_distinct("stratum"), F.lit(1)).alias("strata"))
    rate = risk / len(shares)
    likely = F.col("lost") < F.col("good") * rate
    tail = F.when(likely, _log_binomial_tail(F.col("lost"), F.col("good"), rate))
    level = F.log((1 - confidence) / (F.col("strata") * len(shares)))
    passing = tested.join(F.broadcast(strata)).where(tail <= level)
    alone = passing.groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))
    return alone.union(_joint_cutoffs(labelled, strata, risk, confidence))


def apply_rules(statistics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add `failed_rules`, the names of the rules whose cutoff the document exceeds in its stratum."""
    by_stratum = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits"))
    over = [F.when(value > F.element_at("limits", F.lit(name)), F.lit(name)) for name, value in _shares().items()]
    joined = statistics.join(broadcast_if_small(by_stratum), "stratum", "left")
    return joined.withColumn("failed_rules", F.array_compact(F.array(*over))).drop("limits")


def judge_documents(docs: DataFrame, labels: DataFrame, risk: float = 0.02) -> DataFrame:
    """Statistics and `failed_rules` of every document, with cutoffs learned from `labels` of quality 1."""
    statistics = durable(text_statistics(docs))
    good = labels.where("quality = 1").select("doc_id").distinct()
    return apply_rules(statistics, durable(controlled_cutoffs(statistics.join(good, "doc_id", "left_semi"), risk)))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document, a fixed base check, and whether the document is kept."""
    judged = judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        "doc_id",
        *(F.col(c).cast("long").alias(c) for c in counts),
        failed.alias("base_failed"),
        (~failed & (F.size("failed_rules") == 0)).alias("kept"),
        "failed_rules",
    )
