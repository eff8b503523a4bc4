"""Benchmark passages found in training documents through a positional inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcoflow.llm.common import broadcast_if_small, durable, let, lower_ascii, read_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PHRASE_WORDS = 13
#: Further words allowed within a passage that counts as near.
SLOP = 3


def words_of(text: Column) -> Column:
    """Words of a text in order: runs of letters, digits and non-ASCII characters, A-Z lower-cased; none for NULL."""
    parts = F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS)
    return F.filter(parts, lambda w: w != "")


def _word_count(text: Column) -> Column:
    """Number of `words_of`, without lower-casing: the parts between separators, less empty ones at the ends."""
    parts = F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS)
    return let(parts, lambda p: F.size(p) - (p[0] == "").cast("long") - ((F.size(p) > 1) & (F.element_at(p, -1) == "")).cast("long"))


def phrases(items: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """`phrase_id, words, item_ids`: distinct runs of `phrase_words` words; a shorter item is one phrase."""
    words = F.col("words")
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - phrase_words, F.lit(0)))
    runs = items.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    runs = runs.select("item_id", words, F.explode(starts).alias("at"))
    runs = runs.select("item_id", F.slice(words, F.col("at") + 1, phrase_words).alias("words")).distinct()
    named = runs.groupBy("words").agg(F.collect_set("item_id").alias("item_ids"))
    return named.select(F.xxhash64("words").alias("phrase_id"), "words", "item_ids")


def positions(docs: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """Postings of `terms` (column `term`): `doc_id, term, position, around, before`.

    `around` holds the words up to `reach` places before and after the term, `before` how many of them precede it.
    """
    entries = docs.select("doc_id", "words", F.posexplode("words").alias("position", "term"))
    found = entries.join(broadcast_if_small(terms), "term")
    first = F.greatest(F.col("position") - reach, F.lit(0))
    around = F.slice("words", first + 1, F.col("position") - first + reach + 1)
    return found.select("doc_id", "term", "position", around.alias("around"), (F.col("position") - first).alias("before"))


def find_phrases(docs: DataFrame, wanted: DataFrame, slop: int = SLOP) -> DataFrame:
    """Occurrences of phrases in documents: `doc_id, phrase_id, start, length, exact`.

    The corpus frequency of every phrase word is counted first. Only the two rarest terms of each phrase get
    posting lists. The lists are shifted by the terms' places in the phrase and intersected, and the words stored
    round a posting verify the whole phrase. `exact` rows hold the phrase as it is. The others are near
    matches: a passage up to `slop` words longer than the phrase that has all its words in any order, once
    for each place of the rarest term. Phrases and documents without words match nothing.
    """
    docs = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    terms = wanted.select(F.explode("words").alias("term")).distinct()
    tokens = docs.select(F.explode("words").alias("term")).join(broadcast_if_small(terms), "term")
    frequency = durable(terms.join(tokens.groupBy("term").agg(F.count("*").alias("n")), "term"))
    places = wanted.select("phrase_id", F.posexplode("words").alias("place", "term")).join(frequency, "term")
    rank = F.row_number().over(Window.partitionBy("phrase_id").orderBy("n", "term", "place"))
    rare = places.withColumn("rank", rank).where("rank <= 2")
    known = places.groupBy("phrase_id").agg(F.count("*").alias("places"))
    rare = durable(rare.join(known, "phrase_id").join(wanted.select("phrase_id", "words"), "phrase_id").where("places = size(words)"))
    longest = wanted.agg(F.max(F.size("words"))).first()[0] or 0

    index = durable(positions(docs, rare.select("term").distinct(), longest + slop))
    lists = index.join(broadcast_if_small(rare), "term").withColumn("start", F.col("position") - F.col("place"))
    size = F.size("words")
    whole = F.slice("around", F.greatest(F.col("before") - F.col("place") + 1, F.lit(1)), size) == F.col("words")
    aligned = lists.groupBy("doc_id", "phrase_id", "start").agg(
        F.count("*").alias("lists"), F.max(F.when((F.col("rank") == 1) & (F.col("before") >= F.col("place")), whole)).alias("whole"), F.first(size).alias("length")
    )
    exact = aligned.where((F.col("lists") == F.least(F.lit(2), F.col("length"))) & F.col("whole"))
    exact = exact.select("doc_id", "phrase_id", "start", "length", F.lit(True).alias("exact"))

    wide = size + slop
    spans = F.sequence(F.greatest(F.col("before") - wide + 1, F.lit(0)), F.col("before"))
    near = F.exists(spans, lambda s: F.size(F.array_except("words", F.slice("around", s + 1, wide))) == 0)
    hopeful = lists.where("rank = 1").where(F.size(F.array_except("words", "around")) == 0)
    loose = hopeful.where(near & ~F.coalesce(whole & (F.col("before") >= F.col("place")), F.lit(False)))
    return exact.union(loose.select("doc_id", "phrase_id", "start", size.alias("length"), F.lit(False).alias("exact")))


def contamination(docs: DataFrame, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """`doc_id, n_words, n_hit, items, n_near_items`: how much of each document stands in benchmark items.

    `n_hit` counts the words inside any exact occurrence of a phrase of `phrase_words` words, `items` are
    the sorted ids of the items concerned, as text; `n_near_items` counts the items with near matches only.
    """
    wanted = durable(phrases(benchmark, phrase_words))
    found = durable(find_phrases(docs, wanted))
    items = found.join(broadcast_if_small(wanted.select("phrase_id", "item_ids")), "phrase_id")
    items = items.select("doc_id", "exact", F.explode("item_ids").alias("item_id")).groupBy("doc_id", "item_id").agg(F.max("exact").alias("exact"))
    text_id = F.when(F.col("exact"), F.col("item_id").cast("string"))
    items = items.groupBy("doc_id").agg(F.sort_array(F.collect_set(text_id)).alias("items"), F.count_if(~F.col("exact")).alias("n_near_items"))

    end = F.col("start") + F.col("length")
    earlier = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    spans = found.where("exact").groupBy("doc_id", "start").agg(F.max(end).alias("end"))
    spans = spans.withColumn("reached", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    covered = F.greatest(F.col("end") - F.greatest("start", "reached"), F.lit(0))
    hits = spans.groupBy("doc_id").agg(F.sum(covered).alias("n_hit"))

    counted = docs.select("doc_id", _word_count(F.col("text")).alias("n_words"))
    joined = counted.join(hits.join(items, "doc_id", "full"), "doc_id", "left")
    none = F.array().cast("array<string>")
    return joined.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"), F.coalesce("n_near_items", F.lit(0)).alias("n_near_items")
    )


def is_contaminated() -> Column:
    """A document counts as contaminated when at least one word in twenty stands in benchmark phrases."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark contamination of every document."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "n_near_items",
    )
