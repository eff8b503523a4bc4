"""Kneser-Ney character models kept as tables, for corpora with more n-grams than a task should hold."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcoflow.llm.common import stored


@dataclass
class GramTables:
    """Models of all languages over every n-gram of a corpus.

    `seen` holds the log-probability of each n-gram that a language knows, `skipped` the logarithm of what a language
    pays to leave out the first character after a context. Both have `size, text, lang, value`, where `size` is the
    length of the n-gram concerned. `openings` has the price for single characters, which has no context, per language.
    """

    languages: list[str]
    order: int
    floor: float
    seen: DataFrame
    skipped: DataFrame
    openings: DataFrame

    @classmethod
    def fit(cls, counts: DataFrame, order: int) -> GramTables:
        """Fit from `lang, gram, n`. Lower orders use the number of distinct characters seen before a gram."""
        levels = {order: counts}
        for size in range(order - 1, 0, -1):
            shorter = levels[size + 1].groupBy("lang", F.substring("gram", 2, size).alias("gram"))
            levels[size] = stored(shorter.agg(F.count("*").alias("n")))
        symbols = levels[1].select("gram").distinct().count() + 1
        lower, seen, skipped = None, [], []
        for size in range(1, order + 1):
            level = levels[size].withColumn("context", F.substring("gram", 1, size - 1))
            once, twice = level.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts = level.groupBy("lang", "context").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
            contexts = stored(contexts.withColumn("backoff", F.lit(discount) * F.col("kinds") / F.col("total")))
            known = level.join(contexts, ["lang", "context"])
            if lower is None:
                known = known.withColumn("below", F.lit(1 / symbols))
            else:
                below = lower.select("lang", F.col("gram").alias("shorter"), F.col("share").alias("below"))
                known = known.withColumn("shorter", F.substring("gram", 2, size)).join(below, ["lang", "shorter"])
            share = (F.col("n") - F.lit(discount)) / F.col("total") + F.col("backoff") * F.col("below")
            lower = stored(known.select("lang", "gram", share.alias("share")))
            seen.append(lower.select(F.lit(size).alias("size"), F.col("gram").alias("text"), "lang", F.log("share").alias("value")))
            skipped.append(contexts.select(F.lit(size).alias("size"), F.col("context").alias("text"), "lang", F.log("backoff").alias("value")))
        openings = skipped.pop(0).select("lang", "value")
        languages = sorted(r.lang for r in openings.select("lang").collect())  # a row per language
        return cls(languages, order, -math.log(symbols), reduce(DataFrame.unionByName, seen), reduce(DataFrame.unionByName, skipped), openings)

    def values(self, grams: DataFrame) -> DataFrame:
        """`gram, values`: log-probability of the last character of each distinct `gram`, in the order of `languages`.

        A language takes the longest end of the gram that it has seen, and pays for every character left out before it.
        """
        ends = {size: F.substring("gram", self.order - size + 1, size) for size in range(1, self.order + 1)}
        seen = F.array(*[F.struct(F.lit(size).alias("size"), end.alias("text")) for size, end in ends.items()])
        skipped = F.transform(F.slice(seen, 2, self.order - 1), lambda x: F.struct(x.size, F.substring(x.text, F.lit(1), x.size - 1).alias("text")))
        parts = []
        for keys, table, known in ((seen, self.seen, True), (skipped, self.skipped, False)):
            found = grams.select("gram", F.inline(keys)).join(table, ["size", "text"])
            parts.append(found.select("gram", "lang", "size", "value", F.lit(known).alias("known")))
        parts.append(grams.crossJoin(F.broadcast(self.openings)).select("gram", "lang", F.lit(1).alias("size"), "value", F.lit(False).alias("known")))
        known = F.col("known")
        prices = {size: F.sum(F.when(~known & (F.col("size") == size), F.col("value"))) for size in ends}
        found = reduce(DataFrame.unionByName, parts).groupBy("gram", "lang").agg(
            F.max(F.when(known, F.col("size"))).alias("longest"),
            F.max_by("value", F.when(known, F.col("size"))).alias("value"),
            *[price.alias(f"price{size}") for size, price in prices.items()],
        )
        total = F.when(F.col("longest").isNull(), F.lit(self.floor)).otherwise(F.col("value"))
        for size in ends:
            total += F.when(F.coalesce("longest", F.lit(0)) < size, F.coalesce(f"price{size}", F.lit(0.0))).otherwise(0.0)
        by_language = F.sort_array(F.collect_list(F.struct("lang", total.alias("value"))))
        return found.groupBy("gram").agg(by_language.alias("found")).select("gram", F.col("found.value").alias("values"))
