"""Quality scores from a sparse ensemble of rules over text statistics."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoflow.llm.common import durable, fold, read_table
from telcoflow.llm.quality_rules import text_statistics

#: Labelled documents that the trees and weights are fitted on, at most.
MAX_LABELLED = 20_000
FEATURES = ("symbols", "bangs", "upper", "repeats", "dup_lines", "word_length", "line_words", "log_words")

#: A rule is a list of (feature, threshold, above); it holds if every condition does.
Rule = tuple[tuple[str, float, bool], ...]


def quality_features(docs: DataFrame) -> DataFrame:
    """`doc_id` and `FEATURES` of every document; those of an empty text are all 0."""
    per = lambda part, whole: F.col(part) / F.greatest(whole, F.lit(1))
    return text_statistics(docs.withColumn("lang", F.lit(None).cast("string"))).select(
        "doc_id",
        per("n_symbols", "word_chars").alias("symbols"),
        per("n_bangs", "word_chars").alias("bangs"),
        per("n_upper", "word_chars").alias("upper"),
        per("n_repeat_words", "n_words").alias("repeats"),
        per("n_dup_lines", "n_lines").alias("dup_lines"),
        per("word_chars", "n_words").alias("word_length"),
        per("n_words", "n_lines").alias("line_words"),
        F.log1p("n_words").alias("log_words"),
    )


def _paths(node, so_far: Rule = ()) -> list[Rule]:
    """Every path from the root to an inner node or leaf, as the conditions along it."""
    found = [so_far] if so_far else []
    if node.getClass().getSimpleName() == "InternalNode":
        split = node.split()
        name, threshold = FEATURES[split.featureIndex()], split.threshold()
        found += _paths(node.leftChild(), (*so_far, (name, threshold, False)))
        found += _paths(node.rightChild(), (*so_far, (name, threshold, True)))
    return found


def _holds(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, ((F.col(name) > limit) if above else (F.col(name) <= limit) for name, limit, above in rule))


def fit_rules(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> tuple[float, dict[Rule, float]]:
    """Intercept and non-zero weights of rules, from rows with `FEATURES` and `label` 0 or 1.

    The paths of a random forest are the candidate rules; a logistic regression with lasso penalty weights them and
    leaves most out. At most MAX_LABELLED rows are used, the first by a hash of their ids. With one label only, or
    none, there are no rules and the intercept alone gives the share of label 1 (0.5 without rows).
    """
    rows = durable(labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    n, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if good in (0, n):
        return math.log((good + 1) / (n - good + 1)), {}
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, minInstancesPerNode=5).fit(features)
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"))})
    if not rules:
        return math.log(good / (n - good)), {}
    held = rows.select("label", F.array(*(_holds(r).cast("double") for r in rules)).alias("held"))
    from pyspark.ml.functions import array_to_vector

    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60)
    model = lasso.fit(held.select("label", array_to_vector("held").alias("features")))
    return model.intercept, {r: w for r, w in zip(rules, model.coefficients.toArray().tolist()) if w}


def rule_score(intercept: float, weights: dict[Rule, float]) -> Column:
    """Chance of label 1 as one Spark expression over `FEATURES`."""
    total = reduce(lambda a, b: a + b, (F.when(_holds(rule), weight).otherwise(0.0) for rule, weight in weights.items()), F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`doc_id, score` of every document, learned from `labels` (`doc_id, quality`)."""
    features = durable(quality_features(docs))
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    intercept, weights = fit_rules(features.join(known, "doc_id"))
    return features.select("doc_id", rule_score(intercept, weights).alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one fold in five is held out from learning."""
    labels = read_table(spark, folder, "labels").where(fold(F.col("doc_id")) != 0)
    found = score_quality(read_table(spark, folder, "documents"), labels)
    return found.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
