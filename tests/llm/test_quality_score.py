import random

import numpy as np

from telcoflow.llm.quality_score import score_quality
from tests.llm.corpus import ODD_TEXTS, documents, sentence


def test_held_out_documents_are_ranked(spark):
    """Made-up junk: shouting, symbols or one word over and over."""
    rng = random.Random(2)
    texts, quality = list(ODD_TEXTS), {}
    for i in range(len(texts), 500):
        text = sentence(rng, rng.randint(20, 120))
        quality[i] = int(rng.random() < 0.7)
        if not quality[i]:
            text = rng.choice([text.upper().replace(" ", "!! "), text.replace(" ", "### "), "na " * 80])
        texts.append(text)
    labels = spark.createDataFrame([(i, q) for i, q in quality.items() if i % 5], "doc_id long, quality int")
    score = {r.doc_id: r.score for r in score_quality(documents(spark, texts), labels).collect()}
    assert len(score) == 500 and all(0 <= s <= 1 for s in score.values())
    assert np.mean([(score[i] >= 0.5) == q for i, q in quality.items() if i % 5 == 0]) > 0.95


def test_one_label_or_none(spark):
    docs = documents(spark, ["some text", None])
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    assert {r.score > 0.5 for r in score_quality(docs, labels).collect()} == {True}
    assert {r.score for r in score_quality(docs, labels.where("doc_id < 0")).collect()} == {0.5}
    assert score_quality(docs.where("doc_id < 0"), labels).count() == 0
