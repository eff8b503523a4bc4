import random
from itertools import product
from zlib import crc32

import numpy as np
import pandas as pd

from telcoflow.llm import language
from telcoflow.llm.language import LanguageModels, identify_languages, learn_languages, score_languages
from tests.llm.corpus import ODD_TEXTS, documents, sentence


def test_held_out_accuracy_and_rejection(spark):
    rng = random.Random(3)
    langs = {i: ("en", "de", "fr")[i % 3] for i in range(600)}
    texts = [sentence(rng, rng.randint(5, 60), langs[i]) for i in range(600)]
    docs = documents(spark, texts, langs)
    foreign = ["кириллица это совсем другое письмо и язык " * 5, *ODD_TEXTS]
    tried = docs.where("doc_id >= 450").union(documents(spark, foreign).selectExpr("doc_id + 1000", "text", "lang", "source", "n_chars", "n"))
    found = {r.doc_id: r for r in identify_languages(tried, docs.where("doc_id < 450")).collect()}
    held = [i for i in range(450, 600)]
    assert np.mean([found[i].lang_pred == langs[i] for i in held]) > 0.98
    assert np.mean([found[i].accepted for i in held]) > 0.98
    assert all(0 <= r.score <= 1 for r in found.values())
    assert not found[1000].accepted
    assert [found[1001 + i].lang_pred == "und" for i in range(len(ODD_TEXTS))] == [t is None or not any(c.isalpha() for c in t) for t in ODD_TEXTS]


def test_word_probabilities_are_a_distribution(spark):
    """The probabilities of all words over the alphabet add up to at most one, and short ones hold most of it."""
    words = ["abab", "abba", "baab", "cab"]
    counts = {}
    for w in words:
        padded = "\x02" * 3 + w + "\x03"
        for i in range(len(w) + 1):
            counts[padded[i : i + 4]] = counts.get(padded[i : i + 4], 0) + 1
    models = LanguageModels.fit(pd.DataFrame([("x", g, n) for g, n in counts.items()], columns=["lang", "gram", "n"]))

    def probability(word):
        chars, entropy = models.entropies([word])
        return np.exp(-entropy[0, 0] * chars[0])

    total = sum(probability("".join(w)) for n in range(1, 7) for w in product("abc", repeat=n))
    assert 0.5 < total <= 1.0


def test_without_languages_everything_is_undetermined(spark):
    docs = documents(spark, ["some text", None], {0: None, 1: None})
    assert {(r.lang_pred, r.accepted) for r in identify_languages(docs, docs).collect()} == {("und", False)}
    assert identify_languages(docs.where("doc_id < 0"), docs).count() == 0


def test_mislabelled_texts_do_not_switch_rejection_off(spark):
    """Made-up texts in another script that carry 'en', among those that calibrate, and a very long one."""
    rng = random.Random(5)
    langs = {i: ("en", "de", "fr")[i % 3] for i in range(900)}
    texts = [sentence(rng, rng.randint(5, 60), langs[i]) for i in range(900)]
    wrong = [i for i in range(900) if crc32(str(i).encode()) % 4 == 0][:6]
    for i in wrong:
        texts[i], langs[i] = "кириллица это совсем другое письмо и язык " * 5, "en"
    docs = documents(spark, texts, langs)
    long = documents(spark, ["кириллица это совсем другое письмо " * 5000]).selectExpr("doc_id + 1000 as doc_id", "text", "lang", "source", "n_chars", "n")
    found = {r.doc_id: r.accepted for r in identify_languages(docs.union(long), docs).collect()}
    assert not any(found[i] for i in [*wrong, 1000])
    assert np.mean([found[i] for i in range(900) if i not in wrong]) > 0.98


def test_no_ngram_is_left_out_of_large_models(spark, monkeypatch):
    """Models kept in tables give the same verdicts as those that hold all n-grams in memory."""
    rng = random.Random(7)
    langs = {i: ("en", "de", "fr")[i % 3] for i in range(300)}
    docs = documents(spark, [sentence(rng, rng.randint(1, 60), langs[i]) for i in range(300)], langs)
    tried = docs.union(documents(spark, ["кириллица 中文 zebra", *ODD_TEXTS]).selectExpr("doc_id + 1000", "text", "lang", "source", "n_chars", "n"))

    def verdicts():
        models = learn_languages(docs)
        return models, {r.doc_id: r for r in score_languages(tried, models).collect()}

    small, expected = verdicts()
    monkeypatch.setattr(language, "MAX_GRAMS", 50)
    monkeypatch.setattr(language, "FREQUENT_GRAMS", 40)
    large, found = verdicts()
    assert found.keys() == expected.keys()
    for i, row in expected.items():
        assert (found[i].lang_pred, found[i].band) == (row.lang_pred, row.band)
        assert np.allclose([found[i].score, found[i].entropy or 0], [row.score, row.entropy or 0], atol=1e-4)
    assert all(np.allclose(large.limits[lang], small.limits[lang], atol=1e-3) for lang in small.languages)
