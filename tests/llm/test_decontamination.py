import random
import re

import pytest

from telcoflow.llm.decontamination import contamination, find_phrases, phrases
from tests.llm.corpus import ODD_TEXTS, documents, sentence


def plain_words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_hits(text, items, n):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items.items():
        item = plain_words(item)
        for s in range(max(1, len(item) - n + 1)) if item else ():
            phrase = item[s : s + n]
            for at in range(len(words) - len(phrase) + 1):
                if words[at : at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


@pytest.fixture(scope="module")
def case():
    """Made-up benchmark items planted whole, in part, changed, twice and across a text's ends."""
    rng = random.Random(11)
    items = {i: sentence(rng, rng.randint(14, 30)) for i in range(12)} | {12: "short item", 13: None, 14: "?!", 15: "na na na"}
    items[16] = items[3]
    texts = list(ODD_TEXTS)
    for i in range(120):
        words = sentence(rng, rng.randint(1, 80)).split()
        for _ in range(rng.randint(0, 3)):
            part = (items[rng.randrange(13)]).split()
            part = part[rng.randint(0, min(4, len(part) - 1)) :]
            if rng.random() < 0.3:
                part[len(part) // 2] = "changed"
            at = rng.randint(0, len(words))
            words[at:at] = [rng.choice([str.upper, str])(w) for w in part]
        texts.append(rng.choice([" ", ", ", "\n"]).join(words))
    return texts, items


def test_hits_equal_brute_force(spark, case):
    texts, items = case
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for n in (13, 5):
        found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(documents(spark, texts), benchmark, n).collect()}
        assert found == {i: plain_hits(t, items, n) for i, t in enumerate(texts)}


def test_near_matches_equal_brute_force(spark, case):
    texts, items = case
    texts = texts[8:] + [" ".join(reversed(items[0].split())), " x ".join(items[1].split()[:4])]
    benchmark = spark.createDataFrame([(i, t) for i, t in items.items() if i < 12], "item_id long, text string")
    wanted = phrases(benchmark, 13)
    by_id = {r.phrase_id: r.words for r in wanted.collect()}
    found = {(r.doc_id, r.phrase_id) for r in find_phrases(documents(spark, texts), wanted, slop=3).collect()}
    expected = set()
    for i, text in enumerate(texts):
        words = plain_words(text)
        for phrase_id, phrase in by_id.items():
            if any(set(phrase) <= set(words[s : s + len(phrase) + 3]) for s in range(len(words))):
                expected.add((i, phrase_id))
    assert found == expected


def test_empty_tables(spark, case):
    docs = documents(spark, ["some text", None])
    benchmark = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert {(r.n_words, r.n_hit) for r in contamination(docs, benchmark.where("item_id < 0")).collect()} == {(2, 0), (0, 0)}
    assert contamination(docs.where("doc_id < 0"), benchmark).count() == 0
