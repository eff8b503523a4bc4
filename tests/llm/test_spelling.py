import random
import re
from collections import Counter

from telcoflow.llm import spelling
from telcoflow.llm.spelling import single_edits, spelling_variants
from tests.llm.corpus import documents, mixed_texts


def distance_is_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def expected(texts, least_letters=6, least_count=5, ratio=5):
    lower = {i: i + 32 for i in range(65, 91)}
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    near = {w: [x for x in counts if distance_is_one(w, x)] for w in counts}
    best = {w: min(x, key=lambda v: (-counts[v], v)) for w, x in near.items() if x}
    form = {w: x for w, x in best.items() if counts[x] >= ratio * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


def misspelt(rng):
    """Made-up words with misspellings of misspellings, each rarer than the word it comes from."""
    texts = []
    for _ in range(40):
        word, count = "".join(rng.choices("abcdéÉß", k=rng.randint(6, 9))), 180
        while count >= 5:
            texts += [" ".join([word] * count)]
            at, count = rng.randrange(len(word)), count // rng.choice([3, 5, 6])
            word = word[:at] + rng.choice(["", "x", word[at] * 2]) + word[at + 1 :]
    return texts


def test_variants_equal_brute_force(spark, monkeypatch):
    texts = mixed_texts() * 3 + misspelt(random.Random(3))
    found = {tuple(r) for r in spelling_variants(documents(spark, texts)).collect()}
    assert found == expected(texts) and any(r[1] and r[1] != r[2] for r in found)
    monkeypatch.setattr(spelling, "BLOCK_ROWS", 3)
    assert {tuple(r) for r in spelling_variants(documents(spark, texts)).collect()} == expected(texts)


def test_single_edits_of_all_pairs():
    words = ["".join(random.Random(i).choices("ab", k=6 + i % 3)) for i in range(80)] + ["漢字" * 3, "漢字" * 3 + "漢", "\U0001f600字" * 3]
    words = sorted(set(words))
    found = single_edits(words, words)
    assert [[distance_is_one(a, b) for b in words] for a in words] == found.tolist()


def test_tables_without_frequent_words(spark):
    assert spelling_variants(documents(spark, [None, "", "once only"])).count() == 0
    assert spelling_variants(documents(spark, ["x"]).where("doc_id < 0")).count() == 0
