"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

SYLLABLES = {
    "en": ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha"],
    "de": ["sch", "ein", "ich", "ung", "keit", "zu", "ge", "ver", "ü", "ß"],
    "fr": ["eau", "ou", "ai", "é", "è", "tre", "ment", "que", "les", "ç"],
}

#: Odd texts that every operator has to take: missing, empty, blank, symbols, one word, one very long text.
ODD_TEXTS = [None, "", " \n\t", "?! -- ...", "Wort", "İstanbul Ünïcode 漢字", "a\x1fb c  d", "na " * 30_000]


def sentence(rng: random.Random, words: int, lang: str = "en") -> str:
    parts = SYLLABLES[lang]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts, langs=None):
    """A table of documents with an extra column whose name clashes with internal ones."""
    rows = [(i, t, (langs or {}).get(i, "en"), f"src{i % 3}", len(t or ""), "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n string")


def mixed_texts(seed: int = 7) -> list:
    """Texts with exact copies, near copies, repeated lines and the odd cases."""
    rng = random.Random(seed)
    base = [sentence(rng, rng.randint(1, 120)) for _ in range(60)]
    near = [t.replace(" ", "  ", 1).upper() if i % 2 else t + " tail" for i, t in enumerate(base[:30])]
    lines = ["\n".join([t, "same line here", t[:40], "same line here", ""]) for t in base[:10]]
    return ODD_TEXTS + base + base[:5] * 3 + near + lines
