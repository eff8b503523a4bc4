import random

import numpy as np

from telcoflow.llm.suffix_dedup import Suffixes, remove_repeats, repeated_ranges
from tests.llm.corpus import documents, mixed_texts, sentence


def plain_ranges(texts, least):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        hit = np.zeros(len(data) + 1, np.int8)
        for s in range(len(data) - least + 1):
            part = data[s : s + least]
            if part in seen:
                hit[s : s + least] = 1
            seen.add(part)
        edges = np.flatnonzero(np.diff(np.r_[0, hit]))
        if len(edges):
            out[i] = [(int(a), int(b)) for a, b in edges.reshape(-1, 2)]
    return out


def case():
    """Made-up texts that share passages of many lengths, with changes and at their ends."""
    rng = random.Random(9)
    shared = [sentence(rng, n) for n in (8, 15, 16, 18, 25, 40, 80)]
    texts = [t[:5000] if t else t for t in mixed_texts()]
    for _ in range(150):
        words = sentence(rng, rng.randint(0, 30))
        for part in rng.sample(shared, rng.randint(0, 3)):
            part = part[rng.randint(0, 30) : len(part) - rng.randint(0, 30)]
            if rng.random() < 0.4:
                at = rng.randrange(max(1, len(part)))
                part = part[:at] + "é" + part[at + 1 :]
            words = rng.choice([part + words, words + part, part + words + part])
        texts.append(words)
    return texts


def test_ranges_equal_brute_force_on_both_paths(spark):
    texts = case()
    expected = plain_ranges(texts, 100)
    for limit in (50_000, 5):
        rows = repeated_ranges(documents(spark, texts), 100, sorted_contexts=limit).collect()
        assert {r.doc_id: [(x.start, x.end) for x in r.ranges] for r in rows} == expected


def test_kept_bytes(spark):
    texts = ["ab" * 60, None, "x" + "ab" * 60 + "é"]
    found = {r.doc_id: r for r in remove_repeats(documents(spark, texts)).collect()}
    assert [bytes(found[i].kept) for i in range(3)] == [b"ab", b"", b"x\xc3\xa9"]
    assert remove_repeats(documents(spark, texts).where("doc_id < 0")).count() == 0


def test_sort_orders_strings_within_groups():
    rng = random.Random(4)
    strings = [bytes(rng.choices(b"ab\0", k=rng.randint(0, 12))) for _ in range(500)]
    sizes = [1, 2, 3, 7, 100, 387]
    start = np.repeat(np.cumsum([0, *sizes[:-1]]), sizes)
    order = Suffixes(strings, 12).sort(start, np.repeat(sizes, sizes))
    for first, size in zip(np.cumsum([0, *sizes[:-1]]), sizes):
        assert [strings[i] for i in order[first : first + size]] == sorted(strings[first : first + size])
