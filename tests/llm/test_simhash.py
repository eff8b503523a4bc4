import random

import xxhash

from telcoflow.llm.components import connected_components
from telcoflow.llm.simhash import near_duplicates, near_links
from tests.llm.corpus import documents, mixed_texts


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, near):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and near(a, b):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {n: find(n) for n in nodes}


def test_groups_equal_brute_force(spark):
    texts = mixed_texts()
    found = near_duplicates(documents(spark, texts)).collect()
    prints = {i: plain_simhash(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fp & (2**64 - 1) for r in found} == prints
    expected = roots(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in found} == expected


def test_empty_table(spark):
    assert near_duplicates(documents(spark, ["x"]).where("doc_id < 0")).count() == 0


def test_links_reach_every_near_pair_in_crowded_buckets(spark):
    """Made-up fingerprints: a dense cluster round one value, chains, and far ones."""
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    prints = {centre} | {centre ^ (1 << b) for b in range(0, 64, 2)} | {centre ^ (7 << b) for b in range(40)}
    prints |= {rng.getrandbits(64) for _ in range(200)}
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    for distance in (1, 2, 3):
        links = near_links(spark.createDataFrame([(p,) for p in signed], "fp long"), distance)
        found = {r.node: r.root for r in connected_components(links).collect()}
        expected = roots(signed, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= distance)
        assert {p: found.get(p, p) for p in signed} == expected
