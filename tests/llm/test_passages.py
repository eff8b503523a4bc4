import random

from telcoflow.llm.passages import GAP_COST, _common, _first_places, chains, shared_passages
from tests.llm.corpus import documents, mixed_texts, sentence


def test_planted_passages_are_found_and_clean_texts_left_alone(spark):
    """Made-up passages of 60 to 150 words in several documents, some with every 12th word changed."""
    rng = random.Random(6)
    texts, planted = [t for t in mixed_texts() if t and len(t) < 200], {}
    clean = len(texts)
    for k in range(12):
        passage = sentence(rng, rng.randint(60, 150)).split()
        for copy in range(4):
            words = list(passage)
            if copy > 1:
                words[5::12] = [f"changed{copy}"] * len(words[5::12])
            before = sentence(rng, rng.randint(0, 80)).split()
            planted[len(texts)] = (k, len(before), len(before) + len(words))
            texts.append(" ".join(before + words) + " " + sentence(rng, rng.randint(0, 80)))
    found = {}
    for r in shared_passages(documents(spark, texts)).collect():
        assert r.doc_id >= clean and planted[r.doc_id][0] == planted[r.source_id][0] and r.source_id < r.doc_id
        assert r.similarity >= 0.8
        found.setdefault(r.doc_id, []).append((r.start, r.end))
    for doc_id, (k, start, end) in planted.items():
        if (doc_id - clean) % 4:
            low, high = min(found[doc_id])[0], max(found[doc_id])[1]
            assert abs(low - start) <= 17 and abs(high - end) <= 17
    assert not any((doc_id - clean) % 4 == 0 for doc_id in found)


def test_empty_table(spark):
    assert shared_passages(documents(spark, ["x"]).where("doc_id < 0")).count() == 0


def test_best_chain_equals_brute_force():
    rng = random.Random(8)
    for _ in range(100):
        matches = sorted({(rng.randrange(80), rng.randrange(80), rng.randint(5, 12)) for _ in range(12)})
        scores = []
        for i, (p, s, n) in enumerate(matches):
            gains = [scores[j] - GAP_COST * (p - q - m + s - t - m) for j, (q, t, m) in enumerate(matches[:i]) if q + m <= p and t + m <= s]
            scores.append(n + max([0.0, *gains]))

        def value(chain):
            gaps = sum(b[0] - a[0] - a[2] + b[1] - a[1] - a[2] for a, b in zip(chain, chain[1:]))
            return sum(m[2] for m in chain) - GAP_COST * gaps

        found = chains(matches)
        assert abs(value(found[0]) - max(scores)) < 1e-9
        assert sorted(m for chain in found for m in chain) == matches


def test_passage_whose_parts_have_earlier_owners(spark):
    """Made-up sentences of 30 words that stand alone first and together in two later documents."""
    rng = random.Random(9)
    one, two = sentence(rng, 30), sentence(rng, 30)
    joint = " ".join(one.split()[-12:] + two.split()[:12])
    found = shared_passages(documents(spark, [one, two, joint, f"{one} {two}", f"{one} {two}"])).collect()
    assert {(r.doc_id, r.source_id, r.start, r.end) for r in found} == {(4, 3, 0, 60)}


def test_every_copy_within_a_document_is_found(spark):
    rng = random.Random(10)
    passage = sentence(rng, 60)
    later = " ".join([sentence(rng, 100), passage, sentence(rng, 740), passage, sentence(rng, 20)])
    found = shared_passages(documents(spark, [passage, later])).collect()
    assert sorted((r.doc_id, r.start, r.end) for r in found) == [(1, 100, 160), (1, 900, 960)]


def test_short_passages_with_words_changed_at_random(spark):
    """Made-up passages of 50 to 80 words, each copied with 10 to 18% of its words changed."""
    rng = random.Random(11)
    texts = []
    for k in range(200):
        words = sentence(rng, rng.randint(50, 80)).split()
        texts.append(" ".join(words))
        for i in rng.sample(range(1, len(words) - 1), round(len(words) * rng.uniform(0.1, 0.18))):
            words[i] = f"changed{k}x{i}"
        texts.append(" ".join(words))
    found = {(r.doc_id, r.source_id) for r in shared_passages(documents(spark, texts)).collect()}
    assert found <= {(i + 1, i) for i in range(0, 400, 2)} and len(found) >= 170


def test_first_places_of_shared_seeds(spark):
    """Found by Spark alone, with one sort by a single column, and only the seeds' own columns are shuffled."""
    rows = [(3, 50, 0), (1, 50, 9), (1, 50, 7), (2, 60, 1), (2, 60, 4), (4, 70, 2)]
    found = _first_places(spark.createDataFrame(rows, "doc_id long, seed long, place long"))
    plan = found._jdf.queryExecution().explainString(found._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))
    steps = [line.strip(" +-:") for line in plan.splitlines()]
    assert "MapInArrow" not in plan
    assert [s.count(" ASC ") for s in steps if s.startswith("Sort ")] == [1]
    assert "struct" not in "".join(steps[next(i for i, s in enumerate(steps) if s.startswith("Exchange")) :])
    assert {tuple(r) for r in found.collect()} == {(3, 1, 0, 7, 50), (1, 1, 9, 7, 50), (1, 1, 7, 7, 50)}


def test_common_words_equal_plain_dynamic_programming():
    rng = random.Random(12)
    for _ in range(200):
        a, b = ([rng.choice("abcde").encode() for _ in range(rng.randint(0, 80))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            corner = 0
            for j, y in enumerate(b, 1):
                corner, row[j] = row[j], corner + 1 if x == y else max(row[j], row[j - 1])
        assert _common(a, b) == row[-1]
