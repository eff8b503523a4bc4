import numpy as np

from telcoflow.llm import embeddings
from telcoflow.llm.embeddings import near_vectors
from tests.llm.test_simhash import roots

SCHEMA = "vec_id long, embedding array<float>, label int, copies string, cell string"
ODD = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [1.0] * 3, [3e38] * 16, [1e-38] * 16]


def table(spark, vectors, labels):
    return spark.createDataFrame([(i, v, k, "x", "y") for i, (v, k) in enumerate(zip(vectors, labels))], SCHEMA)


def made_up_vectors(rng):
    """Far vectors, near copies, one crowded group and exact copies, in three labels; some rows lack a label."""
    far = rng.standard_normal((120, 16))
    near = far[:60] + 0.03 * rng.standard_normal((60, 16))
    crowd = far[0] + 0.05 * rng.standard_normal((150, 16))
    whole = np.concatenate([far, near, crowd, far[:20], far[:20]]).astype(np.float32)
    labels = [[0, 1, 2, None][int(k)] for k in rng.choice(4, len(whole), p=[0.6, 0.2, 0.15, 0.05])]
    return whole.tolist() + ODD * 2, labels + [0] * len(ODD) * 2


def cosines(vectors, labels):
    usable = [bool(v) and None not in v and bool(np.isfinite(v).all()) and any(v) for v in vectors]
    units = [np.array(v, np.float64) / np.linalg.norm(np.array(v, np.float64)) if ok else None for v, ok in zip(vectors, usable)]

    def cosine(a, b):
        if labels[a] is None or labels[a] != labels[b] or not usable[a] or not usable[b] or len(vectors[a]) != len(vectors[b]):
            return -1.0
        return float(units[a] @ units[b])

    return cosine


def test_links_and_groups_against_brute_force(spark, monkeypatch):
    vectors, labels = made_up_vectors(np.random.default_rng(5))
    cosine, ids = cosines(vectors, labels), range(len(vectors))
    links = {a: sum(a != b and cosine(a, b) >= 0.98 for b in ids) for a in ids}
    groups = roots(ids, lambda a, b: cosine(a, b) >= 0.98)
    for block_rows in (2048, 20):
        monkeypatch.setattr(embeddings, "BLOCK_ROWS", block_rows)
        found = {r.vec_id: r for r in near_vectors(table(spark, vectors, labels)).collect()}
        assert sorted(found) == list(ids)
        assert all(found[a].n_links <= links[a] for a in ids)
        assert sum(r.n_links for r in found.values()) >= 0.98 * sum(links.values())
        assert sum(found[a].component_id == groups[a] for a in ids) >= 0.99 * len(ids)
        assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_empty_table(spark):
    assert near_vectors(table(spark, [[1.0]], [1]).where("vec_id < 0")).count() == 0
