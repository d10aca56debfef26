import math
import random

from shelfspark.llm.nearest import integer_vectors, top_k

SCHEMA = "vec_id long, embedding array<float>"


def _by_hand(rows, k, query):
    usable = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    out = {}
    for q, v in usable.items():
        if query(q):
            scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i) for i, w in usable.items() if i != q and len(w) == len(v))
            out |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(scores[:k])}
    return out


def test_results_match_brute_force(table):
    rng = random.Random(6)
    rows = [(i, [rng.choice((-1.5, -0.5, 0.25, 1.0)) for _ in range(4)]) for i in range(700)]  # many ties
    rows += [(1000, None), (1001, [1.0, None, 0.0, 0.0]), (1002, [float("nan")] * 4), (1003, [float("inf")] * 4), (1004, []),
             (1010, [0.5, 0.5]), (1020, [1.0, 0.0]), (1005, [3e6, 0.1, 0.1, -2e6])]
    vectors = integer_vectors(table(rows, SCHEMA), "vec_id", "embedding")
    got = top_k(vectors.where("id % 10 = 0"), vectors, 10).collect()
    assert {(r.query_id, r["rank"]): (r.id, r.score) for r in got} == _by_hand(rows, 10, lambda i: i % 10 == 0)


def test_few_and_no_candidates(table):
    vectors = integer_vectors(table([(0, [1.0]), (1, [-2.0]), (2, [0.5])], SCHEMA), "vec_id", "embedding")
    got = top_k(vectors, vectors, 10).collect()
    assert len(got) == 6
    assert top_k(vectors.limit(0), vectors, 3).count() == 0 and top_k(vectors, vectors.limit(0), 3).count() == 0
