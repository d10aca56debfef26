import random

from shelfspark.llm.tables import KeyFilter, connected, without


def test_connected_finds_smallest_nodes(table):
    rng = random.Random(5)
    chain = [(i + 1, i) for i in range(100, 160)]
    hub = [(500, i) for i in range(501, 560)]
    loose = [(a, b) for a, b in ((rng.randint(1000, 1100), rng.randint(1000, 1100)) for _ in range(60)) if a != b]
    edges = chain + hub + loose
    parent = {x: x for e in edges for x in e}
    for _ in parent:
        for a, b in edges:
            parent[a] = parent[b] = min(parent[a], parent[b])
    got = {r.node: r.component for r in connected(table(edges, "a long, b long")).collect()}
    assert got == parent
    assert connected(table([], "a long, b long")).count() == 0


def test_key_filter_finds_every_key(table):
    import numpy as np

    keys = np.array([0, 1, -1, 63, 64, 2**62, -(2**63), 12345678901], np.int64)
    found = KeyFilter(table([(int(k),) for k in keys] + [(None,)], "key long"), "key")
    assert found(keys).all()
    assert found(np.arange(10**6, 2 * 10**6)).sum() < 10


def test_without_drops_ids_and_keeps_nulls(table):
    docs = table([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "doc_id long, text string")
    got = without(docs, table([(2, "x"), (None, "y")], "doc_id long, text string"))
    assert sorted(r.text for r in got.collect()) == ["a", "d"]
