import random

from shelfspark.llm.near_duplicates import near_duplicates, pruning_bounds


def _set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(rows):
    """Brute force over all pairs."""
    sets = {i: _set(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def _made_up_texts():
    """Random words, made up for the test: bases with lightly edited copies."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows, next_id = [], 100
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(20, 300))]
        for _ in range(rng.choice([1, 2, 8, 30])):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 40)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((next_id, " ".join(copy)))
            next_id += 1
    rng.shuffle(rows)
    return rows


def test_components_match_brute_force(table):
    rows = _made_up_texts() + [(1, None), (2, ""), (3, " \n"), (4, "Two words"), (5, "two  WORDS"), (6, "other two")]
    got = {r.doc_id: r for r in near_duplicates(table(rows, "doc_id long, text string")).collect()}
    want = _components(rows)
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_odd_tables(table):
    schema = "doc_id long, text string, id long, component string"
    assert near_duplicates(table([], schema)).count() == 0
    rows = [(7, "a b c d e f", 1, "x"), (7, "a b c d e f", 1, "x"), (None, "a b c d e f", 2, "y"), (8, "é" * 30000, None, None)]
    got = sorted(near_duplicates(table(rows, schema)).collect(), key=str)
    assert [(r.doc_id, r.kept) for r in got if r.doc_id == 7] == [(7, True), (7, True)]
    assert len(got) == 4


def test_pruning_bounds_grow_with_evidence():
    bounds = pruning_bounds(112, 0.75, 1e-4)
    assert [n for n, _ in bounds] == [16, 32, 48, 64, 80, 96, 112]
    shares = [m / n for n, m in bounds]
    assert shares == sorted(shares) and shares[-1] < 0.75
