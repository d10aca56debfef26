"""Alias graph jobs against brute-force Python on invented alias rows."""

from shelfspark.operators.aliases import (
    alias_components,
    alias_conflicts,
    alias_coverage,
    fuzzy_alias_suggestions,
    resolve_locations,
)

ALIASES = [("a1", "k1"), ("a2", "k1"), ("a2", "k2"), ("a3", "k2"), ("a3", "k3"), ("b1", "k4"), ("b1", "k4"),
           ("c1", "k5"), ("c2", "k6"), ("c2", "k5"), ("  a1", "k7")]


def _components(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for s, k in rows:
        parent[find(("s", s))] = find(("k", k))
    groups = {}
    for s, k in rows:
        groups.setdefault(find(("k", k)), set()).update({("s", s), ("k", k)})
    out = {}
    for members in groups.values():
        keys = sorted(m[1] for m in members if m[0] == "k")
        spellings = [m for m in members if m[0] == "s"]
        for k in keys:
            out[k] = (keys[0], len(keys), len(spellings))
    return out


def test_components_match_union_find(spark):
    df = spark.createDataFrame(ALIASES, "location string, location_key string")
    got = {r.location_key: (r.component, r.component_keys, r.component_spellings)
           for r in alias_components(df).collect()}
    assert got == _components(ALIASES)


def test_long_chain_and_a_busy_spelling(spark):
    """A chain of 200 spellings each linking two keys, with keys numbered
    against the chain order so labels must travel the whole length, plus one
    spelling shared by 50 keys."""
    rows = [(f"s{i:03d}", f"k{999 - i:03d}") for i in range(200)]
    rows += [(f"s{i:03d}", f"k{998 - i:03d}") for i in range(200)]
    rows += [("busy", f"b{i:02d}") for i in range(50)] + [(None, "lonely"), ("orphan", None)]
    df = spark.createDataFrame(rows, "location string, location_key string")
    got = {r.location_key: (r.component, r.component_keys, r.component_spellings)
           for r in alias_components(df).collect()}
    expected = _components([(s, k) for s, k in rows if s is not None and k is not None])
    expected["lonely"] = ("lonely", 1, 0)
    assert got == expected


def test_conflicts_and_resolution(spark):
    aliases = spark.createDataFrame(ALIASES, "location string, location_key string")
    conflicts = {r.location: (r.n_keys, r.keys, r.n_rows) for r in alias_conflicts(aliases).collect()}
    assert conflicts == {"a2": (2, "k1; k2", 2), "a3": (2, "k2; k3", 2), "c2": (2, "k5; k6", 2)}
    facts = spark.createDataFrame([("a1",), ("a2",), ("b1",), (None,), ("A1",), ("b1",)], "location string")
    got = sorted((r.location or "", r.location_key or "") for r in resolve_locations(facts, aliases).collect())
    assert got == [("", ""), ("A1", ""), ("a1", "k1"), ("a2", ""), ("b1", "k4"), ("b1", "k4")]


def test_fuzzy_suggestions(spark):
    registry = spark.createDataFrame([("k1", "Oak School", "AA"), ("k2", "Elm", "BB"), ("k3", "Elm", "BB")],
                                     "location_key string, location_name string, partner string")
    aliases = spark.createDataFrame([("AA: Oak School", "k1")], "location string, location_key string")
    facts = spark.createDataFrame([("AA:oak  school", 5), ("AA: Oak School", 1), ("BB: ELM", 2), ("Nowhere", 9)],
                                  "location string, books_distributed bigint")
    got = {r.location: (r.location_key, r.n_candidates, r.books_distributed)
           for r in fuzzy_alias_suggestions(registry, aliases, facts).collect()}
    assert got == {"AA:oak  school": ("k1", 1, 5), "BB: ELM": (None, 2, 2)}


def test_alias_coverage_counts(spark):
    aliases = spark.createDataFrame([("AA: Oak", "k1"), ("Twin", "k1"), ("Twin", "k2")],
                                    "location string, location_key string")
    dis = spark.createDataFrame([("AA", "AA: Oak", 10), ("AA", "Twin", 5), ("AA", None, 1), ("ALL", "TOTAL", 16),
                                 (None, "AA: Oak", None)],
                                "partner string, location string, books_distributed bigint")
    logs = spark.createDataFrame([("AA", "AA: Oak"), ("AA", "aa: oak")], "partner string, location string")
    got = {(r.table_name, r.partner): (r.n_rows, r.n_resolved, r.books, r.books_resolved, r.pct_rows_resolved)
           for r in alias_coverage(aliases, {"dissemination": dis, "reading_logs": logs}).collect()}
    assert got == {("dissemination", "AA"): (3, 1, 16, 10, 33.3), ("dissemination", None): (1, 1, 0, 0, 100.0),
                   ("reading_logs", "AA"): (2, 1, None, None, 50.0)}
