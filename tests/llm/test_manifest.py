import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from shelfspark.llm import manifest
from shelfspark.llm.manifest import dataset_manifest, grown, row_digest, siblings, with_leaf

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree int"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def fold(nodes, at=None):
    """Root of the whole tree, built level by level, and the siblings of one node."""
    beside = ""
    while len(nodes) > 1:
        if at is not None:
            run = at // 16 * 16
            beside += "".join(nodes[run:at] + nodes[at + 1 : run + 16])
            at //= 16
        nodes = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], beside


def expected(rows, changed):
    """All trees at once, and once more for every changed row."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [leaf(r) for r in sorted(groups[s], key=lambda r: (r[0] is not None, r[0], leaf(r)))] for s in names}
    subroots = [fold(leaves[s])[0] for s in names]
    root, found = fold(subroots)[0], []
    for i, name in enumerate(names):
        above = fold(subroots, i)[1]
        for at, own in enumerate(leaves[name]):
            folded = root
            if own in changed:
                new = fold([*leaves[name][:at], changed[own], *leaves[name][at + 1 :]])[0]
                folded = fold([*subroots[:i], new, *subroots[i + 1 :]])[0]
            found.append((own, subroots[i], root, digest(fold(leaves[name], at)[1] + above), folded, folded == root))
    return sorted(found)


def test_equals_building_every_tree_whole(table):
    rows = [(i, "big", "en", i % 7, f"Text {i}", "x", 1) for i in range(5000)]
    rows += [(9000 + i, f"source {i}", None, None, "One" if i % 3 else None, None, None) for i in range(40)]
    rows += [(7, None, "de", 2, "É", None, 1), (7, None, "de", 2, "É", None, 1), (None, None, "de", 2, "", None, 1), (1, "", "de", 2, "", None, 1)]
    changed = {leaf(r): leaf((*r[:4], r[4].lower())) for r in rows if r[0] and r[0] % 500 == 3 and r[4]}
    claimed = F.when(F.col("doc_id") % 500 == 3, row_digest(*[F.lower("text") if c == "text" else F.col(c) for c in FIELDS]))
    got = dataset_manifest(table(rows, SCHEMA).repartition(3), claimed)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(tuple(r)[1:] for r in got.collect()) == expected(rows, changed)


def test_single_row_and_empty_table(table):
    row = (1, "a", None, None, None, None, None)
    got = dataset_manifest(table([row], SCHEMA)).first()
    assert tuple(got) == (1, leaf(row), leaf(row), leaf(row), digest(""), leaf(row), True)
    assert dataset_manifest(table([], SCHEMA)).count() == 0


def test_versions_share_all_but_the_ancestors():
    leaves = [digest(str(i)) for i in range(300)]
    tree = grown(leaves, 3)
    new = with_leaf(tree, 3, 77, "new")
    assert new.digest == grown([*leaves[:77], "new", *leaves[78:]], 3).digest and tree.digest == grown(leaves, 3).digest
    assert all(a is b for i, (a, b) in enumerate(zip(tree.children, new.children, strict=True)) if i != 0)
    assert all(a is b for i, (a, b) in enumerate(zip(tree.children[0].children, new.children[0].children, strict=True)) if i != 4)
    folded = "new"
    for before, after in siblings(tree, 3, 77):
        folded = digest(before + folded + after)
    assert folded == new.digest


def test_unchanged_rows_are_checked_too(table, monkeypatch):
    """Siblings damaged on purpose for the test: no row's leaf leads to the root any more."""
    paths = manifest._paths
    damaged = [F.transform(c, lambda digests: F.translate(digests, "0123456789", "1234567890")).alias(c) for c in ("before", "after")]
    monkeypatch.setattr(manifest, "_paths", lambda *given: paths(*given).select("tree", "place", *damaged))
    rows = [(i, f"source {i % 2}", "en", 1, f"Text {i}", None, None) for i in range(40)]
    got = dataset_manifest(table(rows, SCHEMA)).collect()
    assert len(got) == 40 and not any(r.verified or r.folded_root == r.root for r in got)
