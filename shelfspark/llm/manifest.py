"""Merkle manifest of a dataset: one digest that vouches for every row.

Rows are the leaves of a tree for each group (such as a source); the trees' roots
are the leaves of one more tree. Sixteen consecutive nodes have one parent, so any
aligned block of 4096 leaves is a subtree that a task can build alone:

1. Upwards, each block of nodes becomes its root, and these roots are the nodes of
   the next turn, until every tree has one node left.
2. Downwards, each block gets the siblings of all nodes above it. With them a task
   knows the whole proof of every leaf, without holding more than its own blocks.

To check a copy of the data, every leaf as it is there makes a new version of the
tree up to the root: only its ancestors are made anew, in its own block and above it,
and all else is shared. The new root is the manifest's only if the leaf is unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.tables import stored
from shelfspark.operators.ordering import global_index

WIDTH = 16
HEIGHT = 3
BLOCK = WIDTH**HEIGHT
#: Nodes that a task call takes on average: many small trees go together.
_NODES = 4 * BLOCK


def combined(*digests: str) -> str:
    """SHA-256 of the concatenated inputs, in lowercase hex."""
    return sha256("".join(digests).encode()).hexdigest()


class Node(NamedTuple):
    """A digest and the nodes below it. Nodes never change, so trees can share them."""

    digest: str
    children: tuple[Node, ...] = ()


def parent(children: Sequence[Node]) -> Node:
    return Node(combined(*[c.digest for c in children]), tuple(children))


def grown(leaves: Sequence[str], height: int) -> Node:
    """The tree of so many levels above the leaves."""
    nodes = [Node(leaf) for leaf in leaves]
    for _ in range(height):
        nodes = [parent(nodes[i : i + WIDTH]) for i in range(0, len(nodes), WIDTH)]
    return nodes[0]


def with_leaf(root: Node, height: int, place: int, leaf: str) -> Node:
    """A version of the tree with another leaf. It copies that leaf's ancestors
    and shares all other nodes."""
    if not height:
        return Node(leaf)
    at, rest = divmod(place, WIDTH ** (height - 1))
    return parent((*root.children[:at], with_leaf(root.children[at], height - 1, rest, leaf), *root.children[at + 1 :]))


def raised(version: Node, above: Sequence[tuple[Sequence[Node], Sequence[Node]]]) -> Node:
    """The version of a whole tree, given that of a subtree and the nodes that stand
    before and after it and each of its ancestors."""
    for before, after in above:
        version = parent((*before, version, *after))
    return version


def _nodes(digests: str) -> tuple[Node, ...]:
    return tuple(Node(digests[i : i + 64]) for i in range(0, len(digests), 64))


def siblings(root: Node, height: int, place: int) -> list[tuple[str, str]]:
    """What stands before and after the leaf and each of its ancestors among the
    children of one parent, from the leaf upwards."""
    found = []
    for level in range(height - 1, -1, -1):
        at, place = divmod(place, WIDTH**level)
        digests = [c.digest for c in root.children]
        found.append(("".join(digests[:at]), "".join(digests[at + 1 :])))
        root = root.children[at]
    return found[::-1]


def levels(leaves: int) -> int:
    """Levels above so many leaves until one node remains."""
    n = 0
    while leaves > 1:
        leaves, n = -(-leaves // WIDTH), n + 1
    return n


def _blocks(nodes: pa.Table) -> Iterator[tuple[int, int, int, pa.Table]]:
    """Tree, number, height and nodes in order of every block in a group."""
    nodes = nodes.append_column("block", pa.array([p // BLOCK for p in nodes["place"].to_pylist()], pa.int64()))
    nodes = nodes.sort_by([("tree", "ascending"), ("place", "ascending")])
    keys = list(zip(nodes["tree"].to_pylist(), nodes["block"].to_pylist(), strict=True))
    start = 0
    for end in range(1, len(keys) + 1):
        if end == len(keys) or keys[end] != keys[start]:
            yield *keys[start], min(HEIGHT, levels(nodes["size"][start].as_py())), nodes.slice(start, end - start)
            start = end


def _dealt(nodes: DataFrame, block: Column, groups: int) -> DataFrame:
    return nodes.withColumn("deal", F.pmod(F.xxhash64("tree", block), F.lit(groups)))


def _climb(nodes: DataFrame) -> list[tuple[DataFrame, int]]:
    """The nodes (tree, place, size, node) of every turn and in how many groups
    they are worked on. The last turn's are the roots."""

    def roots(group: pa.Table) -> pa.Table:
        found = [(tree, block, -(-part["size"][0].as_py() // BLOCK), grown(part["node"].to_pylist(), height).digest)
                 for tree, block, height, part in _blocks(group)]
        return pa.table(dict(zip(("tree", "place", "size", "node"), zip(*found, strict=True), strict=True)))

    turns = []
    while True:
        row = nodes.agg(F.count(F.lit(1)), F.max("size")).first()
        turns.append((nodes, 1 + row[0] // _NODES))
        if (row[1] or 0) <= 1:
            return turns
        dealt = _dealt(nodes.select("tree", "place", "size", "node"), F.expr(f"place div {BLOCK}"), turns[-1][1])
        nodes = stored(dealt.groupBy("deal").applyInArrow(roots, "tree long, place long, size long, node string"))


_PATH = "before array<string>, after array<string>"


def _paths(turns: list[tuple[DataFrame, int]], above: DataFrame) -> DataFrame:
    """The siblings of every node of the first turn and of all its ancestors.
    ``above`` has (tree, place, before, after) for the last turn's."""

    def handed(nodes: pa.Table, paths: pa.Table) -> pa.Table:
        over = {(p["tree"], p["place"]): (p["before"], p["after"]) for p in paths.to_pylist()}
        found = []
        for tree, block, height, part in _blocks(nodes):
            root = grown(part["node"].to_pylist(), height)
            before, after = over[tree, block]
            for place in part["place"].to_pylist():
                own = siblings(root, height, place % BLOCK)
                found.append((tree, place, [b for b, _ in own] + before, [a for _, a in own] + after))
        columns = list(zip(*found, strict=True)) or [()] * 4
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                         *(pa.array(c, pa.list_(pa.string())) for c in columns[2:])], ["tree", "place", "before", "after"])

    for nodes, groups in turns[-2::-1]:
        below = _dealt(nodes.select("tree", "place", "size", "node"), F.expr(f"place div {BLOCK}"), groups)
        above = stored(below.groupBy("deal").cogroup(_dealt(above, F.col("place"), groups).groupBy("deal"))
                       .applyInArrow(handed, f"tree long, place long, {_PATH}"))
    return above


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values: '-' for null, else the number of UTF-8 bytes, a colon
    and the value."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v), F.lit(":"), v)) for v in values]), 256)


def dataset_manifest(docs: DataFrame, claimed: Column | None = None, id_col: str = "doc_id", group_col: str = "source",
                     fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")) -> DataFrame:
    """One row per input row: the id, ``leaf``, ``subroot`` (of its group's tree),
    ``root``, ``proof_sha256`` (over all siblings from the leaf up to the root),
    ``folded_root`` and ``verified``.

    A leaf is the digest of the row's ``fields``; within a group leaves stand in
    order of id, nulls first, and then of their digests, so rows that are equal
    are interchangeable. Groups stand in order of their name, null first.
    ``claimed`` is the leaf that a copy of the data has for the row, null where it
    is the same; ``folded_root`` is the root worked out from the row's leaf there, and
    ``verified`` says whether that is the manifest's. An empty table gives none. Other columns are ignored.
    """
    leaves = stored(docs.select(
        F.col(id_col).alias("id"), F.col(group_col).cast("string").alias("name"),
        row_digest(*[F.col(c) for c in fields]).alias("node"), (F.lit(None).cast("string") if claimed is None else claimed).alias("claimed")))
    indexed = global_index(leaves, [F.col(c).asc_nulls_first() for c in ("name", "id", "node", "claimed")], "at")
    # A tree is named by the position of its first leaf.
    trees = stored(indexed.groupBy("name").agg(F.min("at").alias("tree"), F.count(F.lit(1)).alias("size")))
    nodes = stored(indexed.alias("i").join(trees.alias("t"), F.col("i.name").eqNullSafe(F.col("t.name")))
                   .select("tree", (F.col("at") - F.col("tree")).alias("place"), "size", "node", "id", "claimed"))
    below = _climb(nodes)
    subroots = below[-1][0].select(F.col("tree").alias("own"), F.col("node"))
    count = subroots.count()
    top = stored(global_index(subroots, [F.col("own")], "at").select(
        F.lit(0).cast("long").alias("tree"), (F.col("at") - 1).alias("place"), F.lit(count).cast("long").alias("size"), "node", "own"))
    over = _climb(top)
    root = over[-1][0].first()
    start = over[-1][0].select("tree", "place", *[F.array().cast("array<string>").alias(c) for c in ("before", "after")])
    tops = _paths(over, start).join(top.select("place", "own", F.col("node").alias("subroot")), "place")
    above = stored(tops.select(F.col("own").alias("tree"), F.lit(0).cast("long").alias("place"), "before", "after", "subroot"))
    if len(below) > 2:
        paths = _paths(below[1:], above.drop("subroot"))
        above = paths.join(above.select("tree", "subroot"), "tree")
    root = root["node"] if root else ""

    def proven(nodes: pa.Table, paths: pa.Table) -> pa.Table:
        over = {(p["tree"], p["place"]): p for p in paths.to_pylist()}
        found = []
        for tree, block, height, part in _blocks(nodes):
            own_root = grown(part["node"].to_pylist(), height)
            path = over[tree, block]
            beside = list(zip(path["before"], path["after"], strict=True))
            above, shared = "".join(x for pair in beside for x in pair), [(_nodes(b), _nodes(a)) for b, a in beside]
            for row in part.select(["id", "place", "node", "claimed"]).to_pylist():
                place = row["place"] % BLOCK
                folded = raised(with_leaf(own_root, height, place, row["claimed"] or row["node"]), shared).digest
                own = "".join(x for pair in siblings(own_root, height, place) for x in pair)
                found.append((row["id"], row["node"], path["subroot"], root, combined(own, above), folded, folded == root))
        columns = list(zip(*found, strict=True)) or [()] * 7
        return pa.table([pa.array(columns[0], nodes["id"].type), *(pa.array(c, pa.string()) for c in columns[1:6]), pa.array(columns[6], pa.bool_())],
                        ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    groups = below[0][1]
    kind = nodes.schema["id"].dataType.simpleString()
    return (_dealt(nodes, F.expr(f"place div {BLOCK}"), groups).groupBy("deal")
            .cogroup(_dealt(above, F.col("place"), groups).groupBy("deal"))
            .applyInArrow(proven, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
            .withColumnRenamed("id", id_col))
