"""Reproducible shuffle into shards by a permutation of row numbers.

Rows get dense global numbers in a stated order. A Feistel network permutes the
numbers 0 to n - 1, and a row's place p in that permutation is its shard
(p mod shards) and slot (p div shards): both can be computed from the row number
alone, and no two shards differ by more than one row. Only DataFrame functions
are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.ordering import global_index

ROUNDS = 8


def sides(n: int) -> tuple[int, int]:
    """Two near-equal factors whose product is n or barely more."""
    root = max(1, isqrt(n))
    return min(((a, -(-n // a)) for a in range(root, root + 1000)), key=lambda s: (s[0] * s[1], s[0]))


def permuted(number: Column, n: int, seed: int = 1) -> Column:
    """The place of ``number`` (0 to n - 1) in a permutation of 0 to n - 1.

    The network permutes pairs (number div b, number mod b) of a grid of a times
    b cells. A cell beyond n - 1 is walked on from until one inside comes up;
    there are only a * b - n such cells, so a walk takes no more steps than that.
    """
    a, b = sides(n)

    def once(x: Column) -> Column:
        def swap(half: Column, i: Column) -> Column:
            size = F.when(i % 2 == 0, F.lit(a)).otherwise(F.lit(b))
            moved = half["left"] + F.pmod(F.xxhash64(half["right"], i, F.lit(seed)), size)
            return F.struct(half["right"].alias("left"), F.pmod(moved, size).alias("right"))

        right = x % F.lit(b)
        start = F.struct(F.call_function("div", x, F.lit(b)).alias("left"), right.cast("long").alias("right"))
        return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), start, swap,
                           lambda half: half["left"] * F.lit(b) + half["right"])

    first = once(number)
    outside = a * b - n
    if not outside:
        return first
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(outside)), first,
                       lambda x, _: F.when(x >= n, once(x)).otherwise(x))
    return F.when(first >= n, walk).otherwise(first)


def shuffled_shards(df: DataFrame, order: Sequence[str], shards: int = 16, seed: int = 1) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (from 0, without gaps).

    ``order`` names columns that put the rows in a total order, nulls first;
    rows equal in all of them are interchangeable. An empty table stays empty.
    The same rows, order, shard count and seed give the same places whatever the
    partitioning.
    """
    numbered = global_index(df, [F.col(c).asc_nulls_first() for c in order], "_row")
    n = numbered.count()
    place = permuted(F.col("_row") - 1, max(n, 1), seed)
    return (
        numbered.withColumn("_place", place)
        .withColumn("shard", (F.col("_place") % shards).cast("int"))
        .withColumn("slot", F.expr(f"_place div {int(shards)}"))
        .drop("_row", "_place")
    )
