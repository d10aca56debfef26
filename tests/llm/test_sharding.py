from math import isqrt

import pytest
from pyspark.sql import functions as F

from shelfspark.llm.sharding import permuted, shuffled_shards, sides


@pytest.mark.parametrize("n", [1, 2, 7, 97, 1009, 4096])
def test_permutation_reaches_every_place_once(spark, n):
    places = [r[0] for r in spark.range(n).select(permuted(F.col("id"), n)).collect()]
    assert sorted(places) == list(range(n))
    assert n < 50 or places != sorted(places)


def test_grid_is_barely_larger_than_needed():
    for n in (1, 10, 10**6 + 3, 10**10 + 19):
        a, b = sides(n)
        assert 0 <= a * b - n <= max(60, isqrt(n) // 100)


def test_shards_are_even_and_slots_gapless(spark, table):
    docs = spark.range(1003).select(F.col("id").alias("doc_id"), F.lit("x").alias("shard"))
    runs = []
    for parts in (1, 7):
        rows = shuffled_shards(docs.drop("shard").repartition(parts), ["doc_id"]).collect()
        slots = {}
        for r in rows:
            slots.setdefault(r.shard, []).append(r.slot)
        assert sorted(slots) == list(range(16))
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert {len(s) for s in slots.values()} == {62, 63}
        runs.append({r.doc_id: (r.shard, r.slot) for r in rows})
    assert runs[0] == runs[1]


def test_odd_tables(table):
    assert shuffled_shards(table([], "doc_id long"), ["doc_id"]).count() == 0
    got = shuffled_shards(table([(None, "a"), (1, None), (1, None)], "doc_id long, text string"), ["doc_id", "text"], 2)
    assert sorted((r.shard, r.slot) for r in got.collect()) == [(0, 0), (0, 1), (1, 0)]
