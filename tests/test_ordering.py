"""Distributed positions and chains against a plain window, on skewed
invented rows (one group holds most rows; null group values included)."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfspark.operators.ordering import chain_next, positions


def _rows(spark):
    data = [("hot" if i % 10 else ("cold" if i % 20 else None), i % 7, f"k{i:05d}") for i in range(3000)]
    return spark.createDataFrame(data, "g string, v int, k string").repartition(6)


def test_positions_match_window(spark):
    df = _rows(spark)
    got = positions(df, [F.col("v").desc(), F.col("k").asc()], partition_by=["g"])
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("k").asc())
    want = df.withColumn("position", F.row_number().over(w))
    assert got.select("g", "v", "k", "position").exceptAll(want).count() == 0
    assert got.count() == want.count()


def test_global_positions_are_consecutive(spark):
    df = _rows(spark)
    got = sorted(r.position for r in positions(df, [F.col("k").asc()]).collect())
    assert got == list(range(1, 3001))


def test_chain_next_links_consecutive_rows(spark):
    df = _rows(spark)
    links = chain_next(df, ["g"], [F.col("v").asc(), F.col("k").asc()], ["k"])
    w = Window.partitionBy("g").orderBy(F.col("v").asc(), F.col("k").asc())
    want = (df.select("g", F.row_number().over(w).cast("int").alias("seq"), F.col("k").alias("from_k"),
                      F.lead("k").over(w).alias("to_k"))
            .where(F.col("to_k").isNotNull()))
    assert links.count() == 3000 - 3
    assert links.select("g", "seq", "from_k", "to_k").exceptAll(want).count() == 0
