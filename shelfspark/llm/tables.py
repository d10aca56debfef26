"""Small Spark helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.session import checkpoint_root

_FILTER_BITS = 26
_BATCH_BYTES = 1 << 22


#: What this worker process keeps from task to task, by name.
KEPT: dict[str, object] = {}


def by_size(batches: Iterator[pa.RecordBatch], text: int, keep: str | None = None) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about 4 MB of text in column ``text``, or one
    longer text, so that what a task holds doesn't depend on the rows' size.
    Frees what the worker has kept for other work than ``keep``."""
    for name in [k for k in KEPT if k != keep]:
        del KEPT[name]
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + _BATCH_BYTES, side="right")))
            yield batch.slice(start, end - start)
            start = end


def stored(df: DataFrame) -> DataFrame:
    """Compute the rows once into the shared checkpoint folder and go on from
    there: later steps neither repeat the work nor depend on one executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """A new folder in the shared checkpoint folder, removed at the end. For data as
    large as the texts, which Parquet keeps smaller than a checkpoint does."""
    folder = f"{checkpoint_root(spark)}/scratch-{uuid4().hex}"
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def spilled(df: DataFrame, folder: str) -> DataFrame:
    """The rows written as compressed Parquet to a new folder, and read from there."""
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """The rows with a key of their own in column ``name``. They are written once,
    compressed, to a new folder in the shared checkpoint folder: numbers made anew
    on each reading could differ. Low bits differ between partitions too, as
    ``KeyFilter`` needs."""
    folder = f"{checkpoint_root(docs.sparkSession)}/numbered-{uuid4().hex}"
    spread = (F.spark_partition_id().cast("long") * 0x9E3779B1).bitwiseAND(F.lit((1 << 33) - 1))
    docs.withColumn(name, F.monotonically_increasing_id().bitwiseXOR(spread)).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def small_batches(spark: SparkSession) -> None:
    """Spark sends rows to Python by the ten thousand, which is a lot of memory
    for long texts. Where the session still has that setting, lower it."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting) == "10000":
        spark.conf.set(setting, "1000")


def corpus_table(spark: SparkSession, path: str) -> DataFrame:
    """A table of texts, to be worked on in small batches."""
    small_batches(spark)
    return spark.read.parquet(path)


class KeyFilter:
    """A fixed-size bitmap of 64-bit keys for dropping rows before a join.

    It holds 2**26 bits (8 MiB) whatever the number of keys, so it can go to
    every task. A key that was added is always found; others pass with a
    chance of about keys / 2**26, and the join that follows removes them.
    """

    def __init__(self, keys: DataFrame, key: str):
        place = F.col(key).bitwiseAND(F.lit((1 << _FILTER_BITS) - 1))
        words = (
            keys.where(F.col(key).isNotNull())
            .groupBy(F.shiftright(place, 6).alias("word"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(`{key}` & 63 as int))")).alias("bits"))
            .toArrow()  # at most 2**20 rows
        )
        self.bits = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
        self.bits[words["word"].to_numpy()] = words["bits"].to_numpy()

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        place = keys.astype(np.uint64) & np.uint64((1 << _FILTER_BITS) - 1)
        words = self.bits.view(np.uint64)[(place >> np.uint64(6)).astype(np.int64)]
        return ((words >> (place & np.uint64(63))) & np.uint64(1)).astype(bool)


def connected(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every end of an edge; a component is named by its
    smallest node.

    Every node points to its smallest neighbour if that is smaller, and pointers
    are followed to their end. Edges are then drawn between these ends, and the
    next round goes on with the few that still join different ones, until none
    does. So long chains take few rounds and a hub's edges are read once.
    """
    edges = stored(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).distinct())
    labels = None
    while True:
        both = edges.union(edges.select("b", "a"))
        ends = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("end")))
        while True:
            following = ends.select(F.col("node").alias("end"), F.col("end").alias("next"))
            moved = stored(ends.join(following, "end").select("node", F.col("next").alias("end"), (F.col("next") < F.col("end")).alias("moved")))
            ends = moved.select("node", "end")
            if moved.where("moved").isEmpty():
                break
        if labels is None:
            labels = ends.withColumnRenamed("end", "component")
        else:
            further = ends.select(F.col("node").alias("component"), F.col("end").alias("further"))
            labels = stored(labels.join(further, "component", "left")
                            .select("node", F.coalesce("further", "component").alias("component")))
        left, right = (ends.select(F.col("node").alias(x), F.col("end").alias(f"end_{x}")) for x in ("a", "b"))
        edges = stored(edges.join(left, "a").join(right, "b").where("end_a <> end_b")
                       .select(F.col("end_a").alias("a"), F.col("end_b").alias("b")).distinct())
        if edges.isEmpty():
            return labels


def without(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not among ``ids``; a null id stays.

    The ids are counted first: up to a million (8 MB) go to every task, so the
    documents need no shuffle; more are joined by shuffling both sides.
    """
    ids = stored(ids.select(id_col).distinct())
    return docs.join(F.broadcast(ids) if ids.count() <= 1_000_000 else ids, id_col, "left_anti").select(
        *[F.col(f"`{c}`") for c in docs.columns])
