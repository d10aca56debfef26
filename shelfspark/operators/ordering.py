"""Distributed positions and chains over a total order.

A ``row_number()`` over an unpartitioned window (or a window partitioned by a
low-cardinality column such as the partner) moves every row of the group into
one task. These helpers number rows the way ``zipWithIndex`` does, but with
DataFrame operations only:

1. range-partition and sort by the order, so each task holds one contiguous
   slice of it;
2. tag rows with ``monotonically_increasing_id`` (task index and position in
   the task) and checkpoint them to the shared checkpoint folder, which
   freezes the ids and cuts the lineage;
3. count rows per task (one small row per task) and turn the counts into
   offsets with a window over that tiny table;
4. global position = task offset + position in the task.

The order must be total (include a unique key last), otherwise equal rows
could swap positions between runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.session import checkpoint_root

_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def global_index(df: DataFrame, order: Sequence[Column], name: str = "_gidx") -> DataFrame:
    """Add a 1-based position over the whole frame in the given total order."""
    spark = df.sparkSession
    checkpoint_root(spark)
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    tagged = tagged.withColumn("_task", F.shiftright("_mid", _ROW_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit(_ROW_MASK))
    )
    # One row per task: bounded by the number of partitions, never by data.
    offsets = (
        tagged.groupBy("_task")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_task", "_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), on="_task")
        .withColumn(name, F.col("_offset") + F.col("_pos") + F.lit(1))
        .drop("_mid", "_task", "_pos", "_offset")
    )


def positions(df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = (),
              name: str = "position") -> DataFrame:
    """1-based position of each row within its ``partition_by`` group, in the
    given order. Groups may be arbitrarily large or skewed: no group is ever
    gathered into one task."""
    keys = [F.col(c).asc_nulls_last() for c in partition_by]
    indexed = global_index(df, [*keys, *order], "_gidx")
    if not partition_by:
        return indexed.withColumnRenamed("_gidx", name)
    starts = indexed.groupBy(*partition_by).agg(F.min("_gidx").alias("_start")).alias("s")
    i = indexed.alias("i")
    cond = F.lit(True)
    for c in partition_by:
        cond = cond & F.col(f"i.{c}").eqNullSafe(F.col(f"s.{c}"))
    return i.join(starts, on=cond).select(
        *[F.col(f"i.{c}") for c in df.columns],
        (F.col("i._gidx") - F.col("s._start") + F.lit(1)).alias(name),
    )


def chain_next(df: DataFrame, partition_by: Sequence[str], order: Sequence[Column],
               carry: Sequence[str]) -> DataFrame:
    """Link each row to the next row of its group in the given order.

    Returns one row per link: the group columns, ``seq`` (1-based position of
    the link in its group), and for every column in ``carry`` a ``from_`` and
    a ``to_`` version. A group of n rows gives n - 1 links. The link is an
    equi-join on consecutive global positions, so it spreads evenly over tasks
    however skewed the groups are.
    """
    keys = [F.col(c).asc_nulls_last() for c in partition_by]
    cols = [*partition_by, *[c for c in carry if c not in partition_by]]
    indexed = global_index(df.select(*cols), [*keys, *order], "_gidx")
    starts = indexed.groupBy(*partition_by).agg(F.min("_gidx").alias("_start"))
    a = indexed.alias("a")
    b = indexed.alias("b")
    cond = F.col("a._gidx") + F.lit(1) == F.col("b._gidx")
    for c in partition_by:
        cond = cond & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    links = a.join(b, on=cond)
    s = starts.alias("s")
    scond = F.lit(True)
    for c in partition_by:
        scond = scond & F.col(f"a.{c}").eqNullSafe(F.col(f"s.{c}"))
    links = links.join(s, on=scond)
    return links.select(
        *[F.col(f"a.{c}").alias(c) for c in partition_by],
        (F.col("a._gidx") - F.col("s._start") + F.lit(1)).cast("int").alias("seq"),
        *[F.col(f"a.{c}").alias(f"from_{c}") for c in carry],
        *[F.col(f"b.{c}").alias(f"to_{c}") for c in carry],
    )
