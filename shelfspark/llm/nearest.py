"""Exact top-k search by distributed histogram selection.

Queries and candidates are dealt into the cells of a grid, so that every query
meets every candidate once and no cell holds more than a block of each. Cells
score all their pairs and return, per query, a histogram of scores. The sums of
these histograms tell in which bin the k-th best score lies; that bin is split
into finer ones until the k-th score is known exactly. A last pass returns the
rows above it, and those that tie with it by smallest id.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.tables import stored

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 4096
_BIN_BITS = 12
_EXACT = 1 << 53


def _scores(queries: pa.Table, candidates: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids in ascending order and their inner products,
    with the lowest integer where a query meets itself."""
    candidates = candidates.sort_by("id")
    left, right = (np.stack(t["vector"].to_numpy()).astype(np.int64) for t in (queries, candidates))
    largest = int(np.abs(left).max()) * int(np.abs(right).max()) * left.shape[1]
    if largest < _EXACT:  # floating point is exact there, and much faster
        scores = (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    else:
        scores = left @ right.T
    own, ids = queries["id"].to_numpy(), candidates["id"].to_numpy()
    scores[own[:, None] == ids[None, :]] = np.iinfo(np.int64).min
    return own, ids, scores


def _histograms(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def count(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and candidates.num_rows:
            own, _, scores = _scores(queries, candidates)
            # The k-th best of a cell is no better than the k-th best of all, so
            # scores below it can't be that and need no bin.
            at = max(scores.shape[1] - k, 0)
            floor = np.partition(scores, at, axis=1)[:, at]
            for i, (low, bits) in enumerate(zip(queries["low"].to_numpy(), queries["bits"].to_numpy(), strict=True)):
                inside = scores[i][(scores[i] >= max(low, floor[i], np.iinfo(np.int64).min + 1))]
                bins, counts = np.unique(np.minimum((inside - low) >> bits, 1 << _BIN_BITS), return_counts=True)
                found += [(own[i], int(b), int(c)) for b, c in zip(bins, counts, strict=True)]
        return pa.table({name: pa.array([f[j] for f in found], pa.int64()) for j, name in enumerate(("id", "bin", "n"))})

    return count


def _winners(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def pick(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and candidates.num_rows:
            own, ids, scores = _scores(queries, candidates)
            for i, kth in enumerate(queries["low"].to_numpy()):
                above = np.flatnonzero(scores[i] > max(kth, np.iinfo(np.int64).min))
                ties = np.flatnonzero(scores[i] == kth)[:k] if kth > np.iinfo(np.int64).min else above[:0]
                found += [(own[i], ids[j], scores[i, j]) for j in np.concatenate([above, ties])]
        return pa.table({name: pa.array([f[j] for f in found], pa.int64()) for j, name in enumerate(("query", "id", "score"))})

    return pick


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 1024) -> DataFrame:
    """(id, vector) with every component turned into floor(scale * x). Vectors
    that are null, empty or hold a null or non-finite component are left out."""
    x = F.col(vector_col)
    usable = x.isNotNull() & (F.size(x) > 0) & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return vectors.where(usable & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("vector"))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of each query's k
    highest integer inner products, ties to the smaller id.

    Both tables have ``id`` and ``vector`` (array of long). A query is never its
    own result; one with fewer than k candidates gets them all. Vectors are only
    compared with others of their length. An empty table gives an empty result.
    Scores must fit 62 bits.
    """
    spark = queries.sparkSession
    sizes = [t.agg(F.count(F.lit(1)).alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v))
                   .alias("norm")).first() for t in (queries, candidates)]
    # Cauchy and Schwarz bound every score.
    bound = int((float(sizes[0]["norm"] or 0) * float(sizes[1]["norm"] or 0)) ** 0.5 * (1 + 1e-9)) + 1
    rows = max(-(-sizes[0]["n"] // QUERY_BLOCK), 1)
    columns = max(-(-sizes[1]["n"] // CANDIDATE_BLOCK), int(spark.conf.get("spark.sql.shuffle.partitions")))

    def dealt(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row once for every cell of its own row or column of the grid."""
        return (table.withColumn("length", F.size("vector"))
                .withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long")))))

    cells = ["length", "grid_row", "grid_column"]
    # Columns of its own, as the queries may come from the same table.
    against = dealt(candidates.select(F.col("id").alias("id"), F.col("vector").alias("vector")), "grid_column", columns, "grid_row", rows).groupBy(*cells)

    def met(state: DataFrame, function: Callable, schema: str) -> DataFrame:
        return (dealt(queries.join(state, "id"), "grid_row", rows, "grid_column", columns).groupBy(*cells)
                .cogroup(against).applyInArrow(function, schema))

    bits = max((2 * bound).bit_length() - _BIN_BITS, 0)
    state = queries.select("id", F.lit(-bound).cast("long").alias("low"), F.lit(bits).alias("bits"))
    while True:
        counts = met(state, _histograms(k), "id long, bin long, n long").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        best_first = Window.partitionBy("id").orderBy(F.desc("bin"))
        kth = (counts.withColumn("so_far", F.sum("n").over(best_first)).where(F.col("so_far") >= k)
               .groupBy("id").agg(F.max("bin").alias("bin")))
        finer = max(bits - _BIN_BITS, 0)
        # Without k candidates there is no k-th score: everything is a result.
        state = stored(
            state.join(kth, "id", "left").select(
                "id", F.coalesce(F.col("low") + F.col("bin") * F.lit(1 << bits), F.lit(-bound)).cast("long").alias("low"),
                F.lit(finer).alias("bits")))
        if bits == 0:
            break
        bits = finer
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (met(state, _winners(k), "query long, id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("query").alias("query_id"), "rank", "id", "score"))
