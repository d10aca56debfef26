"""Near-duplicate documents: MinHash bands with Bayesian verification.

1. Every text becomes its set of five-word shingles, a 128-bit fingerprint of
   that set and band keys of a MinHash signature. Equal sets collapse into one
   representative before anything else, however many copies there are.
2. Representatives that share a band key are candidates. A bucket's members are
   dealt into blocks, and every pair of blocks meets in one cell, so a large
   bucket spreads over many tasks and no task holds more than two blocks.
3. Within a cell, pairs are compared by batches of signature values. After each
   batch, pairs whose posterior chance of reaching the wanted similarity is
   below the miss probability are pruned; survivors are confirmed on their full
   sets. Pairs that are connected already are skipped, so a cell returns links
   that connect its documents, never all pairs.
4. Bands are worked off in two waves. The second only looks into buckets whose
   members the first has not connected yet.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.shingles import MinHash, mix, shingle_sets
from shelfspark.llm.tables import KeyFilter, by_size, connected, stored

BLOCK = 256
_BATCH = 16
# From so many survivors on, all sets between them are counted in one go.
_FEW = 16


def pruning_bounds(hashes: int, similarity: float, miss: float) -> list[tuple[int, int]]:
    """(values compared, matches needed) after each batch.

    With a uniform prior and m of n values equal, the similarity's posterior is
    Beta(m + 1, n - m + 1), and its chance to be ``similarity`` or more is that
    of at most m successes in n + 1 draws. Fewer matches than the bound leave
    less than ``miss`` of it.
    """
    bounds = []
    for n in range(_BATCH, hashes + 1, _BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        bounds.append((n, m))
    return bounds


def links(ids: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], percent: int, miss: float,
          hashes: int) -> list[tuple[int, int]]:
    """Confirmed links that connect the given documents as far as they can be.

    ``groups`` names what each document is known to be connected with; pairs
    within one group are not compared.
    """
    begins = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
    values = np.concatenate(sets)
    signatures = MinHash(hashes)(values, begins)
    # The sets in small numbers: marking one set's members tells what the others share with it.
    values = np.unique(values, return_inverse=True)[1]
    marked = np.zeros(len(values) and int(values.max()) + 1, bool)
    bounds = pruning_bounds(hashes, percent / 100, miss)
    sizes, groups, found = np.diff(begins), groups.copy(), []
    for i in range(len(ids) - 1):
        left = np.flatnonzero(groups[i + 1 :] != groups[i]) + i + 1
        left = left[100 * np.minimum(sizes[left], sizes[i]) >= percent * np.maximum(sizes[left], sizes[i])]
        matches, start = np.zeros(len(left), np.int64), 0
        for n, needed in bounds:
            if not len(left):
                break
            matches += (signatures[left, start:n] == signatures[i, start:n]).sum(axis=1)
            keep = matches >= needed
            left, matches, start = left[keep], matches[keep], n
        if not len(left):
            continue
        own = values[begins[i] : begins[i + 1]]
        marked[own] = True
        if len(left) < _FEW:
            shared = np.array([np.count_nonzero(marked[values[begins[j] : begins[j + 1]]]) for j in left])
        else:
            first, last = left[0], left[-1]
            shared = np.add.reduceat(marked[values[begins[first] : begins[last + 1]]], begins[first : last + 1] - begins[first], dtype=np.int64)[left - first]
        marked[own] = False
        for j in left[100 * shared >= percent * (sizes[i] + sizes[left] - shared)]:
            if groups[j] != groups[i]:
                found.append((int(ids[i]), int(ids[j])))
                groups[groups == groups[j]] = groups[i]
    return found


def _numbers(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.asarray(column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75,
                    bands: int = 28, band_values: int = 4, first_wave: int = 10,
                    miss: float = 1e-4) -> DataFrame:
    """One row per input row: the id, ``n_shingles``, ``component_id`` (smallest
    id reachable over links) and ``kept`` (whether that is the row's own id).

    Words are runs without white space, A-Z lower-cased; documents are linked
    when their sets' Jaccard similarity is ``percent`` or more. A pair at 0.75
    shares none of the 28 bands of 4 values with a chance of 0.00003.

    Null, empty or blank text: no shingles, no links, kept. A row without id
    keeps nothing out and is itself kept, with a null component. Rows that
    repeat an id are judged text by text. Other columns are ignored.
    """
    # 112 values; whole batches only.
    hashes = bands * band_values
    schema = "id long, n_shingles long, mark1 long, mark2 long, bands array<long>"

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = MinHash(hashes)
        for batch in by_size(batches, 1):
            values, begins = shingle_sets(batch.column(1).to_pylist())
            sizes = np.diff(begins)
            filled = sizes > 0
            marks = np.zeros((2, len(sizes)), np.uint64)
            if filled.any():
                starts = begins[:-1][filled]
                marks[0, filled] = np.add.reduceat(mix(values), starts)
                marks[1, filled] = np.add.reduceat(mix(values ^ np.uint64(0x5DEECE66D)), starts)
            signature = minhash(values, begins).astype(np.uint64).reshape(-1, bands, band_values)
            keys = np.zeros(signature.shape[:2], np.uint64)
            for i in range(band_values):
                keys = mix(keys ^ signature[:, :, i])
            keys = mix(keys + np.arange(bands, dtype=np.uint64)).astype(np.int64)
            offsets = np.concatenate(([0], np.cumsum(np.where(filled, bands, 0)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes),
                 *(pa.array(m.astype(np.int64), mask=~filled) for m in marks),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[filled].ravel()))],
                names=["id", "n_shingles", "mark1", "mark2", "bands"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed_docs = stored(texts.mapInArrow(signed, schema))
    firsts = stored(
        signed_docs.where("n_shingles > 0 and id is not null")
        .groupBy("mark1", "mark2").agg(F.min(F.struct("id", "bands")).alias("first"))
        .select("mark1", "mark2", "first.*")
    )
    # One key per band and value: the band number is mixed into the hash.
    entries = firsts.select("id", F.posexplode("bands").alias("band", "bucket"))
    sizes = stored(entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1"))
    shared = stored(entries.join(sizes, "bucket"))

    wanted = KeyFilter(shared.select("id").distinct(), "id")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1):
            chosen = batch.filter(pa.array(wanted(_numbers(batch.column(0)))))
            values, begins = shingle_sets(chosen.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [chosen.column(0), pa.array([values[a:b].tobytes() for a, b in zip(begins, begins[1:], strict=False)],
                                            pa.binary())], names=["id", "shingles"])

    involved = shared.select("id").distinct()
    sets = stored(texts.where("id is not null").mapInArrow(sets_of, "id long, shingles binary")
                  .join(involved, "id", "left_semi").dropDuplicates(["id", "shingles"]))

    def compare(cell: pa.Table) -> pa.Table:
        found = links(_numbers(cell["id"]), _numbers(cell["component"]),
                      [np.frombuffer(s, np.uint64) for s in cell["shingles"].to_pylist()], percent, miss, hashes)
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})

    def wave(members: DataFrame) -> DataFrame:
        """Links among (bucket, members, id, component)."""
        blocks = F.ceil(F.col("members") / BLOCK).cast("int")
        own, other = F.col("own"), F.col("other")
        return (
            members.withColumn("blocks", blocks)
            .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("bucket", F.least(own, other).alias("one"), F.greatest(own, other).alias("two"), "id", "component")
            .join(sets, "id")
            .groupBy("bucket", "one", "two").applyInArrow(compare, "a long, b long")
        )

    found = stored(wave(shared.where(F.col("band") < first_wave).withColumn("component", F.col("id"))))
    components = connected(found)
    labelled = (
        shared.where(F.col("band") >= first_wave)
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    open_buckets = stored(labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                          .where("low < high").select("bucket"))
    more = stored(wave(labelled.join(open_buckets, "bucket")))
    if not more.isEmpty():
        components = connected(found.union(more))

    groups = stored(
        firsts.select("mark1", "mark2", "id").join(components.withColumnRenamed("node", "id"), "id", "left")
        .select("mark1", "mark2", F.coalesce("component", "id").alias("component"))
    )
    component = F.coalesce("component", "id")
    return signed_docs.select("id", "n_shingles", "mark1", "mark2").join(groups, ["mark1", "mark2"], "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
