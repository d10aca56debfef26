"""Benchmark items inside documents, by size-partitioned MinHash containment.

MinHash compares sets of like size, but a test item may be a few lines in a
long document. So items are partitioned by size, and for every partition each
document is cut into overlapping passages of about the items' size: an item that
was copied lies whole in one of them. Items and passages that agree in one of 64
MinHash values are candidates, and a candidate counts if the passage really
contains enough of the item's five-word shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.shingles import ALPHANUMERIC, MinHash, mix, plain_words, shingle_hashes, shingle_sets, word_hashes
from shelfspark.llm.tables import KeyFilter, by_size, stored

HASHES = 64
#: Items of up to so many shingles are looked up by all of them.
SMALL = 8


def partition_size(shingles: np.ndarray) -> np.ndarray:
    """The largest set size of each set's partition: a power of two."""
    return np.where(shingles <= SMALL, SMALL, 1 << np.ceil(np.log2(np.maximum(shingles, 1))).astype(np.int64))


def _keys(minima: np.ndarray, size: int) -> np.ndarray:
    """Join keys of MinHash values: a row per hash, told apart by hash and partition."""
    numbers = np.arange(len(minima), dtype=np.uint64)[:, None] << np.uint64(32)
    return mix(mix(minima.astype(np.uint64) | numbers) + np.uint64(size)).astype(np.int64)


def _item_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    minhash = MinHash(HASHES)
    for batch in batches:
        texts = [plain_words(text.as_py()) for text in batch.column(1)]
        words = np.diff(word_hashes(texts, ALPHANUMERIC)[1])
        values, begins = shingle_sets(texts, ALPHANUMERIC)
        minima, sizes = minhash(values, begins), np.diff(begins)
        classes = partition_size(sizes)
        out = []
        for i in np.flatnonzero(words >= 5):
            own = values[begins[i] : begins[i + 1]]
            keys = mix(own).astype(np.int64) if classes[i] == SMALL else _keys(minima[i][:, None], classes[i]).ravel()
            out.append((i, int(classes[i]), own.astype(np.int64), keys))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array([i for i, *_ in out], pa.int64())), pa.array([c for _, c, *_ in out], pa.int64()),
             pa.array([s for *_, s, _ in out], pa.list_(pa.int64())), pa.array([k for *_, k in out], pa.list_(pa.int64()))],
            names=["item", "size", "shingles", "keys"])


def _passages(runs: np.ndarray, begins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of ``size`` runs: each one's start and text, and whether the next
    block is of the same text; a block and the next form a passage."""
    blocks = -(-np.diff(begins) // size)
    text = np.repeat(np.arange(len(blocks)), blocks)
    first = np.cumsum(blocks) - blocks
    starts = begins[text] + (np.arange(len(text)) - first[text]) * size
    return starts, text, np.append(text[1:] == text[:-1], False)


def find_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: both ids,
    ``n_shingles`` of the item and ``containment``, the share of them that one
    passage of the document has (``percent`` or more).

    Words are runs of letters and digits of any script, or single characters where
    a script has no spaces, so changed punctuation or case hides nothing. An item of fewer than five words is in too many innocent texts to
    tell a leak and is never found, nor is one with null text. Documents without
    text or id, or without leaks, give no row; repeated rows and ids give one.
    """
    items = stored(benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
                   .where("item is not null and text is not null")
                   .mapInArrow(_item_keys, "item long, size long, shingles array<long>, keys array<long>"))
    # Powers of two: a few dozen at most.
    sizes = sorted(r[0] for r in items.select("size").distinct().collect())
    item_keys = items.select("item", "shingles", "size", F.explode("keys").alias("key"))
    wanted = KeyFilter(item_keys, "key")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = MinHash(HASHES)
        for batch in by_size(batches, 1):
            found = []
            runs, begins = shingle_hashes(*word_hashes([plain_words(text.as_py()) for text in batch.column(1)], ALPHANUMERIC))
            for size in sizes if len(runs) else ():
                starts, text, follows = _passages(runs, begins, size)
                ends = np.minimum(starts + 2 * size, begins[text + 1])
                if size == SMALL:
                    keys = mix(runs).astype(np.int64)
                    places = np.flatnonzero(wanted(keys))
                    block = np.searchsorted(starts, places, side="right") - 1
                    before = (block > 0) & follows[block - 1]
                    hits = np.concatenate([np.stack([block, places]), np.stack([block - 1, places])[:, before]], axis=1)
                    hits = [(b, keys[p]) for b, p in hits.T.tolist()]
                else:
                    minima = minhash.segments(runs, starts)
                    minima[:, :-1] = np.where(follows[:-1], np.minimum(minima[:, :-1], minima[:, 1:]), minima[:, :-1])
                    keys = _keys(minima, size)
                    hits = [(b, keys[h, b]) for h, b in np.argwhere(wanted(keys)).tolist()]
                by_block: dict[int, set[int]] = {}
                for block, key in hits:
                    by_block.setdefault(block, set()).add(int(key))
                for block, own in by_block.items():
                    passage = np.unique(runs[starts[block] : ends[block]]).astype(np.int64)
                    found.append((int(text[block]), int(starts[block] - begins[text[block]]), size, sorted(own), passage))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([f[0] for f in found], pa.int64())), pa.array([f[1] for f in found], pa.int64()),
                 pa.array([f[2] for f in found], pa.int64()), pa.array([f[3] for f in found], longs),
                 pa.array([f[4] for f in found], longs)], names=["id", "start", "size", "keys", "passage"])

    passages = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .where("id is not null and text is not null")
        .mapInArrow(search, "id long, start long, size long, keys array<long>, passage array<long>")
        .withColumn("key", F.explode("keys")).drop("keys")
    )
    shared = F.size(F.array_intersect("shingles", "passage"))
    return (
        passages.join(item_keys, ["key", "size"])
        .select("id", "item", F.size("shingles").cast("long").alias("n_shingles"), shared.alias("shared"))
        .where(F.col("shared") * 100 >= F.col("n_shingles") * percent)
        .groupBy("id", "item").agg(F.max("n_shingles").alias("n_shingles"),
                                   F.max(F.col("shared") / F.col("n_shingles")).alias("containment"))
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "n_shingles", "containment")
    )
