"""Exact duplicates by Grace hashing over complete texts.

1. Every task collapses equal texts among its own rows, so a text that makes up a
   third of the corpus leaves each task a few times only.
2. What is left is partitioned by hash into buckets, and each bucket fills a hash
   table that compares complete texts. A table takes a bounded amount of text; once
   it is full, texts that it doesn't know are written to spill files.
3. The spilled texts are partitioned anew with another hash, again and again, until
   every bucket fits its table.

A text whose hash occurs nowhere else has no equal, so a fixed-size filter of
repeated hashes keeps most texts out of the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.tables import KeyFilter, by_size, scratch_folder, spilled, stored

#: Bytes that a text takes in a table besides its own.
_ENTRY = 150


class TextTable(dict):
    """Complete texts and the row that first had each. A dictionary is an
    open-addressing table that compares whole keys; this one knows its size."""

    def __init__(self, limit: int):
        super().__init__()
        self.limit, self.held = limit, 0

    def full(self, text: bytes) -> bool:
        """Whether the text has no room; an empty table takes any."""
        return bool(self) and self.held + len(text) + _ENTRY > self.limit

    def add(self, text: bytes, row: int) -> None:
        self[text] = row
        self.held += len(text) + _ENTRY

    def clear(self) -> None:
        super().clear()
        self.held = 0


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     table_bytes: int = 1 << 25) -> DataFrame:
    """One row per input row: the id, ``keep_id`` (largest id among equal texts),
    ``group_size``, ``kept`` and ``text_sha256`` (of the compared text in UTF-8).

    Texts are equal when they are identical after lower-casing A-Z; null counts as
    empty. Exactly one row of a group is kept, also where rows repeat an id; a row
    without id is kept only in a group without any, whose ``keep_id`` is null.
    Other columns are ignored. No task holds more than ``table_bytes`` of text or
    one longer text.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = TextTable(table_bytes)
        for batch in by_size(batches, 2):
            digests, firsts, texts = [], [], []
            for row, text in zip(batch.column(0).to_pylist(), batch.column(2), strict=True):
                text = (text.as_py() or b"").lower()
                digests.append(sha256(text).digest())
                first = table.get(text)
                if first is None:
                    if table.full(text):
                        table.clear()
                    table.add(text, row)
                firsts.append(row if first is None else first)
                texts.append(text if first is None else None)
            hashes = np.frombuffer(b"".join(d[:8] for d in digests), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(digests, pa.binary()), pa.array(hashes),
                 pa.array(firsts, pa.int64()), pa.array(texts, pa.binary())],
                names=["row", "id", "digest", "hash", "first", "text"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = TextTable(table_bytes)
        for batch in batches:
            firsts, spill = [], []
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text"), strict=True):
                text = text.as_py()
                first = table.get(text)
                if first is None and not table.full(text):
                    table.add(text, row)
                    first = row
                firsts.append(first)
                spill.append(text if first is None else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("hash"), pa.array(firsts, pa.int64()), pa.array(spill, pa.binary())],
                names=["row", "hash", "first", "text"])

    with scratch_folder(docs.sparkSession) as scratch:
        rows = spilled(
            docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(collapse, "row long, id long, digest binary, hash long, first long, text binary"), f"{scratch}/rows")
        met = rows.where("row = first")
        repeated = KeyFilter(met.groupBy("hash").count().where("count > 1"), "hash")

        def not_alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(repeated(batch.column(1).to_numpy())))

        waiting = spilled(met.select("row", "hash", "text").mapInArrow(not_alone, "row long, hash long, text binary"), f"{scratch}/0")
        found, turn = [], 0
        while size := waiting.agg(F.sum(F.octet_length("text") + _ENTRY)).first()[0]:
            turn += 1
            buckets = 1 + 2 * size // table_bytes
            done = spilled(
                waiting.withColumn("bucket", F.pmod(F.xxhash64("hash", F.lit(turn)), F.lit(buckets)))
                .groupBy("bucket").applyInArrow(compare, "row long, hash long, first long, text binary"), f"{scratch}/{turn}")
            found.append(done.where("first <> row").select(F.col("row").alias("first"), F.col("first").alias("group")))
            waiting = done.where("first is null").select("row", "hash", "text")

        # Groups of single tasks first, so that no group of copies meets in one task.
        own = rows.groupBy("first").agg(F.max(F.struct("id", "row")).alias("best"), F.count(F.lit(1)).alias("n"))
        own = own.withColumn("group", F.col("first"))
        if found:
            further = found[0]
            for part in found[1:]:
                further = further.union(part)
            own = own.drop("group").join(further, "first", "left").withColumn("group", F.coalesce("group", "first"))
        groups = own.groupBy("group").agg(F.max("best").alias("best"), F.sum("n").alias("group_size"))
        named = own.select("first", "group").join(groups, "group").drop("group")
        return stored(rows.select("row", "id", "digest", "first").join(named, "first").select(
            F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size", (F.col("best.row") == F.col("row")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256")))
