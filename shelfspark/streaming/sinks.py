"""Idempotent upsert tables for streaming results.

A keyed result table is kept as the rows each micro-batch changed: batch ``n``
writes them to ``<path>/changes/batch_id=n`` with overwrite, so a batch replayed
after a restart replaces its own earlier attempt instead of adding to it. The
current table is the row with the highest batch id per key.

Every ``FULL_COPY_EVERY`` batches the whole current table is written to
``<path>/full/batch_id=n``. Readers start from the latest such copy, so their work
grows with the table and not with the number of past batches. Nothing is ever
deleted; batches before the latest full copy are no longer read and may be
archived.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

FULL_COPY_EVERY = 16


def store_batch(batch: DataFrame, path: str, keys: Sequence[str], batch_id: int) -> None:
    """Store one batch's changed rows, and a full copy of the table when due."""
    batch.write.mode("overwrite").parquet(f"{path}/changes/batch_id={batch_id}")
    if batch_id % FULL_COPY_EVERY == FULL_COPY_EVERY - 1:
        (current_rows(batch.sparkSession, path, keys, up_to_batch=batch_id)
         .write.mode("overwrite").parquet(f"{path}/full/batch_id={batch_id}"))


def upsert_batches(path: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each batch's changed rows."""
    return lambda batch, batch_id: store_batch(batch, path, keys, batch_id)


def _batches(spark: SparkSession, folder: str) -> set[int]:
    """Ids of the batches stored in a folder, from its file listing."""
    try:
        files = spark.read.parquet(folder).inputFiles()
    except AnalysisException:
        return set()
    return {int(re.search(r"/batch_id=(-?[0-9]+)/", f)[1]) for f in files}


def current_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None,
                 up_to_batch: int | None = None) -> DataFrame:
    """The latest stored row per key, optionally as of a given batch. If nothing
    was stored, an empty frame of the given schema, or an error without one."""
    changes, full = _batches(spark, f"{path}/changes"), _batches(spark, f"{path}/full")
    if up_to_batch is not None:
        # A batch that is run again may have left half a full copy of its own.
        changes, full = {i for i in changes if i <= up_to_batch}, {i for i in full if i < up_to_batch}
    if not changes and schema is not None:
        return spark.createDataFrame([], schema)

    def read(kind: str, ids: set[int]) -> DataFrame:
        folders = [f"{path}/{kind}/batch_id={i}" for i in sorted(ids)]
        return spark.read.option("basePath", f"{path}/{kind}").parquet(*folders or [f"{path}/{kind}"])

    if full:
        start = max(full)
        log, later = read("full", {start}), {i for i in changes if i > start}
        log = log.unionByName(read("changes", later)) if later else log
    else:
        log = read("changes", changes)
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def run_to_completion(writer, checkpoint: str) -> None:
    """Process every input available now, then stop (restartable: the
    checkpoint records offsets and state, so a rerun resumes after the last
    committed batch)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
