"""The site master, kept current from a folder that workbook files arrive in.

Below the output folder, every micro-batch ``n`` stores under ``batch_id=n``:

``files``      what was in the files, row by row, and why a file can't be read
``workbooks``  the workbooks it brought; the last batch to bring one holds its valid rows
``tables``     the workbooks' rows as the six tidy tables
``states``     what each workbook says about each spelling of a site
``master``     the master rows of the sites that these workbooks name or used to name

A batch that runs again after a stop replaces its own rows, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.text import strip_ws
from shelfspark.operators import master as mst
from shelfspark.operators.aliases import alias_lookup
from shelfspark.operators.site_states import OWN_COLUMNS, fact_fields, master_rows, merged_states, with_shares
from shelfspark.plans.build import workbook_tidy_tables
from shelfspark.session import job_dir
from shelfspark.sources.tables import SCHEMAS, SITE_FACT_TABLES, SourceTables
from shelfspark.sources.workbooks import open_deliveries, stream_workbooks
from shelfspark.streaming.jobs import seed_master
from shelfspark.streaming.sinks import current_rows, run_to_completion, store_batch

_WORKBOOKS = "workbook string, path string, taken bigint"


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _typed(df: DataFrame, name: str) -> DataFrame:
    """Tidy rows in the columns and types of their table. The time of arrival stays
    empty: how files are split into deliveries must not decide which figure is the latest."""
    df = df.withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    if "location" in df.columns:
        df = df.withColumn("location", strip_ws("location"))
    types = df.sparkSession.createDataFrame([], SCHEMAS[name]).schema
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in types])


def valid_rows(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """The rows of one tidy table from the valid version of every workbook."""
    base = output_dir.rstrip("/")
    valid = current_rows(spark, f"{base}/workbooks", ["workbook"], _WORKBOOKS)
    rows = spark.read.schema(f"{SCHEMAS[name]}, batch_id bigint").parquet(f"{base}/tables/{name}")
    return (rows.join(valid.select("workbook", F.col("taken").alias("batch_id")), ["workbook", "batch_id"], "left_semi")
            .select(*[c for c in rows.columns if c != "batch_id"]))


def unreadable_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Files that were set aside: path, time of delivery and what is wrong with them."""
    files = spark.read.parquet(f"{output_dir.rstrip('/')}/files")
    return files.where("problem is not null").select("path", "delivered", "problem")


def take_in_workbooks(spark: SparkSession, folder: str, inbox: str, output_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the workbook files that are new in ``inbox`` and return the site master.

    A workbook is known by its file name. The version that came last replaces all that
    earlier ones said, also about sites it no longer names; within one batch, that is the
    file modified last. Since the stream knows a file by its path, a corrected workbook
    must come under another path, such as a folder for each delivery. Unreadable files
    change nothing. ``folder`` holds the registry, the spellings and the sheet catalog.
    """
    base = job_dir(spark, "workbook_inbox", inbox, output_dir)
    t = SourceTables(spark, folder)
    registry, lookup = t.site_registry, alias_lookup(t.site_aliases)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        files = _stored(open_deliveries(batch), f"{base}/files/batch_id={batch_id}")
        last = F.max_by("path", F.struct("delivered", "path")).alias("path")
        store_batch(files.where("sheet is null and problem is null").groupBy("workbook").agg(last)
                    .withColumn("taken", F.lit(batch_id).cast("bigint")), f"{base}/workbooks", ["workbook"], batch_id)
        brought = spark.read.schema(_WORKBOOKS).parquet(f"{base}/workbooks/changes/batch_id={batch_id}")
        grid = files.where("sheet is not null").join(brought, ["workbook", "path"], "left_semi").select(
            "workbook", "sheet", "row_idx", "cells")
        tables = {name: _stored(_typed(df, name), f"{base}/tables/{name}/batch_id={batch_id}")
                  for name, df in workbook_tidy_tables(grid, t.sheet_catalog, t.partner_code_array()).items()}

        keys = ["workbook", "location"]
        states = merged_states(fact_fields(*[tables[name] for name in SITE_FACT_TABLES]), *keys)
        store_batch(states.withColumn("taken", F.lit(batch_id).cast("bigint")), f"{base}/states", keys, batch_id)
        # Spellings that only an earlier version names are still there, as taken before.
        known = current_rows(spark, f"{base}/states", keys, up_to_batch=batch_id)
        changed = (known.join(brought, "workbook", "left_semi").select("location").distinct()
                   .join(lookup, "location").select("location_key").distinct())
        valid = current_rows(spark, f"{base}/workbooks", ["workbook"], up_to_batch=batch_id)
        store_batch(master_rows(changed, known.join(valid, ["workbook", "taken"], "left_semi"), registry, lookup),
                    f"{base}/master", ["location_key"], batch_id)

    seed_master(registry, f"{base}/master")
    run_to_completion(stream_workbooks(spark, inbox, max_files_per_trigger).writeStream.foreachBatch(take_in), f"{base}/checkpoint")
    return with_shares(current_rows(spark, f"{base}/master", ["location_key"]).select(*OWN_COLUMNS)).orderBy(*mst.master_order())
