"""Incremental jobs over arriving fact files.

Each job reads a fact table as a file stream, keeps its running state in the
checkpoint (state store), writes its results idempotently, and can be
stopped and rerun at any point: the rerun resumes after the last committed
micro-batch. Late rows are never dropped (no watermark), so the state is
bounded by the number of result keys (sites, months), not by the rows.
``run`` processes everything available and returns the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shelfspark.functions.text import coerce_number, first_number, normalize_period
from shelfspark.operators import master as mst
from shelfspark.operators.aliases import alias_lookup
from shelfspark.operators.site_states import OWN_COLUMNS, fact_fields, master_rows, merged_states, with_shares
from shelfspark.session import job_dir
from shelfspark.sources.tables import SITE_FACT_TABLES, SourceTables, read_stream
from shelfspark.streaming.sinks import current_rows, run_to_completion, store_batch, upsert_batches


def _paths(spark: SparkSession, job: str, folder: str, output_dir: str | None) -> tuple[str, str]:
    base = job_dir(spark, job, folder, output_dir)
    return f"{base}/results", f"{base}/checkpoint"


def streaming_site_log_totals(spark: SparkSession, folder: str, output_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-site reading-log totals; every row counted once.

    The stream keeps its running sums per location spelling (a partial
    aggregation, so a busy site's rows are pre-summed in every task); the
    spelling totals are resolved to site keys when the result is read, as a
    batch job where the planner can size its joins.
    """
    results, checkpoint = _paths(spark, "stream_site_log_totals", folder, output_dir)
    t = SourceTables(spark, folder)
    logs = read_stream(spark, folder, "reading_logs", max_files_per_trigger)
    per_spelling = (
        logs.select("location",
                    F.coalesce(coerce_number("books_read"), F.lit(0.0)).alias("b"),
                    F.coalesce(coerce_number("met_minimum"), F.lit(0.0)).alias("m"))
        .groupBy("location").agg(F.sum("b").alias("b"), F.sum("m").alias("m"))
    )
    run_to_completion(per_spelling.writeStream.outputMode("update").foreachBatch(upsert_batches(results, ["location"])),
                      checkpoint)
    state = current_rows(spark, results, ["location"], "location string, b double, m double")
    return (state.join(alias_lookup(t.site_aliases), "location")
            .groupBy("location_key")
            .agg(F.sum("b").alias("books_read_total"), F.sum("m").alias("participants_met_minimum")))


def streaming_latest_usage(spark: SparkSession, folder: str, output_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Each site's latest library-usage figures, kept current as rows
    arrive in any order; a late row may replace an earlier choice.

    The stream keeps the greatest row per location spelling; spellings are
    resolved and merged per site key when the result is read.
    """
    results, checkpoint = _paths(spark, "stream_latest_usage", folder, output_dir)
    t = SourceTables(spark, folder)
    usage = read_stream(spark, folder, "library_usage", max_files_per_trigger).withColumn(
        "np", normalize_period("period"))
    period = F.col("np")
    best = F.max(F.struct(period.isNull().alias("p_null"), period.alias("period"), "received_at", "workbook",
                          "circulation", "program_attendance", "visitation")).alias("best")
    latest = usage.groupBy("location").agg(best)
    run_to_completion(latest.writeStream.outputMode("update").foreachBatch(upsert_batches(results, ["location"])),
                      checkpoint)
    state = current_rows(
        spark, results, ["location"],
        "location string, best struct<p_null:boolean, period:string, received_at:timestamp_ntz, "
        "workbook:string, circulation:string, program_attendance:string, visitation:string>")
    per_site = (state.join(alias_lookup(t.site_aliases), "location")
                .groupBy("location_key").agg(F.max("best").alias("best")))
    return per_site.select(
        "location_key",
        F.col("best.period").alias("circulation_period"),
        F.col("best.circulation").alias("circulation_raw"),
        F.col("best.program_attendance").alias("program_attendance"),
        F.col("best.visitation").alias("visitation_raw"),
        first_number("best.circulation").alias("circulation_numeric"),
        first_number("best.visitation").alias("visitation_numeric"),
    )


def streaming_dedup_reading_logs(spark: SparkSession, folder: str, output_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct reading-log row once to the target table, however
    far apart its copies arrive (all nine columns compared, nulls equal).
    The (RocksDB-backed, partitioned) state store keeps a digest of each row."""
    base = job_dir(spark, "stream_dedup_reading_logs", folder, output_dir)
    target, checkpoint = f"{base}/target", f"{base}/checkpoint"
    logs = read_stream(spark, folder, "reading_logs", max_files_per_trigger)
    # Lengths keep values apart, and nulls differ from every text.
    values = [F.coalesce(F.concat(F.length(c), F.lit(":"), c), F.lit("-")) for c in (F.col(n).cast("string") for n in logs.columns)]
    distinct = logs.withColumn("_digest", F.unhex(F.sha2(F.concat(*values), 256))).dropDuplicates(["_digest"]).drop("_digest")
    run_to_completion(distinct.writeStream.format("parquet").option("path", target), checkpoint)
    return spark.read.schema(logs.schema).parquet(target)


def streaming_arrivals_by_month(spark: SparkSession, folder: str, output_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Reading-log rows per partner and calendar month of arrival; counts
    are updated in place as rows arrive, however late."""
    results, checkpoint = _paths(spark, "stream_arrivals_by_month", folder, output_dir)
    logs = read_stream(spark, folder, "reading_logs", max_files_per_trigger)
    month = F.make_timestamp_ntz(F.year("received_at"), F.month("received_at"), F.lit(1),
                                 F.lit(0), F.lit(0), F.lit(0))
    counts = logs.groupBy(month.alias("window_start"), "partner").agg(F.count(F.lit(1)).alias("n_rows"))
    run_to_completion(counts.writeStream.outputMode("update").foreachBatch(
        upsert_batches(results, ["window_start", "partner"])),
                      checkpoint)
    return current_rows(spark, results, ["window_start", "partner"],
                        "window_start timestamp_ntz, partner string, n_rows bigint")


def silences(states: DataFrame, aliases: DataFrame, registry: DataFrame, days: int) -> DataFrame:
    """Every silence of a site that is longer than ``days`` by the latest arrival.

    ``states`` has the first and last arrival per spelling and span of ``days``;
    arrivals within one span are never too far apart, so only the steps from span to
    span are looked at: a few rows per site.
    """
    present = states.select(F.max("last")).scalar()
    spans = states.join(alias_lookup(aliases), "location").groupBy("location_key", "span").agg(
        F.min("first").alias("first"), F.max("last").alias("last"))
    following = F.lead("first").over(Window.partitionBy("location_key").orderBy("span"))
    due = F.col("last") + F.make_dt_interval(F.lit(days))
    return (spans.withColumn("until", F.coalesce(following, present)).where(F.col("until") > due)
            .join(registry.select("location_key", "partner"), "location_key", "left")
            .select("location_key", F.col("last").alias("last_received"), due.alias("alert_at"), "partner"))


def silent_site_alerts(spark: SparkSession, folder: str, output_dir: str | None = None,
                       max_files_per_trigger: int | None = None, days: int = 180) -> DataFrame:
    """Raise an alert when a site sends no reading log for more than ``days``.

    The time of the stream is the latest arrival of any row, so a site's alert comes
    due while others report. After each batch, alerts that are due and were not raised
    before are stored as that batch's; a batch that runs again replaces its own. Rows
    may come in any order: an alert that a late row refutes is no longer returned.
    """
    base = job_dir(spark, "silent_site_alerts", folder, output_dir)
    store, raised, checkpoint = f"{base}/arrivals", f"{base}/raised", f"{base}/checkpoint"
    t = SourceTables(spark, folder)
    span = F.floor(F.unix_micros(F.col("received_at").cast("timestamp")) / (days * 86_400_000_000))
    arrivals = read_stream(spark, folder, "reading_logs", max_files_per_trigger).groupBy("location", span.alias("span")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    keys, alert = ["location", "span"], ["location_key", "last_received"]

    def due(batch_id: int | None = None) -> DataFrame:
        states = current_rows(spark, store, keys, arrivals_schema, up_to_batch=batch_id)
        return silences(states, t.site_aliases, t.site_registry, days)

    def raise_new(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, store, keys, batch_id)
        before = current_rows(spark, raised, alert, alerts_schema, up_to_batch=batch_id - 1)
        store_batch(due(batch_id).join(before, alert, "left_anti"), raised, alert, batch_id)

    arrivals_schema = "location string, span bigint, first timestamp_ntz, last timestamp_ntz"
    alerts_schema = "location_key string, last_received timestamp_ntz, alert_at timestamp_ntz, partner string"
    run_to_completion(arrivals.writeStream.outputMode("update").foreachBatch(raise_new), checkpoint)
    return current_rows(spark, raised, alert, alerts_schema).join(due(), alert, "left_semi").select(*alert, "alert_at", "partner")


def master_upsert_on_arrival(spark: SparkSession, folder: str, output_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a stored site master current as fact rows arrive.

    The stream holds the four per-site reductions (books and categories,
    latest enrollment, latest usage, log totals) per location spelling, so a
    busy site's rows are pre-aggregated in every task. Each micro-batch
    stores the spelling states that changed, finds the sites they resolve
    to, re-derives those sites' master rows from all their spellings'
    states, and merges only those rows into the stored master. Sites whose
    registry row or spellings were edited since the first run are derived anew
    when the master is read, and so is the share of all books, which depends on
    every site.
    """
    base = job_dir(spark, "master_upsert", folder, output_dir)
    store, spellings, checkpoint = f"{base}/master", f"{base}/spellings", f"{base}/checkpoint"
    t = SourceTables(spark, folder)
    registry = t.site_registry
    lookup = alias_lookup(t.site_aliases)
    streams = [read_stream(spark, folder, name, max_files_per_trigger) for name in SITE_FACT_TABLES]
    per_spelling = merged_states(fact_fields(*streams).drop("workbook"), "location")

    def merge(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, spellings, ["location"], batch_id)
        arrived = spark.read.parquet(f"{spellings}/changes/batch_id={batch_id}")
        changed = arrived.select("location").join(lookup, "location").select("location_key").distinct()
        states = current_rows(spark, spellings, ["location"], up_to_batch=batch_id)
        store_batch(master_rows(changed, states, registry, lookup), store, ["location_key"], batch_id)

    seed_master(registry, store)
    for name, table in (("registry", registry), ("aliases", t.site_aliases)):
        table.write.mode("ignore").parquet(f"{base}/first_{name}")
    run_to_completion(per_spelling.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    stored = current_rows(spark, store, ["location_key"]).select(*OWN_COLUMNS)
    edited = _edited_sites(registry, spark.read.parquet(f"{base}/first_registry"),
                           t.site_aliases, spark.read.parquet(f"{base}/first_aliases")).checkpoint()
    if not edited.isEmpty():
        try:
            state = current_rows(spark, spellings, ["location"])
        except AnalysisException:  # no fact has arrived yet
            state = spark.createDataFrame([], per_spelling.schema)
        stored = (stored.join(edited, "location_key", "left_anti").join(registry, "location_key", "left_semi")
                  .unionByName(master_rows(edited, state, registry, lookup)))
    return with_shares(stored).orderBy(*mst.master_order())


def _edited_sites(registry: DataFrame, first_registry: DataFrame, aliases: DataFrame,
                  first_aliases: DataFrame) -> DataFrame:
    """Keys of sites whose registry row differs from the first run's, or that
    share a spelling whose keys differ."""
    def differing(now: DataFrame, then: DataFrame) -> DataFrame:
        return now.subtract(then).union(then.subtract(now))

    spellings = differing(aliases, first_aliases).select("location").distinct()
    keys = aliases.union(first_aliases).join(spellings, "location", "left_semi").select("location_key")
    return differing(registry, first_registry).select("location_key").union(keys).distinct()


def seed_master(registry: DataFrame, store: str) -> None:
    """Store every registry site with empty measures, once, as batch -1, so
    sites that never receive a fact still have their master row."""
    spark = registry.sparkSession
    try:
        spark.read.parquet(f"{store}/changes/batch_id=-1").limit(1).count()
        return
    except AnalysisException:
        pass
    empty = registry.sparkSession.createDataFrame(
        [], "location_key string, books_distributed bigint, dissemination_categories string")
    rows = mst.combine_site_facts(
        registry, empty,
        spark.createDataFrame([], "location_key string, enrollment_period string, children_served bigint"),
        spark.createDataFrame([], "location_key string, circulation_period string, circulation_raw string, "
                                  "program_attendance string, visitation_raw string, "
                                  "circulation_numeric double, visitation_numeric double"),
        spark.createDataFrame([], "location_key string, books_read_total double, "
                                  "participants_met_minimum double"))
    rows.select(*OWN_COLUMNS).write.mode("overwrite").parquet(f"{store}/changes/batch_id=-1")
