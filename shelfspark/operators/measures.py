"""Per-site reductions of the fact tables and the site measures built on them.

Every fact table is reduced to one row per site *before* it meets the
registry, so joins never fan out. Each reduction first aggregates per
location spelling (a partial aggregation that also absorbs hot sites on the
map side), then resolves the much smaller set of spellings to keys, then
aggregates again per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.text import coerce_number, first_number, normalize_period, round_half_even_1
from shelfspark.operators.aliases import alias_lookup


def _resolve_reduced(reduced: DataFrame, aliases: DataFrame) -> DataFrame:
    """Inner-join spelling-level partial results to their site keys."""
    return reduced.join(alias_lookup(aliases), on="location", how="inner")


def site_distribution(dissemination: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per site: books distributed (nulls as 0) and its sorted, distinct
    dissemination categories joined by ``'; '`` (null when there are none).
    Subtotal rows (location ``TOTAL``) and unresolved spellings are left out."""
    per_spelling = (
        dissemination.where(F.col("location") != "TOTAL")
        .groupBy("location")
        .agg(
            F.sum(F.coalesce("books_distributed", F.lit(0))).alias("books"),
            F.collect_set("category").alias("cats"),
        )
    )
    per_site = (
        _resolve_reduced(per_spelling, aliases)
        .groupBy("location_key")
        .agg(
            F.sum("books").alias("books_distributed"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("cats")))).alias("cats"),
        )
    )
    return per_site.select(
        "location_key",
        F.col("books_distributed").cast("bigint").alias("books_distributed"),
        F.when(F.size("cats") > 0, F.array_join("cats", "; ")).alias("dissemination_categories"),
    )


def _latest_row(facts: DataFrame, aliases: DataFrame, order: list[Column]) -> DataFrame:
    """Per site, the fact row that is greatest under ``order``.

    Derived sort fields are projected before the aggregation (one evaluation
    per row, inside generated code). ``max(struct(...))`` is an ordinary aggregate, so it is computed partially
    on the map side (per spelling, then per key) instead of sorting a site's
    rows in one task. Struct comparison puts nulls lowest, field by field.
    """
    best = F.max(F.struct(*order)).alias("best")
    per_spelling = facts.groupBy("location").agg(best)
    return (
        _resolve_reduced(per_spelling, aliases)
        .groupBy("location_key")
        .agg(F.max("best").alias("best"))
    )


def _period_rank(period: Column) -> list[Column]:
    """Sort fields that rank a normalised period: null highest, then text."""
    return [period.isNull().alias("p_null"), period.alias("period")]


def latest_enrollment(enrollment: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per site, the children served in its latest enrollment period.

    Latest = greatest normalised period by code point, a null period ranking
    above all; ties go to the later arrival, then the greater workbook, then
    the larger count (null lowest). The chosen row wins even with a null count.
    """
    facts = enrollment.select("location", normalize_period("period").alias("np"), "received_at", "workbook",
                              "enrollment_count")
    order = [*_period_rank(F.col("np")), F.col("received_at"), F.col("workbook"),
             F.col("enrollment_count")]
    latest = _latest_row(facts, aliases, order)
    return latest.select(
        "location_key",
        F.col("best.period").alias("enrollment_period"),
        F.col("best.enrollment_count").alias("children_served"),
    )


def latest_usage(library_usage: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per site, the library-usage figures of its latest period, raw and with
    their first numbers extracted. Ordering as in ``latest_enrollment``, with
    the three raw figures as the last tie-breakers."""
    facts = library_usage.select("location", normalize_period("period").alias("np"), "received_at", "workbook",
                                 "circulation", "program_attendance", "visitation")
    order = [*_period_rank(F.col("np")), F.col("received_at"), F.col("workbook"),
             F.col("circulation"), F.col("program_attendance"), F.col("visitation")]
    latest = _latest_row(facts, aliases, order)
    return latest.select(
        "location_key",
        F.col("best.period").alias("circulation_period"),
        F.col("best.circulation").alias("circulation_raw"),
        F.col("best.program_attendance").alias("program_attendance"),
        F.col("best.visitation").alias("visitation_raw"),
        first_number("best.circulation").alias("circulation_numeric"),
        first_number("best.visitation").alias("visitation_numeric"),
    )


def site_log_totals(reading_logs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per site: total books read and participants meeting the minimum over
    all its reading-log rows; unusable values count 0, so a site whose values
    are all unusable gets 0 rather than null."""
    per_spelling = reading_logs.select(
        "location",
        F.coalesce(coerce_number("books_read"), F.lit(0.0)).alias("b"),
        F.coalesce(coerce_number("met_minimum"), F.lit(0.0)).alias("m"),
    ).groupBy("location").agg(F.sum("b").alias("b"), F.sum("m").alias("m"))
    return (
        _resolve_reduced(per_spelling, aliases)
        .groupBy("location_key")
        .agg(F.sum("b").alias("books_read_total"), F.sum("m").alias("participants_met_minimum"))
    )


def total_activity(circulation: Column, books_read: Column) -> Column:
    """Circulation plus books read; a null term counts 0, both null is null."""
    return F.when(circulation.isNull() & books_read.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(circulation, F.lit(0.0)) + F.coalesce(books_read, F.lit(0.0))
    )


def hub_score(books: Column, activity: Column) -> Column:
    """Books plus a quarter of total activity, nulls as 0."""
    return F.coalesce(books.cast("double"), F.lit(0.0)) + F.lit(0.25) * F.coalesce(activity, F.lit(0.0))


def site_measures(registry: DataFrame, aliases: DataFrame, dissemination: DataFrame,
                  enrollment: DataFrame | None = None, library_usage: DataFrame | None = None,
                  reading_logs: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per registry site with its core measures.

    Columns: location_key, location_name, partner, ecosystem_type,
    books_distributed, children_served, circulation_numeric, books_read_total,
    total_book_activity, hub_score. Sources left as ``None`` give null
    measures (callers that need fewer columns skip those scans entirely).
    Registry columns named in ``keep`` are carried along; ``lfl_boxes`` is
    carried as its coerced number.
    """
    base = registry.select("location_key", "location_name", "partner", "ecosystem_type",
                           *[(coerce_number("lfl_boxes").alias("lfl_boxes") if c == "lfl_boxes" else c)
                             for c in keep])
    out = base.join(site_distribution(dissemination, aliases).select("location_key", "books_distributed"),
                    "location_key", "left")
    if enrollment is not None:
        out = out.join(latest_enrollment(enrollment, aliases).select("location_key", "children_served"),
                       "location_key", "left")
    else:
        out = out.withColumn("children_served", F.lit(None).cast("bigint"))
    if library_usage is not None:
        out = out.join(latest_usage(library_usage, aliases).select("location_key", "circulation_numeric"),
                       "location_key", "left")
    else:
        out = out.withColumn("circulation_numeric", F.lit(None).cast("double"))
    if reading_logs is not None:
        out = out.join(site_log_totals(reading_logs, aliases).select("location_key", "books_read_total"),
                       "location_key", "left")
    else:
        out = out.withColumn("books_read_total", F.lit(None).cast("double"))
    activity = total_activity(F.col("circulation_numeric"), F.col("books_read_total"))
    return out.select(
        "location_key", "location_name", "partner", "ecosystem_type",
        "books_distributed", "children_served", "circulation_numeric", "books_read_total",
        activity.alias("total_book_activity"),
        hub_score(F.col("books_distributed"), activity).alias("hub_score"),
        *keep,
    )


def share_pct(part: Column, total: Column) -> Column:
    """``100 * part / total`` rounded to one decimal, halves to even; null
    when the part is null or the total is 0 or null."""
    x = F.try_divide(F.lit(100.0) * part.cast("double"), total.cast("double"))
    return F.when(part.isNull() | total.isNull() | (total == 0), F.lit(None).cast("double")).otherwise(
        round_half_even_1(x)
    )


def with_books_share(measures: DataFrame) -> DataFrame:
    """Add ``pct_of_ecosystem_books``: each site's share of all registry books.

    The total is a scalar subquery (one value, evaluated once and shipped to
    every task) rather than a window over all rows or a cross join.
    """
    total = measures.select(F.sum("books_distributed")).scalar()
    return measures.withColumn("pct_of_ecosystem_books", share_pct(F.col("books_distributed"), total))
