"""The partner summary as it stood at the end of every month.

Facts are first reduced per spelling and month of arrival, then per site and
month. What changes in a month is summed per partner, and a running total over a
partner's months gives its figures: the fact tables are read once and no site is
repeated, however many months there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.text import coerce_number, first_number, normalize_period
from shelfspark.operators.aliases import alias_lookup
from shelfspark.operators.measures import share_pct


def _arrival_month() -> Column:
    return F.substring(F.col("received_at").cast("string"), 1, 7).alias("month")


def _latest(*payload: str) -> Column:
    """The row a site's latest period is taken from: null periods rank highest,
    then the period's text, arrival, workbook and figures."""
    period = F.col("np")
    return F.max(F.struct(period.isNull().alias("p_null"), period.alias("period"), "received_at", "workbook", *payload))


def _changes(aliases: DataFrame, dissemination: DataFrame, enrollment: DataFrame, library_usage: DataFrame,
             reading_logs: DataFrame) -> DataFrame:
    """Per site and month of arrival: what that month's rows add or put forward."""
    books = (dissemination.where(F.col("location") != "TOTAL").groupBy("location", _arrival_month())
             .agg(F.sum("books_distributed").alias("books")))
    children = (enrollment.withColumn("np", normalize_period("period")).groupBy("location", _arrival_month())
                .agg(_latest("enrollment_count").alias("enrolled")))
    usage = (library_usage.withColumn("np", normalize_period("period")).groupBy("location", _arrival_month())
             .agg(_latest("circulation", "program_attendance", "visitation").alias("used")))
    logs = reading_logs.groupBy("location", _arrival_month()).agg(F.sum(coerce_number("books_read")).alias("read"))
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (books, children, usage, logs))
    return (
        parts.join(alias_lookup(aliases), "location").groupBy("location_key", "month")
        .agg(F.sum("books").alias("books"), F.max("enrolled").alias("enrolled"), F.max("used").alias("used"),
             F.sum("read").alias("read"))
    )


def partner_summary_history(registry: DataFrame, aliases: DataFrame, dissemination: DataFrame, enrollment: DataFrame,
                            library_usage: DataFrame, reading_logs: DataFrame) -> DataFrame:
    """One row per month in which facts arrived and registry partner, with the
    partner summary's figures over the facts received by the month's end.

    Registry and aliases count as they are now. Rows that arrive later never
    change an earlier month, and the last month equals today's summary.
    """
    facts = (dissemination, enrollment, library_usage, reading_logs)
    months = reduce(DataFrame.union, (f.select(_arrival_month()).distinct() for f in facts))
    # One short text for each calendar month with arrivals.
    month_list = months.select(F.array_sort(F.collect_set("month"))).scalar()

    # A site has at most one row a month here, so its window stays short.
    by_month = Window.partitionBy("location_key").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    standing = _changes(aliases, *facts).select(
        "location_key", "month", F.col("books").alias("books_distributed"), F.col("read").alias("books_read_total"),
        F.coalesce(F.max("enrolled").over(so_far)["enrollment_count"], F.lit(0)).alias("children_served"),
        F.coalesce(first_number(F.max("used").over(so_far)["circulation"]), F.lit(0.0)).alias("circulation"),
    )
    # The latest row of a site replaces the one before: only the difference counts.
    changes = standing.withColumns({c: F.col(c) - F.coalesce(F.lag(c).over(by_month), F.lit(0)) for c in ("children_served", "circulation")})
    figures = ["children_served", "books_distributed", "books_read_total", "circulation"]
    every = registry.select("partner").distinct().withColumn("month", F.explode(month_list))
    monthly = (
        changes.join(registry.select("location_key", "partner"), "location_key").select("month", "partner", *figures)
        .unionByName(every, allowMissingColumns=True)
        .groupBy("partner", "month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in figures])
    )
    partner_so_far = Window.partitionBy("partner").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    sums = monthly.select("month", "partner", *[F.sum(c).over(partner_so_far).alias(c) for c in figures])
    totals = sums.groupBy("month").agg(F.sum("books_distributed").alias("all_books"))
    return sums.join(totals, "month").select(
        "month", "partner", F.col("children_served").cast("bigint").alias("children_served"),
        F.col("books_distributed").cast("bigint").alias("books_distributed"),
        F.col("books_read_total").cast("double").alias("books_read_total"),
        F.col("circulation").cast("double").alias("circulation"),
        share_pct(F.col("books_distributed"), F.col("all_books")).alias("pct_of_ecosystem_books"),
    )
