"""Approximate summaries for hot-site and reach monitoring.

They use mergeable sketches (quantile summaries and HyperLogLog++), which
Spark computes partially in every task and merges after the shuffle, so a
site or partner holding a large share of the rows costs no more than any
other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.operators.aliases import alias_lookup

QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def books_read_quantiles(monthly: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registry partner: number of site-months and approximate 50th and
    90th percentiles of monthly books read per site."""
    with_partner = monthly.join(registry.select("location_key", "partner"), "location_key")
    q = F.percentile_approx("books_read", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        with_partner.groupBy("partner")
        .agg(F.count(F.lit(1)).alias("n_site_months"), q.alias("_q"))
        .select("partner", "n_site_months", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def distinct_spellings_per_site(aliases: DataFrame, *facts: DataFrame) -> DataFrame:
    """Per resolved site: number of distinct location texts that name it across
    the given fact tables. Texts are reduced to distinct ones before the join, so
    counting them exactly costs less than a sketch per site would."""
    spellings = None
    for df in facts:
        s = df.select("location").distinct()
        spellings = s if spellings is None else spellings.unionByName(s)
    return (
        spellings.distinct().join(alias_lookup(aliases), "location")
        .groupBy("location_key")
        .agg(F.count(F.lit(1)).alias("n_spellings"))
    )


def heavy_locations(reading_logs: DataFrame, k: int = 20) -> DataFrame:
    """The k location texts with the most reading-log rows.

    Counting per text is a partial aggregation (a hot text is pre-counted in
    every task), and the top-k keeps at most k rows per task, so the counts
    returned are exact, well inside any sketch's error bound.
    """
    counts = (
        reading_logs.where(F.col("location").isNotNull())
        .groupBy("location").agg(F.count(F.lit(1)).alias("approx_rows"))
    )
    top = counts.orderBy(F.col("approx_rows").desc(), F.col("location").asc()).limit(k)
    # At most k rows remain, so a single ordered window is bounded.
    rank = F.row_number().over(Window.orderBy(F.col("approx_rows").desc(), F.col("location").asc()))
    return top.select("location", "approx_rows", rank.cast("int").alias("rank"))


def partner_site_reach(monthly: DataFrame, registry: DataFrame) -> DataFrame:
    """Per (registry partner, month): approximate distinct sites logging."""
    with_partner = monthly.join(registry.select("location_key", "partner"), "location_key")
    return with_partner.groupBy("partner", "period").agg(
        F.approx_count_distinct("location_key", DISTINCT_RSD).alias("n_sites"))
