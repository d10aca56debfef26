"""Dashboard reports derived from the per-site measures.

Inputs named ``sites`` are frames with one row per registry site carrying
the columns of ``site_measures`` (plus ``lfl_boxes`` as a number where a
report needs boxes). Sums that see no value give 0, never null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.operators.measures import share_pct
from shelfspark.operators.ordering import positions
from shelfspark.functions.text import round_half_even_1


def _sum0(c: str, dtype: str = "bigint"):
    zero = F.lit(0).cast(dtype)
    return F.coalesce(F.sum(F.col(c)).cast(dtype), zero)


def ecosystem_kpis(sites: DataFrame) -> DataFrame:
    """One row: site count and six totals."""
    return sites.agg(
        F.count(F.lit(1)).alias("locations"),
        _sum0("children_served").alias("children_served"),
        _sum0("books_distributed").alias("books_distributed"),
        _sum0("lfl_boxes", "double").alias("lfl_boxes"),
        _sum0("circulation_numeric", "double").alias("books_in_circulation"),
        _sum0("books_read_total", "double").alias("replenishment_books_read"),
        _sum0("total_book_activity", "double").alias("total_book_activity"),
    )


def _partner_sums(sites: DataFrame, group: Sequence[str]) -> DataFrame:
    return sites.groupBy(*group).agg(
        F.count(F.lit(1)).alias("locations"),
        _sum0("children_served").alias("children_served"),
        _sum0("books_distributed").alias("books_distributed"),
        _sum0("lfl_boxes", "double").alias("lfl_boxes"),
        _sum0("books_read_total", "double").alias("books_read_total"),
        _sum0("circulation_numeric", "double").alias("circulation"),
    )


def partner_summary(sites: DataFrame) -> DataFrame:
    """Per partner: sites, five totals and the share of all books."""
    sums = _partner_sums(sites, ["partner"])
    total = sums.select(F.sum("books_distributed")).scalar()
    return sums.withColumn("pct_of_ecosystem_books", share_pct(F.col("books_distributed"), total))


def grand_total_row(sites: DataFrame) -> DataFrame:
    """The all-sites row: partner ``ALL``, the partner-summary sums, share 100.
    A global aggregate, so it exists even for an empty registry."""
    sums = _partner_sums(sites, [])
    return sums.select(
        F.lit("ALL").alias("partner"), "locations", "children_served", "books_distributed",
        "lfl_boxes", "books_read_total", "circulation",
        F.lit(100.0).alias("pct_of_ecosystem_books"),
    )


def selected_partner_share(summary: DataFrame, partner: str | None = "All") -> DataFrame:
    """The partner summary narrowed to a selection (``All`` keeps every
    partner), with each partner's share of the selection's books."""
    kept = summary if partner in (None, "All") else summary.where(F.col("partner") == partner)
    total = kept.select(F.sum("books_distributed")).scalar()
    return kept.select(
        "partner", "children_served", "books_distributed",
        share_pct(F.col("books_distributed"), total).alias("share_of_selection"),
    )


def type_summary(sites: DataFrame) -> DataFrame:
    """Books per non-null site type, ranked largest first (ties by type)."""
    sums = (
        sites.where(F.col("ecosystem_type").isNotNull())
        .groupBy("ecosystem_type")
        .agg(_sum0("books_distributed").alias("books_distributed"))
    )
    ranked = positions(sums, [F.col("books_distributed").desc(), F.col("ecosystem_type").asc()],
                       name="rank")
    return ranked.select("ecosystem_type", "books_distributed", F.col("rank").cast("int").alias("rank"))


def partner_type_matrix(sites: DataFrame) -> DataFrame:
    """Partner x type cells of books over typed sites; absent pairs are 0.

    As in a pivot, the distinct types travel as one value (a scalar subquery
    holding the sorted type list, evaluated once) and every partner row is
    expanded over that list; the observed sums are then joined on.
    """
    typed = sites.where(F.col("ecosystem_type").isNotNull())
    sums = typed.groupBy("partner", "ecosystem_type").agg(F.sum("books_distributed").alias("b"))
    type_list = typed.select(F.array_sort(F.collect_set("ecosystem_type"))).scalar()
    cells = typed.select("partner").distinct().select("partner", F.explode(type_list).alias("ecosystem_type"))
    on = cells["partner"].eqNullSafe(sums["partner"]) & (cells["ecosystem_type"] == sums["ecosystem_type"])
    return cells.join(sums, on, "left").select(
        cells["partner"], cells["ecosystem_type"],
        F.coalesce(sums["b"], F.lit(0)).cast("bigint").alias("books_distributed"),
    )


def volume_hierarchy(sites: DataFrame) -> DataFrame:
    """Books at partner, partner-type and partner-type-name levels over sites
    with a books figure; null is a group value; no grand total."""
    have = sites.where(F.col("books_distributed").isNotNull())
    rolled = have.rollup("partner", "ecosystem_type", "location_name").agg(
        F.sum("books_distributed").cast("bigint").alias("books_distributed"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1)
    return (
        rolled.withColumn("level", level.cast("int"))
        .where(F.col("level").isNotNull())
        .select("level", "partner", "ecosystem_type", "location_name", "books_distributed")
    )


def partner_report(sites: DataFrame, partner: str) -> DataFrame:
    """One partner's site rows followed by a ``Total`` row whose share is the
    sum of the already rounded site shares, rounded again (halves to even).
    ``sites`` must carry ``pct_of_ecosystem_books`` computed over all partners."""
    detail = sites.where(F.col("partner") == partner).select(
        "location_key",
        F.col("location_name").alias("location"),
        F.col("ecosystem_type").alias("type"),
        "children_served", "books_distributed", "pct_of_ecosystem_books", "lfl_boxes",
        F.lit(False).alias("is_total"),
    )
    total = detail.agg(
        F.lit(None).cast("string").alias("location_key"),
        F.lit("Total").alias("location"),
        F.lit("All types").alias("type"),
        _sum0("children_served").alias("children_served"),
        _sum0("books_distributed").alias("books_distributed"),
        round_half_even_1(F.coalesce(F.sum("pct_of_ecosystem_books"), F.lit(0.0))).alias(
            "pct_of_ecosystem_books"),
        _sum0("lfl_boxes", "double").alias("lfl_boxes"),
        F.lit(True).alias("is_total"),
    )
    return detail.unionByName(total)


def ordered_sites(registry: DataFrame) -> DataFrame:
    """Registry sites in report order (partner, type, name; nulls last; key
    breaks ties) with a 1-based position."""
    order = [F.col("partner").asc_nulls_last(), F.col("ecosystem_type").asc_nulls_last(),
             F.col("location_name").asc_nulls_last(), F.col("location_key").asc()]
    ranked = positions(registry.select("location_key", "partner", "ecosystem_type", "location_name"),
                       order)
    return ranked.select("position", "location_key", "partner", "ecosystem_type", "location_name")


def metric_series(sites: DataFrame) -> DataFrame:
    """Bar-chart series: sites in ascending order of one measure.

    Books, children and circulation list sites with a value; boxes list every
    site with null as 0, but only when the boxes total is positive.
    """
    def series(measure: str, value):
        return sites.select(F.lit(measure).alias("measure"), "location_key", "location_name",
                            value.cast("double").alias("value"))

    boxes_total = sites.select(F.coalesce(F.sum("lfl_boxes"), F.lit(0.0))).scalar()
    parts = [
        series("books_distributed", F.col("books_distributed")).where(F.col("value").isNotNull()),
        series("children_served", F.col("children_served")).where(F.col("value").isNotNull()),
        series("circulation_numeric", F.col("circulation_numeric")).where(F.col("value").isNotNull()),
        series("lfl_boxes", F.coalesce(F.col("lfl_boxes"), F.lit(0.0))).where(boxes_total > 0),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    ranked = positions(rows, [F.col("value").asc(), F.col("location_key").asc()], partition_by=["measure"])
    return ranked.select("measure", "position", "location_key", "location_name", "value")


def hub_ranking(sites: DataFrame, n: int = 10) -> DataFrame:
    """The n sites with the highest hub score (ties by key), ranked 1..n.
    A top-n sort keeps at most n rows per task before the final merge."""
    top = sites.orderBy(F.col("hub_score").desc(), F.col("location_key").asc()).limit(n)
    # At most n rows remain, so a single ordered window is bounded.
    rank = F.row_number().over(Window.orderBy(F.col("hub_score").desc(), F.col("location_key").asc()))
    return top.select(
        rank.cast("int").alias("rank"), "location_key", "location_name", "partner",
        "books_distributed", "total_book_activity", "hub_score",
    )


def top_hubs_per_partner(sites: DataFrame, n: int = 3) -> DataFrame:
    """The n highest-scoring sites within each partner (ties by key).

    The rank filter right after the window lets Spark apply a group limit
    before the shuffle, so a huge partner sends only n rows per task.
    """
    w = Window.partitionBy("partner").orderBy(F.col("hub_score").desc(), F.col("location_key").asc())
    return (
        sites.select("partner", "location_key", "location_name", "hub_score")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("partner", F.col("rank").cast("int").alias("rank"), "location_key", "location_name",
                "hub_score")
    )


def filter_sites(registry: DataFrame, partner: str | None = "All",
                 types: Sequence[str] | None = ()) -> DataFrame:
    """Dashboard site filter: ``All``/None disables the partner test, an empty
    list (or None) disables the type test; matches are exact."""
    out = registry
    if partner not in (None, "All"):
        out = out.where(F.col("partner") == partner)
    if types:
        out = out.where(F.col("ecosystem_type").isin(*types))
    return out


def distinct_site_types(registry: DataFrame) -> DataFrame:
    """Sorted non-null site types (exact text) with their 1-based position."""
    types = registry.where(F.col("ecosystem_type").isNotNull()).select("ecosystem_type").distinct()
    ranked = positions(types, [F.col("ecosystem_type").asc()])
    return ranked.select("ecosystem_type", F.col("position").cast("int").alias("position"))


def catalog_categories(catalog: DataFrame) -> DataFrame:
    """Catalog sheets by category, with the category's rank and sheet count.
    The catalog is a small fixed table, so plain windows are fine here."""
    return catalog.select(
        "category", "sheet",
        F.dense_rank().over(Window.orderBy("category")).cast("int").alias("category_position"),
        F.count(F.lit(1)).over(Window.partitionBy("category")).alias("sheet_count"),
    )
