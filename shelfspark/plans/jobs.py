"""Report jobs over a folder of source tables.

Each job takes a session and the folder holding the programme's tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame; nothing is
collected. Jobs read only the tables and columns they need, so Catalyst
prunes every scan to the columns used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.text import coerce_number, first_number, normalize_period, tag_partner
from shelfspark.operators import aliases as al
from shelfspark.operators import geo, grids, history, namesakes, quality, reports, sketches, trends, unpivot
from shelfspark.operators import measures as ms
from shelfspark.operators.depots import book_depots as book_depots_of
from shelfspark.operators.nearest_place import nearest_library as nearest_library_of
from shelfspark.operators.shipments import allocate_shipment
from shelfspark.sources.tables import SITE_FACT_TABLES, TIDY_TABLES, SourceTables


def _sites(t: SourceTables, enrollment=True, usage=True, logs=True,
           keep: tuple[str, ...] = ()) -> DataFrame:
    """site_measures over the folder, scanning only the sources asked for."""
    return ms.site_measures(
        t.site_registry, t.site_aliases, t.dissemination,
        t.enrollment if enrollment else None,
        t.library_usage if usage else None,
        t.reading_logs if logs else None,
        keep=keep,
    )


# Cleaning -------------------------------------------------------------------

def normalize_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw period labels of the three period tables, with their
    canonical form and row counts (null raw labels form one row)."""
    t = SourceTables(spark, folder)
    raw = (t.enrollment.select("period").unionAll(t.library_usage.select("period"))
           .unionAll(t.reading_logs.select("period")))
    counts = raw.groupBy(F.col("period").alias("raw_period")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("raw_period", normalize_period("raw_period").alias("period"), "n_rows")


def extract_usage_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Library-usage rows with the first number of circulation and visitation."""
    u = SourceTables(spark, folder).library_usage
    return u.select("location", "period", "workbook", "received_at",
                    "circulation", first_number("circulation").alias("circulation_numeric"),
                    "visitation", first_number("visitation").alias("visitation_numeric"))


def coerce_log_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Reading-log rows with books read and met minimum as whole-value numbers."""
    r = SourceTables(spark, folder).reading_logs
    return r.select("location", "period", "workbook", "received_at",
                    "books_read", coerce_number("books_read").alias("books_read_num"),
                    "met_minimum", coerce_number("met_minimum").alias("met_minimum_num"))


def tag_location_partner(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dissemination location texts tagged with a partner code."""
    t = SourceTables(spark, folder)
    locs = (t.dissemination.where(F.col("location").isNotNull()).select("location").distinct()
            .withColumn("_codes", t.partner_code_array()))
    return locs.select("location", tag_partner("location", F.col("_codes")).alias("partner"))


def drop_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Dissemination without its TOTAL subtotal rows (null locations stay)."""
    d = SourceTables(spark, folder).dissemination
    return d.where(~F.col("location").eqNullSafe(quality.SUBTOTAL))


def resolve_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Every dissemination row with its resolved site key (or null)."""
    t = SourceTables(spark, folder)
    return al.resolve_locations(t.dissemination, t.site_aliases)


def numeric_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return quality.numeric_parse_audit(t.library_usage, t.reading_logs)


# Per-site reductions -------------------------------------------------------

def site_distribution(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return ms.site_distribution(t.dissemination, t.site_aliases)


def latest_enrollment_per_site(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return ms.latest_enrollment(t.enrollment, t.site_aliases)


def latest_usage_per_site(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return ms.latest_usage(t.library_usage, t.site_aliases)


def site_log_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return ms.site_log_totals(t.reading_logs, t.site_aliases)


def site_measures(spark: SparkSession, folder: str) -> DataFrame:
    return _sites(SourceTables(spark, folder))


def books_share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    sites = _sites(t, enrollment=False, usage=False, logs=False)
    return ms.with_books_share(sites).select("location_key", "books_distributed", "pct_of_ecosystem_books")


def site_gap_flags(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return quality.site_gap_flags(_sites(t, keep=("lfl_boxes", "latitude", "longitude")))


def gap_report(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return quality.gap_report(_sites(t, keep=("lfl_boxes", "latitude", "longitude", "notes")))


def flow_weight(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return geo.flow_weight(_sites(t, enrollment=False))


def hub_ranking(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return reports.hub_ranking(_sites(t, enrollment=False), 10)


def top_hubs_per_partner(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return reports.top_hubs_per_partner(_sites(t, enrollment=False), 3)


# Dashboard reports -----------------------------------------------------------

def ecosystem_kpis(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return reports.ecosystem_kpis(_sites(t, keep=("lfl_boxes",)))


def partner_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return reports.partner_summary(_sites(t, keep=("lfl_boxes",)))


def grand_total_row(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return reports.grand_total_row(_sites(t, keep=("lfl_boxes",)))


def selected_partner_share(spark: SparkSession, folder: str, partner: str = "All") -> DataFrame:
    t = SourceTables(spark, folder)
    summary = reports.partner_summary(_sites(t, usage=False, logs=False, keep=("lfl_boxes",)))
    return reports.selected_partner_share(summary, partner)


def type_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return reports.type_summary(_sites(t, enrollment=False, usage=False, logs=False))


def partner_type_matrix(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return reports.partner_type_matrix(_sites(t, enrollment=False, usage=False, logs=False))


def volume_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return reports.volume_hierarchy(_sites(t, enrollment=False, usage=False, logs=False))


def partner_report(spark: SparkSession, folder: str, partner: str = "Marsh") -> DataFrame:
    t = SourceTables(spark, folder)
    sites = ms.with_books_share(_sites(t, usage=False, logs=False, keep=("lfl_boxes",)))
    return reports.partner_report(sites, partner)


def ordered_sites(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ordered_sites(SourceTables(spark, folder).site_registry)


def metric_series(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return reports.metric_series(_sites(t, logs=False, keep=("lfl_boxes",)))


def filter_sites(spark: SparkSession, folder: str, partner: str = "Heron",
                 types: tuple[str, ...] = ("Primary School", "Public Library")) -> DataFrame:
    reg = SourceTables(spark, folder).site_registry
    return reports.filter_sites(reg, partner, types).select(
        "location_key", "location_name", "partner", "ecosystem_type")


def distinct_site_types(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_site_types(SourceTables(spark, folder).site_registry)


def catalog_categories(spark: SparkSession, folder: str) -> DataFrame:
    return reports.catalog_categories(SourceTables(spark, folder).sheet_catalog)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the six tidy tables, plus assessment rows per partner."""
    t = SourceTables(spark, folder)
    parts = [t.table(name).agg(F.lit(name).alias("table_name"), F.lit(None).cast("string").alias("partner"),
                               F.count(F.lit(1)).alias("n_rows"))
             for name in TIDY_TABLES]
    per_partner = (t.reading_assessments.where(F.col("partner").isNotNull()).groupBy("partner")
                   .agg(F.count(F.lit(1)).alias("n_rows"))
                   .select(F.lit("reading_assessments").alias("table_name"), "partner", "n_rows"))
    out = parts[0]
    for p in parts[1:] + [per_partner]:
        out = out.unionByName(p)
    return out


def partner_table_lookup(spark: SparkSession, folder: str, partner: str | None = "Kite") -> DataFrame:
    """The assessment table for one partner; ``All`` or None returns all rows."""
    return table_lookup(spark, folder, "reading_assessments", partner)


# Tables whose rows belong to one partner, so a partner selection applies.
PARTNER_FILTERED = ("reading_assessments", "site_registry")


def table_lookup(spark: SparkSession, folder: str, name: str, partner: str | None = None) -> DataFrame:
    """Fetch a table by name for the sheet browser. A partner selection
    (``All`` or None for none) narrows only the assessment table and the site
    registry; the other tables are shared by all partners."""
    df = SourceTables(spark, folder).table(name)
    if partner in (None, "All") or name not in PARTNER_FILTERED:
        return df
    return df.where(F.col("partner") == partner)


def workbook_catalog_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog entries with their parsed row counts; an entry for one partner
    counts only that partner's rows of its table."""
    t = SourceTables(spark, folder)
    tagged = None
    for name in TIDY_TABLES:
        part = t.table(name).select(F.lit(name).alias("parsed_key"), "partner")
        tagged = part if tagged is None else tagged.unionAll(part)
    rolled = tagged.rollup("parsed_key", "partner").agg(
        F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("_gid"))
    per_partner = rolled.where((F.col("_gid") == 0) & F.col("partner").isNotNull()).select(
        "parsed_key", F.col("partner").alias("_p"), "rows")
    per_table = rolled.where(F.col("_gid") == 1).select(
        "parsed_key", F.lit("All").alias("_p"), F.col("rows"))
    counts = per_partner.unionByName(per_table)
    cat = t.sheet_catalog
    on = (cat["parsed_key"] == counts["parsed_key"]) & (cat["partner"] == counts["_p"])
    return cat.join(counts, on, "left").select(
        cat["sheet"], cat["category"], cat["partner"], cat["parsed_key"], cat["description"],
        F.coalesce(counts["rows"], F.lit(0)).cast("bigint").alias("rows"))


# Geography -------------------------------------------------------------------

_GEO_KEEP = ("latitude", "longitude")


def point_layer(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return geo.point_layer(_sites(t, usage=False, logs=False, keep=_GEO_KEEP))


def flow_edges(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return geo.flow_edges(_sites(t, enrollment=False, keep=_GEO_KEEP), t.site_types)


def hub_map_layers(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return geo.hub_map_layers(_sites(t, enrollment=False, keep=_GEO_KEEP), t.site_types)


def coverage_kpis(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return geo.coverage_kpis(_sites(t, usage=False, logs=False, keep=_GEO_KEEP))


def map_centroid(spark: SparkSession, folder: str) -> DataFrame:
    return geo.map_centroid(SourceTables(spark, folder).site_registry)


def flow_edge_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Lengths need only where the sites are, so no fact table is read."""
    t = SourceTables(spark, folder)
    nothing = {c: F.lit(None).cast("double") for c in ("books_distributed", "circulation_numeric", "books_read_total")}
    return geo.flow_edge_lengths(geo.flow_edges(t.site_registry.withColumns(nothing), t.site_types))


def site_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return geo.site_density_grid(_sites(t, enrollment=False, usage=False, logs=False, keep=_GEO_KEEP))


# Quality ---------------------------------------------------------------------

def alias_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return al.alias_conflicts(SourceTables(spark, folder).site_aliases)


def unmatched_locations(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return al.unmatched_locations(t.dissemination, t.site_aliases)


def books_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return quality.books_reconciliation(t.dissemination, t.site_aliases)


def subtotal_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.subtotal_reconciliation(SourceTables(spark, folder).dissemination)


def repeated_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    names = ["dissemination", "enrollment", "library_usage", "reading_logs", "reading_scores",
             "reading_assessments", "site_aliases"]
    out = None
    for name in names:
        part = quality.repeated_rows(t.table(name), name)
        out = part if out is None else out.unionByName(part)
    return out


def sites_without_facts(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return quality.sites_without_facts(t.site_registry, t.site_aliases, t.dissemination, t.enrollment,
                                       t.library_usage, t.reading_logs)


def late_log_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_log_arrivals(SourceTables(spark, folder).reading_logs, 90)


def partner_workbook_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """How late each partner's workbooks deliver their monthly reading logs."""
    return quality.workbook_timeliness(SourceTables(spark, folder).reading_logs, 90)


def resubmitted_log_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return quality.resubmitted_log_conflicts(t.reading_logs, t.site_aliases)


# Trends ----------------------------------------------------------------------

def monthly_books_running_total(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return trends.monthly_books_running_total(trends.monthly_books(t.reading_logs, t.site_aliases))


def reading_log_versions(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return trends.reading_log_versions(t.reading_logs, t.site_aliases)


def book_shipment_allocation(spark: SparkSession, folder: str, shipment: int = 1_000_000) -> DataFrame:
    """The next shipment divided among the sites that have children: most to those
    with the fewest books per child."""
    t = SourceTables(spark, folder)
    children = ms.latest_enrollment(t.enrollment, t.site_aliases).where("children_served > 0").select("location_key", "children_served")
    books = ms.site_distribution(t.dissemination, t.site_aliases).select("location_key", "books_distributed")
    sites = (t.site_registry.select("location_key", "partner").join(children, "location_key").join(books, "location_key", "left")
             .fillna(0, "books_distributed"))
    return allocate_shipment(sites, shipment)


def partner_monthly_books(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return trends.partner_monthly_books(trends.monthly_books(t.reading_logs, t.site_aliases), t.site_registry)


def enrollment_trend(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return trends.enrollment_trend(t.enrollment, t.site_aliases)


def score_series(spark: SparkSession, folder: str) -> DataFrame:
    return trends.score_series(SourceTables(spark, folder).reading_scores)


def assessment_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.assessment_trend(SourceTables(spark, folder).reading_assessments)


def reading_beside_results(spark: SparkSession, folder: str) -> DataFrame:
    """Reading results beside the books read per child in the same school year."""
    t = SourceTables(spark, folder)
    return trends.reading_beside_results(
        t.reading_assessments, trends.monthly_books(t.reading_logs, t.site_aliases),
        trends.enrollment_trend(t.enrollment, t.site_aliases), t.site_registry)


def replenishment_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Books each site will log next month, with the past year's forecasts."""
    t = SourceTables(spark, folder)
    return trends.replenishment_forecast(trends.monthly_books(t.reading_logs, t.site_aliases))


def partner_summary_history(spark: SparkSession, folder: str) -> DataFrame:
    """The partner summary as it stood at the end of every month."""
    t = SourceTables(spark, folder)
    return history.partner_summary_history(t.site_registry, t.site_aliases, t.dissemination, t.enrollment,
                                           t.library_usage, t.reading_logs)


def registry_namesakes(spark: SparkSession, folder: str) -> DataFrame:
    """Sites of one partner under one name, with the nearest such namesake."""
    return namesakes.registry_namesakes(SourceTables(spark, folder).site_registry)


def nearest_library(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest library for every other site, to see where children have none within reach."""
    t = SourceTables(spark, folder)
    return nearest_library_of(t.site_registry, ms.latest_enrollment(t.enrollment, t.site_aliases))


def book_depots(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five sites per partner as book depots, and the depot that serves each site."""
    t = SourceTables(spark, folder)
    return book_depots_of(t.site_registry, ms.site_distribution(t.dissemination, t.site_aliases))


# Approximate summaries ---------------------------------------------------------

def approx_books_read_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return sketches.books_read_quantiles(trends.monthly_books(t.reading_logs, t.site_aliases), t.site_registry)


def approx_distinct_spellings_per_site(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return sketches.distinct_spellings_per_site(t.site_aliases, *[t.table(n) for n in SITE_FACT_TABLES])


def approx_heavy_locations(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_locations(SourceTables(spark, folder).reading_logs, 20)


def approx_partner_site_reach(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return sketches.partner_site_reach(trends.monthly_books(t.reading_logs, t.site_aliases), t.site_registry)


# Raw workbook grids ----------------------------------------------------------

def clean_grid_cells(spark: SparkSession, folder: str) -> DataFrame:
    return grids.clean_cells(SourceTables(spark, folder).sheet_grid)


def sheet_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    return grids.sheet_dimensions(SourceTables(spark, folder).sheet_grid)


def score_sheet_sections(spark: SparkSession, folder: str) -> DataFrame:
    return grids.score_sheet_sections(SourceTables(spark, folder).sheet_grid)


def section_rows_until_stop(spark: SparkSession, folder: str) -> DataFrame:
    rows = grids.section_rows(SourceTables(spark, folder).sheet_grid, unpivot.ENROLLMENT_SHEET,
                              unpivot.ENROLLMENT_SECTIONS)
    return rows.select("workbook", "section_start", "row_idx")


def year_header_cells(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return grids.year_header_cells(t.sheet_grid, t.sheet_catalog)


def split_assessment_labels(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return grids.split_assessment_labels(t.sheet_grid, t.sheet_catalog)


def dissemination_list_unpivot(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return unpivot.dissemination_list(t.sheet_grid, t.partner_code_array())


def usage_block_unpivot(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return unpivot.usage_blocks(t.sheet_grid, t.partner_code_array())


def enrollment_block_unpivot(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return unpivot.enrollment_blocks(t.sheet_grid, t.partner_code_array())


def reading_log_block_unpivot(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return unpivot.reading_log_blocks(t.sheet_grid, t.partner_code_array())


def paired_scores_unpivot(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return unpivot.paired_scores(t.sheet_grid, t.partner_code_array())


def assessment_year_melt(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return unpivot.assessment_year_melt(t.sheet_grid, t.sheet_catalog)


# Alias graph -----------------------------------------------------------------

def alias_components(spark: SparkSession, folder: str) -> DataFrame:
    return al.alias_components(SourceTables(spark, folder).site_aliases)


def fuzzy_alias_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return al.fuzzy_alias_suggestions(t.site_registry, t.site_aliases,
                                      *[t.table(n) for n in SITE_FACT_TABLES])


# Exports ---------------------------------------------------------------------

def dashboard_export(spark: SparkSession, folder: str) -> DataFrame:
    """The 16-column, report-headed export of the site master (what GIS and
    dashboard tools load), in report order."""
    from shelfspark.operators import master as mst

    t = SourceTables(spark, folder)
    master = mst.build_master(t.site_registry, t.site_aliases, t.dissemination, t.enrollment,
                              t.library_usage, t.reading_logs)
    return mst.dashboard_export(master.orderBy(*mst.master_order()))


def notebook_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """The short missing-data list: site name, partner and gaps for sites
    with at least one gap, sorted by partner, then name and key."""
    t = SourceTables(spark, folder)
    gaps = quality.gap_report(_sites(t, keep=("lfl_boxes", "latitude", "longitude", "notes")))
    return gaps.orderBy(F.col("partner").asc_nulls_last(), F.col("location_name").asc_nulls_last(),
                        "location_key").select("location_name", "partner", "data_gaps")


def alias_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each fact table (rows and books) reaches a site through an
    exact alias, per partner tag: the size of the spelling problem."""
    t = SourceTables(spark, folder)
    return al.alias_coverage(t.site_aliases, {n: t.table(n) for n in SITE_FACT_TABLES})


def site_reporting_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and school year, which of enrollment, library usage and
    reading logs reported a value: shows the partners whose workbooks arrive
    incomplete. Sorted by partner, site key and school year."""
    t = SourceTables(spark, folder)
    out = quality.reporting_completeness(
        t.site_registry, t.site_aliases,
        {n: t.table(n) for n in quality.PERIOD_FACT_MEASURES})
    return out.orderBy(F.col("partner").asc_nulls_last(), "location_key", "school_year")
