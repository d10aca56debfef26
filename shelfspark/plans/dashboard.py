"""Every report table behind the dashboard for one selection.

A selection is a partner (``All`` for every partner), a list of site types
(empty for all) and a hubs-only switch. The order of composition matters:

- site shares are computed over all sites *before* filtering;
- the partner summary and the partner report read the unfiltered sites;
- the hubs-only switch narrows the map layers (points, centroid, flow
  edges) but not the coverage figures.

The site frame is built once and cached, since every report reads it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators import geo, quality, reports
from shelfspark.operators import measures as ms
from shelfspark.session import checkpoint_root
from shelfspark.sources.tables import SourceTables

HUB_MAP_SIZE = 8


def report_set(spark: SparkSession, folder: str, partner: str | None = "All",
               types: Sequence[str] | None = (), hubs_only: bool = False) -> dict[str, DataFrame]:
    """Report name -> DataFrame for one dashboard selection."""
    t = SourceTables(spark, folder)
    # All reports start from the sites; Spark deletes their file once no report refers to it.
    checkpoint_root(spark)
    sites = ms.with_books_share(ms.site_measures(
        t.site_registry, t.site_aliases, t.dissemination, t.enrollment, t.library_usage, t.reading_logs,
        keep=("lfl_boxes", "latitude", "longitude", "notes"))).checkpoint()
    selected = reports.filter_sites(sites, partner, types)
    located = geo.located(selected)
    map_sites = (located.orderBy(F.col("hub_score").desc(), F.col("location_key").asc()).limit(HUB_MAP_SIZE)
                 if hubs_only else located)
    out = {
        "ecosystem_kpis": reports.ecosystem_kpis(selected),
        "partner_summary": reports.partner_summary(sites),
        "selected_partner_share": reports.selected_partner_share(reports.partner_summary(sites), partner),
        "type_summary": reports.type_summary(selected),
        "partner_type_matrix": reports.partner_type_matrix(selected),
        "volume_hierarchy": reports.volume_hierarchy(selected),
        "metric_series": reports.metric_series(selected),
        "hub_ranking": reports.hub_ranking(selected, 10),
        "coverage_kpis": geo.coverage_kpis(selected),
        "map_centroid": geo.map_centroid(map_sites),
        "point_layer": geo.point_layer(map_sites),
        "flow_edges": geo.flow_edges(map_sites, t.site_types, distributed=not hubs_only),
        "gap_report": quality.gap_report(selected),
        "grand_total_row": reports.grand_total_row(sites),
    }
    if partner not in (None, "All"):
        out["partner_report"] = reports.partner_report(sites, partner)
    return out


def dashboard_report_set(spark: SparkSession, folder: str, partner: str | None = "All",
                         types: Sequence[str] | None = (), hubs_only: bool = False) -> DataFrame:
    """All reports of one selection in one long table: the report name and
    each of its rows as JSON."""
    parts = []
    for name, df in report_set(spark, folder, partner, types, hubs_only).items():
        parts.append(df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
