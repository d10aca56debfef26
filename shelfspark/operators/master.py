"""The site master table: one row per registry site with every measure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.text import coerce_number
from shelfspark.operators.measures import (
    latest_enrollment,
    latest_usage,
    share_pct,
    site_distribution,
    site_log_totals,
    total_activity,
)

MASTER_COLUMNS = (
    "location_key", "location_name", "partner", "ecosystem_type", "children_served",
    "enrollment_period", "books_distributed", "pct_of_ecosystem_books", "lfl_boxes",
    "books_read_total", "replenishment_books_read", "books_in_circulation", "total_book_activity",
    "participants_met_minimum", "circulation_numeric", "circulation_period", "circulation_raw",
    "program_attendance", "visitation_numeric", "visitation_raw", "latitude", "longitude",
    "dissemination_categories", "notes",
)

NOTEBOOK_MASTER_COLUMNS = (
    "location_key", "location_name", "partner", "ecosystem_type", "children_served",
    "enrollment_period", "books_distributed", "pct_of_ecosystem_books", "lfl_boxes",
    "books_read_total", "participants_met_minimum", "circulation_numeric", "circulation_period",
    "circulation_raw", "program_attendance", "visitation_numeric", "visitation_raw", "latitude",
    "longitude", "coordinates_verified", "dissemination_categories", "notes", "data_gaps",
)

# Dashboard export: master column -> report heading, in export order.
EXPORT_HEADINGS = (
    ("location_key", "location_key"),
    ("location_name", "Location Name"),
    ("partner", "Partner"),
    ("ecosystem_type", "Ecosystem Type"),
    ("children_served", "Total Children Served"),
    ("books_distributed", "Total Books Distributed"),
    ("pct_of_ecosystem_books", "% of Ecosystem Books"),
    ("lfl_boxes", "Little Free Library Boxes"),
    ("books_in_circulation", "Books In Circulation (Library)"),
    ("replenishment_books_read", "Replenishment (Reading Logs)"),
    ("total_book_activity", "Total Book Activity"),
    ("circulation_period", "Circulation Period"),
    ("circulation_raw", "Circulation Notes"),
    ("visitation_numeric", "Visitation (numeric)"),
    ("latitude", "Latitude"),
    ("longitude", "Longitude"),
)

def master_order() -> list:
    """Report order: partner, type, name (nulls last), key to break ties."""
    return [F.col(c).asc_nulls_last() for c in ("partner", "ecosystem_type", "location_name", "location_key")]


def combine_site_facts(registry: DataFrame, distribution: DataFrame, enrollment_latest: DataFrame,
                       usage_latest: DataFrame, log_totals: DataFrame) -> DataFrame:
    """Join the registry to four per-site reductions (each unique by key) and
    derive the master columns. Every registry row survives."""
    wide = (
        registry.join(distribution, "location_key", "left")
        .join(enrollment_latest, "location_key", "left")
        .join(usage_latest, "location_key", "left")
        .join(log_totals, "location_key", "left")
    )
    wide = (
        wide.withColumn("lfl_boxes", coerce_number("lfl_boxes"))
        .withColumn("replenishment_books_read", F.col("books_read_total"))
        .withColumn("books_in_circulation", F.col("circulation_numeric"))
        .withColumn("total_book_activity",
                    total_activity(F.col("circulation_numeric"), F.col("books_read_total")))
    )
    total = wide.select(F.sum("books_distributed")).scalar()
    wide = wide.withColumn("pct_of_ecosystem_books", share_pct(F.col("books_distributed"), total))
    return wide


def build_master(registry: DataFrame, aliases: DataFrame, dissemination: DataFrame,
                 enrollment: DataFrame, library_usage: DataFrame, reading_logs: DataFrame,
                 columns=MASTER_COLUMNS) -> DataFrame:
    """The 24-column site master (or another projection of the same wide row)."""
    wide = combine_site_facts(
        registry,
        site_distribution(dissemination, aliases),
        latest_enrollment(enrollment, aliases),
        latest_usage(library_usage, aliases),
        site_log_totals(reading_logs, aliases),
    )
    if "data_gaps" in columns:
        from shelfspark.operators.quality import gap_flags_column
        wide = wide.withColumn("data_gaps", gap_flags_column())
    return wide.select(*columns)


def dashboard_export(master: DataFrame) -> DataFrame:
    """The 16-column export with report headings."""
    return master.select(*[F.col(src).alias(dst) for src, dst in EXPORT_HEADINGS])
