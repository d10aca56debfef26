"""Declared schemas of the programme's tables and their readers.

Tables are stored one per Parquet path, ``<folder>/<name>.parquet``. Readers
always pass the declared schema, so a scan never infers types and Catalyst
can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.sources.csv import read_csv

ARRIVAL = "workbook string, received_at timestamp_ntz"

SCHEMAS: dict[str, str] = {
    "partner_codes": "partner string, position int, display_name string",
    "site_types": "ecosystem_type string, type_rank int",
    "sheet_catalog": "sheet string, category string, partner string, parsed_key string, description string",
    "site_registry": (
        "location_key string, location_name string, partner string, ecosystem_type string, "
        "latitude double, longitude double, lfl_boxes string, coordinates_verified boolean, notes string"
    ),
    "site_aliases": "location string, location_key string",
    "dissemination": f"category string, partner string, location string, books_distributed bigint, {ARRIVAL}",
    "enrollment": (
        "category string, partner string, location string, period string, enrollment_count bigint, "
        f"notes string, {ARRIVAL}"
    ),
    "library_usage": (
        "category string, partner string, location string, period string, circulation string, "
        f"program_attendance string, visitation string, {ARRIVAL}"
    ),
    "reading_logs": (
        "category string, partner string, location string, period string, books_read string, "
        f"met_minimum string, notes string, {ARRIVAL}"
    ),
    "reading_scores": (
        "section string, school_year string, partner string, metric string, value string, "
        f"student_count string, {ARRIVAL}"
    ),
    "reading_assessments": (
        "partner string, source_sheet string, section string, entity string, metric string, "
        f"student_group string, school_year string, value string, notes string, {ARRIVAL}"
    ),
    "sheet_grid": "workbook string, sheet string, row_idx int, cells array<string>",
}

# The six tidy fact tables, in the order reports list them.
TIDY_TABLES = (
    "reading_assessments",
    "reading_scores",
    "library_usage",
    "enrollment",
    "reading_logs",
    "dissemination",
)

# The four fact tables that name sites by a location spelling.
SITE_FACT_TABLES = ("dissemination", "enrollment", "library_usage", "reading_logs")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, form: str = "parquet") -> DataFrame:
    """Read one table of the folder with its declared schema, from
    ``<name>.parquet`` or, with ``form="csv"``, from headed ``<name>.csv``."""
    if form == "csv":
        return read_csv(spark, f"{folder.rstrip('/')}/{name}.csv", SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_stream(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream of arriving files.

    The path may be a folder that files land in, or a single file; a single
    file is addressed through a glob so the file source can watch it.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


class SourceTables:
    """Lazy access to the tables of one folder: ``tables.dissemination``.
    ``form`` is ``parquet`` or ``csv``, by default as ``spark.shelfspark.tableFormat`` says."""

    def __init__(self, spark: SparkSession, folder: str, form: str | None = None):
        self.spark = spark
        self.folder = folder
        self.form = form or spark.conf.get("spark.shelfspark.tableFormat", "parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name, self.form)

    def partner_code_array(self) -> Column:
        """Partner codes ordered by position, as one array value (a scalar
        subquery evaluated once per query; nothing is collected)."""
        ordered = F.array_sort(F.collect_list(F.struct("position", "partner")))
        return self.partner_codes.select(F.transform(ordered, lambda s: s["partner"])).scalar()
