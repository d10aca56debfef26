"""Data-quality reports: gaps, validation, repeats and reconciliations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.text import coerce_number, first_number, normalize_period, school_year_of, strip_ws
from shelfspark.operators.aliases import alias_lookup

SUBTOTAL = "TOTAL"
ROWS_PER_TASK = 500_000


def gap_flags_column() -> Column:
    """Names of a site's missing fields joined by ``'; '`` ('' when none).

    Expects children_served, books_distributed, lfl_boxes (as a number),
    latitude, longitude, circulation_numeric and books_read_total.
    """
    return F.concat_ws(
        "; ",
        F.when(F.col("children_served").isNull(), F.lit("children_served")),
        F.when(F.col("books_distributed").isNull(), F.lit("books_distributed")),
        F.when(F.col("lfl_boxes").isNull(), F.lit("lfl_boxes")),
        F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("coordinates")),
        F.when(F.col("circulation_numeric").isNull() & F.col("books_read_total").isNull(),
               F.lit("circulation_or_reading_log")),
    )


def site_gap_flags(sites: DataFrame) -> DataFrame:
    return sites.select("location_key", gap_flags_column().alias("data_gaps"))


def gap_report(sites: DataFrame) -> DataFrame:
    """Sites with at least one gap, with name, partner, type, gaps and notes."""
    return (
        sites.withColumn("data_gaps", gap_flags_column())
        .where(F.length("data_gaps") > 0)
        .select("location_key", "location_name", "partner", "ecosystem_type", "data_gaps", "notes")
    )


def coordinate_issues(latitude: str, longitude: str) -> tuple[Column, ...]:
    """What makes a site's coordinates unusable, each null where it doesn't apply."""
    lat, lon = F.col(latitude), F.col(longitude)
    return (
        F.when(lat.isNull() | lon.isNull(), F.lit("coordinates_missing")),
        F.when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), F.lit("coordinates_out_of_range")),
        F.when((lat == 0) & (lon == 0), F.lit("coordinates_zero")),
    )


def registry_issues(registry: DataFrame, site_types: DataFrame) -> DataFrame:
    """Every registry row with its ``issues`` text and ``valid`` flag.

    Issues, in order: coordinates_missing, coordinates_out_of_range,
    coordinates_zero, type_unknown, boxes_unreadable. The type table is a
    small fixed dimension and is broadcast.
    """
    known = F.broadcast(site_types.select(F.col("ecosystem_type").alias("_known_type")).distinct())
    joined = registry.join(known, registry["ecosystem_type"] == known["_known_type"], "left")
    issues = F.concat_ws(
        "; ",
        *coordinate_issues("latitude", "longitude"),
        F.when(F.col("_known_type").isNull(), F.lit("type_unknown")),
        F.when(F.col("lfl_boxes").isNotNull() & coerce_number("lfl_boxes").isNull(),
               F.lit("boxes_unreadable")),
    )
    return joined.withColumn("issues", issues).withColumn("valid", F.col("issues") == "").drop("_known_type")


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows (nulls equal) and repeats of one table.

    Equal rows are counted by a SHA-256 digest of all their values, each with its
    length. There is a task for about every half a million rows, so what one holds doesn't
    grow with the table.
    """
    values = [F.col(c).cast("string") for c in df.columns]
    digest = F.unhex(F.sha2(F.concat(*[
        F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v), F.lit(":"), v)) for v in values]), 256))
    groups = (df.select(digest.alias("row")).repartition(1 + df.count() // ROWS_PER_TASK, "row")
              .groupBy("row").agg(F.count(F.lit(1)).alias("_n")))
    return groups.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
    ).withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct"))


def books_reconciliation(dissemination: DataFrame, aliases: DataFrame) -> DataFrame:
    """Matched plus unmatched detail books against the detail total, and the
    reported subtotal books. Facts are reduced per spelling before the join."""
    is_total = F.col("location").eqNullSafe(SUBTOTAL)
    per_spelling = dissemination.groupBy("location").agg(
        F.sum(F.coalesce("books_distributed", F.lit(0))).alias("books"))
    lookup = alias_lookup(aliases)
    joined = per_spelling.join(lookup, "location", "left")
    detail = ~is_total
    return joined.agg(
        F.coalesce(F.sum(F.when(detail, F.col("books"))), F.lit(0)).cast("bigint").alias("total_books"),
        F.coalesce(F.sum(F.when(detail & F.col("location_key").isNotNull(), F.col("books"))),
                   F.lit(0)).cast("bigint").alias("matched_books"),
        F.coalesce(F.sum(F.when(detail & F.col("location_key").isNull(), F.col("books"))),
                   F.lit(0)).cast("bigint").alias("unmatched_books"),
        F.coalesce(F.sum(F.when(is_total, F.col("books"))), F.lit(0)).cast("bigint").alias("subtotal_books"),
    )


def subtotal_reconciliation(dissemination: DataFrame) -> DataFrame:
    """Per (workbook, category) with a TOTAL row: reported subtotal, sum of
    detail rows, and their difference."""
    is_total = F.col("location").eqNullSafe(SUBTOTAL)
    books = F.coalesce(F.col("books_distributed"), F.lit(0))
    return (
        dissemination.groupBy("workbook", "category")
        .agg(
            F.sum(F.when(is_total, books).otherwise(0)).cast("bigint").alias("subtotal"),
            F.sum(F.when(~is_total, books).otherwise(0)).cast("bigint").alias("detail"),
            F.max(is_total.cast("int")).alias("_has_total"),
        )
        .where(F.col("_has_total") == 1)
        .select("workbook", "category", "subtotal", "detail",
                (F.col("subtotal") - F.col("detail")).alias("difference"))
    )


def sites_without_facts(registry: DataFrame, aliases: DataFrame, dissemination: DataFrame,
                        enrollment: DataFrame, library_usage: DataFrame,
                        reading_logs: DataFrame) -> DataFrame:
    """Registry sites that no fact row of the four site tables reaches."""
    spellings = (
        dissemination.where(F.col("location") != SUBTOTAL).select("location").distinct()
        .unionByName(enrollment.select("location").distinct())
        .unionByName(library_usage.select("location").distinct())
        .unionByName(reading_logs.select("location").distinct())
    )
    reached = spellings.join(alias_lookup(aliases), "location").select("location_key")
    return registry.join(reached, "location_key", "left_anti").select(
        "location_key", "location_name", "partner")


def numeric_parse_audit(library_usage: DataFrame, reading_logs: DataFrame) -> DataFrame:
    """Null / parsed / failed counts of the four free-text measures."""
    def audit(df: DataFrame, table: str, cols: list[str], parse) -> DataFrame:
        aggs = []
        for c in cols:
            v, p = F.col(c), parse(c)
            aggs += [
                F.sum(F.when(v.isNull(), 1).otherwise(0)).alias(f"{c}__null"),
                F.sum(F.when(v.isNotNull() & p.isNotNull(), 1).otherwise(0)).alias(f"{c}__parsed"),
                F.sum(F.when(v.isNotNull() & p.isNull(), 1).otherwise(0)).alias(f"{c}__failed"),
            ]
        wide = df.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     F.coalesce(F.col(f"{c}__null"), F.lit(0)).cast("bigint").alias("n_null"),
                     F.coalesce(F.col(f"{c}__parsed"), F.lit(0)).cast("bigint").alias("n_parsed"),
                     F.coalesce(F.col(f"{c}__failed"), F.lit(0)).cast("bigint").alias("n_failed"))
            for c in cols]))
        return wide.select(F.lit(table).alias("table_name"), "n_rows", stacked.alias("s")).select(
            "table_name", "s.column_name", "n_rows", "s.n_null", "s.n_parsed", "s.n_failed")

    return audit(library_usage, "library_usage", ["circulation", "visitation"], first_number).unionByName(
        audit(reading_logs, "reading_logs", ["books_read", "met_minimum"], coerce_number))


def _month_delays(reading_logs: DataFrame) -> DataFrame:
    """Reading-log rows with a calendar-month period and their delay in
    microseconds from the end of that month to their arrival."""
    period = normalize_period("period")
    month_rows = reading_logs.select("partner", "workbook", period.alias("period"), "received_at").where(
        F.col("period").rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$"))
    month_end = F.add_months(
        F.make_date(F.substring("period", 1, 4).cast("int"), F.substring("period", 6, 2).cast("int"),
                    F.lit(1)), 1).cast("timestamp_ntz")
    return month_rows.withColumn("_delay", F.timestamp_diff("MICROSECOND", month_end, F.col("received_at")))


_DAY_US = 86_400_000_000


def late_log_arrivals(reading_logs: DataFrame, lag_days: int = 90) -> DataFrame:
    """Per reporting month: rows, rows arriving more than ``lag_days`` after
    the month ended, and the largest delay in whole days (floor)."""
    return (
        _month_delays(reading_logs)
        .groupBy("period")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.when(F.col("_delay") > F.lit(lag_days * _DAY_US), 1).otherwise(0)).cast("bigint")
            .alias("n_late"),
            F.max(F.floor(F.col("_delay") / F.lit(_DAY_US))).cast("bigint").alias("max_delay_days"),
        )
    )


def workbook_timeliness(reading_logs: DataFrame, lag_days: int = 90) -> DataFrame:
    """Per partner tag and workbook: monthly log rows, the months they cover,
    and how long after each month's end they arrived (median approximate,
    maximum exact, whole days), plus the rows later than ``lag_days``."""
    days = F.floor(F.col("_delay") / F.lit(_DAY_US))
    return (
        _month_delays(reading_logs)
        .groupBy("partner", "workbook")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.percentile_approx(days, 0.5, 10_000).cast("bigint").alias("median_delay_days"),
            F.max(days).cast("bigint").alias("max_delay_days"),
            F.sum(F.when(F.col("_delay") > F.lit(lag_days * _DAY_US), 1).otherwise(0)).cast("bigint")
            .alias("n_late"),
        )
    )


def resubmitted_log_conflicts(reading_logs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Site-months whose rows disagree on books read: rows, distinct non-null
    values, smallest and largest. Reduced per spelling, period label and value
    first, so labels are normalised on far fewer rows."""
    per_value = (
        reading_logs.groupBy("location", "period", "books_read").agg(F.count(F.lit(1)).alias("n"))
        .select("location", normalize_period("period").alias("period"), coerce_number("books_read").alias("v"), "n")
        .where(F.col("period").rlike(r"^[0-9]{4}-[0-9]{2}$"))
    )
    # One shuffle by site-month serves both aggregates below; a site-month
    # holds only its distinct values at this point.
    per_key_value = (
        per_value.join(alias_lookup(aliases), "location")
        .repartition("location_key", "period")
        .groupBy("location_key", "period", "v").agg(F.sum("n").alias("n"))
    )
    return (
        per_key_value.groupBy("location_key", "period")
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.count("v").alias("n_values"),
            F.min("v").alias("min_books"),
            F.max("v").alias("max_books"),
        )
        .where(F.col("n_values") >= 2)
    )


# Fact tables that carry a period, with the measure columns that make a row a report.
PERIOD_FACT_MEASURES = {
    "enrollment": ("enrollment_count",),
    "library_usage": ("circulation", "program_attendance", "visitation"),
    "reading_logs": ("books_read",),
}


def reporting_completeness(registry: DataFrame, aliases: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per registry site and school year: which period-bearing fact tables
    hold at least one value for it, how many, and which are missing.

    A row counts as a report when one of its measures holds a value (not null,
    not blank) and its period falls in a school year. Each table is reduced
    to distinct (spelling, school year) pairs before the alias join, so a busy
    site contributes a handful of rows to the shuffle, not its row count.
    """
    names = list(tables)
    parts = None
    for name, df in tables.items():
        has_value = None
        for c in PERIOD_FACT_MEASURES[name]:
            v = F.col(c).isNotNull() if dict(df.dtypes)[c] != "string" else (strip_ws(c) != "")
            has_value = v if has_value is None else (has_value | v)
        part = (df.where(has_value)
                .select("location", normalize_period("period").alias("_period"))
                .select("location", school_year_of("_period").alias("school_year"))
                .distinct()
                .select("location", "school_year",
                        *[(F.lit(n == name) & F.col("school_year").isNotNull()).alias(f"has_{n}")
                          for n in names]))
        parts = part if parts is None else parts.unionByName(part)
    flags = [F.max(f"has_{n}").alias(f"has_{n}") for n in names]
    # Rows without a school year are dropped through their flags, after the
    # aggregation: a filter on the year itself would be pushed down to the
    # scan with the whole period rule inlined into it.
    reported = F.greatest(*[F.col(f"has_{n}") for n in names])
    per_spelling = parts.groupBy("location", "school_year").agg(*flags).where(reported)
    per_site = (per_spelling.join(alias_lookup(aliases), "location")
                .groupBy("location_key", "school_year").agg(*flags))
    n_tables = sum(F.col(f"has_{n}").cast("int") for n in names)
    missing = F.concat_ws(", ", *[F.when(~F.col(f"has_{n}"), F.lit(n)) for n in names])
    return (per_site.join(registry.select("location_key", "location_name", "partner"), "location_key")
            .select("location_key", "location_name", "partner", "school_year",
                    *[f"has_{n}" for n in names],
                    n_tables.alias("n_tables_reporting"),
                    F.when(n_tables < len(names), missing).alias("missing_tables")))
