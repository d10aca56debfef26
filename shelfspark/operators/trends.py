"""Time series per site, partner and test: monthly books, school-year
enrollment, test scores and report-card values.

Windows here are partitioned by a site or series key and only ever see that
series' reporting periods (already aggregated to one row per period), so a
window group is bounded by the number of periods, not by the fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.text import coerce_number, is_month, is_school_year, normalize_period, school_year_of_month
from shelfspark.operators.aliases import alias_lookup


def monthly_books(reading_logs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per (site, month): books read (unusable values as 0) and row count.

    Reduced per spelling and period label before labels are normalised and
    spellings resolved, so both work on far fewer rows. The reduced rows
    are then clustered by site alone: the per-site sum needs no second
    shuffle, and the site windows and registry joins downstream reuse the
    same partitioning. A site holds at most one row per spelling and month
    here, so clustering by site cannot build a hot partition."""
    per_spelling = (
        reading_logs.groupBy("location", "period")
        .agg(F.sum(F.coalesce(coerce_number("books_read"), F.lit(0.0))).alias("b"), F.count(F.lit(1)).alias("n"))
        .withColumn("period", normalize_period("period"))
        .where(is_month("period"))
    )
    return (
        per_spelling.join(alias_lookup(aliases), "location")
        .repartition("location_key")
        .groupBy("location_key", "period")
        .agg(F.sum("b").alias("books_read"), F.sum("n").cast("bigint").alias("n_rows"))
    )


def monthly_books_running_total(monthly: DataFrame) -> DataFrame:
    """Add each site's running total of books read up to each month."""
    w = Window.partitionBy("location_key").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("location_key", "period", "books_read",
                          F.sum("books_read").over(w).alias("running_total"))


def partner_monthly_books(monthly: DataFrame, registry: DataFrame) -> DataFrame:
    """Books read per (partner, month), per partner, and overall."""
    with_partner = monthly.join(registry.select("location_key", "partner"), "location_key")
    rolled = with_partner.rollup("partner", "period").agg(
        F.sum("books_read").alias("books_read"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "partner", "period", "books_read", "n_rows")


def enrollment_trend(enrollment: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per (site, school year): children served from the latest-arriving row
    (then greatest workbook, then largest count), and the change from the
    site's previous reported school year."""
    best = F.max(F.struct("received_at", "workbook", "enrollment_count")).alias("best")
    per_spelling = (
        enrollment.select("location", normalize_period("period").alias("period"),
                          "received_at", "workbook", "enrollment_count")
        .where(is_school_year("period"))
        .groupBy("location", "period").agg(best)
    )
    # Clustered by site alone, as in monthly_books: the window below reuses it.
    per_key = (
        per_spelling.join(alias_lookup(aliases), "location")
        .repartition("location_key")
        .groupBy("location_key", "period").agg(F.max("best").alias("best"))
        .select("location_key", "period", F.col("best.enrollment_count").alias("children_served"))
    )
    w = Window.partitionBy("location_key").orderBy("period")
    return per_key.select(
        "location_key", "period", "children_served",
        F.lag("period").over(w).alias("prev_period"),
        (F.col("children_served") - F.lag("children_served").over(w)).alias("change"),
    )


def score_series(reading_scores: DataFrame) -> DataFrame:
    """Per (partner, section, term): rows, mean score and mean students."""
    return (
        reading_scores.select("partner", "section", normalize_period("school_year").alias("term"),
                              coerce_number("value").alias("v"), coerce_number("student_count").alias("s"))
        .where(F.col("term").isNotNull())
        .groupBy("partner", "section", "term")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("v").alias("mean_value"),
             F.avg("s").alias("mean_students"))
    )


def assessment_trend(reading_assessments: DataFrame) -> DataFrame:
    """Per report-card series and school year: mean value and the change
    from the series' previous reported year (null group values included)."""
    keys = ["partner", "entity", "metric", "student_group"]
    yearly = (
        reading_assessments.select(*keys, "school_year", coerce_number("value").alias("v"))
        .groupBy(*keys, "school_year").agg(F.avg("v").alias("value"))
    )
    w = Window.partitionBy(*keys).orderBy("school_year")
    return yearly.select(
        *keys, "school_year", "value",
        F.lag("school_year").over(w).alias("prev_year"),
        (F.col("value") - F.lag("value").over(w)).alias("change"),
    )


def reading_beside_results(reading_assessments: DataFrame, monthly: DataFrame, enrolled: DataFrame,
                           registry: DataFrame) -> DataFrame:
    """Each partner's mean result per school year, metric and student group,
    beside the books its children read that year.

    ``monthly`` comes from ``monthly_books`` and ``enrolled`` from
    ``enrollment_trend``. School years run from August to July. Figures with
    nothing to add up are null, as is a ratio over no children.
    """
    keys = ["partner", "school_year", "metric", "student_group"]
    results = (
        reading_assessments.withColumn("school_year", normalize_period("school_year"))
        .where(F.col("school_year").isNotNull())
        .groupBy(*keys).agg(F.avg(coerce_number("value")).alias("mean_value"))
    )
    # Per site and year first: the registry join then sees a year's row, not twelve.
    books = monthly.groupBy("location_key", school_year_of_month("period").alias("school_year")).agg(
        F.sum("books_read").alias("books_read"))
    children = enrolled.select("location_key", F.col("period").alias("school_year"), "children_served")
    beside = (
        books.unionByName(children, allowMissingColumns=True)
        .join(registry.select("location_key", "partner"), "location_key")
        .groupBy("partner", "school_year")
        .agg(F.sum("children_served").cast("bigint").alias("children_served"), F.sum("books_read").alias("books_read"))
    )
    return results.join(beside, ["partner", "school_year"], "left").select(
        *keys, "mean_value", "children_served", "books_read",
        F.try_divide("books_read", F.col("children_served").cast("double")).alias("books_per_child"))


def replenishment_forecast(monthly: DataFrame, recent: int = 24, months_back: int = 12) -> DataFrame:
    """Books each site is expected to log next month if it reports, and what the
    same forecast said for each of the last ``months_back`` months.

    The forecast is the median of the site's ``recent`` latest figures before the
    month in question, which single busy months don't sway. One row per month and
    site with an earlier figure; ``actual_books`` is null where none was logged.
    """
    latest = monthly.select(F.to_date(F.concat(F.max("period"), F.lit("-01")))).scalar()
    targets = F.transform(F.sequence(F.lit(1 - months_back), F.lit(1)),
                          lambda k: F.date_format(F.add_months(F.col("latest"), k), "yyyy-MM"))
    # A site's history holds one figure a month.
    history = (
        monthly.groupBy("location_key").agg(F.array_sort(F.collect_list(F.struct("period", "books_read"))).alias("figures"))
        .withColumn("latest", latest)
        .select("location_key", "figures", F.explode(targets).alias("period"))
    )
    before = F.filter("figures", lambda f: f["period"] < F.col("period"))
    actual = F.get(F.filter("figures", lambda f: f["period"] == F.col("period")), 0)["books_read"]
    n = F.size("used")
    return (
        history.withColumn("before", before).where(F.size("before") > 0)
        .withColumn("used", F.array_sort(F.transform(
            F.slice("before", F.greatest(F.size("before") - (recent - 1), F.lit(1)), F.lit(recent)),
            lambda f: f["books_read"])))
        .select("location_key", "period",
                (F.get("used", F.floor((n - 1) / 2).cast("int")) / 2 + F.get("used", F.floor(n / 2).cast("int")) / 2)
                .alias("predicted_books"),
                actual.alias("actual_books"))
    )


def reading_log_versions(reading_logs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every figure that a site reported for a month, with the time it stood.

    Later reports replace earlier ones; of those received at one instant the greatest
    workbook counts, then the largest figure. Equal figures in a row are one version,
    valid until the next one begins. Repeated reports are reduced per spelling before
    they are shuffled, and a window holds one site's reports of one month.
    """
    best = F.max(F.struct("workbook", "figure")).alias("best")
    reports = (
        reading_logs.select("location", "period", "received_at", "workbook", coerce_number("books_read").alias("figure"))
        .where("figure is not null").groupBy("location", "period", "received_at").agg(best)
        .withColumn("period", normalize_period("period")).where(is_month("period"))
        .join(alias_lookup(aliases), "location")
        .groupBy("location_key", "period", "received_at").agg(F.max("best").alias("best"))
        .select("location_key", "period", "received_at", F.col("best.figure").alias("books_read"))
    )
    month = Window.partitionBy("location_key", "period").orderBy("received_at")
    changes = reports.withColumn("before", F.lag("books_read").over(month)).where(~F.col("before").eqNullSafe(F.col("books_read")))
    return changes.select("location_key", "period", F.row_number().over(month).cast("bigint").alias("version"), "books_read",
                          F.col("received_at").alias("valid_from"), F.lead("received_at").over(month).alias("valid_to"))
