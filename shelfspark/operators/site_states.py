"""Mergeable states of the site facts, from which master rows are derived.

A state holds what the four fact tables say about one spelling: books and
categories, the latest enrollment and usage row, and reading-log totals. States of
parts of the facts merge into the state of the whole, so they can be kept per
arriving batch or per workbook, and any of them can be left out again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.text import coerce_number, first_number, normalize_period
from shelfspark.operators import master as mst
from shelfspark.operators.measures import share_pct

#: Master columns that depend on their own site alone.
OWN_COLUMNS = [c for c in mst.MASTER_COLUMNS if c != "pct_of_ecosystem_books"]


def fact_fields(dissemination: DataFrame, enrollment: DataFrame, library_usage: DataFrame, reading_logs: DataFrame) -> DataFrame:
    """The four site fact tables in one shape: workbook, spelling and the fields
    of each source."""
    keys = ["workbook", "location"]
    period = F.col("np")
    d = dissemination.where(F.col("location") != "TOTAL").select(
        *keys, F.lit("dissemination").alias("_src"), F.col("books_distributed").alias("d_books"), F.col("category").alias("d_cat"))
    e = enrollment.withColumn("np", normalize_period("period")).select(
        *keys, F.lit("enrollment").alias("_src"),
        F.struct(period.isNull().alias("p_null"), period.alias("period"), "received_at", "workbook", "enrollment_count").alias("e_best"))
    u = library_usage.withColumn("np", normalize_period("period")).select(
        *keys, F.lit("library_usage").alias("_src"),
        F.struct(period.isNull().alias("p_null"), period.alias("period"), "received_at", "workbook", "circulation", "program_attendance",
                 "visitation").alias("u_best"))
    r = reading_logs.select(*keys, F.lit("reading_logs").alias("_src"), F.coalesce(coerce_number("books_read"), F.lit(0.0)).alias("r_books"),
                            F.coalesce(coerce_number("met_minimum"), F.lit(0.0)).alias("r_met"))
    return (d.unionByName(e, allowMissingColumns=True).unionByName(u, allowMissingColumns=True)
            .unionByName(r, allowMissingColumns=True))


def merged_states(df: DataFrame, *keys: str) -> DataFrame:
    """One state per key, from ``fact_fields`` or from states of smaller parts."""
    facts = "_src" in df.columns
    cats = F.collect_set("d_cat") if facts else F.array_distinct(F.flatten(F.collect_list("d_cats")))
    return df.groupBy(*keys).agg(
        (F.max(F.col("_src") == "dissemination") if facts else F.max("has_d")).alias("has_d"),
        F.sum("d_books").alias("d_books"), cats.alias("d_cats"), F.max("e_best").alias("e_best"), F.max("u_best").alias("u_best"),
        (F.max(F.col("_src") == "reading_logs") if facts else F.max("has_r")).alias("has_r"),
        F.sum("r_books").alias("r_books"), F.sum("r_met").alias("r_met"))


def master_rows(changed: DataFrame, states: DataFrame, registry: DataFrame, lookup: DataFrame) -> DataFrame:
    """Master rows of the changed sites (``location_key``) from the states of all
    their spellings, without the share of all books."""
    named = lookup.join(changed, "location_key", "left_semi")
    per_site = merged_states(states.join(named, "location"), "location_key")
    distribution = per_site.where(F.col("has_d")).select(
        "location_key", F.coalesce("d_books", F.lit(0)).cast("bigint").alias("books_distributed"),
        F.when(F.size("d_cats") > 0, F.array_join(F.array_sort("d_cats"), "; ")).alias("dissemination_categories"))
    enrollment = per_site.where(F.col("e_best").isNotNull()).select(
        "location_key", F.col("e_best.period").alias("enrollment_period"),
        F.col("e_best.enrollment_count").alias("children_served"))
    usage = per_site.where(F.col("u_best").isNotNull()).select(
        "location_key", F.col("u_best.period").alias("circulation_period"),
        F.col("u_best.circulation").alias("circulation_raw"),
        F.col("u_best.program_attendance").alias("program_attendance"),
        F.col("u_best.visitation").alias("visitation_raw"),
        first_number("u_best.circulation").alias("circulation_numeric"),
        first_number("u_best.visitation").alias("visitation_numeric"))
    logs = per_site.where(F.col("has_r")).select(
        "location_key", F.col("r_books").alias("books_read_total"), F.col("r_met").alias("participants_met_minimum"))
    sites = registry.join(changed, "location_key", "left_semi")
    return mst.combine_site_facts(sites, distribution, enrollment, usage, logs).select(*OWN_COLUMNS)


def with_shares(master: DataFrame) -> DataFrame:
    """All master columns, with each site's share of the books of all sites."""
    total = master.select(F.sum("books_distributed")).scalar()
    return master.withColumn("pct_of_ecosystem_books", share_pct(F.col("books_distributed"), total)).select(*mst.MASTER_COLUMNS)


def without_workbooks(master: DataFrame, states: DataFrame, withdrawn: DataFrame, registry: DataFrame,
                      lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The master and the states per workbook and spelling as if the ``withdrawn``
    workbooks had never been sent.

    Only sites that these workbooks name are derived anew, from what the others
    say about them, and all shares. Workbooks that aren't there change nothing.
    """
    left = states.join(withdrawn, "workbook", "left_anti").select(*states.columns)
    gone = states.join(withdrawn, "workbook", "left_semi").select("location").distinct()
    changed = gone.join(lookup, "location").select("location_key").distinct()
    kept = master.join(changed, "location_key", "left_anti").select(*OWN_COLUMNS)
    return with_shares(kept.unionByName(master_rows(changed, left, registry, lookup))), left
