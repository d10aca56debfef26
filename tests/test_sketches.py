"""Approximate summaries stay inside their stated error bounds, checked
against exact answers on the sample tables."""

import math

from pyspark.sql import functions as F

from shelfspark.operators import trends
from shelfspark.plans import jobs
from shelfspark.sources.tables import SourceTables


def test_quantiles_within_rank_error(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    t = SourceTables(spark, folder)
    monthly = trends.monthly_books(t.reading_logs, t.site_aliases).join(
        t.site_registry.select("location_key", "partner"), "location_key")
    values = {}
    for r in monthly.select("partner", "books_read").collect():
        values.setdefault(r.partner, []).append(r.books_read)
    for r in jobs.approx_books_read_quantiles(spark, folder).collect():
        vals = sorted(values[r.partner])
        n = len(vals)
        assert r.n_site_months == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(k - target) <= 0.01 * n + 1e-9 for k in ranks)


def test_distinct_spellings_close_to_exact(spark, data_dir):
    folder = str(data_dir / "odd")
    t = SourceTables(spark, folder)
    approx = {r.location_key: r.n_spellings for r in jobs.approx_distinct_spellings_per_site(spark, folder).collect()}
    lookup = t.site_aliases.groupBy("location").agg(F.min("location_key").alias("k"),
                                                   F.count_distinct("location_key").alias("n")).where("n = 1")
    spellings = None
    for name in ("dissemination", "enrollment", "library_usage", "reading_logs"):
        s = t.table(name).select("location")
        spellings = s if spellings is None else spellings.union(s)
    exact = {r.k: r.c for r in spellings.join(lookup, "location").groupBy("k")
             .agg(F.count_distinct("location").alias("c")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= max(1, 0.05 * exact[k]) for k in exact)


def test_heavy_locations_exact_top(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    got = jobs.approx_heavy_locations(spark, folder).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    counts = SourceTables(spark, folder).reading_logs.where("location is not null").groupBy("location").count()
    top = counts.orderBy(F.col("count").desc(), "location").limit(20).collect()
    assert [(r.location, r.approx_rows) for r in got] == [(r.location, r["count"]) for r in top]
