"""Summary history, namesakes, results beside reading, and forecasts."""

import datetime
import math
import re
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfspark.operators import measures, reports
from shelfspark.operators.history import partner_summary_history
from shelfspark.operators.namesakes import registry_namesakes
from shelfspark.operators.trends import reading_beside_results, replenishment_forecast
from shelfspark.plans import jobs
from shelfspark.sources.tables import SCHEMAS, SITE_FACT_TABLES, SourceTables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_month_equals_the_summary_of_what_had_arrived(spark, data_dir, folder):
    t = SourceTables(spark, str(data_dir / folder))
    facts = [t.table(n) for n in SITE_FACT_TABLES]
    got = defaultdict(dict)
    for r in partner_summary_history(t.site_registry, t.site_aliases, *facts).collect():
        got[r.month][r.partner] = r
    months = sorted({r[0] for f in facts for r in f.select(F.date_format("received_at", "yyyy-MM")).distinct().collect()})
    assert sorted(got) == months
    for month in (months[0], months[len(months) // 2], months[-1]):
        known = [f.where(F.date_format("received_at", "yyyy-MM") <= month) for f in facts]
        sites = measures.site_measures(t.site_registry, t.site_aliases, *known, keep=("lfl_boxes",))
        expected = reports.partner_summary(sites).collect()
        assert {r.partner for r in expected} == set(got[month])
        for e in expected:
            g = got[month][e.partner]
            for c in ("children_served", "books_distributed", "books_read_total", "circulation", "pct_of_ecosystem_books"):
                assert g[c] == pytest.approx(e[c]), (month, e.partner, c)


def _km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = (math.sin((q - p) / 2) ** 2
         + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2)
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_namesakes_match_a_comparison_of_all_pairs(spark):
    spots = [(10.0, 20.0), (10.0, 20.0), (10.0, 20.0), (10.001, 20.0), (10.2, 20.0), (14.0, 20.0), (-60.0, -170.0),
             (60.0, 179.999), (60.0, -179.999), (0.0, 0.0), (None, 5.0), (95.0, 1.0), (0.0, 7.0), (-0.0, 7.0)]
    rows = [(f"k{i:02}", ("Oak Hill", "OAK-hill", "oak  hill!")[i % 3], "AA", None, *s, None, None, None)
            for i, s in enumerate(spots)]
    rows += [("m1", "Elm", "AA", None, None, None, None, None, None), ("m2", "elm.", "AA", None, 1.0, 1.0, None, None, None),
             ("n1", "Elm", "BB", None, 1.0, 1.0, None, None, None),
             ("o1", "--", "AA", None, 1.0, 1.0, None, None, None), ("o2", "..", "AA", None, 1.0, 1.0, None, None, None)]
    expected = {}
    for a in rows:
        def form(r):
            return re.sub(r"[\W_]+", "", r[1].lower()), r[2]

        def usable(r):
            return None not in r[4:6] and abs(r[4]) <= 90 and abs(r[5]) <= 180 and (r[4] or r[5])

        same = [b for b in rows if b is not a and form(a) == form(b) and form(a)[0]]
        if same:
            near = min(((_km(a[4:6], b[4:6]), b[0]) for b in same if usable(a) and usable(b)), default=(None, None))
            expected[a[0]] = (len(same), near[1], near[0])
    got = {r[0]: tuple(r)[1:] for r in registry_namesakes(spark.createDataFrame(rows, SCHEMAS["site_registry"])).collect()}
    assert set(got) == set(expected)
    for key, (n, near, km) in expected.items():
        assert got[key][:2] == (n, near), key
        assert got[key][2] == (None if km is None else pytest.approx(km, abs=1e-9))


def test_results_stand_beside_the_same_school_year(spark):
    at = datetime.datetime(2024, 1, 1)
    results = spark.createDataFrame(
        [("AA", "s", None, "e", "Passed", g, y, v, None, "w", at)
         for g, y, v in ((None, "2022-23", "40"), (None, "2022 - 2023", "50"), (None, "2022-23", "*"),
                         ("All", "2023-24", "7"), ("All", "2023", "x"), ("All", "total", "1"))],
        SCHEMAS["reading_assessments"])
    monthly = spark.createDataFrame([("k", "2022-07", 1.0), ("k", "2022-08", 2.0), ("k", "2023-07", 4.0),
                                     ("k", "2023-08", 8.0), ("other", "2022-09", 100.0)],
                                    "location_key string, period string, books_read double")
    enrolled = spark.createDataFrame([("k", "2022-23", 3), ("k", "2023-24", 0)],
                                     "location_key string, period string, children_served long")
    registry = spark.createDataFrame([("k", "AA")], "location_key string, partner string")
    got = {tuple(r) for r in reading_beside_results(results, monthly, enrolled, registry).collect()}
    assert got == {("AA", "2022-23", "Passed", None, 45.0, 3, 6.0, 2.0),
                   ("AA", "2023-24", "Passed", "All", 7.0, 0, 8.0, None),
                   ("AA", "2023", "Passed", "All", None, None, None, None)}


def test_forecasts_rest_on_earlier_months_and_beat_the_last_figure(spark, data_dir):
    monthly = jobs.monthly_books_running_total(spark, str(data_dir / "sf0.01")).select("location_key", "period", "books_read")
    figures = defaultdict(dict)
    for key, period, books in monthly.collect():
        figures[key][period] = books
    last = max(p for f in figures.values() for p in f)
    rows = replenishment_forecast(monthly).collect()
    y, m = int(last[:4]), int(last[5:])
    targets = ["%04d-%02d" % divmod(y * 12 + m - 1 + k, 12) for k in range(-11, 2)]
    targets = [f"{t[:5]}{int(t[5:]) + 1:02}" for t in targets]
    expected = {}
    for key, f in figures.items():
        for target in targets:
            before = [f[p] for p in sorted(f) if p < target]
            if before:
                expected[key, target] = (statistics.median(before[-24:]), f.get(target), before[-1])
    assert {(r[0], r[1]): (r[2], r[3]) for r in rows} == {k: v[:2] for k, v in expected.items()}
    seen = [(abs(p - a), abs(b - a)) for p, a, b in expected.values() if a is not None]
    assert sum(e for e, _ in seen) <= 0.9 * sum(e for _, e in seen)
