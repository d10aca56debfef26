"""The site master and the reports built on it, on a three-site programme
whose results are worked out by hand."""

import datetime

import pytest

from shelfspark.operators import quality
from shelfspark.plans import jobs
from shelfspark.sources.tables import SCHEMAS

T = datetime.datetime(2024, 1, 1)


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def programme(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("programme"))
    _write(spark, folder, "site_registry", [
        ("oak", "Oak", "AA", "School", 1.0, 2.0, None, True, "note, \"quoted\"\nline"),
        ("ash", "Ash", "AA", "Library", 1.5, 2.5, None, None, None),
        ("elm", "Elm", "BB", "School", None, None, None, False, None),
    ])
    _write(spark, folder, "site_types", [("School", 0), ("Library", 1)])
    _write(spark, folder, "partner_codes", [("AA", 0, "A"), ("BB", 1, "B")])
    _write(spark, folder, "site_aliases", [
        ("AA: Oak", "oak"), ("AA: Old Oak", "oak"), ("AA: Ash", "ash"), ("BB: Elm", "elm"), ("AA: Oak", "oak"),
        ("Twin", "oak"), ("Twin", "ash"),
    ])
    _write(spark, folder, "dissemination", [
        ("Shelves", "AA", "AA: Oak", 10, "w", T), ("Fairs", "AA", "AA: Old Oak", 5, "w", T),
        ("Shelves", "AA", "AA: Ash", 1, "w", T), ("Fairs", "AA", "AA", 500, "w", T),
        ("Shelves", "ALL", "TOTAL", 11, "w", T), ("Fairs", "AA", "Twin", 7, "w", T),
        (None, None, None, 3, "w", T),
    ])
    _write(spark, folder, "enrollment", [
        ("EL", "AA", "AA: Oak", "2020-21", 40, None, "w", T),
        ("EL", "AA", "AA: Old Oak", "2021 - 2022", 30, None, "w", T),
    ])
    _write(spark, folder, "library_usage", [
        ("L", "AA", "AA: Oak", "2020-21", "900", None, None, "w", T),
        ("L", "AA", "AA: Oak", "2021-22", "*", None, None, "w", T),
        ("L", "BB", "BB: Elm", "2021-22", "1,200 all", None, "12 visits", "w", T),
    ])
    _write(spark, folder, "reading_logs", [
        ("R", "AA", "AA: Oak", "2023-01", "8", "1", None, "w", T),
        ("R", "AA", "AA: Ash", "2023-01", "many", None, None, "w", T),
    ])
    return folder


def _by_key(df, key="location_key"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_site_measures(spark, programme):
    m = _by_key(jobs.site_measures(spark, programme))
    assert (m["oak"]["children_served"], m["oak"]["books_distributed"], m["oak"]["circulation_numeric"],
            m["oak"]["books_read_total"], m["oak"]["total_book_activity"], m["oak"]["hub_score"]) == \
        (30, 15, None, 8.0, 8.0, 17.0)
    assert (m["ash"]["children_served"], m["ash"]["books_distributed"], m["ash"]["books_read_total"],
            m["ash"]["total_book_activity"], m["ash"]["hub_score"]) == (None, 1, 0.0, 0.0, 1.0)
    assert (m["elm"]["books_distributed"], m["elm"]["circulation_numeric"], m["elm"]["books_read_total"],
            m["elm"]["total_book_activity"], m["elm"]["hub_score"]) == (None, 1200.0, None, 1200.0, 300.0)


def test_share_rounds_half_to_even(spark, programme):
    s = _by_key(jobs.books_share_of_total(spark, programme))
    assert (s["oak"]["pct_of_ecosystem_books"], s["ash"]["pct_of_ecosystem_books"],
            s["elm"]["pct_of_ecosystem_books"]) == (93.8, 6.2, None)


def test_gaps(spark, programme):
    g = _by_key(jobs.site_gap_flags(spark, programme))
    assert g["oak"]["data_gaps"] == "lfl_boxes"
    assert g["ash"]["data_gaps"] == "children_served; lfl_boxes"
    assert g["elm"]["data_gaps"] == "children_served; books_distributed; lfl_boxes; coordinates"


def test_partner_summary_zero_not_null(spark, programme):
    p = _by_key(jobs.partner_summary(spark, programme), "partner")
    assert p["BB"]["books_distributed"] == 0 and p["BB"]["lfl_boxes"] == 0.0
    assert p["AA"]["pct_of_ecosystem_books"] == 100.0 and p["BB"]["pct_of_ecosystem_books"] == 0.0


def test_flow_edges_one_edge(spark, programme):
    edges = [tuple(r) for r in jobs.flow_edges(spark, programme).collect()]
    assert edges == [("AA", 1, "oak", "ash", 1.0, 2.0, 1.5, 2.5, 1.0, 1)]


def test_books_reconcile(spark, programme):
    r = jobs.books_reconciliation(spark, programme).first()
    assert r.total_books == r.matched_books + r.unmatched_books == 526
    assert (r.matched_books, r.subtotal_books) == (16, 11)


def test_partner_report_total_row(spark, programme):
    rows = {r.location: r for r in jobs.partner_report(spark, programme, "AA").collect()}
    total = rows["Total"]
    assert total.is_total and total.location_key is None and total.type == "All types"
    assert (total.books_distributed, total.children_served, total.pct_of_ecosystem_books) == (16, 30, 100.0)


def test_kpis_and_totals_agree(spark, programme):
    k = jobs.ecosystem_kpis(spark, programme).first()
    g = jobs.grand_total_row(spark, programme).first()
    t = sum(r.books_distributed for r in jobs.type_summary(spark, programme).collect())
    levels = {}
    for r in jobs.volume_hierarchy(spark, programme).collect():
        levels[r.level] = levels.get(r.level, 0) + r.books_distributed
    assert k.books_distributed == g.books_distributed == t == levels[1] == levels[2] == levels[3] == 16
    assert (k.locations, k.total_book_activity, g.pct_of_ecosystem_books) == (3, 1208.0, 100.0)


def test_hub_layers_and_centroid(spark, programme):
    assert [r.rank for r in jobs.hub_ranking(spark, programme).collect()] == [1, 2, 3]
    c = jobs.map_centroid(spark, programme).first()
    assert (c.center_latitude, c.center_longitude, c.zoom) == (1.25, 2.25, 5)
    assert jobs.hub_map_layers(spark, programme).count() == 1


def test_dashboard_selection_order_of_composition(spark, programme):
    from shelfspark.plans import dashboard

    reports = dashboard.report_set(spark, programme, partner="AA", types=["School"], hubs_only=True)
    summary = {r.partner: r.books_distributed for r in reports["partner_summary"].collect()}
    assert summary == {"AA": 16, "BB": 0}
    assert [(r.partner, r.share_of_selection) for r in reports["selected_partner_share"].collect()] == [("AA", 100.0)]
    assert [r.location_key for r in reports["point_layer"].collect()] == ["oak"]
    assert reports["coverage_kpis"].first().located_sites == 1
    assert reports["flow_edges"].count() == 0
    total = [r for r in reports["partner_report"].collect() if r.is_total][0]
    assert total.books_distributed == 16
    long_form = dashboard.dashboard_report_set(spark, programme)
    assert long_form.select("report").distinct().count() == 14


def test_workbook_timeliness(spark):
    from shelfspark.operators.quality import workbook_timeliness

    rows = [("AA", "w1", "2023-01", datetime.datetime(2023, 2, 11)),
            ("AA", "w1", "2023-02", datetime.datetime(2023, 7, 1)),
            ("AA", "w1", "Totals", datetime.datetime(2023, 7, 1)),
            ("AA", "w1", "2023-03", datetime.datetime(2023, 3, 20))]
    df = spark.createDataFrame(rows, "partner string, workbook string, period string, received_at timestamp_ntz")
    r = workbook_timeliness(df).first()
    assert (r.n_rows, r.first_period, r.last_period, r.max_delay_days, r.n_late) == (3, "2023-01", "2023-03", 122, 1)
    assert r.median_delay_days == 10


def test_reporting_completeness_against_brute_force(spark):
    """Small invented rows with odd cases: a spelling shared by two keys,
    blank measures, yearless periods and many repeats of one busy spelling."""
    from shelfspark.functions.text import normalize_period, school_year_of
    from shelfspark.operators.quality import reporting_completeness

    registry = spark.createDataFrame(
        [("a", "Alpha", "AA"), ("b", "Beta", "BB"), ("c", "Gamma", None)],
        "location_key string, location_name string, partner string")
    aliases = spark.createDataFrame(
        [("AA: Alpha", "a"), ("AA: Alpha", "a"), ("BB: Beta", "b"), ("Shared", "a"), ("Shared", "b"),
         ("Gamma", "c")], "location string, location_key string")
    enrollment = spark.createDataFrame(
        [("AA: Alpha", "2022-23", 5), ("AA: Alpha", "2023-24", None), ("Shared", "2022-23", 3),
         ("BB: Beta", "Totals", 4), ("Gamma", "Fall 2023", 1)],
        "location string, period string, enrollment_count bigint")
    usage = spark.createDataFrame(
        [("AA: Alpha", "2023-04", " ", None, None), ("BB: Beta", "2023-09", None, "12", None),
         ("Gamma", None, "4", None, None)],
        "location string, period string, circulation string, program_attendance string, visitation string")
    logs = spark.createDataFrame(
        [("AA: Alpha", f"2023-{m:02d}", "n/a") for m in range(1, 13) for _ in range(20)]
        + [("BB: Beta", "2024-02", ""), ("BB: Beta", "2024-02", None), ("Gamma", "Spring 2024", "3")],
        "location string, period string, books_read string")
    tables = {"enrollment": enrollment, "library_usage": usage, "reading_logs": logs}
    got = {(r.location_key, r.school_year): (r.has_enrollment, r.has_library_usage, r.has_reading_logs,
                                             r.n_tables_reporting, r.missing_tables)
           for r in reporting_completeness(registry, aliases, tables).collect()}

    # Brute force over the collected invented rows.
    lookup = {}
    for r in aliases.collect():
        lookup.setdefault(r.location, set()).add(r.location_key)
    measures = {"enrollment": ["enrollment_count"], "library_usage": ["circulation", "program_attendance", "visitation"],
                "reading_logs": ["books_read"]}
    want = {}
    for name, df in tables.items():
        years = df.select("*", school_year_of(normalize_period("period")).alias("sy")).collect()
        for r in years:
            filled = any(r[c] is not None and str(r[c]).strip() != "" for c in measures[name])
            keys = lookup.get(r.location, set())
            if filled and r.sy is not None and len(keys) == 1:
                want.setdefault((next(iter(keys)), r.sy), set()).add(name)
    expected = {}
    for key, present in want.items():
        flags = tuple(n in present for n in tables)
        missing = ", ".join(n for n in tables if n not in present) or None
        expected[key] = (*flags, sum(flags), missing)
    assert got == expected
    assert got[("a", "2022-23")] == (True, False, True, 2, "library_usage")
    assert got[("c", "2023-24")] == (True, False, True, 2, "library_usage")


def test_repeated_rows_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 10)
    rows = [("a", "1:b", 1), ("a1:", "b", 1), (None, "-", 1), ("-", None, 1), ("", None, 1), (None, None, None)] * 2 + [("a", "1:b", 1)] * 20
    df = spark.createDataFrame(rows, "x string, y string, n int")
    got = quality.repeated_rows(df, "t")
    assert [tuple(r) for r in got.collect()] == [("t", 32, 6, 26)]
    assert "hashpartitioning(row" in (plan := got._jdf.queryExecution().toString()) and ", 4), REPARTITION_BY_NUM" in plan
    assert [tuple(r) for r in quality.repeated_rows(df.limit(0), "t").collect()] == [("t", 0, 0, 0)]
