"""No exchange of a depot for another site saves much, by trying them all."""

import numpy as np
import pytest

from shelfspark.operators.depots import book_depots


def _km(a, b):
    (p1, l1), (p2, l2) = np.radians(a).T[:, :, None], np.radians(b).T[:, None, :]
    h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((l2 - l1) / 2) ** 2
    return 2 * 6371.0 * np.arcsin(np.minimum(1, np.sqrt(h)))


def _run(spark, sites, **options):
    registry = spark.createDataFrame([s[:4] for s in sites], "location_key string, partner string, latitude double, longitude double")
    books = spark.createDataFrame([(s[0], s[4]) for s in sites if s[4] is not None], "location_key string, books_distributed bigint")
    return {r.location_key: r for r in book_depots(registry, books, **options).collect()}


@pytest.mark.parametrize("most_points", [2000, 100])
def test_no_exchange_saves_more_than_one_percent(spark, most_points):
    rng = np.random.default_rng(3)
    sites = []
    for partner, n in (("A", 1500), (None, 60)):
        town = rng.random(n) < 0.6  # most sites lie in one town
        lat, lon = np.where(town, 12 + rng.normal(0, 0.05, n), rng.uniform(5, 20, n)), np.where(town, 30 + rng.normal(0, 0.05, n), rng.uniform(20, 40, n))
        sites += [(f"{partner}{i}", partner, float(lat[i]), float(lon[i]), int(rng.integers(0, 900))) for i in range(n)]
    got = _run(spark, sites, most_points=most_points)
    assert len(got) == len(sites)
    for partner in ("A", None):
        own = [s for s in sites if s[1] == partner]
        at, books = np.array([s[2:4] for s in own]), np.array([s[4] for s in own])
        depots = sorted({got[s[0]].depot_key for s in own})
        assert len(depots) == 5 and all(got[d].depot_key == d for d in depots)
        km = _km(at, at)
        chosen = [[s[0] for s in own].index(d) for d in depots]
        np.testing.assert_allclose([got[s[0]].distance_km for s in own], km[:, chosen].min(axis=1), atol=1e-6)
        haul = books @ km[:, chosen].min(axis=1)
        for i in range(5):
            others = km[:, chosen[:i] + chosen[i + 1 :]].min(axis=1)
            assert (books @ np.minimum(km, others[:, None])).min() >= 0.99 * haul


def test_few_sites_one_place_and_odd_rows(spark):
    few = [("a", "P", 1.0, 1.0, None), ("b", "P", 1.0, 1.0, -5), ("c", "P", 2.0, 1.0, 7), ("x", "P", None, 1.0, 3), ("y", "P", 0.0, 0.0, 3)]
    crowd = [(f"q{i:03}", "Q", 3.0, 3.0, 1) for i in range(150)]
    got = _run(spark, few + crowd, most_points=100)
    assert {k: (r.books, r.depot_key, r.distance_km) for k, r in got.items() if r.partner == "P"} == {
        "a": (0, "a", 0.0), "b": (0, "b", 0.0), "c": (7, "c", 0.0)}
    assert len({r.depot_key for r in got.values() if r.partner == "Q"}) == 5
    assert _run(spark, few[3:]) == {}
