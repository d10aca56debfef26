"""The descent through map cells finds the same nearest place as comparing all."""

import math
import random

from shelfspark.operators.nearest_place import nearest_library


def _km(a, b):
    (p1, l1), (p2, l2) = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def _run(spark, sites):
    registry = spark.createDataFrame(sites, "location_key string, ecosystem_type string, latitude double, longitude double")
    children = spark.createDataFrame([("s0", 5)], "location_key string, children_served bigint")
    return {r.location_key: r for r in nearest_library(registry, children).collect()}


def test_equals_brute_force_all_over_the_globe(spark):
    rng = random.Random(4)
    def place(dense):
        if dense:
            return 60.1 + rng.random() / 50, 24.9 + rng.random() / 50
        return math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)
    libraries = {f"l{i}": place(i % 2) for i in range(300)}
    others = {f"s{i}": place(i % 3 == 0) for i in range(400)}
    others |= {"pole": (90.0, 10.0), "line": (-17.0, 180.0), "line2": (-17.0, -180.0)}
    got = _run(spark, [(k, " Public LIBRARY\t", *p) for k, p in libraries.items()] + [(k, None, *p) for k, p in others.items()])
    assert got.keys() == others.keys() and got["s0"].children_served == 5
    for key, at in others.items():
        km, library = min((_km(at, p), k) for k, p in libraries.items())
        assert got[key].library_key == library and math.isclose(got[key].distance_km, km, abs_tol=1e-6)


def test_ties_and_unusable_coordinates(spark):
    sites = [("b", "public library", 10.0, 10.0), ("a", "community library", 10.0, 10.0), ("s", "school", 10.0, 10.0),
             ("zero", "school", 0.0, -0.0), ("none", None, None, 3.0), ("far", "school", 95.0, 3.0), ("0", "public library", 0.0, 0.0)]
    got = _run(spark, sites)
    assert (got["s"].library_key, got["s"].distance_km) == ("a", 0.0)
    assert all(got[k].library_key is None and got[k].distance_km is None for k in ("zero", "none", "far"))
    assert _run(spark, [("s", "school", 1.0, 1.0)])["s"].library_key is None
