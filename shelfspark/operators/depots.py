"""Book depots: a few sites per partner from which its books travel least.

The choice is a local search: exchange one depot for another site as long as that
saves enough. It runs per partner over points that stand for its sites. A partner with
few sites has a point for each. A large one has a point for each cell of a grid that is
finest where most sites and books are, so the search doesn't grow with its sites. All
sites are then assigned to the chosen depots in Spark.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.geo import EARTH_RADIUS_KM, haversine_km
from shelfspark.operators.quality import coordinate_issues

#: Partners with more sites are searched by cells.
MOST_POINTS = 2000
#: A cell that holds more than this share of its partner's sites and books is divided.
_SHARE = 1 / 256
_LEVELS = 16
#: The search ends when no exchange saves more than this part of the haul.
_SAVING = 0.001
_AXES = ("x", "y", "z")


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Great-circle km between unit vectors; by chords, which are exact for near ones."""
    chords = np.sqrt(sum((points[:, None, i] - others[None, :, i]) ** 2 for i in range(3)))
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chords / 2, 1))


def choose(centres: np.ndarray, books: np.ndarray, places: np.ndarray, number: int) -> list[int]:
    """Which ``number`` of the ``places`` to make depots for ``books`` at ``centres``."""
    slices = [slice(i, i + 256) for i in range(0, len(places), 256)]

    def best(nearest: np.ndarray) -> tuple[float, int]:
        """The least haul with one more depot, and that depot."""
        hauls = np.concatenate([books @ np.minimum(_distances(centres, places[s]), nearest[:, None]) for s in slices])
        hauls[depots] = np.inf
        return float(hauls.min()), int(hauls.argmin())

    depots: list[int] = []
    km = np.full((len(centres), 0), np.inf)
    while len(depots) < min(number, len(places)):
        haul, new = best(km.min(axis=1, initial=2 * np.pi * EARTH_RADIUS_KM))
        depots.append(new)
        km = np.column_stack([km, _distances(centres, places[[new]])])
    while len(depots) < len(places):
        (found, new), i = min((best(np.delete(km, i, axis=1).min(axis=1, initial=2 * np.pi * EARTH_RADIUS_KM)), i) for i in range(len(depots)))
        if found >= haul * (1 - _SAVING):
            break
        haul, depots[i], km[:, i] = found, new, _distances(centres, places[[new]])[:, 0]
    return depots


def _points(sites: DataFrame, most_points: int, number: int) -> DataFrame:
    """Every site with the ``point`` that stands for it."""
    everything = sites.groupBy("partner").agg(
        F.count(F.lit(1)).alias("all_sites"), F.sum("books").alias("all_books"),
        F.greatest(*[F.max(a) - F.min(a) for a in _AXES]).alias("extent"), *[F.min(a).alias(f"min_{a}") for a in _AXES])
    known = sites.join(everything, F.equal_null(sites.partner, everything.partner)).drop(everything.partner)
    few = known.where(F.col("all_sites") <= most_points).select(*sites.columns, F.col("location_key").alias("point"))

    def cell(level: int) -> Column:
        step = F.nullif(F.col("extent"), F.lit(0.0)) / 2**level
        return F.concat_ws(",", F.lit(str(level)), *[F.floor((F.col(a) - F.col(f"min_{a}")) / step) for a in _AXES])

    many = known.where(F.col("all_sites") > most_points).withColumn("cells", F.array(*[cell(i) for i in range(1, _LEVELS + 1)]))
    share = F.sum(F.lit(0.5) / F.col("all_sites") + F.coalesce(F.lit(0.5) * F.col("books") / F.nullif("all_books", F.lit(0)), F.lit(0.0)))
    light = (many.select("partner", "all_sites", "all_books", "books", F.posexplode("cells").alias("level", "cell"))
             .groupBy("partner", "level", "cell").agg(share.alias("share")).where(F.col("share") <= _SHARE))
    spread = many.select(*sites.columns, F.posexplode("cells").alias("level", "cell"))
    same = F.equal_null(spread.partner, light.partner) & (spread.cell == light.cell)
    widest = (spread.join(light, same, "left").groupBy(*[spread[c] for c in sites.columns])
              .agg(F.min_by(spread.cell, F.when(light.cell.isNotNull(), light.level)).alias("light"), F.max_by(spread.cell, spread.level).alias("smallest")))
    # Sites at one place can't be divided; several points there leave a choice of depots.
    crowd = F.concat_ws("/", "smallest", F.pmod(F.xxhash64("location_key"), F.lit(4 * number)))
    return few.unionByName(widest.select(*sites.columns, F.coalesce("light", crowd).alias("point")))


def book_depots(registry: DataFrame, distribution: DataFrame, number: int = 5, most_points: int = MOST_POINTS) -> DataFrame:
    """One row per site with usable coordinates: its ``books``, the nearest of its
    partner's ``number`` depots, and the great-circle distance to it.

    Depots are sites of the partner, all of them if there are no more. They are chosen
    so that exchanging one for another site hardly lowers the haul, the sum of books
    times distance. Absent or negative books count as 0. Sites without a partner
    belong together.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    sites = (registry.where(F.coalesce(*coordinate_issues("latitude", "longitude")).isNull())
             .select("location_key", "partner", "latitude", "longitude")
             .join(distribution.select("location_key", "books_distributed"), "location_key", "left")
             .withColumn("books", F.greatest(F.coalesce("books_distributed", F.lit(0)), F.lit(0)).cast("bigint")).drop("books_distributed")
             .withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}))
    # The site nearest to the middle of a point's sites would need a second pass; the one with most books is near it in small cells.
    depot = F.max_by(F.struct("location_key", "latitude", "longitude", *_AXES), F.struct("books", "location_key"))
    weight = F.col("books") + F.lit(1e-9)
    points = _points(sites, most_points, number).groupBy("partner", "point").agg(
        F.sum("books").alias("books"), *[(F.sum(F.col(a) * weight) / F.sum(weight)).alias(f"mean_{a}") for a in _AXES], depot.alias("site"),
    ).select("partner", "point", "books", *[f"mean_{a}" for a in _AXES], "site.*")

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("location_key", ignore_index=True)
        centres = group[[f"mean_{a}" for a in _AXES]].to_numpy()
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
        chosen = choose(centres, group["books"].to_numpy(float), group[list(_AXES)].to_numpy(), number)
        return group.loc[chosen, ["partner", "location_key", "latitude", "longitude"]]

    depots = (points.groupBy("partner").applyInPandas(search, "partner string, location_key string, latitude double, longitude double")
              .groupBy("partner").agg(F.collect_list(F.struct("location_key", "latitude", "longitude")).alias("depots")))

    def offer(d: Column) -> Column:
        km = haversine_km(F.col("latitude"), F.col("longitude"), d["latitude"], d["longitude"])
        # Of equally near depots, a depot takes itself.
        return F.struct(km.alias("km"), (d["location_key"] != F.col("location_key")).alias("other"), d["location_key"].alias("key"))

    return (sites.join(depots, F.equal_null(sites.partner, depots.partner)).drop(depots.partner)
            .withColumn("nearest", F.array_min(F.transform("depots", offer)))
            .select("location_key", "partner", "books", F.col("nearest.key").alias("depot_key"), F.col("nearest.km").alias("distance_km")))
