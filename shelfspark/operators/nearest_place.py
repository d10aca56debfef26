"""The nearest of many places for every site, by descending through map cells.

Places are kept in cells of four widths, each eight times as wide as the next. Every
site starts with all of the widest cells and goes on to the smaller cells within
those that may still hold its nearest place. One known place per cell is enough to
tell: no other place of the cell is nearer than that one by more than the cell's
diagonal. So each site meets a few dozen cells a level, however many places there are
and however far away they lie.
"""

from __future__ import annotations

from math import asin, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.text import strip_ws
from shelfspark.operators.geo import EARTH_RADIUS_KM, haversine_km
from shelfspark.operators.quality import coordinate_issues

#: Cell widths in km. The powers of two make cells nest exactly.
_WIDTHS = (2048, 256, 32, 4)
#: Cells at least this wide number under 50,000 on the whole globe, so their table can be broadcast.
_FEW_CELLS = 256
LIBRARY_TYPES = ("public library", "community library")


def _cell(width: int) -> Column:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return F.concat_ws(",", *[F.floor(a * EARTH_RADIUS_KM / width) for a in axes])


def _diagonal_km(width: int) -> float:
    """The greatest distance over the globe between two places of one cell."""
    return 2 * EARTH_RADIUS_KM * asin(min(1.0, width * sqrt(3) / 2 / EARTH_RADIUS_KM))


def nearest_places(sites: DataFrame, places: DataFrame) -> DataFrame:
    """``nearest`` (km, key) for each distinct latitude and longitude of ``sites``,
    among ``places`` with a ``location_key``; ties go to the smaller key. All
    coordinates must be valid. Without places there are no rows."""
    here, km = ["latitude", "longitude"], haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    cells = places.groupBy(*here).agg(F.min("location_key").alias("key")).select(
        "key", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), *[_cell(w).alias(f"cell{w}") for w in _WIDTHS])
    found = sites.select(*here).distinct().withColumn("within", F.lit("globe"))
    within = F.lit("globe")
    for width in _WIDTHS:
        level = cells.groupBy(within.alias("within"), F.col(f"cell{width}").alias("cell")).agg(
            F.min(F.struct("lat", "lon")).alias("known")).select("within", "cell", "known.*")
        reached = found.join(F.broadcast(level) if width >= _FEW_CELLS else level, "within").withColumn("km", km)
        nearest = F.min("km").over(Window.partitionBy(*here))
        # A metre more, so that rounding hides no place.
        found = reached.withColumn("nearest", nearest).where(F.col("km") - _diagonal_km(width) <= F.col("nearest") + 0.001).select(
            *here, F.col("cell").alias("within"))
        within = F.col(f"cell{width}")
    return found.join(cells.withColumn("within", within), "within").groupBy(*here).agg(F.min(F.struct(km.alias("km"), "key")).alias("nearest"))


def nearest_library(registry: DataFrame, children: DataFrame) -> DataFrame:
    """One row per registry site that is no library: the nearest library of any
    partner, the great-circle distance to it, and the site's ``children_served``.

    Sites without usable coordinates have no nearest library, and such libraries are
    nobody's nearest.
    """
    is_library = F.coalesce(F.lower(strip_ws("ecosystem_type")).isin(*LIBRARY_TYPES), F.lit(False))
    # Adding 0.0 turns -0.0 into 0.0, which joins as the same place.
    sites = registry.select("location_key", is_library.alias("is_library"), (F.col("latitude") + 0.0).alias("latitude"),
                            (F.col("longitude") + 0.0).alias("longitude"))
    placed = sites.where(F.coalesce(*coordinate_issues("latitude", "longitude")).isNull())
    nearest = nearest_places(placed.where("not is_library"), placed.where("is_library"))
    return (sites.where("not is_library").join(nearest, ["latitude", "longitude"], "left")
            .join(children.select("location_key", "children_served"), "location_key", "left")
            .select("location_key", F.col("nearest.key").alias("library_key"), F.col("nearest.km").alias("distance_km"), "children_served"))
