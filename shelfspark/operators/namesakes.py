"""Registry sites that may be entered twice, with their nearest namesake.

Many sites may share a name, so namesakes are never paired with each other.
The nearest one is looked for in a grid over the globe, first within a short
distance, then within longer ones for the sites still without a neighbour.
These lie far apart from each other, so few of them meet in any cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.geo import EARTH_RADIUS_KM, haversine_km
from shelfspark.operators.quality import coordinate_issues

_GROUP = ["partner", "name"]
_PLACE = [*_GROUP, "latitude", "longitude"]
# Search distances; the last step covers the whole globe in one cell.
_REACH_KM = (2.0, 30.0, 500.0, None)


def _cells(reach: float | None, around: bool) -> Column:
    """Grid cells, ``reach`` wide, of a place on the globe: its own, or all those
    that hold places within ``reach``."""
    if reach is None:
        return F.array(F.lit("all"))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    x, y, z = (F.floor(a * (EARTH_RADIUS_KM / reach)) for a in axes)
    if not around:
        return F.array(F.concat_ws(",", x, y, z))
    steps = (-1, 0, 1)
    return F.array(*[F.concat_ws(",", x + i, y + j, z + k) for i in steps for j in steps for k in steps])


def _nearest_places(places: DataFrame) -> DataFrame:
    """Each place with ``near``: distance to, and first key at, the nearest other
    place of its group."""
    found = places.select(*_PLACE, F.lit(None).cast("struct<km:double,key:string>").alias("near"))
    for reach in _REACH_KM:
        # Places that are done wait under a cell of their own.
        done = F.array(F.concat_ws(" ", F.lit("done"), "latitude", "longitude"))
        seeking = found.withColumn(
            "cell", F.explode(F.when(F.col("near").isNull(), _cells(reach, around=True)).otherwise(done)))
        there = places.select(*_GROUP, F.explode(_cells(reach, around=False)).alias("cell"),
                              F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "first_key")
        km = haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
        other = (F.col("lat") != F.col("latitude")) | (F.col("lon") != F.col("longitude"))
        # Just under a cell's width, so that rounding hides no neighbour.
        within = F.lit(True) if reach is None else km < 0.999 * reach
        found = (
            seeking.join(there, [*_GROUP, "cell"], "left")
            .withColumn("offer", F.when(other & within, F.struct(km.alias("km"), F.col("first_key").alias("key"))))
            .groupBy(*_PLACE).agg(F.min(F.coalesce("near", "offer")).alias("near"))
        )
    return found


def registry_namesakes(registry: DataFrame) -> DataFrame:
    """One row per site that shares partner and name with another: how many such
    namesakes it has, and the nearest with its great-circle distance.

    Names count in lower case, letters, combining marks and digits alone; names
    without a letter or digit match nothing. Ties go to the smaller key. Sites
    without usable coordinates have no nearest namesake and are nobody's.
    """
    name = F.regexp_replace(F.lower("location_name"), r"[^\p{L}\p{M}\p{Nd}]+", "")
    named = registry.select("location_key", "partner", name.alias("name"), "latitude", "longitude").where(
        F.col("name").rlike(r"[\p{L}\p{Nd}]"))
    counts = named.groupBy(*_GROUP).agg((F.count(F.lit(1)) - 1).alias("n_namesakes")).where("n_namesakes > 0")
    sites = named.join(counts, _GROUP)

    # Adding 0.0 turns -0.0 into 0.0, which joins as the same place.
    placed = (sites.where(F.coalesce(*coordinate_issues("latitude", "longitude")).isNull())
              .withColumn("latitude", F.col("latitude") + 0.0).withColumn("longitude", F.col("longitude") + 0.0))
    places = placed.groupBy(*_PLACE).agg(F.min("location_key").alias("first_key"))
    seconds = (placed.join(places, _PLACE).where(F.col("location_key") != F.col("first_key"))
               .groupBy(*_PLACE).agg(F.min("location_key").alias("second_key")))
    around = places.join(seconds, _PLACE, "left").join(_nearest_places(places), _PLACE)
    here = F.when(F.col("location_key") != F.col("first_key"), F.col("first_key")).otherwise(F.col("second_key"))
    same_place = F.when(here.isNotNull(), F.struct(F.lit(0.0).alias("km"), here.alias("key")))
    nearest = placed.join(around, _PLACE).select("location_key", F.least(same_place, "near").alias("nearest"))
    return sites.join(nearest, "location_key", "left").select(
        "location_key", "n_namesakes", F.col("nearest.key").alias("nearest_key"),
        F.col("nearest.km").alias("distance_km"))
