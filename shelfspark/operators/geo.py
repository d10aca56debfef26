"""Map layers as tables: points, flow edges, centroid and density cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.operators.ordering import chain_next

EARTH_RADIUS_KM = 6371.0
UNKNOWN_TYPE_RANK = 99


def located(sites: DataFrame) -> DataFrame:
    """Sites with both coordinates present (0 counts as a value)."""
    return sites.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def marker_radius(books, lo: float = 8.0, hi: float = 32.0, per: float = 400.0):
    """Marker radius ``books / per`` clamped to [lo, hi]; null books give lo."""
    return F.greatest(F.lit(lo), F.least(F.lit(hi), F.coalesce(books, F.lit(0)).cast("double") / per))


def point_layer(sites: DataFrame) -> DataFrame:
    """One row per located site with its marker radius."""
    return located(sites).select(
        "location_key", "location_name", "partner", "ecosystem_type", "latitude", "longitude",
        "children_served", "books_distributed",
        marker_radius(F.col("books_distributed")).alias("radius"),
    )


def flow_weight_column():
    """Line weight of an edge ending at a site: at least 1, else
    books/600 + circulation/2000 + books read/3000 with nulls as 0."""
    b = F.coalesce(F.col("books_distributed").cast("double"), F.lit(0.0))
    c = F.coalesce(F.col("circulation_numeric"), F.lit(0.0))
    r = F.coalesce(F.col("books_read_total"), F.lit(0.0))
    return F.greatest(F.lit(1.0), b / 600.0 + c / 2000.0 + r / 3000.0)


def flow_weight(sites: DataFrame) -> DataFrame:
    return sites.select("location_key", flow_weight_column().alias("weight"))


def with_type_rank(sites: DataFrame, site_types: DataFrame) -> DataFrame:
    """Attach the chain order of each site's type; unknown or null types rank
    99. The type table is a small fixed dimension, broadcast by design."""
    ranks = F.broadcast(site_types.select("ecosystem_type", "type_rank"))
    return sites.join(ranks, "ecosystem_type", "left").withColumn(
        "type_rank", F.coalesce(F.col("type_rank"), F.lit(UNKNOWN_TYPE_RANK))
    )


_EDGE_COLUMNS = ("partner", "seq", "from_key", "to_key", "from_latitude", "from_longitude",
                 "to_latitude", "to_longitude", "weight", "dest_books")


def flow_edges(sites: DataFrame, site_types: DataFrame, distributed: bool = True) -> DataFrame:
    """Per partner, chain its located sites by type rank then key, and emit
    one edge from each site to the next, weighted by the destination.

    ``sites`` needs the site_measures columns plus coordinates. With
    ``distributed`` the chain is built from global positions, so a partner
    holding most sites never lands in one task; small inputs (such as the
    top hubs) can use a window instead.
    """
    pts = with_type_rank(located(sites).where(F.col("partner").isNotNull()), site_types).select(
        "partner", "type_rank", F.col("location_key").alias("key"), "latitude", "longitude",
        flow_weight_column().alias("weight"),
        F.coalesce(F.col("books_distributed"), F.lit(0)).cast("bigint").alias("books"),
    )
    order = [F.col("type_rank").asc(), F.col("key").asc()]
    carry = ["key", "latitude", "longitude", "weight", "books"]
    if distributed:
        links = chain_next(pts, ["partner"], order, carry)
    else:
        w = Window.partitionBy("partner").orderBy(*order)
        nxt = {c: F.lead(c).over(w) for c in carry}
        links = pts.select(
            "partner",
            F.row_number().over(w).cast("int").alias("seq"),
            *[F.col(c).alias(f"from_{c}") for c in carry],
            *[nxt[c].alias(f"to_{c}") for c in carry],
        ).where(F.col("to_key").isNotNull())
    return links.select(
        "partner", "seq", "from_key", "to_key", "from_latitude", "from_longitude",
        "to_latitude", "to_longitude", F.col("to_weight").alias("weight"),
        F.col("to_books").alias("dest_books"),
    )


def hub_map_layers(sites: DataFrame, site_types: DataFrame, n: int = 8) -> DataFrame:
    """Edges chained among the n top-scoring located sites only."""
    hubs = located(sites).orderBy(F.col("hub_score").desc(), F.col("location_key").asc()).limit(n)
    return flow_edges(hubs, site_types, distributed=False)


def coverage_kpis(sites: DataFrame) -> DataFrame:
    """Located sites, distinct partners among them, their children and books."""
    return located(sites).agg(
        F.count(F.lit(1)).alias("located_sites"),
        F.count_distinct("partner").alias("partners"),
        F.coalesce(F.sum("children_served"), F.lit(0)).cast("bigint").alias("children_served"),
        F.coalesce(F.sum("books_distributed"), F.lit(0)).cast("bigint").alias("books_distributed"),
    )


def map_centroid(sites: DataFrame) -> DataFrame:
    """Unweighted mean position of located sites; zoom 5 when they all share
    one partner value (null counting as a value), else 4."""
    agg = located(sites).agg(
        F.avg("latitude").alias("center_latitude"),
        F.avg("longitude").alias("center_longitude"),
        (F.count_distinct("partner")
         + F.max(F.col("partner").isNull().cast("int")).cast("bigint")).alias("_n"),
    )
    return agg.select(
        "center_latitude", "center_longitude",
        F.when(F.coalesce(F.col("_n"), F.lit(0)) == 1, 5).otherwise(4).cast("int").alias("zoom"),
    )


def haversine_km(lat1, lon1, lat2, lon2):
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def flow_edge_lengths(edges: DataFrame) -> DataFrame:
    """Length of every edge and the total chain length of its partner. The
    per-partner total is an aggregate joined back, not a partner window."""
    lengths = edges.select(
        "partner", "seq", "from_key", "to_key",
        haversine_km(F.col("from_latitude"), F.col("from_longitude"),
                     F.col("to_latitude"), F.col("to_longitude")).alias("length_km"),
    )
    totals = lengths.groupBy("partner").agg(F.sum("length_km").alias("partner_total_km"))
    return lengths.join(totals, "partner").select(
        "partner", "seq", "from_key", "to_key", "length_km", "partner_total_km")


def site_density_grid(sites: DataFrame) -> DataFrame:
    """Located sites and their books per one-degree cell (floor of degrees)."""
    return (
        located(sites)
        .groupBy(F.floor("latitude").cast("int").alias("cell_lat"),
                 F.floor("longitude").cast("int").alias("cell_lon"))
        .agg(
            F.count(F.lit(1)).alias("n_sites"),
            F.count_distinct("partner").alias("n_partners"),
            F.sum(F.coalesce(F.col("books_distributed"), F.lit(0))).cast("bigint").alias("books_distributed"),
        )
    )
