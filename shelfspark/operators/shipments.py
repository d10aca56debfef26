"""Dividing a shipment of books among sites, exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.ordering import global_index
from shelfspark.session import checkpoint_root


def _exact(value: Column | int) -> Column:
    return (F.lit(str(value)) if isinstance(value, int) else value).cast("decimal(38,0)")


def allocate_shipment(sites: DataFrame, shipment: int) -> DataFrame:
    """Add ``allocated_books``: whole books that lift the sites with the fewest books
    per child to a common level and add up to exactly the shipment.

    ``sites`` has ``location_key``, ``children_served`` (above 0) and
    ``books_distributed``. The level is a fraction p / q. Taken over all sites it is
    too high, as some have more than that already; without these it falls, until
    after a few turns of one sum each no more leave. Amounts are rounded down, and the
    books left over go to the largest fractions cut off, ties to the smaller key. All
    figures are whole numbers of up to 38 digits, so nothing is rounded on the way.
    """
    checkpoint_root(sites.sparkSession)
    sites = sites.checkpoint()
    children, books = _exact(F.col("children_served")), _exact(F.col("books_distributed"))
    p = q = None
    while True:
        above = F.lit(True) if p is None else _exact(p) * children > _exact(q) * books
        total = sites.where(above).agg(F.sum(children), F.sum(books)).first()
        if not total[0]:
            return sites.withColumn("allocated_books", F.lit(None).cast("bigint"))
        new = (shipment + int(total[1]), int(total[0]))
        if p is not None and new[0] * q == p * new[1]:
            break
        p, q = new
    due = F.greatest(_exact(p) * children - _exact(q) * books, _exact(0))
    shares = sites.withColumn("_due", due.cast("decimal(38,0)")).withColumns(
        {"_whole": F.expr(f"_due div cast('{q}' as decimal(38,0))"), "_cut": F.col("_due") % _exact(q)})
    placed = global_index(shares, [F.col("_cut").desc(), F.col("location_key")], "_place")
    left = _exact(shipment) - placed.select(F.sum("_whole")).scalar()
    return placed.withColumn("allocated_books", (F.col("_whole") + F.when(F.col("_place") <= left, 1).otherwise(0)).cast("bigint")).drop(
        "_due", "_whole", "_cut", "_place")
