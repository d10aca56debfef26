"""Alerts over arriving files, and shipments divided in exact whole books. Figures are made up."""

import random
from datetime import datetime, timedelta
from fractions import Fraction

from shelfspark.operators.shipments import allocate_shipment
from shelfspark.streaming.jobs import silent_site_alerts

START = datetime(2021, 3, 1, 12)
LOGS = ("category string, partner string, location string, period string, books_read string, met_minimum string, notes string, "
        "workbook string, received_at timestamp_ntz")


def test_alerts_are_raised_once_as_time_passes(spark, tmp_path, scratch):
    spark.createDataFrame([("AA: Oak", "k1"), ("Oak (AA)", "k1"), ("BB: Elm", "k2"), ("CC: Fir", "k3")],
                          "location string, location_key string").write.parquet(f"{tmp_path}/site_aliases.parquet")
    spark.createDataFrame([("k1", "Oak", "AA", None, None, None, None, None, None), ("k2", "Elm", "BB", None, None, None, None, None, None)],
                          "location_key string, location_name string, partner string, ecosystem_type string, latitude double, longitude double, "
                          "lfl_boxes string, coordinates_verified boolean, notes string").write.parquet(f"{tmp_path}/site_registry.parquet")

    def deliver(*rows):
        spark.createDataFrame([(None, None, place, None, None, None, None, "w", START + timedelta(days=day)) for place, day in rows], LOGS).write.mode(
            "append").parquet(f"{tmp_path}/reading_logs.parquet")
        return sorted((r.location_key, (r.last_received - START).days, (r.alert_at - START).days, r.partner)
                      for r in silent_site_alerts(spark, str(tmp_path), scratch).collect())

    # Exactly 180 days is no silence, and an unknown place moves the time as well.
    assert deliver(("AA: Oak", 0), ("BB: Elm", 0), ("CC: Fir", 10), ("Oak (AA)", 180), ("nowhere", 180)) == []
    assert deliver(("nowhere", 181)) == [("k2", 0, 180, "BB")]
    later = [("k2", 0, 180, "BB"), ("k3", 10, 190, None)]
    assert deliver(("BB: Elm", 200)) == later
    assert deliver(("AA: Oak", 360), ("BB: Elm", 380)) == later
    # A row that comes late refutes the silence that it falls into.
    assert deliver(("CC: Fir", 190), ("CC: Fir", 350), ("BB: Elm", 600)) == [("k1", 360, 540, "AA"), ("k2", 0, 180, "BB"), ("k2", 380, 560, "BB"), ("k3", 350, 530, None)]


def expected(sites, shipment):
    """The level by trying every number of sites, then largest fractions."""
    order = sorted(sites, key=lambda s: Fraction(s[2], s[1]))
    level = min(Fraction(shipment + sum(b for _, _, b in order[:n]), sum(c for _, c, _ in order[:n])) for n in range(1, len(order) + 1))
    due = {k: max(Fraction(0), level * c - b) for k, c, b in sites}
    got = {k: int(d) for k, d in due.items()}
    for k in sorted(due, key=lambda k: (-(due[k] - int(due[k])), k))[: shipment - sum(got.values())]:
        got[k] += 1
    return got


def test_shipments_add_up_exactly(spark):
    rng = random.Random(2)
    for shipment in (1, 999, 10**15 + 7):
        sites = [(f"k{i}", rng.choice([1, 3, 7, rng.randint(1, 10**6)]), rng.choice([0, rng.randint(0, 10**6)])) for i in range(60)]
        df = spark.createDataFrame(sites, "location_key string, children_served bigint, books_distributed bigint")
        got = {r.location_key: r.allocated_books for r in allocate_shipment(df, shipment).collect()}
        assert got == expected(sites, shipment) and sum(got.values()) == shipment
    assert allocate_shipment(df.limit(0), 5).count() == 0
