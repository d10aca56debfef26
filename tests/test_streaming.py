"""Streaming jobs: rows arrive in several files over two runs (a stop and a
restart in between); the final results equal the batch jobs on all rows."""

import pytest
from pyspark.sql import functions as F

from shelfspark.plans import jobs
from shelfspark.sources.tables import read_table
from shelfspark.streaming import sinks

TABLES = ("site_registry", "site_aliases", "dissemination", "enrollment", "library_usage", "reading_logs")


def _same(a, b):
    a = a.select(*b.columns)
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def arrivals(spark, data_dir, tmp_path_factory):
    """A landing folder receiving the odd tables' fact rows in two waves of
    files split by arrival year; the full copy is the batch reference."""
    src = str(data_dir / "odd")
    landing = str(tmp_path_factory.mktemp("landing"))
    full = str(tmp_path_factory.mktemp("full"))
    waves = {}
    for name in TABLES:
        df = read_table(spark, src, name)
        df.write.parquet(f"{full}/{name}.parquet")
        if name in ("site_registry", "site_aliases"):
            df.write.parquet(f"{landing}/{name}.parquet")
            continue
        early = df.where(F.year("received_at") < 2023)
        late = df.where(F.year("received_at") >= 2023)
        early.repartition(3).write.parquet(f"{landing}/{name}.parquet")
        waves[name] = late
    return landing, full, waves


def _second_wave(arrivals):
    landing, _, waves = arrivals
    for name, late in waves.items():
        late.repartition(2).write.mode("append").parquet(f"{landing}/{name}.parquet")


def test_upserts_read_from_the_latest_full_copy(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "FULL_COPY_EVERY", 3)
    path, expected = f"{scratch}/table", {}
    assert sinks.current_rows(spark, path, ["k"], "k long, v long").isEmpty()
    for batch in range(8):
        for attempt in range(2 if batch in (2, 4) else 1):  # these two are run again
            rows = [(batch % 4, 10 * batch + attempt), (None, batch)]
            sinks.store_batch(spark.createDataFrame(rows, "k long, v long"), path, ["k"], batch)
        expected |= dict(rows)
        assert dict(map(tuple, sinks.current_rows(spark, path, ["k"]).collect())) == expected
    files = sinks.current_rows(spark, path, ["k"]).inputFiles()
    assert {f.split("/table/")[1].rsplit("/", 1)[0] for f in files} == {
        "full/batch_id=5", "changes/batch_id=6", "changes/batch_id=7"}
