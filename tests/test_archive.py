"""From raw workbooks to the stored master, and lookups of stored tables."""

import os
import zipfile

from pyspark.sql import functions as F

from shelfspark.operators.aliases import resolve_locations
from shelfspark.plans import jobs
from shelfspark.session import job_dir
from shelfspark.sources.tables import read_table


def _workbook(path, sheets, modified):
    """A made-up spreadsheet file with text cells."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as zf:
        names, targets = "", ""
        for i, (name, rows) in enumerate(sheets.items(), 1):
            names += f'<sheet name="{name}" sheetId="{i}" r:id="r{i}"/>'
            targets += f'<Relationship Id="r{i}" Type="{rel}/worksheet" Target="worksheets/s{i}.xml"/>'
            cells = "".join(
                f'<row r="{r}">' + "".join(f'<c r="{col}{r}" t="inlineStr"><is><t>{v}</t></is></c>'
                                           for col, v in zip("ABC", row, strict=False) if v) + "</row>"
                for r, row in enumerate(rows, 1))
            zf.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {ns}><sheetData>{cells}</sheetData></worksheet>")
        zf.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><sheets>{names}</sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    f"{targets}</Relationships>")
    os.utime(path, (modified, modified))


def test_partner_table_lookup_filters_assessments(spark, data_dir):
    src = str(data_dir / "odd")
    rows = read_table(spark, src, "reading_assessments")
    assert jobs.partner_table_lookup(spark, src, "Kite").exceptAll(rows.where("partner = 'Kite'")).isEmpty()
    assert jobs.partner_table_lookup(spark, src, None).count() == rows.count()


def test_a_busy_spelling_is_spread(spark):
    """Made-up facts, four fifths of them on one spelling."""
    facts = spark.range(20_000).select(F.when(F.col("id") % 5 > 0, "busy").otherwise(F.col("id").cast("string")).alias("location"), "id")
    aliases = spark.createDataFrame([("busy", "k1"), ("5", "k2")], "location string, location_key string")
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in limits}
    try:
        for k, v in limits.items():
            spark.conf.set(k, v)
        parts = resolve_locations(facts, aliases).groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("n"), F.count("location_key").alias("found")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r.n for r in parts) == 20_000 and sum(r.found for r in parts) == 16_001
    assert max(r.n for r in parts) < 2.5 * 20_000 / 8


def test_edge_lengths_need_two_tables(spark, data_dir, scratch):
    src = str(data_dir / "odd")
    for name in ("site_registry", "site_types"):
        read_table(spark, src, name).write.parquet(f"{scratch}/{name}.parquet")
    assert jobs.flow_edge_lengths(spark, scratch).exceptAll(jobs.flow_edge_lengths(spark, src)).isEmpty()


def test_output_folder_does_not_depend_on_where_the_driver_runs(spark, monkeypatch, tmp_path):
    spark.conf.set("spark.shelfspark.outputDir", "/out")
    try:
        here = job_dir(spark, "job", "hdfs://store/tables/")
        monkeypatch.chdir(tmp_path)
        assert job_dir(spark, "job", "hdfs://store/tables") == here
    finally:
        spark.conf.unset("spark.shelfspark.outputDir")
