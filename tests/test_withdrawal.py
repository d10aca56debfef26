"""Withdrawing workbooks against rebuilding the master without their rows."""

import pytest
from pyspark.sql import functions as F

from shelfspark.operators import master as mst
from shelfspark.operators.aliases import alias_lookup
from shelfspark.operators.site_states import fact_fields, merged_states, without_workbooks
from shelfspark.sources.tables import SITE_FACT_TABLES, SourceTables


def same(a, b):
    doubles = {c for c, kind in a.dtypes if kind == "double"}
    rows = [sorted((tuple(round(r[c], 6) if c in doubles and r[c] is not None else r[c] for c in a.columns) for r in df.select(a.columns).collect()),
                   key=str) for df in (a, b)]
    return rows[0] == rows[1]


def rebuilt(tables, pattern):
    facts = [tables.table(n).where(~F.col("workbook").rlike(pattern)) for n in SITE_FACT_TABLES]
    return mst.build_master(tables.site_registry, tables.site_aliases, *facts)


def test_order_and_repetition_do_not_matter(spark, data_dir):
    tables = SourceTables(spark, str(data_dir / "odd"))
    lookup = alias_lookup(tables.site_aliases)
    all_states = merged_states(fact_fields(*[tables.table(n) for n in SITE_FACT_TABLES]), "workbook", "location").checkpoint()
    names = all_states.select("workbook").distinct()
    first, second = (names.where(F.col("workbook").contains(p)) for p in ("_2022_", "_2023_"))
    unknown = spark.createDataFrame([("never sent.xlsx",)], "workbook string")
    full = rebuilt(tables, "^$").checkpoint()

    def apply(*parts):
        master, states = full, all_states
        for part in parts:
            # Each correction is stored before the next.
            master, states = (df.checkpoint() for df in without_workbooks(master, states, part, tables.site_registry, lookup))
        return master

    want = rebuilt(tables, "_202[23]_").checkpoint()
    for parts in ((first.union(second),), (first, second), (second, first, first, unknown)):
        assert same(apply(*parts), want)
