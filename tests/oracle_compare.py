"""Helpers that compare a Spark job with its DuckDB statement."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb

import shelfspark.plans
from shelfspark.sources.tables import SCHEMAS

SQL_DIR = Path(shelfspark.plans.__file__).parent / "sql"


def oracle_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def duckdb_rows(folder: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute((SQL_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm_value(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm_value(v) for v in r) for r in rows), key=_sort_key)


def compare(spark_df, folder: str, name: str) -> tuple[bool, str]:
    cols, expected = duckdb_rows(folder, name)
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    a, b = normalized(got), normalized(expected)
    if a == b:
        return True, f"{len(a)} rows"
    extra = [r for r in a if r not in b][:3]
    missing = [r for r in b if r not in a][:3]
    return False, f"spark {len(a)} vs sql {len(b)}; spark-only {extra}; sql-only {missing}"
