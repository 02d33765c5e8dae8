"""Comparison helpers: run SQL in DuckDB over the same Parquet tables and diff results."""

from __future__ import annotations

import decimal
import math
import os
from collections import Counter

import duckdb

TABLE_NAMES = (
    "load_config", "config_snapshots", "config_changes", "load_runs", "run_errors", "metric_samples",
    "catalog_objects", "catalog_columns", "catalog_constraints", "constraint_columns", "catalog_types",
    "hierarchy_edges", "table_rows",
)


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, list):
        return tuple(_norm(x, places) for x in v)
    return v


def normalise(rows, places: int = 6):
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same_rows(spark_df, sql: str, data_dir: str, places: int = 6, ignore_columns=()):
    """Multiset equality of a Spark result and a DuckDB result, numbers compared to ``places``."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    keep = [i for i, c in enumerate(cols) if c not in ignore_columns]
    got = [tuple(r[i] for i in keep) for r in spark_df.collect()]
    exp = [tuple(r[i] for i in keep) for r in expected]
    g, e = normalise(got, places), normalise(exp, places)
    missing, extra = e - g, g - e
    assert not missing and not extra, (
        f"{len(missing)} expected rows missing, {len(extra)} unexpected; "
        f"missing sample {list(missing)[:3]}, extra sample {list(extra)[:3]}"
    )
