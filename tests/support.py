"""Helpers shared by the tests: DuckDB views over a data folder and result comparison."""

from __future__ import annotations

import math

import duckdb

TABLES = ["mix_readings", "export_lines", "realtime_updates", "zones", "column_notes"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _sort_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            x = round(x, 6)
        out.append((x is None, str(x)))
    return tuple(out)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_sort_key)


def assert_same(spark_df, con, sql: str) -> None:
    """The Spark result equals the SQL result as a multiset of rows, floats within 1e-9."""
    rel = con.execute(sql)
    exp_cols = [d[0] for d in rel.description]
    exp = rows_of(rel.fetchall())
    got = rows_of(spark_df.collect())
    assert spark_df.columns == exp_cols
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        assert _close(g, e), (g, e)
