"""Small helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb

TABLES = ("invoice_lines", "invoice_files", "segment_runs", "run_catalog")


def norm(v, places: int = 6):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows(df, places: int = 6):
    out = [tuple(norm(x, places) for x in r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def sql_rows(con, sql: str, places: int = 6):
    out = [tuple(norm(x, places) for x in r) for r in con.sql(sql).fetchall()]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def close(a, b, tol=1e-6):
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
