"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("api_fetches", "staged_docs", "seed_rows", "raw_stats_log", "raw_category_log", "curated_stats", "fetch_log")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "is_integer") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def sql_rows(folder: str, sql: str, columns):
    con = duck(folder)
    cols = ", ".join(f'"{c}"' for c in columns)
    return con.sql(f"SELECT {cols} FROM ({sql})").fetchall()


def assert_matches(df, folder: str, sql: str):
    columns = df.columns
    got = bag(tuple(r) for r in df.collect())
    want = bag(sql_rows(folder, sql, columns))
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected\n missing: {missing}\n extra: {extra}"
        )
