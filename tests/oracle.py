"""Compare a Spark result with DuckDB expected-result SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["leagues", "competitions", "game_reports", "player_week_stats", "stat_fetches", "forced_picks", "data_log"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def spark_rows(df, places: int = 6):
    return sorted((tuple(_norm(v, places) for v in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str, places: int = 6):
    return sorted((tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql: str, places: int = 6):
    cols = df.columns
    got = spark_rows(df, places)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    assert [c.lower() for c in names] == [c.lower() for c in cols], (names, cols)
    want = sorted((tuple(_norm(v, places) for v in r) for r in rel.fetchall()), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(a, b) for a, b in zip(got, want) if a != b]
    assert not bad, bad[:5]
