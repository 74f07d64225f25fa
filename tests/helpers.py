"""Shared test helpers: DuckDB views over a data folder and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("quote_rows", "stat_rows", "match_ratings", "rosters", "lineups", "fixtures", "alias_links", "rule_sets")


def data_dir(name: str) -> str:
    """A data folder (sf0.001, sf0.01, sf0.1 or odd) below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        if all(isinstance(k, str) for k in v):
            return tuple(_norm(x, places) for x in v.values())
        return tuple(sorted((_norm(k, places), _norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def rows_of_spark(df, columns, places=9):
    return sorted((tuple(_norm(r[c], places) for c in columns) for r in df.select(*columns).collect()), key=_key)


def rows_of_duck(con, sql, columns, places=9):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i], places) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same(df, con, sql, columns=None, places=9):
    columns = list(columns or df.columns)
    got = rows_of_spark(df, columns, places)
    want = rows_of_duck(con, sql, columns, places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
