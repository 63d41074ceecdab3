"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "purchaselog", "purchase_updates", "user_removals", "customerlog", "camp_log", "robots", "cities",
    "continents", "search_pairs", "digit_inputs", "rated_conversations",
]


def norm(v):
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    return v


def rows_key(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def assert_same(df, con, sql: str) -> None:
    got = rows_key(df.collect())
    exp = rows_key(con.sql(sql).fetchall())
    if got != exp:
        a, b = set(map(repr, got)), set(map(repr, exp))
        raise AssertionError(
            f"{len(got)} rows vs {len(exp)} expected; only in Spark: {sorted(a - b)[:3]}; "
            f"only expected: {sorted(b - a)[:3]}"
        )
