"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, list):
        return tuple(norm(v) for v in value)
    return value


def key(row):
    return tuple((v is None, str(type(v)), v) for v in row)


def as_rows(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=key)


def spark_rows(df) -> list[tuple]:
    return as_rows(df.collect())


def duck_rows(sql: str, tables_dir: str, tables=("activity_events",)) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return as_rows(con.execute(sql).fetchall())
