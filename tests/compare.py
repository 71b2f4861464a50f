"""Table sets and row comparison shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import pytest

TABLES = ("basic_hours", "solar_hours", "soil_hours", "group_catalog", "payloads", "request_docs")


def table_set(data_dir: str, name: str) -> str:
    path = f"{data_dir}/{name}"
    if not os.path.isdir(path):
        pytest.skip(f"no table set {name} under TEST_DATA_DIR")
    return path


def norm(v):
    """A value in a form that compares equal across Spark and DuckDB results."""
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


_TYPES = {
    "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR",
    "date": "DATE", "timestamp_ntz": "TIMESTAMP", "timestamp": "TIMESTAMP WITH TIME ZONE",
    "boolean": "BOOLEAN", "array<string>": "VARCHAR[]",
}


def duck(sf_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        if os.path.exists(f"{sf_dir}/{t}.parquet"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [(d[0], str(d[1])) for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(df, sql: str, sf_dir: str) -> None:
    """The DataFrame equals the DuckDB statement: names, types and row multiset."""
    cols, expected = duck(sf_dir, sql)
    got_cols = [(f.name, _TYPES.get(f.dataType.simpleString(), f.dataType.simpleString()))
                for f in df.schema.fields]
    assert got_cols == cols
    got = Counter(tuple(norm(x) for x in r) for r in df.collect())
    want = Counter(tuple(norm(x) for x in r) for r in expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:2]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:2]}")
