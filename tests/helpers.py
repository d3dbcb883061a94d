"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from rollcall.schemas import EXPORTS


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duckdb_rows(folder: str, sql: str, columns):
    con = duckdb.connect()
    for name in EXPORTS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = rel.columns
    index = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in index) for row in rel.fetchall())


def assert_same_rows(actual: Counter, expected: Counter, label: str = ""):
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{label}: {sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}, unexpected e.g. {list(extra)[:3]}")
