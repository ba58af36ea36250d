"""Compare a Spark result with DuckDB running a query's reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("patients", "admissions", "icustays", "diagnoses_icd", "procedures_icd", "labevents",
          "chartevents", "inputevents", "prescriptions", "icd_map", "ndc_map", "site_samples")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    return value


def rows_of_spark(df, columns, digits):
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in df.select(*columns).collect())


def rows_of_duck(con, sql, columns, digits):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i], digits) for i in idx) for row in rel.fetchall())


def assert_same(df, con, sql, digits: int = 6, columns=None):
    columns = list(columns or df.columns)
    got = rows_of_spark(df, columns, digits)
    want = rows_of_duck(con, sql, columns, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
