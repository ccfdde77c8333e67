"""Comparison helpers: run SQL with DuckDB over the same Parquet tables and
compare with a Spark result as a multiset of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import duckdb

TABLE_NAMES = ["employee_records", "score_requests", "prediction_log", "model_runs",
               "run_params", "run_metrics"]


def duck_rows(sql: str, folder: str):
    con = duckdb.connect()
    for t in TABLE_NAMES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path) and re.search(rf"\b{t}\b", sql):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if v == 0:
            return ("f", "0")
        return ("f", format(v, f".{digits}g"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", format(float(v), f".{digits}g")) if abs(v) < 2**53 else ("i", v)
    if v is None:
        return ("null",)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x, digits)) for k, x in v.items())))
    return ("s", str(v))


def normalise(rows, digits=9):
    return sorted(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(df, sql, folder, digits=9):
    cols, expected = duck_rows(sql, folder)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, (df.columns, cols)
    a, b = normalise(got, digits), normalise(expected, digits)
    assert len(a) == len(b), (len(a), len(b))
    mismatch = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mismatch, mismatch[:5]
