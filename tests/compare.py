"""Row-set comparison between Spark results and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("logger_files", "logger_lines", "survey_rows", "reference_depths", "upload_files", "upload_lines", "events")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in row)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        try:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        except duckdb.Error:
            pass
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, folder: str, sql: str):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols
    a, b = normalise(s_rows), normalise(d_rows)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)
