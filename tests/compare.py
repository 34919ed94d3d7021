"""Row-set comparison of a Spark DataFrame with a DuckDB query result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["taxi_rides", "taxi_fares", "persons", "text_lines", "data_words", "control_words",
          "account_transactions"]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", v.astimezone(dt.timezone.utc).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("str", str(v))


def _coarse(t):
    return tuple(("num", float(f"{x[1]:.5g}")) if x[0] == "num" else x for x in t)


def _rows(records) -> list:
    return sorted((tuple(_norm(v) for v in rec) for rec in records), key=lambda t: repr(_coarse(t)))


def _same(x, y) -> bool:
    if len(x) != len(y):
        return False
    for a, b in zip(x, y):
        if a[0] == "num" and b[0] == "num":
            if not math.isclose(a[1], b[1], rel_tol=1e-7, abs_tol=1e-7):
                return False
        elif a != b:
            return False
    return True


def assert_same_rows(spark_df, data_dir: str, sql: str) -> None:
    """The Spark result and the SQL result hold the same multiset of rows."""
    columns, expected = duckdb_rows(data_dir, sql)
    assert list(spark_df.columns) == list(columns), (list(spark_df.columns), list(columns))
    a, e = _rows(tuple(r) for r in spark_df.collect()), _rows(expected)
    assert len(a) == len(e), (len(a), len(e))
    mismatched = [(x, y) for x, y in zip(a, e) if not _same(x, y)]
    assert not mismatched, mismatched[:5]
