"""Helpers to compare a Spark result with its SQL twin run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from tickflow.sources.tables import TABLE_NAMES


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    # A non-UTC zone proves the SQL does not depend on the session's time zone.
    con.execute("SET TimeZone = 'America/New_York'")
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), repr(x)) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same_rows(spark_df, sql: str, root: str, ordered: bool = False) -> int:
    """Spark result and DuckDB SQL give the same columns and the same multiset of rows."""
    gcols, g = spark_rows(spark_df)
    wcols, w = duckdb_rows(sql, root)
    w = [tuple(norm(x) for x in r) for r in w]
    assert gcols == wcols, (gcols, wcols)
    if not ordered:
        g, w = sorted(g, key=_sort_key), sorted(w, key=_sort_key)
    assert len(g) == len(w), f"{len(g)} rows vs {len(w)} expected"
    for a, b in zip(g, w):
        assert a == b, f"\n got  {a}\n want {b}"
    return len(g)
