"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "access_lines", "geo_lines", "revision_lines", "book_lines",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, tables_dir: str, sql: str, float_tol: float = 1e-9) -> tuple[bool, str]:
    """(equal, message): the Spark rows and the DuckDB rows as multisets, by column position."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return False, f"columns differ: spark {s_cols} duckdb {d_cols}"
    a, b = normalise(s_rows), normalise(d_rows)
    if a == b:
        return True, f"{len(s_rows)} rows equal"
    only_s = list((a - b).elements())
    only_d = list((b - a).elements())
    if float_tol and len(only_s) == len(only_d) and _close(only_s, only_d, float_tol):
        return True, f"{len(s_rows)} rows equal within {float_tol}"
    return False, (f"spark {len(s_rows)} rows, duckdb {len(d_rows)} rows; "
                   f"only in spark {only_s[:3]}; only in duckdb {only_d[:3]}")


def _close(xs, ys, tol) -> bool:
    def key(r):
        return tuple(v for v in r if not isinstance(v, float))
    xs, ys = sorted(xs, key=lambda r: repr(key(r))), sorted(ys, key=lambda r: repr(key(r)))
    for x, y in zip(xs, ys):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > tol * max(1.0, abs(u), abs(v)):
                    return False
            elif u != v:
                return False
    return True
