"""Comparing a Spark result with a DuckDB result as multisets of rows."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("taxi_trips", "taxi_zones", "landing_lines")


def duckdb_result(folder: str, sql: str):
    """(column names, rows) of the SQL over the folder's tables."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.9g}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(spark_df, expected, ordered: bool = False, rel: float = 1e-9):
    """expected: (names, rows) as returned by duckdb_result."""
    names, rows = expected
    columns = list(spark_df.columns)
    assert [c.lower() for c in columns] == [c.lower() for c in names], (columns, names)
    a = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    b = [tuple(_norm(v) for v in r) for r in rows]
    assert len(a) == len(b), f"row counts differ: {len(a)} != {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for ra, rb in zip(a, b):
        assert all(_close(x, y, rel) for x, y in zip(ra, rb)), f"{ra} != {rb}"
