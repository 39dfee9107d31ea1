"""Compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        r = round(f, places)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def rows_of(records, places: int = 6) -> Counter:
    return Counter(tuple(norm(x, places) for x in r) for r in records)


# Spark type -> the DuckDB type of the same values.
DUCKDB_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "date": "DATE",
    "boolean": "BOOLEAN",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
    "decimal(18,6)": "DECIMAL(18,6)",
    "array<string>": "VARCHAR[]",
}


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 3), ""))
        elif v is None:
            out.append((0, 0.0, ""))
        else:
            out.append((2, 0.0, repr(v)))
    return out


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same(df, sql: str, root: str, tol: float = 1e-6) -> int:
    """Assert equal column names and equal multisets of rows; return the row count.

    Floating-point values compare within `tol`, relative or absolute, since
    engines sum in different orders.
    """
    con = duck(root)
    res = con.execute(sql)
    expected_cols = [d[0] for d in res.description]
    expected = sorted((tuple(norm(x, 12) for x in r) for r in res.fetchall()), key=_sort_key)
    assert df.columns == expected_cols, (df.columns, expected_cols)
    spark_types = [DUCKDB_TYPES.get(f.dataType.simpleString(), f.dataType.simpleString()) for f in df.schema.fields]
    duck_types = [str(t) for t in con.sql(sql).types]
    assert spark_types == duck_types, list(zip(df.columns, spark_types, duck_types))
    actual = sorted((tuple(norm(x, 12) for x in r) for r in df.collect()), key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows vs {len(expected)} expected"
    bad = [
        (a, e)
        for a, e in zip(actual, expected)
        if len(a) != len(e) or not all(_close(x, y, tol) for x, y in zip(a, e))
    ]
    if bad:
        raise AssertionError(f"{len(bad)} rows differ, e.g. (actual, expected): {bad[:3]}")
    return len(actual)
