"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import duckdb

RAW_TABLES = ("obs_lines", "deliveries", "layouts", "sites", "orders")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(df, root: str, sql: str, rel: float = 1e-9, key: list[str] | None = None) -> None:
    """Assert the DataFrame holds the same bag of rows as the SQL result.

    Rows are matched after sorting on ``key`` (default: all non-float columns
    then all columns), and floats are compared with a relative tolerance.
    """
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == cols, f"columns differ:\n spark {df.columns}\n sql   {cols}"
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} sql {len(expected)}"
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def sort_key(row):
        return _key([row[i] for i in idx]) + _key(row)

    got.sort(key=sort_key)
    expected.sort(key=sort_key)
    for g, e in zip(got, expected):
        for c, a, b in zip(cols, g, e):
            assert _close(a, b, rel), f"column {c}: spark {a!r} sql {b!r}\n spark row {g}\n sql row   {e}"


def shuffles(df) -> list[str]:
    """Columns by which the plan of ``df`` shuffles rows, without their numbers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)]
