"""Run a SQL statement in DuckDB over a table folder and compare row sets with Spark."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    return ("v", v)


def _close(a, b, rel, abs_tol) -> bool:
    if a[0] == "f" and b[0] == "f" and a[1] != "nan" and b[1] != "nan":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    if a[0] == "f" and b[0] == "v" and isinstance(b[1], int):
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    if b[0] == "f" and a[0] == "v" and isinstance(a[1], int):
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _sort_key(row):
    return tuple((x[0], str(x[1])) if x[0] != "f" else ("f", f"{x[1]!r}"[:8]) for x in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-6) -> int:
    """Assert that the Spark DataFrame and the SQL give the same multiset of rows.

    Columns are matched by name; doubles compare with a tolerance. Returns
    the number of rows.
    """
    cols, drows = duck_rows(data_dir, sql)
    assert sorted(cols) == sorted(spark_df.columns), (cols, spark_df.columns)
    srows = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    a = sorted([tuple(_norm(v) for v in r) for r in srows], key=_sort_key)
    b = sorted([tuple(_norm(v) for v in r) for r in drows], key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} sql {len(b)}"
    # Match rows greedily on their non-float values, then check floats.
    from collections import defaultdict

    buckets = defaultdict(list)
    for r in b:
        buckets[tuple(x for x in r if x[0] != "f")].append(r)
    for r in a:
        key = tuple(x for x in r if x[0] != "f")
        cands = buckets.get(key)
        assert cands, f"spark row not in SQL result: {r}"
        for i, c in enumerate(cands):
            if all(_close(x, y, rel, abs_tol) for x, y in zip(r, c)):
                cands.pop(i)
                break
        else:
            raise AssertionError(f"no SQL row matches spark row within tolerance: {r} vs {cands[:2]}")
    return len(a)
