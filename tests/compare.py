"""Order-insensitive comparison of query results with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import duckdb

REL_TOL = 1e-9
ABS_TOL = 1e-9


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _split(row):
    """Exact part (everything but finite floats) and float part of a row."""
    exact, floats = [], []
    for v in row:
        v = _norm(v)
        if isinstance(v, float) and not math.isinf(v):
            exact.append("<f>")
            floats.append(v)
        else:
            exact.append(("<n>",) if v is None else v)
    return tuple(exact), tuple(floats)


def _key(v):
    return (0, "") if v == ("<n>",) else (1, repr(v))


def _close(a, b):
    return all(math.isclose(x, y, rel_tol=REL_TOL, abs_tol=ABS_TOL) for x, y in zip(a, b))


def compare_rows(got, want):
    """Return (missing, extra) examples; both empty when the multisets agree within tolerance."""
    groups = defaultdict(lambda: ([], []))
    for row in got:
        e, f = _split(row)
        groups[e][0].append(f)
    for row in want:
        e, f = _split(row)
        groups[e][1].append(f)
    missing, extra = [], []
    for e, (g, w) in groups.items():
        g.sort()
        w.sort()
        if len(g) != len(w) or not all(_close(a, b) for a, b in zip(g, w)):
            missing.append((e, w[:3]))
            extra.append((e, g[:3]))
    return missing, extra


def duckdb_rows(sql: str, tables: dict[str, str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(spark_df, sql: str, tables: dict[str, str]):
    cols, expected = duckdb_rows(sql, tables)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    missing, extra = compare_rows([tuple(r) for r in spark_df.collect()], expected)
    assert not missing and not extra, f"missing {missing[:3]} extra {extra[:3]}"
