"""Compare a Spark DataFrame with a DuckDB query over views of the same Parquet tables.

Rows are matched after sorting on their non-float values and coarsely rounded floats;
floats then compare with a relative tolerance (two engines may differ in the last bits
of a sum)."""

from __future__ import annotations

import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _plain(v):
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _sort_key(r):
    out = []
    for x in r:
        if isinstance(x, float):
            x = "nan" if math.isnan(x) else float(f"{x:.9g}")
        out.append((x is None, str(type(x)), x if x is not None else 0))
    return tuple(out)


def rows(records) -> list[tuple]:
    return sorted((tuple(_plain(x) for x in r) for r in records), key=_sort_key)


def same_value(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql: str) -> None:
    got = rows(df.collect())
    rel = con.execute(sql)
    exp = rows(rel.fetchall())
    assert df.columns == [d[0] for d in rel.description]
    assert len(got) == len(exp)
    bad = [(g, e) for g, e in zip(got, exp) if not same_value(g, e)]
    assert not bad, bad[:3]
