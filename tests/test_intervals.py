"""Interval operators against plain per-entity brute force, including one entity that
holds most rows (the operators must not depend on per-entity windows)."""

from __future__ import annotations

import datetime as dt
import random

from hrspan.operators.intervals import (
    coverage_union,
    latest_per_entity,
    merge_adjacent,
    merge_to_fixpoint,
    repair_overlaps,
)
from pyspark.sql import functions as F

D0 = dt.date(1990, 1, 1)


def d(n: int) -> dt.date:
    return D0 + dt.timedelta(days=n)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def brute_repair(rows):
    out = []
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    for e, rs in by.items():
        rs = sorted(rs, key=lambda r: (r[2], r[3], r[1]))
        for i, r in enumerate(rs):
            to = r[3]
            if i + 1 < len(rs) and rs[i + 1][2] <= to:
                to = rs[i + 1][2] - dt.timedelta(days=1)
            out.append((r[0], r[1], r[2], to))
    return sorted(out)


def random_history(seed: int, hot: int = 1500):
    rnd = random.Random(seed)
    rows = []
    for e in range(1, 40):
        start = rnd.randint(0, 200)
        for _ in range(rnd.randint(1, 6)):
            length = rnd.randint(1, 400)
            rows.append((e, rnd.choice(["a", "b"]), d(start), d(start + length)))
            start += rnd.randint(-30, 500)
    for _ in range(hot):  # one entity with heavily overlapping periods
        s = rnd.randint(0, 3000)
        rows.append((10000, rnd.choice(["a", "b", "c"]), d(s), d(s + rnd.randint(1, 90))))
    return sorted(set(rows))


def test_repair_overlaps_matches_brute_force(spark):
    rows = random_history(1)
    df = spark.createDataFrame(rows, "emp_no long, state string, from_date date, to_date date")
    got = _rows(repair_overlaps(df, "emp_no", "from_date", "to_date", ["state"]).select(
        "emp_no", "state", "from_date", "to_date"))
    assert got == brute_repair(rows)


def test_repair_cases(spark):
    rows = [
        (1, "x", d(0), d(10)), (1, "y", d(10), d(20)),  # touching ends: 10 -> 9
        (2, "x", d(0), d(10)), (2, "y", d(5), d(20)),  # overlap
        (3, "x", d(0), d(10)), (3, "y", d(12), d(20)),  # disjoint
        (4, "x", d(0), d(10)), (4, "y", d(0), d(20)),  # equal starts: inverted row stays
    ]
    df = spark.createDataFrame(rows, "emp_no long, state string, from_date date, to_date date")
    out = repair_overlaps(df, tiebreak=["state"])
    got = {(r.emp_no, r.state): (r.to_date, r._overlap_fixed) for r in out.collect()}
    assert got[(1, "x")] == (d(9), True)
    assert got[(2, "x")] == (d(4), True)
    assert got[(3, "x")] == (d(10), False)
    assert got[(4, "x")] == (d(-1), True)


def brute_merge(rows):
    out = []
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    for e, rs in by.items():
        rs = sorted(rs, key=lambda r: (r[2], r[3], r[1]))
        cur = None
        prev = None
        for r in rs:
            if prev is not None and prev[1] == r[1] and r[2] <= prev[3] + dt.timedelta(days=1):
                cur = (cur[0], cur[1], min(cur[2], r[2]), max(cur[3], r[3]))
            else:
                if cur:
                    out.append(cur)
                cur = r
            prev = r
        out.append(cur)
    return sorted(out)


def test_merge_adjacent_matches_brute_force(spark):
    rows = random_history(2)
    df = spark.createDataFrame(rows, "emp_no long, dept_no string, from_date date, to_date date")
    assert _rows(merge_adjacent(df)) == brute_merge(rows)


def test_merge_cases(spark):
    rows = [
        (1, "a", d(0), d(10)), (1, "a", d(10), d(20)),  # gap 0 -> merged
        (2, "a", d(0), d(10)), (2, "a", d(11), d(20)),  # gap 1 -> merged
        (3, "a", d(0), d(10)), (3, "a", d(12), d(20)),  # gap 2 -> split
        (4, "a", d(0), d(10)), (4, "b", d(11), d(20)),  # state change -> split
        (5, "a", d(1), d(100)), (5, "a", d(10), d(20)), (5, "a", d(50), d(60)),  # contained
    ]
    df = spark.createDataFrame(rows, "emp_no long, dept_no string, from_date date, to_date date")
    got = _rows(merge_adjacent(df))
    assert (1, "a", d(0), d(20)) in got and (2, "a", d(0), d(20)) in got
    assert (3, "a", d(0), d(10)) in got and (3, "a", d(12), d(20)) in got
    assert (4, "a", d(0), d(10)) in got and (4, "b", d(11), d(20)) in got
    # single pass compares with the previous row only: [50,60] starts a new island
    assert (5, "a", d(1), d(100)) in got and (5, "a", d(50), d(60)) in got
    fix = _rows(merge_to_fixpoint(df))
    assert (5, "a", d(1), d(100)) in fix and (5, "a", d(50), d(60)) not in fix


def test_fixpoint_laws(spark):
    rows = random_history(3)
    df = spark.createDataFrame(rows, "emp_no long, dept_no string, from_date date, to_date date")
    once = merge_to_fixpoint(df)
    assert _rows(merge_to_fixpoint(once)) == _rows(once)
    x = brute_merge(rows)
    while True:
        y = brute_merge(x)
        if y == x:
            break
        x = y
    assert _rows(once) == x

    def days(rs):
        s = set()
        for e, st, a, b in rs:
            for k in range((b - a).days + 1):
                s.add((e, st, a + dt.timedelta(days=k)))
        return s

    assert days(_rows(once)) == days(rows)


def test_coverage_union(spark):
    rows = [(1, "a", d(0), d(10)), (1, "a", d(5), d(8)), (1, "a", d(11), d(12)), (1, "a", d(20), d(30))]
    df = spark.createDataFrame(rows, "emp_no long, dept_no string, from_date date, to_date date")
    got = _rows(coverage_union(df, ["emp_no", "dept_no"]))
    assert got == [(1, "a", d(0), d(12)), (1, "a", d(20), d(30))]


def test_latest_per_entity(spark):
    rows = [(1, 5, d(0), d(10)), (1, 7, d(5), None), (1, 6, d(3), None), (2, 1, d(0), d(3)), (2, 2, d(1), d(3))]
    df = spark.createDataFrame(rows, "emp_no long, salary long, from_date date, to_date date")
    got = _rows(latest_per_entity(df, "emp_no", [F.col("to_date").isNull(), F.col("to_date"), F.col("from_date"), F.col("salary")]))
    assert got == [(1, 7, d(5), None), (2, 2, d(1), d(3))]


def test_overlap_repair_needs_no_join(spark):
    df = spark.createDataFrame([], "emp_no long, state string, from_date date, to_date date")
    assert "Join" not in repair_overlaps(df, tiebreak=["state"])._jdf.queryExecution().optimizedPlan().toString()
    # Rows that break the keys' promise stay out, as they have no place in the order.
    rows = spark.createDataFrame([(None, "a", dt.date(2000, 1, 1), dt.date(2001, 1, 1)), (1, "a", None, dt.date(2001, 1, 1))], df.schema)
    assert repair_overlaps(rows, tiebreak=["state"]).count() == 0


def test_whole_histories_give_the_same_rows_with_one_shuffle(spark):
    rows = [(e, s, dt.date(2000, 1, 1 + a), dt.date(2000, 1, 1 + a + n)) for e in (1, 2) for s, a, n in (("x", 0, 3), ("x", 2, 9), ("y", 2, 1), ("x", 20, 2), ("x", 23, 1))]
    df = spark.createDataFrame(rows, "emp_no long, dept_no string, from_date date, to_date date")
    for step in (merge_adjacent, lambda x, whole=False: repair_overlaps(x, tiebreak=["dept_no"], whole=whole)):
        found = step(df, whole=True)
        assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
        assert sorted(map(tuple, found.select(*df.columns).collect())) == sorted(map(tuple, step(df).select(*df.columns).collect()))


def test_large_entities_are_those_with_many_rows(spark):
    from hrspan.operators.intervals import large_entities

    df = spark.range(3000).selectExpr("CASE WHEN id % 3 = 0 THEN 7 WHEN id > 2990 THEN NULL ELSE id + 10 END AS emp_no")
    assert large_entities(df, "emp_no", rows=500) == [7]
    assert large_entities(df, "emp_no", rows=1000) == []
