"""Pay changes, transfers, manager terms, headcount accounts and retention on hand-worked rows, and
against brute force over the sample tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from statistics import median

import pytest

from hrspan import jobs
from hrspan.plans import movements
from hrspan.sources.export_text import parse_export

D = dt.date


class Frames:
    """Clean tables made of given frames."""

    def __init__(self, **frames):
        self.__dict__.update(frames)


@pytest.fixture(scope="module")
def clean(spark, sf0001):
    return jobs._ct(spark, sf0001)


def test_salary_changes(spark, sf0001, clean):
    by, expected = defaultdict(list), defaultdict(list)
    for r in clean.salaries.where("from_date <= to_date").collect():
        by[r["emp_no"]].append((r["from_date"], r["salary"]))
    for rows in by.values():
        rows.sort()
        for (_, a), (day, b) in zip(rows, rows[1:]):
            if a != b:
                expected[day.year].append(b - a)
    got = {r["year"]: (r["changes"], r["median_change"]) for r in jobs.salary_changes_by_year(spark, sf0001).collect()}
    assert got == {y: (len(x), median(x)) for y, x in expected.items()}


def test_transfers(spark, sf0001, clean):
    by, expected = defaultdict(list), Counter()
    for r in clean.dept_emp.where("from_date <= to_date").collect():
        by[r["emp_no"]].append((r["from_date"], r["dept_no"]))
    for rows in by.values():
        rows.sort()
        expected.update((day.year, a, b) for (_, a), (day, b) in zip(rows, rows[1:]) if a != b)
    assert {tuple(r)[:3]: r["moves"] for r in jobs.dept_transfer_flows(spark, sf0001).collect()} == dict(expected)


def test_manager_terms_and_gaps(spark):
    employees = spark.createDataFrame([(1,), (2,)], "emp_no long")
    rows = [
        ("u", 1, D(2000, 1, 1), D(2000, 1, 10)), ("u", 2, D(2000, 1, 5), D(2000, 1, 12)),  # overlap
        ("u", 1, D(2000, 1, 20), D(2000, 1, 20)), ("u", 1, D(2000, 1, 21), D(2000, 1, 25)),
        ("v", 2, D(2000, 1, 30), D(9999, 1, 1)), ("v", 2, D(2000, 1, 30), D(2099, 1, 1)), ("v", 1, D(2000, 3, 1), D(2000, 4, 1)),
        ("v", 9, D(2000, 1, 1), D(2000, 1, 2)),  # no such employee
    ]
    table = spark.createDataFrame([(e, d, a, b) for d, e, a, b in rows], "emp_no long, dept_no string, from_date date, to_date date")
    got = movements.manager_tenure(table, employees, as_of=D(2000, 1, 31)).collect()
    assert sorted(tuple(r) for r in got if r["kind"] == "gap") == [
        ("u", "gap", None, D(2000, 1, 13), D(2000, 1, 19), 7), ("u", "gap", None, D(2000, 1, 26), D(2000, 1, 31), 6),
    ]
    assert sorted((r["dept_no"], r["emp_no"], r["days"]) for r in got if r["kind"] == "assignment") == [
        ("u", 1, 1), ("u", 1, 5), ("u", 1, 10), ("u", 2, 8), ("v", 2, 2),
    ]


def test_headcount_balance(spark):
    rows = [
        (1, "a", D(1985, 3, 1), D(1987, 6, 1)), (1, "b", D(1987, 6, 1), D(2099, 1, 1)),
        (2, "a", D(1986, 1, 1), D(1986, 12, 31)), (3, "x", D(1986, 1, 1), D(2099, 1, 1)), (4, "a", D(1986, 2, 1), D(1986, 3, 1)),
    ]
    tables = Frames(
        dept_emp=spark.createDataFrame(rows, "emp_no long, dept_no string, from_date date, to_date date"),
        departments=spark.createDataFrame([("a", "A"), ("b", "B")], "dept_no string, dept_name string"),
    )
    got = sorted(tuple(r) for r in movements.headcount_balance_by_year(tables, 1985, 1988).collect())
    assert got == [
        (1985, "a", "A", 0, 1, 0, 0, 0, 1), (1986, "a", "A", 1, 1, 0, 0, 0, 2),
        (1987, "a", "A", 2, 0, 0, 1, 1, 0), (1987, "b", "B", 0, 0, 1, 0, 0, 1), (1988, "b", "B", 1, 0, 0, 0, 0, 1),
    ]


def test_headcount_balance_laws(spark, sf0001):
    rows = jobs.headcount_balance_by_year(spark, sf0001).collect()
    closing = {(r["year"], r["dept_no"]): r["closing"] for r in rows}
    for r in rows:
        assert r["opening"] + r["joined"] + r["moved_in"] - r["moved_out"] - r["departed"] == r["closing"]
        assert r["year"] == 1985 or r["opening"] == closing.get((r["year"] - 1, r["dept_no"]), 0)


def test_retention(spark, sf0001, clean):
    hired, last = {}, {}
    for r in clean.employees.collect():
        hired[r["emp_no"]] = min(hired.get(r["emp_no"], r["hire_date"]), r["hire_date"])
    for r in clean.salaries.collect():
        last[r["emp_no"]] = max(last.get(r["emp_no"], r["to_date"]), r["to_date"])
    expected = {}
    for year in {h.year for h in hired.values()}:
        days = [(last[e] - h).days for e, h in hired.items() if h.year == year and e in last]
        for years in range(2001 - year + 1 if days else 0):
            expected[year, years] = (len(days), sum(x >= years * 365.25 for x in days))
    assert {(r["hire_year"], r["years"]): (r["employees"], r["remaining"]) for r in jobs.hire_cohort_retention(spark, sf0001).collect()} == expected


def test_real_salary(spark, sf0001):
    rows = {r["year"]: r for r in jobs.real_salary_by_year(spark, sf0001).collect()}
    assert sorted(rows) == list(range(1985, 2003)) and (rows[1985]["cpi"], rows[1987]["cpi"]) == (100.0, 106.1)
    assert rows[1990]["real_salary"] == pytest.approx(rows[1990]["avg_salary"] / 115.9 * 100)


def test_tenure_and_age(spark, sf0001):
    rows = {r["measure"]: r for r in jobs.eda_tenure_age_statistics(spark, sf0001).collect()}
    assert set(rows) == {"tenure", "age"}
    assert all(r["min"] <= r["median"] <= r["max"] and r["min"] <= r["mean"] <= r["max"] for r in rows.values())


def test_points_of_one_department(spark, sf0001):
    every = jobs.cluster_points_by_dept(spark, sf0001, "all")
    some = every.first()["dept_name"]
    assert jobs.cluster_points_by_dept(spark, sf0001, some).count() == every.where(every["dept_name"] == some).count()
    assert jobs.cluster_points_by_dept(spark, sf0001, some.lower()).count() == 0


def test_only_quotes_and_backslashes_are_unescaped(spark):
    # Made-up export lines.
    lines = [r"('d1','a\nb\'c\\d'),", r"('d2','\N'),", r"('d3',\N);"]
    table = spark.createDataFrame([("x/departments.sql", i, s) for i, s in enumerate(lines)], "source_file string, line_no long, line string")
    assert sorted(r["fields"] for r in parse_export(table).collect()) == [["d1", r"a\nb'c\d"], ["d2", r"\N"], ["d3", None]]


def test_stream_reads_only_new_files(spark, sf0001, scratch):
    rows = spark.createDataFrame([(1, 10, D(1990, 1, 1), D(1991, 1, 1))], "emp_no long, salary long, from_date date, to_date date")
    rows.write.parquet(f"{scratch}/salaries.parquet")
    assert [r["records"] for r in jobs.stream_yearly_salary_totals(spark, scratch).collect()] == [1]
    _, table, _ = jobs._stream_paths(spark, scratch, "salaries", "yearly_salary_totals")
    rows.write.mode("append").parquet(f"{scratch}/salaries.parquet")
    assert [r["records"] for r in jobs.stream_yearly_salary_totals(spark, scratch).collect()] == [2]
    assert jobs._stream_paths(spark, scratch, "salaries", "yearly_salary_totals")[1] == table
