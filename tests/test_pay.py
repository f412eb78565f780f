"""Leave risk against plain Newton steps, and figures of empty tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from hrspan import jobs
from hrspan.plans import pay
from hrspan.plans.clean import CleanTables


def test_leave_risk(spark, sf0001):
    clean = jobs._ct(spark, sf0001)
    people = clean.employees.collect()
    names = {r.dept_no: r.dept_name for r in clean.departments.collect()}
    held = {}
    for table, value in (("salaries", "salary"), ("titles", "title"), ("dept_emp", "dept_no")):
        held[table] = {}
        for r in getattr(clean, table).collect():
            held[table].setdefault(r.emp_no, []).append((r.from_date, r.to_date, r[value]))
    rows = []
    for year in range(1986, 2002):
        day = dt.date(year, 1, 1)
        for person in people:
            emp = person.emp_no
            on = [[v for a, b, v in held[t].get(emp, []) if a <= day <= b] for t in held]
            last = max((b for _, b, _ in held["salaries"].get(emp, [])), default=None)
            rows += [(np.log(s), year - person.hire_date.year, year - person.birth_date.year, names[d], last < dt.date(year + 1, 1, 1)) for s in on[0] for _ in on[1] for d in on[2] if d in names]
    depts = sorted(set(names.values()))
    numbers, y = np.array([r[:3] for r in rows], float), np.array([r[4] for r in rows], float)
    mean, sd = numbers.mean(axis=0), numbers.std(axis=0)
    matrix = lambda x, d: np.column_stack([(x - mean) / sd, np.equal.outer(d, depts), np.ones(len(x))])
    x = matrix(numbers, np.array([r[3] for r in rows]))
    weights, ridge = np.zeros(x.shape[1]), np.diag([0.001] * (x.shape[1] - 1) + [0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge, x.T @ (p - y) / len(x) + ridge @ weights)
    own = jobs.current_employees(spark, sf0001).collect()
    chance = 1 / (1 + np.exp(-matrix(np.array([(np.log(r.salary), 2002 - r.hire_date.year, 2002 - r.birth_date.year) for r in own]), np.array([r.dept_name for r in own])) @ weights))
    wanted = sorted((r.emp_no, r.dept_name, r.title, r.salary, p) for r, p in zip(own, chance))
    got = sorted(tuple(r) for r in pay.leave_risk(clean).collect())
    assert [r[:4] for r in got] == [r[:4] for r in wanted] and 0 < y.mean() < 1
    assert np.allclose([r[4] for r in got], [r[4] for r in wanted], atol=1e-6)


def sent_whole(df) -> list[str]:
    """The parts of a plan whose rows go to the driver and from there to every machine."""
    lines, parts = df._jdf.queryExecution().executedPlan().toString().splitlines(), []
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            below = next((j for j in range(i + 1, len(lines)) if depth(lines[j]) <= depth(line)), len(lines))
            parts.append("\n".join(lines[i:below]))
    return parts


@pytest.mark.parametrize("query", [jobs.pay_growth_drivers, jobs.leave_risk])
def test_employees_are_not_sent_whole(spark, sf0001, query):
    parts = sent_whole(query(spark, sf0001))
    assert parts and not [part for part in parts if "emp_no" in part]
