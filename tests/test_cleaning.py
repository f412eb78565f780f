"""Cleaning rules and the quality report on small hand-made tables (rows made up for
the test), including empty input."""

from __future__ import annotations

import datetime as dt
from functools import partial

from hrspan.operators.intervals import large_entities
from hrspan.operators.relational import tasks_for
from hrspan.plans import clean
from hrspan.plans.clean import CleanTables
from hrspan.sources.catalog import SCHEMAS


def D(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


EMP = [
    (1, D("1960-01-01"), "o'neil mary-jane", "\tsmith ", " m", D("1990-01-01")),
    (1, D("1960-01-01"), "o'neil mary-jane", "\tsmith ", " m", D("1990-01-01")),  # exact repeat
    (2, D("1970-01-01"), "  ", "x", "F", D("1995-01-01")),  # blank name
    (3, D("1999-01-01"), "a", "b", "X", D("1995-01-01")),  # birth after hire
    (4, None, "a", "b", "f", D("1995-01-01")),  # null birth date
    (5, D("1970-01-01"), "ann", "lee", "X", D("1995-01-01")),  # odd gender -> U
]


def test_long_tables_are_dealt_out_by_rows(spark):
    assert tasks_for(spark, 4_000_000) == ()
    assert tasks_for(spark, 13_000_000) == (26,)
    # Up to 200 tasks need no sort before rows are written, so that a somewhat longer table keeps to them.
    assert tasks_for(spark, 105_000_000) == (200,) and tasks_for(spark, 600_000_000) == (600,)


def test_very_long_histories_are_not_joined_in_one_task(spark, monkeypatch):
    day = lambda n: D("1990-01-01") + dt.timedelta(days=n)
    rows = [(emp, 100 + n % 7, day(n // 2), day(n // 2 + n % 5)) for emp, many in ((1, 60), (2, 50), (3, 4), (4, 4)) for n in range(many)]
    raw = spark.createDataFrame(rows, SCHEMAS["salaries"])
    employees = spark.createDataFrame([(1,), (3,)], "emp_no long")
    plain = clean.clean_salaries(raw, employees).result()
    monkeypatch.setattr(clean, "MANY_ROWS", 10)
    monkeypatch.setattr(clean, "large_entities", partial(large_entities, rows=10))
    apart = clean.clean_salaries(raw, employees).result()
    assert sorted(apart.table.collect()) == sorted(plain.table.collect()) != []
    assert sorted(apart.metrics.collect()) == sorted(plain.metrics.collect())
    assert "BroadcastHashJoin" in apart.table._jdf.queryExecution().executedPlan().toString()
