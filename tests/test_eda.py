"""Sections of the exploratory report, segment search and options of jobs, computed once more with pandas."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from hrspan import jobs


@pytest.fixture(scope="module")
def people(spark, sf0001):
    return jobs.clean_employees_table(spark, sf0001).toPandas()


@pytest.fixture(scope="module")
def current(spark, sf0001):
    return jobs.current_employees(spark, sf0001).toPandas()


def metrics(df):
    return {r.metric: r.value for r in df.collect()}


def years(column):
    return column.map(lambda day: day.year)


def test_employee_basics(spark, sf0001, people):
    got = metrics(jobs.eda_employee_basics(spark, sf0001))
    counts = people["gender"].value_counts()
    wanted = {
        "rows": len(people), "distinct_emp_no": people["emp_no"].nunique(), "distinct_first_names": people["first_name"].nunique(),
        "distinct_last_names": people["last_name"].nunique(), "birth_year_min": years(people["birth_date"]).min(),
        "birth_year_max": years(people["birth_date"]).max(), "hire_year_min": years(people["hire_date"]).min(), "hire_year_max": years(people["hire_date"]).max(),
        "mean_hire_age": (years(people["hire_date"]) - years(people["birth_date"])).mean(),
    }
    for gender in "MFU":
        wanted |= {f"gender_{gender}": counts.get(gender, 0), f"share_{gender}": 100 * counts.get(gender, 0) / len(people)}
    assert got == pytest.approx(wanted)


def test_correlation_and_key_findings(spark, sf0001, current, people):
    # Dates come from each clean row of the employee.
    rows = current[["emp_no", "salary"]].merge(people, on="emp_no")
    numbers = {"tenure": 2002 - years(rows["hire_date"]), "age": 2002 - years(rows["birth_date"]), "salary": rows["salary"].astype(float)}
    got = {(r.x, r.y): r.value for r in jobs.eda_correlation(spark, sf0001).collect()}
    assert got == pytest.approx({(a, b): np.corrcoef(x, y)[0, 1] for a, x in numbers.items() for b, y in numbers.items()})
    found = metrics(jobs.eda_key_findings(spark, sf0001))
    pay = current.groupby("dept_name")["salary"].mean()
    salaries = jobs.clean_salaries_table(spark, sf0001).toPandas()["salary"].astype(float)
    totals = sum(getattr(jobs, f"clean_{t}_table")(spark, sf0001).count() for t in ("employees", "salaries", "titles", "dept_emp", "dept_manager"))
    wanted = {
        "dept_avg_max": pay.max(), "dept_avg_min": pay.min(), "dept_avg_range": pay.max() - pay.min(), "corr_salary_tenure": got["salary", "tenure"],
        "corr_salary_age": got["salary", "age"], "salary_skewness": salaries.skew(), "salary_kurtosis": salaries.kurt(), "has_nulls": 1.0, "has_duplicates": 1.0,
        "total_rows": totals + jobs.eda_departments(spark, sf0001).count(),
    }
    assert {name: found[name] for name in wanted} == pytest.approx(wanted)


def test_segment_search_and_profiles(spark, sf0001):
    rows = jobs.kmeans_segments(spark, sf0001).toPandas()
    for text in ("engineer", " SENIOR ", "platform", "zz", "e"):
        needle = text.strip().lower()
        hit = rows["dept_name"].str.lower().str.contains(needle) | rows["title"].str.lower().str.contains(needle)
        wanted = set(rows[hit]["cluster_name"]) if len(needle) > 1 else set()
        assert {r[0] for r in jobs.segment_search(spark, sf0001, text).collect()} == wanted
    got = {r.cluster_name: tuple(r)[1:] for r in jobs.segment_profiles(spark, sf0001).collect()}
    for name, own in rows.groupby("cluster_name"):
        assert got[name] == pytest.approx((own["salary"].mean(), own["tenure"].mean(), own["age"].mean(), len(own)))


def test_options_reach_the_plans(spark, sf0001, people):
    day = dt.date(1990, 6, 1)
    got = jobs.snapshot_as_of(spark, sf0001, as_of=day).select("as_of").distinct().collect()
    assert [r[0] for r in got] == [day]
    tenure = jobs.employee_age_tenure(spark, sf0001, as_of=day).toPandas()["tenure_years"]
    assert sorted(tenure) == sorted(1990 - years(people["hire_date"]))
    assert jobs.fastest_title_paths(spark, sf0001, k=2).count() == 2 and jobs.hash_sample_employees(spark, sf0001, n=7).count() == 7


def test_report_reads_the_stored_current_employees(spark, sf0001):
    """Each section would else join the histories anew."""
    report = jobs.eda_report_run(spark, sf0001)
    stored = jobs.current_employees(spark, sf0001).inputFiles()
    assert stored and set(stored) <= set(report.inputFiles())
