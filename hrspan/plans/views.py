"""Snapshots and valid-time joins over the clean tables.

* :func:`current_employees` - each employee with their open salary, title and department.
* :func:`snapshot_as_of` - the same for the rows valid on any given day.
* :func:`latest_salary` / :func:`latest_dept` - latest row per employee, open rows first.
* :func:`yearly_salary_by_dept` - salary rows attributed to the department valid at their start.
* :func:`monthly_headcount_by_dept` - department headcount at every month end.
* :func:`employee_timeline` - consecutive segments of the three histories per employee.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrspan.functions.dates import OPEN_END
from hrspan.operators.intervals import coverage_union, latest_per_entity, open_rows, valid_on
from hrspan.operators.relational import one_by_one, tasks_for
from hrspan.plans.clean import CleanTables, with_clean_tables

SNAPSHOT_COLUMNS = [
    "emp_no",
    "first_name",
    "last_name",
    "gender",
    "birth_date",
    "hire_date",
    "salary",
    "title",
    "dept_no",
    "dept_name",
]


def _star(employees: DataFrame, salaries: DataFrame, titles: DataFrame, dept_emp: DataFrame, departments: DataFrame) -> DataFrame:
    """Join one employee row with salary, title and department rows of the same emp_no.

    The three history sides are filtered first (open or valid rows only), so the joins
    see one row per employee in the normal case. Departments is a fixed dimension that
    adaptive execution broadcasts."""
    s = salaries.select("emp_no", "salary")
    t = titles.select("emp_no", "title")
    d = dept_emp.select("emp_no", "dept_no").join(departments.select("dept_no", "dept_name"), "dept_no")
    return employees.join(one_by_one(s), "emp_no").join(one_by_one(t), "emp_no").join(one_by_one(d), "emp_no").select(*SNAPSHOT_COLUMNS)


def current_employees(ct: CleanTables) -> DataFrame:
    """Current-state snapshot: every clean employee row with an open (``to_date`` =
    2099-01-01) salary, title and dept_emp row and that department's name. Employees
    lacking any are absent; several open rows of one kind multiply."""
    return _star(ct.employees, open_rows(ct.salaries), open_rows(ct.titles), open_rows(ct.dept_emp), ct.departments)


def snapshot_as_of(ct: CleanTables, as_of: _dt.date = _dt.date(1996, 1, 1)) -> DataFrame:
    """Point-in-time snapshot: rows valid on ``as_of`` (``from_date <= as_of <= to_date``).
    With ``as_of`` = 2099-01-01 it equals :func:`current_employees`."""
    day = F.lit(as_of)
    snap = _star(
        ct.employees,
        valid_on(ct.salaries, day),
        valid_on(ct.titles, day),
        valid_on(ct.dept_emp, day),
        ct.departments,
    )
    return snap.select(day.alias("as_of"), *SNAPSHOT_COLUMNS)


def latest_salary(ct: CleanTables) -> DataFrame:
    """Latest salary row per employee: largest ``to_date`` (null first), then larger
    ``from_date``, then larger salary."""
    s = ct.salaries
    return latest_per_entity(
        s,
        "emp_no",
        [F.col("to_date").isNull(), F.col("to_date"), F.col("from_date"), F.col("salary")],
    )


def latest_dept(ct: CleanTables) -> DataFrame:
    """Latest department row per employee: largest ``to_date`` (null first), then larger
    ``from_date``, then smaller ``dept_no``.

    The smallest dept_no among rows tied on the two dates is chosen by a first grouped
    ``min`` (map-side combined), after which ``(to_date, from_date)`` is unique."""
    d = ct.dept_emp.groupBy("emp_no", "to_date", "from_date").agg(F.min("dept_no").alias("dept_no"))
    picked = latest_per_entity(
        d.select("emp_no", "dept_no", "from_date", "to_date"),
        "emp_no",
        [F.col("to_date").isNull(), F.col("to_date"), F.col("from_date")],
    )
    return picked.select("emp_no", "dept_no", "from_date", "to_date")


def yearly_salary_by_dept(ct: CleanTables, first_year: int = 1985, last_year: int = 2002) -> DataFrame:
    """Yearly mean, median and count of salary rows per department, each salary row
    attributed to every department period of its employee containing its start day.

    The year range is written as a date range so the Parquet scan prunes row groups.
    The join is an equi-join on emp_no with a range residual; a hot employee is split by
    adaptive skew-join handling."""
    lo, hi = _dt.date(first_year, 1, 1), _dt.date(last_year, 12, 31)
    s = ct.salaries.filter((F.col("from_date") >= F.lit(lo)) & (F.col("from_date") <= F.lit(hi))).select(
        "emp_no", "salary", F.col("from_date").alias("s_from")
    )
    d = ct.dept_emp.select("emp_no", "dept_no", "from_date", "to_date")
    j = s.join(d, (s.emp_no == d.emp_no) & (d.from_date <= s.s_from) & (d.to_date >= s.s_from)).select(
        "salary", "s_from", "dept_no"
    )
    j = j.join(ct.departments.select("dept_no", "dept_name"), "dept_no")
    return (
        j.groupBy(F.year("s_from").alias("year"), "dept_name")
        .agg(
            F.avg("salary").alias("avg_salary"),
            F.median("salary").alias("median_salary"),
            F.count(F.lit(1)).alias("record_count"),
        )
        .select(F.col("year").cast("int"), "dept_name", "avg_salary", F.col("median_salary").cast("double"), "record_count")
    )


def _month_index(d):
    """Months since 1970-01: month ends are indexed by their month."""
    return (F.year(d) - 1970) * 12 + F.month(d) - 1


def monthly_headcount_by_dept(
    ct: CleanTables, first: _dt.date = _dt.date(1985, 1, 31), last: _dt.date = _dt.date(2002, 7, 31)
) -> DataFrame:
    """Distinct employees per department at every month end from ``first`` to ``last``.

    Instead of exploding every membership into the month ends it covers (row count x
    months), each employee's days per department are first merged into disjoint runs,
    every run contributes +1 at its first covered month end and -1 after its last, and a
    running sum over the (small) month x department grid gives the headcount."""
    lo_i = (first.year - 1970) * 12 + first.month - 1
    hi_i = (last.year - 1970) * 12 + last.month - 1
    runs = coverage_union(ct.dept_emp.select("emp_no", "dept_no", "from_date", "to_date"), ["emp_no", "dept_no"])
    # first month end >= from_date; last month end <= to_date
    first_i = _month_index(F.col("from_date"))
    last_i = F.when(F.col("to_date") == F.last_day("to_date"), _month_index(F.col("to_date"))).otherwise(
        _month_index(F.col("to_date")) - 1
    )
    r = runs.select(
        "dept_no",
        F.greatest(first_i, F.lit(lo_i)).alias("a"),
        F.least(last_i, F.lit(hi_i)).alias("b"),
    ).filter(F.col("a") <= F.col("b"))
    deltas = (
        r.select("dept_no", F.col("a").alias("m"), F.lit(1).alias("d"))
        .unionByName(r.select("dept_no", (F.col("b") + 1).alias("m"), F.lit(-1).alias("d")))
        .groupBy("dept_no", "m")
        .agg(F.sum("d").alias("d"))
    )
    w = Window.partitionBy("dept_no").orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = deltas.withColumn("headcount", F.sum("d").over(w)).select("dept_no", "m", "headcount")
    # carry each count forward to every month until the next change
    nxt = F.lead("m").over(Window.partitionBy("dept_no").orderBy("m"))
    spans = counts.withColumn("m_next", F.coalesce(nxt, F.lit(hi_i + 1))).filter(
        (F.col("headcount") > 0) & (F.col("m") <= hi_i)
    )
    months = spans.select(
        "dept_no", "headcount", F.explode(F.sequence(F.col("m"), F.col("m_next") - 1)).alias("mi")
    )
    out = months.join(ct.departments.select("dept_no", "dept_name"), "dept_no").select(
        F.last_day(F.make_date((F.col("mi") / 12).cast("int") + 1970, (F.col("mi") % 12) + 1, F.lit(1))).alias("month_end"),
        "dept_name",
        F.col("headcount").cast("bigint"),
    )
    return out


def employee_timeline(ct: CleanTables) -> DataFrame:
    """Valid-time join of the salary, title and department histories: ``emp_no, seg_from, seg_to, salary, title, dept_no``.

    Every ``from_date`` and every day after a ``to_date`` starts a segment of its employee; those that some record
    covers are returned, with null where a history has no record. Clean records of one history never share a day.
    So each history has one value a day, which holds from the record's start until it ends: all rows are put in order of their days
    once, and the last value of each history is carried on. An employee has no more of them than days, however many raw rows there were."""
    histories = {"salary": ct.salaries, "title": ct.titles, "dept_no": ct.dept_emp}
    records = [rows.where("from_date <= to_date").withColumn("history", F.lit(value)) for value, rows in histories.items()]
    # Records are dealt out as they are; only then do they become two days each.
    tasks = tasks_for(ct.salaries.sparkSession, sum(rows.count() for rows in histories.values()))
    records = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), records).repartition(*tasks, "emp_no")
    edge = lambda day, on: F.struct(F.expr(day).alias("day"), F.lit(on).alias("on"))
    days = records.select("*", F.inline(F.array(edge("from_date", True), edge("date_add(to_date, 1)", False))))
    days = days.select(
        "emp_no", "day", *[F.when(F.col("history") == value, F.struct("on", F.when(F.col("on"), F.col(value)).alias("value"))).alias(value) for value in histories]
    )
    # Where one record ends and the next starts, the start counts.
    days = days.groupBy("emp_no", "day").agg(*[F.max(value).alias(value) for value in histories])
    order = Window.partitionBy("emp_no").orderBy("day")
    segments = days.select(
        "emp_no", F.col("day").alias("seg_from"), F.date_sub(F.lead("day").over(order), 1).alias("seg_to"),
        *[F.last(value, ignorenulls=True).over(order).alias(value) for value in histories],
    )
    covered = reduce(lambda a, b: a | b, [F.coalesce(F.col(value)["on"], F.lit(False)) for value in histories])
    return segments.where(covered).select("emp_no", "seg_from", "seg_to", *[F.col(value)["value"].alias(value) for value in histories])


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements of the same results over views named like the raw tables.

SNAPSHOT_AS_OF_SQL = with_clean_tables("""
SELECT DATE '1996-01-01' AS as_of, e.emp_no, e.first_name, e.last_name, e.gender, e.birth_date, e.hire_date,
       s.salary, t.title, d.dept_no, dp.dept_name
FROM c_employees e
JOIN c_salaries s ON s.emp_no = e.emp_no AND DATE '1996-01-01' BETWEEN s.from_date AND s.to_date
JOIN c_titles t ON t.emp_no = e.emp_no AND DATE '1996-01-01' BETWEEN t.from_date AND t.to_date
JOIN c_dept_emp d ON d.emp_no = e.emp_no AND DATE '1996-01-01' BETWEEN d.from_date AND d.to_date
JOIN departments dp ON dp.dept_no = d.dept_no""")

LATEST_SALARY_SQL = with_clean_tables("""
SELECT emp_no, salary, from_date, to_date FROM (
  SELECT *, row_number() OVER (PARTITION BY emp_no ORDER BY to_date DESC NULLS FIRST, from_date DESC, salary DESC) AS rn
  FROM c_salaries) WHERE rn = 1""")

LATEST_DEPT_SQL = with_clean_tables("""
SELECT emp_no, dept_no, from_date, to_date FROM (
  SELECT *, row_number() OVER (PARTITION BY emp_no ORDER BY to_date DESC NULLS FIRST, from_date DESC, dept_no ASC) AS rn
  FROM c_dept_emp) WHERE rn = 1""")

YEARLY_SALARY_BY_DEPT_SELECT = """
SELECT CAST(year(s.from_date) AS INT) AS year, dp.dept_name, avg(s.salary) AS avg_salary,
       CAST(median(s.salary) AS DOUBLE) AS median_salary, count(*) AS record_count
FROM c_salaries s
JOIN c_dept_emp d ON d.emp_no = s.emp_no AND s.from_date BETWEEN d.from_date AND d.to_date
JOIN departments dp ON dp.dept_no = d.dept_no
WHERE s.from_date BETWEEN DATE '1985-01-01' AND DATE '2002-12-31'
GROUP BY 1, 2"""
YEARLY_SALARY_BY_DEPT_SQL = with_clean_tables(YEARLY_SALARY_BY_DEPT_SELECT)

MONTHLY_HEADCOUNT_BY_DEPT_SQL = with_clean_tables("""
, m AS (SELECT CAST(last_day(CAST(d AS DATE)) AS DATE) AS month_end
        FROM range(DATE '1985-01-01', DATE '2002-08-01', INTERVAL 1 MONTH) t(d))
SELECT m.month_end, dp.dept_name, count(DISTINCT c.emp_no) AS headcount
FROM m JOIN c_dept_emp c ON m.month_end BETWEEN c.from_date AND c.to_date
JOIN departments dp ON dp.dept_no = c.dept_no
GROUP BY 1, 2""")
