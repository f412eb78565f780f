"""Cleaning plans for the six workforce tables and the data-quality report.

Order of work per table (the batch job's order):

1. exact repeated rows count once (as stored);
2. the export open-end marker ``9999-01-01`` reads as ``2099-01-01``;
3. validity rules, each counted (a row failing several rules counts in each and is
   dropped once);
4. table-specific steps: name/gender standardisation (employees), a second
   de-duplication and the merge of adjacent same-department periods (dept_emp),
   zero-length removal and one-pass overlap repair (salaries, titles, dept_emp);
5. orphan removal against the clean employees (all history tables).

Every function returns :class:`Steps`: the rows as the last step leaves them, and how the clean
table and its metrics ``(table_name, metric, value)`` follow from them. A writer stores these rows once,
so that table and metrics don't repeat the steps.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache, partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrspan.operators import cleaning as C
from hrspan.operators.intervals import MANY_ROWS, drop_zero_length, large_entities, merge_adjacent, repair_overlaps
from hrspan.operators.relational import attach_scalars, tasks_for
from hrspan.sources import storage
from hrspan.sources.catalog import Tables


@dataclass
class Cleaned:
    table: DataFrame
    metrics: DataFrame


@dataclass
class Steps:
    rows: DataFrame
    finish: Callable[[DataFrame], Cleaned]

    def result(self) -> Cleaned:
        """Table and metrics, computed from the raw rows when they are read."""
        return self.finish(self.rows)


@dataclass(frozen=True)
class Scope:
    """What is cleaned at once: a whole table, or each part of it (one per value of the columns ``by``) on its own.
    Unless ``distinct``, repeated rows have been dealt with before."""

    by: tuple[str, ...] = ()
    distinct: bool = True

    def flagged(self, raw: DataFrame, spec_: C.TableSpec, near: tuple[str, ...] = (), tasks: tuple[int, ...] = ()) -> DataFrame:
        """The rows to clean, with the rules that each breaks. Rows that are equal in the columns ``near`` come to one
        task, where later steps find them; there are as many tasks as Spark chooses, or as ``tasks`` says."""
        rows = raw.select(*self.by, *spec_.columns)
        rows = rows.repartition(*tasks, *self.by, *near) if near else rows
        return C.apply_rules(C.map_open_end(C.dedupe(rows) if self.distinct else rows, spec_), spec_)


WHOLE = Scope()


def metric_names(name: str) -> list[str]:
    """Metrics that the quality report has of a table."""
    return ["rows_in", "dropped", "zero_duration_dropped", *C.rule_metric_names(C.spec(name)), *_TAIL]


_TAIL = ["rows_out", "merged_adjacent_dept", "overlap_fixed", "orphan_emp_no"]


def _report(name: str, rules: DataFrame, tail: DataFrame, scope: Scope) -> DataFrame:
    """Combine the rule aggregate and the tail aggregate (steps after the rules)."""
    names_rules = [n for n in metric_names(name) if n not in _TAIL]
    return C.metrics_long(name, rules, names_rules, scope.by).unionByName(C.metrics_long(name, tail, _TAIL, scope.by))


def _clean_entities(name: str, raw: DataFrame, standardise: Callable[[DataFrame], DataFrame], scope: Scope) -> Steps:
    spec_ = C.spec(name)
    flagged = scope.flagged(raw, spec_)

    def finish(rows: DataFrame) -> Cleaned:
        rules = C.rule_counts(C.with_kept_rows(flagged, rows, spec_, False, scope.by), spec_, zero_length=False, by=scope.by)
        steps = [F.lit(0).alias(n) for n in ("merged_adjacent_dept", "overlap_fixed", "orphan_emp_no")]
        return Cleaned(rows, _report(name, rules, rows.groupBy(*scope.by).agg(F.count(F.lit(1)).alias("rows_out"), *steps), scope))

    return Steps(standardise(C.passing(flagged, spec_, scope.by)), finish)


def clean_employees(raw: DataFrame, scope: Scope = WHOLE) -> Steps:
    """Rule-check and standardise employees: drop rows with a null column, a blank name
    or gender, or ``birth_date >= hire_date``; strip and title-case names; gender to
    M/F/U. One output row per kept distinct input row."""
    return _clean_entities("employees", raw, C.standardise_employees, scope)


def clean_departments(raw: DataFrame, scope: Scope = WHOLE) -> Steps:
    """Departments cleaned by the null and blank rules only."""
    return _clean_entities("departments", raw, lambda rows: rows, scope)


def _clean_history(
    name: str,
    raw: DataFrame,
    employees: DataFrame | None,
    scope: Scope,
    tiebreak: str | None,
    merge: bool = False,
    zero_length: bool = True,
) -> Steps:
    spec_, entity = C.spec(name), [*scope.by, "emp_no"]
    flagged = scope.flagged(raw, spec_)

    def orphans(rows: DataFrame, whole: bool) -> DataFrame:
        if employees is None:
            return rows.withColumn("_orphan", F.lit(False))
        return C.flag_orphans(rows, employees if whole else employees.where(large), few=not whole)

    def repaired(part: DataFrame, whole: bool) -> tuple[DataFrame, DataFrame]:
        """Rows after the last step, and before periods are merged. ``whole`` histories come to one task each."""
        x = C.passing(scope.flagged(part, spec_, ("emp_no",) if whole else ("emp_no", "from_date"), tasks), spec_, scope.by)
        if merge:
            x = C.dedupe(x)
        if zero_length:
            x = drop_zero_length(x)
        unmerged = x
        if merge:
            x = merge_adjacent(x, entity, "dept_no", whole=whole)
        if tiebreak is None:
            return orphans(x.withColumn("_overlap_fixed", F.lit(False)), whole), unmerged
        return repair_overlaps(x, entity, "from_date", "to_date", [tiebreak], flag="_overlap_fixed", then=partial(orphans, whole=whole), whole=whole), unmerged

    # Few employees, if any, have too long a history for one task; only theirs are taken apart by days.
    count = raw.count()
    tasks = tasks_for(raw.sparkSession, count)
    found = large_entities(raw, "emp_no") if count > MANY_ROWS else []
    large = F.col("emp_no").isin(found) if found else None
    x, unmerged = repaired(raw if large is None else raw.where(~large), whole=True)
    if large is not None:
        x, unmerged = (a.unionByName(b) for a, b in zip((x, unmerged), repaired(raw.where(large), whole=False)))

    def finish(rows: DataFrame) -> Cleaned:
        # Merged periods don't tell how many rows they were.
        counted = flagged if merge else C.with_kept_rows(flagged, rows, spec_, zero_length, scope.by)
        rules = C.rule_counts(counted, spec_, zero_length=zero_length, by=scope.by)
        tail = rows.groupBy(*scope.by).agg(
            F.count_if(~F.col("_orphan")).alias("rows_out"),
            F.count_if("_overlap_fixed").alias("overlap_fixed"),
            F.count_if("_orphan").alias("orphan_emp_no"),
            F.count(F.lit(1)).alias("_merged"),
        )
        if merge:
            before = unmerged.groupBy(*scope.by).agg(F.count(F.lit(1)).alias("_unmerged"))
            tail = tail.join(before, [*scope.by]) if scope.by else attach_scalars(tail, before)
        merged = F.col("_unmerged") - F.col("_merged") if merge else F.lit(0)
        report = _report(name, rules, tail.withColumn("merged_adjacent_dept", merged), scope)
        return Cleaned(rows.filter(~F.col("_orphan")).select(*scope.by, *spec_.columns), report)

    return Steps(x, finish)


def clean_salaries(raw: DataFrame, employees: DataFrame | None, scope: Scope = WHOLE) -> Steps:
    """Salary history: rules (null column, ``salary <= 0``, ``from_date > to_date``),
    zero-length removal, one-pass overlap repair ordered by (from, to, salary), orphans. Without ``employees``, here and
    below, no row is an orphan."""
    return _clean_history("salaries", raw, employees, scope, tiebreak="salary")


def clean_titles(raw: DataFrame, employees: DataFrame | None, scope: Scope = WHOLE) -> Steps:
    """Title history: rules (null column, blank title, reversed dates), zero-length
    removal, one-pass overlap repair ordered by (from, to, title), orphans. Titles keep
    their spelling."""
    return _clean_history("titles", raw, employees, scope, tiebreak="title")


def clean_dept_emp(raw: DataFrame, employees: DataFrame | None, scope: Scope = WHOLE) -> Steps:
    """Department membership: rules, de-duplication, zero-length removal, merge of
    adjacent same-department periods, overlap repair, orphans. Unknown dept_no stay."""
    return _clean_history("dept_emp", raw, employees, scope, tiebreak="dept_no", merge=True)


def clean_dept_manager(raw: DataFrame, employees: DataFrame | None, scope: Scope = WHOLE) -> Steps:
    """Manager assignments: rules and orphan removal only (zero-length rows stay)."""
    return _clean_history("dept_manager", raw, employees, scope, tiebreak=None, zero_length=False)


HISTORIES = {"salaries": clean_salaries, "titles": clean_titles, "dept_emp": clean_dept_emp, "dept_manager": clean_dept_manager}


#: To be raised with every change to what cleaning returns; stored tables of other versions aren't read.
RULES_VERSION = 2


class CleanTables:
    """Clean versions of the tables of one folder, built lazily and once per object.

    ``CleanTables(Tables(spark, folder)).salaries`` is the clean salary history;
    ``.report`` is the quality report of all six tables."""

    def __init__(self, raw: Tables):
        self.raw = raw
        self._done: dict[str, Cleaned] = {}

    def steps(self, name: str) -> Steps:
        if name == "employees":
            return clean_employees(self.raw.employees)
        if name == "departments":
            return clean_departments(self.raw.departments)
        return HISTORIES[name](getattr(self.raw, name), self.result("employees").table)

    def build(self, name: str) -> Cleaned:
        return self.steps(name).result()

    def result(self, name: str) -> Cleaned:
        if name not in self._done:
            self._done[name] = self.build(name)
        return self._done[name]

    @property
    def employees(self) -> DataFrame:
        return self.result("employees").table

    @property
    def salaries(self) -> DataFrame:
        return self.result("salaries").table

    @property
    def titles(self) -> DataFrame:
        return self.result("titles").table

    @property
    def dept_emp(self) -> DataFrame:
        return self.result("dept_emp").table

    @property
    def dept_manager(self) -> DataFrame:
        return self.result("dept_manager").table

    @property
    def departments(self) -> DataFrame:
        """Departments as given (a clean dimension)."""
        return self.raw.departments

    @property
    def report(self) -> DataFrame:
        names = ["departments", "employees", "salaries", "titles", "dept_emp", "dept_manager"]
        out = None
        for n in names:
            m = self.result(n).metrics
            out = m if out is None else out.unionByName(m)
        return out


class StoredCleanTables(CleanTables):
    """Clean tables written once below ``path`` and read back by every later query.

    The first access to a table runs its cleaning and writes the table, its part of the quality report and
    the rows that both are made from. Queries then start from compact clean Parquet, and a re-run after a
    failure writes only what is missing."""

    def __init__(self, raw: Tables, path: str):
        super().__init__(raw)
        self.path = path.rstrip("/")

    def build(self, name: str) -> Cleaned:
        spark = self.raw.spark

        @cache
        def fresh() -> Cleaned:
            steps = self.steps(name)
            return steps.finish(storage.kept(spark, f"{self.path}/_steps/{name}", lambda: steps.rows))

        table = storage.kept(spark, f"{self.path}/{name}", lambda: fresh().table)
        return Cleaned(table, storage.kept(spark, f"{self.path}/_report/{name}", lambda: fresh().metrics))

    @property
    def report(self) -> DataFrame:
        """The quality report. Tables that aren't written yet are cleaned at once after the employees, so that
        the tasks of one fill what the others leave idle."""
        self.result("employees")
        with ThreadPoolExecutor() as pool:
            list(pool.map(inheritable_thread_target(self.raw.spark)(self.result), ["departments", *HISTORIES]))
        return super().report


def history_audit(ct: CleanTables) -> DataFrame:
    """What cleaning leaves behind in each history: inverted periods, days between an employee's first
    and last that no record covers, and employees without records.

    Clean periods of one employee never share a day and belong to known employees. So the uncovered
    days are the whole span less the covered days, and employees without records follow from two
    counts."""
    known = ct.employees.agg(F.count_distinct("emp_no").alias("_known"))
    out = None
    for name in ("dept_emp", "salaries", "titles"):
        days = F.datediff("to_date", "from_date") + 1
        valid = F.col("from_date") <= F.col("to_date")
        covered = getattr(ct, name).groupBy("emp_no").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(~valid).alias("inverted"), F.sum(F.when(valid, days)).alias("days"),
            (F.datediff(F.max(F.when(valid, F.col("to_date"))), F.min(F.when(valid, F.col("from_date")))) + 1).alias("span"))
        gap = F.col("span") - F.col("days")
        total = covered.agg(
            F.lit(name).alias("table_name"), F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum("inverted"), F.lit(0)).alias("inverted_rows"), F.coalesce(F.sum(gap), F.lit(0)).alias("gap_days"),
            F.count_if(gap > 0).alias("employees_with_gaps"), F.count("span").alias("_with"))
        out = total if out is None else out.unionByName(total)
    return attach_scalars(out, known).select(
        "table_name", "row_count", "inverted_rows", "gap_days", "employees_with_gaps",
        (F.col("_known") - F.col("_with")).alias("employees_without_rows"))


def standardized_names(employees: DataFrame) -> DataFrame:
    """Every employee row with standard names ('Unknown' when null or blank) and M/F/U
    gender; no row is dropped."""
    from hrspan.functions.text import gender_code, name_or_unknown

    return employees.select(
        "emp_no",
        "birth_date",
        name_or_unknown("first_name").alias("first_name"),
        name_or_unknown("last_name").alias("last_name"),
        gender_code("gender").alias("gender"),
        "hire_date",
    )


def dept_periods_to_fixpoint(dept_emp: DataFrame) -> DataFrame:
    """Department periods (both dates present, from <= to, open-end marker mapped,
    repeats once) merged until nothing changes."""
    from hrspan.functions.dates import normalise_open_end
    from hrspan.operators.intervals import merge_to_fixpoint

    d = dept_emp.select("emp_no", "dept_no", "from_date", normalise_open_end("to_date").alias("to_date"))
    d = d.filter(
        F.col("emp_no").isNotNull() & F.col("dept_no").isNotNull() & F.col("from_date").isNotNull()
        & F.col("to_date").isNotNull() & (F.col("from_date") <= F.col("to_date"))
    ).distinct()
    return merge_to_fixpoint(d, "emp_no", "dept_no", "from_date", "to_date")


# --------------------------------------------------------------------------- reference SQL
# DuckDB SQL stating the same cleaning with plain per-employee windows, over views named
# like the raw tables. Used by the tests as an independent statement of the rules.

_STRIP_SQL = r"regexp_replace({x}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"
_TITLE_SQL = (
    r"array_to_string(list_transform(regexp_extract_all({x}, '(\p{{L}}+|[^\p{{L}}]+)'), "
    r"lambda w: upper(w[1]) || lower(w[2:])), '')"
)


def _strip(x: str) -> str:
    return _STRIP_SQL.format(x=x)


def _title(x: str) -> str:
    return _TITLE_SQL.format(x=_strip(x))


def _open(x: str = "to_date") -> str:
    return f"CASE WHEN {x} = DATE '9999-01-01' THEN DATE '2099-01-01' ELSE {x} END"


CLEAN_TABLES_SQL_CTE = f"""
e0 AS (SELECT DISTINCT emp_no, birth_date, first_name, last_name, gender, hire_date FROM employees),
c_employees AS (
  SELECT emp_no, birth_date, {_title('first_name')} AS first_name, {_title('last_name')} AS last_name,
         CASE WHEN upper({_strip('gender')}) IN ('M', 'F') THEN upper({_strip('gender')}) ELSE 'U' END AS gender,
         hire_date
  FROM e0
  WHERE emp_no IS NOT NULL AND birth_date IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
    AND gender IS NOT NULL AND hire_date IS NOT NULL AND {_strip('first_name')} <> '' AND {_strip('last_name')} <> ''
    AND {_strip('gender')} <> '' AND birth_date < hire_date),
s0 AS (SELECT emp_no, salary, from_date, {_open()} AS to_date
       FROM (SELECT DISTINCT emp_no, salary, from_date, to_date FROM salaries)),
s1 AS (SELECT * FROM s0 WHERE emp_no IS NOT NULL AND salary IS NOT NULL AND from_date IS NOT NULL
       AND to_date IS NOT NULL AND salary > 0 AND from_date < to_date),
s2 AS (SELECT *, lead(from_date) OVER (PARTITION BY emp_no ORDER BY from_date, to_date, salary) AS nxt FROM s1),
c_salaries AS (SELECT emp_no, salary, from_date,
                      CASE WHEN nxt IS NOT NULL AND nxt <= to_date THEN nxt - 1 ELSE to_date END AS to_date
               FROM s2 WHERE emp_no IN (SELECT emp_no FROM c_employees)),
t0 AS (SELECT emp_no, title, from_date, {_open()} AS to_date
       FROM (SELECT DISTINCT emp_no, title, from_date, to_date FROM titles)),
t1 AS (SELECT * FROM t0 WHERE emp_no IS NOT NULL AND title IS NOT NULL AND from_date IS NOT NULL
       AND to_date IS NOT NULL AND {_strip('title')} <> '' AND from_date < to_date),
t2 AS (SELECT *, lead(from_date) OVER (PARTITION BY emp_no ORDER BY from_date, to_date, title) AS nxt FROM t1),
c_titles AS (SELECT emp_no, title, from_date,
                    CASE WHEN nxt IS NOT NULL AND nxt <= to_date THEN nxt - 1 ELSE to_date END AS to_date
             FROM t2 WHERE emp_no IN (SELECT emp_no FROM c_employees)),
d0 AS (SELECT DISTINCT emp_no, dept_no, from_date, {_open()} AS to_date
       FROM (SELECT DISTINCT emp_no, dept_no, from_date, to_date FROM dept_emp)
       WHERE emp_no IS NOT NULL AND dept_no IS NOT NULL AND from_date IS NOT NULL AND to_date IS NOT NULL
         AND {_strip('dept_no')} <> '' AND from_date <= {_open()}),
d1 AS (SELECT * FROM d0 WHERE from_date <> to_date),
d2 AS (SELECT *, lag(dept_no) OVER w AS pd, lag(to_date) OVER w AS pt
       FROM d1 WINDOW w AS (PARTITION BY emp_no ORDER BY from_date, to_date, dept_no)),
d3 AS (SELECT *, sum(CASE WHEN pd IS NULL OR pd <> dept_no OR from_date > pt + 1 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY emp_no ORDER BY from_date, to_date, dept_no ROWS UNBOUNDED PRECEDING) AS isl
       FROM d2),
d4 AS (SELECT emp_no, any_value(dept_no) AS dept_no, min(from_date) AS from_date, max(to_date) AS to_date
       FROM d3 GROUP BY emp_no, isl),
d5 AS (SELECT *, lead(from_date) OVER (PARTITION BY emp_no ORDER BY from_date, to_date, dept_no) AS nxt FROM d4),
c_dept_emp AS (SELECT emp_no, dept_no, from_date,
                      CASE WHEN nxt IS NOT NULL AND nxt <= to_date THEN nxt - 1 ELSE to_date END AS to_date
               FROM d5 WHERE emp_no IN (SELECT emp_no FROM c_employees)),
m0 AS (SELECT emp_no, dept_no, from_date, {_open()} AS to_date
       FROM (SELECT DISTINCT emp_no, dept_no, from_date, to_date FROM dept_manager)),
c_dept_manager AS (SELECT * FROM m0 WHERE emp_no IS NOT NULL AND dept_no IS NOT NULL AND from_date IS NOT NULL
                   AND to_date IS NOT NULL AND {_strip('dept_no')} <> '' AND from_date <= to_date
                   AND emp_no IN (SELECT emp_no FROM c_employees)),
c_current AS (
  SELECT e.emp_no, e.first_name, e.last_name, e.gender, e.birth_date, e.hire_date, s.salary, t.title,
         d.dept_no, dp.dept_name
  FROM c_employees e
  JOIN c_salaries s ON s.emp_no = e.emp_no AND s.to_date = DATE '2099-01-01'
  JOIN c_titles t ON t.emp_no = e.emp_no AND t.to_date = DATE '2099-01-01'
  JOIN c_dept_emp d ON d.emp_no = e.emp_no AND d.to_date = DATE '2099-01-01'
  JOIN departments dp ON dp.dept_no = d.dept_no)
"""


def with_clean_tables(select_sql: str) -> str:
    """Prefix a SELECT over ``c_employees``, ``c_salaries``, ``c_titles``, ``c_dept_emp``,
    ``c_dept_manager`` and ``c_current`` with the cleaning CTEs."""
    return f"WITH {CLEAN_TABLES_SQL_CTE}\n{select_sql}"


CLEAN_EMPLOYEES_SQL = with_clean_tables("SELECT * FROM c_employees")
CLEAN_SALARIES_SQL = with_clean_tables("SELECT * FROM c_salaries")
CLEAN_TITLES_SQL = with_clean_tables("SELECT * FROM c_titles")
CLEAN_DEPT_EMP_SQL = with_clean_tables("SELECT * FROM c_dept_emp")
CLEAN_DEPT_MANAGER_SQL = with_clean_tables("SELECT * FROM c_dept_manager")
CURRENT_EMPLOYEES_SQL = with_clean_tables("SELECT * FROM c_current")

STANDARDIZE_EMPLOYEE_NAMES_SQL = f"""
SELECT emp_no, birth_date,
       CASE WHEN first_name IS NULL OR {_strip('first_name')} = '' THEN 'Unknown' ELSE {_title('first_name')} END AS first_name,
       CASE WHEN last_name IS NULL OR {_strip('last_name')} = '' THEN 'Unknown' ELSE {_title('last_name')} END AS last_name,
       CASE WHEN upper({_strip('gender')}) IN ('M', 'F') THEN upper({_strip('gender')}) ELSE 'U' END AS gender,
       hire_date
FROM employees"""

MERGE_PERIODS_TO_FIXPOINT_SQL = f"""
WITH d AS (SELECT DISTINCT emp_no, dept_no, from_date, {_open()} AS to_date FROM dept_emp
           WHERE emp_no IS NOT NULL AND dept_no IS NOT NULL AND from_date IS NOT NULL AND to_date IS NOT NULL),
d1 AS (SELECT * FROM d WHERE from_date <= to_date),
r AS (SELECT *, sum(CASE WHEN pd IS NULL OR pd <> dept_no THEN 1 ELSE 0 END)
                OVER (PARTITION BY emp_no ORDER BY from_date, to_date, dept_no ROWS UNBOUNDED PRECEDING) AS run
      FROM (SELECT *, lag(dept_no) OVER (PARTITION BY emp_no ORDER BY from_date, to_date, dept_no) AS pd FROM d1)),
m AS (SELECT *, max(to_date) OVER (PARTITION BY emp_no, run ORDER BY from_date, to_date, dept_no
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM r),
i AS (SELECT *, sum(CASE WHEN mx IS NULL OR from_date > mx + 1 THEN 1 ELSE 0 END)
                OVER (PARTITION BY emp_no ORDER BY from_date, to_date, dept_no ROWS UNBOUNDED PRECEDING) AS isl FROM m)
SELECT emp_no, any_value(dept_no) AS dept_no, min(from_date) AS from_date, max(to_date) AS to_date
FROM i GROUP BY emp_no, isl"""
