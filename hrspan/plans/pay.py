"""What staff cost and why pay and people move: pay compression, payroll cost, drivers of pay growth, waiting
times for a new title and the risk of leaving.

Clean periods of one employee never share a day (superseded ones are inverted and left out), so the rows that an employee
has on any day, year end or in any year are bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrspan.functions.dates import DATA_AS_OF
from hrspan.operators.relational import attach_scalars, one_by_one
from hrspan.plans.clean import CleanTables, with_clean_tables
from hrspan.plans.views import current_employees

FIRST_DAY = dt.date(1985, 1, 1)
RECENT, LONG = 5, 10


def pay_compression(current: DataFrame, as_of: dt.date = DATA_AS_OF) -> DataFrame:
    """Median pay per title of employees hired less than five years ago and of those with ten years or more."""
    tenure = F.lit(as_of.year) - F.year("hire_date")
    recent, long = F.when(tenure < RECENT, F.col("salary")), F.when(tenure >= LONG, F.col("salary"))
    groups = current.groupBy("title").agg(
        F.count(recent).alias("recent_hires"), F.count(long).alias("long_serving"),
        F.median(recent).alias("recent_median"), F.median(long).alias("long_median"),
    )
    gap = F.col("long_median") - F.col("recent_median")
    return groups.withColumn("gap", gap).withColumn("gap_pct", F.col("gap") / F.col("recent_median") * 100)


def _valid(history: DataFrame, first: Column, last: Column) -> DataFrame:
    """Periods cut to the days from ``first`` to ``last``; those without a day in it are left out."""
    rows = history.withColumns({"from_date": F.greatest("from_date", first), "to_date": F.least("to_date", last)})
    return rows.where("from_date <= to_date")


def payroll_cost_by_year(ct: CleanTables, first: dt.date = FIRST_DAY, last: dt.date = DATA_AS_OF) -> DataFrame:
    """Paid days and their cost per year and department. A day costs the yearly pay valid on it, divided by the days of its year.
    Days in no known department have a row of their own.

    Sums are of whole numbers (pay times days), so that the days without a department follow exactly from totals."""
    paid = _valid(ct.salaries.where("from_date <= to_date"), F.lit(first), F.lit(last))
    paid = paid.withColumn("year", F.explode(F.sequence(F.year("from_date"), F.year("to_date"))))
    paid = _valid(paid, F.make_date("year", F.lit(1), F.lit(1)), F.make_date("year", F.lit(12), F.lit(31)))
    days = lambda: F.datediff("to_date", "from_date") + 1
    sums = [F.sum(days().cast("long")).alias("paid_days"), F.sum(F.col("salary") * days()).alias("cost")]
    member = ct.dept_emp.where("from_date <= to_date").join(ct.departments, "dept_no")
    member = member.select("emp_no", "dept_no", "dept_name", F.col("from_date").alias("since"), F.col("to_date").alias("until"))
    placed = _valid(paid.join(member, "emp_no"), F.col("since"), F.col("until")).groupBy("year", "dept_no", "dept_name").agg(*sums)
    inside = placed.groupBy("year").agg(F.sum("paid_days").alias("_days"), F.sum("cost").alias("_cost"))
    rest = paid.groupBy("year").agg(*sums).join(inside, "year", "left").select(
        "year", F.lit(None).cast("string").alias("dept_no"), F.lit(None).cast("string").alias("dept_name"),
        (F.col("paid_days") - F.coalesce("_days", F.lit(0))).alias("paid_days"), (F.col("cost") - F.coalesce("_cost", F.lit(0))).alias("cost"),
    )
    length = F.dayofyear(F.make_date("year", F.lit(12), F.lit(31)))
    return placed.union(rest.where("paid_days > 0")).select("year", "dept_no", "dept_name", "paid_days", (F.col("cost") / length).alias("payroll"))


def _on_days(history: DataFrame, value: str, first_year: int, last_year: int, month: int, day: int) -> DataFrame:
    """``emp_no, year, value`` for each of the years on whose given day a period is valid."""
    at = lambda year: F.make_date(year, F.lit(month), F.lit(day))
    start = F.year("from_date") + F.when(F.col("from_date") > at(F.year("from_date")), 1).otherwise(0)
    end = F.year("to_date") - F.when(F.col("to_date") < at(F.year("to_date")), 1).otherwise(0)
    rows = history.where("from_date <= to_date").select("emp_no", value, F.greatest(start, F.lit(first_year)).alias("a"), F.least(end, F.lit(last_year)).alias("b"))
    return rows.where("a <= b").select("emp_no", value, F.explode(F.sequence("a", "b")).alias("year"))


def _states(histories: dict[str, DataFrame], first_year: int, last_year: int, month: int, day: int) -> DataFrame:
    """``emp_no, year`` and what each clean history (by the name of its value) holds on the given day of each year; null where it
    has no period.

    An employee has one value a day in each, so a grouping brings the histories together. They are not joined: their files
    are so compact that Spark would take them for small and send their rows whole to the driver and every machine."""
    rows = [_on_days(history, value, first_year, last_year, month, day) for value, history in histories.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows).repartition("emp_no")
    return rows.groupBy("emp_no", "year").agg(*[F.max(value).alias(value) for value in histories])


def pay_growth_drivers(ct: CleanTables, first_year: int = 1986, last_year: int = 2001) -> DataFrame:
    """How raises of those who stayed, newcomers and leavers changed mean pay from one year's last day to the next, per department
    and (with null dept_no) overall.

    Each employee's last days are put in order once. A member on one of them counts after that year, with the pay of the
    day before it if they were there, and before the next year if they are gone by its end."""
    depts = ct.dept_emp.join(ct.departments.select("dept_no"), "dept_no", "left_semi")
    days = _states({"salary": ct.salaries, "dept_no": depts}, first_year - 1, last_year, 12, 31).where("salary IS NOT NULL")
    order, own = Window.partitionBy("emp_no").orderBy("year"), F.struct("year", "salary", "dept_no")
    days = days.select("year", "salary", "dept_no", F.lag(own).over(order).alias("past"), F.lead(own).over(order).alias("next"))
    none, sides = F.lit(None).cast("long"), []
    for dept_no in (F.col("dept_no"), F.lit(None).cast("string")):
        def stayed(other: str, year: Column, dept_no=dept_no) -> Column:
            """Whether the other day is that of ``year`` and finds the employee in the same group."""
            return (F.col(f"{other}.year") == year) & (dept_no.isNull() | F.col(f"{other}.dept_no").eqNullSafe(dept_no))

        there, gone = stayed("past", F.col("year") - 1), ~F.coalesce(stayed("next", F.col("year") + 1), F.lit(False))
        sides += [
            F.struct(F.col("year"), dept_no.alias("dept_no"), F.when(there, F.col("past.salary")).alias("before"), F.col("salary").alias("after")),
            F.struct(F.when(gone, F.col("year") + 1).alias("year"), dept_no.alias("dept_no"), F.col("salary").alias("before"), none.alias("after")),
        ]
    # Those in no department are in the overall group only.
    both = days.select(F.inline(F.when(F.col("dept_no").isNull(), F.array(*sides[2:])).otherwise(F.array(*sides))))
    stays = F.col("before").isNotNull() & F.col("after").isNotNull()
    means = both.where(F.col("year").between(first_year, last_year)).groupBy("year", "dept_no").agg(
        F.count_if(stays).alias("stayers"), F.avg("before").alias("avg_before"), F.avg("after").alias("avg_after"),
        F.avg(F.when(stays, F.col("before"))).alias("_first"), F.avg(F.when(stays, F.col("after"))).alias("_second"),
    ).where("stayers > 0")
    return means.join(ct.departments, "dept_no", "left").select(
        "year", "dept_no", "dept_name", "stayers", "avg_before", "avg_after", (F.col("_second") - F.col("_first")).alias("raises"),
        (F.col("avg_after") - F.col("_second")).alias("newcomers"), (F.col("_first") - F.col("avg_before")).alias("leavers"),
    )


def title_waiting_time(ct: CleanTables, as_of: dt.date = DATA_AS_OF) -> DataFrame:
    """Kaplan-Meier estimate of the share of employees who still have their first title after one, two and more years. Those who
    still wait, or left without a change, count as long as they were there.

    Employees have few distinct titles, so their histories shrink to one row per title first."""
    rows = ct.titles.where((F.col("from_date") <= F.col("to_date")) & (F.col("from_date") <= F.lit(as_of)))
    first = rows.groupBy("emp_no", "title").agg(F.min("from_date").alias("since"), F.max("to_date").alias("until"))
    own = first.groupBy("emp_no").agg(F.array_sort(F.collect_list(F.struct("since", "title"))).alias("held"), F.max("until").alias("until"))
    changed = F.size("held") > 1
    end = F.when(changed, F.try_element_at("held", F.lit(2))["since"]).otherwise(F.least("until", F.lit(as_of)))
    waits = own.select(F.col("held")[0]["title"].alias("title"), F.datediff(end, F.col("held")[0]["since"]).alias("days"), changed.alias("changed"))
    # From here on at most one row per title and day.
    by_day = waits.groupBy("title", "days").agg(F.count("*").alias("n"), F.count_if("changed").alias("changes"))
    longer = Window.partitionBy("title").orderBy(F.desc("days"))
    by_day = by_day.withColumn("keep", 1 - F.col("changes") / F.sum("n").over(longer))
    years = by_day.groupBy("title").agg(F.floor(F.max("days") / 365.25).cast("int").alias("most")).where("most > 0")
    grid = years.select("title", F.explode(F.sequence(F.lit(1), F.col("most"))).alias("years")).join(by_day, "title")
    limit = F.col("years") * 365.25
    return grid.groupBy("title", "years").agg(
        F.sum(F.when(F.col("days") >= limit, F.col("n"))).alias("at_risk"),
        (F.product(F.when(F.col("days") <= limit, F.col("keep")).otherwise(1.0)) * 100).alias("unchanged_pct"),
    )


def leave_risk(ct: CleanTables, first_year: int = 1986, last_year: int = 2001, as_of: dt.date = DATA_AS_OF) -> DataFrame:
    """Probability that each current employee leaves within a year, by a logistic regression on pay, tenure, age and department of
    the staff on each 1 January and on who of them was gone by the next. Null if none or all left."""
    states = _states({"salary": ct.salaries, "title": ct.titles, "dept_no": ct.dept_emp}, first_year, last_year, 1, 1).dropna()
    last_paid = ct.salaries.groupBy("emp_no").agg(F.max("to_date").alias("last_day"))
    people = ct.employees.select("emp_no", "hire_date", "birth_date")
    staff = states.join(ct.departments, "dept_no").join(one_by_one(people), "emp_no").join(one_by_one(last_paid), "emp_no")
    left = (F.col("last_day") < F.make_date(F.col("year") + 1, F.lit(1), F.lit(1))).cast("double")
    numbers = lambda year: {"pay": F.log("salary"), "tenure": (year - F.year("hire_date")).cast("double"), "age": (year - F.year("birth_date")).cast("double")}
    staff = staff.select("dept_name", left.alias("label"), *[value.alias(name) for name, value in numbers(F.col("year")).items()])
    names = ["pay", "tenure", "age"]
    # Staff with equal values are one row with their number as its weight.
    grouped = staff.groupBy("label", "dept_name", *names).agg(F.count("*").cast("double").alias("weight")).persist()
    mean = lambda value: F.sum(value * F.col("weight")) / F.sum("weight")
    spread = lambda c: F.when(F.min(c) < F.max(c), F.sqrt(mean(F.col(c) * F.col(c)) - mean(F.col(c)) * mean(F.col(c)))).otherwise(0.0)
    scale = grouped.agg(
        F.sum("weight").alias("n"), mean(F.col("label")).alias("left"),
        *[value.alias(f"{kind}_{n}") for n in names for kind, value in (("mean", mean(F.col(n))), ("sd", spread(n)))],
    ).first()
    current = current_employees(ct)
    if not scale["n"] or scale["left"] in (0, 1):
        grouped.unpersist()
        return current.select("emp_no", "dept_name", "title", "salary", F.lit(None).cast("double").alias("leave_probability"))
    known = sorted(r[0] for r in ct.departments.select("dept_name").distinct().collect())  # a fixed dimension

    def variables(rows: DataFrame) -> DataFrame:
        scaled = {n: (F.col(n) - scale[f"mean_{n}"]) / scale[f"sd_{n}"] if scale[f"sd_{n}"] else F.lit(0.0) for n in names}
        rows = rows.withColumns(scaled).withColumns({f"_{i}": (F.col("dept_name") == name).cast("double") for i, name in enumerate(known)})
        return VectorAssembler(inputCols=[*names, *[f"_{i}" for i in range(len(known))]], outputCol="features").transform(rows)

    # Spark halves the penalty and would scale variables once more.
    learner = LogisticRegression(regParam=0.001, standardization=False, maxIter=1_000, tol=1e-12)
    model = learner.setWeightCol("weight").fit(variables(grouped).select("label", "features", "weight"))
    grouped.unpersist()
    rows = current.withColumns(numbers(F.lit(as_of.year)))
    chance = vector_to_array("probability")[1]
    return model.transform(variables(rows)).select("emp_no", "dept_name", "title", "salary", chance.alias("leave_probability"))


def impact_by_dept(before: DataFrame, after: DataFrame) -> DataFrame:
    """Headcount and mean pay per department, and in all (null dept_name), of two states of the current workforce."""
    def state(rows: DataFrame, name: str) -> DataFrame:
        sums = [F.count(F.lit(1)).alias(f"headcount_{name}"), F.avg("salary").alias(f"avg_salary_{name}")]
        return rows.groupBy("dept_name").agg(*sums), rows.agg(*sums)

    (old, old_all), (new, new_all) = state(before, "before"), state(after, "after")
    total = attach_scalars(old_all, new_all).withColumn("dept_name", F.lit(None).cast("string"))
    both = old.join(new, "dept_name", "full").unionByName(total)
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return both.select("dept_name", count("headcount_before"), count("headcount_after"), "avg_salary_before", "avg_salary_after")


# --------------------------------------------------------------------------- reference SQL

PAY_COMPRESSION_SQL = with_clean_tables("""
SELECT title, count(*) FILTER (WHERE 2002 - year(hire_date) < 5) AS recent_hires,
       count(*) FILTER (WHERE 2002 - year(hire_date) >= 10) AS long_serving,
       median(salary) FILTER (WHERE 2002 - year(hire_date) < 5) AS recent_median,
       median(salary) FILTER (WHERE 2002 - year(hire_date) >= 10) AS long_median,
       long_median - recent_median AS gap, (long_median - recent_median) / recent_median * 100 AS gap_pct
FROM c_current GROUP BY title""")

PAYROLL_COST_BY_YEAR_SQL = with_clean_tables("""
, day AS (SELECT unnest(generate_series(DATE '1985-01-01', DATE '2002-08-01', INTERVAL 1 DAY))::DATE AS d),
p AS (SELECT s.emp_no, s.salary, d FROM c_salaries s JOIN day ON d BETWEEN s.from_date AND s.to_date),
m AS (SELECT e.emp_no, e.dept_no, g.dept_name, e.from_date, e.to_date FROM c_dept_emp e JOIN departments g USING (dept_no) WHERE from_date <= to_date)
SELECT CAST(year(d) AS INT) AS year, m.dept_no, m.dept_name, count(*) AS paid_days,
       sum(salary) / CAST(dayofyear(make_date(year(d), 12, 31)) AS DOUBLE) AS payroll
FROM p LEFT JOIN m ON m.emp_no = p.emp_no AND p.d BETWEEN m.from_date AND m.to_date
GROUP BY year(d), m.dept_no, m.dept_name""")

PAY_GROWTH_DRIVERS_SQL = with_clean_tables("""
, y AS (SELECT unnest(range(1985, 2002)) AS year),
p AS (SELECT s.emp_no, y.year, s.salary FROM c_salaries s JOIN y ON make_date(y.year, 12, 31) BETWEEN s.from_date AND s.to_date),
g AS (SELECT p.emp_no, p.year, p.salary, e.dept_no FROM p JOIN c_dept_emp e
      ON e.emp_no = p.emp_no AND make_date(p.year, 12, 31) BETWEEN e.from_date AND e.to_date JOIN departments USING (dept_no)
      UNION ALL SELECT emp_no, year, salary, NULL FROM p),
b AS (SELECT coalesce(n.year, o.year + 1) AS year, coalesce(n.dept_no, o.dept_no) AS dept_no, o.salary AS s1, n.salary AS s2
      FROM g n FULL JOIN g o ON n.emp_no = o.emp_no AND n.year = o.year + 1 AND n.dept_no IS NOT DISTINCT FROM o.dept_no),
a AS (SELECT year, dept_no, count(*) FILTER (WHERE s1 > 0 AND s2 > 0) AS stayers, avg(s1) AS avg_before, avg(s2) AS avg_after,
             avg(s1) FILTER (WHERE s2 > 0) AS f, avg(s2) FILTER (WHERE s1 > 0) AS l FROM b WHERE year BETWEEN 1986 AND 2001 GROUP BY ALL)
SELECT CAST(year AS INT) AS year, dept_no, dept_name, stayers, avg_before, avg_after, l - f AS raises, avg_after - l AS newcomers, f - avg_before AS leavers
FROM a LEFT JOIN departments USING (dept_no) WHERE stayers > 0""")

TITLE_WAITING_TIME_SQL = with_clean_tables("""
, r AS (SELECT * FROM c_titles WHERE from_date <= to_date AND from_date <= DATE '2002-08-01'),
f AS (SELECT emp_no, arg_min(title, from_date) AS title, min(from_date) AS since, max(to_date) AS until FROM r GROUP BY emp_no),
c AS (SELECT f.emp_no, min(r.from_date) AS changed FROM f JOIN r ON r.emp_no = f.emp_no AND r.title <> f.title GROUP BY f.emp_no),
w AS (SELECT title, coalesce(changed, least(until, DATE '2002-08-01')) - since AS d, changed IS NOT NULL AS ends FROM f LEFT JOIN c USING (emp_no)),
k AS (SELECT a.title, a.d, 1 - a.c / count(*) AS keep
      FROM (SELECT title, d, count(*) FILTER (WHERE ends) AS c FROM w GROUP BY title, d) a JOIN w ON w.title = a.title AND w.d >= a.d GROUP BY a.title, a.d, a.c),
y AS (SELECT title, years, count(*) AS at_risk FROM w JOIN (SELECT unnest(range(1, 60)) AS years) ON d >= years * 365.25 GROUP BY title, years)
SELECT y.title, CAST(years AS INT) AS years, at_risk, 100 * coalesce(product(keep), 1) AS unchanged_pct
FROM y LEFT JOIN k ON k.title = y.title AND k.d <= years * 365.25 GROUP BY y.title, years, at_risk""")
