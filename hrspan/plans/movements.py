"""How pay, departments and managers change over time: yearly pay changes, transfers, manager terms
and gaps, headcount accounts and retention of hire cohorts.

Histories come clean. An employee may own a large share of all rows, so rows are compared with their
predecessors by :func:`with_previous`, which works day by day, and everything else is a grouped aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrspan.operators.intervals import coverage_union, with_previous
from hrspan.plans.clean import CleanTables, clean_dept_manager
from hrspan.functions.dates import DATA_AS_OF

FIRST_YEAR, LAST_YEAR = 1985, 2002


def _ordered(history: DataFrame) -> DataFrame:
    """Rows whose period is not inverted; the overlap repair inverts superseded ones."""
    return history.where("from_date <= to_date")


def salary_changes_by_year(ct: CleanTables) -> DataFrame:
    """Number and median amount of pay changes per year. Amounts are whole, so that there are far fewer
    distinct ones than rows, and the exact median needs only their counts."""
    rows = with_previous(_ordered(ct.salaries), ["emp_no"], "from_date", ["to_date", "salary"], ["salary"])
    changes = rows.where("_has_prev AND salary <> _prev_salary")
    changes = changes.select(F.year("from_date").alias("year"), (F.col("salary") - F.col("_prev_salary")).alias("amount"))
    return changes.groupBy("year").agg(F.count("*").alias("changes"), F.percentile("amount", F.lit(0.5)).alias("median_change"))


def dept_transfer_flows(ct: CleanTables) -> DataFrame:
    """Number of moves from one department to the next per year."""
    rows = with_previous(_ordered(ct.dept_emp), ["emp_no"], "from_date", ["to_date", "dept_no"], ["dept_no"])
    moves = rows.where("_has_prev AND dept_no <> _prev_dept_no")
    keys = [F.year("from_date").alias("year"), F.col("_prev_dept_no").alias("from_dept_no"), F.col("dept_no").alias("to_dept_no")]
    return moves.groupBy(*keys).agg(F.count("*").alias("moves"))


def manager_tenure(managers: DataFrame, employees: DataFrame, as_of: dt.date = DATA_AS_OF) -> DataFrame:
    """Days of every manager assignment up to ``as_of``, and of every stretch without a manager between a
    department's first assignment and that day. Both end days count."""
    day = F.lit(as_of)
    rows = clean_dept_manager(managers, employees).result().table.where(F.col("from_date") <= day)
    rows = rows.select("dept_no", "emp_no", "from_date", F.least("to_date", day).alias("to_date")).distinct()
    covered = coverage_union(_ordered(rows).select("dept_no", "from_date", "to_date").distinct(), ["dept_no"])
    # The day after as_of closes a last gap.
    ends = covered.select("dept_no").distinct().select("dept_no", F.date_add(day, 1).alias("from_date"), F.date_add(day, 1).alias("to_date"))
    met = with_previous(covered.union(ends), ["dept_no"], "from_date", ["to_date"], ["to_date"])
    gaps = met.where("_has_prev").select(
        "dept_no", F.lit("gap").alias("kind"), F.lit(None).cast("long").alias("emp_no"),
        F.date_add("_prev_to_date", 1).alias("from_date"), F.date_sub("from_date", 1).alias("to_date"),
    )
    terms = rows.select("dept_no", F.lit("assignment").alias("kind"), "emp_no", "from_date", "to_date")
    return terms.union(gaps.where("from_date <= to_date")).withColumn("days", F.datediff("to_date", "from_date") + 1)


def headcount_balance_by_year(ct: CleanTables, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR - 1) -> DataFrame:
    """Opening and closing staff per department and year, and the joiners, leavers and transfers between.

    Each membership counts on the year ends it covers, at most one per year. An employee's years are then
    joined with the years after them."""
    last_day = lambda year: F.make_date(year, F.lit(12), F.lit(31))
    first = F.greatest(F.year("from_date"), F.lit(first_year - 1))
    end = F.year("to_date") - F.when(F.col("to_date") < last_day(F.year("to_date")), 1).otherwise(0)
    rows = _ordered(ct.dept_emp).join(ct.departments.select("dept_no"), "dept_no", "left_semi")
    rows = rows.withColumns({"first": first, "last": F.least(end, F.lit(last_year))}).where("first <= last")
    staff = rows.select("emp_no", "dept_no", F.explode(F.sequence("first", "last")).alias("year")).distinct()
    depts = staff.groupBy("emp_no", "year").agg(F.collect_set("dept_no").alias("depts"))
    before = depts.select("emp_no", (F.col("year") + 1).alias("year"), F.col("depts").alias("opening"))
    both = depts.withColumnRenamed("depts", "closing").join(before, ["emp_no", "year"], "full").where(F.col("year").between(first_year, last_year))
    none = F.expr("cast(array() AS array<string>)")
    both = both.select("year", F.coalesce("opening", none).alias("opening"), F.coalesce("closing", none).alias("closing"))
    both = both.withColumn("dept_no", F.explode(F.array_union("opening", "closing")))
    was, stays = F.array_contains("opening", F.col("dept_no")), F.array_contains("closing", F.col("dept_no"))
    count = lambda condition: F.count(F.when(condition, 1))
    totals = both.groupBy("year", "dept_no").agg(
        count(was).alias("opening"), count(~was & (F.size("opening") == 0)).alias("joined"),
        count(~was & (F.size("opening") > 0)).alias("moved_in"), count(~stays & (F.size("closing") > 0)).alias("moved_out"),
        count(~stays & (F.size("closing") == 0)).alias("departed"), count(stays).alias("closing"),
    )
    return totals.join(ct.departments, "dept_no").select(
        "year", "dept_no", "dept_name", "opening", "joined", "moved_in", "moved_out", "departed", "closing"
    )


def hire_cohort_retention(ct: CleanTables, last_year: int = LAST_YEAR - 1) -> DataFrame:
    """Share of each hire year's employees who still had pay one, two and more years after their hiring."""
    hired = ct.employees.groupBy("emp_no").agg(F.min("hire_date").alias("hired"))
    paid = ct.salaries.groupBy("emp_no").agg(F.max("to_date").alias("last_day"))
    stays = hired.join(paid, "emp_no").select(F.year("hired").alias("hire_year"), F.datediff("last_day", "hired").alias("days"))
    # Whole years are few, so employees are counted by them before they meet the years asked for.
    whole = F.floor(F.greatest("days", F.lit(-1)) / F.lit(365.25)).cast("int")
    counts = stays.where(F.col("hire_year") <= last_year).groupBy("hire_year", whole.alias("whole")).count()
    asked = counts.withColumn("years", F.explode(F.sequence(F.lit(0), F.lit(last_year) - F.col("hire_year"))))
    totals = asked.groupBy("hire_year", "years").agg(
        F.sum("count").alias("employees"), F.coalesce(F.sum(F.when(F.col("whole") >= F.col("years"), F.col("count"))), F.lit(0)).alias("remaining")
    )
    return totals.withColumn("share", F.col("remaining") / F.col("employees") * 100)


def real_salary_by_year(ct: CleanTables) -> DataFrame:
    """Yearly average pay beside a price index that starts at 100 in 1985 and rises by 3 percent a year,
    and the average in money of 1985."""
    spark = ct.salaries.sparkSession
    index = [(year, round(100 * 1.03 ** (year - FIRST_YEAR), 1)) for year in range(FIRST_YEAR, LAST_YEAR + 1)]
    years = spark.createDataFrame(index, "year int, cpi double")
    rows = ct.salaries.where(F.col("from_date").between(dt.date(FIRST_YEAR, 1, 1), dt.date(LAST_YEAR, 12, 31)))
    means = rows.groupBy(F.year("from_date").alias("year")).agg(F.avg("salary").alias("avg_salary"))
    return years.join(means, "year", "left").select("year", "cpi", "avg_salary", (F.col("avg_salary") / F.col("cpi") * 100).alias("real_salary"))
