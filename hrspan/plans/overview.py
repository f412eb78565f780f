"""Headline pay figures and distributions over the current workforce and the salary
history: KPIs, per-department statistics, box plots, outliers, yearly evolution,
benchmarks against external pay references, gender splits and manager counts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrspan.functions.dates import DATA_AS_OF, calendar_years, exact_years
from hrspan.functions.numeric import discrete_quantile, half_even_int, skewness_unbiased
from hrspan.plans.clean import CleanTables, with_clean_tables


def kpi_summary(current: DataFrame, as_of: _dt.date = DATA_AS_OF) -> DataFrame:
    """One row: headcount, rounded mean, extremes and rounded sample spread of current
    salaries (0 for every salary figure when there are no rows; spread 0 below two rows)."""
    s = F.col("salary")
    return current.agg(
        F.count(F.lit(1)).alias("total"),
        F.coalesce(half_even_int(F.avg(s)), F.lit(0)).alias("avg_salary"),
        F.coalesce(F.max(s), F.lit(0)).cast("bigint").alias("max_salary"),
        F.coalesce(F.min(s), F.lit(0)).cast("bigint").alias("min_salary"),
        F.coalesce(half_even_int(F.stddev_samp(s)), F.lit(0)).alias("std_salary"),
        F.lit(as_of).alias("as_of"),
    )


def dept_distribution(current: DataFrame) -> DataFrame:
    """Per department: headcount, mean / median / sample spread rounded half-to-even to
    integers, extremes as stored."""
    s = F.col("salary")
    return current.groupBy("dept_name").agg(
        F.count(F.lit(1)).alias("emp_count"),
        half_even_int(F.avg(s)).alias("avg_salary"),
        half_even_int(F.median(s)).alias("median_salary"),
        F.min(s).alias("min_salary"),
        F.max(s).alias("max_salary"),
        half_even_int(F.stddev_samp(s)).alias("std_salary"),
    )


def salary_distribution(current: DataFrame) -> DataFrame:
    """Box-plot statistics per department: extremes, discrete quartiles, median, mean,
    sample spread, count and IQR."""
    s = F.col("salary")
    return (
        current.groupBy("dept_name")
        .agg(
            F.min(s).alias("min_s"),
            discrete_quantile("salary", 0.25).cast("bigint").alias("q1_s"),
            F.median(s).cast("double").alias("median_s"),
            discrete_quantile("salary", 0.75).cast("bigint").alias("q3_s"),
            F.max(s).alias("max_s"),
            F.avg(s).alias("avg_s"),
            F.stddev_samp(s).alias("std_s"),
            F.count(F.lit(1)).alias("cnt"),
        )
        .withColumn("iqr", F.col("q3_s") - F.col("q1_s"))
    )


def salary_outliers(current: DataFrame, factor: float = 1.5) -> DataFrame:
    """Current salaries outside their department's ``factor``-IQR fences, marked low/high.

    The fences are one row per department; the join back is a plain equi-join on
    dept_name (the fence side is tiny and broadcast by adaptive execution)."""
    s = F.col("salary")
    fences = current.groupBy("dept_name").agg(
        discrete_quantile("salary", 0.25).alias("q1"), discrete_quantile("salary", 0.75).alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    j = current.select("dept_name", "emp_no", "salary").join(fences, "dept_name")
    side = F.when(s < F.col("q1") - factor * iqr, F.lit("low")).when(s > F.col("q3") + factor * iqr, F.lit("high"))
    return j.select("dept_name", "emp_no", "salary", side.alias("side")).filter(F.col("side").isNotNull())


def _year_range(df: DataFrame, first_year: int, last_year: int) -> DataFrame:
    return df.filter(
        (F.col("from_date") >= F.lit(_dt.date(first_year, 1, 1))) & (F.col("from_date") <= F.lit(_dt.date(last_year, 12, 31)))
    )


def salary_evolution(ct: CleanTables, first_year: int = 1985, last_year: int = 2002) -> DataFrame:
    """Per year of ``from_date``: mean, median, sample spread, discrete quartiles and
    deciles, bias-corrected skewness and count of clean salary rows.

    Quantiles come from the number of rows of each year and salary, of which there are only so many, however long the table."""
    s = F.col("salary")
    x = _year_range(ct.salaries, first_year, last_year).select(F.year("from_date").cast("int").alias("year"), "salary")
    moments = x.groupBy("year").agg(
        F.avg(s).alias("mean"),
        F.stddev_samp(s).alias("std"),
        skewness_unbiased(s.cast("double")).alias("skew"),
        F.count(F.lit(1)).alias("record_count"),
    )
    counts = x.groupBy("year", "salary").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_up_to", F.sum("_n").over(Window.partitionBy("year").orderBy("salary")))
    quantile = lambda percent: F.min(F.when(F.col("_up_to") * 100 >= F.col("record_count") * percent, s))
    quantiles = counts.join(moments.select("year", "record_count"), "year").groupBy("year").agg(
        F.percentile(s, F.lit(0.5), F.col("_n")).alias("median"),
        *[quantile(percent).alias(name) for name, percent in (("q1", 25), ("q3", 75), ("p10", 10), ("p90", 90))],
    )
    return moments.join(quantiles, "year").select("year", "mean", "median", "std", "q1", "q3", "p10", "p90", "skew", "record_count")


def approx_salary_quantiles(
    ct: CleanTables, first_year: int = 1985, last_year: int = 2002, accuracy: int = 1000
) -> DataFrame:
    """Yearly quantiles from a bounded-memory sketch (``percentile_approx``): the rank
    error is at most ``1/accuracy`` of the year's count (0.1% by default), the count is
    exact. Suited to histories too large for exact per-group percentiles."""
    s = F.col("salary")
    x = _year_range(ct.salaries, first_year, last_year)
    q = F.percentile_approx(s, [0.10, 0.25, 0.50, 0.75, 0.90], accuracy)
    return (
        x.groupBy(F.year("from_date").cast("int").alias("year"))
        .agg(q.alias("q"), F.count(F.lit(1)).alias("record_count"))
        .select(
            "year",
            F.col("q")[0].cast("bigint").alias("p10"),
            F.col("q")[1].cast("bigint").alias("q1"),
            F.col("q")[2].cast("bigint").alias("median"),
            F.col("q")[3].cast("bigint").alias("q3"),
            F.col("q")[4].cast("bigint").alias("p90"),
            "record_count",
        )
    )


def approx_yearly_headcount(salaries_raw: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Distinct employees with a salary row starting in each year, estimated with
    HyperLogLog++ (relative standard deviation ``rsd``): constant memory per year and
    fully map-side combined."""
    return (
        salaries_raw.filter(F.col("from_date").isNotNull())
        .groupBy(F.year("from_date").cast("int").alias("year"))
        .agg(F.approx_count_distinct("emp_no", rsd).cast("bigint").alias("employees"))
    )


def external_benchmark_by_dept(current: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Each department's rounded mean current salary against its industry reference:
    difference in amount and percent (null where no reference exists)."""
    internal = current.groupBy("dept_name").agg(half_even_int(F.avg("salary")).alias("internal_avg"))
    b = benchmarks.select("dept_name", "job_function", F.col("ind_avg").alias("industry_avg"))
    j = internal.join(b, "dept_name", "left")
    diff = F.col("internal_avg").cast("bigint") - F.col("industry_avg")
    pct = F.try_divide(diff.cast("double"), F.col("industry_avg").cast("double")) * 100.0
    return j.select(
        "dept_name", "internal_avg", "industry_avg", diff.alias("diff_amount"), pct.alias("diff_pct"), "job_function"
    )


def external_benchmark_by_function(by_dept: DataFrame) -> DataFrame:
    """Per business function: unweighted means of internal and industry pay over its
    departments, and their difference in percent."""
    g = by_dept.filter(F.col("job_function").isNotNull()).groupBy("job_function").agg(
        F.avg("internal_avg").alias("internal"), F.avg("industry_avg").alias("industry")
    )
    return g.withColumn("diff_pct", F.try_divide(F.col("internal") - F.col("industry"), F.col("industry")) * 100.0)


def gender_dept_ratio(current: DataFrame) -> DataFrame:
    """Male and female current headcount per department and their shares of the two."""
    g = current.groupBy("dept_name").agg(
        F.sum((F.col("gender") == "M").cast("long")).alias("m_count"),
        F.sum((F.col("gender") == "F").cast("long")).alias("f_count"),
    )
    tot = F.col("m_count") + F.col("f_count")
    return g.select(
        "dept_name",
        "m_count",
        "f_count",
        F.when(tot > 0, F.col("m_count") / tot * 100.0).otherwise(F.lit(0.0)).alias("m_pct"),
        F.when(tot > 0, F.col("f_count") / tot * 100.0).otherwise(F.lit(0.0)).alias("f_pct"),
    )


def gender_pay_by_dept(current: DataFrame, as_of_year: int = DATA_AS_OF.year) -> DataFrame:
    """Per department and gender: headcount, rounded mean and median salary, mean tenure
    in calendar years."""
    return current.groupBy("dept_name", "gender").agg(
        F.count(F.lit(1)).alias("cnt"),
        half_even_int(F.avg("salary")).alias("avg_salary"),
        half_even_int(F.median("salary")).alias("median_salary"),
        F.avg(F.lit(as_of_year) - F.year("hire_date")).cast("double").alias("avg_tenure"),
    )


def title_changes_by_gender(ct: CleanTables) -> DataFrame:
    """Average number of title changes (distinct titles minus one) per employee, by gender."""
    tc = ct.titles.groupBy("emp_no").agg((F.countDistinct("title") - 1).alias("tc"))
    j = tc.join(ct.employees.select("emp_no", "gender"), "emp_no")
    return j.groupBy("gender").agg(
        F.count(F.lit(1)).alias("total"),
        F.sum("tc").cast("bigint").alias("total_changes"),
        F.avg("tc").alias("avg_changes"),
    )


def manager_overview(ct: CleanTables) -> DataFrame:
    """Manager assignments and distinct managers per department, plus a total row with
    a null department name (distinct managers counted over all departments)."""
    j = ct.dept_manager.select("emp_no", "dept_no").join(ct.departments.select("dept_no", "dept_name"), "dept_no")
    figures = [F.count(F.lit(1)).alias("assignments"), F.countDistinct("emp_no").alias("managers")]
    # A rollup would give no total for an empty table.
    return j.groupBy("dept_name").agg(*figures).unionByName(j.agg(F.lit(None).cast("string").alias("dept_name"), *figures))


def employee_age_tenure(ct: CleanTables, as_of: _dt.date = DATA_AS_OF) -> DataFrame:
    """Age and tenure of every clean employee row at ``as_of``, in calendar years and
    in exact years (days / 365.25)."""
    d = F.lit(as_of)
    e = ct.employees
    return e.select(
        "emp_no",
        calendar_years(F.col("hire_date"), d).alias("tenure_years"),
        calendar_years(F.col("birth_date"), d).alias("age_years"),
        exact_years(F.col("hire_date"), d).alias("tenure_exact"),
        exact_years(F.col("birth_date"), d).alias("age_exact"),
    )


def hash_sample_employees(current: DataFrame, n: int = 5000) -> DataFrame:
    """Deterministic sample of ``n`` current rows: ordered by the MD5 hex digest of the
    decimal emp_no, then the remaining columns. Planned as a per-partition top-n merged
    into one (``TakeOrderedAndProject``), so only ``n`` rows per partition move."""
    order = [
        F.md5(F.col("emp_no").cast("string")),
        "emp_no",
        "salary",
        "title",
        "dept_no",
        "first_name",
        "last_name",
        "gender",
        "birth_date",
        "hire_date",
    ]
    return current.orderBy(*order).limit(n).select(*current.columns)


def winsorize_bounds(clean_salaries: DataFrame) -> tuple[int | None, int | None]:
    """Continuous 1st and 99th percentile of salary, truncated toward zero (one small
    aggregate, returned to the driver as two numbers)."""
    r = clean_salaries.agg(
        F.percentile("salary", 0.01).alias("lo"), F.percentile("salary", 0.99).alias("hi")
    ).first()
    if r is None or r["lo"] is None:
        return None, None
    return int(r["lo"]), int(r["hi"])


def winsorize_salaries(clean_salaries: DataFrame, bounds: tuple[int | None, int | None] | None = None) -> DataFrame:
    """Clamp every salary to ``[lo, hi]``, the truncated 1st / 99th percentiles.
    Adds nothing else; see :func:`winsorize_report` for the counts."""
    lo, hi = bounds if bounds is not None else winsorize_bounds(clean_salaries)
    s = F.col("salary")
    if lo is None:
        return clean_salaries
    clamped = F.when(s < F.lit(lo), F.lit(lo).cast("bigint")).when(s > F.lit(hi), F.lit(hi).cast("bigint")).otherwise(s)
    return clean_salaries.select("emp_no", clamped.alias("salary"), "from_date", "to_date")


def winsorize_report(clean_salaries: DataFrame, bounds: tuple[int | None, int | None] | None = None) -> DataFrame:
    """One row: number of clamped rows and both bounds."""
    lo, hi = bounds if bounds is not None else winsorize_bounds(clean_salaries)
    s = F.col("salary")
    changed = (s < F.lit(lo)) | (s > F.lit(hi)) if lo is not None else F.lit(False)
    return clean_salaries.agg(
        F.sum(changed.cast("long")).alias("clamped_rows"),
        F.lit(lo).cast("bigint").alias("lo"),
        F.lit(hi).cast("bigint").alias("hi"),
    )


def rank_rows(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Number rows 1..n in ``order``; only for small, already limited frames."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements of the same results over views named like the raw tables.

KPI_SUMMARY_SQL = with_clean_tables("""
SELECT count(*) AS total, coalesce(CAST(round_even(avg(salary), 0) AS INT), 0) AS avg_salary,
       coalesce(max(salary), 0) AS max_salary, coalesce(min(salary), 0) AS min_salary,
       coalesce(CAST(round_even(stddev_samp(salary), 0) AS INT), 0) AS std_salary, DATE '2002-08-01' AS as_of
FROM c_current""")

DEPT_DISTRIBUTION_SQL = with_clean_tables("""
SELECT dept_name, count(*) AS emp_count, CAST(round_even(avg(salary), 0) AS INT) AS avg_salary,
       CAST(round_even(median(salary), 0) AS INT) AS median_salary, min(salary) AS min_salary,
       max(salary) AS max_salary, CAST(round_even(stddev_samp(salary), 0) AS INT) AS std_salary
FROM c_current GROUP BY dept_name""")

SALARY_DISTRIBUTION_SQL = with_clean_tables("""
SELECT dept_name, min(salary) AS min_s, quantile_disc(salary, 0.25) AS q1_s, CAST(median(salary) AS DOUBLE) AS median_s,
       quantile_disc(salary, 0.75) AS q3_s, max(salary) AS max_s, avg(salary) AS avg_s, stddev_samp(salary) AS std_s,
       count(*) AS cnt, quantile_disc(salary, 0.75) - quantile_disc(salary, 0.25) AS iqr
FROM c_current GROUP BY dept_name""")

SALARY_OUTLIERS_SQL = with_clean_tables("""
, f AS (SELECT dept_name, quantile_disc(salary, 0.25) AS q1, quantile_disc(salary, 0.75) AS q3 FROM c_current GROUP BY dept_name)
SELECT c.dept_name, c.emp_no, c.salary,
       CASE WHEN c.salary < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM c_current c JOIN f USING (dept_name)
WHERE c.salary < q1 - 1.5 * (q3 - q1) OR c.salary > q3 + 1.5 * (q3 - q1)""")

SALARY_EVOLUTION_SQL = with_clean_tables("""
SELECT CAST(year(from_date) AS INT) AS year, avg(salary) AS mean, CAST(median(salary) AS DOUBLE) AS median,
       stddev_samp(salary) AS std, quantile_disc(salary, 0.25) AS q1, quantile_disc(salary, 0.75) AS q3,
       quantile_disc(salary, 0.10) AS p10, quantile_disc(salary, 0.90) AS p90,
       CASE WHEN count(*) >= 3 AND var_pop(salary) > 0 THEN skewness(salary) END AS skew, count(*) AS record_count
FROM c_salaries WHERE from_date BETWEEN DATE '1985-01-01' AND DATE '2002-12-31' GROUP BY 1""")

EXTERNAL_BENCHMARK_BY_DEPT_SQL = with_clean_tables("""
, i AS (SELECT dept_name, CAST(round_even(avg(salary), 0) AS INT) AS internal_avg FROM c_current GROUP BY dept_name)
SELECT i.dept_name, internal_avg, b.ind_avg AS industry_avg, internal_avg - b.ind_avg AS diff_amount,
       (internal_avg - b.ind_avg) * 100.0 / b.ind_avg AS diff_pct, b.job_function
FROM i LEFT JOIN pay_benchmarks b ON b.dept_name = i.dept_name""")

EXTERNAL_BENCHMARK_BY_FUNCTION_SQL = with_clean_tables("""
, i AS (SELECT dept_name, CAST(round_even(avg(salary), 0) AS INT) AS internal_avg FROM c_current GROUP BY dept_name),
d AS (SELECT b.job_function, internal_avg, b.ind_avg FROM i JOIN pay_benchmarks b ON b.dept_name = i.dept_name)
SELECT job_function, avg(internal_avg) AS internal, avg(ind_avg) AS industry,
       (avg(internal_avg) - avg(ind_avg)) * 100.0 / avg(ind_avg) AS diff_pct
FROM d GROUP BY job_function""")

GENDER_DEPT_RATIO_SQL = with_clean_tables("""
, g AS (SELECT dept_name, count(*) FILTER (WHERE gender = 'M') AS m_count, count(*) FILTER (WHERE gender = 'F') AS f_count
        FROM c_current GROUP BY dept_name)
SELECT dept_name, m_count, f_count,
       CASE WHEN m_count + f_count > 0 THEN m_count * 100.0 / (m_count + f_count) ELSE 0 END AS m_pct,
       CASE WHEN m_count + f_count > 0 THEN f_count * 100.0 / (m_count + f_count) ELSE 0 END AS f_pct
FROM g""")

GENDER_PAY_BY_DEPT_SQL = with_clean_tables("""
SELECT dept_name, gender, count(*) AS cnt, CAST(round_even(avg(salary), 0) AS INT) AS avg_salary,
       CAST(round_even(median(salary), 0) AS INT) AS median_salary, avg(2002 - year(hire_date)) AS avg_tenure
FROM c_current GROUP BY dept_name, gender""")

TITLE_CHANGES_BY_GENDER_SQL = with_clean_tables("""
, tc AS (SELECT emp_no, count(DISTINCT title) - 1 AS tc FROM c_titles GROUP BY emp_no)
SELECT e.gender, count(*) AS total, sum(tc) AS total_changes, avg(tc) AS avg_changes
FROM tc JOIN c_employees e USING (emp_no) GROUP BY e.gender""")

MANAGER_OVERVIEW_SQL = with_clean_tables("""
, j AS (SELECT m.emp_no, d.dept_name FROM c_dept_manager m JOIN departments d USING (dept_no))
SELECT dept_name, count(*) AS assignments, count(DISTINCT emp_no) AS managers FROM j GROUP BY dept_name
UNION ALL SELECT NULL, count(*), count(DISTINCT emp_no) FROM j""")

EMPLOYEE_AGE_TENURE_SQL = with_clean_tables("""
SELECT emp_no, CAST(2002 - year(hire_date) AS INT) AS tenure_years, CAST(2002 - year(birth_date) AS INT) AS age_years,
       (DATE '2002-08-01' - hire_date) / 365.25 AS tenure_exact, (DATE '2002-08-01' - birth_date) / 365.25 AS age_exact
FROM c_employees""")

HASH_SAMPLE_EMPLOYEES_SQL = with_clean_tables("""
SELECT * FROM c_current
ORDER BY md5(CAST(emp_no AS VARCHAR)), emp_no, salary, title, dept_no, first_name, last_name, gender, birth_date, hire_date
LIMIT 5000""")

WINSORIZE_SALARIES_SQL = with_clean_tables("""
, b AS (SELECT CAST(trunc(quantile_cont(salary, 0.01)) AS BIGINT) AS lo, CAST(trunc(quantile_cont(salary, 0.99)) AS BIGINT) AS hi
        FROM c_salaries)
SELECT emp_no, CASE WHEN salary < lo THEN lo WHEN salary > hi THEN hi ELSE salary END AS salary, from_date, to_date
FROM c_salaries, b""")
