"""Exploratory report over the clean tables: table sizes, department listing,
employee basics, salary moments and percentiles, yearly salary table, title
distribution, change buckets, current headcount by title and gender, tenure bands,
correlations, data quality and headline findings."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrspan.functions.dates import DATA_AS_OF
from hrspan.functions.numeric import kurtosis_unbiased, skewness_unbiased
from hrspan.operators.relational import attach_scalars, dense_grid, long_metrics
from hrspan.plans.clean import CleanTables, with_clean_tables
from hrspan.plans.views import current_employees

# Five-year tenure bands, closed on the left: (label, low, high).
TENURE_BANDS = [
    ("0-5年", 0, 5),
    ("5-10年", 5, 10),
    ("10-15年", 10, 15),
    ("15-20年", 15, 20),
    ("20-25年", 20, 25),
    ("25-30年", 25, 30),
    ("30年+", 30, 50),
]

CHANGE_BUCKETS = ["0", "1", "2", "3+"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_overview(ct: CleanTables) -> DataFrame:
    """Row count of departments and of the five clean tables, plus their total."""
    frames = [ct.departments.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("departments").alias("table_name"), "row_count")]
    for name in ("dept_emp", "dept_manager", "employees", "salaries", "titles"):
        frames.append(
            getattr(ct, name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        )
    t = _union(frames)
    total = t.agg(F.sum("row_count").alias("row_count")).select(F.lit("total").alias("table_name"), "row_count")
    return t.unionByName(total).select("table_name", F.col("row_count").cast("bigint"))


def departments_listing(ct: CleanTables) -> DataFrame:
    """Departments with the number of departments on every row."""
    d = ct.departments
    return attach_scalars(d, d.agg(F.count(F.lit(1)).alias("dept_count"))).select("dept_no", "dept_name", "dept_count")


EMPLOYEE_BASICS_METRICS = [
    "rows",
    "distinct_emp_no",
    "distinct_first_names",
    "distinct_last_names",
    "gender_M",
    "gender_F",
    "gender_U",
    "share_M",
    "share_F",
    "share_U",
    "birth_year_min",
    "birth_year_max",
    "hire_year_min",
    "hire_year_max",
    "mean_hire_age",
]


def employee_basics(ct: CleanTables) -> DataFrame:
    """Counts, distinct names, gender counts and shares, year ranges, mean hire age."""
    e = ct.employees
    n = F.count(F.lit(1))

    def g(v):
        return F.sum((F.col("gender") == v).cast("long"))

    wide = e.agg(
        n.alias("rows"),
        F.countDistinct("emp_no").alias("distinct_emp_no"),
        F.countDistinct("first_name").alias("distinct_first_names"),
        F.countDistinct("last_name").alias("distinct_last_names"),
        F.coalesce(g("M"), F.lit(0)).alias("gender_M"),
        F.coalesce(g("F"), F.lit(0)).alias("gender_F"),
        F.coalesce(g("U"), F.lit(0)).alias("gender_U"),
        F.try_divide(g("M") * 100.0, n).alias("share_M"),
        F.try_divide(g("F") * 100.0, n).alias("share_F"),
        F.try_divide(g("U") * 100.0, n).alias("share_U"),
        F.min(F.year("birth_date")).alias("birth_year_min"),
        F.max(F.year("birth_date")).alias("birth_year_max"),
        F.min(F.year("hire_date")).alias("hire_year_min"),
        F.max(F.year("hire_date")).alias("hire_year_max"),
        F.avg(F.year("hire_date") - F.year("birth_date")).alias("mean_hire_age"),
    )
    return long_metrics(wide, EMPLOYEE_BASICS_METRICS)


SALARY_PERCENTILES = [("p1", 0.01), ("p5", 0.05), ("p10", 0.10), ("p25", 0.25), ("p75", 0.75), ("p90", 0.90), ("p95", 0.95), ("p99", 0.99)]


def salary_statistics(ct: CleanTables) -> DataFrame:
    """Moments and continuous percentiles of all clean salary rows, with bias-corrected
    skewness and kurtosis."""
    s = F.col("salary").cast("double")
    aggs = [
        F.count(F.lit(1)).alias("count"),
        F.avg(s).alias("mean"),
        F.median(s).alias("median"),
        F.stddev_samp(s).alias("std"),
        F.min(s).alias("min"),
        F.max(s).alias("max"),
        F.percentile(s, [p for _, p in SALARY_PERCENTILES]).alias("_pcts"),
        skewness_unbiased(s).alias("skewness"),
        kurtosis_unbiased(s).alias("kurtosis"),
    ]
    wide = ct.salaries.agg(*aggs)
    wide = wide.select("*", *[F.col("_pcts")[i].alias(name) for i, (name, _) in enumerate(SALARY_PERCENTILES)])
    names = ["count", "mean", "median", "std", "min", "max", *[n for n, _ in SALARY_PERCENTILES], "skewness", "kurtosis"]
    return long_metrics(wide, names)


def salary_by_year(ct: CleanTables, first_year: int = 1985, last_year: int = 2002) -> DataFrame:
    """Per year of from_date: count, mean, median, sample spread, extremes."""
    s = F.col("salary")
    x = ct.salaries.filter(
        (F.col("from_date") >= F.lit(_dt.date(first_year, 1, 1))) & (F.col("from_date") <= F.lit(_dt.date(last_year, 12, 31)))
    )
    return x.groupBy(F.year("from_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(s).alias("mean"),
        F.median(s).cast("double").alias("median"),
        F.stddev_samp(s).alias("std"),
        F.min(s).alias("min"),
        F.max(s).alias("max"),
    )


def title_distribution(ct: CleanTables) -> DataFrame:
    """Rows per exact title text."""
    return ct.titles.groupBy("title").agg(F.count(F.lit(1)).alias("row_count"))


def change_buckets(ct: CleanTables) -> DataFrame:
    """Employees with 0, 1, 2 or 3+ title (department) changes, with shares."""
    frames = []
    for kind, df, col in (("title", ct.titles, "title"), ("dept", ct.dept_emp, "dept_no")):
        ch = df.groupBy("emp_no").agg((F.countDistinct(col) - 1).alias("c"))
        b = F.when(F.col("c") >= 3, F.lit("3+")).otherwise(F.col("c").cast("string"))
        frames.append(ch.select(F.lit(kind).alias("kind"), b.alias("bucket")))
    counts = _union(frames).groupBy("kind", "bucket").agg(F.count(F.lit(1)).alias("employees"))
    kinds = counts.sparkSession.createDataFrame([("title",), ("dept",)], "kind string")
    grid = dense_grid(kinds, "bucket", CHANGE_BUCKETS)
    j = grid.join(counts, ["kind", "bucket"], "left").withColumn("employees", F.coalesce("employees", F.lit(0)).cast("bigint"))
    totals = counts.groupBy("kind").agg(F.sum("employees").alias("_all"))
    j = j.join(totals, "kind", "left")
    share = F.when(F.col("_all") > 0, F.col("employees") * 100.0 / F.col("_all")).otherwise(F.lit(0.0))
    return j.select("kind", "bucket", "employees", share.alias("share"))


def current_by_title(current: DataFrame) -> DataFrame:
    """Current headcount, mean and extreme salary per exact title."""
    return current.groupBy("title").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.avg("salary").alias("avg_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )


def current_by_gender(current: DataFrame) -> DataFrame:
    """Current headcount, mean and median salary per gender."""
    return current.groupBy("gender").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.avg("salary").alias("avg_salary"),
        F.median("salary").cast("double").alias("median_salary"),
    )


def _current_with_employee_rows(ct: CleanTables, current: DataFrame, as_of: _dt.date) -> DataFrame:
    """Each current row paired with every clean employees row of its emp_no; tenure and
    age in calendar years up to ``as_of`` from the employees row."""
    e = ct.employees.select("emp_no", F.col("hire_date").alias("_h"), F.col("birth_date").alias("_b"))
    j = current.select("emp_no", "salary").join(e, "emp_no")
    y = F.lit(as_of.year)
    return j.select((y - F.year("_h")).alias("tenure"), (y - F.year("_b")).alias("age"), "salary")


def tenure_age_bins(ct: CleanTables, current: DataFrame, as_of: _dt.date = DATA_AS_OF) -> DataFrame:
    """Current employees by five-year tenure band (all seven bands, zero included)."""
    rows = _current_with_employee_rows(ct, current, as_of)
    band = F.lit(None).cast("string")
    for label, lo, hi in reversed(TENURE_BANDS):
        band = F.when((F.col("tenure") >= lo) & (F.col("tenure") < hi), F.lit(label)).otherwise(band)
    counts = rows.select(band.alias("band")).filter(F.col("band").isNotNull()).groupBy("band").agg(
        F.count(F.lit(1)).alias("employees")
    )
    bands = ct.employees.sparkSession.createDataFrame([(b[0],) for b in TENURE_BANDS], "band string")
    return bands.join(counts, "band", "left").select("band", F.coalesce("employees", F.lit(0)).cast("bigint").alias("employees"))


def tenure_age_statistics(ct: CleanTables, current: DataFrame, as_of: _dt.date = DATA_AS_OF) -> DataFrame:
    """Mean, median, smallest, largest and standard deviation of tenure and age of current employees."""
    rows = _current_with_employee_rows(ct, current, as_of)
    figures = lambda c: F.struct(
        F.lit(c).alias("measure"), F.avg(c).alias("mean"), F.percentile(c, F.lit(0.5)).alias("median"),
        F.min(c).cast("int").alias("min"), F.max(c).cast("int").alias("max"), F.stddev_samp(c).alias("std"),
    )
    return rows.agg(F.array(figures("tenure"), figures("age")).alias("all")).select(F.inline("all"))


CORR_VARS = ["tenure", "age", "salary"]


def correlation(ct: CleanTables, current: DataFrame, as_of: _dt.date = DATA_AS_OF) -> DataFrame:
    """Pearson correlations among tenure, age and salary (9 ordered pairs); null when a
    variable has zero variance or there are fewer than two rows."""
    rows = _current_with_employee_rows(ct, current, as_of).select(*[F.col(c).cast("double").alias(c) for c in CORR_VARS])
    aggs = [F.count(F.lit(1)).alias("n")]
    for a in CORR_VARS:
        for b in CORR_VARS:
            va, vb = F.var_pop(a), F.var_pop(b)
            aggs.append(F.when((va > 0) & (vb > 0), F.covar_pop(a, b) / F.sqrt(va * vb)).alias(f"{a}|{b}"))
    wide = rows.agg(*aggs)
    names = [f"{a}|{b}" for a in CORR_VARS for b in CORR_VARS]
    lm = long_metrics(wide.select(*[F.when(F.col("n") >= 2, F.col(f"`{n}`")).alias(n) for n in names]), names)
    parts = F.split(F.col("metric"), r"\|")
    return lm.select(parts[0].alias("x"), parts[1].alias("y"), F.col("value"))


def data_quality(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, columns, null cells and fully repeated rows (rows minus distinct
    rows), computed in two aggregates per table."""
    frames = []
    for name, df in tables.items():
        nulls = reduce(lambda a, b: a + b, [F.sum(F.col(c).isNull().cast("long")) for c in df.columns])
        a = df.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(nulls, F.lit(0)).alias("null_cells"))
        d = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        frames.append(
            attach_scalars(a, d).select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint"),
                F.lit(len(df.columns)).cast("int").alias("column_count"),
                F.col("null_cells").cast("bigint"),
                (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
            )
        )
    return _union(frames)


def key_findings(ct: CleanTables, raw_tables: dict[str, DataFrame], as_of: _dt.date = DATA_AS_OF, current: DataFrame | None = None) -> DataFrame:
    """Headline findings: total rows, department pay range, skew and kurtosis, gender
    balance, salary correlations and whether nulls / repeats exist."""
    current = current_employees(ct) if current is None else current
    total = table_overview(ct).filter(F.col("table_name") == "total").select(
        F.lit("total_rows").alias("metric"), F.col("row_count").cast("double").alias("value")
    )
    dept = current.groupBy("dept_name").agg(F.avg("salary").alias("a")).agg(
        F.max("a").alias("dept_avg_max"), F.min("a").alias("dept_avg_min")
    )
    dept = long_metrics(dept.withColumn("dept_avg_range", F.col("dept_avg_max") - F.col("dept_avg_min")),
                        ["dept_avg_max", "dept_avg_min", "dept_avg_range"])
    moments = salary_statistics(ct).filter(F.col("metric").isin("skewness", "kurtosis")).select(
        F.concat(F.lit("salary_"), F.col("metric")).alias("metric"), "value"
    )
    basics = employee_basics(ct).filter(F.col("metric").isin("gender_M", "gender_F", "share_M", "share_F"))
    corr = correlation(ct, current, as_of).filter((F.col("x") == "salary") & F.col("y").isin("tenure", "age")).select(
        F.concat(F.lit("corr_salary_"), F.col("y")).alias("metric"), "value"
    )
    dq = data_quality(raw_tables).agg(
        F.max((F.col("null_cells") > 0).cast("double")).alias("has_nulls"),
        F.max((F.col("duplicate_rows") > 0).cast("double")).alias("has_duplicates"),
    )
    dq = long_metrics(dq.select(F.coalesce("has_nulls", F.lit(0.0)).alias("has_nulls"),
                                F.coalesce("has_duplicates", F.lit(0.0)).alias("has_duplicates")),
                      ["has_nulls", "has_duplicates"])
    return _union([total, dept, moments, basics, corr, dq]).select("metric", F.col("value").cast("double"))


def report_run(ct: CleanTables, raw_tables: dict[str, DataFrame], as_of: _dt.date = DATA_AS_OF, current: DataFrame | None = None) -> DataFrame:
    """The whole exploratory report as one frame ``(section, item, value)``: every
    section's rows, the key columns joined into ``item`` and the remaining columns as a
    JSON object in ``value``. Most sections read the ``current`` employees, which are best stored before."""
    current = current_employees(ct) if current is None else current
    sections = {
        "table_overview": (table_overview(ct), ["table_name"]),
        "departments": (departments_listing(ct), ["dept_no"]),
        "employee_basics": (employee_basics(ct), ["metric"]),
        "salary_statistics": (salary_statistics(ct), ["metric"]),
        "salary_by_year": (salary_by_year(ct), ["year"]),
        "title_distribution": (title_distribution(ct), ["title"]),
        "change_buckets": (change_buckets(ct), ["kind", "bucket"]),
        "current_by_title": (current_by_title(current), ["title"]),
        "current_by_gender": (current_by_gender(current), ["gender"]),
        "tenure_age_bins": (tenure_age_bins(ct, current, as_of), ["band"]),
        "correlation": (correlation(ct, current, as_of), ["x", "y"]),
        "data_quality": (data_quality(raw_tables), ["table_name"]),
        "key_findings": (key_findings(ct, raw_tables, as_of, current), ["metric"]),
    }
    frames = []
    for name, (df, keys) in sections.items():
        rest = [c for c in df.columns if c not in keys]
        frames.append(
            df.select(
                F.lit(name).alias("section"),
                F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("item"),
                F.to_json(F.struct(*rest)).alias("value"),
            )
        )
    return _union(frames)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements of the same results over views named like the raw tables.

EDA_TABLE_OVERVIEW_SQL = with_clean_tables("""
, t AS (SELECT 'departments' AS table_name, count(*) AS row_count FROM departments
        UNION ALL SELECT 'dept_emp', count(*) FROM c_dept_emp
        UNION ALL SELECT 'dept_manager', count(*) FROM c_dept_manager
        UNION ALL SELECT 'employees', count(*) FROM c_employees
        UNION ALL SELECT 'salaries', count(*) FROM c_salaries
        UNION ALL SELECT 'titles', count(*) FROM c_titles)
SELECT table_name, row_count FROM t UNION ALL SELECT 'total', sum(row_count) FROM t""")

EDA_DEPARTMENTS_SQL = "SELECT dept_no, dept_name, (SELECT count(*) FROM departments) AS dept_count FROM departments"

EDA_SALARY_BY_YEAR_SQL = with_clean_tables("""
SELECT CAST(year(from_date) AS INT) AS year, count(*) AS count, avg(salary) AS mean, CAST(median(salary) AS DOUBLE) AS median,
       stddev_samp(salary) AS std, min(salary) AS min, max(salary) AS max
FROM c_salaries WHERE from_date BETWEEN DATE '1985-01-01' AND DATE '2002-12-31' GROUP BY 1""")

EDA_TITLE_DISTRIBUTION_SQL = with_clean_tables("SELECT title, count(*) AS row_count FROM c_titles GROUP BY title")

EDA_CURRENT_BY_TITLE_SQL = with_clean_tables("""
SELECT title, count(*) AS headcount, avg(salary) AS avg_salary, min(salary) AS min_salary, max(salary) AS max_salary
FROM c_current GROUP BY title""")

EDA_CURRENT_BY_GENDER_SQL = with_clean_tables("""
SELECT gender, count(*) AS headcount, avg(salary) AS avg_salary, CAST(median(salary) AS DOUBLE) AS median_salary
FROM c_current GROUP BY gender""")

EDA_CHANGE_BUCKETS_SQL = with_clean_tables("""
, ch AS (SELECT 'title' AS kind, emp_no, count(DISTINCT title) - 1 AS c FROM c_titles GROUP BY emp_no
         UNION ALL SELECT 'dept', emp_no, count(DISTINCT dept_no) - 1 FROM c_dept_emp GROUP BY emp_no),
b AS (SELECT kind, CASE WHEN c >= 3 THEN '3+' ELSE CAST(c AS VARCHAR) END AS bucket FROM ch),
g AS (SELECT k.kind, v.bucket FROM (VALUES ('title'), ('dept')) k(kind), (VALUES ('0'), ('1'), ('2'), ('3+')) v(bucket)),
n AS (SELECT kind, bucket, count(*) AS employees FROM b GROUP BY ALL),
tot AS (SELECT kind, count(*) AS total FROM b GROUP BY kind)
SELECT g.kind, g.bucket, coalesce(n.employees, 0) AS employees,
       CASE WHEN coalesce(tot.total, 0) > 0 THEN coalesce(n.employees, 0) * 100.0 / tot.total ELSE 0 END AS share
FROM g LEFT JOIN n USING (kind, bucket) LEFT JOIN tot USING (kind)""")

EDA_TENURE_AGE_BINS_SQL = with_clean_tables("""
, r AS (SELECT 2002 - year(e.hire_date) AS tenure FROM c_current c JOIN c_employees e USING (emp_no)),
b AS (SELECT * FROM (VALUES ('0-5年', 0, 5), ('5-10年', 5, 10), ('10-15年', 10, 15), ('15-20年', 15, 20),
                            ('20-25年', 20, 25), ('25-30年', 25, 30), ('30年+', 30, 50)) v(band, lo, hi))
SELECT b.band, count(r.tenure) AS employees FROM b LEFT JOIN r ON r.tenure >= b.lo AND r.tenure < b.hi GROUP BY b.band""")

EDA_DATA_QUALITY_SQL = """
SELECT 'employees' AS table_name, count(*) AS row_count, 6 AS column_count,
       count(*) * 6 - count(emp_no) - count(birth_date) - count(first_name) - count(last_name) - count(gender) - count(hire_date)
         AS null_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM employees)) AS duplicate_rows FROM employees
UNION ALL
SELECT 'salaries', count(*), 4, count(*) * 4 - count(emp_no) - count(salary) - count(from_date) - count(to_date),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM salaries)) FROM salaries
UNION ALL
SELECT 'titles', count(*), 4, count(*) * 4 - count(emp_no) - count(title) - count(from_date) - count(to_date),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM titles)) FROM titles
UNION ALL
SELECT 'dept_emp', count(*), 4, count(*) * 4 - count(emp_no) - count(dept_no) - count(from_date) - count(to_date),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dept_emp)) FROM dept_emp"""

EDA_SALARY_STATISTICS_SQL = with_clean_tables("""
, s AS (SELECT count(*) AS n, avg(salary) AS mean, median(salary) AS median, stddev_samp(salary) AS std,
               min(salary) AS mn, max(salary) AS mx, var_pop(salary) AS vp,
               quantile_cont(salary, 0.01) AS p1, quantile_cont(salary, 0.05) AS p5, quantile_cont(salary, 0.10) AS p10,
               quantile_cont(salary, 0.25) AS p25, quantile_cont(salary, 0.75) AS p75, quantile_cont(salary, 0.90) AS p90,
               quantile_cont(salary, 0.95) AS p95, quantile_cont(salary, 0.99) AS p99,
               skewness(salary) AS sk, kurtosis(salary) AS ku FROM c_salaries)
SELECT metric, value FROM (
  SELECT 'count' AS metric, CAST(n AS DOUBLE) AS value FROM s UNION ALL SELECT 'mean', mean FROM s
  UNION ALL SELECT 'median', median FROM s UNION ALL SELECT 'std', std FROM s
  UNION ALL SELECT 'min', mn FROM s UNION ALL SELECT 'max', mx FROM s
  UNION ALL SELECT 'p1', p1 FROM s UNION ALL SELECT 'p5', p5 FROM s UNION ALL SELECT 'p10', p10 FROM s
  UNION ALL SELECT 'p25', p25 FROM s UNION ALL SELECT 'p75', p75 FROM s UNION ALL SELECT 'p90', p90 FROM s
  UNION ALL SELECT 'p95', p95 FROM s UNION ALL SELECT 'p99', p99 FROM s
  UNION ALL SELECT 'skewness', CASE WHEN n >= 3 AND vp > 0 THEN sk END FROM s
  UNION ALL SELECT 'kurtosis', CASE WHEN n >= 4 AND vp > 0 THEN ku END FROM s)""")
