"""Correlation, regression, similarity, growth and forecasting over the workforce.

Variables of the correlation family, per current-employee row: salary; tenure and age
in calendar years up to the year of the data date; gender coded 1 for 'M', else 0.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrspan.functions.dates import DATA_AS_OF, exact_years
from hrspan.operators import stats as S
from hrspan.operators.clustering import materialize
from hrspan.operators.relational import MAX_BROADCAST_ROWS, attach_scalars
from hrspan.plans.clean import CleanTables, with_clean_tables

CORR_VARIABLES = ["salary", "tenure", "age", "gender"]

# Names of the three yearly trend models, by polynomial degree.
TREND_MODELS = {1: "线性回归", 2: "二次多项式", 3: "三次多项式"}


def correlation_inputs(current: DataFrame, as_of_year: int = DATA_AS_OF.year) -> DataFrame:
    """The four numeric variables of every current row."""
    y = F.lit(as_of_year)
    return current.select(
        F.col("salary").cast("double").alias("salary"),
        (y - F.year("hire_date")).cast("double").alias("tenure"),
        (y - F.year("birth_date")).cast("double").alias("age"),
        F.coalesce((F.col("gender") == "M").cast("double"), F.lit(0.0)).alias("gender"),
    )


def pearson_matrix(current: DataFrame) -> DataFrame:
    """Pearson matrix of salary, tenure, age and gender in long form (16 rows); the
    identity when a variable has zero variance or there are fewer than two rows."""
    x = correlation_inputs(current)
    m = S.correlation_matrix(S.correlation_stats(x, CORR_VARIABLES), CORR_VARIABLES)
    return S.matrix_long(current.sparkSession, m, CORR_VARIABLES)


def spearman_matrix(current: DataFrame) -> DataFrame:
    """Spearman matrix: Pearson correlation of average ranks (ties share the mean position).

    Equal rows have equal ranks, so rows are counted per distinct combination of values first;
    ranks and correlations then work on that table, weighted by its counts. The ranks of a variable are a table of its
    distinct values. It is stored, so that Spark sees how small it is and needn't spread all rows by their value."""
    counted = materialize(correlation_inputs(current).groupBy(*CORR_VARIABLES).agg(F.count(F.lit(1)).alias("_n")))
    cuts = S.rank_cuts(counted, CORR_VARIABLES)
    ranked = counted
    for c in CORR_VARIABLES:
        ranked = ranked.join(materialize(S.average_ranks(counted, c, f"r_{c}", cuts[c], "_n")), c)
    ranked = ranked.select("_n", *[F.col(f"r_{c}").alias(c) for c in CORR_VARIABLES])
    m = S.correlation_matrix(S.rank_correlation_stats(ranked, CORR_VARIABLES, "_n"), CORR_VARIABLES)
    return S.matrix_long(current.sparkSession, m, CORR_VARIABLES)


def partial_correlation_matrix(current: DataFrame) -> DataFrame:
    """Partial correlation of each pair controlling for the other two, from the inverse
    of the Pearson matrix; the identity when that matrix is degenerate or singular."""
    x = correlation_inputs(current)
    m = S.correlation_matrix(S.correlation_stats(x, CORR_VARIABLES), CORR_VARIABLES)
    return S.matrix_long(current.sparkSession, S.partial_correlation(m), CORR_VARIABLES)


def mutual_information_matrix(current: DataFrame, salary_bins: int = 10) -> DataFrame:
    """Binned plug-in mutual information (nats) between each pair of variables.

    Salary is cut into ``salary_bins`` quantile bins; tenure, age and gender are used as
    they are (integers). One joint count table over the four binned variables is built
    with a grouped count (its size is bounded by the bin counts, not by the rows); every
    pair's MI comes from that table. The diagonal is the binned entropy."""
    x = correlation_inputs(current)
    cuts = x.agg(F.percentile_approx("salary", [i / salary_bins for i in range(1, salary_bins)], 10000).alias("c")).first()
    cuts = sorted({float(c) for c in (cuts["c"] or [])})
    b = F.lit(0)
    for c in cuts:
        b = b + (F.col("salary") > F.lit(c)).cast("int")
    binned = x.select(b.cast("double").alias("salary"), "tenure", "age", "gender")
    joint = binned.groupBy(*CORR_VARIABLES).agg(F.count(F.lit(1)).alias("n"))
    # every ordered pair of variables as rows (x, y, vx, vy, n) of one small frame
    pairs = F.array(
        *[
            F.struct(F.lit(a).alias("x"), F.lit(c).alias("y"), F.col(a).alias("vx"), F.col(c).alias("vy"))
            for a in CORR_VARIABLES
            for c in CORR_VARIABLES
        ]
    )
    cells = (
        joint.select(F.explode(pairs).alias("p"), "n")
        .groupBy("p.x", "p.y", "p.vx", "p.vy")
        .agg(F.sum("n").alias("nab"))
    )
    pair = Window.partitionBy("x", "y")
    cells = (
        cells.withColumn("na", F.sum("nab").over(Window.partitionBy("x", "y", "vx")))
        .withColumn("nc", F.sum("nab").over(Window.partitionBy("x", "y", "vy")))
        .withColumn("total", F.sum("nab").over(pair))
    )
    term = F.col("nab") / F.col("total") * F.log(F.col("nab") * F.col("total") / (F.col("na") * F.col("nc")))
    return cells.groupBy("x", "y").agg(F.sum(term).alias("value"))


def tenure_salary_regression(current: DataFrame, as_of_year: int = DATA_AS_OF.year) -> DataFrame:
    """Least-squares line of current salary on tenure with its fit statistics."""
    x = current.select((F.lit(as_of_year) - F.year("hire_date")).alias("tenure"), "salary")
    return S.simple_regression(x, "tenure", "salary")


def regression_curves(regression: DataFrame, line_points: int = 50, band_points: int = 30, z: float = 1.96) -> DataFrame:
    """Fitted line on ``line_points`` even tenure steps and the ``z``-sigma confidence
    band on ``band_points`` steps (no band rows when se or sxx is 0)."""

    def grid(kind: str, k: int) -> DataFrame:
        g = regression.select(
            "n", "slope", "intercept", "x_mean", "x_min", "x_max", "sxx", "se",
            F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("i"),
        )
        x = F.col("x_min") + F.col("i") * (F.col("x_max") - F.col("x_min")) / F.lit(float(k - 1))
        return g.select(F.lit(kind).alias("kind"), F.col("i").cast("int").alias("i"), x.alias("x"),
                        "n", "slope", "intercept", "x_mean", "sxx", "se")

    line = grid("line", line_points)
    line = line.select("kind", "i", "x", (F.col("intercept") + F.col("slope") * F.col("x")).alias("y"),
                       F.lit(None).cast("double").alias("y_low"), F.lit(None).cast("double").alias("y_high"))
    band = grid("band", band_points).filter((F.col("se") > 0) & (F.col("sxx") > 0))
    y = F.col("intercept") + F.col("slope") * F.col("x")
    half = z * F.col("se") * F.sqrt(1.0 / F.col("n") + F.pow(F.col("x") - F.col("x_mean"), 2) / F.col("sxx"))
    band = band.select("kind", "i", "x", y.alias("y"), (y - half).alias("y_low"), (y + half).alias("y_high"))
    return line.unionByName(band).select("kind", "i", F.col("x").cast("double"), "y", "y_low", "y_high")


def department_similarity(current: DataFrame, as_of: _dt.date = DATA_AS_OF) -> DataFrame:
    """Cosine similarity and Euclidean distance between standardised department profiles
    (mean salary, tenure, age in exact years, headcount, salary spread), all ordered
    pairs. The profile table has one row per department, a dimension-sized frame whose
    size is checked before it is broadcast for the pairing."""
    d = F.lit(as_of)
    prof = current.groupBy("dept_name").agg(
        F.avg("salary").alias("f0"),
        F.avg(exact_years(F.col("hire_date"), d)).alias("f1"),
        F.avg(exact_years(F.col("birth_date"), d)).alias("f2"),
        F.count(F.lit(1)).cast("double").alias("f3"),
        F.stddev_samp("salary").alias("f4"),
    )
    feats = [f"f{i}" for i in range(5)]
    moments = prof.agg(*[F.avg(f).alias(f"m_{f}") for f in feats], *[F.stddev_pop(f).alias(f"s_{f}") for f in feats])
    z = attach_scalars(prof, moments).select(
        "dept_name",
        *[
            F.when(F.col(f"s_{f}") > 0, (F.col(f) - F.col(f"m_{f}")) / F.col(f"s_{f}")).otherwise(F.lit(0.0)).alias(f)
            for f in feats
        ],
    )
    n = z.count()
    other = z.select(F.col("dept_name").alias("dept_b"), *[F.col(f).alias(f"b_{f}") for f in feats])
    if n <= MAX_BROADCAST_ROWS:
        other = F.broadcast(other)
    pairs = z.withColumnRenamed("dept_name", "dept_a").join(other, F.lit(True))
    dot = sum((F.coalesce(F.col(f), F.lit(0.0)) * F.coalesce(F.col(f"b_{f}"), F.lit(0.0)) for f in feats), F.lit(0.0))
    na = F.sqrt(sum((F.pow(F.coalesce(F.col(f), F.lit(0.0)), 2) for f in feats), F.lit(0.0)))
    nb = F.sqrt(sum((F.pow(F.coalesce(F.col(f"b_{f}"), F.lit(0.0)), 2) for f in feats), F.lit(0.0)))
    dist = F.sqrt(sum((F.pow(F.coalesce(F.col(f), F.lit(0.0)) - F.coalesce(F.col(f"b_{f}"), F.lit(0.0)), 2) for f in feats), F.lit(0.0)))
    cos = F.when((na > 0) & (nb > 0), dot / (na * nb))
    return pairs.select("dept_a", "dept_b", cos.alias("cosine"), dist.alias("euclidean"))


# ----------------------------------------------------------------------------- growth


#: Years count from here in the sums below, which keeps them short.
_YEAR_ZERO = 1985


def growth_sums(ct: CleanTables, current: DataFrame, min_rows: int = 5) -> DataFrame:
    """Per employee with at least ``min_rows`` joined rows: what slope and fit are made of.

    Joined rows pair each clean salary row (salary > 0) with every employees row and every current
    row of its emp_no. They are never built: each side is summed up per employee before the join
    (combined before the shuffle, so an employee with very many rows costs no more than others), and
    sums over all pairs follow from the sums of both sides. All sums are of integers, thus exact."""
    whole = lambda c: c.cast("decimal(19,0)")
    year, pay = F.year("from_date") - _YEAR_ZERO, F.col("salary")
    pays = ct.salaries.where("salary > 0").groupBy("emp_no").agg(
        F.count(F.lit(1)).alias("n"), F.sum(year).alias("t"), F.sum(year * year).alias("tt"),
        F.sum(pay).alias("s"), F.sum(year * pay).alias("ts"), F.sum(whole(pay) * whole(pay)).alias("ss"),
    )
    hired = F.year("hire_date") - _YEAR_ZERO
    hires = ct.employees.groupBy("emp_no").agg(
        F.count(F.lit(1)).alias("m"), F.sum(hired).alias("h"), F.sum(hired * hired).alias("hh"))
    posts = current.groupBy("emp_no").agg(F.count(F.lit(1)).alias("k"))
    return pays.join(hires, "emp_no").join(posts, "emp_no").where(F.col("n") * F.col("m") * F.col("k") >= min_rows)


def employee_salary_growth(ct: CleanTables, current: DataFrame, min_rows: int = 5) -> DataFrame:
    """Per (emp_no, dept_name, title) of qualifying employees: least-squares slope of
    salary on years since hire and its R^2 (constant years dropped, R^2 of constant pay is 1).

    Every post of an employee sees the same points, so both are computed once per employee. Years
    since hire spread as start years and hire years do together."""

    def spread(n: str, ab: str, a: str, b: str):
        """n^2 times the covariance."""
        n, ab, a, b = (F.col(c).cast("decimal(19,0)") if c != "ss" else F.col(c) for c in (n, ab, a, b))
        return (n * ab - a * b).cast("double")

    years = spread("n", "tt", "t", "t") + spread("m", "hh", "h", "h") * F.pow(F.col("n") / F.col("m"), F.lit(2))
    line = growth_sums(ct, current, min_rows).select(
        "emp_no", years.alias("_x"), spread("n", "ts", "t", "s").alias("_xy"), spread("n", "ss", "s", "s").alias("_y"))
    line = line.where("_x > 0").select(
        "emp_no", F.try_divide("_xy", "_x").alias("growth"),
        F.when(F.col("_y") > 0, F.try_divide("_xy", "_x") * F.try_divide("_xy", "_y")).otherwise(1.0).alias("r2"))
    return current.select("emp_no", "dept_name", "title").distinct().join(line, "emp_no")


def growth_by(growth: DataFrame, key: str) -> DataFrame:
    """Mean and median growth slope and count per ``key``."""
    growth = materialize(growth.select(key, "growth"))  # read several times
    means = growth.groupBy(key).agg(F.avg("growth").alias("mean_growth"), F.count(F.lit(1)).alias("n"))
    medians = S.grouped_median(growth, key, "growth", "median_growth")
    return means.join(medians, key).select(key, "mean_growth", "median_growth", "n")


def growth_curves(ct: CleanTables, current: DataFrame, n: int = 50, min_rows: int = 5) -> DataFrame:
    """Joined rows of the first ``n`` qualifying employees in MD5 order of emp_no."""
    sample = growth_sums(ct, current, min_rows).select("emp_no")
    sample = F.broadcast(sample.orderBy(F.md5(F.col("emp_no").cast("string")), "emp_no").limit(n))
    pays = ct.salaries.where("salary > 0").join(sample, "emp_no")
    people = ct.employees.select("emp_no", "hire_date").join(sample, "emp_no")
    posts = current.select("emp_no", F.col("dept_name").alias("dept"), "title").join(sample, "emp_no")
    x = (F.year("from_date") - F.year("hire_date")).cast("int")
    return pays.join(people, "emp_no").join(posts, "emp_no").select(
        "emp_no", "dept", "title", x.alias("x"), F.col("salary").alias("y"))

def adjusted_gender_pay_gap(current: DataFrame, as_of_year: int = DATA_AS_OF.year) -> DataFrame:
    """How much more men earn than women, in percent: raw, and at equal department, title, tenure and
    age (with its standard error).

    The gap comes from a least-squares fit of log pay. Its sums are taken per department and title, so
    what reaches the driver has one row for each such pair, however many employees there are. Null
    where undefined: a gender is absent, or department, title, tenure and age determine it."""
    male = (F.col("gender") == "M").cast("double")
    x = current.where("gender IN ('M', 'F')").select(
        "dept_name", "title", male.alias("male"), F.log("salary").alias("y"),
        (F.lit(as_of_year) - F.year("hire_date")).cast("double").alias("tenure"),
        (F.lit(as_of_year) - F.year("birth_date")).cast("double").alias("age"))
    head = x.agg(F.avg("tenure"), F.avg("age"), F.avg("y"),
                 F.avg(F.when(F.col("male") == 1, F.col("y"))) - F.avg(F.when(F.col("male") == 0, F.col("y")))).first()
    schema = "n bigint, raw_gap_pct double, adjusted_gap_pct double, std_error double"
    if head[0] is None:
        return current.sparkSession.createDataFrame([(0, None, None, None)], schema)
    one, own = F.lit(1.0), F.col("male")
    values = [one, F.col("tenure") - head[0], F.col("age") - head[1], own, F.col("y") - head[2]]
    pairs = [(i, j) for i in range(5) for j in range(i, 5)]
    cells = x.groupBy("dept_name", "title").agg(*[F.sum(values[i] * values[j]).alias(f"s{i}{j}") for i, j in pairs]).collect()

    # Products of all columns: constant, tenure, age, departments, titles; then male and log pay.
    place = {k: i for i, k in enumerate(
        [("dept", d) for d in sorted({c["dept_name"] for c in cells}, key=str)]
        + [("title", t) for t in sorted({c["title"] for c in cells}, key=str)], start=3)}
    size = 3 + len(place)
    products = np.zeros((size + 2, size + 2))
    numeric = [0, 1, 2, size, size + 1]
    for c in cells:
        cell = np.zeros((5, 5))
        for i, j in pairs:
            cell[i, j] = cell[j, i] = c[f"s{i}{j}"]
        products[np.ix_(numeric, numeric)] += cell
        groups = [place["dept", c["dept_name"]], place["title", c["title"]]]
        for g in groups:
            products[g, numeric] += cell[0]
            products[numeric, g] += cell[0]
        products[np.ix_(groups, groups)] += cell[0, 0]
    n = int(round(products[0, 0]))
    left, rank = S.partial_out(products, size)
    gap = error = None
    if left[0, 0] > 1e-9 * n:
        b = left[0, 1] / left[0, 0]
        gap = float(np.expm1(b) * 100)
        if n > rank + 1:
            error = float(np.sqrt(max(left[1, 1] - b * left[0, 1], 0.0) / (n - rank - 1) / left[0, 0]))
    raw = None if head[3] is None else float(np.expm1(head[3]) * 100)
    return current.sparkSession.createDataFrame([(n, raw, gap, error)], schema)


# ----------------------------------------------------------------------------- forecasting


def yearly_mean_salary(ct: CleanTables, first_year: int = 1985, last_year: int = 2002) -> DataFrame:
    """Mean clean salary per year of from_date (one row per year present)."""
    s = ct.salaries.filter(
        (F.col("from_date") >= F.lit(_dt.date(first_year, 1, 1))) & (F.col("from_date") <= F.lit(_dt.date(last_year, 12, 31)))
    )
    return s.groupBy(F.year("from_date").cast("int").alias("year")).agg(F.avg("salary").alias("actual"))


def salary_trend_forecast(ct: CleanTables, train_last: int = 1996, degrees=(1, 2, 3)) -> DataFrame:
    """Linear, quadratic and cubic least-squares trends of yearly mean salary fitted on
    years up to ``train_last``, predicted for every year; residuals on test years.

    The yearly means are at most eighteen rows, taken in one pass over the salaries; the fits use
    years centred on the training mean (well conditioned)."""
    yearly = sorted(tuple(r) for r in yearly_mean_salary(ct).collect())
    train = [(y, v) for y, v in yearly if y <= train_last]
    center = sum(y for y, _ in train) / max(len(train), 1)
    rows = []
    for deg in degrees:
        powers = lambda years: np.array([[(y - center) ** k for k in range(deg + 1)] for y in years]).reshape(-1, deg + 1)
        coef = np.linalg.lstsq(powers([y for y, _ in train]), np.array([v for _, v in train]), rcond=None)[0]
        for (year, actual), fit in zip(yearly, powers([y for y, _ in yearly]) @ coef):
            residual = actual - float(fit) if year > train_last else None
            rows.append((TREND_MODELS.get(deg, f"degree {deg}"), deg, year, actual, float(fit), residual))
    schema = "model string, degree int, year int, actual double, prediction double, residual double"
    return ct.salaries.sparkSession.createDataFrame(rows, schema)


def forecast_model_metrics(forecast: DataFrame, test_first: int = 1997) -> DataFrame:
    """Per model on test years: MAE, RMSE, MAPE, R^2 (0 when the test variance is 0) and
    the best model (smallest rounded RMSE, ties to the lower degree)."""
    t = forecast.filter(F.col("year") >= test_first).withColumn("r", F.col("actual") - F.col("prediction"))
    g = t.groupBy("model", "degree").agg(
        F.avg(F.abs("r")).alias("mae"),
        F.sqrt(F.avg(F.col("r") * F.col("r"))).alias("rmse"),
        (F.avg(F.abs(F.try_divide(F.col("r"), F.col("actual")))) * 100.0).alias("mape"),
        F.sum(F.col("r") * F.col("r")).alias("_sse"),
        (F.var_pop("actual") * F.count(F.lit(1))).alias("_sst"),
    )
    g = g.withColumn("r2", F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).otherwise(F.lit(0.0)))
    w = Window.orderBy(F.bround("rmse", 0), "degree")
    # one row per model: the window runs over the three model rows only
    g = g.withColumn("best", F.row_number().over(w) == 1)
    return g.select("model", "degree", "mae", "rmse", "mape", "r2", "best")


def dept_forecast(yearly_by_dept: DataFrame, train_last: int = 1996, min_train: int = 3) -> DataFrame:
    """Per department with at least ``min_train`` training years: linear trend of yearly
    mean salary fitted on years up to ``train_last`` (grouped ``regr_*`` aggregates),
    predicted for every year of the department."""
    y = yearly_by_dept.select("dept_name", "year", F.col("avg_salary").alias("actual"))
    tr = F.col("year") <= train_last
    fit = y.groupBy("dept_name").agg(
        F.sum(tr.cast("int")).alias("_ntrain"),
        F.regr_slope(F.when(tr, F.col("actual")), F.when(tr, F.col("year").cast("double"))).alias("slope"),
        F.regr_intercept(F.when(tr, F.col("actual")), F.when(tr, F.col("year").cast("double"))).alias("intercept"),
    ).filter(F.col("_ntrain") >= min_train)
    j = y.join(fit, "dept_name")
    return j.select(
        "dept_name", "year", "actual", (F.col("intercept") + F.col("slope") * F.col("year")).alias("prediction"), "slope"
    )


def dept_forecast_metrics(forecast: DataFrame, test_first: int = 1997) -> DataFrame:
    """Per kept department: slope, number of test years, MAE, RMSE (0 without test
    years) and MAPE over test years with a non-zero actual (0 when none)."""
    te = F.col("year") >= test_first
    r = F.col("actual") - F.col("prediction")
    g = forecast.groupBy("dept_name").agg(
        F.first("slope").alias("slope"),
        F.sum(te.cast("long")).alias("n_test"),
        F.avg(F.when(te, F.abs(r))).alias("mae"),
        F.sqrt(F.avg(F.when(te, r * r))).alias("rmse"),
        F.avg(F.when(te & (F.col("actual") != 0), F.abs(r) / F.col("actual"))).alias("mape"),
    )
    return g.select(
        "dept_name",
        "slope",
        F.col("n_test").cast("bigint"),
        F.coalesce("mae", F.lit(0.0)).alias("mae"),
        F.coalesce("rmse", F.lit(0.0)).alias("rmse"),
        (F.coalesce("mape", F.lit(0.0)) * 100.0).alias("mape"),
    )



# --------------------------------------------------------------------------- reference SQL
# DuckDB statements of the same results over views named like the raw tables.

_GROWTH_CTE = """
, gr AS (SELECT s.emp_no, c.dept_name, c.title, CAST(year(s.from_date) - year(e.hire_date) AS INT) AS x, s.salary
         FROM c_salaries s JOIN c_employees e USING (emp_no) JOIN c_current c USING (emp_no) WHERE s.salary > 0),
q AS (SELECT emp_no FROM gr GROUP BY emp_no HAVING count(*) >= 5),
eg AS (SELECT emp_no, dept_name, title, regr_slope(salary, x) AS growth, regr_r2(salary, x) AS r2
       FROM gr WHERE emp_no IN (SELECT emp_no FROM q) GROUP BY emp_no, dept_name, title),
egk AS (SELECT * FROM eg WHERE growth IS NOT NULL AND r2 IS NOT NULL AND NOT isnan(growth) AND NOT isnan(r2))
"""

EMPLOYEE_SALARY_GROWTH_SQL = with_clean_tables(_GROWTH_CTE + "SELECT * FROM egk")
SALARY_GROWTH_BY_DEPT_SQL = with_clean_tables(
    _GROWTH_CTE + "SELECT dept_name, avg(growth) AS mean_growth, median(growth) AS median_growth, count(*) AS n FROM egk GROUP BY 1"
)
SALARY_GROWTH_BY_TITLE_SQL = with_clean_tables(
    _GROWTH_CTE + "SELECT title, avg(growth) AS mean_growth, median(growth) AS median_growth, count(*) AS n FROM egk GROUP BY 1"
)
GROWTH_CURVES_SQL = with_clean_tables(
    _GROWTH_CTE
    + """, smp AS (SELECT emp_no FROM q ORDER BY md5(CAST(emp_no AS VARCHAR)), emp_no LIMIT 50)
SELECT emp_no, dept_name AS dept, title, x, salary AS y FROM gr WHERE emp_no IN (SELECT emp_no FROM smp)"""
)

_DEPT_FORECAST_CTE = """
, ysd AS ({yearly}),
fit AS (SELECT dept_name,
               regr_slope(avg_salary, year) FILTER (WHERE year <= 1996) AS slope,
               regr_intercept(avg_salary, year) FILTER (WHERE year <= 1996) AS icpt,
               count(*) FILTER (WHERE year <= 1996) AS ntr
        FROM ysd GROUP BY dept_name),
fc AS (SELECT y.dept_name, y.year, y.avg_salary AS actual, icpt + slope * y.year AS prediction, slope
       FROM ysd y JOIN fit USING (dept_name) WHERE ntr >= 3)
"""


def _dept_forecast_cte() -> str:
    from hrspan.plans.views import YEARLY_SALARY_BY_DEPT_SELECT

    return _DEPT_FORECAST_CTE.format(yearly=YEARLY_SALARY_BY_DEPT_SELECT)


DEPT_FORECAST_SQL = with_clean_tables(_dept_forecast_cte() + "SELECT dept_name, year, actual, prediction FROM fc")
DEPT_FORECAST_METRICS_SQL = with_clean_tables(
    _dept_forecast_cte()
    + """SELECT dept_name, any_value(slope) AS slope, count(*) FILTER (WHERE year >= 1997) AS n_test,
       coalesce(avg(abs(actual - prediction)) FILTER (WHERE year >= 1997), 0) AS mae,
       coalesce(sqrt(avg((actual - prediction) ^ 2) FILTER (WHERE year >= 1997)), 0) AS rmse,
       coalesce(avg(abs(actual - prediction) / actual) FILTER (WHERE year >= 1997 AND actual <> 0), 0) * 100 AS mape
FROM fc GROUP BY dept_name"""
)

TENURE_SALARY_REGRESSION_SQL = with_clean_tables("""
, r AS (SELECT CAST(2002 - year(hire_date) AS DOUBLE) AS x, CAST(salary AS DOUBLE) AS y FROM c_current),
s AS (SELECT count(*) AS n, avg(x) AS xm, avg(y) AS ym, min(x) AS xmin, max(x) AS xmax, var_pop(x) * count(*) AS sxx,
             var_pop(y) * count(*) AS syy, covar_pop(x, y) * count(*) AS sxy FROM r),
f AS (SELECT *, CASE WHEN sxx > 0 THEN sxy / sxx ELSE 0 END AS b,
             greatest(0, syy - CASE WHEN sxx > 0 THEN sxy * sxy / sxx ELSE 0 END) AS sse FROM s)
SELECT n, b AS slope, ym - b * xm AS intercept,
       CASE WHEN sse = 0 AND syy = 0 THEN 1.0 WHEN syy = 0 THEN 0.0 ELSE 1 - sse / syy END AS r_squared,
       xm AS x_mean, CAST(xmin AS INT) AS x_min, CAST(xmax AS INT) AS x_max, coalesce(sxx, 0) AS sxx,
       CASE WHEN n > 2 THEN sqrt(sse / (n - 2)) ELSE 0 END AS se
FROM f""")
