"""Statistics, forecasting and segmentation against direct numpy / pandas computations
on the collected sample (the sample is small; the library never collects rows)."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from hrspan import jobs
from hrspan.plans.analytics import adjusted_gender_pay_gap


@pytest.fixture(scope="module")
def cur(spark, sf001):
    pdf = jobs.current_employees(spark, sf001).toPandas()
    pdf["tenure"] = 2002 - pd.to_datetime(pdf["hire_date"]).dt.year
    pdf["age"] = 2002 - pd.to_datetime(pdf["birth_date"]).dt.year
    pdf["g"] = (pdf["gender"] == "M").astype(float)
    return pdf


VARS = ["salary", "tenure", "age", "g"]
NAMES = ["salary", "tenure", "age", "gender"]


def _matrix(df):
    m = {(r.x, r.y): r.value for r in df.collect()}
    return np.array([[m[(a, b)] for b in NAMES] for a in NAMES])


def test_pearson(spark, sf001, cur):
    exp = cur[VARS].astype(float).corr().to_numpy()
    assert np.allclose(_matrix(jobs.pearson_matrix(spark, sf001)), exp, atol=1e-9)


def test_spearman(spark, sf001, cur):
    exp = cur[VARS].astype(float).rank(method="average").corr().to_numpy()
    assert np.allclose(_matrix(jobs.spearman_matrix(spark, sf001)), exp, atol=1e-9)


def test_partial_correlation_equals_residual_method(spark, sf001, cur):
    x = cur[VARS].astype(float).to_numpy()
    k = x.shape[1]
    exp = np.eye(k)
    for i in range(k):
        for j in range(k):
            if i == j:
                continue
            others = [c for c in range(k) if c not in (i, j)]
            a = np.column_stack([np.ones(len(x)), x[:, others]])
            ri = x[:, i] - a @ np.linalg.lstsq(a, x[:, i], rcond=None)[0]
            rj = x[:, j] - a @ np.linalg.lstsq(a, x[:, j], rcond=None)[0]
            exp[i, j] = np.corrcoef(ri, rj)[0, 1]
    assert np.allclose(_matrix(jobs.partial_correlation_matrix(spark, sf001)), exp, atol=1e-8)


def test_regression_and_curves(spark, sf001, cur):
    r = jobs.tenure_salary_regression(spark, sf001).first()
    x, y = cur["tenure"].to_numpy(float), cur["salary"].to_numpy(float)
    slope, intercept = np.polyfit(x, y, 1)
    assert r.n == len(x) and r.slope == pytest.approx(slope) and r.intercept == pytest.approx(intercept)
    sse = ((y - (intercept + slope * x)) ** 2).sum()
    assert r.se == pytest.approx(np.sqrt(sse / (len(x) - 2)))
    assert r.r_squared == pytest.approx(1 - sse / ((y - y.mean()) ** 2).sum())
    curves = jobs.regression_curves(spark, sf001).toPandas()
    assert (curves["kind"] == "line").sum() == 50 and (curves["kind"] == "band").sum() == 30


def test_mutual_information_bounds(spark, sf001):
    m = _matrix(jobs.mutual_information_matrix(spark, sf001))
    assert np.allclose(m, m.T, atol=1e-9)
    assert (m >= -1e-12).all()
    for i in range(4):
        assert (m[i] <= m[i, i] + 1e-9).all()


def test_mutual_information_by_counting(spark, sf001, cur):
    cuts = np.unique(cur["salary"].quantile([i / 10 for i in range(1, 10)], interpolation="lower"))
    x = cur.assign(salary=np.searchsorted(cuts, cur["salary"], side="left"))
    got = _matrix(jobs.mutual_information_matrix(spark, sf001))
    for i, a in enumerate(VARS):
        for j, b in enumerate(VARS):
            p = pd.crosstab(x[a], x[b]).to_numpy() / len(x)
            terms = p * np.log(np.where(p > 0, p, 1) / np.outer(p.sum(axis=1), p.sum(axis=0)), where=p > 0, out=np.zeros(p.shape))
            assert got[i, j] == pytest.approx(terms.sum(), abs=2e-3)


def test_trend_forecast_is_least_squares(spark, sf001):
    f = jobs.salary_trend_forecast(spark, sf001).toPandas()
    for deg in (1, 2, 3):
        part = f[f["degree"] == deg].sort_values("year")
        train = part[part["year"] <= 1996]
        c = np.polyfit(train["year"] - train["year"].mean(), train["actual"], deg)
        pred = np.polyval(c, part["year"] - train["year"].mean())
        assert np.allclose(part["prediction"], pred, rtol=1e-9)
    m = jobs.forecast_model_metrics(spark, sf001).toPandas()
    assert m["best"].sum() == 1


def test_trend_metrics(spark, sf001):
    f = jobs.salary_trend_forecast(spark, sf001).toPandas()
    test = f[f["year"] >= 1997]
    assert (test["residual"] == test["actual"] - test["prediction"]).all() and f[f["year"] < 1997]["residual"].isna().all()
    got = {r.degree: r for r in jobs.forecast_model_metrics(spark, sf001).collect()}
    rounded = {}
    for degree, part in test.groupby("degree"):
        r, rmse = part["residual"], np.sqrt((part["residual"] ** 2).mean())
        assert got[degree].mae == pytest.approx(r.abs().mean()) and got[degree].rmse == pytest.approx(rmse)
        assert got[degree].mape == pytest.approx((r / part["actual"]).abs().mean() * 100)
        rounded[degree] = round(rmse)
    assert [d for d, r in got.items() if r.best] == [min(rounded, key=lambda d: (rounded[d], d))]


def test_gender_pay_gap_is_the_full_regression(spark, sf001, cur):
    x = cur[cur["gender"].isin(["M", "F"])]
    y = np.log(x["salary"].to_numpy(float))
    dummies = pd.get_dummies(x[["dept_name", "title"]]).to_numpy(float)
    a = np.column_stack([x["g"], np.ones(len(x)), x["tenure"], x["age"], dummies])
    coef, _, rank, _ = np.linalg.lstsq(a, y, rcond=None)
    variance = ((y - a @ coef) ** 2).sum() / (len(x) - rank) * np.linalg.pinv(a.T @ a, rcond=1e-12)[0, 0]
    raw = y[x["g"] == 1].mean() - y[x["g"] == 0].mean()
    got = jobs.adjusted_gender_pay_gap(spark, sf001).first()
    assert got.n == len(x) and got.raw_gap_pct == pytest.approx(np.expm1(raw) * 100)
    assert got.adjusted_gap_pct == pytest.approx(np.expm1(coef[0]) * 100) and got.std_error == pytest.approx(np.sqrt(variance))


def test_gender_pay_gap_where_undefined(spark):
    import datetime as dt

    schema = "dept_name string, title string, gender string, salary long, hire_date date, birth_date date"
    row = lambda dept, gender, pay: (dept, "t", gender, pay, dt.date(1990, 1, 1), dt.date(1960, 1, 1))
    gap = lambda *rows: tuple(adjusted_gender_pay_gap(spark.createDataFrame(rows, schema)).first())
    assert gap(row("a", "U", 5)) == (0, None, None, None)
    assert gap(row("a", "M", 5), row("a", "M", 6)) == (2, None, None, None)
    assert gap(row("a", "M", 20), row("b", "F", 10)) == (2, pytest.approx(100), None, None)  # the department tells
    assert gap(row("a", "M", 20), row("a", "F", 10)) == (2, pytest.approx(100), pytest.approx(100), None)


def test_department_similarity(spark, sf001, cur):
    days = lambda c: (pd.Timestamp("2002-08-01") - pd.to_datetime(cur[c])).dt.days / 365.25
    by = cur.assign(t=days("hire_date"), a=days("birth_date")).groupby("dept_name")
    f = np.column_stack([by["salary"].mean(), by["t"].mean(), by["a"].mean(), by.size(), by["salary"].std()])
    z = (f - f.mean(axis=0)) / f.std(axis=0)
    names = sorted(by.groups)
    got = {(r.dept_a, r.dept_b): (r.cosine, r.euclidean) for r in jobs.department_similarity(spark, sf001).collect()}
    assert len(got) == len(names) ** 2
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            cosine = z[i] @ z[j] / np.linalg.norm(z[i]) / np.linalg.norm(z[j])
            assert got[a, b] == (pytest.approx(cosine), pytest.approx(np.linalg.norm(z[i] - z[j]), abs=1e-9))


def test_dept_forecast(spark, sf001):
    f = jobs.dept_forecast(spark, sf001).toPandas()
    for dept, part in f.groupby("dept_name"):
        train = part[part["year"] <= 1996]
        assert len(train) >= 3
        s, i = np.polyfit(train["year"], train["actual"], 1)
        assert np.allclose(part["prediction"], i + s * part["year"], rtol=1e-7)
