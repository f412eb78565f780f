"""Jobs that write tables: export ingestion, batch import, cleaning; and the histories they give,
against brute force over the sample tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from pathlib import Path

import pytest

from hrspan import jobs
from hrspan.operators.relational import compare_rows
from hrspan.plans.clean import history_audit
from hrspan.sources import storage, versions
from hrspan.sources.catalog import Tables
from hrspan.sources.export_text import TABLE_FIELDS

D = dt.date
DAY = dt.timedelta(days=1)

# Made up for the test: a small export in which employee 1 gets a later correction of one salary.
EXPORT = [
    ("b/departments.sql", 1, "INSERT INTO `departments` VALUES ('d1','Ops');"),
    ("b/employees.sql", 1, "(1,'1960-01-01','ann','LEE','f','1990-01-01'),"),
    ("b/employees.sql", 2, "(2,'1960-01-01','Bo','Li"),
    ("b/dept_emp.sql", 1, "(1,'d1','1990-01-01','9999-01-01');"),
    ("b/dept_emp.sql", 2, "(7,'d1','1990-01-01','9999-01-01');"),
    ("b/titles.sql", 1, "(1,'Clerk','1990-01-01','9999-01-01');"),
    ("b/salaries_1.sql", 1, "(1,100,'1990-01-01','1991-01-01'),"),
    ("b/salaries_1.sql", 2, "(1,110,'1991-01-01','9999-01-01'),"),
    ("b/salaries_3.sql", 1, "(1,150,'1990-01-01','1991-01-01');"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(EXPORT, "source_file string, line_no long, line string")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stopped_write_starts_anew_beside_what_is_there(spark, scratch):
    numbers = lambda: spark.range(3)
    (Path(scratch) / "table").mkdir()
    (Path(scratch) / "table" / "part-0.parquet").write_text("stopped half way")
    for _ in range(2):
        assert rows(storage.kept(spark, f"{scratch}/table", numbers)) == [(0,), (1,), (2,)]
    assert sorted(p.name for p in Path(scratch).iterdir()) == ["table", "table.1"]
    assert (Path(scratch) / "table" / "part-0.parquet").read_text() == "stopped half way"


def test_salary_history_merge(spark, sf0001):
    upserts = {(r.emp_no, r.from_date): tuple(r)[:4] for r in jobs.export_salaries_upsert(spark, sf0001).collect()}
    stored = {tuple(r) for r in Tables(spark, sf0001).salaries.collect()}
    expected = [r for r in stored if (r[0], r[2]) not in upserts] + list(upserts.values())
    got = [tuple(r) for r in jobs.salary_history_merge(spark, sf0001).collect()]
    assert len(got) == len(expected) and set(got) == set(expected)


def test_cleaning_run_and_tables_in_several_files(spark, sf0001, tmp_path):
    for name in TABLE_FIELDS:
        table = getattr(Tables(spark, sf0001), name)
        if name == "salaries":
            table.where("emp_no % 2 = 0").write.parquet(str(tmp_path / "salaries_1.parquet"))
            table.where("emp_no % 2 = 1 OR emp_no IS NULL").write.parquet(str(tmp_path / "salaries_2.parquet"))
        else:
            table.write.parquet(str(tmp_path / f"{name}.parquet"))
    got = rows(jobs.cleaning_pipeline_run(spark, sf0001))
    assert [r[0] for r in got] == sorted(TABLE_FIELDS)
    assert got == rows(jobs.cleaning_pipeline_run(spark, str(tmp_path)))
    report = {(r.table_name, r.metric): r.value for r in jobs.quality_report(spark, sf0001).collect()}
    assert all((report[t, "rows_in"], report[t, "rows_out"]) == (a, b) for t, a, b in got)


def periods(table):
    found = defaultdict(list)
    for r in table.collect():
        if r.from_date <= r.to_date:
            found[r.emp_no].append((r.from_date, r.to_date, r[1] if isinstance(r[1], (int, str)) else None))
    return found


def test_history_audit(spark, sf0001):
    clean = jobs._ct(spark, sf0001)
    people = {r.emp_no for r in clean.employees.collect()}
    got = {r.table_name: tuple(r)[1:] for r in history_audit(clean).collect()}
    for name in ("dept_emp", "salaries", "titles"):
        table, by = getattr(clean, name), periods(getattr(clean, name))
        total, gaps = table.count(), []
        for spans in by.values():
            spans.sort()
            between = [(b[0] - a[1]).days - 1 for a, b in zip(spans, spans[1:])]
            assert min(between, default=0) >= 0  # no shared day
            gaps.append(sum(between))
        inverted = total - sum(map(len, by.values()))
        assert got[name] == (total, inverted, sum(gaps), sum(g > 0 for g in gaps), len(people - set(by)))


def test_employee_timeline(spark, sf0001):
    clean = jobs._ct(spark, sf0001)
    parts = [periods(t) for t in (clean.salaries.select("emp_no", "salary", "from_date", "to_date"),
                                  clean.titles.select("emp_no", "title", "from_date", "to_date"),
                                  clean.dept_emp.select("emp_no", "dept_no", "from_date", "to_date"))]
    expected = []
    for emp in set().union(*parts):
        own = [p.get(emp, []) for p in parts]
        bounds = sorted({d for spans in own for a, b, _ in spans for d in (a, b + DAY)})
        for start, end in zip(bounds, bounds[1:]):
            valid = [[v for a, b, v in spans if a <= start and b >= end - DAY] for spans in own]
            if any(valid):
                expected += [(emp, start, end - DAY, s, t, d) for s in valid[0] or [None] for t in valid[1] or [None]
                             for d in valid[2] or [None]]
    got = [tuple(r) for r in jobs.employee_timeline(spark, sf0001).collect()]
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_timeline_deals_out_records_not_days(spark, sf0001):
    """Each record is two days of a timeline; only the record itself is sent to the task of its employee."""
    plan = jobs.employee_timeline(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")


def test_imported_employees_enter_every_analysis(spark, sf0001, tmp_path):
    for name in (*TABLE_FIELDS, "export_lines"):
        getattr(Tables(spark, sf0001), name).write.parquet(str(tmp_path / f"{name}.parquet"))
    folder = str(tmp_path)
    assert jobs.current_folder(spark, folder) == folder
    staff = jobs.kpi_summary(spark, folder).first()[0]
    counts = rows(jobs.export_batch_import_run(spark, folder))
    imported = jobs.current_folder(spark, folder)
    assert imported != folder and jobs.kpi_summary(spark, imported).first()[0] > staff == jobs.kpi_summary(spark, folder).first()[0]
    # The same export again, into the folder and into the new version, changes nothing.
    assert rows(jobs.export_batch_import_run(spark, folder)) == counts and jobs.current_folder(spark, folder) == imported
    Tables(spark, sf0001).export_lines.write.parquet(f"{imported}/export_lines.parquet")
    again = {r.table_name: r for r in jobs.export_batch_import_run(spark, imported).collect()}
    assert all(again[t].stored_rows == again[t].combined_rows == combined for t, _, combined, _ in counts)
    impact = {r.dept_name: r for r in jobs.import_impact_by_dept(spark, folder).collect()}
    total = impact.pop(None)
    assert (total.headcount_before, total.headcount_after) == tuple(jobs.current_employees(spark, f).count() for f in (folder, imported))
    assert total.headcount_after == sum(r.headcount_after for r in impact.values())
    # A merge of salaries alone is a version too.
    merged, current = jobs.salary_history_merge(spark, folder), Tables(spark, jobs.current_folder(spark, folder)).salaries
    assert merged.exceptAll(current).isEmpty() and merged.count() == current.count()


def test_versions_compare(spark, sf0001):
    """Against sets of rows; an import only adds rows and replaces pay."""
    now = Tables(spark, jobs._imported(spark, sf0001))
    found = {r.table_name: r for r in jobs.versions_compare(spark, sf0001).collect()}
    assert set(found) == set(TABLE_FIELDS)
    for table, r in found.items():
        columns = TABLE_FIELDS[table]
        old, new = (set(map(tuple, getattr(t, table).select(*columns).collect())) for t in (Tables(spark, sf0001), now))
        assert (r.rows_before, r.rows_after) == (len(old), len(new))
        assert (r.added + r.changed, r.removed + r.changed) == (len(new - old), len(old - new))
    assert found["salaries"].added > 0 and found["titles"].removed == found["titles"].changed == 0


def test_compare_rows(spark):
    table = lambda *rows: spark.createDataFrame(rows, "k long, v string")
    count = lambda a, b: tuple(compare_rows(a, b, ["k"]).first())
    old = table((1, "a"), (1, "a"), (2, "b"), (3, None), (None, "n"), (5, "x"), (5, "y"))
    assert count(old, old) == (6, 6, 0, 0, 0)
    assert count(old, table((1, "a"), (2, "c"), (3, "d"), (None, "n"), (4, "e"), (5, "z"))) == (6, 6, 1, 1, 3)
    # Rows are dealt out once, by their keys.
    assert compare_rows(old, old, ["k"])._jdf.queryExecution().executedPlan().toString().count("hashpartitioning") == 1
    assert count(old, old.limit(0)) == (6, 0, 0, 6, 0) and count(old.limit(0), old.limit(0)) == (0, 0, 0, 0, 0)


def test_stopped_version_is_not_listed(spark, scratch):
    def stopped(path):
        spark.range(3).write.parquet(f"{path}/tables/t.parquet")
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        versions.version_from(spark, scratch, "a", stopped)
    assert versions.versions(spark, scratch) == []
    made = [versions.version_from(spark, scratch, source, lambda path: f"{path}/x") for source in ("a", "b", "a")]
    assert made[0] == made[2] != made[1] and versions.versions(spark, scratch) == [("a", made[0]), ("b", made[1])]
