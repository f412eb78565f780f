"""Streaming jobs: rows split over several files arriving in two runs (a stop and a
restart in between) must end with the same table as the batch computation."""

from __future__ import annotations

import duckdb

from hrspan.operators.intervals import large_entities
from hrspan.sources.catalog import read_table
from hrspan.streaming import histories
from hrspan.streaming import jobs as S


def _split_into_files(spark, df, folder: str, parts: int):
    """Write ``df`` as ``parts`` files of randomly assigned rows (arrival order shuffled)."""
    from pyspark.sql import functions as F

    x = df.withColumn("_p", (F.rand(7) * parts).cast("int")).cache()
    for i in range(parts):
        x.filter(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(f"{folder}/part_{i:03d}")
    x.unpersist()


def test_latest_salary_and_yearly_totals_survive_restart(spark, sf0001, scratch):
    sal = read_table(spark, sf0001, "salaries")
    staging, watched = f"{scratch}/staging", f"{scratch}/watched"
    _split_into_files(spark, sal, staging, 4)
    # first run sees two files, the restart sees all four (plus one repeated file)
    import glob
    import os
    import shutil

    os.makedirs(watched)
    parts = sorted(glob.glob(f"{staging}/part_*/*.parquet"))
    for i, f in enumerate(parts[:2]):
        shutil.copy(f, f"{watched}/p{i}.parquet")
    def latest():
        return S.latest_salary_stream(spark, watched, f"{scratch}/t1", f"{scratch}/c1")

    def totals():
        return S.yearly_salary_totals_stream(spark, watched, f"{scratch}/t2", f"{scratch}/c2")

    latest().count()
    totals().count()
    for i, f in enumerate(parts[2:], start=2):
        shutil.copy(f, f"{watched}/p{i}.parquet")
    got_latest = sorted(tuple(r) for r in latest().collect())
    got_totals = sorted(tuple(r) for r in totals().collect())
    # a third run without new files changes nothing
    assert sorted(tuple(r) for r in totals().collect()) == got_totals

    con = duckdb.connect()
    con.execute(f"CREATE VIEW s AS SELECT * FROM read_parquet('{staging}/part_*/*.parquet')")
    exp_latest = con.execute(
        """SELECT emp_no, salary, from_date, to_date FROM (
             SELECT *, row_number() OVER (PARTITION BY emp_no ORDER BY from_date DESC, to_date IS NULL DESC,
                                          to_date DESC, salary DESC) rn
             FROM s WHERE salary > 0) WHERE rn = 1"""
    ).fetchall()
    exp_totals = con.execute(
        """SELECT CAST(year(from_date) AS INT), count(*), CAST(sum(salary) AS BIGINT), sum(salary) / count(*)
           FROM s WHERE salary IS NOT NULL GROUP BY 1"""
    ).fetchall()
    assert got_latest == sorted(exp_latest)
    assert [(a, b, c, round(d, 6)) for a, b, c, d in got_totals] == [
        (a, b, c, round(d, 6)) for a, b, c, d in sorted(exp_totals)
    ]


def test_export_parse_stream_equals_batch(spark, sf0001, scratch):
    from hrspan.sources import export_text as X

    lines = read_table(spark, sf0001, "export_lines")
    staging, watched = f"{scratch}/staging", f"{scratch}/watched"
    _split_into_files(spark, lines, staging, 3)
    import glob
    import os
    import shutil

    os.makedirs(watched)
    parts = sorted(glob.glob(f"{staging}/part_*/*.parquet"))
    shutil.copy(parts[2], f"{watched}/p2.parquet")
    S.export_parse_stream(spark, watched, f"{scratch}/t", f"{scratch}/c").count()
    shutil.copy(parts[0], f"{watched}/p0.parquet")
    shutil.copy(parts[1], f"{watched}/p1.parquet")
    got = sorted((r.table_name, tuple(r.fields), r.source_file, r.line_no)
                 for r in S.export_parse_stream(spark, watched, f"{scratch}/t", f"{scratch}/c").collect())
    exp = sorted((r.table_name, tuple(r.fields), r.source_file, r.line_no) for r in X.parse_export(lines).collect())
    assert got == exp


def test_streams_read_tables_in_numbered_files(spark, sf0001, tmp_path):
    from hrspan import jobs

    salaries = read_table(spark, sf0001, "salaries").where("emp_no % 7 = 0")
    salaries.where("emp_no % 2 = 0").write.parquet(str(tmp_path / "salaries.parquet"))
    salaries.where("emp_no % 2 = 1").write.parquet(str(tmp_path / "salaries_1.parquet"))
    got = jobs.stream_latest_salary(spark, str(tmp_path)).count()
    assert got == salaries.where("salary > 0").select("emp_no").distinct().count()


def test_clean_histories_equal_the_batch_tables(spark, sf0001, tmp_path):
    """Rows arrive in random files over two runs, one file twice; the last result is that of the clean tables."""
    import glob
    import os
    import shutil

    from hrspan import jobs
    from hrspan.streaming.histories import TABLES, clean_histories_stream

    employees = jobs.clean_employees_table(spark, sf0001)
    for table in TABLES:
        _split_into_files(spark, read_table(spark, sf0001, table), f"{tmp_path}/staging/{table}", 3)
        os.makedirs(f"{tmp_path}/{table}")

    def arrive(number, name):
        for table in TABLES:
            shutil.copy(glob.glob(f"{tmp_path}/staging/{table}/part_{number:03d}/*.parquet")[0], f"{tmp_path}/{table}/{name}.parquet")

    def run():
        return clean_histories_stream(spark, {t: f"{tmp_path}/{t}" for t in TABLES}, employees, f"{tmp_path}/state", max_files=1)

    arrive(2, "a")
    assert run().count() > 0
    for number, name in ((0, "b"), (1, "c"), (0, "d")):
        arrive(number, name)
    got = sorted(map(tuple, run().collect()))
    wanted = [
        (table, r[0], str(r[value]), r["from_date"], r["to_date"])
        for table, value in TABLES.items() for r in getattr(jobs, f"clean_{table}_table")(spark, sf0001).collect()
    ]
    assert got == sorted(wanted)


def test_rows_of_named_employees(spark, monkeypatch):
    """Employees with many rows keep the same rows as all others, though theirs aren't joined by employee."""
    rows = spark.createDataFrame([(emp, run) for emp, many in ((1, 40), (2, 40), (3, 2), (4, 2), (None, 1)) for run in "ab" for _ in range(many)], "emp_no long, run string")
    keys = spark.createDataFrame([(1, "a"), (3, "b"), (5, "a")], "emp_no long, run string")
    plain = sorted(histories._rows_of(rows, keys, ["emp_no", "run"]).collect())
    monkeypatch.setattr(histories, "MANY_ROWS", 10)
    monkeypatch.setattr(histories, "large_entities", lambda df, entity: large_entities(df, entity, rows=10))
    found = sorted(histories._rows_of(rows, keys, ["emp_no", "run"]).collect())
    assert found == plain == [(1, "a")] * 40 + [(3, "b")] * 2


def test_compacted_changelog(spark, scratch):
    """Reading gives the same with and without compacted tables, also after they are written again."""
    from hrspan.streaming import changelog

    log, wanted = f"{scratch}/log", {}
    for number in range(7):
        batch = {key: number * 10 + key for key in range(number, number + 3)}
        wanted |= batch
        rows = spark.createDataFrame([(k, None if v == 44 else v) for k, v in batch.items()], "key long, value long")
        changelog.changelog_writer(log)(rows, number)
        if number in (3, 6):
            changelog.compact(spark, log, ["key"], ["value"], after=3)
            assert changelog._last_compacted(spark, log)[0] == number
        got = dict(tuple(r) for r in changelog.read_current(spark, log, ["key"], ["value"]).collect())
        assert got == {k: None if v == 44 else v for k, v in wanted.items()}
    changelog.compact(spark, log, ["key"], ["value"], after=3)  # nothing new
    assert len(changelog.versions.versions(spark, f"{log}-compacted")) == 2
