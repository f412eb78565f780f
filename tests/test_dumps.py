"""Dump files on disk: line numbers wherever a file is cut, and the load with its report per file. All lines are made up
for these tests."""

from __future__ import annotations

from pathlib import Path

import pytest

from hrspan.plans.dumps import load_dump_files
from hrspan.sources.dump_files import read_dump_lines


@pytest.fixture
def small_blocks(spark):
    """Files are cut into blocks of some hundred bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "300b", "spark.sql.files.openCostInBytes": "10b"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def write(root, files):
    for name, lines in files.items():
        path = Path(root) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines) + "\n" * bool(lines), encoding="utf-8")


def test_line_numbers(spark, scratch, small_blocks):
    files = {
        "a b/salaries_1.sql": [f"({i},{'é' * (i % 90)})," for i in range(400)], "c+d/titles.sql": ["", "-- x", "", "('%20')"],
        "long.sql": ["x" * 2000, "y", "z" * 1500], "empty.sql": [],
    }
    write(scratch, files)
    found = read_dump_lines(spark, scratch, [*files, "absent.sql"], f"{scratch}/index")
    assert spark.read.parquet(f"{scratch}/index").where("path LIKE '%salaries%'").count() > 20
    got = {name: [] for name in files}
    for row in found.orderBy("source_file", "line_no").collect():
        got[row["source_file"]].append((row["line_no"], row["line"]))
    assert got == {name: list(enumerate(lines, 1)) for name, lines in files.items()}
    assert read_dump_lines(spark, scratch, ["absent.sql"], f"{scratch}/none").count() == 0


FILES = {
    "b0/employees.sql": ["-- dump", "INSERT INTO `employees` VALUES (1,'1960-01-01','ann','LEE','f','1990-01-01'),", "(2,'1999-01-01','Bo','Li','M','1990-01-01');"],
    "b1/employees.sql": ["(3,'1960-01-01','Cy','Ho','M','1990-01-01');", "(3,'1960-01-01','Cy','Ho','M','1990-01-01');"],
    "b0/salaries_1.sql": ["(1,100,'1990-01-01','1991-01-01'),", "(1,110,'1991-01-01','9999-01-01'),", "(1,110,'1991-01-01','9999-01-01'),", "(1,5"],
    "b0/salaries_2.sql": ["(1,120,'1990-06-01','9999-01-01'),", "(9,120,'1990-06-01','9999-01-01'),", "(3,-1,'1990-06-01','9999-01-01');"],
    "b0/titles.sql": ["-- nothing"], "departments.sql": ["('d1','Ops'),", "('d2','');"],
}


def test_load_reports_each_file(spark, scratch):
    write(f"{scratch}/in", FILES)
    report = load_dump_files(spark, f"{scratch}/in", [*FILES, "b1/titles.sql"], f"{scratch}/out").collect()
    got = {(r["source_file"], r["metric"]): r["value"] for r in report}
    assert len(got) == len(report) and {r["source_file"] for r in report} == set(FILES)
    some = lambda file: tuple(got[file, m] for m in ("rows_in", "dropped", "overlap_fixed", "orphan_emp_no", "rows_out"))
    assert some("b0/employees.sql") == (2, 1, 0, 0, 1) and some("b1/employees.sql") == (1, 0, 0, 0, 1)
    # Each file is cleaned on its own: periods of the two salary files overlap, but not within a file.
    assert some("b0/salaries_1.sql") == (2, 0, 1, 0, 2) and some("b0/salaries_2.sql") == (3, 1, 0, 1, 1)
    assert some("b0/titles.sql") == (0, 0, 0, 0, 0) and some("departments.sql") == (2, 1, 0, 0, 1)
    clean = spark.read.parquet(f"{scratch}/out/clean/salaries")
    assert sorted((r["source_file"], r["salary"]) for r in clean.collect()) == [("b0/salaries_1.sql", 100), ("b0/salaries_1.sql", 110), ("b0/salaries_2.sql", 120)]
    assert spark.read.json(f"{scratch}/out/report").count() == len(report)


def test_load_without_employees_has_no_orphans(spark, scratch):
    write(f"{scratch}/in", {"salaries.sql": FILES["b0/salaries_1.sql"]})
    report = load_dump_files(spark, f"{scratch}/in", ["salaries.sql"], f"{scratch}/out")
    assert {r["metric"]: r["value"] for r in report.collect()}["rows_out"] == 2
