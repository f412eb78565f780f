"""SQL-export parsing, typing, quarantine and upsert on hand-made lines (made up for the
test), and the parse of the sample export against a plain Python parser."""

from __future__ import annotations

import datetime as dt
import re
from hrspan.sources import export_text as X
from hrspan.sources.catalog import read_table

LINES = [
    ("b/employees.sql", 1, "-- export of table employees"),
    ("b/employees.sql", 2, "INSERT INTO `employees` VALUES (1,'1960-01-01','o\\'neil, mary','SMITH','m','1990-01-01'),"),
    ("b/employees.sql", 3, "  (2,'1971-13-40','Ann',NULL,'X','1995-01-01'),  "),
    ("b/employees.sql", 4, "(3x,'1970-01-01','Bo','Lee','F','9999-01-01'),"),
    ("b/employees.sql", 5, "(4,'1970-01-01','Trunc"),
    ("b/employees.sql", 6, "(5,'1970-01-01','Al','Li','F'),"),
    ("b/employees.sql", 7, "  (2,'1971-13-40','Ann',NULL,'X','1995-01-01'),  "),
    ("b/employees.sql", 8, "(6,'1970-01-01','back\\\\slash',\\N,'f','1995-01-01');"),
    ("b/salaries_1.sql", 1, "insert into `salaries` VALUES"),
    ("b/salaries_1.sql", 2, "(1,100,'1990-01-01','1991-01-01'),"),
    ("b/salaries_3.sql", 1, "(1,150,'1990-01-01','9999-01-01');"),
    ("b/departments.sql", 1, "INSERT INTO `departments` VALUES ('d001','Field, Ops');"),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "source_file string, line_no long, line string")


def test_parse(spark):
    got = {(r.table_name, tuple(r.fields)): (r.source_file, r.line_no) for r in X.parse_export(lines_df(spark)).collect()}
    assert got[("employees", ("1", "1960-01-01", "o'neil, mary", "SMITH", "m", "1990-01-01"))] == ("b/employees.sql", 2)
    assert got[("employees", ("2", "1971-13-40", "Ann", None, "X", "1995-01-01"))] == ("b/employees.sql", 3)
    assert ("employees", ("3x", "1970-01-01", "Bo", "Lee", "F", "9999-01-01")) in got
    assert got[("employees", ("6", "1970-01-01", "back\\slash", None, "f", "1995-01-01"))] == ("b/employees.sql", 8)
    assert got[("departments", ("d001", "Field, Ops"))] == ("b/departments.sql", 1)
    assert len([k for k in got if k[0] == "employees"]) == 4
    assert len(got) == 7


def test_quarantine(spark):
    got = sorted((r.line_no, r.reason) for r in X.quarantine(lines_df(spark)).filter("table_name = 'employees'").collect())
    assert got == [(3, "bad_date"), (4, "bad_integer"), (5, "unparsable"), (6, "field_count"), (7, "bad_date")]


def test_counts(spark):
    got = {r.table_name: (r.tuple_lines, r.malformed, r.distinct_rows, r.files) for r in X.table_counts(lines_df(spark)).collect()}
    assert got["employees"] == (7, 2, 4, 1)
    assert got["salaries"] == (2, 0, 2, 2)


def test_upsert_last_line_wins_and_is_idempotent(spark):
    df = lines_df(spark)
    up = [tuple(r) for r in X.salaries_upsert(df).collect()]
    assert up == [(1, 150, dt.date(1990, 1, 1), dt.date(2099, 1, 1), "b/salaries_3.sql", 1)]
    again = [tuple(r) for r in X.salaries_upsert(df.unionByName(df)).collect()]
    assert again == up


def _py_fields(body: str):
    fields, cur, i, quoted, was_quoted = [], "", 0, False, False
    while i < len(body):
        ch = body[i]
        if quoted:
            if ch == "\\" and body[i + 1 : i + 2] in ("\\", "'"):
                cur += body[i + 1]
                i += 2
                continue
            if ch == "'":
                quoted = False
            else:
                cur += ch
        elif ch == "'":
            quoted, was_quoted, cur = True, True, ""
        elif ch == ",":
            fields.append((cur, was_quoted))
            cur, was_quoted = "", False
        elif not was_quoted:
            cur += ch
        i += 1
    if quoted:
        return None
    fields.append((cur, was_quoted))
    out = []
    for v, q in fields:
        if q:
            out.append(v)
        else:
            v = v.strip()
            out.append(None if v in ("NULL", "\\N") else v)
    return out


def _py_parse(rows):
    seen = {}
    for f, n, line in rows:
        t = line.strip()
        m = re.match(r"(?i)^insert\s+into\b.*?\bvalues\s*\((.*)$", t)
        body = t[1:] if t.startswith("(") else (m.group(1) if m else None)
        if body is None:
            continue
        c = re.match(r"^(.*)\)[,;]?$", body, re.S)
        if not c:
            continue
        fields = _py_fields(c.group(1))
        table = re.search(r"([^/\\]+?)(?:_\d+)?\.sql$", f).group(1)
        want = {"departments": 2, "employees": 6}.get(table, 4)
        if fields is None or len(fields) != want:
            continue
        key = (table, tuple(fields))
        if key not in seen or (f, n) < seen[key]:
            seen[key] = (f, n)
    return seen


def test_parse_matches_plain_parser_on_sample(spark, sf001):
    lines = read_table(spark, sf001, "export_lines")
    got = {(r.table_name, tuple(r.fields)): (r.source_file, r.line_no) for r in X.parse_export(lines).collect()}
    exp = _py_parse([tuple(r) for r in lines.collect()])
    assert got == exp
