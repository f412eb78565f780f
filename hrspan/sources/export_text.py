"""Parse SQL export text (``INSERT INTO ... VALUES`` dumps) into rows, JVM-side.

Input: a DataFrame of lines ``(source_file, line_no, line)``. A file's logical table is
its base name without ``.sql`` and without a trailing ``_<digits>``
(``batch_003/salaries_2.sql`` -> ``salaries``).

A *tuple line* is a trimmed line starting with ``(``, or an ``INSERT INTO ... VALUES (``
line (any case) carrying its first tuple. The tuple text runs up to the ``)`` that ends
the line before an optional ``,`` or ``;``. Fields are split at commas outside single
quotes; quoted fields lose their quotes and the escapes ``\\'`` and ``\\\\``; bare
``NULL`` and ``\\N`` are null. A tuple whose quotes do not close or whose ``)`` is
missing is *unparsable*; one whose field count differs from its table's is
*field_count*. Every line is classified independently of the others, so the parse is a
plain projection that scales with the number of lines and works on a stream too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrspan.functions.dates import EXPORT_OPEN_END, OPEN_END
from hrspan.functions.text import strip_ws

# Field count of each logical table; any other table has four fields.
FIELD_COUNTS = {"departments": 2, "employees": 6}
DEFAULT_FIELD_COUNT = 4

# Column names per logical table, in tuple order.
TABLE_FIELDS = {
    "departments": ["dept_no", "dept_name"],
    "employees": ["emp_no", "birth_date", "first_name", "last_name", "gender", "hire_date"],
    "dept_emp": ["emp_no", "dept_no", "from_date", "to_date"],
    "dept_manager": ["emp_no", "dept_no", "from_date", "to_date"],
    "titles": ["emp_no", "title", "from_date", "to_date"],
    "salaries": ["emp_no", "salary", "from_date", "to_date"],
}
INTEGER_FIELDS = {"employees": [0], "dept_emp": [0], "dept_manager": [0], "titles": [0], "salaries": [0, 1]}
DATE_FIELDS = {"employees": [1, 5], "dept_emp": [2, 3], "dept_manager": [2, 3], "titles": [2, 3], "salaries": [2, 3]}

_TABLE_OF_FILE = r"([^/\\]+?)(?:_\d+)?\.sql$"
_INSERT = r"(?i)^insert\s+into\b.*?\bvalues\s*\((.*)$"
_CLOSE = r"^(.*)\)[,;]?$"
_QUOTED = r"'(?:[^'\\]++|\\.)*+'"
_FIELD = rf"\s*+(?:{_QUOTED}|[^,']*+)\s*+"
_VALID = rf"^{_FIELD}(?:,{_FIELD})*+$"
_EXTRACT = rf"(?:^|,)\s*+({_QUOTED}|[^,']*+)"
_NULL_FIELD = r"^(?:NULL|\\N)\s*$"
_INT = r"^-?[0-9]+$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def table_of_file(source_file: Column) -> Column:
    """Logical table name of an export file path."""
    return F.regexp_extract(source_file, _TABLE_OF_FILE, 1)


def expected_fields(table: Column) -> Column:
    out = F.lit(DEFAULT_FIELD_COUNT)
    for name, n in FIELD_COUNTS.items():
        out = F.when(table == F.lit(name), F.lit(n)).otherwise(out)
    return out


def _unquote(f: Column) -> Column:
    """Field text as captured by the field pattern (no leading white space): quoted
    fields lose quotes and the escapes of quotes and backslashes, bare NULL / \\N become null, other bare fields lose
    trailing white space. Each branch runs one regex (lambdas get no common-subexpression
    elimination, so nothing is computed twice)."""
    inner = F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), r"\\(['\\])", "$1")
    return (
        F.when(f.startswith("'"), inner)
        .when(f.rlike(_NULL_FIELD), F.lit(None).cast("string"))
        .otherwise(F.regexp_replace(f, r"\s+$", ""))
    )


def classify(lines: DataFrame) -> DataFrame:
    """Add ``table_name``, ``is_tuple``, ``status`` (``ok``, ``unparsable``,
    ``field_count`` or null for non-tuple lines) and ``fields`` (array of text, only
    for ``ok`` and ``field_count``) to every line."""
    t = strip_ws(F.col("line"))
    body = F.when(t.startswith("("), F.substring(t, F.lit(2), F.length(t))).when(
        t.rlike(_INSERT), F.regexp_extract(t, _INSERT, 1)
    )
    x = lines.select("*", table_of_file(F.col("source_file")).alias("table_name"), body.alias("_body"))
    closed = F.col("_body").rlike(_CLOSE)
    content = F.regexp_extract(F.col("_body"), _CLOSE, 1)
    valid = closed & content.rlike(_VALID)
    raw_fields = F.regexp_extract_all(content, F.lit(_EXTRACT), 1)
    fields = F.transform(raw_fields, _unquote)
    x = x.select(
        *lines.columns,
        "table_name",
        F.col("_body").isNotNull().alias("is_tuple"),
        F.when(valid, fields).alias("fields"),
    )
    status = (
        F.when(~F.col("is_tuple"), F.lit(None).cast("string"))
        .when(F.col("fields").isNull(), F.lit("unparsable"))
        .when(F.size("fields") != expected_fields(F.col("table_name")), F.lit("field_count"))
        .otherwise(F.lit("ok"))
    )
    return x.withColumn("status", status)


def tuple_lines(lines: DataFrame) -> DataFrame:
    """The tuple lines of an export, classified. Lines that are classified already stay as they are,
    so that a job which needs them for several results can store them and parse once."""
    return lines if "status" in lines.columns else classify(lines).filter(F.col("is_tuple"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Number of tuple lines and of malformed ones among them, per file."""
    return tuple_lines(lines).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("tuple_lines"), F.count_if(F.col("status") != "ok").alias("malformed"))


def _ok(fields: Column, table: Column) -> Column:
    return fields.isNotNull() & (F.size(fields) == expected_fields(table))


def parsed_tuples(lines: DataFrame) -> DataFrame:
    """Every well-formed tuple line (repeats included): table_name, fields, source_file,
    line_no. Malformed tuple lines keep a null ``fields`` so that filters on the cheap
    ``is_tuple`` flag never re-run the field regexes; consumers drop them after their
    aggregation."""
    c = tuple_lines(lines)
    return c.select(
        "table_name", F.when(_ok(F.col("fields"), F.col("table_name")), F.col("fields")).alias("fields"), "source_file", "line_no"
    )


def first_occurrence(tuples: DataFrame) -> DataFrame:
    """One row per distinct (table_name, fields) with the lowest (source_file, line_no). The grouped
    minimum is combined before the shuffle, so a tuple that repeats often moves once per partition."""
    first = tuples.groupBy("table_name", "fields").agg(F.min(F.struct("source_file", "line_no")).alias("first"))
    return first.select("table_name", "fields", "first.source_file", "first.line_no")


def parse_export(lines: DataFrame) -> DataFrame:
    """Distinct data tuples of the export with their first occurrence; malformed lines
    give no row (removed after the aggregation, on one row per distinct tuple)."""
    return first_occurrence(parsed_tuples(lines)).filter(F.col("fields").isNotNull())


def int_field(f: Column) -> Column:
    """Integer text (optional minus sign and digits) as bigint, else null."""
    return F.when(f.rlike(_INT), f.try_cast("bigint"))


def date_field(f: Column) -> Column:
    """A real 'YYYY-MM-DD' date, else null; the export open-end marker reads as the clean one."""
    d = F.when(f.rlike(_DATE), F.try_to_date(f, "yyyy-MM-dd"))
    return F.when(d == F.lit(EXPORT_OPEN_END), F.lit(OPEN_END)).otherwise(d)


def is_bad_int(f: Column) -> Column:
    return f.isNotNull() & ~f.rlike(_INT)


def is_bad_date(f: Column) -> Column:
    return f.isNotNull() & (~f.rlike(_DATE) | F.try_to_date(f, "yyyy-MM-dd").isNull())


def typed_rows(tuples: DataFrame, table: str) -> DataFrame:
    """Type the fields of one logical table's tuples (no rows dropped)."""
    names = TABLE_FIELDS[table]
    ints = INTEGER_FIELDS.get(table, [])
    dates = DATE_FIELDS.get(table, [])
    cols = []
    for i, n in enumerate(names):
        f = F.col("fields")[i]
        if i in ints:
            cols.append(int_field(f).alias(n))
        elif i in dates:
            cols.append(date_field(f).alias(n))
        else:
            cols.append(f.alias(n))
    return tuples.filter(F.col("table_name") == table).select(*cols, "source_file", "line_no")


def quarantine(lines: DataFrame) -> DataFrame:
    """Tuple lines that cannot be parsed or typed, one row per (line, reason)."""
    c = tuple_lines(lines)
    reasons = []
    for table in TABLE_FIELDS:
        checks = []
        for i in INTEGER_FIELDS.get(table, []):
            checks.append(is_bad_int(F.col("fields")[i]))
        bad_int = _any(checks)
        bad_date = _any([is_bad_date(F.col("fields")[i]) for i in DATE_FIELDS.get(table, [])])
        reasons.append((table, bad_int, bad_date))
    bad_int = F.lit(False)
    bad_date = F.lit(False)
    for table, bi, bd in reasons:
        bad_int = F.when(F.col("table_name") == table, bi).otherwise(bad_int)
        bad_date = F.when(F.col("table_name") == table, bd).otherwise(bad_date)
    ok = F.col("status") == "ok"
    arr = F.when(
        ~ok, F.array(F.col("status"))
    ).otherwise(
        F.filter(
            F.array(F.when(bad_int, F.lit("bad_integer")), F.when(bad_date, F.lit("bad_date"))),
            lambda r: r.isNotNull(),
        )
    )
    return c.select("source_file", "line_no", "table_name", F.explode(arr).alias("reason"), "line")


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def table_counts(lines: DataFrame) -> DataFrame:
    """Per logical table: tuple lines, malformed lines, distinct rows and files."""
    c = tuple_lines(lines)
    base = c.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("tuple_lines"),
        F.sum((F.col("status") != "ok").cast("long")).alias("malformed"),
        F.countDistinct("source_file").alias("files"),
    )
    distinct = (
        c.select("table_name", F.when(F.col("status") == "ok", F.col("fields")).alias("fields"))
        .groupBy("table_name", "fields")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("table_name")
        .agg(F.count("fields").alias("distinct_rows"))
    )
    return base.join(distinct, "table_name", "left").select(
        "table_name",
        F.col("tuple_lines").cast("bigint"),
        F.col("malformed").cast("bigint"),
        F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.col("files").cast("bigint"),
    )


def salaries_upsert(lines: DataFrame) -> DataFrame:
    """Salary history of the export in which the last line (by source_file, line_no) for
    an (emp_no, from_date) wins. Rows without emp_no or from_date are dropped.

    A grouped ``max_by`` keyed on the line position, combined map-side; re-running over
    the same lines, or the same lines appended again, yields the same rows."""
    typed = typed_rows(parsed_tuples(lines), "salaries")
    g = typed.groupBy("emp_no", "from_date").agg(
        F.max_by(F.struct("salary", "to_date", "source_file", "line_no"), F.struct("source_file", "line_no")).alias("_r")
    )
    g = g.filter(F.col("emp_no").isNotNull() & F.col("from_date").isNotNull())
    return g.select(
        "emp_no",
        F.col("_r.salary").alias("salary"),
        "from_date",
        F.col("_r.to_date").alias("to_date"),
        F.col("_r.source_file").alias("source_file"),
        F.col("_r.line_no").alias("line_no"),
    )


def merge_salary_history(salaries: DataFrame, upserts: DataFrame) -> DataFrame:
    """Distinct salary rows whose (emp_no, from_date) the export does not carry, plus
    every export row: the export wins. Rows are otherwise kept as stored."""
    keys = upserts.select("emp_no", "from_date").distinct()
    keep = salaries.select("emp_no", "salary", "from_date", "to_date").distinct().join(
        keys, ["emp_no", "from_date"], "left_anti"
    )
    cols = ["emp_no", "salary", "from_date", "to_date"]
    return keep.select(*cols).unionByName(upserts.select(*cols))
