"""Catalogue of the workforce tables: schemas and a loader for a folder of Parquet files.

A table ``name`` lives at ``<folder>/<name>.parquet`` (a file or a directory of part
files). A table may also be spread over numbered files (``salaries_1.parquet``, ...):
:func:`read_table` reads them as one when given ``salaries_*``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COLUMNS: dict[str, list[str]] = {
    "departments": ["dept_no", "dept_name"],
    "employees": ["emp_no", "birth_date", "first_name", "last_name", "gender", "hire_date"],
    "dept_emp": ["emp_no", "dept_no", "from_date", "to_date"],
    "dept_manager": ["emp_no", "dept_no", "from_date", "to_date"],
    "salaries": ["emp_no", "salary", "from_date", "to_date"],
    "titles": ["emp_no", "title", "from_date", "to_date"],
}

TEXT_COLUMNS: dict[str, list[str]] = {
    "departments": ["dept_no", "dept_name"],
    "employees": ["first_name", "last_name", "gender"],
    "dept_emp": ["dept_no"],
    "dept_manager": ["dept_no"],
    "salaries": [],
    "titles": ["title"],
}

_S, _L, _D = T.StringType(), T.LongType(), T.DateType()

SCHEMAS: dict[str, T.StructType] = {
    "departments": T.StructType([T.StructField("dept_no", _S), T.StructField("dept_name", _S)]),
    "employees": T.StructType(
        [
            T.StructField("emp_no", _L),
            T.StructField("birth_date", _D),
            T.StructField("first_name", _S),
            T.StructField("last_name", _S),
            T.StructField("gender", _S),
            T.StructField("hire_date", _D),
        ]
    ),
    "dept_emp": T.StructType(
        [T.StructField("emp_no", _L), T.StructField("dept_no", _S), T.StructField("from_date", _D), T.StructField("to_date", _D)]
    ),
    "dept_manager": T.StructType(
        [T.StructField("emp_no", _L), T.StructField("dept_no", _S), T.StructField("from_date", _D), T.StructField("to_date", _D)]
    ),
    "salaries": T.StructType(
        [T.StructField("emp_no", _L), T.StructField("salary", _L), T.StructField("from_date", _D), T.StructField("to_date", _D)]
    ),
    "titles": T.StructType(
        [T.StructField("emp_no", _L), T.StructField("title", _S), T.StructField("from_date", _D), T.StructField("to_date", _D)]
    ),
    "pay_benchmarks": T.StructType(
        [
            T.StructField("dept_name", _S),
            T.StructField("job_function", _S),
            T.StructField("ind_avg", _L),
            T.StructField("ind_max", _L),
        ]
    ),
    "export_lines": T.StructType(
        [T.StructField("source_file", _S), T.StructField("line_no", _L), T.StructField("line", _S)]
    ),
}

SCHEMAS["unit_managers"] = SCHEMAS["dept_manager"]

HISTORY_TABLES = ("salaries", "titles", "dept_emp", "dept_manager")


def table_path(folder: str, name: str) -> str:
    """Where a table lies: ``<name>.parquet``, numbered files ``<name>_<n>.parquet``, or both."""
    return f"{folder.rstrip('/')}/{name}{{,_[0-9]*}}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference, columns pruned by Spark); the
    name may end in a pattern that several files fit."""
    return spark.read.schema(SCHEMAS[name.rstrip("_*?[]0123456789-")]).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the raw tables of one folder: ``Tables(spark, folder).salaries``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
