"""Streaming jobs: results kept up to date from rows arriving in any order and in any
number of micro-batches, restartable from their checkpoint.

* :func:`latest_salary_stream` - each employee's latest positive salary;
* :func:`yearly_salary_totals_stream` - running yearly count, sum and mean of salaries;
* :func:`export_parse_stream` - distinct export tuples with their first occurrence.

Each job reads its source folder as a file stream, aggregates with the state store in
``update`` mode and writes a changelog (see :mod:`hrspan.streaming.changelog`). Late
rows simply update their key: no window is ever closed, so no watermark is needed and
the state is bounded by the number of keys (employees, years, distinct tuples).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrspan.sources import export_text as X
from hrspan.sources.catalog import SCHEMAS
from hrspan.streaming.changelog import compact, read_current, run_to_completion


def source_stream(spark: SparkSession, path: str, table: str, max_files: int | None) -> DataFrame:
    """File stream over ``path``: a folder of Parquet files (new files are picked up as
    they arrive), or a pattern that the files or folders of a table fit."""
    r = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(path)


def _current_table(updates: DataFrame, table_path: str, checkpoint: str, keys: list[str], values: list[str]) -> DataFrame:
    """Take in everything available now, and return the current table."""
    run_to_completion(updates, table_path, checkpoint)
    compact(updates.sparkSession, table_path, keys, values)
    return read_current(updates.sparkSession, table_path, keys, values)


def latest_salary_updates(salaries: DataFrame) -> DataFrame:
    """Per employee, the kept row (salary > 0) with the largest from_date, ties to the
    larger to_date (null counting larger than any date), then the larger salary."""
    kept = salaries.filter(F.col("salary").isNotNull() & (F.col("salary") > 0))
    order = F.struct(
        F.col("from_date").alias("f"),
        F.col("to_date").isNull().alias("open"),
        F.col("to_date").alias("t"),
        F.col("salary").alias("s"),
    )
    g = kept.groupBy("emp_no").agg(F.max(order).alias("_m"))
    return g.select(
        "emp_no", F.col("_m.s").alias("salary"), F.col("_m.f").alias("from_date"), F.col("_m.t").alias("to_date")
    )


def yearly_totals_updates(salaries: DataFrame) -> DataFrame:
    """Per year of from_date: records and total salary of non-null salary rows."""
    kept = salaries.filter(F.col("salary").isNotNull())
    return kept.groupBy(F.year("from_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("salary").cast("bigint").alias("total")
    )


def latest_salary_stream(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Run the latest-salary stream over ``source`` and return the current table."""
    updates = latest_salary_updates(source_stream(spark, source, "salaries", max_files))
    return _current_table(updates, table_path, checkpoint, ["emp_no"], ["salary", "from_date", "to_date"])


def yearly_salary_totals_stream(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Run the yearly-totals stream over ``source`` and return the current table."""
    updates = yearly_totals_updates(source_stream(spark, source, "salaries", max_files))
    cur = _current_table(updates, table_path, checkpoint, ["year"], ["records", "total"])
    return cur.select(
        "year", F.col("records").cast("bigint"), F.col("total").cast("bigint"),
        (F.col("total") / F.col("records")).alias("mean"),
    )


def export_parse_stream(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Run the export parse over lines arriving as a stream and return the current
    table: one row per distinct tuple with its lowest (source_file, line_no) so far."""
    lines = source_stream(spark, source, "export_lines", max_files)
    updates = X.first_occurrence(X.parsed_tuples(lines)).filter(F.col("fields").isNotNull())
    return _current_table(updates, table_path, checkpoint, ["table_name", "fields"], ["source_file", "line_no"])
