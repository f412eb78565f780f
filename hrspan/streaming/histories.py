"""Clean histories kept up to date while raw rows arrive as streams, in any order.

A late row may change any period of its employee. So each micro-batch adds its rows to a store of raw rows, and the histories of the
employees that it names are cleaned anew, by the same steps as in a batch job. The result of an employee is that of the last
batch that named them.

What a batch writes goes to folders of its own, and it counts only from its last step on, the list of the employees dealt with. A
batch that is run again after a stop therefore neither loses nor repeats rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hrspan.operators.intervals import MANY_ROWS, large_entities
from hrspan.plans.clean import HISTORIES
from hrspan.sources import storage
from hrspan.sources.catalog import SCHEMAS
from hrspan.streaming.jobs import source_stream

#: Value column of each history.
TABLES = {"salaries": "salary", "titles": "title", "dept_emp": "dept_no"}
#: Raw rows are stored by so many groups of employees, so that a batch reads only those it needs.
GROUPS = 64


def _group() -> Column:
    return F.pmod(F.xxhash64("emp_no"), F.lit(GROUPS)).cast("int").alias("part")


def _rows_of(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The ``rows`` whose employee (and other columns ``on``) is among ``keys``, which name each employee once. Those of employees with very
    many rows stay where they are and don't come to one task: their few keys are sent to them."""
    found = large_entities(rows, "emp_no") if rows.count() > MANY_ROWS else []
    if not found:
        return rows.join(keys, on, "left_semi")
    large = F.col("emp_no").isin(found)
    return rows.where(~large).join(keys, on, "left_semi").unionByName(rows.where(large).join(F.broadcast(keys.where(large)), on, "left_semi"))


def _cleaner(table: str, employees: DataFrame, base: str) -> Callable[[DataFrame, int], None]:
    """Function that takes in one micro-batch of a history."""

    def clean(batch: DataFrame, number: int) -> None:
        spark, run = batch.sparkSession, uuid.uuid4().hex
        # A batch that is run again adds its rows once more. Cleaning counts equal rows once.
        batch.select("*", _group()).write.mode("append").partitionBy("part").parquet(f"{base}/raw")
        people = batch.where("emp_no IS NOT NULL").select("emp_no", _group(), F.lit(number).cast("long").alias("number"), F.lit(run).alias("run"))
        people = people.distinct()
        parts = [row["part"] for row in people.select("part").distinct().collect()]  # at most GROUPS
        raw = spark.read.schema(f"{_columns(table)}, part int").parquet(f"{base}/raw").where(F.col("part").isin(parts))
        raw = _rows_of(raw, people.select("emp_no"), ["emp_no"]).drop("part")
        storage.write_parquet(HISTORIES[table](raw, employees).result().table, f"{base}/clean/run={run}")
        people.drop("part").write.mode("append").parquet(f"{base}/done")

    return clean


def _columns(table: str) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in SCHEMAS[table])


def current_history(spark: SparkSession, table: str, base: str) -> DataFrame:
    """The clean history as of the last batch."""
    if not storage.exists(spark, f"{base}/done"):
        return spark.createDataFrame([], SCHEMAS[table])
    done = spark.read.schema("emp_no long, number long, run string").parquet(f"{base}/done")
    last = done.groupBy("emp_no").agg(F.max(F.struct("number", "run"))["run"].alias("run"))
    rows = spark.read.schema(f"{_columns(table)}, run string").option("basePath", f"{base}/clean").parquet(f"{base}/clean")
    return _rows_of(rows, last, ["emp_no", "run"]).select(*SCHEMAS[table].names)


def clean_histories_stream(spark: SparkSession, sources: dict[str, str], employees: DataFrame, base: str, max_files: int | None = None) -> DataFrame:
    """Take in all raw history rows available at ``sources`` (one path per table of ``TABLES``) and return the clean histories:
    ``table_name, emp_no, value, from_date, to_date``.

    Tables and progress lie below ``base``, so a later call goes on where this one ends. ``employees`` are the clean ones,
    read as a whole; history rows of others are left out."""
    running = [
        source_stream(spark, sources[table], table, max_files).writeStream.foreachBatch(_cleaner(table, employees, f"{base}/{table}"))
        .option("checkpointLocation", f"{base}/{table}/checkpoint").trigger(availableNow=True).start()
        for table in TABLES
    ]
    for query in running:
        query.awaitTermination()
    found = [
        current_history(spark, table, f"{base}/{table}").select(
            F.lit(table).alias("table_name"), "emp_no", F.col(value).cast("string").alias("value"), "from_date", "to_date"
        )
        for table, value in TABLES.items()
    ]
    return reduce(DataFrame.unionByName, found)
