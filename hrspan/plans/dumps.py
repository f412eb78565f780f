"""Load of dump files: read them from disk, clean each file on its own and report what was found per file.

All files are cleaned in the same jobs, as parts of their tables, so many small files cost no more than one large one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrspan.plans import clean
from hrspan.sources import export_text as X
from hrspan.sources import storage
from hrspan.sources.dump_files import present_files, read_dump_lines

PER_FILE = clean.Scope(by=("source_file",), distinct=False)


def load_dump_files(spark: SparkSession, root: str, files: Sequence[str], out: str) -> DataFrame:
    """Clean the dump ``files`` below ``root`` and write to ``out``, a new folder for each run:

    * ``raw`` - distinct untyped tuples per file,
    * ``clean/<table>`` - clean rows per file,
    * ``report`` - the quality metrics of each file (JSON).

    Files that don't exist are passed over. A history row is an orphan if no file has its employee; without any
    employee there are none. Returns the report: ``source_file, table_name, metric, value``."""
    lines = read_dump_lines(spark, root, files, f"{out}/line_index")
    tuples = X.parsed_tuples(lines).where("fields IS NOT NULL")
    tuples = tuples.groupBy("source_file", "table_name", "fields").agg(F.min("line_no").alias("line_no"))
    tuples.write.partitionBy("source_file").parquet(f"{out}/raw")
    raw = spark.read.schema("table_name string, fields array<string>, line_no long, source_file string").parquet(f"{out}/raw")

    def written(table: str, steps: clean.Steps) -> clean.Cleaned:
        storage.write_parquet(steps.rows, f"{out}/_steps/{table}")
        done = steps.finish(spark.read.parquet(f"{out}/_steps/{table}"))
        done.table.write.partitionBy("source_file").parquet(f"{out}/clean/{table}")
        return done

    typed = {table: X.typed_rows(raw, table) for table in X.TABLE_FIELDS}
    done = {"employees": written("employees", clean.clean_employees(typed["employees"], PER_FILE))}
    done["departments"] = written("departments", clean.clean_departments(typed["departments"], PER_FILE))
    employees = done["employees"].table
    known = None if employees.isEmpty() else employees
    for table, steps in clean.HISTORIES.items():
        done[table] = written(table, steps(typed[table], known, PER_FILE))
    found = reduce(DataFrame.unionByName, [d.metrics for d in done.values()])
    # Files without tuples, and steps that no row of a file reached, count zero.
    names = spark.createDataFrame([(name,) for name in present_files(spark, root, files)], "source_file string")
    names = names.withColumn("table_name", X.table_of_file(F.col("source_file")))
    metrics = spark.createDataFrame([(table, clean.metric_names(table)) for table in done], "table_name string, metrics array<string>")
    asked = names.join(F.broadcast(metrics), "table_name").select("source_file", "table_name", F.explode("metrics").alias("metric"))
    report = asked.join(found, ["source_file", "table_name", "metric"], "left").withColumn("value", F.coalesce("value", F.lit(0)).cast("long"))
    storage.write_json(report, f"{out}/report")
    return spark.read.schema("source_file string, table_name string, metric string, value long").json(f"{out}/report")
