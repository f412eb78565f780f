"""Small relational helpers shared by the plans."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows that a side may have to be broadcast.
MAX_BROADCAST_ROWS = 100_000


def side_by_side(spark: SparkSession, jobs: Sequence[Callable], threads: int = 4) -> list:
    """What each of ``jobs`` returns. Some run at once, so that the tasks of one fill what the others leave idle. None may
    write what another one also writes."""
    with ThreadPoolExecutor(threads) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]


#: A task that sorts so many rows keeps them in memory.
TASK_ROWS = 500_000
#: Up to so many tasks, Spark writes each row straight to the file of its task; for more it gathers and sorts rows in memory first.
DIRECT_TASKS = 200


def tasks_for(spark: SparkSession, rows: int) -> tuple[int, ...]:
    """Number of tasks for ``repartition`` that lets each one sort its share of so many ``rows`` in memory. It is left out for short
    tables, where Spark chooses: it goes by the compressed size, and histories take more than ten times as much in memory."""
    if rows <= 8 * TASK_ROWS:
        return ()
    number = -(-rows // TASK_ROWS)
    if number > DIRECT_TASKS:
        number = max(DIRECT_TASKS, number // 2)
    # Fewer tasks than a join has would make it deal out all rows again.
    return (max(int(spark.conf.get("spark.sql.shuffle.partitions")), number),)


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row of ``df``.

    The aggregate has exactly one row by construction (a global ``agg``), so it is
    broadcast on a constant key: every task receives one row."""
    k = "_one"
    return df.withColumn(k, F.lit(1)).join(F.broadcast(one_row.withColumn(k, F.lit(1))), k).drop(k)


def one_by_one(df: DataFrame) -> DataFrame:
    """A side of a join that has rows for each employee, say: it is spread by key and never sent whole to the driver and
    every machine, though its files are so compact that Spark may take it for small."""
    return df.hint("merge")


def long_metrics(wide: DataFrame, names: list[str], value_type: str = "double") -> DataFrame:
    """One-row wide frame -> rows ``(metric, value)``."""
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS {value_type})" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {pairs}) AS (metric, value)")


def dense_grid(keys: DataFrame, col: str, values: list) -> DataFrame:
    """Every row of ``keys`` combined with each literal in ``values`` (a fixed, short
    list) as column ``col``."""
    return keys.select("*", F.explode(F.array(*[F.lit(v) for v in values])).alias(col))


def compare_rows(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """One row: how many distinct rows two versions of a table have (``rows_before``, ``rows_after``), and how many were
    ``added``, ``removed`` or ``changed``. A row is changed if one goes and another comes under its ``keys``; nulls are equal to each other.

    Both versions are grouped together, so neither is joined with the other. Rows are dealt out by ``keys`` once, where equal ones meet too."""
    side = lambda rows, new: rows.select(*before.columns, F.lit(not new).alias("_before"), F.lit(new).alias("_after"))
    tasks = tasks_for(before.sparkSession, before.count() + after.count())
    rows = side(before, False).unionByName(side(after, True)).repartition(*tasks, *keys).groupBy(*before.columns).agg(F.max("_before").alias("_before"), F.max("_after").alias("_after"))
    came, went = F.count_if(~F.col("_before")).alias("_came"), F.count_if(~F.col("_after")).alias("_went")
    by_key = rows.groupBy(*keys).agg(F.count_if("_before").alias("_old"), F.count_if("_after").alias("_new"), came, went)
    changed, total = F.least("_came", "_went"), lambda column: F.coalesce(F.sum(column), F.lit(0))
    return by_key.agg(
        total("_old").alias("rows_before"), total("_new").alias("rows_after"), total(F.col("_came") - changed).alias("added"),
        total(F.col("_went") - changed).alias("removed"), total(changed).alias("changed"),
    )
