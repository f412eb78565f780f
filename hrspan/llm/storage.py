"""Folders for what an operator writes while it runs.

Intermediate tables and checkpoints go below the folder that the session names in
``spark.checkpoint.dir``, or below the warehouse if that is not set: every executor can read both.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hrspan.sources.storage import shared_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder below the shared one that no other run uses."""
    return f"{shared_root(spark)}/hrspan-llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a folder of its own and return it as read back, so that
    lost executors cost only a new read and later steps don't compute it again."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bytes of rows that a Python worker gets at a time.
BATCH_BYTES = 8 << 20


def small_batches(spark: SparkSession) -> None:
    """Let the session hand rows to Python in batches of ``BATCH_BYTES``. Spark's own limits allow 10,000 texts or 64 MB, which the JVM
    and the worker both hold, several times over while they are converted, in every task that runs."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
