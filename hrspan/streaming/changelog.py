"""Keyed results maintained by Structured Streaming, stored as an append-only changelog.

A streaming aggregation in ``update`` mode emits, per micro-batch, the new value of
every key that changed; the state store keeps the running aggregate, so an emitted row
is always the key's current value. Each micro-batch is written by ``foreachBatch`` to
its own folder ``<table>/batch_id=<n>``. A batch replayed after a failure adds the same
values there once more, which changes nothing: the current table is the latest emission
per key (:func:`read_current`), a grouped ``max_by`` that Spark combines map-side.

So that reading doesn't take longer with every batch, :func:`compact` writes the current table beside the
changelog from time to time. Only batches after the last such table are then read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrspan.sources import storage, versions

#: Batches after which the current table is written anew.
COMPACT_AFTER = 20


def changelog_writer(table_path: str):
    """``foreachBatch`` function appending one micro-batch's emissions to the changelog."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(
            f"{table_path}/batch_id={batch_id}"
        )

    return write


def _last_compacted(spark: SparkSession, table_path: str) -> tuple[int, str | None]:
    """Last batch that the newest compacted table covers, and where that table lies."""
    made = versions.versions(spark, f"{table_path}-compacted")
    return (int(made[-1][0]), made[-1][1]) if made else (-1, None)


def _batches_after(spark: SparkSession, table_path: str, number: int) -> DataFrame:
    log = spark.read.option("basePath", table_path).parquet(f"{table_path}/batch_id=*")
    return log.withColumn("batch_id", F.col("batch_id").cast("long")).where(F.col("batch_id") > number)


def read_current(spark: SparkSession, table_path: str, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Current value per key: the row of the highest batch id."""
    number, compacted = _last_compacted(spark, table_path)
    log = _batches_after(spark, table_path, number).select(*keys, *value_cols, "batch_id")
    if compacted:
        log = log.unionByName(spark.read.parquet(compacted).withColumn("batch_id", F.lit(number).cast("long")))
    g = log.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v"))
    return g.select(*keys, *[F.col("_v")[c].alias(c) for c in value_cols])


def compact(spark: SparkSession, table_path: str, keys: Sequence[str], value_cols: Sequence[str], after: int = COMPACT_AFTER) -> None:
    """Write the current table if there are at least ``after`` batches since it was last written. To be called while no stream
    writes to the changelog. A stopped write leaves what was there before in force; earlier batches stay where they are."""
    number, _ = _last_compacted(spark, table_path)
    batches, last = _batches_after(spark, table_path, number).agg(F.count_distinct("batch_id"), F.max("batch_id")).first()
    if batches < after:
        return

    def write(path: str) -> str:
        storage.write_parquet(read_current(spark, table_path, keys, value_cols), path)
        return path

    versions.version_from(spark, f"{table_path}-compacted", str(last), write)


def run_to_completion(
    stream: DataFrame, table_path: str, checkpoint: str, name: str | None = None
):
    """Run an update-mode streaming aggregation over everything available now, writing
    the changelog; resumes from ``checkpoint`` when it exists."""
    w = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_writer(table_path))
        .trigger(availableNow=True)
    )
    if name:
        w = w.queryName(name)
    q = w.start()
    q.awaitTermination()
    return q
