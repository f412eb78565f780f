"""SQL dump files read from disk as numbered lines.

Spark reads a large text file in blocks, each in a task of its own, so a line's number isn't known where it is read. A first scan
counts the lines of each block; a line's number is then its place in the block plus the lines of all blocks before it. That holds
wherever a file is cut.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hrspan.operators.relational import MAX_BROADCAST_ROWS
from hrspan.sources import storage
from hrspan.sources.catalog import SCHEMAS

log = logging.getLogger(__name__)


def present_files(spark: SparkSession, root: str, files: Sequence[str]) -> list[str]:
    """Those of ``files`` (paths below ``root``) that exist. Absent ones are logged; a load goes on without them."""
    found = [name for name in files if storage.exists(spark, f"{root.rstrip('/')}/{name}")]
    for name in sorted(set(files) - set(found)):
        log.warning("no file %s in %s", name, root)
    return found


def read_dump_lines(spark: SparkSession, root: str, files: Sequence[str], index: str) -> DataFrame:
    """Lines of dump files as ``source_file`` (path below ``root``), ``line_no`` (from 1) and ``line``.

    ``index`` is where the number of lines of each block is written, a new folder."""
    root = root.rstrip("/")
    files = present_files(spark, root, files)
    if not files:
        return spark.createDataFrame([], SCHEMAS["export_lines"])
    lines = spark.read.option("lineSep", "\n").text([f"{root}/{name}" for name in files]).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"),
    )
    lines.groupBy("path", "block").agg(F.min("id").alias("first"), F.count("line").alias("n")).write.parquet(index)
    blocks = spark.read.parquet(index)
    before = F.sum("n").over(Window.partitionBy("path").orderBy("block")) - F.col("n")
    few = blocks.count() <= MAX_BROADCAST_ROWS
    blocks = blocks.select("path", "block", (before - F.col("first") + 1).alias("offset"))
    numbered = lines.join(F.broadcast(blocks) if few else blocks, ["path", "block"])
    # Paths come with escapes for unusual characters; a plus sign is none.
    path, below = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))), f"{urlparse(root).path}/"
    name = F.substring(path, F.locate(below, path) + len(below), F.length(path))
    return numbered.select(name.alias("source_file"), (F.col("id") + F.col("offset")).alias("line_no"), "line")
