"""Versions of a set of stored tables.

A version is a folder that holds tables under their usual names, so every job reads it like any other folder. It counts from the
moment it is listed among the commits, which happens last: what a stopped job left behind is never listed. Nothing is
overwritten, so earlier versions stay readable until their folders are deleted.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import SparkSession

from hrspan.sources import storage

_COMMIT = "number long, source string, folder string"


def versions(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """What each version was made from, and its folder, oldest first."""
    if not storage.exists(spark, f"{root}/commits"):
        return []
    rows = spark.read.schema(_COMMIT).parquet(f"{root}/commits").orderBy("number").collect()
    return [(row["source"], row["folder"]) for row in rows]


def version_from(spark: SparkSession, root: str, source: str, build: Callable[[str], str]) -> str:
    """Folder of the version made from ``source``. If there is none, ``build`` first writes one below a new folder and tells where."""
    for made_from, folder in versions(spark, root):
        if made_from == source:
            return folder
    folder = build(storage.new_run(f"{root}/runs"))
    commit = spark.createDataFrame([(time.time_ns(), source, folder)], _COMMIT)
    commit.coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return folder
