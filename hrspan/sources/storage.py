"""Where jobs write: the shared folder the cluster names in ``spark.checkpoint.dir``, else the
session's warehouse, which a cluster's machines share too.

Jobs that materialise tables (clean tables, raw snapshots, reports, streaming state)
write below that folder, so any executor can read what another wrote and a re-run after
a failure finds the same place. Nothing here uses a temporary folder of one machine, and
nothing is overwritten or removed.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder to write below: ``spark.checkpoint.dir``, the context's checkpoint directory,
    or the warehouse. The context checkpoints there too if it has no directory yet. A cluster whose warehouse is a
    local folder has no place that all machines share, which is an error."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if not context.master.startswith("local") and warehouse.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = f"{warehouse}/_hrspan"
        context.setCheckpointDir(root)
    return root.rstrip("/")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Short digest of a folder's file listing (names, sizes, modification times),
    read through the Hadoop file system so it works for any cluster store."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    parts = [path]
    if fs.exists(p):
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path``, where nothing may be yet."""
    df.write.parquet(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write ``df`` (a report) as JSON lines to ``path``, where nothing may be yet."""
    df.coalesce(1).write.json(path)


def kept_at(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Where the table that belongs to ``path`` is whole, after calling ``write`` if it isn't yet.

    Nothing is removed: where a write was stopped half way, the table goes to ``path.1``, then
    ``path.2`` and so on."""
    for place in chain([path], (f"{path}.{n}" for n in count(1))):
        if exists(spark, f"{place}/_SUCCESS"):
            return place
        if not exists(spark, place):
            write(place)
            return place


def kept(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table that belongs to ``path``, written from ``build()`` the first time."""
    return spark.read.parquet(kept_at(spark, path, lambda place: write_parquet(build(), place)))


def new_run(path: str) -> str:
    """A folder below ``path`` for one run of a job. Later runs come later by name."""
    return f"{path}/{time.time_ns()}-{uuid.uuid4().hex[:8]}"
