"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits: a bit is set if more than half of the hashes of its word shingles have it.
Documents whose fingerprints differ in few bits are linked.

Of fingerprints that differ in at most two bits, one half differs in at most one. So each half is indexed once for each of
its 32 bits, with that bit left out, and fingerprints that meet under a key are compared in full. That finds every link.

Where more than ``CROWD`` fingerprints meet under a key, their pairs aren't listed. Each of them is linked instead to the fingerprints
one bit away from it, whether a document has them or not: two that differ in at most two bits have one of those in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrspan.llm import words as W
from hrspan.llm.components import components
from hrspan.llm.storage import small_batches, stored

SHINGLE = 3
SEED = 42
#: Fingerprints under one key that are compared pair by pair.
CROWD = 32


def _one_space(part: W.Slice) -> tuple[bytes, W.Words]:
    """The texts of a slice in lower case with one byte of space between words, and where the words are."""
    data = W.LOWER[part.data]
    found = W.find_words(data, part.offsets, W.SPACED)
    keep = W.SPACED[data]
    gaps = found.ends[found.ends < len(data)]
    gaps = gaps[~keep[gaps]]
    keep[gaps], data[gaps] = True, ord(" ")
    at = np.concatenate([[0], np.cumsum(keep)])
    return data[keep].tobytes(), W.Words(at[found.starts], at[found.ends], found.first)


def _fingerprints(n: int):
    digest = xxhash.xxh64_intdigest

    def of(text: bytes, starts: np.ndarray, ends: np.ndarray) -> int:
        """Fingerprint of a text's successive words."""
        size = min(n, len(starts))
        met, count = np.zeros(64, np.int64), len(starts) - size + 1
        if not size:
            return 0
        for i in range(0, count, 65_536):
            spans = zip(starts[i : min(count, i + 65_536)].tolist(), ends[i + size - 1 : i + size - 1 + 65_536].tolist())
            hashes = np.array([digest(text[a:b], SEED) for a, b in spans], "<u8")
            met += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        return int(np.packbits(2 * met > count, bitorder="little").view("<i8")[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch.column("text")):
                text, found = _one_space(part)
                spans = zip(found.first[:-1].tolist(), found.first[1:].tolist())
                own = pa.array([of(text, found.starts[a:b], found.ends[a:b]) for a, b in spans], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(part.first, len(part)), own], ["doc_id", "print"])

    return run


def _near(prints: DataFrame, crowd: int) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct ``print`` values that differ in at most two bits."""
    # A key holds the 32 bits of a half without one, that bit's place and the half's number.
    key = "(half & ~shiftleft(1L, place)) | shiftleft(CAST(place AS long), 32) | shiftleft(CAST(side AS long), 37)"
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    halves = prints.repartition(tasks).selectExpr("print", "posexplode(array(print & 4294967295L, shiftrightunsigned(print, 32))) AS (side, half)")
    keyed = halves.selectExpr("print", "side", "half", "explode(sequence(0, 31)) AS place").selectExpr("print", f"{key} AS key")
    # Moved to their keys once, for the sizes and all joins. An aggregate without the prints would get a shuffle of its own.
    keyed = keyed.repartition("key")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("print").alias("least")).where("n > 1 AND least IS NOT NULL")
    met = keyed.join(sizes.select("key", "n"), "key")
    few = met.where(F.col("n") <= crowd).select("key", "print")
    pairs = few.withColumnRenamed("print", "a").join(few.withColumnRenamed("print", "b"), "key")
    pairs = pairs.where("a < b AND bit_count(a ^ b) <= 2").select("a", "b")
    many = met.where(F.col("n") > crowd).select("print").distinct()
    around = many.selectExpr("print AS b", "explode(concat(array(0L), transform(sequence(0, 63), i -> shiftleft(1L, i)))) AS flip")
    around = around.selectExpr("b ^ flip AS middle", "b")
    # All that are around one fingerprint are linked to the least of them.
    least = around.groupBy("middle").agg(F.min("b").alias("a"), F.count("*").alias("n")).where("n > 1")
    return pairs.union(around.join(least, "middle").where("a < b").select("a", "b"))


def fingerprint_groups(docs: DataFrame, shingle: int = SHINGLE, crowd: int = CROWD) -> DataFrame:
    """Group documents whose fingerprints differ in two bits or fewer, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` (smallest doc_id of the group). Texts of fewer than
    ``shingle`` words are one shingle. Null texts and texts without words have fingerprint zero, and are linked by it like others. Rows that
    repeat an id are one document with several texts. A row without doc_id is in no group, so its component_id is null. An
    empty table gives an empty result.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(texts.mapInArrow(_fingerprints(shingle), "doc_id long, print long"), "fingerprints")
    ids = found.where("doc_id IS NOT NULL")
    own = stored(ids.groupBy("print").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest")), "distinct-fingerprints")
    near = stored(_near(own.select("print"), crowd), "near-fingerprints")
    # Groups are those of documents: one with several texts joins theirs.
    name = lambda end: own.select(F.col("print").alias(end), F.col("least").alias(f"{end}_id"))
    links = near.join(name("a"), "a").join(name("b"), "b").select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    several = ids.groupBy("doc_id").agg(F.min("print").alias("one"), F.max("print").alias("other")).where("one <> other").select("doc_id")
    repeated = ids.join(several, "doc_id").join(own, "print").select(F.col("doc_id").alias("a"), F.col("least").alias("b"))
    groups = components(links.union(repeated))
    named = own.join(groups, own["least"] == groups["id"], "left").select("print", F.coalesce("component", "least").alias("component_id"))
    return found.join(named, "print", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )
