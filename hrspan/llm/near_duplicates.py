"""Near-duplicate documents by circulant MinHash.

A document's set is that of its distinct word shingles. Two permutations of a universe of 2^20
numbers make its whole signature: the first places the shingles, the second, shifted around the
circle by k places, gives coordinate k as the smallest number it assigns to them (Li and Li,
"C-MinHash", 2022). One contiguous read of the second permutation per shingle thus yields every
coordinate.

Documents whose sets are equal collapse into one representative. Representatives that agree in a
band of the signature are candidates, and candidates that are connected form a cluster. Inside a
cluster links are decided by exact comparison of full sets, never by the signature. The search
walks from linked document to linked document and compares each with those not reached yet, so a
group of copies costs no list of all its pairs. A cluster too large for one task is cut into blocks, and
every two of its blocks are compared.

With 56 bands of 6 coordinates, a pair of similarity 0.8 shares no band with a probability of 4e-8.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrspan.llm import words as W
from hrspan.llm.components import components
from hrspan.llm.storage import small_batches, stored

SHINGLE = 5
PERCENT = 80
BANDS, ROWS = 56, 6
UNIVERSE = 1 << 20
SEED = 20
#: Shingles of a cluster that one task compares; larger clusters are cut into blocks.
BLOCK = 1_000_000


def _sets(part: W.Slice, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text: a shingle is ``n`` words in lower case, or all
    of a shorter text's."""
    data = W.LOWER[part.data]
    found = W.find_words(data, part.offsets, W.SPACED)
    hashes = W.hash_words(data, found)
    windows = W.window_hashes(hashes, n)
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        size = min(n, b - a)
        yield np.unique(windows[a : b - n + 1]) if size == n else W.window_hashes(hashes[a:b], size) if size else hashes[:0]


class _Signer:
    """Signature bands of a set."""

    def __init__(self):
        draw = np.random.Generator(np.random.PCG64(SEED))
        self.place = draw.permutation(UNIVERSE).astype(np.int32)
        value = draw.permutation(UNIVERSE).astype(np.uint32)
        self.turns = np.lib.stride_tricks.sliding_window_view(np.append(value, value[: BANDS * ROWS]), BANDS * ROWS)

    def bands(self, items: np.ndarray) -> np.ndarray:
        places = self.place[(items & np.uint64(UNIVERSE - 1)).astype(np.int64)]
        low = self.turns[places[:512]].min(axis=0)
        for i in range(512, len(places), 512):
            np.minimum(low, self.turns[places[i : i + 512]].min(axis=0), out=low)
        low = low.reshape(BANDS, ROWS).astype(np.uint64)
        out = np.arange(BANDS, dtype=np.uint64)
        for k in range(ROWS):
            out = W.combine(out, low[:, k])
        return out


def _sketch(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = _Signer()
        for batch in batches:
            for part in W.slices(batch.column("text")):
                sizes, digests, bands = [], [], []
                for items in _sets(part, shingle):
                    sizes.append(len(items))
                    digests.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest() if len(items) else None)
                    bands.append(signer.bands(items) if len(items) else np.empty(0, np.uint64))
                ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.first, len(part)),
                        pa.array(sizes, pa.int64()),
                        pa.array(digests, pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bands).view(np.int64))),
                    ],
                    ["doc_id", "n_shingles", "digest", "bands"],
                )

    return run


def linked(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the same sets as all pairs with 100 * intersection >= percent * union do.

    Starting from the set that shares most with others, each reached set is compared with all that
    aren't reached yet. A pair whose sizes rule the similarity out is passed over."""
    order = np.argsort([len(x) for x in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    _, codes, counts = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(order)), sizes)
    known = counts[codes] > 1  # an item of one set is in no intersection
    centre = np.bincount(owner, counts[codes], len(order)) / np.maximum(sizes, 1)
    codes, owner = codes[known], owner[known]
    ends = np.searchsorted(owner, np.arange(len(order) + 1))
    own = [codes[a:b] for a, b in zip(ends[:-1], ends[1:])]
    active = left = np.arange(len(order))
    marked, out = np.zeros(len(counts), bool), []
    while len(left) > 1:
        root = left[np.argmax(centre[left])]
        left = left[left != root]
        reached = [root]
        while reached and len(left):
            x = reached.pop()
            if 2 * len(left) < len(active):
                active = left
                codes = np.concatenate([own[i] for i in active])
                ends = np.cumsum([0, *(len(own[i]) for i in active)])
            low, high = np.searchsorted(sizes[active], [-(-sizes[x] * percent // 100), sizes[x] * 100 // percent + 1])
            marked[own[x]] = True
            sums = np.concatenate([[0], np.cumsum(marked[codes[ends[low] : ends[high]]])])
            marked[own[x]] = False
            common = np.zeros(len(active), np.int64)
            common[low:high] = np.diff(sums[ends[low : high + 1] - ends[low]])
            common = common[np.searchsorted(active, left)]
            near = 100 * common >= percent * (sizes[x] + sizes[left] - common)
            out += [(ids[order[x]], ids[order[y]]) for y in left[near]]
            reached += left[near].tolist()
            left = left[~near]
    return out


def _compare(shingle: int, percent: int):
    def run(group: pa.Table) -> pa.Table:
        texts = group.column("text").combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        sets = [items for part in W.slices(texts) for items in _sets(part, shingle)]
        links = linked(group.column("id").to_pylist(), sets, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return run


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, block: int = BLOCK) -> DataFrame:
    """Group documents that are linked, directly or through others, by word shingles.

    Two documents are linked if the intersection of their sets has at least ``percent`` percent of
    the union. Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (smallest
    doc_id of the group) and ``kept`` (whether it is that document).

    Texts that are null or have no words are linked with nothing. Rows that repeat an id are one
    document with several texts. A row without doc_id is linked with nothing and kept, its
    component_id being null. An empty table gives an empty result.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(texts.mapInArrow(_sketch(shingle), "doc_id long, n_shingles long, digest binary, bands array<long>"), "sketches")
    classes = (
        sketches.where("doc_id is not null and digest is not null")
        .groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n"))
    )
    classes = stored(classes, "classes")
    members = classes.select("id", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("band", "a")
    clusters = components(members.join(buckets, "band").select("a", F.col("id").alias("b")))
    sized = clusters.join(classes.groupBy("id").agg(F.sum("n").alias("n")), "id")
    total = sized.groupBy("component").agg(F.ceil(F.sum("n") / block).cast("int").alias("blocks"))
    sized = sized.join(total, "component").withColumn("own", F.expr("cast(pmod(xxhash64(id), blocks) AS int)"))
    # Every two blocks meet in one group; a cluster of one block is one group.
    met = F.expr("CASE WHEN blocks = 1 THEN array(0) ELSE filter(sequence(0, blocks - 1), x -> x <> own) END")
    groups = sized.select("id", "component", "own", F.explode(met).alias("other"))
    groups = groups.selectExpr("id", "component", "least(own, other) AS low", "greatest(own, other) AS high")
    rows = texts.withColumnRenamed("doc_id", "id").join(groups, "id")
    links = rows.groupBy("component", "low", "high").applyInArrow(_compare(shingle, percent), "a long, b long")
    found = components(links)
    labels = classes.join(found, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return (
        sketches.drop("bands").join(labels, "digest", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.expr("doc_id = component_id"), F.lit(True)).alias("kept"))
    )
