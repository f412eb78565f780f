"""Hard negatives for contrastive training: rows of another label that are nearly as near to an anchor as its positives.

Nearness is the inner product of integer vectors, so results are exact. Anchors are searched in clusters of similar
direction (Abuzaid et al., "To Index or Not to Index: Optimizing Exact Maximum Inner Product Search", 2019). For each cluster and each
part of the table, candidates are sorted once by an upper bound that holds for every anchor of the cluster: a candidate's length
times the cosine of its angle to the cluster's centre, less the angle that the cluster spans. Each anchor walks down that list until
the next bound can't reach the worst of its results, which proves that nothing is left to find.

Anchors lie in blocks and candidates in parts of bounded size, whatever the size of a cluster or a label.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrspan.llm.storage import stored

#: Anchors of a block, and candidates of a part of the table.
BLOCK, PART = 16_384, 16_384
#: Anchors of a cluster on average, and anchors that walk together at most.
CLUSTER, TOGETHER = 64, 256


def _matrix(column: pa.ChunkedArray, n: int) -> np.ndarray:
    """Vectors as rows. Doubles hold whole numbers below 2^53 exactly and multiply fastest."""
    values = np.concatenate([chunk.flatten().to_numpy() for chunk in column.chunks]) if n else np.empty(0, np.int64)
    rows = values.reshape(n, len(values) // n if n else 0)
    return rows if rows.size and float(np.abs(rows).max()) ** 2 * rows.shape[1] >= 2**53 else rows.astype(np.float64)


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    return lengths, vectors / np.maximum(lengths, 1e-300)[:, None]


def _cluster(block: pa.Table) -> pa.Table:
    """Number the clusters of a block of anchors, by k-means over directions."""
    _, unit = _directions(_matrix(block.column("vector"), len(block)))
    centres = unit[: max(1, len(block) // CLUSTER)]
    for _ in range(8):
        nearest = np.argmax(unit @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        centres = _directions(sums)[1]
    return block.append_column("cluster", pa.array(nearest, pa.int32()))


class Candidates:
    """Part of the table that anchors search."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.lengths, self.unit = _directions(vectors)

    def bounds(self, anchors: np.ndarray) -> np.ndarray:
        """For each candidate a number that its product with any of the anchors, divided by the anchor's length, doesn't exceed."""
        lengths, unit = _directions(anchors)
        centre = _directions(unit.sum(axis=0)[None])[1][0]
        angles = lambda directions: np.arccos(np.clip(directions @ centre, -1, 1))
        spread = angles(unit[lengths > 0]).max(initial=0) + 1e-6  # more than the rounding of angles
        if not centre.any():
            return self.lengths
        return self.lengths * (np.cos(np.maximum(angles(self.unit) - spread, 0)) + 1e-9)


def walk(candidates: Candidates, order: np.ndarray, bounds: np.ndarray, anchors: np.ndarray, asked: dict[str, np.ndarray], k: int, same: bool):
    """The ``k`` best candidates for each question: its number, the candidates' places and scores.

    A question (``anchor``, ``id``, ``label``, ``low``, ``high``) is for candidates of the same or of another label
    with a product from ``low`` to ``high``, best first and then by id. ``order`` sorts the candidates by ``bounds``."""
    lengths = _directions(anchors)[0][asked["anchor"]]
    floor = asked["low"].astype(np.float64)
    question, place, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, anchors.dtype)
    at, size, active = 0, 256, np.arange(len(floor))
    while at < len(order):
        active = active[lengths[active] * bounds[order[at]] >= floor[active]]
        if not len(active):
            break
        part = order[at : at + size]
        at, size = at + size, min(2 * size, 2_048)
        own, row = np.unique(asked["anchor"][active], return_inverse=True)
        products = (anchors[own] @ candidates.vectors[part].T)[row]
        fits = (candidates.labels[part] == asked["label"][active, None]) == same
        fits &= (candidates.ids[part] != asked["id"][active, None]) & (products <= asked["high"][active, None]) & (products >= floor[active, None])
        if len(part) > k:
            fits &= products >= np.partition(np.where(fits, products.astype(np.float64), -np.inf), -k, axis=1)[:, -k, None]
        i, j = np.nonzero(fits)
        question, place, score = np.append(question, active[i]), np.append(place, part[j]), np.append(score, products[i, j])
        best = np.lexsort([candidates.ids[place], -score, question])
        question, place, score = question[best], place[best], score[best]
        rank = np.arange(len(question)) - np.searchsorted(question, question)
        floor[question[rank == k - 1]] = score[rank == k - 1]
        question, place, score = question[rank < k], place[rank < k], score[rank < k]
    return question, place, score


def _search(k: int, same: bool):
    """Best rows of one part of the table for each anchor of a block, or for each of its limits."""

    def run(anchors: pa.Table, part: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(part):
            own, other = _matrix(anchors.column("vector"), len(anchors)), _matrix(part.column("vector"), len(part))
            if own.dtype != other.dtype:
                own, other = own.astype(np.int64), other.astype(np.int64)
            candidates = Candidates(part.column("vec_id").to_numpy(), part.column("label").to_numpy(), other)
            ids, labels, clusters = (anchors.column(name).to_numpy() for name in ("vec_id", "label", "cluster"))
            limits = anchors.column("limits").to_pylist()
            for cluster in np.unique(clusters):
                members = np.flatnonzero(clusters == cluster)
                bounds = candidates.bounds(own[members])
                order = np.argsort(-bounds, kind="stable")
                for some in np.split(members, range(TOGETHER, len(members), TOGETHER)):
                    pairs = [(i, j, *limit.values()) for i, row in enumerate(some) for j, limit in enumerate(limits[row])]
                    anchor, number = (np.array([pair[n] for pair in pairs], np.int64) for n in (0, 1))
                    low, high = (np.array([pair[n] for pair in pairs], np.int64) for n in (2, 3))
                    asked = {"anchor": anchor, "id": ids[some][anchor], "label": labels[some][anchor], "low": low, "high": high}
                    question, place, score = walk(candidates, order, bounds, own[some], asked, k, same)
                    found.append((asked["id"][question], number[question], candidates.ids[place], score.astype(np.int64)))
        columns = [np.concatenate(column) for column in zip(*found)] or [np.empty(0, np.int64)] * 4
        return pa.table([pa.array(column, pa.int64()) for column in columns], ["anchor_id", "number", "vec_id", "score"])

    return run


def hard_negatives(
    vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256, block: int = BLOCK, part: int = PART
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score from ``percent`` percent of the positive's
    score to all of it: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label`` (a whole number), and ``is_anchor`` is the condition on ``vec_id`` that chooses the
    anchors. Components are multiplied by ``scale`` and rounded down; a score is the inner product with the anchor. Higher scores
    come first, then smaller ids. An anchor's positives are the first other rows of its label. Where there are fewer rows than asked
    for, all are returned, and none for a positive whose score is negative.

    Rows without id, label or vector, or with null or non-finite components, take no part; zero vectors do. Vectors of different
    lengths don't meet. Of rows that repeat an id, the one with the least vector and label counts. Scores have to fit into a long.
    """
    usable = "vec_id IS NOT NULL AND label IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(usable).withColumn("vector", F.transform("vector", lambda x: F.floor(scale * x)))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("row")).select("vec_id", "row.*").withColumn("dim", F.size("vector"))
    rows = stored(rows, "labelled-vectors")
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    anchors = rows.where(is_anchor)
    blocks, parts = max(1, -(-anchors.count() // block)), max(1, -(-rows.count() // part))
    kind = "vec_id long, label long, vector array<bigint>, dim int, block int"
    anchors = anchors.select("vec_id", "label", "vector", "dim", deal(blocks).alias("block")).groupBy("dim", "block").applyInArrow(_cluster, f"{kind}, cluster int")
    anchors = stored(anchors, "anchors")
    # Every block of anchors meets every part of the table.
    table = rows.withColumn("part", deal(parts)).withColumn("block", everywhere(blocks))
    keys = ["dim", "block", "part"]

    def best(asking: DataFrame, k: int, same: bool) -> DataFrame:
        found = asking.withColumn("part", everywhere(parts)).groupBy(*keys).cogroup(table.groupBy(*keys)).applyInArrow(
            _search(k, same), "anchor_id long, number long, vec_id long, score long"
        )
        first = F.row_number().over(Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "vec_id"))
        return stored(found.withColumn("rank", first).where(F.col("rank") <= k), "best")

    limit = lambda low, high: F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))
    near = best(anchors.withColumn("limits", F.array(limit(F.lit(-(2**63)), F.lit(2**63 - 1)))), positives, True)
    near = near.where("score >= 0").select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("number"))
    # The least whole number that is percent percent of the positive's score, or more.
    low = F.expr(f"positive_score - positive_score * {100 - percent} div 100")
    limits = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct("number", limit(low, F.col("positive_score")).alias("limit")))).alias("limits"))
    limits = limits.withColumn("limits", F.col("limits.limit"))
    far = best(anchors.join(limits, "vec_id"), negatives, False).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    return near.join(far, ["anchor_id", "number"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
