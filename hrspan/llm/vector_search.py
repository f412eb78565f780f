"""Approximate nearest neighbours by largest inner product.

Distinct vectors are dealt to shards of bounded size. Each shard gets a hierarchical navigable
small-world graph (Malkov and Yashunin, 2018): nodes are in order of their level, so that each layer is the
first rows of a flat array of neighbours. Queries go to all shards in blocks, and the shards' results are merged.

Inner products become distances by one more coordinate, which gives all vectors the same length
(Bachrach et al., 2014). Insertion and search work on many vectors at once. Scores are computed
from the original vectors in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrspan.llm.storage import stored

SHARD = 8_192
QUERY_BLOCK = 4_096
LINKS = 16  # of a node in the upper layers; twice as many in the lowest
WIDTH = 96  # vectors that a search keeps in view
_EXACT = 1_024
_BATCH = 2_048
_AT_ONCE = 4


class Graph:
    """A hierarchical graph over the rows of ``vectors``; ``layers[k][i]`` are the neighbours of node
    ``i`` in layer ``k`` (0 is the lowest, -1 no neighbour)."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        squares = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
        extra = np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))
        self.points = np.column_stack([vectors, extra]).astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 0) -> Graph:
        """Graph over vectors that are in random order. A share of 1 / LINKS of each layer's nodes is
        in the next one too; layers are built from the top."""
        graph = cls(vectors, [])
        sizes = [len(vectors)]
        while sizes[-1] > LINKS:
            sizes.append(sizes[-1] // LINKS)
        for k, size in reversed(list(enumerate(sizes))):
            links = np.full((size, LINKS if k else 2 * LINKS), -1, np.int32)
            graph.layers.insert(0, links)
            done = min(size, _EXACT)
            graph._insert(links, np.arange(done), np.tile(np.arange(done), (done, 1)))
            while done < size:
                new = np.arange(done, min(size, 2 * done, done + _BATCH))
                near, _ = graph.search(graph.points[new], WIDTH // 2, below=done)
                graph._insert(links, new, np.hstack([near, graph._nearest(new, LINKS)]))
                done = new[-1] + 1
        return graph

    def _distances(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        difference = a - b
        return np.einsum("...j,...j->...", difference, difference)

    def _nearest(self, nodes: np.ndarray, k: int) -> np.ndarray:
        """The ``k`` nearest of ``nodes`` to each of them."""
        own = self.points[nodes]
        squares = np.einsum("ij,ij->i", own, own)
        distances = squares - 2 * own @ own.T
        np.fill_diagonal(distances, np.inf)
        k = min(k, len(nodes) - 1)
        return nodes[np.argpartition(distances, k - 1, axis=1)[:, :k]] if k > 0 else np.empty((len(nodes), 0), np.int64)

    def _insert(self, links: np.ndarray, new: np.ndarray, candidates: np.ndarray) -> None:
        """Link new nodes to the best of their candidates, and those back to them."""
        for i in range(0, len(new), 256):
            links[new[i : i + 256]] = self._choose(new[i : i + 256], candidates[i : i + 256], links.shape[1])
        source = np.repeat(new, links.shape[1])
        target = links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort([self._distances(self.points[source], self.points[target]), target])
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        rank = np.arange(len(target)) - np.repeat(first, count)
        back = np.full((len(nodes), links.shape[1]), -1, np.int64)
        fits = rank < links.shape[1]
        back[np.repeat(np.arange(len(nodes)), count)[fits], rank[fits]] = source[fits]
        for i in range(0, len(nodes), 256):
            own = nodes[i : i + 256]
            links[own] = self._choose(own, np.hstack([links[own], back[i : i + 256]]), links.shape[1])

    def _choose(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """The ``k`` candidates to link each node to: from the nearest on, those nearer to the node than to
        any chosen one, then the nearest of the rest."""
        distances = self._distances(self.points[nodes][:, None], self.points[candidates])
        distances[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
        order = np.argsort(distances, axis=1, kind="stable")[:, : 3 * k]
        candidates, distances = np.take_along_axis(candidates, order, 1), np.take_along_axis(distances, order, 1)
        repeated = np.zeros(candidates.shape, bool)
        by_id = np.argsort(candidates, axis=1, kind="stable")
        same = np.diff(np.take_along_axis(candidates, by_id, 1), axis=1, prepend=-2) == 0
        np.put_along_axis(repeated, by_id, same, 1)
        distances[repeated] = np.inf
        points = self.points[candidates]
        squares = np.einsum("ijk,ijk->ij", points, points)
        between = squares[:, :, None] + squares[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
        chosen, nearest = np.zeros(candidates.shape, bool), np.full(candidates.shape, np.inf, np.float32)
        for i in range(candidates.shape[1]):
            take = (distances[:, i] < nearest[:, i]) & (chosen.sum(axis=1) < k)
            chosen[:, i] = take
            nearest = np.where(take[:, None], np.minimum(nearest, between[:, i]), nearest)
        rank = np.where(np.isinf(distances), 3.0, np.where(chosen, 1.0, 2.0))
        order = np.argsort(rank, axis=1, kind="stable")[:, :k]
        out = np.where(np.take_along_axis(rank, order, 1) < 3, np.take_along_axis(candidates, order, 1), -1)
        return np.pad(out, ((0, 0), (0, k - out.shape[1])), constant_values=-1)

    def search(self, queries: np.ndarray, width: int, below: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """For each query (a point with its additional coordinate) the ``width`` nearest nodes
        found, nearest first, and their distances; -1 where there are fewer. Only nodes ``below`` a
        number are in the lowest layer yet, while that is being built."""
        near = np.zeros((len(queries), 1), np.int64)
        for k, links in reversed(list(enumerate(self.layers))):
            near, distances = self._walk(links, queries, near, width if k == 0 else _AT_ONCE, below if k == 0 else None)
        return near, distances

    def _walk(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int, below: int | None) -> tuple[np.ndarray, np.ndarray]:
        n, size = len(queries), below or len(links)
        seen = np.zeros((n, size + 1), bool)
        seen[:, -1] = True  # "no neighbour" is -1
        rows = np.arange(n)[:, None]
        view = np.full((n, width), -1, np.int64)
        far = np.full((n, width), np.inf, np.float32)
        start = start[:, :width]
        view[:, : start.shape[1]] = start
        far[:, : start.shape[1]] = np.where(start >= 0, self._distances(queries[:, None], self.points[start]), np.inf)
        seen[rows, start] = True
        done = view < 0
        active = np.arange(n)
        while len(active):
            waiting = np.where(done[active], np.inf, far[active])
            at_once = min(_AT_ONCE, width)
            pick = np.argpartition(waiting, at_once - 1, axis=1)[:, :at_once]
            valid = ~np.isinf(np.take_along_axis(waiting, pick, 1))
            active, pick, valid = (x[valid.any(axis=1)] for x in (active, pick, valid))
            if not len(active):
                break
            own = active[:, None]
            done[own, pick] = True
            new = np.where(valid[:, :, None], links[view[own, pick]], -1).reshape(len(active), -1)
            i, j = np.nonzero(~seen[own, new])
            nodes = new[i, j]
            _, first = np.unique(i * (size + 1) + nodes, return_index=True)
            i, j, nodes = i[first], j[first], nodes[first]
            seen[active[i], nodes] = True
            distances = np.full(new.shape, np.inf, np.float32)
            distances[i, j] = self._distances(queries[active[i]], self.points[nodes])
            all_far = np.hstack([far[active], distances])
            best = np.argpartition(all_far, width - 1, axis=1)[:, :width]
            far[active] = np.take_along_axis(all_far, best, 1)
            view[active] = np.take_along_axis(np.hstack([view[active], new]), best, 1)
            done[active] = np.take_along_axis(np.hstack([done[active], np.isinf(distances)]), best, 1)
        order = np.argsort(far, axis=1, kind="stable")
        far = np.take_along_axis(far, order, 1)
        return np.where(np.isinf(far), -1, np.take_along_axis(view, order, 1)), far


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(column), -1)


def _build(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("order")
    vectors = _matrix(shard.column("vector"))
    graph = Graph.build(vectors)
    ends = np.cumsum([0, *(x.size for x in graph.layers)])
    return pa.table({
        "dim": shard.column("dim")[:1], "shard": shard.column("shard")[:1],
        "items": pa.array([shard.column("item").to_numpy()]), "vectors": pa.array([vectors.ravel()]),
        "rows": pa.array([[len(x) for x in graph.layers]], pa.list_(pa.int32())),
        "neighbours": pa.array([np.concatenate([x.ravel() for x in graph.layers])]) if ends[-1] else pa.array([[]], pa.list_(pa.int32())),
    })


def _search(k: int, width: int):
    def run(shard: pa.Table, queries: pa.Table) -> pa.Table:
        names = {"query": pa.int64(), "item": pa.int64(), "score": pa.float64()}
        if not len(shard) or not len(queries):
            return pa.table({name: pa.array([], kind) for name, kind in names.items()})
        items = shard.column("items")[0].values.to_numpy()
        vectors = shard.column("vectors")[0].values.to_numpy().reshape(len(items), -1)
        rows, flat = shard.column("rows")[0].as_py(), shard.column("neighbours")[0].values.to_numpy()
        layers, at = [], 0
        for i, n in enumerate(rows):
            size = n * (LINKS if i else 2 * LINKS)
            layers.append(flat[at : at + size].reshape(n, -1))
            at += size
        graph, wanted, found = Graph(vectors, layers), _matrix(queries.column("vector")), []
        for i in range(0, len(wanted), 1024):
            points = np.column_stack([wanted[i : i + 1024], np.zeros(len(wanted[i : i + 1024]), np.float32)])
            found.append(graph.search(points, width)[0])
        found = np.concatenate(found)
        query, place = np.nonzero(found >= 0)
        node = found[query, place]
        scores = np.empty(len(node))
        for i in range(0, len(node), 65_536):
            part = slice(i, i + 65_536)
            scores[part] = (wanted[query[part]].astype(np.float64) * vectors[node[part]].astype(np.float64)).sum(axis=1)
        order = np.lexsort([items[node], -scores, query])
        query, node, scores = query[order], node[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < k
        return pa.table([queries.column("item").combine_chunks().take(pa.array(query[best])), pa.array(items[node[best]]), pa.array(scores[best])], list(names))

    return run


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 20, shard: int = SHARD, width: int = WIDTH) -> DataFrame:
    """The ``k`` nearest other rows of each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding`` (an array of numbers), and ``is_query`` is the condition
    on ``vec_id`` that chooses the queries. Nearest is the largest inner product, then the smaller id.

    Vectors that are null, all zero, or hold null or non-finite components take no part, nor do rows
    without id. Vectors of different lengths don't meet. Equal vectors are one node of the index, so they are found
    together whatever their number. Rows that repeat an id count once. With fewer candidates than ``k``, all
    that are found are returned.
    """
    usable = F.expr(
        "vec_id IS NOT NULL AND vector IS NOT NULL AND exists(vector, x -> x <> 0)"
        " AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < float('Infinity'))"
    )
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("vector"))
    rows = stored(rows.where(usable).distinct(), "vectors")
    # Of equal vectors, k + 1 ids are enough to answer any query. Spark drops others before the shuffle.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    nodes = rows.withColumn("rank", first).where(F.col("rank") <= k + 1)
    nodes = nodes.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    nodes = stored(nodes.select(F.col("ids")[0].alias("item"), "vector", "ids", F.size("vector").alias("dim")), "nodes")
    shards = max(1, -(-nodes.count() // shard))
    order = F.xxhash64("item")
    dealt = nodes.select("dim", F.pmod(order, F.lit(shards)).cast("int").alias("shard"), "item", "vector", F.xxhash64("item", F.lit(1)).alias("order"))
    index = dealt.groupBy("dim", "shard").applyInArrow(
        _build, "dim int, shard int, items array<long>, vectors array<float>, rows array<int>, neighbours array<int>"
    )
    index = stored(index, "graphs")
    queries = rows.where(is_query)
    asked = stored(queries.groupBy("vector").agg(F.min("vec_id").alias("item")).withColumn("dim", F.size("vector")), "queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked_all = asked.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int"))
    asked_all = asked_all.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["dim", "shard", "block"]
    found = index.groupBy(*keys).cogroup(asked_all.groupBy(*keys)).applyInArrow(_search(k + 1, width), "query long, item long, score double")
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "item"))
    found = found.withColumn("rank", best).where(F.col("rank") <= k + 1).drop("rank")
    found = found.join(nodes.select("item", "ids"), "item")
    named = queries.join(asked.select("vector", F.col("item").alias("query")), "vector").select(F.col("vec_id").alias("query_id"), "query")
    pairs = named.join(found, "query").select("query_id", F.explode("ids").alias("vec_id"), "score").where("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
