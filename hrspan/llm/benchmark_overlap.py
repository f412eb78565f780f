"""Benchmark decontamination: find and remove benchmark passages in training texts.

Words are runs of ASCII letters and digits and of anything beyond ASCII, in lower case. Every
window of ``n`` successive words of a benchmark item is looked for; an item of fewer words is one
window. The windows' hashes are broadcast as a filter, documents are scanned once without a
shuffle, and each hit is verified by a digest of its words. The benchmark's size is measured first:
one too large to broadcast is cut into parts that are searched one after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrspan.llm import words as W
from hrspan.llm.storage import small_batches, stored

WINDOW = 10
#: Bytes of benchmark text that are searched at once; about five times as much is broadcast.
PART_BYTES = 16 << 20

_SPANS = "array<struct<start:int,n:int>>"
_FILTER_BITS = 20


def _digest(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> int:
    """Digest of successive words."""
    raw = data[starts[0] : ends[-1]].tobytes()
    text = b" ".join(raw[a:b] for a, b in zip((starts - starts[0]).tolist(), (ends - starts[0]).tolist()))
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little")


class Windows:
    """Windows of benchmark items: hashes by window length, and the items of each digest."""

    def __init__(self, texts: pa.Array, items: list[str | None], n: int):
        hashes: dict[int, list[np.ndarray]] = {}
        pairs = []
        for part in W.slices(texts):
            data = W.LOWER[part.data]
            found = W.find_words(data, part.offsets, W.ALNUM)
            own = W.hash_words(data, found)
            for i in range(len(part)):
                a, b = found.first[i], found.first[i + 1]
                if a == b:
                    continue
                size = min(n, b - a)
                hashes.setdefault(int(size), []).append(W.window_hashes(own[a:b], size))
                for j in range(a, b - size + 1):
                    pairs.append((_digest(data, found.starts[j : j + size], found.ends[j : j + size]), part.first + i))
        self.hashes = {size: np.unique(np.concatenate(x)) for size, x in hashes.items()}
        self.filters = {}
        for size, x in self.hashes.items():
            self.filters[size] = np.zeros(1 << _FILTER_BITS, bool)
            self.filters[size][self._short(x)] = True
        pairs = np.array(sorted(set(pairs)), np.uint64).reshape(-1, 2)
        self.digests, first = np.unique(pairs[:, 0], return_index=True)
        self.ends = np.append(first, len(pairs))
        self.owners = pairs[:, 1].astype(np.int64)
        self.items = items

    @staticmethod
    def _short(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def search(self, part: W.Slice) -> tuple[W.Words, np.ndarray, list[set[int]]]:
        """The words of a slice, whether each is hit, and the items found in each text."""
        data = W.LOWER[part.data]
        found = W.find_words(data, part.offsets, W.ALNUM)
        own = W.hash_words(data, found)
        edge, items = np.zeros(len(own) + 1, np.int64), [set() for _ in range(len(part))]
        for size, hashes in self.hashes.items():
            windows = W.window_hashes(own, size)
            at = np.flatnonzero(self.filters[size][self._short(windows)])
            at = at[np.isin(windows[at], hashes)]
            text = np.searchsorted(found.first, at, side="right") - 1
            inside = at + size <= found.first[text + 1]
            for i, t in zip(at[inside].tolist(), text[inside].tolist()):
                digest = np.uint64(_digest(data, found.starts[i : i + size], found.ends[i : i + size]))
                k = int(np.searchsorted(self.digests, digest))
                if k < len(self.digests) and self.digests[k] == digest:
                    edge[i] += 1
                    edge[i + size] -= 1
                    items[t].update(self.owners[self.ends[k] : self.ends[k + 1]].tolist())
        return found, np.cumsum(edge[:-1]) > 0, items


def _runs(hit: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False))
    return [{"start": a, "n": b - a} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]


def _search(windows):
    """Function of a text, and of the spans and items found in it so far, that adds those of ``windows``."""

    @F.arrow_udf(f"n_words long, spans {_SPANS}, items array<string>")
    def search(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        index = windows.value
        for texts, spans, items in columns:
            spans, items, n_words = spans.to_pylist(), items.to_pylist(), []
            for part in W.slices(texts):
                found, hit, met = index.search(part)
                for i in range(len(part)):
                    a, b = found.first[i], found.first[i + 1]
                    row = part.first + i
                    own = hit[a:b]
                    for span in spans[row]:
                        own[span["start"] : span["start"] + span["n"]] = True
                    n_words.append(int(b - a))
                    spans[row] = _runs(own)
                    names = {index.items[k] for k in met[i]} - {None}
                    items[row] = sorted(names.union(items[row]))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("n", pa.int32())]))
            yield pa.StructArray.from_arrays(
                [pa.array(n_words, pa.int64()), pa.array(spans, kind), pa.array(items, pa.list_(pa.string()))], ["n_words", "spans", "items"]
            )

    return search.asNondeterministic()  # else it would run once more for a filter on its result


def count_words(text: Column) -> Column:
    """Number of words of a text, by the same rule as for windows."""
    return F.size(F.filter(F.split(text, r"[\x00-/:-@\[-`{-\x7F]+"), lambda word: word != ""))


def find_benchmark(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW, part_bytes: int = PART_BYTES, with_text: bool = False) -> DataFrame:
    """Where texts repeat windows of benchmark items (columns ``item_id, text``).

    Returns ``row`` (a struct of all columns of ``docs`` but the text), ``n_words``, ``spans``
    (runs of hit words as ``start`` and ``n``, from word 0), ``items`` (sorted ids, as strings, of
    the items that have a window in the text) and, if asked for, the ``text``.

    A null or empty text has no words and an item without words no window. An item without an id
    marks words but is not listed; an id that repeats is listed once. Without a benchmark nothing is
    hit. Rows are judged one by one, so repeated rows get equal results.
    """
    spark = docs.sparkSession
    small_batches(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    found = docs.select(
        F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), F.lit(0).cast("long").alias("n_words"),
        F.expr(f"cast(array() AS {_SPANS})").alias("spans"), F.expr("cast(array() AS array<string>)").alias("items"), "text",
    )
    for k in range(parts):
        own = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(parts)) == k).toArrow()
        texts = pa.concat_arrays(own.column("text").chunks) if len(own) else pa.array([], pa.string())
        windows = spark.sparkContext.broadcast(Windows(texts, own.column("item_id").to_pylist(), n))
        found = found.select("row", "text", _search(windows)("text", "spans", "items").alias("found")).select("row", "found.*", "text")
        if k < parts - 1:
            found = stored(found, "searched")
    return found if with_text else found.drop("text")


def _without_spans(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    for column, spans in columns:
        spans, texts = spans.to_pylist(), column.to_pylist()
        for part in W.slices(column):
            found = W.find_words(part.data, part.offsets, W.ALNUM)
            for i in range(len(part)):
                if own := spans[part.first + i]:
                    a, at, kept = found.first[i], part.offsets[i], []
                    for span in own:
                        kept.append(part.data[at : found.starts[a + span["start"]]].tobytes())
                        at = found.ends[a + span["start"] + span["n"] - 1]
                    kept.append(part.data[at : part.offsets[i + 1]].tobytes())
                    texts[part.first + i] = b"".join(kept).decode()
        yield pa.array(texts, pa.string())


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW, whole: bool = True) -> DataFrame:
    """``docs`` without benchmark passages, with the same columns: without the documents that
    hold one if ``whole``, else without the hit words alone."""
    found = find_benchmark(docs, benchmark, n, with_text=True)
    if whole:
        kept = found.where("size(spans) = 0")
    else:
        kept = found.select("row", F.arrow_udf(_without_spans, "string")("text", "spans").alias("text"))
    return kept.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
