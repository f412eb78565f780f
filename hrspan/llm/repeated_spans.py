"""Removal of long word sequences that occur more than once in a corpus.

A window of ``length`` words is an edge of the corpus' De Bruijn graph: it leads from its first
``length - 1`` words to its last. Edges that occur once carry no repeat; a run of repeated edges
is a repeated span. Looking at every edge on its own would shuffle a row for every word of the
corpus, so edges are compacted into paths first:

1. Each window is filed under its minimizer, the ``anchor``-word sequence in it with the smallest
   hash. Successive windows with one minimizer form a path, which its first and last window
   determine. A text of n words gives about 2 n / (length - anchor + 2) paths.
2. Paths join on their minimizer. A minimizer met once has no repeated window. One that always
   lies in the same path belongs to a nonbranching path, all of whose windows are repeated.
3. Where paths branch, equal ones are repeated as a whole. The windows of the others are read
   again from the source text, at the coordinates of one occurrence per distinct path, and
   compared window by window.

The outcome is exact: it depends on the windows alone, and every window of the corpus is judged.
Windows count as equal by two 64-bit hashes (minimizer, and path or window).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrspan.llm import words as W
from hrspan.llm.storage import stored

LENGTH = 50
ANCHOR = 6


def _argmin(values: np.ndarray, size: int) -> np.ndarray:
    """Position of the first smallest of every ``size`` consecutive values."""
    at, low, span = np.arange(len(values)), values, 1
    while 2 * span <= size:
        right = low[span:] < low[:-span]
        at, low, span = np.where(right, at[span:], at[:-span]), np.where(right, low[span:], low[:-span]), 2 * span
    if rest := size - span:
        at = np.where(low[rest:] < low[:-rest], at[rest:], at[:-rest])
    return at


def _paths(part: W.Slice, length: int, anchor: int) -> dict[str, np.ndarray]:
    """Paths of a slice: text number, first window's word number, windows, both hashes."""
    found = W.find_words(part.data, part.offsets, W.SPACED)
    starts = W.within_texts(found.first, length)
    if not len(starts):
        return {}
    hashes = W.hash_words(part.data, found)
    anchors = W.window_hashes(hashes, anchor)
    windows = W.window_hashes(hashes, length)
    least = _argmin(anchors, length - anchor + 1)[starts]
    new = np.flatnonzero(np.diff(least, prepend=-1))
    last = np.append(new[1:], len(starts)) - 1
    a, b = starts[new], starts[last]
    text = np.searchsorted(found.first, a, side="right") - 1
    path = W.combine(W.combine(windows[a], windows[b]), (b - a).astype(np.uint64))
    return {"text": text, "start": a - found.first[text], "n": b - a + 1, "node": anchors[least[new]], "path": path}


def _find_paths(length: int, anchor: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch.column("text")):
                if got := _paths(part, length, anchor):
                    rows = pa.array(got["text"] + part.first)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("doc_id").take(rows),
                            batch.column("text_key").take(rows),
                            pa.array(got["start"].astype(np.int32)),
                            pa.array(got["n"].astype(np.int32)),
                            pa.array(got["node"].view(np.int64)),
                            pa.array(got["path"].view(np.int64)),
                        ],
                        ["doc_id", "text_key", "start", "n", "node", "path"],
                    )

    return run


def _read_windows(length: int):
    """Hashes of the windows at given coordinates, one row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("paths")
            ends, paths = lists.offsets.to_numpy().astype(np.int64), lists.values
            field = {name: paths.field(name).to_numpy(zero_copy_only=False) for name in ("start", "n", "node", "once")}
            for part in W.slices(batch.column("text")):
                found = W.find_words(part.data, part.offsets, W.SPACED)
                windows = W.window_hashes(W.hash_words(part.data, found), length)
                own = slice(ends[part.first], ends[part.first + len(part)])
                text = np.repeat(np.arange(len(part)), np.diff(ends[part.first : part.first + len(part) + 1]))
                n = field["n"][own].astype(np.int64)
                within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                start = np.repeat(field["start"][own].astype(np.int64), n) + within
                text = np.repeat(text, n)
                rows = pa.array(text + part.first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(rows),
                        batch.column("text_key").take(rows),
                        pa.array(start.astype(np.int32)),
                        pa.array(np.repeat(field["node"][own], n)),
                        pa.array(windows[found.first[text] + start].view(np.int64)),
                        pa.array(np.repeat(field["once"][own], n)),
                    ],
                    ["doc_id", "text_key", "start", "node", "window", "once"],
                )

    return run


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")


def repeated_spans(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Where repeated windows start: rows ``doc_id, text_key, start, n``, for ``n`` successive
    windows of ``length`` words from word ``start`` on (from 0). ``text_key`` is xxhash64 of the
    text, which tells rows apart that share an id. Rows without doc_id or text have none."""
    keyed = _keyed(docs).where("doc_id is not null and text is not null")
    coordinates = "doc_id long, text_key long, start int, n int"
    paths = stored(keyed.mapInArrow(_find_paths(length, anchor), f"{coordinates}, node long, path long"), "paths")
    nodes = paths.groupBy("node").agg(F.count("*").alias("met"), F.min("path").alias("low"), F.max("path").alias("high"))
    repeated = stored(paths.join(nodes.where("met > 1"), "node").withColumn("branches", F.expr("low < high")).drop("met", "low", "high"), "repeated")
    branching = repeated.where("branches")
    place = F.struct("doc_id", "text_key", "start", "n")
    distinct = stored(branching.groupBy("node", "path").agg(F.count("*").alias("met"), F.min(place).alias("at")), "branching")
    whole = branching.join(distinct.where("met > 1").select("node", "path"), ["node", "path"])
    sample = distinct.groupBy("at.doc_id", "at.text_key").agg(
        F.collect_list(F.struct("at.start", "at.n", "node", F.expr("met = 1").alias("once"))).alias("paths")
    )
    windows = keyed.join(sample, ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"])
    windows = stored(
        windows.select("doc_id", "text_key", "text", "paths").mapInArrow(
            _read_windows(length), "doc_id long, text_key long, start int, node long, window long, once boolean"
        ),
        "windows",
    )
    shared = windows.groupBy("node", "window").count().where("count > 1").drop("count")
    single = windows.where("once").join(shared, ["node", "window"]).withColumn("n", F.lit(1))
    columns = ["doc_id", "text_key", "start", "n"]
    return repeated.where("not branches").select(columns).union(whole.select(columns)).union(single.select(columns))


def _cut(length: int):
    """Take the words under repeated windows out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, removed, kept_texts = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                tokens = raw.split()
                cut = 0
                if spans.is_valid:
                    edge = np.zeros(len(tokens) + 1, np.int64)
                    start, n = (spans.values.field(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("start", "n"))
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + n - 1 + length, -1)
                    keep = np.cumsum(edge[:-1]) == 0
                    tokens = [token for token, stays in zip(tokens, keep.tolist()) if stays]
                    cut = len(keep) - len(tokens)
                n_words.append(len(tokens) + cut)
                removed.append(cut)
                kept_texts.append(b" ".join(tokens))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept_texts, pa.binary()).cast(pa.string())],
                ["row", "n_words", "n_removed", "kept"],
            )

    return run


def remove_repeated_spans(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Remove every word under a window of ``length`` words that also starts elsewhere.

    Words are runs of anything but space and 0x09-0x0D. Returns ``row`` (a struct of all columns
    of ``docs`` but the text, so that their names can't clash), ``n_words``, ``n_removed`` and
    ``kept``, the words that stay, joined by single spaces.

    Both places of a repeat lose it, whether in one text or in two. A null text has no words. A row
    without doc_id keeps its text and counts nowhere as the other place. Rows that repeat as a whole
    are repeats of each other; an empty table gives an empty result.
    """
    spans = repeated_spans(docs, length, anchor).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    spans = spans.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "spans")
    rows = docs.select(
        F.struct(*[c for c in docs.columns if c != "text"]).alias("row"),
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"), "text",
    )
    joined = rows.join(spans, ["id", "key"], "left").select("row", "text", "spans")
    kind = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(_cut(length), f"row {kind}, n_words long, n_removed long, kept string")
