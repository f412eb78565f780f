"""Language identification by multinomial naive Bayes over hashed character n-grams.

Texts are read as code points, lowered in ASCII. Each n-gram of 1 to 4 of them hashes to one of 2^15 features. A bounded
number of labelled rows gives the counts, the matrix of log-probabilities is broadcast, and whole texts are scored by adding up its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrspan.llm import words as W

if TYPE_CHECKING:  # workers do without it
    import pandas as pd

FEATURES = 1 << 15
SIZES = (1, 2, 3, 4)
#: About how many labelled rows a model is fitted on, at most; hashes of their ids choose them.
TRAIN_ROWS = 20_000
#: About how many of them each language gets before the rest is shared out by size, where it has as many.
LANGUAGE_ROWS = 500
SMOOTHING = 0.5
UNKNOWN = "und"


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the features, and how many of them come before each text's start. An
    n-gram lies within one text."""
    starts = (data & 0xC0) != 0x80  # of characters
    offsets = np.concatenate([[0], np.cumsum(starts)])[offsets]
    data = np.frombuffer(W.LOWER[data].tobytes().decode().encode("utf-32-le"), "<u4")
    data = np.where(data < 0x41, np.uint32(0x20), data)  # digits and signs say nothing
    whole, sizes = np.ones(len(data), bool), np.diff(offsets)  # whether an n-gram from here ends in its text
    code = np.zeros(len(data), np.uint32)
    for n in range(1, max(SIZES) + 1):
        code = code[: max(0, len(data) - n + 1)] * np.uint32(0x01000193) + data[n - 1 :] + np.uint32(n)
        last = offsets[1:] - (n - 1)
        whole[last[(n > 1) & (last >= offsets[:-1])]] = False
        if n in SIZES:
            hashed = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            ends = np.concatenate([[0], np.cumsum(np.maximum(sizes - (n - 1), 0))])
            yield (hashed >> np.uint32(32 - 15)).astype(np.int32)[whole[: len(code)]], ends


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feature counts of each language in a partition."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for part in W.slices(batch.column("text")):
            own = langs[part.first : part.first + len(part)]
            for lang in set(own):
                total = totals.setdefault(lang, np.zeros(FEATURES, np.int64))
                for features, ends in _features(part.data, part.offsets):
                    for i in np.flatnonzero(own == lang):
                        total += np.bincount(features[ends[i] : ends[i + 1]], minlength=FEATURES)
    for lang, total in totals.items():
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(met), pa.string()), pa.array(met), pa.array(total[met])], ["lang", "feature", "n"])


class Model:
    """Languages, and the log-probability of each feature in each."""

    def __init__(self, counts: pd.DataFrame):
        self.langs = sorted(counts["lang"].unique())
        table = np.full((FEATURES, len(self.langs)), SMOOTHING)
        table[counts["feature"], np.searchsorted(self.langs, counts["lang"])] += counts["n"]
        self.weights = np.log(table / table.sum(axis=0)).astype(np.float32)

    def score(self, part: W.Slice) -> tuple[np.ndarray, np.ndarray]:
        """Most likely language's number for each text, and its probability by the mean evidence of
        a text's n-grams, which unlike their sum does not go to 0 or 1 with its length."""
        total, n = np.zeros((len(part), len(self.langs))), np.zeros(len(part))
        for features, ends in _features(part.data, part.offsets):
            for k in range(len(self.langs)):
                sums = np.concatenate([[0.0], np.cumsum(self.weights[:, k][features], dtype=np.float64)])
                total[:, k] += np.diff(sums[ends])
            n += np.diff(ends)
        best = total.argmax(axis=1)
        total = (total - total.max(axis=1, keepdims=True)) / np.maximum(n, 1)[:, None] * 20
        return best, 1 / np.exp(total).sum(axis=1)


def _shares(sizes: dict[str, int], train_rows: int) -> dict[str, float]:
    """Share of each language's rows to learn from, about ``train_rows`` in all."""
    least = min(LANGUAGE_ROWS, train_rows / max(1, len(sizes)))
    first = {lang: min(n, least) for lang, n in sizes.items()}
    left = sum(sizes.values()) - sum(first.values())
    more = min(1, max(0, train_rows - sum(first.values())) / max(1, left))
    return {lang: (first[lang] + (n - first[lang]) * more) / n for lang, n in sizes.items()}


def fit_languages(docs: DataFrame, train_rows: int = TRAIN_ROWS) -> Model | None:
    """Fit on rows of ``docs`` with ``text`` and ``lang``; None if there is no such row."""
    labelled = docs.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    shares = _shares({r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}, train_rows)
    if not shares:
        return None
    shares = docs.sparkSession.createDataFrame(list(shares.items()), "lang string, share double")
    chosen = labelled.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    chosen = chosen.select("text", "lang")
    chosen = chosen.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    counts = chosen.mapInArrow(_counts, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    return Model(counts) if len(counts) else None


def predict_language(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``row``, a struct of the columns but the text.

    A text that is null or has no letter is ``und`` with score 0, as is every text without a model.
    Rows are scored one by one: neither order nor repetition matters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            langs, scores = [], []
            lettered = batch.column("lettered").to_pylist()
            for part in W.slices(batch.column("text")):
                best, score = model.score(part) if model else (np.zeros(len(part), int), np.zeros(len(part)))
                for k, p, known in zip(best.tolist(), score.tolist(), lettered[part.first :]):
                    langs.append(model.langs[k] if known and model else UNKNOWN)
                    scores.append(p if known and model else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["row", "lang_pred", "score"])

    rows = docs.select(
        F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text",
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"),
    )
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")
