"""Toxic documents, also where offensive words are disguised.

A disguised word is read as the output of a noisy channel: the writer meant a word and replaced letters
by digits and signs that look alike, repeated letters or set them apart. All readings of such a token
form a lattice of characters; Viterbi decoding under a language model of character trigrams, counted
over the whole corpus, finds the likeliest. Plain words are their own reading.

Words that mark toxic texts are learned from labelled documents: those met in clearly more contexts of
toxic than of other texts. A logistic regression then turns how many of them a text has into a score.

Some disguises leave letters alone: a word split by spaces, with a letter doubled, or with its first or last letter
masked. Decoding all words for them would cost more than all else. So only readings that are marking words are
looked for, and one counts unless what is written are common words themselves.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrspan.llm import words as W
from hrspan.llm.storage import small_batches, stored

if TYPE_CHECKING:  # workers do without it
    import pandas as pd

#: About how many labelled documents are learned from, at most; hashes of their ids choose them.
TRAIN_ROWS = 20_000
#: Least evidence (G-test) for a word, and least share of its contexts that are toxic.
MIN_EVIDENCE, MIN_SHARE = 20.0, 0.5
#: Contexts of other texts from which a word is common.
COMMON = 5
#: Pieces that a split word may have, and its letters (bytes); and doubled letters that are each taken back alone.
PIECES, SPLIT_BYTES, DOUBLED = 4, 20, 3

#: Letters that signs and digits stand for.
LOOKS_LIKE = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "*": "abcdefghijklmnopqrstuvwxyz", "#": "abcdefghijklmnopqrstuvwxyz",
}
_APART = "-_.~*"
_SYMBOLS = 28  # word boundary, a-z, any other letter

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_SIGN = np.zeros(256, bool)
_SIGN[[ord(c) for c in {*LOOKS_LIKE, *_APART} - {"."}]] = True  # a dot counts only within a word
#: What is not punctuation around a word.
_CORE = W.ALNUM.copy()
_CORE[[ord(c) for c in "@$|+"]] = True
#: Words of one letter in languages that have some, such as English, French and Spanish.
_ONE_LETTER = "aeiouyà"
_SYMBOL = np.zeros(256, np.int32)
_SYMBOL[0x61:0x7B] = np.arange(1, 27)
_SYMBOL[0x41:0x5B] = np.arange(1, 27)
_SYMBOL[0x80:] = 27


def _trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_SYMBOLS**3, np.int64)
    for batch in batches:
        for part in W.slices(batch.column("text")):
            s = np.concatenate([[0], _SYMBOL[part.data], [0]])
            total += np.bincount((s[:-2] * _SYMBOLS + s[1:-1]) * _SYMBOLS + s[2:], minlength=len(total))
    met = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["code", "n"])


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of each character (boundary, a-z, other) after two others, from all texts."""
    counts = docs.select("text").mapInArrow(_trigrams, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    table = np.full(_SYMBOLS**3, 0.05)
    table[counts["code"]] += counts["n"]
    table = table.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    return np.log(table / table.sum(axis=2, keepdims=True))


class Reader:
    """Restores disguised words."""

    def __init__(self, model: np.ndarray):
        self.model, self.known = model.tolist(), {}

    def read(self, token: str) -> str:
        """The likeliest word behind a token (in lower case), by Viterbi decoding."""
        if (word := self.known.get(token)) is None:
            word = self._decode(token)
            if len(self.known) > 50_000:
                self.known.clear()
            if len(token) <= 80:  # longer ones hardly repeat, and would fill the memory
                self.known[token] = word
        return word

    def _decode(self, token: str) -> str:
        # By the last two symbols: log-probability and text, as letters linked to those before them.
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for match in re.finditer(r"(.)\1*", token, re.DOTALL):
            sign, n = match[1], len(match[0])
            options = []  # readings of the run, with the channel's log-probability
            for letter in LOOKS_LIKE.get(sign, "" if sign in _APART else sign):
                cost = -math.log(len(LOOKS_LIKE.get(sign, "x")))
                once = 0.95 if n == 1 else 0.02 if n == 2 else 0.6
                options.append((letter, cost + math.log(once)))
                if n > 1:
                    options.append((letter * 2, cost + math.log(1 - once)))
            if sign in _APART:
                options.append(("", math.log(0.5)))
            new: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (score, text) in paths.items():
                for letters, cost in options:
                    x, y, total = a, b, score + cost
                    for c in letters:
                        z = ord(c) - 96 if "a" <= c <= "z" else 27
                        total += self.model[x][y][z]
                        x, y = y, z
                    if (x, y) not in new or total > new[x, y][0]:
                        new[x, y] = (total, (text, letters))
            paths = new
        text = max(((score + self.model[a][b][0], text) for (a, b), (score, text) in paths.items()), key=lambda path: path[0])[1]
        word = []
        while text:
            text, letters = text
            word.append(letters)
        return "".join(reversed(word))


_LONG_RUN = re.compile(r"(.)\1{3,}", re.DOTALL)
_HEAD = re.compile(r"[^\w@$!|+(]+")
_TAIL = re.compile(r"(?:[^\w@$|+]|([$&%*#@!])\1+)++")  # read backwards, which takes linear time


def _bare(raw: np.ndarray) -> str:
    """A token without the punctuation around it, and with no character more than three times in a row."""
    token = _LONG_RUN.sub(r"\1\1\1", raw.tobytes().decode(errors="replace"))
    token = token[m.end() :] if (m := _HEAD.match(token)) else token
    return token[: len(token) - m.end()] if (m := _TAIL.match(token[::-1])) else token


def disguised(part: W.Slice, data: np.ndarray, reader: Reader) -> Iterator[tuple[int, str]]:
    """Restored words of a slice (its bytes in lower case) that may have been disguised, with the
    number of their text: tokens of any length that hold a look-alike or a sign or repeat a letter three times,
    and runs of three or more characters set apart by spaces."""
    found = W.find_words(data, part.offsets, W.SPACED)
    if not len(found.starts):
        return
    before = lambda flags: np.concatenate([[0], np.cumsum(flags)])
    dots = np.append((data[:-1] == ord(".")) & (_LETTER | _SIGN)[data[1:]], False)
    signs = before(_SIGN[data] | dots)
    same = data[1:] == data[:-1]
    triple = before(np.concatenate([[False, False], same[1:] & same[:-1] & _LETTER[data[2:]]])[: len(data)])
    a, b = found.starts, found.ends
    mixed = (b - a > 1) & (signs[b] > signs[a])
    repeated = triple[b] > triple[np.minimum(a + 2, b)]
    text_of = lambda i: int(np.searchsorted(found.first, i, side="right")) - 1
    for i in np.flatnonzero(mixed | repeated).tolist():
        token = _bare(data[a[i] : b[i]])
        if len(token) > 1 and (not token.isalpha() or re.search(r"(.)\1\1", token)):
            yield text_of(i), reader.read(token)
    yield from _spelled_out(data, found, reader)


def _spelled_out(data: np.ndarray, found: W.Words, reader: Reader) -> Iterator[tuple[int, str]]:
    """Words whose letters are set apart by spaces, with the number of their text. Punctuation around
    a letter ends a word, as does the end of a text."""
    a, b = found.starts, found.ends
    core = _CORE[data]
    quotes = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))  # typographic punctuation, of three bytes
    for k in range(3):
        core[quotes + k] = False
    letters = np.concatenate([[0], np.cumsum(core & (data & 0xC0 != 0x80))])  # characters, not bytes
    single = (letters[b] - letters[a] == 1) | (b - a == 1) & _SIGN[data[a]]
    joined = np.append(single[1:] & single[:-1] & (core[b - 1] | (b - a == 1))[:-1] & (core[a] | (b - a == 1))[1:], False)  # to the next
    joined[found.first[1:][found.first[1:] > 0] - 1] = False
    edges = np.flatnonzero(np.diff(joined, prepend=False, append=False))
    for i, j in zip(edges[::2].tolist(), (edges[1::2] + 1).tolist()):
        if j - i >= 3:
            text = int(np.searchsorted(found.first, i, side="right")) - 1
            word = "".join(_bare(data[a[k] : b[k]]) if b[k] - a[k] > 1 else chr(data[a[k]]) for k in range(i, j))
            if not word:  # arrows and the like
                continue
            # A word of one letter may stand before or after it.
            for start in {0, int(word[0] in _ONE_LETTER)}:
                for end in {len(word), len(word) - (word[-1] in _ONE_LETTER)}:
                    if end - start >= 3:
                        yield text, reader.read(_LONG_RUN.sub(r"\1\1\1", word[start:end]))


def _hash(word: str) -> int:
    data = np.frombuffer(word.encode() or b" ", np.uint8)
    return int(W.hash_words(data, W.Words(np.array([0]), np.array([len(data)]), np.array([0, 1])))[0])


class _Texts:
    """Words of a slice of texts: ``hashes``, ``previous`` (of the words before them) and ``text`` (their texts' numbers), of
    ``plain`` ones first and then of restored ones, and ``size``, the number of plain words of each text."""

    def __init__(self, part: W.Slice, reader: Reader):
        self.data, self.offsets = W.LOWER[part.data], part.offsets
        self.plain = W.find_words(self.data, part.offsets, _LETTER)
        self.size = np.diff(self.plain.first)
        hashes = W.hash_words(self.data, self.plain)
        restored = [(i, _hash(word)) for i, word in disguised(part, self.data, reader)]
        more, context = np.array([h for _, h in restored], np.uint64), np.array([i for i, _ in restored], np.int64)
        self.hashes = np.concatenate([hashes, more])
        self.previous = np.concatenate([np.zeros(min(1, len(hashes)), np.uint64), hashes[:-1], more + context.astype(np.uint64)])
        self.text = np.concatenate([np.repeat(np.arange(len(part)), self.size), context])


def _spelled(data: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Hashes of ``n`` words whose letters are ``data``, each letter with the number of its word."""
    ends = np.cumsum(np.bincount(owner, minlength=n))
    return W.hash_words(data, W.Words(np.append(0, ends[:-1]), ends, ends))


def respelled(texts: _Texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Other readings of plain words: the first word of each, the number of words it takes up, and its hash."""
    data, a, b = texts.data, texts.plain.starts, texts.plain.ends
    if not len(a):
        return
    text = texts.text[: len(a)]
    # Words split by single spaces.
    at = np.concatenate([[0], np.cumsum(_LETTER[data])])
    letters, starts, ends = data[_LETTER[data]], at[a], at[b]
    joined = (a[1:] - b[:-1] == 1) & (data[b[:-1]] == ord(" ")) & (text[1:] == text[:-1])
    first = np.arange(len(a))
    for n in range(2, PIECES + 1):
        first = first[first + n <= len(a)]
        first = first[joined[first + n - 2] & (ends[first + n - 1] - starts[first] <= SPLIT_BYTES)]
        yield first, np.full(len(first), n), W.hash_words(letters, W.Words(starts[first], ends[first + n - 1], first))
    # Words with doubled letters, without them.
    twice = np.append(False, (data[1:] == data[:-1]) & (data[1:] < 0x80) & _LETTER[data[1:]])
    count = np.concatenate([[0], np.cumsum(twice)])
    some = np.flatnonzero(count[b] > count[a + 1])
    size = b[some] - a[some]
    owner = np.repeat(np.arange(len(some)), size)
    place = np.arange(len(owner)) + np.repeat(a[some] - np.cumsum(size) + size, size)
    own = twice[place] & (place > a[some][owner])
    rank = np.where(own, count[place] - count[a[some] + 1][owner], -1)
    for drop, least in ((own, 2), *((rank == k, 1) for k in range(DOUBLED))):
        changed = np.bincount(owner[drop], minlength=len(some)) >= least
        yield some[changed], np.ones(changed.sum(), np.int64), _spelled(data[place[~drop]], owner[~drop], len(some))[changed]
    # Words with a mask for their first or last letter. Signs on both sides are emphasis.
    mask = np.concatenate([[False], np.isin(data, [ord("*"), ord("#")]), [False]])
    for shift, own, other in ((1, a, b + 1), (0, b + 1, a)):
        some = np.flatnonzero(mask[own] & ~mask[other])
        some = some[~np.isin(own[some] - (1 - shift), texts.offsets)]  # the sign is in the same text
        size = b[some] - a[some] + 1
        owner = np.repeat(np.arange(len(some)), size)
        place = np.arange(len(owner)) + np.repeat(a[some] - shift - np.cumsum(size) + size, size)
        slot = np.cumsum(size) - (size if shift else 1)
        word = data[place]
        for letter in range(ord("a"), ord("z") + 1) if len(some) else ():
            word[slot] = letter
            yield some, np.ones(len(some), np.int64), _spelled(word, owner, len(some))


class Toxicity:
    """A fitted model: hashes of marking and of common words, and weights of the regression."""

    def __init__(self, model: np.ndarray, marks: np.ndarray, common: np.ndarray, weights: np.ndarray | None = None):
        self.model, self.marks, self.common, self.weights = model, np.sort(marks), np.sort(common), weights
        self.filter = np.zeros(1 << 16, bool)
        self.filter[(self.marks >> np.uint64(48)).astype(np.int64)] = True

    def _marking(self, hashes: np.ndarray) -> np.ndarray:
        """Places of marking words."""
        at = np.flatnonzero(self.filter[(hashes >> np.uint64(48)).astype(np.int64)])
        return at[np.isin(hashes[at], self.marks)]

    def _is_common(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.common, hashes), max(0, len(self.common) - 1))
        return self.common[at] == hashes if len(self.common) else np.zeros(len(hashes), bool)

    def features(self, part: W.Slice, reader: Reader) -> np.ndarray:
        """For each text: 1, and how many marking words it has, in all, distinct, and per 100 words."""
        texts = _Texts(part, reader)
        at = self._marking(texts.hashes)
        text, found = [texts.text[at]], [texts.hashes[at]]
        for first, n, hashes in respelled(texts):
            at = self._marking(hashes)
            first, n = first[at], n[at]
            plain = np.ones(len(at), bool)  # whether all that is written are common words, or marking ones
            for k in range(int(n.max(initial=0))):
                written = texts.hashes[np.minimum(first + k, len(texts.plain.starts) - 1)]
                plain &= (k >= n) | self._is_common(written) | np.isin(written, self.marks)
            text.append(texts.text[first[~plain]])
            found.append(hashes[at[~plain]])
        text, found = np.concatenate(text), np.concatenate(found)
        total = np.bincount(text, minlength=len(part))
        pairs = np.unique(np.stack([text.astype(np.uint64), found]), axis=1)[0].astype(np.int64)
        distinct = np.bincount(pairs, minlength=len(part))
        rate = 100 * total / np.maximum(texts.size, 20)
        return np.stack([np.ones(len(part)), np.minimum(total, 8), np.log1p(total), np.minimum(distinct, 8), np.log1p(rate)], axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def _regression(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small ridge penalty, by Newton's method."""
    weights, ridge = np.zeros(x.shape[1]), np.diag([1e-3, *[0.1] * (x.shape[1] - 1)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _marks(counts: pd.DataFrame, toxic: int, other: int) -> np.ndarray:
    """Hashes of words whose contexts are toxic far more often than contexts are on the whole."""
    k, n = counts["toxic"].to_numpy(float), (counts["toxic"] + counts["other"]).to_numpy(float)
    share = toxic / max(1, toxic + other)
    part = lambda met, expected: np.where(met > 0, met * np.log(np.maximum(met, 1e-9) / expected), 0)
    evidence = 2 * (part(k, n * share) + part(n - k, n * (1 - share)))
    return counts["word"].to_numpy().view(np.uint64)[(evidence >= MIN_EVIDENCE) & (k >= MIN_SHARE * n)]


def fit_toxicity(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> Toxicity | None:
    """Fit on documents that ``labels`` (``doc_id, toxic``) marks 0 or 1; the language model reads all
    of ``docs``. Without examples of both there is nothing to learn, and the result is None."""
    small_batches(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = train_rows / max(1, labels.count())
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # About train_rows rows of two numbers are broadcast.
    train = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    train = stored(train.repartition(context.defaultParallelism), "labelled")
    if train.select("toxic").distinct().count() < 2:
        return None
    model = character_model(docs)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for part in W.slices(batch.column("text")):
                texts = _Texts(part, reader)
                _, first = np.unique(np.stack([texts.text.astype(np.uint64), texts.hashes]), axis=1, return_index=True)
                words, previous = texts.hashes[first].view(np.int64), texts.previous[first].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words), pa.array(previous), pa.array(toxic[part.first + texts.text[first]])],
                    ["word", "previous", "toxic"],
                )

    # A passage that many texts share is one context.
    met = train.mapInArrow(contexts, "word long, previous long, toxic int").groupBy("word", "previous").agg(F.max("toxic").alias("toxic"))
    counts = met.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other"))
    counts = stored(counts, "contexts")
    toxic, other = counts.agg(F.sum("toxic"), F.sum("other")).first()
    # At least 4 toxic contexts are needed to reach MIN_EVIDENCE.
    marks = _marks(counts.where(f"toxic >= 4 AND toxic >= {MIN_SHARE} * other").toPandas(), toxic, other)
    # At most a fifth of the training texts' words, 8 bytes each.
    common = counts.where(F.col("other") >= COMMON).select("word").toPandas()["word"].to_numpy(np.int64).view(np.uint64)
    fitted = Toxicity(model, marks, common[~np.isin(common, marks)])

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(fitted.model)
        for batch in batches:
            for part in W.slices(batch.column("text")):
                rows = fitted.features(part, reader)
                yield pa.RecordBatch.from_arrays([pa.array(list(rows)), batch.column("toxic").slice(part.first, len(part))], ["x", "y"])

    rows = train.mapInArrow(examples, "x array<double>, y int").toPandas()
    fitted.weights = _regression(np.stack(rows["x"]), rows["y"].to_numpy(float))
    return fitted


def score_toxicity(docs: DataFrame, fitted: Toxicity | None) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) to ``row``, a struct of all columns of
    ``docs``. Null and empty texts are scored as texts without marking words; without a model
    every score is 0. Rows are scored one by one, so neither order nor repetition matters."""
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(fitted)

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted = shared.value
        reader = Reader(fitted.model) if fitted else None
        for texts in columns:
            scores = [fitted.score(fitted.features(part, reader)) if fitted else np.zeros(len(part)) for part in W.slices(texts)]
            yield pa.array(np.concatenate([*scores, np.empty(0)]))

    # Only texts go to Python. A deterministic function would run once more for a filter on its result.
    return docs.select(F.struct(*docs.columns).alias("row"), score.asNondeterministic()("text").alias("score"))
