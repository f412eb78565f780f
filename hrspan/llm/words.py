"""Words and word hashes of whole Arrow text columns, computed over byte buffers.

Texts stay one UTF-8 buffer per slice of rows; words are pairs of byte positions in it.
Both word rules used by the operators separate at ASCII bytes only, so they can be decided
byte by byte whatever the language. A slice holds half a megabyte (or one longer text), which
bounds the working memory of a task by its longest single text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_LONG_WORD = 256  # bytes from which a word is hashed as a whole by blake2b

_M1, _M2, _M3 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_S29, _S32 = np.uint64(29), np.uint64(32)

#: Bytes of words that are separated by white space: all but space and 0x09-0x0D.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of alphanumeric words: 0-9, A-Z, a-z and everything beyond ASCII.
ALNUM = np.zeros(256, bool)
for _low, _high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    ALNUM[_low : _high + 1] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


@dataclass
class Slice:
    """Texts of consecutive rows: ``data`` holds their bytes end to end, text ``i`` at
    ``offsets[i]:offsets[i + 1]``; ``first`` is the row number of text 0 in its batch."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices of at most ``max_bytes`` (or one text). Null is empty."""
    column = pc.fill_null(column, "")
    if pa.types.is_large_string(column.type):
        width = np.int64
    else:
        width = np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return
    ends = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + max_bytes, side="right")) - 1)
        yield Slice(at, raw[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
        at = to


@dataclass
class Words:
    """Words of a slice: byte positions ``starts``/``ends``, and ``first[i]:first[i + 1]``
    are the numbers of the words of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> Words:
    """Maximal runs of bytes for which ``kind`` holds, within each text."""
    inside = np.zeros(len(data) + 2, bool)
    np.take(kind, data, out=inside[1:-1])
    before, after = inside[:-2].copy(), inside[2:].copy()
    edges = offsets[offsets < len(data)]
    before[edges] = False
    after[edges[edges > 0] - 1] = False
    here = inside[1:-1]
    starts = np.flatnonzero(here & ~before)
    ends = np.flatnonzero(here & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values."""
    x = (x ^ (x >> _S32)) * _M2
    x = (x ^ (x >> _S29)) * _M3
    return x ^ (x >> _S32)


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of the pair (a, b); order matters."""
    return mix(a * _M1 + b)


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """64-bit hash of each word, a function of its bytes alone."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), np.dtype("<u8"), padded, strides=(1,))
    size = words.ends - words.starts
    masks = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)
    out = combine(size.astype(np.uint64), eight[words.starts] & masks[np.minimum(size, 8)])
    at, done = np.flatnonzero((size > 8) & (size < _LONG_WORD)), 8
    while len(at):
        chunk = eight[words.starts[at] + done] & masks[np.minimum(size[at] - done, 8)]
        out[at] = combine(out[at], chunk)
        done += 8
        at = at[size[at] > done]
    for i in np.flatnonzero(size >= _LONG_WORD):
        digest = hashlib.blake2b(data[words.starts[i] : words.ends[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive values, by doubling; entry ``i`` covers ``i:i + n``.
    Windows that cross the end of a text are the caller's to leave out."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    power, size, out, covered = hashes, 1, None, 0
    total = len(hashes) - n + 1
    while size <= n:
        if n & size:
            part = power[covered : covered + total]
            out = part if out is None else combine(out, part)
            covered += size
        size *= 2
        if size <= n:
            power = combine(power[: -(size // 2)], power[size // 2 :])
    return mix(out + np.uint64(n))


def within_texts(first: np.ndarray, n: int) -> np.ndarray:
    """Numbers of the words at which a window of ``n`` words starts and ends in one text."""
    ends = np.repeat(first[1:], np.diff(first))
    return np.flatnonzero(np.arange(len(ends)) + n <= ends)
