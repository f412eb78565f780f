"""Token ids of a corpus as compact, seekable binary files.

Texts are tokenized in ascending order of their ids and written as segments, one row of a Parquet
table each, so that Spark's committers make the output whole on any store. A segment holds about a
million ids as patched frame-of-reference blocks (Zukowski et al., "Super-scalar RAM-CPU cache
compression", 2006) in 64-bit little-endian words. A block of 128 ids is

* a header: smallest id (32 bits), bits per packed value (8), number of exceptions (8);
* the differences to the smallest id, packed at the width that holds ``PERCENTILE`` of them;
* exceptions, one word each: position (high half) and the whole difference (low half).

``blocks`` gives the word at which each block starts, so that a reader can decode one of them alone.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrspan.llm.storage import small_batches

BLOCK = 128
PERCENTILE = 0.95
SEGMENT_IDS = 1 << 20
END_ID = 1
#: Words whose ids a worker remembers (about 200 bytes each): those met first, among which are the most frequent.
KNOWN_WORDS = 400_000

#: Settings of tokenizers that lower texts and treat what lies between white space on its own.
BY_WORD = {
    "normalizer": {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ]},
}

SCHEMA = "shard int, segment int, first long, doc_ids array<long>, lengths array<int>, blocks array<int>, payload binary"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ids (below 2^32) as blocks: their words, and the word at which each block starts.
    The last block is filled up with the last id."""
    if not len(ids):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    rows = np.append(ids, np.full(-len(ids) % BLOCK, ids[-1])).astype(np.uint64).reshape(-1, BLOCK)
    base = rows.min(axis=1)
    rows -= base[:, None]
    limit = np.partition(rows, int(PERCENTILE * (BLOCK - 1)), axis=1)[:, int(PERCENTILE * (BLOCK - 1))]
    width = np.frexp(limit.astype(np.float64))[1].astype(np.int64)  # bits of the limit
    outlier = rows >> width.astype(np.uint64)[:, None] != 0
    exceptions = outlier.sum(axis=1)
    size = 1 + 2 * width + exceptions
    starts = np.cumsum(size) - size
    out = np.zeros(size.sum(), np.uint64)
    out[starts] = base | width.astype(np.uint64) << np.uint64(32) | exceptions.astype(np.uint64) << np.uint64(40)
    row, place = np.nonzero(outlier)
    rank = np.arange(len(row)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    out[(starts + 1 + 2 * width)[row] + rank] = place.astype(np.uint64) << np.uint64(32) | rows[row, place]
    for bits in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == bits)
        values = np.ascontiguousarray(rows[own].T) & np.uint64((1 << bits) - 1)
        packed = np.zeros((2 * bits, len(own)), np.uint64)
        for i in range(BLOCK):
            word, shift = divmod(i * bits, 64)
            packed[word] |= values[i] << np.uint64(shift)
            if shift + bits > 64:
                packed[word + 1] |= values[i] >> np.uint64(64 - shift)
        out[starts[own] + 1 + np.arange(2 * bits)[:, None]] = packed
    return out, starts


def unpack(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Ids of the blocks that start at ``starts``, one row of 128 for each."""
    head = words[starts]
    base, width = head & np.uint64(0xFFFFFFFF), (head >> np.uint64(32) & np.uint64(0xFF)).astype(np.int64)
    exceptions = (head >> np.uint64(40) & np.uint64(0xFF)).astype(np.int64)
    rows = np.zeros((len(starts), BLOCK), np.uint64)
    for bits in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == bits)
        packed = words[starts[own] + 1 + np.arange(2 * bits)[:, None]]
        values = np.empty((BLOCK, len(own)), np.uint64)
        for i in range(BLOCK):
            word, shift = divmod(i * bits, 64)
            values[i] = packed[word] >> np.uint64(shift)
            if shift + bits > 64:
                values[i] |= packed[word + 1] << np.uint64(64 - shift)
        rows[own] = (values & np.uint64((1 << bits) - 1)).T
    row = np.repeat(np.arange(len(starts)), exceptions)
    rank = np.arange(len(row)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    patch = words[(starts + 1 + 2 * width)[row] + rank]
    rows[row, (patch >> np.uint64(32)).astype(np.int64)] = patch & np.uint64(0xFFFFFFFF)
    return (rows + base[:, None]).astype(np.uint32)


class _WordIds(dict):
    """Ids of a word (bytes without ASCII white space), as 32-bit integers.

    The tokenizer splits at white space and treats what lies between on its own, so a text's ids are
    those of its words. Runs of letters and runs of signs are pieces to it. Words of Latin letters
    and signs are put together from such pieces, and letters go straight to the model, which saves
    most of the time. Apostrophes (which start pieces of their own), digits and what may be a special
    token are left to the tokenizer."""

    letters = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
    plain = re.compile(r"(?!.*<\|)[A-Za-zÀ-ÖØ-öø-ÿ!-&(-/:-@\[-`{-~]+")
    pieces = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[^A-Za-zÀ-ÖØ-öø-ÿ]+")

    def __init__(self, tokenizer, byte_level):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        letters = map(chr, range(0xDF, 0x100))
        self.spelled = {ord(c): byte_level.pre_tokenize_str(c)[0][0] for c in letters}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if self.letters.fullmatch(text):
            text = text.lower()
            pieces = self.model.tokenize(text if text.isascii() else text.translate(self.spelled))
            ids = array("I", [x.id for x in pieces]).tobytes()
        elif self.plain.fullmatch(text) and len(pieces := self.pieces.findall(text)) > 1:
            ids = b"".join([self[piece.encode()] for piece in pieces])
        else:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) < KNOWN_WORDS:
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def _encoder(content: str, job: str) -> Callable[[bytes], bytes]:
    """Function from a text to its ids, kept with the words it knows for the next task that a worker has of the same job.

    Tokenizers with the settings ``BY_WORD`` are asked for each word once, others for whole texts."""
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer, settings = Tokenizer.from_str(content), json.loads(content)
    if any(settings[name] != value for name, value in BY_WORD.items()) or any(not x["content"].startswith("<|") for x in settings["added_tokens"]):
        return lambda raw: array("I", tokenizer.encode(raw.decode(), add_special_tokens=False).ids).tobytes()
    known = _WordIds(tokenizer, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False))
    # The tokenizer ignores case, but for special tokens.
    return lambda raw: b"".join(map(known.__getitem__, (raw if b"<|" in raw else raw.lower()).split()))


def _encode(tokenizer_json, end_id: int):
    job = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_json.value, job)
        end, shard = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        segment, first, ids, texts, size = 0, 0, [], [], 0

        def flush() -> pa.RecordBatch:
            words, starts = pack(np.frombuffer(b"".join(texts), "<u4"))
            values = [shard, segment, first, ids, [len(x) // 4 for x in texts], starts.astype(np.int32), words.astype("<u8").tobytes()]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()]
            names = [x.split()[0] for x in SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                texts.append(encode(raw) + end)
                ids.append(doc_id)
                size += len(texts[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield flush()
                    segment, first, ids, texts, size = segment + 1, first + size, [], [], 0
        if ids:
            yield flush()

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Tokenize the texts of ``docs`` in ascending order of ``doc_id`` and write them to ``path``.

    ``tokenizer`` is a file of the ``tokenizers`` library. Each text is followed by ``end_id``; a
    null or empty one has only that. Rows with equal ids follow each other in the order of their texts'
    hashes, and rows without an id come first. An existing ``path`` is an error.
    """
    small_batches(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    rows.mapInArrow(_encode(content, end_id), SCHEMA).write.parquet(path)


def _decode(with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                words = np.frombuffer(row["payload"].as_buffer(), "<u8")
                lengths = row["lengths"].values.to_numpy().astype(np.int64)
                ids = unpack(words, row["blocks"].values.to_numpy().astype(np.int64)).ravel()[: lengths.sum()]
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                columns = {
                    "shard": pa.array([row["shard"].as_py()] * len(ends), pa.int32()), "doc_id": row["doc_ids"].values,
                    "start": pa.array(row["first"].as_py() + ends - lengths), "n_tokens": pa.array(lengths), "ids_crc32": pa.array(sums, pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids.astype(np.int64)))
                yield pa.RecordBatch.from_pydict(columns)

    return run


def read_token_files(spark, path: str, with_ids: bool = False) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` (of its ids as little-endian 32-bit integers) and, if asked for,
    the ``ids``."""
    files = spark.read.schema(SCHEMA).parquet(path)
    columns = "shard int, doc_id long, start long, n_tokens long, ids_crc32 long"
    docs = files.mapInArrow(_decode(with_ids), columns + ", ids array<long>" * with_ids)
    # One row per shard, which is one task's output: few enough for a single window.
    totals = files.groupBy("shard").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, x) -> a + x)")).alias("total"))
    before = totals.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))
    return docs.join(before, "shard").withColumn("start", F.col("start") + F.col("before")).drop("shard", "before")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
