"""Token files, web archives, source mix and vector search: exact round trips and brute force."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hrspan.llm import source_mix, token_files
from hrspan.llm.vector_search import nearest_vectors
from hrspan.llm.web_archive import payload_sizes, read_archive, write_archive

from .samples import sentence


@settings(max_examples=80, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=700))
def test_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    words, starts = token_files.pack(ids)
    assert token_files.unpack(words, starts).ravel()[: len(ids)].tolist() == ids.tolist()
    if len(starts):  # one block alone
        assert token_files.unpack(words, starts[-1:]).ravel()[: len(ids) - 128 * (len(starts) - 1)].tolist() == ids[128 * (len(starts) - 1) :].tolist()


def test_token_files_hold_what_the_tokenizer_gives(spark, documents, scratch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(token_files.tokenizer_file())
    texts = {
        7: "It's a test, isn't it?... Well.", 3: "ÉTÉ été. ß ẞ İstanbul ΟΔΟΣ", 9: "", 1: None, 12: "a\x1cb\x85c\u00a0d\u3000e  <|endoftext|>x 12.5%",
        15: sentence(1, 3000), -4: "漢字 кошка e\u0301a", 20: "x" * 5000, 21: ".,., ,word, word., ...",
    }
    token_files.write_token_files(documents(list(texts.items())), f"{scratch}/tokens", token_files.tokenizer_file())
    got = {r["doc_id"]: r for r in token_files.read_token_files(spark, f"{scratch}/tokens", with_ids=True).collect()}
    start = 0
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
        row = got[doc_id]
        assert (row["ids"], row["start"], row["n_tokens"]) == (ids, start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_of_another_tokenizer(spark, documents, scratch):
    from tokenizers import Tokenizer

    file = token_files.tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = {1: "Two  Words\n and More", 2: "It's ÉTÉ, isn't IT?", 3: None, 4: sentence(2, 500), 5: " "}
    token_files.write_token_files(documents(list(texts.items())), f"{scratch}/bytes", file, end_id=50_256)
    got = {r["doc_id"]: r["ids"] for r in token_files.read_token_files(spark, f"{scratch}/bytes", with_ids=True).collect()}
    assert got == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 50_256] for i, t in texts.items()}


def test_token_files_of_odd_rows(spark, odd_documents, scratch):
    token_files.write_token_files(odd_documents, f"{scratch}/odd", token_files.tokenizer_file())
    assert token_files.read_token_files(spark, f"{scratch}/odd").count() == odd_documents.count()
    token_files.write_token_files(odd_documents.limit(0), f"{scratch}/none", token_files.tokenizer_file())
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_web_archive_round_trip(spark, scratch):
    long, other = "<p>é" * 400, "x\r\n\r\nWARC/1.1\r\n\r\n" * 80
    pages = [(1, "http://a/", long), (5, "http://b/ c\r\nX: y", long), (3, None, long), (4, "d", other), (6, "e", "short"), (7, "f", "short"), (8, "g", None), (9, "h", ""), (None, "i", long)]
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archive")
    records = read_archive(spark, f"{scratch}/archive").cache()
    got = {r["page_id"]: r for r in payload_sizes(records).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        payload = (html or "").encode()
        revisit = html == long and page in (1, 3)
        assert got[page]["payload_bytes"] == len(payload) and got[page]["payload_digest"] == hashlib.sha1(payload).hexdigest()
        assert (got[page]["record_type"], got[page]["refers_to"]) == (("revisit", 5) if revisit else ("response", None))
    assert {r["page_id"]: r["payload"] for r in records.collect()}[4] == other.encode()
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/empty")
    assert read_archive(spark, f"{scratch}/empty").count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 8, 9, 1000, 524_287])
def test_permutation(spark, n):
    got = spark.range(n).select(source_mix.permuted(F.col("id"), F.lit(n).cast("long"), F.lit(5)).alias("x"))
    assert tuple(got.agg(F.countDistinct("x"), F.min("x"), F.max("x")).first()) == (n, 0, n - 1)


def mix_targets(sizes):
    """Targets by sharing again what exceeds twice a source's size, until nothing does."""
    names = sorted(sizes, key=lambda x: (x is None, x or ""))
    weights = {x: (5, 2, 1)[i % 3] for i, x in enumerate(names)}
    total, full = 1.5 * sum(sizes.values()), set()
    while True:
        rest = [x for x in names if x not in full]
        left = total - sum(2 * sizes[x] for x in full)
        targets = {x: 2 * sizes[x] if x in full else left * weights[x] / sum(weights[y] for y in rest) for x in names}
        if not (over := {x for x in rest if targets[x] > 2 * sizes[x] + 1e-9}):
            return targets
        full |= over


def test_mix_takes_the_targets(spark):
    rows = [(i, sentence(i, 7 * (i % 40)), [None, "a", "b", "é", "Z", "b"][i % 6], "r") for i in range(200)] + [(500, "", "none", "r"), (501, None, "none", "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, at string")
    for block in (16, 512):
        got = source_mix.mixed_sizes(docs, block=block).collect()
        assert sorted(got) == sorted(source_mix.mixed_sizes(docs.repartition(7), block=block).collect())
        source, size, taken, target = {r[0]: r[2] for r in rows}, defaultdict(int), defaultdict(int), {}
        for r in got:
            assert r["taken"] <= 2 * r["size"]
            size[source[r["doc_id"]]] += r["size"]
            taken[source[r["doc_id"]]] += r["taken"]
            target[source[r["doc_id"]]] = r["target"]
        assert target == pytest.approx(mix_targets(size))
        assert all(abs(taken[x] - target[x]) <= 0.5 for x in target)
        mixed = source_mix.mixed_documents(docs, block=block)
        assert mixed.columns == docs.columns
        assert {r["doc_id"]: len(r["text"].split()) for r in mixed.collect()} == {r["doc_id"]: r["taken"] for r in got if r["taken"]}


def test_mix_by_shard(spark):
    """Each shard's blocks are drawn at random from all sources, and together they are the mix."""
    rows = [(i, " ".join(f"{i}-{k}" for k in range(3000)), "abc"[i % 3]) for i in range(60)] + [(99, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    blocks = source_mix.mixed_blocks(docs, block=8).collect()
    taken = defaultdict(int)
    for r in blocks:
        words = r["text"].split(" ")
        assert 0 < len(words) <= 8 and {"abc"[int(w.split("-")[0]) % 3] for w in words} == {r["source"]}
        for word in words:
            taken[int(word.split("-")[0])] += 1
    assert taken == {r["doc_id"]: r["taken"] for r in source_mix.mixed_sizes(docs, block=8).collect() if r["taken"]}
    counts = defaultdict(lambda: defaultdict(int))
    for r in blocks:
        counts[r["source"]][r["shard"]] += 1
    shards = {r["shard"] for r in blocks}
    assert len(shards) == -(-len(blocks) // source_mix.SHARD_BLOCKS) > 5
    for own in counts.values():  # multinomial counts: near their mean, but not all equal to it
        mean = sum(own.values()) / len(shards)
        assert all(abs(own[s] - mean) < 5 * mean**0.5 for s in shards) and len({own[s] for s in shards}) > 1


def test_mix_of_odd_rows(odd_documents):
    got = source_mix.mixed_sizes(odd_documents)
    assert got.count() == odd_documents.count() and got.where("taken > 2 * size").count() == 0
    assert source_mix.mixed_documents(odd_documents).columns == odd_documents.columns
    assert source_mix.mixed_sizes(odd_documents.limit(0)).count() == 0


def test_nearest_vectors(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(1500, 12)).astype(np.float32)
    vectors[100:400] = vectors[100]  # many equal ones
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [None] * 12), (2004, [float("inf")] * 12), (2020, [1.0, 2.0]), (None, [1.0] * 12), (0, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in nearest_vectors(table, "vec_id % 20 = 0", k=20, shard=500).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    wide, found = vectors.astype(np.float64), []
    for q in range(0, 1500, 20):
        scores = (wide[q] * wide).sum(axis=1)
        order = [i for i in np.lexsort([np.arange(1500), -scores]) if i != q][:20]
        assert len(got[q]) == 20 and all(s == pytest.approx(scores[i], abs=1e-12) for i, s in got[q])
        assert got[q] == sorted(got[q], key=lambda x: (-x[1], x[0]))
        found.append(len({i for i, _ in got[q]} & set(order)) / 20)
    assert np.mean(found) > 0.95 and set(got) == set(range(0, 1500, 20))
    assert nearest_vectors(table.limit(0), "true").count() == 0
    assert nearest_vectors(table.where("vec_id < 4"), "vec_id = 0").count() == 3
