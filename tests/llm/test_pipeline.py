"""Stages of the corpus pipeline on odd rows, and the parameters of the queries."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hrspan.llm import queries

from .samples import sentence


@pytest.fixture
def tables(spark, scratch):
    """A folder with labels (a made-up word marks toxic texts) and a benchmark of a long, a short and a null item."""
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    docs = [(i, " ".join(f"{word()} {'fine' if i % 3 else 'snarfle'}" for _ in range(9)), int(i % 3 == 0)) for i in range(100, 220)]
    spark.createDataFrame([(i, toxic) for i, _, toxic in docs] + [(None, 1)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    items = [("a", sentence(2, 80)), ("b", "kappa lambda"), ("c", None), (None, "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch, spark.createDataFrame([(i, t) for i, t, _ in docs], "doc_id long, text string")


@pytest.mark.parametrize("number", range(5))
def test_stages_on_odd_rows(spark, odd_documents, tables, number):
    folder, labelled = tables
    name, stage = corpus_pipeline.STAGES[number]
    docs = odd_documents.unionByName(labelled, allowMissingColumns=True) if name == "toxicity" else odd_documents
    got = stage(spark, docs, folder)
    assert stage(spark, docs.limit(0), folder).count() == 0
    if name != "tokens":
        assert got.columns == docs.columns
    ids = [r["doc_id"] for r in got.select("doc_id").collect()]
    odd = sorted(i for i in ids if i is not None and i < 100)
    everything = sorted(r[0] for r in odd_documents.select("doc_id").where("doc_id IS NOT NULL").collect())
    if name == "toxicity":
        assert odd == everything and {i for i in ids if i and i >= 100} == {i for i in range(100, 220) if i % 3}
    elif name == "near duplicates":
        assert odd == [1, 2, 3, 4, 5, 6, 8, 9, 10] and ids.count(None) == 2  # 6 is there twice, 7 has its text
    elif name == "benchmark":
        assert odd == [1, 2, 3, 4, 5, 8, 9, 10] and ids.count(None) == 1
    elif name == "source mix":
        assert set(odd) <= {4, 5, 6, 7, 8, 9, 10}
    else:
        assert odd == everything and ids.count(None) == 2


def test_held_out_documents(spark, sf0001):
    """Held-out folds follow from the id alone; digests are those of the texts."""
    crc = lambda i: zlib.crc32(str(i).encode())
    languages = queries.document_languages(spark, sf0001).collect()
    assert all(r["held_out"] == (crc(r["doc_id"]) % 4 == 2) for r in languages)
    toxic = queries.document_toxicity(spark, sf0001).collect()
    assert all(r["held_out"] == (crc(r["doc_id"]) % 5 == 0) and r["predicted"] == (r["score"] >= 0.5) for r in toxic)


def test_what_is_left_without_repeated_passages(spark, sf0001):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t) for i, t in texts.items()}
    windows = {}
    for i, own in words.items():
        for k in range(len(own) - 34):
            windows.setdefault(tuple(own[k : k + 35]), []).append((i, k))
    gone = {(i, k + j) for places in windows.values() if len(places) > 1 for i, k in places for j in range(35)}
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in queries.repeated_passages(spark, sf0001).collect()}
    kept = {i: [w for k, w in enumerate(own) if (i, k) not in gone] for i, own in words.items()}
    assert got == {i: (len(own), len(own) - len(kept[i]), hashlib.sha256(" ".join(kept[i]).encode()).hexdigest()) for i, own in words.items()}


def test_benchmark_items_in_documents(spark, sf0001):
    read = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    items = {}
    for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").select(F.col("item_id").cast("string").alias("id"), "text").collect():
        own = read(r["text"])
        for k in range(max(1, len(own) - 9) if own else 0):
            items.setdefault(tuple(own[k : k + 10]), set()).add(r["id"])
    wanted = {}
    for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect():
        own, hit, met = read(r["text"]), set(), set()
        for size in {len(w) for w in items}:
            for k in range(len(own) - size + 1):
                if found := items.get(tuple(own[k : k + size])):
                    hit |= set(range(k, k + size))
                    met |= found
        wanted[r["doc_id"]] = (len(own), len(hit), len(met), hashlib.sha256(",".join(sorted(met)).encode()).hexdigest(), bool(hit))
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.benchmark_contamination(spark, sf0001).collect()}
    assert got == wanted and any(w[-1] for w in wanted.values())
