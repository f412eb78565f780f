"""Repeated passages, near copies and benchmark passages against brute force over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hrspan.llm.benchmark_overlap import find_benchmark, remove_benchmark
from hrspan.llm.components import components
from hrspan.llm.near_duplicates import linked, near_duplicates
from hrspan.llm.repeated_spans import remove_repeated_spans

from .samples import sentence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alnum(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def without_repeats(texts, n):
    every = [spaced(t) for t in texts]
    met = Counter(tuple(w[i : i + n]) for w in every for i in range(len(w) - n + 1))
    out = []
    for w in every:
        cut = set()
        for i in range(len(w) - n + 1):
            if met[tuple(w[i : i + n])] > 1:
                cut.update(range(i, i + n))
        out.append((len(w), len(cut), " ".join(x for i, x in enumerate(w) if i not in cut)))
    return out


def shingles(text, n):
    w = spaced((text or "").translate(LOWER))
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} - {()}


def groups(sets, percent):
    """Smallest linked id of each id, by all pairs."""
    to = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    to[i] = to[j] = min(to[i], to[j])
    return to


def passages(seed):
    """Texts that share passages of many lengths, whole copies, and one that repeats itself."""
    draw = random.Random(seed)
    shared = [sentence(1000 + i, n) for i, n in enumerate((11, 12, 13, 30, 90))]
    texts = [sentence(i, draw.randrange(60)) + " " + draw.choice(shared) + "\n" + sentence(i + 500, draw.randrange(40)) for i in range(60)]
    return [*texts, texts[3], texts[3], shared[4] + " z " + shared[4], "a " * 50, "", None]


def test_repeated_passages_equal_brute_force(documents):
    texts = passages(5)
    for n, anchor in ((12, 4), (35, 6)):
        got = remove_repeated_spans(documents(texts), n, anchor).select("row.doc_id", "n_words", "n_removed", "kept").collect()
        assert [tuple(r)[1:] for r in sorted(got)] == without_repeats(texts, n)


def test_repeated_passages_of_odd_rows(odd_documents):
    got = remove_repeated_spans(odd_documents, 35).collect()
    assert len(got) == odd_documents.count()
    cut = {(r["row"]["doc_id"], r["n_words"]): r["n_removed"] for r in got}
    assert cut[6, 80] == 80 and cut[7, 80] == 80  # copies of each other
    assert cut[None, 80] == 0 and cut[1, 0] == 0 and cut[4, 60_000] == 0
    assert remove_repeated_spans(odd_documents.limit(0), 35).count() == 0


def test_near_copies_equal_all_pairs(documents):
    draw, texts = random.Random(3), []
    for base in range(8):
        words = sentence(base, 100).split()
        for _ in range(12):
            copy = list(words)
            for i in draw.sample(range(100), draw.randrange(9)):
                copy[i] = f"new{draw.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts += [texts[0], texts[0].upper(), "two words", "Two  words", "", None, sentence(99, 300)]
    expected = groups({i: shingles(t, 4) for i, t in enumerate(texts)}, 80)
    for block in (10**6, 900):  # in one task, and cut into blocks
        got = near_duplicates(documents(texts), 4, 80, block).collect()
        assert {r[0]: (r[1], r[2], r[3]) for r in got} == {
            i: (len(shingles(t, 4)), expected[i], expected[i] == i) for i, t in enumerate(texts)
        }


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=12), st.sampled_from([50, 80, 100]))
def test_links_join_what_all_pairs_join(sets, percent):
    import numpy as np

    links = linked(list(range(len(sets))), [np.array(sorted(s), np.uint64) for s in sets], percent)
    to = list(range(len(sets)))
    for _ in sets:
        for a, b in links:
            to[a] = to[b] = min(to[a], to[b])
    assert dict(enumerate(to)) == groups(dict(enumerate(sets)), percent)


def test_near_copies_of_odd_rows(odd_documents):
    got = near_duplicates(odd_documents).collect()
    assert len(got) == odd_documents.count()
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[7]["component_id"] == 6 and not by_id[7]["kept"]
    assert by_id[None]["component_id"] is None and by_id[None]["kept"]
    assert by_id[1]["kept"] and by_id[2]["kept"] and by_id[2]["n_shingles"] == 0
    assert near_duplicates(odd_documents.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5), (None, 3), (40, 3)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 40)}, 40: 3, 3: 3}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


ITEMS = [(1, sentence(900, 25)), (2, sentence(901, 10)), (2, sentence(902, 12)), (3, "Short, ITEM!"), (4, ""), (5, None), (None, sentence(903, 14)), (6, sentence(900, 25))]


def contaminated(texts, items, n):
    windows = {}
    for i, text in items:
        w = alnum(text)
        size = min(n, len(w))
        for j in range(len(w) - size + 1 if size else 0):
            windows.setdefault(tuple(w[j : j + size]), set()).add(str(i))
    out = []
    for text in texts:
        w, hit, met = alnum(text), set(), set()
        for size in {len(x) for x in windows}:
            for j in range(len(w) - size + 1):
                if (found := windows.get(tuple(w[j : j + size]))) is not None:
                    hit.update(range(j, j + size))
                    met |= found
        out.append((len(w), len(hit), sorted(met - {"None"})))
    return out


@pytest.mark.parametrize("part_bytes", [1 << 20, 60])
def test_benchmark_passages_equal_brute_force(spark, documents, part_bytes):
    item = dict(ITEMS[:1])[1].split()
    texts = [
        "x " + " ".join(item).upper().replace(" ", " - ") + " y", " ".join(item[:9]), " ".join(item[3:14]), "a short item here", "short it em",
        sentence(901, 10) + "." + sentence(902, 12), sentence(903, 14), "clean text", "", None, " ".join(item[:10] * 3),
    ]
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = find_benchmark(documents(texts), benchmark, 10, part_bytes).collect()
    got = sorted((r["row"]["doc_id"], r["n_words"], sum(s["n"] for s in r["spans"]), r["items"]) for r in got)
    assert [tuple(r[1:]) for r in got] == contaminated(texts, ITEMS, 10)


def test_benchmark_removal(spark, documents, odd_documents):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = documents(["clean text, as it was", f"before, {sentence(900, 25)}; after"])
    assert [r["doc_id"] for r in remove_benchmark(docs, benchmark).collect()] == [0]
    cut = remove_benchmark(docs, benchmark, whole=False)
    assert cut.columns == docs.columns
    assert sorted(r["text"] for r in cut.collect()) == ["before, ; after", "clean text, as it was"]
    kept = remove_benchmark(odd_documents, benchmark)
    assert kept.columns == odd_documents.columns and kept.count() == odd_documents.count()
    assert find_benchmark(odd_documents, benchmark.limit(0)).where("size(spans) > 0").count() == 0


def test_short_benchmark_items_cost_no_document(spark, documents, tmp_path):
    import corpus_pipeline

    items = [(1, sentence(900, 10)), (2, "Clean: text"), (3, "Größe"), (4, " ?! "), (5, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(["a clean text, as it was", f"before, {sentence(900, 10)}; after", " ".join(sentence(900, 10).split()[:9]), "die größe.", None])
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.drop_benchmark(spark, docs, str(tmp_path)).collect()}
    nine = " ".join(sentence(900, 10).split()[:9])
    assert got == {0: ("a , as it was", 13), 2: (nine, len(nine)), 3: ("die .", 5), 4: (None, 0)}
