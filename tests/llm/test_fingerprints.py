"""Fingerprints and their groups, compared with plain recomputation of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from hrspan.llm.fingerprints import _near, fingerprint_groups

from .samples import sentence


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(nodes, links):
    """Smallest reachable node of each."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def all_pairs(prints):
    return [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]


def test_documents(spark, documents):
    base = sentence(3, 4000)
    texts = [None, "", " \n", "A b", "a  B\t", "a b c", "É é x y z", base, base + " end", "start " + base, base.replace(" ", "\n\n").upper(), *(sentence(i, 50) for i in range(20))]
    prints = {i: plain_fingerprint(text) for i, text in enumerate(texts)}
    least = groups(prints, all_pairs(prints))
    got = fingerprint_groups(documents(texts)).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {i: (f"{p:016x}", least[i]) for i, p in prints.items()}
    assert least[10] == 7  # another layout of the same words


@pytest.mark.parametrize("crowd", [2, 32, 10_000])
def test_links_of_close_and_crowded_fingerprints(spark, crowd):
    draw = random.Random(5)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        middle = draw.getrandbits(64)
        for _ in range(25):
            prints.add(middle ^ sum({1 << draw.randrange(64) for _ in range(draw.randrange(5))}))
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    links = [tuple(r) for r in _near(spark.createDataFrame([(p,) for p in signed], "print long"), crowd).collect()]
    near = all_pairs({p: p % (1 << 64) for p in signed})
    assert set(links) <= set(near)
    assert groups(signed, links) == groups(signed, near)


def test_odd_rows(spark, odd_documents):
    got = fingerprint_groups(odd_documents).collect()
    assert len(got) == odd_documents.count()
    by_id = {r["doc_id"]: r["component_id"] for r in got}
    assert by_id[1] == by_id[2] == by_id[3] == 1 and by_id[6] == by_id[7] == 6 and by_id[None] is None
    assert fingerprint_groups(odd_documents.limit(0)).count() == 0


def test_a_document_with_several_texts_joins_their_groups(spark, documents):
    one, other = sentence(1, 40), sentence(2, 40)
    got = fingerprint_groups(documents([(5, one), (7, one), (7, other), (9, other), (11, sentence(4, 40))])).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {5: 5, 7: 5, 9: 5, 11: 11}
