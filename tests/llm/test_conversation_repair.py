"""Repaired conversations, compared with trying all edits. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from hrspan.llm import conversation_repair as R

ROWS = "conv_id long, turn long, role string, text string"


def all_edits(rows, costs=(3, 4, 3, 3)):
    """Least cost, and first audit, of all edits of a few rows that give a sound conversation."""
    rerole, delete, insert, truncated = costs
    found = []

    def go(i, roles, cost, audit, inserts):
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        if inserts < len(rows) + 2:
            for role in "ua":
                go(i, roles + role, cost + insert, audit + "I", inserts + 1)
        if i < len(rows):
            initial, fault = rows[i][:-1], rows[i][-1]
            go(i + 1, roles, cost + delete, audit + "D", inserts)
            if fault not in "bd":
                more = truncated * (fault == "t")
                go(i + 1, roles + (initial or "?"), cost + more, audit + "K", inserts)
                for role in "ua":
                    go(i + 1, roles + role, cost + more + rerole, audit + "R", inserts)

    go(0, "", 0, "", 0)
    return min(found)


def test_best_edits_equal_trying_all():
    kinds = ["s-", "u-", "a-", "ut", "ab", "ud", "at", " -", "-"]
    for n in range(3):
        for rows in itertools.product(kinds, repeat=n):
            assert R.best_edits(rows)[0] == all_edits(rows), rows
    draw = random.Random(1)
    for _ in range(25):
        rows = tuple(draw.choices(kinds, k=3))
        assert R.best_edits(rows)[0] == all_edits(rows), rows


def _results(rows, spark, **options):
    figures, repaired = R.repair_conversations(spark.createDataFrame(rows, ROWS), **options)
    digests = {r["conv_id"]: r["sha256"] for r in R.conversation_digests(repaired).collect()}
    return {r["conv_id"]: (*r[1:], digests[r["conv_id"]]) for r in figures.collect()}


def test_faults_edits_and_digest(spark):
    rows = [
        (1, 0, "user", "Hi there."), (1, 1, "assistant", "Hello!"),
        (2, 0, "user", "Hi."), (2, 2, "user", "Still there"), (2, 3, "assistant", " \n"), (2, 3, "assistant", "Yes. "),
        (3, None, None, None), (None, 1, "user", "Lost."), (4, 5, "user", "Same."), (4, 5, "user", "Same."), (4, 6, "assistant", "Same."),
    ]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert _results(rows, spark) == {
        1: (0, 0, 0, 0, 0, 0, "KK", sha("user:Hi there.\nassistant:Hello!")),
        2: (1, 1, 0, 1, 2, 8, "KDDK", sha("user:Hi.\nassistant:Yes. ")),
        3: (0, 1, 0, 0, 0, 4, "D", sha("")),
        4: (0, 0, 1, 0, 1, 4, "KDK", sha("user:Same.\nassistant:Same.")),
    }


def test_parts_of_long_conversations(spark):
    """Conversations cut into parts get the results of whole ones."""
    draw = random.Random(2)
    rows = [
        (conv, draw.choice([None, *range(12)]), draw.choice(["user", "assistant", "assistant", "user", "system", None, ""]), draw.choice(["", "a.", "b", "c!", "d?\n", "é."]))
        for conv in range(30) for _ in range(draw.randrange(1, 25))
    ]
    ordered = lambda own: sorted(own, key=lambda r: ((r[1] is not None, r[1] or 0), r[2], r[3]))
    wanted = {}
    for conv in range(30):
        own = ordered([(c, t, r if r is not None else " ", x) for c, t, r, x in rows if c == conv])
        kinds, seen = [], set()
        for _, _, role, text in own:
            fault = "b" if not text.strip() else "d" if (role, text) in seen else "-" if text.strip()[-1] in ".!?" else "t"
            kinds.append(role[:1] + fault)
            seen.add((role, text))
        cost, audit = R.best_edits(tuple(kinds))[0]
        turns = R.apply_edits([{"role": r, "text": x} for _, _, r, x in own], audit)
        known = {t for _, t, _, _ in own if t is not None}
        gaps = max(known) - min(known) + 1 - len(known) if known else 0
        illegal = sum(a[:-1] + b[:-1] not in ("su", "ua", "au") for a, b in zip(kinds, kinds[1:]))
        counts = [sum(k[-1] == f for k in kinds) for f in "bdt"]
        digest = hashlib.sha256("\n".join(f"{t['role']}:{t['text']}" for t in turns).encode()).hexdigest()
        wanted[conv] = (gaps, *counts, illegal, cost, audit, digest)
    assert _results(rows, spark) == wanted
    assert _results(rows, spark, part_rows=3) == wanted


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)]])
def test_nothing_to_repair(spark, rows):
    assert _results(rows, spark) == {}
