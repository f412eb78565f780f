"""Hard negatives, compared with scoring every row."""

from __future__ import annotations

import math
import random

import pytest

from hrspan.llm.hard_negatives import hard_negatives

ROWS = "vec_id long, embedding array<float>, label int"


def plain(rows, every, positives=5, negatives=5):
    usable = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = ([math.floor(256 * x) for x in vector], label)
    out = []
    for anchor in (i for i in usable if i % every == 0):
        own, label = usable[anchor]
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, (v, other) in usable.items() if i != anchor and len(v) == len(own))
        for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [(n, i) for n, i, other in scores if other != label and 80 * -p <= 100 * -n <= 100 * -p]
            out += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def vectors(n, size, seed, copies=0):
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 0.3) for _ in range(size)] for _ in range(5)]
    rows = [(i, [x + draw.gauss(0, 0.1) for x in draw.choice(centres)], draw.randrange(3)) for i in range(n)]
    return [(i, centres[0] if i < copies else v, label) for i, v, label in rows]


def as_float(rows):
    """Rows with components as a float column stores them."""
    import numpy as np

    return [(i, v and [x if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]


@pytest.mark.parametrize("options", [{}, {"block": 20, "part": 70}, {"positives": 1, "negatives": 9}])
def test_equals_scoring_every_row(spark, options):
    rows = as_float(vectors(600, 8, 1, copies=200))
    got = hard_negatives(spark.createDataFrame(rows, ROWS), "vec_id % 10 = 0", **options).collect()
    wanted = plain(rows, 10, options.get("positives", 5), options.get("negatives", 5))
    assert len(wanted) > 200 and sorted(map(tuple, got)) == wanted


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = as_float([
        (0, [1.0, 0.0], 1), (1, [0.5, 0.5], 1), (2, [0.5, 0.1], 2), (3, [0.5, -9.0], 2), (4, None, 1), (5, [1.0, None], 2), (6, [nan, 1.0], 2),
        (7, [inf, 1.0], 1), (8, [1.0, 0.0], None), (None, [1.0, 0.0], 1), (9, [0.0, 0.0], 1), (10, [0.0, 0.0], 2), (11, [0.5], 2), (12, [], 2), (20, [-1.0, 0.0], 3),
    ])
    table = spark.createDataFrame(rows, ROWS)
    wanted = plain(rows, 10)
    assert {row[:4] for row in wanted} >= {(0, 1, 1, 2), (0, 1, 2, 3), (0, 9, 1, 10)}
    for given in (table, table.union(table), table.selectExpr("*", "label AS part", "label AS rank")):
        assert sorted(map(tuple, hard_negatives(given, "vec_id % 10 = 0").collect())) == wanted
    assert hard_negatives(table.limit(0), "vec_id % 10 = 0").count() == 0


def test_large_components_stay_exact(spark):
    rows = [(0, [3e5, 1.0], 1), (1, [3e5, 2.0], 1), (2, [3e5, 1.0], 2), (3, [3e5, 2.0], 2)]
    got = hard_negatives(spark.createDataFrame(rows, ROWS), "vec_id = 0", scale=2048).collect()
    high = (2048 * 300_000) ** 2
    assert sorted(map(tuple, got)) == [(0, 1, 1, 3, high + 2 * 2048**2, high + 2 * 2048**2), (0, 1, 2, 2, high + 2 * 2048**2, high + 2048**2)]
