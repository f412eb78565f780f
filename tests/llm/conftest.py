"""Small made-up tables for the tests of the training-data operators."""

from __future__ import annotations

import pytest

from .samples import sentence

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Build a documents table from texts, or from ``(doc_id, text)`` pairs."""

    def build(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], DOCS)

    return build


@pytest.fixture
def odd_documents(spark):
    """Null, empty, blank, very long and repeated texts, null ids, and columns whose names the operators
    use themselves."""
    long_text = sentence(1, 60_000)
    rows = [
        (1, None, "x", 1), (2, "", "x", 2), (3, " \t\n", None, 3), (4, long_text, "y", 4), (5, "a", "y", None),
        (6, sentence(2, 80), "x", 5), (6, sentence(2, 80), "x", 5), (7, sentence(2, 80), None, 6),
        (None, sentence(2, 80), "x", 7), (None, None, None, None), (8, "!!! ??? ...", "y", 8), (9, "x" * 30_000, "y", 9),
        (10, "é è ç ß 漢字 кошка", "x", 10),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, `row` long").selectExpr(
        "*", "`row` AS spans", "`row` AS text_key", "`row` AS number", "'en' AS lang"
    )
