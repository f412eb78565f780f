"""Every query and the pipeline run over the sample tables, one row per document, page or hit."""

from __future__ import annotations

import pytest

from hrspan.llm import queries

PER_ROW = {
    "repeated_passages": "documents", "benchmark_contamination": "documents", "document_languages": "documents",
    "document_toxicity": "documents", "mixed_sources": "documents", "token_output": "documents",
    "near_duplicate_groups": "documents", "fingerprint_duplicates": "documents", "url_verdicts": "pages", "archived_pages": "pages",
}


@pytest.mark.parametrize("name", PER_ROW)
def test_one_row_per_input_row(spark, sf0001, name):
    got = getattr(queries, name)(spark, sf0001)
    assert got.count() == spark.read.parquet(f"{sf0001}/{PER_ROW[name]}.parquet").count()


def test_pipeline(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    n, columns = docs.count(), docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).cache()
        assert docs.columns == columns and 0.5 * n < docs.count() <= n
    assert corpus_pipeline.run(spark, sf0001).count() > 0.5 * n
