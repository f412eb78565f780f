"""One function per query over a folder of tables, each taking ``(spark, folder)``.

They apply the operators of this package to whole tables (``documents``, ``pages``, ``embeddings``,
``benchmark``, ``labels``) and return one row per document, page or hit, with digests in place of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hrspan.llm import benchmark_overlap, fingerprints, language_id, near_duplicates, repeated_spans, source_mix
from hrspan.llm import token_files, toxicity as _toxicity, url_rules, vector_search, web_archive
from hrspan.llm.storage import new_folder

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Number of a document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 or more words that occur elsewhere too."""
    cut = repeated_spans.remove_repeated_spans(_table(spark, folder, "documents"), length=35)
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by given rules or by those mined from them."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of how many items."""
    found = benchmark_overlap.find_benchmark(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["n"])
    return found.select(
        "row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return vector_search.nearest_vectors(_table(spark, folder, "embeddings"), "vec_id % 20 = 0", k=20)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a quarter of them is held out of training."""
    docs = _table(spark, folder, "documents")
    model = language_id.fit_languages(docs.where(_fold(4) != 2))
    scored = language_id.predict_language(docs, model).select("row.doc_id", "lang_pred", "score")
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a fifth of them is held out of training."""
    docs = _table(spark, folder, "documents")
    model = _toxicity.fit_toxicity(docs, _table(spark, folder, "labels").where(_fold(5) != 0))
    scored = _toxicity.score_toxicity(docs, model).select("row.doc_id", "score")
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return source_mix.mixed_sizes(_table(spark, folder, "documents"))


def token_output(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document in token files that are written and read back."""
    path = new_folder(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), path, token_files.tokenizer_file())
    return token_files.read_token_files(spark, path)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies that each document belongs to, by shingles of four words."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle=4)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's record in a deduplicated web archive that is written and read back."""
    path = new_folder(spark, "archive")
    web_archive.write_archive(_table(spark, folder, "pages"), path)
    records = web_archive.payload_sizes(web_archive.read_archive(spark, path))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def fingerprint_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, and the group of documents with nearly the same."""
    return fingerprints.fingerprint_groups(_table(spark, folder, "documents"))
