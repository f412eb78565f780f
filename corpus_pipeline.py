"""From raw documents to token files: a corpus pipeline of five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. It is written as Parquet and read
back as the next stage's ``docs``, so a lost executor costs no more than the stage at hand. All stages
but the last return the columns of ``documents``; ``folder`` holds the tables ``labels`` and ``benchmark``.

Every stage takes null, empty and very long texts, null and repeated ids, empty tables and any further columns. What
becomes of such rows is told at each stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrspan.llm import benchmark_overlap, near_duplicates, source_mix, token_files, toxicity
from hrspan.llm.storage import new_folder, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on ``labels``, does not find toxic. Null and empty texts stay, and so does
    everything where the labels don't have examples of both kinds."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score_toxicity(docs, model).where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies. Texts without words are no copies of each other. Of rows with the same id and
    text one stays; rows without an id all stay."""
    groups = stored(near_duplicates.near_duplicates(docs).select(F.col("doc_id").alias("_id"), "kept"), "near-duplicates")
    copies = groups.where("NOT kept").select("_id").distinct()
    rest = docs.join(copies, docs["doc_id"] == copies["_id"], "left_anti")
    repeated = groups.groupBy("_id").count().where("count > 1 AND _id IS NOT NULL").select("_id")
    if repeated.isEmpty():
        return rest
    once = rest.join(repeated, rest["doc_id"] == repeated["_id"], "left_semi").dropDuplicates(["doc_id", "text"])
    return rest.join(repeated, rest["doc_id"] == repeated["_id"], "left_anti").unionByName(once)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark. An item too short for a full window may be a common
    phrase, so its words alone are cut out and the document stays. Null texts and items hit nothing."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet").where("text IS NOT NULL")
    words = benchmark_overlap.count_words(F.col("text"))
    kept = benchmark_overlap.remove_benchmark(docs, items.where(words >= benchmark_overlap.WINDOW))
    short = items.where(words.between(1, benchmark_overlap.WINDOW - 1))
    if short.isEmpty():
        return kept
    cut = benchmark_overlap.remove_benchmark(kept, short, whole=False)
    if "n_chars" in cut.columns:
        cut = cut.withColumn("n_chars", F.coalesce(F.length("text").cast(cut.schema["n_chars"].dataType), "n_chars"))
    return cut


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents, or parts of them, that a mix of the sources by weight takes. Of texts without words it takes nothing; a null
    source is a source like others."""
    return source_mix.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files, and list the place, length and checksum of each document in them. A null or empty text has the end id
    alone."""
    path = new_folder(spark, "corpus-tokens")
    token_files.write_token_files(docs, path, token_files.tokenizer_file())
    return token_files.read_token_files(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark),
    ("source mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
