"""Prepare a text corpus for language-model training, from raw documents to token ids.

Each stage takes the documents that the stage before it kept and is stored before the next
one starts, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import byte_bpe, decontamination, language_id, near_duplicates, secret_scan
from tidewater.session import store_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or in no known language; fill in missing languages.

    A document is in no known language if it scores lower than nearly all texts that are.
    """
    model = language_id.train(docs)
    # Stored, as the limit is taken from the scores of all labelled texts before any is dropped.
    found = store_table(language_id.identify(docs, model), "scored")
    kept = found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= language_id.least_score_found(found)))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words."""
    return near_duplicates.deduplicate(docs, width=5, percent=80)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, also a slightly edited one."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts by their kind."""
    cleaned = secret_scan.find_secrets(docs, redacted="text")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    path = byte_bpe.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_and_decode(docs, path).select(
        "doc_id", "lang", "source", "n_chars", F.expr("octet_length(token_ids) div 4").alias("n_tokens"), "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("intact"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, sf_dir), name)
    return docs
