"""Named reports of the text operators over a data folder.

Each takes ``(spark, data_dir)``, where the folder holds Parquet tables ``documents`` (doc_id,
text, lang, source), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text), and
covers every row of its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import byte_bpe, decontamination, language_id, near_duplicates, pii, quality, secret_scan, sharding, spans, token_count, warc
from tidewater.session import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the number of word edits between them."""
    return decontamination.leaked_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def _span_report(found: DataFrame, column: str, kinds: tuple[str, ...], counted: dict[str, str]) -> DataFrame:
    base = spans.listing(spans.of_kinds(F.col(column), kinds))
    return found.select(
        "doc_id", *(spans.count_of(F.col(column), kind).alias(name) for kind, name in counted.items()),
        F.sha2(base.cast("binary"), 256).alias("base_sha256"), spans.listing(F.col(column)).alias("spans"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of the fixed patterns, a digest of their places, and all spans."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    return _span_report(found, "secrets", secret_scan.BASE_KINDS, {k: f"n_{k}" for k in secret_scan.BASE_KINDS})


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts of the fixed formats, a digest of their places, and all spans."""
    docs = _table(spark, data_dir, "documents")
    found = docs.select("doc_id", pii.find_personal_data(F.col("text")).alias("found"))
    return _span_report(found, "found", pii.BASE_KINDS, {k: f"n_{k}" for k in pii.BASE_KINDS})


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each document and the text decoded from them, as digests."""
    path = byte_bpe.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_and_decode(_table(spark, data_dir, "documents").select("doc_id", "text"), path).select(
        "doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "split_tokens")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC archives with repeated payloads stored once, as read back from them."""
    path = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path, with_payload=False).select(
        F.col("page").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether it lies within the limits of its language and source."""
    return quality.judge(_table(spark, data_dir, "documents"))


def token_lengths(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than ``limit`` tokens."""
    counted = _table(spark, data_dir, "documents").select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count.token_count(F.col("text"), byte_bpe.tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), width=2, percent=80)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, with a third of the ids held out of training."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Documents moved into shards of nearly equal bytes: size and checksum of each as it lies there, and its place."""
    moved = sharding.shard(_table(spark, data_dir, "documents").select("doc_id", "text"), shards)
    return moved.select(
        "doc_id", sharding.size_of(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
