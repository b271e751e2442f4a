"""The operators applied to the stored tables of a folder.

Every job takes ``(spark, tables_dir)`` and reads ``documents``, ``pages``, ``labels`` or
``benchmark`` there, whole. Vocabulary files are looked up in ``vocabularies``, which
defaults to the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import bpe_counts, decontamination, exact_dedup, html_text, language_id, near_dedup, packing, ranked_search, secret_scan, sharding, toxicity, warc
from pricelake.session import new_work_dir
from pricelake.sources.tables import read_table


def vocabulary_path(name: str, vocabularies: str | None = None) -> str:
    return os.path.join(vocabularies or os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space, and the one each keeps."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def _count_of_kind(spans: str, kind: int) -> Column:
    # The function must take the span alone: Spark passes the position to a second argument, even one with a default.
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern spans, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))
    counts = [_count_of_kind("base", kind).alias(f"n_{name}") for kind, (name, *_) in enumerate(secret_scan.PATTERNS)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(F.encode(secret_scan.as_text(F.col("base")), "UTF-8"), 256).alias("base_sha256"),
        secret_scan.as_text(F.concat("base", "added")).alias("spans"),
    )


def warc_round_trip(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every page as its record reads in the WARC archive that this job writes to ``folder``."""
    folder = folder or new_work_dir(spark, "warc")
    warc.write_archive(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_counts(spark: SparkSession, tables_dir: str, vocabularies: str | None = None) -> DataFrame:
    """Length of every document in bytes and in tokens of the byte-level vocabulary."""
    return bpe_counts.token_counts(read_table(spark, tables_dir, "documents"), vocabulary_path("byte_bpe_50k.json", vocabularies))


def packed_sequences(spark: SparkSession, tables_dir: str, vocabularies: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), vocabulary_path("word_bpe_49k.json", vocabularies))


def corpus_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into eight shards of near equal size in bytes."""
    rows = sharding.shard_documents(read_table(spark, tables_dir, "documents"), shards=8)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), words=3, percent=85)


def contained_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of the item's shingles found."""
    return decontamination.contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model trained on the labels that aren't held out."""
    documents = read_table(spark, tables_dir, "documents")
    return toxicity.toxicity_scores(documents, toxicity.train_on(documents, read_table(spark, tables_dir, "labels")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.page_texts(read_table(spark, tables_dir, "pages"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model trained on those that aren't held out."""
    documents = read_table(spark, tables_dir, "documents")
    return language_id.languages(documents, language_id.train_on(documents))
