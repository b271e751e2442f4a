"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept. All but the last return them
with their columns, without those that the stage rejects; the last returns the packed
pieces. A row without ``doc_id`` can't be named as rejected, so only the last stage
changes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.llm import decontamination, exact_dedup, near_dedup, packing, toxicity
from pricelake.llm.queries import vocabulary_path
from pricelake.llm.staging import staged
from pricelake.sources.tables import read_table


def _without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` isn't among those of ``rejected``."""
    ids = rejected.select(rejected["doc_id"].alias("rejected_id")).distinct()
    return documents.join(ids, documents["doc_id"] == ids["rejected_id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, trained on the folder's labels, rejects."""
    model = toxicity.train_on(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return _without(docs, toxicity.toxicity_scores(docs, model).where("predicted = 1"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _without(docs, exact_dedup.exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of five-word shingles."""
    return _without(docs, near_dedup.near_duplicates(docs, words=5, percent=80).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the folder's benchmark."""
    return _without(docs, decontamination.contained_items(docs, read_table(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs, vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
