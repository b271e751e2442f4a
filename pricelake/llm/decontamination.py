"""Benchmark passages inside training documents, by containment search with MinHash.

A short test item inside a long document has a tiny Jaccard similarity to it, so the
search asks how much of the item the document contains. Items are partitioned by size,
and each size class keeps as many of an item's smallest shingle hashes as its largest
item needs: a document that contains enough of the item must then hold at least one of
them. Candidates are verified on the full shingle sets. Everything runs as SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.staging import staged

SHINGLE_WORDS = 5
LEAST_CONTAINED = 0.8


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Distinct hashes of all runs of ``words`` words; a word is a run of letters and digits, in lower case."""
    hashes = F.transform(F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " "), lambda w: F.xxhash64(w))
    runs = F.transform(F.array(hashes), lambda h: F.when(
        F.size(h) >= words, F.transform(F.sequence(F.lit(0), F.size(h) - words), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(words)]))
    ).otherwise(F.array().cast("array<bigint>")))
    return F.array_distinct(F.get(runs, 0))


def contained_items(documents: DataFrame, benchmark: DataFrame, least: float = LEAST_CONTAINED, words: int = SHINGLE_WORDS) -> DataFrame:
    """Pairs of documents and benchmark items where the document contains the item.

    An item is contained when at least ``least`` of its distinct shingles occur in the
    document. Returns ``doc_id``, ``item_id``, ``contained`` (that share), once a pair.
    Null, empty and shorter texts than ``words`` words have no shingles and are never
    in a pair; nor are rows without an id. Where an id is repeated, one of its rows
    containing the item suffices. Other columns are ignored.
    """
    items = staged(
        benchmark.where("item_id is not null").select("item_id", shingle_hashes(F.col("text"), words).alias("item")).where(F.size("item") > 0).distinct(),
        "benchmark-items",
    )
    # A size class holds items of 2^c to 2^(c+1)-1 shingles; more of its hashes are kept than may be missing.
    class_top = F.pow(F.lit(2), F.floor(F.log2(F.size("item"))) + 1) - 1
    kept = F.least(F.size("item"), (F.floor(class_top * (1 - least) + 1e-9) + 1).cast("int"))
    sketch = items.select("item_id", F.explode(F.slice(F.array_sort("item"), F.lit(1), kept)).alias("hash"))

    texts = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    probes = texts.select("doc_id", F.explode(shingle_hashes(F.col("text"), words)).alias("hash"))
    pairs = staged(probes.join(sketch, "hash").select("doc_id", "item_id").distinct(), "contained-candidates")

    suspects = texts.join(pairs.select("doc_id").distinct(), "doc_id").select("doc_id", shingle_hashes(F.col("text"), words).alias("document"))
    share = F.size(F.array_intersect("document", "item")) / F.size("item")
    return (
        suspects.join(pairs, "doc_id").join(items, "item_id")
        .select("doc_id", "item_id", share.alias("contained"))
        .where(F.col("contained") >= least)
        .groupBy("doc_id", "item_id").agg(F.max("contained").alias("contained"))
    )
