"""Category imputation for products quoted only with the unknown category 0.

Two sources of evidence, both plain joins and aggregates:

1. the product's newest listing in the product catalogue feed, whose category
   codes are those of the quotes;
2. a vote over the words of the product name: each word votes for the
   categories of the labelled products whose names contain it, weighted by how
   many such products there are.

Quotes are summarised once, and all evidence is taken from the summary. Product 0
stands for every unidentified product, so it is left out.

The catalogue wins when it lists a category; otherwise the best-voted category
is taken, with its share of the votes as confidence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.text import fold_accents
from pricelake.functions.values import parse_integer
from pricelake.operators.quality import latest_product_catalog
from pricelake.session import new_work_dir


def product_summary(quotes: DataFrame) -> DataFrame:
    """Number of quotes ``n`` of each identified product under each category and name."""
    identified = quotes.where(F.col("cd_produto") != 0)
    return identified.groupBy("cd_produto", "cd_categoria", "nm_produto").agg(F.count(F.lit(1)).alias("n"))


def product_labels(summary: DataFrame) -> DataFrame:
    """Each product's most frequent known category (ties: the smaller code)."""
    counts = (
        summary.where(F.col("cd_categoria") != 0)
        .groupBy("cd_produto", "cd_categoria")
        .agg(F.sum("n").alias("n"))
    )
    best = counts.groupBy("cd_produto").agg(F.min(F.struct((-F.col("n")).alias("neg"), "cd_categoria")).alias("b"))
    return best.select("cd_produto", F.col("b.cd_categoria").alias("cd_categoria"))


def product_names(summary: DataFrame) -> DataFrame:
    """Each product's smallest name, and the set of words of all its names."""
    names = summary.select(
        "cd_produto", "nm_produto", fold_accents(F.upper("nm_produto")).alias("folded")
    )
    return names.groupBy("cd_produto").agg(
        F.min("nm_produto").alias("nm_produto"),
        F.array_distinct(F.flatten(F.collect_set(F.split("folded", "[^A-Z0-9]+")))).alias("words"),
    )


def _words(names: DataFrame) -> DataFrame:
    return names.select("cd_produto", F.explode("words").alias("word")).where(F.col("word") != "")


def vote_categories(targets: DataFrame, names: DataFrame, labels: DataFrame) -> DataFrame:
    """Best-voted category per target product from the words of its names."""
    word_votes = (
        _words(names.join(labels, "cd_produto"))
        .join(labels, "cd_produto")
        .groupBy("word", "cd_categoria")
        .agg(F.count(F.lit(1)).alias("votes"))
    )
    target_words = _words(names.join(targets, "cd_produto"))
    scored = target_words.join(word_votes, "word").groupBy("cd_produto", "cd_categoria").agg(F.sum("votes").alias("votes"))
    best = scored.groupBy("cd_produto").agg(
        F.min(F.struct((-F.col("votes")).alias("neg"), "cd_categoria")).alias("b"), F.sum("votes").alias("total")
    )
    return best.select(
        "cd_produto",
        F.col("b.cd_categoria").alias("cd_categoria"),
        (-F.col("b.neg") / F.col("total")).cast("double").alias("confidence"),
    )


def catalogue_categories(catalogue: DataFrame) -> DataFrame:
    newest = latest_product_catalog(catalogue)
    return newest.select(
        parse_integer("codigo_produto", "bigint").alias("cd_produto"),
        parse_integer("codigo_categoria", "int").cast("bigint").alias("cd_categoria"),
    ).where(F.col("cd_produto").isNotNull() & F.col("cd_categoria").isNotNull() & (F.col("cd_categoria") != 0))


def impute_categories(
    quotes: DataFrame,
    catalogue: DataFrame | None = None,
    hidden: DataFrame | None = None,
) -> DataFrame:
    """Predicted category of each product whose quotes carry only category 0.

    ``hidden`` (a ``cd_produto`` frame) treats those labelled products as unknown
    too, to measure accuracy on held-out products.
    """
    path = new_work_dir(quotes.sparkSession, "product-summary")
    product_summary(quotes).write.parquet(path)
    summary = quotes.sparkSession.read.parquet(path)
    labels = product_labels(summary)
    if hidden is not None:
        labels = labels.join(hidden.select("cd_produto"), "cd_produto", "left_anti")
    names = product_names(summary)
    targets = names.select("cd_produto").join(labels.select("cd_produto"), "cd_produto", "left_anti")
    voted = vote_categories(targets, names, labels)
    result = targets.join(names.select("cd_produto", "nm_produto"), "cd_produto", "left").join(
        voted.select("cd_produto", F.col("cd_categoria").alias("voted"), "confidence"), "cd_produto", "left"
    )
    if catalogue is not None:
        listed = catalogue_categories(catalogue).select("cd_produto", F.col("cd_categoria").alias("listed"))
        result = result.join(listed, "cd_produto", "left")
    else:
        result = result.withColumn("listed", F.lit(None).cast("bigint"))
    return result.select(
        "cd_produto",
        "nm_produto",
        F.coalesce("listed", "voted").alias("cd_categoria_prevista"),
        F.when(F.col("listed").isNotNull(), F.lit("CATALOGO")).when(F.col("voted").isNotNull(), F.lit("NOME")).alias("fonte"),
        F.when(F.col("listed").isNotNull(), F.lit(1.0)).otherwise(F.col("confidence")).alias("confianca"),
    )
