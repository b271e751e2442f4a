from pyspark.sql import functions as F

from pricelake.operators.categories import impute_categories, product_labels, product_summary
from pricelake.plans.gold import load_quotes
from pricelake.plans.insights import impute_missing_category
from pricelake.plans.silver import load_products


def _held_out_accuracy(spark, folder, with_catalogue):
    quotes = load_quotes(spark, folder)
    labels = product_labels(product_summary(quotes))
    # A quarter of the labelled products, chosen by a hash of the id, is hidden from training.
    hidden = labels.where(F.pmod(F.xxhash64("cd_produto"), F.lit(4)) == 0).select("cd_produto", F.col("cd_categoria").alias("truth"))
    catalogue = load_products(spark, folder) if with_catalogue else None
    predicted = impute_categories(quotes, catalogue, hidden).join(hidden, "cd_produto")
    total = predicted.count()
    right = predicted.where(F.col("cd_categoria_prevista") == F.col("truth")).count()
    majority = hidden.groupBy("truth").count().agg(F.max("count")).first()[0]
    return total, right / total, majority / total


def test_name_vote_beats_majority_class_on_held_out_products(spark, medium):
    total, accuracy, baseline = _held_out_accuracy(spark, medium, with_catalogue=False)
    assert total > 50
    assert accuracy >= 0.8 and accuracy > baseline


def test_catalogue_and_names_predict_held_out_products(spark, medium):
    _, accuracy, _ = _held_out_accuracy(spark, medium, with_catalogue=True)
    assert accuracy >= 0.9


def test_every_unknown_product_gets_one_row(spark, medium):
    result = impute_missing_category(spark, medium)
    unknown = (
        load_quotes(spark, medium).where(F.col("cd_produto") != 0)
        .groupBy("cd_produto").agg(F.max(F.col("cd_categoria") != 0).alias("known"))
        .where(~F.col("known"))
    )
    assert result.count() == result.select("cd_produto").distinct().count() == unknown.count()
