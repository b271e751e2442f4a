"""What a basic basket costs, and how the price level of everything surveyed moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.pricing import retail_price


def _priced(quotes: DataFrame) -> DataFrame:
    rows = quotes.where(F.col("nm_rede").isNotNull() & (F.col("cd_produto") != 0))
    return rows.select("nm_rede", "cd_categoria", "cd_produto", "dt_referencia", retail_price().alias("price")).where(F.col("price") > 0)


def basic_basket(priced: DataFrame) -> DataFrame:
    """The product of each known category that is quoted on the most days; ties go to the smallest code."""
    days = priced.where(F.col("cd_categoria") != 0).groupBy("cd_categoria", "cd_produto", "dt_referencia").agg(F.lit(1).alias("day"))
    counted = days.groupBy("cd_categoria", "cd_produto").agg(F.count("*").alias("days"))
    chosen = counted.groupBy("cd_categoria").agg(F.min(F.struct((-F.col("days")).alias("less"), "cd_produto")).alias("best"))
    return chosen.select("best.cd_produto").distinct()


def basket_cost_by_day(quotes: DataFrame, valid_days: int = 360) -> DataFrame:
    """Cost of the basic basket at each chain on every calendar day: ``n_products`` priced and their ``cost``.

    A chain's lowest price of a day holds until its next quote of that product, but not
    for longer than ``valid_days`` days. Prices become periods of validity first, so each
    day finds its last known price without searching back.
    """
    priced = _priced(quotes)
    last_day = priced.agg(F.max("dt_referencia").alias("last_day"))
    lowest = priced.join(basic_basket(priced), "cd_produto", "left_semi").groupBy("nm_rede", "cd_produto", "dt_referencia").agg(F.min("price").alias("price"))
    later = F.lead("dt_referencia").over(Window.partitionBy("nm_rede", "cd_produto").orderBy("dt_referencia"))
    # One row, the last day of all quotes.
    periods = lowest.withColumn("next", later).join(F.broadcast(last_day)).withColumn(
        "until", F.least(F.date_sub("next", 1), F.date_add("dt_referencia", valid_days), "last_day")
    )
    days = periods.select("nm_rede", "price", F.explode(F.sequence("dt_referencia", "until")).alias("day"))
    return days.groupBy("nm_rede", "day").agg(F.count("*").alias("n_products"), F.sum("price").cast("decimal(18,2)").alias("cost"))
