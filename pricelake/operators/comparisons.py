"""Comparisons of prices over time, between packs, and between two publications."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.pricing import retail_price
from pricelake.operators import marts
from pricelake.operators.analytics import lower_median

# Pack units with the unit they are compared in, and how many of them make one.
PACK_UNITS = {"KG": ("KG", 1), "G": ("KG", 1000), "L": ("L", 1), "ML": ("L", 1000), "UN": ("UN", 1)}
PACK_PATTERN = r"^([0-9]+(?:[.,][0-9]+)?)(KG|G|L|ML|UN)$"


def category_inflation(quotes: DataFrame, months: int = 12, most_times: int = 5) -> DataFrame:
    """How much the prices of each category's products rose over ``months`` months.

    A product's price in a month is its lower median there. Only products with a price
    in both months count, so a changed assortment is not taken for inflation. Pairs in
    which one price is more than ``most_times`` the other are keying slips and left out.
    ``price_ratio`` is the geometric mean of later by earlier price.
    """
    known = quotes.where((F.col("cd_categoria") != 0) & (F.col("cd_produto") != 0)).select(
        "cd_categoria", "cd_produto", F.trunc("dt_referencia", "month").alias("month"), retail_price().alias("price")
    )
    monthly = known.where(F.col("price") > 0).groupBy("cd_categoria", "cd_produto", "month").agg(
        lower_median("price").cast("decimal(11,2)").alias("price")
    )
    number = F.year("month") * 12 + F.month("month")
    earlier = Window.partitionBy("cd_categoria", "cd_produto").orderBy(number).rangeBetween(-months, -months)
    pairs = monthly.withColumn("before", F.max("price").over(earlier))
    usable = (F.col("price") <= F.col("before") * most_times) & (F.col("before") <= F.col("price") * most_times)
    ratio = F.col("price").cast("double") / F.col("before").cast("double")
    return pairs.where(usable).groupBy("cd_categoria", "month").agg(
        F.count(F.lit(1)).alias("n_products"), F.exp(F.avg(F.ln(ratio))).alias("price_ratio")
    )


def cheapest_per_unit(quotes: DataFrame, as_of: dt.date, days: int = 360) -> DataFrame:
    """The cheapest recent offers per kilogram, litre or piece, by district and product name.

    Names and packs are those of the product table. Offers whose pack is not a positive
    number and a known unit are left out; equally cheap offers all stay.
    """
    offers = marts.recent_prices(quotes, as_of, days).where(
        F.col("cd_produto").isNotNull() & F.col("nm_rede").isNotNull() & F.col("nm_bairro").isNotNull() & (F.col("vl_preco_varejo") > 0)
    )
    pack = F.upper(F.regexp_replace("nm_tipo", r"\s+", ""))
    symbol = F.regexp_extract(pack, PACK_PATTERN, 2)
    unit, parts = F.lit(None).cast("string"), F.lit(None).cast("int")
    for name, (compared_in, count) in PACK_UNITS.items():
        unit, parts = F.when(symbol == name, compared_in).otherwise(unit), F.when(symbol == name, count).otherwise(parts)
    size = F.replace(F.regexp_extract(pack, PACK_PATTERN, 1), F.lit(","), F.lit(".")).try_cast("decimal(14,6)")
    products = marts.newest_descriptions(quotes).select(
        "cd_produto", "nm_produto", "nm_tipo", unit.alias("unit"), parts.cast("decimal(4,0)").alias("parts"), size.alias("size")
    ).where(F.col("nm_produto").isNotNull() & F.col("unit").isNotNull() & (F.col("size") > 0))
    price = F.round(F.col("vl_preco_varejo") * F.col("parts") / F.col("size"), 2).cast("decimal(18,2)")
    priced = offers.join(products, "cd_produto").withColumn("unit_price", price)
    cheapest = Window.partitionBy("nm_bairro", "nm_produto", "unit").orderBy("unit_price")
    return priced.withColumn("_rank", F.rank().over(cheapest)).where(F.col("_rank") == 1).select(
        "nm_bairro", "nm_produto", "unit", "nm_rede", "cd_produto", "nm_tipo", "vl_preco_varejo", "unit_price"
    )


def price_updates(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns one publication of the recent price table into another.

    One row per product, chain and district (NULL is a value) that was ``ADDED``,
    ``REMOVED`` or ``CHANGED``, with the later date and prices; a removed one has none.
    """
    keys = ("cd_produto", "nm_rede", "nm_bairro")
    published = F.struct("dt_referencia", *marts.PRICE_OUTPUT)
    # Keys are unique in each publication, so one aggregate sets both rows side by side.
    sides = before.withColumn("_later", F.lit(False)).unionByName(after.withColumn("_later", F.lit(True))).groupBy(*keys).agg(
        F.max(F.when(~F.col("_later"), published)).alias("old"), F.max(F.when(F.col("_later"), published)).alias("new")
    )
    kind = (
        F.when(F.col("old").isNull(), "ADDED").when(F.col("new").isNull(), "REMOVED").when(~F.col("old").eqNullSafe(F.col("new")), "CHANGED")
    )
    return sides.withColumn("change_kind", kind).where(F.col("change_kind").isNotNull()).select(*keys, "change_kind", "new.*")
