"""Which barcode continues the price history of each product code of the legacy feed.

The two feeds name products by separate code lists. A legacy code has a name and a pack,
but no brand, so several barcodes may fit; the price level then tells them apart. Each
code gets at most one partner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.pricing import retail_price
from pricelake.functions.text import normalize_text
from pricelake.operators.analytics import lower_median
from pricelake.operators.latest import ascending_nulls_last, latest_per_key
from pricelake.session import new_work_dir
from pricelake.settings import ORIGIN_DAILY, ORIGIN_LEGACY

# Names must share this part of all their words.
NAME_SIMILARITY = 0.6
# Price levels may be this many per cent apart.
PRICE_TOLERANCE = 25
# Barcodes are compared by their prices up to this many days after the legacy feed's last survey.
DAYS_AFTER_SWITCH = 180


def legacy_product_links(quotes: DataFrame, similarity: float = NAME_SIMILARITY, tolerance: int = PRICE_TOLERANCE) -> DataFrame:
    """Links ``cd_produto_legado`` to ``cd_produto``, with the ``name_similarity`` and ``price_gap`` of the two.

    Partners have the same pack, names that share most of their words, and median prices
    at most ``tolerance`` per cent apart around the change of feeds. Of all such pairs
    the most similar is linked first, then the most similar of what is left, and so on;
    ties go to the closer price, then to the smaller codes. Codes that are null or 0 and
    products without a name, pack or price have no link.
    """
    switch = quotes.where(F.col("nm_origem") == ORIGIN_LEGACY).agg(F.max("dt_referencia").alias("switch"))
    # One row, the newest legacy survey date.
    around = quotes.join(F.broadcast(switch), F.col("dt_referencia") <= F.date_add("switch", DAYS_AFTER_SWITCH))
    old, new = (_written(_profiles(around.where(F.col("nm_origem") == origin)), "product-profiles") for origin in (ORIGIN_LEGACY, ORIGIN_DAILY))
    names = similar_names(old.select("name").distinct(), new.select("name").distinct(), similarity)
    return _one_to_one(_candidates(old, new, names, tolerance))


def _written(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _profiles(quotes: DataFrame) -> DataFrame:
    """Each product's most usual name and pack, and its median price."""
    pack = F.upper(F.regexp_replace("nm_tipo", r"\s+", ""))
    known = quotes.where(F.col("cd_produto") != 0).select("cd_produto", normalize_text("nm_produto").alias("name"), pack.alias("pack"), retail_price().alias("price"))
    usable = known.where(F.col("name").isNotNull() & F.col("pack").isNotNull() & (F.col("price") > 0))
    counted = usable.groupBy("cd_produto", "name", "pack").count()
    named = latest_per_key(counted, ["cd_produto"], "count", ascending_nulls_last("name", "pack"))
    prices = usable.groupBy("cd_produto").agg(lower_median("price").cast("double").alias("price"))
    return named.select("cd_produto", "name", "pack").join(prices, "cd_produto")


def similar_names(left: DataFrame, right: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``left_name``, ``right_name`` whose shared words make up ``similarity`` of all their words.

    Names are only compared if they share a rare word: with its words ordered by how few
    names have them, a name must share one of its first with every name so similar.
    """
    sides = left.select("name", F.lit(0).alias("side")).unionByName(right.select("name", F.lit(1).alias("side")))
    words = F.array_distinct(F.filter(F.split("name", r"[^\p{L}\p{N}]+"), lambda w: w != ""))
    split = sides.select("side", "name", words.alias("words"))
    each = split.select("side", "name", "words", F.explode("words").alias("word"))
    rarity = each.groupBy("word").agg(F.count("*").alias("names"))
    place = F.row_number().over(Window.partitionBy("side", "name").orderBy("names", "word"))
    first = F.size("words") - F.ceil(F.size("words") * F.lit(similarity)) + 1
    keys = each.join(rarity, "word").withColumn("place", place).where(F.col("place") <= first)
    a, b = (keys.where(F.col("side") == side).select("word", F.col("name").alias(f"{which}_name"), F.col("words").alias(f"{which}_words")) for side, which in ((0, "left"), (1, "right")))
    shared = F.size(F.array_intersect("left_words", "right_words"))
    part = shared / (F.size("left_words") + F.size("right_words") - shared)
    return a.join(b, "word").drop("word").distinct().select("left_name", "right_name", part.alias("name_similarity")).where(F.col("name_similarity") >= similarity)


def _candidates(old: DataFrame, new: DataFrame, names: DataFrame, tolerance: int) -> DataFrame:
    """Pairs of products with similar names, one pack and close prices."""
    # Prices within the tolerance lie in the same band or in neighbouring ones, so only those are joined.
    band = F.floor(F.ln("price") / F.log(F.lit(1 + tolerance / 100)))
    named = old.join(names, F.col("name") == F.col("left_name")).select(
        F.col("cd_produto").alias("cd_produto_legado"), F.col("right_name").alias("name"), "pack", "name_similarity", F.col("price").alias("old_price"),
        F.explode(F.array(band - 1, band, band + 1)).alias("band"),
    )
    pairs = named.join(new.withColumn("band", band), ["name", "pack", "band"])
    gap = F.greatest("price", "old_price") / F.least("price", "old_price") - 1
    return pairs.select("cd_produto_legado", "cd_produto", "name_similarity", gap.alias("price_gap")).where(F.col("price_gap") <= tolerance / 100)


def _one_to_one(pairs: DataFrame) -> DataFrame:
    """Link the best pairs first, each code once.

    In every round, all pairs that are the best of both their codes are linked, and the
    other pairs of these codes leave. The best pair left is always among them, so the
    result is that of going through all pairs in order.
    """
    order: Column = F.struct((-F.col("name_similarity")).alias("a"), "price_gap", "cd_produto_legado", "cd_produto")
    old, new = Window.partitionBy("cd_produto_legado"), Window.partitionBy("cd_produto")
    left, linked = _written(pairs.withColumn("place", order), "link-candidates"), None
    columns = pairs.columns
    while linked is None or not left.isEmpty():
        best = left.withColumn("for_old", F.min("place").over(old)).withColumn("for_new", F.min("place").over(new))
        chosen = best.withColumn("chosen", (F.col("place") == F.col("for_old")) & (F.col("place") == F.col("for_new")))
        taken = chosen.withColumn("new_taken", F.max("chosen").over(new)).withColumn("old_taken", F.max("chosen").over(old))
        state = _written(taken.where(F.col("chosen") | ~(F.col("new_taken") | F.col("old_taken"))).select(*columns, "place", "chosen"), "link-rounds")
        now = state.where("chosen").select(*columns)
        linked = now if linked is None else linked.unionByName(now)
        left = state.where("not chosen").drop("chosen")
    return linked
