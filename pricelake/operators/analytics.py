"""Price and store analytics over the silver quote history.

Aggregations are plain ``groupBy`` aggregates, which Spark combines partially
before shuffling, so a store or product holding a large share of the rows is
reduced on every task before it moves. Medians use ``percentile_disc``, whose
buffer counts distinct values rather than holding every row. Windows run only
over data already aggregated to one row per store, product and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.pricing import retail_price
from pricelake.settings import ORIGIN_DAILY, ORIGIN_LEGACY, RETAIL_LOYALTY, RETAIL_PROMOTION


def _daily_origin(quotes: DataFrame) -> DataFrame:
    return quotes.where(F.col("nm_origem") == ORIGIN_DAILY)


def _count_if(condition: Column) -> Column:
    return F.count(F.when(condition, F.lit(1)))


def lower_median(c: str) -> Column:
    """Exact lower median: the value at position ceil(n/2) in ascending order."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})")


def as_double_ratio(numerator: Column, denominator: Column) -> Column:
    return numerator.cast("double") / denominator.cast("double")


def feed_overlap_by_date(quotes: DataFrame) -> DataFrame:
    """Survey dates quoted by both feeds, with rows per feed and stores in both."""
    per_store = quotes.groupBy("dt_referencia", "cd_empresa").agg(
        _count_if(F.col("nm_origem") == ORIGIN_DAILY).alias("daily"),
        _count_if(F.col("nm_origem") == ORIGIN_LEGACY).alias("legacy"),
    )
    per_date = per_store.groupBy("dt_referencia").agg(
        F.sum("daily").alias("daily_rows"),
        F.sum("legacy").alias("legacy_rows"),
        _count_if(F.col("cd_empresa").isNotNull() & (F.col("daily") > 0) & (F.col("legacy") > 0)).alias("stores_in_both"),
    )
    return per_date.where((F.col("daily_rows") > 0) & (F.col("legacy_rows") > 0)).select(
        "dt_referencia",
        F.col("daily_rows").cast("bigint").alias("daily_rows"),
        F.col("legacy_rows").cast("bigint").alias("legacy_rows"),
        F.col("stores_in_both").cast("bigint").alias("stores_in_both"),
    )


def store_moves(quotes: DataFrame) -> DataFrame:
    """Dates on which a store's quoted address differs from its previous date's address."""
    rows = _daily_origin(quotes).where(F.col("cd_empresa").isNotNull())
    address = F.struct(
        F.col("nm_endereco_logradouro").isNull().alias("street_missing"),
        F.col("nm_endereco_logradouro").alias("street"),
        F.col("nm_endereco_numero").isNull().alias("number_missing"),
        F.col("nm_endereco_numero").alias("number"),
    )
    daily = rows.groupBy("cd_empresa", "dt_referencia").agg(F.min(address).alias("a"))
    w = Window.partitionBy("cd_empresa").orderBy("dt_referencia")
    paired = daily.select(
        "cd_empresa",
        "dt_referencia",
        F.lag("dt_referencia").over(w).alias("dt_anterior"),
        F.lag("a").over(w).alias("before"),
        "a",
    )
    moved = paired.where(F.col("dt_anterior").isNotNull() & ~F.col("before").eqNullSafe(F.col("a")))
    return moved.select(
        "cd_empresa",
        "dt_referencia",
        "dt_anterior",
        F.col("before.street").alias("logradouro_anterior"),
        F.col("before.number").alias("numero_anterior"),
        F.col("a.street").alias("logradouro_novo"),
        F.col("a.number").alias("numero_novo"),
    )


def store_activity(quotes: DataFrame) -> DataFrame:
    """First and last date, active days, quotes and distinct products per store."""
    return (
        quotes.where(F.col("cd_empresa").isNotNull())
        .groupBy("cd_empresa")
        .agg(
            F.min("dt_referencia").alias("first_seen"),
            F.max("dt_referencia").alias("last_seen"),
            F.countDistinct("dt_referencia").alias("active_days"),
            F.count(F.lit(1)).alias("n_quotes"),
            F.countDistinct("cd_produto").alias("n_products"),
        )
    )


def _retail_rows(quotes: DataFrame, *keep: str) -> DataFrame:
    return quotes.select(*keep, retail_price().alias("vl_preco_varejo"))


def price_outliers(quotes: DataFrame, k: int = 5, min_quotes: int = 3) -> DataFrame:
    """Quotes whose retail price is over ``k`` times, or under 1/``k`` of, the day's median."""
    priced = _retail_rows(quotes.where(F.col("cd_produto").isNotNull()), "dt_referencia", "cd_empresa", "cd_produto")
    priced = priced.where(F.col("vl_preco_varejo") > 0)
    medians = (
        priced.groupBy("cd_produto", "dt_referencia")
        .agg(F.count(F.lit(1)).alias("n"), lower_median("vl_preco_varejo").alias("m"))
        .where(F.col("n") >= min_quotes)
        .select("cd_produto", "dt_referencia", F.col("m").cast("decimal(11,2)").alias("median_price"))
    )
    joined = priced.join(medians, ["cd_produto", "dt_referencia"])
    price, median = F.col("vl_preco_varejo"), F.col("median_price")
    far = (price > median * k) | (price * k < median)
    return joined.where(far).select(
        "dt_referencia",
        "cd_empresa",
        "cd_produto",
        "vl_preco_varejo",
        "median_price",
        as_double_ratio(price, median).alias("ratio"),
    )


def image_coverage_by_chain(current: DataFrame, images: DataFrame) -> DataFrame:
    """Share of each chain's currently priced products that have a cached image."""
    products = current.select("nm_rede", "cd_produto").distinct()
    cached = images.select("cd_produto", F.lit(1).alias("has_image")).dropDuplicates(["cd_produto"])
    flagged = products.join(cached, "cd_produto", "left")
    per_chain = flagged.groupBy("nm_rede").agg(
        F.count(F.lit(1)).alias("n_products"), F.count("has_image").alias("n_with_image")
    )
    return per_chain.select(
        "nm_rede", "n_products", "n_with_image", as_double_ratio(F.col("n_with_image"), F.col("n_products")).alias("share")
    )


def cheapest_chain_per_product(current: DataFrame) -> DataFrame:
    """Per product, every chain and district at its lowest current retail price."""
    priced = current.where(F.col("vl_preco_varejo").isNotNull())
    lowest = priced.groupBy("cd_produto").agg(F.min("vl_preco_varejo").alias("_lowest"))
    return priced.join(lowest, "cd_produto").where(F.col("vl_preco_varejo") == F.col("_lowest")).select(
        "cd_produto", "nm_rede", "nm_bairro", "vl_preco_varejo", "dt_ultima_atualizacao"
    )


def _percent_change(new: Column, old: Column) -> Column:
    return F.when(old != 0, (new.cast("double") - old.cast("double")) / old.cast("double") * 100)


def price_change_events(quotes: DataFrame) -> DataFrame:
    """Every change of a store's daily retail price for a product between consecutive quoted days."""
    rows = _daily_origin(quotes).where(F.col("cd_empresa").isNotNull() & F.col("cd_produto").isNotNull())
    daily = (
        _retail_rows(rows, "cd_empresa", "cd_produto", "dt_referencia")
        .groupBy("cd_empresa", "cd_produto", "dt_referencia")
        .agg(F.min("vl_preco_varejo").alias("price"))
        .where(F.col("price").isNotNull())
    )
    w = Window.partitionBy("cd_empresa", "cd_produto").orderBy("dt_referencia")
    paired = daily.select(
        "cd_empresa",
        "cd_produto",
        "dt_referencia",
        F.lag("dt_referencia").over(w).alias("dt_anterior"),
        F.lag("price").over(w).alias("vl_preco_anterior"),
        F.col("price").alias("vl_preco_atual"),
    )
    changed = paired.where(F.col("dt_anterior").isNotNull() & (F.col("vl_preco_anterior") != F.col("vl_preco_atual")))
    return changed.select(
        "cd_empresa",
        "cd_produto",
        "dt_referencia",
        "dt_anterior",
        "vl_preco_anterior",
        "vl_preco_atual",
        _percent_change(F.col("vl_preco_atual"), F.col("vl_preco_anterior")).alias("change_pct"),
    )


def promotion_share_by_chain(current: DataFrame) -> DataFrame:
    """Rows of each chain's current price list, and how many are promotion or loyalty prices."""
    kind = F.col("nm_tipo_preco_varejo")
    per_chain = current.groupBy("nm_rede").agg(
        F.count(F.lit(1)).alias("n_prices"),
        _count_if(kind == RETAIL_PROMOTION).alias("n_promocao"),
        _count_if(kind == RETAIL_LOYALTY).alias("n_fidelidade"),
    )
    return per_chain.select(
        "nm_rede", "n_prices", "n_promocao", "n_fidelidade", as_double_ratio(F.col("n_promocao"), F.col("n_prices")).alias("share_promocao")
    )


def price_spread_by_product_day(quotes: DataFrame) -> DataFrame:
    """Lowest and highest daily retail price of a product across stores, and their gap."""
    rows = _retail_rows(
        _daily_origin(quotes).where(F.col("cd_produto").isNotNull()), "cd_produto", "dt_referencia", "cd_empresa"
    ).where(F.col("vl_preco_varejo").isNotNull())
    spread = rows.groupBy("cd_produto", "dt_referencia").agg(
        F.countDistinct("cd_empresa").alias("n_stores"),
        F.count(F.lit(1)).alias("n_quotes"),
        F.min("vl_preco_varejo").alias("min_price"),
        F.max("vl_preco_varejo").alias("max_price"),
    )
    return spread.withColumn("spread_pct", _percent_change(F.col("max_price"), F.col("min_price")))


def chain_price_index(current: DataFrame) -> DataFrame:
    """Mean ratio of a chain's current price to the product's lower median across chains.

    Only positive prices of products priced by at least two chains count.
    """
    priced = current.where(F.col("vl_preco_varejo") > 0)
    per_product = (
        priced.groupBy("cd_produto")
        .agg(F.countDistinct("nm_rede").alias("n_chains"), lower_median("vl_preco_varejo").alias("median"))
        .where(F.col("n_chains") >= 2)
    )
    joined = priced.join(per_product.select("cd_produto", "median"), "cd_produto")
    return joined.groupBy("nm_rede").agg(
        F.countDistinct("cd_produto").alias("n_products"),
        F.avg(F.col("vl_preco_varejo").cast("double") / F.col("median")).alias("price_index"),
    )


def distinct_product_sketches(quotes: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Mergeable HyperLogLog sketch of the distinct products per chain and survey date.

    Sketches of days can be unioned (``hll_union_agg``) into weeks or months
    without going back to the quotes; small sets are counted exactly.
    """
    return (
        quotes.where(F.col("nm_rede").isNotNull())
        .groupBy("nm_rede", "dt_referencia")
        .agg(F.hll_sketch_agg("cd_produto", lg_config_k).alias("products_sketch"))
    )


def monthly_chain_price_index(quotes: DataFrame) -> DataFrame:
    """Each chain's monthly price level against the cross-chain median, product by product.

    A chain's price for a product in a month is its lowest positive retail price
    that month. Products priced by at least two chains in the month are compared
    with the lower median of those chain prices; a chain's index is the mean ratio.
    """
    rows = _retail_rows(
        quotes.where(F.col("nm_rede").isNotNull() & F.col("cd_produto").isNotNull()),
        "nm_rede",
        "cd_produto",
        F.trunc("dt_referencia", "month").alias("month"),
    ).where(F.col("vl_preco_varejo") > 0)
    chain_prices = rows.groupBy("month", "nm_rede", "cd_produto").agg(F.min("vl_preco_varejo").alias("price"))
    medians = (
        chain_prices.groupBy("month", "cd_produto")
        .agg(F.count(F.lit(1)).alias("n_chains"), lower_median("price").alias("median"))
        .where(F.col("n_chains") >= 2)
    )
    compared = chain_prices.join(medians.select("month", "cd_produto", "median"), ["month", "cd_produto"])
    return compared.groupBy("month", "nm_rede").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.avg(F.col("price").cast("double") / F.col("median")).alias("price_index"),
    )


def approx_distinct_products_by_chain_day(quotes: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct products per chain and survey date, from the per-day sketches."""
    sketches = distinct_product_sketches(quotes, lg_config_k)
    return sketches.select(
        "nm_rede", "dt_referencia", F.hll_sketch_estimate("products_sketch").cast("double").alias("n_products_est")
    )


def weekly_distinct_products_by_chain(quotes: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct products per chain and week (weeks start on Monday).

    The daily sketches are unioned per week, so a dashboard can roll days up to
    weeks, or weeks to months, without going back to the quotes.
    """
    daily = distinct_product_sketches(quotes, lg_config_k)
    weekly = daily.groupBy("nm_rede", F.date_trunc("week", "dt_referencia").cast("date").alias("week")).agg(
        F.hll_union_agg("products_sketch").alias("products_sketch")
    )
    return weekly.select("nm_rede", "week", F.hll_sketch_estimate("products_sketch").cast("double").alias("n_products_est"))


def approx_price_quantiles_by_product(quotes: DataFrame, as_of: dt.date, days: int = 360, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile retail price per product over the trailing window."""
    since = as_of - dt.timedelta(days=days)
    rows = _retail_rows(
        quotes.where((F.col("dt_referencia") >= F.lit(since)) & F.col("cd_produto").isNotNull()), "cd_produto"
    ).where(F.col("vl_preco_varejo").isNotNull())
    q = rows.groupBy("cd_produto").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.percentile_approx("vl_preco_varejo", [0.1, 0.5, 0.9], accuracy).alias("q"),
    )
    return q.select(
        "cd_produto",
        "n_quotes",
        F.col("q")[0].cast("double").alias("p10"),
        F.col("q")[1].cast("double").alias("p50"),
        F.col("q")[2].cast("double").alias("p90"),
    )


def sample_quotes_by_chain(quotes: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Each quote of a known chain kept independently with probability ``fraction``."""
    return quotes.where(F.col("nm_rede").isNotNull()).sample(withReplacement=False, fraction=fraction, seed=seed)


def monthly_price_summary(quotes: DataFrame) -> DataFrame:
    """Quotes, stores, lowest, highest and mean retail price per product and month."""
    rows = _retail_rows(quotes.where(F.col("cd_produto").isNotNull()), "cd_produto", "dt_referencia", "cd_empresa")
    rows = rows.where(F.col("vl_preco_varejo").isNotNull())
    return rows.groupBy("cd_produto", F.trunc("dt_referencia", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.countDistinct("cd_empresa").alias("n_stores"),
        F.min("vl_preco_varejo").alias("min_price"),
        F.max("vl_preco_varejo").alias("max_price"),
        (F.sum("vl_preco_varejo").cast("double") / F.count(F.lit(1))).alias("mean_price"),
    )


def assortment_by_chain_district(current: DataFrame, stale_before: dt.date) -> DataFrame:
    """Size and freshness of each chain-and-district price list."""
    return current.groupBy("nm_rede", "nm_bairro").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.min("dt_ultima_atualizacao").alias("first_update"),
        F.max("dt_ultima_atualizacao").alias("last_update"),
        _count_if(F.col("dt_ultima_atualizacao") < F.lit(stale_before)).alias("stale_products"),
    )


def promotion_periods(quotes: DataFrame) -> DataFrame:
    """Runs of consecutive quoted promotion days per store and product.

    A quoted day without a promotion ends a run; days without quotes do not.
    """
    rows = _daily_origin(quotes).where(F.col("cd_empresa").isNotNull() & F.col("cd_produto").isNotNull())
    promo = F.col("vl_preco_promocao")
    days = rows.groupBy("cd_empresa", "cd_produto", "dt_referencia").agg(
        F.max(F.coalesce(promo > 0, F.lit(False))).alias("on_promotion"),
        F.min(F.when(promo > 0, promo)).alias("promo_price"),
    )
    w = Window.partitionBy("cd_empresa", "cd_produto").orderBy("dt_referencia").rowsBetween(Window.unboundedPreceding, 0)
    runs = days.withColumn("run", F.sum(F.when(F.col("on_promotion"), 0).otherwise(1)).over(w))
    return (
        runs.where(F.col("on_promotion"))
        .groupBy("cd_empresa", "cd_produto", "run")
        .agg(
            F.min("dt_referencia").alias("dt_inicio"),
            F.max("dt_referencia").alias("dt_fim"),
            F.count(F.lit(1)).alias("n_days"),
            F.min("promo_price").alias("min_promo_price"),
        )
        .drop("run")
    )


def product_first_seen(quotes: DataFrame) -> DataFrame:
    """When each product was first quoted, by how many stores and chains that day, and last seen."""
    rows = quotes.where(F.col("cd_produto").isNotNull() & (F.col("cd_produto") != 0))
    span = rows.groupBy("cd_produto").agg(
        F.min("dt_referencia").alias("first_seen"), F.max("dt_referencia").alias("last_seen")
    )
    w = Window.partitionBy("cd_produto").orderBy("dt_referencia")
    dated = rows.where(F.col("dt_referencia").isNotNull()).select("cd_produto", "dt_referencia", "cd_empresa", "nm_rede")
    first_day = dated.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1)
    counts = first_day.groupBy("cd_produto").agg(
        F.countDistinct("cd_empresa").alias("n_stores_first_day"),
        F.countDistinct("nm_rede").alias("n_chains_first_day"),
    )
    return span.join(counts, "cd_produto", "left").select(
        "cd_produto",
        "first_seen",
        F.coalesce("n_stores_first_day", F.lit(0)).alias("n_stores_first_day"),
        F.coalesce("n_chains_first_day", F.lit(0)).alias("n_chains_first_day"),
        "last_seen",
    )
