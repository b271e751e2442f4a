"""Published (gold) tables built from the silver quote history.

Each function takes silver quotes (``schemas.QUOTES``) and returns one table.
Ties are always broken by a total order, so results do not depend on row order
or partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.pricing import price_label_columns, wholesale_price
from pricelake.functions.text import search_phrase
from pricelake.operators.latest import ascending_nulls_last, latest_per_key, rows_on_latest_date

PRICE_KEYS = ("nm_rede", "nm_bairro", "cd_produto")
PRICE_TIEBREAK = ("vl_preco_varejo", "vl_preco_atacado", "nm_tipo_preco_varejo", "nm_tipo_preco_atacado")
PRICE_OUTPUT = (
    "nm_tipo_preco_varejo",
    "vl_preco_varejo",
    "nm_tipo_preco_atacado",
    "vl_preco_atacado",
)


def price_labels(quotes: DataFrame) -> DataFrame:
    """Every quote with its retail kind and price, wholesale label and price."""
    return quotes.select("dt_referencia", "cd_empresa", "cd_produto", *price_label_columns())


def _priced(quotes: DataFrame, *keep: str) -> DataFrame:
    return quotes.select(*keep, *price_label_columns())


def current_prices(quotes: DataFrame) -> DataFrame:
    """Latest retail and wholesale price per chain, district and product, over all history.

    Rows with a NULL chain, district or product are left out. Among rows on the
    newest date the cheapest retail price wins, then wholesale price, retail kind
    and wholesale label, ascending with NULLs last.
    """
    keyed = quotes.where(F.col("nm_rede").isNotNull() & F.col("nm_bairro").isNotNull() & F.col("cd_produto").isNotNull())
    priced = _priced(keyed, *PRICE_KEYS, "dt_referencia")
    latest = latest_per_key(priced, PRICE_KEYS, "dt_referencia", ascending_nulls_last(*PRICE_TIEBREAK))
    return latest.select(*PRICE_KEYS, F.col("dt_referencia").alias("dt_ultima_atualizacao"), *PRICE_OUTPUT)


def trailing_window(quotes: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Quotes dated on or after ``as_of`` minus ``days``, with no upper bound."""
    start = as_of - dt.timedelta(days=days)
    return quotes.where(F.col("dt_referencia") >= F.lit(start))


def recent_prices(quotes: DataFrame, as_of: dt.date, days: int = 360, latest_only: bool = True) -> DataFrame:
    """Newest price per product, chain and district within the trailing window.

    NULL chains and districts are groups of their own. With ``latest_only=False``
    the whole priced history of the window is returned instead.
    """
    recent = _priced(trailing_window(quotes, as_of, days), "cd_produto", "dt_referencia", "nm_rede", "nm_bairro")
    if not latest_only:
        return recent
    keys = ("cd_produto", "nm_rede", "nm_bairro")
    latest = latest_per_key(recent, keys, "dt_referencia", ascending_nulls_last(*PRICE_TIEBREAK))
    return latest.select("cd_produto", "dt_referencia", "nm_rede", "nm_bairro", *PRICE_OUTPUT)


def recent_price_history(quotes: DataFrame, as_of: dt.date, days: int = 360) -> DataFrame:
    """Every quote of the trailing window with its price labels; repeats stay repeated."""
    recent = trailing_window(quotes, as_of, days)
    return _priced(recent, "cd_produto", "dt_referencia", "nm_rede", "nm_bairro", "cd_empresa")


def current_prices_with_ties(quotes: DataFrame) -> DataFrame:
    """Every quote on the newest date of each chain, district and product, priced."""
    keyed = quotes.where(F.col("nm_rede").isNotNull() & F.col("nm_bairro").isNotNull() & F.col("cd_produto").isNotNull())
    priced = _priced(keyed, *PRICE_KEYS, "dt_referencia")
    on_latest = rows_on_latest_date(priced, PRICE_KEYS, "dt_referencia", "dt_ultima_atualizacao")
    return on_latest.select(*PRICE_KEYS, "dt_ultima_atualizacao", *PRICE_OUTPUT)


PRODUCT_VARIANT_KEYS = ("cd_produto", "nm_produto", "nm_tipo", "nm_marca")


def newest_descriptions(quotes: DataFrame) -> DataFrame:
    """Each product's newest description with its lowest price that day.

    Descriptions are grouped per day with the lowest wholesale-or-retail price. The
    newest group wins; on one day the cheapest, then the smallest texts, win.
    """
    group_keys = (*PRODUCT_VARIANT_KEYS, "nm_descricao_original", "dt_referencia")
    daily = quotes.groupBy(*group_keys).agg(F.min(wholesale_price()).alias("vl_ultimo_preco_mais_baixo"))
    tiebreak = ascending_nulls_last(
        "vl_ultimo_preco_mais_baixo", "nm_descricao_original", "nm_produto", "nm_tipo", "nm_marca"
    )
    return latest_per_key(daily, ["cd_produto"], "dt_referencia", tiebreak)


def product_dimension(quotes: DataFrame, images: DataFrame) -> DataFrame:
    """One row per product: newest description, its lowest price that day, its image.

    Products without a cached image keep NULL image columns.
    """
    newest = newest_descriptions(quotes)
    pictures = images.select("cd_produto", "nm_url_thumbnail", "nm_source_name", "nm_source_link")
    return newest.join(pictures, "cd_produto", "left").select(
        "cd_produto",
        "nm_produto",
        "nm_tipo",
        "nm_marca",
        "nm_descricao_original",
        F.col("dt_referencia").alias("dt_ultima_atualizacao"),
        "vl_ultimo_preco_mais_baixo",
        "nm_url_thumbnail",
        "nm_source_name",
        "nm_source_link",
    )


def product_variants(quotes: DataFrame) -> DataFrame:
    """Every name, pack and brand variant of a product with its greatest text and last date.

    The description and the date are independent maxima.
    """
    return quotes.groupBy(*PRODUCT_VARIANT_KEYS).agg(
        F.max("nm_descricao_original").alias("nm_descricao_original"),
        F.max("dt_referencia").alias("dt_ultima_atualizacao"),
    )


STORE_ADDRESS = ("nm_rede", "nm_bairro", "nm_endereco_logradouro", "nm_endereco_numero")


def store_dimension(quotes: DataFrame, match_district: bool = False) -> DataFrame:
    """Store addresses per chain and district with their last-seen date.

    A store's last-seen date is the newest date of its (store, chain, district).
    A quote is kept when its chain (and with ``match_district``, its district) was
    last seen on its date by some store; by default a store's last day therefore
    keeps the addresses every store of the chain quoted on that day.
    """
    # Few rows remain for each store, address and date; all that follows works on those.
    seen = quotes.select("cd_empresa", *STORE_ADDRESS, "dt_referencia").distinct()
    store = Window.partitionBy("cd_empresa", "nm_rede", "nm_bairro")
    same_day = Window.partitionBy("nm_rede", *(["nm_bairro"] if match_district else []), "dt_referencia")
    marked = seen.withColumn("_last", F.col("dt_referencia") == F.max("dt_referencia").over(store))
    kept = marked.withColumn("_kept", F.max("_last").over(same_day)).where(
        F.col("_kept") & F.col("nm_rede").isNotNull() & F.col("nm_bairro").isNotNull()
    )
    return kept.groupBy(*STORE_ADDRESS).agg(F.max("dt_referencia").alias("dt_ultima_atualizacao"))


def image_candidates(quotes: DataFrame, images: DataFrame, since: str = "2025-01-01") -> DataFrame:
    """Products quoted since ``since`` that have no cached image, with their search phrase.

    The phrase comes from the smallest description on the product's newest date.
    """
    recent = quotes.where((F.col("dt_referencia") >= F.lit(since).cast("date")) & F.col("cd_produto").isNotNull())
    described = recent.select("cd_produto", "dt_referencia", "nm_descricao_original")
    newest = latest_per_key(described, ["cd_produto"], "dt_referencia", ascending_nulls_last("nm_descricao_original"))
    cached = images.select("cd_produto").where(F.col("cd_produto").isNotNull())
    missing = newest.join(cached, "cd_produto", "left_anti")
    return missing.select("cd_produto", search_phrase("nm_descricao_original").alias("query"))
