"""Jobs over the stored quote history and image cache that return published tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricelake import schemas
from pricelake.operators import marts
from pricelake.settings import DEFAULT_SETTINGS
from pricelake.sources.tables import read_table

# Run date of the pinned published snapshot; pass another to publish for another day.
SNAPSHOT_AS_OF = dt.date(2025, 12, 27)


def load_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_history", schemas.QUOTES)


def load_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "image_cache", schemas.IMAGE_CACHE)


def price_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retail kind and price, wholesale label and price of every quote."""
    return marts.price_labels(load_quotes(spark, tables_dir))


def current_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest price per chain, district and product over all history."""
    return marts.current_prices(load_quotes(spark, tables_dir))


def recent_prices(spark: SparkSession, tables_dir: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    """Newest price per product, chain and district within the trailing horizon."""
    return marts.recent_prices(load_quotes(spark, tables_dir), as_of, DEFAULT_SETTINGS.recent_days)


def recent_price_history(spark: SparkSession, tables_dir: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    """Every priced quote within the trailing horizon."""
    return marts.recent_price_history(load_quotes(spark, tables_dir), as_of, DEFAULT_SETTINGS.recent_days)


def current_prices_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote on the newest date of each chain, district and product."""
    return marts.current_prices_with_ties(load_quotes(spark, tables_dir))


def product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product table: newest description, its lowest price, and its image."""
    return marts.product_dimension(load_quotes(spark, tables_dir), load_images(spark, tables_dir))


def product_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name, pack and brand variant per product."""
    return marts.product_variants(load_quotes(spark, tables_dir))


def store_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store table: addresses quoted on a last-seen date of their chain."""
    return marts.store_dimension(load_quotes(spark, tables_dir))


def store_dimension_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store table matched on chain and district: each district's current addresses."""
    return marts.store_dimension(load_quotes(spark, tables_dir), match_district=True)


def image_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recently quoted products without a cached image, with their search phrase."""
    return marts.image_candidates(
        load_quotes(spark, tables_dir), load_images(spark, tables_dir), DEFAULT_SETTINGS.image_candidates_since
    )
