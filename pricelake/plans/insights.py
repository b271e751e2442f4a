"""Analytics and feed-quality jobs over the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import analytics, baskets, comparisons, links, marts, quality
from pricelake.plans.gold import SNAPSHOT_AS_OF, load_images, load_quotes
from pricelake.plans.silver import load_daily, load_legacy, load_products
from pricelake.session import new_work_dir

STALE_AFTER_DAYS = 30


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.current_prices(load_quotes(spark, tables_dir))


def feed_overlap_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey dates that both feeds quote, with rows per feed and stores in both."""
    return analytics.feed_overlap_by_date(load_quotes(spark, tables_dir))


def store_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates on which a store's quoted address changed."""
    return analytics.store_moves(load_quotes(spark, tables_dir))


def store_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity profile per store."""
    return analytics.store_activity(load_quotes(spark, tables_dir))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes far from their product's median price that day."""
    return analytics.price_outliers(load_quotes(spark, tables_dir))


def image_coverage_by_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each chain's current products with a cached image."""
    return analytics.image_coverage_by_chain(_current(spark, tables_dir), load_images(spark, tables_dir))


def cheapest_chain_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chains and districts with each product's lowest current retail price."""
    return analytics.cheapest_chain_per_product(_current(spark, tables_dir))


def price_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retail price changes per store and product between quoted days."""
    return analytics.price_change_events(load_quotes(spark, tables_dir))


def promotion_share_by_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promotion and loyalty share of each chain's current prices."""
    return analytics.promotion_share_by_chain(_current(spark, tables_dir))


def price_spread_by_product_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily price spread of each product across stores."""
    return analytics.price_spread_by_product_day(load_quotes(spark, tables_dir))


def chain_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each chain's price level against products' median prices."""
    return analytics.chain_price_index(_current(spark, tables_dir))


def monthly_chain_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each chain's monthly price level against the cross-chain median."""
    return analytics.monthly_chain_price_index(load_quotes(spark, tables_dir))


def approx_distinct_products_by_chain_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct products per chain and date."""
    return analytics.approx_distinct_products_by_chain_day(load_quotes(spark, tables_dir))


def weekly_distinct_products_by_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct products per chain and week, merged from daily sketches."""
    return analytics.weekly_distinct_products_by_chain(load_quotes(spark, tables_dir))


def approx_price_quantiles_by_product(spark: SparkSession, tables_dir: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    """Estimated 10th, 50th and 90th percentile price per product over the trailing year."""
    return analytics.approx_price_quantiles_by_product(load_quotes(spark, tables_dir), as_of)


def sample_quotes_by_chain(spark: SparkSession, tables_dir: str, seed: int | None = None) -> DataFrame:
    """A 1% random sample of quotes of known chains."""
    return analytics.sample_quotes_by_chain(load_quotes(spark, tables_dir), 0.01, seed)


def monthly_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retail price summary per product."""
    return analytics.monthly_price_summary(load_quotes(spark, tables_dir))


def assortment_by_chain_district(spark: SparkSession, tables_dir: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    """Size and freshness of each chain-and-district current price list."""
    return analytics.assortment_by_chain_district(_current(spark, tables_dir), as_of - dt.timedelta(days=STALE_AFTER_DAYS))


def promotion_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive promotion days per store and product."""
    return analytics.promotion_periods(load_quotes(spark, tables_dir))


def product_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and where each product was first quoted."""
    return analytics.product_first_seen(load_quotes(spark, tables_dir))


def daily_feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect counts per landed daily file date."""
    return quality.daily_quality_report(load_daily(spark, tables_dir))


def _quarantined(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def quarantine_daily_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows that cannot become complete quotes, written to their own table."""
    return _quarantined(spark, quality.quarantine_daily(load_daily(spark, tables_dir)), "quarantine-daily")


def quarantine_legacy_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest-dump legacy rows the conform step drops, written to their own table."""
    return _quarantined(spark, quality.quarantine_legacy(load_legacy(spark, tables_dir)), "quarantine-legacy")


def redelivered_daily_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily quote keys delivered more than once."""
    return quality.redelivered_daily_quotes(load_daily(spark, tables_dir))


def latest_product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's entry in its newest catalogue file."""
    return quality.latest_product_catalog(load_products(spark, tables_dir))


def legacy_dump_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the newest legacy dump added, removed or repriced."""
    return quality.legacy_dump_revisions(load_legacy(spark, tables_dir))


def impute_missing_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted category of products quoted only with the unknown category."""
    from pricelake.operators.categories import impute_categories

    return impute_categories(load_quotes(spark, tables_dir), load_products(spark, tables_dir))


def category_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-month price rise of each product category, comparing the same products."""
    return comparisons.category_inflation(load_quotes(spark, tables_dir))


def cheapest_per_unit(spark: SparkSession, tables_dir: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    """Cheapest offers per kilogram, litre or piece in each district."""
    return comparisons.cheapest_per_unit(load_quotes(spark, tables_dir), as_of)


def send_price_updates(spark: SparkSession, tables_dir: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    """Changes of the recent price table since the previous day's publication.

    A publication uses the quotes dated before its own day.
    """
    quotes = load_quotes(spark, tables_dir)
    old, new = (
        marts.recent_prices(quotes.where(F.col("dt_referencia") < F.lit(day)), day) for day in (as_of - dt.timedelta(days=1), as_of)
    )
    return comparisons.price_updates(old, new)


def link_legacy_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The barcode that continues the price history of each legacy product code."""
    return links.legacy_product_links(load_quotes(spark, tables_dir))


def basket_cost_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of a basic grocery basket at each chain on every day, also without a survey."""
    return baskets.basket_cost_by_day(load_quotes(spark, tables_dir))
