import math

import pytest
from pyspark.sql import functions as F

from pricelake.plans import insights
from pricelake.plans.gold import load_quotes
from tests.oracle import duckdb_rows

EXACT = [
    "feed_overlap_by_date",
    "store_moves",
    "store_activity",
    "price_outliers",
    "image_coverage_by_chain",
    "cheapest_chain_per_product",
    "price_change_events",
    "promotion_share_by_chain",
    "price_spread_by_product_day",
    "chain_price_index",
    "monthly_price_summary",
    "assortment_by_chain_district",
    "promotion_periods",
    "product_first_seen",
    "daily_feed_quality_report",
    "quarantine_daily_rows",
    "quarantine_legacy_rows",
    "redelivered_daily_quotes",
    "latest_product_catalog",
    "legacy_dump_revisions",
    "monthly_chain_price_index",
    "basket_cost_by_day",
]


def test_distinct_products_estimate_is_within_five_percent(spark, medium):
    est = {(r[0], r[1]): r[2] for r in insights.approx_distinct_products_by_chain_day(spark, medium).collect()}
    _, exact = duckdb_rows(
        "SELECT nm_rede, dt_referencia, count(DISTINCT cd_produto) FROM quote_history WHERE nm_rede IS NOT NULL GROUP BY ALL",
        medium,
    )
    assert len(est) == len(exact)
    for chain, day, n in exact:
        assert abs(est[(chain, day)] - n) <= 0.05 * n


def test_price_quantiles_are_within_five_percent(spark, medium):
    got = {r["cd_produto"]: r for r in insights.approx_price_quantiles_by_product(spark, medium).collect()}
    quotes = load_quotes(spark, medium).where(F.col("dt_referencia") >= "2025-01-01")
    from pricelake.functions.pricing import retail_price

    rows = quotes.select("cd_produto", retail_price().alias("p")).where("cd_produto IS NOT NULL AND p IS NOT NULL").collect()
    by_product = {}
    for product, price in rows:
        by_product.setdefault(product, []).append(float(price))
    assert set(by_product) == set(got)
    for product, prices in by_product.items():
        prices.sort()
        assert got[product]["n_quotes"] == len(prices)
        for q, column in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            exact = prices[max(math.ceil(q * len(prices)), 1) - 1]
            assert abs(got[product][column] - exact) <= 0.05 * abs(exact)


def test_sample_is_a_bernoulli_subset_per_chain(spark, medium):
    quotes = load_quotes(spark, medium).where(F.col("nm_rede").isNotNull())
    sample = insights.sample_quotes_by_chain(spark, medium, seed=7)
    assert sample.exceptAll(quotes).count() == 0
    totals = dict(quotes.groupBy("nm_rede").count().collect())
    sampled = dict(sample.groupBy("nm_rede").count().collect())
    for chain, n in totals.items():
        expected = 0.01 * n
        assert abs(sampled.get(chain, 0) - expected) <= 4 * math.sqrt(0.01 * 0.99 * n) + 2


def test_weekly_distinct_products_from_merged_sketches(spark, medium):
    est = {(r[0], r[1]): r[2] for r in insights.weekly_distinct_products_by_chain(spark, medium).collect()}
    _, exact = duckdb_rows(
        "SELECT nm_rede, CAST(date_trunc('week', dt_referencia) AS DATE), count(DISTINCT cd_produto) "
        "FROM quote_history WHERE nm_rede IS NOT NULL GROUP BY ALL",
        medium,
    )
    assert len(est) == len(exact)
    for chain, week, n in exact:
        assert abs(est[(chain, week)] - n) <= 0.05 * n
