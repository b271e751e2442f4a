"""Worked examples of price comparisons. All rows are made up for the tests."""

import datetime as dt
import math
from decimal import Decimal as D

from pyspark.sql import functions as F

from pricelake.operators import analytics, comparisons, conform, marts
from tests.test_rules import  quotes


def test_category_inflation_compares_the_same_products(spark):
    def quote(product, year, price, category=7):
        return {"cd_categoria": category, "cd_produto": product, "dt_referencia": dt.date(year, 3, 5), "vl_preco_regular": D(price)}

    rows = [
        *[quote(1, 2024, p) for p in ("2.00", "2.00", "9.00", "9.00")],  # lower median 2.00
        quote(1, 2025, "4.00"),
        quote(2, 2024, "10.00"), quote(2, 2025, "20.00"), quote(2, 2025, "20.00"),
        quote(3, 2024, "1.00"), quote(3, 2025, "5.01"),  # a keying slip
        quote(4, 2025, "3.00"),  # no partner
        quote(0, 2024, "1.00"), quote(0, 2025, "1.00"),
        quote(5, 2024, "1.00", 0), quote(5, 2025, "1.00", 0),
        quote(6, 2024, "1.00", 8), quote(6, 2025, "5.00", 8),
    ]
    got = {r["cd_categoria"]: r for r in comparisons.category_inflation(quotes(spark, rows)).collect()}
    assert set(got) == {7, 8}
    assert (got[7]["month"], got[7]["n_products"]) == (dt.date(2025, 3, 1), 2)
    assert math.isclose(got[7]["price_ratio"], 2.0) and math.isclose(got[8]["price_ratio"], 5.0)


def test_cheapest_per_unit_compares_packs(spark):
    def offer(product, chain, pack, price, name="SAL"):
        return {"cd_produto": product, "nm_rede": chain, "nm_bairro": "X", "nm_produto": name, "nm_tipo": pack, "dt_referencia": dt.date(2025, 6, 1), "vl_preco_regular": D(price)}

    rows = [
        offer(1, "A", "500 G", "4.00"), offer(2, "B", "1,5 kg", "12.00"), offer(3, "C", "1 KG", "8.01"),
        offer(4, "A", "6 UN", "1.00"), offer(5, "A", "0 KG", "1.00"), offer(6, "A", "CAIXA", "1.00"), offer(7, "A", "1 KG", "1.00", None),
        offer(8, None, "1 KG", "1.00"),
    ]
    got = sorted((r["unit"], r["cd_produto"], r["unit_price"]) for r in comparisons.cheapest_per_unit(quotes(spark, rows), dt.date(2025, 12, 27)).collect())
    assert got == [("KG", 1, D("8.00")), ("KG", 2, D("8.00")), ("UN", 4, D("0.17"))]


def test_price_updates_turn_the_old_table_into_the_new_one(spark):
    def quote(product, day, price, chain=None):
        return {"cd_produto": product, "nm_rede": chain, "nm_bairro": "X", "dt_referencia": day, "vl_preco_regular": D(price)}

    old_day, new_day = dt.date(2025, 12, 26), dt.date(2025, 12, 27)
    edge = old_day - dt.timedelta(days=360)
    rows = quotes(spark, [quote(1, dt.date(2025, 6, 1), "1"), quote(2, edge, "2"), quote(3, dt.date(2025, 6, 1), "3"), quote(3, old_day, "3"), quote(4, old_day, "4", "R")])
    old, new = (marts.recent_prices(rows.where(F.col("dt_referencia") < F.lit(d)), d) for d in (old_day, new_day))
    updates = comparisons.price_updates(old, new)
    assert {(r["cd_produto"], r["change_kind"], r["dt_referencia"]) for r in updates.collect()} == {(2, "REMOVED", None), (3, "CHANGED", old_day), (4, "ADDED", old_day)}


def test_product_first_seen_counts_the_first_day_only(spark):
    day = dt.date(2025, 1, 1)
    rows = [{"cd_produto": 1, "cd_empresa": store, "nm_rede": chain, "dt_referencia": day + dt.timedelta(days=after)} for store, chain, after in ((1, "A", 0), (2, "A", 0), (2, "A", 0), (3, "B", 1))]
    assert [tuple(r) for r in analytics.product_first_seen(quotes(spark, rows)).collect()] == [(1, day, 2, 1, day + dt.timedelta(days=1))]


def test_scans_read_only_the_requested_dates_and_the_newest_dump(spark, small):
    from pricelake.plans.silver import load_daily, load_legacy

    daily = conform.conform_daily(load_daily(spark, small), [dt.date(2024, 1, 2)])._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(data_pesquisa,2024-01-02)" in daily or "In(data_pesquisa, [2024-01-02])" in daily
    legacy = conform.conform_legacy(load_legacy(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in legacy and "EqualTo(year,2023)" in legacy


def test_single_scan_plans(spark, small):
    from pricelake.plans import gold

    for job, shuffles in ((gold.current_prices_with_ties, 1), (gold.store_dimension, 4)):
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan and plan.count("FileScan") == 1
        assert plan.count("Exchange hashpartitioning") <= shuffles
