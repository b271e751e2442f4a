import pytest

from pricelake.plans import enrich


def test_second_image_look_up_asks_only_for_products_still_missing(spark, small):
    from pricelake.session import new_work_dir

    cache_path = new_work_dir(spark, "image-cache-test")
    enrich.seed_cache(spark, small, cache_path)
    first = {r["cd_produto"]: r["outcome"] for r in enrich.run_look_up_images(spark, small, cache_path).collect()}
    stored = enrich.read_cache(spark, cache_path).count()
    second = {r["cd_produto"]: r["outcome"] for r in enrich.run_look_up_images(spark, small, cache_path).collect()}
    assert "IMAGE" in first.values()
    assert second == {product: outcome for product, outcome in first.items() if outcome != "IMAGE"}
    assert enrich.read_cache(spark, cache_path).count() == stored
