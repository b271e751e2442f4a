"""Image enrichment jobs: parse captured responses and grow the image cache."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.operators import enrich, marts
from pricelake.session import new_work_dir
from pricelake.settings import DEFAULT_SETTINGS, Settings
from pricelake.sources.tables import read_table

# Fetch time stamped on the pinned enrichment run (local wall clock, whole seconds).
PINNED_FETCH_TIME = "2025-12-27 03:00:00"

# Responses as a table, or a search that takes products (``cd_produto``, ``query``) and returns theirs.
Responses = DataFrame | Callable[[DataFrame], DataFrame]


def load_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_responses", schemas.SEARCH_RESPONSES)


def read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    return spark.read.schema(schemas.IMAGE_CACHE).parquet(cache_path)


def enrich_cache(
    quotes: DataFrame,
    cache_path: str,
    responses: Responses,
    fetched_at: Column,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Append usable images of uncached, recently quoted products to the cache.

    ``responses`` holds ``(cd_produto, attempt, http_status, body)`` rows, from
    ``enrich.lookup_rows`` or a capture of the search service. It may also be a function that
    searches for the products it is given, so that those just found missing are looked up
    in the same run. Returns the new rows.
    """
    cache = read_cache(quotes.sparkSession, cache_path)
    candidates = marts.image_candidates(quotes, cache, settings.image_candidates_since)
    return append_images(candidates, responses, cache_path, fetched_at)


def append_images(
    candidates: DataFrame, responses: Responses, cache_path: str, fetched_at: Column, run_dir: str | None = None
) -> DataFrame:
    """Append the candidates' usable images to the cache, one row per product, and return the new rows.

    They are first written to their own run folder in the shared root, so they are
    computed once even though the cache they were checked against then grows. So are
    the products to search for and their responses, so that nothing is asked twice.
    Nothing is appended when nothing is new.
    """
    spark = candidates.sparkSession
    cache = read_cache(spark, cache_path)
    run_dir = run_dir or new_work_dir(spark, "image-lookups")
    if callable(responses):
        candidates = _written(candidates.where("cd_produto != 0"), f"{run_dir}/products")
        responses = _written(responses(candidates), f"{run_dir}/responses")
    else:
        responses = responses.join(candidates.select("cd_produto"), "cd_produto", "left_semi")
    rows = enrich.new_cache_rows(enrich.image_rows(candidates, responses, fetched_at), cache)
    rows.write.parquet(f"{run_dir}/images")
    appended = spark.read.schema(schemas.IMAGE_CACHE).parquet(f"{run_dir}/images")
    if not appended.isEmpty():
        appended.write.mode("append").parquet(cache_path)
    return appended


def look_up_images(
    quotes: DataFrame,
    cache_path: str,
    fetch: Callable[[str | None, int], tuple[int | None, str | None]],
    fetched_at: Column,
    settings: Settings = DEFAULT_SETTINGS,
    answers: DataFrame | None = None,
    **lookup_options,
) -> DataFrame:
    """Look up every uncached, recently quoted product, store the images found, and report each outcome.

    ``fetch`` and ``lookup_options`` are those of ``enrich.lookup_rows``. Given
    captured ``answers``, ``fetch`` gets those of the product instead of its search
    phrase. A failed look-up skips its product. Candidates and attempts are written to
    run folders first, so that no request is made twice by later steps.
    """
    spark = quotes.sparkSession
    wanted = marts.image_candidates(quotes, read_cache(spark, cache_path), settings.image_candidates_since)
    candidates = _kept(wanted.where("cd_produto != 0"), "image-candidates")
    asked = candidates if answers is None else enrich.with_captured_answers(candidates, answers)
    request = "query" if answers is None else "answers"
    attempts = _kept(enrich.lookup_rows(asked, fetch, request=request, **lookup_options), "image-attempts")
    append_images(candidates, attempts, cache_path, fetched_at)
    return enrich.lookup_outcomes(candidates, attempts)


def _kept(df: DataFrame, name: str) -> DataFrame:
    return _written(df, new_work_dir(df.sparkSession, name))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def seed_cache(spark: SparkSession, tables_dir: str, cache_path: str) -> None:
    """Start a writable cache from the stored image cache."""
    read_table(spark, tables_dir, "image_cache", schemas.IMAGE_CACHE).write.parquet(cache_path)


def pinned_fetch_time() -> Column:
    return F.to_timestamp_ntz(F.lit(PINNED_FETCH_TIME))


def parse_image_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First usable image of every successful captured search response."""
    return enrich.parse_responses(load_responses(spark, tables_dir))


def run_enrich_images(spark: SparkSession, tables_dir: str, cache_path: str | None = None) -> DataFrame:
    """One enrichment run against a copy of the stored cache; returns the appended rows."""
    from pricelake.plans.gold import load_quotes

    if cache_path is None:
        cache_path = new_work_dir(spark, "image-cache")
        seed_cache(spark, tables_dir, cache_path)
    return enrich_cache(load_quotes(spark, tables_dir), cache_path, load_responses(spark, tables_dir), pinned_fetch_time())


def run_look_up_images(spark: SparkSession, tables_dir: str, cache_path: str | None = None) -> DataFrame:
    """Outcome of every image look-up, with the captured responses answering in place of the search service."""
    from pricelake.plans.gold import load_quotes

    if cache_path is None:
        cache_path = new_work_dir(spark, "image-cache")
        seed_cache(spark, tables_dir, cache_path)
    responses = load_responses(spark, tables_dir)
    return look_up_images(load_quotes(spark, tables_dir), cache_path, enrich.replay, pinned_fetch_time(), answers=responses, backoff_factor=0.0)


def run_image_cache_after_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cache after one enrichment run: stored entries plus new images."""
    cache_path = new_work_dir(spark, "image-cache")
    seed_cache(spark, tables_dir, cache_path)
    run_enrich_images(spark, tables_dir, cache_path)
    return read_cache(spark, cache_path)


def fetch_time_now(time_zone: str = DEFAULT_SETTINGS.time_zone) -> Column:
    """The current wall-clock time in ``time_zone``, to the second."""
    from pricelake.functions.values import stamp_wall_clock

    return stamp_wall_clock(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), time_zone)
