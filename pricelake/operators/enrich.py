"""Product image enrichment.

Candidates (products without a cached image) are looked up with an image search.
The look-up either calls a caller-supplied ``fetch`` on the executors
(``lookup_rows``), or takes responses that were captured earlier as a table with
the same shape. Both give ``(cd_produto, attempt, http_status, body)`` rows, from
which the first successful response per product is parsed with Spark's JSON
reader. Results are appended to the cache; products already cached are never
fetched or stored twice, and misses are tried again on the next run.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.functions.text import strip_apostrophes

# HTTP statuses worth another try, and the back-off factor between tries.
RETRY_STATUSES = (429, 500, 502, 503, 504)
BACKOFF_FACTOR = 0.1

RESPONSE_SCHEMA = "cd_produto bigint, attempt int, http_status int, body string"


def lookup_rows(
    candidates: DataFrame,
    fetch: Callable[[str | None, int], tuple[int | None, str | None]],
    retries: int = 3,
    partitions: int | None = None,
    backoff_factor: float = BACKOFF_FACTOR,
    request: str = "query",
) -> DataFrame:
    """Search once per candidate on the executors, retrying failed calls.

    ``fetch(value, attempt)`` gets the candidate's ``request`` column and the number
    of the attempt, from 1. It returns ``(http_status, body)``; a null status, or an
    error that it raises, is an unanswered attempt. Unanswered attempts and those with
    one of ``RETRY_STATUSES`` are repeated, ``retries`` times at most. Every attempt
    becomes a row, so callers can audit failures. ``partitions`` caps how many look-ups run at the same time.
    Spark may retry a task, so calls are at least once: persist or write the
    result before using it twice.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for product, query in zip(batch["cd_produto"], batch[request]):
                for attempt in range(1, retries + 2):
                    try:
                        status, body = fetch(query, attempt)
                    except Exception as error:  # A failed call is recorded and doesn't stop the others.
                        status, body = None, str(error)
                    out.append((product, attempt, status, body))
                    if status is not None and status not in RETRY_STATUSES:
                        break
                    time.sleep(backoff_factor * (2 ** (attempt - 1)))
            yield pd.DataFrame(out, columns=["cd_produto", "attempt", "http_status", "body"]).astype({"http_status": "Int32"})

    source = candidates.select("cd_produto", request)
    if partitions:
        source = source.repartition(partitions)
    return source.mapInPandas(search, RESPONSE_SCHEMA)


def with_captured_answers(candidates: DataFrame, responses: DataFrame, most_attempts: int = 4) -> DataFrame:
    """Candidates with the captured responses to their first attempts, as JSON in ``answers``.

    With ``replay`` as its ``fetch``, ``lookup_rows`` then runs without the search service.
    """
    captured = responses.where(F.col("attempt").between(1, most_attempts)).dropDuplicates(["cd_produto", "attempt"])
    answers = captured.groupBy("cd_produto").agg(F.to_json(F.collect_list(F.struct("attempt", "http_status", "body"))).alias("answers"))
    return candidates.join(answers, "cd_produto", "left")


def replay(answers: str | None, attempt: int) -> tuple[int | None, str | None]:
    """The captured response to ``attempt``; an attempt without one stays unanswered."""
    for answer in json.loads(answers or "[]"):
        if answer["attempt"] == attempt:
            return answer.get("http_status"), answer.get("body")
    return None, None


def lookup_outcomes(candidates: DataFrame, attempts: DataFrame) -> DataFrame:
    """How each candidate's look-up ended, judged by its last attempt.

    ``outcome`` is IMAGE (with the image's address), NO_IMAGE (answered without a usable
    one) or FAILED.
    """
    last = attempts.groupBy("cd_produto").agg(
        F.max("attempt").alias("n_requests"), F.max_by(F.struct("http_status", "body"), "attempt").alias("last")
    )
    answered = F.col("http_status") == 200
    ended = candidates.join(last, "cd_produto").select(
        "cd_produto", "query", "n_requests", "last.http_status",
        F.when(F.col("last.http_status") == 200, first_usable_image(F.col("last.body"))["thumbnailUrl"]).alias("nm_url_thumbnail"),
    )
    outcome = F.when(answered & F.col("nm_url_thumbnail").isNotNull(), "IMAGE").when(answered, "NO_IMAGE").otherwise("FAILED")
    return ended.select("cd_produto", "query", "n_requests", "http_status", outcome.alias("outcome"), "nm_url_thumbnail")


def first_success(responses: DataFrame) -> DataFrame:
    """Per product, the body of its successful response with the smallest attempt.

    Repeated captures of one attempt are copies, so the choice is deterministic.
    A partial aggregate: no product's responses gather in one task.
    """
    ok = responses.where(F.col("http_status") == 200)
    return ok.groupBy("cd_produto").agg(
        F.min("attempt").alias("attempt"), F.min_by("body", "attempt").alias("body")
    )


def first_usable_image(body: Column) -> Column:
    """First ``images`` element whose ``thumbnailUrl`` is a non-empty string; NULL if none or unparseable."""

    def is_usable(image: Column) -> Column:
        kind = F.schema_of_variant(F.try_variant_get(image, "$.thumbnailUrl", "variant"))
        return (kind == "STRING") & (F.try_variant_get(image, "$.thumbnailUrl", "string") != "")

    image = F.get(F.filter(F.from_json(body, "images array<variant>")["images"], is_usable), 0)
    fields = [F.try_variant_get(image, f"$.{name}", "string").alias(name) for name in ("thumbnailUrl", "title", "source", "link")]
    return F.when(image.isNotNull(), F.struct(*fields))


def image_columns(image: Column) -> list[Column]:
    return [
        image["thumbnailUrl"].alias("nm_url_thumbnail"),
        strip_apostrophes(image["title"]).alias("nm_source_title"),
        strip_apostrophes(image["source"]).alias("nm_source_name"),
        image["link"].alias("nm_source_link"),
    ]


def parse_responses(responses: DataFrame) -> DataFrame:
    """Usable image of every successful response, one row per product and attempt.

    Product 0 is not a product and is skipped; repeated captures count once.
    """
    ok = responses.where((F.col("http_status") == 200) & (F.col("cd_produto") != 0))
    unique = ok.dropDuplicates(["cd_produto", "attempt"])
    with_image = unique.select("cd_produto", "attempt", first_usable_image(F.col("body")).alias("image"))
    return with_image.where(F.col("image").isNotNull()).select("cd_produto", "attempt", *image_columns(F.col("image")))


def image_rows(candidates: DataFrame, responses: DataFrame, fetched_at: Column) -> DataFrame:
    """Cache rows for the candidates whose first successful response holds a usable image.

    Product ids that are NULL or 0 are dropped before matching responses.
    """
    wanted = candidates.where(F.col("cd_produto").isNotNull() & (F.col("cd_produto") != 0)).select("cd_produto")
    answered = wanted.join(first_success(responses), "cd_produto", "inner")
    with_image = answered.select("cd_produto", first_usable_image(F.col("body")).alias("image"))
    return with_image.where(F.col("image").isNotNull()).select(
        "cd_produto", *image_columns(F.col("image")), fetched_at.alias("dt_ultima_atualizacao")
    )


def new_cache_rows(rows: DataFrame, cache: DataFrame) -> DataFrame:
    """Rows for products not yet in the cache, one per product."""
    cached = cache.select("cd_produto")
    return rows.join(cached, "cd_produto", "left_anti").dropDuplicates(["cd_produto"]).select(*schemas.IMAGE_CACHE_COLUMNS)
