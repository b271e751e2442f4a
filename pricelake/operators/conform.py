"""Raw feed rows (bronze) to typed silver quotes.

Both feeds end in the 18 columns of ``schemas.QUOTES``. The daily feed costs one scan for
its distinct texts, one for its rows, and one shuffle of numbers; the legacy
feed costs none beyond its newest-dump filter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.functions import text, values
from pricelake.session import new_work_dir
from pricelake.settings import (
    BRAND_NOT_INFORMED,
    DEFAULT_SETTINGS,
    ORIGIN_DAILY,
    ORIGIN_LEGACY,
    Settings,
)

# Up to so many cleaned texts, some 150 MB, are sent to every executor; more are joined by a shuffle.
BROADCAST_TEXTS = 500_000


def before_fix(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Daily rows surveyed before the feed's encoding was fixed (compared as text)."""
    return F.col("data_pesquisa") < F.lit(settings.encoding_fixed_from)


def filter_dates(df: DataFrame, dates: Iterable[dt.date] | DataFrame | None, column: str = "dt_referencia") -> DataFrame:
    """Keep the requested survey dates; ``None`` keeps all.

    A DataFrame of dates (one ``d`` column, bounded by the calendar) is joined as a
    broadcast semi join, which suits long backfill ranges.
    """
    if dates is None:
        return df
    if isinstance(dates, DataFrame):
        return df.join(F.broadcast(dates), F.col(column) == F.col("d"), "left_semi")
    return df.where(F.col(column).isin(list(dates)))


def daily_values() -> list[Column]:
    """The silver columns of a daily-feed row that aren't texts."""
    return [
        values.parse_iso_date("data_pesquisa").alias("dt_referencia"),
        values.parse_integer("id_empresa", "int").alias("cd_empresa"),
        values.id_or_zero("codigo_categoria", "int").alias("cd_categoria"),
        values.parse_integer("id_produto", "bigint").alias("cd_produto"),
        values.parse_decimal("preco_regular", 11, 2).alias("vl_preco_regular"),
        values.parse_decimal("preco_atacado", 10, 2).alias("vl_preco_atacado"),
        values.parse_decimal("preco_atacado_qtd", 10, 0).alias("vl_preco_atacado_quantidade"),
        values.parse_decimal("preco_promocao", 10, 2).alias("vl_preco_promocao"),
        values.parse_decimal("preco_fidelidade", 10, 2).alias("vl_preco_fidelidade"),
    ]


def text_key(column: str) -> Column:
    """128 bits that stand for a raw text and whether it needs repair, where the text itself would be carried along."""
    return F.struct(F.xxhash64("before_fix", column).alias("a"), F.xxhash64(F.lit(column), column, "before_fix").alias("b"))


def daily_raw_quotes(bronze: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily-feed rows with their silver numbers, and texts that ``clean_and_collapse`` has yet to clean."""
    return _daily_with_date(bronze, settings).select("before_fix", *DAILY_TEXTS, *daily_values())


def distinct_texts(rows: DataFrame) -> DataFrame:
    """Every raw text of stored rows once: ``before_fix``, ``column_name``, ``raw_value``.

    A feed of any size names the same few thousand chains, addresses and products. Their
    distinct texts are written first, so Spark knows their size when it plans the joins:
    small tables are sent to the rows, which then aren't shuffled for them.
    """
    stacked = rows.select("before_fix", F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in DAILY_TEXTS])).alias("t"))
    folder = new_work_dir(rows.sparkSession, "distinct-texts")
    stacked.select("before_fix", "t.*").distinct().write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def clean_and_collapse(rows: DataFrame, texts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows of ``daily_raw_quotes`` to silver quotes, one per distinct key with each price its own minimum.

    Each of the distinct ``texts`` is cleaned once. Rows that collapse agree in their
    numbers, so these alone place them; short keys stand for the texts until then, and
    no task holds or shuffles the texts of all the rows it read.
    """
    numbers = [c for c in rows.columns if c in schemas.QUOTE_KEY_COLUMNS]
    prices = [name for name, _ in schemas.QUOTE_PRICE_TYPES]
    quotes = rows.select(*numbers, *prices, *[text_key(c).alias(f"_{c}") for c in DAILY_TEXTS]).repartition(*numbers)
    for column, clean in DAILY_TEXTS.items():
        distinct = texts.where(F.col("column_name") == column).select("before_fix", F.col("raw_value").alias(column))
        known = clean(distinct, settings).withColumn("_key", text_key(column)).drop("before_fix", column)
        quotes = quotes.join(known, (F.col(f"_{column}.a") == F.col("_key.a")) & (F.col(f"_{column}.b") == F.col("_key.b"))).drop("_key", f"_{column}")
    return collapse_min_prices(quotes.withColumn("nm_origem", F.lit(ORIGIN_DAILY))).select(*schemas.QUOTE_COLUMNS)


def cleaned_texts(texts: DataFrame, column: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The distinct texts of one column, cleaned and stored: their ``_key``, the cleaned columns, ``_id`` and ``_same``.

    ``_same`` is the least ``_id`` of the texts that are equal once cleaned, so it stands for
    the cleaned text.
    """
    distinct = texts.where(F.col("column_name") == column).select("before_fix", F.col("raw_value").alias(column))
    known = DAILY_TEXTS[column](distinct, settings).withColumn("_key", text_key(column)).drop("before_fix", column)
    alike = Window.partitionBy(*[c for c in known.columns if c != "_key"])
    folder = new_work_dir(texts.sparkSession, "clean-texts")
    known.withColumn("_id", F.monotonically_increasing_id()).withColumn("_same", F.min("_id").over(alike)).write.parquet(folder)
    return texts.sparkSession.read.parquet(folder)


def _numbered(rows: DataFrame, known: DataFrame, column: str) -> DataFrame:
    """Rows with the number ``_same_<column>`` of their cleaned text in place of the text's key."""
    key = f"_{column}"
    numbers = known.select("_key", F.col("_same").alias(f"_same_{column}"))
    return rows.join(numbers, (F.col(f"{key}.a") == F.col("_key.a")) & (F.col(f"{key}.b") == F.col("_key.b"))).drop("_key", key)


def collapse_by_date(rows: DataFrame, texts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The quotes of ``clean_and_collapse`` with those of a survey date together, to be written as its partition.

    One number stands for each cleaned text until the quotes have collapsed and moved to
    their date, so whole texts are neither held by a task nor shuffled. Only more texts
    than fit every executor are joined after a shuffle, and the quotes then move last.
    """
    numbers = [c for c in rows.columns if c in schemas.QUOTE_KEY_COLUMNS]
    prices = [name for name, _ in schemas.QUOTE_PRICE_TYPES]
    known = {column: cleaned_texts(texts, column, settings) for column in DAILY_TEXTS}
    sent = texts.count() <= BROADCAST_TEXTS
    to_rows = F.broadcast if sent else lambda cleaned: cleaned
    quotes = rows.select(*numbers, *prices, *[text_key(c).alias(f"_{c}") for c in DAILY_TEXTS])
    for column, cleaned in known.items():
        quotes = _numbered(quotes, to_rows(cleaned), column)
    quotes = collapse_min_prices(quotes.repartition(*numbers), [*numbers, *[f"_same_{c}" for c in known]])
    if sent:
        quotes = quotes.hint("rebalance", "dt_referencia")
    for column, cleaned in known.items():
        once = cleaned.where("_id = _same").drop("_key", "_id").withColumnRenamed("_same", f"_same_{column}")
        quotes = quotes.join(to_rows(once), f"_same_{column}").drop(f"_same_{column}")
    quotes = quotes.withColumn("nm_origem", F.lit(ORIGIN_DAILY)).select(*schemas.QUOTE_COLUMNS)
    return quotes if sent else quotes.hint("rebalance", "dt_referencia")


def drop_bad_daily_dates(bronze: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows with a survey date, other than the known broken day."""
    return bronze.where(F.col("data_pesquisa").isNotNull() & (F.col("data_pesquisa") != F.lit(settings.daily_bad_date)))


def collapse_min_prices(rows: DataFrame, keys: Iterable[str] = schemas.QUOTE_KEY_COLUMNS) -> DataFrame:
    """One row per distinct key (of 13 columns by default) with each price its own minimum.

    The minima are independent, so a collapsed row may match no input row; a
    price is NULL only when all its values are.
    """
    prices = [F.min(name).alias(name) for name, _ in schemas.QUOTE_PRICE_TYPES]
    return rows.groupBy(*keys).agg(*prices)


def conform_daily(
    bronze: DataFrame,
    dates: Iterable[dt.date] | DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    by_date: bool = False,
) -> DataFrame:
    """Daily feed rows to silver quotes for the requested survey dates (all by default).

    A list of dates is also compared with the raw text, which Spark pushes to the scan.
    ``by_date`` brings the quotes of a survey date together, as for ``collapse_by_date``.
    """
    if dates is not None and not isinstance(dates, DataFrame):
        dates = list(dates)
        bronze = bronze.where(F.col("data_pesquisa").isin([d.isoformat() for d in dates]))
    bronze = drop_bad_daily_dates(bronze, settings)
    rows = filter_dates(daily_raw_quotes(bronze, settings), dates)
    collapse = collapse_by_date if by_date else clean_and_collapse
    return collapse(rows, distinct_texts(_daily_with_date(bronze, settings)), settings)


def newest_file_dates(bronze: DataFrame, count: int = 1) -> list[dt.date]:
    """The newest ``count`` file dates of a landed table, newest first."""
    days = bronze.select("year", "month", "day").distinct().select(values.file_date().alias("d")).where("d is not null")
    return [row["d"] for row in days.orderBy(F.desc("d")).limit(count).collect()]


def rows_of_files(bronze: DataFrame, dates: Iterable[dt.date]) -> DataFrame:
    """Rows landed with the given file dates; comparing with literals prunes all other folders."""
    wanted = F.lit(False)
    for d in dates:
        wanted = wanted | ((F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day))
    return bronze.where(wanted)


def newest_dump(bronze: DataFrame) -> DataFrame:
    """Rows of the newest full dump, chosen over the whole table before any other filter."""
    return rows_of_files(bronze, newest_file_dates(bronze))


def legacy_quote_columns() -> list[Column]:
    """All silver columns of a legacy-feed row."""
    return [
        values.parse_iso_date("data_pesquisa").alias("dt_referencia"),
        F.lit(ORIGIN_LEGACY).alias("nm_origem"),
        values.parse_integer("id_empresa", "int").alias("cd_empresa"),
        text.fold_accents(text.upper_case("rede")).alias("nm_rede"),
        text.fold_accents(text.upper_case("bairro")).alias("nm_bairro"),
        text.abbreviate_legacy_street("endereco_rua").alias("nm_endereco_logradouro"),
        F.col("endereco_numero").cast("string").alias("nm_endereco_numero"),
        values.id_or_zero("id_produto_classificacao", "bigint").alias("cd_categoria"),
        values.id_or_zero("id_produto", "bigint").alias("cd_produto"),
        text.upper_case("produto").alias("nm_produto"),
        F.lit(BRAND_NOT_INFORMED).alias("nm_marca"),
        text.compose_pack("qtd_embalagem", "unidade_sigla").alias("nm_tipo"),
        text.compose_description("produto", "qtd_embalagem", "unidade_sigla").alias("nm_descricao_original"),
        values.parse_comma_price("preco_encontrado").alias("vl_preco_regular"),
        values.zero("decimal(10,2)").alias("vl_preco_atacado"),
        values.zero("decimal(10,0)").alias("vl_preco_atacado_quantidade"),
        values.zero("decimal(10,2)").alias("vl_preco_promocao"),
        values.zero("decimal(10,2)").alias("vl_preco_fidelidade"),
    ]


def legacy_row_is_valid(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Legacy rows with a valid survey date after the broken period and a positive price."""
    return (
        (F.col("data_pesquisa") > F.lit(settings.legacy_last_bad_date))
        & values.parse_iso_date("data_pesquisa").isNotNull()
        & (values.parse_comma_price("preco_encontrado") > 0)
    )


def conform_legacy(
    bronze: DataFrame,
    dates: Iterable[dt.date] | DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Newest legacy dump to silver quotes, one per valid row; repeats stay repeated."""
    rows = newest_dump(bronze).where(legacy_row_is_valid(settings)).select(*legacy_quote_columns())
    return filter_dates(rows, dates)


def union_feeds(daily: DataFrame, legacy: DataFrame) -> DataFrame:
    """Bag union of both feeds by column name; nothing is deduplicated across feeds."""
    return daily.select(*schemas.QUOTE_COLUMNS).unionByName(legacy.select(*schemas.QUOTE_COLUMNS))


# Text-level views of the conform rules, one row per distinct raw value.


def _daily_with_date(bronze: DataFrame, settings: Settings) -> DataFrame:
    return bronze.where(F.col("data_pesquisa").isNotNull()).withColumn("before_fix", before_fix(settings))


def encoding_repairs(bronze: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct raw chain, address and description texts with their repaired form."""
    rows = _daily_with_date(bronze, settings)
    stacked = rows.select(
        "before_fix",
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in ("rede", "endereco_completo", "descricao")]
            )
        ).alias("t"),
    ).select("t.column_name", "before_fix", "t.raw_value")
    distinct = stacked.where(F.col("raw_value").isNotNull()).distinct()
    return distinct.withColumn("repaired", text.repair_encoding("raw_value", "before_fix"))


def _clean_chains(distinct: DataFrame, settings: Settings) -> DataFrame:
    return distinct.withColumn("nm_rede", text.normalize_text("rede", F.col("before_fix")))


def _clean_addresses(distinct: DataFrame, settings: Settings) -> DataFrame:
    address = text.fold_accents(
        text.strip_city(text.upper_case(text.repair_encoding("endereco_completo", "before_fix")), settings.city_suffix)
    )
    parts = text.address_parts(address)
    line = text.street_line(parts)
    return distinct.select(
        "before_fix",
        "endereco_completo",
        text.street_name(line).alias("nm_endereco_logradouro"),
        text.house_number(line).alias("nm_endereco_numero"),
        text.district(parts).alias("nm_bairro"),
    )


def _clean_descriptions(distinct: DataFrame, settings: Settings) -> DataFrame:
    description = text.normalize_text("descricao", F.col("before_fix"))
    parts = text.description_parts(description)
    return distinct.select(
        "before_fix",
        "descricao",
        description.alias("nm_descricao_original"),
        text.product_name(parts).alias("nm_produto"),
        text.product_brand(parts).alias("nm_marca"),
        text.product_pack(parts).alias("nm_tipo"),
    )


# The text columns of the daily feed and what cleans them.
DAILY_TEXTS = {"rede": _clean_chains, "endereco_completo": _clean_addresses, "descricao": _clean_descriptions}


def chain_names(bronze: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct raw chain names with their normalised form."""
    return _clean_chains(_daily_with_date(bronze, settings).select("before_fix", "rede").distinct(), settings)


def daily_addresses(bronze: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct raw daily addresses split into street, number and district."""
    return _clean_addresses(_daily_with_date(bronze, settings).select("before_fix", "endereco_completo").distinct(), settings)


def daily_descriptions(bronze: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct raw descriptions split into name, brand and pack."""
    return _clean_descriptions(_daily_with_date(bronze, settings).select("before_fix", "descricao").distinct(), settings)


def legacy_addresses(bronze: DataFrame) -> DataFrame:
    """Distinct legacy street lines and numbers in normalised form."""
    distinct = bronze.select("endereco_rua", "endereco_numero").distinct()
    return distinct.select(
        "endereco_rua",
        "endereco_numero",
        text.abbreviate_legacy_street("endereco_rua").alias("nm_endereco_logradouro"),
        F.col("endereco_numero").cast("string").alias("nm_endereco_numero"),
    )


def legacy_descriptions(bronze: DataFrame) -> DataFrame:
    """Distinct legacy product name, pack quantity and unit with the derived texts."""
    distinct = bronze.select("produto", "qtd_embalagem", "unidade_sigla").distinct()
    return distinct.select(
        "produto",
        "qtd_embalagem",
        "unidade_sigla",
        text.upper_case("produto").alias("nm_produto"),
        text.compose_description("produto", "qtd_embalagem", "unidade_sigla").alias("nm_descricao_original"),
        text.compose_pack("qtd_embalagem", "unidade_sigla").alias("nm_tipo"),
    )


def legacy_prices(bronze: DataFrame) -> DataFrame:
    """Distinct raw legacy prices, their parsed value and whether the row is kept."""
    distinct = bronze.select("preco_encontrado").distinct()
    value = values.parse_comma_price("preco_encontrado")
    return distinct.select("preco_encontrado", value.alias("vl_preco_regular"), (value > 0).alias("kept"))


def daily_ids(bronze: DataFrame) -> DataFrame:
    """Distinct raw store, category and product codes with their integer value."""
    stacked = bronze.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in ("id_empresa", "codigo_categoria", "id_produto")]
            )
        ).alias("t")
    ).select("t.column_name", "t.raw_value")
    distinct = stacked.distinct()
    value = (
        F.when(F.col("column_name") == "id_empresa", values.parse_integer("raw_value", "int").cast("bigint"))
        .when(F.col("column_name") == "id_produto", values.parse_integer("raw_value", "bigint"))
        .otherwise(values.id_or_zero("raw_value", "int"))
    )
    return distinct.withColumn("value", value)
