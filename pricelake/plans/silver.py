"""Jobs over the raw (bronze) feed tables: conforming and the text rules behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake import schemas
from pricelake.operators import conform
from pricelake.sources.tables import read_table


def load_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_quotes", schemas.bronze_schema(schemas.DAILY_CSV_COLUMNS))


def load_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "legacy_dumps", schemas.bronze_schema(schemas.LEGACY_CSV_COLUMNS))


def load_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_feed", schemas.bronze_schema(schemas.PRODUCT_CSV_COLUMNS))


def conform_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily feed to silver quotes, repeated quote lines collapsed by minimum prices."""
    return conform.conform_daily(load_daily(spark, tables_dir))


def conform_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest legacy dump to silver quotes, one per valid row."""
    return conform.conform_legacy(load_legacy(spark, tables_dir))


def repair_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw daily texts next to their repaired form."""
    return conform.encoding_repairs(load_daily(spark, tables_dir))


def normalize_chain_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw daily chain names next to their normalised form."""
    return conform.chain_names(load_daily(spark, tables_dir))


def parse_daily_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw daily addresses split into street, number and district."""
    return conform.daily_addresses(load_daily(spark, tables_dir))


def parse_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw daily descriptions split into name, brand and pack."""
    return conform.daily_descriptions(load_daily(spark, tables_dir))


def parse_legacy_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw legacy street lines in normalised form."""
    return conform.legacy_addresses(load_legacy(spark, tables_dir))


def compose_legacy_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy product name, pack and description texts."""
    return conform.legacy_descriptions(load_legacy(spark, tables_dir))


def parse_legacy_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw legacy prices parsed, with whether their row is kept."""
    return conform.legacy_prices(load_legacy(spark, tables_dir))


def clean_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw daily store, category and product codes as integers."""
    return conform.daily_ids(load_daily(spark, tables_dir))
