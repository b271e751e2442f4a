"""Bringing the published tables up to date after old survey dates changed.

Quotes of a refreshed date can be new, gone or priced otherwise. Every published row
depends on one key (a price on its chain, district and product; a product on its code; a
store on its chain), so only keys quoted on refreshed dates, before or after, are worked
out again. All other rows are taken over from the previous snapshot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.plans.publish import GOLD_TABLES, gold_path, gold_tables, read_gold
from pricelake.plans.refresh import SILVER_PARTITION, read_silver, refresh_quotes, touched_dates
from pricelake.session import new_work_dir, remove_own_folder
from pricelake.settings import DEFAULT_SETTINGS, Settings
from pricelake.sinks.partitions import write_snapshot

# What the rows of each published table depend on.
TABLE_KEYS = {
    "current_prices": ["nm_rede", "nm_bairro", "cd_produto"],
    "recent_prices": ["nm_rede", "nm_bairro", "cd_produto"],
    "product_dimension": ["cd_produto"],
    "store_dimension": ["nm_rede"],
}


def quoted_keys(silver: DataFrame, dates: Iterable[dt.date]) -> DataFrame:
    """Chains, districts and products quoted on the given dates, each combination once."""
    return silver.where(F.col(SILVER_PARTITION).isin(list(dates))).select(*TABLE_KEYS["current_prices"]).distinct()


def _with_keys(rows: DataFrame, keys: DataFrame, names: list[str], how: str) -> DataFrame:
    """Semi or anti join on ``names``, in which null equals null."""
    wanted = keys.select(*[F.col(name).alias(f"_{name}") for name in names]).distinct()
    return rows.join(wanted, reduce(lambda a, b: a & b, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in names]), how)


def update_table(name: str, gold_root: str, quotes: DataFrame, images: DataFrame, changed: DataFrame, as_of: dt.date, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Publish a new snapshot of one table in which the rows of the ``changed`` keys are worked out again.

    Returns one row: ``table_name``, ``rows_removed``, ``rows_added`` and ``row_count``.
    """
    spark, keys = quotes.sparkSession, TABLE_KEYS[name]
    again = gold_tables(_with_keys(quotes, changed, keys, "left_semi"), images, as_of, settings)[name]
    before = read_gold(spark, gold_root, name, again.columns)
    partition = settings.gold_partitions.get(name)
    updated = _with_keys(before, changed, keys, "left_anti").unionByName(again)
    write_snapshot(updated, gold_path(gold_root, name), [partition] if partition else None)
    after = read_gold(spark, gold_root, name, again.columns)
    # Keys that did not change have equal rows on both sides, so only the others are compared.
    sides = _with_keys(before, changed, keys, "left_semi").withColumn("_after", F.lit(0)).unionByName(_with_keys(after, changed, keys, "left_semi").withColumn("_after", F.lit(1)))
    compared = sides.groupBy(*again.columns).agg(F.min("_after").alias("first"), F.max("_after").alias("last"), F.count("*").alias("n"))
    only = [F.coalesce(F.sum(F.when((F.col("first") == side) & (F.col("last") == side), F.col("n"))), F.lit(0)).alias(column) for side, column in ((0, "rows_removed"), (1, "rows_added"))]
    count = after.agg(F.count("*").alias("row_count"))
    return compared.agg(*only).join(F.broadcast(count)).select(F.lit(name).alias("table_name"), "rows_removed", "rows_added", "row_count")


def refresh_and_update(
    daily_bronze: DataFrame,
    legacy_bronze: DataFrame,
    images: DataFrame,
    silver_path: str,
    gold_root: str,
    landed_from: dt.date,
    last: dt.date,
    as_of: dt.date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refresh the survey dates that newly landed files touch, and the published rows that depend on them.

    Returns what changed in each table. The keys quoted before the refresh are stored
    first, as quotes may vanish. Running it again changes nothing. After a run that
    stopped between the refresh and the last table, publish all tables anew instead.
    """
    spark = daily_bronze.sparkSession
    dates = touched_dates(daily_bronze, landed_from, last, settings)
    old_keys = new_work_dir(spark, "changed-keys")
    quoted_keys(read_silver(spark, silver_path), dates).write.parquet(old_keys)
    if dates:
        refresh_quotes(daily_bronze, legacy_bronze, silver_path, dates, settings)
    silver = read_silver(spark, silver_path)
    changed = spark.read.parquet(old_keys).unionByName(quoted_keys(silver, dates)).distinct()
    reports = [update_table(name, gold_root, silver, images, changed, as_of, settings).collect()[0] for name in GOLD_TABLES]
    remove_own_folder(spark, old_keys)
    return spark.createDataFrame(reports, "table_name string, rows_removed long, rows_added long, row_count long")
