"""Newest row per key.

``latest_per_key`` keeps exactly one row per key with a total order, so the choice
never depends on partitioning. It is a ``row_number() = 1`` filter, which Spark
plans with a partial ``WindowGroupLimit`` before the shuffle: each task keeps only
its best row per key, so a key holding a large share of the rows does not move
those rows or pile them into one task.

``rows_on_latest_date`` keeps every row on a key's newest date: a ``rank() = 1``
filter, which is reduced before the shuffle in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ascending_nulls_last(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    tiebreak: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``keys`` (NULL is a key value): newest ``date_col``, then ``tiebreak``."""
    order = [F.col(date_col).desc_nulls_last(), *tiebreak]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def rows_on_latest_date(df: DataFrame, keys: Sequence[str], date_col: str, out_date: str) -> DataFrame:
    """Every row of a key on its newest date, with that date as ``out_date``.

    Rows with a NULL key or date are left out.
    """
    w = Window.partitionBy(*keys).orderBy(F.desc(date_col))
    ranked = df.dropna(subset=[*keys, date_col]).withColumn("_rank", F.rank().over(w))
    return ranked.where(F.col("_rank") == 1).drop("_rank").withColumn(out_date, F.col(date_col))
