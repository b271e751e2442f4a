"""Reading stored tables of any layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``: a Parquet file or folder named ``<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored Parquet table; with ``schema`` the declared columns are selected and cast."""
    df = spark.read.parquet(table_path(folder, name))
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
