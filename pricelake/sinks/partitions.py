"""Writing layer tables as partitioned Parquet folders.

Each writer leaves the target untouched when it has no rows, and replaces only
what it owns: a file date in bronze, the requested survey dates in silver, a
whole snapshot in gold. Replacements go through Spark's dynamic partition
overwrite, which stages files and swaps whole partitions at job commit, so a
stopped job never leaves a half-written partition in place and a re-run needs no
clean-up.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F


def _dynamic_overwrite(df: DataFrame, path: str, by: Sequence[str], together: bool = False) -> None:
    # Rebalancing on the partition columns gives each partition few, well-sized files;
    # adaptive execution splits a partition that holds a large share of the rows.
    (
        (df if together else df.hint("rebalance", *by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def table_exists(spark: SparkSession, path: str) -> bool:
    return read_if_exists(spark, path) is not None


def replace_partitions(df: DataFrame, path: str, by: Sequence[str]) -> bool:
    """Create the table on first write, or replace just the partitions present in ``df``.

    Returns whether there were rows to write. The test for rows computes only the
    first of them, so ``df`` should be a plain scan. Each of its files should belong to
    one partition: rows are written by the tasks that read them, without a shuffle.
    """
    if df.isEmpty():
        return False
    _dynamic_overwrite(df, path, by, together=True)
    return True


def _empty_partition(spark: SparkSession, path: str, column: str, value: dt.date, data_schema) -> None:
    empty = spark.createDataFrame([], data_schema)
    empty.write.mode("overwrite").parquet(f"{path}/{column}={value.isoformat()}")


def replace_dates(
    df: DataFrame,
    path: str,
    dates: Iterable[dt.date] | DataFrame,
    column: str = "dt_referencia",
    together: bool = False,
) -> bool:
    """Make every requested date of the table hold exactly the rows of ``df`` for it.

    The new rows are written once, by a dynamic overwrite that also notes which dates
    it wrote. Afterwards, requested dates that the table still holds but ``df`` does
    not are emptied, so new rows are written before stale dates disappear. Without any
    new row the table's rows are left as they were and ``False`` is returned. Rows that are
    ``together`` by date already are written without another shuffle.
    """
    spark = df.sparkSession
    requested = dates if isinstance(dates, DataFrame) else date_frame(spark, dates)
    had_table = table_exists(spark, path)
    written = Observation()
    # As many values as there are dates: bounded by the calendar.
    noted = df.observe(written, F.collect_set(F.col(column).cast("string")).alias("dates"))
    _dynamic_overwrite(noted, path, [column], together)
    fresh = set(written.get["dates"])
    if not fresh:
        return False
    without_rows = [row["d"] for row in requested.collect() if row["d"].isoformat() not in fresh]
    if had_table and without_rows:
        stored = spark.read.parquet(path).where(F.col(column).isin(without_rows)).select(column).distinct()
        data_schema = df.drop(column).schema
        for row in stored.collect():
            _empty_partition(spark, path, column, row[column], data_schema)
    return True


def date_frame(spark: SparkSession, dates: Iterable[dt.date]) -> DataFrame:
    """One-column ``d`` DataFrame of distinct dates."""
    return spark.createDataFrame([(d,) for d in sorted(set(dates))], "d date")


def date_range_frame(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """Every date from ``first`` to ``last`` inclusive, each once, generated by Spark."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))).alias("d")
    )


def new_snapshot_id() -> str:
    """Sortable, unique id of one publication run."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


SNAPSHOT_COLUMN = "snapshot"


def write_snapshot(df: DataFrame, table_root: str, partition_by: Sequence[str] | None = None, snapshot: str | None = None) -> str | None:
    """Publish ``df`` as a new complete snapshot of the table; returns its id.

    Each run writes a new ``snapshot=<id>`` folder beside the previous ones, so the
    previous snapshot stays readable until the new one is complete: readers never
    see a missing or half-written table. Every row is written once. An empty
    ``df`` leaves an unmarked folder, which readers ignore, and returns ``None``.
    """
    snapshot = snapshot or new_snapshot_id()
    target = f"{table_root.rstrip('/')}/{SNAPSHOT_COLUMN}={snapshot}"

    rows = df.hint("rebalance", *partition_by) if partition_by else df
    writer = rows.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(target)
    written = read_if_exists(df.sparkSession, target)
    if written is None or written.isEmpty():
        return None
    _mark_committed(df.sparkSession, target)
    return snapshot


def _mark_committed(spark: SparkSession, folder: str) -> None:
    """Add the marker by which readers know a complete snapshot."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker).close()


def _committed_snapshots(spark: SparkSession, table_root: str) -> list[str]:
    """Ids of the snapshots whose write job committed (they hold a ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    prefix = f"{SNAPSHOT_COLUMN}="
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(name[len(prefix):])
    return ids


def latest_snapshot_path(spark: SparkSession, table_root: str) -> str:
    """Folder of the newest committed snapshot of a published table."""
    root = table_root.rstrip("/")
    ids = _committed_snapshots(spark, root)
    if not ids:
        raise FileNotFoundError(f"no published snapshot under {root}")
    return f"{root}/{SNAPSHOT_COLUMN}={max(ids)}"


def read_published(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest snapshot of a published table."""
    return spark.read.parquet(latest_snapshot_path(spark, table_root))


def export_ordered(df: DataFrame, path: str, *order: Column | str) -> None:
    """Write ``df`` sorted as a whole to a new folder, so that its files cover ranges that do not overlap."""
    df.orderBy(*order).write.parquet(path)


def read_ordered(spark: SparkSession, path: str) -> DataFrame:
    """A folder of ``export_ordered`` with each row's ``position`` in the order, from 1 without gaps.

    It follows from the row's place in its file and the lengths of the files before,
    so nothing is sorted again.
    """
    rows = spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place"))
    part = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    # One row for each file.
    before = Window.orderBy(part, "file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.count("*").alias("n")).select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    return rows.join(files, "file").withColumn("position", F.col("begin") + F.col("place") + 1).drop("file", "place", "begin")


def export_parquet(df: DataFrame, path: str) -> None:
    """Unpartitioned Parquet copy for a serving application, replacing the folder."""
    df.write.mode("overwrite").parquet(path)
