"""Session settings and the shared folder that jobs write their tables into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session clock (dates never shift), adaptive
# execution for runtime coalescing and skew splitting, no web UI, and a state
# store for streams that scales past memory.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # A table has a folder for each survey date; listing them needs few tasks, not one for each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Streaming state larger than memory spills to local disk and is checkpointed incrementally.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def cluster_settings(total_cores: int, advisory_partition_mb: int = 256) -> dict:
    """Shuffle and scan sizing for a large cluster, to pass to ``build_session``.

    Shuffles start wide (a few partitions per core, at least 2,000) and adaptive
    execution coalesces them to about ``advisory_partition_mb`` each, so a 100 TB
    aggregation neither spills from oversized partitions nor schedules millions of
    tiny tasks; skewed partitions above five times the median are split.
    """
    initial = max(2000, total_cores * 3)
    return {
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{advisory_partition_mb}m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.files.maxPartitionBytes": f"{advisory_partition_mb}m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
    }


def build_session(app_name: str = "pricelake", master: str | None = None, **conf) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors, as named by ``spark.checkpoint.dir``.

    A cluster names it; only a local session without one gets a fresh local
    folder, which is then also used for checkpoints.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="pricelake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run's tables."""
    return f"{shared_root(spark)}/pricelake-{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, reusing the configured folder when set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/checkpoints")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that this run created with ``new_work_dir``.

    Only paths under the shared root with the library's own prefix are accepted,
    so a caller's table can never be removed by mistake.
    """
    prefix = f"{shared_root(spark)}/pricelake-"
    if not path.startswith(prefix):
        raise ValueError(f"not a scratch folder of this library: {path}")
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
