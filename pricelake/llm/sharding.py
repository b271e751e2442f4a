"""Balanced corpus shards through fixed virtual slots.

Records hash into a fixed number of slots. Only the slots' byte totals decide which
shard a slot belongs to, and that slot map is stored by version: rebalancing edits the
newest map and moves few slots, instead of dealing all records anew.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm.staging import staged
from pricelake.session import new_work_dir
from pricelake.sinks.partitions import read_if_exists

SLOTS = 4096


def balance_slots(slot_bytes: Mapping[int, int], shards: int, previous: Mapping[int, int] | None = None) -> dict[int, int]:
    """Map every slot to a shard so that the shards' byte totals are near equal.

    Without a previous map, slots go to the lightest shard, largest first. With one,
    slots stay where they are unless their shard is gone or holds more than its share;
    a shard over its share gives up its smallest slots until it is not. Slots without
    bytes are dealt evenly, as later records may fall into them.
    """
    totals = dict.fromkeys(range(shards), 0)
    placed: dict[int, int] = {}
    share = sum(slot_bytes.values()) / shards
    for slot, size in sorted(slot_bytes.items(), key=lambda item: (-item[1], item[0])):
        shard = (previous or {}).get(slot)
        if shard is not None and shard < shards and totals[shard] + size <= share:
            placed[slot] = shard
            totals[shard] += size
    lightest = [(total, shard) for shard, total in totals.items()]
    heapq.heapify(lightest)
    for slot, size in sorted(slot_bytes.items(), key=lambda item: (-item[1], item[0])):
        if slot not in placed and not size:
            placed[slot] = slot % shards
        elif slot not in placed:
            total, shard = heapq.heappop(lightest)
            placed[slot] = shard
            heapq.heappush(lightest, (total + size, shard))
    return placed


def save_slot_map(spark: SparkSession, slot_map: Mapping[int, int], path: str, version: int) -> None:
    """Store a map as ``version`` under ``path``; an existing version is never overwritten."""
    rows = spark.createDataFrame(sorted(slot_map.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.mode("errorifexists").parquet(f"{path}/version={version}")


def newest_version(spark: SparkSession, path: str) -> int:
    """The newest version stored under ``path``; 0 if there is none."""
    stored = read_if_exists(spark, path)
    return 0 if stored is None else stored.agg(F.max("version")).first()[0] or 0


def load_slot_map(spark: SparkSession, path: str, version: int) -> dict[int, int]:
    """The stored map of ``version``; its size is bounded by the number of slots."""
    return {row["virtual_slot"]: row["shard"] for row in spark.read.parquet(f"{path}/version={version}").collect()}


def shard_documents(documents: DataFrame, shards: int = 8, slots: int = SLOTS, map_path: str | None = None, previous: Mapping[int, int] | None = None) -> DataFrame:
    """Put every document into one of ``shards`` shards of near equal size.

    A document's size is the UTF-8 length of its text plus one (null: one). Returns for
    every row ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` (place within the
    shard, gapless from 0) and ``virtual_slot``. A null or repeated ``doc_id`` hashes like
    any other value. The map of all slots is stored as the next version in ``map_path``, or
    in a new folder of the shared one. Other columns are ignored.
    """
    spark = documents.sparkSession
    data = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    rows = staged(
        documents.select(
            "doc_id",
            (F.length(data) + 1).cast("long").alias("size"),
            F.crc32(data).alias("text_crc32"),
            F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot"),
        ),
        "sized-documents",
    )
    # One row for each slot at most.
    totals = {r["virtual_slot"]: r for r in rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()}
    slot_map = balance_slots({slot: totals[slot]["bytes"] if slot in totals else 0 for slot in range(slots)}, shards, previous)
    save_slot_map(spark, slot_map, map_path or new_work_dir(spark, "slot-map"), newest_version(spark, map_path) + 1 if map_path else 1)
    begins, filled = [], dict.fromkeys(range(shards), 0)
    for slot, shard in sorted(slot_map.items()):
        if slot in totals:
            begins.append((slot, shard, filled[shard]))
            filled[shard] += totals[slot]["n"]
    places = spark.createDataFrame(begins, "virtual_slot int, shard int, begins long")
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    return (
        rows.withColumn("within", within)
        .join(F.broadcast(places), "virtual_slot")
        .select("doc_id", "size", "text_crc32", "shard", (F.col("begins") + F.col("within") - 1).alias("slot"), "virtual_slot")
    )
