"""Exact duplicates by distributed most-significant-digit radix partitioning.

Texts are compared byte by byte from the front, without a digest: every round splits
each group of still equal texts by its next run of bytes. A group leaves the recursion
when it holds one row or its texts have ended. The first run is short and only finds the
texts that don't stand alone already; the bytes of all others are never shuffled. The text's length acts as the leading
digit, so all texts of a group end in the same round, and runs grow by a fixed factor,
so the number of rounds grows with the logarithm of the longest repeated text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.staging import staged

WHITE_SPACE = r"[\x20\x09-\x0D]+"
FIRST_RUN_BYTES = 64
SECOND_RUN_BYTES = 1 << 14
RUN_GROWTH = 16
# Size of the table that tells which texts may share their length and beginning with others.
TABLE_BITS = 1 << 25


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """The group of equal texts that each document belongs to, and the row it keeps.

    Texts are equal when they are identical after white space (space, tab to carriage
    return) is deleted; a null text counts as empty, and empty texts are equal. Of a
    group, the longest original text stays, then the smallest ``doc_id``. Returns a row
    for every input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` (of the compared text). Repeated rows count as members of their
    group; those that share the kept row's ``doc_id`` are all marked kept. Rows without
    ``doc_id`` are kept only when their whole group has none. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    body = F.encode(F.regexp_replace(text, WHITE_SPACE, ""), "UTF-8")
    rows = staged(
        documents.select(F.col("doc_id"), F.length(text).cast("long").alias("n_chars"), body.alias("body")).select(
            F.monotonically_increasing_id().alias("row_id"),
            "doc_id",
            "n_chars",
            F.length("body").alias("n_bytes"),
            F.unhex(F.sha2("body", 256)).alias("digest"),
            F.substring("body", 1, FIRST_RUN_BYTES).alias("head"),
            "body",
        ).withColumn("place", F.pmod(F.xxhash64("n_bytes", "head"), F.lit(TABLE_BITS))),
        "radix-texts",
    )
    members = _equal_groups(rows)
    sizes = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.max(F.struct("n_chars", (-F.col("doc_id")).alias("low_id"))).alias("best"),
    )
    in_group = members.join(sizes, "group_id").select("row_id", (-F.col("best.low_id")).alias("keep_id"), "group_size")
    return (
        rows.select("row_id", "doc_id", "digest")
        .join(in_group, "row_id", "left")
        .select(
            "doc_id",
            F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.col("doc_id").eqNullSafe(F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def _equal_groups(rows: DataFrame) -> DataFrame:
    """``row_id``, ``doc_id``, ``n_chars`` and ``group_id`` of every row whose text occurs more than once."""
    small = ["row_id", "doc_id", "n_chars", "n_bytes"]
    texts = staged(_not_alone(rows).select(*small, "body"), "radix-open-texts")
    longest = texts.agg(F.max("n_bytes")).first()[0] or 0
    # The second run starts at the first byte, so that the groups of the first one need no names.
    first = texts.select(*small, F.col("n_bytes").cast("long").alias("group_id"), F.substring("body", 1, SECOND_RUN_BYTES).alias("run"))
    open_groups = _split(first, small)
    seen, run = SECOND_RUN_BYTES, SECOND_RUN_BYTES * RUN_GROWTH
    ended = open_groups.where(F.col("n_bytes") <= seen)
    while seen < longest:
        runs = texts.where(F.col("n_bytes") > seen).select("row_id", F.expr(f"substring(body, {seen + 1}, {run})").alias("run"))
        open_groups = _split(open_groups.where(F.col("n_bytes") > seen).join(runs, "row_id"), small)
        seen, run = seen + run, run * RUN_GROWTH
        ended = ended.unionByName(open_groups.where(F.col("n_bytes") <= seen))
    return ended.select("row_id", "doc_id", "n_chars", "group_id")


def _not_alone(rows: DataFrame) -> DataFrame:
    """The rows that share the length and the first bytes of their text with others, and few more.

    Each such group sets one bit of a table of fixed size. Rows whose group shares its bit
    with another pass too, which costs volume but changes no result.
    """
    groups = rows.groupBy("n_bytes", "head").agg(F.first("place").alias("place"), F.count("*").alias("n")).where("n > 1")
    word, bit = F.shiftright("place", 6), F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))
    # At most TABLE_BITS / 64 rows.
    table = groups.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return rows.join(F.broadcast(table), word == F.col("word")).where(F.col("bits").bitwiseAND(bit) != 0)


def _split(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Split each group by ``run``; a part is named by its smallest row, and single rows leave."""
    parts = rows.groupBy("group_id", "run").agg(F.min("row_id").alias("part_id"), F.count("*").alias("n")).where("n > 1")
    kept = rows.join(parts, ["group_id", "run"]).select(*columns, F.col("part_id").alias("group_id"))
    return staged(kept, "radix-groups")
