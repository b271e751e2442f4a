"""Connected components of a large, hub-heavy graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: ``node``, ``component``.

    ``links`` has two columns of comparable node ids, in any order and number; links
    from a node to itself are ignored, and so are nulls. Large-star and small-star steps
    alternate until nothing changes: first every larger neighbour of a node, then the
    node and its smaller neighbours are linked to the smallest of them. A node's links
    are never gathered; only minima are, with partial sums before each shuffle.
    """
    a, b = (F.col(name) for name in links.columns)
    stars = staged(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct(), "links")
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
        stars = both.where("to > node").join(lowest, "node").select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()
        stars = staged(stars, "links")
        lowest = stars.groupBy("node").agg(F.min("to").alias("low"))
        small = stars.join(lowest, "node").where("to != low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        stars = staged(small.unionByName(lowest.withColumnRenamed("low", "to")).distinct(), "links")
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if now == state:
            roots = stars.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
            return roots.unionByName(stars.withColumnRenamed("to", "component"))
        state = now
