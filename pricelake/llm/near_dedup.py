"""Near duplicates by a multi-index Hamming join of MinHash signatures.

Every text gets a signature of b-bit MinHash values. Signatures are split into chunks;
by the pigeonhole principle two signatures that differ in fewer places than all chunks
allow together must agree in one chunk up to its allowed errors, and those errors are
enumerated as keys with places left out. So texts that share no key need not be
compared. Texts joined by shared keys form families; inside a family all sets are
compared in full, in tiles of bounded size, so links do not depend on signatures.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.components import connected_components
from pricelake.llm.shingles import mix, shingle_sets
from pricelake.llm.staging import staged

CHUNK_PLACES = 7
CHUNK_ERRORS = 1
MISSED = 1e-4
TILE_SHINGLES = 400_000
ROW_COST = 250


def chunks_for(similarity: float) -> int:
    """Chunks needed so that two sets just this similar share a key but for ``MISSED`` of cases."""
    same = similarity**CHUNK_PLACES + CHUNK_PLACES * similarity ** (CHUNK_PLACES - 1) * (1 - similarity)
    return int(np.ceil(np.log(MISSED) / np.log(1 - same)))


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The component of near-duplicate documents that each document belongs to.

    Two documents are linked when ``100 * intersection >= percent * union`` holds for
    their sets of distinct shingles of ``words`` words; a shorter text is one shingle as
    a whole. Returns a row for every input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` reachable over links) and ``kept`` (whether
    it is the document's own). Null and blank texts have no shingles and link with
    nothing. Rows that repeat a ``doc_id`` are one document. A row without ``doc_id``
    takes no part, has no component and is kept. Other columns are ignored.
    """
    chunks = chunks_for(percent / 100)
    kind = "doc_id long, n_shingles long, set_a long, set_b long, signature binary"
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    signed = staged(texts.mapInArrow(_signatures(words, chunks * CHUNK_PLACES), kind), "signatures")

    same_set = ["n_shingles", "set_a", "set_b"]
    linkable = signed.where("doc_id is not null and n_shingles > 0")
    distinct = staged(linkable.groupBy(*same_set).agg(F.min("doc_id").alias("first_id"), F.first("signature").alias("signature")), "distinct-sets")
    families = _families(distinct, chunks)
    links = _links(texts, distinct.select("first_id", "n_shingles").join(families, F.col("first_id") == F.col("node")), words, percent)
    copies = linkable.join(distinct.drop("signature"), same_set).select("doc_id", "first_id")
    # A repeated doc_id with different texts joins the groups of both.
    repeated = copies.groupBy("first_id").agg(F.min("doc_id").alias("low")).where("first_id != low")
    joined = copies.groupBy("doc_id").agg(F.min("first_id").alias("low"), F.max("first_id").alias("high")).where("low != high").select("low", "high")
    components = staged(connected_components(links.unionByName(joined.toDF("a", "b")).unionByName(repeated.toDF("a", "b"))), "components")
    placed = (
        copies.groupBy("doc_id").agg(F.min("first_id").alias("first_id"))
        .join(components, F.col("first_id") == F.col("node"), "left")
        .select(F.col("doc_id").alias("member"), F.coalesce("component", "first_id").alias("component"))
    )
    return signed.join(placed, F.col("doc_id") == F.col("member"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), F.coalesce("component", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept")
    )


def _signatures(words: int, places: int):
    """For each text: the size of its set, two digests of the whole set, and one byte for each MinHash."""
    factors = np.random.default_rng(11).integers(1, 2**62, places, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), words))
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            full = np.flatnonzero(sizes)
            signatures, digests = np.zeros((len(sets), places), dtype=np.uint8), np.zeros((2, len(sets)), dtype=np.uint64)
            for some in np.array_split(full, max(1, int(sizes.sum()) >> 17)) if len(full) else []:
                if not len(some):
                    continue
                joined = np.concatenate([sets[i] for i in some])
                begins = np.concatenate(([0], np.cumsum(sizes[some])[:-1]))
                digests[0, some] = np.add.reduceat(joined, begins)
                digests[1, some] = np.add.reduceat(mix(joined), begins)
                for place, factor in enumerate(factors):
                    # The low byte of the mixed minimum tells which shingle it is.
                    signatures[some, place] = mix(np.minimum.reduceat(joined * factor, begins)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(digests[0].view(np.int64)), pa.array(digests[1].view(np.int64)), pa.array([row.tobytes() for row in signatures], pa.binary())],
                names=["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )

    return sign


def _families(distinct: DataFrame, chunks: int) -> DataFrame:
    """``node``, ``component``: sets that are joined by shared keys, directly or over others."""
    keys = []
    for chunk in range(chunks):
        for left_out in combinations(range(CHUNK_PLACES), CHUNK_ERRORS):
            kept = [F.substring("signature", chunk * CHUNK_PLACES + i + 1, 1) for i in range(CHUNK_PLACES) if i not in left_out]
            keys.append(F.xxhash64(F.lit(len(keys)), F.concat(*kept)))
    keyed = distinct.select("first_id", F.explode(F.array(*keys)).alias("key"))
    shared = keyed.groupBy("key").agg(F.min("first_id").alias("low"), F.max("first_id").alias("high")).where("low != high")
    return connected_components(keyed.join(shared.select("key", "low"), "key").select("first_id", "low").distinct())


def _links(texts: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join the same sets within each family as all true links do.

    Large families are dealt into blocks, and each pair of blocks is one tile; a tile
    holds at most about ``TILE_SHINGLES`` shingles, however large the family is.
    """
    blocks = members.groupBy("component").agg(F.ceil(F.sum(F.col("n_shingles") + ROW_COST) * 2 / TILE_SHINGLES).cast("int").alias("blocks"))
    placed = members.join(blocks, "component").select("first_id", "component", "blocks", F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int").alias("block"))
    rows = texts.join(placed, F.col("doc_id") == F.col("first_id")).select("doc_id", "component", "blocks", "block", "text")

    def shingled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), words)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], sets], names=["doc_id", "component", "blocks", "block", "shingles"])

    sets = rows.mapInArrow(shingled, "doc_id long, component long, blocks int, block int, shingles binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tiles = sets.select("*", other.alias("other")).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "doc_id", "shingles"
    )
    dealt = tiles.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
    return staged(dealt.mapInArrow(_linked(percent), "a long, b long"), "near-links")


def _linked(percent: int):
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, rows = None, []
        for batch in batches:
            for *now, _, doc_id, shingles in zip(*(column.to_pylist() for column in batch.columns)):
                if now != tile:
                    yield from found(rows)
                    tile, rows = now, []
                rows.append((doc_id, np.frombuffer(shingles, dtype=np.uint64)))
        yield from found(rows)

    def found(rows: list[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        if len(rows) > 1 and (links := spanning_links(rows, percent)):
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links)], names=["a", "b"])

    return link


def spanning_links(rows: list[tuple[int, np.ndarray]], percent: int) -> list[tuple[int, int]]:
    """Compare all sets and return true links that span each of their components.

    Sets are ordered by size, as only sets of similar size can be linked. One set's
    members are marked, and the marks are summed over the sets after it.
    """
    rows = sorted(rows, key=lambda row: len(row[1]))
    sizes = np.array([len(s) for _, s in rows])
    begins = np.concatenate(([0], np.cumsum(sizes)))
    members = np.unique(np.concatenate([s for _, s in rows]), return_inverse=True)[1]
    marked = np.zeros(members.max() + 1, dtype=np.int32)
    group = np.arange(len(rows))
    links = []
    for i in range(len(rows) - 1):
        end = int(np.searchsorted(sizes, sizes[i] * 100 // percent, side="right"))
        if end <= i + 1 or (group[i + 1 : end] == group[i]).all():
            continue
        own = members[begins[i] : begins[i + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[members[begins[i + 1] : begins[end]]], begins[i + 1 : end] - begins[i + 1])
        marked[own] = 0
        near = np.flatnonzero(100 * common >= percent * (sizes[i] + sizes[i + 1 : end] - common)) + i + 1
        for j in near:
            if group[j] != group[i]:
                links.append((rows[i][0], rows[j][0]))
                group[group == group[j]] = group[i]
    return links
