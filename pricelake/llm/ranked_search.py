"""Ranked lexical search by pipelined term partitioning.

The index is dealt by term: each owner has the postings of its terms, in slices of
documents, so that no list grows beyond a slice. All items travel together from owner to
owner and carry a sparse accumulator of document scores; each owner adds the integer
contributions of its terms. Owners of rare terms come first. What an item could still
gain from later owners then tells which documents can no longer reach its best ones, and
those leave the accumulator, which never changes the result.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.staging import staged

# Each owner has the terms found in more than this share of all documents, up to the next owner's.
OWNERS = (0.0, 0.001, 0.01, 0.1)
TERMS_AT_ONCE = 500_000
ANY_TERM = -1
# UTF-8 bytes: A to Z in lower case; digits, letters and all beyond ASCII kept; the rest are spaces.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms_of(text: pa.StringScalar) -> list[bytes]:
    """Terms of one text in order: runs of digits, letters and characters beyond ASCII."""
    return bytes(text.as_buffer()).translate(_TERMS).split() if text.is_valid else []


@dataclass
class Query:
    """One item: what each owner adds for its terms, and the most that later owners can add."""

    weights: list[dict[int, int]] = field(default_factory=lambda: [{} for _ in OWNERS])
    to_come: list[int] = field(default_factory=lambda: [0] * len(OWNERS))


def ranked_documents(documents: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` best documents of each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    A term that ``df`` of ``N`` documents hold weighs ``floor(1000 ln((2N+2)/(2df+1)))``.
    A document adds it times ``10^9 tf div (1000 tf + 20 m)``, where ``m`` is 50 plus 50
    times the document's length over the mean length. Documents without a term count
    nowhere. Equal scores are ranked by ``doc_id``, nulls last; documents that score 0 are
    left out. Null texts have no terms. Each row is a document of its own, while rows that
    share an ``item_id`` (null included) are one item. Other columns are ignored.

    All items are searched in one pass. Only if they have over ``TERMS_AT_ONCE`` terms are
    they dealt into blocks, each of them searched in all documents.
    """
    kind = items.schema["item_id"].dataType

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(item, term) for item, text in zip(batch.column(0), batch.column(1)) for term in set(terms_of(text))]
            yield pa.RecordBatch.from_arrays([pa.array([i.as_py() for i, _ in found], batch.schema.types[0]), pa.array([t for _, t in found], pa.binary())], names=["item_id", "term"])

    asked = staged(items.select("item_id", "text").mapInArrow(split, f"item_id {kind.simpleString()}, term binary").distinct(), "query-terms")
    blocks = -(-asked.count() // TERMS_AT_ONCE)
    ranked = None
    for block in range(max(1, blocks)):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(max(1, blocks))) == block)
        rows = _search(documents, part, most)
        ranked = rows if ranked is None else ranked.unionByName(rows)
    return ranked


def _search(documents: DataFrame, asked: DataFrame, most: int) -> DataFrame:
    spark = documents.sparkSession
    wanted: dict[object, list[bytes]] = {}  # at most about TERMS_AT_ONCE terms
    for item, term in asked.collect():
        wanted.setdefault(item, []).append(bytes(term))
    numbers = {term: number for number, term in enumerate(sorted({term for terms in wanted.values() for term in terms}))}
    postings = staged(_postings(documents, numbers), "postings")

    lengths = F.sum(F.when(F.col("term") == ANY_TERM, F.expr("aggregate(counts, 0L, (a, b) -> a + b)"))).alias("all")
    totals = postings.groupBy("term").agg(F.sum(F.size("places")).alias("df"), F.max(F.array_max("counts")).alias("most"), lengths)
    known = {row["term"]: row for row in totals.collect()}  # one row for each term of this block
    n_docs, n_terms = (known[ANY_TERM]["df"], known[ANY_TERM]["all"]) if ANY_TERM in known else (0, 0)
    owner_of, weight, highest = {}, {}, {}
    for term, row in known.items():
        owner_of[term] = max(k for k, share in enumerate(OWNERS) if row["df"] > share * n_docs)
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["df"] + 1)))
        highest[term] = weight[term] * _part(row["most"], 50)
    queries = [Query() for _ in wanted]
    for query, terms in zip(queries, wanted.values()):
        for term in (numbers[t] for t in terms if numbers[t] in known):
            query.weights[owner_of[term]][term] = weight[term]
            for k in range(owner_of[term]):
                query.to_come[k] += highest[term]

    owners = F.broadcast(spark.createDataFrame([(t, k) for t, k in owner_of.items() if t != ANY_TERM], "term int, owner int"))
    doc_type = documents.schema["doc_id"].dataType.simpleString()
    bundle = f"slice long, item int, places array<int>, scores array<long>, doc_ids array<{doc_type}>"
    carried, least = spark.createDataFrame([], bundle), {}
    for owner in range(len(OWNERS)):
        # With its postings, an owner gets the lengths and ids of each slice's documents.
        owned = postings.join(owners.where(F.col("owner") == owner), "term", "left_semi").unionByName(postings.where(F.col("term") == ANY_TERM))
        visit = _visit(queries, owner, n_docs, n_terms, least, most)
        carried = staged(carried.groupBy("slice").cogroup(owned.groupBy("slice")).applyInArrow(visit, bundle), "accumulators")
        if owner < len(OWNERS) - 1:
            best = carried.select("item", F.explode(F.slice(F.sort_array("scores", asc=False), 1, most)).alias("score"))
            place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score")))
            least = dict(best.withColumn("place", place).where(F.col("place") == most).select("item", "score").collect())  # a row for each item

    ids = spark.createDataFrame(list(enumerate(wanted)), f"item int, item_id {asked.schema['item_id'].dataType.simpleString()}")
    best = carried.select("item", F.explode(F.arrays_zip("scores", "doc_ids")).alias("hit")).select("item", F.col("hit.scores").alias("score"), F.col("hit.doc_ids").alias("doc_id"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return best.withColumn("rank", rank).where(F.col("rank") <= most).join(ids, "item").select("item_id", "rank", "doc_id", "score")


def _part(counts, length_factor):
    """A document's share of a term's weight, in millionths; both arguments are integers or arrays of them."""
    return 1_000_000_000 * counts // (1000 * counts + 20 * length_factor)


def _postings(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Places and counts of each wanted term in each slice of documents.

    A slice holds the documents that one task read together, in order of ``doc_id``. The
    term ``ANY_TERM`` lists all documents that have terms, with their lengths and ids.
    """

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(batches):
            ids, texts = batch.columns
            order = pc.sort_indices(ids, null_placement="at_end")
            terms, places, counts, used = array("i"), array("i"), array("i"), []
            for at in order.to_pylist():
                if not (found := terms_of(texts[at])):
                    continue
                held = Counter(map(numbers.get, found))
                held.pop(None, None)
                terms.extend([ANY_TERM, *held])
                counts.extend([len(found), *held.values()])
                places.extend([len(used)] * (len(held) + 1))
                used.append(at)
            if not used:
                continue
            terms, places, counts = (np.frombuffer(x, dtype=np.int32) for x in (terms, places, counts))
            by_term = np.argsort(terms, kind="stable")
            names, begins = np.unique(terms[by_term], return_index=True)
            offsets = pa.array(np.append(begins, len(terms)), pa.int32())
            doc_ids = pa.ListArray.from_arrays(pa.array([0, *[len(used)] * len(names)], pa.int32()), ids.take(pa.array(used)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(names), task + number)), pa.array(names), *[pa.ListArray.from_arrays(offsets, pa.array(x[by_term])) for x in (places, counts)], doc_ids],
                names=["slice", "term", "places", "counts", "doc_ids"],
            )

    doc_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(index, f"slice long, term int, places array<int>, counts array<int>, doc_ids array<{doc_type}>")


def _visit(queries: list[Query], owner: int, n_docs: int, n_terms: int, least: dict[int, int], most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What an owner does with the accumulators of one slice.

    ``least`` has the score that an item's documents must be able to reach, where known.
    """
    last = owner == len(OWNERS) - 1

    def visit(carried: pa.Table, owned: pa.Table) -> pa.Table:
        owned, carried = owned.combine_chunks(), carried.combine_chunks()
        lists = {term: (owned["places"][i].values.to_numpy(), owned["counts"][i].values.to_numpy().astype(np.int64)) for i, term in enumerate(owned["term"].to_pylist())}
        row = owned["term"].to_pylist().index(ANY_TERM)
        slice_id, doc_ids = owned["slice"][row].as_py(), owned["doc_ids"][row].values
        factor = 50 + 50 * lists.pop(ANY_TERM)[1] * n_docs // n_terms
        parts = {term: (places, _part(counts, factor[places])) for term, (places, counts) in lists.items()}
        before = {item: i for i, item in enumerate(carried["item"].to_pylist())}
        items, kept, scores = [], [], []
        for item, query in enumerate(queries):
            here = [(w, *parts[term]) for term, w in query.weights[owner].items() if term in parts]
            if not here and item not in before:
                continue
            total = np.zeros(len(factor), dtype=np.int64)
            if item in before:
                total[carried["places"][before[item]].values.to_numpy()] = carried["scores"][before[item]].values.to_numpy()
            for w, places, part in here:
                total[places] += w * part
            places = np.flatnonzero(total)
            # The best of this slice alone already tell what a document must reach.
            reached = np.partition(total, -most)[-most] if len(total) >= most else 0
            places = places[total[places] + query.to_come[owner] >= max(reached, least.get(item, 0))]
            if last:
                places = places[np.argsort(-total[places], kind="stable")][:most]  # places are in order of doc_id
            if len(places):
                items.append(item)
                kept.append(places)
                scores.append(total[places])
        offsets = pa.array(np.cumsum([0, *map(len, kept)]), pa.int32())
        places = pa.array(np.concatenate([*kept, np.empty(0, np.int64)]).astype(np.int32))
        ids = pa.ListArray.from_arrays(offsets, doc_ids.take(places)) if last else pa.nulls(len(items), pa.list_(doc_ids.type))
        return pa.table(
            {
                "slice": pa.array([slice_id] * len(items), pa.int64()), "item": pa.array(items, pa.int32()), "places": pa.ListArray.from_arrays(offsets, places),
                "scores": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*scores, np.empty(0, np.int64)]).astype(np.int64))), "doc_ids": ids,
            }
        )

    return visit
