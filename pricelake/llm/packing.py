"""Packing token sequences by hierarchical best fit.

Documents are encoded where they lie. Only the lengths and checksums of their pieces are
then dealt evenly over the tasks, so that each has long and short ones to combine, however
the texts were stored. Every task packs its pieces by best fit. Nearly full bins are final.
Underfull ones become the items of the next round, in which the leftovers of several tasks
meet, and so on up a tree.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelake.llm.bpe_counts import byte_symbols
from pricelake.llm.staging import staged

CAPACITY = 2048
END_OF_DOCUMENT = 0
NEARLY_FULL = 0.995
BLOCK_PIECES = 200_000
TASK_PIECES = 20_000
MOST_TASKS = 20_000
MERGED_TASKS = 16
REMEMBERED_WORDS = 1_000_000

PIECE = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
PIECE_SQL = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
BIN = pa.schema([("filled", pa.int32()), ("final", pa.bool_()), ("task", pa.int32()), ("pieces", pa.list_(PIECE))])
BIN_SQL = "filled int, final boolean, task int, pieces array<struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


class WordEncoder(dict):
    """Token ids, as bytes, of every string between two spaces that a worker has met.

    The vocabulary lower-cases text and drops white space between words, so such a string
    is encoded by itself, and words are encoded apart from the punctuation after them.
    """

    def __init__(self, path: str) -> None:
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        self.symbols = byte_symbols()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self[""] = b""
        word = piece.rstrip(".,")
        if word != piece and word.lower().isalpha():
            found = self[word] + self[piece[len(word):]]
        elif word.isalpha() and word.islower() and is_latin(word):
            # Nothing is left to normalise or to split: the merges alone remain.
            symbols = "".join([self.symbols[byte] for byte in word.encode("utf-8")])
            found = b"".join([token.id.to_bytes(4, "little") for token in self.tokenizer.model.tokenize(symbols)])
        else:
            found = b"".join([i.to_bytes(4, "little") for i in self.tokenizer.encode(piece, add_special_tokens=False).ids])
        self[piece] = found
        return found

    def encode(self, text: str) -> bytes:
        # Latin-1 has one lower case for each letter; other texts are left to the tokenizer,
        # and so are those in which lower case would make a special token out of plain text.
        lower = text.lower()
        if not is_latin(text) or any(token in lower for token in self.special):
            lower = text
        words = lower.replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, words))


def is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@lru_cache(maxsize=2)
def _encoder(name: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to Spark's tasks
    return WordEncoder(SparkFiles.get(name))


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Positions of ``sizes``, dealt into bins of at most ``capacity``.

    Largest first, each into the fullest bin that still has room; sizes are whole
    numbers, so bins are kept by their free room.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set when a bin has r free
    bins: list[list[int]] = []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[i]
        if fitting := open_rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                open_rooms &= ~(1 << room)
        else:
            k, room = len(bins), capacity
            bins.append([])
        bins[k].append(i)
        by_room[room - size].append(k)
        if room > size:
            open_rooms |= 1 << (room - size)
    return bins


def _bins(items: list[tuple[int, list]], task: int, capacity: int, last: bool, spare: int) -> pa.RecordBatch:
    """Pack ``items`` (tokens, pieces) and mark the bins that need not travel on.

    After best fit at most one bin is half full or less. Only such small bins of other
    tasks can still fill the others' gaps, so besides it the ``spare`` emptiest suffice.
    """
    packed = [[sum(items[i][0] for i in bin), [p for i in bin for p in items[i][1]]] for bin in best_fit([size for size, _ in items], capacity)]
    packed.sort(key=lambda bin: bin[0])
    open_bins = 0 if last else spare
    final = [i >= open_bins or filled >= NEARLY_FULL * capacity for i, (filled, _) in enumerate(packed)]
    return pa.RecordBatch.from_arrays(
        [pa.array([b[0] for b in packed], pa.int32()), pa.array(final, pa.bool_()), pa.array([task] * len(packed), pa.int32()), pa.array([b[1] for b in packed], pa.list_(PIECE))],
        schema=BIN,
    )


def _encoded_pieces(name: str, capacity: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [()] * len(PIECE)
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, PIECE)], schema=pa.schema(list(PIECE)))

    return run


def _packed_pieces(capacity: int, spare: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, items = TaskContext.get().partitionId(), []
        for batch in batches:
            items += [(row["length"], [row]) for row in batch.to_pylist()]
            if len(items) >= BLOCK_PIECES:
                yield _bins(items, task, capacity, False, spare)
                items = []
        if items:
            yield _bins(items, task, capacity, False, spare)

    return run


def _packed_bins(capacity: int, last: bool, spare: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        items = [item for batch in batches for item in zip(batch.column("filled").to_pylist(), batch.column("pieces").to_pylist())]
        if items:
            yield _bins(items, task, capacity, last, spare)

    return run


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY, spare: int = 256) -> DataFrame:
    """Deal all documents' tokens into as few sequences of ``capacity`` tokens as it can.

    A document is its token ids and a final 0. Only longer documents are cut, into
    pieces of ``capacity`` tokens and a shorter last one. Returns a row for each piece:
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` (gapless within the sequence). A null text counts as empty and takes one
    token; repeated rows are each packed; a null ``doc_id`` is kept. Each task hands at
    most ``spare`` bins of a block to the next round, in which ``MERGED_TASKS`` tasks meet.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(vocabulary)
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    pieces = staged(texts.mapInArrow(_encoded_pieces(os.path.basename(vocabulary), capacity), PIECE_SQL), "pieces")
    # Dealt by their place in the stored table, so that equal rows are spread as well.
    dealt = pieces.withColumn("deal", F.xxhash64(F.monotonically_increasing_id())).repartition(min(MOST_TASKS, pieces.count() // TASK_PIECES + 1), "deal")
    rounds = [staged(dealt.drop("deal").mapInArrow(_packed_pieces(capacity, spare), BIN_SQL), "packed-bins")]
    while True:
        underfull = rounds[-1].where("not final")
        tasks = (underfull.agg(F.max("task")).first()[0] or 0) // MERGED_TASKS + 1
        merged = underfull.repartitionById(tasks, F.floor(F.col("task") / MERGED_TASKS).cast("int"))
        rounds.append(staged(merged.mapInArrow(_packed_bins(capacity, tasks == 1, spare), BIN_SQL), "packed-bins"))
        if tasks == 1:
            break
    numbered = [
        bins.where("final").select((F.monotonically_increasing_id() * 64 + level).alias("sequence_id"), "pieces")
        for level, bins in enumerate(rounds)
    ]
    # Places follow from the lengths before a piece in its bin.
    placed = F.aggregate(
        "pieces",
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<bigint>").alias("offsets")),
        lambda done, p: F.struct((done["at"] + p["length"]).alias("at"), F.array_append(done["offsets"], done["at"]).alias("offsets")),
    )["offsets"]
    rows = reduce(DataFrame.unionByName, numbered).select("sequence_id", F.explode(F.arrays_zip("pieces", placed.alias("offset"))).alias("one"))
    return rows.select("one.pieces.*", "sequence_id", "one.offset")
