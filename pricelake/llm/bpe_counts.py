"""Counting byte-pair tokens without making them.

A word starts as a linked list of single-byte symbols. A heap holds its adjacent pairs
by merge rank; the lowest is merged again and again, so the number of tokens is the
number of symbols minus the number of merges. No token identifiers are produced. Words
repeat, so every Python worker remembers the counts of words it has met.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the vocabulary's library cuts text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACED_OUT = regex.compile(r"\s | \s")
REMEMBERED_WORDS = 1_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the code
    points from 256 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(byte) if byte in shown else chr(next(hidden)) for byte in range(0x100)]


class TokenCounter:
    """Token counts of texts under a byte-level BPE vocabulary file (``tokenizer.json`` form)."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        number = {symbol: i for i, symbol in enumerate(byte_symbols())}
        self.ranks: dict[int, int] = {}  # of a pair of symbols, as one number
        self.joined: list[int] = []  # the symbol that the merge of each rank makes
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.joined.append(number.setdefault(left + right, len(number)))
            self.ranks[number[left] << 32 | number[right]] = rank
        special = [regex.escape(t["content"]) for t in spec.get("added_tokens", [])]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True))) if special else None
        self.known_words: dict[str, int] = {}
        self.known_pieces: dict[str, int] = {}

    def merged(self, word: str) -> int:
        """Symbols minus merges of one word."""
        parts = list(word.encode("utf-8"))
        count = end = len(parts)
        rank_of, joined, push, pop = self.ranks.get, self.joined, heapq.heappush, heapq.heappop
        # A heap entry is the pair's rank and then its place, so ties go to the leftmost.
        heap = [rank << 32 | i for i in range(end - 1) if (rank := rank_of(parts[i] << 32 | parts[i + 1])) is not None]
        if not heap:
            return count
        heapq.heapify(heap)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while heap:
            entry = pop(heap)
            i = entry & 0xFFFFFFFF
            j = after[i]
            if j >= end or rank_of(parts[i] << 32 | parts[j]) != entry >> 32:
                continue  # one of the two has been merged meanwhile
            parts[i], parts[j] = joined[entry >> 32], -1
            count -= 1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (rank := rank_of(parts[i] << 32 | parts[k])) is not None:
                    push(heap, rank << 32 | i)
            if (h := before[i]) >= 0 and (rank := rank_of(parts[h] << 32 | parts[i])) is not None:
                push(heap, rank << 32 | h)
        return count

    def _word(self, word: str) -> int:
        if (count := self.known_words.get(word)) is None:
            if len(self.known_words) >= REMEMBERED_WORDS:
                self.known_words.clear()
            self.known_words[word] = count = self.merged(word)
        return count

    def _piece(self, piece: str) -> int:
        if (count := self.known_pieces.get(piece)) is None:
            if len(self.known_pieces) >= REMEMBERED_WORDS:
                self.known_pieces.clear()
            self.known_pieces[piece] = count = sum(map(self._word, WORDS.findall(piece)))
        return count

    def _plain(self, text: str) -> int:
        if SPACED_OUT.search(text):
            return sum(map(self._word, WORDS.findall(text)))
        # Single spaces always begin a word, so the text may be cut at them first.
        first, *rest = text.split(" ")
        return (self._piece(first) if first else 0) + sum(self._piece(" " + piece) for piece in rest)

    def count(self, text: str) -> int:
        """Tokens of ``text``; each special token written out in it counts as one."""
        if self.special is None or not self.special.search(text):
            return self._plain(text)
        return sum(map(self._plain, self.special.split(text))) + len(self.special.findall(text))


@lru_cache(maxsize=2)
def _counter(name: str) -> TokenCounter:
    return TokenCounter(SparkFiles.get(name))


def token_counts(documents: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """UTF-8 length and token count of every whole text.

    ``vocabulary`` is the path of a byte-level BPE file on the driver; Spark ships it to
    the executors. Returns for every row ``doc_id``, ``n_bytes``, ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens). A null text counts as empty and has no
    tokens; repeated rows are each counted. Other columns are ignored.
    """
    documents.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(name)
        for batch in batches:
            tokens = [counter.count(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    texts = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
