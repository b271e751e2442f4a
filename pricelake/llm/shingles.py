"""Hashing whole batches of texts into word shingles with numpy.

A word is what stands between white space (space, tab to carriage return), with A to Z
in lower case. All words of a batch are hashed at once from running sums over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, ``2^bits`` of each."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(1 << bits, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def _word_hashes(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in ``data``, and the number of words before each text's begin."""
    blank = _SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[begins] = True
    before, after = np.empty_like(blank), np.empty_like(blank)
    before[0], before[1:] = True, blank[:-1]
    after[-1], after[:-1] = True, blank[1:]
    first = np.flatnonzero(~blank & (before | edge[:-1]))
    last = np.flatnonzero(~blank & (after | edge[1:])) + 1
    up, down = _powers(max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[_LOWER[data]] * up[: len(data)], out=sums[1:])
    return mix((sums[last] - sums[first]) * down[first]), np.searchsorted(first, begins)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer than ``words`` words is one shingle as a whole; a null text and
    one without words have none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        # As many whole texts as fit a block, one at least.
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, side="right")) - 1)
        block = data[offsets[at] : offsets[to]]
        if len(block):
            hashes, begins = _word_hashes(block, offsets[at : to + 1] - offsets[at])
            runs = sum((hashes[k : len(hashes) - words + 1 + k] * np.uint64(2 * k + 3) ** np.uint64(9) for k in range(words)), np.uint64(0)) if len(hashes) >= words else hashes[:0]
            runs = mix(runs)
        else:
            hashes, runs, begins = np.empty(0, np.uint64), np.empty(0, np.uint64), np.zeros(to - at + 1, np.int64)
        for begin, end in zip(begins[:-1], begins[1:]):
            if end - begin >= words:
                yield np.unique(runs[begin : end - words + 1])
            elif end > begin:
                weights = np.arange(3, 2 * (end - begin) + 3, 2, dtype=np.uint64)
                yield mix(np.array([(hashes[begin:end] * weights).sum(dtype=np.uint64) + np.uint64(end - begin)], dtype=np.uint64))
            else:
                yield runs[:0]
        at = to
