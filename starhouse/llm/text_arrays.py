"""Texts of an Arrow batch as flat numpy arrays: bytes, words and hashes of any run of either.

Operators that compare runs of words or bytes look at every position of every text.
Doing that per row in Python is slow, so a batch's texts are laid end to end once and
all positions are handled by array operations.  Batches are cut into slices of a few
megabytes first, so memory does not depend on how many long texts meet in one batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[ord("A"):ord("Z") + 1] += 32

# Lower case, and every ASCII byte that is neither letter nor digit turned into a space.
_TO_PLAIN = TO_LOWER.copy()
_TO_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, so that every output bit depends on every input bit."""
    z = values.astype(np.uint64, copy=True)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


def byte_values(seed: int) -> np.ndarray:
    """A random 64-bit value for each byte."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95) + np.uint64(seed))


@lru_cache(maxsize=4)
def _powers(size: int, inverse: bool) -> np.ndarray:
    base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
    steps = np.full(size, base & _MASK, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def powers(size: int, inverse: bool = False) -> np.ndarray:
    """Powers 0 to ``size - 1`` of the hash base, or of its inverse, modulo 2**64."""
    return _powers(1 << max(16, int(size).bit_length()), inverse)[:size]


class RunHashes:
    """Prefix sums of a polynomial hash, from which the hash of any run ``[start, end)`` follows in one step."""

    def __init__(self, values: np.ndarray):
        self._prefix = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers(len(values)), out=self._prefix[1:], dtype=np.uint64)
        self._unshift = powers(len(values) + 1, inverse=True)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._prefix[end] - self._prefix[start]) * self._unshift[start])

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all windows of ``size`` values, by start."""
        if len(self._prefix) <= size:
            return np.zeros(0, dtype=np.uint64)
        return mix((self._prefix[size:] - self._prefix[:-size]) * self._unshift[: len(self._prefix) - size])


def utf8_arrays(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts laid end to end, and the offset of each text (one more than texts).  Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if data_buffer is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one slice hold about ``max_bytes``; a longer text stands alone."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes.astype(np.int64)) // max_bytes
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [batch.num_rows]])
        for start, end in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(int(start), int(end - start))
    # Python workers live on for other tasks, which should not start with the memory that Arrow keeps in reserve.
    pa.default_memory_pool().release_unused()


class Words:
    """The words of a batch of texts: maximal runs of bytes that are not white space.

    ``start`` and ``end`` are byte positions in ``data``; ``text`` numbers the text a word
    belongs to; ``first`` holds, per text, the number of its first word (one more than texts).
    ``lower`` turns A-Z into a-z; ``plain`` also takes ASCII punctuation for white space.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, plain: bool = False):
        data, offsets = utf8_arrays(texts)
        data = _TO_PLAIN[data] if plain else TO_LOWER[data] if lower else data
        self.data = data
        self.offsets = offsets
        solid = ~IS_SPACE[data]
        begins, finishes = solid.copy(), solid.copy()
        if len(data):
            cut = offsets[(offsets > 0) & (offsets < len(data))]
            joined = solid[1:] & solid[:-1]
            joined[cut - 1] = False
            begins[1:] &= ~joined
            finishes[:-1] &= ~joined
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(finishes) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word."""
        return RunHashes(byte_values(seed)[self.data]).of(self.start, self.end)

    def inside(self, size: int) -> np.ndarray:
        """For each window of ``size`` words, whether it lies within one text."""
        if len(self.text) < size:
            return np.zeros(0, dtype=bool)
        return self.text[: len(self.text) - size + 1] == self.text[size - 1:]
