"""A minimal perfect hash: distinct 64-bit keys numbered from 0 without storing them.

Keys are thrown into a bit array twice their number.  A key alone on its bit keeps it; the others go on to
a smaller array.  A key's number is the count of set bits before its own, so about four bits a key are kept.
"""

from __future__ import annotations

import numpy as np

from starhouse.llm.text_arrays import mix

ROOM = 2
_LEVEL_SEED = 0xA0761D6478BD642F


def _bits(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each key falls in a level of ``size`` bits."""
    drawn = mix(keys ^ np.uint64(_LEVEL_SEED * (level + 1) & (1 << 64) - 1))
    return ((drawn >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)


class PerfectHash:
    """Numbers the keys it was built from; any other key gets a number of theirs or -1."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        counts = [np.bitwise_count(words).astype(np.int64) for words in levels]
        self._before, total = [], 0
        for count in counts:
            ends = np.cumsum(count)
            self._before.append(total + ends - count)
            total += int(ends[-1]) if len(ends) else 0
        self.size = total

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` must be distinct and fewer than 2**31."""
        levels: list[np.ndarray] = []
        while len(keys):
            words = -(-len(keys) * ROOM // 64)
            places = _bits(keys, len(levels), words * 64)
            alone = np.bincount(places, minlength=words * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[places]]
        return cls(levels)

    @classmethod
    def from_bytes(cls, levels: list[bytes]) -> PerfectHash:
        return cls([np.frombuffer(level, "<u8") for level in levels])

    def to_bytes(self) -> list[bytes]:
        return [level.tobytes() for level in self.levels]

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key."""
        numbers = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (words, before) in enumerate(zip(self.levels, self._before)):
            places = _bits(keys[left], level, len(words) * 64)
            word, bit = words[places >> 6], (places & 63).astype(np.uint64)
            found = (word >> bit & np.uint64(1)).astype(bool)
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            numbers[left[found]] = (before[places >> 6] + lower)[found]
            left = left[~found]
        return numbers
