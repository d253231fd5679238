"""Sorting short suffixes within groups by merging, with comparisons that search for the common extension.

Hashes of all prefixes tell by binary search how far two suffixes agree, so a comparison takes a logarithmic
number of steps.  The bytes themselves are compared at the end; where a hash misled, they decide.
"""

from __future__ import annotations

import numpy as np

from starhouse.llm.text_arrays import byte_values, powers


class Suffixes:
    """Rows of bytes of equal width with hashes of every prefix."""

    def __init__(self, rows: np.ndarray):
        self.rows, self.width = rows, rows.shape[1]
        self._prefix = np.zeros((len(rows), self.width + 1), dtype=np.uint64)
        np.cumsum(byte_values(3)[rows] * powers(self.width), axis=1, out=self._prefix[:, 1:])

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Length of the common prefix of each pair of rows."""
        low, high = np.zeros(len(one), dtype=np.int64), np.full(len(one), self.width)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self._prefix[one, middle] == self._prefix[other, middle]
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        differ = self.rows[one] != self.rows[other]
        verified = np.where(differ.any(axis=1), differ.argmax(axis=1), self.width)
        return np.minimum(low, verified)

    def before(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether each first row sorts before the second."""
        at = self.common(one, other)
        inner = np.minimum(at, self.width - 1)
        return (at < self.width) & (self.rows[one, inner] < self.rows[other, inner])

    def sort(self, group: np.ndarray) -> np.ndarray:
        """Row numbers sorted within each group (ascending group numbers); equal rows keep their order."""
        first = np.searchsorted(group, group)
        size = np.searchsorted(group, group, "right") - first
        order = np.arange(len(group))
        width = 1
        while len(size) and width < size.max():
            going = np.flatnonzero(size > width)
            offset = going - first[going]
            run = offset // width
            pair = first[going] + run // 2 * 2 * width
            end = first[going] + size[going]
            # Rank in the neighbouring run by binary search; a left row goes before equal rows on the right.
            start = np.minimum(np.where(run % 2 == 0, pair + width, pair), end)
            low, high = start.copy(), np.minimum(start + width, end)
            left = run % 2 == 0
            while (open_ := low < high).any():
                at = np.flatnonzero(open_)
                middle = (low[at] + high[at]) // 2
                mine, theirs = order[going[at]], order[middle]
                passes = np.where(left[at], self.before(theirs, mine), ~self.before(mine, theirs))
                low[at], high[at] = np.where(passes, middle + 1, low[at]), np.where(passes, high[at], middle)
            merged = order.copy()
            merged[pair + offset % width + low - start] = order[going]
            order, width = merged, 2 * width
        return order
