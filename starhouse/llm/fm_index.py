"""A bidirectional full-text index over a vocabulary, and a search for words at one edit from a given word.

The vocabulary is one text with a delimiter around every word.  Suffixes that start with the same pattern are neighbours in
suffix order, so a pattern is an interval of suffix ranks.  With the ranks of the text and of its reverse kept in step,
an interval can be extended by a symbol on either side, for a whole array of patterns at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEFT, RIGHT = 0, 1
# Symbols compared at once when suffixes are sorted, seven bits each.
PACKED_SYMBOLS = 9
QUERIES_AT_ONCE = 2048


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in ascending order; symbols are below 127 and the last one is the only smallest end."""
    size = len(text)
    padded = np.concatenate([text.astype(np.int64) + 1, np.zeros(PACKED_SYMBOLS, np.int64)])
    keys = np.zeros(size, dtype=np.int64)
    for offset in range(PACKED_SYMBOLS):
        keys = keys << 7 | padded[offset: offset + size]
    compared = PACKED_SYMBOLS
    while True:
        order = np.argsort(keys, kind="stable")
        ranks = np.empty(size, dtype=np.int64)
        ranks[order] = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
        if ranks[order[-1]] == size - 1:
            return order
        behind = np.zeros(size, dtype=np.int64)
        behind[:-compared] = ranks[compared:] + 1
        keys = ranks * (size + 1) + behind
        compared *= 2


@dataclass
class Patterns:
    """Patterns as intervals of suffix ranks: first rank in the text (LEFT) and in its reverse (RIGHT), and size."""

    first: tuple[np.ndarray, np.ndarray]
    size: np.ndarray

    def pick(self, rows: np.ndarray) -> Patterns:
        return Patterns((self.first[LEFT][rows], self.first[RIGHT][rows]), self.size[rows])


class BidirectionalIndex:
    """Index of ascending distinct words over the code points 1 to 255.

    Symbols are numbers: 0 for the delimiter, ``symbols`` for all code points that no word has.
    """

    def __init__(self, words: list[bytes]):
        text = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8)
        present = np.unique(text)
        self.symbols = len(present)
        self._symbol_of = np.full(256, self.symbols, dtype=np.int64)
        self._symbol_of[present] = np.arange(self.symbols)
        text = self._symbol_of[text]
        # Per side and symbol, how many smaller symbols stand before the suffixes of lower rank.
        self._smaller = []
        for side in (LEFT, RIGHT):
            turned = text if side == LEFT else text[::-1]
            before = turned[suffix_order(turned) - 1]
            smaller = np.zeros((self.symbols + 2, len(text) + 1), dtype=np.int32)
            for symbol in range(self.symbols):
                np.cumsum(before <= symbol, out=smaller[symbol + 1, 1:])
            smaller[-1] = smaller[-2]
            self._smaller.append(smaller)
        self._length = len(text)

    def encode(self, word: np.ndarray) -> np.ndarray:
        """Symbols of code points."""
        return self._symbol_of[word]

    def everything(self, count: int) -> Patterns:
        """Empty patterns, which match everywhere."""
        return Patterns((np.zeros(count, np.int64), np.zeros(count, np.int64)), np.full(count, self._length))

    def extend(self, patterns: Patterns, side: int, symbols: np.ndarray | int) -> Patterns:
        """Put one symbol before (LEFT) or after (RIGHT) each pattern; patterns that match nowhere get size 0."""
        smaller = self._smaller[side]
        low, high = patterns.first[side], patterns.first[side] + patterns.size
        below_low, below_high = smaller[symbols, low], smaller[symbols, high]
        start = smaller[symbols, self._length] + (smaller[np.add(symbols, 1), low] - below_low)
        size = smaller[np.add(symbols, 1), high] - below_high - (smaller[np.add(symbols, 1), low] - below_low)
        other = patterns.first[1 - side] + (below_high - below_low)
        first = (start, other) if side == LEFT else (other, start)
        return Patterns((first[0].astype(np.int64), first[1].astype(np.int64)), size.astype(np.int64))


class NearWords:
    """Finds the words at exactly one edit (an inserted, deleted or replaced code point) from each of some queries.

    One edit leaves either half of a word whole.  Each search matches one half with its delimiter and then
    extends across the other half, allowing the edit at every place.
    """

    def __init__(self, words: list[bytes], queries: list[bytes]):
        self._index = BidirectionalIndex(words)
        self._words = len(words)
        self._codes = np.append(self._index.encode(np.frombuffer(b"".join(queries), np.uint8)), 0)
        ends = np.cumsum([len(query) for query in queries], dtype=np.int64)
        self._start, self._end = np.append(0, ends)[:-1], ends
        self._half = (self._start + self._end) // 2

    def _match(self, queries: np.ndarray, side: int) -> Patterns:
        """Exact matches of the first halves extended to the left, or of the second halves to the right, and the delimiter."""
        index, patterns = self._index, self._index.everything(len(queries))
        half, stop = self._half[queries], (self._start if side == LEFT else self._end)[queries]
        sizes = np.abs(stop - half)
        for step in range(int(sizes.max(initial=0))):
            going = np.flatnonzero(step < sizes)
            places = half[going] - 1 - step if side == LEFT else half[going] + step
            longer = index.extend(patterns.pick(going), side, self._codes[places])
            for whole, part in ((patterns.first[0], longer.first[0]), (patterns.first[1], longer.first[1]), (patterns.size, longer.size)):
                whole[going] = part
        return index.extend(patterns, side, 0)

    def _finish(self, queries: np.ndarray, used: np.ndarray, patterns: Patterns, side: int) -> tuple[np.ndarray, np.ndarray]:
        """Extend patterns by the rest of their words and a delimiter; returns the queries and the words they match."""
        found_queries, found_words = [], []
        while len(queries):
            half = self._half[queries]
            left = (self._end[queries] - half if side == RIGHT else half - self._start[queries]) - used
            places = half + used if side == RIGHT else half - 1 - used
            symbols = np.where(left > 0, self._codes[places], 0)
            patterns = self._index.extend(patterns, side, symbols)
            ended = (left == 0) & (patterns.size > 0)
            found_queries.append(queries[ended])
            # The first rank with a delimiter in front is the end of the text; words follow in order.
            found_words.append(patterns.first[LEFT][ended] - 1)
            going = np.flatnonzero((left > 0) & (patterns.size > 0))
            queries, used, patterns = queries[going], used[going] + 1, patterns.pick(going)
        return np.concatenate([*found_queries, np.zeros(0, np.int64)]), np.concatenate([*found_words, np.zeros(0, np.int64)])

    def _search(self, queries: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
        """Words with one half of a query and one edit in the other, which lies to the given side."""
        index = self._index
        patterns = self._match(queries, 1 - side)
        edited: list[tuple[np.ndarray, np.ndarray, Patterns]] = []
        used = 0
        while len(queries):
            half = self._half[queries]
            left = (self._end[queries] - half if side == RIGHT else half - self._start[queries]) - used
            places = half + used if side == RIGHT else half - 1 - used
            following = np.where(left > 0, self._codes[places], 0)
            deleted = np.flatnonzero(left > 0)
            edited.append((queries[deleted], np.full(len(deleted), used + 1), patterns.pick(deleted)))
            for symbol in range(1, index.symbols):
                longer = index.extend(patterns, side, symbol)
                inserted = np.flatnonzero(longer.size > 0)
                replaced = np.flatnonzero((longer.size > 0) & (left > 0) & (following != symbol))
                for rows, count in ((inserted, used), (replaced, used + 1)):
                    edited.append((queries[rows], np.full(len(rows), count), longer.pick(rows)))
            going = np.flatnonzero(left > 0)
            patterns = index.extend(patterns.pick(going), side, following[going])
            queries, used = queries[going], used + 1
        joined = Patterns((np.concatenate([e[2].first[0] for e in edited]), np.concatenate([e[2].first[1] for e in edited])),
                          np.concatenate([e[2].size for e in edited]))
        return self._finish(np.concatenate([e[0] for e in edited]), np.concatenate([e[1] for e in edited]), joined, side)

    def pairs(self, whole_half: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of a query and a near word, both by number and in the order of queries.

        With ``whole_half`` LEFT, near words have the query's first half; with RIGHT, its second half but not its first.
        """
        found = []
        for start in range(0, len(self._half), QUERIES_AT_ONCE):
            part = np.arange(start, min(start + QUERIES_AT_ONCE, len(self._half)))
            asked, words = self._search(part, 1 - whole_half)
            if whole_half == RIGHT:
                # Words with the same first half are an interval of words.
                same = self._match(part, LEFT)
                row = asked - start
                first = same.first[LEFT][row] - 1
                other = (words < first) | (words >= first + same.size[row])
                asked, words = asked[other], words[other]
            found.append(np.unique(asked * self._words + words))
        both = np.concatenate([*found, np.zeros(0, np.int64)])
        return both // max(1, self._words), both % max(1, self._words)
