"""Removing word sequences that an earlier document holds, found by level-wise doubling.

Only text that repeats at one length can repeat at twice that length.  Windows of about half the
length asked for are looked up first; a window of the full length is looked up only if the half-length
window that stands for it (the one with the smallest hash inside it) occurs in another part of the corpus.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starhouse.llm.slices import (SENT, SENT_SCHEMA, SlicedCorpus, each_slice, found_earlier, found_elsewhere, range_starts,
                                  receive, send)
from starhouse.llm.text_arrays import SLICE_BYTES, RunHashes, Words, mix
from starhouse.sources.workspace import stage

RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())])


def smallest_within(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbouring values, by start."""
    if len(values) < size:
        return values[:0]
    width, least = 1, values
    while 2 * width <= size:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[: len(values) - size + 1], least[size - width: len(values) - width + 1])


class _Level:
    """Hashes of one slice: all full windows that lie in one text, and what stands for each at half the length."""

    def __init__(self, documents: pa.RecordBatch, size: int):
        half = (size + 1) // 2
        self.words = Words(documents.column("text"))
        runs = RunHashes(self.words.hashes())
        self.starts = np.flatnonzero(self.words.inside(size))
        self.windows = runs.windows(size)[self.starts]
        # Smallest hashes crowd near zero; mixed again, they spread evenly over the ranges.
        self.halves = mix(smallest_within(runs.windows(half), size - half + 1)[self.starts])

    def candidates(self, corpus_ranges, answers: list[bytes] | None) -> np.ndarray:
        """Full windows whose half-length window another slice has too."""
        halves = np.unique(self.halves)
        found = receive(answers, corpus_ranges(halves))
        return np.unique(self.windows[found[np.searchsorted(halves, self.halves)]]) if len(halves) else self.windows


def _remove(level: _Level, size: int, earlier: np.ndarray, documents: pa.RecordBatch) -> list[tuple]:
    """Drop covered words; ``earlier`` are the ascending hashes of windows that earlier slices hold."""
    words = level.words
    order = np.argsort(level.windows, kind="stable")
    ordered, texts = level.windows[order], words.text[level.starts][order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    first_text = texts[new][np.cumsum(new) - 1]
    repeated = texts > first_text
    if len(earlier):
        place = np.minimum(np.searchsorted(earlier, ordered), len(earlier) - 1)
        repeated |= earlier[place] == ordered
    begins = level.starts[order][repeated]
    change = np.zeros(len(words.text) + 1, dtype=np.int64)
    np.add.at(change, begins, 1)
    np.add.at(change, begins + size, -1)
    kept = np.cumsum(change[:-1]) == 0
    # Kept words stay with one space after each.
    data = np.append(words.data, np.uint8(32))
    data[words.end] = np.where(np.isin(words.end, words.offsets[1:]), data[words.end], 32)
    change = np.zeros(len(data) + 1, dtype=np.int64)
    change[words.start[kept]] += 1
    np.add.at(change, words.end[kept], -1)
    inside = np.cumsum(change[:-1]) > 0
    rows = []
    for number, doc_id in enumerate(documents.column("doc_id").to_pylist()):
        low, high = words.first[number], words.first[number + 1]
        left, right = words.offsets[number], words.offsets[number + 1]
        mask = inside[left:right].copy()
        after = words.end[low:high][kept[low:high]] - left
        mask[after[after < right - left]] = True
        text = data[left:right][mask].tobytes()
        rows.append((doc_id, int(high - low), int((~kept[low:high]).sum()),
                     hashlib.sha256(text[:-1] if text.endswith(b" ") else text).hexdigest()))
    return rows


def remove_repeated_words(documents: DataFrame, work_dir: str, size: int = 13, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Remove every word covered by ``size`` consecutive words that also start in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` (of the kept words joined by one space).
    Windows are judged on the input.  Null and empty texts have no words; other columns are ignored.
    """
    corpus = SlicedCorpus(documents, work_dir, slice_bytes)
    ranges = partial(range_starts, corpus.range_bits)

    def ask_halves(slice_id, batch):
        halves = np.unique(_Level(batch, size).halves)
        return send(slice_id, halves, ranges(halves))

    def ask_windows(slice_id, batch, answers):
        windows = _Level(batch, size).candidates(ranges, answers)
        return send(slice_id, windows, ranges(windows))

    def remove(slice_id, batch, half_answers, answers):
        level = _Level(batch, size)
        windows = level.candidates(ranges, half_answers)
        return _remove(level, size, windows[receive(answers, ranges(windows))] if len(windows) else windows, batch)

    halves = stage(found_elsewhere(corpus.rows().mapInArrow(each_slice(ask_halves, SENT_SCHEMA), SENT)), f"{work_dir}/halves")
    windows = stage(found_earlier(corpus.rows(halves).mapInArrow(each_slice(ask_windows, SENT_SCHEMA), SENT)), f"{work_dir}/windows")
    result = stage(corpus.rows(halves, windows).mapInArrow(
        each_slice(remove, RESULT), "doc_id long, n_words long, n_removed long, kept_sha256 string"), f"{work_dir}/result")
    corpus.drop()
    return result
