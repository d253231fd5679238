"""Finding benchmark passages in documents by greedy string tiling.

Documents and passages are joined on the hashes of all runs of three words.  For each pair whose
common runs can cover enough of the passage, the longest match is marked first, then the longest
among what is still unmarked, and so on; matches never overlap.  The marked share of the passage tells how much of it the
document holds, in whatever order its parts stand.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.text_arrays import RunHashes, Words, slices

# Shorter common runs do not count: in a long text, most of them are there by chance.
LEAST_MATCH = 3
LEAST_COVERAGE = 0.8
# Passages are searched for in blocks of about this many bytes, so that one block fits in every task.
BLOCK_BYTES = 16 << 20
# Text searched at once; the hashes of its words and runs take up to a hundred times the memory.
SEARCHED_BYTES = 1 << 18


class Passages:
    """Benchmark passages with an index of their runs of ``LEAST_MATCH`` words.  A passage of fewer words is one run."""

    def __init__(self, ids: list[int], texts: pa.Array):
        words = Words(texts, plain=True)
        hashes = words.hashes()
        self.ids = ids
        self.first = words.first
        self.lengths = np.diff(words.first)
        self.owner = words.text
        self.runs: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in np.unique(np.minimum(self.lengths[self.lengths > 0], LEAST_MATCH)):
            fits = words.inside(int(size)) & (np.minimum(self.lengths, LEAST_MATCH)[words.text[: len(hashes) - size + 1]] == size)
            starts = np.flatnonzero(fits)
            runs = RunHashes(hashes).windows(int(size))[starts]
            order = np.argsort(runs, kind="stable")
            self.runs[int(size)] = runs[order], starts[order]


def tile(matches: list[tuple[int, int, int]], passage_length: int, least: int) -> int:
    """Words of the passage covered by greedy tiling.

    ``matches`` are maximal runs ``(length, start in passage, start in document)``; runs shorter than
    ``least`` do not count.  Ties go to the earlier start in the passage, then in the document.
    """
    in_passage = np.zeros(passage_length, dtype=bool)
    in_document: set[int] = set()
    queue = [(-length, start, at) for length, start, at in matches]
    heapq.heapify(queue)
    while queue and not in_passage.all():
        length, start, at = heapq.heappop(queue)
        free = [not in_passage[start + i] and at + i not in in_document for i in range(-length)]
        if all(free):
            in_passage[start: start - length] = True
            in_document.update(range(at, at - length))
            continue
        # Parts that earlier tiles left free compete again at their own length.
        edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]]).astype(np.int8)))
        for low, high in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if high - low >= least:
                heapq.heappush(queue, (low - high, start + low, at + low))
    return int(in_passage.sum())


def _within_reach(text: np.ndarray, start: np.ndarray, size: int, passages: Passages, least_coverage: float) -> np.ndarray:
    """Which hits belong to a pair whose hits, taken together, cover enough of the passage."""
    places, hit = np.unique(text * len(passages.owner) + start, return_inverse=True)
    of_text, start = np.divmod(places, len(passages.owner))
    owner = passages.owner[start]
    new_pair = np.ones(len(places), dtype=bool)
    new_pair[1:] = (of_text[1:] != of_text[:-1]) | (owner[1:] != owner[:-1])
    covered = np.full(len(places), size)
    covered[:-1] = np.where(new_pair[1:], size, np.minimum(np.diff(places), size))
    pair = np.cumsum(new_pair) - 1
    share = np.bincount(pair, covered) / passages.lengths[owner[new_pair]]
    return (share >= least_coverage)[pair][hit]


def _coverage(words: Words, passages: Passages, least_coverage: float) -> Iterator[tuple[int, int, float]]:
    """Text number, passage number and covered share of every pair that reaches ``least_coverage``."""
    hashes = words.hashes()
    for size, (runs_of_passages, starts) in passages.runs.items():
        found = RunHashes(hashes).windows(size)
        low, high = np.searchsorted(runs_of_passages, found, "left"), np.searchsorted(runs_of_passages, found, "right")
        at = np.flatnonzero((high > low) & words.inside(size))
        if not len(at):
            continue
        counts = (high - low)[at]
        start = starts[np.repeat(low[at] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]
        at = np.repeat(at, counts)
        near = _within_reach(words.text[at], start, size, passages, least_coverage)
        at, start = at[near], start[near]
        text, owner = words.text[at], passages.owner[start]
        place = start - passages.first[owner]
        # Hits on one diagonal with neighbouring starts form one maximal match.
        order = np.lexsort((at, at - place, owner, text))
        text, owner, place, at = text[order], owner[order], place[order], at[order]
        new_pair = np.ones(len(at), dtype=bool)
        new_pair[1:] = (text[1:] != text[:-1]) | (owner[1:] != owner[:-1])
        new_run = new_pair.copy()
        new_run[1:] |= (at[1:] != at[:-1] + 1) | (place[1:] != place[:-1] + 1)
        runs = np.flatnonzero(new_run)
        lengths = np.diff(np.append(runs, len(at))) + size - 1
        pair_of_run = np.cumsum(new_pair)[runs] - 1
        for pair in np.split(np.arange(len(runs)), np.flatnonzero(np.diff(pair_of_run)) + 1) if len(runs) else []:
            first = runs[pair[0]]
            total = int(passages.lengths[owner[first]])
            matches = list(zip(lengths[pair].tolist(), place[runs[pair]].tolist(), at[runs[pair]].tolist()))
            share = tile(matches, total, size) / total
            if share >= least_coverage:
                yield int(text[first]), int(owner[first]), share


def _search(batches: Iterator[pa.RecordBatch], passages: Passages, least_coverage: float) -> Iterator[pa.RecordBatch]:
    """``doc_id``, ``item_id`` and ``coverage`` of every pair that reaches ``least_coverage``."""
    for batch in slices(batches, "text", SEARCHED_BYTES):
        ids = batch.column("doc_id").to_pylist()
        hits = [(ids[text], passages.ids[item], share)
                for text, item, share in _coverage(Words(batch.column("text"), plain=True), passages, least_coverage)]
        columns = list(zip(*hits)) or [[], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
            ["doc_id", "item_id", "coverage"])


def find_passages(documents: DataFrame, benchmark: DataFrame, least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """Documents that hold at least ``least_coverage`` of a benchmark passage.

    Returns ``doc_id``, ``item_ids`` (ascending) and ``coverage`` (the highest).  Case, white space and ASCII
    punctuation do not matter.  Null and empty texts match nothing; other columns are ignored.
    """
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = int(size // BLOCK_BYTES + 1)
    found = None
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = part.select("item_id", F.coalesce("text", F.lit("")).alias("text")).toArrow().combine_chunks()
        texts = rows["text"].combine_chunks() if rows.num_rows else pa.array([], pa.string())
        passages = Passages(rows["item_id"].to_pylist(), texts)

        def search(batches: Iterator[pa.RecordBatch], passages: Passages = passages) -> Iterator[pa.RecordBatch]:
            return _search(batches, passages, least_coverage)

        hits = documents.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, coverage double")
        found = hits if found is None else found.unionByName(hits)
    return found.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("coverage").alias("coverage"))
