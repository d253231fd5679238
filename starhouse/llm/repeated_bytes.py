"""Removing byte strings that occur earlier in the corpus, by sorting suffixes at sampled places.

Of the half-length strings inside every string of the length asked for, the one with the smallest hash is its
anchor.  Equal strings have equal anchors, so only anchors that occur more than once matter.  Those are sent
with the bytes around them and meet by hash.  There the bytes after the anchor and the reversed bytes before it
are sorted as suffixes, and common extensions to both sides tell which strings around an anchor are repeated.

An anchor that occurs very often, as in a line that many documents share, would bring all its places into one
task.  The strings around such anchors meet by their own hashes instead, and each slice sends a string once.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starhouse.llm.slices import SENT, SENT_SCHEMA, SlicedCorpus, answer, each_slice, found_earlier, range_starts, receive, send
from starhouse.llm.suffix_sort import Suffixes
from starhouse.llm.text_arrays import SLICE_BYTES, RunHashes, byte_values, mix, powers, utf8_arrays
from starhouse.sources.workspace import stage

# A byte that UTF-8 never uses stands for what lies outside a text.
OUTSIDE = 0xFF
# Rows compared at a time.  Anchors that occur more often are not compared by the bytes around them.
GROUPED_ROWS = 8_192
COUNTED = pa.schema([*SENT_SCHEMA, ("counts", pa.binary())])
PLACES = pa.schema([("slice_id", pa.int64()), ("range", pa.int32()), ("hashes", pa.binary()), ("around", pa.binary())])
RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                    ("kept_sha256", pa.string())])


def _anchors(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all anchors in ascending order, and the hash of each one's half-length string."""
    half = size // 2
    hashes = RunHashes(byte_values(5)[data]).windows(half)
    if len(data) < size:
        return np.zeros(0, np.int64), hashes[:0]
    least, place, width, span = hashes, np.arange(len(hashes), dtype=np.int32), 1, size - half + 1
    while width < span:
        step = min(width, span - width)
        later = least[step:] < least[:-step]
        least, place = np.where(later, least[step:], least[:-step]), np.where(later, place[step:], place[:-step])
        width += step
    starts = np.arange(len(data) - size + 1)
    inside = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(inside, np.maximum(offsets[1:-1] - size + 1, 0), 1)
    np.add.at(inside, offsets[1:-1], -1)
    places = np.unique(place[starts[np.cumsum(inside)[: len(starts)] == 0]]).astype(np.int64)
    # Smallest hashes crowd near zero; mixed again, they spread evenly over the ranges.
    return places, mix(hashes[places])


def _meet(table: pa.Table, most: int) -> pa.Table:
    """Which anchors other slices have too, and in a row without a slice those that occur more than ``most`` times."""
    answers = answer(table.select(SENT_SCHEMA.names), earlier=False)
    hashes, counts = (np.concatenate([np.frombuffer(part, kind) for part in table[column].to_pylist()])
                      for column, kind in (("hashes", np.uint64), ("counts", np.uint32)))
    distinct, number = np.unique(hashes, return_inverse=True)
    crowded = distinct[np.bincount(number, counts) > most]
    row = [pa.array([None], pa.int64()), table["range"].slice(0, 1).combine_chunks(), pa.array([crowded.tobytes()], pa.binary())]
    return pa.concat_tables([answers, pa.table(row, schema=answers.schema)])


def _strings(data: np.ndarray, offsets: np.ndarray, places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all strings around the anchors at ``places``, and two independent hashes of each."""
    text = np.searchsorted(offsets, places, "right") - 1
    low, high = np.maximum(places - size // 2, offsets[text]), np.minimum(places, offsets[text + 1] - size) + 1
    change = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(change, low[low < high], 1)
    np.add.at(change, high[low < high], -1)
    starts = np.flatnonzero(np.cumsum(change) > 0)
    if not len(starts):
        return starts, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    return starts, *(RunHashes(byte_values(seed)[data]).windows(size)[starts] for seed in (11, 13))


def _shared(hashes: np.ndarray, ranges, answers: list[bytes] | None) -> np.ndarray:
    """Which anchors occur more than once, in this slice or in another."""
    distinct, number, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return (receive(answers, ranges(distinct)) | (counts > 1))[number] if len(distinct) else np.zeros(0, dtype=bool)


def _around(data: np.ndarray, offsets: np.ndarray, places: np.ndarray, half: int) -> np.ndarray:
    """The bytes before each anchor, nearest first, and those after it; ``half`` of each."""
    text = np.searchsorted(offsets, places, "right") - 1
    low, high = offsets[text][:, None], offsets[text + 1][:, None]
    before = places[:, None] - 1 - np.arange(half)
    after = places[:, None] + half + np.arange(half)
    at = np.concatenate([before, after], axis=1)
    return np.where((at >= low) & (at < high), data[np.clip(at, 0, len(data) - 1)], OUTSIDE).astype(np.uint8)


def _classes(suffixes: Suffixes, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order within groups, and each sorted row's common extension with the one before it (-1 at a group's start)."""
    order = suffixes.sort(group)
    common = np.full(len(order), -1, dtype=np.int64)
    inner = np.flatnonzero(group[order][1:] == group[order][:-1]) + 1
    common[inner] = suffixes.common(order[inner], order[inner - 1])
    return order, common


def _reach(around: np.ndarray, group: np.ndarray, half: int) -> np.ndarray:
    """For each row, how far repeated strings reach to the left of its anchor (plus one) and to the right; else zeros."""
    room = [(side != OUTSIDE).sum(axis=1) for side in (around[:, :half], around[:, half:])]
    # Where all bytes around equal those of an earlier row, every string that fits into the text is repeated.
    checks = mix((byte_values(9)[around] * powers(2 * half)).sum(axis=1, dtype=np.uint64) ^ group)
    _, first, member = np.unique(checks, return_index=True, return_inverse=True)
    earlier = first[member]
    copy = (earlier < np.arange(len(group))) & (group == group[earlier]) & (around == around[earlier]).all(axis=1)
    out = np.where((copy & (room[0] + room[1] >= half))[:, None], np.stack([room[0] + 1, room[1]], axis=1), 0)
    # Among the other rows, only those that share their anchor with another one need a closer look.
    rest = np.flatnonzero(~copy)
    alone = np.ones(len(rest) + 1, dtype=bool)
    alone[1:-1] = group[rest][1:] != group[rest][:-1]
    rest = rest[~(alone[:-1] & alone[1:])]
    if len(rest):
        out[rest] = _compare(around[rest], group[rest], [side[rest] for side in room], half)
    return out


def _compare(around: np.ndarray, group: np.ndarray, room: list[np.ndarray], half: int) -> np.ndarray:
    """``_reach`` for rows that differ from each other, with the number of bytes that their texts have on each side."""
    left, right = around[:, :half], around[:, half:]
    sides = [_classes(Suffixes(np.ascontiguousarray(side)), group) for side in (left, right)]
    furthest, nearest = np.zeros(len(group), np.int64), np.full(len(group), half + 1)
    for before in range(half + 1):
        # Equal strings agree in ``before`` bytes to the left of the anchor and in the rest to the right.
        key = np.zeros(len(group), dtype=np.int64)
        for (rank, common), length in zip(sides, (before, half - before)):
            number = np.empty(len(group), dtype=np.int64)
            number[rank] = np.cumsum(common < length)
            key = key * (len(group) + 1) + number
        fits = np.flatnonzero((room[0] >= before) & (room[1] >= half - before))
        _, first, member = np.unique(key[fits], return_index=True, return_inverse=True)
        later = fits[first[member] < np.arange(len(fits))]
        furthest[later] = before
        nearest[later] = np.minimum(nearest[later], before)
    found = nearest <= half
    return np.where(found[:, None], np.stack([furthest + 1, half - nearest], axis=1), 0)


def _extend(table: pa.Table, half: int) -> pa.Table:
    """How far the repeated strings around each anchor reach to both sides of it; zeros where there are none."""
    table = table.sort_by("slice_id")
    hashes = [np.frombuffer(part, np.uint64) for part in table["hashes"].to_pylist()]
    sizes = np.array([len(part) for part in hashes])
    around = np.concatenate([np.frombuffer(pa.decompress(part, decompressed_size=size * 2 * half, codec="zstd"), np.uint8)
                             .reshape(-1, 2 * half) for part, size in zip(table["around"].to_pylist(), sizes.tolist())])
    order = np.argsort(np.concatenate(hashes), kind="stable")
    ordered = np.concatenate(hashes)[order]
    repeated = np.zeros(len(order), dtype=bool)
    repeated[1:] = ordered[1:] == ordered[:-1]
    repeated[:-1] |= repeated[1:]
    order, group = order[repeated], ordered[repeated]
    reach = np.zeros((len(repeated), 2), dtype=np.uint8)
    # Groups are handled some thousand rows at a time, so memory follows the largest group only.
    cuts = np.unique(np.searchsorted(group, group[::GROUPED_ROWS]))
    for low, high in zip(cuts, np.append(cuts[1:], len(group))):
        reach[order[low:high]] = _reach(around[order[low:high]], group[low:high], half)
    parts = [part.tobytes() for part in np.split(reach, np.cumsum(sizes)[:-1])]
    return pa.table([table["slice_id"], table["range"], pa.array(parts, pa.binary())], ["slice_id", "range", "bits"])


def _by_range(hashes: np.ndarray, ranges) -> tuple[np.ndarray, np.ndarray]:
    """Order of anchors by hash (equal ones by place), and where each range starts."""
    order = np.argsort(hashes, kind="stable")
    return order, ranges(hashes[order])


def _remove(documents: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[tuple]:
    change = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(change, low, 1)
    np.add.at(change, high, -1)
    gone = np.cumsum(change[:-1]) > 0
    rows = []
    for doc_id, start, end in zip(documents.column("doc_id").to_pylist(), offsets[:-1], offsets[1:]):
        cut = gone[start:end]
        spans = int(cut[:1].sum() + (cut[1:] & ~cut[:-1]).sum())
        rows.append((doc_id, int(end - start), int(cut.sum()), spans, hashlib.sha256(data[start:end][~cut].tobytes()).hexdigest()))
    return rows


def remove_repeated_bytes(documents: DataFrame, work_dir: str, size: int = 100, slice_bytes: int = SLICE_BYTES // 4) -> DataFrame:
    """Remove every byte covered by a ``size``-byte string that also starts earlier.

    ``size`` is even and at most 400.  Earlier means in a document with a smaller id, or before it in the same
    document; overlaps count.  Strings are judged on the input and never cross documents.  Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept_sha256``.  Null is empty; other
    columns are ignored.
    """
    corpus = SlicedCorpus(documents, work_dir, slice_bytes)
    ranges, half = partial(range_starts, corpus.range_bits), size // 2

    def ask(slice_id, batch):
        hashes, counts = np.unique(_anchors(*utf8_arrays(batch.column("text")), size)[1], return_counts=True)
        starts = ranges(hashes)
        parts = [counts[low:high].astype(np.uint32).tobytes() for low, high in zip(starts[:-1], starts[1:]) if high > low]
        return [(*row, part) for row, part in zip(send(slice_id, hashes, starts), parts)]

    def shared_anchors(data, offsets, answers):
        """Places and hashes of shared anchors, and the places of those that occur very often."""
        places, hashes = _anchors(data, offsets, size)
        often = np.isin(hashes, crowded)
        few = _shared(hashes, ranges, answers) & ~often
        return places[few], hashes[few], places[often]

    def ask_strings(slice_id, batch, answers):
        data, offsets = utf8_arrays(batch.column("text"))
        hashes = np.unique(np.concatenate(_strings(data, offsets, shared_anchors(data, offsets, answers)[2], size)[1:]))
        return send(slice_id, hashes, ranges(hashes))

    def describe(slice_id, batch, answers):
        data, offsets = utf8_arrays(batch.column("text"))
        places, hashes, _ = shared_anchors(data, offsets, answers)
        order, starts = _by_range(hashes, ranges)
        return [(slice_id, number, hashes[order[low:high]].tobytes(),
                 pa.compress(_around(data, offsets, places[order[low:high]], half).tobytes(), codec="zstd", asbytes=True))
                for number, (low, high) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())) if high > low]

    def remove(slice_id, batch, answers, reaches, seen=None):
        data, offsets = utf8_arrays(batch.column("text"))
        places, hashes, often = shared_anchors(data, offsets, answers)
        places = places[_by_range(hashes, ranges)[0]]
        reach = np.frombuffer(b"".join(reaches or []), np.uint8).reshape(-1, 2).astype(np.int64)
        found = reach[:, 0] > 0
        low, high = places[found] - reach[found, 0] + 1, places[found] + half + reach[found, 1]
        if len(often):
            starts, one, other = _strings(data, offsets, often, size)
            sent = np.unique(np.concatenate([one, other]))
            earlier = receive(seen, ranges(sent))
            _, first, member = np.unique(one, return_index=True, return_inverse=True)
            first = first[member]
            again = (first < np.arange(len(one))) & (other == other[first])
            again |= earlier[np.searchsorted(sent, one)] & earlier[np.searchsorted(sent, other)]
            low, high = np.append(low, starts[again]), np.append(high, starts[again] + size)
        return _remove(batch, data, offsets, low, high)

    most = GROUPED_ROWS
    met = stage(corpus.rows().mapInArrow(each_slice(ask, COUNTED), f"{SENT}, counts binary").groupBy("range").applyInArrow(
        lambda table: _meet(table, most), "slice_id long, range int, bits binary"), f"{work_dir}/anchors")
    shared = met.where("slice_id is not null")
    # At most one hash for every ``most`` anchors of the corpus.
    crowded = np.frombuffer(b"".join(met.where("slice_id is null").toArrow()["bits"].to_pylist()), np.uint64)
    sent = corpus.rows(shared).mapInArrow(each_slice(describe, PLACES), f"{SENT}, around binary")
    reaches = stage(sent.groupBy("range").applyInArrow(lambda table: _extend(table, half), "slice_id long, range int, bits binary"),
                    f"{work_dir}/reaches")
    answers = [shared, reaches]
    if len(crowded):
        strings = corpus.rows(shared).mapInArrow(each_slice(ask_strings, SENT_SCHEMA), SENT)
        answers.append(stage(found_earlier(strings), f"{work_dir}/strings"))
    result = stage(corpus.rows(*answers).mapInArrow(
        each_slice(remove, RESULT), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"),
        f"{work_dir}/result")
    corpus.drop()
    return result
