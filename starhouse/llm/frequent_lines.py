"""Dropping lines that many documents share, by a sharded minimal perfect hash.

Every distinct line of the corpus has a place in a compact index: a minimal perfect hash gives its position
in an array of 32-bit fingerprints and an array of document counts, so the index holds no lines.  The index
is dealt to shards by hash.  Documents travel in slices of a few megabytes; a slice sends each shard the hashes of its
distinct lines, and the shard probes its arrays and returns one bit per hash.  A line that a third of all
documents hold is thus sent once per slice, and no task ever holds all copies of a line.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.perfect_hash import PerfectHash
from starhouse.llm.slices import pack_slices, receive, unpack
from starhouse.llm.text_arrays import IS_SPACE, SLICE_BYTES, TO_LOWER, RunHashes, byte_values, mix, utf8_arrays
from starhouse.sources.workspace import stage

LINES_PER_SHARD = 1 << 19
SENT = "shard long, slice_id long, lines binary, documents binary"
INDEX = "shard long, shards long, hash array<binary>, fingerprints binary, documents binary"
ANSWER = "shard long, slice_id long, bits binary"
RESULT = "doc_id long, text string, n_lines long, n_dropped long"


class Lines:
    """The lines of a batch of texts: byte positions, the text each belongs to, and a hash of each line's key.

    A key is the line without white space at either end and with A-Z turned into a-z; ``blank`` marks empty keys.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = utf8_arrays(texts)
        breaks = np.flatnonzero(self.data == 10)
        self.start = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]))
        self.end = np.sort(np.concatenate([self.offsets[1:], breaks]))
        self.first = np.searchsorted(breaks, self.offsets) + np.arange(len(self.offsets))
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        solid = np.append(np.flatnonzero(~IS_SPACE[self.data]), len(self.data))
        start = solid[np.searchsorted(solid, self.start)]
        self.blank = start >= self.end
        end = np.where(self.blank, start, solid[np.searchsorted(solid, self.end) - 1] + 1)
        self.keys = RunHashes(byte_values(3)[TO_LOWER[self.data]]).of(start, end)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Ascending distinct keys that are not empty, and the number of texts that hold each."""
        keys, texts = self.keys[~self.blank], self.text[~self.blank]
        order = np.argsort(keys, kind="stable")
        keys, texts = keys[order], texts[order]
        new_key = np.ones(len(keys), dtype=bool)
        new_key[1:] = keys[1:] != keys[:-1]
        new_text = new_key.copy()
        new_text[1:] |= texts[1:] != texts[:-1]
        begins = np.flatnonzero(new_key)
        return keys[begins], np.add.reduceat(new_text.astype(np.int64), begins) if len(begins) else begins

    def without(self, dropped: np.ndarray) -> pa.Array:
        """The texts without the ``dropped`` lines, the others joined by a line feed."""
        # Lines and the line feeds after them make up the texts; a text's last line has none.
        last = np.zeros(len(self.start), dtype=bool)
        last[self.first[1:] - 1] = True
        keep = np.repeat(~dropped, self.end - self.start + ~last)
        # Of the lines kept in a text, the last one loses its line feed.
        kept = np.flatnonzero(~dropped)
        final = kept[np.append(self.text[kept][1:] != self.text[kept][:-1], True)[: len(kept)]]
        keep[self.end[final[~last[final]]]] = False
        offsets = np.concatenate([[0], np.cumsum(keep, dtype=np.int64)])[self.offsets]
        return pa.LargeStringArray.from_buffers(
            len(self.offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data[keep])).cast(pa.string())


def _shard_starts(shards: int, keys: np.ndarray) -> np.ndarray:
    """Where each shard starts in ascending ``keys`` (one more than shards)."""
    shard = (keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    return np.searchsorted(shard, np.arange(shards + 1, dtype=np.uint64))


def _send(shards: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for slice_id, documents in zip(batch.column("slice_id"), batch.column("documents")):
            keys, counts = Lines(unpack(documents.as_py()).column("text")).distinct()
            starts = _shard_starts(shards, keys)
            used = np.flatnonzero(np.diff(starts))
            spans = [slice(starts[shard], starts[shard + 1]) for shard in used]
            yield pa.RecordBatch.from_arrays(
                [pa.array(used, pa.int64()), pa.array([slice_id.as_py()] * len(used), pa.int64()),
                 pa.array([keys[span].tobytes() for span in spans], pa.binary()),
                 pa.array([counts[span].astype("<u4").tobytes() for span in spans], pa.binary())],
                ["shard", "slice_id", "lines", "documents"])


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys + np.uint64(0x8EBC6AF09C88C6E3)) >> np.uint64(32)).astype("<u4")


def _joined(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.concatenate([np.frombuffer(part, dtype) for part in column.to_pylist()] + [np.zeros(0, dtype)])


def _build_shard(shards: int, table: pa.Table) -> pa.Table:
    """Index row of one shard: every distinct line it was sent, with the number of documents that hold it."""
    lines, counts = _joined(table["lines"], "<u8"), _joined(table["documents"], "<u4").astype(np.int64)
    order = np.argsort(lines, kind="stable")
    lines, counts = lines[order], counts[order]
    begins = np.flatnonzero(np.append(True, lines[1:] != lines[:-1]))
    lines, counts = lines[begins], np.add.reduceat(counts, begins)
    index = PerfectHash.build(lines)
    places = index.numbers(lines)
    fingerprints = np.empty(len(lines), dtype="<u4")
    fingerprints[places] = _fingerprints(lines)
    # The narrowest integers that hold the shard's counts.
    documents = np.empty(len(lines), dtype=np.min_scalar_type(int(counts.max())))
    documents[places] = counts
    return pa.table({"shard": table["shard"][:1], "shards": [shards], "hash": [index.to_bytes()],
                     "fingerprints": [fingerprints.tobytes()], "documents": [documents.tobytes()]},
                    pa.schema([("shard", pa.int64()), ("shards", pa.int64()), ("hash", pa.list_(pa.binary())),
                               ("fingerprints", pa.binary()), ("documents", pa.binary())]))


def _probe(min_documents: int, sent: pa.Table, index: pa.Table) -> pa.Table:
    """For each line sent, whether the shard's arrays know it from at least ``min_documents`` documents."""
    parts = [np.frombuffer(part, "<u8") for part in sent["lines"].to_pylist()]
    if index.num_rows:
        table = PerfectHash.from_bytes(index["hash"][0].as_py())
        fingerprints = np.frombuffer(index["fingerprints"][0].as_py(), "<u4")
        packed = index["documents"][0].as_py()
        documents = np.frombuffer(packed, f"<u{len(packed) // len(fingerprints)}")
    bits = []
    for lines in parts:
        frequent = np.zeros(len(lines), dtype=bool)
        if index.num_rows:
            places = table.numbers(lines)
            frequent = (places >= 0) & (fingerprints[places] == _fingerprints(lines)) & (documents[places] >= min_documents)
        bits.append(np.packbits(frequent).tobytes())
    return pa.table([sent["shard"], sent["slice_id"], pa.array(bits, pa.binary())], ["shard", "slice_id", "bits"])


def _drop(shards: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed, answers in zip(batch.column("documents"), batch.column("answers")):
            documents = unpack(packed.as_py())
            lines = Lines(documents.column("text"))
            keys, _ = lines.distinct()
            dropped = np.zeros(len(lines.keys), dtype=bool)
            if len(keys):
                frequent = receive(answers.as_py(), _shard_starts(shards, keys))
                dropped[~lines.blank] = frequent[np.searchsorted(keys, lines.keys[~lines.blank])]
            counts = np.add.reduceat(dropped.astype(np.int64), lines.first[:-1])
            yield pa.RecordBatch.from_arrays(
                [documents.column("doc_id"), lines.without(dropped), pa.array(np.diff(lines.first)), pa.array(counts)],
                ["doc_id", "text", "n_lines", "n_dropped"])


def _sent_lines(slices: DataFrame, shards: int, work_dir: str) -> DataFrame:
    return stage(slices.select("slice_id", "documents").mapInArrow(partial(_send, shards), SENT), f"{work_dir}/sent")


def _build_index(sent: DataFrame, shards: int, work_dir: str) -> DataFrame:
    return stage(sent.select("shard", "lines", "documents").groupBy("shard").applyInArrow(
        lambda table: _build_shard(shards, table), INDEX),
                 f"{work_dir}/index")


def _shards(slices: DataFrame, lines_per_shard: int) -> int:
    lines = slices.agg(F.sum("breaks")).first()[0] or 0
    return max(1, -(-lines // lines_per_shard))


def index_lines(documents: DataFrame, work_dir: str, slice_bytes: int = SLICE_BYTES, lines_per_shard: int = LINES_PER_SHARD) -> DataFrame:
    """Index of all lines of ``documents``, one row per shard, for ``drop_frequent_lines`` on other documents."""
    slices = pack_slices(documents, f"{work_dir}/slices", slice_bytes)
    shards = _shards(slices, lines_per_shard)
    return _build_index(_sent_lines(slices, shards, work_dir), shards, work_dir)


def drop_frequent_lines(documents: DataFrame, work_dir: str, min_documents: int = 10, index: DataFrame | None = None,
                        slice_bytes: int = SLICE_BYTES, lines_per_shard: int = LINES_PER_SHARD) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_documents`` documents.

    Lines end at line feeds.  Their keys ignore white space at both ends and the case of A-Z; lines without
    any other character always stay.  Documents are counted in ``index`` (see ``index_lines``), by default built from
    ``documents`` themselves.  Returns ``doc_id``, ``text`` (the other lines), ``n_lines`` (before dropping) and
    ``n_dropped``.  Each row counts as a document, also when its id is null or repeated; a null or empty text is one
    empty line.  Other columns are ignored.

    Two lines count as equal when their 64-bit hashes agree.  A line that the index does not hold is taken for one that
    it holds with a probability of 1 in 2**32.
    """
    slices = pack_slices(documents, f"{work_dir}/slices", slice_bytes)
    if index is None:
        shards = _shards(slices, lines_per_shard)
        sent = _sent_lines(slices, shards, work_dir)
        index = _build_index(sent, shards, work_dir)
    else:
        known = index.select("shards").first()
        shards = known[0] if known else 1
        sent = _sent_lines(slices, shards, work_dir)
    answers = sent.select("shard", "slice_id", "lines").groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(
        lambda lines, arrays: _probe(min_documents, lines, arrays), ANSWER)
    answers = answers.groupBy("slice_id").agg(F.sort_array(F.collect_list(F.struct("shard", "bits"))).bits.alias("answers"))
    return slices.join(answers, "slice_id", "left").select("documents", "answers").mapInArrow(partial(_drop, shards), RESULT)
