"""A corpus in slices: groups of neighbouring documents that ask questions about their hashes.

Finding text that repeats across a corpus means comparing hashes of every position.  Sending one
row per position would shuffle many times the text itself.  Instead documents are put in the order
of their ids and cut into slices of a few megabytes, so that every document of an earlier slice
comes before every document of a later one.  A slice sends its distinct hashes as sorted arrays, one
per range of hash values; each range answers with one bit per hash, and the answers travel back.
Slices are stored in buckets, so answers join them without moving the text again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.text_arrays import SLICE_BYTES, utf8_arrays
from starhouse.llm.text_arrays import slices as text_slices
from starhouse.sources.workspace import stage

SENT = "slice_id long, range int, hashes binary"


def _stream(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _pack(slice_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", slice_bytes):
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").slice(0, 1), pa.array([_stream(batch)], pa.binary())], ["slice_id", "documents"])


def unpack(documents: bytes) -> pa.RecordBatch:
    """``doc_id`` and ``text`` of a slice, in the order of ``doc_id``."""
    return pa.ipc.open_stream(documents).read_next_batch()


def pack_slices(documents: DataFrame, path: str, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Documents stored in slices in no special order: ``slice_id`` (unique), ``documents`` and ``breaks``, their line feeds."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", slice_bytes):
            breaks = int(np.count_nonzero(utf8_arrays(batch.column("text"))[0] == 10))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_stream(batch)], pa.binary()), pa.array([breaks + batch.num_rows], pa.int64())], ["documents", "breaks"])

    packed = documents.select("doc_id", "text").mapInArrow(pack, "documents binary, breaks long")
    return stage(packed.withColumn("slice_id", F.monotonically_increasing_id()), path)


class SlicedCorpus:
    """Documents stored in slices below ``work_dir``; ``drop`` forgets the catalog entry that tells their buckets."""

    def __init__(self, documents: DataFrame, work_dir: str, slice_bytes: int = SLICE_BYTES):
        self.spark = documents.sparkSession
        self.partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.range_bits = max(1, (self.partitions - 1).bit_length())
        self._table = f"slices_{uuid.uuid4().hex}"
        ordered = documents.where("doc_id is not null").select("doc_id", "text").repartitionByRange("doc_id")
        packed = ordered.sortWithinPartitions("doc_id").mapInArrow(
            partial(_pack, slice_bytes), "slice_id long, documents binary")
        packed.write.bucketBy(self.partitions, "slice_id").option("path", f"{work_dir}/slices").saveAsTable(self._table)

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE {self._table}")

    def rows(self, *answers: DataFrame) -> DataFrame:
        """Slices with, for each set of answers, a column ``answers0``, ``answers1``, ... in the order of hash ranges."""
        table = self.spark.table(self._table)
        for number, answer in enumerate(answers):
            column = f"answers{number}"
            packed = answer.groupBy("slice_id").agg(F.sort_array(F.collect_list(F.struct("range", "bits"))).alias(column))
            table = table.join(packed.select("slice_id", F.col(f"{column}.bits").alias(column)), "slice_id", "left")
        return table


def range_starts(range_bits: int, hashes: np.ndarray) -> np.ndarray:
    """Where each range of hash values starts in ascending ``hashes`` (one more than ranges)."""
    bounds = np.arange(1 << range_bits, dtype=np.uint64) << np.uint64(64 - range_bits)
    return np.append(np.searchsorted(hashes, bounds), len(hashes))


def send(slice_id: int, hashes: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, bytes]]:
    """One row per range that holds any of the ascending ``hashes``."""
    return [(slice_id, number, hashes[low:high].tobytes())
            for number, (low, high) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())) if high > low]


def receive(answers: list[bytes] | None, starts: np.ndarray) -> np.ndarray:
    """The answered bits, one per hash sent."""
    sizes = np.diff(starts)
    parts = [np.unpackbits(np.frombuffer(bits, np.uint8), count=size)
             for bits, size in zip(answers or [], sizes[sizes > 0].tolist())]
    return np.concatenate([*parts, np.zeros(0, np.uint8)]).astype(bool)


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as one Arrow batch."""
    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def each_slice(work: Callable[..., list[tuple]], schema: pa.Schema):
    """A batch function that calls ``work(slice_id, documents, *answers)`` for every slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                slice_id, documents, *answers = (column[row].as_py() for column in batch.columns)
                yield batch_of(work(slice_id, unpack(documents), *answers), schema)
    return run


SENT_SCHEMA = pa.schema([("slice_id", pa.int64()), ("range", pa.int32()), ("hashes", pa.binary())])


def answer(table: pa.Table, earlier: bool) -> pa.Table:
    """Per hash sent: whether another slice has it too, or (``earlier``) whether an earlier slice has it."""
    parts = [np.frombuffer(part, np.uint64) for part in table["hashes"].to_pylist()]
    sizes = np.array([len(part) for part in parts])
    hashes, owner = np.concatenate(parts), np.repeat(table["slice_id"].to_numpy(), sizes)
    order = np.lexsort((owner, hashes)) if earlier else np.argsort(hashes, kind="stable")
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = hashes[order][1:] == hashes[order][:-1]
    if not earlier:
        same[:-1] |= same[1:]
    bits = np.empty(len(hashes), dtype=bool)
    bits[order] = same
    packed = [np.packbits(part).tobytes() for part in np.split(bits, np.cumsum(sizes)[:-1])]
    return pa.table([table["slice_id"], table["range"], pa.array(packed, pa.binary())], ["slice_id", "range", "bits"])


def found_elsewhere(sent: DataFrame) -> DataFrame:
    """Answers telling which hashes at least two slices sent."""
    return sent.groupBy("range").applyInArrow(lambda table: answer(table, earlier=False), "slice_id long, range int, bits binary")


def found_earlier(sent: DataFrame) -> DataFrame:
    """Answers telling which hashes an earlier slice sent."""
    return sent.groupBy("range").applyInArrow(lambda table: answer(table, earlier=True), "slice_id long, range int, bits binary")
