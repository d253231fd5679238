"""Exactly-once micro-batch processing with state kept as versioned tables.

A streaming job hands each micro-batch to a handler through ``foreachBatch``.
The handler reads the state committed by earlier batches, writes the new state
and outputs under a new version of a :class:`StarStore`, and commits it with the
batch id as its label.  A batch replayed after a restart finds its label and is
skipped, so nothing is counted twice; Spark's own checkpoint records which
source files each batch read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starhouse.sources.store import StarStore


class EpochState:
    """State and outputs of one streaming job, one committed version per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = StarStore(spark, root)

    @staticmethod
    def label(epoch_id: int) -> str:
        return f"batch {epoch_id}"

    def done(self, epoch_id: int) -> bool:
        return self.store.has_label(self.label(epoch_id))

    def latest(self, name: str) -> DataFrame | None:
        """The newest committed copy of ``name`` (a state table rewritten each batch)."""
        paths = self.store.table_paths(name)
        return self.spark.read.parquet(paths[-1]) if paths else None

    def all(self, name: str) -> DataFrame | None:
        """Every committed copy of ``name`` together (an output appended each batch)."""
        paths = self.store.table_paths(name)
        return self.spark.read.parquet(*paths) if paths else None

    def commit(self, epoch_id: int, tables: dict[str, DataFrame]) -> None:
        self.store.commit(tables, label=self.label(epoch_id))


def run_stream(
    source: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    until_done: bool = True,
) -> None:
    """Run ``handler`` on every micro-batch of ``source`` with a checkpoint in ``checkpoint_dir``.

    With ``until_done`` the query processes what is available now and stops;
    otherwise it keeps running until stopped and returns at once.
    """
    writer = source.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    if until_done:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        writer.start()
