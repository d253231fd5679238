"""Surrogate keys and row positions without a single-partition sort.

Dimension members take the position of their first line, above all stored ids, as id, so no ordering job is needed.
Where an id must be a position in sort order (first-load fact ids, appended
rows), :func:`with_positions` range-partitions the rows, numbers them inside each
partition, stages that result, and adds each partition's row offset from a table
with one row per partition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.sources.workspace import checkpoint

_PART = "_part"
_MONO = "_mono"


def _partition_count(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def in_even_tasks(df: DataFrame, *keys: str, rows_per_task: int = 1_000_000) -> DataFrame:
    """``df`` dealt by ``keys`` to so many tasks that none gets much more than ``rows_per_task`` rows, whatever its size.

    The keys must tell rows apart, or the tasks are not even.
    """
    return df.repartition(max(_partition_count(df), math.ceil(df.count() / rows_per_task)), *keys)


def with_positions(df: DataFrame, order: list[Column | str], name: str, base: Column | int = 0) -> DataFrame:
    """Add ``name`` = ``base`` + 1-based position of each row in ascending ``order``.

    ``order`` should identify rows uniquely, otherwise tied rows get positions in
    an arbitrary but fixed order.  Rows are range-partitioned (no single task
    sees more than its share), numbered in place, checkpointed, and shifted by
    a prefix sum over the per-partition counts, whose size is the partition count.
    """
    ranged = (
        df.repartitionByRange(_partition_count(df), *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_MONO, F.monotonically_increasing_id())
    )
    staged = checkpoint(ranged)
    counts = staged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    base_col = base if isinstance(base, Column) else F.lit(base)
    local = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        staged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (base_col + F.col("_offset") + local + 1).cast("long"))
        .drop(_PART, _MONO, "_offset")
    )


def max_id(df: DataFrame, id_col: str) -> Column:
    """Largest stored id as a scalar column, 0 for an empty table."""
    return df.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()


def ids_above(existing: DataFrame, id_col: str, first_seq: str, members: DataFrame) -> Column:
    """Id expression for new members: unique, and above every id of ``existing``.

    A member's id is the position of its first line, moved up just far enough to clear the
    stored ids.  Batches loaded in order therefore give the same ids as one load of all lines.
    """
    lowest = members.agg(F.min(first_seq).cast("long")).scalar()
    stored = existing.agg(F.max(id_col).cast("long")).scalar()
    # ``greatest`` skips nulls, so an empty table moves nothing.
    return F.col(first_seq) + F.greatest(stored - lowest + 1, F.lit(0))


def running_max_before(df: DataFrame, order: str, value: str, name: str, initial: Column | None = None) -> DataFrame:
    """Add ``name`` = the largest ``value`` among rows with a smaller ``order`` (and ``initial``).

    A distributed prefix maximum: rows are range-partitioned by ``order`` and
    checkpointed; each partition's maximum goes into a table with one row per
    partition, whose exclusive prefix maximum is broadcast back; inside each
    partition a window adds the running maximum of the earlier rows.
    """
    ranged = df.repartitionByRange(_partition_count(df), order).withColumn(_PART, F.spark_partition_id())
    staged = checkpoint(ranged)
    per_part = staged.groupBy(_PART).agg(F.max(value).alias("_pmax"))
    earlier_parts = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_part.select(_PART, F.max("_pmax").over(earlier_parts).alias("_before_part"))
    earlier_rows = Window.partitionBy(_PART).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    parts = [F.col("_before_part"), F.max(value).over(earlier_rows)]
    if initial is not None:
        parts.append(initial)
    return (
        staged.join(F.broadcast(prefix), _PART)
        .withColumn(name, F.greatest(*parts))
        .drop(_PART, "_before_part")
    )
