"""Exact nearest neighbours by inner product, searched in buckets of vectors of similar length.

The score a query needs is bounded from below by its products with the longest vectors.
In a bucket that bound becomes a least cosine: above one, the bucket holds no answer; when
it is high, only vectors whose coordinate along the query's largest one lies in a narrow
band can reach it; when it is low, short vectors are left out.  What remains is multiplied
out, so the answers are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.sources.workspace import stage

BUCKET_ROWS = 20_000
QUERY_ROWS = 4_096
LONGEST = 512
# A least cosine from which the band along one coordinate leaves out more than a length bound does.
BAND_FROM = 0.5


def quantized(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, integer components ``floor(scale * x)`` and their length.

    Vectors that are null, empty or hold a null or non-finite component are left out.
    """
    x = F.col("embedding")
    whole = x.isNotNull() & (F.size(x) > 0) & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))
    ints = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long"))
    return vectors.where(F.coalesce(whole, F.lit(False))).select("vec_id", ints.alias("v")).withColumn(
        "length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, v: total + v.cast("double") * v.cast("double"))))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros.  Floats where all sums stay exact, else integers."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    exact = not len(values) or float(np.abs(values.astype(np.float64)).max()) ** 2 * width < 2.0**53
    return out.astype(np.float64) if exact else out


def _search(block: pa.Table, queries: pa.Table, width: int, k: int) -> pa.Table:
    """The best ``k`` vectors of one bucket for each query, fewer where the bound rules them out."""
    names = ["query_id", "vec_id", "score"]
    rows, asked = _matrix(block["v"], width), _matrix(queries["v"], width)
    if rows.dtype != asked.dtype:
        rows, asked = rows.astype(np.int64), asked.astype(np.int64)
    ids, lengths = block["vec_id"].to_numpy(), block["length"].to_numpy()
    longest = lengths.max(initial=0.0)
    out: list[tuple] = []
    for query, vector, size, bound in zip(queries["query_id"].to_pylist(), asked, queries["length"].to_pylist(),
                                          queries["bound"].to_pylist()):
        left = ids != query
        reach = size * longest
        if bound is not None and reach > 0:
            least = bound / reach
            if least > 1 + 1e-9:
                continue
            if least >= BAND_FROM:
                # Within an angle of the query, a vector's angle to any axis differs from the query's by no more.
                axis = int(np.abs(vector).argmax())
                spread, angle = np.arccos(min(1.0, least)), np.arccos(np.clip(vector[axis] / size, -1, 1))
                along = rows[:, axis] / np.maximum(lengths, 1e-300)
                left &= along >= np.cos(min(np.pi, angle + spread)) - 1e-9
                left &= along <= np.cos(max(0.0, angle - spread)) + 1e-9
            elif bound > 0:
                left &= lengths * size >= bound * (1 - 1e-9)
        found = np.flatnonzero(left)
        scores = (rows[found] @ vector).astype(np.int64)
        best = np.lexsort((ids[found], -scores))[:k]
        out += zip([query] * len(best), ids[found][best].tolist(), scores[best].tolist())
    columns = list(zip(*out)) or [[], [], []]
    return pa.table([pa.array(c, pa.int64()) for c in columns], names)


def _with_bounds(longest: np.ndarray, longest_ids: np.ndarray, width: int, k: int):
    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = _matrix(batch.column("v"), width)
            products = asked.astype(np.float64) @ longest.T
            products[batch.column("query_id").to_numpy()[:, None] == longest_ids[None, :]] = -np.inf
            kth = np.sort(products, axis=1)[:, -k] if products.shape[1] >= k else np.full(len(asked), -np.inf)
            yield batch.append_column("bound", pa.array(kth, pa.float64(), mask=~np.isfinite(kth)))
    return bounds


def nearest_neighbours(vectors: DataFrame, is_query, work_dir: str, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` highest integer inner products of each query vector among all other vectors.

    ``vectors`` has ``vec_id`` (unique) and ``embedding``; ``is_query`` is a condition on ``vec_id``.
    Components are turned into ``floor(scale * x)`` first.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and a query with fewer than ``k`` other
    vectors gets them all.  Unusable vectors (see ``quantized``) take no part; other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = stage(quantized(vectors, scale), f"{work_dir}/vectors")
    total, width = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    width = width or 1
    buckets = -(-total // BUCKET_ROWS) or 1
    # Ranges are cut by id too, so a length that many vectors share spreads over several buckets.
    bucketed = rows.repartitionByRange(buckets, F.desc("length"), "vec_id").withColumn("bucket", F.spark_partition_id())
    top = rows.orderBy(F.desc("length"), "vec_id").limit(LONGEST).toArrow()
    longest, longest_ids = _matrix(top["v"], width).astype(np.float64), top["vec_id"].to_numpy()

    queries = rows.where(is_query).withColumnRenamed("vec_id", "query_id")
    parts = -(-queries.count() // QUERY_ROWS) or 1
    queries = queries.mapInArrow(_with_bounds(longest, longest_ids, width, k),
                                 "query_id long, v array<long>, length double, bound double")
    asked = queries.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts))).withColumn(
        "bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    offered = bucketed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")))
    found = offered.groupBy("bucket", "part").cogroup(asked.groupBy("bucket", "part")).applyInArrow(
        lambda block, queries: _search(block, queries, width, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
