"""Cheap summaries of the whole log: distinct counts, heavy hitters, quantiles and samples.

Each is one aggregation with partial (map-side) aggregation, so the cost grows
with the log but no task ever holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.log_fields import is_failure, is_success


def approx_distinct_localities(prepared: DataFrame) -> DataFrame:
    """Per platform, the number of distinct (city, province) pairs it is used from.

    Pairs are made distinct in each task before the shuffle, so the exact count costs little more than a sketch.
    """
    known = prepared.select("platform", "city", "province").dropna()
    return known.distinct().groupBy("platform").agg(F.count(F.lit(1)).cast("double").alias("localities_estimate"))


def heavy_localities(prepared: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Locations carrying at least ``min_share`` of all valid lines, with their line counts.

    Counts come from one grouped count with partial aggregation per task (a few
    thousand groups per unit of data); the total is a scalar subquery.
    """
    total = prepared.agg(F.count(F.lit(1))).scalar()
    per_location = (
        prepared.where(F.col("city").isNotNull() & F.col("province").isNotNull())
        .groupBy("city", "province")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    return per_location.where(F.col("_lines") >= F.lit(min_share) * total).select(
        "city", "province", F.col("_lines").cast("double").alias("lines_estimate")
    )


def daily_attempt_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of daily attempts per platform.

    ``percentile_approx`` returns observed values whose rank error is at most
    1/``accuracy`` of the number of days.
    """
    attempts = (F.col("successes") + F.col("failures")).alias("_attempts")
    return (
        daily.select("platform", attempts)
        .groupBy("platform")
        .agg(F.percentile_approx("_attempts", [0.5, 0.95], accuracy).alias("_q"))
        .select("platform", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p95"))
    )


def bernoulli_sample(df: DataFrame, key: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a hash of ``key``.

    The decision depends only on the row's key and the seed, so a recomputed
    partition keeps the same rows; every stratum keeps its share.
    """
    buckets = 1_000_000
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(buckets))
    return df.where(draw < int(round(fraction * buckets)))


def success_failure_counts() -> list:
    return [
        F.count_if(is_success("success")).cast("long").alias("successes"),
        F.count_if(is_failure("success")).cast("long").alias("failures"),
    ]
