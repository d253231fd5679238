"""Repair of a stored star whose keys were never enforced."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.schema import FACT_KEYS, FACT_REFERENCES, DimensionSpec, Star


@dataclass(frozen=True)
class RepairedStar:
    """``star`` after the repair, fact rows set ``aside``, and which member ids were ``merged`` into which."""

    star: Star
    aside: DataFrame
    merged: DataFrame


def kept_members(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """``member_id`` and ``kept_id``, the smallest id with the same natural key (null equal to null)."""
    same_key = Window.partitionBy(*spec.natural_key)
    return dimension.select(F.col(spec.id_col).alias("member_id"), F.min(spec.id_col).over(same_key).alias("kept_id"))


def repair_star(star: Star) -> RepairedStar:
    """Merge repeated members, keep one fact row per grain and set rows with broken references aside.

    Of fact rows with equal references, the row keeps the smallest id and takes both counts of the largest id,
    as if each later load had replaced them.  Rows with a null reference all stay.
    """
    fact, broken, dimensions, merged = star.fact, F.lit(False), {}, []
    for column, spec in FACT_REFERENCES.items():
        kept = kept_members(star.dimension(spec), spec)
        fact = fact.join(kept.toDF(column, f"_{column}"), column, "left")
        broken |= F.col(column).isNotNull() & F.col(f"_{column}").isNull()
        first = kept.where("member_id = kept_id").select(F.col("member_id").alias(spec.id_col))
        dimensions[spec.name] = star.dimension(spec).join(first, spec.id_col, "left_semi")
        merged.append(kept.where("member_id != kept_id").select(F.lit(spec.table).alias("table_name"), "member_id", "kept_id"))
    counts = ["successes", "failures"]
    linked = fact.where(~broken).select("usage_id", *[F.col(f"_{c}").alias(c) for c in FACT_KEYS], *counts)
    partial = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in FACT_KEYS])
    latest = linked.where(~partial).groupBy(*FACT_KEYS).agg(
        F.min("usage_id").alias("_id"), F.max_by(F.struct(*counts), "usage_id").alias("_counts")
    ).select(F.col("_id").alias("usage_id"), *FACT_KEYS, "_counts.*")
    return RepairedStar(
        star=Star(**dimensions, fact=linked.where(partial).unionByName(latest)),
        aside=fact.where(broken).select(*star.fact.columns),
        merged=reduce(DataFrame.unionByName, merged),
    )
