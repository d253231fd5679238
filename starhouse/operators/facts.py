"""Fact aggregation, key lookup and upsert.

The load aggregates prepared rows to the grain (quarter number, city, province,
platform, device) in one pass with two conditional counts, so the only shuffle
carries partial aggregates, whatever the skew of a key.  Natural keys then
resolve to surrogate ids by joins against the dimensions, and the batch is
upserted into the stored fact by its four ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions.log_fields import is_failure, is_success
from starhouse.operators.keys import max_id, with_positions
from starhouse.schema import (
    DATE,
    DEVICE,
    EXPORT_ORDER,
    FACT_KEYS,
    GRAIN,
    LOCATION,
    MEASURES,
    PLATFORM,
    DimensionSpec,
    Star,
)


def grain_rows(prepared: DataFrame) -> DataFrame:
    """Prepared rows whose five grain columns are all non-null."""
    cond = F.lit(True)
    for c in GRAIN:
        cond = cond & F.col(c).isNotNull()
    return prepared.where(cond)


def fact_build(prepared: DataFrame, keep_failure_only: bool = False) -> DataFrame:
    """Successes and failures per grain.

    Only groups with at least one success are kept, as the load does; with
    ``keep_failure_only`` every group with at least one success or failure is kept.
    """
    counted = grain_rows(prepared).groupBy(*GRAIN).agg(
        F.count_if(is_success("success")).cast("long").alias("successes"),
        F.count_if(is_failure("success")).cast("long").alias("failures"),
    )
    if keep_failure_only:
        return counted.where((F.col("successes") + F.col("failures")) >= 1)
    return counted.where(F.col("successes") >= 1)


def key_map(dim: DataFrame, spec: DimensionSpec, on: tuple[str, ...] | None = None) -> DataFrame:
    """Natural key (or ``on``) to the smallest id having it; one row per key."""
    on = on or spec.natural_key
    return dim.where(F.col(spec.id_col).isNotNull()).groupBy(*on).agg(F.min(spec.id_col).alias(spec.id_col))


def quarter_key_map(dates: DataFrame) -> DataFrame:
    """Quarter number to the smallest date id of that quarter (at most four rows)."""
    return key_map(dates.where(F.col("quarter").isNotNull()), DATE, ("quarter",))


def lookup_keys(batch: DataFrame, star: Star) -> DataFrame:
    """Attach the four surrogate ids to fact batch rows; null where no member matches.

    Equal text matches; several matching members give the smallest id; never more
    than one output row per batch row.  The quarter map has at most four rows and
    is broadcast; the other maps are left to the planner, which broadcasts them
    when their measured size allows.
    """
    with_date = batch.join(F.broadcast(quarter_key_map(star.date)), "quarter", "left")
    with_loc = with_date.join(key_map(star.location, LOCATION), ["city", "province"], "left")
    with_plat = with_loc.join(key_map(star.platform, PLATFORM), ["platform"], "left")
    return with_plat.join(key_map(star.device, DEVICE), ["device"], "left")


def upsert(
    existing: DataFrame,
    batch: DataFrame,
    keys: tuple[str, ...] = FACT_KEYS,
    measures: tuple[str, ...] = MEASURES,
    id_col: str = "usage_id",
    new_order: list[str | Column] | None = None,
) -> DataFrame:
    """Upsert ``batch`` into ``existing`` by ``keys``.

    Every stored row whose keys equal a batch row's takes that row's measures
    (replaced, not added) and keeps its id; batch rows matching no stored row are
    added with new ids above every stored id, numbered in ``new_order`` (default
    ``keys``); other stored rows stay as they are.  Batch keys must be unique and
    non-null.  Null stored keys never match.
    """
    new_order = new_order or list(keys)
    incoming = batch.select(*keys, *[F.col(m).alias(f"_new_{m}") for m in measures], F.lit(True).alias("_hit"))
    updated = existing.join(incoming, list(keys), "left").select(
        id_col,
        *keys,
        *[F.when(F.col("_hit"), F.col(f"_new_{m}")).otherwise(F.col(m)).alias(m) for m in measures],
    )
    added = batch.join(existing.select(*keys), list(keys), "left_anti")
    numbered = with_positions(added, new_order, id_col, base=max_id(existing, id_col))
    return updated.unionByName(numbered.select(id_col, *keys, *measures))


def fact_batch(prepared: DataFrame, star: Star, keep_failure_only: bool = False) -> DataFrame:
    """The keyed aggregate of a batch: grain, measures and the four ids from ``star``."""
    return lookup_keys(fact_build(prepared, keep_failure_only), star)


def upsert_fact(star: Star, batch: DataFrame) -> DataFrame:
    """Upsert a keyed fact batch into the star's fact; new rows numbered in export order."""
    return upsert(star.fact, batch, new_order=list(EXPORT_ORDER))


def fact_with_members(star: Star) -> DataFrame:
    """Each fact row with the city, province, platform and device it references (null when none)."""
    return (
        star.fact.join(star.location.select("location_id", "city", "province"), "location_id", "left")
        .join(star.platform.select("platform_id", "platform"), "platform_id", "left")
        .join(star.device.select("device_id", "device"), "device_id", "left")
        .select("usage_id", *FACT_KEYS, *MEASURES, "city", "province", "platform", "device")
    )
