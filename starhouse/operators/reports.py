"""Reports over the star: rankings, per-attribute totals and the status view.

Each report joins the fact to the dimensions it needs, aggregates, and only then
ranks or sorts.  Ranks use an unpartitioned window, which is acceptable because
it runs over a handful of aggregated rows (quarters, platforms), never over fact
or log rows.  Null ordering is stated explicitly everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.log_fields import total_attempts, update_status
from starhouse.schema import GRAIN, Star


def rank_desc(measure: str) -> Column:
    """Rank by descending ``measure``: ties share a rank and leave a gap; null ranks first."""
    return F.rank().over(Window.orderBy(F.desc_nulls_first(measure))).cast("long")


def star_join(star: Star) -> DataFrame:
    """Each fact row with its date, location, platform and device attributes (inner joins)."""
    return (
        star.fact.join(star.date, "date_id")
        .join(star.location, "location_id")
        .join(star.platform, "platform_id")
        .join(star.device, "device_id")
    )


def fact_device_join(star: Star) -> DataFrame:
    """Fact rows with the device type and system of a matching device."""
    return star.fact.join(star.device, "device_id").select(
        "usage_id", "device_id", "device", "os", "successes", "failures"
    )


def quarter_ranking(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Quarter numbers ranked by total attempts, all years pooled: rank, total_attempts, quarter."""
    per_quarter = fact.join(dates, "date_id").groupBy("quarter").agg(
        F.sum(total_attempts("successes", "failures")).cast("long").alias("total_attempts")
    )
    return per_quarter.select(rank_desc("total_attempts").alias("rank"), "total_attempts", "quarter").orderBy(
        "rank", F.asc_nulls_last("quarter")
    )


def sum_by_os(star: Star, measure: str) -> DataFrame:
    """Sum of ``measure`` per operating system of the device dimension, sorted by os, null last."""
    return (
        star.fact.join(star.device, "device_id")
        .groupBy("os")
        .agg(F.sum(measure).cast("long").alias(measure))
        .orderBy(F.asc_nulls_last("os"))
    )


def connection_status(star: Star) -> DataFrame:
    """Attempts and update status per quarter, city, province, platform and device, sorted by device."""
    grouped = star_join(star).groupBy(*GRAIN).agg(
        F.sum("successes").cast("long").alias("_ok"), F.sum("failures").cast("long").alias("_ko")
    )
    return grouped.select(
        *GRAIN,
        total_attempts("_ok", "_ko").alias("total_attempts"),
        update_status("_ok", "_ko").alias("status"),
    ).orderBy(F.asc_nulls_last("device"), *[F.asc_nulls_last(c) for c in GRAIN if c != "device"])


def platform_totals(view: DataFrame) -> DataFrame:
    """The status view re-aggregated per platform and ranked: platform, total_attempts, rank."""
    per_platform = view.groupBy("platform").agg(F.sum("total_attempts").cast("long").alias("total_attempts"))
    return per_platform.select("platform", "total_attempts", rank_desc("total_attempts").alias("rank")).orderBy(
        "rank", F.asc_nulls_last("platform")
    )


def top_k(df: DataFrame, k: int, order: list[Column | str]) -> DataFrame:
    """The first ``k`` rows in ``order``; ties at the cut are decided by the later sort columns."""
    return df.orderBy(*order).limit(k)


def top_platforms(view: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` platforms with most attempts in the status view, ties cut by name."""
    return top_k(platform_totals(view), k, ["rank", F.asc_nulls_last("platform")])


def attempts_by_province(star: Star) -> DataFrame:
    """Successes, failures and attempts per province of the location dimension."""
    return star.fact.join(star.location, "location_id").groupBy("province").agg(
        F.sum("successes").cast("long").alias("successes"),
        F.sum("failures").cast("long").alias("failures"),
        F.sum(total_attempts("successes", "failures")).cast("long").alias("total_attempts"),
    )


def status_from_fact(fact_rows: DataFrame) -> DataFrame:
    """Status view rows from fact rows that already carry their grain (one row per grain)."""
    return fact_rows.select(
        *GRAIN,
        total_attempts("successes", "failures").alias("total_attempts"),
        update_status("successes", "failures").alias("status"),
    ).orderBy(F.asc_nulls_last("device"), *[F.asc_nulls_last(c) for c in GRAIN if c != "device"])


def ranking_from_fact(fact_rows: DataFrame) -> DataFrame:
    """Quarter ranking from fact rows that already carry their quarter."""
    per_quarter = fact_rows.groupBy("quarter").agg(
        F.sum(total_attempts("successes", "failures")).cast("long").alias("total_attempts")
    )
    return per_quarter.select(rank_desc("total_attempts").alias("rank"), "total_attempts", "quarter").orderBy(
        "rank", F.asc_nulls_last("quarter")
    )
