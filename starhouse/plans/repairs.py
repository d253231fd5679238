"""Repairing the stored star of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.operators.repair import repair_star
from starhouse.sources.store import StarStore
from starhouse.sources.tables import read_star
from starhouse.sources.workspace import new_run_dir


def repaired_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored star into a new store and return its fact rows.

    The five tables, ``fact_aside`` (rows with broken references) and ``merged_members`` are accepted together.
    """
    repaired = repair_star(read_star(spark, data_dir))
    store = StarStore(spark, new_run_dir(spark, "repaired-star"))
    store.commit(repaired.star.tables() | {"fact_aside": repaired.aside, "merged_members": repaired.merged}, label="repair")
    return store.read("fact_usage")


REPAIRED_FACT_SQL = """
WITH dates AS (SELECT date_id AS id, min(date_id) OVER (PARTITION BY day, month, year) AS kept FROM dim_date),
locations AS (SELECT location_id AS id, min(location_id) OVER (PARTITION BY city, province) AS kept FROM dim_location),
platforms AS (SELECT platform_id AS id, min(platform_id) OVER (PARTITION BY platform) AS kept FROM dim_platform),
devices AS (SELECT device_id AS id, min(device_id) OVER (PARTITION BY device) AS kept FROM dim_device),
linked AS (
  SELECT usage_id, d.kept AS date_id, l.kept AS location_id, p.kept AS platform_id, v.kept AS device_id, successes, failures
  FROM fact_usage f LEFT JOIN dates d ON f.date_id = d.id LEFT JOIN locations l ON f.location_id = l.id
       LEFT JOIN platforms p ON f.platform_id = p.id LEFT JOIN devices v ON f.device_id = v.id
  WHERE (f.date_id IS NULL OR d.id IS NOT NULL) AND (f.location_id IS NULL OR l.id IS NOT NULL)
    AND (f.platform_id IS NULL OR p.id IS NOT NULL) AND (f.device_id IS NULL OR v.id IS NOT NULL))
SELECT * FROM linked WHERE date_id IS NULL OR location_id IS NULL OR platform_id IS NULL OR device_id IS NULL
UNION ALL
SELECT min(usage_id) OVER (PARTITION BY date_id, location_id, platform_id, device_id), date_id, location_id, platform_id,
       device_id, successes, failures
FROM linked
WHERE date_id IS NOT NULL AND location_id IS NOT NULL AND platform_id IS NOT NULL AND device_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date_id, location_id, platform_id, device_id ORDER BY usage_id DESC) = 1"""
