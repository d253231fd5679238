"""Exploration jobs over the whole log: sketches, samples, graph components and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.operators import approx, graph, log_analytics, models
from starhouse.operators.validation import ANNOTATED_LOG_SQL
from starhouse.plans.log_reports import prepared_log


def approx_distinct_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct locations per platform (exact for small counts)."""
    return approx.approx_distinct_localities(prepared_log(spark, data_dir))


def approx_heavy_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations carrying at least one percent of all valid attempts, with their line counts."""
    return approx.heavy_localities(prepared_log(spark, data_dir))


def approx_daily_attempt_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of daily attempts per platform."""
    return approx.daily_attempt_quantiles(log_analytics.daily_platform_attempts(prepared_log(spark, data_dir)))


def stratified_log_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-percent sample of valid lines drawn independently within every platform."""
    prepared = prepared_log(spark, data_dir).where("platform IS NOT NULL").select("seq", "platform")
    return approx.bernoulli_sample(prepared, "seq", 0.01)


def platform_device_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of platforms and device types linked by shared attempts."""
    return graph.platform_device_components(prepared_log(spark, data_dir))


# Components by a recursive closure over the edge list (DuckDB dialect).
PLATFORM_DEVICE_COMPONENTS_SQL = "WITH RECURSIVE " + ANNOTATED_LOG_SQL + """,
nodes AS (SELECT DISTINCT 'platform:' || platform AS node FROM prepared WHERE platform IS NOT NULL
          UNION SELECT DISTINCT 'device:' || device FROM prepared WHERE device IS NOT NULL),
e AS (SELECT DISTINCT 'platform:' || platform AS a, 'device:' || device AS b FROM prepared
      WHERE platform IS NOT NULL AND device IS NOT NULL),
edges AS (SELECT a, b FROM e UNION SELECT b, a FROM e UNION SELECT node, node FROM nodes),
reach AS (SELECT a AS node, b AS other FROM edges
          UNION SELECT r.node, e.b FROM reach r JOIN edges e ON r.other = e.a)
SELECT split_part(node, ':', 1) AS node_type, substr(node, length(split_part(node, ':', 1)) + 2) AS name,
       min(other) AS component
FROM reach GROUP BY node"""


def failure_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success probability of each 2025 attempt from a model trained on earlier attempts."""
    return models.failure_predictor(prepared_log(spark, data_dir))


def location_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations grouped into clusters by platform mix and failure rate."""
    return models.location_profile_clusters(prepared_log(spark, data_dir))


def attempts_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next quarter's attempts per platform from the log's quarterly history."""
    return models.attempts_forecast(prepared_log(spark, data_dir))

