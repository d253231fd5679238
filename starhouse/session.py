"""Spark session settings suited to warehouse loads and reports."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC days, adaptive execution with skew handling.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "starhouse", **conf: str) -> SparkSession:
    """Create or reuse a session with the defaults above plus ``conf``.

    On a cluster leave ``master`` unset so the launcher decides; the shared
    checkpoint folder comes from the cluster's ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
