"""End-to-end loads of the connection log into a star, and the reports that follow them.

``run_load`` writes every output of one batch under a new version of a
:class:`~starhouse.sources.store.StarStore` and commits it only when all writes
succeed.  The prepared lines are staged once, and one pass over them yields the members of all
dimensions; the grown dimensions and the fact batch are staged before the upsert, so every
later step reads written files instead of recomputing the plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators import reports
from starhouse.operators.dimensions import FIRST_SEQ, first_lines, load_dimension
from starhouse.operators.facts import fact_batch, fact_with_members, upsert_fact
from starhouse.operators.quality import reconcile
from starhouse.operators.validation import annotate_log, prepare_annotated
from starhouse.schema import DIMENSIONS, EXPORT_ORDER, Star, empty_star
from starhouse.plans.log_reports import _FACT_GROUPS_SQL
from starhouse.plans.log_reports import WITH as _WITH
from starhouse.sources.csv_files import EXPORT_COLUMNS
from starhouse.sources.store import PendingVersion, StarStore
from starhouse.sources.tables import materialize, read_log, read_star
from starhouse.sources.workspace import new_run_dir

@dataclass(frozen=True)
class CommittedLoad:
    store: StarStore
    version: int
    star: Star
    batch: DataFrame
    reconciliation: DataFrame
    quarantine: DataFrame


def write_dimensions(pending: PendingVersion, base: Star, prepared: DataFrame) -> Star:
    """Write the four dimensions of ``base``, grown by the members of ``prepared``, reading those rows once."""
    lines = pending.write("first_lines", first_lines(prepared))
    grown = {spec.name: pending.write(spec.table, load_dimension(
        base.dimension(spec), lines.where(F.col("dimension") == spec.name), spec, FIRST_SEQ)) for spec in DIMENSIONS}
    return base.replace(**grown)


def write_load(
    log: DataFrame, pending: PendingVersion, base: Star, keep_failure_only: bool = False, export: bool = True
) -> CommittedLoad:
    """Write all tables of :func:`run_load` under ``pending`` without committing them."""
    annotated = annotate_log(log)
    pending.write("quarantine", annotated.where(F.col("reason").isNotNull()).select(*log.columns, "reason"))
    prepared = pending.write("prepared_log", prepare_annotated(annotated))
    grown = write_dimensions(pending, base, prepared)
    batch = pending.write("fact_batch", fact_batch(prepared, grown, keep_failure_only))
    fact = pending.write("fact_usage", upsert_fact(grown, batch))
    recon = pending.write("reconciliation", reconcile(prepared, batch))
    if export:
        # Sorted parts, each with a header line; read in name order they give the export's row order.
        pending.write_csv("fact_export", batch.select(*EXPORT_COLUMNS).orderBy(*EXPORT_ORDER))
    return CommittedLoad(pending.store, pending.version, grown.replace(fact=fact), batch, recon, pending.read("quarantine"))


def run_load(
    spark: SparkSession,
    log: DataFrame,
    store: StarStore,
    base: Star | None = None,
    keep_failure_only: bool = False,
    export: bool = True,
    label: str = "",
) -> CommittedLoad:
    """Load raw log lines into ``base`` (the store's current star, or an empty one).

    Written under the new version: ``quarantine`` (refused lines with their reason),
    ``prepared_log``, the four grown dimensions, ``fact_batch`` (the keyed
    aggregate), ``fact_usage`` (after the upsert), ``reconciliation`` and, with
    ``export``, the CSV ``fact_export``.  All of them become visible together.
    """
    if base is None:
        base = store.read_star() if store.latest_version() is not None else empty_star(spark)
    pending = store.begin()
    load = write_load(log, pending, base, keep_failure_only, export)
    pending.commit(label)
    return load


def initial_load(spark: SparkSession, data_dir: str, keep_failure_only: bool = False, export: bool = True) -> CommittedLoad:
    """Load a data folder's whole log into an empty star in a fresh store."""
    store = StarStore(spark, new_run_dir(spark, "star"))
    return run_load(spark, read_log(spark, data_dir), store, empty_star(spark), keep_failure_only, export, label="initial")


def first_load_fact(load: CommittedLoad) -> DataFrame:
    """Fact rows of a first load with their ids, grain columns and counts."""
    keys = ["date_id", "location_id", "platform_id", "device_id"]
    return load.star.fact.join(load.batch.select(*keys, "quarter", "city", "province", "platform", "device"), keys).select(
        "usage_id", *keys, "quarter", "city", "province", "platform", "device", "successes", "failures"
    )


def star_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole load of the log into an empty star; one row per fact row with its ids and grain."""
    return first_load_fact(initial_load(spark, data_dir))


def log_quarter_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship report: load the log into an empty star, then rank quarter numbers by attempts."""
    load = initial_load(spark, data_dir)
    return reports.quarter_ranking(load.star.fact, load.star.date)


def log_connection_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status view over a fresh load of the log, stored as the named table ``connection_status``."""
    load = initial_load(spark, data_dir)
    view = reports.connection_status(load.star)
    stored = materialize(view, f"{load.store.root}/connection_status", "connection_status")
    return stored.orderBy(*[F.asc_nulls_last(c) for c in ("device", "quarter", "city", "province", "platform")])


def log_top_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five platforms after a fresh load, read from the refreshed status view."""
    return reports.top_platforms(log_connection_status(spark, data_dir))


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the keyed aggregate of a first load as CSV and return the file read back by header."""
    from starhouse.sources.csv_files import read_export

    load = initial_load(spark, data_dir)
    return read_export(spark, load.store.paths()["fact_export"])


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success and failure totals of the log against the fact batch, as written next to the loaded star."""
    return initial_load(spark, data_dir, export=False).reconciliation


def star_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log as one batch into the stored star; every fact row with the members it references."""
    store = StarStore(spark, new_run_dir(spark, "star"))
    load = run_load(spark, read_log(spark, data_dir), store, read_star(spark, data_dir), label="incremental")
    return fact_with_members(load.star)


# The first load written as one SQL statement (DuckDB dialect): member ids are the
# smallest seq of their key; fact ids follow the export order of the grain.

_FIRST_LOAD_SQL = _WITH + _FACT_GROUPS_SQL + """,
loc AS (SELECT city, province, min(seq) AS location_id FROM prepared
        WHERE city IS NOT NULL OR province IS NOT NULL GROUP BY city, province),
plat AS (SELECT platform, min(seq) AS platform_id FROM prepared WHERE platform IS NOT NULL GROUP BY platform),
dev AS (SELECT device, min(seq) AS device_id FROM prepared WHERE device IS NOT NULL GROUP BY device),
qd AS (SELECT quarter, min(seq) AS date_id FROM prepared WHERE event_day IS NOT NULL GROUP BY quarter),
loaded AS (
  SELECT row_number() OVER (ORDER BY f.device, f.city, f.province, f.quarter, f.platform) AS usage_id,
         qd.date_id, loc.location_id, plat.platform_id, dev.device_id,
         f.quarter, f.city, f.province, f.platform, f.device, f.successes, f.failures
  FROM fact f JOIN qd USING (quarter) JOIN loc USING (city, province) JOIN plat USING (platform)
       JOIN dev USING (device)
)"""

STAR_INITIAL_LOAD_SQL = _FIRST_LOAD_SQL + "\nSELECT * FROM loaded"

LOG_QUARTER_RANKING_SQL = _FIRST_LOAD_SQL + """
SELECT CAST(rank() OVER (ORDER BY sum(successes + failures) DESC) AS BIGINT) AS rank,
       CAST(sum(successes + failures) AS BIGINT) AS total_attempts, quarter
FROM loaded GROUP BY quarter"""

LOG_CONNECTION_STATUS_SQL = _FIRST_LOAD_SQL + """
SELECT quarter, city, province, platform, device, successes + failures AS total_attempts,
       CASE WHEN successes > 5 AND failures < 5 THEN 'Actualizado' ELSE 'No actualizado' END AS status
FROM loaded"""

LOG_TOP_PLATFORMS_SQL = _FIRST_LOAD_SQL + """
SELECT platform, CAST(sum(successes + failures) AS BIGINT) AS total_attempts,
       CAST(rank() OVER (ORDER BY sum(successes + failures) DESC) AS BIGINT) AS rank
FROM loaded GROUP BY platform ORDER BY rank, platform LIMIT 5"""

RECONCILE_TOTALS_SQL = _WITH + _FACT_GROUPS_SQL + """,
src AS (SELECT count_if(coalesce(success = 1, false)) AS successes, count_if(coalesce(success = 0, false)) AS failures FROM prepared),
fct AS (SELECT coalesce(sum(successes), 0) AS successes, coalesce(sum(failures), 0) AS failures FROM fact)
SELECT 'successes' AS measure, src.successes AS source_total, fct.successes AS fact_total,
       src.successes - fct.successes AS difference FROM src, fct
UNION ALL
SELECT 'failures', src.failures, fct.failures, src.failures - fct.failures FROM src, fct"""

CSV_EXPORT_SQL = _FIRST_LOAD_SQL + """
SELECT device, city, province, quarter, platform, successes, failures, date_id, location_id, platform_id, device_id
FROM loaded"""
