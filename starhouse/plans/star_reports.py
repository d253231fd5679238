"""Jobs over the stored star of a data folder: reports, joins and integrity checks.

Each job takes ``(spark, data_dir)`` and returns one DataFrame; the ``*_SQL``
constants state the same result as a SQL statement (DuckDB dialect) for tests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators import quality, reports
from starhouse.operators.validation import invalid_rows
from starhouse.sources.tables import materialize, read_log, read_star
from starhouse.sources.workspace import new_run_dir


def quarter_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter numbers ranked by total attempts in the stored star, all years pooled."""
    star = read_star(spark, data_dir)
    return reports.quarter_ranking(star.fact, star.date)


QUARTER_RANKING_SQL = """
SELECT CAST(rank() OVER (ORDER BY sum(f.successes + f.failures) DESC NULLS FIRST) AS BIGINT) AS rank,
       CAST(sum(f.successes + f.failures) AS BIGINT) AS total_attempts, d.quarter
FROM fact_usage f JOIN dim_date d ON f.date_id = d.date_id
GROUP BY d.quarter"""


def successes_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful connections per operating system of the device dimension."""
    return reports.sum_by_os(read_star(spark, data_dir), "successes")


SUCCESSES_BY_OS_SQL = """
SELECT d.os, CAST(sum(f.successes) AS BIGINT) AS successes
FROM fact_usage f JOIN dim_device d ON f.device_id = d.device_id GROUP BY d.os"""


def failures_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed connection attempts per operating system of the device dimension."""
    return reports.sum_by_os(read_star(spark, data_dir), "failures")


FAILURES_BY_OS_SQL = """
SELECT d.os, CAST(sum(f.failures) AS BIGINT) AS failures
FROM fact_usage f JOIN dim_device d ON f.device_id = d.device_id GROUP BY d.os"""


def connection_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status view over the stored star, stored as the named table ``connection_status``.

    Calling the job again writes a fresh copy and points the view name at it.
    """
    view = reports.connection_status(read_star(spark, data_dir))
    stored = materialize(view, new_run_dir(spark, "connection_status"), "connection_status")
    return stored.orderBy(*[F.asc_nulls_last(c) for c in ("device", "quarter", "city", "province", "platform")])


def top_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five platforms with most attempts, read from the refreshed status view, ties cut by name."""
    return reports.top_platforms(connection_status(spark, data_dir))


def platform_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status view re-aggregated to one ranked row per platform."""
    return reports.platform_totals(connection_status(spark, data_dir))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored fact row with the attributes of its date, location, platform and device."""
    return reports.star_join(read_star(spark, data_dir)).select(
        "usage_id", "quarter", "day", "month", "year", "city", "province",
        "platform", "first_connection", "device", "os", "successes", "failures",
    )


STAR_JOIN_SQL = """
SELECT f.usage_id, t.quarter, t.day, t.month, t.year, u.city, u.province, p.platform, p.first_connection,
       d.device, d.os, f.successes, f.failures
FROM fact_usage f JOIN dim_date t USING (date_id) JOIN dim_location u USING (location_id)
     JOIN dim_platform p USING (platform_id) JOIN dim_device d USING (device_id)"""


def fact_device_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fact rows with the device type and system of their device."""
    return reports.fact_device_join(read_star(spark, data_dir))


FACT_DEVICE_JOIN_SQL = """
SELECT f.usage_id, f.device_id, d.device, d.os, f.successes, f.failures
FROM fact_usage f JOIN dim_device d USING (device_id)"""


def attempts_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successes, failures and attempts per province of the location dimension."""
    return reports.attempts_by_province(read_star(spark, data_dir))


ATTEMPTS_BY_PROVINCE_SQL = """
SELECT l.province, CAST(sum(f.successes) AS BIGINT) AS successes, CAST(sum(f.failures) AS BIGINT) AS failures,
       CAST(sum(f.successes + f.failures) AS BIGINT) AS total_attempts
FROM fact_usage f JOIN dim_location l USING (location_id) GROUP BY l.province"""


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ungrouped totals of the stored fact."""
    return quality.totals(read_star(spark, data_dir).fact)


GLOBAL_TOTALS_SQL = """
SELECT count(*) AS fact_rows, CAST(coalesce(sum(successes), 0) AS BIGINT) AS successes,
       CAST(coalesce(sum(failures), 0) AS BIGINT) AS failures,
       count_if(successes IS NULL OR failures IS NULL) AS null_measure_rows
FROM fact_usage"""


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate ids of the stored star that are null or held by more than one row."""
    return quality.star_primary_keys(read_star(spark, data_dir))


CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {c} AS id, count(*) AS row_count FROM {t} GROUP BY {c} "
    f"HAVING {c} IS NULL OR count(*) > 1"
    for t, c in quality.PRIMARY_KEYS.items()
)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys and fact grains held by more than one stored row (keys with a null exempt)."""
    return quality.star_unique_keys(read_star(spark, data_dir))


CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, [{', '.join(f'CAST({c} AS VARCHAR)' for c in cols)}] AS key_values, "
    f"count(*) AS row_count FROM {t} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in cols)} "
    f"GROUP BY {', '.join(cols)} HAVING count(*) > 1"
    for t, cols in quality.UNIQUE_KEYS.items()
)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact references to dimension rows that do not exist."""
    return quality.star_foreign_keys(read_star(spark, data_dir))


CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT usage_id, '{c}' AS column_name, {c} AS value FROM fact_usage f WHERE {c} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {t} d WHERE d.{c} = f.{c})"
    for c, t in (("date_id", "dim_date"), ("location_id", "dim_location"),
                 ("platform_id", "dim_platform"), ("device_id", "dim_device"))
)


def check_text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text attributes over 255 characters in the stored dimensions and in the log batch."""
    return quality.star_text_lengths(read_star(spark, data_dir), read_log(spark, data_dir))


def _length_sql(table: str, id_col: str, cols: tuple[str, ...], source: str | None = None) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, {id_col} AS row_id, '{c}' AS column_name, "
        f"CAST(length({c}) AS INTEGER) AS length FROM {source or table} WHERE length({c}) > 255"
        for c in cols
    )


CHECK_TEXT_LENGTH_SQL = (
    "WITH log_cells AS (SELECT seq, parts[1] AS city, parts[2] AS province, platform, device, os FROM ("
    "SELECT seq, string_split(CASE WHEN locality IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', "
    "'None', '<NA>', '#N/A') THEN NULL ELSE locality END, ', ') AS parts, platform, device, os "
    "FROM connection_log) WHERE parts IS NULL OR len(parts) <= 2) "
    + " UNION ALL ".join(
        [
            _length_sql("dim_location", "location_id", ("city", "province")),
            _length_sql("dim_platform", "platform_id", ("platform", "first_connection")),
            _length_sql("dim_device", "device_id", ("device", "os")),
            _length_sql("connection_log", "seq", ("city", "province", "platform", "device", "os"), "log_cells"),
        ]
    )
)


# The checks summarised by star_integrity_summary, with the tables each covers.
SUMMARY_CHECKS = (
    ("primary_key", ("dim_location", "dim_platform", "dim_device", "dim_date", "fact_usage")),
    ("unique", ("dim_location", "dim_platform", "dim_device", "dim_date", "fact_usage")),
    ("foreign_key", ("fact_usage",)),
    ("text_length", ("dim_location", "dim_platform", "dim_device", "connection_log")),
    ("invalid_row", ("connection_log",)),
)


def star_integrity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many violations each integrity check finds in each table of the star and the log."""
    star = read_star(spark, data_dir)
    log = read_log(spark, data_dir)
    found = [
        quality.star_primary_keys(star).select(F.lit("primary_key").alias("check"), "table_name"),
        quality.star_unique_keys(star).select(F.lit("unique").alias("check"), "table_name"),
        quality.star_foreign_keys(star).select(F.lit("foreign_key").alias("check"), F.lit("fact_usage").alias("table_name")),
        quality.star_text_lengths(star, log).select(F.lit("text_length").alias("check"), "table_name"),
        invalid_rows(log).select(F.lit("invalid_row").alias("check"), F.lit("connection_log").alias("table_name")),
    ]
    counts = reduce(lambda a, b: a.unionByName(b), found).groupBy("check", "table_name").agg(
        F.count(F.lit(1)).alias("violations")
    )
    expected = spark.createDataFrame(
        [(check, table) for check, tables in SUMMARY_CHECKS for table in tables], "check string, table_name string"
    )
    return expected.join(counts, ["check", "table_name"], "left").select(
        "check", "table_name", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations")
    )
