"""Validation and typing of raw log lines.

A line is refused, with a reason, when its day is not a real calendar day, its
locality has three or more parts, or one of its text attributes exceeds the
warehouse's length limit.  Refused lines are quarantined; every other line is
typed into the prepared form the loads use.  All of this is narrow (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions.log_fields import (
    city_of,
    date_parts,
    locality_parts,
    missing_to_null,
    parse_event_day,
    province_of,
    too_long,
)

REASON_BAD_DATE = "bad_date"
REASON_BAD_LOCALITY = "bad_locality"
REASON_TOO_LONG = "too_long"

PREPARED_COLUMNS = (
    "seq", "event_day", "day", "month", "year", "quarter",
    "city", "province", "platform", "device", "os", "success",
)


def annotate_log(log: DataFrame) -> DataFrame:
    """Add cleaned and typed fields and the refusal ``reason`` (null for a valid line).

    Added columns: ``_date_text``, ``_locality``, ``_parts`` (scratch), ``event_day``,
    ``city``, ``province``; ``platform``, ``device`` and ``os`` are replaced by their
    cleaned text (missing tokens become null).
    """
    date_text = missing_to_null("event_date")
    locality = missing_to_null("locality")
    annotated = log.withColumns(
        {
            "_date_text": date_text,
            "_locality": locality,
            "platform": missing_to_null("platform"),
            "device": missing_to_null("device"),
            "os": missing_to_null("os"),
        }
    ).withColumns(
        {
            "event_day": parse_event_day("_date_text"),
            "_parts": locality_parts("_locality"),
        }
    ).withColumns(
        {
            "city": city_of(F.col("_parts")),
            "province": province_of(F.col("_parts")),
        }
    )
    bad_date = F.col("_date_text").isNotNull() & F.col("event_day").isNull()
    bad_locality = F.coalesce(F.size("_parts") >= 3, F.lit(False))
    long_text = too_long("city") | too_long("province") | too_long("platform") | too_long("device") | too_long("os")
    reason: Column = (
        F.when(bad_date, F.lit(REASON_BAD_DATE))
        .when(bad_locality, F.lit(REASON_BAD_LOCALITY))
        .when(long_text, F.lit(REASON_TOO_LONG))
    )
    return annotated.withColumn("reason", reason)


def invalid_rows(log: DataFrame) -> DataFrame:
    """Log lines the load must refuse: ``seq`` and the first reason that applies."""
    return annotate_log(log).where(F.col("reason").isNotNull()).select("seq", "reason")


def prepare_annotated(annotated: DataFrame, *extra: str) -> DataFrame:
    """Prepared rows from the output of :func:`annotate_log` (valid lines only), with ``extra`` log columns."""
    parts = date_parts("event_day")
    return (
        annotated.where(F.col("reason").isNull())
        .withColumns(parts)
        .select(*PREPARED_COLUMNS, *extra)
    )


def prepare_log(log: DataFrame) -> DataFrame:
    """Each valid log line as typed fields: day and its parts, city, province, names and flag."""
    return prepare_annotated(annotate_log(log))


def _missing_sql(col: str) -> str:
    tokens = ", ".join("'" + t + "'" for t in ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"))
    return f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END"


# The same validation and typing written as SQL common table expressions (DuckDB
# dialect): ``annotated`` holds every line with its reason, ``prepared`` the valid
# lines.  Used to check the DataFrame code against an independent statement.
ANNOTATED_LOG_SQL = f"""
cleaned AS (
  SELECT seq, source_file, received_at, event_date, locality, platform, success,
         {_missing_sql('event_date')} AS date_text,
         {_missing_sql('locality')} AS loc,
         {_missing_sql('platform')} AS platform_c,
         {_missing_sql('device')} AS device_c,
         {_missing_sql('os')} AS os_c
  FROM connection_log
),
typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
              THEN try_strptime(date_text, '%Y-%m-%d')::DATE END AS event_day,
         string_split(loc, ', ') AS parts
  FROM cleaned
),
annotated AS (
  SELECT *, parts[1] AS city, parts[2] AS province,
         CASE WHEN date_text IS NOT NULL AND event_day IS NULL THEN 'bad_date'
              WHEN len(parts) >= 3 THEN 'bad_locality'
              WHEN length(parts[1]) > 255 OR length(parts[2]) > 255 OR length(platform_c) > 255
                   OR length(device_c) > 255 OR length(os_c) > 255 THEN 'too_long'
         END AS reason
  FROM typed
),
prepared AS (
  SELECT seq, event_day, CAST(day(event_day) AS INTEGER) AS day, CAST(month(event_day) AS INTEGER) AS month,
         CAST(year(event_day) AS INTEGER) AS year, CAST(quarter(event_day) AS INTEGER) AS quarter,
         city, province, platform_c AS platform, device_c AS device, os_c AS os, success, received_at
  FROM annotated WHERE reason IS NULL
)"""
