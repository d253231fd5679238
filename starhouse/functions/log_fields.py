"""Column expressions for the fields of a connection-log line.

All of these are built from Spark's own functions so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "no value" in a delivered log, compared exactly (no trimming).
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# Separator between city and province inside a locality.
LOCALITY_SEPARATOR = ", "

# Longest text the warehouse stores in one attribute, in characters.
MAX_TEXT_LENGTH = 255

# A day written as four-digit year, one- or two-digit month and day, joined by '-'.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# Status thresholds of the connection status view (both strict).
UPDATED_MIN_SUCCESSES = 5
UPDATED_MAX_FAILURES = 5
STATUS_UPDATED = "Actualizado"
STATUS_NOT_UPDATED = "No actualizado"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str) -> Column:
    """The text itself, or null when it is one of the missing-value tokens."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def parse_event_day(text: Column | str) -> Column:
    """Parse a ``yyyy-M-d`` day; null for null or for text that is not a real calendar day."""
    text = _col(text)
    return F.when(text.rlike(DATE_TEXT_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def locality_parts(locality: Column | str) -> Column:
    """The locality split at every exact ', ' (no trimming, empty parts kept)."""
    return F.split(_col(locality), LOCALITY_SEPARATOR, -1)


def city_of(parts: Column) -> Column:
    """First part of a split locality, null when the locality is null."""
    return F.get(parts, 0)


def province_of(parts: Column) -> Column:
    """Second part of a split locality, null when there is none."""
    return F.get(parts, 1)


def date_parts(day: Column | str) -> dict[str, Column]:
    """Day of month, month, year and calendar quarter of a date column."""
    day = _col(day)
    return {"day": F.dayofmonth(day), "month": F.month(day), "year": F.year(day), "quarter": F.quarter(day)}


def utc_day(time: Column | str) -> Column:
    """Calendar day of a point in time in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(time)) / 86400).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Start of the UTC hour that a point in time lies in, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(time)) / 3600) * 3600)


def is_success(flag: Column | str) -> Column:
    """True only for the flag value 1 (null and other values are not successes)."""
    return F.coalesce(_col(flag) == 1, F.lit(False))


def is_failure(flag: Column | str) -> Column:
    """True only for the flag value 0 (null and other values are not failures)."""
    return F.coalesce(_col(flag) == 0, F.lit(False))


def failure_flag(flag: Column | str) -> Column:
    """1 when the flag is exactly 0, else 0."""
    return F.when(is_failure(flag), 1).otherwise(0)


def flag_to_text(flag: Column | str) -> Column:
    """The numeric flag as decimal text, null stays null."""
    return _col(flag).cast("string")


def total_attempts(successes: Column | str, failures: Column | str) -> Column:
    """Successes plus failures; null when either is null."""
    return _col(successes) + _col(failures)


def update_status(
    successes: Column | str,
    failures: Column | str,
    ok_above: int = UPDATED_MIN_SUCCESSES,
    ko_below: int = UPDATED_MAX_FAILURES,
) -> Column:
    """'Actualizado' when successes > ok_above and failures < ko_below, otherwise 'No actualizado'.

    An unknown (null) comparison takes the 'No actualizado' branch.
    """
    ok = _col(successes)
    ko = _col(failures)
    return F.when((ok > ok_above) & (ko < ko_below), F.lit(STATUS_UPDATED)).otherwise(F.lit(STATUS_NOT_UPDATED))


def too_long(c: Column | str, limit: int = MAX_TEXT_LENGTH) -> Column:
    """True when the text has more than ``limit`` characters (null is never too long)."""
    return F.coalesce(F.length(_col(c)) > limit, F.lit(False))
