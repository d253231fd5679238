"""Analyses of the prepared log that the year-less fact cannot answer.

All are aggregations with partial (map-side) aggregation before their shuffle,
so a platform or locality holding a large share of the lines costs one partial
row per task, not a hot task.  Rankings run only over aggregated rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.log_fields import is_failure, is_success, missing_to_null, utc_day
from starhouse.operators.dimensions import first_seen, join_null_safe, not_wholly_null
from starhouse.operators.validation import annotate_log
from starhouse.schema import DIMENSIONS, DimensionSpec, Star

# Columns that make two log lines equal, apart from their position.
LINE_COLUMNS = ("source_file", "received_at", "event_date", "locality", "platform", "device", "os", "success")


# Two 64-bit hashes of those columns, which stand for a whole line where lines are compared.
LINE_HASHES = ("_line_hash", "_line_hash_back")


def line_hashes() -> list[Column]:
    """Both ``LINE_HASHES``: equal for equal lines, null equal to null, and for no others short of a 128-bit collision.

    Comparing them takes a fraction of the memory and shuffle that the texts take.
    """
    # Hashing skips nulls, so it must be told where they are.
    parts = [part for c in LINE_COLUMNS for part in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(*parts).alias(LINE_HASHES[0]), F.xxhash64(*reversed(parts)).alias(LINE_HASHES[1])]


def success_counts() -> list:
    return [
        F.count_if(is_success("success")).cast("long").alias("successes"),
        F.count_if(is_failure("success")).cast("long").alias("failures"),
    ]


def quarter_year_attempts(prepared: DataFrame) -> DataFrame:
    """Lines, successes and failures per calendar year and quarter."""
    return prepared.where(F.col("event_day").isNotNull()).groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("lines"), *success_counts()
    )


def daily_platform_attempts(prepared: DataFrame) -> DataFrame:
    """Successes and failures per event day and platform (days without lines absent)."""
    return (
        prepared.where(F.col("event_day").isNotNull() & F.col("platform").isNotNull())
        .groupBy("event_day", "platform")
        .agg(*success_counts())
    )


def platform_success_rate(prepared: DataFrame) -> DataFrame:
    """Share of successful connections per platform; null when it has neither outcome."""
    counts = prepared.where(F.col("platform").isNotNull()).groupBy("platform").agg(*success_counts())
    attempts = F.col("successes") + F.col("failures")
    return counts.withColumn("success_rate", F.when(attempts > 0, F.col("successes") / attempts))


def device_first_os(prepared: DataFrame) -> DataFrame:
    """Per device: its first line's seq and os, and how many distinct systems it reported."""
    firsts = first_seen(prepared.where(F.col("device").isNotNull()), ("device",), {"os": F.col("os")})
    counts = prepared.where(F.col("device").isNotNull()).groupBy("device").agg(
        F.count_distinct("os").alias("os_count")
    )
    return firsts.join(counts, "device").select("device", "first_seq", "os", "os_count")


def device_os_drift(prepared: DataFrame, devices: DataFrame) -> DataFrame:
    """Each (device, os) the log reports, against the os the device dimension keeps.

    ``is_first_os`` tells whether this os is the one of the device's first valid line.
    """
    pairs = (
        prepared.where(F.col("device").isNotNull() & F.col("os").isNotNull())
        .groupBy("device", "os")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("seq").alias("first_seq"))
    )
    firsts = first_seen(prepared.where(F.col("device").isNotNull()), ("device",), {"_first_os": F.col("os")})
    stored = devices.where(F.col("device").isNotNull()).groupBy("device").agg(F.min_by("os", "device_id").alias("stored_os"))
    return (
        pairs.join(firsts.select("device", "_first_os"), "device", "left")
        .join(stored, "device", "left")
        .select(
            "device", "os", "lines", "first_seq", "stored_os",
            F.coalesce(F.col("os") == F.col("_first_os"), F.lit(False)).alias("is_first_os"),
        )
    )


def failure_hotspots(prepared: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` locations with most failures, ties cut by city then province."""
    per_location = (
        prepared.where(F.col("city").isNotNull() & F.col("province").isNotNull())
        .groupBy("city", "province")
        .agg(
            F.count_if(is_failure("success")).cast("long").alias("failures"),
            F.count_if(is_failure("success") | is_success("success")).cast("long").alias("attempts"),
        )
    )
    # Only the k first rows can be output; ranks of the others need not be computed.
    top = per_location.orderBy(F.desc("failures"), "city", "province").limit(k)
    ranked = top.withColumn("rank", F.rank().over(Window.orderBy(F.desc("failures"))).cast("long"))
    return ranked.orderBy(F.desc("failures"), "city", "province")


def failure_rate_anomalies(daily: DataFrame, min_attempts: int = 20, threshold: float = 3.0) -> DataFrame:
    """Days whose failure rate lies more than ``threshold`` deviations above the platform's mean.

    Only days with at least ``min_attempts`` attempts count; the mean and the
    population deviation are taken over those days per platform.
    """
    days = daily.select(
        "platform", "event_day", (F.col("successes") + F.col("failures")).alias("attempts"), "failures"
    ).where(F.col("attempts") >= min_attempts).withColumn("failure_rate", F.col("failures") / F.col("attempts"))
    stats = days.groupBy("platform").agg(
        F.avg("failure_rate").alias("_mean"), F.stddev_pop("failure_rate").alias("_sd"), F.count(F.lit(1)).alias("_n")
    )
    scored = days.join(stats, "platform").where((F.col("_n") > 1) & (F.col("_sd") > 0)).withColumn(
        "z", (F.col("failure_rate") - F.col("_mean")) / F.col("_sd")
    )
    return scored.where(F.col("z") > threshold).select("platform", "event_day", "attempts", "failure_rate", "z")


def normalize_locality(text) -> object:
    """Lower-case, ', ' around every comma, single spaces, no outer white space (accents kept)."""
    lowered = F.lower(text)
    commas = F.regexp_replace(lowered, r"(?U)\s*,\s*", ", ")
    spaces = F.regexp_replace(commas, r"(?U)\s+", " ")
    return F.regexp_replace(spaces, r"(?U)^\s+|\s+$", "")


def locality_spelling_variants(log: DataFrame) -> DataFrame:
    """Locality spellings that normalize alike: normalized, variant, lines (only groups of two or more)."""
    variants = (
        log.select(missing_to_null("locality").alias("variant"))
        .where(F.col("variant").isNotNull())
        .groupBy("variant")
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("normalized", normalize_locality(F.col("variant")))
    )
    multi = variants.groupBy("normalized").agg(F.count(F.lit(1)).alias("_variants")).where(F.col("_variants") >= 2)
    return variants.join(multi, "normalized").select("normalized", "variant", "lines")


def late_lines(prepared_with_arrival: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Valid lines received more than ``max_lag_days`` after their event day: seq, event_day, lag_days."""
    lag = F.datediff(utc_day("received_at"), F.col("event_day"))
    return (
        prepared_with_arrival.where(F.col("event_day").isNotNull())
        .select("seq", "event_day", lag.cast("int").alias("lag_days"))
        .where(F.col("lag_days") > max_lag_days)
    )


def duplicate_lines(log: DataFrame) -> DataFrame:
    """Lines equal to an earlier line in every column but seq: seq and first_seq of the first copy."""
    lines = log.select("seq", *line_hashes())
    # Counted with partial aggregation, so a line that fills much of the log costs one row per task.
    repeated = lines.groupBy(*LINE_HASHES).agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    return lines.join(repeated, list(LINE_HASHES)).select("seq", "first_seq").where("seq > first_seq")


def source_file_summary(log: DataFrame) -> DataFrame:
    """Per source file: lines, invalid and repeated lines, seq range and arrival window."""
    files = annotate_log(log).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNotNull()).alias("invalid_lines"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    copies = log.select("source_file", *line_hashes()).groupBy("source_file", *LINE_HASHES).agg(F.count(F.lit(1)).alias("_copies"))
    repeats = copies.where("_copies > 1").groupBy("source_file").agg(F.sum(F.col("_copies") - 1).alias("_repeats"))
    return join_null_safe(files, repeats, ("source_file",), "left").select(
        "source_file", "lines", "invalid_lines", F.coalesce("_repeats", F.lit(0)).alias("repeated_lines"),
        "first_seq", "last_seq", "first_received", "last_received",
    )


def quarantine_summary(log: DataFrame) -> DataFrame:
    """Per source file and reason: refused lines, all lines of the file and the refused share."""
    counts = annotate_log(log).groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("refused_lines"))
    file_lines = F.sum("refused_lines").over(Window.partitionBy("source_file"))
    return counts.withColumn("file_lines", file_lines).where(F.col("reason").isNotNull()).withColumn(
        "refused_share", F.col("refused_lines") / F.col("file_lines")
    )


def fact_history_by_year(prepared: DataFrame) -> DataFrame:
    """Successes, failures and attempts at the fact grain with the calendar year, failure-only groups kept."""
    grain = ("year", "quarter", "city", "province", "platform", "device")
    return (
        prepared.dropna(subset=list(grain))
        .groupBy(*grain)
        .agg(*success_counts())
        .withColumn("total_attempts", F.col("successes") + F.col("failures"))
        .where("total_attempts > 0")
    )


def system_changes(prepared: DataFrame) -> DataFrame:
    """Days on which a device type's most reported system differs from that of its previous day in the log.

    Ties within a day go to the system reported first.  A device's earliest day is listed too, without a
    previous system; ``first_os`` is the system of the device's first line.
    """
    counts = prepared.where(F.col("device").isNotNull()).groupBy("device", "event_day", "os").agg(
        F.count(F.lit(1)).alias("lines"), F.min("seq").alias("_first")
    )
    firsts = counts.groupBy("device").agg(F.min_by("os", "_first").alias("first_os"))
    leading = F.max_by(F.struct("os", "lines"), F.struct("lines", -F.col("_first")))
    days = counts.dropna(subset=["event_day", "os"]).groupBy("device", "event_day").agg(leading.alias("_system"))
    previous = F.lag("os").over(Window.partitionBy("device").orderBy("event_day"))
    changes = days.select("device", "event_day", "_system.*").withColumn("previous_os", previous).where(
        ~F.col("os").eqNullSafe(F.col("previous_os"))
    )
    return changes.join(firsts, "device").select("device", "event_day", "previous_os", "os", "lines", "first_os")


def arrival_completeness(prepared_with_arrival: DataFrame) -> DataFrame:
    """Per month of attempts and month of arrival: lines, lines so far and their share of the month's lines."""
    months = (
        prepared_with_arrival.where(F.col("event_day").isNotNull())
        .groupBy(
            F.trunc("event_day", "month").alias("event_month"),
            F.trunc(utc_day("received_at"), "month").alias("arrival_month"),
        )
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    month = Window.partitionBy("event_month")
    return months.withColumn("lines_so_far", F.sum("lines").over(month.orderBy("arrival_month"))).withColumn(
        "share_so_far", F.col("lines_so_far") / F.sum("lines").over(month)
    )


def locality_mapping(log: DataFrame) -> DataFrame:
    """City and province that every locality spelling means, with its lines.

    Spellings that differ by case or white space mean one place, written as its most frequent tidied text.  A
    city alone means the only place with that city; what names no place, or several, gets nulls.
    """
    blanks = "[ \\t\\r\\n]"
    commas = F.regexp_replace("locality", f"{blanks}*,{blanks}*", ", ")
    spellings = (
        log.select(missing_to_null("locality").alias("locality"), "seq")
        .where(F.col("locality").isNotNull())
        .groupBy("locality")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("seq").alias("_first"))
        .withColumn("_tidy", F.trim(F.regexp_replace(commas, f"{blanks}+", " ")))
        .withColumn("_name", F.lower("_tidy"))
    )
    texts = spellings.where(F.col("_tidy").rlike("^[^,]+, [^,]+$")).groupBy("_name", "_tidy").agg(
        F.sum("lines").alias("_lines"), F.min("_first").alias("_first")
    )
    usual = F.split(F.max_by("_tidy", F.struct("_lines", -F.col("_first"))), ", ")
    places = texts.groupBy("_name").agg(usual.alias("_sides")).select(
        "_name", F.col("_sides")[0].alias("city"), F.col("_sides")[1].alias("province")
    )
    lone_cities = (
        places.groupBy(F.lower("city").alias("_name"))
        .agg(F.first("city").alias("city"), F.first("province").alias("province"), F.count(F.lit(1)).alias("_places"))
        .where("_places = 1")
        .drop("_places")
    )
    return spellings.join(places.unionByName(lone_cities), "_name", "left").select("locality", "city", "province", "lines")


def _member_keys(prepared: DataFrame, spec: DimensionSpec) -> DataFrame:
    return prepared.where(not_wholly_null(spec.natural_key)).select(*spec.natural_key)


def new_members_report(prepared: DataFrame, star: Star) -> DataFrame:
    """Per dimension: distinct members in the log, and how many the stored dimension lacks."""
    frames = []
    for spec in DIMENSIONS:
        keys = _member_keys(prepared, spec).distinct()
        stored = star.dimension(spec).select(*spec.natural_key).distinct()
        flagged = join_null_safe(keys, stored.withColumn("_stored", F.lit(True)), spec.natural_key, "left")
        frames.append(
            flagged.agg(
                F.count(F.lit(1)).alias("log_members"),
                F.count_if(F.col("_stored").isNull()).cast("long").alias("new_members"),
            ).select(F.lit(spec.name).alias("dimension"), "log_members", "new_members")
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def dimension_coverage(prepared: DataFrame, star: Star) -> DataFrame:
    """Per dimension: valid lines with a key, those whose key is stored, and their share."""
    frames = []
    for spec in DIMENSIONS:
        keyed = _member_keys(prepared, spec)
        # Count lines per distinct key first, so the join sees one row per key.
        per_key = keyed.groupBy(*spec.natural_key).agg(F.count(F.lit(1)).alias("_lines"))
        stored = star.dimension(spec).select(*spec.natural_key).distinct().withColumn("_stored", F.lit(True))
        flagged = join_null_safe(per_key, stored, spec.natural_key, "left")
        frames.append(
            flagged.agg(
                F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"),
                F.coalesce(F.sum(F.when(F.col("_stored"), F.col("_lines"))), F.lit(0)).cast("long").alias(
                    "matched_lines"
                ),
            ).select(
                F.lit(spec.name).alias("dimension"),
                "lines",
                "matched_lines",
                F.when(F.col("lines") > 0, F.col("matched_lines") / F.col("lines")).alias("share"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def first_load_member_ids(prepared: DataFrame) -> DataFrame:
    """Every dimension member of a first load with its id, the seq of its first line."""
    frames = []
    for spec in DIMENSIONS:
        found = first_seen(prepared, spec.natural_key)
        frames.append(
            found.select(
                F.lit(spec.name).alias("dimension"),
                F.array(*[F.col(c).cast("string") for c in spec.natural_key]).alias("natural_key"),
                F.col("first_seq").alias("member_id"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def fact_drift(star: Star, log_fact: DataFrame) -> DataFrame:
    """Grains where the stored fact (through its dimensions) and the log's fact disagree.

    Stored rows are grouped by grain with nulls grouping as values; a grain present
    on one side only shows nulls for the other.  A null differs from a number and
    equals null.
    """
    from starhouse.operators.reports import star_join

    grain = ("quarter", "city", "province", "platform", "device")
    stored = star_join(star).groupBy(*grain).agg(
        F.sum("successes").cast("long").alias("stored_successes"),
        F.sum("failures").cast("long").alias("stored_failures"),
    ).withColumn("_stored", F.lit(True))
    logged = log_fact.select(
        *[F.col(c).alias(f"_l_{c}") for c in grain],
        F.col("successes").alias("log_successes"),
        F.col("failures").alias("log_failures"),
    )
    cond = reduce(lambda a, b: a & b, [stored[c].eqNullSafe(logged[f"_l_{c}"]) for c in grain])
    joined = stored.join(logged, cond, "full_outer")
    differs = ~F.col("stored_successes").eqNullSafe(F.col("log_successes")) | ~F.col("stored_failures").eqNullSafe(
        F.col("log_failures")
    )
    return joined.where(differs).select(
        *[F.when(F.col("_stored"), F.col(c)).otherwise(F.col(f"_l_{c}")).alias(c) for c in grain],
        "stored_successes", "stored_failures", "log_successes", "log_failures",
    )
