"""Structured Streaming jobs over the connection log.

Each job reads log lines as a file stream (in seq order), and processes every
micro-batch exactly once through :class:`EpochState`.  Inside a batch all work is
ordinary DataFrame code: aggregations with partial aggregation, anti-joins
against the state, and, where a rule depends on line order, a distributed
prefix scan rather than one ordered task.  The final result of each job does not
depend on how the stream is cut into batches.  A job given the ``run_dir`` of an earlier
run goes on where that run stopped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions.log_fields import is_failure, is_success, utc_hour
from starhouse.operators.dimensions import join_null_safe
from starhouse.operators.facts import fact_build, grain_rows, lookup_keys
from starhouse.operators.keys import in_even_tasks, running_max_before
from starhouse.operators.log_analytics import LINE_COLUMNS
from starhouse.operators.reports import ranking_from_fact
from starhouse.operators.validation import ANNOTATED_LOG_SQL as _LOG_SQL
from starhouse.operators.validation import annotate_log, prepare_annotated
from starhouse.plans.loading import write_dimensions
from starhouse.schema import GRAIN, LOG_SCHEMA, Star, empty_star
from starhouse.sources.workspace import new_run_dir
from starhouse.streaming.epochs import EpochState, run_stream

HORIZON_DAYS = 30


def log_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Log lines of the Parquet files under ``path`` (a folder or a glob) as a stream."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data folder's connection_log table read as a stream."""
    return log_stream(spark, f"{data_dir.rstrip('/')}/connection_log.parque[t]")


def _sum_counts(frames: list[DataFrame], keys: tuple[str, ...], measures: tuple[str, ...]) -> DataFrame:
    union = reduce(lambda a, b: a.unionByName(b), frames)
    return union.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures])


# -- star loading: dimensions grow, fact counts accumulate ---------------------------------


class StreamingStarLoad:
    """Keeps a star current from streamed lines; counts add up across batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.state = EpochState(spark, root)

    def current_star(self) -> Star:
        base = empty_star(self.spark)
        latest = {name: self.state.latest(name) for name in ("dim_location", "dim_platform", "dim_device", "dim_date")}
        return base.replace(
            location=latest["dim_location"] if latest["dim_location"] is not None else base.location,
            platform=latest["dim_platform"] if latest["dim_platform"] is not None else base.platform,
            device=latest["dim_device"] if latest["dim_device"] is not None else base.device,
            date=latest["dim_date"] if latest["dim_date"] is not None else base.date,
        )

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        if self.state.done(epoch_id):
            return
        annotated = annotate_log(batch)
        star = self.current_star()
        pending = self.state.store.begin()
        pending.write("quarantine", annotated.where(F.col("reason").isNotNull()).select(*batch.columns, "reason"))
        prepared = pending.write("prepared_log", prepare_annotated(annotated))
        write_dimensions(pending, star, prepared)
        counts = fact_build(prepared, keep_failure_only=True)
        previous = self.state.latest("grain_counts")
        frames = [counts] if previous is None else [previous, counts]
        pending.write("grain_counts", _sum_counts(frames, GRAIN, ("successes", "failures")))
        pending.commit(self.state.label(epoch_id))

    def fact(self) -> DataFrame:
        """Accumulated counts per grain; only grains with a success, as the load keeps them."""
        counts = self.state.latest("grain_counts")
        if counts is None:
            return fact_build(prepare_annotated(annotate_log(self.spark.createDataFrame([], LOG_SCHEMA))))
        return counts.where(F.col("successes") >= 1).select(*GRAIN, "successes", "failures")

    def keyed_fact(self) -> DataFrame:
        """The accumulated fact with the surrogate ids of the current dimensions."""
        return lookup_keys(self.fact(), self.current_star())


def star_streaming_load(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Keep a star current from the streamed log; the accumulated fact per grain."""
    root = run_dir or new_run_dir(spark, "star_stream")
    loader = StreamingStarLoad(spark, root)
    run_stream(table_stream(spark, data_dir), loader, f"{root}/_checkpoint")
    return loader.fact()


def stream_quarter_ranking(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The quarter ranking kept current from the streamed log."""
    root = run_dir or new_run_dir(spark, "quarter_stream")
    loader = StreamingStarLoad(spark, root)
    run_stream(table_stream(spark, data_dir), loader, f"{root}/_checkpoint")
    return ranking_from_fact(loader.fact())


# -- daily counts per platform, closing days a month behind the newest day -----------------


class DailyPlatformCounts:
    """Daily successes and failures per platform; lines for already closed days go to a side table."""

    def __init__(self, spark: SparkSession, root: str, horizon_days: int = HORIZON_DAYS):
        self.spark = spark
        self.state = EpochState(spark, root)
        self.horizon_days = horizon_days

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        if self.state.done(epoch_id):
            return
        candidates = prepare_annotated(annotate_log(batch)).where(
            F.col("event_day").isNotNull() & F.col("platform").isNotNull()
        ).select("seq", "event_day", "platform", "success")
        newest = self.state.latest("newest_day")
        carried = newest.agg(F.max("event_day")).scalar() if newest is not None else None
        scanned = running_max_before(candidates, "seq", "event_day", "_newest_before", carried)
        marked = scanned.withColumn("horizon", F.date_sub("_newest_before", self.horizon_days)).withColumn(
            "_late", F.coalesce(F.col("event_day") < F.col("horizon"), F.lit(False))
        )
        counts = marked.where(~F.col("_late")).groupBy("event_day", "platform").agg(
            F.count_if(is_success("success")).cast("long").alias("successes"),
            F.count_if(is_failure("success")).cast("long").alias("failures"),
        )
        previous = self.state.latest("daily_counts")
        frames = [counts] if previous is None else [previous, counts]
        newest_frames = [candidates.select("event_day")] + ([newest] if newest is not None else [])
        self.state.commit(
            epoch_id,
            {
                "daily_counts": _sum_counts(frames, ("event_day", "platform"), ("successes", "failures")),
                "late_rows": marked.where(F.col("_late")).select("seq", "event_day", "horizon"),
                "newest_day": reduce(lambda a, b: a.unionByName(b), newest_frames).agg(
                    F.max("event_day").alias("event_day")
                ),
            },
        )

    def counts(self) -> DataFrame:
        return self.state.latest("daily_counts")

    def late_rows(self) -> DataFrame:
        return self.state.all("late_rows")


def _daily(spark: SparkSession, data_dir: str, run_dir: str | None) -> DailyPlatformCounts:
    root = run_dir or new_run_dir(spark, "daily_stream")
    job = DailyPlatformCounts(spark, root)
    run_stream(table_stream(spark, data_dir), job, f"{root}/_checkpoint")
    return job


def stream_daily_platform_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streaming daily counts per platform, dropping lines whose day was already closed."""
    return _daily(spark, data_dir, run_dir).counts()


def stream_late_rows(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Lines the streaming daily counts dropped, with the horizon that closed their day."""
    return _daily(spark, data_dir, run_dir).late_rows()


# -- distinct lines --------------------------------------------------------------------------


class DistinctLines:
    """Passes each distinct line once; the lines passed so far are the state."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.state = EpochState(spark, root)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        if self.state.done(epoch_id):
            return
        # Nearly every line is distinct: dealt to enough tasks first, no task holds more than its share.
        firsts = in_even_tasks(batch, *LINE_COLUMNS).groupBy(*LINE_COLUMNS).agg(F.min("seq").alias("seq"))
        seen = self.state.all("distinct_lines")
        fresh = firsts if seen is None else join_null_safe(firsts, seen.select(*LINE_COLUMNS), LINE_COLUMNS, "left_anti")
        self.state.commit(epoch_id, {"distinct_lines": fresh.select(*LOG_SCHEMA.fieldNames())})

    def lines(self) -> DataFrame:
        return self.state.all("distinct_lines")


def stream_dedup_lines(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Each distinct log line once, as read from the stream."""
    root = run_dir or new_run_dir(spark, "dedup_stream")
    job = DistinctLines(spark, root)
    run_stream(table_stream(spark, data_dir), job, f"{root}/_checkpoint")
    return job.lines()


# -- file ingestion ----------------------------------------------------------------------------


class FileIngest:
    """Loads each line of each delivered file once: valid lines to the clean log, refused ones to quarantine.

    A file's lines may arrive in several batches or be offered again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.state = EpochState(spark, root)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        if self.state.done(epoch_id):
            return
        taken = self.state.all("taken")
        fresh = in_even_tasks(batch, "source_file", "seq").dropDuplicates(["source_file", "seq"])
        if taken is not None:
            fresh = fresh.join(taken.select("source_file", "seq"), ["source_file", "seq"], "left_anti")
        pending = self.state.store.begin()
        # Written once with their typed fields; the other tables are read from there.
        lines = pending.write("taken", annotate_log(fresh).select(*batch.columns, "event_day", "city", "province", "reason"))
        pending.write("prepared_log", prepare_annotated(lines))
        pending.write("quarantine", lines.where(F.col("reason").isNotNull()).select(*batch.columns, "reason"))
        pending.write("file_counts", lines.groupBy("source_file").agg(
            F.count_if(F.col("reason").isNull()).cast("long").alias("loaded_lines"),
            F.count_if(F.col("reason").isNotNull()).cast("long").alias("quarantined_lines"),
        ))
        pending.commit(self.state.label(epoch_id))

    def file_counts(self) -> DataFrame:
        return _sum_counts([self.state.all("file_counts")], ("source_file",), ("loaded_lines", "quarantined_lines"))


def stream_file_ingest(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per delivered file: lines loaded and lines quarantined, each file counted once."""
    root = run_dir or new_run_dir(spark, "ingest_stream")
    job = FileIngest(spark, root)
    run_stream(table_stream(spark, data_dir), job, f"{root}/_checkpoint")
    return job.file_counts()


# -- status alerts -----------------------------------------------------------------------------

OK_NEEDED = 6  # the sixth success makes successes exceed five
KO_LIMIT = 5  # the fifth failure makes failures reach five


def tag_outcomes(rows: DataFrame) -> DataFrame:
    """Grain, seq and outcome ('ok' or 'ko') of every success or failure line."""
    outcome = F.when(is_success("success"), F.lit("ok")).when(is_failure("success"), F.lit("ko"))
    return rows.select(*GRAIN, "seq", outcome.alias("outcome")).where(F.col("outcome").isNotNull())


def first_outcomes(tagged: DataFrame) -> DataFrame:
    """Per grain, the seqs of its first six successes and first five failures (the only ones that matter).

    The row-number filter is planned as a partial group limit before the shuffle,
    so a hot grain sends at most eleven rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*GRAIN, "outcome").orderBy("seq"))
    return tagged.withColumn("_n", rank).where(
        ((F.col("outcome") == "ok") & (F.col("_n") <= OK_NEEDED)) | ((F.col("outcome") == "ko") & (F.col("_n") <= KO_LIMIT))
    ).where(F.col("_n") <= max(OK_NEEDED, KO_LIMIT)).drop("_n")


def alerts_from_outcomes(outcomes: DataFrame) -> DataFrame:
    """Grains whose sixth success comes before their fifth failure, with that success's seq."""
    per_grain = outcomes.groupBy(*GRAIN).agg(
        F.sort_array(F.collect_list(F.when(F.col("outcome") == "ok", F.col("seq")))).alias("_ok"),
        F.sort_array(F.collect_list(F.when(F.col("outcome") == "ko", F.col("seq")))).alias("_ko"),
    )
    sixth_ok = F.get("_ok", OK_NEEDED - 1)
    fifth_ko = F.get("_ko", KO_LIMIT - 1)
    return per_grain.where(sixth_ok.isNotNull() & (fifth_ko.isNull() | (fifth_ko > sixth_ok))).select(
        *GRAIN, sixth_ok.alias("alert_seq")
    )


class StatusAlerts:
    """Emits each grain once, when its counts first turn 'Actualizado'."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.state = EpochState(spark, root)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        if self.state.done(epoch_id):
            return
        rows = grain_rows(prepare_annotated(annotate_log(batch)))
        previous = self.state.latest("first_outcomes")
        fresh = first_outcomes(tag_outcomes(rows))
        merged = first_outcomes(fresh if previous is None else previous.unionByName(fresh))
        alerted = self.state.all("alerts")
        alerts = alerts_from_outcomes(merged)
        if alerted is not None:
            alerts = alerts.join(alerted.select(*GRAIN), list(GRAIN), "left_anti")
        self.state.commit(epoch_id, {"first_outcomes": merged, "alerts": alerts})

    def alerts(self) -> DataFrame:
        return self.state.all("alerts")


def stream_status_alerts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Each fact grain with the seq at which its counts first turned 'Actualizado'."""
    root = run_dir or new_run_dir(spark, "alert_stream")
    job = StatusAlerts(spark, root)
    run_stream(table_stream(spark, data_dir), job, f"{root}/_checkpoint")
    return job.alerts()


# -- hourly arrivals -------------------------------------------------------------------------


class HourlyArrivals:
    """Counts each batch's lines per platform and hour of receipt; the result adds the batches up.

    No line is ever too late: counts of an hour can come from any number of batches.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.state = EpochState(spark, root)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        if self.state.done(epoch_id):
            return
        counts = annotate_log(batch.withColumn("platform_raw", F.col("platform"))).groupBy(
            utc_hour("received_at").alias("window_start"), F.col("platform_raw").alias("platform")
        ).agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reason").isNull()).cast("long").alias("valid_lines"))
        self.state.commit(epoch_id, {"counts": counts})

    def arrivals(self) -> DataFrame:
        return _sum_counts([self.state.all("counts")], ("window_start", "platform"), ("lines", "valid_lines"))


def stream_hourly_arrivals(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Lines and valid lines per platform per receipt hour, from the streamed log."""
    root = run_dir or new_run_dir(spark, "hourly_stream")
    job = HourlyArrivals(spark, root)
    run_stream(table_stream(spark, data_dir), job, f"{root}/_checkpoint")
    return job.arrivals()


# The final results of the streaming jobs stated as SQL over the whole table (DuckDB dialect).
_WITH = "WITH " + _LOG_SQL

STREAM_DEDUP_LINES_SQL = """
SELECT seq, source_file, received_at, event_date, locality, platform, device, os, success FROM (
  SELECT *, min(seq) OVER (PARTITION BY source_file, received_at, event_date, locality, platform, device, os,
                                        success) AS first_seq
  FROM connection_log) WHERE seq = first_seq"""

STREAM_FILE_INGEST_SQL = _WITH + """
SELECT source_file, count_if(reason IS NULL) AS loaded_lines, count_if(reason IS NOT NULL) AS quarantined_lines
FROM annotated GROUP BY source_file"""

STREAM_HOURLY_ARRIVALS_SQL = _WITH + """
SELECT CAST(date_trunc('hour', timezone('UTC', received_at)) AS TIMESTAMP) AS window_start, platform,
       count(*) AS lines, count_if(reason IS NULL) AS valid_lines
FROM annotated GROUP BY 1, 2"""

_LATE_SQL = _WITH + """,
cand AS (SELECT seq, event_day, platform, success FROM prepared WHERE event_day IS NOT NULL AND platform IS NOT NULL),
marked AS (SELECT *, max(event_day) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - INTERVAL 30 DAY AS horizon FROM cand)"""

STREAM_LATE_ROWS_SQL = _LATE_SQL + """
SELECT seq, event_day, CAST(horizon AS DATE) AS horizon FROM marked WHERE event_day < horizon"""

STREAM_DAILY_PLATFORM_COUNTS_SQL = _LATE_SQL + """
SELECT event_day, platform, count_if(coalesce(success = 1, false)) AS successes,
       count_if(coalesce(success = 0, false)) AS failures
FROM marked WHERE horizon IS NULL OR event_day >= horizon GROUP BY event_day, platform"""

STREAM_STATUS_ALERTS_SQL = _WITH + """,
g AS (SELECT quarter, city, province, platform, device, seq,
        sum(CASE WHEN success = 1 THEN 1 ELSE 0 END) OVER w AS ok,
        sum(CASE WHEN success = 0 THEN 1 ELSE 0 END) OVER w AS ko
      FROM prepared
      WHERE quarter IS NOT NULL AND city IS NOT NULL AND province IS NOT NULL AND platform IS NOT NULL
        AND device IS NOT NULL
      WINDOW w AS (PARTITION BY quarter, city, province, platform, device ORDER BY seq))
SELECT quarter, city, province, platform, device, min(seq) AS alert_seq FROM g WHERE ok > 5 AND ko < 5
GROUP BY ALL"""
