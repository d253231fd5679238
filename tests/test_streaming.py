import tempfile

import pytest
from pyspark.sql import functions as F

from starhouse.operators import keys as keys_module
from starhouse.plans import file_loads, loading
from starhouse.plans.log_reports import FACT_BUILD_SQL
from starhouse.sources.store import StarStore
from starhouse.sources.tables import read_log
from starhouse.streaming import log_streams as ls
from tests.helpers import assert_matches_sql

CASES = [
    ("star_streaming_load", ls.star_streaming_load, FACT_BUILD_SQL),
    ("stream_quarter_ranking", ls.stream_quarter_ranking, loading.LOG_QUARTER_RANKING_SQL),
    ("stream_daily_platform_counts", ls.stream_daily_platform_counts, ls.STREAM_DAILY_PLATFORM_COUNTS_SQL),
    ("stream_late_rows", ls.stream_late_rows, ls.STREAM_LATE_ROWS_SQL),
    ("stream_dedup_lines", ls.stream_dedup_lines, ls.STREAM_DEDUP_LINES_SQL),
    ("stream_file_ingest", ls.stream_file_ingest, ls.STREAM_FILE_INGEST_SQL),
    ("stream_status_alerts", ls.stream_status_alerts, ls.STREAM_STATUS_ALERTS_SQL),
    ("stream_hourly_arrivals", ls.stream_hourly_arrivals, ls.STREAM_HOURLY_ARRIVALS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_final_result_matches_sql(spark, odd_dir, name, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def log_parts(spark, data_dir, parts):
    """The log cut into ``parts`` consecutive seq ranges, oldest lines first."""
    log = read_log(spark, data_dir)
    bounds = log.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        part = log
        if edges[i] is not None:
            part = part.where(F.col("seq") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("seq") <= edges[i + 1])
        yield part


@pytest.mark.parametrize("handler_cls,result,sql", [
    (ls.DistinctLines, "lines", ls.STREAM_DEDUP_LINES_SQL),
    (ls.DailyPlatformCounts, "counts", ls.STREAM_DAILY_PLATFORM_COUNTS_SQL),
    (ls.StatusAlerts, "alerts", ls.STREAM_STATUS_ALERTS_SQL),
    (ls.StreamingStarLoad, "fact", FACT_BUILD_SQL),
    (ls.FileIngest, "file_counts", ls.STREAM_FILE_INGEST_SQL),
    (ls.HourlyArrivals, "arrivals", ls.STREAM_HOURLY_ARRIVALS_SQL),
], ids=["dedup", "daily", "alerts", "star", "ingest", "hourly"])
def test_stream_result_does_not_depend_on_batches_or_restarts(spark, small_dir, handler_cls, result, sql):
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    parts = list(log_parts(spark, small_dir, 4))
    # Files land in two waves; the job runs after each, and once more with nothing new,
    # restarting from its checkpoint every time.
    for wave in ((0, 1), (), (2, 3)):
        for i in wave:
            parts[i].coalesce(1).write.parquet(f"{landing}/part-{i:03d}")
        job = handler_cls(spark, f"{work}/state")
        source = ls.log_stream(spark, f"{landing}/part-*", files_per_batch=1)
        ls.run_stream(source, job, f"{work}/checkpoint")
    assert_matches_sql(getattr(job, result)(), small_dir, sql)


def test_file_load_matches_sql_and_resumes(spark, small_dir):
    store = StarStore(spark, tempfile.mkdtemp(prefix="files-", dir="/tmp"))
    log = read_log(spark, small_dir)
    assert file_loads.load_files(spark, log, store, files_per_commit=600, max_commits=1) == 1
    assert file_loads.load_files(spark, log, store, files_per_commit=600) >= 1
    assert file_loads.load_files(spark, log, store, files_per_commit=600) == 0
    assert_matches_sql(file_loads.fact_by_grain(store.read_star()), small_dir, file_loads.DAILY_FILE_LOAD_RESUMABLE_SQL)


def test_each_commit_reads_only_its_own_lines(spark, small_dir, tmp_path):
    log = read_log(spark, small_dir)
    names = [r[0] for r in log.select("source_file").distinct().orderBy("source_file").limit(10).collect()]
    staged = file_loads.stage_by_load(log, names, 4, str(tmp_path / "staged"))
    wanted = {(name, number // 4) for number, name in enumerate(names)}
    assert {(r.source_file, r.load) for r in staged.select("source_file", "load").distinct().collect()} == wanted
    plan = staged.where("load = 1")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(load" in plan


def test_arrival_hours_are_utc_hours_in_any_time_zone(spark, odd_dir):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        starts = ls.stream_hourly_arrivals(spark, odd_dir).selectExpr("unix_seconds(window_start) % 3600").distinct().collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[0] for r in starts] == [0]


def test_a_run_makes_few_commits_however_many_files_there_are(spark, tmp_path):
    files = spark.range(9).selectExpr(
        "id + 1 AS seq", "concat('day', id, '.csv') AS source_file", "timestamp_seconds(id) AS received_at",
        "'2024-01-05' AS event_date", "'Roma, Lazio' AS locality", "'TV' AS platform", "'Box' AS device", "'OS' AS os",
        "1 AS success")
    store = StarStore(spark, str(tmp_path / "store"))
    assert file_loads.load_files(spark, files, store, files_per_commit=1) <= file_loads.MOST_COMMITS
    assert file_loads.committed_files(store).count() == 9
    assert [tuple(r) for r in file_loads.fact_by_grain(store.read_star()).collect()] == [(1, "Roma", "Lazio", "TV", "Box", 1, 0)]


def test_distinct_lines_are_dealt_by_their_number(spark, small_dir, monkeypatch, tmp_path):
    parts = []

    def in_small_tasks(df, *keys):
        parts.append(keys_module.in_even_tasks(df, *keys, rows_per_task=200))
        return parts[-1]

    monkeypatch.setattr(ls, "in_even_tasks", in_small_tasks)
    log = read_log(spark, small_dir)
    job = ls.DistinctLines(spark, str(tmp_path))
    job(log, 0)
    assert parts[0].rdd.getNumPartitions() == -(-log.count() // 200)
    assert_matches_sql(job.lines(), small_dir, ls.STREAM_DEDUP_LINES_SQL)


def test_ingest_writes_each_line_once_and_derives_the_rest(spark, small_dir, tmp_path):
    job = ls.FileIngest(spark, str(tmp_path))
    job(read_log(spark, small_dir), 0)
    taken = job.state.all("taken")
    assert taken.where("reason IS NULL").count() == job.state.all("prepared_log").count()
    assert taken.where("reason IS NOT NULL").count() == job.state.all("quarantine").count()
