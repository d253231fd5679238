"""Loading the log one delivered file at a time, resumable after a stop.

Files are loaded in name order, each as its own batch with upsert semantics:
a grain's measures are replaced by its counts in the latest file where it had a
success.  Files are grouped into commits of at least ``files_per_commit``; inside a commit
that per-file rule is computed in one aggregation (the latest file wins per
grain), which gives exactly the result of loading the files one by one.  Every
commit records the files it loaded, and a restart skips them.  As every commit writes the
whole star anew, one run makes at most ``MOST_COMMITS``, so that its work grows with the log
only; a stop loses at most that share of it.

The files still to load are validated and typed in one pass over the log and stored in one
partition per commit, so each commit reads only its own lines.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.facts import grain_rows, lookup_keys, upsert_fact
from starhouse.operators.validation import ANNOTATED_LOG_SQL, annotate_log, prepare_annotated
from starhouse.functions.log_fields import is_failure, is_success
from starhouse.plans.loading import write_dimensions
from starhouse.schema import GRAIN, Star, empty_star
from starhouse.sources.store import StarStore
from starhouse.sources.tables import read_log
from starhouse.sources.workspace import new_run_dir

MOST_COMMITS = 8


def latest_file_counts(prepared_with_file: DataFrame) -> DataFrame:
    """Per grain, its counts within the last file (by name) in which it had a success."""
    per_file = (
        grain_rows(prepared_with_file)
        .groupBy("source_file", *GRAIN)
        .agg(
            F.count_if(is_success("success")).cast("long").alias("successes"),
            F.count_if(is_failure("success")).cast("long").alias("failures"),
        )
        .where(F.col("successes") >= 1)
    )
    latest = per_file.groupBy(*GRAIN).agg(F.max_by(F.struct("successes", "failures"), "source_file").alias("_c"))
    return latest.select(*GRAIN, "_c.successes", "_c.failures")


def committed_files(store: StarStore) -> DataFrame | None:
    paths = store.table_paths("loaded_files")
    if not paths:
        return None
    return store.spark.read.parquet(*paths)


def stage_by_load(log: DataFrame, names: list[str], files_per_commit: int, path: str) -> DataFrame:
    """Lines of the files ``names`` with their typed fields and refusal reason, partitioned by the ``load`` they belong to."""
    numbered = [(name, number // files_per_commit) for number, name in enumerate(names)]
    loads = log.sparkSession.createDataFrame(numbered, "source_file string, load int")
    lines = annotate_log(log).select(*log.columns, "event_day", "city", "province", "reason")
    # One short row per delivered file goes to every task, and the log is not shuffled.
    lines = lines.join(F.broadcast(loads), "source_file")
    lines.write.partitionBy("load").parquet(path)
    return log.sparkSession.read.parquet(path)


def load_files(
    spark: SparkSession, log: DataFrame, store: StarStore, files_per_commit: int = 512, max_commits: int | None = None
) -> int:
    """Load the log's files not yet committed to ``store``; returns how many commits were made.

    ``max_commits`` stops early (as a crash would); calling again resumes.
    """
    done = committed_files(store)
    files = log.select("source_file").distinct()
    if done is not None:
        files = files.join(done, "source_file", "left_anti")
    # The file list is one name per delivered file: the driver lists these files anyway.
    names = [r["source_file"] for r in files.orderBy("source_file").collect()]
    if not names:
        return 0
    files_per_commit = max(files_per_commit, math.ceil(len(names) / MOST_COMMITS))
    staged = stage_by_load(log, names, files_per_commit, new_run_dir(spark, "lines_by_load"))
    commits = 0
    for start in range(0, len(names), files_per_commit):
        if max_commits is not None and commits >= max_commits:
            break
        chunk = names[start:start + files_per_commit]
        star = store.read_star() if store.latest_version() is not None else empty_star(spark)
        pending = store.begin()
        lines = staged.where(F.col("load") == start // files_per_commit)
        pending.write("quarantine", lines.where(F.col("reason").isNotNull()).select(*log.columns, "reason"))
        prepared = pending.write("prepared_log", prepare_annotated(lines, "source_file"))
        grown = write_dimensions(pending, star, prepared)
        batch = pending.write("fact_batch", lookup_keys(latest_file_counts(prepared), grown))
        pending.write("fact_usage", upsert_fact(grown, batch))
        pending.write("loaded_files", spark.createDataFrame([(n,) for n in chunk], "source_file string"))
        pending.commit(f"files {chunk[0]} .. {chunk[-1]}")
        commits += 1
    return commits


def fact_by_grain(star: Star) -> DataFrame:
    """Fact rows with the grain of the members they reference."""
    return (
        star.fact.join(star.date.select("date_id", "quarter"), "date_id")
        .join(star.location.select("location_id", "city", "province"), "location_id")
        .join(star.platform.select("platform_id", "platform"), "platform_id")
        .join(star.device.select("device_id", "device"), "device_id")
        .select(*GRAIN, "successes", "failures")
    )


def daily_file_load_resumable(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Load the log file by file into an empty star and return the final fact.

    With the ``run_dir`` of a run that stopped, files that it committed are skipped.
    """
    store = StarStore(spark, run_dir or new_run_dir(spark, "daily_files"))
    log = read_log(spark, data_dir)
    load_files(spark, log, store)
    return fact_by_grain(store.read_star())


# The final fact of the file-by-file load (DuckDB dialect): per grain, its counts in the
# last file (by name) where it had a success.

DAILY_FILE_LOAD_RESUMABLE_SQL = "WITH " + ANNOTATED_LOG_SQL + """,
pf AS (SELECT a.source_file, p.quarter, p.city, p.province, p.platform, p.device,
              count_if(coalesce(p.success = 1, false)) AS successes, count_if(coalesce(p.success = 0, false)) AS failures
       FROM prepared p JOIN annotated a USING (seq)
       WHERE p.quarter IS NOT NULL AND p.city IS NOT NULL AND p.province IS NOT NULL AND p.platform IS NOT NULL
         AND p.device IS NOT NULL
       GROUP BY ALL HAVING successes >= 1)
SELECT quarter, city, province, platform, device, arg_max(successes, source_file) AS successes,
       arg_max(failures, source_file) AS failures
FROM pf GROUP BY ALL"""
