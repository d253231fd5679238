import pytest

from starhouse.operators import log_analytics as la
from starhouse.plans import log_reports as lr
from tests.helpers import assert_matches_sql

CASES = [
    ("log_validation", lr.log_validation, lr.LOG_VALIDATION_SQL),
    ("prepare_log", lr.prepare_log, lr.PREPARE_LOG_SQL),
    ("fact_build", lr.fact_build, lr.FACT_BUILD_SQL),
    ("fact_build_keep_failure_only", lr.fact_build_keep_failure_only, lr.FACT_BUILD_KEEP_FAILURE_ONLY_SQL),
    ("fact_key_lookup", lr.fact_key_lookup, lr.FACT_KEY_LOOKUP_SQL),
    ("first_load_member_ids", lr.first_load_member_ids, lr.FIRST_LOAD_MEMBER_IDS_SQL),
    ("device_first_os", lr.device_first_os, lr.DEVICE_FIRST_OS_SQL),
    ("device_os_drift", lr.device_os_drift, lr.DEVICE_OS_DRIFT_SQL),
    ("new_location_pairs", lr.new_location_pairs, lr.NEW_LOCATION_PAIRS_SQL),
    ("new_location_pairs_cellwise", lr.new_location_pairs_cellwise, lr.NEW_LOCATION_PAIRS_CELLWISE_SQL),
    ("new_members_report", lr.new_members_report, lr.NEW_MEMBERS_REPORT_SQL),
    ("dimension_coverage", lr.dimension_coverage, lr.DIMENSION_COVERAGE_SQL),
    ("duplicate_log_lines", lr.duplicate_log_lines, lr.DUPLICATE_LOG_LINES_SQL),
    ("late_lines", lr.late_lines, lr.LATE_LINES_SQL),
    ("quarter_year_attempts", lr.quarter_year_attempts, lr.QUARTER_YEAR_ATTEMPTS_SQL),
    ("daily_platform_attempts", lr.daily_platform_attempts, lr.DAILY_PLATFORM_ATTEMPTS_SQL),
    ("platform_success_rate", lr.platform_success_rate, lr.PLATFORM_SUCCESS_RATE_SQL),
    ("failure_hotspots", lr.failure_hotspots, lr.FAILURE_HOTSPOTS_SQL),
    ("failure_rate_anomalies", lr.failure_rate_anomalies, lr.FAILURE_RATE_ANOMALIES_SQL),
    ("source_file_summary", lr.source_file_summary, lr.SOURCE_FILE_SUMMARY_SQL),
    ("fact_vs_log_drift", lr.fact_vs_log_drift, lr.FACT_VS_LOG_DRIFT_SQL),
    ("quarantine_summary", lr.quarantine_summary, lr.QUARANTINE_SUMMARY_SQL),
    ("fact_history_by_year", lr.fact_history_by_year, lr.FACT_HISTORY_BY_YEAR_SQL),
    ("device_system_changes", lr.device_system_changes, lr.DEVICE_SYSTEM_CHANGES_SQL),
    ("arrival_completeness", lr.arrival_completeness, lr.ARRIVAL_COMPLETENESS_SQL),
    ("locality_mapping", lr.locality_mapping, lr.LOCALITY_MAPPING_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    data = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data), data, sql)


def test_locality_variants_match_plain_python(spark, odd_dir):
    import re

    import pyarrow.parquet as pq

    from starhouse.functions.log_fields import MISSING_TOKENS

    localities = pq.read_table(f"{odd_dir}/connection_log.parquet", columns=["locality"]).column(0).to_pylist()
    counts = {}
    for text in localities:
        if text is None or text in MISSING_TOKENS:
            continue
        counts[text] = counts.get(text, 0) + 1

    def normalize(text):
        text = re.sub(r"\s*,\s*", ", ", text.lower())
        return re.sub(r"\s+", " ", text).strip()

    groups = {}
    for text in counts:
        groups.setdefault(normalize(text), set()).add(text)
    expected = sorted((n, v, counts[v]) for n, vs in groups.items() if len(vs) >= 2 for v in vs)
    got = sorted(tuple(r) for r in lr.locality_spelling_variants(spark, odd_dir).collect())
    assert got == expected


def line_log(spark):
    columns = "seq long, source_file string, received_at timestamp, event_date string, locality string, platform string, device string, os string, success int"
    lines = [("x", None), (None, "x"), ("x", None), ("x", "x")]
    return spark.createDataFrame([(n, "a.csv", None, "2024-01-05", "Roma", *line, "OS", 1) for n, line in enumerate(lines, 1)], columns)


def grouped_texts(df):
    """Whether lines are grouped or joined by their texts."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [step for step in plan.splitlines() if ("Aggregate [" in step or "Join " in step) and "locality" in step.split("], [")[0]]


def test_duplicate_lines_are_compared_without_their_texts(spark):
    found = la.duplicate_lines(line_log(spark))
    assert [tuple(r) for r in found.collect()] == [(3, 1)]
    assert not grouped_texts(found)


def test_file_summary_counts_repeats_without_the_texts(spark):
    found = la.source_file_summary(line_log(spark))
    assert [(r.lines, r.invalid_lines, r.repeated_lines) for r in found.collect()] == [(4, 0, 1)]
    assert not grouped_texts(found)
