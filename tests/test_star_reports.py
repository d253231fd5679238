import pytest

from starhouse.operators import reports
from starhouse.plans import star_reports as sr
from starhouse.schema import Star
from tests.helpers import assert_matches_sql

CASES = [
    ("quarter_ranking", sr.quarter_ranking, sr.QUARTER_RANKING_SQL),
    ("successes_by_os", sr.successes_by_os, sr.SUCCESSES_BY_OS_SQL),
    ("failures_by_os", sr.failures_by_os, sr.FAILURES_BY_OS_SQL),
    ("star_join", sr.star_join, sr.STAR_JOIN_SQL),
    ("fact_device_join", sr.fact_device_join, sr.FACT_DEVICE_JOIN_SQL),
    ("attempts_by_province", sr.attempts_by_province, sr.ATTEMPTS_BY_PROVINCE_SQL),
    ("global_totals", sr.global_totals, sr.GLOBAL_TOTALS_SQL),
    ("check_primary_key", sr.check_primary_key, sr.CHECK_PRIMARY_KEY_SQL),
    ("check_unique", sr.check_unique, sr.CHECK_UNIQUE_SQL),
    ("check_foreign_keys", sr.check_foreign_keys, sr.CHECK_FOREIGN_KEYS_SQL),
    ("check_text_length", sr.check_text_length, sr.CHECK_TEXT_LENGTH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    data = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data), data, sql)


def small_star(spark, facts) -> Star:
    """Two quarters, places and device types, and seven platforms; ``facts`` are rows of the fact table."""
    return Star(
        location=spark.createDataFrame([(1, "Rosario", "Santa Fe"), (2, "Salta", None)], "location_id long, city string, province string"),
        platform=spark.createDataFrame([(i, f"p{i}", "1") for i in range(1, 8)], "platform_id long, platform string, first_connection string"),
        device=spark.createDataFrame([(1, "tv", "a"), (2, "box", None)], "device_id long, device string, os string"),
        date=spark.createDataFrame([(1, 1, 2, 2023, 1), (2, 5, 2, 2024, 1), (3, 1, 4, 2023, 2)],
                                   "date_id long, day int, month int, year int, quarter int"),
        fact=spark.createDataFrame(
            [(n, *row) for n, row in enumerate(facts)],
            "usage_id long, date_id long, location_id long, platform_id long, device_id long, successes long, failures long"))


def test_connection_status_by_hand(spark):
    star = small_star(spark, [
        (1, 1, 1, 1, 4, 1), (2, 1, 1, 1, 2, 3),  # one group from two days: 6 successes, 4 failures
        (1, 1, 2, 1, 5, 0), (1, 1, 3, 1, 9, 5),  # five successes are too few, five failures too many
        (3, 2, 1, 2, None, 3), (3, 2, 2, 2, 7, 0),  # a measure that is never known; a place without a province
        (1, None, 1, 1, 9, 0), (1, 1, 99, 1, 9, 0),  # no such member
    ])
    assert {tuple(r) for r in reports.connection_status(star).select(
        "quarter", "city", "province", "platform", "device", "total_attempts", "status").collect()} == {
        (1, "Rosario", "Santa Fe", "p1", "tv", 10, "Actualizado"), (1, "Rosario", "Santa Fe", "p2", "tv", 5, "No actualizado"),
        (1, "Rosario", "Santa Fe", "p3", "tv", 14, "No actualizado"), (2, "Salta", None, "p1", "box", None, "No actualizado"),
        (2, "Salta", None, "p2", "box", 7, "Actualizado")}


def test_platform_ranking_by_hand(spark):
    attempts = {1: 10, 2: 30, 3: 20, 4: 20, 5: 5, 6: 5, 7: 1}
    view = reports.connection_status(small_star(spark, [(1, 1, p, 1, n - 1, 1) for p, n in attempts.items()]))
    ranked = [("p2", 30, 1), ("p3", 20, 2), ("p4", 20, 2), ("p1", 10, 4), ("p5", 5, 5), ("p6", 5, 5), ("p7", 1, 7)]
    columns = ["platform", "total_attempts", "rank"]
    assert {tuple(r) for r in reports.platform_totals(view).select(*columns).collect()} == set(ranked)
    assert [tuple(r) for r in reports.top_platforms(view).select(*columns).collect()] == ranked[:5]
