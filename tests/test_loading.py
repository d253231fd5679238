import csv
import glob

import pytest
from starhouse.plans import loading
from starhouse.plans.log_reports import WITH
from starhouse.sources.csv_files import EXPORT_COLUMNS
from tests.helpers import assert_matches_sql

CASES = [
    ("star_initial_load", loading.star_initial_load, loading.STAR_INITIAL_LOAD_SQL),
    ("log_quarter_ranking", loading.log_quarter_ranking, loading.LOG_QUARTER_RANKING_SQL),
    ("log_connection_status", loading.log_connection_status, loading.LOG_CONNECTION_STATUS_SQL),
    ("log_top_platforms", loading.log_top_platforms, loading.LOG_TOP_PLATFORMS_SQL),
    ("csv_export", loading.csv_export, loading.CSV_EXPORT_SQL),
    ("reconcile_totals", loading.reconcile_totals, loading.RECONCILE_TOTALS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_first_load_matches_sql(spark, request, folder, name, job, sql):
    data = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data), data, sql)


def test_ranking_is_listed_by_rank(spark, small_dir):
    ranks = [r["rank"] for r in loading.log_quarter_ranking(spark, small_dir).collect()]
    assert ranks == sorted(ranks)


def test_export_parts_have_a_header_and_follow_the_export_order(spark, odd_dir):
    folder = loading.initial_load(spark, odd_dir).store.paths()["fact_export"].removeprefix("file:")
    rows = []
    for path in sorted(glob.glob(f"{folder}/part-*.csv")):
        with open(path, encoding="utf-8", newline="") as file:
            header, *lines = csv.reader(file)
        assert tuple(header) == EXPORT_COLUMNS
        rows += lines
    keys = [tuple(int(v) if name == "quarter" else v.encode() for name, v in zip(EXPORT_COLUMNS[:5], row)) for row in rows]
    assert keys and keys == sorted(keys)


# Members each dimension load must add: natural key and first-line attributes.
ADDED_SQL = {
    "dim_location": WITH + """
SELECT city, province FROM prepared p WHERE (city IS NOT NULL OR province IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM dim_location d WHERE d.city IS NOT DISTINCT FROM p.city
                  AND d.province IS NOT DISTINCT FROM p.province)
GROUP BY city, province""",
    "dim_platform": WITH + """
SELECT platform, CAST(arg_min(success, seq) AS VARCHAR) AS first_connection FROM prepared p
WHERE platform IS NOT NULL AND platform NOT IN (SELECT platform FROM dim_platform WHERE platform IS NOT NULL)
GROUP BY platform""",
    "dim_device": WITH + """
SELECT device, arg_min(os, seq) AS os FROM prepared p
WHERE device IS NOT NULL AND device NOT IN (SELECT device FROM dim_device WHERE device IS NOT NULL)
GROUP BY device""",
    "dim_date": WITH + """
SELECT day, month, year, any_value(quarter) AS quarter FROM prepared p WHERE event_day IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.day = p.day AND d.month = p.month AND d.year = p.year)
GROUP BY day, month, year""",
}
