import math

import pytest

from starhouse.operators import models
from starhouse.operators.models import area_under_roc
from starhouse.plans import exploration as ex
from starhouse.plans.log_reports import WITH, prepared_log
from tests.conftest import data_dir
from tests.helpers import assert_matches_sql, duck


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_distinct_localities_within_five_percent(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = {r["platform"]: r["localities_estimate"] for r in ex.approx_distinct_localities(spark, data).collect()}
    _, exact = duck(data, WITH + """
SELECT platform, count(DISTINCT (city, province)) FROM prepared
WHERE platform IS NOT NULL AND city IS NOT NULL AND province IS NOT NULL GROUP BY platform""")
    assert set(got) == {p for p, _ in exact}
    for platform, n in exact:
        if n <= 100:
            assert got[platform] == n
        assert abs(got[platform] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_heavy_localities_bounds(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = {(r["city"], r["province"]): r["lines_estimate"] for r in ex.approx_heavy_localities(spark, data).collect()}
    _, counts = duck(data, WITH + """
SELECT city, province, count(*), (SELECT count(*) FROM prepared) FROM prepared
WHERE city IS NOT NULL AND province IS NOT NULL GROUP BY city, province""")
    for city, province, n, total in counts:
        share = n / total
        if share >= 0.01:
            assert (city, province) in got
        if share < 0.008:
            assert (city, province) not in got
        if (city, province) in got:
            assert abs(got[(city, province)] - n) <= 0.05 * n


def test_daily_quantiles_are_observed_values_near_their_rank(spark, odd_dir):
    got = {r["platform"]: (r["p50"], r["p95"]) for r in ex.approx_daily_attempt_quantiles(spark, odd_dir).collect()}
    _, rows = duck(odd_dir, WITH + """
SELECT platform, count_if(coalesce(success IN (0, 1), false)) FROM prepared
WHERE event_day IS NOT NULL AND platform IS NOT NULL GROUP BY platform, event_day""")
    series = {}
    for platform, value in rows:
        series.setdefault(platform, []).append(value)
    assert set(got) == set(series)
    for platform, values in series.items():
        values.sort()
        n = len(values)
        for q, value in zip((0.5, 0.95), got[platform]):
            positions = [i for i, v in enumerate(values) if v == value]
            assert positions, (platform, value)
            slack = 0.01 * n + 1
            assert any(abs(i - q * n) <= slack for i in positions) or (
                min(positions) <= q * n <= max(positions) + 1
            )


def test_sample_keeps_about_one_percent_per_platform(spark):
    data = data_dir("sf0.01")
    sample = ex.stratified_log_sample(spark, data)
    kept = {r["platform"]: r["n"] for r in sample.groupBy("platform").count().withColumnRenamed("count", "n").collect()}
    assert sample.select("seq").distinct().count() == sample.count()
    _, sizes = duck(data, WITH + "SELECT platform, count(*) FROM prepared WHERE platform IS NOT NULL GROUP BY 1")
    for platform, n in sizes:
        bound = 4 * math.sqrt(0.0099 * n) + 1
        assert abs(kept.get(platform, 0) - 0.01 * n) <= bound


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_components_match_reachability(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_matches_sql(ex.platform_device_components(spark, data), data, ex.PLATFORM_DEVICE_COMPONENTS_SQL)


def test_failure_predictor_ranks_outcomes(spark):
    data = data_dir("sf0.01")
    scores = ex.failure_predictor(spark, data)
    values = [r["p_success"] for r in scores.collect()]
    assert values and all(0.0 <= v <= 1.0 for v in values)
    assert area_under_roc(scores, prepared_log(spark, data)) >= 0.55


def test_clusters_and_forecast_cover_every_key(spark, small_dir):
    clusters = ex.location_profile_clusters(spark, small_dir)
    assert clusters.select("city", "province").distinct().count() == clusters.count()
    assert {r["cluster"] for r in clusters.select("cluster").distinct().collect()} <= set(range(4))
    forecast = ex.attempts_forecast(spark, small_dir)
    _, platforms = duck(small_dir, WITH + "SELECT count(DISTINCT platform) FROM prepared WHERE event_day IS NOT NULL")
    assert forecast.count() == platforms[0][0]
    assert forecast.where("forecast_attempts < 0 OR forecast_attempts IS NULL").count() == 0


def test_location_profiles_are_stored_before_the_models_read_them(spark, small_dir):
    profiles = models.location_profiles(prepared_log(spark, small_dir))
    assert profiles.inputFiles() and not [f for f in profiles.inputFiles() if "connection_log" in f]
    mixes = [r.platform_mix.toArray().sum() for r in profiles.collect()]
    assert mixes == pytest.approx([1.0] * len(mixes))


def test_training_rows_are_dealt_evenly(spark, small_dir, monkeypatch):
    parts, fit = [], models.LogisticRegression.fit

    def watched_fit(self, data, *args):
        parts.append(data.rdd.getNumPartitions())
        return fit(self, data, *args)

    monkeypatch.setattr(models.LogisticRegression, "fit", watched_fit)
    ex.failure_predictor(spark, small_dir)
    assert parts == [8]
