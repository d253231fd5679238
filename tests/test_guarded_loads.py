import os
import shutil

from pyspark.sql import functions as F

from starhouse.operators.facts import fact_with_members
from starhouse.plans import guarded_loads, loading
from starhouse.plans.log_reports import _FACT_GROUPS_SQL, WITH
from starhouse.schema import LOG_SCHEMA, TABLE_SCHEMAS
from starhouse.sources.store import STAR_TABLES, StarStore
from starhouse.sources.tables import read_log, read_star
from tests.helpers import duck, norm, rows_of, sort_key

# Stored rows with the measures of the batch, then new rows; ids given by the load are null here.
INCREMENTAL_SQL = WITH + _FACT_GROUPS_SQL + """,
keyed AS (
  SELECT (SELECT min(date_id) FROM dim_date d WHERE d.quarter = f.quarter) AS date_id,
         (SELECT min(location_id) FROM dim_location l WHERE l.city = f.city AND l.province = f.province) AS location_id,
         (SELECT min(platform_id) FROM dim_platform p WHERE p.platform = f.platform) AS platform_id,
         (SELECT min(device_id) FROM dim_device v WHERE v.device = f.device) AS device_id, f.*
  FROM fact f)
SELECT s.usage_id, s.date_id, s.location_id, s.platform_id, s.device_id,
       CASE WHEN k.quarter IS NULL THEN s.successes ELSE k.successes END AS successes,
       CASE WHEN k.quarter IS NULL THEN s.failures ELSE k.failures END AS failures, l.city, l.province, p.platform, v.device
FROM fact_usage s LEFT JOIN keyed k USING (date_id, location_id, platform_id, device_id)
     LEFT JOIN dim_location l ON l.location_id = s.location_id LEFT JOIN dim_platform p ON p.platform_id = s.platform_id
     LEFT JOIN dim_device v ON v.device_id = s.device_id
UNION ALL
SELECT NULL, date_id, location_id, platform_id, device_id, successes, failures, city, province, platform, device
FROM keyed k WHERE NOT EXISTS (
  SELECT 1 FROM fact_usage s WHERE s.date_id = k.date_id AND s.location_id = k.location_id AND s.platform_id = k.platform_id
                                   AND s.device_id = k.device_id)"""


def small_star(spark, folder):
    """A store whose star has one member each, one fact row, and an old violation: a location stored twice."""
    rows = {"dim_location": [(1, "Lima", "Lima"), (2, "Lima", "Lima")], "dim_platform": [(1, "Tele", "1")], "dim_device": [(1, "Box", "os")],
            "dim_date": [(1, 5, 1, 2024, 1)], "fact_usage": [(1, 1, 1, 1, 1, 3, 1)]}
    store = StarStore(spark, str(folder))
    store.commit({name: spark.createDataFrame(rows[name], TABLE_SCHEMAS[name]) for name in STAR_TABLES}, "stored")
    return store


def log_of(spark, lines):
    rows = [(number, "f.csv", None, *line) for number, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_a_feed_with_a_repeated_key_leaves_the_star_as_it_was(spark, tmp_path):
    store = small_star(spark, tmp_path / "star")
    feed = spark.createDataFrame([(1, "Other", "x"), (7, "Stick", "a"), (7, "Stick", "b"), (8, "New", None)], TABLE_SCHEMAS["device_feed"])
    decision = guarded_loads.append_feed(store, feed, "dim_device", "device_id", "feed")
    assert not decision.accepted and store.latest_version() == 1
    assert rows_of(store.read("dim_device")) == [(1, "Box", "os")]
    left = store.refused("feed")["new_violations"]
    assert {(r["constraint"], r.table_name) for r in left.collect()} == {("primary_key", "dim_device"), ("unique", "dim_device")}

    decision = guarded_loads.append_feed(store, feed.where("os is distinct from 'b'"), "dim_device", "device_id", "mended feed")
    assert decision.accepted and store.latest_version() == 2
    assert sorted(r.device_id for r in store.read("dim_device").collect()) == [1, 7, 8]
    assert store.paths()["fact_usage"] == store.paths(1)["fact_usage"]


def test_a_log_is_accepted_beside_old_violations(spark, tmp_path):
    store = small_star(spark, tmp_path / "star")
    log = log_of(spark, [("2024-1-7", "Lima, Lima", "Tele", "Box", "os", 1), ("2024-02-30", "Lima, Lima", "Tele", "Box", "os", 1),
                         ("2024-4-7", "Cusco, Cusco", "Tele", "Stick", None, 1)])
    decision = guarded_loads.load_log(store, log, "log")
    assert decision.accepted and decision.new_violations.isEmpty() and store.latest_version() == 2
    assert store.read("quarantine").count() == 1
    facts = fact_with_members(store.read_star()).drop("usage_id", "date_id", "platform_id", "device_id", "location_id")
    assert sorted(rows_of(facts)) == [(1, 0, "Cusco", "Cusco", "Tele", "Stick"), (1, 0, "Lima", "Lima", "Tele", "Box")]


def test_stored_star_refuses_the_feed_and_takes_the_log(spark, odd_dir):
    result = {(r["batch"], r.table_name): r for r in guarded_loads.validated_load(spark, odd_dir).collect()}
    assert set(result) == {(batch, name) for batch in ("device_feed", "connection_log") for name in STAR_TABLES}
    _, stored = duck(odd_dir, " UNION ALL ".join(f"SELECT '{name}', count(*) FROM {name}" for name in STAR_TABLES))
    loaded = loading.run_load(spark, read_log(spark, odd_dir), StarStore(spark, loading.new_run_dir(spark, "star")), read_star(spark, odd_dir))
    for name, rows in stored:
        refused, accepted = result["device_feed", name], result["connection_log", name]
        assert not refused.accepted and (refused.rows_before, refused.rows_after) == (rows, rows)
        assert (refused.new_violations > 0) == (name == "dim_device")
        assert accepted.accepted and accepted.new_violations == 0
        assert (accepted.rows_before, accepted.rows_after) == (rows, loaded.star.tables()[name].count())


def test_incremental_load_matches_sql_and_can_be_repeated(spark, small_dir):
    stored = read_star(spark, small_dir)
    top = {c: stored.fact.agg(F.max(c)).first()[0] for c in ("usage_id",)}
    for spec_id, table in (("location_id", stored.location), ("platform_id", stored.platform), ("device_id", stored.device)):
        top[spec_id] = table.agg(F.max(spec_id)).first()[0]
    # Broken references of stored rows can lie above the stored members' ids.
    known = {c: {r[0] for r in stored.fact.select(c).distinct().collect()} for c in top}

    def without_new_ids(frame):
        return sorted((tuple(norm(None if c in top and v is not None and v > top[c] and v not in known[c] else v)
                             for c, v in zip(frame.columns, row)) for row in frame.collect()), key=sort_key)

    first = loading.star_incremental_load(spark, small_dir)
    _, expected = duck(small_dir, INCREMENTAL_SQL)
    assert without_new_ids(first) == sorted((tuple(norm(v) for v in row) for row in expected), key=sort_key)

    store = StarStore(spark, loading.new_run_dir(spark, "star"))
    once = loading.run_load(spark, read_log(spark, small_dir), store, stored)
    again = loading.run_load(spark, read_log(spark, small_dir), store)
    assert store.latest_version() == 2
    assert sorted(rows_of(fact_with_members(once.star)), key=sort_key) == sorted(rows_of(fact_with_members(again.star)), key=sort_key)
