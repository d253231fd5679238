"""Jobs over a data folder's connection log: validation, typing, aggregation and analyses.

Each job takes ``(spark, data_dir)`` and returns one DataFrame; the ``*_SQL``
constants beside them state the same result as a SQL statement over the tables
(DuckDB dialect), used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators import log_analytics as la
from starhouse.operators.dimensions import cell_difference, row_difference
from starhouse.operators.facts import fact_build as build_fact
from starhouse.operators.facts import lookup_keys
from starhouse.operators.validation import ANNOTATED_LOG_SQL, annotate_log, invalid_rows, prepare_annotated
from starhouse.sources.store import StarStore
from starhouse.sources.tables import read_log, read_star
from starhouse.sources.workspace import new_run_dir

WITH = "WITH " + ANNOTATED_LOG_SQL


def prepared_log(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Valid log lines as typed fields, with ``extra`` columns of the log."""
    return prepare_annotated(annotate_log(read_log(spark, data_dir)), *extra)


def log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines the load must refuse, with the first reason that applies."""
    return invalid_rows(read_log(spark, data_dir))


LOG_VALIDATION_SQL = WITH + "\nSELECT seq, reason FROM annotated WHERE reason IS NOT NULL"


def prepare_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid log line as typed fields; refused lines go to a quarantine table with their reason."""
    annotated = annotate_log(read_log(spark, data_dir))
    refused = annotated.where(F.col("reason").isNotNull())
    store = StarStore(spark, new_run_dir(spark, "prepared-log"))
    store.commit({"prepared_log": prepare_annotated(annotated), "quarantine": refused}, label="prepared log")
    return store.read("prepared_log")


PREPARE_LOG_SQL = WITH + """
SELECT seq, event_day, day, month, year, quarter, city, province, platform, device, os, success FROM prepared"""


def fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successes and failures per fact grain; groups without a success vanish, as in the load."""
    return build_fact(prepared_log(spark, data_dir))


_FACT_GROUPS_SQL = """,
groups AS (
  SELECT quarter, city, province, platform, device,
         CAST(count_if(coalesce(success = 1, false)) AS BIGINT) AS successes, CAST(count_if(coalesce(success = 0, false)) AS BIGINT) AS failures
  FROM prepared
  WHERE quarter IS NOT NULL AND city IS NOT NULL AND province IS NOT NULL
    AND platform IS NOT NULL AND device IS NOT NULL
  GROUP BY ALL
),
fact AS (SELECT * FROM groups WHERE successes >= 1)"""

FACT_BUILD_SQL = WITH + _FACT_GROUPS_SQL + "\nSELECT * FROM fact"


def fact_build_keep_failure_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact aggregation that also keeps groups with failures but no success."""
    return build_fact(prepared_log(spark, data_dir), keep_failure_only=True)


FACT_BUILD_KEEP_FAILURE_ONLY_SQL = WITH + _FACT_GROUPS_SQL + "\nSELECT * FROM groups WHERE successes + failures >= 1"


def fact_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's fact batch with surrogate ids from the stored dimensions (null when none matches)."""
    batch = build_fact(prepared_log(spark, data_dir))
    return lookup_keys(batch, read_star(spark, data_dir)).select(
        "quarter", "city", "province", "platform", "device", "successes", "failures",
        "date_id", "location_id", "platform_id", "device_id",
    )


FACT_KEY_LOOKUP_SQL = WITH + _FACT_GROUPS_SQL + """
SELECT f.*,
  (SELECT min(date_id) FROM dim_date d WHERE d.quarter = f.quarter) AS date_id,
  (SELECT min(location_id) FROM dim_location l WHERE l.city = f.city AND l.province = f.province) AS location_id,
  (SELECT min(platform_id) FROM dim_platform p WHERE p.platform = f.platform) AS platform_id,
  (SELECT min(device_id) FROM dim_device v WHERE v.device = f.device) AS device_id
FROM fact f"""


def first_load_member_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dimension member of a first load with its id (the seq of its first valid line)."""
    return la.first_load_member_ids(prepared_log(spark, data_dir))


FIRST_LOAD_MEMBER_IDS_SQL = WITH + """
SELECT 'location' AS dimension, [city, province] AS natural_key, min(seq) AS member_id FROM prepared
  WHERE city IS NOT NULL OR province IS NOT NULL GROUP BY city, province
UNION ALL SELECT 'platform', [platform], min(seq) FROM prepared WHERE platform IS NOT NULL GROUP BY platform
UNION ALL SELECT 'device', [device], min(seq) FROM prepared WHERE device IS NOT NULL GROUP BY device
UNION ALL SELECT 'date', [CAST(day AS VARCHAR), CAST(month AS VARCHAR), CAST(year AS VARCHAR)], min(seq)
  FROM prepared WHERE event_day IS NOT NULL GROUP BY day, month, year"""


def device_first_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device type: its first line, that line's os, and how many systems it reported."""
    return la.device_first_os(prepared_log(spark, data_dir))


DEVICE_FIRST_OS_SQL = WITH + """
SELECT device, min(seq) AS first_seq, arg_min(os, seq) AS os, count(DISTINCT os) AS os_count
FROM prepared WHERE device IS NOT NULL GROUP BY device"""


def device_os_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Systems each device type reports in the log, against the one its dimension row keeps."""
    return la.device_os_drift(prepared_log(spark, data_dir), read_star(spark, data_dir).device)


DEVICE_OS_DRIFT_SQL = WITH + """,
firsts AS (SELECT device, arg_min(os, seq) AS first_os FROM prepared WHERE device IS NOT NULL GROUP BY device),
stored AS (SELECT device, arg_min(os, device_id) AS stored_os FROM dim_device WHERE device IS NOT NULL GROUP BY device)
SELECT p.device, p.os, count(*) AS lines, min(seq) AS first_seq, any_value(s.stored_os) AS stored_os,
       coalesce(p.os = any_value(f.first_os), false) AS is_first_os
FROM prepared p LEFT JOIN firsts f USING (device) LEFT JOIN stored s USING (device)
WHERE p.device IS NOT NULL AND p.os IS NOT NULL GROUP BY p.device, p.os"""


def new_location_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete (city, province) pairs of the log that the stored location dimension lacks."""
    prepared = prepared_log(spark, data_dir)
    return row_difference(prepared, read_star(spark, data_dir).location, ["city", "province"])


NEW_LOCATION_PAIRS_SQL = WITH + """
SELECT DISTINCT city, province FROM prepared p
WHERE city IS NOT NULL AND province IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_location l WHERE l.city = p.city AND l.province = p.province)"""


def new_location_pairs_cellwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete log pairs none of whose values occurs anywhere among the stored location values."""
    prepared = prepared_log(spark, data_dir)
    return cell_difference(prepared, read_star(spark, data_dir).location, ["city", "province"])


NEW_LOCATION_PAIRS_CELLWISE_SQL = WITH + """,
v AS (SELECT city AS x FROM dim_location WHERE city IS NOT NULL
      UNION SELECT province FROM dim_location WHERE province IS NOT NULL)
SELECT DISTINCT city, province FROM prepared
WHERE city IS NOT NULL AND province IS NOT NULL
  AND city NOT IN (SELECT x FROM v) AND province NOT IN (SELECT x FROM v)"""


def new_members_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension: distinct members in the log and how many the stored star lacks."""
    return la.new_members_report(prepared_log(spark, data_dir), read_star(spark, data_dir))


NEW_MEMBERS_REPORT_SQL = WITH + """,
loc AS (SELECT DISTINCT city, province FROM prepared WHERE city IS NOT NULL OR province IS NOT NULL),
plat AS (SELECT DISTINCT platform FROM prepared WHERE platform IS NOT NULL),
dev AS (SELECT DISTINCT device FROM prepared WHERE device IS NOT NULL),
dt AS (SELECT DISTINCT day, month, year FROM prepared WHERE event_day IS NOT NULL)
SELECT 'location' AS dimension, (SELECT count(*) FROM loc) AS log_members,
  (SELECT count(*) FROM loc WHERE NOT EXISTS (SELECT 1 FROM dim_location d
     WHERE d.city IS NOT DISTINCT FROM loc.city AND d.province IS NOT DISTINCT FROM loc.province)) AS new_members
UNION ALL SELECT 'platform', (SELECT count(*) FROM plat),
  (SELECT count(*) FROM plat WHERE NOT EXISTS (SELECT 1 FROM dim_platform d WHERE d.platform = plat.platform))
UNION ALL SELECT 'device', (SELECT count(*) FROM dev),
  (SELECT count(*) FROM dev WHERE NOT EXISTS (SELECT 1 FROM dim_device d WHERE d.device = dev.device))
UNION ALL SELECT 'date', (SELECT count(*) FROM dt),
  (SELECT count(*) FROM dt WHERE NOT EXISTS (SELECT 1 FROM dim_date d
     WHERE d.day = dt.day AND d.month = dt.month AND d.year = dt.year))"""


def dimension_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension: share of valid lines whose member already exists in the stored star."""
    return la.dimension_coverage(prepared_log(spark, data_dir), read_star(spark, data_dir))


DIMENSION_COVERAGE_SQL = WITH + """,
c AS (
  SELECT 'location' AS dimension, count(*) AS lines,
    count_if(EXISTS (SELECT 1 FROM dim_location d WHERE d.city IS NOT DISTINCT FROM p.city
                     AND d.province IS NOT DISTINCT FROM p.province)) AS matched_lines
  FROM prepared p WHERE city IS NOT NULL OR province IS NOT NULL
  UNION ALL SELECT 'platform', count(*),
    count_if(EXISTS (SELECT 1 FROM dim_platform d WHERE d.platform = p.platform))
  FROM prepared p WHERE platform IS NOT NULL
  UNION ALL SELECT 'device', count(*),
    count_if(EXISTS (SELECT 1 FROM dim_device d WHERE d.device = p.device))
  FROM prepared p WHERE device IS NOT NULL
  UNION ALL SELECT 'date', count(*),
    count_if(EXISTS (SELECT 1 FROM dim_date d WHERE d.day = p.day AND d.month = p.month AND d.year = p.year))
  FROM prepared p WHERE event_day IS NOT NULL
)
SELECT dimension, lines, matched_lines, CASE WHEN lines > 0 THEN matched_lines / lines END AS share FROM c"""


def duplicate_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines repeating an earlier line exactly apart from position, each with its first copy."""
    return la.duplicate_lines(read_log(spark, data_dir))


DUPLICATE_LOG_LINES_SQL = """
SELECT seq, first_seq FROM (
  SELECT seq, min(seq) OVER (PARTITION BY source_file, received_at, event_date, locality, platform, device,
                                          os, success) AS first_seq
  FROM connection_log) WHERE seq > first_seq"""


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines received more than a week after their event day."""
    return la.late_lines(prepared_log(spark, data_dir, "received_at"))


LATE_LINES_SQL = WITH + """
SELECT seq, event_day, CAST(CAST(timezone('UTC', received_at) AS DATE) - event_day AS INTEGER) AS lag_days
FROM prepared WHERE event_day IS NOT NULL
  AND CAST(timezone('UTC', received_at) AS DATE) - event_day > 7"""


def quarter_year_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, successes and failures per calendar year and quarter."""
    return la.quarter_year_attempts(prepared_log(spark, data_dir))


QUARTER_YEAR_ATTEMPTS_SQL = WITH + """
SELECT year, quarter, count(*) AS lines, count_if(coalesce(success = 1, false)) AS successes, count_if(coalesce(success = 0, false)) AS failures
FROM prepared WHERE event_day IS NOT NULL GROUP BY year, quarter"""


def daily_platform_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily successes and failures per platform."""
    return la.daily_platform_attempts(prepared_log(spark, data_dir))


DAILY_PLATFORM_ATTEMPTS_SQL = WITH + """
SELECT event_day, platform, count_if(coalesce(success = 1, false)) AS successes, count_if(coalesce(success = 0, false)) AS failures
FROM prepared WHERE event_day IS NOT NULL AND platform IS NOT NULL GROUP BY event_day, platform"""


def platform_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of successful connections per platform over the whole log."""
    return la.platform_success_rate(prepared_log(spark, data_dir))


PLATFORM_SUCCESS_RATE_SQL = WITH + """
SELECT platform, count_if(coalesce(success = 1, false)) AS successes, count_if(coalesce(success = 0, false)) AS failures,
       CASE WHEN count_if(coalesce(success IN (0, 1), false)) > 0 THEN count_if(coalesce(success = 1, false)) / count_if(coalesce(success IN (0, 1), false)) END
         AS success_rate
FROM prepared WHERE platform IS NOT NULL GROUP BY platform"""


def failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten locations with most failed attempts, ties cut by name."""
    return la.failure_hotspots(prepared_log(spark, data_dir))


FAILURE_HOTSPOTS_SQL = WITH + """,
loc AS (SELECT city, province, count_if(coalesce(success = 0, false)) AS failures, count_if(coalesce(success IN (0, 1), false)) AS attempts
        FROM prepared WHERE city IS NOT NULL AND province IS NOT NULL GROUP BY city, province)
SELECT city, province, failures, attempts, rank() OVER (ORDER BY failures DESC) AS rank
FROM loc ORDER BY failures DESC, city, province LIMIT 10"""


def failure_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a platform's failure rate stands more than three deviations above its mean."""
    return la.failure_rate_anomalies(la.daily_platform_attempts(prepared_log(spark, data_dir)))


FAILURE_RATE_ANOMALIES_SQL = WITH + """,
daily AS (SELECT event_day, platform, count_if(coalesce(success = 1, false)) AS successes, count_if(coalesce(success = 0, false)) AS failures
          FROM prepared WHERE event_day IS NOT NULL AND platform IS NOT NULL GROUP BY event_day, platform),
days AS (SELECT platform, event_day, successes + failures AS attempts, failures / (successes + failures) AS failure_rate
         FROM daily WHERE successes + failures >= 20),
stats AS (SELECT platform, avg(failure_rate) AS m, stddev_pop(failure_rate) AS sd, count(*) AS n FROM days GROUP BY platform)
SELECT d.platform, d.event_day, d.attempts, d.failure_rate, (d.failure_rate - s.m) / s.sd AS z
FROM days d JOIN stats s USING (platform)
WHERE s.n > 1 AND s.sd > 0 AND (d.failure_rate - s.m) / s.sd > 3"""


def locality_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locality spellings that differ only by case or white space, grouped by their normalized form."""
    return la.locality_spelling_variants(read_log(spark, data_dir))


def source_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, invalid and repeated lines, seq range and arrival window."""
    return la.source_file_summary(read_log(spark, data_dir))


SOURCE_FILE_SUMMARY_SQL = WITH + """,
dup AS (SELECT seq FROM (SELECT seq, min(seq) OVER (PARTITION BY source_file, received_at, event_date, locality,
          platform, device, os, success) AS f FROM connection_log) WHERE seq > f)
SELECT source_file, count(*) AS lines, count_if(reason IS NOT NULL) AS invalid_lines,
       count_if(seq IN (SELECT seq FROM dup)) AS repeated_lines, min(seq) AS first_seq, max(seq) AS last_seq,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM annotated GROUP BY source_file"""


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused lines per source file and reason, with their share of the file."""
    return la.quarantine_summary(read_log(spark, data_dir))


QUARANTINE_SUMMARY_SQL = WITH + """,
files AS (SELECT source_file, count(*) AS file_lines FROM connection_log GROUP BY source_file)
SELECT source_file, reason, count(*) AS refused_lines, file_lines, count(*) / file_lines AS refused_share
FROM annotated JOIN files USING (source_file) WHERE reason IS NOT NULL GROUP BY source_file, reason, file_lines"""


def fact_history_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts at the fact grain with the calendar year that the stored fact lacks."""
    return la.fact_history_by_year(prepared_log(spark, data_dir))


FACT_HISTORY_BY_YEAR_SQL = WITH + """
SELECT year, quarter, city, province, platform, device, count_if(coalesce(success = 1, false)) AS successes,
       count_if(coalesce(success = 0, false)) AS failures, count(*) AS total_attempts
FROM prepared
WHERE success IN (0, 1) AND year IS NOT NULL AND city IS NOT NULL AND province IS NOT NULL
  AND platform IS NOT NULL AND device IS NOT NULL
GROUP BY year, quarter, city, province, platform, device"""


def device_system_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which the system that a device type mostly reports changed."""
    return la.system_changes(prepared_log(spark, data_dir))


DEVICE_SYSTEM_CHANGES_SQL = WITH + """,
counts AS (SELECT device, event_day, os, count(*) AS lines, min(seq) AS first_seq FROM prepared
           WHERE device IS NOT NULL AND event_day IS NOT NULL AND os IS NOT NULL GROUP BY device, event_day, os),
days AS (SELECT * FROM counts
         QUALIFY row_number() OVER (PARTITION BY device, event_day ORDER BY lines DESC, first_seq) = 1),
steps AS (SELECT *, lag(os) OVER (PARTITION BY device ORDER BY event_day) AS previous_os FROM days),
firsts AS (SELECT device, os AS first_os FROM prepared WHERE device IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY device ORDER BY seq) = 1)
SELECT device, event_day, previous_os, os, lines, first_os FROM steps JOIN firsts USING (device)
WHERE previous_os IS DISTINCT FROM os"""


def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete each month's attempts were after each further month of deliveries."""
    return la.arrival_completeness(prepared_log(spark, data_dir, "received_at"))


ARRIVAL_COMPLETENESS_SQL = WITH + """,
months AS (SELECT CAST(date_trunc('month', event_day) AS DATE) AS event_month,
                  CAST(date_trunc('month', timezone('UTC', received_at)) AS DATE) AS arrival_month, count(*) AS lines
           FROM prepared WHERE event_day IS NOT NULL GROUP BY ALL)
SELECT event_month, arrival_month, lines, sum(lines) OVER (PARTITION BY event_month ORDER BY arrival_month) AS lines_so_far,
       sum(lines) OVER (PARTITION BY event_month ORDER BY arrival_month) / sum(lines) OVER (PARTITION BY event_month)
         AS share_so_far
FROM months"""


def locality_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """City and province that each locality spelling means, written as a table for later loads."""
    store = StarStore(spark, new_run_dir(spark, "locality-mapping"))
    store.commit({"locality_mapping": la.locality_mapping(read_log(spark, data_dir))}, label="locality mapping")
    return store.read("locality_mapping")


LOCALITY_MAPPING_SQL = WITH + r""",
texts AS (SELECT loc, seq, trim(regexp_replace(regexp_replace(loc, '[ \t\r\n]*,[ \t\r\n]*', ', ', 'g'),
                                               '[ \t\r\n]+', ' ', 'g'), ' ') AS tidy
          FROM annotated WHERE loc IS NOT NULL),
sides AS (SELECT tidy, count(*) AS lines, min(seq) AS first_seq FROM texts
          WHERE regexp_full_match(tidy, '[^,]+, [^,]+') GROUP BY tidy),
places AS (SELECT lower(tidy) AS name, split_part(tidy, ', ', 1) AS city, split_part(tidy, ', ', 2) AS province
           FROM sides QUALIFY row_number() OVER (PARTITION BY lower(tidy) ORDER BY lines DESC, first_seq) = 1),
names AS (SELECT * FROM places UNION ALL
          SELECT lower(city), any_value(city), any_value(province) FROM places GROUP BY lower(city) HAVING count(*) = 1)
SELECT loc AS locality, any_value(city) AS city, any_value(province) AS province, count(*) AS lines
FROM texts LEFT JOIN names ON lower(tidy) = name GROUP BY loc"""


def fact_vs_log_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grains where the stored fact, read through its dimensions, disagrees with the log's fact."""
    return la.fact_drift(read_star(spark, data_dir), build_fact(prepared_log(spark, data_dir)))


FACT_VS_LOG_DRIFT_SQL = WITH + _FACT_GROUPS_SQL + """,
stored AS (
  SELECT d.quarter, l.city, l.province, p.platform, v.device,
         sum(f.successes) AS stored_successes, sum(f.failures) AS stored_failures, true AS present
  FROM fact_usage f JOIN dim_date d USING (date_id) JOIN dim_location l USING (location_id)
       JOIN dim_platform p USING (platform_id) JOIN dim_device v USING (device_id)
  GROUP BY ALL
)
SELECT CASE WHEN s.present THEN s.quarter ELSE g.quarter END AS quarter,
       CASE WHEN s.present THEN s.city ELSE g.city END AS city,
       CASE WHEN s.present THEN s.province ELSE g.province END AS province,
       CASE WHEN s.present THEN s.platform ELSE g.platform END AS platform,
       CASE WHEN s.present THEN s.device ELSE g.device END AS device,
       s.stored_successes, s.stored_failures, g.successes AS log_successes, g.failures AS log_failures
FROM stored s FULL OUTER JOIN fact g
  ON s.quarter IS NOT DISTINCT FROM g.quarter AND s.city IS NOT DISTINCT FROM g.city
 AND s.province IS NOT DISTINCT FROM g.province AND s.platform IS NOT DISTINCT FROM g.platform
 AND s.device IS NOT DISTINCT FROM g.device
WHERE s.stored_successes IS DISTINCT FROM g.successes OR s.stored_failures IS DISTINCT FROM g.failures"""
