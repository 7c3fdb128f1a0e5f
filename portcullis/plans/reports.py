"""Dashboard and report jobs over canonical events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portcullis.operators import summaries as S
from portcullis.plans.load import events, shared_events, table, with_events_sql

SUMMARY_COLUMNS = ("ts", "person_id", "door_id", "access_result")


def access_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.access_analysis(events(spark, base_dir))


ACCESS_ANALYSIS_SQL = with_events_sql("""
SELECT count(*) AS total,
       count(*) FILTER (WHERE access_result = 'Granted') AS granted,
       count(*) FILTER (WHERE access_result = 'Denied') AS denied,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE access_result = 'Granted'))::DOUBLE / count(*) END AS success_rate,
       CAST(min(ts) AS DATE) AS first_date, CAST(max(ts) AS DATE) AS last_date,
       CAST(CAST(max(ts) AS DATE) - CAST(min(ts) AS DATE) + 1 AS INTEGER) AS range_days
FROM events
""")


def daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.daily_trend(events(spark, base_dir))


DAILY_TREND_SQL = with_events_sql("""
SELECT CAST(ts AS DATE) AS event_date, count(*) AS total,
       count(*) FILTER (WHERE access_result = 'Granted') AS granted,
       count(*) FILTER (WHERE access_result = 'Denied') AS denied,
       count(DISTINCT person_id) AS unique_people, count(DISTINCT door_id) AS unique_doors,
       round(100.0 * count(*) FILTER (WHERE access_result = 'Granted') / count(*), 2) AS success_rate
FROM events GROUP BY 1
""")


def dashboard_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.dashboard_summary(events(spark, base_dir))


DASHBOARD_SUMMARY_SQL = with_events_sql("""
SELECT count(*) AS total_events, count(DISTINCT person_id) AS unique_people,
       count(DISTINCT door_id) AS unique_doors,
       count(*) FILTER (WHERE access_result = 'Granted') AS granted,
       count(*) FILTER (WHERE access_result = 'Denied') AS denied,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE access_result = 'Granted'))::DOUBLE / count(*) END AS success_rate
FROM events WHERE ts > (SELECT max(ts) FROM events) - INTERVAL 30 DAYS
""")


def hourly_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.hourly_distribution(events(spark, base_dir))


HOURLY_DISTRIBUTION_SQL = with_events_sql("""
SELECT hour_of_day, events, granted,
       row_number() OVER (ORDER BY events DESC, hour_of_day) = 1 AS is_peak
FROM (SELECT CAST(hour(ts) AS INTEGER) AS hour_of_day, count(*) AS events,
             count(*) FILTER (WHERE access_result = 'Granted') AS granted
      FROM events GROUP BY 1)
""")


def weekday_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.weekday_distribution(events(spark, base_dir))


WEEKDAY_DISTRIBUTION_SQL = with_events_sql("""
SELECT CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, dayname(min(ts)) AS day_name, count(*) AS events,
       count(*) FILTER (WHERE access_result = 'Granted') AS granted,
       count(*) FILTER (WHERE access_result = 'Denied') AS denied
FROM events GROUP BY 1
""")


def user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.user_activity(events(spark, base_dir))


USER_ACTIVITY_SQL = with_events_sql("""
SELECT person_id, events, granted, last_access,
       CAST(row_number() OVER (ORDER BY events DESC, person_id) AS INTEGER) AS rank
FROM (SELECT person_id, count(*) AS events, count(*) FILTER (WHERE access_result = 'Granted') AS granted,
             max(ts) AS last_access
      FROM events WHERE person_id IS NOT NULL GROUP BY 1)
""")


def door_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.door_activity(events(spark, base_dir), table(spark, base_dir, "doors"))


DOOR_ACTIVITY_SQL = with_events_sql("""
SELECT a.door_id, d.facility_id, a.events, a.granted, a.unique_people,
       CAST(row_number() OVER (ORDER BY a.events DESC, a.door_id) AS INTEGER) AS rank
FROM (SELECT door_id, count(*) AS events, count(*) FILTER (WHERE access_result = 'Granted') AS granted,
             count(DISTINCT person_id) AS unique_people
      FROM events WHERE door_id IS NOT NULL GROUP BY 1) a
LEFT JOIN doors d USING (door_id)
""")


def facility_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.facility_stats(events(spark, base_dir), table(spark, base_dir, "doors"))


FACILITY_STATS_SQL = with_events_sql("""
WITH h AS (
  SELECT d.facility_id, CAST(hour(e.ts) AS INTEGER) AS hour, count(*) AS events,
         count(*) FILTER (WHERE e.access_result = 'Granted') AS granted
  FROM events e JOIN doors d USING (door_id) GROUP BY 1, 2)
SELECT facility_id, sum(events)::BIGINT AS events, sum(granted)::BIGINT AS granted,
       sum(granted)::DOUBLE / sum(events) AS success_rate,
       arg_min(hour, (-events, hour)) AS busiest_hour
FROM h GROUP BY 1
""")


def user_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.user_classes(events(spark, base_dir))


USER_CLASSES_SQL = with_events_sql("""
WITH c AS (SELECT person_id, count(*) AS events FROM events WHERE person_id IS NOT NULL GROUP BY 1),
     q AS (SELECT quantile_cont(events, 0.2) AS q20, quantile_cont(events, 0.8) AS q80 FROM c)
SELECT person_id, events,
       CASE WHEN events > q80 THEN 'power' WHEN events < q20 THEN 'occasional' ELSE 'regular' END AS class
FROM c, q
""")


def door_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.door_classes(events(spark, base_dir))


DOOR_CLASSES_SQL = with_events_sql("""
WITH c AS (SELECT door_id, count(*) AS events FROM events WHERE door_id IS NOT NULL GROUP BY 1),
     q AS (SELECT quantile_cont(events, 0.2) AS q20, quantile_cont(events, 0.8) AS q80 FROM c)
SELECT door_id, events,
       CASE WHEN events > q80 THEN 'high' WHEN events < q20 THEN 'low' ELSE 'normal' END AS class
FROM c, q
""")


def upload_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.upload_summary(shared_events(spark, base_dir, SUMMARY_COLUMNS))


UPLOAD_SUMMARY_SQL = with_events_sql("""
SELECT count(*) AS total_events, count(DISTINCT person_id) AS unique_people,
       count(DISTINCT door_id) AS unique_doors, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE access_result = 'Granted') AS granted,
       count(*) FILTER (WHERE access_result = 'Denied') AS denied,
       (SELECT list(person_id ORDER BY n DESC, person_id) FROM
          (SELECT person_id, count(*) n FROM events WHERE person_id IS NOT NULL GROUP BY 1 ORDER BY n DESC, person_id LIMIT 10)) AS top_people,
       (SELECT list(door_id ORDER BY n DESC, door_id) FROM
          (SELECT door_id, count(*) n FROM events WHERE door_id IS NOT NULL GROUP BY 1 ORDER BY n DESC, door_id LIMIT 10)) AS top_doors
FROM events
""")


def failed_access_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.failed_access_report(shared_events(spark, base_dir, SUMMARY_COLUMNS))


FAILED_ACCESS_REPORT_SQL = with_events_sql("""
WITH d AS (SELECT * FROM events WHERE access_result = 'Denied'),
     t AS (SELECT count(*) FILTER (WHERE access_result = 'Denied') AS denials, count(*) AS events FROM events)
SELECT denials, CASE WHEN events = 0 THEN 0.0 ELSE denials::DOUBLE / events END AS denial_rate,
       (SELECT list(v ORDER BY n DESC, v) FROM (SELECT person_id v, count(*) n FROM d WHERE person_id IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 3)) AS top_people,
       (SELECT list(v ORDER BY n DESC, v) FROM (SELECT door_id v, count(*) n FROM d WHERE door_id IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 3)) AS top_doors,
       (SELECT list(v ORDER BY n DESC, v) FROM (SELECT CAST(hour(ts) AS INTEGER) v, count(*) n FROM d GROUP BY 1 ORDER BY n DESC, v LIMIT 3)) AS top_hours,
       CASE WHEN denials::DOUBLE / events > 0.5 THEN 'high' WHEN denials::DOUBLE / events > 0.2 THEN 'medium' ELSE 'low' END AS risk
FROM t
""")


def interaction_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.interaction_pairs(events(spark, base_dir))


INTERACTION_PAIRS_SQL = with_events_sql("""
SELECT person_id, door_id, count(*) AS events, count(*) FILTER (WHERE access_result = 'Granted') AS granted,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM events WHERE person_id IS NOT NULL AND door_id IS NOT NULL GROUP BY 1, 2
""")


def time_bucket_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.time_bucket_counts(events(spark, base_dir), table(spark, base_dir, "doors"))


TIME_BUCKET_COUNTS_SQL = with_events_sql("""
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS bucket_start, count(*) AS events,
       count(*) FILTER (WHERE access_result = 'Granted') AS granted,
       count(*) FILTER (WHERE access_result = 'Denied') AS denied
FROM events GROUP BY 1
""")


def facility_hourly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.facility_bucket_counts(events(spark, base_dir), table(spark, base_dir, "doors"))


FACILITY_HOURLY_COUNTS_SQL = with_events_sql("""
SELECT w.bucket_width, time_bucket(w.width, e.ts) AS bucket_start, d.facility_id, count(*) AS events,
       count(*) FILTER (WHERE e.access_result = 'Granted') AS granted
FROM events e JOIN doors d USING (door_id),
     (VALUES ('5 minutes', INTERVAL 5 MINUTE), ('1 hour', INTERVAL 1 HOUR)) w(bucket_width, width)
GROUP BY 1, 2, 3
""")


def sliding_bucket_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.sliding_bucket_sum(events(spark, base_dir))


SLIDING_BUCKET_SUM_SQL = with_events_sql("""
SELECT bucket_start, events,
       sum(events) OVER (ORDER BY bucket_start ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)::BIGINT AS window_sum
FROM (SELECT time_bucket(INTERVAL 1 HOUR, ts) AS bucket_start, count(*) AS events FROM events GROUP BY 1)
""")


def daily_spike_annotations(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.daily_spike_annotations(events(spark, base_dir))


DAILY_SPIKE_ANNOTATIONS_SQL = with_events_sql("""
WITH d AS (SELECT CAST(ts AS DATE) AS event_date, count(*) AS events FROM events GROUP BY 1),
     s AS (SELECT avg(events) AS m, stddev_pop(events) AS sd FROM d)
SELECT event_date, events, CASE WHEN events > m THEN 'Spike' ELSE 'Drop' END AS direction,
       100.0 * (events - m) / m AS percent
FROM d, s WHERE sd > 0 AND abs(events - m) > 2 * sd
""")


def approx_distinct_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.approx_distinct_daily(events(spark, base_dir))


def facility_local_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.facility_local_hours(events(spark, base_dir), table(spark, base_dir, "doors"),
                                  table(spark, base_dir, "facilities"))


FACILITY_LOCAL_HOURS_SQL = with_events_sql("""
SELECT d.facility_id, CAST(hour(timezone(f.timezone, e.ts)) AS INTEGER) AS local_hour, count(*) AS events,
       count(*) FILTER (WHERE e.access_result = 'Granted') AS granted
FROM events e JOIN doors d USING (door_id) JOIN facilities f USING (facility_id)
GROUP BY 1, 2
""")


def door_hold_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.door_hold_percentiles(events(spark, base_dir), table(spark, base_dir, "doors"))


DOOR_HOLD_PERCENTILES_SQL = with_events_sql("""
WITH v AS (SELECT d.door_type, e.door_held_open_time AS v FROM events e JOIN doors d USING (door_id)
           WHERE e.door_held_open_time >= 0),
     r AS (SELECT door_type, v, row_number() OVER (PARTITION BY door_type ORDER BY v) - 1 AS pos,
                  count(*) OVER (PARTITION BY door_type) AS n FROM v)
SELECT door_type, count(*) AS n, avg(v) AS mean, min(v) AS min, max(v) AS max,
       max(v) FILTER (WHERE pos = least(floor(n * 95 / 100), n - 1)) AS p95,
       max(v) FILTER (WHERE pos = least(floor(n * 99 / 100), n - 1)) AS p99
FROM r GROUP BY 1
""")


def column_selectivity(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.column_selectivity(events(spark, base_dir))


COLUMN_SELECTIVITY_SQL = with_events_sql("""
SELECT column_name, distinct_values, rows, distinct_values::DOUBLE / rows AS selectivity,
       distinct_values::DOUBLE / rows > 0.1 AS high_selectivity
FROM (SELECT count(*) AS rows, count(DISTINCT event_id) AS event_id, count(DISTINCT ts) AS ts,
             count(DISTINCT person_id) AS person_id, count(DISTINCT door_id) AS door_id,
             count(DISTINCT badge_id) AS badge_id, count(DISTINCT access_result) AS access_result,
             count(DISTINCT badge_status) AS badge_status, count(DISTINCT device_status) AS device_status
      FROM events)
UNPIVOT (distinct_values FOR column_name IN (event_id, ts, person_id, door_id, badge_id, access_result,
                                             badge_status, device_status))
""")


def behaviour_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.behaviour_summary(events(spark, base_dir))


BEHAVIOUR_SUMMARY_SQL = with_events_sql("""
WITH top AS (SELECT person_id, door_id, count(*) AS count FROM events WHERE person_id IS NOT NULL AND door_id IS NOT NULL
             GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 3)
SELECT count(*) AS events, count(DISTINCT person_id) AS unique_users, count(DISTINCT door_id) AS unique_doors,
       coalesce(count(*) FILTER (access_result = 'Denied') / nullif(count(*), 0), 0.0) AS denied_rate, min(ts) AS first_event, max(ts) AS last_event,
       (SELECT list(row(person_id, door_id, count) ORDER BY count DESC, person_id, door_id) FROM top) AS common_paths
FROM events
""")
