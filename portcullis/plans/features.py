"""Feature jobs for models: per event, per ticket, per person-day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portcullis.operators import feature_pipeline as FP
from portcullis.operators import features as FE
from portcullis.plans.load import events, shared_events, table, with_events_sql
from portcullis.session import work_dir

EVENT_COLUMNS = ("event_id", "ts", "person_id", "door_id", "access_result")
FRAME_COLUMNS = EVENT_COLUMNS + ("door_held_open_time", "device_status")


def event_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.event_features(shared_events(spark, base_dir, EVENT_COLUMNS))


EVENT_FEATURES_SQL = with_events_sql("""
SELECT event_id, CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
       isodow(ts) >= 6 AS is_weekend, NOT (hour(ts) BETWEEN 9 AND 17) AS is_after_hours,
       CAST(access_result = 'Granted' AS INTEGER) AS access_granted,
       CAST(access_result = 'Denied' AS INTEGER) AS access_denied,
       count(*) OVER (PARTITION BY person_id) AS user_event_count,
       count(*) OVER (PARTITION BY door_id) AS door_event_count
FROM events
""")


def anomaly_feature_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.anomaly_feature_view(shared_events(spark, base_dir, FRAME_COLUMNS), table(spark, base_dir, "doors"))


ANOMALY_FEATURE_VIEW_SQL = with_events_sql("""
WITH b AS (SELECT e.*, d.facility_id, coalesce(d.is_critical, false) AS crit FROM events e LEFT JOIN doors d USING (door_id)),
     fd AS (SELECT d.facility_id, CAST(e.ts AS DATE) AS day, count(DISTINCT e.person_id) AS n
            FROM events e JOIN doors d USING (door_id) GROUP BY 1, 2),
     ad AS (SELECT CAST(ts AS DATE) AS day, count(DISTINCT person_id) AS n FROM events GROUP BY 1),
     w AS (
SELECT event_id, ts, facility_id, person_id,
       count(*) OVER (PARTITION BY door_id ORDER BY epoch_us(ts) RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW) AS door_entry_count_1h,
       avg(door_held_open_time) OVER wd AS door_entry_mean_duration_1d,
       count(*) OVER wp AS u_events, sum(CAST(access_result = 'Denied' AS BIGINT)) OVER wp AS u_denied,
       sum(CAST(access_result = 'Denied' AS BIGINT)) OVER wd AS device_alerts_count_1d,
       sum(CAST(access_result = 'Granted' AS DOUBLE)) OVER wd / count(*) OVER wd AS event_entry_ratio_1d,
       avg(CAST(coalesce(lower(trim(device_status)), 'normal') <> 'normal' AS DOUBLE)) OVER wd AS device_downtime_ratio_1d,
       sum(CAST(access_result = 'Denied' AND crit AS BIGINT)) OVER wp AS u_high
FROM b
WINDOW wd AS (PARTITION BY door_id ORDER BY epoch_us(ts) RANGE BETWEEN 86400000000 PRECEDING AND CURRENT ROW),
       wp AS (PARTITION BY person_id ORDER BY epoch_us(ts) RANGE BETWEEN 86400000000 PRECEDING AND CURRENT ROW))
SELECT event_id, door_entry_count_1h, door_entry_mean_duration_1d,
       CASE WHEN person_id IS NULL THEN NULL ELSE u_events END AS user_entry_count_1d,
       CASE WHEN person_id IS NULL THEN NULL ELSE u_denied END AS user_failed_entry_count_1d,
       device_alerts_count_1d, event_entry_ratio_1d, device_downtime_ratio_1d,
       CASE WHEN person_id IS NULL THEN NULL ELSE u_high END AS user_high_risk_event_count_1d,
       fd.n / ad.n AS facility_occupancy_rate, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week
FROM w LEFT JOIN fd ON fd.facility_id = w.facility_id AND fd.day = CAST(w.ts AS DATE)
       LEFT JOIN ad ON ad.day = CAST(w.ts AS DATE)
""")


def point_in_time_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.point_in_time_features(table(spark, base_dir, "incident_tickets"), events(spark, base_dir))


POINT_IN_TIME_FEATURES_SQL = with_events_sql("""
WITH f AS (SELECT person_id, CAST(CAST(ts AS DATE) + 1 AS TIMESTAMPTZ) AS feature_ts, count(*) AS events_1d,
                  count(*) FILTER (WHERE access_result = 'Denied') AS denials_1d
           FROM events WHERE person_id IS NOT NULL GROUP BY person_id, CAST(ts AS DATE)),
     t AS (SELECT ticket_id, upper(trim(person_id)) AS person_id, created_at FROM incident_tickets),
     j AS (SELECT t.ticket_id, t.person_id, f.feature_ts, f.events_1d, f.denials_1d,
                  row_number() OVER (PARTITION BY t.ticket_id ORDER BY f.feature_ts DESC NULLS LAST) AS n
           FROM t LEFT JOIN f ON f.person_id = t.person_id AND f.feature_ts <= t.created_at
                              AND f.feature_ts > t.created_at - INTERVAL 1 DAY)
SELECT ticket_id, person_id, feature_ts, events_1d, denials_1d FROM j WHERE n = 1
""")


def training_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.training_matrix(table(spark, base_dir, "incident_tickets"),
                              shared_events(spark, base_dir, EVENT_COLUMNS + ("door_held_open_time",)),
                              table(spark, base_dir, "doors"))


TRAINING_MATRIX_SQL = with_events_sql("""
WITH f AS (SELECT event_id, door_id, door_held_open_time, CAST(hour(ts) AS INTEGER) AS hour,
                  CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
                  CAST(isodow(ts) >= 6 AS INTEGER) AS is_weekend,
                  CAST(NOT (hour(ts) BETWEEN 9 AND 17) AS INTEGER) AS is_after_hours,
                  CAST(access_result = 'Denied' AS INTEGER) AS access_denied,
                  count(*) OVER (PARTITION BY person_id) AS user_event_count,
                  count(*) OVER (PARTITION BY door_id) AS door_event_count
           FROM events)
SELECT t.ticket_id, f.hour, f.day_of_week, f.is_weekend, f.is_after_hours, f.access_denied, f.user_event_count,
       f.door_event_count, coalesce(f.door_held_open_time, 0.0) AS door_held_open_time,
       coalesce(CAST(d.is_critical AS INTEGER), 0) AS door_is_critical,
       coalesce(d.required_clearance, 0) AS required_clearance,
       CAST(t.resolution_type = 'true_positive' AS INTEGER) AS label
FROM incident_tickets t JOIN f USING (event_id) LEFT JOIN doors d ON d.door_id = f.door_id
WHERE t.resolution_type IS NOT NULL
""")


def fitted_event_features(spark: SparkSession, base_dir: str, split: str = "2025-02-20") -> DataFrame:
    """Features of the events from ``split`` on, by transformations learned on those before it."""
    rows, cut = events(spark, base_dir), F.to_timestamp(F.lit(split))
    model_dir = work_dir(spark, "event_features")
    FP.fit_event_features(rows.where(F.col("ts") < cut), model_dir)
    return FP.apply_event_features(rows.where(F.col("ts") >= cut), model_dir)


FITTED_EVENT_FEATURES_SQL = with_events_sql("""
WITH e AS (SELECT event_id, ts < TIMESTAMPTZ '2025-02-20 00:00:00+00' AS past, hour(ts) AS h, isodow(ts) - 1 AS d, door_held_open_time AS o, door_id, person_id FROM events),
m AS (SELECT avg(h) AS mh, stddev_pop(h) AS sh, avg(d) AS md, stddev_pop(d) AS sd, avg(o) AS mo, stddev_pop(o) AS so, count(*) AS n FROM e WHERE past),
doors_seen AS (SELECT door_id, count(*) AS k FROM e WHERE past GROUP BY 1), people_seen AS (SELECT person_id, count(*) AS k FROM e WHERE past GROUP BY 1)
SELECT event_id, CASE WHEN sh >= 1e-9 THEN (h - mh) / sh ELSE 0 END AS hour_scaled, CASE WHEN sd >= 1e-9 THEN (d - md) / sd ELSE 0 END AS weekday_scaled,
       coalesce(CASE WHEN so >= 1e-9 THEN (o - mo) / so END, 0) AS held_open_scaled, coalesce(a.k / n, 0) AS door_share, coalesce(b.k / n, 0) AS person_share
FROM (SELECT * FROM e, m WHERE NOT past) x LEFT JOIN doors_seen a ON a.door_id = x.door_id LEFT JOIN people_seen b ON b.person_id = x.person_id
""")
