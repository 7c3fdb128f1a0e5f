"""Context jobs: environment readings joined to access events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portcullis.operators import context as C
from portcullis.operators import detectors as D
from portcullis.plans import security
from portcullis.plans.load import events, table, with_events_sql


def context_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.context_alerts(events(spark, base_dir), table(spark, base_dir, "doors"),
                            table(spark, base_dir, "device_readings"))


CONTEXT_ALERTS_SQL = with_events_sql("""
WITH s AS (SELECT e.event_id, d.device_id, e.ts, d.required_clearance AS threat_level
           FROM events e JOIN doors d USING (door_id) WHERE e.access_result = 'Denied' AND d.device_id IS NOT NULL),
     r AS (SELECT reading_id, device_id, ts, CASE WHEN temperature = -999 THEN NULL ELSE temperature END AS temperature,
                  humidity FROM device_readings),
     p AS (SELECT s.*, r.reading_id, r.ts AS rts, r.temperature, r.humidity
           FROM s JOIN r ON r.device_id = s.device_id AND abs(epoch_us(r.ts) - epoch_us(s.ts)) <= 30000000)
SELECT event_id, device_id, ts, threat_level,
       arg_max(temperature, (rts, reading_id)) AS temperature, arg_max(humidity, (rts, reading_id)) AS humidity,
       count(*) AS match_count, least(1.0, threat_level / 10.0 + 0.1 * count(*)) AS confidence
FROM p GROUP BY event_id, device_id, ts, threat_level
""")


def context_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.context_feature_matrix(events(spark, base_dir), table(spark, base_dir, "device_readings"))


CONTEXT_FEATURE_MATRIX_SQL = with_events_sql("""
WITH a AS (SELECT date_trunc('hour', ts) AS hour_start, count(*) AS events,
                  count(*) FILTER (WHERE access_result = 'Denied') AS denials FROM events GROUP BY 1),
     r AS (SELECT date_trunc('hour', ts) AS hour_start,
                  avg(CASE WHEN temperature = -999 THEN NULL ELSE temperature END) AS t,
                  avg(CASE WHEN humidity > 1 THEN humidity / 100.0 ELSE humidity END) AS h
           FROM device_readings GROUP BY 1),
     j AS (SELECT coalesce(a.hour_start, r.hour_start) AS hour_start, coalesce(a.events, 0) AS events,
                  coalesce(a.denials, 0) AS denials, coalesce(r.t, 0.0) AS mean_temperature,
                  coalesce(r.h, 0.0) AS mean_humidity
           FROM a FULL OUTER JOIN r ON a.hour_start = r.hour_start)
SELECT *, avg(events) OVER (ORDER BY hour_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS event_density FROM j
""")


def weather_access_spikes(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.weather_access_spikes(events(spark, base_dir), table(spark, base_dir, "doors"), table(spark, base_dir, "outside_context"))


WEATHER_ACCESS_SPIKES_SQL = with_events_sql("""
WITH located AS (SELECT e.ts, e.access_result, d.facility_id FROM events e JOIN doors d USING (door_id))
SELECT o.observation_id, o.facility_id, o.observed_at, lower(trim(o.condition)) AS condition, count(l.ts) AS events,
       count(*) FILTER (l.access_result = 'Denied') AS denied, count(l.ts) >= 20 AS is_spike
FROM outside_context o LEFT JOIN located l ON l.facility_id = o.facility_id
  AND l.ts BETWEEN o.observed_at - INTERVAL 30 MINUTES AND o.observed_at + INTERVAL 30 MINUTES
WHERE o.kind = 'weather' GROUP BY o.observation_id, o.facility_id, o.observed_at, o.condition
""")


def context_weighted_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.context_weighted_risk(D.facility_daily_risk(events(spark, base_dir), table(spark, base_dir, "doors")), table(spark, base_dir, "outside_context"))


CONTEXT_WEIGHTED_RISK_SQL = f"""
WITH risk AS ({security.FACILITY_DAILY_RISK_SQL}),
storms AS (SELECT facility_id, CAST(observed_at AS DATE) AS event_date, bool_or(lower(trim(condition)) IN ('storm', 'extreme')) AS storm
           FROM outside_context WHERE kind = 'weather' GROUP BY 1, 2),
moods AS (SELECT facility_id, CAST(observed_at AS DATE) AS event_date, avg(sentiment) AS mood FROM outside_context WHERE kind = 'post' GROUP BY 1, 2),
nearby AS (SELECT r.facility_id, r.event_date, count(*) AS n FROM risk r JOIN outside_context o ON o.kind = 'public_event' AND o.facility_id = r.facility_id
             AND r.event_date BETWEEN CAST(o.observed_at AS DATE) AND CAST(coalesce(o.ends_at, o.observed_at) AS DATE) GROUP BY 1, 2),
m AS (SELECT r.facility_id, r.event_date, r.risk_score AS base_risk,
             1.0::DOUBLE + CASE WHEN storm THEN 0.1 ELSE 0 END + least(0.2, 0.05 * coalesce(n, 0))
             + CASE WHEN mood IS NULL THEN 0 WHEN mood < -1e-9 THEN 0.1 ELSE -0.05 END AS modifier
      FROM risk r LEFT JOIN storms USING (facility_id, event_date) LEFT JOIN moods USING (facility_id, event_date)
      LEFT JOIN nearby USING (facility_id, event_date)),
f AS (SELECT *, round_even(base_risk * modifier, 2) AS final_risk FROM m)
SELECT *, CASE WHEN final_risk >= 75 THEN 'critical' WHEN final_risk >= 50 THEN 'high' WHEN final_risk >= 25 THEN 'medium' ELSE 'low' END AS level FROM f
"""


def context_adjusted_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    daily = D.seasonal_threshold_anomalies(events(spark, base_dir)).select("event_date", "value", F.col("threshold").alias("seasonal_threshold"))
    return C.context_adjusted_thresholds(daily, table(spark, base_dir, "outside_context"))


CONTEXT_ADJUSTED_THRESHOLDS_SQL = f"""
WITH daily AS ({security.SEASONAL_THRESHOLD_ANOMALIES_SQL}),
context AS (SELECT CAST(observed_at AS DATE) AS event_date, avg(temperature) FILTER (kind = 'weather') AS temperature,
                   count(*) FILTER (kind = 'public_event') AS density, avg(sentiment) FILTER (kind = 'post') AS mood FROM outside_context GROUP BY 1),
d AS (SELECT event_date, value, threshold AS seasonal_threshold, temperature, coalesce(density, 0) AS density, mood FROM daily LEFT JOIN context USING (event_date)),
m AS (SELECT avg(temperature) AS t, avg(density) AS e, avg(mood) AS s FROM d WHERE event_date < DATE '2025-02-20'),
a AS (SELECT event_date, value, seasonal_threshold,
             seasonal_threshold + coalesce(0.5 * (temperature - t), 0) + coalesce(2.0 * (density - e), 0) + coalesce(mood - s, 0) AS threshold FROM d, m)
SELECT *, value > threshold AS is_anomaly FROM a
"""
