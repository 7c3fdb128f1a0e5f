"""Security detector jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portcullis.functions.text_threats import threat_level, threat_score
from portcullis.operators import biometrics as B
from portcullis.operators import detectors as D
from portcullis.operators import investigations as IN
from portcullis.plans.load import events, shared_events, table, with_events_sql

# Latest version of each person, as DuckDB SQL.
LATEST_PEOPLE_SQL = """
latest_people AS (
  SELECT pid AS person_id, full_name, badge_id, department, clearance_level, is_visitor, host_person_id,
         risk_score, updated_at
  FROM (SELECT *, upper(trim(person_id)) AS pid,
               row_number() OVER (PARTITION BY upper(trim(person_id)) ORDER BY updated_at DESC) AS _v
        FROM people) p
  WHERE _v = 1)
"""


def critical_door_denials(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.critical_door_denials(events(spark, base_dir), table(spark, base_dir, "doors"),
                                   table(spark, base_dir, "people"))


CRITICAL_DOOR_DENIALS_SQL = with_events_sql(f"""
WITH {LATEST_PEOPLE_SQL}
SELECT e.event_id, e.ts, e.person_id, e.door_id, p.clearance_level, d.required_clearance
FROM events e JOIN doors d ON d.door_id = e.door_id AND d.is_critical
JOIN latest_people p ON p.person_id = e.person_id
WHERE e.access_result = 'Denied' AND p.clearance_level < d.required_clearance
""")


def rapid_denials_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.rapid_denials_span(events(spark, base_dir))


RAPID_DENIALS_SPAN_SQL = with_events_sql("""
SELECT person_id, count(*) AS denials, min(ts) AS first_ts, max(ts) AS last_ts
FROM events WHERE access_result = 'Denied' AND person_id IS NOT NULL GROUP BY 1
HAVING count(*) >= 3 AND epoch_us(max(ts)) - epoch_us(min(ts)) <= 60000000
""")


def rapid_denial_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.rapid_denial_bursts(events(spark, base_dir))


RAPID_DENIAL_BURSTS_SQL = with_events_sql("""
SELECT event_id, person_id, ts, in_window FROM (
  SELECT event_id, person_id, ts,
         count(*) OVER (PARTITION BY person_id ORDER BY epoch_us(ts) RANGE BETWEEN 60000000 PRECEDING AND CURRENT ROW) AS in_window
  FROM events WHERE access_result = 'Denied' AND person_id IS NOT NULL)
WHERE in_window >= 3
""")


def person_hour_baselines(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.person_hour_baselines(events(spark, base_dir))


PERSON_HOUR_BASELINES_SQL = with_events_sql("""
SELECT person_id, avg(hour(ts)) AS mean_hour, stddev_pop(hour(ts)) AS std_hour, count(*) AS events
FROM events WHERE ts < TIMESTAMPTZ '2025-02-20 00:00:00+00' AND person_id IS NOT NULL GROUP BY 1
""")


def odd_time_access(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.odd_time_access(events(spark, base_dir))


ODD_TIME_ACCESS_SQL = with_events_sql("""
WITH b AS (SELECT person_id, avg(hour(ts)) AS mean_hour, stddev_pop(hour(ts)) AS std_hour
           FROM events WHERE ts < TIMESTAMPTZ '2025-02-20 00:00:00+00' AND person_id IS NOT NULL GROUP BY 1),
     o AS (SELECT e.person_id, e.event_id, e.ts, CAST(hour(e.ts) AS INTEGER) AS hour, b.mean_hour, b.std_hour,
                  row_number() OVER (PARTITION BY e.person_id ORDER BY e.ts, e.event_id) AS n
           FROM events e JOIN b USING (person_id)
           WHERE e.ts >= TIMESTAMPTZ '2025-02-20 00:00:00+00'
             AND ((b.std_hour = 0 AND hour(e.ts) <> b.mean_hour)
                  OR (b.std_hour > 0 AND abs(hour(e.ts) - b.mean_hour) > 2 * b.std_hour)))
SELECT person_id, event_id, ts, hour, mean_hour, std_hour FROM o WHERE n = 1
""")


def security_threats(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.security_threats(shared_events(spark, base_dir, ("event_id", "ts", "person_id", "door_id", "access_result")),
                              table(spark, base_dir, "doors"),
                              table(spark, base_dir, "people"))


def activity_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.activity_bursts(events(spark, base_dir))


ACTIVITY_BURSTS_SQL = with_events_sql("""
WITH a AS (SELECT person_id, count(*) AS attempts FROM events WHERE person_id IS NOT NULL GROUP BY 1),
     s AS (SELECT quantile_cont(attempts, 0.95) AS q, avg(attempts) AS m, stddev_pop(attempts) AS sd FROM a)
SELECT person_id, attempts, z AS z_score,
       CASE WHEN z >= 4 THEN 'critical' WHEN z >= 3.5 THEN 'high' WHEN z >= 3 THEN 'medium' ELSE 'low' END AS severity
FROM (SELECT a.*, CASE WHEN sd = 0 THEN 0.0 ELSE (attempts - m) / sd END AS z, q FROM a, s)
WHERE attempts > q
""")


def unusual_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.unusual_hours(events(spark, base_dir))


UNUSUAL_HOURS_SQL = with_events_sql("""
WITH h AS (SELECT CAST(hour(ts) AS INTEGER) AS hour_of_day, count(*) AS events FROM events GROUP BY 1),
     s AS (SELECT sum(events) AS total, count(*) AS n, avg(events) AS m, stddev_pop(events) AS sd FROM h)
SELECT hour_of_day, events, (events - m) / sd AS z_score
FROM h, s WHERE total >= 5 AND n >= 2 AND sd > 0 AND abs((events - m) / sd) > 2
""")


def seasonal_threshold_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.seasonal_threshold_anomalies(events(spark, base_dir))


SEASONAL_THRESHOLD_ANOMALIES_SQL = with_events_sql("""
WITH d AS (SELECT CAST(ts AS DATE) AS event_date, count(*) AS value FROM events GROUP BY 1),
     f AS (SELECT * FROM d WHERE event_date < DATE '2025-02-20'),
     m AS (SELECT month(event_date) AS month, avg(value) + 3 * stddev_pop(value) AS t FROM f GROUP BY 1),
     g AS (SELECT avg(value) + 3 * stddev_pop(value) AS t FROM f)
SELECT d.event_date, d.value, coalesce(m.t, g.t) AS threshold, d.value > coalesce(m.t, g.t) AS is_anomaly
FROM d LEFT JOIN m ON month(d.event_date) = m.month, g
""")


def monthly_risk_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.monthly_risk_flags(table(spark, base_dir, "incident_tickets"))


MONTHLY_RISK_FLAGS_SQL = """
WITH t AS (SELECT ticket_id, CAST(month(created_at) AS INTEGER) AS month, threat_score FROM incident_tickets),
     q AS (SELECT month, quantile_cont(threat_score, 0.95) AS threshold FROM t GROUP BY 1)
SELECT ticket_id, month, threat_score, threshold, threat_score > threshold AS flagged FROM t JOIN q USING (month)
"""


def facility_daily_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.facility_daily_risk(events(spark, base_dir), table(spark, base_dir, "doors"))


FACILITY_DAILY_RISK_SQL = with_events_sql("""
SELECT facility_id, event_date, events, anomaly_score, risk_score,
       CASE WHEN risk_score >= 75 THEN 'critical' WHEN risk_score >= 50 THEN 'high'
            WHEN risk_score >= 25 THEN 'medium' ELSE 'low' END AS level
FROM (SELECT facility_id, event_date, events, anomaly_score,
             round_even(anomaly_score / 3.0, 2) AS risk_score
      FROM (SELECT d.facility_id, CAST(e.ts AS DATE) AS event_date, count(*) AS events,
                   100.0 * count(*) FILTER (WHERE e.access_result = 'Denied') / count(*) AS anomaly_score
            FROM events e JOIN doors d USING (door_id) GROUP BY 1, 2))
""")


def learned_resource_deviations(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.learned_resource_deviations(events(spark, base_dir))


LEARNED_RESOURCE_DEVIATIONS_SQL = with_events_sql("""
WITH tr AS (SELECT DISTINCT person_id, door_id FROM events
            WHERE person_id IS NOT NULL AND ts < TIMESTAMPTZ '2025-02-20 00:00:00+00'),
     te AS (SELECT DISTINCT person_id, door_id FROM events
            WHERE person_id IS NOT NULL AND door_id IS NOT NULL AND ts >= TIMESTAMPTZ '2025-02-20 00:00:00+00'),
     n AS (SELECT * FROM te WHERE person_id IN (SELECT person_id FROM tr)
           AND (person_id, door_id) NOT IN (SELECT (person_id, door_id) FROM tr WHERE door_id IS NOT NULL))
SELECT person_id, list_sort(list(door_id)) AS new_doors, CAST(count(*) AS INTEGER) AS new_door_count
FROM n GROUP BY 1
""")


def coaccess_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.coaccess_groups(events(spark, base_dir))


COACCESS_GROUPS_SQL = with_events_sql("""
WITH p AS (SELECT person_id, list_sort(list(DISTINCT door_id) FILTER (WHERE door_id IS NOT NULL)) AS doors
           FROM events WHERE person_id IS NOT NULL GROUP BY 1)
SELECT doors, list_sort(list(person_id)) AS people, count(*) AS group_size FROM p GROUP BY doors
""")


def audit_source_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.audit_source_anomalies(table(spark, base_dir, "audit_log"))


AUDIT_SOURCE_ANOMALIES_SQL = """
WITH a AS (SELECT max(ts) - INTERVAL 30 DAYS AS start FROM audit_log),
     h AS (SELECT l.* FROM audit_log l, a WHERE l.ts <= a.start),
     ac AS (SELECT actor_user_id, count(*) AS actor_n FROM h GROUP BY 1),
     ip AS (SELECT source_ip, count(*) AS ip_n FROM h WHERE source_ip IS NOT NULL GROUP BY 1),
     tops AS (SELECT (SELECT max(actor_n) FROM ac) AS ta, (SELECT max(ip_n) FROM ip) AS ti),
     r AS (SELECT l.id, l.ts, l.actor_user_id, l.source_ip, ac.actor_n, ip.ip_n
           FROM audit_log l CROSS JOIN a LEFT JOIN ac USING (actor_user_id) LEFT JOIN ip USING (source_ip)
           WHERE l.ts > a.start)
SELECT id, ts, actor_user_id, source_ip, actor_n IS NOT NULL AS actor_seen,
       (source_ip IS NULL OR ip_n IS NOT NULL) AS ip_seen,
       CASE WHEN actor_n IS NULL OR (source_ip IS NOT NULL AND ip_n IS NULL) THEN 1.0
            ELSE 1.0 - (actor_n / ta + coalesce(ip_n / ti, 1.0)) / 2.0 END AS anomaly_score,
       actor_n IS NULL OR (source_ip IS NOT NULL AND ip_n IS NULL) AS is_anomaly
FROM r, tops
"""


def biometric_deviations(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.biometric_deviations(table(spark, base_dir, "biometric_sessions"))


BIOMETRIC_DEVIATIONS_SQL = """
WITH typing AS (
  SELECT session_id, upper(trim(person_id)) AS person_id, recorded_at, list_filter(keys, lambda k: k IS NOT NULL AND k.press IS NOT NULL AND k.release IS NOT NULL) AS k
  FROM biometric_sessions WHERE keys IS NOT NULL),
gait AS (
  SELECT session_id, upper(trim(person_id)) AS person_id, recorded_at, list_avg(list_transform(steps, lambda s: s.stride)) AS a,
         list_avg(list_transform(steps, lambda s: s.step_time)) AS b, list_avg(list_transform(steps, lambda s: s.sway)) AS c
  FROM biometric_sessions WHERE steps IS NOT NULL),
features AS (
  SELECT 'typing' AS kind, session_id, person_id, recorded_at,
         list_concat(list_transform(k, lambda x: x.release - x.press), list_transform(range(2, len(k) + 1), lambda i: k[i].press - k[i - 1].release)) AS f
  FROM typing WHERE len(k) > 0
  UNION ALL
  SELECT 'gait', session_id, person_id, recorded_at, [a, b, c] FROM gait WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL),
placed AS (
  SELECT *, first_value(f) OVER w AS g, row_number() OVER w AS n FROM features
  WINDOW w AS (PARTITION BY kind, person_id ORDER BY recorded_at, session_id)),
scored AS (
  SELECT *, list_sum(list_transform(range(1, least(len(f), len(g)) + 1), lambda i: abs(f[i] - g[i]))) / len(f) AS deviation FROM placed WHERE n > 1)
SELECT kind, session_id, person_id, recorded_at, deviation, deviation > CASE kind WHEN 'typing' THEN 0.1 ELSE 0.2 END AS is_anomaly FROM scored
"""


def text_threat_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unicode tricks in the names of people and doors, and in documents."""
    texts = [("people", "person_id", "full_name"), ("doors", "door_id", "door_name"), ("documents", "doc_id", "text")]
    parts = [table(spark, base_dir, name).select(F.lit(name).alias("source"), F.col(key).cast("string").alias("record_id"), threat_score(text).alias("threat_score"))
             for name, key, text in texts]
    scored = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return scored.withColumn("level", threat_level(F.col("threat_score")))


def badge_clone_suspects(spark: SparkSession, base_dir: str) -> DataFrame:
    return IN.badge_clone_suspects(events(spark, base_dir), table(spark, base_dir, "doors"), table(spark, base_dir, "facilities"))


BADGE_CLONE_SUSPECTS_SQL = with_events_sql("""
WITH u AS (SELECT e.event_id, trim(e.badge_id) AS badge_id, e.ts, f.campus_id FROM events e JOIN doors d USING (door_id) JOIN facilities f USING (facility_id)
           WHERE e.badge_id IS NOT NULL)
SELECT a.event_id, a.badge_id, a.ts, a.campus_id, b.event_id AS other_event_id, b.campus_id AS other_campus_id
FROM u a JOIN u b ON a.badge_id = b.badge_id AND a.campus_id <> b.campus_id AND b.ts BETWEEN a.ts - INTERVAL 15 MINUTES AND a.ts
QUALIFY row_number() OVER (PARTITION BY a.event_id ORDER BY b.ts DESC, b.event_id) = 1
""")


def unaccompanied_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return IN.unaccompanied_visitors(events(spark, base_dir), table(spark, base_dir, "doors"), table(spark, base_dir, "people"))


UNACCOMPANIED_VISITORS_SQL = with_events_sql(f"""
WITH {LATEST_PEOPLE_SQL},
g AS (SELECT e.event_id, e.ts, e.person_id, d.facility_id FROM events e JOIN doors d USING (door_id) WHERE e.access_result = 'Granted')
SELECT g.event_id, g.ts, g.person_id, upper(trim(p.host_person_id)) AS host_person_id, g.facility_id
FROM g JOIN latest_people p ON p.person_id = g.person_id AND p.is_visitor
WHERE NOT EXISTS (SELECT 1 FROM g h WHERE h.person_id = upper(trim(p.host_person_id)) AND h.facility_id = g.facility_id
                  AND CAST(h.ts AS DATE) = CAST(g.ts AS DATE))
""")


def incident_case_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return IN.incident_case_files(table(spark, base_dir, "incident_tickets"), events(spark, base_dir))


INCIDENT_CASE_FILES_SQL = with_events_sql("""
WITH c AS (SELECT t.ticket_id, e.event_id, e.ts, e.person_id, e.door_id FROM incident_tickets t JOIN events e USING (event_id)),
r AS (SELECT c.ticket_id, list(row(e.event_id, e.ts, e.person_id, e.door_id, e.access_result) ORDER BY e.ts, e.event_id) AS related,
             count(*) FILTER (e.access_result = 'Denied') AS denials
      FROM c JOIN events e ON e.ts BETWEEN c.ts - INTERVAL 10 MINUTES AND c.ts + INTERVAL 10 MINUTES AND e.event_id <> c.event_id
        AND (e.door_id = c.door_id OR e.person_id = c.person_id) GROUP BY 1)
SELECT t.ticket_id, c.ts AS event_ts, coalesce(r.related, []) AS related, coalesce(r.denials, 0) AS denials,
       (SELECT count(*) FROM incident_tickets o WHERE upper(trim(o.person_id)) = upper(trim(t.person_id)) AND o.created_at < t.created_at) AS earlier_tickets
FROM incident_tickets t LEFT JOIN c USING (ticket_id) LEFT JOIN r USING (ticket_id)
""")
