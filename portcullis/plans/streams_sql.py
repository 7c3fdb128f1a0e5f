"""DuckDB statements of the final tables of the streaming jobs."""

from __future__ import annotations

from portcullis.plans.load import with_events_sql

_GOOD_EVENTS = """
good AS (SELECT * FROM events
         WHERE raw_data IS NULL OR CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'OBJECT' ELSE false END)
"""

_ALL_EVENTS = "good AS (SELECT * FROM events)"

EVENT_STREAM_INGEST_SQL = with_events_sql(f"""WITH {_GOOD_EVENTS}
SELECT event_id, ts, person_id, door_id, access_result, ingested_at FROM good
""")

RUNNING_USER_COUNTS_SQL = with_events_sql(f"""WITH {_ALL_EVENTS}
SELECT person_id, count(DISTINCT event_id) AS events FROM good WHERE person_id IS NOT NULL GROUP BY 1
""")

FACILITY_WINDOW_COUNTS_SQL = with_events_sql(f"""WITH {_ALL_EVENTS}
SELECT w.window_size, time_bucket(w.width, g.ts) AS window_start, d.facility_id, count(*) AS events
FROM good g JOIN doors d USING (door_id),
     (VALUES ('5 minutes', INTERVAL 5 MINUTE), ('1 hour', INTERVAL 1 HOUR)) w(window_size, width)
GROUP BY 1, 2, 3
""")

SLIDING_WINDOW_COUNTS_SQL = with_events_sql(f"""WITH {_ALL_EVENTS},
s AS (SELECT g.*, d.facility_id, time_bucket(INTERVAL 15 MINUTE, g.ts) - INTERVAL 15 MINUTE * k AS window_start
      FROM good g JOIN doors d USING (door_id), range(0, 4) r(k))
SELECT window_start, facility_id, count(*) AS events, count(*) FILTER (WHERE access_result = 'Denied') AS denials
FROM s GROUP BY 1, 2
""")

GRAPH_STREAM_UPDATE_SQL = with_events_sql(f"""WITH {_ALL_EVENTS},
l AS (SELECT e.*, d.facility_id FROM good e JOIN doors d USING (door_id)
      WHERE e.person_id IS NOT NULL AND e.badge_id IS NOT NULL),
t AS (SELECT person_id AS src, door_id AS dst, 'ACCESSED' AS relation, 'person' AS src_type,
             'access_point' AS dst_type, ts FROM l
      UNION ALL SELECT badge_id, person_id, 'BELONGS_TO', 'device', 'person', ts FROM l
      UNION ALL SELECT door_id, facility_id, 'LOCATED_AT', 'access_point', 'location', ts FROM l)
SELECT src, dst, relation, any_value(src_type) AS src_type, any_value(dst_type) AS dst_type, max(ts) AS last_ts,
       1.0::DOUBLE AS weight
FROM t GROUP BY src, dst, relation
""")

CONTEXT_STREAM_JOIN_SQL = with_events_sql("""
WITH s AS (SELECT e.event_id, d.device_id, e.ts AS event_ts, d.required_clearance AS threat_level
           FROM events e JOIN doors d USING (door_id) WHERE e.access_result = 'Denied' AND d.device_id IS NOT NULL)
SELECT s.event_id, r.reading_id, s.device_id, s.event_ts, r.ts AS reading_ts, s.threat_level,
       CASE WHEN r.temperature = -999 THEN NULL ELSE r.temperature END AS temperature, r.humidity,
       least(1.0, s.threat_level / 10.0 + 0.1) AS confidence
FROM s JOIN device_readings r ON r.device_id = s.device_id AND abs(epoch_us(r.ts) - epoch_us(s.event_ts)) <= 30000000
""")


DEAD_LETTER_REPLAY_SQL = r"""
WITH letters AS (
  SELECT *, CASE WHEN access_result IS NULL OR regexp_replace(lower(trim(access_result)), '\.$', '')
                      NOT IN ('granted', 'success', 'allow', 'denied', 'failure', 'rejected') THEN 'unknown_result'
                 WHEN raw_data IS NOT NULL AND NOT CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'OBJECT' ELSE false END
                 THEN 'bad_raw_data' END AS error
  FROM access_log)
SELECT event_id, ts, person_id, door_id, access_result, raw_data, ingested_at, error
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS n FROM letters WHERE error IS NOT NULL) WHERE n = 1
"""
