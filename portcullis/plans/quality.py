"""Data-quality jobs over the landed access log and the dimension tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from portcullis.operators import dimensions as DM
from portcullis.operators import quality as Q
from portcullis.operators import similar_names
from portcullis.operators.canonical import QUARANTINED_ROWS_SQL, quarantined_rows
from portcullis.plans.load import events, table, with_events_sql


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.data_quality_report(table(spark, base_dir, "access_log"))


DATA_QUALITY_REPORT_SQL = """
WITH t AS (SELECT count(*) AS rows,
                  sum((event_id IS NULL)::INT + (ts IS NULL)::INT + (person_id IS NULL)::INT + (door_id IS NULL)::INT
                      + (badge_id IS NULL)::INT + (access_result IS NULL)::INT + (badge_status IS NULL)::INT
                      + (door_held_open_time IS NULL)::INT + (entry_without_badge IS NULL)::INT
                      + (device_status IS NULL)::INT + (raw_data IS NULL)::INT + (source IS NULL)::INT
                      + (ingested_at IS NULL)::INT) AS nulls,
                  avg(door_held_open_time) AS m, stddev_pop(door_held_open_time) AS sd FROM access_log),
     d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM access_log)),
     o AS (SELECT coalesce(avg(CASE WHEN t.sd > 0 AND abs(door_held_open_time - t.m) > 3 * t.sd THEN 1.0 ELSE 0.0 END), 0.0) AS r
           FROM access_log, t WHERE door_held_open_time IS NOT NULL)
SELECT rows, nulls / (rows * 13.0) AS missing_ratio, rows - d.n AS duplicate_rows, o.r AS outlier_ratio,
       greatest(0.0, 100 - 100 * nulls / (rows * 13.0) - 10.0 * (rows - d.n) / rows) AS quality_score,
       nulls / (rows * 13.0) > 0.1 AS missing_alert, o.r > 0.01 AS outlier_alert
FROM t, d, o
"""


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.column_profile(table(spark, base_dir, "access_log"))


def event_validation_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.event_validation_issues(table(spark, base_dir, "access_log"), table(spark, base_dir, "doors"))


EVENT_VALIDATION_ISSUES_SQL = r"""
WITH c AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE coalesce(regexp_replace(lower(trim(access_result)), '\.$', ''), '') NOT IN
                          ('granted', 'success', 'allow', 'denied', 'failure', 'rejected')) AS unknown_result,
         count(*) FILTER (WHERE person_id IS NULL) AS null_person,
         count(*) FILTER (WHERE person_id IS NOT NULL AND NOT regexp_matches(person_id, '^P[0-9]{8}$')) AS bad_person_id,
         count(*) FILTER (WHERE door_id IS NULL) AS null_door,
         count(*) FILTER (WHERE door_id IS NOT NULL AND trim(door_id) NOT IN (SELECT door_id FROM doors)) AS unknown_door,
         count(*) FILTER (WHERE ts < TIMESTAMPTZ '2020-01-01 00:00:00+00') AS clock_fault,
         count(*) FILTER (WHERE raw_data IS NOT NULL AND NOT CASE WHEN json_valid(raw_data)
                                THEN json_type(raw_data) = 'OBJECT' ELSE false END) AS bad_raw_data
  FROM access_log)
SELECT rule, violations, CASE WHEN rows = 0 THEN 0.0 ELSE violations / rows END AS share
FROM c UNPIVOT (violations FOR rule IN (unknown_result, null_person, bad_person_id, null_door, unknown_door,
                                        clock_fault, bad_raw_data))
"""


def event_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.event_fingerprints(events(spark, base_dir))


EVENT_FINGERPRINTS_SQL = with_events_sql("""
WITH f AS (SELECT event_id, sha256(coalesce(strftime(ts, '%Y-%m-%d %H:%M:%S.%f'), '') || '_' || coalesce(person_id, '')
                                   || '_' || coalesce(door_id, '')) AS fingerprint FROM events)
SELECT event_id, fingerprint, count(DISTINCT event_id) OVER (PARTITION BY fingerprint) AS shared FROM f
""")


def event_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return quarantined_rows(table(spark, base_dir, "access_log"))


EVENT_QUARANTINE_SQL = QUARANTINED_ROWS_SQL


def people_current(spark: SparkSession, base_dir: str) -> DataFrame:
    return DM.people_current(table(spark, base_dir, "people"))


PEOPLE_CURRENT_SQL = """
WITH l AS (SELECT *, upper(trim(person_id)) AS pid,
                  row_number() OVER (PARTITION BY upper(trim(person_id)) ORDER BY updated_at DESC) AS v FROM people)
SELECT pid AS person_id, full_name, badge_id,
       upper(substr(trim(department), 1, 1)) || lower(substr(trim(department), 2)) AS department,
       CASE WHEN clearance_level BETWEEN 1 AND 10 THEN clearance_level END AS clearance_level,
       is_visitor, host_person_id,
       CASE WHEN risk_score BETWEEN 0 AND 1 THEN risk_score END AS risk_score, updated_at,
       list_sort(list_filter([CASE WHEN clearance_level IS NULL OR NOT (clearance_level BETWEEN 1 AND 10) THEN 'clearance_range' END,
                              CASE WHEN risk_score IS NOT NULL AND NOT (risk_score BETWEEN 0 AND 1) THEN 'risk_range' END,
                              CASE WHEN is_visitor AND host_person_id IS NULL THEN 'visitor_without_host' END],
                             lambda x: x IS NOT NULL)) AS violations
FROM l WHERE v = 1
"""


def door_entry_exit_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return DM.door_entry_exit_flags(table(spark, base_dir, "doors"))


DOOR_ENTRY_EXIT_FLAGS_SQL = """
SELECT door_id, door_name, contains(lower(door_name), 'entrance') AS is_entry,
       contains(lower(door_name), 'exit') AS is_exit FROM doors
"""


def door_attribute_inference(spark: SparkSession, base_dir: str) -> DataFrame:
    return DM.door_attribute_inference(table(spark, base_dir, "doors"))


def name_sanitization(spark: SparkSession, base_dir: str) -> DataFrame:
    return DM.name_sanitization(table(spark, base_dir, "people"))


def entity_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    return DM.entity_resolution(table(spark, base_dir, "people"))


def similar_name_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return similar_names.similar_name_pairs(table(spark, base_dir, "people"))


def column_privacy_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in the columns of all tables about people."""
    names = ("people", "access_log", "consent_log", "dsar_requests", "audit_log", "incident_tickets")
    parts = [Q.column_privacy_classes(table(spark, base_dir, name), name) for name in names]
    return reduce(DataFrame.unionByName, parts)
