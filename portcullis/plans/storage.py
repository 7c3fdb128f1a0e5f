"""Table maintenance jobs run on tables they land in their own working folder."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portcullis.operators import corrections as CO
from portcullis.operators import dimensions as DM
from portcullis.operators import storage as ST
from portcullis.operators import summaries as SU
from portcullis.plans.load import events, table, with_events_sql
from portcullis.session import work_dir
from portcullis.sources.tables import table_path


def event_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    out = work_dir(spark, "event_file_ingest")
    ST.ingest_files(spark, table_path(base_dir, "access_log"), table(spark, base_dir, "doors"), out)
    return spark.read.parquet(os.path.join(out, "events")).select(*ST.CANONICAL_TABLE_COLUMNS)


EVENT_FILE_INGEST_SQL = with_events_sql("""
SELECT e.event_id, e.ts, CAST(e.ts AS DATE) AS event_date, e.person_id, e.door_id, d.facility_id, e.badge_id,
       e.access_result, CAST(e.access_result = 'Granted' AS INTEGER) AS access_code, e.badge_status,
       e.door_held_open_time, e.entry_without_badge, coalesce(lower(trim(e.device_status)), 'normal') AS device_status,
       CAST(hour(e.ts) AS INTEGER) AS hour_of_day, CAST(isodow(e.ts) - 1 AS INTEGER) AS day_of_week,
       NOT (hour(e.ts) BETWEEN 9 AND 17) AS is_after_hours,
       sha256(coalesce(strftime(e.ts, '%Y-%m-%d %H:%M:%S.%f'), '') || '_' || coalesce(e.person_id, '') || '_'
              || coalesce(e.door_id, '')) AS fingerprint
FROM events e LEFT JOIN doors d USING (door_id)
""")


def event_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = work_dir(spark, "event_retention")
    log = table(spark, base_dir, "access_log")
    ST.land_by_date(log, folder)
    ST.apply_retention(spark, folder, 365, owned=True)
    return spark.read.parquet(folder).select(*log.columns)


EVENT_RETENTION_SQL = """
SELECT * FROM access_log WHERE ts >= (SELECT max(ts) FROM access_log) - INTERVAL 365 DAYS
"""


def event_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = work_dir(spark, "event_compaction")
    located = ST.canonical_event_table(table(spark, base_dir, "access_log"), table(spark, base_dir, "doors"))
    located.select("event_id", "event_date", "facility_id", "ts").write.partitionBy("event_date").parquet(folder)
    ST.compact_partitions(spark, folder, 30)
    return spark.read.parquet(folder).select("event_id", "event_date", "facility_id", "ts")


EVENT_COMPACTION_SQL = with_events_sql("""
SELECT e.event_id, CAST(e.ts AS DATE) AS event_date, d.facility_id, e.ts FROM events e LEFT JOIN doors d USING (door_id)
""")


def event_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.export_events(spark, events(spark, base_dir), table(spark, base_dir, "doors"),
                            work_dir(spark, "event_export"), facility_id="FAC-01")


EVENT_EXPORT_SQL = with_events_sql("""
SELECT e.event_id, e.ts, e.person_id, e.door_id, e.access_result FROM events e JOIN doors d USING (door_id)
WHERE d.facility_id = 'FAC-01'
""")


def incremental_replication(spark: SparkSession, base_dir: str, runs: int = 4) -> DataFrame:
    """Replicate in ``runs`` increments, each taking the arrivals up to the next quantile."""
    folder = work_dir(spark, "incremental_replication")
    log = table(spark, base_dir, "access_log")
    stamps = log.select(F.unix_micros("ingested_at").alias("u")).agg(
        F.percentile_approx("u", [i / runs for i in range(1, runs)])).first()[0]
    bounds = [dt.datetime.fromtimestamp(u / 1e6, tz=dt.timezone.utc) for u in stamps] + [None]
    for run_id, upto in enumerate(bounds):
        ST.replicate_increment(spark, log, os.path.join(folder, "replica"), os.path.join(folder, "state"),
                               run_id, upto)
    return spark.read.parquet(os.path.join(folder, "replica")).select(*log.columns)


INCREMENTAL_REPLICATION_SQL = """
SELECT * EXCLUDE (n) FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS n
                           FROM access_log) WHERE n = 1
"""


def baseline_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The baseline table after two windows were merged into it."""
    return ST.baseline_upsert(events(spark, base_dir), work_dir(spark, "person_baselines"))


BASELINE_UPSERT_SQL = with_events_sql("""
WITH o AS (SELECT person_id, avg(hour(ts)) AS mean_hour, stddev_pop(hour(ts)) AS std_hour,
                  count(*)::DOUBLE AS event_count
           FROM events WHERE ts < TIMESTAMPTZ '2025-02-20 00:00:00+00' AND person_id IS NOT NULL GROUP BY 1),
     n AS (SELECT person_id, avg(hour(ts)) AS mean_hour, stddev_pop(hour(ts)) AS std_hour,
                  count(*)::DOUBLE AS event_count
           FROM events WHERE ts >= TIMESTAMPTZ '2025-02-20 00:00:00+00' AND person_id IS NOT NULL GROUP BY 1),
     s AS (SELECT min(ts) AS old_start FROM events WHERE ts < TIMESTAMPTZ '2025-02-20 00:00:00+00'),
     c AS (SELECT person_id, mean_hour, std_hour, event_count, TIMESTAMPTZ '2025-02-20 00:00:00+00' AS window_start FROM n
           UNION ALL
           SELECT o.person_id, o.mean_hour, o.std_hour, o.event_count, s.old_start FROM o, s
           WHERE o.person_id NOT IN (SELECT person_id FROM n))
SELECT 'person' AS entity_type, person_id AS entity_id, metric, value, window_start
FROM c UNPIVOT (value FOR metric IN (mean_hour, std_hour, event_count))
""")


def facility_hourly_counts_materialized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bucket aggregates written as a table, then read as a reader of the table sees them."""
    folder = work_dir(spark, "facility_bucket_counts")
    counts = SU.facility_bucket_counts(events(spark, base_dir), table(spark, base_dir, "doors"))
    ST.materialize_bucket_counts(spark, counts, folder)
    return spark.read.parquet(folder).select("bucket_width", "bucket_start", "facility_id", "events", "granted")


def people_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person dimension after upserting the cleaned HR export into it."""
    current = DM.people_current(table(spark, base_dir, "people"))
    return ST.upsert_dimension(spark, current, work_dir(spark, "people_dimension"), ["person_id"])


def event_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events after all updates and deletions of the register, as a reader of the corrected table sees them."""
    folder = work_dir(spark, "event_corrections")
    CO.merge_corrections(spark, events(spark, base_dir), table(spark, base_dir, "governance_records"), folder, run_id=0)
    return CO.read_corrected(spark, folder).select("event_id", "ts", "person_id", "door_id", "access_result", "updates", "last_changed_at")


EVENT_CORRECTIONS_SQL = with_events_sql(r"""
WITH changes AS (
  SELECT event_id, lower(trim(operation)) AS operation, changed_at, record_id, trim(door_id) AS door_id,
         CASE WHEN regexp_replace(lower(trim(access_result)), '\.$', '') IN ('granted', 'success', 'allow') THEN 'Granted'
              WHEN regexp_replace(lower(trim(access_result)), '\.$', '') IN ('denied', 'failure', 'rejected') THEN 'Denied' END AS access_result
  FROM governance_records
  WHERE kind = 'correction' AND changed_at IS NOT NULL AND lower(trim(operation)) IN ('update', 'delete')),
ranked AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY changed_at, record_id) AS nth FROM changes),
state AS (
  SELECT event_id, count(*) FILTER (operation = 'update') AS updates, max(changed_at) FILTER (operation = 'update') AS last_changed_at,
         arg_max(access_result, nth) FILTER (operation = 'update' AND access_result IS NOT NULL) AS access_result,
         arg_max(door_id, nth) FILTER (operation = 'update' AND door_id IS NOT NULL) AS door_id, bool_or(operation = 'delete') AS deleted
  FROM ranked GROUP BY event_id)
SELECT e.event_id, e.ts, e.person_id, coalesce(s.door_id, e.door_id) AS door_id, coalesce(s.access_result, e.access_result) AS access_result,
       coalesce(s.updates, 0) AS updates, s.last_changed_at
FROM events e LEFT JOIN state s USING (event_id) WHERE NOT coalesce(s.deleted, false)
""")
