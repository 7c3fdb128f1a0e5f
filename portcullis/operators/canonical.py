"""Canonical access events from the landed access log.

Landed rows are re-delivered (same event_id again), padded, and carry result
words in many spellings.  The canonical table keeps the earliest arrival of
each event_id, trims ids, maps results to 'Granted' / 'Denied' and drops
rows whose result is not recognised (those go to the quarantine instead).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portcullis.functions.events import normalized_result

# The same definition for DuckDB over the landed table, used to check jobs.
CANONICAL_EVENTS_SQL = r"""
SELECT event_id, ts, person_id, door_id, badge_id, access_result, badge_status,
       door_held_open_time, entry_without_badge, device_status, raw_data, source, ingested_at
FROM (
  SELECT event_id, ts,
         upper(trim(person_id)) AS person_id,
         trim(door_id) AS door_id,
         badge_id,
         CASE WHEN regexp_replace(lower(trim(access_result)), '\.$', '') IN ('granted', 'success', 'allow') THEN 'Granted'
              WHEN regexp_replace(lower(trim(access_result)), '\.$', '') IN ('denied', 'failure', 'rejected') THEN 'Denied'
         END AS access_result,
         badge_status, door_held_open_time, entry_without_badge, device_status, raw_data, source, ingested_at,
         row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS arrival_rank
  FROM access_log
) landed
WHERE arrival_rank = 1 AND access_result IS NOT NULL
"""


def first_arrivals(access_log: DataFrame) -> DataFrame:
    """One landed row per event_id: the earliest ingested_at (ties: any).

    Planned as a per-key top-1: a partial group limit before the shuffle on
    event_id and a final one after it, so repeats are cut map-side.
    """
    arrival = Window.partitionBy("event_id").orderBy("ingested_at")
    return (access_log.withColumn("_arrival_rank", F.row_number().over(arrival))
            .where(F.col("_arrival_rank") == 1).drop("_arrival_rank"))


def canonical_events(access_log: DataFrame) -> DataFrame:
    """Earliest arrival per event_id, ids cleaned, outcome 'Granted'/'Denied'."""
    return (first_arrivals(access_log)
            .withColumn("person_id", F.upper(F.trim("person_id")))
            .withColumn("door_id", F.trim("door_id"))
            .withColumn("access_result", normalized_result("access_result"))
            .where(F.col("access_result").isNotNull()))


def quarantined_rows(access_log: DataFrame) -> DataFrame:
    """Every landed row (repeats kept) whose result is not recognised, with the reason."""
    empty = F.coalesce(F.trim("access_result"), F.lit("")) == ""
    return (access_log.where(normalized_result("access_result").isNull())
            .select("event_id", "access_result", "source", "ingested_at",
                    F.when(empty, "empty_result").otherwise("unknown_result").alias("reason")))


QUARANTINED_ROWS_SQL = r"""
SELECT event_id, access_result, source, ingested_at,
       CASE WHEN trim(coalesce(access_result, '')) = '' THEN 'empty_result' ELSE 'unknown_result' END AS reason
FROM access_log
WHERE regexp_replace(lower(trim(access_result)), '\.$', '') NOT IN
      ('granted', 'success', 'allow', 'denied', 'failure', 'rejected')
   OR access_result IS NULL
"""


def with_facility(events: DataFrame, doors: DataFrame, how: str = "left") -> DataFrame:
    """Attach facility_id of the door (null when the door is unknown)."""
    return events.join(doors.select("door_id", "facility_id"), "door_id", how)


def with_time_parts(events: DataFrame) -> DataFrame:
    return (events.withColumn("event_date", F.to_date("ts"))
            .withColumn("hour_of_day", F.hour("ts"))
            .withColumn("day_of_week", F.weekday("ts")))
