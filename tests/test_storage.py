"""Table maintenance jobs against SQL, plus their laws."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from portcullis.operators import storage as ST
from portcullis.plans import quality as QP
from portcullis.plans import storage as P
from portcullis.plans.load import table
from tests.oracle import assert_same, duck

CASES = [
    (P.event_file_ingest, P.EVENT_FILE_INGEST_SQL),
    (P.event_retention, P.EVENT_RETENTION_SQL),
    (P.event_compaction, P.EVENT_COMPACTION_SQL),
    (P.event_export, P.EVENT_EXPORT_SQL),
    (P.incremental_replication, P.INCREMENTAL_REPLICATION_SQL),
    (P.baseline_upsert, P.BASELINE_UPSERT_SQL),
    (P.people_current, QP.PEOPLE_CURRENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)


def test_compaction_files_hold_one_facility(spark, sf_dir, scratch):
    folder = os.path.join(scratch, "compact")
    located = ST.canonical_event_table(table(spark, sf_dir, "access_log"), table(spark, sf_dir, "doors"))
    located.select("event_id", "event_date", "facility_id", "ts").write.partitionBy("event_date").parquet(folder)
    report = ST.compact_partitions(spark, folder, 30)
    assert report["files_with_several_facilities"] == 0
    assert report["rows"] == located.count()


def test_retention_rewrites_only_affected(spark, sf_dir, scratch):
    folder = os.path.join(scratch, "retain")
    ST.land_by_date(table(spark, sf_dir, "access_log"), folder)
    report = ST.apply_retention(spark, folder, 365, owned=True)
    assert report["rows_dropped"] > 0
    assert len(report["partitions_rewritten"]) <= 1


def test_replication_repeated_run_gives_same_replica(spark, sf_dir, scratch):
    log = table(spark, sf_dir, "access_log")
    replica, state = os.path.join(scratch, "replica"), os.path.join(scratch, "state")
    mid = log.select(F.percentile_approx("ingested_at", 0.5)).first()[0]
    ST.replicate_increment(spark, log, replica, state, 0, mid)
    ST.replicate_increment(spark, log, replica, state, 1, None)
    ST.replicate_increment(spark, log, replica, state, 1, None)
    out = spark.read.parquet(replica)
    assert out.count() == out.select("event_id").distinct().count() == log.select("event_id").distinct().count()


def test_export_requires_columns(spark, sf_dir, scratch):
    with pytest.raises(ValueError):
        ST.export_events(spark, table(spark, sf_dir, "access_log").drop("door_id"), table(spark, sf_dir, "doors"),
                         scratch)


def test_reports_from_ingested_table(spark, sf_dir, scratch):
    from portcullis.operators.summaries import daily_trend
    from portcullis.plans.load import events, events_from_table
    out = os.path.join(scratch, "ingested")
    ST.ingest_files(spark, os.path.join(sf_dir, "access_log.parquet"), table(spark, sf_dir, "doors"), out)
    from_table = events_from_table(spark, os.path.join(out, "events"), "2025-02-01", "2025-02-28")
    plan = from_table._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_date" in plan
    direct = events(spark, sf_dir).where(F.col("ts").between("2025-02-01", "2025-02-28 23:59:59.999999"))
    got = sorted(tuple(r) for r in daily_trend(from_table).collect())
    assert got == sorted(tuple(r) for r in daily_trend(direct).collect())


def test_retention_removes_a_day_with_only_stale_rows(spark, scratch):
    folder = os.path.join(scratch, "stale_day")
    log = spark.sql("""SELECT * FROM VALUES (1, timestamp'2024-03-01 08:00:00'), (2, timestamp'2024-03-02 13:00:00'),
                       (3, timestamp'2024-03-02 11:00:00'), (4, timestamp'2025-03-02 12:00:00') AS t(event_id, ts)""")
    ST.land_by_date(log, folder)
    report = ST.apply_retention(spark, folder, 365, owned=True)
    assert report["rows_dropped"] == 2
    assert {r.event_id for r in spark.read.parquet(folder).collect()} == {2, 4}
    only_stale = os.path.join(scratch, "only_stale")
    ST.land_by_date(log.where("event_id <> 2"), only_stale)
    ST.apply_retention(spark, only_stale, 365, owned=True)
    assert {r.event_id for r in spark.read.parquet(only_stale).collect()} == {4}


def test_bucket_refresh_from_midday_keeps_the_morning(spark, scratch):
    folder = os.path.join(scratch, "buckets")
    counts = spark.sql("""SELECT '1 hour' AS bucket_width, bucket_start, 1 AS events FROM VALUES (timestamp'2025-03-01 09:00:00'),
                          (timestamp'2025-03-02 09:00:00'), (timestamp'2025-03-02 15:00:00') AS t(bucket_start)""")
    ST.materialize_bucket_counts(spark, counts, folder)
    ST.materialize_bucket_counts(spark, counts.withColumn("events", F.lit(2)), folder, "2025-03-02 12:00:00")
    assert sorted(r.events for r in spark.read.parquet(folder).collect()) == [1, 2, 2]


def test_replication_in_another_time_zone(spark, scratch, monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        log = spark.sql("""SELECT id AS event_id, timestamp'2025-03-01 00:00:00' + make_interval(0, 0, 0, 0, id) AS ts FROM VALUES (1), (2), (3) AS t(id)""")
        log = log.withColumn("ingested_at", F.col("ts"))
        replica, state = os.path.join(scratch, "zone_replica"), os.path.join(scratch, "zone_state")
        for run_id in range(3):
            ST.replicate_increment(spark, log.where(F.col("event_id") <= run_id + 1), replica, state, run_id)
        assert sorted(r.event_id for r in spark.read.parquet(replica).collect()) == [1, 2, 3]
    finally:
        monkeypatch.undo()
        time.tzset()
