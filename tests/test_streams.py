"""Streaming jobs: final tables against SQL, restarts and replayed batches."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from portcullis.plans.load import table
from portcullis.sources.tables import SCHEMAS, read_folder_stream, read_table_stream


def _land_in_arrival_order(spark, sf_dir, folder, parts):
    """Split the landed log into ``parts`` files by arrival time, as a landing zone would hold them."""
    log = table(spark, sf_dir, "access_log")
    ranked = log.withColumn("_slice", F.ntile(parts).over(Window.orderBy("ingested_at", "event_id")))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"slice-{i:03d}")
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_online_classifier_learns_over_batches(spark, sf_dir, scratch):
    from portcullis.streaming.online_model import start_online_classifier
    staged = _land_in_arrival_order(spark, sf_dir, os.path.join(scratch, "staged"), 3)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for i, path in enumerate(staged):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(landing, f"{i:03d}-{name}"))
    work = os.path.join(scratch, "online")
    start_online_classifier(read_folder_stream(spark, landing, "access_log"), table(spark, sf_dir, "incident_tickets"),
                            table(spark, sf_dir, "doors"), work).awaitTermination()
    history = spark.read.parquet(os.path.join(work, "model")).orderBy("batch_id").collect()
    assert [r.batch_id for r in history] == [0, 1, 2]
    assert all(len(r.weights) == 8 for r in history)
    assert history[-1].weights != [0.0] * 8


def test_table_stream_reads_a_file_or_a_folder(spark, sf_dir, scratch):
    log = table(spark, sf_dir, "access_log")
    base = os.path.join(scratch, "parts")
    log.repartition(3).write.parquet(os.path.join(base, "access_log.parquet"))
    for source in (sf_dir, base):
        out = os.path.join(scratch, "streamed", os.path.basename(source))
        query = (read_table_stream(spark, source, "access_log").writeStream.format("parquet").trigger(availableNow=True)
                 .option("checkpointLocation", out + "_state").start(out))
        query.awaitTermination()
        assert spark.read.parquet(out).count() == log.count()


def _own_tables(spark, base):
    """Landed tables with four events and two readings, made up for the test, in several files."""
    noon = datetime(2025, 3, 1, 12, 0, tzinfo=timezone.utc)
    events = [{"event_id": f"e{i}", "ts": noon, "person_id": "P1", "door_id": "D1", "badge_id": "B1", "access_result": "denied",
               "raw_data": "[" if i == 3 else None, "ingested_at": noon} for i in range(4)]
    rows = {"access_log": events, "doors": [{"door_id": "D1", "facility_id": "F1", "device_id": "R1", "required_clearance": 3}],
            "device_readings": [{"reading_id": i, "device_id": "R1", "ts": noon} for i in range(2)],
            "incident_tickets": [{"event_id": "e0", "resolution_type": "true_positive"}]}
    for name in (*rows, "facilities", "access_permissions", "access_blocklist", "time_restrictions"):
        spark.createDataFrame(rows.get(name, []), SCHEMAS[name]).repartition(2).write.parquet(os.path.join(base, f"{name}.parquet"))
