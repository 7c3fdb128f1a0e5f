"""Corrections, replayed dead letters and verified replicas; small rows are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from portcullis.operators import corrections as CO
from portcullis.operators.canonical import first_arrivals
from portcullis.operators.verification import verify_replica
from portcullis.plans.load import table
from tests.conftest import data_dir

SMALL = data_dir("sf0.001")


def _records(spark, *rows):
    """Correction records: id, event, operation, result, door and the hour of the change."""
    schema = "record_id long, event_id string, operation string, access_result string, door_id string, hour int"
    hour = F.col("hour")
    return spark.createDataFrame(list(rows), schema).withColumn("kind", F.lit("correction")).withColumn(
        "changed_at", F.when(hour.isNotNull(), F.timestamp_seconds(1_740_000_000 + hour * 3600))).drop("hour")


def _state(spark, folder):
    return {r.event_id: (r.access_result, r.door_id, r.updates) for r in CO.read_corrected(spark, folder).collect()}


def test_corrections_apply_in_order_and_once(spark, scratch):
    events = spark.createDataFrame([(e, day, "P1", "D1", "Granted") for e, day in (("a", 1), ("b", 1), ("c", 2), ("d", 3))],
                                   "event_id string, day int, person_id string, door_id string, access_result string")
    events = events.select("event_id", F.timestamp_seconds(1_738_000_000 + F.col("day") * 86_400).alias("ts"), "person_id", "door_id", "access_result")
    first = _records(spark, (1, "a", " UPDATE", "denied.", None, 5), (2, "a", "update", None, " D2 ", 4), (3, "b", "Delete ", None, None, 5),
                     (4, "b", "update", "Denied", None, 6), (5, "x", "update", "Denied", None, 1), (6, "c", "replace", None, None, 1),
                     (7, "c", "update", "Denied", None, None), (8, "c", "update", "???", None, 2))
    assert CO.merge_corrections(spark, events, first, scratch, 0) == {"changes": 8, "written": True}
    after = {"a": ("Denied", "D2", 2), "c": ("Granted", "D1", 1), "d": ("Granted", "D1", 0)}
    assert _state(spark, scratch) == after
    rejected = {r.record_id: r.reason for r in spark.read.parquet(f"{scratch}/rejected").collect()}
    assert rejected == {4: "deleted_event", 5: "unknown_event", 6: "unknown_operation", 7: "no_time"}

    files = sorted(os.path.join(root, f) for root, _, names in os.walk(f"{scratch}/events") for f in names if f.endswith(".parquet"))
    assert CO.merge_corrections(spark, events, first, scratch, 1) == {"changes": 0, "written": False}
    assert files == sorted(os.path.join(root, f) for root, _, names in os.walk(f"{scratch}/events") for f in names if f.endswith(".parquet"))

    late = _records(spark, (9, "a", "update", "Granted", "D9", 3), (10, "d", "delete", None, None, 9), (1, "a", " UPDATE", "denied.", None, 5))
    for _ in range(2):  # the second time stands for a run repeated after a stop
        assert CO.merge_corrections(spark, events, late, scratch, 2) == {"changes": 2, "written": True}
        assert _state(spark, scratch) == {"a": ("Denied", "D2", 3), "c": ("Granted", "D1", 1)}


def test_replica_against_itself_and_a_damaged_copy(spark):
    source = first_arrivals(table(spark, SMALL, "access_log"))
    assert verify_replica(source, source).where("not is_verified or source_rows <> replica_rows").isEmpty()
    one = source.where("person_id is not null").orderBy("event_id").first()
    hit = F.col("event_id") == one.event_id
    for damaged in (source.withColumn("person_id", F.when(~hit, F.col("person_id"))),
                    source.withColumn("ingested_at", F.when(hit, F.col("ingested_at") + F.expr("INTERVAL 400 DAYS")).otherwise(F.col("ingested_at")))):
        bad = verify_replica(source, damaged).where("not is_verified").collect()
        assert [(r.arrival_date, r.missing, r.differing) for r in bad] == [(one.ingested_at.date(), 0, 1)]


def _joined_columns(plan):
    """Schemas of everything that a plan joins, as JSON."""
    inputs = [plan.children().apply(i) for i in range(plan.children().size())]
    found = [node.schema().json() for node in inputs] if plan.nodeName() == "Join" else []
    return found + [schema for node in inputs for schema in _joined_columns(node)]


def test_replica_rows_are_joined_without_their_contents(spark):
    source = spark.sql("SELECT concat('e', id) AS event_id, timestamp'2025-01-01 00:00:00' AS ingested_at, 'x' AS note FROM range(3)")
    changed = source.where("event_id <> 'e0'").withColumn("note", F.when(F.col("event_id") != "e1", F.col("note")))
    result = verify_replica(source, changed)
    assert [(r.source_rows, r.replica_rows, r.missing, r.differing, r.is_verified) for r in result.collect()] == [(3, 2, 1, 1, False)]
    joined = _joined_columns(result._jdf.queryExecution().optimizedPlan())
    assert joined and not any('"note"' in schema for schema in joined)
