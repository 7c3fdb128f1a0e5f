"""Stream-stream join of denied events with reader readings within a time band.

A row may come years late, so no join state with an end is kept.  Both streams
are written to keyed tables (insert-or-ignore), and each micro-batch's new rows
are joined with everything that the other side's table holds by then.  Every
pair is found once: in the batch that brings the later of its two rows.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from portcullis.functions.events import normalized_result
from portcullis.operators.canonical import first_arrivals
from portcullis.operators.context import SENSOR_FAULT
from portcullis.streaming.ingest import _exists, _write_batch

EVENTS = "event_id string, event_ts timestamp, door_id string, access_result string"
READINGS = "reading_id long, device_id string, reading_ts timestamp, temperature double, humidity double"


def both_streams(access_stream: DataFrame, readings: DataFrame, watermark: str) -> DataFrame:
    """One stream of both inputs, each row with either an ``event`` or a ``reading``.

    The watermarks track event-time progress; no row is dropped for lateness.
    """
    events = access_stream.withWatermark("ts", watermark).select(
        F.struct("event_id", "ts", "door_id", "access_result", "ingested_at").alias("event"))
    return events.unionByName(readings.withWatermark("ts", watermark).select(
        F.struct("reading_id", "device_id", "ts", "temperature", "humidity").alias("reading")), allowMissingColumns=True)


def pairs_within(events: DataFrame, readings: DataFrame, doors: DataFrame, seconds: int) -> DataFrame:
    """One row per (denied event, reading) of the same reader within +-seconds."""
    readers = doors.where(F.col("device_id").isNotNull()).select(
        "door_id", "device_id", F.col("required_clearance").alias("threat_level"))
    width = max(int(seconds), 1) * 1_000_000

    def bucket(ts: str) -> Column:
        return F.floor(F.unix_micros(ts) / width)

    near = (events.where(F.col("access_result") == "Denied").join(readers, "door_id")
            .withColumn("bucket", F.explode(F.array(*[bucket("event_ts") + k for k in (-1, 0, 1)]))))
    return (near.join(readings.withColumn("bucket", bucket("reading_ts")), ["device_id", "bucket"])
            .where(F.abs(F.unix_micros("reading_ts") - F.unix_micros("event_ts")) <= int(seconds) * 1_000_000)
            .select("event_id", "reading_id", "device_id", "event_ts", "reading_ts", "threat_level", "temperature",
                    "humidity", F.least(F.lit(1.0), F.col("threat_level") / 10.0 + 0.1).alias("confidence")))


@dataclass
class ContextJoin:
    """foreachBatch handler: tables ``events`` and ``readings``, and the pairs in ``alerts``, below ``work``.

    A batch only looks at batches before it, so a replay writes the same rows again.
    """

    doors: DataFrame
    work: str
    seconds: int = 30

    def _insert(self, rows: DataFrame, name: str, schema: str, batch_id: int) -> tuple[DataFrame, DataFrame, list]:
        """Add rows with new keys; returns the table before, the new rows, and their days.

        A repeated row carries the same time, so only its day is searched.
        """
        key, ts = schema.split()[0], f"{name[:-1]}_ts"
        folder = os.path.join(self.work, name)
        stored = rows.sparkSession.read.schema(f"{schema}, day date, batch_id long")
        rows = rows.withColumn("day", F.to_date(ts)).where("day is not null").persist()
        new = rows
        if _exists(rows.sparkSession, folder):
            days = [r.day for r in rows.select("day").distinct().collect()]
            known = stored.parquet(folder).where(F.col("day").isin(days) & (F.col("batch_id") < batch_id))
            new = rows.join(known.select(key), key, "left_anti")
        _write_batch(new.hint("rebalance", "day"), folder, batch_id, "day")  # else each task writes a file for each day
        rows.unpersist()
        table = stored.parquet(folder)
        new = table.where(F.col("batch_id") == batch_id)
        return table.where(F.col("batch_id") < batch_id), new, [r.day for r in new.select("day").distinct().collect()]

    def _around(self, table: DataFrame, days: list) -> DataFrame:
        """The part of a table that can pair with rows of these days."""
        margin = -(-int(self.seconds) // 86_400)
        near = {day + timedelta(k) for day in days for k in range(-margin, margin + 1)}
        return table.where(F.col("day").isin(sorted(near)))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        events = first_arrivals(batch.where("event is not null").select("event.*")).select(
            "event_id", F.col("ts").alias("event_ts"), F.trim("door_id").alias("door_id"),
            normalized_result("access_result").alias("access_result"))
        readings = batch.where("reading is not null").select("reading.*").dropDuplicates(["reading_id"]).select(
            "reading_id", "device_id", F.col("ts").alias("reading_ts"),
            F.when(F.col("temperature") != SENSOR_FAULT, F.col("temperature")).alias("temperature"), "humidity")
        old_events, new_events, event_days = self._insert(events, "events", EVENTS, batch_id)
        old_readings, new_readings, reading_days = self._insert(readings, "readings", READINGS, batch_id)
        pairs = pairs_within(new_events, self._around(old_readings.unionByName(new_readings), event_days), self.doors, self.seconds)
        late = pairs_within(self._around(old_events, reading_days), new_readings, self.doors, self.seconds)
        _write_batch(pairs.unionByName(late), os.path.join(self.work, "alerts"), batch_id)
        batch.unpersist()


def start_context_join(access_stream: DataFrame, readings: DataFrame, doors: DataFrame, work: str, seconds: int = 30,
                       available_now: bool = True, watermark: str = "7 days") -> StreamingQuery:
    """Append alert pairs to a table, one folder per batch (replays overwrite their own folder)."""
    writer = (both_streams(access_stream, readings, watermark).writeStream
              .foreachBatch(ContextJoin(doors, work, seconds))
              .option("checkpointLocation", os.path.join(work, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
