"""Derived incremental outputs of the event stream: deltas per batch and their merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portcullis.operators.decisions import decided_events
from portcullis.operators.graph import access_graph_edges, merge_typed_edges


def person_count_delta(new_events: DataFrame) -> DataFrame:
    return new_events.where(F.col("person_id").isNotNull()).groupBy("person_id").agg(F.count("*").alias("events"))


def merge_person_counts(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("person_id").agg(F.sum("events").alias("events"))


def facility_window_delta(doors: DataFrame, sizes: tuple[str, ...] = ("5 minutes", "1 hour")):
    located_doors = doors.select("door_id", "facility_id")

    def delta(new_events: DataFrame) -> DataFrame:
        located = new_events.join(located_doors, "door_id")
        parts = [located.groupBy(F.lit(size).alias("window_size"), F.window("ts", size)["start"].alias("window_start"),
                                 "facility_id").agg(F.count("*").alias("events")) for size in sizes]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    return delta


def merge_window_counts(deltas: DataFrame, keys: tuple[str, ...] = ("window_size", "window_start", "facility_id"),
                        values: tuple[str, ...] = ("events",)) -> DataFrame:
    return deltas.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def sliding_window_delta(doors: DataFrame, size: str = "1 hour", slide: str = "15 minutes"):
    located_doors = doors.select("door_id", "facility_id")

    def delta(new_events: DataFrame) -> DataFrame:
        located = new_events.join(located_doors, "door_id")
        return located.groupBy(F.window("ts", size, slide)["start"].alias("window_start"), "facility_id").agg(
            F.count("*").alias("events"), F.sum((F.col("access_result") == "Denied").cast("long")).alias("denials"))

    return delta


def graph_edge_delta(doors: DataFrame):
    def delta(new_events: DataFrame) -> DataFrame:
        return access_graph_edges(new_events, doors)

    return delta


def merge_graph_edges(deltas: DataFrame) -> DataFrame:
    return merge_typed_edges(deltas.withColumnRenamed("last_ts", "ts")).select(
        "src", "dst", "relation", "src_type", "dst_type", "last_ts", "weight")


def decision_delta(doors: DataFrame, facilities: DataFrame, permissions: DataFrame, blocklist: DataFrame, restrictions: DataFrame):
    """Each new event with the decision of the rule tables, its reason and the time it was made."""
    def delta(new_events: DataFrame) -> DataFrame:
        events = new_events.where(F.col("event_id").isNotNull()).select(
            "event_id", "ts", "person_id", "door_id", F.col("access_result").alias("recorded_result"))
        return (decided_events(events, doors, facilities, permissions, blocklist, restrictions)
                .withColumn("processed_at", F.current_timestamp()))

    return delta
