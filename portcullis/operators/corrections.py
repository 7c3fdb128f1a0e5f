"""A feed of corrections merged into the event table.

A correction updates the outcome or the door of an event, or deletes the event.
Corrections of one event apply in the order in which they were made, whatever
order they arrive in: every known correction is kept, and an event's state is always
computed from the event as it came in and all of its corrections.  So a
repeated or interrupted run ends in the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from portcullis.functions.events import normalized_result
from portcullis.operators.storage import _has_files, _replace_partitions

OPERATIONS = ("update", "delete")


def event_changes(records: DataFrame) -> DataFrame:
    """The corrections among governance records, cleaned like events."""
    return records.where("kind = 'correction'").select(
        "record_id", "event_id", F.lower(F.trim("operation")).alias("operation"), normalized_result("access_result").alias("new_result"),
        F.trim("door_id").alias("new_door"), "changed_at")


def _valid() -> Column:
    return F.coalesce(F.col("operation").isin(*OPERATIONS) & F.col("changed_at").isNotNull(), F.lit(False))


def final_changes(changes: DataFrame) -> DataFrame:
    """What all changes of an event amount to: the last value of each field, and the first deletion."""
    at = F.struct("changed_at", "record_id")
    update = F.col("operation") == "update"
    return changes.where(_valid()).groupBy("event_id").agg(
        F.max_by("new_result", F.when(update & F.col("new_result").isNotNull(), at)).alias("new_result"),
        F.max_by("new_door", F.when(update & F.col("new_door").isNotNull(), at)).alias("new_door"),
        F.count_if(update).alias("updates"), F.max(F.when(update, F.col("changed_at"))).alias("last_changed_at"),
        F.min(F.when(~update, at)).alias("deletion"))


def correct_events(events: DataFrame, changes: DataFrame) -> DataFrame:
    """``events`` after all changes, with ``updates``, ``last_changed_at`` and ``deleted``.

    A deleted event keeps its id and day only, so that its day can be rewritten and a later change to it can be told.
    """
    joined = events.join(final_changes(changes), "event_id", "left").withColumn("deleted", F.col("deletion").isNotNull())
    fields = {name: F.col(name) for name in events.columns} | {
        "access_result": F.coalesce("new_result", "access_result"), "door_id": F.coalesce("new_door", "door_id"),
        "updates": F.coalesce("updates", F.lit(0)).cast("long"), "last_changed_at": F.col("last_changed_at")}
    kept = [F.when(~F.col("deleted"), value).alias(name) if name != "event_id" else value for name, value in fields.items()]
    return joined.select(*kept, "deleted", F.to_date("ts").alias("event_date"))


def rejected_changes(events: DataFrame, new: DataFrame, known: DataFrame) -> DataFrame:
    """Changes of ``new`` that cannot be applied, with the reason; ``known`` holds all changes, these included."""
    deletions = final_changes(known).where("deletion is not null").select("event_id", "deletion")
    checked = (new.join(events.select("event_id", F.lit(True).alias("_there")), "event_id", "left").join(deletions, "event_id", "left"))
    reason = (F.when(F.col("operation").isNull() | ~F.col("operation").isin(*OPERATIONS), "unknown_operation")
              .when(F.col("changed_at").isNull(), "no_time").when(F.col("_there").isNull(), "unknown_event")
              .when(F.struct("changed_at", "record_id") > F.col("deletion"), "deleted_event"))
    return checked.withColumn("reason", reason).where("reason is not null").select(*new.columns, "reason")


def merge_corrections(spark: SparkSession, events: DataFrame, records: DataFrame, table_dir: str, run_id: int) -> dict:
    """Bring the corrected event table below ``table_dir`` up to date with a feed of corrections.

    The feed may repeat earlier corrections; those known from other runs are skipped.  New ones are
    stored under ``changes/run_id=N`` and rejected ones under ``rejected/run_id=N``.  The first run writes
    all events, later ones only the days with a changed event; ``runs`` lists the finished ones.  A run that was stopped is repeated with its number.
    """
    log, table = f"{table_dir}/changes", f"{table_dir}/events"
    changes = event_changes(records)
    if _has_files(spark, log):
        changes = changes.join(spark.read.parquet(log).where(F.col("run_id") != run_id).select("record_id"), "record_id", "left_anti")
    changes.write.mode("overwrite").parquet(f"{log}/run_id={run_id}")
    known = spark.read.schema(changes.schema.add("run_id", IntegerType())).parquet(log)
    new = known.where(F.col("run_id") == run_id).drop("run_id")
    rejected_changes(events, new, known).write.mode("overwrite").parquet(f"{table_dir}/rejected/run_id={run_id}")
    touched = events
    if _has_files(spark, f"{table_dir}/runs"):
        days = (events.join(new.where(_valid()).select("event_id").distinct(), "event_id", "left_semi").select(F.to_date("ts").alias("_day")).distinct())
        touched = None if days.isEmpty() else events.join(days, F.to_date("ts").eqNullSafe(F.col("_day")), "left_semi")
    if touched is not None:
        _replace_partitions(correct_events(touched, known).hint("rebalance", "event_date"), table, "event_date")
    outcome = {"changes": new.count(), "written": touched is not None}
    spark.createDataFrame([outcome]).write.mode("overwrite").json(f"{table_dir}/runs/run_id={run_id}")
    return outcome


def read_corrected(spark: SparkSession, table_dir: str) -> DataFrame:
    """Events that are not deleted."""
    return spark.read.parquet(f"{table_dir}/events").where("not deleted").drop("deleted", "event_date")
