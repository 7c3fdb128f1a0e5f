"""Table maintenance jobs: file ingest, retention, compaction, export, replication, upserts.

Tables are Parquet folders partitioned by event date.  Rewrites use
dynamic partition overwrite, so only the partitions a job touches are
replaced; a job removes only folders it created itself in the same run.
"""

from __future__ import annotations

import json
import os
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portcullis.functions.events import fingerprint
from portcullis.operators.canonical import canonical_events, first_arrivals, quarantined_rows
from portcullis.operators.iterate import materialize, release
from portcullis.sources.tables import SCHEMAS

REQUIRED_LOG_COLUMNS = ("event_id", "ts", "access_result", "ingested_at")
CANONICAL_TABLE_COLUMNS = (
    "event_id", "ts", "event_date", "person_id", "door_id", "facility_id", "badge_id", "access_result", "access_code",
    "badge_status", "door_held_open_time", "entry_without_badge", "device_status", "hour_of_day", "day_of_week",
    "is_after_hours", "fingerprint")
EXPORT_COLUMNS = ("event_id", "ts", "person_id", "door_id", "access_result")


def _replace_partitions(df: DataFrame, table_dir: str, *keys: str) -> None:
    """Write ``df`` over the partitions it has rows for; others stay."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(table_dir)


def check_columns(df: DataFrame, required: tuple[str, ...]) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def canonical_event_table(access_log: DataFrame, doors: DataFrame) -> DataFrame:
    """Canonical events with facility, time parts, numeric outcome and fingerprint."""
    events = canonical_events(access_log)
    located = events.join(doors.select("door_id", "facility_id"), "door_id", "left")
    hour = F.hour("ts")
    return located.select(
        "event_id", "ts", F.to_date("ts").alias("event_date"), "person_id", "door_id", "facility_id", "badge_id",
        "access_result", (F.col("access_result") == "Granted").cast("int").alias("access_code"), "badge_status",
        "door_held_open_time", "entry_without_badge",
        F.coalesce(F.lower(F.trim("device_status")), F.lit("normal")).alias("device_status"),
        hour.alias("hour_of_day"), F.weekday("ts").alias("day_of_week"), (~hour.between(9, 17)).alias("is_after_hours"),
        fingerprint().alias("fingerprint"))


def ingest_files(spark: SparkSession, landed_path: str, doors: DataFrame, out_dir: str) -> dict:
    """Landed log files -> canonical table (by event_date), quarantine and row counts.

    Reads with the declared schema, checks required columns, writes the
    quarantine with reasons, and records counts in, out and quarantined in
    ``counts.json`` beside the tables.
    """
    log = spark.read.schema(SCHEMAS["access_log"]).parquet(landed_path)
    check_columns(log, REQUIRED_LOG_COLUMNS)
    table = canonical_event_table(log, doors)
    _replace_partitions(table, os.path.join(out_dir, "events"), "event_date")
    quarantined_rows(log).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    counts = {
        "rows_in": log.count(),
        "rows_out": spark.read.parquet(os.path.join(out_dir, "events")).count(),
        "rows_quarantined": spark.read.parquet(os.path.join(out_dir, "quarantine")).count(),
    }
    spark.createDataFrame([counts]).coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, "counts"))
    return counts


def land_by_date(log: DataFrame, table_dir: str) -> None:
    """Write landed rows as a table partitioned by the event date of ts."""
    log.withColumn("event_date", F.to_date("ts")).write.mode("overwrite").partitionBy("event_date").parquet(table_dir)


def _remove_owned(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def apply_retention(spark: SparkSession, table_dir: str, days: int = 365, owned: bool = False) -> dict:
    """Drop rows older than ``days`` before the latest ts, rewriting only affected partitions.

    A partition with stale and kept rows is rewritten from a staged copy of
    the kept ones, so a lost executor costs no row.  Partitions without a row
    to keep are removed when the table was created by the calling run
    (``owned``), else they are reported for removal.
    """
    table = spark.read.parquet(table_dir)
    latest = table.agg(F.unix_micros(F.max("ts"))).first()[0]
    if latest is None:
        return {"cutoff": None, "rows_dropped": 0, "partitions_rewritten": [], "partitions_expired": []}
    cutoff = F.timestamp_micros(F.lit(latest - int(days) * 86_400_000_000))
    affected = (table.groupBy("event_date").agg(F.count_if(F.col("ts") < cutoff).alias("dropped"), F.count("*").alias("rows"))
                .where("dropped > 0").orderBy("event_date").collect())
    mixed = [r.event_date for r in affected if r.dropped < r.rows]
    expired = [r.event_date for r in affected if r.dropped == r.rows]
    if mixed:
        kept = materialize(table.where(F.col("event_date").isin(mixed) & ~F.coalesce(F.col("ts") < cutoff, F.lit(False))), "retention")
        _replace_partitions(kept, table_dir, "event_date")
        release(kept)
    if owned:
        for day in expired:
            _remove_owned(spark, os.path.join(table_dir, f"event_date={day.isoformat()}"))
    return {"cutoff": spark.range(1).select(cutoff.cast("string")).first()[0], "rows_dropped": sum(r.dropped for r in affected),
            "partitions_rewritten": [d.isoformat() for d in mixed],
            "partitions_expired": [d.isoformat() for d in expired]}


def compact_partitions(spark: SparkSession, table_dir: str, days: int = 30) -> dict:
    """Rewrite partitions older than ``days`` before the latest ts: one facility per file, newest first.

    Old rows are first written to a staging folder partitioned by
    (event_date, facility_id), so each staging file holds one facility.
    The staging files are then read one file per task, sorted by ts
    descending, and written over the old partitions with dynamic partition
    overwrite; each task writes one file, so each file keeps one facility.
    The row count is checked after, and the staging folder removed.
    """
    table = spark.read.parquet(table_dir)
    before = table.count()
    limit = table.agg(F.to_date(F.max("ts") - F.expr(f"INTERVAL {int(days)} DAYS"))).first()[0]
    old = table.where(F.col("event_date") < F.lit(limit))
    staging = table_dir.rstrip("/") + "_compaction_staging"
    old.write.mode("overwrite").partitionBy("event_date", "facility_id").parquet(staging)
    conf = spark.conf
    saved = {k: conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    conf.set("spark.sql.files.openCostInBytes", saved["spark.sql.files.maxPartitionBytes"])
    try:
        segments = spark.read.parquet(staging).select(*table.columns)
        _replace_partitions(segments.sortWithinPartitions("event_date", F.col("ts").desc()), table_dir, "event_date")
    finally:
        for key, value in saved.items():
            conf.set(key, value)
    _remove_owned(spark, staging)
    after = spark.read.parquet(table_dir).count()
    if after != before:
        raise RuntimeError(f"compaction changed the row count: {before} -> {after}")
    mixed = (spark.read.parquet(table_dir).where(F.col("event_date") < F.lit(limit))
             .groupBy(F.input_file_name()).agg(F.count_distinct(F.coalesce("facility_id", F.lit(""))).alias("n"))
             .where(F.col("n") > 1).count())
    return {"rows": after, "files_with_several_facilities": mixed}


def export_events(spark: SparkSession, events: DataFrame, doors: DataFrame, out_dir: str,
                  facility_id: str = "FAC-01", start: str | None = None, end: str | None = None) -> DataFrame:
    """Export a facility's events of a date range as Parquet and JSON, with a metadata side file."""
    check_columns(events, EXPORT_COLUMNS)
    rows = events.join(doors.where(F.col("facility_id") == facility_id).select("door_id"), "door_id", "left_semi")
    if start is not None:
        rows = rows.where(F.to_date("ts") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.to_date("ts") <= F.lit(end).cast("date"))
    rows = rows.select(*EXPORT_COLUMNS).cache()
    rows.write.mode("overwrite").parquet(os.path.join(out_dir, "parquet"))
    rows.write.mode("overwrite").json(os.path.join(out_dir, "json"))
    params = json.dumps({"facility_id": facility_id, "start": start, "end": end})
    (rows.agg(F.count("*").alias("row_count"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
     .withColumn("parameters", F.lit(params)).coalesce(1)
     .write.mode("overwrite").json(os.path.join(out_dir, "metadata")))
    rows.unpersist()
    return spark.read.parquet(os.path.join(out_dir, "parquet"))


def replicate_increment(spark: SparkSession, source: DataFrame, replica_dir: str, state_dir: str, run_id: int,
                        upto=None) -> dict:
    """Copy rows that arrived after the stored high-water mark into the replica (insert-or-ignore).

    Each run writes its rows to ``run_id=N`` of the replica and its mark to
    ``run_id=N`` of the state; repeating a stopped run overwrites exactly
    those, so the replica ends the same.  The mark is kept as microseconds since
    1970, which mean the same in every time zone.  ``upto`` bounds the arrivals a run
    takes (a run that starts before later rows land).
    """
    mark = None
    if _has_files(spark, state_dir):
        mark = spark.read.json(state_dir).where(F.col("run_id") < run_id).agg(F.max("high_water")).first()[0]
    rows = source
    if mark is not None:
        rows = rows.where(F.col("ingested_at") > F.timestamp_micros(F.lit(mark)))
    if upto is not None:
        rows = rows.where(F.col("ingested_at") <= F.lit(upto).cast("timestamp"))
    fresh = first_arrivals(rows)
    if _has_files(spark, replica_dir):
        present = spark.read.parquet(replica_dir).where(F.col("run_id") != run_id).select("event_id")
        fresh = fresh.join(present, "event_id", "left_anti")
    fresh = fresh.cache()
    fresh.write.mode("overwrite").parquet(f"{replica_dir}/run_id={run_id}")
    stats = fresh.agg(F.unix_micros(F.max("ingested_at")).alias("high_water"), F.unix_micros(F.max("ts")).alias("max_ts"),
                      F.count("*").alias("copied")).first()
    fresh.unpersist()
    high_water = stats.high_water if stats.high_water is not None else mark
    record = {"run_id": run_id, "high_water": high_water, "copied": stats.copied}
    spark.createDataFrame([record], "run_id int, high_water long, copied long").coalesce(1).write.mode("overwrite").json(f"{state_dir}/run={run_id}")
    lag = None if stats.max_ts is None else time.time() - stats.max_ts / 1e6
    return {**record, "lag_seconds": lag}


def _has_files(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def hour_baselines(events: DataFrame) -> DataFrame:
    """Long baseline rows (entity, metric, value) of hour of day per person."""
    people = events.where(F.col("person_id").isNotNull())
    stats = people.groupBy("person_id").agg(
        F.avg(F.hour("ts")).alias("mean_hour"), F.stddev_pop(F.hour("ts")).alias("std_hour"),
        F.count("*").cast("double").alias("event_count"), F.min("ts").alias("first_ts"))
    return stats.select(F.lit("person").alias("entity_type"), F.col("person_id").alias("entity_id"), "first_ts",
                        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                                            for m in ("mean_hour", "std_hour", "event_count")])).alias("m")).select(
        "entity_type", "entity_id", "m.metric", "m.value", "first_ts")


def upsert(existing: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``updates`` replace rows of ``existing`` with the same keys; others are kept."""
    return existing.join(updates.select(*keys), keys, "left_anti").unionByName(updates)


def baseline_upsert(events: DataFrame, table_dir: str, split: str = "2025-02-20") -> DataFrame:
    """Merge the baselines of the window before ``split``, then those of the window from it on, into the table in ``table_dir``."""
    cut = F.to_timestamp(F.lit(split))
    old_rows = events.where(F.col("ts") < cut)
    old = hour_baselines(old_rows).drop("first_ts").withColumn("window_start", old_rows.select(F.min("ts")).scalar())
    new = hour_baselines(events.where(F.col("ts") >= cut)).drop("first_ts").withColumn("window_start", cut)
    keys = ["entity_type", "entity_id", "metric"]
    upsert_dimension(events.sparkSession, old, table_dir, keys)
    return upsert_dimension(events.sparkSession, new, table_dir, keys)


def materialize_bucket_counts(spark: SparkSession, counts: DataFrame, table_dir: str, refresh_from=None) -> None:
    """Write bucket aggregates partitioned by (bucket_width, bucket_date); with ``refresh_from``
    only the days from that time's day on are replaced, each with all of its buckets."""
    counts = counts.withColumn("bucket_date", F.to_date("bucket_start"))
    if refresh_from is not None:
        counts = counts.where(F.col("bucket_date") >= F.to_date(F.lit(refresh_from).cast("timestamp")))
    _replace_partitions(counts, table_dir, "bucket_width", "bucket_date")


def upsert_dimension(spark: SparkSession, updates: DataFrame, dim_dir: str, keys: list[str]) -> DataFrame:
    """Upsert ``updates`` into the latest version of a dimension, writing the next version.

    Versions live in ``version=N`` folders; readers take the greatest.
    """
    latest = -1
    if _has_files(spark, dim_dir):
        versions = spark.read.parquet(dim_dir)
        latest = versions.agg(F.max("version")).first()[0]
        merged = upsert(versions.where(F.col("version") == latest).drop("version"), updates, keys)
    else:
        merged = updates
    merged.write.mode("overwrite").parquet(f"{dim_dir}/version={latest + 1}")
    return spark.read.parquet(f"{dim_dir}/version={latest + 1}")
