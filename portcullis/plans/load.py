"""Loading helpers shared by the named jobs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from portcullis.operators.canonical import canonical_events
from portcullis.sources.tables import read_table


def ensure_utc(spark: SparkSession) -> None:
    """Jobs define days and hours in UTC; make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical events of the landed access log in ``base_dir``."""
    ensure_utc(spark)
    return canonical_events(read_table(spark, base_dir, "access_log"))


def events_from_table(spark: SparkSession, table_dir: str, start=None, end=None) -> DataFrame:
    """Canonical events from a table written by file ingest (partitioned by event_date).

    Date bounds become partition filters, so only the needed days are read.
    """
    from pyspark.sql import functions as F
    ensure_utc(spark)
    rows = spark.read.parquet(table_dir)
    if start is not None:
        rows = rows.where(F.col("event_date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("event_date") <= F.lit(end).cast("date"))
    return rows


def shared_events(spark: SparkSession, base_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """Canonical events projected to ``columns`` and persisted (memory, then disk).

    For jobs that read events in several branches with different column
    needs: the de-duplicating shuffle then runs once instead of per branch.
    Lost partitions are recomputed from lineage.
    """
    return events(spark, base_dir).select(*columns).persist(StorageLevel.MEMORY_AND_DISK)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base_dir, name)


def with_events_sql(body: str) -> str:
    """Prefix DuckDB SQL with the canonical events as a CTE named ``events``."""
    from portcullis.operators.canonical import CANONICAL_EVENTS_SQL
    body = body.lstrip()
    if body[:4].upper() == "WITH":
        return f"WITH events AS ({CANONICAL_EVENTS_SQL}),\n{body[4:]}"
    return f"WITH events AS ({CANONICAL_EVENTS_SQL})\n{body}"
