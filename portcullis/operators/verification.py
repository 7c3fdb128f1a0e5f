"""Compare a copy of a table with its source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _row_hash(columns: list[str], seed: int) -> Column:
    """A hash that tells a null from its neighbour's value."""
    return F.xxhash64(F.lit(seed), *columns, *[F.col(c).isNull() for c in columns])


def day_digests(table: DataFrame, day: Column, columns: list[str]) -> DataFrame:
    """Row count and two sums of row hashes per day; they do not depend on the order of rows."""
    return table.groupBy(day.alias("day")).agg(F.count("*").alias("rows"), *[F.sum(_row_hash(columns, seed).cast("decimal(38,0)")).alias(f"sum_{seed}") for seed in (1, 2)])


def verify_replica(source: DataFrame, replica: DataFrame, key: str = "event_id", arrived: str = "ingested_at") -> DataFrame:
    """Missing and differing rows of a replica per arrival day of the source.

    Both tables hold one row per ``key``.  Days whose digests agree are equal and need no more work; only rows of
    the other days are joined.  A row that moved to another day makes both days differ, so it is found too.
    Rows are compared by two 64-bit hashes over all columns, so the join moves keys and hashes instead of whole rows.
    Two nulls are equal.
    """
    day, columns = F.to_date(arrived), source.columns
    ours, theirs = day_digests(source, day, columns), day_digests(replica, day, columns)
    same = F.lit(True)
    for name in ("rows", "sum_1", "sum_2"):
        same = same & F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}"))
    days = ours.alias("a").join(theirs.alias("b"), F.col("a.day") == F.col("b.day"), "full").select(
        F.coalesce("a.day", "b.day").alias("arrival_date"), F.col("a.rows").alias("source_rows"),
        F.coalesce("b.rows", F.lit(0)).alias("replica_rows"), same.alias("same"))
    open_days = days.where("not same").select(F.col("arrival_date").alias("_day"))

    def of_open_days(table: DataFrame, side: str) -> DataFrame:
        return table.join(open_days, day == F.col("_day"), "left_semi").select(
            F.col(key).alias(f"{side}_key"), day.alias(f"{side}_day"), F.struct(_row_hash(columns, 1), _row_hash(columns, 2)).alias(side))

    pairs = of_open_days(source, "ours").join(of_open_days(replica, "theirs"), F.col("ours_key") == F.col("theirs_key"), "left")
    found = F.col("theirs_key").isNotNull()
    counts = pairs.groupBy(F.col("ours_day").alias("arrival_date")).agg(
        F.count_if(~found).alias("missing"), F.count_if(found & (F.col("ours") != F.col("theirs"))).alias("differing"))
    zero = F.lit(0).cast("long")
    return (days.where("source_rows is not null").join(counts, "arrival_date", "left")
            .select("arrival_date", "source_rows", "replica_rows", F.coalesce("missing", zero).alias("missing"), F.coalesce("differing", zero).alias("differing"))
            .withColumn("is_verified", (F.col("missing") == 0) & (F.col("differing") == 0)))
