"""Trailing time frames per key that stay bounded under hot keys.

A range window partitioned only by a key puts every row of a hot key (the
lobby door, a busy badge) in one task.  Here each row is placed in the time
bucket of its own timestamp (bucket width = frame length) and copied once
into the next bucket as context.  A frame [ts - L, ts] then always lies in
the row's own bucket plus the copies from the previous one, so partitioning
by (key, bucket) is exact while each task holds at most two frame lengths
of one key -- physically bounded (a reader cannot badge faster than people
walk), whatever the total data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

TARGET = "_frame_target"
BUCKET = "_frame_bucket"
MICROS = "_frame_micros"


def trailing_frames(df: DataFrame, keys: list[str], seconds: int, ts: str = "ts") -> tuple[DataFrame, WindowSpec]:
    """Rows plus context copies, and the window for frames [ts - seconds, ts].

    Compute aggregates over the returned window, then keep rows where
    ``frame_targets()`` holds.
    """
    width = int(seconds) * 1_000_000
    with_time = df.withColumn(MICROS, F.unix_micros(F.col(ts)))
    own = with_time.withColumn(BUCKET, F.floor(F.col(MICROS) / width)).withColumn(TARGET, F.lit(True))
    context = own.withColumn(BUCKET, F.col(BUCKET) + 1).withColumn(TARGET, F.lit(False))
    frame = (Window.partitionBy(*keys, BUCKET).orderBy(MICROS).rangeBetween(-width, 0))
    return own.unionByName(context), frame


def frame_targets() -> Column:
    return F.col(TARGET)


def with_trailing_sums(df: DataFrame, keys: list[str], sums: dict[str, tuple[int, Column]], ts: str = "ts") -> DataFrame:
    """Rows with, for each name in ``sums``, the sum of a value over the frame [ts - seconds, ts] of their key.

    ``sums`` gives the seconds and the value, a whole number or a decimal.  The sum of a frame is what has come up to the
    row less what had come before the frame began.  Both run on from row to row, so the work does not grow with the rows
    in a frame.  Rows are placed in buckets and copied into the next one as in ``trailing_frames``.
    """
    width = max(seconds for seconds, _ in sums.values()) * 1_000_000
    kept = [c for c in df.columns if c not in keys]
    values = {f"_value_{name}": value for name, (_, value) in sums.items()}
    own = df.withColumns({**values, MICROS: F.unix_micros(F.col(ts))}).withColumn(BUCKET, F.floor(F.col(MICROS) / width))
    rows = own.withColumn("_ahead", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(TARGET, F.col("_ahead") == 0).select(
        *keys, MICROS, (F.col(BUCKET) + F.col("_ahead")).alias(BUCKET), TARGET,
        *[F.when(F.col(TARGET), F.col(c)).alias(c) for c in kept], *values)
    in_bucket = Window.partitionBy(*keys, BUCKET).orderBy(MICROS)

    def frame_sum(name: str, seconds: int) -> Column:
        value = F.sum(f"_value_{name}")
        before = in_bucket.rangeBetween(Window.unboundedPreceding, -seconds * 1_000_000 - 1)
        return value.over(in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)) - F.coalesce(value.over(before), F.lit(0))

    summed = rows.select("*", *[frame_sum(name, seconds).alias(name) for name, (seconds, _) in sums.items()]).where(TARGET)
    return summed.select(*df.columns, *sums)


def drop_frame_columns(df: DataFrame) -> DataFrame:
    return df.drop(TARGET, BUCKET, MICROS)


def band_join_buckets(ts: str, seconds: int) -> tuple[Column, Column]:
    """Bucket of a timestamp and the three buckets a +-seconds band can reach.

    Joining one side exploded over ``neighbours`` to the other side's
    ``bucket`` turns a band join into an equi-join plus a filter.
    """
    width = int(seconds) * 1_000_000
    bucket = F.floor(F.unix_micros(F.col(ts)) / width)
    neighbours = F.array(bucket - 1, bucket, bucket + 1)
    return bucket, neighbours
