"""Shuffle a table uniformly into shards whose row counts differ by one at most.

How many rows each input partition sends to each shard follows the multivariate
hypergeometric law, exactly as if all rows had been shuffled as one deck.  Each
partition deals its rows to the shards in random order, the rows are exchanged,
and each shard is put in random order again.

The matrix of counts is never built as a whole.  A partition derives its own row
of it from the seed by halving the range of partitions: each halving draws how
many of each shard's rows lie on the left side.  Large shards are dealt as
several stretches of slots, so no task holds a whole shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MOST_ROWS = 10 ** 9  # what numpy's hypergeometric law can count


def stretch_sizes(rows: int, shards: int, stretch_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shard, the first slot and the size of each stretch of slots."""
    found = []
    for shard in range(shards):
        size = rows // shards + (shard < rows % shards)
        parts = max(1, math.ceil(size / stretch_rows))
        cuts = [size * k // parts for k in range(parts + 1)]
        found += [(shard, a, b - a) for a, b in zip(cuts, cuts[1:])]
    return tuple(np.array(column, np.int64) for column in zip(*found))


def dealt_counts(partition: int, offsets: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """How many rows a partition sends to each stretch: its row of the matrix.

    ``offsets`` are the rows before each partition, and the total at the end.
    """
    low, high, left_over = 0, len(offsets) - 1, sizes
    while high - low > 1:
        middle = (low + high) // 2
        draw = np.random.default_rng([seed, low, high])
        left = draw.multivariate_hypergeometric(left_over, int(offsets[middle] - offsets[low]), method="marginals")
        if partition < middle:
            high, left_over = middle, left
        else:
            low, left_over = middle, left_over - left
    return left_over


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 11, stretch_rows: int = 1 << 20) -> DataFrame:
    """Give every row a ``shard`` and a ``slot``, its place from 0 within the shard.

    ``docs`` must be read from files and not shuffled since, so that a
    partition that is computed again has its rows in the same order.  The rows
    are counted first; a partition that later differs from its count raises an error.

    Rows are dealt by their position alone: nulls, repeated rows and equal keys
    make no difference.  An empty table gives empty shards.  Columns named
    ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot", "_stretch", "_order")
    counted = docs.select(F.spark_partition_id().alias("partition")).groupBy("partition").count().collect()
    partitions = max((r.partition for r in counted), default=-1) + 1
    offsets = np.zeros(partitions + 1, np.int64)
    for row in counted:
        offsets[row.partition + 1] = row["count"]
    offsets = np.cumsum(offsets)
    total = int(offsets[-1])
    if total >= MOST_ROWS:
        raise ValueError(f"deal tables of {MOST_ROWS} rows or more in several parts")
    of_shard, first_slot, sizes = stretch_sizes(total, shards, stretch_rows)
    known = spark.sparkContext.broadcast((offsets, sizes))
    schema = docs.select("*", F.lit(0).alias("_stretch"), F.lit(0).cast("long").alias("_order")).schema

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets, sizes = known.value
        partition, at, targets, draw = TaskContext.get().partitionId(), 0, np.zeros(0, np.int32), np.random.default_rng([seed, -1 % 2 ** 32])
        for batch in batches:
            if not at and len(batch):
                if partition >= len(offsets) - 1:
                    raise RuntimeError("the input has other partitions than when it was counted")
                draw = np.random.default_rng([seed, partition])
                targets = draw.permutation(np.repeat(np.arange(len(sizes), dtype=np.int32), dealt_counts(partition, offsets, sizes, seed)))
            if at + len(batch) > len(targets):
                raise RuntimeError("a partition has more rows than when it was counted")
            added = [pa.array(targets[at:at + len(batch)]), pa.array(draw.integers(0, 1 << 62, len(batch)))]
            at += len(batch)
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "_stretch", "_order"])
        if at != len(targets):
            raise RuntimeError("a partition has fewer rows than when it was counted")

    dealt = docs.mapInArrow(deal, schema)
    order = Window.partitionBy("_stretch").orderBy("_order")
    stretches = F.array(*(F.struct(F.lit(int(s)).alias("shard"), F.lit(int(f)).cast("long").alias("first")) for s, f in zip(of_shard, first_slot)))
    return (dealt.withColumn("_slot", F.row_number().over(order) - 1).withColumn("_stretch", F.get(stretches, F.col("_stretch")))
            .select(*docs.columns, F.col("_stretch.shard").alias("shard"), (F.col("_stretch.first") + F.col("_slot")).cast("long").alias("slot")))
