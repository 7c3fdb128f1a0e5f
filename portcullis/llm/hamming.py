"""Exact nearest neighbours of binary codes by multi-index hashing.

Codes are cut into m segments, and each segment is an index of its own.  A
search looks up all segment values that differ from the query's in r bits, and
r grows by one per round.  A code not met by then differs by more than r bits in
each segment, so by m * (r + 1) bits or more in all.  A query is finished when
its k-th nearest verified neighbour is nearer than that.  Until then that
neighbour's distance is a bound: lookups return nothing beyond it.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from portcullis.operators.iterate import materialize

BITS = 64


def sign_code(vector: Column) -> Column:
    """The signs of a vector's first 64 values as the bits of a long; null and NaN count as 0."""
    return F.aggregate(F.transform(F.slice(vector, 1, BITS), lambda x, i: F.when((x > 0) & ~F.isnan(x), F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))),
                       F.lit(0).cast("long"), lambda code, bit: code.bitwiseOR(bit))


def _segment(code: Column, s: int, width: int) -> Column:
    return F.shiftrightunsigned(code, s * width).bitwiseAND((1 << width) - 1)


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", code: str = "code", segments: int = 4) -> DataFrame:
    """The ``k`` rows nearest to each query by Hamming distance.

    Returns ``query_id``, ``rank`` (from 1), ``neighbour_id`` and ``distance``.
    A query that is itself among the rows is its own neighbour.  Ties go to the
    smaller id; null ids come last.  Rows and queries with a null code are left
    out; repeated rows each take a rank, repeated queries are answered once.
    With fewer than ``k`` rows, all are returned.

    Equal codes are indexed once, with their ``k`` smallest ids, more than
    which no answer can use; so a very common vector costs no more than a rare one.
    """
    at = Window.partitionBy("code").orderBy(F.col("id").asc_nulls_last())
    named = rows.select(F.col(code).alias("code"), F.col(key).alias("id")).where("code is not null")
    ids = materialize(named.withColumn("n", F.row_number().over(at)).where(F.col("n") <= k).select("code", "id", "n"), "ids")
    codes = materialize(ids.groupBy("code").agg(F.count("*").alias("ids")), "codes")
    wanted = materialize(queries.select(F.col(key).alias("query_id"), F.col(code).alias("query")).where("query is not null").distinct(), "queries")
    needed = min(k, ids.count())
    # One row per query without a code holds its state, also while it has met nothing.
    state = (wanted.select("query").distinct()
             .select("query", F.lit(None).cast("long").alias("code"), F.lit(0).cast("long").alias("ids"), F.lit(-1).alias("distance"),
                     F.lit(BITS).alias("bound"), F.lit(False).alias("done")))
    answers = None
    for radius in range(BITS // segments + 1):
        met = _look_up(state.where("code is null and not done").select("query", "bound"), codes, radius, segments)
        by_query = Window.partitionBy("query")
        state = materialize(
            state.where("not done").select("query", "code", "ids", "distance").unionByName(met)
            .withColumn("upto", F.sum("ids").over(by_query.orderBy("distance").rangeBetween(Window.unboundedPreceding, 0)))
            .withColumn("bound", F.coalesce(F.min(F.when(F.col("upto") >= needed, F.col("distance"))).over(by_query), F.lit(BITS)))
            .where("distance <= bound").withColumn("done", F.col("bound") < segments * (radius + 1)).drop("upto"), "nearest")
        finished = state.where("done and code is not null").select("query", "code", "distance")
        answers = finished if answers is None else answers.unionByName(finished)
        if state.where("not done").isEmpty():
            break
    found = answers.join(ids, "code").join(wanted, "query")
    rank = Window.partitionBy("query_id", "query").orderBy("distance", F.col("id").asc_nulls_last(), "n")
    return (found.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias("neighbour_id"), "distance"))


def _flips(width: int, radius: int) -> Column:
    """All ``width``-bit values with ``radius`` bits set, as one constant array."""
    return F.split(F.lit(",".join(str(sum(1 << bit for bit in bits)) for bits in combinations(range(width), radius))), ",").cast("array<int>")


def _look_up(open_: DataFrame, codes: DataFrame, radius: int, segments: int) -> DataFrame:
    """Codes that differ from a query in ``radius`` bits of a segment, were in no lookup before, and are within its bound.

    What a segment's lookup is the first to meet differs by ``radius`` bits or
    more there and in later segments, and by one more in each earlier one.
    Where that exceeds the bound, the query skips the segment.
    """
    width = BITS // segments

    def by_segment(code: str) -> Column:
        return F.explode(F.array(*(F.struct(F.lit(s).alias("segment"), _segment(F.col(code), s, width).cast("int").alias("value")) for s in range(segments))))

    index = codes.select("code", "ids", by_segment("code").alias("at")).select("code", "ids", "at.*")
    probes = (open_.select("query", "bound", by_segment("query").alias("at")).where(F.col("bound") >= segments * radius + F.col("at.segment"))
              .select("query", "bound", "at.segment", F.explode(F.transform(_flips(width, radius), lambda f: F.col("at.value").bitwiseXOR(f))).alias("value")))
    differing = F.col("query").bitwiseXOR(F.col("code"))
    is_new = reduce(Column.__and__, (F.bit_count(_segment(differing, s, width)) >= radius + (F.lit(s) < index["segment"]).cast("int") for s in range(segments)))
    matches = (probes["segment"] == index["segment"]) & (probes["value"] == index["value"]) & (F.bit_count(differing) <= F.col("bound")) & is_new
    # Probes outnumber their queries by far, so their size must not be judged by that of the queries.
    return probes.hint("merge").join(index, matches).select("query", "code", "ids", F.bit_count(differing).alias("distance"))
