"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portcullis.operators.iterate import materialize, release


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node``, ``root``.

    ``links`` has the columns ``a`` and ``b``.  Rounds of two steps rewrite the
    links until they form stars: each node first sends its larger neighbours,
    then its smaller ones, to the smallest node it knows.  The number of
    rounds grows with the logarithm of the longest path, no node's links are
    gathered in one place, and each round is written to the shared checkpoint
    folder.  The loop ends when nothing changes.
    """
    edges = materialize(_down(links), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = _down(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        roots = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(roots, "a").select("a", "b", "least")
        step = _down(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                     .unionByName(small.select("a", F.col("least").alias("b"))))
        new = materialize(step, "links")
        settled = new.unionByName(edges).groupBy("a", "b").count().where("count = 1").isEmpty()
        release(edges)
        edges = new
        if settled:
            break
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct())


def _down(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node, without loops."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
