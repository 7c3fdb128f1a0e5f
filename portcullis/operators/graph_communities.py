"""Clique enumeration and modularity communities of the co-presence graph."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portcullis.operators.graph import connected_components, directed, nodes, oriented, pinned, triangles
from portcullis.operators.iterate import DELTA, iterate


def _bron_kerbosch(r: list[str], p: set[str], x: set[str], adj: dict[str, set[str]], out: list[list[str]]) -> None:
    """Maximal cliques extending ``r`` with candidates ``p`` and excluded ``x`` (pivot on the largest cover)."""
    stack = [(r, p, x)]
    while stack:
        r, p, x = stack.pop()
        if not p and not x:
            out.append(sorted(r))
            continue
        pivot = max(p | x, key=lambda u: len(adj.get(u, set()) & p))
        for v in list(p - adj.get(pivot, set())):
            nbrs = adj.get(v, set())
            stack.append((r + [v], p & nbrs, x & nbrs))
            p = p - {v}
            x = x | {v}


def maximal_cliques(edges: DataFrame, min_size: int = 3) -> DataFrame:
    """All maximal cliques with at least ``min_size`` members.

    Each clique is reported by its lowest-ranked member v (rank by number of
    edges, then id): v's later neighbours are searched, excluding earlier ones,
    over the edges that close triangles with v.  A task goes through its nodes
    one after the other and holds one neighbourhood, never the whole graph.
    """
    lowest, middle, highest = (F.col(f"person_{c}") for c in "abc")

    def closing(v: Column, later: Column, other: Column, earlier: bool) -> Column:
        return F.struct(v.alias("v"), later.alias("later"), other.alias("other"), F.lit(earlier).alias("earlier"))

    rows = triangles(edges, by_rank=True).select(F.explode(F.array(
        closing(lowest, middle, highest, False), closing(middle, highest, lowest, True))).alias("edge")).select("edge.*")
    if min_size < 3:  # an edge outside all triangles is a clique as well
        rows = rows.unionByName(oriented(edges).select(
            F.col("x").alias("v"), F.col("y").alias("later"), F.lit(None).cast("string").alias("other"), F.lit(False).alias("earlier")))

    def cliques(batches: Iterator[pd.DataFrame]) -> Iterator[list[str]]:
        ordered = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        for v, closed in groupby(ordered, key=itemgetter(0)):
            candidates: set[str] = set()
            excluded: set[str] = set()
            adj: dict[str, set[str]] = {}
            for _, later, other, earlier in closed:
                candidates.add(later)
                if other is not None:
                    (excluded if earlier else candidates).add(other)
                    adj.setdefault(later, set()).add(other)
                    adj.setdefault(other, set()).add(later)
            found: list[list[str]] = []
            _bron_kerbosch([v], candidates, excluded, adj, found)
            yield from (c for c in found if len(c) >= min_size)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = cliques(batches)
        while some := list(islice(found, 10_000)):
            yield pd.DataFrame({"members": some, "clique_size": [len(c) for c in some]})

    return rows.repartition("v").sortWithinPartitions("v").mapInPandas(search, "members array<string>, clique_size int")


def louvain_communities(edges: DataFrame, max_rounds: int = 1000, seed: int = 3) -> DataFrame:
    """Communities by modularity optimisation: parallel local moving, one level.

    Each round every node computes the modularity gain of joining each
    neighbouring community and moves to the best positive one; only a
    seeded half of the nodes may move in a round, which keeps neighbours
    from swapping back and forth.  Stops when no node moves.
    """
    arcs = pinned(directed(edges))
    strength = arcs.groupBy(F.col("src").alias("person_id")).agg(F.sum("weight").cast("double").alias("k"))
    two_m = arcs.agg(F.sum("weight")).first()[0] or 0
    if not two_m:
        return nodes(edges).select("person_id", F.col("person_id").alias("community_id"),
                                   F.lit(1).cast("long").alias("community_size"))
    start = strength.withColumn("community_id", F.col("person_id")).withColumn("round", F.lit(0))

    def step(state: DataFrame) -> DataFrame:
        r = state.agg(F.max("round")).first()[0] + 1
        totals = state.groupBy("community_id").agg(F.sum("k").alias("tot"))
        links = (arcs.join(state.select(F.col("person_id").alias("dst"), F.col("community_id").alias("c")), "dst")
                 .groupBy(F.col("src").alias("person_id"), "c").agg(F.sum("weight").alias("k_in")))
        own = state.select("person_id", "k", "community_id")
        # Links are gathered by person for the choice below in any case, so the state is not sent to every task again.
        cand = (links.join(totals.withColumnRenamed("community_id", "c"), "c").join(own.hint("merge"), "person_id")
                .withColumn("tot_wo", F.when(F.col("c") == F.col("community_id"), F.col("tot") - F.col("k"))
                            .otherwise(F.col("tot")))
                .withColumn("gain", F.col("k_in") / two_m - F.col("tot_wo") * F.col("k") / (two_m * two_m)))
        of_person = Window.partitionBy("person_id")
        best = (cand.withColumn("stay_gain", F.max(F.when(F.col("c") == F.col("community_id"), F.col("gain"))).over(of_person))
                .withColumn("_r", F.row_number().over(of_person.orderBy(F.col("gain").desc(), F.col("c").asc())))
                .where(F.col("_r") == 1))
        may_move = (F.abs(F.xxhash64("person_id", F.lit(seed), F.lit(r))) % 2) == 0
        better = (F.col("c") != F.col("community_id")) & (F.col("gain") > F.coalesce("stay_gain", F.lit(0.0)) + 1e-12)
        # Every person has a neighbour, so the best choices hold the whole state.
        return (best.withColumn("better", better)
                .select("person_id", "k", F.when(may_move & F.col("better"), F.col("c")).otherwise(F.col("community_id"))
                        .alias("community_id"), F.lit(r).alias("round"), F.col("better").cast("double").alias(DELTA)))

    # Stops once no node would gain by moving (not merely when the allowed half did not move).  A round
    # reads the state several times, so the state is checkpointed every round to keep plans flat.
    result = iterate(start, step, 0.0, max_rounds, checkpoint_every=1).settled()
    sizes = result.groupBy("community_id").agg(F.count("*").alias("community_size"))
    return result.join(sizes, "community_id").select("person_id", "community_id", "community_size")


def modularity(edges: DataFrame, communities: DataFrame) -> float:
    """Newman modularity of a partition of the weighted graph."""
    arcs = directed(edges)
    two_m = arcs.agg(F.sum("weight")).first()[0]
    strength = arcs.groupBy(F.col("src").alias("person_id")).agg(F.sum("weight").alias("k"))
    labelled = communities.select("person_id", "community_id")
    inside = (arcs.join(labelled.withColumnRenamed("person_id", "src").withColumnRenamed("community_id", "cs"), "src")
              .join(labelled.withColumnRenamed("person_id", "dst").withColumnRenamed("community_id", "cd"), "dst")
              .where(F.col("cs") == F.col("cd")).agg(F.sum("weight")).first()[0] or 0)
    tot = strength.join(labelled, "person_id").groupBy("community_id").agg(F.sum("k").alias("t"))
    spread = tot.agg(F.sum(F.col("t") * F.col("t"))).first()[0] or 0
    return inside / two_m - spread / (two_m * two_m)


def components_as_communities(edges: DataFrame) -> DataFrame:
    return connected_components(edges).select("person_id", F.col("component_id").alias("community_id"))
