"""Person co-presence graph and typed access graph, with graph analytics.

Edges are DataFrames (person_a < person_b, weight); algorithms run as
rounds of joins and aggregations over them (see ``operators.iterate``),
so no graph is collected to the driver or into one task.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portcullis.operators.iterate import DELTA, iterate, materialize
from portcullis.operators.windows import band_join_buckets

# Door types where crowds pass together, so passing together says nothing.
CROWD_DOOR_TYPES = ("turnstile", "parking")


def copresence_edges(events: DataFrame, doors: DataFrame, seconds: int = 60) -> DataFrame:
    """Pairs of people passing the same door within ``seconds``: meetings, first and last seen.

    A band self-join planned as an equi-join on (door, time bucket); a
    (door, bucket) key holds at most what one door passes in three buckets.
    """
    eligible = doors.where(~F.col("door_type").isin(*CROWD_DOOR_TYPES)).select("door_id")
    passes = (events.where(F.col("person_id").isNotNull()).join(eligible, "door_id", "left_semi")
              .select("door_id", "person_id", "ts"))
    bucket, neighbours = band_join_buckets("ts", seconds)
    left = passes.select(F.col("door_id").alias("door"), F.col("person_id").alias("person_a"),
                         F.col("ts").alias("ts_a"), F.explode(neighbours).alias("bucket"))
    right = passes.select(F.col("door_id").alias("door"), F.col("person_id").alias("person_b"),
                          F.col("ts").alias("ts_b"), bucket.alias("bucket"))
    meetings = (left.join(right, ["door", "bucket"])
                .where((F.col("person_a") < F.col("person_b"))
                       & (F.abs(F.unix_micros("ts_a") - F.unix_micros("ts_b")) <= seconds * 1_000_000)))
    return meetings.groupBy("person_a", "person_b").agg(
        F.count("*").alias("weight"), F.min(F.least("ts_a", "ts_b")).alias("first_seen"),
        F.max(F.greatest("ts_a", "ts_b")).alias("last_seen"))


def strong_edges(edges: DataFrame, min_weight: int = 2) -> DataFrame:
    return edges.where(F.col("weight") >= min_weight).select("person_a", "person_b", "weight")


def pinned(df: DataFrame) -> DataFrame:
    """Write an input of an iterative job to the checkpoint folder, so rounds do not replay its lineage."""
    return materialize(df, "graph-input")


def directed(edges: DataFrame) -> DataFrame:
    """Both directions of each undirected edge: (src, dst, weight)."""
    return (edges.select(F.col("person_a").alias("src"), F.col("person_b").alias("dst"), "weight")
            .unionByName(edges.select(F.col("person_b").alias("src"), F.col("person_a").alias("dst"), "weight")))


def nodes(edges: DataFrame) -> DataFrame:
    return directed(edges).select(F.col("src").alias("person_id")).distinct()


def weighted_degree(edges: DataFrame) -> DataFrame:
    return directed(edges).groupBy(F.col("src").alias("person_id")).agg(
        F.count("*").alias("degree"), F.sum("weight").cast("long").alias("weighted_degree"))


def rare_pairs(edges: DataFrame, min_occurrences: int = 2) -> DataFrame:
    return edges.where(F.col("weight") < min_occurrences).select("person_a", "person_b", "weight")


def heavy_edges(edges: DataFrame) -> DataFrame:
    n = edges.select(F.count("*")).scalar()
    limit = edges.select(F.avg("weight") + F.stddev_samp("weight")).scalar()
    return edges.where((n >= 2) & (F.col("weight") > limit)).select("person_a", "person_b", "weight")


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6, max_rounds: int = 200) -> DataFrame:
    """Weighted PageRank; edges count in both directions with their weights.

    Stops when the L1 change of a round is below N x ``tolerance``.
    """
    arcs = directed(edges)
    out_weight = arcs.groupBy("src").agg(F.sum("weight").alias("out_w"))
    shares = arcs.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("share"))
    shares = pinned(shares)
    n = shares.select("src").distinct().count()
    if n == 0:
        return nodes(edges).withColumn("pagerank", F.lit(0.0))
    start = shares.select(F.col("src").alias("person_id")).distinct().withColumn("pagerank", F.lit(1.0 / n))

    def step(ranks: DataFrame) -> DataFrame:
        flow = (shares.join(ranks.withColumnRenamed("person_id", "src"), "src")
                .groupBy(F.col("dst").alias("person_id")).agg(F.sum(F.col("share") * F.col("pagerank")).alias("in_r")))
        new = (1 - damping) / n + damping * F.coalesce("in_r", F.lit(0.0))
        return ranks.join(flow, "person_id", "left").select(
            "person_id", new.alias("pagerank"), F.abs(new - F.col("pagerank")).alias(DELTA))

    return iterate(start, step, n * tolerance, max_rounds).settled()


def eigenvector_centrality(edges: DataFrame, tolerance: float = 1e-6, max_rounds: int = 100) -> DataFrame:
    """Power iteration x <- (A + I) x over weighted adjacency, unit Euclidean length.

    Stops when the L1 change is below N x ``tolerance``; fails beyond ``max_rounds``.
    """
    arcs = pinned(directed(edges))
    n = arcs.select("src").distinct().count()
    start = arcs.select(F.col("src").alias("person_id")).distinct().withColumn("centrality", F.lit(1.0))

    def step(x: DataFrame) -> DataFrame:
        flow = (arcs.join(x.withColumnRenamed("person_id", "src"), "src")
                .groupBy(F.col("dst").alias("person_id")).agg(F.sum(F.col("weight") * F.col("centrality")).alias("ax")))
        raw = x.join(flow, "person_id", "left").select(
            "person_id", "centrality", (F.col("centrality") + F.coalesce("ax", F.lit(0.0))).alias("v")).cache()
        norm = raw.agg(F.sqrt(F.sum(F.col("v") * F.col("v")))).first()[0]
        new = F.col("v") / F.lit(norm)
        return raw.select("person_id", new.alias("centrality"), F.abs(new - F.col("centrality")).alias(DELTA))

    outcome = iterate(start, step, n * tolerance, max_rounds)
    if not outcome.converged and n > 0:
        raise RuntimeError(f"eigenvector centrality did not converge in {max_rounds} rounds")
    return outcome.state


def connected_components(edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Component id = smallest person_id in the component, by min-label propagation."""
    arcs = pinned(directed(edges).select("src", "dst"))
    start = arcs.select(F.col("src").alias("person_id")).distinct().withColumn("component_id", F.col("person_id"))

    def step(labels: DataFrame) -> DataFrame:
        offered = (arcs.join(labels.withColumnRenamed("person_id", "src"), "src")
                   .groupBy(F.col("dst").alias("person_id")).agg(F.min("component_id").alias("offer")))
        new = F.least("component_id", F.coalesce("offer", "component_id"))
        return labels.join(offered, "person_id", "left").select(
            "person_id", new.alias("component_id"), (new != F.col("component_id")).cast("double").alias(DELTA))

    labels = iterate(start, step, 0.0, max_rounds).settled()
    sizes = labels.groupBy("component_id").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component_id").select("person_id", "component_id", "component_size")


def label_propagation(edges: DataFrame, max_rounds: int = 1000, seed: int = 3) -> DataFrame:
    """Communities by weighted label propagation (ties: the node's own label, then the smallest).

    Only a seeded half of the nodes may change in a round, which keeps
    neighbours from swapping labels back and forth.  Stops when every node has
    the label that weighs most among its neighbours.
    """
    arcs = pinned(directed(edges))
    start = arcs.select(F.col("src").alias("person_id")).distinct().withColumn("community_id", F.col("person_id"))
    rounds = count(1)

    def step(labels: DataFrame) -> DataFrame:
        votes = (arcs.join(labels.withColumnRenamed("person_id", "src"), "src")
                 .groupBy(F.col("dst").alias("person_id"), F.col("community_id").alias("new_id")).agg(F.sum("weight").alias("w")))
        best = Window.partitionBy("person_id").orderBy(
            F.col("w").desc(), (F.col("new_id") != F.col("community_id")).asc(), F.col("new_id").asc())
        chosen = votes.join(labels, "person_id").withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
        may_move = F.abs(F.xxhash64("person_id", F.lit(seed), F.lit(next(rounds)))) % 2 == 0
        return chosen.select(
            "person_id", F.when(may_move, F.col("new_id")).otherwise(F.col("community_id")).alias("community_id"),
            (F.col("new_id") != F.col("community_id")).cast("double").alias(DELTA))

    labels = iterate(start, step, 0.0, max_rounds).settled()
    sizes = labels.groupBy("community_id").agg(F.count("*").alias("community_size"))
    return labels.join(sizes, "community_id").select("person_id", "community_id", "community_size")


def most_connected(edges: DataFrame):
    """Scalar: the node with most edges (ties: smallest id)."""
    return (directed(edges).groupBy("src").count().orderBy(F.col("count").desc(), F.col("src").asc())
            .limit(1).select("src").scalar())


def shortest_paths(edges: DataFrame, source=None, max_rounds: int = 1000) -> DataFrame:
    """Least total weight from ``source`` to every reachable node (Bellman-Ford rounds)."""
    arcs = pinned(directed(edges))
    start = F.lit(source) if isinstance(source, str) else (source if source is not None else most_connected(edges))
    seed = (arcs.select(F.col("src").alias("person_id")).distinct().where(F.col("person_id") == start)
            .withColumn("distance", F.lit(0).cast("long")))

    def step(dist: DataFrame) -> DataFrame:
        relaxed = (arcs.join(dist.withColumnRenamed("person_id", "src"), "src")
                   .groupBy(F.col("dst").alias("person_id")).agg(F.min(F.col("distance") + F.col("weight")).alias("offer")))
        return dist.join(relaxed, "person_id", "full_outer").select(
            "person_id", F.least("distance", "offer").alias("distance"),
            (F.col("distance").isNull() | (F.col("offer") < F.col("distance"))).cast("double").alias(DELTA))

    return iterate(seed, step, 0.0, max_rounds).settled()


def k_hop_paths(edges: DataFrame, source=None, k: int = 2) -> DataFrame:
    """All simple paths of exactly k edges from ``source``."""
    arcs = directed(edges).select("src", "dst")
    start = F.lit(source) if isinstance(source, str) else (source if source is not None else most_connected(edges))
    paths = arcs.select("src").distinct().where(F.col("src") == start).select(
        F.array(F.col("src")).alias("path"), F.col("src").alias("end_node"))
    for _ in range(k):
        paths = (paths.join(arcs, paths["end_node"] == arcs["src"])
                 .where(~F.array_contains("path", F.col("dst")))
                 .select(F.concat("path", F.array("dst")).alias("path"), F.col("dst").alias("end_node")))
    return paths


def two_hop_pairs(edges: DataFrame) -> DataFrame:
    """(v, w, via u) for every walk v - u - w with v != w."""
    arcs = directed(edges).select("src", "dst")
    first = arcs.select(F.col("src").alias("v"), F.col("dst").alias("u"))
    second = arcs.select(F.col("src").alias("u"), F.col("dst").alias("w"))
    return first.join(second, "u").where(F.col("v") != F.col("w"))


def two_hop_neighbours(edges: DataFrame) -> DataFrame:
    reach = two_hop_pairs(edges).select("v", "w").distinct().groupBy(F.col("v").alias("person_id")).agg(
        F.count("*").alias("two_hop"))
    return nodes(edges).join(reach, "person_id", "left").select(
        "person_id", F.coalesce("two_hop", F.lit(0).cast("long")).alias("two_hop"))


def hidden_relationships(edges: DataFrame, min_common: int = 2) -> DataFrame:
    common = (two_hop_pairs(edges).where(F.col("v") < F.col("w"))
              .groupBy(F.col("v").alias("person_a"), F.col("w").alias("person_b")).agg(F.count("*").alias("common")))
    return (common.where(F.col("common") > min_common)
            .join(edges.select("person_a", "person_b"), ["person_a", "person_b"], "left_anti"))


def neighbour_sets(edges: DataFrame) -> DataFrame:
    return directed(edges).groupBy(F.col("src").alias("person_id")).agg(
        F.array_sort(F.collect_list("dst")).alias("neighbours"))


def coordinated_behavior(edges: DataFrame) -> DataFrame:
    return (neighbour_sets(edges).groupBy("neighbours")
            .agg(F.array_sort(F.collect_list("person_id")).alias("members"), F.count("*").alias("group_size"))
            .where(F.col("group_size") >= 2).select("neighbours", "members", "group_size"))


def oriented(edges: DataFrame) -> DataFrame:
    """Each edge once, from the lower-degree end (ties: smaller id): bounds wedges per node."""
    degree = directed(edges).groupBy(F.col("src").alias("person_id")).agg(F.count("*").alias("deg"))
    e = (edges.join(degree.select(F.col("person_id").alias("person_a"), F.col("deg").alias("da")), "person_a")
         .join(degree.select(F.col("person_id").alias("person_b"), F.col("deg").alias("db")), "person_b"))
    low_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("person_a") < F.col("person_b")))
    return e.select(F.when(low_first, F.col("person_a")).otherwise(F.col("person_b")).alias("x"),
                    F.when(low_first, F.col("person_b")).otherwise(F.col("person_a")).alias("y"),
                    F.when(low_first, F.col("db")).otherwise(F.col("da")).alias("dy"), "weight")


def triangles(edges: DataFrame, by_rank: bool = False) -> DataFrame:
    """Every triangle once: person_a < person_b < person_c and the smallest edge weight.

    With ``by_rank`` its people stand by their number of edges, fewest first (ties: smaller id).
    """
    o = oriented(edges)
    wedges = (o.alias("p").join(o.alias("q"), F.col("p.x") == F.col("q.x"))
              .where((F.col("p.dy") < F.col("q.dy")) | ((F.col("p.dy") == F.col("q.dy")) & (F.col("p.y") < F.col("q.y"))))
              .select(F.col("p.x").alias("x"), F.col("p.y").alias("y"), F.col("q.y").alias("z"),
                      F.least(F.col("p.weight"), F.col("q.weight")).alias("w")))
    closing = edges.select("person_a", "person_b", F.col("weight").alias("w3"))
    closed = wedges.join(closing, (F.least("y", "z") == F.col("person_a")) & (F.greatest("y", "z") == F.col("person_b")))
    members = F.array("x", "y", "z") if by_rank else F.array_sort(F.array("x", "y", "z"))
    return closed.select(members[0].alias("person_a"), members[1].alias("person_b"), members[2].alias("person_c"),
                         F.least("w", "w3").alias("min_weight"))


def community_degree_outliers(edges: DataFrame, sds: float = 2.0) -> DataFrame:
    comps = connected_components(edges)
    degree = directed(edges).groupBy(F.col("src").alias("person_id")).agg(F.count("*").alias("degree"))
    joined = comps.join(degree, "person_id")
    stats = joined.groupBy("component_id").agg(F.count("*").alias("n"), F.avg("degree").alias("mean_degree"),
                                               F.stddev_samp("degree").alias("sd"))
    return (joined.join(stats.where(F.col("n") >= 2), "component_id")
            .where(F.abs(F.col("degree") - F.col("mean_degree")) > sds * F.col("sd"))
            .select("person_id", F.col("component_id").alias("community_id"), "degree", "mean_degree"))


def initial_risk(graph_nodes: DataFrame, people_latest: DataFrame) -> DataFrame:
    """r0 per node: the person's risk_score when within 0..1, else 0."""
    risk = people_latest.select("person_id", F.when(F.col("risk_score").between(0, 1), F.col("risk_score"))
                                .alias("r"))
    return graph_nodes.join(risk, "person_id", "left").select("person_id", F.coalesce("r", F.lit(0.0)).alias("risk"))


def risk_propagation_max(edges: DataFrame, people_latest: DataFrame, decay: float = 0.5,
                         max_rounds: int = 1000) -> DataFrame:
    """score(v) = max over u of r0(u) * decay ** hops(u, v), by max-product relaxation rounds."""
    arcs = pinned(directed(edges).select("src", "dst"))

    def step(score: DataFrame) -> DataFrame:
        spread = (arcs.join(score.withColumnRenamed("person_id", "src"), "src")
                  .groupBy(F.col("dst").alias("person_id")).agg(F.max(F.col("risk") * decay).alias("offer")))
        new = F.greatest("risk", F.coalesce("offer", F.lit(0.0)))
        return score.join(spread, "person_id", "left").select(
            "person_id", new.alias("risk"), (new > F.col("risk")).cast("double").alias(DELTA))

    return iterate(initial_risk(nodes(edges), people_latest), step, 0.0, max_rounds).settled().where(F.col("risk") > 0)


def risk_propagation_additive(edges: DataFrame, people_latest: DataFrame, iterations: int = 1,
                              decay: float = 0.5) -> DataFrame:
    """new(v) = old(v) + sum over neighbours u of old(u) * (1 - trust(u, v)) * decay."""
    arcs = directed(edges).select("src", "dst", (1.0 / (1.0 + F.col("weight"))).alias("distrust")).cache()
    score = initial_risk(nodes(edges), people_latest)
    for _ in range(iterations):
        spread = (arcs.join(score.withColumnRenamed("person_id", "src"), "src")
                  .groupBy(F.col("dst").alias("person_id"))
                  .agg(F.sum(F.col("risk") * F.col("distrust") * decay).alias("inflow")))
        score = score.join(spread, "person_id", "left").select(
            "person_id", (F.col("risk") + F.coalesce("inflow", F.lit(0.0))).alias("risk"))
    return score.where(F.col("risk") != 0)


def betweenness_centrality(edges: DataFrame) -> DataFrame:
    """Normalised betweenness over unweighted shortest paths (Brandes, all sources at once).

    Forward: breadth-first levels from every source, counting shortest
    paths (sigma) per (source, node).  Backward: dependencies accumulated
    level by level from the deepest.  Work grows with sources x reachable
    nodes, spread over tasks by (source, node); every level is checkpointed.
    """
    arcs = pinned(directed(edges).select("src", "dst"))
    all_nodes = arcs.select(F.col("src").alias("v")).distinct().cache()
    n = all_nodes.count()
    levels = [materialize(all_nodes.select(F.col("v").alias("s"), "v", F.lit(1.0).alias("sigma")), "bfs-level")]
    visited = levels[0].select("s", "v")
    for depth in count(1):
        nxt = materialize(levels[-1].join(arcs.withColumnRenamed("src", "v"), "v")
                          .groupBy("s", F.col("dst").alias("v")).agg(F.sum("sigma").alias("sigma"))
                          .join(visited, ["s", "v"], "left_anti"), "bfs-level")
        if nxt.limit(1).count() == 0:
            break
        levels.append(nxt)
        visited = visited.unionByName(nxt.select("s", "v"))
        if depth % 4 == 0:
            visited = materialize(visited, "bfs-visited")
    parts = []
    current = levels[-1].withColumn("delta", F.lit(0.0))
    for depth in range(len(levels) - 1, 0, -1):
        contrib = (current.select("s", F.col("v").alias("w"), F.col("sigma").alias("sigma_w"), "delta")
                   .join(arcs.select(F.col("src").alias("w"), F.col("dst").alias("v")), "w")
                   .join(levels[depth - 1].select("s", "v", F.col("sigma").alias("sigma_v")), ["s", "v"])
                   .groupBy("s", "v").agg(F.sum(F.col("sigma_v") / F.col("sigma_w") * (1 + F.col("delta")))
                                          .alias("delta")))
        parts.append(current.select("s", "v", "delta"))
        current = materialize(levels[depth - 1].join(contrib, ["s", "v"], "left").select(
            "s", "v", "sigma", F.coalesce("delta", F.lit(0.0)).alias("delta")), "dependency-level")
    scale = 1.0 / ((n - 1) * (n - 2)) if n >= 3 else 0.0
    if parts:
        totals = parts[0]
        for part in parts[1:]:
            totals = totals.unionByName(part)
        sums = totals.where(F.col("s") != F.col("v")).groupBy("v").agg(F.sum("delta").alias("b"))
    else:
        sums = all_nodes.select("v", F.lit(0.0).alias("b"))
    return all_nodes.join(sums, "v", "left").select(
        F.col("v").alias("person_id"), (F.coalesce("b", F.lit(0.0)) * scale).alias("betweenness"))


def access_graph_edges(events: DataFrame, doors: DataFrame) -> DataFrame:
    """Typed edges person-ACCESSED-door, badge-BELONGS_TO-person, door-LOCATED_AT-facility; last time wins."""
    located = (events.where(F.col("person_id").isNotNull() & F.col("badge_id").isNotNull())
               .join(doors.select("door_id", "facility_id"), "door_id"))
    typed = located.select("ts", F.explode(F.array(
        F.struct(F.col("person_id").alias("src"), F.col("door_id").alias("dst"), F.lit("ACCESSED").alias("relation"),
                 F.lit("person").alias("src_type"), F.lit("access_point").alias("dst_type")),
        F.struct(F.col("badge_id").alias("src"), F.col("person_id").alias("dst"), F.lit("BELONGS_TO").alias("relation"),
                 F.lit("device").alias("src_type"), F.lit("person").alias("dst_type")),
        F.struct(F.col("door_id").alias("src"), F.col("facility_id").alias("dst"), F.lit("LOCATED_AT").alias("relation"),
                 F.lit("access_point").alias("src_type"), F.lit("location").alias("dst_type")))).alias("e"))
    return merge_typed_edges(typed.select("e.*", "ts"))


def merge_typed_edges(typed: DataFrame) -> DataFrame:
    """One row per (src, dst, relation) with the greatest ts as last_ts."""
    return (typed.groupBy("src", "dst", "relation")
            .agg(F.first("src_type").alias("src_type"), F.first("dst_type").alias("dst_type"),
                 F.max("ts").alias("last_ts"))
            .withColumn("weight", F.lit(1.0)))


def temporal_edge_anomalies(events: DataFrame, sds: float = 2.0) -> DataFrame:
    daily = (events.where(F.col("person_id").isNotNull() & F.col("door_id").isNotNull())
             .groupBy(F.to_date("ts").alias("event_date")).agg(F.count("*").alias("edges")))
    mean = daily.select(F.avg("edges")).scalar()
    sd = daily.select(F.stddev_samp("edges")).scalar()
    return daily.where(F.abs(F.col("edges") - mean) > sds * sd)


def snapshot_change_anomalies(events: DataFrame, threshold: float = 0.5) -> DataFrame:
    daily = (events.where(F.col("person_id").isNotNull() & F.col("door_id").isNotNull())
             .groupBy(F.to_date("ts").alias("event_date"))
             .agg(F.count_distinct("person_id", "door_id").alias("edge_count")))
    # One row per day with events: a single ordered window is small.
    prev = daily.withColumn("previous_count", F.lag("edge_count").over(Window.orderBy("event_date")))
    change = (F.col("edge_count") - F.col("previous_count")) / F.col("previous_count")
    return (prev.where(F.col("previous_count").isNotNull()).withColumn("change", change)
            .where(F.abs(F.col("change")) > threshold))


def person_activity(events: DataFrame) -> DataFrame:
    """Node features [events, denials] per person over all events."""
    return (events.where(F.col("person_id").isNotNull()).groupBy("person_id")
            .agg(F.count("*").cast("double").alias("f_events"),
                 F.sum((F.col("access_result") == "Denied").cast("double")).alias("f_denials")))


def gcn_propagation(edges: DataFrame, events: DataFrame) -> DataFrame:
    """h'(v) = sum over u in N(v) + v of h(u) / sqrt(d(u) d(v)), degrees counting the self-loop."""
    arcs = directed(edges).select("src", "dst")
    node = nodes(edges)
    loops = node.select(F.col("person_id").alias("src"), F.col("person_id").alias("dst"))
    with_loops = arcs.unionByName(loops)
    degree = with_loops.groupBy(F.col("src").alias("person_id")).agg(F.count("*").cast("double").alias("d"))
    h = node.join(person_activity(events), "person_id", "left").join(degree, "person_id").select(
        "person_id", F.coalesce("f_events", F.lit(0.0)).alias("f_events"),
        F.coalesce("f_denials", F.lit(0.0)).alias("f_denials"), "d")
    src = h.select(F.col("person_id").alias("src"), F.col("f_events").alias("e"), F.col("f_denials").alias("n"),
                   F.col("d").alias("du"))
    dst = h.select(F.col("person_id").alias("dst"), F.col("d").alias("dv"))
    norm = F.sqrt(F.col("du") * F.col("dv"))
    out = (with_loops.join(src, "src").join(dst, "dst").groupBy(F.col("dst").alias("person_id"))
           .agg(F.sum(F.col("e") / norm).alias("a"), F.sum(F.col("n") / norm).alias("b")))
    return out.select("person_id", F.array("a", "b").alias("embedding"))


def neighbour_mean_features(edges: DataFrame, events: DataFrame) -> DataFrame:
    node = nodes(edges)
    h = node.join(person_activity(events), "person_id", "left").select(
        "person_id", F.coalesce("f_events", F.lit(0.0)).alias("f_events"),
        F.coalesce("f_denials", F.lit(0.0)).alias("f_denials"))
    means = (directed(edges).select("src", "dst").join(h.withColumnRenamed("person_id", "dst"), "dst")
             .groupBy(F.col("src").alias("person_id"))
             .agg(F.avg("f_events").alias("m_events"), F.avg("f_denials").alias("m_denials")))
    return h.join(means, "person_id").select(
        "person_id", F.array("f_events", "f_denials", "m_events", "m_denials").alias("embedding"))
