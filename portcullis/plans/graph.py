"""Graph jobs over the person co-presence graph and the typed access graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portcullis.operators import audit_graph as AG
from portcullis.operators import graph as G
from portcullis.operators.dimensions import latest_people
from portcullis.plans.load import events, table, with_events_sql
from portcullis.session import work_dir


def copresence(spark: SparkSession, base_dir: str) -> DataFrame:
    """All co-presence edges of the landed tables."""
    return G.copresence_edges(events(spark, base_dir), table(spark, base_dir, "doors"))


def strong(spark: SparkSession, base_dir: str) -> DataFrame:
    """Co-presence edges seen at least twice: the graph the analytics run on."""
    return G.strong_edges(copresence(spark, base_dir)).cache()


def access_graph_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.access_graph_edges(events(spark, base_dir), table(spark, base_dir, "doors"))


ACCESS_GRAPH_EDGES_SQL = with_events_sql("""
WITH l AS (SELECT e.*, d.facility_id FROM events e JOIN doors d USING (door_id)
           WHERE e.person_id IS NOT NULL AND e.badge_id IS NOT NULL),
     t AS (SELECT person_id AS src, door_id AS dst, 'ACCESSED' AS relation, 'person' AS src_type,
                  'access_point' AS dst_type, ts FROM l
           UNION ALL SELECT badge_id, person_id, 'BELONGS_TO', 'device', 'person', ts FROM l
           UNION ALL SELECT door_id, facility_id, 'LOCATED_AT', 'access_point', 'location', ts FROM l)
SELECT src, dst, relation, any_value(src_type) AS src_type, any_value(dst_type) AS dst_type, max(ts) AS last_ts,
       1.0::DOUBLE AS weight
FROM t GROUP BY src, dst, relation
""")

_COPRESENCE_SQL = """
p AS (SELECT e.door_id, e.person_id, e.ts FROM events e JOIN doors d USING (door_id)
      WHERE e.person_id IS NOT NULL AND d.door_type NOT IN ('turnstile', 'parking')),
ce AS (SELECT a.person_id AS person_a, b.person_id AS person_b, count(*) AS weight,
              min(least(a.ts, b.ts)) AS first_seen, max(greatest(a.ts, b.ts)) AS last_seen
       FROM p a JOIN p b ON a.door_id = b.door_id AND a.person_id < b.person_id
                        AND abs(epoch_us(a.ts) - epoch_us(b.ts)) <= 60000000
       GROUP BY 1, 2),
g AS (SELECT person_a, person_b, weight FROM ce WHERE weight >= 2),
arcs AS (SELECT person_a AS src, person_b AS dst, weight FROM g UNION ALL SELECT person_b, person_a, weight FROM g)
"""


def _graph_sql(body: str) -> str:
    return with_events_sql(f"WITH {_COPRESENCE_SQL}\n{body}")


def copresence_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return copresence(spark, base_dir)


COPRESENCE_EDGES_SQL = _graph_sql("SELECT * FROM ce")


def weighted_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.weighted_degree(copresence(spark, base_dir))


WEIGHTED_DEGREE_SQL = _graph_sql("""
SELECT src AS person_id, count(*) AS degree, sum(weight)::BIGINT AS weighted_degree FROM (
  SELECT person_a AS src, weight FROM ce UNION ALL SELECT person_b, weight FROM ce) GROUP BY 1
""")


def rare_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.rare_pairs(copresence(spark, base_dir))


RARE_PAIRS_SQL = _graph_sql("SELECT person_a, person_b, weight FROM ce WHERE weight < 2")


def heavy_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.heavy_edges(copresence(spark, base_dir))


HEAVY_EDGES_SQL = _graph_sql("""
SELECT person_a, person_b, weight FROM ce, (SELECT count(*) AS n, avg(weight) + stddev_samp(weight) AS lim FROM ce) s
WHERE n >= 2 AND weight > lim
""")


def pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.pagerank(strong(spark, base_dir))


def eigenvector_centrality(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.eigenvector_centrality(strong(spark, base_dir))


def betweenness_centrality(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.betweenness_centrality(strong(spark, base_dir))


def copresence_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.connected_components(strong(spark, base_dir))


def label_propagation_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.label_propagation(strong(spark, base_dir))


def shortest_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.shortest_paths(strong(spark, base_dir))


def k_hop_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.k_hop_paths(strong(spark, base_dir), k=2)


K_HOP_PATHS_SQL = _graph_sql("""
, s AS (SELECT src FROM arcs GROUP BY 1 ORDER BY count(*) DESC, src LIMIT 1)
SELECT [s.src, a.dst, b.dst] AS path, b.dst AS end_node
FROM s JOIN arcs a ON a.src = s.src JOIN arcs b ON b.src = a.dst WHERE b.dst <> s.src AND b.dst <> a.dst
""")


def two_hop_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.two_hop_neighbours(strong(spark, base_dir))


TWO_HOP_NEIGHBOURS_SQL = _graph_sql("""
SELECT n.src AS person_id, count(DISTINCT b.dst) FILTER (WHERE b.dst <> n.src) AS two_hop
FROM (SELECT DISTINCT src FROM arcs) n JOIN arcs a ON a.src = n.src JOIN arcs b ON b.src = a.dst
GROUP BY 1
""")


def hidden_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.hidden_relationships(strong(spark, base_dir))


HIDDEN_RELATIONSHIPS_SQL = _graph_sql("""
SELECT a.src AS person_a, b.dst AS person_b, count(*) AS common
FROM arcs a JOIN arcs b ON b.src = a.dst
WHERE a.src < b.dst AND NOT EXISTS (SELECT 1 FROM g WHERE g.person_a = a.src AND g.person_b = b.dst)
GROUP BY 1, 2 HAVING count(*) > 2
""")


def coordinated_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.coordinated_behavior(strong(spark, base_dir))


COORDINATED_BEHAVIOR_SQL = _graph_sql("""
, ns AS (SELECT src, list_sort(list(dst)) AS neighbours FROM arcs GROUP BY 1)
SELECT neighbours, list_sort(list(src)) AS members, count(*) AS group_size FROM ns GROUP BY neighbours
HAVING count(*) >= 2
""")


def copresence_triangles(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.triangles(strong(spark, base_dir))


COPRESENCE_TRIANGLES_SQL = _graph_sql("""
SELECT x.person_a, x.person_b, y.person_b AS person_c, least(x.weight, y.weight, z.weight) AS min_weight
FROM g x JOIN g y ON y.person_a = x.person_a AND y.person_b > x.person_b
         JOIN g z ON z.person_a = x.person_b AND z.person_b = y.person_b
""")


def community_degree_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.community_degree_outliers(strong(spark, base_dir))


def risk_propagation_max(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.risk_propagation_max(strong(spark, base_dir), latest_people(table(spark, base_dir, "people")))


def risk_propagation_additive(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.risk_propagation_additive(strong(spark, base_dir), latest_people(table(spark, base_dir, "people")))


_RISK_SQL = """
, lp AS (SELECT upper(trim(person_id)) AS person_id, risk_score,
                row_number() OVER (PARTITION BY upper(trim(person_id)) ORDER BY updated_at DESC) AS v FROM people),
r0 AS (SELECT n.src AS person_id, coalesce(CASE WHEN lp.risk_score BETWEEN 0 AND 1 THEN lp.risk_score END, 0.0) AS risk
       FROM (SELECT DISTINCT src FROM arcs) n LEFT JOIN lp ON lp.person_id = n.src AND lp.v = 1)
"""

RISK_PROPAGATION_ADDITIVE_SQL = _graph_sql(_RISK_SQL + """
SELECT person_id, risk FROM (
  SELECT r0.person_id, r0.risk + coalesce((SELECT sum(s.risk * (1.0 / (1 + a.weight)) * 0.5)
                                           FROM arcs a JOIN r0 s ON s.person_id = a.src
                                           WHERE a.dst = r0.person_id), 0.0) AS risk FROM r0)
WHERE risk <> 0
""")


def temporal_edge_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.temporal_edge_anomalies(events(spark, base_dir))


TEMPORAL_EDGE_ANOMALIES_SQL = with_events_sql("""
WITH d AS (SELECT CAST(ts AS DATE) AS event_date, count(*) AS edges FROM events
           WHERE person_id IS NOT NULL AND door_id IS NOT NULL GROUP BY 1),
     s AS (SELECT avg(edges) AS m, stddev_samp(edges) AS sd FROM d)
SELECT event_date, edges FROM d, s WHERE abs(edges - m) > 2 * sd
""")


def snapshot_change_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.snapshot_change_anomalies(events(spark, base_dir))


SNAPSHOT_CHANGE_ANOMALIES_SQL = with_events_sql("""
WITH d AS (SELECT CAST(ts AS DATE) AS event_date, count(DISTINCT (person_id, door_id)) AS edge_count FROM events
           WHERE person_id IS NOT NULL AND door_id IS NOT NULL GROUP BY 1),
     p AS (SELECT *, lag(edge_count) OVER (ORDER BY event_date) AS previous_count FROM d)
SELECT event_date, edge_count, previous_count, (edge_count - previous_count) / previous_count AS change
FROM p WHERE previous_count IS NOT NULL AND abs((edge_count - previous_count) / previous_count) > 0.5
""")


def gcn_propagation(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.gcn_propagation(strong(spark, base_dir), events(spark, base_dir))


_NODE_FEATURES_SQL = """
, h AS (SELECT n.src AS person_id, coalesce(f.e, 0.0) AS e, coalesce(f.n, 0.0) AS n
        FROM (SELECT DISTINCT src FROM arcs) n
        LEFT JOIN (SELECT person_id, count(*)::DOUBLE AS e,
                          count(*) FILTER (WHERE access_result = 'Denied')::DOUBLE AS n
                   FROM events WHERE person_id IS NOT NULL GROUP BY 1) f ON f.person_id = n.src)
"""

GCN_PROPAGATION_SQL = _graph_sql(_NODE_FEATURES_SQL + """
, al AS (SELECT src, dst FROM arcs UNION ALL SELECT person_id, person_id FROM h),
dg AS (SELECT src AS person_id, count(*)::DOUBLE AS d FROM al GROUP BY 1)
SELECT al.dst AS person_id, [sum(h.e / sqrt(du.d * dv.d)), sum(h.n / sqrt(du.d * dv.d))] AS embedding
FROM al JOIN h ON h.person_id = al.src JOIN dg du ON du.person_id = al.src JOIN dg dv ON dv.person_id = al.dst
GROUP BY al.dst
""")


def neighbour_mean_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.neighbour_mean_features(strong(spark, base_dir), events(spark, base_dir))


NEIGHBOUR_MEAN_FEATURES_SQL = _graph_sql(_NODE_FEATURES_SQL + """
SELECT h.person_id, [h.e, h.n, avg(o.e), avg(o.n)] AS embedding
FROM h JOIN arcs a ON a.src = h.person_id JOIN h o ON o.person_id = a.dst GROUP BY h.person_id, h.e, h.n
""")


def audit_graph_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edges of a snapshot of the audit log; the node table is written beside them."""
    paths = AG.write_snapshot(spark, table(spark, base_dir, "audit_log"), work_dir(spark, "audit_graph"))
    return spark.read.parquet(paths["edges"]).select("id", "src", "dst", "action", "ts", "edge_version")


AUDIT_GRAPH_SNAPSHOT_SQL = """
SELECT id, trim(actor_user_id) AS src, trim(target_user_id) AS dst, action_type AS action, ts, row_number() OVER (ORDER BY ts, id) AS edge_version
FROM audit_log WHERE target_user_id IS NOT NULL
"""
