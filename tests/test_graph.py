"""Graph jobs: SQL statements where SQL can say it, brute force elsewhere."""

from __future__ import annotations

import collections
import math

import numpy as np
import pytest

from portcullis.operators import graph as G
from portcullis.operators.dimensions import latest_people
from portcullis.plans import graph as P
from portcullis.plans.load import table
from tests.oracle import assert_same, duck

CASES = [
    (P.access_graph_edges, P.ACCESS_GRAPH_EDGES_SQL),
    (P.copresence_edges, P.COPRESENCE_EDGES_SQL),
    (P.weighted_degree, P.WEIGHTED_DEGREE_SQL),
    (P.rare_pairs, P.RARE_PAIRS_SQL),
    (P.heavy_edges, P.HEAVY_EDGES_SQL),
    (P.k_hop_paths, P.K_HOP_PATHS_SQL),
    (P.two_hop_neighbours, P.TWO_HOP_NEIGHBOURS_SQL),
    (P.hidden_relationships, P.HIDDEN_RELATIONSHIPS_SQL),
    (P.coordinated_behavior, P.COORDINATED_BEHAVIOR_SQL),
    (P.copresence_triangles, P.COPRESENCE_TRIANGLES_SQL),
    (P.risk_propagation_additive, P.RISK_PROPAGATION_ADDITIVE_SQL),
    (P.temporal_edge_anomalies, P.TEMPORAL_EDGE_ANOMALIES_SQL),
    (P.snapshot_change_anomalies, P.SNAPSHOT_CHANGE_ANOMALIES_SQL),
    (P.gcn_propagation, P.GCN_PROPAGATION_SQL),
    (P.neighbour_mean_features, P.NEIGHBOUR_MEAN_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_graph_job_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql, rel=1e-9, abs_=1e-12)


@pytest.fixture(scope="module")
def graph(spark, sf_dir):
    edges = [(r.person_a, r.person_b, r.weight) for r in P.strong(spark, sf_dir).collect()]
    assert edges, "the co-presence graph of the test tables must not be empty"
    adj = collections.defaultdict(dict)
    for a, b, w in edges:
        adj[a][b] = w
        adj[b][a] = w
    return edges, adj


def _bfs(adj, s):
    dist, sigma, order = {s: 0}, {s: 1.0}, [s]
    queue = collections.deque([s])
    while queue:
        v = queue.popleft()
        for w in adj[v]:
            if w not in dist:
                dist[w] = dist[v] + 1
                sigma[w] = 0.0
                queue.append(w)
                order.append(w)
            if dist[w] == dist[v] + 1:
                sigma[w] += sigma[v]
    return dist, sigma, order


def test_pagerank_brute_force(spark, sf_dir, graph):
    _, adj = graph
    names = sorted(adj)
    idx = {n: i for i, n in enumerate(names)}
    m = np.zeros((len(names), len(names)))
    for v, nbrs in adj.items():
        total = sum(nbrs.values())
        for w, wt in nbrs.items():
            m[idx[w], idx[v]] = wt / total
    r = np.full(len(names), 1.0 / len(names))
    for _ in range(500):
        r = 0.15 / len(names) + 0.85 * m @ r
    got = {row.person_id: row.pagerank for row in P.pagerank(spark, sf_dir).collect()}
    assert set(got) == set(names)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-6)
    for n in names:
        # Iteration stops once a round changes the vector by less than N x 1e-6 (L1).
        assert got[n] == pytest.approx(r[idx[n]], abs=1e-4)


def test_eigenvector_brute_force(spark, sf_dir, graph):
    _, adj = graph
    names = sorted(adj)
    idx = {n: i for i, n in enumerate(names)}
    a = np.eye(len(names))
    for v, nbrs in adj.items():
        for w, wt in nbrs.items():
            a[idx[v], idx[w]] = wt
    x = np.ones(len(names))
    for _ in range(100):
        nxt = a @ x
        nxt = nxt / np.linalg.norm(nxt)
        done = np.abs(nxt - x).sum() < len(names) * 1e-6
        x = nxt
        if done:
            break
    got = {row.person_id: row.centrality for row in P.eigenvector_centrality(spark, sf_dir).collect()}
    for n in names:
        assert got[n] == pytest.approx(x[idx[n]], abs=1e-6)


def test_betweenness_brute_force(spark, sf_dir, graph):
    _, adj = graph
    nodes = sorted(adj)
    bc = dict.fromkeys(nodes, 0.0)
    for s in nodes:
        dist, sigma, order = _bfs(adj, s)
        delta = dict.fromkeys(order, 0.0)
        for w in reversed(order):
            for v in adj[w]:
                if dist.get(v) == dist[w] - 1:
                    delta[v] += sigma[v] / sigma[w] * (1 + delta[w])
            if w != s:
                bc[w] += delta[w]
    n = len(nodes)
    scale = 1.0 / ((n - 1) * (n - 2)) if n >= 3 else 0.0
    got = {row.person_id: row.betweenness for row in P.betweenness_centrality(spark, sf_dir).collect()}
    for v in nodes:
        assert got[v] == pytest.approx(bc[v] * scale, abs=1e-9)


def test_components_and_paths(spark, sf_dir, graph):
    _, adj = graph
    comp = {}
    for s in sorted(adj):
        if s in comp:
            continue
        dist, _, order = _bfs(adj, s)
        for v in order:
            comp[v] = min(order)
    got = {r.person_id: (r.component_id, r.component_size) for r in P.copresence_components(spark, sf_dir).collect()}
    sizes = collections.Counter(comp.values())
    assert got == {v: (c, sizes[c]) for v, c in comp.items()}

    source = sorted(adj, key=lambda v: (-len(adj[v]), v))[0]
    best = {source: 0}
    changed = True
    while changed:
        changed = False
        for v in list(best):
            for w, wt in adj[v].items():
                if best[v] + wt < best.get(w, math.inf):
                    best[w] = best[v] + wt
                    changed = True
    got = {r.person_id: r.distance for r in P.shortest_paths(spark, sf_dir).collect()}
    assert got == best


def test_risk_max_never_below_own(spark, sf_dir, graph):
    _, adj = graph
    rows = {r.person_id: r.risk for r in P.risk_propagation_max(spark, sf_dir).collect()}
    nodes = spark.createDataFrame([(v,) for v in adj], "person_id string")
    people = {r.person_id: r.risk for r in
              G.initial_risk(nodes, latest_people(table(spark, sf_dir, "people"))).collect()}
    expected = {}
    for u, r0 in people.items():
        if r0 <= 0:
            continue
        dist, _, order = _bfs(adj, u)
        for v in order:
            expected[v] = max(expected.get(v, 0.0), r0 * 0.5 ** dist[v])
    assert set(rows) == set(expected)
    for v, r in rows.items():
        assert r == pytest.approx(expected[v], abs=1e-12)
        assert r >= people[v] - 1e-12


def test_label_propagation_assigns_every_node(spark, sf_dir, graph):
    _, adj = graph
    rows = P.label_propagation_communities(spark, sf_dir).collect()
    assert {r.person_id for r in rows} == set(adj)


def test_community_outliers_rule(spark, sf_dir, graph):
    _, adj = graph
    rows = P.community_degree_outliers(spark, sf_dir).collect()
    for r in rows:
        assert r.degree == len(adj[r.person_id])
