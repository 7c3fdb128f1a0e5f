"""Graph search and learning jobs."""

from __future__ import annotations

import collections
import itertools
import random

import pytest

from portcullis.operators import graph_communities
from portcullis.operators.graph import label_propagation
from portcullis.operators.graph_communities import _bron_kerbosch, louvain_communities
from portcullis.operators.iterate import iterate
from portcullis.plans.graph import strong


@pytest.fixture(scope="module")
def adjacency(spark, sf_dir):
    adj = collections.defaultdict(set)
    for r in strong(spark, sf_dir).collect():
        adj[r.person_a].add(r.person_b)
        adj[r.person_b].add(r.person_a)
    return adj


def test_maximal_cliques_of_many_small_neighbourhoods_share_a_search(spark):
    """A frame per person costs far more than searching a few neighbours."""
    edges = spark.createDataFrame([("a", "b", 2)], "person_a string, person_b string, weight long")
    plan = graph_communities.maximal_cliques(edges)._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapGroupsInPandas" not in plan and "Window" not in plan


@pytest.mark.parametrize("min_size", [2, 3, 4])
def test_maximal_cliques_of_any_graph(spark, min_size):
    draw = random.Random(min_size)
    names = [f"P{i}" for i in range(24)]
    # P0 knows everyone, the last four know one another and P0 only; edges come twice.
    pairs = {(a, b) for a, b in itertools.combinations(sorted(names[:20]), 2) if a == "P0" or draw.random() < 0.3}
    pairs |= {tuple(sorted(p)) for p in itertools.combinations(["P0", *names[20:]], 2)} | {("x", "y")}
    edges = spark.createDataFrame([(a, b, 2) for a, b in sorted(pairs)] * 2, "person_a string, person_b string, weight long")
    adj = collections.defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
        adj[b].add(a)
    expected: list[list[str]] = []
    _bron_kerbosch([], set(adj), set(), adj, expected)
    got = [(r.members, r.clique_size) for r in graph_communities.maximal_cliques(edges, min_size).collect()]
    assert sorted(got) == sorted((c, len(c)) for c in expected if len(c) >= min_size)


def test_maximal_cliques_without_edges(spark):
    edges = spark.createDataFrame([], "person_a string, person_b string, weight long")
    assert graph_communities.maximal_cliques(edges).collect() == []


def test_bron_kerbosch_small():
    adj = {"a": {"b", "c"}, "b": {"a", "c"}, "c": {"a", "b", "d"}, "d": {"c"}}
    found: list[list[str]] = []
    _bron_kerbosch([], set(adj), set(), adj, found)
    assert sorted(found) == [["a", "b", "c"], ["c", "d"]]


def test_communities_are_final_or_an_error(spark):
    pairs = [("a", "b"), ("p", "q"), ("q", "r"), ("r", "s")]
    edges = spark.createDataFrame([(*pair, 1) for pair in pairs], "person_a string, person_b string, weight long").coalesce(1)
    label = {r.person_id: r.community_id for r in label_propagation(edges).collect()}
    assert label["a"] == label["b"]
    for node in label:
        near = [label[b if a == node else a] for a, b in pairs if node in (a, b)]
        assert near.count(label[node]) == max(near.count(other) for other in near)
    for search in (label_propagation, louvain_communities):
        with pytest.raises(RuntimeError):
            search(edges, max_rounds=1)


def test_louvain_rounds_send_two_small_tables_to_all_tasks(spark, monkeypatch):
    plans = []

    def watched(initial, step, *args, **options):
        def seen(state):
            plans.append(step(state)._jdf.queryExecution().executedPlan().toString())
            return step(state)
        return iterate(initial, seen, *args, **options)

    monkeypatch.setattr(graph_communities, "iterate", watched)
    pairs = [("a", "b"), ("b", "c"), ("a", "c"), ("x", "y")]
    edges = spark.createDataFrame([(*pair, 1) for pair in pairs], "person_a string, person_b string, weight long")
    found = {r.person_id: r.community_id for r in louvain_communities(edges).collect()}
    assert found["a"] == found["b"] == found["c"] != found["x"] == found["y"]
    assert plans and all(plan.count("BroadcastExchange") <= 2 for plan in plans)
