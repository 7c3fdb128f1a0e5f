"""Lookup operators on small hand-built events (made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from portcullis.operators import lookups as L
from portcullis.operators.graph import connected_components

T0 = dt.datetime(2025, 1, 6, 8, 0, 0)


def _events(spark):
    rows = [(f"e{i:02d}", T0 + dt.timedelta(minutes=7 * i), f"P{i % 3}", f"D{i % 2}",
             "Granted" if i % 4 else "Denied") for i in range(20)]
    return spark.createDataFrame(rows, "event_id string, ts timestamp, person_id string, door_id string, "
                                       "access_result string")


def test_filters_paging_and_buckets(spark):
    ev = _events(spark)
    assert L.filter_events(ev, person_id="P1", access_result="Granted").count() == 5
    assert [r.event_id for r in L.newest(ev, 2).collect()] == ["e19", "e18"]
    first = L.page(ev, 5).collect()
    second = L.page(ev, 5, (first[-1].ts, first[-1].event_id)).collect()
    assert [r.event_id for r in second] == [f"e{i:02d}" for i in range(5, 10)]
    hourly = {r.bucket_start.hour: r.value for r in
              L.bucket_metric(ev, "1 hour", F.count("*"), filters={"door_id": "D0"}).collect()}
    assert sum(hourly.values()) == 10
    rolled = L.rolling_mean(spark.createDataFrame([(i, float(i)) for i in range(5)], "t int, v double"), "t", "v", 3)
    assert [r.v_rolling_mean for r in rolled.orderBy("t").collect()] == [0.0, 0.5, 1.0, 2.0, 3.0]


def test_active_at_and_paths(spark):
    grants = spark.createDataFrame([(None, T0), (T0, None), (T0 + dt.timedelta(days=1), None)],
                                   "valid_from timestamp, valid_to timestamp")
    assert L.active_at(grants, T0).count() == 2
    edges = spark.createDataFrame([("a", "b", T0, T0), ("b", "c", T0, T0), ("a", "c", T0, T0),
                                   ("c", "d", T0 + dt.timedelta(days=3), T0 + dt.timedelta(days=3))],
                                  "person_a string, person_b string, first_seen timestamp, last_seen timestamp")
    paths = sorted(tuple(r.path) for r in L.simple_paths(edges, "a", "c", 3).collect())
    assert paths == [("a", "b", "c"), ("a", "c")]
    assert L.path_exists_in_window(edges, "a", "d", T0, T0 + dt.timedelta(days=5))
    assert not L.path_exists_in_window(edges, "a", "d", T0, T0 + dt.timedelta(days=1))


def test_long_chains_are_followed_to_their_end(spark):
    chain = spark.createDataFrame([(f"p{i}", f"p{i + 1}", T0, T0, 1) for i in range(8)],
                                  "person_a string, person_b string, first_seen timestamp, last_seen timestamp, weight long")
    assert L.path_exists_in_window(chain, "p0", "p8", T0, T0)
    assert not L.path_exists_in_window(chain, "p0", "elsewhere", T0, T0)
    with pytest.raises(RuntimeError):
        connected_components(chain, max_rounds=2)
