"""Feature and context jobs against DuckDB statements of the same results."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from portcullis.operators.windows import with_trailing_sums
from portcullis.plans import context as C
from portcullis.plans import features as FE
from tests.oracle import assert_same, duck

CASES = [
    (FE.event_features, FE.EVENT_FEATURES_SQL),
    (FE.anomaly_feature_view, FE.ANOMALY_FEATURE_VIEW_SQL),
    (FE.point_in_time_features, FE.POINT_IN_TIME_FEATURES_SQL),
    (FE.training_matrix, FE.TRAINING_MATRIX_SQL),
    (C.context_alerts, C.CONTEXT_ALERTS_SQL),
    (C.context_feature_matrix, C.CONTEXT_FEATURE_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql, rel=1e-9, abs_=1e-9)


def test_trailing_sums_match_each_frame(spark):
    start = dt.datetime(2025, 1, 6)
    draw = random.Random(3)
    rows = [(i, draw.choice("ab") if i % 7 else None, start + dt.timedelta(seconds=draw.choice([0, 9, 10, 11, 59, 60, 61, 119, 120, 500]), microseconds=draw.randrange(2)),
             draw.randrange(5)) for i in range(200)]
    sums = {"near": (10, F.col("n")), "far": (60, F.col("n")), "rows": (60, F.lit(1))}
    got = with_trailing_sums(spark.createDataFrame(rows, "id int, key string, ts timestamp, n int"), ["key"], sums).collect()

    def frame(row, seconds):
        return [n for _, key, ts, n in rows if key == row.key and row.ts - dt.timedelta(seconds=seconds) <= ts <= row.ts]

    assert sorted((r.id, r.key, r.ts, r.n) for r in got if r.key) == sorted(r for r in rows if r[1])
    assert len(got) == len(rows) and all((r.near, r.far, r.rows) == (sum(frame(r, 10)), sum(frame(r, 60)), len(frame(r, 60))) for r in got)


def test_anomaly_features_never_go_through_a_frame_row_by_row(spark, sf_dir):
    """A busy door has thousands of events a day; summing each event's day anew would take their square."""
    plan = FE.anomaly_feature_view(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "unboundedpreceding" in plan.lower() and "-86400000000" not in plan and "-3600000000" not in plan


def test_anomaly_features_compute_each_kind_of_frame_once(spark, sf_dir):
    """One pass over the doors' frames and one over the people's, also for events without a person."""
    plan = FE.anomaly_feature_view(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 2 and plan.count("InMemoryRelation") == 2
