"""Smaller operators: metric summaries, model metrics, drift checks, door layout, resolution, risk scores.

Rows below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from portcullis.operators import detectors as D
from portcullis.operators import dimensions as DM
from portcullis.operators import drift as DR
from portcullis.operators import summaries as S


def test_metric_summary_nearest_rank(spark):
    values = spark.createDataFrame([("a", float(v)) for v in range(1, 101)] + [("b", 5.0)], "k string, v double")
    rows = {r.k: r for r in S.metric_summary(values, "k", "v").collect()}
    assert rows["a"].p95 == 96.0 and rows["a"].p99 == 100.0 and rows["a"].n == 100
    assert rows["b"].p95 == 5.0 and rows["b"].mean == 5.0


def test_model_metrics_and_regression(spark):
    scored = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 1), (1, 1)], "label int, prediction int")
    m = DR.classification_metrics(scored).first()
    assert m.accuracy == 0.6 and abs(m.precision - 2 / 3) < 1e-12 and abs(m.recall - 2 / 3) < 1e-12
    better = spark.createDataFrame([(0.9, 0.9, 0.9)], "accuracy double, precision double, recall double")
    flags = {r.metric: r.regressed for r in DR.metric_regression(DR.classification_metrics(scored), better).collect()}
    assert flags == {"accuracy": True, "precision": True, "recall": True}
    drift = DR.threshold_drift(spark.createDataFrame([(1.0, 1.0), (1.5, 1.0)], "v double, t double"), "v", "t").first()
    assert drift.prediction_drift and drift.ratio_drift


def test_door_layout_and_resolution(spark):
    attrs = spark.createDataFrame([("A", 1, 3), ("A", 1, 3), ("B", -1, 8)], "building string, floor int, security_level int")
    rows = {(r.building, r.floor): (r.doors, r.share) for r in DM.door_layout_counts(attrs).collect()}
    assert rows[("A", 1)] == (2, 2 / 3)
    edges = spark.createDataFrame([("x1", "y"), ("x2", "y")], "src string, dst string")
    mapping = spark.createDataFrame([("x2", "x1", 0.9), ("y", "z", 0.5)], "from_id string, to_id string, score double")
    out = sorted(tuple(r) for r in DM.apply_resolution(edges, mapping).collect())
    assert out == [("x1", "y"), ("x1", "y")]


def test_risk_score_with_context(spark):
    row = spark.range(1).select(
        D.risk_score(F.lit(100.0), F.lit(0.0), F.lit(0.0)).alias("plain"),
        D.risk_score(F.lit(100.0), F.lit(0.0), F.lit(0.0),
                     D.context_modifier(F.lit(True), F.lit(2), F.lit(0.0))).alias("storm"),
        D.risk_score(F.lit(300.0), F.lit(300.0), F.lit(0.0), clamp=True).alias("clamped")).first()
    assert row.plain == 33.33 and row.storm == 40.0 and row.clamped == 100.0
