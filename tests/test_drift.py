"""Drift, experiment and fairness jobs."""

from __future__ import annotations

import math

import pytest

from portcullis.functions.stats import chi2_sf_1df, student_t_two_sided
from portcullis.operators import drift as DR
from portcullis.plans import drift as P
from tests.oracle import assert_same, duck

CASES = [
    (P.drift_metrics, P.DRIFT_METRICS_SQL),
    (P.drift_alerts, P.DRIFT_ALERTS_SQL),
    (P.feature_drift, P.FEATURE_DRIFT_SQL),
    (P.ab_assignment, P.AB_ASSIGNMENT_SQL),
    (P.fairness_metrics, P.FAIRNESS_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql, rel=1e-7, abs_=1e-9)


def test_distribution_tails():
    assert math.isclose(chi2_sf_1df(3.841458820694124), 0.05, rel_tol=1e-9)
    assert math.isclose(student_t_two_sided(2.0, 10.0), 0.07338803477074, rel_tol=1e-8)
    assert math.isclose(student_t_two_sided(-1.0, 3.0), 0.39100221895577, rel_tol=1e-8)
    assert math.isclose(student_t_two_sided(0.0, 5.0), 1.0, rel_tol=1e-12)


def test_psi_of_equal_samples_is_zero(spark):
    rows = [("x", "base", float(v)) for v in range(20)] + [("x", "live", float(v)) for v in range(20)]
    values = spark.createDataFrame(rows, "column_name string, period string, v double")
    assert abs(DR.psi(values).first().psi) < 1e-12
    ks = DR.ks_wasserstein(values).first()
    assert ks.ks == 0 and ks.wasserstein == 0


def test_ab_evaluation_shape(spark, sf_dir):
    rows = {r.metric: r for r in P.ab_evaluation(spark, sf_dir).collect()}
    assert set(rows) == {"grant_rate", "hold_time"}
    for r in rows.values():
        assert 0.0 <= r.p_value <= 1.0
        assert r.n_control > 0 and r.n_treatment > 0
