"""Detector jobs against DuckDB statements, plus small hand-built cases."""

from __future__ import annotations

import datetime as dt

import pytest

from portcullis.operators import detectors as D
from portcullis.plans import security as P
from tests.oracle import assert_same, duck

CASES = [
    (P.critical_door_denials, P.CRITICAL_DOOR_DENIALS_SQL),
    (P.rapid_denials_span, P.RAPID_DENIALS_SPAN_SQL),
    (P.rapid_denial_bursts, P.RAPID_DENIAL_BURSTS_SQL),
    (P.person_hour_baselines, P.PERSON_HOUR_BASELINES_SQL),
    (P.odd_time_access, P.ODD_TIME_ACCESS_SQL),
    (P.activity_bursts, P.ACTIVITY_BURSTS_SQL),
    (P.unusual_hours, P.UNUSUAL_HOURS_SQL),
    (P.seasonal_threshold_anomalies, P.SEASONAL_THRESHOLD_ANOMALIES_SQL),
    (P.monthly_risk_flags, P.MONTHLY_RISK_FLAGS_SQL),
    (P.facility_daily_risk, P.FACILITY_DAILY_RISK_SQL),
    (P.learned_resource_deviations, P.LEARNED_RESOURCE_DEVIATIONS_SQL),
    (P.coaccess_groups, P.COACCESS_GROUPS_SQL),
    (P.audit_source_anomalies, P.AUDIT_SOURCE_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_detector_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)


def _events(spark, rows):
    return spark.createDataFrame(rows, "event_id string, ts timestamp, person_id string, door_id string, "
                                       "access_result string")


def test_burst_counts_across_bucket_edges(spark):
    t0 = dt.datetime(2025, 1, 6, 10, 0, 50)
    rows = [(f"e{i}", t0 + dt.timedelta(seconds=5 * i), "P1", "D1", "Denied") for i in range(4)]
    rows.append(("x", t0, "P2", "D1", "Denied"))
    rows.append(("late", t0 + dt.timedelta(seconds=200), "P1", "D1", "Denied"))
    got = {r.event_id: r.in_window for r in D.rapid_denial_bursts(_events(spark, rows)).collect()}
    assert got == {"e2": 3, "e3": 4}


def test_span_rule_uses_all_denials(spark):
    t0 = dt.datetime(2025, 1, 6, 10, 0, 0)
    rows = [(f"a{i}", t0 + dt.timedelta(seconds=10 * i), "P1", "D1", "Denied") for i in range(3)]
    rows += [(f"b{i}", t0 + dt.timedelta(seconds=10 * i), "P2", "D1", "Denied") for i in range(3)]
    rows.append(("old", t0 - dt.timedelta(hours=1), "P2", "D1", "Denied"))
    got = [r.person_id for r in D.rapid_denials_span(_events(spark, rows)).collect()]
    assert got == ["P1"]


def test_odd_time_with_zero_variance(spark):
    base = dt.datetime(2025, 1, 10, 9, 0, 0)
    rows = [("t1", base, "P1", "D1", "Granted"), ("t2", base + dt.timedelta(days=1), "P1", "D1", "Granted"),
            ("hit", dt.datetime(2025, 3, 1, 3, 0, 0), "P1", "D1", "Granted"),
            ("same", dt.datetime(2025, 3, 1, 9, 30, 0), "P2", "D1", "Granted"),
            ("p2", base, "P2", "D1", "Granted")]
    got = [(r.person_id, r.event_id) for r in D.odd_time_access(_events(spark, rows)).collect()]
    assert got == [("P1", "hit")]
