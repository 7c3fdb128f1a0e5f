"""Report jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from portcullis.plans import reports as R
from tests.oracle import assert_same, duck

CASES = [
    (R.access_analysis, R.ACCESS_ANALYSIS_SQL),
    (R.daily_trend, R.DAILY_TREND_SQL),
    (R.dashboard_summary, R.DASHBOARD_SUMMARY_SQL),
    (R.hourly_distribution, R.HOURLY_DISTRIBUTION_SQL),
    (R.weekday_distribution, R.WEEKDAY_DISTRIBUTION_SQL),
    (R.user_activity, R.USER_ACTIVITY_SQL),
    (R.door_activity, R.DOOR_ACTIVITY_SQL),
    (R.facility_stats, R.FACILITY_STATS_SQL),
    (R.user_classes, R.USER_CLASSES_SQL),
    (R.door_classes, R.DOOR_CLASSES_SQL),
    (R.upload_summary, R.UPLOAD_SUMMARY_SQL),
    (R.failed_access_report, R.FAILED_ACCESS_REPORT_SQL),
    (R.interaction_pairs, R.INTERACTION_PAIRS_SQL),
    (R.time_bucket_counts, R.TIME_BUCKET_COUNTS_SQL),
    (R.facility_hourly_counts, R.FACILITY_HOURLY_COUNTS_SQL),
    (R.sliding_bucket_sum, R.SLIDING_BUCKET_SUM_SQL),
    (R.daily_spike_annotations, R.DAILY_SPIKE_ANNOTATIONS_SQL),
    (R.facility_local_hours, R.FACILITY_LOCAL_HOURS_SQL),
    (R.door_hold_percentiles, R.DOOR_HOLD_PERCENTILES_SQL),
    (R.column_selectivity, R.COLUMN_SELECTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)


def test_approx_distinct_within_three_percent(spark, sf_dir):
    from pyspark.sql import functions as F
    from portcullis.plans.load import events
    approx = R.approx_distinct_daily(spark, sf_dir)
    exact = events(spark, sf_dir).groupBy(F.to_date("ts").alias("event_date")).agg(
        F.count_distinct("person_id").alias("p"), F.count_distinct("door_id").alias("d"),
        F.count_distinct("badge_id").alias("b"))
    rows = approx.join(exact, "event_date").collect()
    assert rows
    for r in rows:
        for a, e in ((r.approx_people, r.p), (r.approx_doors, r.d), (r.approx_badges, r.b)):
            assert abs(a - e) <= 0.03 * e + 1e-9
