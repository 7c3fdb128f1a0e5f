"""Compliance jobs and access-rule re-evaluation."""

from __future__ import annotations

import pytest

from portcullis.plans import compliance as P
from tests.oracle import assert_same, duck

CASES = [
    (P.dsar_due_requests, P.DSAR_DUE_REQUESTS_SQL),
    (P.dsar_metrics, P.DSAR_METRICS_SQL),
    (P.overdue_dsar_alerts, P.OVERDUE_DSAR_ALERTS_SQL),
    (P.consent_metrics, P.CONSENT_METRICS_SQL),
    (P.active_consents, P.ACTIVE_CONSENTS_SQL),
    (P.bulk_consent_check, P.BULK_CONSENT_CHECK_SQL),
    (P.audit_report, P.AUDIT_REPORT_SQL),
    (P.audit_coverage, P.AUDIT_COVERAGE_SQL),
    (P.audit_trail, P.AUDIT_TRAIL_SQL),
    (P.person_erasure, P.PERSON_ERASURE_SQL),
    (P.access_decisions, P.ACCESS_DECISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql, rel=1e-9, abs_=1e-9)


def test_subject_export_documents(spark, sf_dir, scratch):
    from portcullis.operators.compliance import write_subject_documents
    docs = P.subject_access_export(spark, sf_dir)
    con = duck(sf_dir)
    subjects = con.execute("SELECT count(DISTINCT upper(trim(user_id))) FROM dsar_requests "
                           "WHERE request_type = 'access'").fetchone()[0]
    rows = docs.collect()
    assert len(rows) == subjects
    for r in rows:
        stamps = [(e.ts, e.event_id) for e in r.events]
        assert stamps == sorted(stamps)
        assert all(e.event_id for e in r.events)
    write_subject_documents(docs, scratch + "/docs")
    assert spark.read.json(scratch + "/docs").count() == subjects


def test_erasure_rewrites_every_table(spark, sf_dir):
    from pyspark.sql import functions as F

    from portcullis.operators.compliance import erase_subjects, request_subjects
    from portcullis.plans.load import table
    dsar = table(spark, sf_dir, "dsar_requests")
    out = erase_subjects(dsar, table(spark, sf_dir, "people"), table(spark, sf_dir, "access_log"),
                         table(spark, sf_dir, "consent_log"), erased_at="2025-04-07 00:00:00")
    subjects = {r.person_id for r in request_subjects(dsar, "erasure", exclude_rejected=True).collect()}
    assert out["audit_log"].count() == len(subjects)
    people = out["people"].collect()
    assert not any(r.person_id.strip().upper() in subjects for r in people)
    consents = out["consent_log"].where(F.col("user_id").isin(*subjects) if subjects else F.lit(False)).collect()
    assert all(not r.is_active and r.withdrawn_timestamp is not None for r in consents)
    assert out["access_log"].count() == table(spark, sf_dir, "access_log").count()
