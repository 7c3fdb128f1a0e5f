"""Governance reports, context reports and model comparisons against DuckDB SQL, and their laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from portcullis.functions.events import clean_id
from portcullis.functions.text import _sanitize
from portcullis.functions.text_threats import score_text
from portcullis.operators import audit_graph as AG
from portcullis.operators import compliance as CO
from portcullis.operators import feature_pipeline as FP
from portcullis.operators import quality as Q
from portcullis.operators.forecast import lagged_readings, temperature_forecast
from portcullis.operators.uploads import ingest_uploads
from portcullis.plans import compliance, context, drift, features, graph, reports, security
from portcullis.plans.load import events, table
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

SMALL = data_dir("sf0.001")
CASES = [
    (compliance.retention_actions, compliance.RETENTION_ACTIONS_SQL), (compliance.breach_notifications, compliance.BREACH_NOTIFICATIONS_SQL),
    (compliance.impact_assessment_risk, compliance.IMPACT_ASSESSMENT_RISK_SQL), (compliance.transfer_review, compliance.TRANSFER_REVIEW_SQL),
    (drift.model_version_regression, drift.MODEL_VERSION_REGRESSION_SQL), (reports.behaviour_summary, reports.BEHAVIOUR_SUMMARY_SQL),
    (context.weather_access_spikes, context.WEATHER_ACCESS_SPIKES_SQL), (context.context_weighted_risk, context.CONTEXT_WEIGHTED_RISK_SQL),
    (context.context_adjusted_thresholds, context.CONTEXT_ADJUSTED_THRESHOLDS_SQL), (graph.audit_graph_snapshot, graph.AUDIT_GRAPH_SNAPSHOT_SQL),
    (security.biometric_deviations, security.BIOMETRIC_DEVIATIONS_SQL), (features.fitted_event_features, features.FITTED_EVENT_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql):
    assert_same(job(spark, SMALL), duck(SMALL), sql)


def test_snapshot_nodes_hold_every_edge_end(spark, scratch):
    paths = AG.write_snapshot(spark, table(spark, SMALL, "audit_log"), scratch)
    nodes, edges = spark.read.parquet(paths["nodes"]), spark.read.parquet(paths["edges"])
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node_id")).distinct()
    assert ends.exceptAll(nodes.select("node_id")).isEmpty() and nodes.select("node_id").exceptAll(ends).isEmpty()
    assert nodes.select("node_version").distinct().count() == nodes.count()
    assert nodes.select("snapshot_at").union(edges.select("snapshot_at")).distinct().count() == 1


@pytest.mark.parametrize("text,score", [
    (None, 0), ("", 0), ("Anna Example", 0), ("a" + chr(0x202E) + "b" * 30, 25), ("ab\x01" + "c" * 30, 25), ("x" * 30 + chr(0xFDD1) + chr(0x2066), 50),
    ("Anna " + chr(0x0411) + chr(0x05D0) + "ccc", 15), ("1 2\n3\n4\n", 20), (chr(0xFB01) + chr(0x00E9), 40), ("é", 0)])
def test_threat_scores(text, score):
    assert score_text(text) == score


@pytest.mark.parametrize("name,clean", [(" =x", "x"), ("= = x", "x"), ("a=b ", "a=b"), (None, ""), ("\x01 -\x02+y", "y"), (chr(0xFF1D) + "z", "z")])
def test_names_are_cleaned_until_stable(name, clean):
    assert _sanitize(name) == clean == _sanitize(clean)


def test_loaded_features_ignore_other_new_events(spark, scratch):
    rows = events(spark, SMALL)
    FP.fit_event_features(rows.where("ts < '2025-02-20'"), scratch + "/model")
    new = rows.where("ts >= '2025-02-20'")
    some = new.where(F.crc32("event_id") % 5 == 0)
    whole = FP.apply_event_features(new, scratch + "/model").join(some.select("event_id"), "event_id", "left_semi")
    assert sorted(whole.collect()) == sorted(FP.apply_event_features(some, scratch + "/model").collect())


def test_uploads_with_differing_headers(spark, scratch):
    files = {
        "one.csv": 'Timestamp,Person ID,Token ID,Device name,Access result\n2025-01-06 07:00:00.123456, P1 ,7,"North, door",Granted\n,,,,\n',
        "two.csv": '  DEVICE NAME ,note,access_RESULT,event_time,User-ID,token_id\n"line\nbreak",x,Denied,2025-01-06T08:00:00Z,P2,8\nD2,"say ""hi""",Denied,soon,P2,8\nD2,,Denied,soon,P2,8\n',
        "three.csv": "event_time,person_id\n",
    }
    import os
    os.makedirs(f"{scratch}/in")
    for name, text in files.items():
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    rows = ingest_uploads(spark, f"{scratch}/in", f"{scratch}/out").collect()
    got = sorted(((r.source_file, str(r.ts), r.person_id, r.badge_id, r.door_id, r.access_result) for r in rows), key=repr)
    assert got == sorted([("one.csv", "2025-01-06 07:00:00.123456", "P1", "7", "North, door", "Granted"), ("one.csv", "None", None, None, None, None),
                          ("two.csv", "2025-01-06 08:00:00", "P2", "8", "line\nbreak", "Denied"), ("two.csv", "None", "P2", "8", "D2", "Denied"),
                          ("two.csv", "None", "P2", "8", "D2", "Denied")], key=repr)
    accounts = {r.file.rsplit("/", 1)[1]: (r.rows_in, r.rows_out) for r in spark.read.parquet(f"{scratch}/out/accounts").collect()}
    assert accounts == {"one.csv": (2, 2), "two.csv": (3, 3), "three.csv": (0, 0)}
    unused = spark.read.parquet(f"{scratch}/out/headers").where("standard is null").collect()
    assert [r.header for r in unused] == ["note"]


def test_privacy_classes_by_name_and_value(spark):
    rows = spark.createDataFrame([("x", "a@b.org", 1, None), (None, "", 2, None)], "full_name string, notes string, fingerprint_len int, remark string")
    got = {r.column_name: (r.data_types, r.score, r.sensitivity) for r in Q.column_privacy_classes(rows, "t").collect()}
    assert got == {"full_name": (["names"], 60, "confidential"), "notes": (["email"], 50, "internal"),
                   "fingerprint_len": (["biometric_data"], 95, "special_category"), "remark": ([], 10, "public")}


@pytest.mark.parametrize("job,sql", [
    (compliance.compliance_scorecard, compliance.COMPLIANCE_SCORECARD_SQL), (compliance.permission_review, compliance.PERMISSION_REVIEW_SQL),
    (security.badge_clone_suspects, security.BADGE_CLONE_SUSPECTS_SQL), (security.unaccompanied_visitors, security.UNACCOMPANIED_VISITORS_SQL),
    (security.incident_case_files, security.INCIDENT_CASE_FILES_SQL)], ids=lambda value: getattr(value, "__name__", ""))
def test_investigation_matches_sql(spark, job, sql):
    assert_same(job(spark, SMALL), duck(SMALL), sql)


def test_forecast_beats_repeating_the_last_reading(spark, scratch):
    readings = table(spark, data_dir("sf0.1"), "device_readings")
    forecast = temperature_forecast(readings, f"{scratch}/model")
    errors = forecast.join(lagged_readings(readings).select("reading_id", "lag_1"), "reading_id").agg(
        F.count("*"), F.avg(F.abs(F.col("forecast") - F.col("temperature"))), F.avg(F.abs(F.col("lag_1") - F.col("temperature")))).first()
    assert errors[0] > 1000 and errors[1] <= 0.9 * errors[2]


def test_erasure_and_export_are_written(spark, sf_dir, scratch):
    erased = CO.write_erasure(CO.erase_subjects(*[table(spark, sf_dir, name) for name in ("dsar_requests", "people", "access_log", "consent_log")]), f"{scratch}/erased")
    subjects = CO.request_subjects(table(spark, sf_dir, "dsar_requests"), "erasure", exclude_rejected=True)
    assert subjects.count() == erased["audit_log"].count() > 0
    for name in ("people", "access_log"):
        assert erased[name].count() == table(spark, sf_dir, name).count()
        assert erased[name].withColumn("person_id", clean_id("person_id")).join(subjects, "person_id", "left_semi").isEmpty()
    consents = erased["consent_log"].withColumn("person_id", clean_id("user_id")).join(subjects, "person_id", "left_semi")
    assert consents.where("is_active or withdrawn_timestamp is null").isEmpty()
    documents = compliance.subject_access_export(spark, sf_dir)
    CO.write_subject_documents(documents, f"{scratch}/documents")
    assert spark.read.json(f"{scratch}/documents").count() == documents.count() > 0
