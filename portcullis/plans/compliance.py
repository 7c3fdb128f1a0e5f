"""Compliance jobs: subject requests, consents, audit log, erasure, rule re-evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portcullis.operators import compliance as CO
from portcullis.operators import governance as GV
from portcullis.operators import investigations as IN
from portcullis.operators.decisions import access_decisions as evaluate_access
from portcullis.operators.iterate import materialize
from portcullis.plans.load import events, shared_events, table, with_events_sql
from portcullis.session import work_dir


def dsar_due_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return CO.dsar_due_requests(table(spark, base_dir, "dsar_requests"))


DSAR_DUE_REQUESTS_SQL = """
WITH a AS (SELECT max(received_date) AS now FROM dsar_requests)
SELECT request_id, user_id, request_type, status, due_date,
       CAST(floor((epoch_us(due_date) - epoch_us(now)) / 86400000000) AS INTEGER) AS days_left
FROM dsar_requests, a
WHERE lower(trim(status)) IN ('pending', 'in_progress') AND due_date <= now + INTERVAL 7 DAYS
"""


def dsar_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return CO.dsar_metrics(table(spark, base_dir, "dsar_requests"))


DSAR_METRICS_SQL = """
WITH a AS (SELECT max(received_date) AS now FROM dsar_requests),
     c AS (SELECT count(*) FILTER (WHERE received_date > now - INTERVAL 90 DAYS AND lower(trim(status)) = 'completed'
                                     AND fulfilled_date IS NOT NULL) AS completed,
                  count(*) FILTER (WHERE received_date > now - INTERVAL 90 DAYS AND lower(trim(status)) = 'completed'
                                     AND fulfilled_date IS NOT NULL AND fulfilled_date <= due_date) AS on_time,
                  avg((epoch_us(fulfilled_date) - epoch_us(received_date)) / 86400000000)
                      FILTER (WHERE received_date > now - INTERVAL 90 DAYS AND lower(trim(status)) = 'completed'
                                AND fulfilled_date IS NOT NULL) AS mean_response_days,
                  count(*) FILTER (WHERE lower(trim(status)) IN ('pending', 'in_progress')
                                     AND due_date <= now + INTERVAL 7 DAYS) AS due_7d
           FROM dsar_requests, a)
SELECT completed, CASE WHEN completed = 0 THEN 0.0 ELSE on_time / completed END AS on_time_rate,
       mean_response_days, due_7d,
       CASE WHEN (CASE WHEN completed = 0 THEN 0.0 ELSE on_time / completed END) >= 0.95 THEN 'good'
            WHEN (CASE WHEN completed = 0 THEN 0.0 ELSE on_time / completed END) >= 0.80 THEN 'warning'
            ELSE 'critical' END AS band
FROM c
"""


def overdue_dsar_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return CO.overdue_dsar_alerts(table(spark, base_dir, "dsar_requests"))


OVERDUE_DSAR_ALERTS_SQL = """
WITH a AS (SELECT max(received_date) AS now FROM dsar_requests)
SELECT request_id, user_id, due_date, d AS days_overdue, CASE WHEN d > 5 THEN 'high' ELSE 'medium' END AS severity
FROM (SELECT *, CAST(floor((epoch_us(now) - epoch_us(due_date)) / 86400000000) AS INTEGER) AS d
      FROM dsar_requests, a WHERE lower(trim(status)) IN ('pending', 'in_progress') AND due_date < now)
"""


def consent_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return CO.consent_metrics(table(spark, base_dir, "consent_log"))


CONSENT_METRICS_SQL = """
WITH a AS (SELECT max(granted_timestamp) AS now FROM consent_log)
SELECT jurisdiction, count(*) FILTER (WHERE is_active) AS active, CAST(NULL AS DOUBLE) AS mean_hours_to_withdrawal
FROM consent_log GROUP BY 1
UNION ALL
SELECT 'ALL', count(*) FILTER (WHERE is_active),
       avg((epoch_us(withdrawn_timestamp) - epoch_us(granted_timestamp)) / 3600000000)
           FILTER (WHERE NOT is_active AND withdrawn_timestamp > now - INTERVAL 30 DAYS)
FROM consent_log, a
"""


def active_consents(spark: SparkSession, base_dir: str) -> DataFrame:
    return CO.active_consents(table(spark, base_dir, "consent_log"))


ACTIVE_CONSENTS_SQL = """
SELECT user_id, consent_type, jurisdiction, is_active AND withdrawn_timestamp IS NULL AS active, granted_timestamp,
       policy_version, history
FROM (SELECT *, upper(trim(user_id)) AS uid,
             row_number() OVER (PARTITION BY upper(trim(user_id)), consent_type, jurisdiction
                                ORDER BY granted_timestamp DESC, id DESC) AS n,
             count(*) OVER (PARTITION BY upper(trim(user_id)), consent_type, jurisdiction) AS history
      FROM consent_log) c
WHERE n = 1
"""
ACTIVE_CONSENTS_SQL = ACTIVE_CONSENTS_SQL.replace("SELECT user_id,", "SELECT uid AS user_id,", 1)


def bulk_consent_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return CO.bulk_consent_check(table(spark, base_dir, "people"), table(spark, base_dir, "consent_log"))


BULK_CONSENT_CHECK_SQL = """
SELECT p.person_id, p.person_id IN (SELECT upper(trim(user_id)) FROM consent_log
                                    WHERE consent_type = 'behavioral_analysis' AND jurisdiction = 'EU'
                                      AND is_active AND withdrawn_timestamp IS NULL) AS has_consent
FROM (SELECT DISTINCT upper(trim(person_id)) AS person_id FROM people) p
"""


def audit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return CO.audit_report(table(spark, base_dir, "audit_log"))


AUDIT_REPORT_SQL = """
SELECT 'action_type' AS dimension, action_type AS value, count(*) AS entries FROM audit_log GROUP BY 2
UNION ALL
SELECT 'legal_basis', coalesce(legal_basis, 'none'), count(*) FROM audit_log GROUP BY 2
UNION ALL
SELECT 'data_category', v, count(*) FROM (
  SELECT id, unnest(list_distinct(CAST(json(data_categories) AS VARCHAR[]))) AS v FROM audit_log
  WHERE CASE WHEN json_valid(data_categories) THEN json_type(data_categories) = 'ARRAY' ELSE false END)
GROUP BY 2
"""


def audit_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return CO.audit_coverage(table(spark, base_dir, "audit_log"))


AUDIT_COVERAGE_SQL = """
WITH a AS (SELECT max(ts) AS now FROM audit_log)
SELECT count(*) AS entries, CAST(count(DISTINCT date_trunc('hour', ts)) AS INTEGER) AS hours_covered,
       count(DISTINCT date_trunc('hour', ts)) / 24.0 AS coverage
FROM audit_log, a WHERE ts > now - INTERVAL 24 HOURS AND ts <= now
"""


def audit_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    return CO.audit_trail(table(spark, base_dir, "audit_log"))


AUDIT_TRAIL_SQL = """
WITH u AS (SELECT target_user_id AS uid FROM audit_log WHERE target_user_id IS NOT NULL
           GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
     a AS (SELECT max(ts) AS now FROM audit_log)
SELECT id, ts, actor_user_id, target_user_id, action_type, resource_type
FROM audit_log, u, a
WHERE ts > now - INTERVAL 30 DAYS AND (actor_user_id = uid OR target_user_id = uid)
ORDER BY ts DESC, id
"""


def subject_access_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents of all subjects, also written as JSON."""
    documents = materialize(CO.subject_access_export(
        table(spark, base_dir, "dsar_requests"), table(spark, base_dir, "people"), events(spark, base_dir), table(spark, base_dir, "consent_log"),
        table(spark, base_dir, "incident_tickets")), "subject_documents")
    CO.write_subject_documents(documents, work_dir(spark, "subject_access_export"))
    return documents


def person_erasure(spark: SparkSession, base_dir: str) -> DataFrame:
    erased = CO.erase_subjects(table(spark, base_dir, "dsar_requests"), table(spark, base_dir, "people"),
                               table(spark, base_dir, "access_log"), table(spark, base_dir, "consent_log"))
    written = CO.write_erasure(erased, work_dir(spark, "person_erasure"))
    return written["access_log"].select("event_id", "ts", "person_id", "door_id", "badge_id", "access_result",
                                       "ingested_at")


PERSON_ERASURE_SQL = """
WITH s AS (SELECT DISTINCT upper(trim(user_id)) AS pid FROM dsar_requests
           WHERE request_type = 'erasure' AND lower(trim(status)) <> 'rejected')
SELECT event_id, ts,
       CASE WHEN s.pid IS NOT NULL THEN 'ANON_' || right(upper(trim(person_id)), 4) ELSE person_id END AS person_id,
       door_id,
       CASE WHEN s.pid IS NOT NULL THEN CASE WHEN badge_id IS NULL THEN NULL ELSE 'ANON_' || right(badge_id, 4) END
            ELSE badge_id END AS badge_id,
       access_result, ingested_at
FROM access_log LEFT JOIN s ON s.pid = upper(trim(access_log.person_id))
"""


def access_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluate_access(shared_events(spark, base_dir, ("event_id", "ts", "person_id", "door_id", "access_result")),
                           table(spark, base_dir, "doors"),
                           table(spark, base_dir, "facilities"), table(spark, base_dir, "access_permissions"),
                           table(spark, base_dir, "access_blocklist"), table(spark, base_dir, "time_restrictions"))


ACCESS_DECISIONS_SQL = with_events_sql("""
WITH b AS (SELECT * FROM events WHERE person_id IS NOT NULL AND door_id IS NOT NULL),
     f AS (SELECT b.event_id,
                  EXISTS (SELECT 1 FROM access_blocklist k WHERE upper(trim(k.person_id)) = b.person_id
                          AND k.blocked_at <= b.ts) AS blocked,
                  coalesce((SELECT f.lockdown_active FROM doors d JOIN facilities f USING (facility_id)
                            WHERE d.door_id = b.door_id), false) AS lockdown,
                  EXISTS (SELECT 1 FROM access_permissions p WHERE upper(trim(p.person_id)) = b.person_id
                          AND trim(p.door_id) = b.door_id AND (p.valid_from IS NULL OR p.valid_from <= b.ts)
                          AND (p.valid_to IS NULL OR p.valid_to >= b.ts)) AS permitted,
                  EXISTS (SELECT 1 FROM time_restrictions r WHERE r.door_id = b.door_id) AS restricted,
                  EXISTS (SELECT 1 FROM time_restrictions r WHERE r.door_id = b.door_id
                          AND (r.days_of_week IS NULL OR list_contains(r.days_of_week, isodow(b.ts) - 1))
                          AND CASE WHEN r.end_second >= r.start_second
                                   THEN hour(b.ts) * 3600 + minute(b.ts) * 60 + second(b.ts) BETWEEN r.start_second AND r.end_second
                                   ELSE hour(b.ts) * 3600 + minute(b.ts) * 60 + second(b.ts) >= r.start_second
                                        OR hour(b.ts) * 3600 + minute(b.ts) * 60 + second(b.ts) <= r.end_second END) AS time_ok
           FROM b),
     r AS (SELECT b.event_id, b.person_id, b.door_id, b.access_result,
                  CASE WHEN blocked THEN 'blocklisted' WHEN lockdown THEN 'lockdown'
                       WHEN NOT permitted THEN 'no_permission' WHEN restricted AND NOT time_ok THEN 'time_restricted'
                  END AS reason
           FROM b JOIN f USING (event_id))
SELECT event_id, person_id, door_id, CASE WHEN reason IS NULL THEN 'Granted' ELSE 'Denied' END AS decision, reason,
       (CASE WHEN reason IS NULL THEN 'Granted' ELSE 'Denied' END) = access_result AS matches
FROM r
""")


def retention_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return GV.retention_actions(table(spark, base_dir, "governance_records"))


RETENTION_ACTIONS_SQL = """
WITH due AS (
  SELECT record_id AS deletion_id, upper(trim(person_id)) AS person_id, deletion_date,
         list_distinct(list_filter(coalesce(data_types, []), lambda t: t IS NOT NULL)) AS types
  FROM governance_records
  WHERE kind = 'deletion' AND lower(trim(status)) = 'scheduled' AND deletion_date <= TIMESTAMPTZ '2025-04-07 00:00:00+00' + INTERVAL 30 DAYS),
rows AS (SELECT * EXCLUDE (types), unnest(CASE WHEN len(types) > 0 THEN types ELSE ['biometric_templates'] END) AS data_type FROM due)
SELECT deletion_id, person_id, data_type, deletion_date,
       CAST(floor((epoch_us(deletion_date) - epoch_us(TIMESTAMPTZ '2025-04-07 00:00:00+00')) / 86400000000.0) AS INTEGER) AS days_remaining,
       deletion_date <= TIMESTAMPTZ '2025-04-07 00:00:00+00' AS is_due,
       CASE WHEN data_type = 'biometric_templates' THEN 'delete' WHEN data_type IN ('access_logs', 'user_profiles', 'analytical_data') THEN 'anonymize'
            WHEN data_type = 'consent_records' THEN 'keep' END AS action
FROM rows
"""


def breach_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    return GV.breach_notifications(table(spark, base_dir, "governance_records"))


BREACH_NOTIFICATIONS_SQL = """
WITH b AS (
  SELECT *, list_filter(coalesce(data_types, []), lambda t: t IS NOT NULL) AS types, coalesce(estimated_affected, 0) AS people,
         ['biometric_templates', 'health_data', 'genetic_data', 'criminal_conviction_data', 'financial_data', 'children_data'] AS high
  FROM governance_records WHERE kind = 'breach' AND detected_at IS NOT NULL),
s AS (
  SELECT *, CAST(coalesce(list_sum(list_transform(types, lambda t: CASE WHEN list_contains(high, t) THEN 20 WHEN t IN ('access_logs', 'employee_data') THEN 10 ELSE 5 END)), 0)
              + CASE WHEN people >= 10000 THEN 30 WHEN people >= 1000 THEN 20 WHEN people >= 100 THEN 10 ELSE 5 END
              + CASE WHEN assessment.identity_theft_risk THEN 25 ELSE 0 END + CASE WHEN assessment.financial_loss_risk THEN 20 ELSE 0 END
              + CASE WHEN assessment.discrimination_risk THEN 15 ELSE 0 END + CASE WHEN assessment.children_affected THEN 20 ELSE 0 END AS INTEGER) AS severity_score
  FROM b),
l AS (SELECT *, CASE WHEN severity_score >= 80 THEN 'critical' WHEN severity_score >= 60 THEN 'high' WHEN severity_score >= 40 THEN 'medium' ELSE 'low' END AS severity,
             detected_at + INTERVAL 72 HOURS AS deadline FROM s)
SELECT record_id AS breach_id, detected_at, severity_score, severity, deadline,
       CASE WHEN severity = 'low' AND people < 100 AND NOT list_has_any(types, high) THEN 'not_required'
            WHEN supervisor_notified_at <= deadline THEN 'on_time' WHEN supervisor_notified_at > deadline THEN 'late'
            WHEN deadline < TIMESTAMPTZ '2025-04-07 00:00:00+00' THEN 'overdue' ELSE 'open' END AS notification
FROM l
"""


def impact_assessment_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return GV.impact_assessment_risk(table(spark, base_dir, "governance_records"))


IMPACT_ASSESSMENT_RISK_SQL = """
WITH a AS (
  SELECT *, list_filter(coalesce(data_types, []), lambda t: t IS NOT NULL) AS types, list_filter(coalesce(purposes, []), lambda t: t IS NOT NULL) AS aims,
         coalesce(data_subjects, 0) AS people, coalesce(automated_processing, false) AS automated
  FROM governance_records WHERE kind = 'assessment'),
r AS (
  SELECT *, round(
      CASE WHEN len(types) = 0 THEN 20.0::DOUBLE ELSE list_max(list_transform(types, lambda t: CASE t
           WHEN 'biometric_templates' THEN 90 WHEN 'health_data' THEN 85 WHEN 'financial_data' THEN 75 WHEN 'location_data' THEN 70
           WHEN 'identification_documents' THEN 60 WHEN 'employee_data' THEN 50 WHEN 'access_logs' THEN 40 ELSE 30 END))::DOUBLE END
      * CASE WHEN len(types) > 3 THEN 1.1::DOUBLE ELSE 1 END
      * coalesce(list_max(list_transform(aims, lambda p: CASE p WHEN 'automated_decision_making' THEN 1.4::DOUBLE WHEN 'profiling' THEN 1.3::DOUBLE
           WHEN 'behavioral_analysis' THEN 1.2::DOUBLE ELSE 1 END)), 1)
      * CASE WHEN people < 100 THEN 1 WHEN people < 1000 THEN 1.1::DOUBLE WHEN people < 10000 THEN 1.2::DOUBLE ELSE 1.3::DOUBLE END
      * CASE WHEN automated THEN 1.3::DOUBLE ELSE 1 END, 2) AS risk_score
  FROM a),
l AS (SELECT *, CASE WHEN risk_score >= 80 THEN 'critical' WHEN risk_score >= 60 THEN 'high' WHEN risk_score >= 40 THEN 'medium' ELSE 'low' END AS level FROM r),
q AS (SELECT *, level IN ('high', 'critical') OR list_has_any(types, ['biometric_templates', 'health_data']) OR people >= 5000
             OR list_has_any(aims, ['behavioral_analysis', 'profiling', 'public_area_monitoring'])
             OR (automated AND list_contains(aims, 'automated_decision_making')) AS report_required FROM l)
SELECT record_id AS assessment_id, activity_name, risk_score, level, report_required, report_required AND report_completed_at IS NULL AS is_pending FROM q
"""


def transfer_review(spark: SparkSession, base_dir: str) -> DataFrame:
    return GV.transfer_review(table(spark, base_dir, "governance_records"))


TRANSFER_REVIEW_SQL = """
WITH t AS (
  SELECT upper(trim(destination_country)) AS destination_country, lower(trim(transfer_mechanism)) AS transfer_mechanism, lower(trim(status)) AS status,
         coalesce(authorized_at BETWEEN TIMESTAMPTZ '2025-04-07 00:00:00+00' - INTERVAL 90 DAYS AND TIMESTAMPTZ '2025-04-07 00:00:00+00', false) AS recent,
         next_review_at AS review_at
  FROM governance_records WHERE kind = 'transfer' AND destination_country IS NOT NULL AND transfer_mechanism IS NOT NULL),
d AS (SELECT *, coalesce(status = 'approved' AND review_at <= TIMESTAMPTZ '2025-04-07 00:00:00+00' + INTERVAL 30 DAYS, false) AS due FROM t)
SELECT destination_country, transfer_mechanism, count(*) FILTER (recent) AS transfers_90d, count(*) FILTER (recent AND status = 'approved') AS approved_90d,
       count(*) FILTER (due) AS review_due, min(review_at) FILTER (due) AS next_review_at, count(*) FILTER (status = 'suspended') AS suspended,
       coalesce(count(*) FILTER (recent) / nullif((SELECT count(*) FROM d WHERE recent), 0), 0.0) AS share_90d
FROM d GROUP BY 1, 2
"""


def compliance_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return GV.compliance_scorecard(*[table(spark, base_dir, name) for name in ("consent_log", "dsar_requests", "governance_records", "audit_log")])


COMPLIANCE_SCORECARD_SQL = f"""
WITH c AS ({CONSENT_METRICS_SQL}), d AS ({DSAR_METRICS_SQL}), r AS ({RETENTION_ACTIONS_SQL}), i AS ({IMPACT_ASSESSMENT_RISK_SQL}), a AS ({AUDIT_COVERAGE_SQL}),
v AS (
  SELECT 'active_consents' AS metric, active::DOUBLE AS value, active > 0 AS good, 'warning' AS other FROM c WHERE jurisdiction = 'ALL'
  UNION ALL SELECT 'withdrawal_hours', coalesce(mean_hours_to_withdrawal, 0), coalesce(mean_hours_to_withdrawal, 0) <= 24, 'warning' FROM c WHERE jurisdiction = 'ALL'
  UNION ALL SELECT 'on_time_percent', 100 * on_time_rate, band = 'good', band FROM d
  UNION ALL SELECT 'response_days', coalesce(mean_response_days, 0), coalesce(mean_response_days, 0) <= 25, 'warning' FROM d
  UNION ALL SELECT 'requests_due', due_7d, due_7d = 0, CASE WHEN due_7d <= 5 THEN 'warning' ELSE 'critical' END FROM d
  UNION ALL SELECT 'deletions_due', count(DISTINCT deletion_id), count(*) = 0, 'warning' FROM r
  UNION ALL SELECT 'deletions_overdue', count(DISTINCT deletion_id) FILTER (is_due), count(*) FILTER (is_due) = 0, 'critical' FROM r
  UNION ALL SELECT 'reports_pending', count(*) FILTER (is_pending), count(*) FILTER (is_pending) = 0, 'warning' FROM i
  UNION ALL SELECT 'audit_percent', 100 * coverage, 100 * coverage >= 99, 'warning' FROM a),
s AS (SELECT metric, value, CASE WHEN good THEN 'good' ELSE other END AS status FROM v),
o AS (SELECT round(avg(CASE status WHEN 'good' THEN 100 WHEN 'warning' THEN 70 ELSE 30 END), 1) AS value FROM s)
SELECT * FROM s UNION ALL
SELECT 'overall', value, CASE WHEN value >= 90 THEN 'excellent' WHEN value >= 80 THEN 'good' WHEN value >= 60 THEN 'warning' ELSE 'critical' END FROM o
"""


def permission_review(spark: SparkSession, base_dir: str) -> DataFrame:
    return IN.permission_review(table(spark, base_dir, "access_permissions"), events(spark, base_dir))


PERMISSION_REVIEW_SQL = with_events_sql("""
WITH n AS (SELECT max(ts) AS now FROM events),
p AS (SELECT upper(trim(person_id)) AS person_id, trim(door_id) AS door_id, count(*) AS permissions,
             bool_or((valid_from IS NULL OR valid_from <= now) AND (valid_to IS NULL OR valid_to >= now)) AS permitted
      FROM access_permissions, n WHERE person_id IS NOT NULL AND door_id IS NOT NULL GROUP BY 1, 2),
g AS (SELECT person_id, door_id, count(*) FILTER (ts > now - INTERVAL 90 DAYS) AS granted_90d, max(ts) AS last_granted
      FROM events, n WHERE access_result = 'Granted' AND person_id IS NOT NULL AND door_id IS NOT NULL GROUP BY 1, 2)
SELECT person_id, door_id, coalesce(permissions, 0) AS permissions, coalesce(granted_90d, 0) AS granted_90d, last_granted,
       CASE WHEN permitted AND granted_90d > 0 THEN 'in_use' WHEN permitted THEN 'unused' WHEN granted_90d > 0 THEN 'no_permission' ELSE 'lapsed' END AS finding
FROM p FULL JOIN g USING (person_id, door_id)
""")
