"""Reports on the governance register: deletions, breaches, impact assessments and transfers abroad."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portcullis.functions.events import clean_id
from portcullis.operators.compliance import _status, _whole_days, audit_coverage, consent_metrics, dsar_metrics

AS_OF = "2025-04-07"

# What the retention policy does with each kind of data.
RETENTION_ACTIONS = {"biometric_templates": "delete", "access_logs": "anonymize", "user_profiles": "anonymize", "analytical_data": "anonymize",
                     "consent_records": "keep"}
HIGH_RISK_DATA = ("biometric_templates", "health_data", "genetic_data", "criminal_conviction_data", "financial_data", "children_data")
MEDIUM_RISK_DATA = ("access_logs", "employee_data")
BREACH_EFFECTS = {"identity_theft_risk": 25, "financial_loss_risk": 20, "discrimination_risk": 15, "children_affected": 20}
# Base risk of processing each kind of data, and factors of what it is processed for.
DATA_RISKS = {"biometric_templates": 90, "health_data": 85, "financial_data": 75, "location_data": 70, "identification_documents": 60,
              "employee_data": 50, "access_logs": 40}
PURPOSE_FACTORS = {"automated_decision_making": 1.4, "profiling": 1.3, "behavioral_analysis": 1.2}
WATCHED_PURPOSES = ("behavioral_analysis", "profiling", "public_area_monitoring")


def _time(as_of: str) -> Column:
    return F.to_timestamp(F.lit(as_of))


def _days(n: int) -> Column:
    return F.expr(f"INTERVAL {int(n)} DAYS")


def _items(column: str) -> Column:
    """The items of a list that are not null; a null list has none."""
    return F.filter(F.coalesce(F.col(column), F.array().cast("array<string>")), lambda item: item.isNotNull())


def _lookup(values: dict, key: Column, default=None) -> Column:
    """The value of ``key`` in a short table."""
    found = F.lit(default)
    for name, value in values.items():
        found = F.when(key == name, F.lit(value)).otherwise(found)
    return found


def _level(score: Column) -> Column:
    return F.when(score >= 80, "critical").when(score >= 60, "high").when(score >= 40, "medium").otherwise("low")


def retention_actions(records: DataFrame, as_of: str = AS_OF, days_ahead: int = 30) -> DataFrame:
    """Open deletions due within ``days_ahead`` days, one row per kind of data, with the policy's action."""
    now, types = _time(as_of), F.array_distinct(_items("data_types"))
    due = records.where((F.col("kind") == "deletion") & (_status() == "scheduled") & (F.col("deletion_date") <= now + _days(days_ahead)))
    return due.select(
        F.col("record_id").alias("deletion_id"), clean_id("person_id").alias("person_id"),
        F.explode(F.when(F.size(types) > 0, types).otherwise(F.array(F.lit("biometric_templates")))).alias("data_type"), "deletion_date",
    ).select("*", _whole_days(F.col("deletion_date"), now).alias("days_remaining"), (F.col("deletion_date") <= now).alias("is_due"),
             _lookup(RETENTION_ACTIONS, F.col("data_type")).alias("action"))


def breach_notifications(records: DataFrame, as_of: str = AS_OF, hours: int = 72) -> DataFrame:
    """Severity of each breach, and whether the supervisory authority was told in time."""
    types, people = _items("data_types"), F.coalesce("estimated_affected", F.lit(0))
    points = F.transform(types, lambda t: F.when(t.isin(*HIGH_RISK_DATA), 20).when(t.isin(*MEDIUM_RISK_DATA), 10).otherwise(5))
    score = F.aggregate(points, F.lit(0), lambda total, p: total + p) + F.when(people >= 10_000, 30).when(people >= 1000, 20).when(people >= 100, 10).otherwise(5)
    for effect, worth in BREACH_EFFECTS.items():
        score = score + F.when(F.col(f"assessment.{effect}"), worth).otherwise(0)
    deadline, told, severity = F.col("detected_at") + F.expr(f"INTERVAL {int(hours)} HOURS"), F.col("supervisor_notified_at"), F.col("severity")
    required = (severity != "low") | (people >= 100) | F.exists(types, lambda t: t.isin(*HIGH_RISK_DATA))
    state = (F.when(~required, "not_required").when(told <= deadline, "on_time").when(told > deadline, "late")
             .when(deadline < _time(as_of), "overdue").otherwise("open"))
    return (records.where("kind = 'breach' and detected_at is not null").withColumn("severity_score", score.cast("int")).withColumn("severity", _level(F.col("severity_score")))
            .select(F.col("record_id").alias("breach_id"), "detected_at", "severity_score", "severity", deadline.alias("deadline"), state.alias("notification")))


def impact_assessment_risk(records: DataFrame) -> DataFrame:
    """Privacy risk of each processing activity, and whether its impact report is still missing."""
    types, purposes, people = _items("data_types"), _items("purposes"), F.coalesce("data_subjects", F.lit(0))
    automated = F.coalesce("automated_processing", F.lit(False))
    base = (F.when(F.size(types) == 0, 20.0).otherwise(F.array_max(F.transform(types, lambda t: _lookup(DATA_RISKS, t, 30))))
            * F.when(F.size(types) > 3, 1.1).otherwise(1.0))
    purpose = F.coalesce(F.array_max(F.transform(purposes, lambda p: _lookup(PURPOSE_FACTORS, p, 1.0))), F.lit(1.0))
    scale = F.when(people < 100, 1.0).when(people < 1000, 1.1).when(people < 10_000, 1.2).otherwise(1.3)
    score = F.round(base * purpose * scale * F.when(automated, 1.3).otherwise(1.0), 2)
    required = (F.col("level").isin("high", "critical") | F.exists(types, lambda t: t.isin("biometric_templates", "health_data")) | (people >= 5000)
                | F.exists(purposes, lambda p: p.isin(*WATCHED_PURPOSES)) | (automated & F.exists(purposes, lambda p: p == "automated_decision_making")))
    rated = records.where("kind = 'assessment'").withColumn("risk_score", score).withColumn("level", _level(F.col("risk_score")))
    return rated.select(F.col("record_id").alias("assessment_id"), "activity_name", "risk_score", "level", required.alias("report_required"),
                        (required & F.col("report_completed_at").isNull()).alias("is_pending"))


def transfer_review(records: DataFrame, as_of: str = AS_OF, recent_days: int = 90, days_ahead: int = 30) -> DataFrame:
    """Transfers abroad by country and mechanism, with those due for review."""
    now = _time(as_of)
    approved = F.col("status") == "approved"
    recent = F.col("authorized_at").between(now - _days(recent_days), now)
    due = approved & (F.col("next_review_at") <= now + _days(days_ahead))
    rows = records.where("kind = 'transfer' and destination_country is not null and transfer_mechanism is not null").select(
        F.upper(F.trim("destination_country")).alias("destination_country"), F.lower(F.trim("transfer_mechanism")).alias("transfer_mechanism"),
        _status().alias("status"), "authorized_at", "next_review_at")
    groups = rows.groupBy("destination_country", "transfer_mechanism").agg(
        F.count_if(recent).alias("transfers_90d"), F.count_if(recent & approved).alias("approved_90d"), F.count_if(due).alias("review_due"),
        F.min(F.when(due, F.col("next_review_at"))).alias("next_review_at"), F.count_if(F.col("status") == "suspended").alias("suspended"))
    total = rows.agg(F.count_if(recent)).scalar()
    return groups.withColumn("share_90d", F.when(total > 0, F.col("transfers_90d") / total).otherwise(0.0))


def compliance_scorecard(consents: DataFrame, requests: DataFrame, records: DataFrame, audit: DataFrame) -> DataFrame:
    """Nine privacy metrics, each with a status, and an overall score."""
    deletions, assessments = retention_actions(records), impact_assessment_risk(records)
    whole, asked = consent_metrics(consents).where("jurisdiction = 'ALL'"), dsar_metrics(requests)
    parts = [
        whole.select(F.struct(F.col("active").cast("double").alias("active_consents"), F.col("mean_hours_to_withdrawal").alias("withdrawal_hours"))),
        asked.select(F.struct((100 * F.col("on_time_rate")).alias("on_time_percent"), F.col("mean_response_days").alias("response_days"),
                              F.col("due_7d").cast("double").alias("requests_due"), "band")),
        deletions.select(F.struct(F.count_distinct("deletion_id").cast("double").alias("deletions_due"),
                                  F.count_distinct(F.when(F.col("is_due"), F.col("deletion_id"))).cast("double").alias("deletions_overdue"))),
        assessments.select(F.struct(F.count_if("is_pending").cast("double").alias("reports_pending"))),
        audit_coverage(audit).select(F.struct((100 * F.col("coverage")).alias("audit_percent"))),
    ]
    row = records.sparkSession.range(1).select(*[part.scalar().alias(f"p{k}") for k, part in enumerate(parts)]).select(*[f"p{k}.*" for k in range(len(parts))])

    def value(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0.0))

    def good(test: Column, otherwise: Column | str = "warning") -> Column:
        return F.when(test, "good").otherwise(otherwise)

    states = {
        "active_consents": good(value("active_consents") > 0), "withdrawal_hours": good(value("withdrawal_hours") <= 24), "on_time_percent": F.col("band"),
        "response_days": good(value("response_days") <= 25),
        "requests_due": good(value("requests_due") == 0, F.when(value("requests_due") <= 5, "warning").otherwise("critical")),
        "deletions_due": good(value("deletions_due") == 0), "deletions_overdue": good(value("deletions_overdue") == 0, "critical"),
        "reports_pending": good(value("reports_pending") == 0), "audit_percent": good(value("audit_percent") >= 99),
    }
    metrics = F.array(*[F.struct(F.lit(name).alias("metric"), value(name).alias("value"), status.alias("status")) for name, status in states.items()])
    points = F.transform("metrics", lambda m: F.when(m.status == "good", 100.0).when(m.status == "warning", 70.0).otherwise(30.0))
    overall = F.round(F.aggregate(points, F.lit(0.0), lambda total, p: total + p) / len(states), 1)
    grade = F.when(F.col("overall") >= 90, "excellent").when(F.col("overall") >= 80, "good").when(F.col("overall") >= 60, "warning").otherwise("critical")
    last = F.struct(F.lit("overall").alias("metric"), F.col("overall").alias("value"), grade.alias("status"))
    return row.select(metrics.alias("metrics")).withColumn("overall", overall).select(F.explode(F.array_append("metrics", last)).alias("m")).select("m.*")
