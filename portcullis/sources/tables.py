"""Explicit schemas of the landed access-control tables and their readers.

Reading with a declared schema keeps jobs from inferring types per file and
lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, TS, I, L, D, B = (T.StringType(), T.TimestampType(), T.IntegerType(),
                     T.LongType(), T.DoubleType(), T.BooleanType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "access_log": _schema(
        ("event_id", S), ("ts", TS), ("person_id", S), ("door_id", S), ("badge_id", S),
        ("access_result", S), ("badge_status", S), ("door_held_open_time", D),
        ("entry_without_badge", B), ("device_status", S), ("raw_data", S), ("source", S),
        ("ingested_at", TS)),
    "doors": _schema(
        ("door_id", S), ("door_name", S), ("facility_id", S), ("area_id", S), ("floor", S),
        ("door_type", S), ("required_clearance", I), ("is_critical", B), ("device_id", S),
        ("location", _schema(("x", D), ("y", D))), ("is_active", B)),
    "facilities": _schema(
        ("facility_id", S), ("facility_name", S), ("campus_id", S), ("timezone", S),
        ("operating_hours", S), ("security_level", I), ("lockdown_active", B), ("is_active", B)),
    "time_restrictions": _schema(
        ("restriction_id", L), ("door_id", S), ("start_second", I), ("end_second", I),
        ("days_of_week", T.ArrayType(I))),
    "people": _schema(
        ("person_id", S), ("full_name", S), ("employee_id", S), ("badge_id", S),
        ("department", S), ("clearance_level", I), ("access_groups", T.ArrayType(S)),
        ("is_visitor", B), ("host_person_id", S), ("risk_score", D), ("created_at", TS),
        ("last_active", TS), ("updated_at", TS)),
    "access_permissions": _schema(
        ("permission_id", L), ("person_id", S), ("door_id", S), ("valid_from", TS), ("valid_to", TS)),
    "access_blocklist": _schema(("person_id", S), ("reason", S), ("blocked_at", TS)),
    "device_readings": _schema(
        ("reading_id", L), ("device_id", S), ("ts", TS), ("temperature", D), ("humidity", D),
        ("ingested_at", TS)),
    "consent_log": _schema(
        ("id", S), ("user_id", S), ("consent_type", S), ("jurisdiction", S), ("is_active", B),
        ("granted_timestamp", TS), ("withdrawn_timestamp", TS), ("policy_version", S),
        ("legal_basis", S), ("ip_address", S), ("user_agent", S)),
    "dsar_requests": _schema(
        ("request_id", S), ("user_id", S), ("request_type", S), ("status", S),
        ("jurisdiction", S), ("received_date", TS), ("due_date", TS), ("fulfilled_date", TS),
        ("requestor_email", S), ("request_details", S), ("notes", S)),
    "audit_log": _schema(
        ("id", S), ("ts", TS), ("actor_user_id", S), ("target_user_id", S), ("action_type", S),
        ("resource_type", S), ("resource_id", S), ("source_ip", S), ("request_id", S),
        ("description", S), ("legal_basis", S), ("data_categories", S)),
    "incident_tickets": _schema(
        ("ticket_id", S), ("event_id", S), ("person_id", S), ("door_id", S), ("status", S),
        ("threat_score", I), ("created_at", TS), ("assigned_to", S), ("resolved_at", TS),
        ("resolution_type", S), ("resolution_notes", S)),
    "documents": _schema(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L)),
    "governance_records": _schema(
        ("record_id", L), ("kind", S), ("event_id", S), ("operation", S), ("access_result", S), ("door_id", S), ("changed_at", TS),
        ("person_id", S), ("data_types", T.ArrayType(S)), ("deletion_date", TS), ("status", S), ("completed_at", TS),
        ("detected_at", TS), ("category", S), ("estimated_affected", L),
        ("assessment", _schema(("identity_theft_risk", B), ("financial_loss_risk", B), ("discrimination_risk", B), ("children_affected", B))),
        ("supervisor_notified_at", TS), ("individuals_notified_at", TS), ("activity_name", S), ("purposes", T.ArrayType(S)),
        ("data_subjects", L), ("automated_processing", B), ("created_at", TS), ("report_completed_at", TS),
        ("destination_country", S), ("transfer_mechanism", S), ("authorized_at", TS), ("next_review_at", TS)),
    "biometric_sessions": _schema(
        ("session_id", L), ("person_id", S), ("recorded_at", TS), ("keys", T.ArrayType(_schema(("press", D), ("release", D)))),
        ("steps", T.ArrayType(_schema(("stride", D), ("step_time", D), ("sway", D))))),
    "outside_context": _schema(
        ("observation_id", L), ("kind", S), ("facility_id", S), ("observed_at", TS), ("condition", S), ("temperature", D),
        ("precipitation", D), ("wind", D), ("lightning", B), ("body", S), ("ends_at", TS), ("sentiment", D)),
    "model_predictions": _schema(
        ("prediction_id", L), ("model_name", S), ("model_version", S), ("score", D), ("label", B), ("predicted_at", TS)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int = 1, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table, a single file or a folder of files, as a stream: each new file is new arrivals.

    A micro-batch takes files up to ``max_bytes_per_trigger`` in all if given, else ``max_files_per_trigger`` files.
    """
    limit = (("maxBytesPerTrigger", max_bytes_per_trigger) if max_bytes_per_trigger
             else ("maxFilesPerTrigger", max_files_per_trigger))
    # Only a pattern may name a single file as a stream's source, so the name is given as one.
    return (spark.readStream.schema(SCHEMAS[name]).option(*limit)
            .parquet(f"{base_dir.rstrip('/')}/{{{name}.parquet}}"))


def read_folder_stream(spark: SparkSession, folder: str, name: str,
                       max_files_per_trigger: int = 1) -> DataFrame:
    """Read a landing folder of Parquet files of one table as a stream."""
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(folder))
