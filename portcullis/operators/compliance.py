"""Privacy-compliance jobs: subject requests, consents, audit trail, erasure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portcullis.functions.events import clean_id
from portcullis.operators.dimensions import latest_people

OPEN_STATUSES = ("pending", "in_progress")
DAY_MICROS = 86_400_000_000


def _status() -> Column:
    return F.lower(F.trim("status"))


def _whole_days(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / DAY_MICROS).cast("int")


def _as_of(dsar: DataFrame, as_of=None) -> Column:
    return F.lit(as_of).cast("timestamp") if as_of is not None else dsar.select(F.max("received_date")).scalar()


def dsar_due_requests(dsar: DataFrame, due_within_days: int = 7, as_of=None) -> DataFrame:
    now = _as_of(dsar, as_of)
    return (dsar.where(_status().isin(*OPEN_STATUSES)
                       & (F.col("due_date") <= now + F.expr(f"INTERVAL {int(due_within_days)} DAYS")))
            .select("request_id", "user_id", "request_type", "status", "due_date",
                    _whole_days(F.col("due_date"), now).alias("days_left")))


def dsar_metrics(dsar: DataFrame, recent_days: int = 90, due_days: int = 7, as_of=None) -> DataFrame:
    now = _as_of(dsar, as_of)
    recent = F.col("received_date") > now - F.expr(f"INTERVAL {int(recent_days)} DAYS")
    completed = recent & (_status() == "completed") & F.col("fulfilled_date").isNotNull()
    due_soon = _status().isin(*OPEN_STATUSES) & (F.col("due_date") <= now + F.expr(f"INTERVAL {int(due_days)} DAYS"))
    response_days = (F.unix_micros("fulfilled_date") - F.unix_micros("received_date")) / DAY_MICROS
    agg = dsar.agg(F.count(F.when(completed, 1)).alias("completed"),
                   F.count(F.when(completed & (F.col("fulfilled_date") <= F.col("due_date")), 1)).alias("_on_time"),
                   F.avg(F.when(completed, response_days)).alias("mean_response_days"),
                   F.count(F.when(due_soon, 1)).alias("due_7d"))
    rate = F.when(F.col("completed") == 0, 0.0).otherwise(F.col("_on_time") / F.col("completed"))
    return agg.select("completed", rate.alias("on_time_rate"), "mean_response_days", "due_7d",
                      F.when(rate >= 0.95, "good").when(rate >= 0.80, "warning").otherwise("critical").alias("band"))


def overdue_dsar_alerts(dsar: DataFrame, as_of=None) -> DataFrame:
    now = _as_of(dsar, as_of)
    overdue = dsar.where(_status().isin(*OPEN_STATUSES) & (F.col("due_date") < now))
    days = _whole_days(now, F.col("due_date"))
    return overdue.select("request_id", "user_id", "due_date", days.alias("days_overdue"),
                          F.when(days > 5, "high").otherwise("medium").alias("severity"))


def consent_metrics(consents: DataFrame, withdrawal_days: int = 30) -> DataFrame:
    now = consents.select(F.max("granted_timestamp")).scalar()
    per = consents.groupBy("jurisdiction").agg(F.count(F.when(F.col("is_active"), 1)).alias("active"))
    recent_withdrawal = (~F.col("is_active")) & (F.col("withdrawn_timestamp") > now - F.expr(
        f"INTERVAL {int(withdrawal_days)} DAYS"))
    hours = (F.unix_micros("withdrawn_timestamp") - F.unix_micros("granted_timestamp")) / 3_600_000_000
    overall = consents.agg(F.lit("ALL").alias("jurisdiction"), F.count(F.when(F.col("is_active"), 1)).alias("active"),
                           F.avg(F.when(recent_withdrawal, hours)).alias("mean_hours_to_withdrawal"))
    return per.withColumn("mean_hours_to_withdrawal", F.lit(None).cast("double")).unionByName(overall)


def active_consents(consents: DataFrame) -> DataFrame:
    keyed = consents.withColumn("user_id", clean_id("user_id"))
    key = ["user_id", "consent_type", "jurisdiction"]
    latest = Window.partitionBy(*key).orderBy(F.col("granted_timestamp").desc(), F.col("id").desc())
    return (keyed.withColumn("_n", F.row_number().over(latest)).withColumn("history", F.count("*").over(
        Window.partitionBy(*key))).where(F.col("_n") == 1)
        .select(*key, (F.col("is_active") & F.col("withdrawn_timestamp").isNull()).alias("active"),
                "granted_timestamp", "policy_version", "history"))


def bulk_consent_check(people: DataFrame, consents: DataFrame, consent_type: str = "behavioral_analysis",
                       jurisdiction: str = "EU") -> DataFrame:
    ids = people.select(clean_id("person_id").alias("person_id")).distinct()
    holders = (consents.where((F.col("consent_type") == consent_type) & (F.col("jurisdiction") == jurisdiction)
                              & F.col("is_active") & F.col("withdrawn_timestamp").isNull())
               .select(clean_id("user_id").alias("person_id")).distinct().withColumn("has_consent", F.lit(True)))
    return ids.join(holders, "person_id", "left").select(
        "person_id", F.coalesce("has_consent", F.lit(False)).alias("has_consent"))


def audit_report(audit: DataFrame, start=None, end=None) -> DataFrame:
    rows = audit
    if start is not None:
        rows = rows.where(F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        rows = rows.where(F.col("ts") <= F.lit(end).cast("timestamp"))
    actions = rows.groupBy(F.lit("action_type").alias("dimension"), F.col("action_type").alias("value")).agg(
        F.count("*").alias("entries"))
    bases = rows.groupBy(F.lit("legal_basis").alias("dimension"),
                         F.coalesce("legal_basis", F.lit("none")).alias("value")).agg(F.count("*").alias("entries"))
    categories = (rows.select("id", F.explode(F.array_distinct(F.from_json("data_categories", "array<string>")))
                              .alias("value"))
                  .groupBy(F.lit("data_category").alias("dimension"), "value").agg(F.count("*").alias("entries")))
    return actions.unionByName(bases).unionByName(categories)


def audit_coverage(audit: DataFrame, hours: int = 24) -> DataFrame:
    now = audit.select(F.max("ts")).scalar()
    window = audit.where((F.col("ts") > now - F.expr(f"INTERVAL {int(hours)} HOURS")) & (F.col("ts") <= now))
    return window.agg(F.count("*").alias("entries"),
                      F.count_distinct(F.date_trunc("hour", "ts")).cast("int").alias("hours_covered")).withColumn(
        "coverage", F.col("hours_covered") / float(hours))


def audit_trail(audit: DataFrame, user_id: str | None = None, days: int = 30) -> DataFrame:
    if user_id is None:
        user = (audit.where(F.col("target_user_id").isNotNull()).groupBy("target_user_id").count()
                .orderBy(F.col("count").desc(), F.col("target_user_id").asc()).limit(1)
                .select("target_user_id").scalar())
    else:
        user = F.lit(user_id)
    now = audit.select(F.max("ts")).scalar()
    return (audit.where((F.col("ts") > now - F.expr(f"INTERVAL {int(days)} DAYS"))
                        & ((F.col("actor_user_id") == user) | (F.col("target_user_id") == user)))
            .select("id", "ts", "actor_user_id", "target_user_id", "action_type", "resource_type")
            .orderBy(F.col("ts").desc(), F.col("id").asc()))


def request_subjects(dsar: DataFrame, request_type: str, exclude_rejected: bool = False) -> DataFrame:
    rows = dsar.where(F.col("request_type") == request_type)
    if exclude_rejected:
        rows = rows.where(_status() != "rejected")
    return rows.select(clean_id("user_id").alias("person_id")).distinct()


def subject_access_export(dsar: DataFrame, people: DataFrame, events: DataFrame, consents: DataFrame,
                          tickets: DataFrame) -> DataFrame:
    """One document per access-request subject: profile, events, consents and tickets.

    Each side is cut to the subjects first (semi-join), then aggregated per
    person; arrays are sorted by their leading struct fields.
    """
    subjects = request_subjects(dsar, "access")
    profile = latest_people(people).join(subjects, "person_id", "left_semi").select(
        "person_id", F.struct("person_id", "full_name", "department", "clearance_level").alias("profile"))
    ev = (events.join(subjects, "person_id", "left_semi").groupBy("person_id")
          .agg(F.array_sort(F.collect_list(F.struct("ts", "event_id", "door_id", "access_result"))).alias("_e")))
    cs = (consents.withColumn("person_id", clean_id("user_id")).join(subjects, "person_id", "left_semi")
          .groupBy("person_id").agg(F.array_sort(F.collect_list(F.struct(
              "granted_timestamp", "id", "consent_type", "jurisdiction", "is_active", "withdrawn_timestamp"))).alias("_c")))
    tk = (tickets.withColumn("person_id", clean_id("person_id")).join(subjects, "person_id", "left_semi")
          .groupBy("person_id").agg(F.array_sort(F.collect_list(F.struct("created_at", "ticket_id", "status")))
                                    .alias("_t")))
    joined = (subjects.join(profile, "person_id", "left").join(ev, "person_id", "left")
              .join(cs, "person_id", "left").join(tk, "person_id", "left"))
    empty = F.array()
    return joined.select(
        "person_id", "profile",
        F.coalesce(F.transform("_e", lambda s: F.struct(s["event_id"].alias("event_id"), s["ts"].alias("ts"),
                                                        s["door_id"].alias("door_id"),
                                                        s["access_result"].alias("access_result"))),
                   empty.cast("array<struct<event_id:string,ts:timestamp,door_id:string,access_result:string>>"))
        .alias("events"),
        F.coalesce(F.transform("_c", lambda s: F.struct(
            s["consent_type"].alias("consent_type"), s["jurisdiction"].alias("jurisdiction"),
            s["is_active"].alias("is_active"), s["granted_timestamp"].alias("granted_timestamp"),
            s["withdrawn_timestamp"].alias("withdrawn_timestamp"))),
            empty.cast("array<struct<consent_type:string,jurisdiction:string,is_active:boolean,"
                       "granted_timestamp:timestamp,withdrawn_timestamp:timestamp>>")).alias("consents"),
        F.coalesce(F.transform("_t", lambda s: F.struct(s["ticket_id"].alias("ticket_id"),
                                                        s["created_at"].alias("created_at"),
                                                        s["status"].alias("status"))),
                   empty.cast("array<struct<ticket_id:string,created_at:timestamp,status:string>>")).alias("tickets"))


def write_subject_documents(documents: DataFrame, out_dir: str) -> None:
    """One JSON document (line) per subject."""
    documents.write.mode("overwrite").json(out_dir)


def write_erasure(rewritten: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write all tables of an erasure run below ``out_dir`` and read them back."""
    for name, rows in rewritten.items():
        rows.write.parquet(f"{out_dir}/{name}")
    return {name: rows.sparkSession.read.parquet(f"{out_dir}/{name}") for name, rows in rewritten.items()}


def _masked(col: str) -> Column:
    return F.when(F.col(col).isNotNull(), F.concat(F.lit("ANON_"), F.substring(F.col(col), -4, 4)))


def _pseudonym(col: str) -> Column:
    """'ANON_' plus the last four characters of the cleaned id."""
    return F.concat(F.lit("ANON_"), F.substring(clean_id(col), -4, 4))


def _rewrite(df: DataFrame, erase: Column, replacements: dict[str, Column]) -> DataFrame:
    """Replace the given columns on rows where ``erase`` holds; keep column order and other values."""
    return df.select(*[F.when(erase, replacements[c]).otherwise(F.col(c)).alias(c) if c in replacements
                       else F.col(c) for c in df.columns])


def _mark_subjects(df: DataFrame, id_col: str, subjects: DataFrame) -> tuple[DataFrame, Column]:
    marked = subjects.select(F.col("person_id").alias("_subject"), F.lit(True).alias("_erase"))
    joined = df.join(marked, clean_id(id_col) == F.col("_subject"), "left")
    return joined, F.coalesce(F.col("_erase"), F.lit(False))


def erase_access_log(access_log: DataFrame, subjects: DataFrame) -> DataFrame:
    """Rewrite landed events: subjects' person and badge ids pseudonymised, other rows untouched."""
    joined, erase = _mark_subjects(access_log, "person_id", subjects)
    rewritten = _rewrite(joined, erase, {"person_id": _pseudonym("person_id"), "badge_id": _masked("badge_id")})
    return rewritten.select(*access_log.columns)


def erase_subjects(dsar: DataFrame, people: DataFrame, access_log: DataFrame, consents: DataFrame,
                   erased_at=None) -> dict[str, DataFrame]:
    """All rewrites of one erasure run: people, consents, access log and one audit entry per subject."""
    subjects = request_subjects(dsar, "erasure", exclude_rejected=True)
    when = F.lit(erased_at).cast("timestamp") if erased_at is not None else F.current_timestamp()
    p, erase_p = _mark_subjects(people, "person_id", subjects)
    people_out = _rewrite(p, erase_p, {"person_id": _pseudonym("person_id"), "full_name": F.lit("REDACTED"),
                                       "badge_id": _masked("badge_id"), "employee_id": _masked("employee_id")})
    c, erase_c = _mark_subjects(consents, "user_id", subjects)
    consents_out = _rewrite(c, erase_c, {"is_active": F.lit(False),
                                         "withdrawn_timestamp": F.coalesce(F.col("withdrawn_timestamp"), when)})
    audit = subjects.select(F.expr("uuid()").alias("id"), when.alias("ts"), F.lit("svc-erasure").alias("actor_user_id"),
                            F.col("person_id").alias("target_user_id"), F.lit("erasure").alias("action_type"),
                            F.lit("person").alias("resource_type"), F.col("person_id").alias("resource_id"))
    return {"people": people_out.select(*people.columns), "consent_log": consents_out.select(*consents.columns),
            "access_log": erase_access_log(access_log, subjects), "audit_log": audit}
