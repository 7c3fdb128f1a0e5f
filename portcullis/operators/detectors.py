"""Security pattern detectors over canonical events.

Statistics over people, hours or days are computed on the aggregated rows
(one per person / hour / day) and read back as scalar subqueries, so no
detector collects events to the driver or into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portcullis.operators.dimensions import latest_people
from portcullis.operators.windows import drop_frame_columns, frame_targets, trailing_frames

# Default split between the training (baseline) and test periods.
DEFAULT_SPLIT = "2025-02-20"


def _split(split: str | dt.date) -> Column:
    return F.to_timestamp(F.lit(str(split)))


def denied(events: DataFrame) -> DataFrame:
    return events.where(F.col("access_result") == "Denied")


def critical_door_denials(events: DataFrame, doors: DataFrame, people: DataFrame) -> DataFrame:
    critical = doors.where(F.col("is_critical")).select("door_id", "required_clearance")
    clearance = latest_people(people).select("person_id", "clearance_level")
    return (denied(events).join(critical, "door_id").join(clearance, "person_id")
            .where(F.col("clearance_level") < F.col("required_clearance"))
            .select("event_id", "ts", "person_id", "door_id", "clearance_level", "required_clearance"))


def rapid_denials_span(events: DataFrame, min_count: int = 3, seconds: int = 60) -> DataFrame:
    """People whose denials all together number >= min_count and fit in ``seconds``."""
    per_person = (denied(events).where(F.col("person_id").isNotNull()).groupBy("person_id")
                  .agg(F.count("*").alias("denials"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    span = F.unix_micros("last_ts") - F.unix_micros("first_ts")
    return per_person.where((F.col("denials") >= min_count) & (span <= seconds * 1_000_000))


def rapid_denial_bursts(events: DataFrame, min_count: int = 3, seconds: int = 60) -> DataFrame:
    """Denied events with at least ``min_count`` denials of the person in [ts - seconds, ts]."""
    base = denied(events).where(F.col("person_id").isNotNull()).select("event_id", "person_id", "ts")
    rows, frame = trailing_frames(base, ["person_id"], seconds)
    counted = rows.withColumn("in_window", F.count("*").over(frame)).where(frame_targets())
    return drop_frame_columns(counted).where(F.col("in_window") >= min_count)


def person_hour_baselines(events: DataFrame, split: str = DEFAULT_SPLIT) -> DataFrame:
    return (events.where((F.col("ts") < _split(split)) & F.col("person_id").isNotNull())
            .groupBy("person_id")
            .agg(F.avg(F.hour("ts")).alias("mean_hour"), F.stddev_pop(F.hour("ts")).alias("std_hour"),
                 F.count("*").alias("events")))


def odd_time_access(events: DataFrame, split: str = DEFAULT_SPLIT, sds: float = 2.0) -> DataFrame:
    """First test-period access per person at an hour far from the person's baseline."""
    baselines = person_hour_baselines(events, split).select("person_id", "mean_hour", "std_hour")
    test = events.where(F.col("ts") >= _split(split)).select("person_id", "event_id", "ts",
                                                             F.hour("ts").alias("hour"))
    scored = test.join(baselines, "person_id")
    odd = scored.where(((F.col("std_hour") == 0) & (F.col("hour") != F.col("mean_hour")))
                       | ((F.col("std_hour") > 0) & (F.abs(F.col("hour") - F.col("mean_hour")) > sds * F.col("std_hour"))))
    first = Window.partitionBy("person_id").orderBy("ts", "event_id")
    return (odd.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1)
            .select("person_id", "event_id", "ts", "hour", "mean_hour", "std_hour"))


def security_threats(events: DataFrame, doors: DataFrame, people: DataFrame,
                     split: str = DEFAULT_SPLIT) -> DataFrame:
    """All pattern detectors in one threat table."""
    critical = critical_door_denials(events, doors, people).select(
        F.lit("critical_door_denial").alias("threat_type"), "person_id", "event_id", "ts")
    rapid = rapid_denials_span(events).select(
        F.lit("rapid_denied_access").alias("threat_type"), "person_id",
        F.lit(None).cast("string").alias("event_id"), F.col("last_ts").alias("ts"))
    odd = odd_time_access(events, split).select(
        F.lit("odd_time_access").alias("threat_type"), "person_id", "event_id", "ts")
    return critical.unionByName(rapid).unionByName(odd)


def activity_bursts(events: DataFrame, quantile: float = 0.95) -> DataFrame:
    attempts = events.where(F.col("person_id").isNotNull()).groupBy("person_id").agg(
        F.count("*").alias("attempts"))
    q = attempts.select(F.percentile("attempts", F.lit(quantile))).scalar()
    mean = attempts.select(F.avg("attempts")).scalar()
    sd = attempts.select(F.stddev_pop("attempts")).scalar()
    z = F.when(sd == 0, 0.0).otherwise((F.col("attempts") - mean) / sd)
    return (attempts.where(F.col("attempts") > q).withColumn("z_score", z)
            .withColumn("severity", F.when(F.col("z_score") >= 4, "critical").when(F.col("z_score") >= 3.5, "high")
                        .when(F.col("z_score") >= 3, "medium").otherwise("low")))


def unusual_hours(events: DataFrame, threshold: float = 2.0) -> DataFrame:
    limit = min(max(threshold, 2.0), 5.0)
    hours = events.groupBy(F.hour("ts").alias("hour_of_day")).agg(F.count("*").alias("events"))
    total = hours.select(F.sum("events")).scalar()
    n_hours = hours.select(F.count("*")).scalar()
    mean = hours.select(F.avg("events")).scalar()
    sd = hours.select(F.stddev_pop("events")).scalar()
    z = F.try_divide(F.col("events") - mean, sd)
    return (hours.where((total >= 5) & (n_hours >= 2) & (sd > 0))
            .withColumn("z_score", z).where(F.abs(F.col("z_score")) > limit))


def seasonal_threshold_anomalies(events: DataFrame, split: str = DEFAULT_SPLIT, sds: float = 3.0) -> DataFrame:
    """Daily volume against per-month thresholds (mean + sds * population sd) fitted before ``split``."""
    daily = events.groupBy(F.to_date("ts").alias("event_date")).agg(F.count("*").alias("value"))
    fitted = daily.where(F.col("event_date") < F.to_date(F.lit(split)))
    monthly = fitted.groupBy(F.month("event_date").alias("month")).agg(
        (F.avg("value") + sds * F.stddev_pop("value")).alias("month_threshold"))
    overall = fitted.select(F.avg("value") + sds * F.stddev_pop("value")).scalar()
    return (daily.join(monthly, F.month("event_date") == F.col("month"), "left")
            .select("event_date", "value", F.coalesce("month_threshold", overall).alias("threshold"))
            .withColumn("is_anomaly", F.col("value") > F.col("threshold")))


def monthly_risk_flags(tickets: DataFrame, quantile: float = 0.95) -> DataFrame:
    with_month = tickets.select("ticket_id", F.month("created_at").alias("month"), "threat_score")
    thresholds = with_month.groupBy("month").agg(F.percentile("threat_score", F.lit(quantile)).alias("threshold"))
    return (with_month.join(thresholds, "month")
            .select("ticket_id", "month", "threat_score", "threshold",
                    (F.col("threat_score") > F.col("threshold")).alias("flagged")))


def risk_level(score: Column) -> Column:
    return (F.when(score >= 75, "critical").when(score >= 50, "high").when(score >= 25, "medium").otherwise("low"))


def facility_daily_risk(events: DataFrame, doors: DataFrame) -> DataFrame:
    """Denied share per facility and day, combined into a risk score.

    The score averages three parts (anomaly, pattern, behaviour) times a
    context factor; only the anomaly part is measured here, the others are
    zero and the factor one.
    """
    located = events.join(doors.select("door_id", "facility_id"), "door_id")
    daily = located.groupBy("facility_id", F.to_date("ts").alias("event_date")).agg(
        F.count("*").alias("events"), F.sum((F.col("access_result") == "Denied").cast("int")).alias("denied"))
    anomaly = 100.0 * F.col("denied") / F.col("events")
    return (daily.select("facility_id", "event_date", "events", anomaly.alias("anomaly_score"))
            .withColumn("risk_score", F.bround(F.col("anomaly_score") / 3.0, 2))
            .withColumn("level", risk_level(F.col("risk_score"))))


def learned_resource_deviations(events: DataFrame, split: str = DEFAULT_SPLIT) -> DataFrame:
    people = events.where(F.col("person_id").isNotNull())
    training = people.where(F.col("ts") < _split(split))
    learned = training.where(F.col("door_id").isNotNull()).select("person_id", "door_id").distinct()
    tested = (people.where((F.col("ts") >= _split(split)) & F.col("door_id").isNotNull())
              .select("person_id", "door_id").distinct())
    new = (tested.join(training.select("person_id").distinct(), "person_id", "left_semi")
           .join(learned, ["person_id", "door_id"], "left_anti"))
    return new.groupBy("person_id").agg(F.array_sort(F.collect_list("door_id")).alias("new_doors")).select(
        "person_id", "new_doors", F.size("new_doors").alias("new_door_count"))


def coaccess_groups(events: DataFrame) -> DataFrame:
    """People grouped by their exact set of used doors."""
    per_person = (events.where(F.col("person_id").isNotNull()).groupBy("person_id")
                  .agg(F.array_sort(F.collect_set("door_id")).alias("doors")))
    return per_person.groupBy("doors").agg(
        F.array_sort(F.collect_list("person_id")).alias("people"), F.count("*").alias("group_size"))


def audit_source_anomalies(audit: DataFrame, recent_days: int = 30) -> DataFrame:
    """Audit entries of the last ``recent_days`` from an actor or source address unseen before.

    Frequencies of actors and source addresses are learned on the entries
    before the recent period; a recent entry scores 1 when its actor or
    address was never seen, else 1 minus the mean of their shares of the
    most frequent actor / address count.
    """
    now = audit.select(F.max("ts")).scalar()
    start = now - F.expr(f"INTERVAL {int(recent_days)} DAYS")
    history = audit.where(F.col("ts") <= start)
    actors = history.groupBy("actor_user_id").agg(F.count("*").alias("actor_n"))
    sources = history.where(F.col("source_ip").isNotNull()).groupBy("source_ip").agg(F.count("*").alias("ip_n"))
    top_actor = actors.select(F.max("actor_n")).scalar()
    top_ip = sources.select(F.max("ip_n")).scalar()
    recent = (audit.where(F.col("ts") > start).join(actors, "actor_user_id", "left")
              .join(sources, "source_ip", "left"))
    unseen = F.col("actor_n").isNull() | (F.col("source_ip").isNotNull() & F.col("ip_n").isNull())
    familiar = (F.col("actor_n") / top_actor + F.coalesce(F.col("ip_n") / top_ip, F.lit(1.0))) / 2.0
    return recent.select(
        "id", "ts", "actor_user_id", "source_ip", F.col("actor_n").isNotNull().alias("actor_seen"),
        (F.col("source_ip").isNull() | F.col("ip_n").isNotNull()).alias("ip_seen"),
        F.when(unseen, 1.0).otherwise(1.0 - familiar).alias("anomaly_score"), unseen.alias("is_anomaly"))


def context_modifier(storm: Column, nearby_events: Column, sentiment: Column) -> Column:
    """Multiplier from context: a storm adds 0.1, each nearby event 0.05 (at most 0.2), sentiment -1..1 adds
    minus a tenth of it (negative mood raises risk)."""
    return (1.0 + F.when(storm, 0.1).otherwise(0.0) + F.least(F.lit(0.2), 0.05 * F.coalesce(nearby_events, F.lit(0)))
            - 0.1 * F.coalesce(sentiment, F.lit(0.0)))


def risk_score(anomaly: Column, pattern: Column, behaviour: Column, modifier: Column | None = None,
               clamp: bool = False) -> Column:
    """Mean of the three part scores times the context modifier, rounded half-even to 2 decimals."""
    score = (F.coalesce(anomaly, F.lit(0.0)) + F.coalesce(pattern, F.lit(0.0)) + F.coalesce(behaviour, F.lit(0.0))) / 3.0
    if modifier is not None:
        score = score * modifier
    if clamp:
        score = F.least(F.lit(100.0), F.greatest(F.lit(0.0), score))
    return F.bround(score, 2)
