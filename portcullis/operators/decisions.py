"""Re-evaluate recorded access events against the rule tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portcullis.functions.events import clean_id


def _rules_by_key(rules: DataFrame, *keys: str) -> DataFrame:
    """The rule rows of each key as a list, so that an event meets its rules in one join and stays one row."""
    values = [c for c in rules.columns if c not in keys]
    return rules.dropna(subset=list(keys)).groupBy(*keys).agg(F.collect_set(F.struct(*values)).alias("_rules"))


def decided_events(events: DataFrame, doors: DataFrame, facilities: DataFrame, permissions: DataFrame,
                   blocklist: DataFrame, restrictions: DataFrame) -> DataFrame:
    """``events`` with ``decision`` and ``reason``, the first failing rule: blocklisted, lockdown, no_permission, time_restricted.

    An event without a person or door matches no rule row and is denied.
    """
    ts = F.col("ts")
    blocked = (blocklist.select(clean_id("person_id").alias("person_id"), "blocked_at").dropna()
               .groupBy("person_id").agg(F.min("blocked_at").alias("_blocked_at")))
    permitted = _rules_by_key(permissions.select(clean_id("person_id").alias("person_id"), F.trim("door_id").alias("door_id"),
                                                 "valid_from", "valid_to"), "person_id", "door_id")
    allowed_times = _rules_by_key(restrictions.select("door_id", "start_second", "end_second", "days_of_week"), "door_id")
    second = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)

    def valid(rule: Column) -> Column:
        return ((rule.valid_from.isNull() | (rule.valid_from <= ts)) & (rule.valid_to.isNull() | (rule.valid_to >= ts)))

    def open_now(rule: Column) -> Column:
        in_window = (F.when(rule.end_second >= rule.start_second, second.between(rule.start_second, rule.end_second))
                     .otherwise((second >= rule.start_second) | (second <= rule.end_second)))
        return (rule.days_of_week.isNull() | F.array_contains(rule.days_of_week, F.weekday(ts))) & in_window

    lockdown = (doors.select("door_id", "facility_id")
                .join(facilities.select("facility_id", "lockdown_active"), "facility_id", "left")
                .select("door_id", F.coalesce("lockdown_active", F.lit(False)).alias("_lockdown")))
    flagged = (events.join(permitted.withColumnRenamed("_rules", "_permissions"), ["person_id", "door_id"], "left")
               .join(blocked, "person_id", "left").join(allowed_times.withColumnRenamed("_rules", "_times"), "door_id", "left")
               .join(lockdown, "door_id", "left"))
    reason = (F.when(F.col("_blocked_at") <= ts, "blocklisted")
              .when(F.coalesce(F.col("_lockdown"), F.lit(False)), "lockdown")
              .when(~F.coalesce(F.exists("_permissions", valid), F.lit(False)), "no_permission")
              .when(F.col("_times").isNotNull() & ~F.coalesce(F.exists("_times", open_now), F.lit(False)), "time_restricted"))
    return flagged.select(*events.columns, F.when(reason.isNull(), "Granted").otherwise("Denied").alias("decision"),
                          reason.alias("reason"))


def access_decisions(events: DataFrame, doors: DataFrame, facilities: DataFrame, permissions: DataFrame,
                     blocklist: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Decision, first failing rule and agreement with the recorded outcome, per event with a person and a door."""
    base = (events.select("event_id", "person_id", "door_id", "ts", "access_result")
            .where(F.col("person_id").isNotNull() & F.col("door_id").isNotNull()))
    return (decided_events(base, doors, facilities, permissions, blocklist, restrictions)
            .select("event_id", "person_id", "door_id", "decision", "reason",
                    (F.col("decision") == F.col("access_result")).alias("matches")))
