"""Reviews for auditors and investigators: permissions, case files, cloned badges and visitors on their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portcullis.functions.events import clean_id
from portcullis.operators.dimensions import people_current
from portcullis.operators.windows import band_join_buckets, drop_frame_columns, frame_targets, trailing_frames


def permission_review(permissions: DataFrame, events: DataFrame, recent_days: int = 90) -> DataFrame:
    """Every person and door with a permission or a granted event, and whether the permission is used or missing."""
    now = events.select(F.max("ts")).scalar()
    valid = (F.col("valid_from").isNull() | (F.col("valid_from") <= now)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= now))
    pair = ["person_id", "door_id"]
    held = (permissions.select(clean_id("person_id").alias("person_id"), F.trim("door_id").alias("door_id"), valid.alias("valid"))
            .dropna(subset=pair).groupBy(pair).agg(F.count("*").alias("permissions"), F.bool_or("valid").alias("permitted")))
    used = events.where("access_result = 'Granted'").dropna(subset=pair).groupBy(pair).agg(
        F.count_if(F.col("ts") > now - F.expr(f"INTERVAL {int(recent_days)} DAYS")).alias("granted_90d"), F.max("ts").alias("last_granted"))
    permitted, recent, none = F.coalesce("permitted", F.lit(False)), F.coalesce("granted_90d", F.lit(0)) > 0, F.lit(0).cast("long")
    finding = (F.when(permitted & recent, "in_use").when(permitted, "unused").when(recent, "no_permission").otherwise("lapsed"))
    return held.join(used, pair, "full").select(*pair, F.coalesce("permissions", none).alias("permissions"), F.coalesce("granted_90d", none).alias("granted_90d"),
                                                "last_granted", finding.alias("finding"))


def badge_clone_suspects(events: DataFrame, doors: DataFrame, facilities: DataFrame, minutes: int = 15) -> DataFrame:
    """Events whose badge was used on another campus at most ``minutes`` before, with the latest such use.

    A first pass over short frames per badge finds the few suspects; only these look up the other use.
    """
    campus = doors.select("door_id", "facility_id").join(facilities.select("facility_id", "campus_id"), "facility_id").select("door_id", "campus_id")
    uses = events.select("event_id", F.trim("badge_id").alias("badge_id"), "ts", "door_id").where("badge_id is not null").join(campus, "door_id").drop("door_id")
    rows, frame = trailing_frames(uses, ["badge_id"], minutes * 60)
    alone = (F.min("campus_id").over(frame) == F.col("campus_id")) & (F.max("campus_id").over(frame) == F.col("campus_id"))
    suspects = drop_frame_columns(rows.withColumn("_alone", alone).where(frame_targets() & ~F.col("_alone"))).drop("_alone")
    bucket, near = band_join_buckets("ts", minutes * 60)
    others = uses.select("badge_id", bucket.alias("_bucket"), F.struct("ts", "event_id", "campus_id").alias("other"))
    waited = F.unix_micros("ts") - F.unix_micros("other.ts")
    pairs = suspects.withColumn("_bucket", F.explode(near)).join(others, ["badge_id", "_bucket"]).where(
        (F.col("other.campus_id") != F.col("campus_id")) & waited.between(0, minutes * 60_000_000))
    best = F.min(F.struct(waited.alias("waited"), "other.event_id", "other.campus_id"))
    return pairs.groupBy("event_id", "badge_id", "ts", "campus_id").agg(best.alias("best")).select(
        "event_id", "badge_id", "ts", "campus_id", F.col("best.event_id").alias("other_event_id"), F.col("best.campus_id").alias("other_campus_id"))


def unaccompanied_visitors(events: DataFrame, doors: DataFrame, people: DataFrame) -> DataFrame:
    """Granted events of visitors at facilities where their host was not granted access that day."""
    visitors = people_current(people).where("is_visitor").select("person_id", clean_id("host_person_id").alias("host_person_id"))
    granted = events.where("access_result = 'Granted'").join(doors.select("door_id", "facility_id"), "door_id").select(
        "event_id", "ts", "person_id", "facility_id", F.to_date("ts").alias("_day"))
    present = granted.select(F.col("person_id").alias("host_person_id"), "facility_id", "_day").join(
        visitors.select("host_person_id").distinct(), "host_person_id", "left_semi").distinct()
    return (granted.join(visitors, "person_id").join(present, ["host_person_id", "facility_id", "_day"], "left_anti")
            .select("event_id", "ts", "person_id", "host_person_id", "facility_id"))


def incident_case_files(tickets: DataFrame, events: DataFrame, minutes: int = 10) -> DataFrame:
    """Each ticket with all other events at its door or by its person within ``minutes`` of its event."""
    fields = ("event_id", "ts", "person_id", "door_id", "access_result")
    rows = events.select(*fields)
    cases = tickets.select("ticket_id", "event_id").join(rows, "event_id").select("ticket_id", F.struct(*fields).alias("case"), F.col("ts").alias("event_ts"))
    bucket, near = band_join_buckets("event_ts", minutes * 60)
    wanted = cases.withColumn("_bucket", F.explode(near))
    bucketed = rows.withColumn("_bucket", band_join_buckets("ts", minutes * 60)[0])
    same_door = F.col("door_id") == F.col("case.door_id")
    by_door = wanted.join(bucketed.withColumnRenamed("_bucket", "_at"), (F.col("_bucket") == F.col("_at")) & same_door)
    by_person = wanted.join(bucketed.withColumnRenamed("_bucket", "_at"), (F.col("_bucket") == F.col("_at")) & (F.col("person_id") == F.col("case.person_id"))).where(
        ~F.coalesce(same_door, F.lit(False)))
    apart = F.abs(F.unix_micros("ts") - F.unix_micros("event_ts"))
    related = by_door.unionByName(by_person).where((apart <= minutes * 60_000_000) & (F.col("event_id") != F.col("case.event_id")))
    found = related.groupBy("ticket_id").agg(F.array_sort(F.collect_list(F.struct("ts", "event_id", "person_id", "door_id", "access_result"))).alias("found"),
                                             F.count_if(F.col("access_result") == "Denied").alias("denials"))
    person = clean_id("person_id")
    times = tickets.where(person.isNotNull()).groupBy(person.alias("_person")).agg(F.array_sort(F.collect_list("created_at")).alias("_times"))
    earlier = F.size(F.filter("_times", lambda t: t < F.col("created_at")))
    ordered = F.transform(F.coalesce("found", F.array().cast("array<struct<ts:timestamp,event_id:string,person_id:string,door_id:string,access_result:string>>")),
                          lambda e: F.struct(*[e[name].alias(name) for name in fields]))
    return (tickets.select("ticket_id", person.alias("_person"), "created_at").join(cases.select("ticket_id", "event_ts"), "ticket_id", "left")
            .join(found, "ticket_id", "left").join(times, "_person", "left")
            .select("ticket_id", "event_ts", ordered.alias("related"), F.coalesce("denials", F.lit(0)).cast("long").alias("denials"),
                    F.when(F.col("_times").isNotNull(), earlier).otherwise(0).cast("long").alias("earlier_tickets")))
