"""Environment context for security events: reader readings near denials."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portcullis.operators.detectors import risk_level
from portcullis.operators.windows import band_join_buckets

SENSOR_FAULT = -999.0


def clean_readings(readings: DataFrame) -> DataFrame:
    """Temperature -999 (sensor fault) as null; humidity given in percent scaled to 0-1."""
    return (readings.withColumn("temperature", F.when(F.col("temperature") != SENSOR_FAULT, F.col("temperature")))
            .withColumn("humidity", F.when(F.col("humidity") > 1, F.col("humidity") / 100.0)
                        .otherwise(F.col("humidity"))))


def security_events(events: DataFrame, doors: DataFrame) -> DataFrame:
    """Denied events at doors with a reader; threat level = the door's required clearance."""
    readers = doors.where(F.col("device_id").isNotNull()).select(
        "door_id", "device_id", F.col("required_clearance").alias("threat_level"))
    return events.where(F.col("access_result") == "Denied").join(readers, "door_id").select(
        "event_id", "device_id", "ts", "threat_level")


def reading_pairs(security: DataFrame, readings: DataFrame, seconds: int = 30) -> DataFrame:
    """Every (security event, reading) of one device with |reading ts - event ts| <= seconds.

    A band join planned as an equi-join on (device, time bucket): the
    event side is exploded over its three neighbouring buckets.
    """
    ev_bucket, ev_neighbours = band_join_buckets("ts", seconds)
    rd_bucket, _ = band_join_buckets("reading_ts", seconds)
    left = security.select("*", F.explode(ev_neighbours).alias("_bucket"))
    right = readings.select(F.col("device_id").alias("_device"), "reading_id", F.col("ts").alias("reading_ts"),
                            "temperature", "humidity").withColumn("_bucket", rd_bucket)
    joined = left.join(right, (left["device_id"] == right["_device"]) & (left["_bucket"] == right["_bucket"]))
    delta = F.abs(F.unix_micros("reading_ts") - F.unix_micros("ts"))
    return joined.where(delta <= seconds * 1_000_000).drop("_device", "_bucket")


def context_alerts(events: DataFrame, doors: DataFrame, readings: DataFrame, seconds: int = 30) -> DataFrame:
    """One alert per denied event with readings nearby: latest reading, match count, confidence."""
    pairs = reading_pairs(security_events(events, doors), clean_readings_for_alerts(readings), seconds)
    latest = F.max_by(F.struct("temperature", "humidity"), F.struct("reading_ts", "reading_id"))
    alerts = pairs.groupBy("event_id", "device_id", "ts", "threat_level").agg(
        latest.alias("latest"), F.count("*").alias("match_count"))
    return alerts.select(
        "event_id", "device_id", "ts", "threat_level", F.col("latest.temperature").alias("temperature"),
        F.col("latest.humidity").alias("humidity"), "match_count",
        F.least(F.lit(1.0), F.col("threat_level") / 10.0 + 0.1 * F.col("match_count")).alias("confidence"))


def clean_readings_for_alerts(readings: DataFrame) -> DataFrame:
    """Alerts keep humidity as stored; only the temperature fault code is removed."""
    return readings.withColumn("temperature", F.when(F.col("temperature") != SENSOR_FAULT, F.col("temperature")))


def context_feature_matrix(events: DataFrame, readings: DataFrame, density_rows: int = 3) -> DataFrame:
    hour = F.date_trunc("hour", "ts").alias("hour_start")
    access = events.groupBy(hour).agg(F.count("*").alias("events"),
                                      F.sum((F.col("access_result") == "Denied").cast("long")).alias("denials"))
    env = clean_readings(readings).groupBy(hour).agg(F.avg("temperature").alias("mean_temperature"),
                                                     F.avg("humidity").alias("mean_humidity"))
    hours = access.join(env, "hour_start", "full_outer").select(
        "hour_start", F.coalesce("events", F.lit(0).cast("long")).alias("events"),
        F.coalesce("denials", F.lit(0).cast("long")).alias("denials"),
        F.coalesce("mean_temperature", F.lit(0.0)).alias("mean_temperature"),
        F.coalesce("mean_humidity", F.lit(0.0)).alias("mean_humidity"))
    # One row per hour of the span: a single ordered window is small.
    trailing = Window.orderBy("hour_start").rowsBetween(-(density_rows - 1), 0)
    return hours.withColumn("event_density", F.avg("events").over(trailing))


def counts_around(events: DataFrame, moments: DataFrame, minutes: int = 30) -> DataFrame:
    """Events and denials of a facility within ``minutes`` of each distinct (facility_id, at) of ``moments``, both ends included.

    The count is the difference of two running totals, so no event is paired with a moment.  Totals run within an hour
    of a facility; the hours before are added from one row per facility and hour.
    """
    wide = minutes * 60_000_000
    stamp = F.unix_micros("at")
    # At equal times, a start comes before the events and an end after them.
    ends = moments.where("facility_id is not null and at is not null").select("facility_id", "at").distinct().select(
        "facility_id", "at", F.explode(F.array(F.struct((stamp - wide).alias("micros"), F.lit(0).alias("turn"), F.lit(-1).alias("sign")),
                                               F.struct((stamp + wide).alias("micros"), F.lit(2).alias("turn"), F.lit(1).alias("sign")))).alias("end"))
    totals = events.where("facility_id is not null").groupBy("facility_id", F.unix_micros("ts").alias("micros")).agg(
        F.count("*").alias("events"), F.count_if(F.col("access_result") == "Denied").alias("denied"))
    none = F.lit(0).cast("long")
    steps = totals.select("facility_id", F.lit(None).cast("timestamp").alias("at"), "micros", F.lit(1).alias("turn"), F.lit(0).alias("sign"), "events", "denied").unionByName(
        ends.select("facility_id", "at", "end.*", none.alias("events"), none.alias("denied"))).withColumn("hour", F.expr("micros div 3600000000"))
    within = Window.partitionBy("facility_id", "hour").orderBy("micros", "turn").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("facility_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = steps.groupBy("facility_id", "hour").agg(F.sum("events").alias("e"), F.sum("denied").alias("d"))
    earlier = hours.select("facility_id", "hour", *[F.coalesce(F.sum(c).over(before), none).alias(f"{c}_before") for c in ("e", "d")])
    running = steps.withColumns({"e": F.sum("events").over(within), "d": F.sum("denied").over(within)}).where("sign <> 0")
    return running.join(earlier, ["facility_id", "hour"]).groupBy("facility_id", "at").agg(
        F.sum(F.col("sign") * (F.col("e") + F.col("e_before"))).alias("events"), F.sum(F.col("sign") * (F.col("d") + F.col("d_before"))).alias("denied"))


def weather_access_spikes(events: DataFrame, doors: DataFrame, observations: DataFrame, minutes: int = 30, spike: int = 20) -> DataFrame:
    """Access volume around each weather observation of a facility; a spike has at least ``spike`` events."""
    located = events.join(doors.select("door_id", "facility_id"), "door_id")
    weather = observations.where("kind = 'weather'").withColumn("at", F.col("observed_at"))
    counts = counts_around(located, weather, minutes)
    none = F.lit(0).cast("long")
    return weather.join(counts, ["facility_id", "at"], "left").select(
        "observation_id", "facility_id", "observed_at", F.lower(F.trim("condition")).alias("condition"), F.coalesce("events", none).alias("events"),
        F.coalesce("denied", none).alias("denied"), (F.coalesce("events", none) >= spike).alias("is_spike"))


def context_weighted_risk(daily_risk: DataFrame, observations: DataFrame) -> DataFrame:
    """Daily facility risk raised by storms, public events nearby and a bad mood in posts, lowered by a good one.

    ``daily_risk`` has facility_id, event_date and risk_score; each of its rows stays, with or without context.
    """
    day = F.to_date("observed_at")
    storms = observations.where("kind = 'weather'").groupBy("facility_id", day.alias("event_date")).agg(
        F.bool_or(F.lower(F.trim("condition")).isin("storm", "extreme")).alias("storm"))
    days = F.sequence(day, F.greatest(day, F.to_date("ends_at")))
    nearby = observations.where("kind = 'public_event'").select("facility_id", F.explode(days).alias("event_date")).groupBy("facility_id", "event_date").agg(
        F.count("*").alias("nearby"))
    moods = observations.where("kind = 'post'").groupBy("facility_id", day.alias("event_date")).agg(F.avg("sentiment").alias("mood"))
    rows = daily_risk
    for part in (storms, nearby, moods):
        rows = rows.join(part, ["facility_id", "event_date"], "left")
    modifier = (1.0 + F.when(F.col("storm"), 0.1).otherwise(0.0) + F.least(F.lit(0.2), 0.05 * F.coalesce("nearby", F.lit(0)))
                + F.when(F.col("mood").isNull(), 0.0).when(F.col("mood") < -1e-9, 0.1).otherwise(-0.05))
    return (rows.withColumn("modifier", modifier).withColumn("final_risk", F.bround(F.col("risk_score") * F.col("modifier"), 2))
            .select("facility_id", "event_date", F.col("risk_score").alias("base_risk"), "modifier", "final_risk", risk_level(F.col("final_risk")).alias("level")))


# How far a degree, a public event and a full point of sentiment above their means shift the daily threshold.
THRESHOLD_WEIGHTS = {"temperature": 0.5, "event_density": 2.0, "social_sentiment": 1.0}


def context_adjusted_thresholds(daily: DataFrame, observations: DataFrame, split: str = "2025-02-20") -> DataFrame:
    """Seasonal thresholds shifted by how the day's context differs from its mean before ``split``.

    ``daily`` has event_date, value and the seasonal threshold.  A value that is missing, or has no mean, shifts nothing.
    """
    def of(kind: str) -> Column:
        return F.col("kind") == kind

    context = observations.groupBy(F.to_date("observed_at").alias("event_date")).agg(
        F.avg(F.when(of("weather"), F.col("temperature"))).alias("temperature"), F.count_if(of("public_event")).cast("double").alias("event_density"),
        F.avg(F.when(of("post"), F.col("sentiment"))).alias("social_sentiment"))
    rows = daily.join(context, "event_date", "left").withColumn("event_density", F.coalesce("event_density", F.lit(0.0)))
    past = rows.where(F.col("event_date") < F.to_date(F.lit(split)))
    threshold = F.col("seasonal_threshold")
    for name, weight in THRESHOLD_WEIGHTS.items():
        threshold = threshold + F.coalesce(weight * (F.col(name) - past.select(F.avg(name)).scalar()), F.lit(0.0))
    return rows.select("event_date", "value", "seasonal_threshold", threshold.alias("threshold"), (F.col("value") > threshold).alias("is_anomaly"))
