"""Dashboard summaries over canonical events: totals, rankings, distributions.

All of them are one or two hash aggregations with map-side partial
aggregation; global steps run only over the small aggregated results
(hours of day, days, people, doors), never over raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portcullis.functions.events import is_denied, is_granted


def _granted() -> Column:
    return F.sum(is_granted()).cast("long")


def _denied() -> Column:
    return F.sum(is_denied()).cast("long")


def as_of(events: DataFrame, ts: str = "ts") -> Column:
    """Latest event time as a scalar subquery (evaluated once, no join)."""
    return events.select(F.max(ts)).scalar()


def top_values(counts: DataFrame, value: str, count: str, k: int) -> Column:
    """The k values with the largest counts (ties: smaller value first), as an array.

    ``orderBy().limit()`` plans as a distributed top-k; only k rows reach the
    final array, which is read back as a scalar subquery.
    """
    top = (counts.where(F.col(value).isNotNull())
           .orderBy(F.col(count).desc(), F.col(value).asc()).limit(k)
           .agg(F.sort_array(F.collect_list(F.struct((-F.col(count)).alias("c"), F.col(value).alias("v"))))
                .alias("top")))
    return top.select(F.transform("top", lambda s: s["v"])).scalar()


def access_analysis(events: DataFrame) -> DataFrame:
    agg = events.agg(F.count("*").alias("total"), _granted().alias("granted"), _denied().alias("denied"),
                     F.to_date(F.min("ts")).alias("first_date"), F.to_date(F.max("ts")).alias("last_date"))
    return agg.select(
        "total", F.coalesce("granted", F.lit(0)).alias("granted"), F.coalesce("denied", F.lit(0)).alias("denied"),
        F.when(F.col("total") == 0, 0.0).otherwise(F.col("granted") / F.col("total")).alias("success_rate"),
        "first_date", "last_date",
        (F.datediff("last_date", "first_date") + 1).alias("range_days"))


def daily_trend(events: DataFrame) -> DataFrame:
    return (events.groupBy(F.to_date("ts").alias("event_date"))
            .agg(F.count("*").alias("total"), _granted().alias("granted"), _denied().alias("denied"),
                 F.count_distinct("person_id").alias("unique_people"),
                 F.count_distinct("door_id").alias("unique_doors"))
            .withColumn("success_rate", F.round(100.0 * F.col("granted") / F.col("total"), 2)))


def dashboard_summary(events: DataFrame, days: int = 30) -> DataFrame:
    recent = events.where(F.col("ts") > as_of(events) - F.expr(f"INTERVAL {int(days)} DAYS"))
    agg = recent.agg(F.count("*").alias("total_events"),
                     F.count_distinct("person_id").alias("unique_people"),
                     F.count_distinct("door_id").alias("unique_doors"),
                     F.coalesce(_granted(), F.lit(0).cast("long")).alias("granted"),
                     F.coalesce(_denied(), F.lit(0).cast("long")).alias("denied"))
    return agg.withColumn("success_rate", F.when(F.col("total_events") == 0, 0.0)
                          .otherwise(F.col("granted") / F.col("total_events")))


def hourly_distribution(events: DataFrame, days: int | None = None) -> DataFrame:
    if days is not None:
        events = events.where(F.col("ts") > as_of(events) - F.expr(f"INTERVAL {int(days)} DAYS"))
    hours = events.groupBy(F.hour("ts").alias("hour_of_day")).agg(
        F.count("*").alias("events"), _granted().alias("granted"))
    # At most 24 rows reach this window.
    peak = Window.orderBy(F.col("events").desc(), F.col("hour_of_day").asc())
    return hours.withColumn("is_peak", F.row_number().over(peak) == 1)


def weekday_distribution(events: DataFrame) -> DataFrame:
    return (events.groupBy(F.weekday("ts").alias("day_of_week"))
            .agg(F.date_format(F.min("ts"), "EEEE").alias("day_name"), F.count("*").alias("events"),
                 _granted().alias("granted"), _denied().alias("denied")))


def user_activity(events: DataFrame) -> DataFrame:
    people = (events.where(F.col("person_id").isNotNull()).groupBy("person_id")
              .agg(F.count("*").alias("events"), _granted().alias("granted"), F.max("ts").alias("last_access")))
    ranking = Window.orderBy(F.col("events").desc(), F.col("person_id").asc())
    return people.withColumn("rank", F.row_number().over(ranking))


def door_activity(events: DataFrame, doors: DataFrame) -> DataFrame:
    per_door = (events.where(F.col("door_id").isNotNull()).groupBy("door_id")
                .agg(F.count("*").alias("events"), _granted().alias("granted"),
                     F.count_distinct("person_id").alias("unique_people")))
    ranked = per_door.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("door_id").asc())))
    return (ranked.join(doors.select("door_id", "facility_id"), "door_id", "left")
            .select("door_id", "facility_id", "events", "granted", "unique_people", "rank"))


def facility_stats(events: DataFrame, doors: DataFrame) -> DataFrame:
    located = events.join(doors.select("door_id", "facility_id"), "door_id")
    by_hour = located.groupBy("facility_id", F.hour("ts").alias("hour")).agg(
        F.count("*").alias("events"), _granted().alias("granted"))
    busiest = Window.partitionBy("facility_id").orderBy(F.col("events").desc(), F.col("hour").asc())
    return (by_hour.withColumn("busiest_hour", F.first("hour").over(busiest))
            .groupBy("facility_id")
            .agg(F.sum("events").alias("events"), F.sum("granted").alias("granted"),
                 F.first("busiest_hour").alias("busiest_hour"))
            .select("facility_id", "events", "granted", (F.col("granted") / F.col("events")).alias("success_rate"),
                    "busiest_hour"))


def _classify_by_quantiles(counts: DataFrame, high: str, mid: str, low: str) -> DataFrame:
    q20 = counts.select(F.percentile("events", F.lit(0.2))).scalar()
    q80 = counts.select(F.percentile("events", F.lit(0.8))).scalar()
    return counts.withColumn("class", F.when(F.col("events") > q80, high)
                             .when(F.col("events") < q20, low).otherwise(mid))


def user_classes(events: DataFrame) -> DataFrame:
    counts = events.where(F.col("person_id").isNotNull()).groupBy("person_id").agg(F.count("*").alias("events"))
    return _classify_by_quantiles(counts, "power", "regular", "occasional")


def door_classes(events: DataFrame) -> DataFrame:
    counts = events.where(F.col("door_id").isNotNull()).groupBy("door_id").agg(F.count("*").alias("events"))
    return _classify_by_quantiles(counts, "high", "normal", "low")


def upload_summary(events: DataFrame, top_k: int = 10) -> DataFrame:
    people = events.groupBy("person_id").agg(F.count("*").alias("n"))
    doors = events.groupBy("door_id").agg(F.count("*").alias("n"))
    totals = events.agg(
        F.count("*").alias("total_events"), F.count_distinct("person_id").alias("unique_people"),
        F.count_distinct("door_id").alias("unique_doors"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"), F.coalesce(_granted(), F.lit(0).cast("long")).alias("granted"),
        F.coalesce(_denied(), F.lit(0).cast("long")).alias("denied"))
    return totals.select("*", top_values(people, "person_id", "n", top_k).alias("top_people"),
                         top_values(doors, "door_id", "n", top_k).alias("top_doors"))


def failed_access_report(events: DataFrame, top_k: int = 3) -> DataFrame:
    denied = events.where(F.col("access_result") == "Denied")
    totals = events.agg(F.count("*").alias("events"), F.coalesce(_denied(), F.lit(0).cast("long")).alias("denials"))
    by = {name: denied.groupBy(F.col(col).alias("v")).agg(F.count("*").alias("n"))
          for name, col in (("people", "person_id"), ("doors", "door_id"))}
    hours = denied.groupBy(F.hour("ts").alias("v")).agg(F.count("*").alias("n"))
    rate = F.when(F.col("events") == 0, 0.0).otherwise(F.col("denials") / F.col("events"))
    return totals.select(
        "denials", rate.alias("denial_rate"),
        top_values(by["people"], "v", "n", top_k).alias("top_people"),
        top_values(by["doors"], "v", "n", top_k).alias("top_doors"),
        top_values(hours, "v", "n", top_k).alias("top_hours"),
        F.when(rate > 0.5, "high").when(rate > 0.2, "medium").otherwise("low").alias("risk"))


def interaction_pairs(events: DataFrame) -> DataFrame:
    return (events.where(F.col("person_id").isNotNull() & F.col("door_id").isNotNull())
            .groupBy("person_id", "door_id")
            .agg(F.count("*").alias("events"), _granted().alias("granted"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def time_bucket_counts(events: DataFrame, doors: DataFrame | None = None, width: str = "1 hour",
                       facility_id: str | None = None, door_id: str | None = None) -> DataFrame:
    """Counts per epoch-aligned bucket of ``width``, optionally for one facility / door."""
    if door_id is not None:
        events = events.where(F.col("door_id") == door_id)
    if facility_id is not None:
        events = events.join(doors.where(F.col("facility_id") == facility_id).select("door_id"), "door_id", "left_semi")
    return (events.groupBy(F.window("ts", width)["start"].alias("bucket_start"))
            .agg(F.count("*").alias("events"), _granted().alias("granted"), _denied().alias("denied")))


def facility_bucket_counts(events: DataFrame, doors: DataFrame,
                           widths: tuple[str, ...] = ("5 minutes", "1 hour")) -> DataFrame:
    """Event and grant counts per (bucket width, bucket start, facility)."""
    located = events.join(doors.select("door_id", "facility_id"), "door_id")
    parts = [located.groupBy(F.lit(w).alias("bucket_width"), F.window("ts", w)["start"].alias("bucket_start"),
                             "facility_id").agg(F.count("*").alias("events"), _granted().alias("granted"))
             for w in widths]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def sliding_bucket_sum(events: DataFrame, buckets: int = 24) -> DataFrame:
    hourly = events.groupBy(F.window("ts", "1 hour")["start"].alias("bucket_start")).agg(
        F.count("*").alias("events"))
    # One row per existing hour: small enough for a single ordered window.
    trailing = Window.orderBy("bucket_start").rowsBetween(-(buckets - 1), 0)
    return hourly.withColumn("window_sum", F.sum("events").over(trailing))


def daily_spike_annotations(events: DataFrame, sds: float = 2.0) -> DataFrame:
    daily = events.groupBy(F.to_date("ts").alias("event_date")).agg(F.count("*").alias("events"))
    mean = daily.select(F.avg("events")).scalar()
    sd = daily.select(F.stddev_pop("events")).scalar()
    return (daily.where((sd > 0) & (F.abs(F.col("events") - mean) > sds * sd))
            .select("event_date", "events",
                    F.when(F.col("events") > mean, "Spike").otherwise("Drop").alias("direction"),
                    (100.0 * (F.col("events") - mean) / mean).alias("percent")))


def approx_distinct_daily(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per-day HLL sketches (mergeable); lgK 14 gives about 0.8 % standard error."""
    sketches = daily_sketches(events, lg_config_k)
    return sketches.select(
        "event_date", "events",
        *[F.hll_sketch_estimate(f"{c}_sketch").alias(f"approx_{c}") for c in ("people", "doors", "badges")])


def daily_sketches(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One row per date with mergeable HLL sketches of people, doors and badges."""
    return events.groupBy(F.to_date("ts").alias("event_date")).agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("person_id", lg_config_k).alias("people_sketch"),
        F.hll_sketch_agg("door_id", lg_config_k).alias("doors_sketch"),
        F.hll_sketch_agg("badge_id", lg_config_k).alias("badges_sketch"))


def weekly_from_daily_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into weekly distinct estimates without rescanning events."""
    return sketches.groupBy(F.date_trunc("week", "event_date").cast("date").alias("week_start")).agg(
        F.sum("events").alias("events"),
        *[F.hll_sketch_estimate(F.hll_union_agg(f"{c}_sketch")).alias(f"approx_{c}")
          for c in ("people", "doors", "badges")])


def facility_local_hours(events: DataFrame, doors: DataFrame, facilities: DataFrame) -> DataFrame:
    zones = doors.select("door_id", "facility_id").join(facilities.select("facility_id", "timezone"), "facility_id")
    return (events.join(zones, "door_id")
            .groupBy("facility_id", F.hour(F.from_utc_timestamp("ts", F.col("timezone"))).alias("local_hour"))
            .agg(F.count("*").alias("events"), _granted().alias("granted")))


def door_hold_percentiles(events: DataFrame, doors: DataFrame, percents: tuple[int, ...] = (95, 99)) -> DataFrame:
    """Nearest-rank percentiles of hold-open time (non-negative values) per door type."""
    values = (events.where(F.col("door_held_open_time") >= 0)
              .join(doors.select("door_id", "door_type"), "door_id")
              .select("door_type", "door_held_open_time"))
    return metric_summary(values, "door_type", "door_held_open_time", percents)


def column_selectivity(events: DataFrame, columns: tuple[str, ...] = (
        "event_id", "ts", "person_id", "door_id", "badge_id", "access_result", "badge_status",
        "device_status")) -> DataFrame:
    """Distinct share of each column: columns above 0.1 suit clustering, low ones partitioning."""
    rows = F.count("*")
    agg = events.agg(rows.alias("rows"), *[F.count_distinct(c).alias(c) for c in columns])
    stacked = agg.select("rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("distinct_values")) for c in columns])).alias("s"))
    return stacked.select(
        "s.column_name", "s.distinct_values", "rows",
        (F.col("s.distinct_values") / F.col("rows")).alias("selectivity"),
        (F.col("s.distinct_values") / F.col("rows") > 0.1).alias("high_selectivity"))


def metric_summary(values: DataFrame, key: str, value: str, percents: tuple[int, ...] = (95, 99)) -> DataFrame:
    """Per key: count, mean, min, max and nearest-rank percentiles (value at position floor(n * p / 100)).

    Values are counted per distinct value first, so the ordered window runs
    over distinct values of a key, not over raw rows.
    """
    v = values.select(F.col(key).alias("_k"), F.col(value).alias("v")).where(F.col("v").isNotNull())
    stats = v.groupBy("_k").agg(F.count("*").alias("n"), F.avg("v").alias("mean"), F.min("v").alias("min"),
                                F.max("v").alias("max"))
    counts = v.groupBy("_k", "v").agg(F.count("*").alias("c"))
    upto = Window.partitionBy("_k").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = counts.withColumn("cum", F.sum("c").over(upto)).join(stats.select("_k", "n"), "_k")
    out = stats
    for p in percents:
        position = F.least(F.floor(F.col("n") * p / 100), F.col("n") - 1)
        out = out.join(cumulative.where(F.col("cum") > position).groupBy("_k").agg(F.min("v").alias(f"p{p}")), "_k")
    return out.select(F.col("_k").alias(key), "n", "mean", "min", "max", *[f"p{p}" for p in percents])


def behaviour_summary(events: DataFrame, paths: int = 3) -> DataFrame:
    """One row on the whole history, with the most travelled pairs of person and door."""
    pairs = events.where("person_id is not null and door_id is not null").groupBy("person_id", "door_id").agg(F.count("*").alias("count"))
    top = pairs.orderBy(F.desc("count"), "person_id", "door_id").limit(paths)
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("less"), "person_id", "door_id", "count")))
    common = top.agg(F.transform(ordered, lambda p: F.struct(p.person_id.alias("person_id"), p.door_id.alias("door_id"), p["count"].alias("count")))).scalar()
    denied = F.count_if(F.col("access_result") == "Denied")
    return events.agg(F.count("*").alias("events"), F.count_distinct("person_id").alias("unique_users"), F.count_distinct("door_id").alias("unique_doors"),
                      F.coalesce(F.try_divide(denied, F.count("*")), F.lit(0.0)).alias("denied_rate"), F.min("ts").alias("first_event"),
                      F.max("ts").alias("last_event")).withColumn("common_paths", common)
