"""Typing and walking sessions compared with a person's first session of the same kind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portcullis.functions.events import clean_id

MAX_DEVIATION = {"typing": 0.1, "gait": 0.2}


def typing_features() -> Column:
    """How long each key is held, then the time from each key's release to the next press."""
    keys = F.filter("keys", lambda k: k.press.isNotNull() & k.release.isNotNull())
    held = F.transform(keys, lambda k: k.release - k.press)
    between = F.transform(F.slice(keys, F.lit(2), F.greatest(F.size(keys) - 1, F.lit(0))), lambda k, n: k.press - F.get(keys, n).release)
    return F.when(F.size(keys) > 0, F.concat(held, between))


def gait_features() -> Column:
    """Mean stride, step time and sway over the steps that have one."""
    def mean(name: str) -> Column:
        known = F.filter(F.col(f"steps.{name}"), lambda v: v.isNotNull())
        return F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda total, v: total + v) / F.size(known))

    means = F.array(mean("stride"), mean("step_time"), mean("sway"))
    return F.when(~F.exists(means, lambda m: m.isNull()), means)


def biometric_deviations(sessions: DataFrame) -> DataFrame:
    """How far each later session is from the person's first one, and whether that is too far.

    Features are compared one by one up to the end of the shorter list; the summed differences are divided by
    the session's own number of features.  Sessions without features are skipped, also as first ones,
    and so are sessions without a person.
    """
    kinds = F.array(F.struct(F.lit("typing").alias("kind"), typing_features().alias("features")),
                    F.struct(F.lit("gait").alias("kind"), gait_features().alias("features")))
    rows = (sessions.select(clean_id("person_id").alias("person_id"), "session_id", "recorded_at", F.explode(kinds).alias("k"))
            .select("k.kind", "session_id", "person_id", "recorded_at", "k.features").where("features is not null"))
    first = rows.groupBy("kind", "person_id").agg(F.min(F.struct("recorded_at", "session_id", "features")).alias("first"))
    later = rows.join(first, ["kind", "person_id"]).where(F.struct("recorded_at", "session_id") > F.struct("first.recorded_at", "first.session_id"))
    apart = F.zip_with("features", "first.features", lambda a, b: F.coalesce(F.abs(a - b), F.lit(0.0)))
    deviation = F.aggregate(apart, F.lit(0.0), lambda total, d: total + d) / F.size("features")
    limit = F.when(F.col("kind") == "typing", MAX_DEVIATION["typing"]).otherwise(MAX_DEVIATION["gait"])
    return later.withColumn("deviation", deviation).select("kind", "session_id", "person_id", "recorded_at", "deviation",
                                                           (F.col("deviation") > limit).alias("is_anomaly"))
