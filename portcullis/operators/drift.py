"""Drift metrics, experiment assignment and evaluation, fairness of scores.

Distribution comparisons run on counts per distinct value: cumulative
shares come from one ordered window per monitored column over its distinct
values, never over raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portcullis.functions.events import clean_id
from portcullis.functions.stats import chi2_p_value_1df, t_test_p_value
from portcullis.operators.detectors import DEFAULT_SPLIT
from portcullis.operators.dimensions import capitalized, latest_people

ZERO_SHARE = 1e-6


def monitored_values(events: DataFrame, split: str = DEFAULT_SPLIT) -> DataFrame:
    """Long table (column_name, period, v) of the monitored columns, base before ``split``."""
    period = F.when(F.col("ts") < F.to_timestamp(F.lit(split)), "base").otherwise("live")
    hold = events.where(F.col("door_held_open_time").isNotNull()).select(
        F.lit("door_held_open_time").alias("column_name"), period.alias("period"),
        F.col("door_held_open_time").cast("double").alias("v"))
    hour = events.select(F.lit("hour").alias("column_name"), period.alias("period"),
                         F.hour("ts").cast("double").alias("v"))
    return hold.unionByName(hour)


def psi(values: DataFrame, bins: int = 10) -> DataFrame:
    """Population stability index over equal-width bins of the base range."""
    ranges = values.where(F.col("period") == "base").groupBy("column_name").agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = F.col("hi") - F.col("lo")
    binned = (values.join(ranges, "column_name")
              .where(F.col("v").between(F.col("lo"), F.col("hi")))
              .withColumn("bin", F.when(width == 0, 0)
                          .otherwise(F.least(F.floor((F.col("v") - F.col("lo")) / width * bins), F.lit(bins - 1)))))
    counts = binned.groupBy("column_name", "bin").pivot("period", ["base", "live"]).count()
    all_bins = ranges.select("column_name", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    full = all_bins.join(counts, ["column_name", "bin"], "left").fillna(0, ["base", "live"])
    totals = Window.partitionBy("column_name")
    shares = full.select("column_name", F.try_divide(F.col("base"), F.sum("base").over(totals)).alias("b"),
                         F.try_divide(F.col("live"), F.sum("live").over(totals)).alias("l"))
    fixed = shares.select("column_name", *[F.when((F.col(c) == 0) | F.col(c).isNull(), ZERO_SHARE)
                                           .otherwise(F.col(c)).alias(c) for c in ("b", "l")])
    return fixed.groupBy("column_name").agg(F.sum((F.col("l") - F.col("b")) * F.log(F.col("l") / F.col("b")))
                                            .alias("psi"))


def ks_wasserstein(values: DataFrame) -> DataFrame:
    """Kolmogorov-Smirnov statistic and Wasserstein distance of base vs live."""
    counts = values.groupBy("column_name", "v").pivot("period", ["base", "live"]).count().fillna(0, ["base", "live"])
    totals = counts.groupBy("column_name").agg(F.sum("base").alias("nb"), F.sum("live").alias("nl"))
    upto = Window.partitionBy("column_name").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    cdf = (counts.join(totals, "column_name")
           .withColumn("gap", F.abs(F.try_divide(F.sum("base").over(upto), F.col("nb"))
                                   - F.try_divide(F.sum("live").over(upto), F.col("nl"))))
           .withColumn("next_v", F.lead("v").over(Window.partitionBy("column_name").orderBy("v"))))
    return cdf.groupBy("column_name").agg(
        F.max("gap").alias("ks"),
        F.coalesce(F.sum(F.col("gap") * (F.col("next_v") - F.col("v"))), F.lit(0.0)).alias("wasserstein"))


def drift_metrics(events: DataFrame, split: str = DEFAULT_SPLIT) -> DataFrame:
    values = monitored_values(events, split)
    return psi(values).join(ks_wasserstein(values), "column_name").select("column_name", "psi", "ks", "wasserstein")


def drift_alerts(metrics: DataFrame, threshold: float = 0.1) -> DataFrame:
    long = metrics.select("column_name", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("psi", "ks", "wasserstein")])).alias("m"))
    return long.select("column_name", "m.metric", "m.value").where(F.col("value") > threshold)


def feature_drift(events: DataFrame, split: str = DEFAULT_SPLIT, limit: float = 3.0) -> DataFrame:
    period = F.when(F.col("ts") < F.to_timestamp(F.lit(split)), "base").otherwise("live")
    hour = F.hour("ts")
    parts = [("hour", hour.cast("double")),
             ("is_after_hours", (~hour.between(9, 17)).cast("double")),
             ("access_denied", (F.col("access_result") == "Denied").cast("double")),
             ("door_held_open_time", F.col("door_held_open_time"))]
    long = events.select(period.alias("period"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), value.alias("x")) for name, value in parts])).alias("f"))
    stats = (long.where(F.col("f.x").isNotNull()).groupBy("f.feature")
             .agg(F.avg(F.when(F.col("period") == "base", F.col("f.x"))).alias("base_mean"),
                  F.stddev_pop(F.when(F.col("period") == "base", F.col("f.x"))).alias("base_sd"),
                  F.avg(F.when(F.col("period") == "live", F.col("f.x"))).alias("live_mean")))
    score = (F.when(F.col("base_sd") == 0, F.when(F.col("live_mean") == F.col("base_mean"), 0.0)
                    .otherwise(float("inf")))
             .otherwise(F.abs(F.col("live_mean") - F.col("base_mean")) / F.col("base_sd")))
    return stats.select("feature", "base_mean", "base_sd", "live_mean", score.alias("score")).withColumn(
        "drifted", F.col("score") > limit)


def hash_bucket(col: Column) -> Column:
    """Stable share in [0, 1): first 13 hex digits of the MD5 of the text, over 16^13."""
    return F.conv(F.substring(F.md5(col), 1, 13), 16, 10).cast("long").cast("double") / float(16 ** 13)


def ab_assignment(people: DataFrame, weights: tuple[tuple[str, float], ...] = (("control", 0.5),
                                                                              ("treatment", 0.5))) -> DataFrame:
    """Variant per person from cumulative traffic weights over the hash bucket."""
    ids = people.select(clean_id("person_id").alias("person_id")).distinct()
    bucket = hash_bucket(F.col("person_id"))
    variant, upper = None, 0.0
    for name, weight in weights:
        upper += weight
        variant = (F.when(bucket < upper, name) if variant is None else variant.when(bucket < upper, name))
    variant = variant.otherwise(weights[-1][0])
    return ids.select("person_id", bucket.alias("bucket"), variant.alias("variant"))


def ab_evaluation(people: DataFrame, events: DataFrame, alpha: float = 0.05, min_n: int = 30) -> DataFrame:
    """Grant rate by chi-square (Yates), hold time by Welch t, and whether to promote treatment."""
    assigned = events.join(ab_assignment(people), "person_id")
    granted = (F.col("access_result") == "Granted").cast("double")
    by_variant = assigned.groupBy("variant").agg(
        F.count("*").alias("n"), F.sum(granted).alias("g"),
        F.count("door_held_open_time").alias("hn"), F.avg("door_held_open_time").alias("hm"),
        F.var_samp("door_held_open_time").alias("hv"))
    wide = by_variant.agg(*[F.max(F.when(F.col("variant") == v, F.col(c))).alias(f"{c}_{v[0]}")
                            for v in ("control", "treatment") for c in ("n", "g", "hn", "hm", "hv")])
    n_c, n_t, g_c, g_t = F.col("n_c"), F.col("n_t"), F.col("g_c"), F.col("g_t")
    total, granted_all = n_c + n_t, g_c + g_t
    cells = [(g_c, F.try_divide(n_c * granted_all, total)), (n_c - g_c, F.try_divide(n_c * (total - granted_all), total)),
             (g_t, F.try_divide(n_t * granted_all, total)), (n_t - g_t, F.try_divide(n_t * (total - granted_all), total))]
    chi2 = sum((F.try_divide(F.pow(F.greatest(F.abs(o - e) - 0.5, F.lit(0.0)), 2), e) for o, e in cells), F.lit(0.0))
    se2 = F.try_divide(F.col("hv_t"), F.col("hn_t")) + F.try_divide(F.col("hv_c"), F.col("hn_c"))
    t = F.try_divide(F.col("hm_t") - F.col("hm_c"), F.sqrt(se2))
    dof = F.try_divide(F.pow(se2, 2), F.try_divide(F.pow(F.try_divide(F.col("hv_t"), F.col("hn_t")), 2), F.col("hn_t") - 1)
                       + F.try_divide(F.pow(F.try_divide(F.col("hv_c"), F.col("hn_c")), 2), F.col("hn_c") - 1))
    rows = wide.select(F.explode(F.array(
        F.struct(F.lit("grant_rate").alias("metric"), F.try_divide(g_c, n_c).alias("control_value"),
                 F.try_divide(g_t, n_t).alias("treatment_value"), n_c.alias("n_control"), n_t.alias("n_treatment"),
                 chi2.alias("statistic"), F.lit(None).cast("double").alias("dof")),
        F.struct(F.lit("hold_time").alias("metric"), F.col("hm_c").alias("control_value"),
                 F.col("hm_t").alias("treatment_value"), F.col("hn_c").alias("n_control"),
                 F.col("hn_t").alias("n_treatment"), t.alias("statistic"), dof.alias("dof")))).alias("r")).select("r.*")
    p = F.when(F.col("metric") == "grant_rate", chi2_p_value_1df(F.col("statistic"))).otherwise(
        t_test_p_value(F.col("statistic"), F.col("dof")))
    return rows.withColumn("p_value", p).select(
        "metric", "control_value", "treatment_value", "n_control", "n_treatment", "statistic", "p_value",
        ((F.col("p_value") < alpha) & (F.col("treatment_value") > F.col("control_value"))
         & (F.col("n_control") >= min_n) & (F.col("n_treatment") >= min_n)).alias("promote"))


def fairness_metrics(tickets: DataFrame, people: DataFrame, cutoff: int = 50) -> DataFrame:
    departments = latest_people(people).select("person_id", capitalized("department").alias("department"))
    resolved = (tickets.where(F.col("resolution_type").isNotNull())
                .select(clean_id("person_id").alias("person_id"),
                        (F.col("resolution_type") == "true_positive").alias("y_true"),
                        (F.col("threat_score") >= cutoff).alias("y_pred")))
    labelled = resolved.join(departments, "person_id", "left").withColumn(
        "group", F.coalesce("department", F.lit("Unknown")))
    metrics = [F.count("*").alias("n"), F.avg((F.col("y_pred") == F.col("y_true")).cast("double")).alias("accuracy"),
               F.avg(F.col("y_pred").cast("double")).alias("selection_rate")]
    groups = labelled.groupBy("group").agg(*metrics)
    overall = labelled.agg(*metrics).select(F.lit("__all__").alias("group"), "*")
    acc_gap = groups.select(F.max("accuracy") - F.min("accuracy")).scalar()
    sel_gap = groups.select(F.max("selection_rate") - F.min("selection_rate")).scalar()
    return groups.unionByName(overall).select("*", acc_gap.alias("accuracy_gap"), sel_gap.alias("selection_gap"))


def classification_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                           group: str | None = None) -> DataFrame:
    """Accuracy, precision and recall of 0/1 predictions, overall or per group."""
    y, p = F.col(label).cast("int"), F.col(prediction).cast("int")
    aggs = [F.count("*").alias("n"), F.avg((y == p).cast("double")).alias("accuracy"),
            F.try_divide(F.sum(y * p), F.sum(p)).cast("double").alias("precision"),
            F.try_divide(F.sum(y * p), F.sum(y)).cast("double").alias("recall")]
    return scored.groupBy(group).agg(*aggs) if group else scored.agg(*aggs)


def metric_regression(current: DataFrame, baseline: DataFrame, tolerance: float = 0.05,
                      relative: bool = False) -> DataFrame:
    """Metrics of a model version against the previous one: flagged when they drop beyond ``tolerance``."""
    names = ("accuracy", "precision", "recall")
    pairs = current.select(F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("current"))
                                               for m in names])).alias("c")).select("c.*")
    base_pairs = baseline.select(F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("baseline"))
                                                     for m in names])).alias("b")).select("b.*")
    drop = F.col("baseline") - F.col("current")
    limit = F.col("baseline") * tolerance if relative else F.lit(tolerance)
    return pairs.join(base_pairs, "metric").withColumn("regressed", drop > limit)


def threshold_drift(values: DataFrame, value: str, threshold: str, tolerance: float = 0.1,
                    ratio_limit: float = 1.2) -> DataFrame:
    """Prediction drift (mean |value - threshold| above ``tolerance``) and ratio drift (any value / threshold > limit)."""
    return values.agg(
        F.avg(F.abs(F.col(value) - F.col(threshold))).alias("mean_gap"),
        F.max(F.try_divide(F.col(value), F.col(threshold))).alias("max_ratio")).select(
        "mean_gap", "max_ratio", (F.col("mean_gap") > tolerance).alias("prediction_drift"),
        (F.col("max_ratio") > ratio_limit).alias("ratio_drift"))


def model_version_regression(predictions: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Accuracy, precision and recall of each model version, compared with the version before it.

    Versions are numbers separated by dots and compare number by number; other version texts are left out.
    """
    version = F.trim("model_version")
    rows = predictions.where(F.col("score").isNotNull() & F.col("label").isNotNull() & version.rlike(r"^[0-9]+(\.[0-9]+)*$")).select(
        F.trim("model_name").alias("model_name"), version.alias("model_version"), (F.col("score") >= threshold).alias("predicted"), "label")
    hits = F.count_if(F.col("predicted") & F.col("label"))

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    metrics = rows.groupBy("model_name", "model_version").agg(
        F.count("*").alias("predictions"), share(F.count_if(F.col("predicted") == F.col("label")), F.count("*")).alias("accuracy"),
        share(hits, F.count_if("predicted")).alias("precision"), share(hits, F.count_if("label")).alias("recall"))
    order = Window.partitionBy("model_name").orderBy(F.transform(F.split("model_version", r"\."), lambda n: n.cast("decimal(38,0)")), "model_version")
    worse = F.lit(False)
    for metric in ("accuracy", "precision", "recall"):
        worse = worse | F.coalesce(F.col(metric) < F.lag(metric).over(order), F.lit(False))
    return metrics.select("*", F.lag("model_version").over(order).alias("previous_version"), worse.alias("regressed"))
