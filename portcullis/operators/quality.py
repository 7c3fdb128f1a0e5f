"""Quality of the landed access log: validation rules, profiles, fingerprints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portcullis.functions.events import TIMESTAMP_TEXT, fingerprint, is_json_object, normalized_result
from portcullis.operators.summaries import top_values

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def data_quality_report(access_log: DataFrame, field: str = "door_held_open_time") -> DataFrame:
    """Missing share, exact duplicate rows, outlier share and a score, over the log as landed."""
    columns = access_log.columns
    nulls = sum((F.col(c).isNull().cast("long") for c in columns), F.lit(0).cast("long"))
    totals = access_log.agg(F.count("*").alias("rows"), F.sum(nulls).alias("null_cells"),
                            F.avg(field).alias("mean"), F.stddev_pop(field).alias("sd"))
    distinct_rows = access_log.distinct().select(F.count("*")).scalar()
    mean, sd = totals.select("mean").scalar(), totals.select("sd").scalar()
    outliers = access_log.where(F.col(field).isNotNull()).agg(
        F.avg(F.when((sd > 0) & (F.abs(F.col(field) - mean) > 3 * sd), 1.0).otherwise(0.0)).alias("r"))
    missing = F.try_divide(F.col("null_cells"), F.col("rows") * len(columns))
    duplicates = F.col("rows") - distinct_rows
    outlier_ratio = F.coalesce(outliers.select("r").scalar(), F.lit(0.0))
    return totals.select(
        "rows", missing.alias("missing_ratio"), duplicates.alias("duplicate_rows"),
        outlier_ratio.alias("outlier_ratio"),
        F.greatest(F.lit(0.0), 100 - 100 * missing - 10 * F.try_divide(duplicates, F.col("rows"))).alias("quality_score"),
        (missing > 0.1).alias("missing_alert"), (outlier_ratio > 0.01).alias("outlier_alert"))


def _as_text(col: str, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.TimestampType):
        return F.date_format(col, TIMESTAMP_TEXT)
    if isinstance(dtype, T.BooleanType):
        return F.when(F.col(col), "true").when(~F.col(col), "false")
    return F.col(col).cast("string")


def column_profile(df: DataFrame, top_k: int = 10) -> DataFrame:
    """Type, nulls, exact distinct count, numeric range and top values of every column.

    The values of each column are counted on their own, so a task holds the
    distinct values of one column only; columnar files are read one column at
    a time.  The shuffled counts answer both the distinct count and the top
    values.  Rows and numeric ranges come from one aggregate over the table;
    an empty table has no profile.
    """
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)}
    totals = df.agg(F.count("*").alias("rows"), *[
        F.struct(F.avg(c).cast("double").alias("mean"), F.min(c).cast("double").alias("min"), F.max(c).cast("double").alias("max"))
        .alias(f"range_{c}") for c in df.columns if c in numeric])

    def profile(f: T.StructField) -> DataFrame:
        counts = (df.select(_as_text(f.name, f.dataType).alias("value")).where(F.col("value").isNotNull())
                  .groupBy("value").agg(F.count("*").alias("n")))
        tops, stats = F.lit(None).cast("array<string>"), [F.lit(None).cast("double")] * 3
        if f.name in numeric:
            stats = [totals.select(F.col(f"`range_{f.name}`.{k}")).scalar() for k in ("mean", "min", "max")]
        else:
            tops = top_values(counts, "value", "n", top_k)
        return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("known"), F.count("*").alias("distinct_count")).select(
            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
            (totals.select("rows").scalar() - F.col("known")).alias("null_count"), "distinct_count",
            stats[0].alias("mean"), stats[1].alias("min"), stats[2].alias("max"), tops.alias("top_values"))

    return reduce(DataFrame.unionByName, [profile(f) for f in df.schema.fields]).where(totals.select("rows").scalar() > 0)


def event_validation_issues(access_log: DataFrame, doors: DataFrame,
                            clock_floor: str = "2020-01-01") -> DataFrame:
    """Violation count and share per validation rule over all landed rows."""
    known = doors.select(F.col("door_id").alias("_known_door"), F.lit(True).alias("_door_known"))
    checked = access_log.join(known, F.trim(access_log["door_id"]) == known["_known_door"], "left")
    rules = [
        ("unknown_result", normalized_result("access_result").isNull()),
        ("null_person", F.col("person_id").isNull()),
        ("bad_person_id", F.col("person_id").isNotNull() & ~F.col("person_id").rlike(r"^P[0-9]{8}$")),
        ("null_door", F.col("door_id").isNull()),
        ("unknown_door", F.col("door_id").isNotNull() & F.col("_door_known").isNull()),
        ("clock_fault", F.col("ts") < F.to_timestamp(F.lit(clock_floor))),
        ("bad_raw_data", F.col("raw_data").isNotNull() & ~is_json_object("raw_data")),
    ]
    counts = checked.agg(F.count("*").alias("rows"),
                         *[F.count(F.when(cond, 1)).alias(name) for name, cond in rules])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).alias("violations"),
                 F.when(F.col("rows") == 0, 0.0).otherwise(F.col(name) / F.col("rows")).alias("share"))
        for name, _ in rules])).alias("r")).select("r.*")


def event_fingerprints(events: DataFrame) -> DataFrame:
    """Fingerprint by time, person and door; shared = distinct events with the same fingerprint."""
    printed = events.select("event_id", fingerprint().alias("fingerprint"))
    shared = printed.groupBy(F.col("fingerprint").alias("_fp")).agg(F.count_distinct("event_id").alias("shared"))
    return printed.join(shared, printed["fingerprint"] == shared["_fp"]).select("event_id", "fingerprint", "shared")


# Kinds of personal data, the parts of column names that show them, and how sensitive each is.
PERSONAL_DATA = {
    "person_id": (70, ("id",)), "names": (60, ("name",)), "email": (50, ("email",)), "phone": (10, ("phone", "mobile")), "badge_id": (10, ("badge_id", "card_id")),
    "biometric_data": (95, ("biometric", "fingerprint")), "location_data": (35, ("door_id", "location", "building", "floor")),
    "access_logs": (40, ("timestamp", "access_time", "access_result")), "department": (30, ("department", "group")),
    "clearance": (10, ("clearance", "access_level")),
}


def column_privacy_classes(table: DataFrame, name: str) -> DataFrame:
    """Kinds and sensitivity of personal data in each column, by its name and, for e-mail addresses, by all of its values."""
    text = {c for c, kind in table.dtypes if kind == "string"}
    found = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.coalesce(F.bool_or(F.contains(c, F.lit("@"))), F.lit(False)).alias("mail") if c in text else F.lit(False).alias("mail"),
                               F.array(*[F.lit(k) for k, (_, parts) in PERSONAL_DATA.items() if any(p in c.lower() for p in parts)])
                               .cast("array<string>").alias("by_name")) for c in table.columns])
    columns = table.agg(found.alias("columns")).select(F.explode("columns").alias("c")).select("c.*")
    kinds = F.array_sort(F.array_distinct(F.when(F.col("mail"), F.array_append("by_name", F.lit("email"))).otherwise(F.col("by_name"))))
    scores = F.lit(10)
    for kind, (worth, _) in PERSONAL_DATA.items():
        scores = F.greatest(scores, F.when(F.array_contains("data_types", kind), worth))
    level = F.when(F.col("score") >= 85, "special_category").when(F.col("score") >= 60, "confidential").when(F.col("score") >= 30, "internal").otherwise("public")
    return (columns.withColumn("data_types", kinds).withColumn("score", scores)
            .select(F.lit(name).alias("table_name"), "column_name", "data_types", "score", level.alias("sensitivity")))
