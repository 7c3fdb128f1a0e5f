"""Cleaning of uploaded event files: headers, timestamps, ids, missing values, device names."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portcullis.functions.events import normalized_result
from portcullis.operators.similar_names import similar_names

# Header spellings (English and Japanese) and the canonical column they name.
HEADER_ALIASES = {
    "timestamp": "timestamp", "time": "timestamp", "event_time": "timestamp", "datetime": "timestamp",
    "date_time": "timestamp", "日時": "timestamp", "タイムスタンプ": "timestamp",
    "person_id": "person_id", "user_id": "person_id", "userid": "person_id", "employee_id": "person_id",
    "badge_holder": "person_id", "ユーザーid": "person_id", "社員番号": "person_id",
    "door_id": "door_id", "device_name": "door_id", "door": "door_id", "reader": "door_id", "ドア": "door_id",
    "access_result": "access_result", "result": "access_result", "status": "access_result",
    "アクセス結果": "access_result",
    "badge_id": "badge_id", "badge": "badge_id", "card_id": "badge_id", "バッジid": "badge_id",
}


def snake_case(name: str) -> str:
    """Lower-case header with runs of non-word characters as one underscore."""
    return re.sub(r"\W+", "_", name.strip().lower()).strip("_")


def standardize_headers(df: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Rename headers to snake case, then to canonical names through the alias map."""
    table = {**HEADER_ALIASES, **(aliases or {})}
    renamed, taken = {}, set()
    for col in df.columns:
        key = snake_case(col)
        target = table.get(key, table.get(col.strip().lower(), key))
        if target in taken:
            target = key
        taken.add(target)
        renamed[col] = target
    return df.withColumnsRenamed(renamed)


def drop_empty(df: DataFrame) -> DataFrame:
    """Drop rows whose cells are all null, then columns that are null everywhere."""
    rows = df.dropna(how="all")
    counts = rows.agg(*[F.count(c).alias(c) for c in rows.columns]).first()
    return rows.select(*[c for c in rows.columns if counts[c] > 0])


def to_utc(ts_text: Column, zone: str = "UTC") -> Column:
    """Parse text timestamps (ISO or 'yyyy-MM-dd HH:mm:ss'); naive times are read in ``zone``."""
    local = F.coalesce(F.try_to_timestamp(ts_text), F.try_to_timestamp(ts_text, F.lit("yyyy-MM-dd HH:mm:ss")),
                       F.try_to_timestamp(ts_text, F.lit("yyyy/MM/dd HH:mm:ss")),
                       F.try_to_timestamp(ts_text, F.lit("dd/MM/yyyy HH:mm")))
    return F.to_utc_timestamp(local, zone) if zone != "UTC" else local


def normalize_timestamps(df: DataFrame, column: str = "timestamp", zone: str = "UTC") -> DataFrame:
    """UTC timestamp plus date, hour of day and weekday name."""
    ts = to_utc(F.col(column).cast("string"), zone)
    return (df.withColumn(column, ts).withColumn("date", F.to_date(column))
            .withColumn("hour_of_day", F.hour(column)).withColumn("day_of_week", F.date_format(column, "EEEE")))


def date_part(df: DataFrame, column: str, part: str) -> DataFrame:
    """Add one date part of a timestamp column: date, hour, day, month, year, dayofweek or weekday."""
    parts = {"date": F.to_date(column), "hour": F.hour(column), "day": F.dayofmonth(column), "month": F.month(column),
             "year": F.year(column), "dayofweek": F.weekday(column), "weekday": F.date_format(column, "EEEE")}
    return df.withColumn(f"{column}_{part}", parts[part])


def ensure_datetime_columns(df: DataFrame) -> DataFrame:
    """Parse every text column whose name mentions time or date."""
    out = df
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType) and re.search(r"time|date", f.name, re.I):
            out = out.withColumn(f.name, to_utc(F.col(f.name)))
    return out


def standardize_ids(df: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Trim id columns; values not fully matching their pattern become null and are flagged."""
    out = df
    for col, pattern in patterns.items():
        clean = F.trim(F.col(col))
        valid = clean.rlike(f"^(?:{pattern})$")
        out = out.withColumn(f"{col}_invalid", clean.isNotNull() & ~valid).withColumn(
            col, F.when(valid, clean))
    return out


def access_code(df: DataFrame, column: str = "access_result") -> DataFrame:
    """1 for granted words, 0 for denied words, null (reported as unknown) otherwise."""
    result = normalized_result(column)
    return df.withColumn("access_code", F.when(result == "Granted", 1).when(result == "Denied", 0)).withColumn(
        "access_result_unknown", result.isNull())


def fill_missing(df: DataFrame, text_value: str = "missing") -> DataFrame:
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.fillna(0, subset=numeric).fillna(text_value, subset=text)


def infer_entry_exit(df: DataFrame, name_col: str = "door_id") -> DataFrame:
    """Fill null is_entry / is_exit from door-name keywords."""
    name = F.lower(F.col(name_col))
    out = df
    for flag, word in (("is_entry", "entrance"), ("is_exit", "exit")):
        guess = name.contains(word)
        out = out.withColumn(flag, F.coalesce(F.col(flag), guess) if flag in df.columns else guess)
    return out


def tag_lineage(df: DataFrame, stage: str, schema_version: str = "1") -> DataFrame:
    return df.withColumns({"pipeline_stage": F.lit(stage), "schema_version": F.lit(schema_version)})


def combine_uploads(frames: list[DataFrame]) -> DataFrame:
    """Union uploads by column name (missing columns as null) with the processing time."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out.withColumn("processed_at", F.current_timestamp())


def json_to_map(df: DataFrame, column: str) -> DataFrame:
    """JSON object text to a map without null values (unparseable text becomes null)."""
    parsed = F.from_json(F.col(column), "map<string,string>")
    return df.withColumn(column, F.map_filter(parsed, lambda k, v: v.isNotNull()))


def match_device_names(names: DataFrame, doors: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Map free-text device names to doors: exact (case-insensitive) first, else best edit-distance match.

    similarity = 1 - levenshtein / max(length); it must be 0.8 or more, which is
    what ``similar_names`` finds without comparing all pairs, wherever in the
    name the difference falls.
    """
    if min_similarity < 0.8:
        raise ValueError("min_similarity must be at least 0.8")
    distinct = names.select(F.col("device_name")).distinct().where(F.col("device_name").isNotNull())
    keyed_doors = doors.select("door_id", F.lower(F.trim("door_name")).alias("door_key"))
    key = F.lower(F.trim("device_name"))
    exact = distinct.join(keyed_doors, key == F.col("door_key")).select(
        "device_name", "door_id", F.lit(1.0).alias("similarity"))
    rest = distinct.join(exact.select("device_name"), "device_name", "left_anti")
    keys = rest.select(key.alias("name")).unionByName(keyed_doors.select(F.col("door_key").alias("name"))).distinct()
    pairs = similar_names(keys)
    either_way = pairs.select(F.col("one").alias("_key"), F.col("other").alias("door_key"), "edits").unionByName(
        pairs.select(F.col("other").alias("_key"), F.col("one").alias("door_key"), "edits"))
    candidates = (rest.withColumn("_key", key).join(either_way, "_key").join(keyed_doors, "door_key")
                  .withColumn("similarity", 1 - F.col("edits") / F.greatest(F.length("_key"), F.length("door_key"))))
    best = (candidates.where(F.col("similarity") >= min_similarity)
            .withColumn("_r", F.row_number().over(
                Window.partitionBy("device_name").orderBy(F.col("similarity").desc(), "door_id")))
            .where(F.col("_r") == 1).select("device_name", "door_id", "similarity"))
    return exact.unionByName(best)


def token_jaccard(a: Column, b: Column) -> Column:
    """Jaccard similarity of the lower-case word sets of two texts."""
    ta = F.array_distinct(F.split(F.lower(F.trim(a)), r"\s+"))
    tb = F.array_distinct(F.split(F.lower(F.trim(b)), r"\s+"))
    return F.size(F.array_intersect(ta, tb)) / F.greatest(F.size(F.array_union(ta, tb)), F.lit(1))


def reconcile(source_ids: DataFrame, target_ids: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows present on both sides (processed) and source rows missing from the target (divergent)."""
    return (source_ids.join(target_ids, key, "left_semi"), source_ids.join(target_ids, key, "left_anti"))


def chunk_checksums(df: DataFrame, id_col: str, chunk: int) -> DataFrame:
    """Row count and order-independent checksum per id range, to verify a copy chunk by chunk."""
    return (df.groupBy((F.floor(F.col(id_col) / chunk) * chunk).alias("chunk_start"))
            .agg(F.count("*").alias("rows"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("checksum")))
