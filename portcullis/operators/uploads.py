"""Uploaded CSV exports with differing headers, read together into one event table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portcullis.operators.cleaning import to_utc
from portcullis.operators.iterate import materialize

# Standard columns and the header names that stand for them, in snake case.
UPLOAD_HEADERS = {
    "ts": ("timestamp", "event_time", "datetime", "date_time", "time", "日時"),
    "person_id": ("person_id", "user_id", "employee_id", "badge_holder", "社員番号"),
    "badge_id": ("badge_id", "token_id", "card_id", "badge", "token"),
    "door_id": ("door_id", "device_name", "door_name", "reader", "door", "device", "ドア"),
    "access_result": ("access_result", "result", "outcome", "アクセス結果"),
}


def map_headers(headers: DataFrame, names: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """The column of each file that gives each standard column: ``file``, ``header``, ``place`` (from 0), ``standard``.

    ``headers`` has ``file`` and the array ``cells``.  Equal names come first, then names of which one
    contains the other, longer ones first; case, padding and punctuation do not matter.  A column is used
    once, and ``standard`` is null for columns that stand for nothing.
    """
    known = F.array(*[F.struct(F.lit(standard).alias("standard"), F.lit(name).alias("name"))
                      for standard, options in (names or UPLOAD_HEADERS).items() for name in options])
    cells = headers.select("file", F.posexplode("cells").alias("place", "header")).where("header is not null").withColumn(
        "name", F.regexp_replace(F.regexp_replace(F.lower(F.trim("header")), r"(?U)\W+", "_"), "^_+|_+$", ""))
    options = F.filter(known, lambda o: (F.col("name") != "") & (F.contains(F.col("name"), o["name"]) | F.contains(o["name"], F.col("name"))))
    scored = F.transform(options, lambda o: F.struct((o["name"] != F.col("name")).alias("other"), (-F.length(o["name"])).alias("less"), o.standard.alias("standard")))
    best = cells.withColumn("best", F.array_min(scored))
    rank = F.row_number().over(Window.partitionBy("file", "best.standard").orderBy("best.other", "best.less", "place"))
    return best.withColumn("_rank", rank).select("file", "header", "place", F.when(F.col("_rank") == 1, F.col("best.standard")).alias("standard"))


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every file as an array of texts, with its file and its number; header records included."""
    width = spark.read.text(folder).agg(F.max(F.size(F.split("value", ",")))).first()[0] or 1
    names = [f"_c{k}" for k in range(width)]
    rows = spark.read.csv(folder, schema=", ".join(f"{name} string" for name in names), header=False, multiLine=True, quote='"', escape='"')
    source = F.col("source") if "source" in rows.columns else F.regexp_extract("_metadata.file_path", "[^/]*$", 0)
    return rows.select(F.col("_metadata.file_path").alias("file"), source.alias("source_file"), F.array(*names).alias("cells"),
                       F.monotonically_increasing_id().alias("row"))


def ingest_uploads(spark: SparkSession, folder: str, out_dir: str, names: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Read all CSV files of ``folder`` and write ``events``, ``headers`` and ``accounts`` below ``out_dir``.

    Each record after a file's first gives one event, repeats included: ``ts`` (null where unreadable), trimmed texts (null where
    empty), ``source_file`` and ``processed_at``.  ``headers`` tells which column of which file became what.  ``accounts`` compares
    the records of each file with the events written.  ``source_file`` is the file's name, or its folder's value of
    ``source=``.  A file is read by one task, since quoted fields may hold line breaks.
    """
    cells = materialize(_cells(spark, folder), "upload_cells")
    headers = cells.groupBy("file").agg(F.min_by("cells", "row").alias("cells"), F.min("row").alias("first"), F.count("*").alias("records"))
    mapping = materialize(map_headers(headers, names), "upload_headers")
    mapping.write.mode("overwrite").parquet(f"{out_dir}/headers")
    places = mapping.where("standard is not null").groupBy("file").agg(F.map_from_entries(F.collect_list(F.struct("standard", "place"))).alias("places"))
    rows = cells.join(headers.select("file", "first").join(places, "file", "left"), "file").where("row > first")

    def value(standard: str) -> Column:
        text = F.trim(F.get("cells", F.try_element_at("places", F.lit(standard))))
        return F.when(text != "", text)

    events = rows.select(to_utc(value("ts")).alias("ts"), *[value(c).alias(c) for c in ("person_id", "badge_id", "door_id", "access_result")],
                         "source_file", F.current_timestamp().alias("processed_at"), "file")
    events.write.mode("overwrite").parquet(f"{out_dir}/events")
    written = spark.read.parquet(f"{out_dir}/events")
    accounts = headers.select("file", (F.col("records") - 1).alias("rows_in")).join(written.groupBy("file").agg(F.count("*").alias("rows_out")), "file", "left")
    accounts.select("file", "rows_in", F.coalesce("rows_out", F.lit(0)).alias("rows_out")).write.mode("overwrite").parquet(f"{out_dir}/accounts")
    return written.drop("file")
