"""Readers and writers for uploaded files: CSV, JSON, fixed width, Parquet; format detection.

Uploads arrive with varying headers and encodings.  Readers here keep every
column as text (types are applied after header mapping), record malformed
lines instead of failing, and add the source file name to each row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def read_csv_text(spark: SparkSession, path: str, encoding: str = "UTF-8", sep: str = ",") -> DataFrame:
    """All columns as text; malformed lines kept with the raw line in ``_corrupt_record``."""
    header = spark.read.option("header", True).option("encoding", encoding).option("sep", sep).csv(path).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header] + [T.StructField(CORRUPT, T.StringType())])
    return (spark.read.schema(schema).option("header", True).option("encoding", encoding).option("sep", sep)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT).csv(path)
            .withColumn("source_file", F.input_file_name()))


def control_character_ratio(df: DataFrame) -> DataFrame:
    """Share of control characters over all text cells (uploads above 0.1 are suspicious)."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    total = sum((F.coalesce(F.length(c), F.lit(0)) for c in text_cols), F.lit(0))
    control = sum((F.coalesce(F.length(c) - F.length(F.regexp_replace(c, r"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f]", "")),
                              F.lit(0)) for c in text_cols), F.lit(0))
    return df.agg(F.try_divide(F.sum(control), F.sum(total)).alias("control_ratio"))


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines, or one document holding an array of records (tried when lines do not parse)."""
    lines = spark.read.option("mode", "PERMISSIVE").json(path)
    if CORRUPT not in lines.columns:
        return lines
    document = spark.read.option("multiLine", True).json(path)
    if CORRUPT in document.columns:
        return lines
    return document


def read_fixed_width(spark: SparkSession, path: str, widths: dict[str, tuple[int, int]]) -> DataFrame:
    """Fixed-width text: ``widths`` maps a column to its (start, length), start counted from 1."""
    lines = spark.read.text(path)
    return lines.select(*[F.trim(F.substring("value", start, length)).alias(name)
                          for name, (start, length) in widths.items()])


def detect_and_read(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """Try Parquet, JSON, then CSV by extension first; the first reader that parses wins."""
    ext = os.path.splitext(path)[1].lower()
    order = {".parquet": ["parquet", "json", "csv"], ".json": ["json", "csv"], ".jsonl": ["json", "csv"]}.get(
        ext, ["csv", "json", "parquet"])
    last_error: Exception | None = None
    for kind in order:
        try:
            if kind == "parquet":
                df = spark.read.parquet(path)
            elif kind == "json":
                df = read_json_records(spark, path)
                if CORRUPT in df.columns and len(df.columns) == 1:
                    raise ValueError("not JSON")
            else:
                df = read_csv_text(spark, path)
            df.schema  # analysis happens here
            return kind, df
        except Exception as error:  # the next reader is tried
            last_error = error
    raise ValueError(f"no reader could parse {path}") from last_error


def csv_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """New CSV files of a landing folder as a stream, one or more files per micro-batch."""
    return (spark.readStream.schema(schema).option("header", True).option("maxFilesPerTrigger", files_per_batch)
            .csv(folder))


def convert_to_parquet(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Convert a CSV or JSON export to Parquet."""
    _, df = detect_and_read(spark, path)
    df.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def write_json(df: DataFrame, out_dir: str) -> None:
    """Result rows as JSON lines."""
    df.write.mode("overwrite").json(out_dir)


def kafka_json_source(spark: SparkSession, servers: str, topic: str, schema: T.StructType,
                      starting_offsets: str = "earliest") -> DataFrame:
    """JSON events from a Kafka topic (needs the Kafka connector on the classpath)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    parsed = raw.select(F.from_json(F.col("value").cast("string"), schema).alias("e"), "timestamp")
    return parsed.where(F.col("e").isNotNull()).select("e.*")


def kafka_json_sink(df: DataFrame, servers: str, topic: str, checkpoint: str):
    """Stream rows as JSON values to a Kafka topic."""
    return (df.select(F.to_json(F.struct("*")).alias("value")).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).outputMode("update").start())
