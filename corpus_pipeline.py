"""From raw documents to token ids, in stages that are each written as Parquet.

Rule-based filtering, resampling towards good texts, removal of near
duplicates, mixing of languages, and encoding.  Every stage takes the documents
that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portcullis.llm import bpe, importance, mixing, ngram_join, quality_rules
from portcullis.llm.queries import table, vocabulary
from portcullis.operators.iterate import materialize
from portcullis.operators.numbering import number_rows


def pass_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that fail no rule of the current policy.

    A text that is null, empty or too short fails; repeated rows are judged alike.
    """
    return quality_rules.apply_policy(docs)


def resemble_target(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents drawn by how much they read like those judged good.

    Judgements and the share of good texts come from all documents, since the rules have removed most bad ones.
    Repeated rows stay or go together; without judgements all stay.
    """
    return importance.resample(docs, table(spark, base_dir, "labels"), reference=table(spark, base_dir, "documents")).where("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates.

    Where ids are missing or repeated, each id with each of its texts is a document of its own, so an id keeps a
    text that has no copy; a missing id counts as the smallest.  Rows that repeat both become one.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return _first_of_groups(docs, "doc_id")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    names = number_rows(docs.select(F.col("doc_id").alias("_id"), digest.alias("_digest")).distinct(), ["_id", "_digest"], name="_document")
    named = docs.join(names, F.col("doc_id").eqNullSafe(F.col("_id")) & (digest == F.col("_digest"))).dropDuplicates(["_document"])
    return _first_of_groups(materialize(named, "documents"), "_document").select(docs.columns)


def _first_of_groups(docs: DataFrame, key: str) -> DataFrame:
    groups = materialize(ngram_join.near_duplicates(docs.select(F.col(key).alias("doc_id"), "text")), "groups")
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(key))
    return docs.join(others, key, "left_anti").select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Each document as often as the mix of languages asks for; no documents give none."""
    mixed = mixing.mix_documents(docs, table(spark, base_dir, "labels"))
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers; a null or empty text has none."""
    return (docs.select("doc_id", bpe.encode_text(F.col("text"), vocabulary()).alias("ids"))
            .select("doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids"))


STAGES = [
    ("quality_rules", pass_rules),
    ("target_resampling", resemble_target),
    ("near_duplicates", drop_near_duplicates),
    ("language_mix", mix_languages),
    ("token_ids", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name)
    return docs
