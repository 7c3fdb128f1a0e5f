"""Join a bounded sample of labels to the documents they judge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABELLED_ROWS = 100_000


def label_documents(docs: DataFrame, labels: DataFrame, value: Column, key: str = "doc_id",
                    limit: int = LABELLED_ROWS) -> DataFrame:
    """``docs`` that have a label, with the label in a column ``_label``.

    Labels with a null key or value are left out; of repeated keys the largest
    value counts.  Beyond ``limit`` labels, those with the smallest hashed keys
    are taken, which is a uniform sample.  That bound makes the labels fit for
    a broadcast, so the documents are not shuffled.
    """
    known = (labels.select(F.col(key).alias("_key"), value.alias("_label")).where("_key is not null and _label is not null")
             .groupBy("_key").agg(F.max("_label").alias("_label"))
             .orderBy(F.xxhash64("_key"), "_key").limit(limit))
    return docs.join(F.broadcast(known), F.col(key) == F.col("_key")).drop("_key")
