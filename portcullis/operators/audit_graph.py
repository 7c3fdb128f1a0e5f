"""Snapshots of who acted on whom, from the audit log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portcullis.operators.iterate import materialize
from portcullis.operators.numbering import number_rows


def audit_edges(audit: DataFrame) -> DataFrame:
    """One edge per audit entry with a target; versions from 1, growing with time, then id."""
    edges = audit.where("target_user_id is not null").select(
        "id", F.trim("actor_user_id").alias("src"), F.trim("target_user_id").alias("dst"), F.col("action_type").alias("action"), "ts")
    return number_rows(edges, ["ts", "id"], name="_place").select("*", (F.col("_place") + 1).alias("edge_version")).drop("_place", "_place_of")


def edge_nodes(edges: DataFrame) -> DataFrame:
    """Everyone at an end of an edge, with their roles and a version of their own."""
    ends = edges.select(F.col("src").alias("node_id"), F.lit(True).alias("actor")).unionByName(
        edges.select(F.col("dst").alias("node_id"), F.lit(False).alias("actor")))
    nodes = ends.groupBy("node_id").agg(F.bool_or("actor").alias("is_actor"), F.bool_or(~F.col("actor")).alias("is_target"))
    return number_rows(nodes, ["node_id"], name="_place").select("*", (F.col("_place") + 1).alias("node_version")).drop("_place", "_place_of")


def write_snapshot(spark: SparkSession, audit: DataFrame, folder: str, at: dt.datetime | None = None) -> dict:
    """Write the node table and the edge table below ``folder``, both stamped with the time ``at``, now by default."""
    stamp = F.lit(at or dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("snapshot_at")
    edges = materialize(audit_edges(audit), "audit_edges")
    paths = {"nodes": f"{folder}/nodes", "edges": f"{folder}/edges"}
    edge_nodes(edges).select("*", stamp).write.mode("overwrite").parquet(paths["nodes"])
    edges.select("*", stamp).write.mode("overwrite").parquet(paths["edges"])
    return paths
