"""Event lookups used by dashboards and APIs: optional filters, newest events, stable paging,
grouped metrics over any time bucket, rolling means, time-window graph snapshots and paths."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portcullis.operators.iterate import materialize


def filter_events(events: DataFrame, start=None, end=None, person_id: str | None = None,
                  door_id: str | None = None, access_result: str | None = None) -> DataFrame:
    """Events matching every filter that is given (dates inclusive); omitted filters do not apply."""
    cond: Column = F.lit(True)
    if start is not None:
        cond &= F.col("ts") >= F.lit(start).cast("timestamp")
    if end is not None:
        cond &= F.col("ts") <= F.lit(end).cast("timestamp")
    for col, value in (("person_id", person_id), ("door_id", door_id), ("access_result", access_result)):
        if value is not None:
            cond &= F.col(col) == value
    return events.where(cond)


def newest(events: DataFrame, n: int) -> DataFrame:
    """The n newest events (ties by event_id): a distributed top-k."""
    return events.orderBy(F.col("ts").desc(), F.col("event_id").asc()).limit(n)


def page(events: DataFrame, size: int, after: tuple | None = None) -> DataFrame:
    """A stable page by keyset: events after the (ts, event_id) of the previous page's last row."""
    rows = events
    if after is not None:
        ts, event_id = after
        ts_lit = F.lit(ts).cast("timestamp")
        rows = rows.where((F.col("ts") > ts_lit) | ((F.col("ts") == ts_lit) & (F.col("event_id") > event_id)))
    return rows.orderBy("ts", "event_id").limit(size)


def active_at(rows: DataFrame, at, start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Rows whose open-ended interval holds ``at`` (null bounds are open)."""
    t = F.lit(at).cast("timestamp")
    return rows.where((F.col(start).isNull() | (F.col(start) <= t)) & (F.col(end).isNull() | (F.col(end) >= t)))


def grouped_sum(df: DataFrame, keys: list[str], metrics: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in metrics])


def bucket_metric(events: DataFrame, width: str, metric: Column, name: str = "value",
                  filters: dict[str, str] | None = None) -> DataFrame:
    """Any aggregate ``metric`` per epoch-aligned bucket of ``width``, after equality filters."""
    rows = events
    for col, value in (filters or {}).items():
        rows = rows.where(F.col(col) == value)
    return rows.groupBy(F.window("ts", width)["start"].alias("bucket_start")).agg(metric.alias(name))


def rolling_mean(series: DataFrame, order_col: str, value_col: str, rows: int, key: str | None = None) -> DataFrame:
    """Mean of the last ``rows`` values (fewer at the start), per key when given."""
    spec = (Window.partitionBy(key) if key else Window).orderBy(order_col).rowsBetween(-(rows - 1), 0)
    return series.withColumn(f"{value_col}_rolling_mean", F.avg(value_col).over(spec))


def edges_in_window(edges: DataFrame, start, end, first: str = "first_seen", last: str = "last_seen") -> DataFrame:
    """Edges seen within [start, end]: an edge counts when its seen interval overlaps the window."""
    return edges.where((F.col(first) <= F.lit(end).cast("timestamp")) & (F.col(last) >= F.lit(start).cast("timestamp")))


def simple_paths(edges: DataFrame, source: str, target: str, max_len: int) -> DataFrame:
    """All simple paths from ``source`` to ``target`` with at most ``max_len`` edges."""
    arcs = (edges.select(F.col("person_a").alias("src"), F.col("person_b").alias("dst"))
            .unionByName(edges.select(F.col("person_b").alias("src"), F.col("person_a").alias("dst"))))
    frontier = arcs.select("src").distinct().where(F.col("src") == source).select(
        F.array("src").alias("path"), F.col("src").alias("end_node"))
    found = None
    for _ in range(max_len):
        frontier = (frontier.join(arcs, frontier["end_node"] == arcs["src"])
                    .where(~F.array_contains("path", F.col("dst")))
                    .select(F.concat("path", F.array("dst")).alias("path"), F.col("dst").alias("end_node")))
        reached = frontier.where(F.col("end_node") == target)
        found = reached if found is None else found.unionByName(reached)
        frontier = frontier.where(F.col("end_node") != target)
    return found.select("path", (F.size("path") - 1).alias("length"))


def path_exists_in_window(edges: DataFrame, source: str, target: str, start: dt.datetime, end: dt.datetime) -> bool:
    """Whether ``target`` is reachable from ``source`` over edges seen in the window, however long the way.

    Searches breadth first until the target or no new node is found.
    """
    seen_edges = edges_in_window(edges, start, end)
    arcs = materialize(seen_edges.select(F.inline(F.array(
        F.struct(F.col("person_a").alias("src"), F.col("person_b").alias("dst")),
        F.struct(F.col("person_b").alias("src"), F.col("person_a").alias("dst"))))), "arcs")
    frontier = reached = arcs.where(F.col("src") == source).select(F.col("src").alias("node")).distinct()
    while not frontier.isEmpty():
        new = arcs.join(frontier, F.col("src") == F.col("node"), "left_semi").select(F.col("dst").alias("node")).distinct()
        frontier = materialize(new.join(reached, "node", "left_anti"), "frontier")
        if not frontier.where(F.col("node") == target).isEmpty():
            return True
        reached = materialize(reached.unionByName(frontier), "reached")
    return False
