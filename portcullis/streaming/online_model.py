"""Online logistic threat classifier updated from each micro-batch of the event stream.

Each micro-batch's events that carry a resolved incident ticket become
labelled rows (true positive or not).  The batch is cut into arrival-order
chunks and each chunk makes one gradient step; the gradient is a
distributed aggregation, only the weight vector (a few numbers) reaches the
driver.  Weights after each batch are written to ``batch_id=N`` of the
model table, and the next batch starts from the latest earlier one, so a
replayed batch recomputes the same weights.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from portcullis.operators.canonical import canonical_events

# Scaled per-event features: each lies in [0, 1].
FEATURES = ("hour", "day_of_week", "is_weekend", "is_after_hours", "access_denied", "door_is_critical",
            "clearance", "hold_time")


def labelled_rows(batch: DataFrame, tickets: DataFrame, doors: DataFrame) -> DataFrame:
    events = canonical_events(batch)
    labels = tickets.where(F.col("resolution_type").isNotNull()).select(
        "event_id", (F.col("resolution_type") == "true_positive").cast("double").alias("label")).dropDuplicates(
        ["event_id"])
    door = doors.select("door_id", F.col("is_critical").cast("double").alias("door_is_critical"),
                        (F.col("required_clearance") / 10.0).alias("clearance"))
    hour = F.hour("ts")
    return (events.join(labels, "event_id").join(door, "door_id", "left")
            .select("event_id", "ingested_at", "label", (hour / 23.0).alias("hour"),
                    (F.weekday("ts") / 6.0).alias("day_of_week"), (F.weekday("ts") >= 5).cast("double").alias("is_weekend"),
                    (~hour.between(9, 17)).cast("double").alias("is_after_hours"),
                    (F.col("access_result") == "Denied").cast("double").alias("access_denied"),
                    F.coalesce("door_is_critical", F.lit(0.0)).alias("door_is_critical"),
                    F.coalesce("clearance", F.lit(0.0)).alias("clearance"),
                    (F.least(F.greatest(F.coalesce("door_held_open_time", F.lit(0.0)), F.lit(0.0)), F.lit(60.0)) / 60.0)
                    .alias("hold_time")))


def _margin(weights: list[float], bias: float) -> Column:
    return sum((F.col(f) * w for f, w in zip(FEATURES, weights)), F.lit(bias))


def sgd_steps(rows: DataFrame, weights: list[float], bias: float, chunks: int = 4,
              rate: float = 0.5) -> tuple[list[float], float, int, float | None]:
    """Gradient steps over arrival-order chunks; returns weights, bias, rows used and the loss before them."""
    # Labelled rows are the ticketed events of one micro-batch: a small set, ordered once.
    ordered = rows.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy("ingested_at", "event_id"))).cache()
    prob = 1 / (1 + F.exp(-_margin(weights, bias)))
    summary = ordered.agg(F.count("*").alias("n"), F.avg(-(F.col("label") * F.log(prob + 1e-12)
                                                           + (1 - F.col("label")) * F.log(1 - prob + 1e-12)))
                          .alias("loss")).first()
    for chunk in range(1, chunks + 1):
        part = ordered.where(F.col("_chunk") == chunk)
        error = 1 / (1 + F.exp(-_margin(weights, bias))) - F.col("label")
        grads = part.agg(F.count("*").alias("n"), F.avg(error).alias("gb"),
                         *[F.avg(error * F.col(f)).alias(f"g_{f}") for f in FEATURES]).first()
        if not grads.n:
            continue
        weights = [w - rate * grads[f"g_{f}"] for w, f in zip(weights, FEATURES)]
        bias = bias - rate * grads.gb
    ordered.unpersist()
    return weights, bias, summary.n, summary.loss


class OnlineClassifier:
    """foreachBatch handler: one model update per micro-batch, stored by batch id."""

    def __init__(self, model_dir: str, tickets: DataFrame, doors: DataFrame):
        self.model_dir, self.tickets, self.doors = model_dir, tickets, doors

    def _previous(self, spark: SparkSession, batch_id: int) -> tuple[list[float], float]:
        path = self.model_dir
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
            return [0.0] * len(FEATURES), 0.0
        earlier = spark.read.parquet(path).where(F.col("batch_id") < batch_id).orderBy(F.col("batch_id").desc()).limit(1)
        row = earlier.first()
        return (list(row.weights), row.bias) if row else ([0.0] * len(FEATURES), 0.0)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        weights, bias = self._previous(spark, batch_id)
        rows = labelled_rows(batch, self.tickets, self.doors)
        weights, bias, n, loss = sgd_steps(rows, weights, bias)
        record = [(n, None if loss is None or math.isnan(loss) else float(loss), [float(w) for w in weights],
                   float(bias))]
        (spark.createDataFrame(record, "rows long, loss double, weights array<double>, bias double")
         .coalesce(1).write.mode("overwrite").parquet(f"{self.model_dir}/batch_id={batch_id}"))


def start_online_classifier(stream: DataFrame, tickets: DataFrame, doors: DataFrame, work: str,
                            available_now: bool = True) -> StreamingQuery:
    handler = OnlineClassifier(os.path.join(work, "model"), tickets, doors)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", os.path.join(work, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def score(events: DataFrame, model_row) -> DataFrame:
    """Threat probability of labelled-feature rows under a stored weight vector."""
    return events.withColumn("probability", 1 / (1 + F.exp(-_margin(list(model_row.weights), model_row.bias))))
