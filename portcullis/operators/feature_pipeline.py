"""Feature transformations learned once, stored, and applied unchanged to later rows.

Both are ``pyspark.ml`` stages, so they combine with Spark's own in a
``Pipeline`` and are saved and loaded with it.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol, HasOutputCols
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable,
                             MLWriter)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_SPREAD = 1e-9


class ColumnScaler(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learn the mean and population standard deviation of columns, ignoring nulls."""

    def __init__(self, inputs: list[str] | None = None, outputs: list[str] | None = None):
        super().__init__()
        self._set(inputCols=inputs, outputCols=outputs)

    def _fit(self, dataset: DataFrame) -> ColumnScalerModel:
        names = self.getInputCols()
        row = dataset.agg(*[f(name) for name in names for f in (F.avg, F.stddev_pop)]).first()
        model = ColumnScalerModel(names, self.getOutputCols())
        return model._set(means=[float(row[2 * k] or 0.0) for k in range(len(names))], deviations=[float(row[2 * k + 1] or 0.0) for k in range(len(names))])


class ColumnScalerModel(Model, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """(value - mean) / deviation; 0 for nulls and for columns without spread."""

    means = Param(Params._dummy(), "means", "mean of each input column", TypeConverters.toListFloat)
    deviations = Param(Params._dummy(), "deviations", "population standard deviation of each input column", TypeConverters.toListFloat)

    def __init__(self, inputs: list[str] | None = None, outputs: list[str] | None = None):
        super().__init__()
        self._set(inputCols=inputs, outputCols=outputs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = {}
        for name, out, mean, deviation in zip(self.getInputCols(), self.getOutputCols(), self.getOrDefault("means"), self.getOrDefault("deviations")):
            columns[out] = F.coalesce((F.col(name) - mean) / deviation, F.lit(0.0)) if deviation >= NO_SPREAD else F.lit(0.0)
        return dataset.withColumns(columns)


class ValueShare(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Learn which share of the rows each value of a column has; rows with a null count in the total."""

    def __init__(self, input: str | None = None, output: str | None = None):
        super().__init__()
        self._set(inputCol=input, outputCol=output)

    def _fit(self, dataset: DataFrame) -> ValueShareModel:
        rows = dataset.count()
        name = self.getInputCol()
        shares = dataset.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg((F.count("*") / F.lit(float(rows or 1))).alias("share"))
        return ValueShareModel(name, self.getOutputCol(), shares)


class ValueShareModel(Model, HasInputCol, HasOutputCol, MLReadable, MLWritable):
    """The learned share of a row's value; 0 for nulls and unseen values.  Shares are kept as a table, however many values there are."""

    def __init__(self, input: str | None = None, output: str | None = None, shares: DataFrame | None = None):
        super().__init__()
        self._set(inputCol=input, outputCol=output)
        self.shares = shares

    def _transform(self, dataset: DataFrame) -> DataFrame:
        known = self.shares.select(F.col("value").alias("_value"), F.col("share").alias("_share"))
        joined = dataset.join(known, F.col(self.getInputCol()) == F.col("_value"), "left")
        return joined.withColumn(self.getOutputCol(), F.coalesce("_share", F.lit(0.0))).drop("_value", "_share")

    def write(self) -> MLWriter:
        return _ShareWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ShareReader()


class _ShareWriter(MLWriter):
    def __init__(self, model: ValueShareModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.shares.write.parquet(f"{path}/shares")


class _ShareReader(MLReader):
    def load(self, path: str) -> ValueShareModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = ValueShareModel(shares=self.sparkSession.read.parquet(f"{path}/shares"))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


def event_inputs(events: DataFrame) -> DataFrame:
    return events.select("event_id", "ts", F.hour("ts").alias("hour"), F.weekday("ts").alias("weekday"), "door_held_open_time", "door_id", "person_id")


def fit_event_features(events: DataFrame, model_dir: str) -> None:
    """Learn the transformations on ``events`` and store them in ``model_dir``."""
    scaler = ColumnScaler(["hour", "weekday", "door_held_open_time"], ["hour_scaled", "weekday_scaled", "held_open_scaled"])
    stages = [scaler, ValueShare("door_id", "door_share"), ValueShare("person_id", "person_share")]
    Pipeline(stages=stages).fit(event_inputs(events)).save(model_dir)


def apply_event_features(events: DataFrame, model_dir: str) -> DataFrame:
    """Features of ``events`` by the stored transformations; they do not depend on one another's rows."""
    return PipelineModel.load(model_dir).transform(event_inputs(events)).select(
        "event_id", "hour_scaled", "weekday_scaled", "held_open_scaled", "door_share", "person_share")
