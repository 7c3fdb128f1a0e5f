"""Next temperature of each door reader from its last readings."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portcullis.operators.context import clean_readings


def lagged_readings(readings: DataFrame, steps: int = 10) -> DataFrame:
    """Usable readings with the ``steps`` usable ones before them in ``recent``, latest first; those with fewer are left out."""
    usable = clean_readings(readings).where("temperature is not null and not isnan(temperature) and abs(temperature) < double('Infinity')")
    order = Window.partitionBy("device_id").orderBy("ts", "reading_id")
    lags = {f"lag_{k}": F.lag("temperature", k).over(order) for k in range(1, steps + 1)}
    rows = usable.select("reading_id", "device_id", "ts", "temperature", *[lag.alias(name) for name, lag in lags.items()]).where(f"lag_{steps} is not null")
    return VectorAssembler(inputCols=list(lags), outputCol="recent").transform(rows)


def temperature_forecast(readings: DataFrame, model_dir: str, split: str = "2025-03-16", steps: int = 10) -> DataFrame:
    """Learn a linear model on readings before ``split``, store it in ``model_dir``, and forecast the later ones.

    Without readings to learn from, the forecast repeats the previous one and no model is stored.
    """
    rows, past = lagged_readings(readings, steps), F.col("ts") < F.to_timestamp(F.lit(split))
    known, new = rows.where(past), rows.where(~past)
    if known.isEmpty():
        return new.select("reading_id", "device_id", "ts", "temperature", F.col("lag_1").alias("forecast"))
    LinearRegression(featuresCol="recent", labelCol="temperature", predictionCol="forecast", regParam=0.1).fit(known).save(model_dir)
    return LinearRegressionModel.load(model_dir).transform(new).select("reading_id", "device_id", "ts", "temperature", "forecast")
