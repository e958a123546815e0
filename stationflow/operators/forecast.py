"""Temperature forecasts from a station's usual temperature, the sun's hour and the season's trend."""

from __future__ import annotations

import math
import os

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.observations import valued

#: The trend is that of the last year, and goes on for a quarter at most.
_TREND_DAYS = (-366.0, 92.0)
FEATURES = ("trend", "day_sin", "day_cos", "half_sin", "half_cos")


def features(obs: DataFrame, split: int) -> DataFrame:
    """``station_id``, ``epoch``, ``temp`` and ``FEATURES``, which depend on place and time alone.

    The hour is that of the sun, from the longitude; without one it is UTC.
    """
    lon = F.when(valued("lon").between(-180, 180), F.col("lon").cast("double"))
    hour = F.pmod(F.col("epoch"), F.lit(86_400)) / 3600 + F.coalesce(lon, F.lit(0.0)) / 15
    days = (F.col("epoch").cast("double") - split) / 86_400
    waves = [f(hour * (2 * math.pi * n / 24)) for n in (1, 2) for f in (F.sin, F.cos)]
    trend = F.least(F.greatest(days, F.lit(_TREND_DAYS[0])), F.lit(_TREND_DAYS[1]))
    return obs.where(valued("temp").isNotNull()).select(
        "station_id", "epoch", "temp", *[c.alias(n) for c, n in zip((trend, *waves), FEATURES)])


def _centred(rows: DataFrame, means: DataFrame) -> DataFrame:
    """Features less their station's means, or less the means of all stations for a new one."""
    station = means.where("station_id is not null")
    overall = means.where("station_id is null").select(*[F.col(f"mean_{c}").alias(f"all_{c}") for c in (*FEATURES, "temp")])
    # ``overall`` is a single row.
    joined = rows.join(station, "station_id", "left").join(F.broadcast(overall))
    usual = lambda c: F.coalesce(f"mean_{c}", f"all_{c}")
    return joined.select("station_id", "epoch", "temp", usual("temp").alias("usual"),
                         *[(F.col(c) - usual(c)).alias(c) for c in FEATURES])


def train(obs: DataFrame, split: int, path: str) -> bool:
    """Learn from observations before ``split`` and save the model at ``path``; False if there are none.

    The model is each station's means and, common to all, a linear
    regression of what differs from them.
    """
    rows = features(obs.where(F.col("epoch") < split), split)
    means = rows.rollup("station_id").agg(*[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in (*FEATURES, "temp")])
    means.write.parquet(os.path.join(path, "means"))
    means = rows.sparkSession.read.parquet(os.path.join(path, "means"))
    if means.where("mean_temp is not null").isEmpty():
        return False
    known = _centred(rows, means).withColumn("label", F.col("temp") - F.col("usual"))
    pack = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    line = LinearRegression(fitIntercept=False, regParam=0.01, solver="normal").fit(pack.transform(known))
    line.save(os.path.join(path, "line"))
    return True


def predict(spark: SparkSession, obs: DataFrame, split: int, path: str) -> DataFrame:
    """``predicted_temp`` beside the observed ``temp`` from ``split`` on, by the model saved at ``path``."""
    line = LinearRegressionModel.load(os.path.join(path, "line"))
    rows = _centred(features(obs.where(F.col("epoch") >= split), split), spark.read.parquet(os.path.join(path, "means")))
    change = sum((F.col(c) * float(w) for c, w in zip(FEATURES, line.coefficients)), F.lit(0.0))
    return rows.select("station_id", "epoch", "temp", (F.col("usual") + change).alias("predicted_temp"))
