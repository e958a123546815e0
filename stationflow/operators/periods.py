"""Reports for any period from saved daily summaries, without the observations.

A summary holds two sketches of fixed size that merge: which stations
reported (HyperLogLog) and how the temperatures are spread (KLL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.convert import utc_date
from stationflow.operators.observations import valued

FIRST_QUARTER = [("2024-01-01", "2024-01-31"), ("2024-02-01", "2024-02-29"), ("2024-03-01", "2024-03-31"),
                 ("2024-01-01", "2024-03-31")]
#: Sizes of the sketches: under 1 % error of the station count, and under 0.5 % of the rows in rank.
_STATIONS_LG, _TEMPERATURES_K = 14, 800


def daily_summaries(obs: DataFrame) -> DataFrame:
    """``country, day, n_obs, stations, temps`` of observations with a temperature, per UTC day of ``epoch``.

    Observations whose epoch no date can hold belong to no day.
    """
    rows = obs.select("country", utc_date(F.col("epoch")).alias("day"), "station_id", valued("temp").alias("temp"))
    return rows.where("temp is not null and day is not null").groupBy("country", "day").agg(
        F.count(F.lit(1)).alias("n_obs"), F.hll_sketch_agg("station_id", _STATIONS_LG).alias("stations"),
        F.kll_sketch_agg_float("temp", _TEMPERATURES_K).alias("temps"))


def save_daily_summaries(obs: DataFrame, path: str) -> None:
    """Writes the summaries by day, so that a report reads only the days of its period.

    Days already there are replaced, others stay.
    """
    daily_summaries(obs).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def report(spark: SparkSession, path: str, periods: list[tuple[str, str]]) -> DataFrame:
    """One row per period and country with observations in it; days are ``YYYY-MM-DD``, both included.

    ``n_obs`` is exact, ``n_stations`` an estimate, ``p50`` and ``p90`` are
    observed temperatures whose rank is near the median and nine tenths.
    """
    days = spark.read.schema("country string, n_obs long, stations binary, temps binary, day date").parquet(path)
    asked = F.array(*[F.struct(F.lit(a).cast("date").alias("first_day"), F.lit(b).cast("date").alias("last_day")) for a, b in periods])
    first, last = min(a for a, _ in periods), max(b for _, b in periods)
    within = days.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).withColumn("p", F.explode(
        F.filter(asked, lambda p: F.col("day").between(p["first_day"], p["last_day"]))))
    merged = within.groupBy("p", "country").agg(
        F.sum("n_obs").alias("n_obs"), F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("n_stations"),
        F.kll_merge_agg_float("temps", _TEMPERATURES_K).alias("temps"))
    quantile = lambda q: F.kll_sketch_get_quantile_float("temps", F.lit(q)).cast("float")
    return merged.select("p.*", "country", "n_obs", "n_stations", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))
