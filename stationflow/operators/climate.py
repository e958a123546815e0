"""Station reports that climate and forecast services publish."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.operators.observations import valued

THREE_HOURS = 10_800
#: Directions clockwise from north, 22.5 degrees each.
SECTORS = ("N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE", "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW")


def pressure_tendency(obs: DataFrame, tolerance_s: int = 1800) -> DataFrame:
    """Each observation's pressure less that of three hours before.

    The past reading is the one nearest to that time, at most
    ``tolerance_s`` from it; of two equally near, the earlier.  Readings meet
    in slots of time as wide as the tolerance allows, so a busy station is
    spread over many keys.
    """
    rows = obs.where(valued("pressure").isNotNull()).select("station_id", "epoch", "pressure")
    width = 2 * tolerance_s + 1
    slot = lambda t: F.floor(t / F.lit(width)).cast("long")
    target = F.try_subtract("epoch", F.lit(THREE_HOURS))
    now = rows.withColumn("slot", F.explode(F.array_distinct(F.array(slot(target - tolerance_s), slot(target + tolerance_s)))))
    past = rows.select("station_id", slot(F.col("epoch")).alias("slot"), F.col("epoch").alias("past_epoch"),
                       F.col("pressure").alias("past_pressure"))
    away = F.abs(F.try_subtract("past_epoch", target))
    near = now.join(past, ["station_id", "slot"]).where(away <= tolerance_s)
    best = near.groupBy("station_id", "epoch", "pressure").agg(
        F.min(F.struct(away.alias("away"), "past_epoch", "past_pressure")).alias("p"))
    change = F.col("pressure").cast("double") - F.col("p.past_pressure").cast("double")
    return best.select("station_id", "epoch", "pressure", "p.past_epoch", "p.past_pressure", change.alias("change_inhg"))


def monthly_report(temperatures: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Per station and month, from daily extremes and daily precipitation.

    A day's mean is half the sum of its extremes; degree days are counted
    from 65 °F, and a frost day reaches 32 °F or less.
    """
    month = F.substring("local_date", 1, 7).alias("month")
    mean = (F.col("min_temp").cast("double") + F.col("max_temp").cast("double")) / 2
    warm = temperatures.groupBy("station_id", month).agg(
        F.count(F.lit(1)).alias("n_days"), F.avg(mean).alias("mean_temp"), F.min("min_temp").alias("lowest"),
        F.max("max_temp").alias("highest"), F.count_if(F.col("min_temp") <= 32).alias("frost_days"),
        F.sum(F.greatest(65 - mean, F.lit(0.0))).alias("heating_degree_days"),
        F.sum(F.greatest(mean - 65, F.lit(0.0))).alias("cooling_degree_days"))
    wet = precipitation.groupBy("station_id", month).agg(
        F.sum(F.col("precip_in").cast("double")).alias("precip_in"), F.count_if(F.col("precip_in") > 0).alias("wet_days"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_days", "frost_days", "wet_days")]
    both = warm.join(wet, ["station_id", "month"], "full")
    return both.select("station_id", "month", counts[0], "mean_temp", "lowest", "highest", counts[1],
                       "heating_degree_days", "cooling_degree_days", "precip_in", counts[2])


def wind_sector(direction: Column, speed: Column) -> Column:
    """``calm``, or the sector of a direction in degrees; NULL without a valid direction."""
    degrees = direction.cast("double")
    index = F.floor((degrees + 11.25) / 22.5).cast("int") % 16
    known = ~F.isnan(degrees) & degrees.between(0, 360)
    return F.when(speed == 0, F.lit("calm")).when(known, F.get(F.array(*map(F.lit, SECTORS)), index))


def wind_rose(obs: DataFrame) -> DataFrame:
    """Per station and sector: observations, their share, mean speed and strongest gust."""
    rows = obs.where(valued("wind_speed").isNotNull()).withColumn("sector", wind_sector(F.col("windir"), F.col("wind_speed")))
    sectors = rows.where(F.col("sector").isNotNull()).groupBy("station_id", "sector").agg(
        F.count(F.lit(1)).alias("n_obs"), F.avg(F.col("wind_speed").cast("double")).alias("avg_speed"),
        F.max(valued("wind_gust")).alias("max_gust"))
    share = F.col("n_obs") / F.sum("n_obs").over(Window.partitionBy("station_id"))
    return sectors.select("station_id", "sector", "n_obs", share.alias("share"), "avg_speed", "max_gust")
