"""Observations against the catalog: unknown, silent and drifting stations.

Both sides are reduced to one row per station before they meet, so a hot
station never meets the catalog row by row; the joins that remain are on
small per-station frames, which adaptive execution broadcasts when their
measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unknown_stations(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Station ids in the observations that equal no catalog ``pwsId``."""
    per_station = obs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_obs"), F.min("epoch").alias("first_epoch"),
        F.max("epoch").alias("last_epoch"))
    ids = catalog.select(F.col("pwsId").alias("station_id")).distinct()
    return per_station.join(ids, "station_id", "left_anti")


def silent_stations(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog ids that never report, with their catalog row counts."""
    per_id = catalog.groupBy("pwsId").agg(F.count(F.lit(1)).alias("n_catalog_rows"))
    reporting = obs.select(F.col("station_id").alias("pwsId")).distinct()
    return per_id.join(reporting, "pwsId", "left_anti")


def catalog_drift(obs: DataFrame, catalog: DataFrame, tolerance_deg: float = 0.01) -> DataFrame:
    """Stations with an observation whose country or position disagrees
    with some catalog row of the same id; ``n_obs`` counts such epochs.

    Observations are counted by what they report before they meet the
    catalog, so a busy station brings a few rows to the join.
    """
    cat = catalog.select(F.col("pwsId").alias("station_id"), "countryCode", "latitude",
                         "longitude").distinct()
    rows = obs.groupBy("station_id", "country", "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    country_differs = (F.col("country").isNotNull() & F.col("countryCode").isNotNull()
                       & (F.col("country") != F.col("countryCode")))
    coords = [F.col(c) for c in ("lat", "lon", "latitude", "longitude")]
    all_coords = coords[0].isNotNull()
    for c in coords[1:]:
        all_coords = all_coords & c.isNotNull()
    moved = all_coords & (
        (F.abs(F.col("lat").cast("double") - F.col("latitude")) > tolerance_deg)
        | (F.abs(F.col("lon").cast("double") - F.col("longitude")) > tolerance_deg))
    same_id = rows["station_id"] == cat["station_id"]
    differs = rows.join(cat, same_id & (country_differs | moved), "left_semi")
    return differs.groupBy("station_id").agg(F.sum("n").alias("n_obs"))


def country_station_coverage(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog country code: ids listed, ids reporting and their observations."""
    per_station = obs.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"))
    ids = catalog.select("countryCode", F.col("pwsId").alias("station_id")).distinct()
    joined = ids.join(per_station, "station_id", "left")
    return joined.groupBy("countryCode").agg(
        F.count(F.lit(1)).alias("n_catalog"),
        F.count("n").alias("n_reporting"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_obs"))


def neighbor_temperature_disagreement(obs: DataFrame, neighbors: DataFrame,
                                      max_diff_f: float = 10.0) -> DataFrame:
    """Neighbouring stations whose mean temperatures in the same UTC hour
    differ by more than ``max_diff_f`` degrees Fahrenheit.

    Stations a few kilometres apart should read alike; a large gap in the
    same hour points at a miscalibrated or misplaced station.  Each station
    is first reduced to one row per hour, so the pair joins grow with pairs
    times hours, not with observations.
    """
    from stationflow.functions.convert import utc_hour

    valid = obs.where(F.col("temp").isNotNull() & ~F.isnan("temp"))
    hourly = valid.groupBy("station_id", utc_hour(F.col("epoch")).alias("hour_start")).agg(
        F.avg(F.col("temp").cast("double")).alias("mean_temp"))
    a = hourly.select(F.col("station_id").alias("station_a"), "hour_start", F.col("mean_temp").alias("temp_a"))
    b = hourly.select(F.col("station_id").alias("station_b"), "hour_start", F.col("mean_temp").alias("temp_b"))
    joined = neighbors.join(a, "station_a").join(b, ["station_b", "hour_start"])
    out = joined.withColumn("diff", F.abs(F.col("temp_a") - F.col("temp_b")))
    return out.where(F.col("diff") > max_diff_f).select(
        "station_a", "station_b", "distance_km", "hour_start", "temp_a", "temp_b", "diff")
