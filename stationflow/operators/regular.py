"""Irregular observations as an even series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.operators.nearest import finite

_DAY = 86_400


def even_series(obs: DataFrame, columns: tuple[str, ...] = ("temp", "humidity", "pressure"), step_s: int = 600,
                max_gap_s: int = 10_800) -> DataFrame:
    """``station_id, epoch`` and ``columns`` at every multiple of ``step_s`` seconds that has a value.

    Each column stands on its own: its value is the reading of that moment,
    or lies on the line between the readings around it if these are at most
    ``max_gap_s`` apart.  Values that are not finite are no readings.

    Readings are put in order within a day.  One that comes soon after
    midnight also stands behind those of the day before, so no station is
    ever sorted whole.
    """
    each = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns])
    rows = obs.select("station_id", "epoch", F.inline(each)).where(finite("value"))
    day = lambda t: F.expr(f"({t}) div {_DAY}")
    since = F.coalesce(day(f"try_subtract(epoch, {max_gap_s})"), day("epoch"))
    spread = rows.withColumn("day", F.explode(F.sequence(since, day("epoch"))))
    line = Window.partitionBy("station_id", "name", "day").orderBy("epoch")
    pairs = spread.withColumns({"next": F.lead("epoch").over(line), "next_value": F.lead("value").over(line)}).where(
        F.col("day") == day("epoch"))
    apart = F.try_subtract("next", "epoch")
    over = F.pmod("epoch", F.lit(step_s))
    first = F.when(over == 0, F.col("epoch")).otherwise(F.try_add("epoch", F.lit(step_s) - over))
    last = F.when(apart <= max_gap_s, F.col("next") - 1).otherwise(F.col("epoch"))
    grid = pairs.withColumns({"first": first, "last": last, "apart": apart}).where("first <= last").withColumn(
        "at", F.explode(F.sequence("first", "last", F.lit(step_s).cast("long"))))
    share = (F.col("at") - F.col("epoch")) / F.col("apart")
    value = F.when(F.col("at") == F.col("epoch"), F.col("value")).otherwise(
        F.col("value") + (F.col("next_value") - F.col("value")) * share)
    return grid.select("station_id", F.col("at").alias("epoch"), "name", value.alias("value")).groupBy("station_id", "epoch").agg(
        *[F.max(F.when(F.col("name") == c, F.col("value"))).alias(c) for c in columns])
