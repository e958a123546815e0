"""Weather alerts: runs of readings that reach a danger threshold."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.operators.observations import valued


@dataclass(frozen=True)
class AlertRule:
    """Danger from ``limit`` on upwards, or downwards if ``below``."""

    name: str
    reading: str
    limit: float
    below: bool = False


#: Degrees Fahrenheit and miles per hour.
DEFAULT_RULES = (AlertRule("frost", "temp", 32.0, below=True), AlertRule("heat", "heat_index", 80.0),
                 AlertRule("gale", "wind_gust", 39.0))
_DAY_S = 86_400


def rule_readings(obs: DataFrame, rules: tuple[AlertRule, ...] = DEFAULT_RULES) -> DataFrame:
    """Each observation once for every rule whose reading it has.

    ``level`` is the reading, with its sign turned for rules that look
    downwards, so that greater is always worse; ``met`` says it is a danger.
    """
    def one(r: AlertRule):
        level = -valued(r.reading) if r.below else valued(r.reading)
        return F.struct(F.lit(r.name).alias("rule"), level.cast("float").alias("level"),
                        (level >= (-r.limit if r.below else r.limit)).alias("met"))

    return obs.select("station_id", "epoch", F.inline(F.array(*map(one, rules)))).where("level is not null")


def _runs(parts: DataFrame, within: list[str]) -> DataFrame:
    """Neighbouring parts of a time line joined while ``met`` stays the same."""
    line = Window.partitionBy(*within).orderBy("started")
    turn = F.coalesce((F.col("met") != F.lag("met").over(line)).cast("int"), F.lit(0))
    marked = parts.withColumn("turn", turn)
    marked = marked.withColumn("run", F.sum("turn").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy(*within, "run", "met").agg(
        F.min("started").alias("started"), F.sum("n_obs").alias("n_obs"), F.max("level").alias("level")).drop("run")


_KEY = ["station_id", "rule"]


def day_runs(readings: DataFrame) -> DataFrame:
    """Runs of one day's ``rule_readings`` that all are a danger, or all none."""
    points = readings.select(*_KEY, "met", "level", F.col("epoch").alias("started"), F.lit(1).cast("long").alias("n_obs"),
                             F.floor(F.col("epoch") / _DAY_S).alias("day"))
    return _runs(points, [*_KEY, "day"]).drop("day")


def join_days(runs: DataFrame, rules: tuple[AlertRule, ...] = DEFAULT_RULES) -> DataFrame:
    """Alerts from the ``day_runs`` of all days."""
    runs = _runs(runs, _KEY)
    ended = F.lead("started").over(Window.partitionBy(*_KEY).orderBy("started"))
    peak = F.when(F.col("rule").isin([r.name for r in rules if r.below]), -F.col("level")).otherwise(F.col("level"))
    return runs.withColumn("ended", ended).where("met").select(*_KEY, "started", "ended", "n_obs", peak.alias("peak"))


def alerts(readings: DataFrame, rules: tuple[AlertRule, ...] = DEFAULT_RULES) -> DataFrame:
    """One row per longest run of ``rule_readings`` that are a danger.

    ``ended`` is the time of the first reading after the run, NULL if there
    is none yet, and ``peak`` the worst reading.  Runs are found day by day
    and then joined, so no task sorts all readings of a busy station.
    """
    return join_days(day_runs(readings), rules)
