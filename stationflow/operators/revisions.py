"""Daily reports restated after observations were revised."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.convert import event_date
from stationflow.operators.observations import keyed_observations, valued
from stationflow.sinks.sliced import SlicedTable, day_slice

_READ = ("obs_time_local", "temp", "precip_total")
_DAY = ["station_id", "local_date"]
FIGURES = ("min_temp", "max_temp", "precip_in")


def daily_figures(records: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per station and local day, ``FIGURES`` as first received (``old_``) and as last revised (``new_``).

    An observation is taken from its earliest record, and once revised from
    its latest revision, missing values included.  A revision of an
    observation that no record has adds it.  Observations without a local
    time belong to no day; a day that one side lacks has NULLs there.
    """
    keep = ["timestamp", "topic", "partition", "offset", *_READ]
    each = lambda df, revised: keyed_observations(df, columns=_READ).select(
        "station_id", "epoch", F.lit(revised).alias("revised"), F.struct(*keep).alias("r"))
    both = each(records, False).unionByName(each(revisions, True)).groupBy("station_id", "epoch").agg(
        F.min(F.when(~F.col("revised"), F.col("r"))).alias("old"), F.max(F.when(F.col("revised"), F.col("r"))).alias("latest"))
    sides = F.array(*[F.struct(F.lit(name).alias("side"), F.col(side)[_READ[0]].alias("at"), F.col(side)["temp"].alias("temp"),
                               F.col(side)["precip_total"].alias("precip")) for name, side in (("old", "old"), ("new", "now"))])
    rows = both.withColumn("now", F.coalesce("latest", "old")).select("station_id", F.inline(sides)).where("at is not null")
    of = lambda c, side: F.when(F.col("side") == side, valued(c))
    return rows.groupBy("station_id", event_date(F.col("at")).alias("local_date")).agg(*[
        f(of(c, side)).alias(f"{side}_{name}") for name, f, c in zip(FIGURES, (F.min, F.max, F.max), ("temp", "temp", "precip"))
        for side in ("old", "new")])


def restated(figures: DataFrame) -> DataFrame:
    """The ``daily_figures`` of days of which at least one figure changed."""
    same = [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in FIGURES]
    return figures.where(~(same[0] & same[1] & same[2]))


def report_table(path: str) -> SlicedTable:
    """The stored daily report: ``FIGURES`` per station and local day; of two rows of a day the later ``version`` stays."""
    return SlicedTable(path, "station_id string, local_date string, min_temp float, max_temp float, precip_in float, version long",
                       lambda rows: rows.groupBy("slice", *_DAY).agg(F.max_by(F.struct(*FIGURES, "version"), "version").alias("r")).select(
                           "slice", *_DAY, "r.*"))


def update(table: SlicedTable, figures: DataFrame, side: str = "new") -> None:
    """Brings the report up to one side of ``daily_figures``: only days whose figures differ from the stored ones are written.

    A day that has lost its figures stays with NULLs.  The report has a few
    numbers per day, so thirty days share a slice.
    """
    stored = table.current(figures.sparkSession)
    version = (stored.agg(F.max("version")).first()[0] or 0) + 1
    known = stored.select(*_DAY, F.struct(*FIGURES).alias("was"))
    differs = reduce(Column.__or__, [~F.col(f"{side}_{c}").eqNullSafe(F.col("was")[c]) for c in FIGURES])
    day = F.unix_seconds(F.col("local_date").try_cast("date").cast("timestamp"))
    table.put(figures.join(known, _DAY, "left").where(differs).select(
        *_DAY, *[F.col(f"{side}_{c}").alias(c) for c in FIGURES], F.lit(version).cast("long").alias("version"), F.floor(day_slice(day) / 30).cast("int").alias("slice")), version)
