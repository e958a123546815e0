"""Per-station time lines: runs of reporting separated by silences.

A station's observations are split wherever more than ``gap_s`` seconds
pass without one.  Sorting all of a station's rows in one task would not
scale when one station sends a large share of the data, so the split is
done in two levels:

1. rows are windowed per (station, day bucket), bounded by the number of
   distinct seconds in a day, and cut into local runs;
2. local runs, at most a few per bucket, are stitched per station where
   the silence between neighbouring runs is not longer than ``gap_s``.

Input rows must be unique per (key, time), as deduplicated observations are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_S = 86_400


def _over(later: Column, earlier: Column, gap_s: int) -> Column:
    """More than ``gap_s`` apart, also for times so far apart that their difference fits no number."""
    return F.coalesce(F.try_subtract(later, earlier) > gap_s, F.lit(True))


def day_runs(rows: DataFrame, gap_s: int, key: str = "station_id", ts: str = "epoch", bucket_s: int = BUCKET_S) -> DataFrame:
    """Runs of ``ts`` per ``key`` and day with no silence longer than ``gap_s``: ``key, run_start, run_end, n_obs``."""
    pts = rows.select(F.col(key).alias("k"), F.col(ts).alias("t")).where(F.col("t").isNotNull())
    pts = pts.withColumn("b", F.floor(F.col("t") / F.lit(bucket_s)))
    w = Window.partitionBy("k", "b").orderBy("t")
    pts = pts.withColumn("cut", F.when(_over(F.col("t"), F.lag("t").over(w), gap_s), 1).otherwise(0))
    pts = pts.withColumn("seg", F.sum("cut").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    local = pts.groupBy("k", "b", "seg").agg(
        F.min("t").alias("run_start"), F.max("t").alias("run_end"), F.count(F.lit(1)).alias("n_obs"))
    return local.select(F.col("k").alias(key), "run_start", "run_end", F.col("n_obs"))


def gap_segments(rows: DataFrame, gap_s: int, key: str = "station_id", ts: str = "epoch",
                 bucket_s: int = BUCKET_S) -> DataFrame:
    """Runs of ``ts`` per ``key`` with no silence longer than ``gap_s``.

    Returns ``key, run_start, run_end, n_obs``.
    """
    return stitch_runs(day_runs(rows, gap_s, key, ts, bucket_s), gap_s, key)


def stitch_runs(runs: DataFrame, gap_s: int, *within: str) -> DataFrame:
    """Merge runs of one key whose silence in between is at most ``gap_s``.

    The key is ``within``, by default the station; input and output are the
    key and ``run_start, run_end, n_obs``.  Runs may overlap (a run absorbing
    a late point); ordering by start and keeping a running maximum of ends
    joins every run that touches the one before.
    """
    key = within or ("station_id",)
    w = Window.partitionBy(*key).orderBy("run_start", F.col("run_end").desc())
    reach = F.max("run_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("new", F.when(_over(F.col("run_start"), reach, gap_s), 1).otherwise(0))
    runs = runs.withColumn("run", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = runs.groupBy(*key, "run").agg(
        F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"),
        F.sum("n_obs").alias("n_obs"))
    return merged.select(*key, "run_start", "run_end", F.col("n_obs").cast("long"))


def station_sessions(obs: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Sessions of continuous reporting: ``session_start, session_end, n_obs``."""
    runs = gap_segments(obs, gap_s)
    return runs.select("station_id", F.col("run_start").alias("session_start"),
                       F.col("run_end").alias("session_end"), "n_obs")


def reporting_gaps(obs: DataFrame, gap_s: int = 3600) -> DataFrame:
    """Silences longer than ``gap_s`` between consecutive observations.

    Each silence lies between the end of one run and the start of the next,
    so only the runs (few per station) are ordered here.  ``gap_s_actual`` is
    NULL where the difference fits no number.
    """
    runs = gap_segments(obs, gap_s)
    w = Window.partitionBy("station_id").orderBy("run_start")
    nxt = F.lead("run_start").over(w)
    gaps = runs.select("station_id", F.col("run_end").alias("gap_start"), nxt.alias("gap_end"))
    gaps = gaps.where(F.col("gap_end").isNotNull())
    return gaps.withColumn("gap_s_actual", F.try_subtract("gap_end", "gap_start"))
