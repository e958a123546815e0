"""Earlier days whose temperature ran most alike, as a basis for forecasts by analogy."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.operators.nearest import finite
from stationflow.session import new_work_dir

_QUARTERS = ["q0", "q1", "q2", "q3"]
#: Shifts and masks that move 15 bits to every fourth place.
_SPREAD = [(24, 0x000000FF000000FF), (12, 0x000F000F000F000F), (6, 0x0303030303030303), (3, 0x1111111111111111)]
#: Rows of one task of the search.
_TASK_ROWS = 200_000


def day_profiles(obs: DataFrame) -> DataFrame:
    """``station_id, day`` and the mean temperatures ``q0`` to ``q3`` of the six-hour quarters of each local day that has all four."""
    at = F.when(F.col("obs_time_local").rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}"), F.col("obs_time_local").try_cast("timestamp_ntz"))
    rows = obs.where(finite("temp")).select("station_id", F.to_date(at).alias("day"), F.floor(F.hour(at) / 6).alias("quarter"),
                                            F.col("temp").cast("double").alias("temp")).where("day is not null")
    means = rows.groupBy("station_id", "day").agg(*[
        F.avg(F.when(F.col("quarter") == i, F.col("temp"))).alias(q) for i, q in enumerate(_QUARTERS)])
    return means.dropna(subset=_QUARTERS)


def _places(turns: list[tuple[np.ndarray, np.ndarray]]) -> Column:
    """Places of a profile on curves through all temperatures that keep near ones together (Z-order), one for each turn and shift."""
    def place(*quarters: pd.Series) -> pd.Series:
        at, out = np.clip(np.stack(quarters), -1e6, 1e6), []
        for turn, shift in turns:
            # Tenths of a degree; beyond some 1,600 degrees all share the last place.
            x = np.clip(np.floor(turn @ at * 10 + shift[:, None]) + 16_384, 0, 32_767).astype(np.int64)
            for by, mask in _SPREAD:
                x = (x | x << by) & mask
            out.append(x[0] | x[1] << 1 | x[2] << 2 | x[3] << 3)
        return pd.Series(list(np.stack(out, axis=1)), dtype=object)

    return F.pandas_udf(place, "array<long>")(*_QUARTERS)


def _nearest(group: pd.DataFrame, k: int, window: int) -> Iterator[pd.DataFrame]:
    """The ``k`` nearest earlier profiles of each one sought, among ``window`` rows or more on either side."""
    at, day, sought = group[_QUARTERS].to_numpy(), group["date"].to_numpy(), group["sought"].to_numpy()
    for start in range(0, len(group), window):
        here = np.flatnonzero(sought[start:start + window]) + start
        low, high = max(start - window, 0), start + 2 * window
        if not len(here):
            continue
        apart = sum((at[here, None, q] - at[None, low:high, q]) ** 2 for q in range(4))
        apart[day[here, None] <= day[None, low:high]] = np.inf
        best = np.argpartition(apart, k - 1, axis=1)[:, :k] if apart.shape[1] > k else np.tile(np.arange(apart.shape[1]), (len(here), 1))
        near = np.take_along_axis(apart, best, axis=1)
        row, col = np.nonzero(np.isfinite(near))
        yield pd.DataFrame({"id": group["id"].to_numpy()[here[row]], "other": group["id"].to_numpy()[best[row, col] + low],
                            "distance": np.sqrt(near[row, col] / 4)})


def similar_past_days(obs: DataFrame, k: int = 5, passes: int = 4, window: int = 256) -> DataFrame:
    """``station_id, day, rank, similar_station_id, similar_day, distance``: the ``k`` most similar earlier days at any station.

    ``distance`` is the root mean square difference of the six-hour means.
    The search is approximate: profiles are put in order along a curve that
    keeps similar ones together, and each is compared with those around it;
    ``passes`` such orders, each turned differently, make up for neighbours
    that one of them parts.  Work thus grows with the number of profiles,
    however many are alike.

    Few profiles are earlier than an early day, so it is looked for in a
    smaller order: the first two dates, the first four, eight and so on each
    have their own, and a day is sought in the smallest that holds it.
    """
    spark = obs.sparkSession
    path = os.path.join(new_work_dir(spark, "analogs"), "profiles")
    day_profiles(obs).withColumn("id", F.monotonically_increasing_id()).write.parquet(path)
    profiles = spark.read.parquet(path)
    first, last, n = profiles.agg(F.min("day"), F.max("day"), F.count(F.lit(1))).first()
    top = max((last - first).days, 1).bit_length() if n else 1
    date = F.date_diff("day", F.lit(first))
    # Dates under 2 ** level are in the order of that level; those from half of it on are sought there.
    own = F.greatest(F.length(F.bin(date)), F.lit(1))
    levels = profiles.withColumns({"date": date, "level": F.explode(F.sequence(own, F.lit(top)))}).withColumn("sought", F.col("level") == own)
    rng = np.random.default_rng(1)
    turns = [(np.linalg.qr(rng.normal(size=(4, 4)))[0], rng.uniform(0, 4096, 4)) for _ in range(passes)]
    placed = levels.select("id", "date", "sought", *_QUARTERS, "level", F.posexplode(_places(turns)).alias("turn", "place"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            for _, part in batch.groupby(["turn", "level"], sort=True):
                if held and tuple(held[-1][["turn", "level"]].iloc[-1]) != tuple(part[["turn", "level"]].iloc[0]):
                    yield from _nearest(pd.concat(held, ignore_index=True), k, window)
                    held = []
                held.append(part)
        if held:
            yield from _nearest(pd.concat(held, ignore_index=True), k, window)

    # The id splits places that many profiles share.
    order = ["turn", "level", "place", "id"]
    found = placed.repartitionByRange(1 + 2 * passes * n // _TASK_ROWS, *order).sortWithinPartitions(*order).mapInPandas(
        search, "id long, other long, distance double").distinct()
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy("distance", "other"))).where(F.col("rank") <= k)
    names = profiles.select("id", "station_id", "day")
    return ranked.join(names, "id").join(names.select(F.col("id").alias("other"), F.col("station_id").alias("similar_station_id"),
                                                      F.col("day").alias("similar_day")), "other").select(
        "station_id", "day", "rank", "similar_station_id", "similar_day", "distance")
