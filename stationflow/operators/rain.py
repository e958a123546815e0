"""Rain events: rain reports that are close in place and time, joined through chains."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.geo import EARTH_RADIUS_KM, unit_vector
from stationflow.operators.groups import connected
from stationflow.operators.nearest import finite
from stationflow.session import new_work_dir

#: A cube is this many cells across, and so at least the radius.
_WIDE = 4
#: A block spans 2 to this power slots, and cells each way.
_BLOCK_BITS = {"slot": 8, "x": 5, "y": 5, "z": 5}
_CELL = list(_BLOCK_BITS)
#: About so many pairs are compared at once.
_PIECE = 1 << 20
#: From a cell or cube to itself and those that touch it, in the same slot in one direction only, and in the next slot.
_STEPS = np.array([s for s in product((0, 1), (-1, 0, 1), (-1, 0, 1), (-1, 0, 1)) if s >= (0, 0, 0, 0)])


def _distinct(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows of ``at`` in order, the order that sorts ``at``, and where each distinct row begins in it."""
    key = np.ravel_multi_index(at.T, at.max(axis=0) + 1)
    order = np.argsort(key, kind="stable")
    start = np.flatnonzero(np.diff(key[order], prepend=-1))
    return at[order[start]], order, start


def _touching(cubes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``cubes`` (distinct and in order) that are a step apart."""
    size = cubes.max(axis=0) + 3
    stride = np.append(np.cumprod(size[:0:-1])[::-1], 1)
    key = (cubes + 1) @ stride
    found = []
    for piece in np.array_split(np.arange(len(key)), len(key) * len(_STEPS) // _PIECE + 1):
        wanted = key[piece, None] + _STEPS @ stride
        at = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
        left, step = np.nonzero(key[at] == wanted)
        found.append((piece[left], at[left, step]))
    left, right = zip(*found)
    return np.concatenate(left), np.concatenate(right)


def _members(left: np.ndarray, right: np.ndarray, start: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each member of a ``left`` group with each of its ``right`` one, in pieces; groups begin at ``start``, the last ends at ``n``."""
    count = np.diff(start, append=n)

    def spread(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        of = np.repeat(np.arange(len(groups)), count[groups])
        return of, np.arange(len(of)) + (start[groups] - np.cumsum(count[groups]) + count[groups])[of]

    of, one = spread(left)
    other = right[of]
    for piece in np.split(np.arange(len(one)), np.flatnonzero(np.diff(np.cumsum(count[other]) // _PIECE)) + 1):
        of, two = spread(other[piece])
        yield one[piece][of], two


def _merged(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label``, the least position in each one's group, once ``a`` and ``b`` share theirs."""
    while (label[a] != label[b]).any():
        one, two = label[a], label[b]
        np.minimum.at(label, one, two)
        np.minimum.at(label, two, one)
        while (label[label] != label).any():
            label = label[label]
    return label


def _join_block(block: tuple, places: pd.DataFrame, radius_km: float, within_s: int, reach: float) -> pd.DataFrame:
    """The cells of one block with ``label``, the least ``spot`` that they are linked to within it.

    ``reach`` is the radius in cells.  Cells that only border on the block are left out unless linked to others.
    """
    ids = places[_CELL].to_numpy()
    cells, order, start = _distinct(ids - ids.min(axis=0))
    places = places.iloc[order]
    first, last, spot = (places[c].to_numpy() for c in ("first", "last", "spot"))
    lat, lon = (np.radians(places[c].to_numpy(dtype=float)) for c in ("lat", "lon"))
    began, ended = np.minimum.reduceat(first, start), np.maximum.reduceat(last, start)

    a, b = _touching(cells)
    in_time = began[b] - ended[a] <= within_s
    label = _merged(np.arange(len(cells)), a[in_time], b[in_time])

    cubes, by_cube, cube_start = _distinct(cells // [1, _WIDE, _WIDE, _WIDE])
    least, most = np.minimum.reduceat(label[by_cube], cube_start), np.maximum.reduceat(label[by_cube], cube_start)
    a, b = _touching(cubes)
    apart = np.minimum(least[a], least[b]) != np.maximum(most[a], most[b])
    for a, b in _members(a[apart], b[apart], cube_start, len(cells)):
        a, b = by_cube[a], by_cube[b]
        gap = np.maximum(np.abs(cells[a, 1:] - cells[b, 1:]) - 1, 0)
        open_ = (label[a] != label[b]) & (began[b] - ended[a] <= within_s) & ((gap * gap).sum(axis=1) <= reach * reach)
        a, b = a[open_], b[open_]
        cell_of = np.repeat(np.arange(len(cells)), np.diff(start, append=len(places)))
        for p, q in _members(a, b, start, len(places)):
            h = np.sin((lat[q] - lat[p]) / 2) ** 2 + np.cos(lat[p]) * np.cos(lat[q]) * np.sin((lon[q] - lon[p]) / 2) ** 2
            near = (first[q] - last[p] <= within_s) & (2.0 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(1.0, h))) <= radius_km)
            label = _merged(label, cell_of[p[near]], cell_of[q[near]])

    name = np.minimum.reduceat(spot, start)
    np.minimum.at(name, label, name.copy())
    found = pd.DataFrame(ids[order[start]], columns=_CELL).assign(label=name[label])
    inside = (found[_CELL].to_numpy() >> list(_BLOCK_BITS.values()) == np.array(block)).all(axis=1)
    return found[inside | (np.bincount(label)[label] > 1)]


def rain_events(obs: DataFrame, radius_km: float = 50.0, within_s: int = 3600) -> DataFrame:
    """One row per event: reports of rain linked by lying within ``radius_km`` and ``within_s`` of each other.

    Rows need finite ``lat, lon`` and a finite ``precip_rate`` above 0; an
    event without links is a single report.  ``started`` and
    ``first_station`` are those of the earliest report, on ties of the least
    station id.

    Reports are first gathered in cells of place and time so small that all
    in one belong together, and so do those in touching cells unless too far
    apart in time.  What these cells join needs no comparison of reports.
    Only where two events stay apart although their cells may be in reach are
    the places in them compared.  So neither a busy station nor a crowded
    city makes more pairs than it has cells.

    Cells are joined block by block, a block being some hundred kilometres
    wide and ten days long for the default limits.  It also sees the cells
    just beyond its borders, so every link lies within some block, and only
    events that cross a border remain to be joined between blocks.
    """
    spark = obs.sparkSession
    chord = 2.0 * math.sin(min(radius_km / (2.0 * EARTH_RADIUS_KM), math.pi / 2))
    # The farthest points of two touching cells are just under the radius apart.
    edge = 0.999 * chord / (2.0 * math.sqrt(3.0))
    cell = [F.floor(c / F.lit(edge)).alias(n) for n, c in zip("xyz", unit_vector(F.col("lat"), F.col("lon")))]
    slot = F.expr(f"epoch div {within_s} - if(epoch % {within_s} < 0, 1, 0)").alias("slot")
    rain = obs.where(finite("lat", "lon", "precip_rate") & (F.col("precip_rate") > 0))
    work = new_work_dir(spark, "rain")
    rain.groupBy(slot, *cell, "station_id", "lat", "lon").agg(
        F.min("epoch").alias("first"), F.max("epoch").alias("last"), F.count(F.lit(1)).alias("n"),
        F.max("precip_rate").alias("rate")).withColumn("spot", F.monotonically_increasing_id()).write.parquet(os.path.join(work, "spots"))
    spots = spark.read.parquet(os.path.join(work, "spots"))

    blocks = spots.groupBy(*_CELL, "lat", "lon").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min("spot").alias("spot"))
    for c in _CELL:
        # Of two cells in reach, the one further on is also in the block of the other.
        own, border = F.shiftright(c, _BLOCK_BITS[c]), 1 if c == "slot" else _WIDE
        blocks = blocks.withColumn(f"block_{c}", F.explode(
            F.when(F.col(c).bitwiseAND((1 << _BLOCK_BITS[c]) - 1) < border, F.array(own, own - 1)).otherwise(F.array(own))))
    join = partial(_join_block, radius_km=radius_km, within_s=within_s, reach=chord / edge)
    # The rows are few bytes but much work, so their number of tasks is not left to their size.
    keys = [f"block_{c}" for c in _CELL]
    blocks.repartition(4 * spark.sparkContext.defaultParallelism, *keys).groupBy(*keys).applyInPandas(
        lambda block, places: join(block, places), "slot long, x long, y long, z long, label long").write.parquet(os.path.join(work, "joined"))
    cells = spark.read.parquet(os.path.join(work, "joined")).groupBy(*_CELL).agg(F.min("label").alias("label"), F.collect_set("label").alias("labels"))

    links = cells.where(F.size("labels") > 1).select(F.col("label").alias("a"), F.explode("labels").alias("b")).where("a != b")
    links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    wider = connected(links.select(F.col("a").alias("id")).distinct(), links)
    events = cells.join(wider.select(F.col("id").alias("label"), F.col("label").alias("event")), "label", "left").select(
        *_CELL, F.coalesce("event", "label").alias("event"))
    return spots.join(events, _CELL).groupBy("event").agg(
        F.min(F.struct("first", "station_id")).alias("start"), F.max("last").alias("ended"), F.sum("n").alias("n_obs"),
        F.count_distinct("station_id").alias("n_stations"), F.max("rate").alias("max_rate")).select(
        F.col("start.first").alias("started"), F.col("start.station_id").alias("first_station"), "ended", "n_obs", "n_stations", "max_rate")
