"""Station catalog operators: polling targets, conflicts, identity, proximity.

The catalog is small next to the observations but grows with the number
of stations, so nothing here assumes it fits in one task: shared keys are
turned into star-shaped links (never all pairs of a group), and the
proximity search joins on spatial cells instead of comparing every pair.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.asof import versions_at
from stationflow.functions.convert import city_name
from stationflow.schemas import CATALOG_COLUMNS
from stationflow.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from stationflow.operators.groups import connected


def poll_targets(catalog: DataFrame) -> DataFrame:
    """Id and address of every catalog row: one poll per row."""
    return catalog.select(F.col("pwsId").alias("station_id"), "address")


def station_id_conflicts(catalog: DataFrame) -> DataFrame:
    """Ids listed under two or more distinct addresses.

    Addresses are made distinct by a shuffle first, so the list built per id
    holds each address once, in code-point order.
    """
    n_rows = catalog.groupBy("pwsId").agg(F.count(F.lit(1)).alias("n_rows"))
    distinct = catalog.where(F.col("address").isNotNull()).select("pwsId", "address").distinct()
    lists = distinct.groupBy("pwsId").agg(F.array_sort(F.collect_list("address")).alias("addresses"))
    lists = lists.where(F.size("addresses") >= 2)
    return n_rows.join(lists, "pwsId").select("pwsId", "n_rows", "addresses")


def address_city_mismatch(catalog: DataFrame) -> DataFrame:
    """Rows whose address does not start with "<city>, "."""
    rows = catalog.where(F.col("address").isNotNull() & F.col("city").isNotNull())
    starts = F.startswith(F.col("address"), F.concat(F.col("city"), F.lit(", ")))
    return rows.where(~starts).select("pwsId", "city", "address",
                                      city_name(F.col("address")).alias("address_city"))


def _links(catalog: DataFrame) -> DataFrame:
    """Edges between ids sharing an address or a location id.

    Each group of ids sharing a value is linked as a star to its least id,
    which keeps the edge count linear in the group size.
    """
    parts = []
    for key in ("address", "locId"):
        rows = catalog.where(F.col(key).isNotNull()).select("pwsId", F.col(key).alias("v")).distinct()
        hub = rows.groupBy("v").agg(F.min("pwsId").alias("hub"))
        parts.append(rows.join(hub, "v").select(F.col("pwsId").alias("a"), F.col("hub").alias("b")))
    edges = parts[0].unionByName(parts[1]).where(F.col("a") != F.col("b"))
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.distinct()


def station_identity_groups(spark: SparkSession, catalog: DataFrame) -> DataFrame:
    """Groups of ids linked by a shared address or locId, each named by its least id."""
    labels = connected(catalog.select(F.col("pwsId").alias("id")).distinct(), _links(catalog))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(F.col("id").alias("pwsId"),
                                              F.col("label").alias("group_id"), "group_size")


def station_neighbors(catalog: DataFrame, radius_km: float = 5.0) -> DataFrame:
    """Pairs of distinct ids with points within ``radius_km`` (great circle).

    Points are placed in cubic cells of the unit sphere whose edge is the
    chord of ``radius_km``; any two points that close lie in the same or
    adjacent cells.  One side is copied into its 27 neighbouring cells and
    joined on the cell, and the exact distance is then checked, so the work
    grows with the number of close pairs rather than with all pairs.
    """
    pts = catalog.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "pwsId", "latitude", "longitude").distinct()
    # The chord of the radius, widened a little against rounding at cell edges.
    cell = 2.0 * math.sin(radius_km / (2.0 * EARTH_RADIUS_KM)) * 1.001
    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))
    pts = pts.select("*", *[F.floor(c / F.lit(cell)).cast("long").alias(n)
                            for c, n in ((x, "cx"), (y, "cy"), (z, "cz"))])
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    near = (pts.withColumn("dx", F.explode(offsets)).withColumn("dy", F.explode(offsets))
            .withColumn("dz", F.explode(offsets))
            .select(F.col("pwsId").alias("b_id"), F.col("latitude").alias("b_lat"),
                    F.col("longitude").alias("b_lon"),
                    (F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy"),
                    (F.col("cz") + F.col("dz")).alias("cz")))
    pairs = pts.join(near, ["cx", "cy", "cz"]).where(F.col("pwsId") < F.col("b_id"))
    dist = haversine_km(F.col("latitude"), F.col("longitude"), F.col("b_lat"), F.col("b_lon"))
    pairs = pairs.select(F.col("pwsId").alias("station_a"), F.col("b_id").alias("station_b"),
                         dist.alias("distance_km")).where(F.col("distance_km") <= radius_km)
    return pairs.groupBy("station_a", "station_b").agg(F.min("distance_km").alias("distance_km"))


def merge_catalog(catalog: DataFrame, found: DataFrame) -> DataFrame:
    """Catalog rows and ``found`` candidates, one row per id and address, with a ``status``.

    ``new`` entries were only found, ``kept`` ones only known, ``confirmed``
    ones both.  The other columns come from the latest found row, or from
    the catalog, so no entry is ever lost to a failed search.
    """
    rest = [c for c in CATALOG_COLUMNS if c not in ("pwsId", "address")]
    old = catalog.select("pwsId", "address", F.struct(
        F.lit(False).alias("found"), F.lit(0).cast("long").alias("request_id"), F.lit(0).alias("position"), *rest).alias("r"))
    new = found.select("pwsId", "address", F.struct(F.lit(True).alias("found"), "request_id", "position", *rest).alias("r"))
    best = old.unionByName(new).groupBy("pwsId", "address").agg(
        F.max("r").alias("r"), F.bool_or(~F.col("r.found")).alias("known"))
    status = F.when(~F.col("r.found"), "kept").when(F.col("known"), "confirmed").otherwise("new")
    return best.select(*[F.col(c if c in ("pwsId", "address") else f"r.{c}").alias(c) for c in CATALOG_COLUMNS],
                       status.alias("status"))


def entries_at(obs: DataFrame, entries: DataFrame) -> DataFrame:
    """Each observation with its station's catalog entry of that time.

    ``entries`` are exact matches of repeated searches with the time
    ``found_at``; one holds until the station is found again.  Of entries
    found at the same time the last (request, position) counts.  Without an
    entry yet its columns are NULL.
    """
    joined = versions_at(obs.select("station_id", "epoch"), entries.withColumnRenamed("pwsId", "station_id"),
                         "station_id", "epoch", "found_at", ["request_id", "position"])
    return joined.select("station_id", "epoch", *[f"version.{c}" for c in ("found_at", "address", "latitude", "longitude")])
