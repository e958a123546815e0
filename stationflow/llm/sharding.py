"""Jump consistent hashing: stable shards without a table of ring positions.

The shard of a key follows from the key and the number of shards alone.
Going from n to n + 1 shards moves a key only into the new shard, and about
one key in n + 1 moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Jumps tried for every key.  A key needs about ln(shards) of them.
_USUAL_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of a key; NULL is a key like any other.

    From bucket b the next jump goes to floor((b + 1) / u), where u, above 0
    and at most 1, comes from a chain of XXH64 values that starts at the
    key.  The last bucket below ``shards`` is the shard.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(state: Column, _: Column) -> Column:
        u = (F.shiftrightunsigned(state["h"], 33) + F.lit(1)) / F.lit(float(1 << 31))
        moved = F.struct(state["next"].alias("at"),
                         F.floor((state["next"] + F.lit(1)) / u).cast("long").alias("next"),
                         F.xxhash64(state["h"]).alias("h"))
        return F.when(state["next"] < F.lit(shards), moved).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"),
                     F.xxhash64(key).alias("h"))
    usual = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, _USUAL_JUMPS))), start, jump)
    if shards > _USUAL_JUMPS:
        # Every jump goes up, so as many jumps as shards always suffice.
        left = F.transform(F.array(usual), lambda s: F.aggregate(
            F.sequence(F.lit(1), F.when(s["next"] < F.lit(shards), F.lit(shards)).otherwise(F.lit(1))),
            s, jump))
        usual = left[0]
    return usual["at"].cast("int")


def shard_rows(rows: DataFrame, key: str, shards: int, order: list[str] | None = None,
               slices: int | None = None) -> DataFrame:
    """Each row with its ``shard``, its ``slot`` in it and its ``grown_shard``.

    Returns the rows as struct ``row`` so that no column can clash.  Slots
    run from 0 without gaps.  A shard is numbered in ``slices`` parts whose
    sizes are counted first, from the key alone, so no task ever holds a
    whole shard; by default a part has about a million rows at most.
    ``order`` (by default the key) fixes the order in a slice;
    rows equal in it are numbered in any order.  An empty table gives an
    empty result.
    """
    k = F.col(key)
    slices = slices or max(64, rows.count() // (shards * 1_000_000) + 1)
    where = [jump_shard(k, shards).alias("shard"),
             F.pmod(F.xxhash64(F.lit(1), k), F.lit(slices)).cast("int").alias("slice")]
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.select(*where).groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("n"))
    first = sizes.select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    placed = rows.select(F.struct(*[rows[c] for c in rows.columns]).alias("row"), *where,
                         jump_shard(k, shards + 1).alias("grown_shard"))
    # At most shards * slices rows.
    placed = placed.join(F.broadcast(first), ["shard", "slice"])
    within = Window.partitionBy("shard", "slice").orderBy(*[F.col("row")[c] for c in (order or [key])])
    return placed.select("row", "shard", (F.col("first") + F.row_number().over(within) - 1).alias("slot"),
                         "grown_shard")
