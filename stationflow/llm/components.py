"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.common import settle


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the least id reachable) of every end of ``links`` (``a``, ``b``).

    Large-star and small-star steps alternate: the first links each node's
    larger neighbours to the least node near it, the second does so with the
    smaller ones.  Links never become more than they were, and they end as
    stars around each least node.  Every round is written to the shared
    folder.
    """
    now = settle(_down(links), "links")
    state = _state(now)
    while state[0]:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = settle(_down(_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))),
                       "links")
        small = _to_least(large)
        now = settle(_down(small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            small.select("a", F.col("least").alias("b")))), "links")
        before, state = state, _state(now)
        if state == before:
            break
    stars = now.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionByName(now.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()


def _down(links: DataFrame) -> DataFrame:
    """Each link once, from its larger end to its smaller one."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()


def _to_least(links: DataFrame) -> DataFrame:
    """Links with the least of each ``a`` and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("of"), F.least("a", "m").alias("least"))
    return links.join(least, F.col("a") == F.col("of")).select("a", "b", "least")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
