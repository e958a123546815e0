"""Mixing sources to target weights by Sainte-Laguë apportionment of word blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.common import WORD, uniform

#: Above this many sources their table is joined by a shuffle instead of a broadcast.
_BROADCAST_SOURCES = 50_000


def n_words(text: Column) -> Column:
    """Words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: np.ndarray, weights: np.ndarray, share: float, most: float) -> np.ndarray:
    """Words wanted of each source: ``share`` of all words dealt by weight.

    No source gives more than ``most`` times its size; what it cannot give
    is dealt again by weight among the others until none is above.
    """
    caps = sizes * most
    out = np.zeros(len(sizes))
    full = caps <= 0
    left = min(share * sizes.sum(), caps.sum())
    while not full.all():
        rest = left - caps[full].sum()
        dealt = np.where(full, caps, rest * weights / weights[~full].sum())
        above = ~full & (dealt > caps)
        out = np.where(full, caps, dealt)
        if not above.any():
            break
        full |= above
        out = np.where(full, caps, out)
    return out


def apportion(votes: np.ndarray, seats: int, most: np.ndarray | None = None) -> np.ndarray:
    """Sainte-Laguë: ``seats`` go to the highest quotients votes / (2 k + 1).

    The quotients above some value d win, and a party has
    floor(votes / d / 2 + 1/2) of those; d is found by bisection, so the
    work does not grow with the number of seats.  Equal quotients at the
    edge go to the parties that come first.  ``most`` bounds each party.
    """
    votes = np.asarray(votes, dtype=np.float64)
    most = np.full(len(votes), seats, dtype=np.int64) if most is None else np.asarray(most, dtype=np.int64)
    seats = int(min(seats, most[votes > 0].sum()))
    if seats <= 0 or not len(votes):
        return np.zeros(len(votes), dtype=np.int64)

    def won(d: float) -> np.ndarray:
        return np.minimum(np.minimum(np.floor(votes / d / 2 + 0.5), 2.0**62).astype(np.int64), most)

    low, high = votes[votes > 0].min() / (4.0 * seats + 4), votes.max() * 2
    while won(low).sum() < seats:
        low /= 2
    for _ in range(200):
        mid = (low + high) / 2
        if mid in (low, high):
            break
        low, high = (mid, high) if won(mid).sum() >= seats else (low, mid)
    got, upper = won(high), won(low)
    for i in np.flatnonzero(upper > got):
        got[i] += min(upper[i] - got[i], seats - got.sum())
    return got


def mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
        weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        block_words: int = 32, slice_docs: int = 2000, seed: int = 7) -> DataFrame:
    """How many words of each document the mix takes.

    Sources in code point order, NULL last, have the ``weights`` in turn.
    Blocks of ``block_words`` words are apportioned to the sources, then in
    each source to slices of about ``slice_docs`` documents.  In a slice the
    documents lie on a line in seeded order; the slice gives its quota of
    blocks from the front, and begins again when the line ends.  So all but
    one document of a slice are taken whole, once more, or not at all.

    Returns struct ``row`` (the document), ``size``, ``source_size``,
    ``target`` and ``taken``.  A document without words has size 0 and gives
    none.  Reruns agree; only rows equal in ``key`` and size may swap.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       docs[source].cast("string").alias("source"), n_words(docs[text]).alias("size"),
                       docs[key].alias("key"))
    # One row a source reaches the driver.
    known = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs")).collect()
    known.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = np.array([r["size"] for r in known], dtype=np.float64)
    weight = np.array([weights[i % len(weights)] for i in range(len(known))], dtype=np.float64)
    want = targets(sizes, weight, share, most)
    quota = apportion(want, round(want.sum() / block_words), np.ceil(most * sizes / block_words))
    # A slice count that stays below 4,096 keeps a source's slices in one small group.
    table = spark.createDataFrame(
        [(r["source"], int(r["size"]), float(w), int(q), min(4096, -(-r["docs"] // slice_docs)))
         for r, w, q in zip(known, want, quota)],
        "source string, source_size long, target double, quota long, slices long")
    table = F.broadcast(table) if len(known) <= _BROADCAST_SOURCES else table

    def sliced(df: DataFrame) -> DataFrame:
        joined = df.join(table, df["source"].eqNullSafe(table["source"])).drop(table["source"])
        return joined.withColumn("slice", F.floor(uniform(seed, F.col("key")) * F.col("slices")))

    def deal(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("slice")
        words = group["words"].to_numpy()
        blocks = apportion(words, int(group["quota"].iloc[0]), np.ceil(most * words / block_words))
        return pd.DataFrame({"source": group["source"], "slice": group["slice"], "line": words,
                             "give": np.minimum(blocks * block_words, np.floor(most * words)).astype(np.int64)})

    parts = sliced(rows.select("source", "size", "key")).groupBy("source", "slice", "quota").agg(
        F.sum("size").alias("words"))
    given = parts.groupBy("source").applyInPandas(deal, "source string, slice long, line long, give long")
    given = given.select(F.col("source").alias("of"), F.col("slice").alias("part"), "line", "give")
    laid = sliced(rows).join(given, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")))
    line = Window.partitionBy("source", "slice").orderBy(F.xxhash64(F.lit(seed + 1), "key"), "key", "size")
    end = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0))
    laps = F.when(F.col("line") > 0, F.floor(F.col("give") / F.col("line"))).otherwise(F.lit(0))
    rest = F.col("give") - F.col("laps") * F.col("line")
    begun = F.greatest(F.lit(0), F.least(F.col("end"), rest) - F.col("end") + F.col("size"))
    return laid.select("row", "size", "source_size", "target", "line", "give", laps.alias("laps"),
                       end.alias("end")).select(
        "row", "size", "source_size", "target",
        (F.col("laps") * F.col("size") + begun).cast("long").alias("taken"))
