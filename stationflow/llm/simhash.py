"""SimHash near-duplicates: BK-trees over shards of fingerprints.

Two fingerprints that differ in at most r bits agree on at least all but r
of any equal blocks they are cut into.  Fingerprints are therefore dealt to
shards by the blocks they agree on, and each shard has a BK-tree of its own,
so trees stay small and no tree is ever needed outside its shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from stationflow.llm.common import settle
from stationflow.llm.components import components

#: Shingles whose bits are counted in one go.
_AT_ONCE = 1 << 19
#: Shards with more fingerprints than this are dealt out once more.
_TREE_ROWS = 2048
_LANES = np.uint64(0x0101010101010101)


def _hashes(text: bytes | None, width: int, seed: int) -> list[int]:
    # Lower-casing and splitting bytes touch ASCII only, which is what a word is defined by.
    words = (text or b"").lower().split()
    if not words:
        return []
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= width:
        return [digest(line, seed)]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[: 1 - width or None].tolist()
    return [digest(line[a:b], seed) for a, b in zip(starts, ends[width - 1:].tolist())]


def _majority(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A fingerprint for each run of hashes; ``sizes`` are the runs' lengths, none 0.

    Eight counters of one byte share a word, so 255 hashes at most are added
    before the counters are widened.
    """
    chunks = -(-sizes // 255)
    first = np.cumsum(chunks) - chunks
    own = np.arange(chunks.sum()) - np.repeat(first, chunks)
    at = np.repeat(np.cumsum(sizes) - sizes, chunks) + 255 * own
    counts = np.empty((len(sizes), 8, 8), np.int64)  # byte, then bit in it
    for bit in range(8):
        part = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, at)
        counts[:, :, bit] = np.add.reduceat(part.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
    bits = counts * 2 > sizes[:, None, None]
    return np.packbits(bits.reshape(-1, 64), axis=1, bitorder="little").view(np.int64).ravel()


def fingerprint(text: Column, width: int = 3, seed: int = 42) -> Column:
    """The 64-bit SimHash of a text's ``width``-word shingles, repeats included.

    A bit is set if it is set in over half of the shingles' XXH64 values.  A
    shorter text is one shingle; a text without words, or NULL, has 0.
    """
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = np.zeros(len(texts), np.int64)
            rows, held, total = [], [], 0
            for i, text in enumerate(texts):
                if found := _hashes(text, width, seed):
                    rows.append(i)
                    held.append(np.fromiter(found, np.uint64, len(found)))
                    total += len(found)
                if rows and (total >= _AT_ONCE or i == len(texts) - 1):
                    out[rows] = _majority(np.concatenate(held), np.array([len(h) for h in held]))
                    rows, held, total = [], [], 0
            yield pd.Series(out)

    prints.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(prints, LongType())(text.cast("binary"))


def _shards(value: Column, bits: int, radius: int) -> list[Column]:
    """Structs of ``shard``, what two values within ``radius`` bits may agree on, and the ``free`` bits.

    The ``bits`` are cut into ``radius`` + 2 blocks.  Two values within the
    radius agree on at least two of them, so they meet in at least one shard.
    """
    n = radius + 2
    edges = [bits * i // n for i in range(n + 1)]
    width = [hi - lo for lo, hi in zip(edges, edges[1:])]
    blocks = [F.shiftrightunsigned(value, lo).bitwiseAND(F.lit((1 << w) - 1)) for lo, w in zip(edges, width)]

    def packed(start: Column, which: list[int]) -> Column:
        for i in which:
            start = F.shiftleft(start, width[i]).bitwiseOR(blocks[i])
        return start

    return [F.struct(packed(F.lit(k).cast("long"), list(pair)).alias("shard"),
                     packed(F.lit(0).cast("long"), [i for i in range(n) if i not in pair]).alias("free"))
            for k, pair in enumerate(combinations(range(n), 2))]


class BKTree:
    """Fingerprints in a tree whose children are keyed by their distance to the parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def near(self, value: int, radius: int) -> list[int]:
        """Positions of the values within ``radius``; only edges that can lead there are followed."""
        found, open_ = [], [0] if self.values else []
        while open_:
            at = open_.pop()
            d = (self.values[at] ^ value).bit_count()
            if d <= radius:
                found.append(at)
            open_.extend(child for edge, child in self.children[at].items() if abs(edge - d) <= radius)
        return found

    def add(self, value: int) -> None:
        new, at = len(self.values), 0
        self.values.append(value)
        self.children.append({})
        while new:
            d = (self.values[at] ^ value).bit_count()
            if (to := self.children[at].setdefault(d, new)) == new:
                break
            at = to


def tree_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join the values of each group within ``radius`` to the group's first."""
    tree, root = BKTree(), []

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, value in enumerate(values):
        root.append(i)
        for j in tree.near(value & (1 << 64) - 1, radius):
            a, b = sorted((top(i), top(j)))
            root[b] = a
        tree.add(value & (1 << 64) - 1)
    return [(v, values[top(i)]) for i, v in enumerate(values) if top(i) != i]


def near_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``fp`` within ``radius`` bits.

    A shard of over 2,048 fingerprints is dealt out again by its free bits,
    which leaves 16 free bits at radius 2, so at most 65,536 fingerprints
    ever share a tree.
    """
    members = prints.select("fp", F.inline(F.array(*_shards(F.col("fp"), 64, radius))))
    sizes = members.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    free_bits = 64 - sum(64 * (i + 1) // (radius + 2) - 64 * i // (radius + 2) for i in range(2))
    finer = F.transform(F.array(*_shards(F.col("free"), free_bits, radius)), lambda s: s["shard"])
    sub = F.when(F.col("n") > _TREE_ROWS, finer).otherwise(F.array(F.lit(-1).cast("long")))
    dealt = members.join(sizes, "shard").select("fp", "shard", F.explode(sub).alias("sub"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = None
        for batch in batches:
            left = batch if left is None else pd.concat([left, batch], ignore_index=True)
            last = left.iloc[-1:]
            open_ = ((left["shard"] == last["shard"].iloc[0]) & (left["sub"] == last["sub"].iloc[0])).to_numpy()
            yield whole(left[~open_])
            left = left[open_]
        if left is not None:
            yield whole(left)

    def whole(rows: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int]] = []
        if len(rows):
            keys = rows[["shard", "sub"]].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for values in np.split(rows["fp"].to_numpy(), cuts):
                if len(values) > 1:
                    out += tree_links(values.tolist(), radius)
        return pd.DataFrame(out, columns=["a", "b"], dtype=np.int64)

    return dealt.repartition("shard", "sub").sortWithinPartitions("shard", "sub", "fp").mapInPandas(
        link, "a long, b long").distinct()


def _least_of_groups(printed: DataFrame, value: Column, radius: int) -> DataFrame:
    """Each fingerprint ``fp`` with the least ``value`` of its group as ``component_id``."""
    nodes = printed.groupBy("fp").agg(F.min(value).alias("least"))
    linked = components(near_links(nodes.select("fp"), radius))
    joined = nodes.join(linked, F.col("fp") == F.col("id"), "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("root"))
    least = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    return joined.select("fp", "root").join(least, "root").select("fp", "component_id")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3,
                    radius: int = 2) -> DataFrame:
    """Each document's ``fingerprint`` (hex) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest key that links lead to.  Equal
    fingerprints are one node, so a group of copies costs one row however
    large it is.  Texts without words all have fingerprint 0.  A NULL key
    never names a component that has another key.
    """
    printed = settle(docs.select(F.col(key), fingerprint(F.col(text), width).alias("fp")), "fingerprints")
    named = _least_of_groups(printed, F.col(key), radius)
    return printed.join(named, "fp").select(
        key, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3,
                         radius: int = 2) -> DataFrame:
    """``docs`` with one document left of each group of near-duplicates: the one with the smallest key.

    Rows are told apart by their place, not by their key, so different texts
    that share a key each stay in their own group.  A row without a key is
    left only where no row of its group has one.
    """
    rows = settle(docs.withColumns({"__print": fingerprint(F.col(text), width),
                                    "__row": F.monotonically_increasing_id()}), "fingerprints")
    printed = rows.select(F.col("__print").alias("fp"), F.col(key).alias("key"), F.col("__row").alias("at"))
    first = _least_of_groups(printed, F.struct(F.col("key").isNull().alias("unnamed"), "key", "at"), radius)
    gone = printed.join(first, "fp").where(F.col("at") != F.col("component_id.at")).select("at")
    return rows.join(gone, rows["__row"] == gone["at"], "left_anti").drop("__print", "__row")
