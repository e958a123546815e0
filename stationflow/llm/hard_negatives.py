"""Hard negatives for contrastive training: near vectors that carry another label.

Rows lie in blocks.  Within a block an inverted multi-index sorts them into
cells by two codebooks, one for each half of the vectors.  A search visits
cells in order of the most that a row in them can score and stops once no
unseen cell can change its result, so results are exact whatever the
codebooks are.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.common import settle, uniform

_LEAST, _MOST = -(1 << 63), (1 << 63) - 1


def codebook(points: np.ndarray, codes: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``points`` by k-means, at most ``codes``; they start from evenly spaced rows."""
    centres = points[np.linspace(0, len(points) - 1, min(codes, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = nearest_code(points, centres)
        centres = np.stack([points[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c]
                            for c in range(len(centres))])
    return centres


def nearest_code(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Whole-number vectors as rows, zeros behind short ones; Python's integers where products pass 53 bits."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    exact = width * float(np.abs(out.astype(np.float64)).max(initial=0)) ** 2 < 2 ** 52
    return out.astype(np.float64 if exact else object)


class CellIndex:
    """The rows of one block by cell; ``books`` are the codebooks of the two halves."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        self.books, self.cut = books, books[0].shape[1]
        halves = vectors[:, :self.cut].astype(np.float64), vectors[:, self.cut:].astype(np.float64)
        codes = [nearest_code(h, b) for h, b in zip(halves, books)]
        # How far a row of each code lies from its centre at most; no row, no score.
        self.radii = []
        for half, book, code in zip(halves, books, codes):
            radius = np.full(len(book), -np.inf)
            np.maximum.at(radius, code, np.linalg.norm(half - book[code], axis=1))
            self.radii.append(radius)
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Cells with rows, and the most a row in them can score against ``query``, highest first.

        A half scores at most its centre's product plus the query's length
        times the radius.  The heap holds the next cell of each row begun.
        """
        tops, orders = [], []
        for part, book, radius in zip((query[:self.cut], query[self.cut:]), self.books, self.radii):
            part = part.astype(np.float64)
            top = np.where(np.isinf(radius), -np.inf, book @ part + np.linalg.norm(part) * np.maximum(radius, 0))
            order = np.argsort(-top, kind="stable")
            order = order[~np.isinf(top[order])]
            orders.append(order.tolist())
            tops.append(top[order].tolist())
        (first, second), (rows, columns) = tops, orders
        heap = [(-first[0] - second[0], 0, 0)] if first else []
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            cell = rows[i] * len(self.books[1]) + columns[j]
            if self.starts[cell] < self.starts[cell + 1]:
                # A little more, for what rounding may have taken off.
                yield -bound + 1e-9 * abs(bound) + 1e-3, slice(self.starts[cell], self.starts[cell + 1])

    def search(self, query: np.ndarray, wanted: Callable[[slice], np.ndarray],
               windows: list[tuple[float, float]], k: int) -> list[list[tuple[int, int]]]:
        """For each window (least, greatest score) its ``k`` best ``wanted`` rows as (score, id), ties by id."""
        scores, ids = np.zeros(0, query.dtype), np.zeros(0, np.int64)
        found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(windows)
        floor, ceiling = min(w[0] for w in windows), max(w[1] for w in windows)
        for bound, cell in self.cells(query):
            if bound < floor:
                break
            here = np.clip(self.vectors[cell] @ query, _LEAST, _MOST)
            fits = ((here >= floor) & (here <= ceiling) & wanted(cell)).astype(bool)
            if not fits.any():
                continue
            scores, ids = np.concatenate([scores, here[fits]]), np.concatenate([ids, self.ids[cell][fits]])
            order = np.lexsort((ids, -scores))
            scores, ids = scores[order], ids[order]
            found = [np.flatnonzero((scores >= low) & (scores <= high))[:k] for low, high in windows]
            # A window that has k rows only takes in rows as good as its last.
            floor = min(scores[f[-1]] if len(f) == k else low for f, (low, _) in zip(found, windows))
            kept = np.unique(np.concatenate(found))
            scores, ids = scores[kept], ids[kept]
            found = [np.searchsorted(kept, f) for f in found]
        return [[(min(int(scores[i]), _MOST), int(ids[i])) for i in f] for f in found]


@dataclass(frozen=True)
class Blocks:
    """Rows ``id, label, vector`` in blocks, and the codebooks for their cells."""

    rows: DataFrame
    blocks: int
    width: int
    books: tuple[np.ndarray, np.ndarray]

    def search(self, probes: DataFrame, parts: int, one: Callable, schema: str) -> DataFrame:
        """``one(index, probe, query)`` for each probe in each block; it gives rows of ``schema``.

        A task holds one block and one of ``parts`` parts of the probes.
        """
        width, books, names = self.width, self.books, [c.split()[0] for c in schema.split(", ")]

        def run(rows: pd.DataFrame, probes: pd.DataFrame) -> pd.DataFrame:
            out = []
            if len(rows) and len(probes):
                vectors = _matrix(pd.concat([rows["vector"], probes["vector"]]), width)
                index = CellIndex(rows["id"].to_numpy(), rows["label"].to_numpy(), vectors[:len(rows)], books)
                for probe, query in zip(probes.itertuples(), vectors[len(rows):]):
                    out.extend(one(index, probe, query))
            return pd.DataFrame(out, columns=names)

        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        placed = probes.withColumn("part", F.pmod(F.xxhash64(F.lit(2), "id"), F.lit(parts)).cast("int"))
        left = self.rows.withColumn("part", every(parts)).groupBy("block", "part")
        right = placed.withColumn("block", every(self.blocks)).groupBy("block", "part")
        return left.cogroup(right).applyInPandas(run, schema)


def build_blocks(points: DataFrame, codes: int, block_rows: int, sample: int, seed: int) -> Blocks | None:
    """``points`` in blocks of about ``block_rows``; None if there are none.

    The codebooks have ``codes`` centres each and come from about ``sample`` rows.
    """
    size = points.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width")).first()
    if not size["n"]:
        return None
    # Small tables still give every core a block.
    cores = points.sparkSession.sparkContext.defaultParallelism
    blocks = max(-(-size["n"] // block_rows), min(cores, -(-size["n"] // 2048)))
    width = max(size["width"], 2)
    seen = points.where(uniform(seed, F.col("id")) <= sample / size["n"]).select("id", "vector").toPandas()
    if seen.empty:
        seen = points.select("id", "vector").limit(1).toPandas()
    known = _matrix(seen.sort_values("id")["vector"], width).astype(np.float64)
    books = codebook(known[:, :width // 2], codes), codebook(known[:, width // 2:], codes)
    return Blocks(points.withColumn("block", F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(blocks)).cast("int")), blocks, width, books)


def _best(rows: DataFrame, key: list[str], score: str, other: str, k: int) -> DataFrame:
    """The ``k`` rows of each ``key`` with the highest ``score``, ties by ``other``, and their ``rank`` from 1."""
    line = Window.partitionBy(*key).orderBy(F.col(score).desc(), other)
    return rows.withColumn("rank", F.row_number().over(line)).where(F.col("rank") <= k)


_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def mine(rows: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
         positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256, codes: int = 8,
         block_rows: int = 32_768, sample: int = 20_000, seed: int = 12) -> DataFrame:
    """Hard negatives for each anchor and each of its nearest rows of the same label.

    Components are multiplied by ``scale`` and rounded down, so a score is a
    whole number: the inner product with the anchor.  An anchor's positives
    are its ``positives`` best other rows of its own label; for each, the
    result has the ``negatives`` best rows of other labels that score at
    most as much as the positive and at least ``percent`` per cent of it.
    Ties go to the smaller id.

    ``anchors`` is a condition on ``rows``.  Rows without id, label or
    vector, or with a component that is NULL or not finite, take no part.
    Rows that share an id count as one, that with the least label and
    vector.  Zeros are thought behind vectors shorter than others.  A score
    beyond 64 bits counts as the nearest number that fits.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~bad)
    least = usable.groupBy(F.col(key).alias("id")).agg(
        F.min(F.struct(F.col(label).cast("long").alias("label"), whole.alias("vector"), anchors.alias("anchor"))).alias("r"))
    points = settle(least.select("id", "r.*"), "vectors")
    index = build_blocks(points.drop("anchor"), codes, block_rows, sample, seed)
    queries = points.where("anchor").drop("anchor")
    n = queries.count()
    if index is None or not n:
        return rows.sparkSession.createDataFrame([], _RESULT)
    parts = -(-n // block_rows)

    def same_label(index: CellIndex, probe, query: np.ndarray) -> list[tuple]:
        wanted = lambda cell: (index.labels[cell] == probe.label) & (index.ids[cell] != probe.id)
        best, = index.search(query, wanted, [(-np.inf, np.inf)], positives)
        return [(probe.id, other, score) for score, other in best]

    near = _best(index.search(queries, parts, same_label, "id long, positive_id long, positive_score long"),
                 ["id"], "positive_score", "positive_id", positives)
    pairs = near.groupBy("id").agg(F.collect_list("positive_id").alias("positive"),
                                   F.collect_list("positive_score").alias("score"))

    def other_label(index: CellIndex, probe, query: np.ndarray) -> list[tuple]:
        wanted = lambda cell: index.labels[cell] != probe.label
        # Python's integers, so that no product overflows.
        windows = [(-(-percent * int(s) // 100), int(s)) for s in probe.score]
        best = index.search(query, wanted, windows, negatives)
        return [(probe.id, p, s, other, score) for p, s, found in zip(probe.positive, probe.score, best)
                for score, other in found]

    found = index.search(settle(queries.join(pairs, "id"), "anchors"), parts, other_label,
                         "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
