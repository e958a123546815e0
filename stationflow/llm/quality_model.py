"""Learned text quality: boosted trees, grown on histograms of document statistics.

The trees live in plain arrays, so a batch of documents walks down all of
them at once, level by level, with numpy.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.common import uniform

STATISTICS = ("words", "word_length", "longest_word", "distinct_words", "distinct_pairs", "repeated_at_once",
              "distinct_lines", "line_words", "letters", "capitals", "digits", "stops", "marks", "signs", "controls")

_UPPER, _LOWER, _DIGITS = range(65, 91), range(97, 123), range(48, 58)
_STOPS, _MARKS, _BLANK = b".,;:'\"()-", b"!?", b" \t\n\v\f\r"
#: For each byte the statistic that counts it; bytes of non-ASCII characters count as letters.
_KIND = np.array(["letters" if b > 127 or b in _LOWER else "capitals" if b in _UPPER else "digits" if b in _DIGITS
                  else "stops" if b in _STOPS else "marks" if b in _MARKS else "blank" if b in _BLANK
                  else "controls" if b < 32 or b == 127 else "signs" for b in range(256)])
_KINDS = np.stack([_KIND == k for k in ("letters", "capitals", "digits", "stops", "marks", "signs", "controls")]).astype(float)


def document_statistics(text: bytes) -> np.ndarray:
    """``STATISTICS`` of a whole UTF-8 text; an empty one has zeros.

    Counts of words and their lengths are logarithms, the others shares of
    the words, lines or visible bytes.
    """
    words = text.split()
    if not words:
        return np.zeros(len(STATISTICS))
    n, visible = len(words), sum(map(len, words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    kinds = _KINDS @ np.bincount(np.frombuffer(text, np.uint8), minlength=256) / visible
    return np.array([
        np.log1p(n), np.log1p(visible / n), np.log1p(max(map(len, words))), len(set(words)) / n,
        len(set(zip(words, words[1:]))) / max(n - 1, 1), sum(map(operator.eq, words, words[1:])) / n,
        len(set(lines)) / len(lines), np.log1p(n / len(lines)), *kinds])


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of one depth as arrays: row t holds tree t, its nodes from the root down, then its leaves.

    At node i a row goes to node 2i+1, or to 2i+2 if its ``feature`` exceeds ``threshold``.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def margins(self, x: np.ndarray) -> np.ndarray:
        """The log odds of label 1 for each row of ``x``."""
        trees, inner = np.arange(len(self.feature)), self.feature.shape[1]
        rows, at = np.arange(len(x))[:, None], np.zeros((len(x), len(trees)), np.int64)
        for _ in range(inner.bit_length()):
            at = 2 * at + 1 + (x[rows, self.feature[trees, at]] > self.threshold[trees, at])
        return self.start + self.leaf[trees, at - inner].sum(axis=1)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x), -30, 30)))


def grow(x: np.ndarray, y: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.15, bins: int = 64,
         least: float = 2.0, shrink: float = 1.0) -> BoostedTrees:
    """Trees that tell rows of ``x`` with ``y`` 1 from those with 0, by the logistic loss.

    Values are cut into at most ``bins`` bins of like size.  A node splits
    where the histograms of gradients promise the greatest gain, with at
    least ``least`` of curvature on each side; ties go to the first feature
    and bin.  A node without such a place sends all its rows left.
    """
    width, inner = x.shape[1], 2 ** depth - 1
    edges = [np.unique(np.quantile(c, np.arange(1, bins) / bins, method="lower")) for c in x.T]
    codes = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)], axis=1)  # over edge k: code > k
    cell = codes + np.arange(width) * bins
    cuts = np.full((width, bins), np.inf)
    for f, e in enumerate(edges):
        cuts[f, :len(e)] = e
    mean = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    start = float(np.log(mean / (1 - mean)))
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf, margin = np.zeros((trees, inner + 1)), np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve, at = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            place = ((at - first)[:, None] * (width * bins) + cell).ravel()
            summed = [np.bincount(place, np.repeat(v, width), nodes * width * bins).reshape(nodes, width, bins)
                      for v in (slope, curve)]
            left_s, left_c = (np.cumsum(v, axis=2) for v in summed)
            all_s, all_c = left_s[:, :, -1:], left_c[:, :, -1:]
            gain = (left_s ** 2 / (left_c + shrink) + (all_s - left_s) ** 2 / (all_c - left_c + shrink)
                    - all_s ** 2 / (all_c + shrink))
            gain[(left_c < least) | (all_c - left_c < least)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            useful = gain.reshape(nodes, -1)[np.arange(nodes), best] > 1e-9
            here = slice(first, first + nodes)
            feature[t, here] = np.where(useful, best // bins, 0)
            threshold[t, here] = np.where(useful, cuts[best // bins, best % bins], np.inf)
            at = 2 * at + 1 + (x[np.arange(len(x)), feature[t, at]] > threshold[t, at])
        at -= inner
        leaf[t] = rate * np.bincount(at, slope, inner + 1) / (np.bincount(at, curve, inner + 1) + shrink)
        margin += leaf[t, at]
    return BoostedTrees(feature, threshold, leaf, start)


def _judged(text: Column, judge: Callable[[np.ndarray], np.ndarray], kind: str) -> Column:
    """What ``judge`` makes of the statistics of each text, batch by batch; NULL counts as empty."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(judge(np.array([document_statistics(t or b"") for t in texts]).reshape(-1, len(STATISTICS)))))

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, kind)(F.encode(text, "UTF-8"))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          rows: int = 20_000, seed: int = 13) -> Callable[[Column], Column]:
    """A function from a text column to a quality score, from 0 to 1.

    Learns from at most about ``rows`` of the ``labels`` that are 0 or 1,
    chosen by a hash of ``key``; only the statistics of their texts reach
    the driver.  A document labelled twice counts twice.  With labels of one
    kind only every score is that label, without any it is 0.  A text that
    is NULL, empty or blank is scored by its statistics, which are zeros.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("known"), F.col(label).cast("int").alias("y"))
    share = min(1.0, rows / max(known.count(), 1))
    # At most about ``rows`` rows of two numbers.
    chosen = F.broadcast(known.where(uniform(seed, F.col("known")) < share))
    seen = docs.join(chosen, docs[key] == F.col("known")).select(
        "known", "y", _judged(docs[text], lambda x: x, "array<double>").alias("x")).toPandas().sort_values(["known", "y"])
    y = seen["y"].to_numpy(np.float64)
    if len(set(y)) < 2:
        alone = float(y[0]) if len(y) else 0.0
        return lambda text: F.lit(alone)
    model = grow(np.stack(seen["x"].to_numpy()), y)
    return lambda text: _judged(text, model.probabilities, "double")
