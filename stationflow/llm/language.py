"""Language identification by a convolutional network over bytes, trained with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.common import label_sample

#: The label of a text without letters.
UNKNOWN = "und"
_SCHEMA = "lang_pred string, score double"
#: Windows that go through the network at once.
_BATCH = 64


class ByteConvNet:
    """Filters of several widths over bytes, the maximum of each over a window, then softmax.

    As the input is bytes, a filter is a table: what the byte at each of its
    places adds.
    """

    def __init__(self, labels: list[str], widths: tuple[int, ...] = (2, 3, 4), filters: int = 8,
                 window: int = 256, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.labels, self.widths, self.filters, self.window = labels, widths, filters, window
        self.taps = [rng.normal(0, 0.3, (w, 256, filters)).astype(np.float32) for w in widths]
        self.bias = np.zeros(filters * len(widths), np.float32)
        self.dense = rng.normal(0, 0.3, (filters * len(widths), len(labels))).astype(np.float32)
        self.offset = np.zeros(len(labels), np.float32)

    def windows(self, text: bytes) -> np.ndarray:
        """The whole text in rows of ``window`` bytes, and of the next few bytes that filters see."""
        data = np.frombuffer(text.lower(), np.uint8)
        rows, over = -(-len(data) // self.window), max(self.widths) + 1
        padded = np.zeros(rows * self.window + over, np.uint8)
        padded[: len(data)] = data
        return np.lib.stride_tricks.sliding_window_view(padded, self.window + over)[:: self.window]

    def _responses(self, bytes_: np.ndarray) -> np.ndarray:
        """What each filter adds up to at each place, as place x window x filter."""
        out = []
        for taps in self.taps:
            part = taps[0].take(bytes_[: self.window].ravel(), axis=0)
            for k in range(1, len(taps)):
                part += taps[k].take(bytes_[k: k + self.window].ravel(), axis=0)
            out.append(part.reshape(self.window, -1, self.filters))
        return np.concatenate(out, axis=2)

    def pair_tables(self) -> list[list[np.ndarray]]:
        """For each width, what pairs of bytes add: half the look-ups of the filters themselves."""
        whole = [taps if len(taps) % 2 == 0 else np.concatenate([taps, np.zeros_like(taps[:1])]) for taps in self.taps]
        return [[(taps[k][:, None] + taps[k + 1][None]).reshape(1 << 16, -1) for k in range(0, len(taps), 2)]
                for taps in whole]

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled, 0) @ self.dense + self.offset
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def probabilities(self, x: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """The labels' probabilities for each window; ``tables`` are ``pair_tables()``."""
        out = []
        for i in range(0, len(x), _BATCH):
            bytes_ = np.ascontiguousarray(x[i: i + _BATCH].T).astype(np.intp)
            pairs = (bytes_[:-1] << 8) + bytes_[1:]
            pooled = []
            for table in tables:
                part = table[0].take(pairs[: self.window].ravel(), axis=0)
                for k in range(1, len(table)):
                    part += table[k].take(pairs[2 * k: 2 * k + self.window].ravel(), axis=0)
                pooled.append(part.reshape(self.window, -1).max(axis=0).reshape(-1, self.filters))
            out.append(self._softmax(np.concatenate(pooled, axis=1) + self.bias))
        return np.concatenate(out)

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.01,
            seed: int = 0) -> "ByteConvNet":
        """Cross-entropy by Adam; only the place of each maximum passes a gradient on."""
        rng = np.random.default_rng(seed)
        weights = [*self.taps, self.bias, self.dense, self.offset]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), batch):
                xs, ys = x[order[at: at + batch]], y[order[at: at + batch]]
                found = self._responses(np.ascontiguousarray(xs.T))
                top = found.argmax(axis=0)
                pooled = np.take_along_axis(found, top[None], axis=0)[0] + self.bias
                error = self._softmax(pooled)
                error[np.arange(len(ys)), ys] -= 1
                error /= len(ys)
                back = (error @ self.dense.T) * (pooled > 0)
                grads = [np.zeros_like(t) for t in self.taps]
                for i, grad in enumerate(grads):
                    own = slice(i * self.filters, (i + 1) * self.filters)
                    for k in range(len(grad)):
                        seen = np.take_along_axis(xs, top[:, own] + k, axis=1)
                        np.add.at(grad[k], (seen, np.arange(self.filters)), back[:, own])
                grads += [back.sum(axis=0), np.maximum(pooled, 0).T @ error, error.sum(axis=0)]
                step += 1
                for w, g, m, v in zip(weights, grads, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self


class Familiarity:
    """How much of a text is made of the usual letter sequences of a known language.

    The network always picks one of its labels; this tells whether the text
    is like any of them.  A language's usual sequences are the most frequent
    runs of three bytes that make up 98 % of its text.
    """

    def __init__(self, pieces: list) -> None:
        held, learned = pieces[::5], [r for i, r in enumerate(pieces) if i % 5]
        self.usual = self._usual(learned)
        shares = [self.share(bytes(r.piece), self.tables()) for r in held] if learned else [0.0]
        #: Texts below this are foreign: clearly stranger than all but one in a thousand held-out labelled texts.
        self.bound = min(0.8, float(np.quantile(shares, 0.001)) - 0.1)

    def _usual(self, pieces: list) -> list[np.ndarray]:
        out = []
        for label in sorted({r.label for r in pieces}):
            codes, counts = np.unique(np.concatenate([_triples(bytes(r.piece)) for r in pieces if r.label == label]),
                                      return_counts=True)
            order = np.argsort(-counts, kind="stable")
            before = np.cumsum(counts[order]) - counts[order]
            out.append(codes[order[before < 0.98 * counts.sum()]])
        return out

    def tables(self) -> list[np.ndarray]:
        """For each language, a bit for each run of three bytes."""
        out = []
        for codes in self.usual:
            table = np.zeros(1 << 21, np.uint8)
            np.bitwise_or.at(table, codes >> 3, (1 << (codes & 7)).astype(np.uint8))
            out.append(table)
        return out

    def share(self, text: bytes, tables: list[np.ndarray]) -> float:
        """The share of usual runs, each stretch of 256 by the language that suits it best.

        Ten usual runs are added, so a few odd words alone prove nothing.
        """
        codes = _triples(text)
        if not len(codes):
            return 1.0
        place, bit, starts = codes >> 3, (codes & 7).astype(np.uint8), np.arange(0, len(codes), 256)
        best = np.max([np.add.reduceat((t[place] >> bit & 1).astype(np.int64), starts) for t in tables], axis=0)
        return float((best.sum() + 10) / (len(codes) + 10))


#: Bytes of letters as they are, all others as a space.
_LETTERS = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.int32)


def _triples(text: bytes) -> np.ndarray:
    """All runs of three bytes of lower-cased words, with one space between words."""
    x = _LETTERS[np.frombuffer(b" " + text.lower() + b" ", np.uint8)]
    x = x[np.concatenate(([True], (x[1:] != 32) | (x[:-1] != 32)))]
    return x[:-2] << 16 | x[1:-1] << 8 | x[2:]


def is_familiar(text: Column, known: Familiarity) -> Column:
    """Whether a text is like one of the known languages, or like several in turn."""
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tables = known.tables()
        for texts in batches:
            yield pd.Series([known.share(t or b"", tables) >= known.bound for t in texts], dtype=bool)

    judge.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(judge, "boolean")(F.encode(text, "UTF-8"))


def labelled_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
                    per_label: int = 600, chars: int = 500, seed: int = 3) -> list:
    """Rows of ``label`` and ``piece`` to learn from.

    They are pieces of at most ``chars`` characters of about ``per_label``
    documents of each label, at a place that a hash chooses; so what reaches
    the driver is bounded at any size of ``docs``.
    """
    rows = label_sample(docs.where(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}")), key, label,
                        per_label, seed)
    length = F.greatest(F.length(text) - chars, F.lit(1))
    piece = F.substring(F.col(text), (F.pmod(F.xxhash64(key), length) + 1).cast("int"), F.lit(chars))
    pieces = rows.select(F.col(label).alias("label"), F.encode(piece, "UTF-8").alias("piece")).collect()
    return sorted(pieces, key=lambda r: (r.label, bytes(r.piece)))


def train(docs: DataFrame, **options) -> ByteConvNet | None:
    """A network that knows the labels of ``docs``, or None if there are none; ``options`` as for ``labelled_pieces``."""
    return learn(labelled_pieces(docs, **options))


def learn(pieces: list) -> ByteConvNet | None:
    """A network that learned from ``labelled_pieces``, or None if there are none."""
    if not pieces:
        return None
    labels = sorted({r.label for r in pieces})
    net = ByteConvNet(labels)
    cut = [(net.windows(bytes(r.piece)), labels.index(r.label)) for r in pieces]
    return net.fit(np.concatenate([c for c, _ in cut]), np.concatenate([np.full(len(c), y) for c, y in cut]))


def identify(text: Column, net: ByteConvNet | None) -> Column:
    """Struct of ``lang_pred`` and ``score``, the network's mean probability over the whole text.

    Windows count by their bytes.  A text that is NULL or has no letter is
    ``und`` with score 0, as is every text if there is no network.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if net is None:
        return unknown

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = net.pair_tables()
        for texts in batches:
            langs, scores = [], []
            for text in texts:
                if not text:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                found = net.probabilities(net.windows(text), tables)
                sizes = np.full(len(found), net.window, np.float64)
                sizes[-1] = len(text) - net.window * (len(found) - 1)
                mean = sizes @ found / len(text)
                langs.append(net.labels[int(mean.argmax())])
                scores.append(float(min(mean.max(), 1.0)))
            yield pd.DataFrame({"lang_pred": langs, "score": scores})

    predict.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    found = F.pandas_udf(predict, _SCHEMA)(F.encode(text, "UTF-8"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(unknown)
