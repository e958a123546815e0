"""Secrets in text: fixed patterns, and a linear-chain conditional random field for what they miss."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.common import uniform

#: The patterns by kind, the group whose length counts, and the least length.
PATTERNS = {
    "assign": (re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
#: Cheap signs without which a pattern cannot match.
_HINTS = {"assign": ("passw", "secret", "token", "api"), "access": ("akia",)}
#: Words that announce a secret.
CUES = {"access", "apikey", "api_key", "auth", "authorization", "bearer", "credential", "key", "passwd", "password", "pwd",
        "private", "secret", "token"}
LEARNED = "learned"
_DIGIT = re.compile("[0-9]")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{8,}")
_WORD = re.compile(r"\w+")
_CUE = re.compile(rf"\b(?:{'|'.join(sorted(CUES))})\b")
_OUT, _BEGIN, _IN = range(3)
_SCHEMA = ("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of what the patterns find, by start, then by kind as listed."""
    low = text.lower()
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        if kind in _HINTS and not any(h in low for h in _HINTS[kind]):
            continue
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _announced(text: str) -> set[int]:
    """Where the two words after each cue start."""
    low = text.lower()
    if len(low) != len(text):  # a few letters grow in lower case
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    if not any(cue in low for cue in CUES):
        return set()
    return {w.start() for m in _CUE.finditer(low) for w in islice(_WORD.finditer(low, m.end()), 2)}


def token_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring tokens that may belong to a secret.

    These have eight characters or more, and a digit, mixed case or one of
    the ``CUES`` among the two words before.  All other tokens are outside
    by definition, which cuts the chain, so decoding each run by itself is
    exact.
    """
    run: list[tuple[int, int]] = []
    announced = _announced(text)
    for m in _TOKEN.finditer(text):
        (start, end), token = m.span(), m[0]
        if (token[1:].islower() or token.isupper()) and not _DIGIT.search(token) and (
                end - len(token.lstrip("+/-")) not in announced or token.lower() in CUES):
            continue
        if run and (start - run[-1][1] > 8 or _WORD.search(text, run[-1][1], start)):
            yield run
            run = []
        run.append((start, end))
    if run:
        yield run


def run_features(text: str, run: list[tuple[int, int]], symbols: float) -> np.ndarray:
    """A row of features for each token: shape, neighbouring words, and the file's share of code signs."""
    before = _WORD.findall(text[max(0, run[0][0] - 40): run[0][0]])
    after = _WORD.match(text, min(len(text), run[-1][1] + 1))
    cue = any(w.lower() in CUES for w in before[-2:])
    rows = []
    for i, (start, end) in enumerate(run):
        token, gap = text[start:end], text[max(0, start - 3): start]
        size, digits = end - start, sum(c.isdigit() for c in text[start:end])
        upper, lower = token.upper() != token, token.lower() != token
        turns = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:])) / size
        rises = sum(a.islower() and b.isupper() for a, b in zip(token, token[1:])) / size
        vowels = sum(c in "aeiouAEIOU" for c in token) / max(size - digits, 1)
        rows.append([1, size >= 12, size >= 16, size >= 24, size >= 40, digits == size, digits / size > 0.5, upper,
                     lower, upper and lower, turns > 0.15, turns > 0.3, "-" in token or "_" in token,
                     all(c in "0123456789abcdef" for c in token), cue, "=" in gap or ":" in gap,
                     '"' in gap or "'" in gap, after is None, i > 0, symbols > 0.02, rises > 0.08, vowels < 0.25])
    return np.array(rows, np.float64)


def _symbols(text: str) -> float:
    return sum(text.count(c) for c in "{}[]();=<>") / max(len(text), 1)


class ChainCRF:
    """A linear-chain conditional random field over outside, begin and inside."""

    def __init__(self, features: int) -> None:
        self.weights = np.zeros((features, 3))
        self.moves = np.zeros((3, 3))

    def fit(self, runs: list[tuple[np.ndarray, np.ndarray]], steps: int = 150, rate: float = 0.1,
            decay: float = 0.002) -> "ChainCRF":
        """Maximum likelihood with forward and backward sums, over all runs of one length at a time."""
        sizes: dict[int, list] = {}
        for x, y in runs:
            sizes.setdefault(len(y), []).append((x, y))
        groups = [(np.stack([x for x, _ in g]), np.stack([y for _, y in g])) for g in sizes.values()]
        first, second = np.zeros((len(self.weights) + 3, 3)), np.zeros((len(self.weights) + 3, 3))
        for step in range(1, steps + 1):
            grad = np.zeros_like(first)
            for x, y in groups:
                grad += self._gradient(x, y)
            grad = grad / len(runs) - decay * np.vstack([self.weights, self.moves])
            first += 0.1 * (grad - first)
            second += 0.01 * (grad**2 - second)
            change = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            self.weights += change[:-3]
            self.moves += change[-3:]
        return self

    def _gradient(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Observed less expected features and moves; a run has outside tokens on both sides."""
        n, size = y.shape
        scores, hot = x @ self.weights, np.eye(3)
        ahead, back = np.empty((n, size, 3)), np.empty((n, size, 3))
        ahead[:, 0] = scores[:, 0] + self.moves[_OUT]
        back[:, -1] = self.moves[:, _OUT]
        total = lambda a, axis: np.log(np.exp(a - a.max(axis, keepdims=True)).sum(axis)) + a.max(axis)
        for t in range(1, size):
            ahead[:, t] = scores[:, t] + total(ahead[:, t - 1, :, None] + self.moves, 1)
            back[:, -1 - t] = total(self.moves + (scores[:, -t] + back[:, -t])[:, None], 2)
        whole = total(ahead[:, -1] + self.moves[:, _OUT], 1)
        own = np.exp(ahead + back - whole[:, None, None])
        out = np.zeros((len(self.weights) + 3, 3))
        out[:-3] = np.einsum("ntf,nty->fy", x, hot[y] - own)
        moves = out[-3:]
        moves[_OUT] += (hot[y[:, 0]] - own[:, 0]).sum(0)
        moves[:, _OUT] += (hot[y[:, -1]] - own[:, -1]).sum(0)
        for t in range(1, size):
            pair = np.exp(ahead[:, t - 1, :, None] + self.moves + (scores[:, t] + back[:, t])[:, None]
                          - whole[:, None, None])
            moves += np.einsum("na,nb->ab", hot[y[:, t - 1]], hot[y[:, t]]) - pair.sum(0)
        return out

    def decode(self, x: np.ndarray) -> list[int]:
        """The best labels, by Viterbi."""
        scores = x @ self.weights
        best, came = scores[0] + self.moves[_OUT], []
        for row in scores[1:]:
            step = best[:, None] + self.moves
            came.append(step.argmax(0))
            best = step.max(0) + row
        path = [int((best + self.moves[:, _OUT]).argmax())]
        for row in reversed(came):
            path.append(int(row[path[-1]]))
        return path[::-1]


def labelled_runs(text: str, planted: tuple[int, int] | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
    """Runs of a text with labels to learn from: those of the patterns, or of the ``planted`` span alone."""
    spans = base_spans(text) if planted is None else [planted]
    symbols, out = _symbols(text), []
    for run in token_runs(text):
        labels, last = [], None
        for start, end in run:
            own = next((s for s in spans if s[0] < end and start < s[1]), None)
            labels.append(_OUT if own is None else _IN if own == last else _BEGIN)
            last = own
        if planted is None or any(labels):
            out.append((run_features(text, run, symbols), np.array(labels)))
    return out


#: What stands before a planted secret, and the letters that one is made of.
_LEADS = ("auth: ", "the bearer ", "Bearer ", "pwd=", "pwd: ", "key = ", 'key: "', "private key = ", "credential ", "access=", "", "", "", "with ", "(")
_DIGITS, _LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyz"
_ALPHABETS = (_DIGITS + "abcdef", _DIGITS + _LETTERS, _DIGITS + _LETTERS + _LETTERS.upper(), _DIGITS + _LETTERS.upper(), _LETTERS + _LETTERS.upper())


def plant(text: str, rng: random.Random) -> tuple[str, tuple[int, int]]:
    """A piece of the text with a made-up secret between two of its words, and where that stands.

    It is random letters and digits of one of several alphabets, in one part
    or more, often behind a short name for its kind.
    """
    at = text.find(" ", rng.randrange(len(text) + 1)) + 1
    letters = rng.choice(_ALPHABETS)
    parts = ["".join(rng.choices(letters, k=rng.randrange(16, 49)))]
    if rng.random() < 0.3:
        parts.insert(0, "".join(rng.choices(letters, k=rng.randrange(6, 14))))
    if rng.random() < 0.5:
        parts = ["".join(rng.choices(_LETTERS, k=rng.randrange(2, 5))) for _ in range(rng.randrange(1, 3))] + parts
    before, secret = text[max(0, at - 200):at] + rng.choice(_LEADS), rng.choice("_-").join(parts)
    return f"{before}{secret} {text[at:at + 200]}", (len(before), len(before) + len(secret))


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", rows: int = 3000, runs: int = 5000,
          seed: int = 9) -> ChainCRF | None:
    """A field that learned from about ``rows`` documents, ``runs`` runs at most of each kind.

    One kind are the texts as they are, with what the patterns mark; the
    other pieces of them with a secret planted in each.  It sees shape and
    surroundings, never the patterns, so it marks what looks like a secret.
    None if there is no document with a text.
    """
    share = min(1.0, rows / max(docs.count(), 1))
    sample = docs.where((uniform(seed, F.col(key)) < share) & F.col(text).isNotNull()).select(F.col(text).alias("text"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(x, y, False) for t in batch["text"] for x, y in labelled_runs(t)]
            found += [(x, y, True) for t in batch["text"] for x, y in labelled_runs(*plant(t, random.Random(t)))]
            # The type matters when a batch has no runs.
            yield pd.DataFrame({"x": [x.ravel().tolist() for x, *_ in found], "y": [y.tolist() for _, y, _ in found],
                                "planted": [p for *_, p in found]}, dtype=object)

    every = sample.mapInPandas(find, "x array<double>, y array<long>, planted boolean")
    line = Window.partitionBy("planted").orderBy(F.xxhash64("x", "y"))
    # The sample has a bounded number of documents.
    got = every.withColumn("place", F.row_number().over(line)).where(F.col("place") <= runs).drop("place").collect()
    if not got:
        return None
    learned = [(np.array(r.x).reshape(len(r.y), -1), np.array(r.y)) for r in sorted(got, key=lambda r: (r.planted, r.x, r.y))]
    return ChainCRF(learned[0][0].shape[1]).fit(learned)


def all_spans(text: str, field: ChainCRF | None) -> tuple[list, list]:
    """Spans of the patterns, and those that only the field marks; no learned span touches another."""
    base, more = base_spans(text), []
    if field is not None:
        symbols = None
        for run in token_runs(text):
            symbols = _symbols(text) if symbols is None else symbols
            last = None
            for (start, end), label in zip(run, field.decode(run_features(text, run, symbols))):
                if label == _IN and last is not None:
                    last[1] = end
                elif label != _OUT:
                    more.append(last := [start, end])
                else:
                    last = None
    free = [(a, b, LEARNED) for a, b in more if not any(s < b and a < e for s, e, _ in base)]
    return base, free


def find_secrets(text: Column, field: ChainCRF | None) -> Column:
    """Struct of counts by kind, the SHA-256 of the patterns' spans, and all ``spans`` of a text.

    Spans are kind:start:end in characters, by start, joined by commas.  NULL
    counts as empty and has none.
    """
    join = lambda spans: ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
    order = {kind: i for i, kind in enumerate([*PATTERNS, LEARNED])}

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                base, more = all_spans(text or "", field)
                rows.append((*(sum(s[2] == kind for s in base) for kind in PATTERNS),
                             hashlib.sha256(join(base).encode()).hexdigest(),
                             join(sorted(base + more, key=lambda s: (s[0], order[s[2]])))))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    scan.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(scan, _SCHEMA)(F.coalesce(text, F.lit("")))
