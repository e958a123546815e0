"""Phrase collocations: word sequences that occur more often together than their parts explain.

A phrase that begins with word w occurs at most as often as its own rest,
so it scores at most ``1000 * words / f(w)``; the same holds for its last
word.  Phrases between rare words can thus score highest.  They are grown
first, and growth goes on to more frequent words only while those could
still reach the wanted places.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.common import settle

#: Marks that end a piece of text; no phrase goes across them.  None of them can be part of a word.
_ENDS = re.compile(rb"[.,;:!?\n-\r]+")
_END = b"."
#: Bytes of text that a task counts at a time, and log2 of the bits of a ``word_set``.
_SLICE, _BITS = 1 << 20, 26
_COUNTS = "lang string, phrase string, n long"


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Whole texts by language, lower-cased and cut into words and ``_END`` marks, about ``_SLICE`` bytes at a time."""
    for batch in batches:
        texts = defaultdict(list)
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            texts[lang].append(text.as_buffer())
        for lang, some in texts.items():
            while some:
                size, taken = 0, []
                while some and size < _SLICE:
                    taken.append(some.pop())
                    size += taken[-1].size
                yield lang, _ENDS.sub(b" . ", b"\n".join(taken).lower()).split()


def _rows(lang: str, phrases: list[bytes], n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrases)), pa.array(phrases, pa.binary()).cast(pa.string()),
                                       pa.array(n, pa.int64())], ["lang", "phrase", "n"])


def _numbered(words: list[bytes]) -> tuple[dict[bytes, int], np.ndarray]:
    """The distinct words, ``_END`` first, and each word's place among them."""
    places = defaultdict(itertools.count().__next__)
    places[_END]
    return places, np.fromiter(map(places.__getitem__, words), np.int64, len(words))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("lang", F.encode("text", "UTF-8").alias("text"))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in each language: ``lang, phrase, n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _slices(batches):
            places, at = _numbered(words)
            n = np.bincount(at, minlength=len(places))
            yield _rows(lang, list(places)[1:], n[1:])

    return _texts(docs).mapInArrow(count, _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def word_set(phrases: DataFrame) -> Broadcast:
    """A set of ``lang, phrase`` as 2^26 bits, whatever its size, for ``_marked``.

    It may also hold others that share a bit; they cost time, but change no
    count.
    """
    bit = F.shiftrightunsigned(F.xxhash64("lang", "phrase"), 64 - _BITS)
    packed = phrases.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bit & 63 AS INT)))").alias("bits")).toPandas()
    bits = np.zeros(1 << (_BITS - 6), np.int64)
    bits[packed["at"]] = packed["bits"]
    return phrases.sparkSession.sparkContext.broadcast(bits)


def _marked(lang: str, phrases: list[bytes], known: np.ndarray) -> np.ndarray:
    """Which phrases are in a ``word_set``."""
    seed = xxhash.xxh64_intdigest(lang.encode(), seed=42)
    bit = np.fromiter((xxhash.xxh64_intdigest(p, seed=seed) for p in phrases), np.uint64, len(phrases)) >> np.uint64(64 - _BITS)
    return (known[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)).astype(np.int64) & 1).astype(bool)


def phrase_counts(docs: DataFrame, frequent: Broadcast, near: Broadcast, done: Broadcast | None,
                  pairs: Broadcast | None, longest: int) -> DataFrame:
    """How often phrases occur that begin or end with a word of ``near``, but with none of ``done``.

    All their words are in ``frequent``.  Without ``pairs`` these are
    phrases of two words.  With it they are longer, up to ``longest``, and
    grow only where each two neighbours that were counted are in ``pairs``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _slices(batches):
            places, at = _numbered(words)
            names = list(places)
            usable, rare = (_marked(lang, names, s.value) for s in (frequent, near))
            old = _marked(lang, names, done.value) if done else np.zeros(len(names), bool)
            usable[0] = False
            # joined[i]: a phrase may go on from word i to the next.
            joined = usable[at[:-1]] & usable[at[1:]]
            if pairs:
                counted = (rare | old)[at]
                seen = np.flatnonzero(joined & (counted[:-1] | counted[1:]))
                keys, which = np.unique(at[seen] * len(names) + at[seen + 1], return_inverse=True)
                two = [names[k // len(names)] + b" " + names[k % len(names)] for k in keys.tolist()]
                joined[seen] = _marked(lang, two, pairs.value)[which]
            first = np.flatnonzero(joined)
            same = at[first]  # equal numbers for equal phrases
            for length in range(2, (longest if pairs else 2) + 1):
                last = first + length - 1
                fits = last < len(at)
                fits[fits] = joined[last[fits] - 1]
                first, last, same = first[fits], last[fits], same[fits]
                _, one, same, n = np.unique(same * len(names) + at[last], return_index=True, return_inverse=True,
                                            return_counts=True)
                ends = at[first[one]], at[last[one]]
                new = (rare[ends[0]] | rare[ends[1]]) & ~(old[ends[0]] | old[ends[1]])
                if new.any() and (length > 2 or not pairs):
                    yield _rows(lang, [b" ".join(words[i:i + length]) for i in first[one][new].tolist()], n[new])

    return _texts(docs).mapInArrow(count, _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def scored(found: DataFrame, totals: DataFrame) -> DataFrame:
    """The phrases of ``found`` whose parts are all in it, with their lowest-scoring cut.

    ``found`` has ``lang, phrase, n``; the result ``lang, phrase, a, l, r, n, score``.
    """
    words = F.split("phrase", " ")
    cuts = found.where(F.size(words) > 1).select(
        "lang", "phrase", F.col("n").alias("a"), words.alias("w"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.size("w").alias("size"), F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("left"),
                       F.array_join(F.slice("w", F.col("k") + 1, F.size("w")), " ").alias("right"))
    part = lambda side, n: found.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    both = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
    # Decimals, as the products may pass 64 bits.
    score = F.expr("1000 * cast(a AS decimal(17,0)) * cast(n AS decimal(17,0)) div (cast(l AS decimal(17,0)) * cast(r AS decimal(17,0)))")
    least = both.groupBy("lang", "phrase", "a", "n", "size").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"), F.count(F.lit(1)).alias("cuts"))
    return least.where(F.col("cuts") == F.col("size") - 1).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def surviving(phrases: DataFrame, found: DataFrame, longest: int) -> DataFrame:
    """``phrases`` without those that occur only within one longer phrase of ``found``.

    If any longer phrase is as frequent, one with just one more word is too.
    """
    words = F.split("phrase", " ")
    inner = F.array(F.slice(words, F.lit(1), F.size(words) - 1), F.slice(words, F.lit(2), F.size(words) - 1))
    covered = found.where(F.size(words).between(3, longest)).select(
        "lang", F.explode(inner).alias("w"), F.col("n").alias("a")).select("lang", F.array_join("w", " ").alias("phrase"), "a")
    return phrases.join(covered, ["lang", "phrase", "a"], "left_anti")


def between(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases`` whose first and last words are in ``words`` of their language."""
    for place in (1, -1):
        end = words.select("lang", F.col("phrase").alias("end"))
        phrases = phrases.withColumn("end", F.element_at(F.split("phrase", " "), place)).join(
            end, ["lang", "end"], "left_semi").drop("end")
    return phrases


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, longest: int = 5,
                 top: int = 2000, first_share: float = 0.95) -> DataFrame:
    """The ``top`` phrases of each language by score: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A to Z) and cut into pieces at ``.,;:!?`` and line
    ends, pieces into words at spaces and tabs.  A phrase has two to
    ``longest`` words of one piece and occurs ``a >= least`` times.  Cut
    after some word, its parts occur ``l`` and ``r`` times and give
    ``floor(1000 * a * n / (l * r))``, ``n`` being all words of the language;
    the lowest cut counts, the first of equal ones.  Phrases that occur only
    within one longer phrase are left out.  Order: score and ``a``
    descending, then phrase by its bytes.  NULL texts are empty, NULL
    languages ``und``; repeated rows count each time.

    The first round grows phrases between the rarest ``first_share`` of each
    language's frequent words.  The last place that they fill bounds how
    frequent a word at either end can still be; the second round grows what
    is left up to there, so no phrase of the result is missed.
    """
    docs = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    counts = settle(word_counts(docs), "word_counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    words = counts.where(F.col("n") >= least)
    frequent = word_set(words)
    found, pairs = [words], []

    def grow(limits: DataFrame, done: Broadcast | None) -> tuple[Broadcast, DataFrame]:
        """Counts what words up to ``limits`` begin or end, and ranks the phrases between such words."""
        ends = words.join(limits, "lang").where(F.col("n") <= F.col("most"))
        near, here = word_set(ends), docs.join(limits, "lang", "left_semi")
        counted = lambda known: settle(phrase_counts(here, frequent, near, done, known, longest).where(
            F.col("n") >= least), "phrase_counts")
        pairs.append(counted(None))
        found.extend([pairs[-1], counted(word_set(reduce(DataFrame.unionByName, pairs)))])
        every = reduce(DataFrame.unionByName, found)
        line = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
        best = surviving(between(scored(every, totals), ends), every, longest)
        return near, settle(best.withColumn("rank", F.row_number().over(line)).where(F.col("rank") <= top), "phrases")

    limits = settle(words.groupBy("lang").agg(F.percentile_approx("n", first_share, 1000).alias("most"),
                                              F.max("n").alias("all")), "first_limits")
    near, best = grow(limits, None)
    # With a more frequent word at either end no phrase reaches the last place.
    reach = best.where(F.col("rank") == top).select("lang", F.expr(
        "1000 * cast(n AS decimal(17,0)) div greatest(score, 1)").alias("reach"))
    further = settle(limits.join(reach, "lang", "left").select(
        "lang", "most", F.least("all", "reach").alias("next")).where(F.col("next") > F.col("most")).select(
        "lang", F.col("next").alias("most")), "further_limits")
    if not further.isEmpty():
        best = best.join(further, "lang", "left_anti").unionByName(grow(further, near)[1])
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
