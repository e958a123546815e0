"""Text quality rules in a short-circuit cascade.

A text that fails a rule is out, so no later rule needs to look at it.  Each
rule's cost and the share it rejects are measured on a sample; rules that
reject most per second come first.  The order changes the cost only, never
the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.common import WORD, settle, uniform

_SPACE = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Rule:
    """``fails`` takes a function from column name to column and says which texts are bad."""

    name: str
    fails: Callable[[Callable[[str], Column]], Column]


#: Lenient bounds: they catch broken text, not unusual text.
RULES = (
    Rule("symbols", lambda c: c("n_symbols") * 20 > c("word_chars")),
    Rule("repeated_lines", lambda c: c("n_dup_lines") * 2 > F.size(F.split(c("text"), "\n"))),
    Rule("long_words", lambda c: c("word_chars") > 25 * c("n_words")),
    Rule("few_letters", lambda c: 2 * F.length(F.regexp_replace(c("text"), r"[^\p{L}\p{M}]+", "")) < c("word_chars")),
    Rule("capitals", lambda c: 2 * F.length(F.regexp_replace(c("text"), r"[^\p{Lu}]+", "")) > c("word_chars")),
)


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows (given by their hashes, in order) that occur more than once.

    Sorting brings equal windows together, so the work stays in proportion
    to the text even if all of it repeats.
    """
    def pairs(s: Column) -> Column:
        return F.flatten(F.zip_with(s, F.slice(s, F.lit(2), F.size(s)), lambda a, b: F.when(
            a["h"] == b["h"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>"))))

    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    starts = F.transform(F.array(ordered), lambda s: F.array_sort(F.array_distinct(pairs(s))))
    covered = F.transform(starts, lambda p: F.aggregate(
        F.zip_with(p, F.slice(p, F.lit(2), F.size(p)), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3))),
        F.lit(0), lambda total, n: total + n))
    return covered[0]


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as struct ``row``, with ``text`` and its counts.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in three-word windows that occur more than
    once).  A NULL text counts as empty.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       F.coalesce(docs[text], F.lit("")).alias("text"))
    rows = rows.select("*", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
                       F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD)).alias("lines"))
    n = F.size("words")
    rows = rows.select("row", "text", n.alias("n"), F.when(n > 2, F.transform(
        F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0))),
        lambda i: F.xxhash64(F.col("words")[i], F.col("words")[i + 1], F.col("words")[i + 2]))).otherwise(
            F.array().cast("array<bigint>")).alias("windows"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("dup"))
    return rows.select(
        "row", "text", F.col("n").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", _SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.col("dup").cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) == F.size("windows"), F.lit(0)).otherwise(
            _repeated_words(F.col("windows"))).cast("long").alias("n_repeat_words"))


def rule_order(counted: DataFrame, rules: tuple[Rule, ...] = RULES) -> list[Rule]:
    """The rules by share rejected per second, measured one by one on ``counted``."""
    def spent(what: Column) -> tuple[float, float]:
        began = time.perf_counter()
        share = counted.agg(F.avg(F.coalesce(what, F.lit(False)).cast("double"))).first()[0]
        return time.perf_counter() - began, share or 0.0

    idle = min(spent(F.lit(False))[0] for _ in range(2))
    worth = {}
    for rule in rules:
        seconds, share = spent(rule.fails(F.col))
        worth[rule.name] = share / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda r: -worth[r.name])


def passes(rules: list[Rule]) -> Column:
    """True if no rule fails; a rule is looked at only if those before it passed."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(F.coalesce(rule.fails(F.col), F.lit(False)), F.lit(False)).otherwise(verdict)
    return verdict


def quality(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 50,
            sample_rows: int = 500, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts and verdict for each text: columns of ``text_counts``, ``base_failed`` and ``kept``.

    ``base_failed`` texts have under ``least_words`` words, or over half of
    their words in repeated windows; the cascade sees only the others.
    ``sample_rows`` bounds the sample that orders the rules.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = docs.where(uniform(11, F.col(key)) < share)
    order = rule_order(settle(text_counts(sample, text), "rule_sample"), rules)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return text_counts(docs, text).select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), F.when(failed, F.lit(False)).otherwise(passes(order)).alias("kept"))
