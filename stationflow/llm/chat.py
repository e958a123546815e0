"""Logged conversations to training text, without logs that a longer log contains.

A chat client often logs the whole conversation after every turn, so the
log holds each conversation many times, as its own beginnings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers whose running hashes are computed in one group.
_PART = 4096


def _marked(c: str) -> Column:
    return F.struct(F.col(c).isNull(), F.col(c))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Each turn with ``h1`` and ``h2``, the hash of the conversation up to it, and its ``n``.

    The hash is the XOR of the turns' hashes, each with its number in it, so
    a very long conversation is hashed in parts that are put together.  A
    turn logged twice in one conversation counts once.
    """
    one = turns.select("conv_id", "turn", "role", "text").distinct().select(
        "*", F.xxhash64(_marked("turn"), _marked("role"), _marked("text")).alias("a"),
        F.xxhash64(F.lit(1), _marked("text"), _marked("role"), _marked("turn")).alias("b"),
        F.floor(F.coalesce("turn", F.lit(0)) / _PART).alias("part"))
    parts = one.groupBy("conv_id", "part").agg(F.bit_xor("a").alias("pa"), F.bit_xor("b").alias("pb"),
                                               F.count(F.lit(1)).alias("pn"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    parts = parts.select(F.col("conv_id").alias("of"), F.col("part").alias("at"),
                         *[F.coalesce(f(c).over(before), zero).alias(c)
                           for f, c in ((F.bit_xor, "pa"), (F.bit_xor, "pb"), (F.sum, "pn"))])
    line = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "a").rowsBetween(Window.unboundedPreceding, 0)
    joined = one.join(parts, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    return joined.select("conv_id", F.bit_xor("a").over(line).bitwiseXOR(F.col("pa")).alias("h1"),
                         F.bit_xor("b").over(line).bitwiseXOR(F.col("pb")).alias("h2"),
                         (F.count(F.lit(1)).over(line) + F.col("pn")).alias("n"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that begin no longer one; of equal ones the least."""
    prefixes = prefix_hashes(turns)
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("n", "h1", "h2")).alias("end"))
    one = last.groupBy("end").agg(F.min("conv_id").alias("conv_id")).select("conv_id", "end.*")
    ends = last.select("conv_id", F.col("end.n").alias("all"))
    inner = prefixes.join(ends.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of"))).where(
        F.col("n") < F.col("all")).select("h1", "h2", "n").distinct()
    return one.join(inner, ["h1", "h2", "n"], "left_anti").select("conv_id")


def render(turns: DataFrame) -> DataFrame:
    """One text for each conversation, its turns in order between role and end marks.

    Marks inside a turn lose their meaning by a space.  NULL roles and texts
    are empty.  Turns are in the order of their numbers, those without one
    first; different turns with the same number by role, then text.
    """
    safe = lambda c: F.replace(F.coalesce(c, F.lit("")), F.lit("<|"), F.lit("< |"))
    text = F.concat(F.lit("<|im_start|>"), safe("role"), F.lit("\n"), safe("text"), F.lit("<|im_end|>\n"))
    rows = turns.select("conv_id", "turn", "role", "text").distinct().select(
        "conv_id", F.struct("turn", "role", text.alias("text")).alias("turn"))
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.size("turns").alias("n_turns"), F.array_join("turns.text", "").alias("text"))


def format_chats(turns: DataFrame) -> DataFrame:
    """The rendered maximal conversations of a table of ``conv_id``, ``turn``, ``role`` and ``text``."""
    kept = maximal_conversations(turns).withColumnRenamed("conv_id", "kept")
    return render(turns.join(kept, F.col("conv_id").eqNullSafe(F.col("kept")), "left_semi"))
