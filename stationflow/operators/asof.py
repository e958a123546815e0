"""Rows joined with the version of something that was valid at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def versions_at(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, order: list[str],
                bucket_s: int = 86_400) -> DataFrame:
    """``rows`` with struct ``version``: the latest of ``versions`` of the same ``key`` by that time.

    ``at`` is a unix time in seconds, ``since`` the timestamp from which a
    version holds, until the key's next one.  Of versions of one key and
    time that with the greatest ``order`` counts.  ``version`` is NULL where
    none held yet or a key or time is NULL.  Keys compare exactly.

    A busy key is never sorted whole: rows and versions are ordered within a
    bucket of ``bucket_s`` seconds, and what held when a bucket began comes
    from the last version of each earlier bucket that has one.
    """
    values = [c for c in versions.columns if c != key]
    best = versions.where(F.col(key).isNotNull() & F.col(since).isNotNull()).groupBy(F.col(key).alias("k"), F.col(since).alias("s")).agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("version"))
    bucket = lambda c: F.expr(f"{c} div {bucket_s}")
    # The first whole second at which a version holds.
    best = best.withColumn("t", F.ceil(F.unix_micros("s") / 1e6)).withColumn("b", bucket("t"))
    seen = rows.select(F.struct(*[rows[c] for c in rows.columns]).alias("row"), F.col(key).alias("k"), F.col(at).alias("t"),
                       bucket(at).alias("b"))
    line = Window.partitionBy("k", "b").orderBy("t", F.col("row").isNotNull(), "s")
    latest = lambda c, w: F.last(c, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    within = seen.unionByName(best, allowMissingColumns=True).withColumn("now", latest("version", line)).where("row is not null")
    # One row for each bucket of a key: the version at its end, and so at the start of the next.
    ends = best.groupBy("k", "b").agg(F.max_by("version", "s").alias("version"))
    starts = seen.select("k", "b").distinct()
    days = starts.join(ends, ["k", "b"], "full")
    before = Window.partitionBy("k").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("k", "b", F.last("version", ignorenulls=True).over(before).alias("carried")).where("carried is not null")
    return within.join(carried, ["k", "b"], "left").select("row.*", F.coalesce("now", "carried").alias("version"))
