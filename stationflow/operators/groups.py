"""Groups of things that links connect, directly or through others."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.session import new_work_dir


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``id`` of every node with ``label``, the least id that ``links`` (``a, b``, held both ways) lead to.

    Each round every id hears the labels of its neighbours and passes the
    least on to the id that it is labelled with, so a whole group learns what
    one member heard; then it takes the label of its label, which halves
    chain lengths.  Rounds so grow with the log of the longest chain.  It
    stops when a round changes no label.  Labels are written to the shared
    work folder each round and read back, not checkpointed: a checkpoint
    keeps the size estimated for its joins, a number whose digits would
    double with every round until planning took longer than the work.
    """
    spark = nodes.sparkSession
    work = new_work_dir(spark, "groups")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(work, name))
        return spark.read.schema(df.schema).parquet(os.path.join(work, name))

    edges = kept(links.select("a", "b"), "links")
    labels = kept(nodes.select("id", F.col("id").alias("label")), "labels-0")
    rounds = 0
    while True:
        rounds += 1
        heard = edges.join(labels, edges.b == labels.id).groupBy(F.col("a").alias("id")).agg(F.min("label").alias("offer"))
        told = labels.join(heard, "id").groupBy(F.col("label").alias("id")).agg(F.min("offer").alias("offer"))
        best = heard.unionByName(told).groupBy("id").agg(F.min("offer").alias("offer"))
        step = labels.join(best, "id", "left").select("id", F.col("label").alias("old"), F.least("label", "offer").alias("label"))
        hop = step.select(F.col("id").alias("hop_id"), F.col("label").alias("hop_label"))
        both = kept(step.join(hop, step.label == hop.hop_id, "left").select(
            "id", "old", F.least("label", "hop_label").alias("label")), f"labels-{rounds}")
        labels = both.select("id", "label")
        if both.where("label != old").isEmpty():
            return labels
