"""A training corpus from raw documents, in five stages.

``run(spark, data_dir)`` applies ``STAGES`` to the table ``documents`` of a
folder.  Each stage is written as Parquet to the shared work folder and read
again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import decontamination, language, mixing, sharding, simhash
from stationflow.llm.common import settle
from stationflow.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labels know; texts without letters or unlike all of them go."""
    pieces = language.labelled_pieces(docs)
    found = docs.withColumn("__language", language.identify(docs["text"], language.learn(pieces)))
    known = (F.col("__language.lang_pred") != language.UNKNOWN) & language.is_familiar(
        F.col("text"), language.Familiarity(pieces))
    return found.where(known).drop("__language")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group whose fingerprints are within two bits."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``."""
    return decontamination.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of the sources takes it: not at all, once or twice.

    A document that the mix takes in part is whole if at least half of it is taken.
    """
    times = F.floor(F.col("taken") / F.col("size") + 0.5)
    mixed = mixing.mix(docs).where((F.col("size") > 0) & (2 * F.col("taken") >= F.col("size")))
    return mixed.withColumn("again", F.explode(F.sequence(F.lit(1), times))).select("row.*")


def shard_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document with its shard of 24 and its slot there, in place of columns of these names."""
    return sharding.shard_rows(docs.drop("shard", "slot"), "doc_id", 24).select("row.*", "shard", "slot")


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sharded corpus made of the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
