"""Named jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import (chat, decontamination, language, mixing, phrases, quality, quality_model, secret_scan,
                             sharding, simhash, toxicity)
from stationflow.sources.tables import read_table


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 24, its slot there, and its shard if there were one more."""
    docs = read_table(spark, data_dir, "documents")
    rows = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
                       F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    placed = sharding.shard_rows(rows, "doc_id", 24, order=["doc_id", "size", "text_crc32"])
    return placed.select("row.*", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                         "grown_shard")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word, symbol and repetition counts, and whether the quality rules keep it."""
    found = quality.quality(read_table(spark, data_dir, "documents"))
    return found.select("row.doc_id", *found.columns[1:])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id that near-duplicates lead to."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs).select("row.doc_id", "size", "source_size", "target", "taken")


def _held_out(folds: int, fold: int):
    """Documents that no model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts by pattern and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    field = secret_scan.train(docs)
    return docs.select("doc_id", secret_scan.find_secrets(F.col("text"), field).alias("found")).select(
        "doc_id", "found.*")


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logged conversations that no longer log contains, rendered for training."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language; a fifth of the documents is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    net = language.train(docs.where(~_held_out(5, 0)))
    return docs.select("doc_id", _held_out(5, 0).alias("held_out"),
                       language.identify(F.col("text"), net).alias("found")).select("doc_id", "held_out", "found.*")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a third of the labelled documents is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scorer = toxicity.train(docs, read_table(spark, data_dir, "labels").where(~_held_out(3, 1)))
    return scorer(docs).select("row.doc_id", "score").select(
        "doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with changed numbers, names or units too."""
    found = decontamination.benchmark_leaks(read_table(spark, data_dir, "documents"),
                                            read_table(spark, data_dir, "benchmark"))
    return found.withColumnsRenamed({"doc": "doc_id", "item": "item_id"})


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's learned quality; a third of the labelled documents is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    score = quality_model.train(docs, read_table(spark, data_dir, "labels").where(~_held_out(3, 1)))
    return docs.select("doc_id", _held_out(3, 1).alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of each language."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))
