"""Broker topics: live Kafka subscriptions and recorded topic tables.

Both give the Kafka source's columns ``(topic, partition, offset,
timestamp, key, value)``, so every downstream operator is the same for a
live topic and for a recording of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.schemas import BROKER_RECORD


def read_topic(spark: SparkSession, servers: str, topics: list[str] | str,
               starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
               **options: str) -> DataFrame:
    """Subscribe to topics as a stream (needs the Spark Kafka connector).

    ``starting_offsets`` defaults to the first offset so that a new query
    reads the whole topic; a restarted query resumes from its checkpoint.
    """
    names = topics if isinstance(topics, str) else ",".join(topics)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", names)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def read_topic_batch(spark: SparkSession, servers: str, topics: list[str] | str,
                     **options: str) -> DataFrame:
    """Everything currently in the topics, read as one batch."""
    names = topics if isinstance(topics, str) else ",".join(topics)
    reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", names).option("startingOffsets", "earliest")
              .option("endingOffsets", "latest"))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a table file or folder.

    The file stream source needs a folder or a glob; turning the last
    character into a one-letter class makes a glob that matches exactly the
    given file or folder.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_recorded_stream(spark: SparkSession, path: str, topics: list[str] | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """A recorded topic table (Parquet) replayed as a stream.

    New files dropped into a recording folder are picked up by later
    micro-batches; the checkpoint remembers which files were read.
    """
    reader = spark.readStream.schema(BROKER_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(stream_path(path))
    if topics:
        df = df.where(F.col("topic").isin(*topics))
    return df
