"""Publishing to broker topics (needs the Spark Kafka connector)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def publish(records: DataFrame, servers: str, topic: str | None = None, **options: str) -> None:
    """Write ``value`` (and ``topic`` when no fixed topic is given) unkeyed.

    Kafka writes are at-least-once: a retried task can publish a record again.
    """
    cols = [F.col("value").cast("binary").alias("value")]
    if topic is None:
        cols.insert(0, F.col("topic"))
    writer = records.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.options(**options).save()


def publish_stream(records: DataFrame, servers: str, checkpoint: str, topic: str | None = None,
                   **options: str) -> StreamingQuery:
    """The streaming form of ``publish``, restartable from its checkpoint."""
    cols = [F.col("value").cast("binary").alias("value")]
    if topic is None:
        cols.insert(0, F.col("topic"))
    writer = (records.select(*cols).writeStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("checkpointLocation", checkpoint))
    if topic is not None:
        writer = writer.option("topic", topic)
    return writer.options(**options).start()
