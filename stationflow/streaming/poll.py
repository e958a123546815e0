"""Continuous polling: replies to tagged messages on the message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow.operators.responses import attach_address, successful_responses


def tagged_messages(replies: DataFrame) -> DataFrame:
    """Successful replies as messages tagged with the polled address."""
    return attach_address(successful_responses(replies))


def poll_stream(replies: DataFrame, checkpoint: str, topic: str = "temperature",
                servers: str | None = None, path: str | None = None,
                trigger: dict | None = None) -> StreamingQuery:
    """Emit every successful reply of a reply stream as a message.

    Unchanged observations polled twice are emitted twice.  With
    ``servers`` the messages go to the broker topic; otherwise they are
    appended to a file topic at ``path`` (exactly once, via the file sink
    log).
    """
    msgs = tagged_messages(replies).withColumn("topic", F.lit(topic))
    if servers:
        from stationflow.sinks.broker import publish_stream

        return publish_stream(msgs.withColumn("value", F.col("message")), servers, checkpoint, topic)
    writer = (msgs.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append").trigger(**(trigger or {"processingTime": "10 seconds"})))
    return writer.start(path)
