"""Starting and running a streaming query to completion or until stopped."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_stream(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
               path: str | None = None, timeout_s: float | None = None) -> StreamingQuery:
    """Start a stream with a durable checkpoint and wait for it.

    The checkpoint is required: a restarted query resumes after its last
    committed micro-batch instead of skipping or repeating input.  With
    ``{"availableNow": True}`` it drains the input and stops; with a
    processing-time or continuous trigger it runs until stopped or until
    ``timeout_s`` passes.  A failure inside the stream is raised here.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    query = writer.start(path) if path else writer.start()
    if timeout_s is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_s)
    error = query.exception()
    if error is not None:
        raise error
    return query
