"""Previews on the driver console, for inspection while developing a job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def preview(df: DataFrame, truncate: bool = False, rows: int = 20,
            checkpoint: str | None = None) -> StreamingQuery | None:
    """Print a frame: a batch frame's first rows, or each micro-batch of a stream.

    Streams print in update mode, so aggregations show the rows each batch
    changed.  Only the shown rows travel to the driver.
    """
    if not df.isStreaming:
        df.show(rows, truncate=truncate)
        return None
    writer = (df.writeStream.format("console").outputMode("update")
              .option("truncate", str(truncate).lower()).option("numRows", str(rows)))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
