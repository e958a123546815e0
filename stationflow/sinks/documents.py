"""Document-store sinks (needs the MongoDB Spark connector on the classpath).

Connection settings such as ``connection.uri``, ``database`` and
``collection`` are passed as writer options; nothing is hard-coded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

DOCUMENT_FORMAT = "mongodb"


def write_documents(df: DataFrame, mode: str = "append", fmt: str = DOCUMENT_FORMAT,
                    **options: str) -> None:
    """Write rows as documents; nested structs and arrays stay nested.

    ``fmt`` names the data source; any source that keeps nesting (JSON
    files, for one) can stand in for the document store.
    """
    df.write.format(fmt).mode(mode).options(**options).save()


def stream_to_documents(df: DataFrame, checkpoint: str, trigger: dict | None = None,
                        fmt: str = DOCUMENT_FORMAT, **options: str) -> StreamingQuery:
    """Append each micro-batch to a collection through ``foreachBatch``.

    A retried batch may be written twice (at-least-once).
    """
    writer = (df.writeStream.foreachBatch(lambda batch, _: write_documents(batch, fmt=fmt, **options))
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def stream_to_documents_native(df: DataFrame, checkpoint: str, query_name: str,
                               trigger: dict | None = None, **options: str) -> StreamingQuery:
    """Write the stream with the connector's own streaming sink, as a named
    query; pass ``{"continuous": "10 seconds"}`` for a continuous trigger."""
    writer = (df.writeStream.format(DOCUMENT_FORMAT).queryName(query_name)
              .option("checkpointLocation", checkpoint).options(**options))
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()
