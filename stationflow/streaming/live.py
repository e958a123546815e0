"""Continuous polling of the live observation service.

A rate source ticks once per trigger; each micro-batch runs one sweep over
the catalog.  The sweep's raw replies are written to ``sweep=<batch id>``
before anything is derived from them, so a retried batch replaces its
first attempt instead of adding to it.  Unchanged observations are emitted
again on every sweep, as the service returns them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow.operators.responses import attach_address, successful_responses
from stationflow.sources.services import HttpTransport, fetch_observations


def poll_continuously(spark: SparkSession, stations: DataFrame, url: str, out_path: str,
                      checkpoint: str, interval: str = "5 minutes", api_key: str | None = None,
                      transport: HttpTransport | None = None,
                      servers: str | None = None, topic: str = "temperature") -> StreamingQuery:
    """Sweep the catalog every ``interval``; tagged messages go to the broker
    topic when ``servers`` is given, else to ``out_path/messages``."""
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", "1").load()

    def sweep(_: DataFrame, batch_id: int) -> None:
        replies = fetch_observations(stations, url, api_key, transport)
        rid = F.xxhash64(F.lit(batch_id), *[F.col(c) for c in replies.columns])
        raw_path = os.path.join(out_path, "replies", f"sweep={batch_id}")
        replies.withColumn("request_id", rid).write.mode("overwrite").parquet(raw_path)
        tagged = attach_address(successful_responses(spark.read.parquet(raw_path)))
        if servers:
            from stationflow.sinks.broker import publish

            publish(tagged.select(F.col("message").alias("value")), servers, topic)
        else:
            tagged.write.mode("overwrite").parquet(os.path.join(out_path, "messages", f"sweep={batch_id}"))

    return (ticks.writeStream.foreachBatch(sweep).option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval).queryName("poll_continuously").start())
