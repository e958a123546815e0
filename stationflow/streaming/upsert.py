"""Current conditions: one row per station, newest observation wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow.operators.messages import flatten_records
from stationflow.sinks.sliced import SlicedTable

LATEST_COLUMNS = ["station_id", "epoch", "timestamp", "country", "city", "temp", "humidity",
                  "pressure", "wind_speed", "wind_gust", "precip_total"]
_ARRIVAL = ["timestamp", "topic", "partition", "offset"]
LATEST_SCHEMA = ("station_id string, epoch long, timestamp timestamp, topic string, partition int, offset long, "
                 "country string, city string, temp float, humidity float, pressure float, wind_speed float, "
                 "wind_gust float, precip_total float")


def newest_per_station(rows: DataFrame) -> DataFrame:
    """Per station, the row with the greatest epoch; among copies of that
    observation the earliest arrival."""
    rest = [*_ARRIVAL, *[c for c in LATEST_COLUMNS if c not in ("station_id", "epoch", *_ARRIVAL)]]
    first = rows.groupBy("station_id", "epoch").agg(
        F.min(F.struct(*rest)).alias("r"))
    best = first.groupBy("station_id").agg(F.max(F.struct("epoch", "r")).alias("b"))
    return best.select("station_id", "b.epoch", *[F.col(f"b.r.{c}").alias(c) for c in rest])


#: Parts of the table; a station is always in the same.
_SLICES = 16


def latest_table(path: str) -> SlicedTable:
    """The newest row per station with its place in the topic, so the order in which copies were read does not matter."""
    return SlicedTable(path, LATEST_SCHEMA, in_slices)


def in_slices(rows: DataFrame) -> DataFrame:
    """``newest_per_station`` with the slice of each station."""
    return newest_per_station(rows).withColumn("slice", F.pmod(F.xxhash64("station_id"), F.lit(_SLICES)).cast("int"))


def current_conditions(spark: SparkSession, table: SlicedTable) -> DataFrame:
    """The per-station table: for each station its greatest-epoch row."""
    return table.current(spark).select(*LATEST_COLUMNS)


def latest_conditions(records: DataFrame, table: SlicedTable, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep one row per station, the newest observation winning.

    Each micro-batch is merged by the greatest epoch, so an older observation
    arriving later never replaces a newer one, and re-running a batch changes
    nothing.
    """
    flat = flatten_records(records, keep=tuple(_ARRIVAL),
                           columns=[c for c in LATEST_COLUMNS if c != "timestamp"])
    rows = flat.where(F.col("station_id").isNotNull() & F.col("epoch").isNotNull())
    def handle(df: DataFrame, batch_id: int) -> None:
        table.put(in_slices(df), batch_id)

    writer = (rows.writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint).queryName("latest_conditions"))
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()
