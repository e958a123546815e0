"""One history of observations from everything that recorded them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.operators.archive import archived_messages
from stationflow.operators.messages import MESSAGE, flat_columns, message_schema, with_message
from stationflow.operators.responses import successful_responses

READINGS = ["temp", "humidity", "pressure", "wind_speed", "wind_gust", "precip_total"]
#: The counts, in the order in which their sources are believed.
COUNTS = ("n_messages", "n_polls", "n_archived")


def every_observation(messages: DataFrame, source: int, order: list[Column]) -> DataFrame:
    """All elements of ``observations`` in the JSON text ``value``, not only the first.

    ``at`` says where an element was recorded: ``source``, ``order`` (a time,
    a text and three numbers) and its place in the message.
    """
    at = F.struct(F.lit(source).alias("source"), *[c.alias(f"o{i}") for i, c in enumerate(order)])
    columns = ["station_id", "epoch", *READINGS]
    parsed = with_message(messages.select(at.alias("at"), "value"), schema=message_schema(columns))
    each = parsed.select("at", F.posexplode(f"{MESSAGE}.observations").alias("place", "element"))
    flat = each.select("at", "place", F.struct(F.array("element").alias("observations"), F.lit("").alias("city")).alias(MESSAGE))
    return flat.select("at", "place", *flat_columns(MESSAGE, columns=columns, held=None)).where(
        "station_id is not null and epoch is not null")


def observation_history(records: DataFrame, replies: DataFrame, files: DataFrame) -> DataFrame:
    """Each station observation once, from broker records, poll replies and archive files.

    Counts tell how often each source has it.  The readings are those of one
    recording: the first at the broker, else the first poll, else the first
    in the archive.
    """
    none = lambda kind: F.lit(None).cast(kind)
    polls = successful_responses(replies).withColumn("value", F.col("body"))
    archived = archived_messages(files).withColumn("value", F.col("value_text"))
    found = reduce(DataFrame.unionByName, [
        every_observation(records, 0, [F.col("timestamp"), F.col("topic"), F.col("partition").cast("long"), F.col("offset")]),
        every_observation(polls, 1, [none("timestamp"), none("string"), F.col("request_id"), none("long")]),
        every_observation(archived, 2, [none("timestamp"), F.col("path"), F.col("position").cast("long"), none("long")])])
    first = F.min(F.struct("at", "place", *READINGS)).alias("first")
    counts = [F.count_if(F.col("at.source") == i).alias(name) for i, name in enumerate(COUNTS)]
    return found.groupBy("station_id", "epoch").agg(*counts, first).select(
        "station_id", "epoch", *COUNTS, *[f"first.{c}" for c in READINGS])
