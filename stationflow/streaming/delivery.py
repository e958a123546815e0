"""Replies of the observation service that never reached the message topic in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.operators.messages import flatten_records
from stationflow.operators.responses import successful_responses

#: A station that no message names.
_END = "end of the stream"


def reported_observations(replies: DataFrame) -> DataFrame:
    """``request_id, station_id, epoch, requested_at`` of replies that carry data for a station and time.

    The station and time are those of the first observation in the body.
    """
    bodies = successful_responses(replies).withColumn("value", F.col("body"))
    flat = flatten_records(bodies, keep=("request_id", "requested_at"), columns=["station_id", "epoch"])
    return flat.where("station_id is not null and epoch is not null").select("request_id", "station_id", "epoch", "requested_at")


def undelivered(replies: DataFrame, records: DataFrame, within_s: int = 3600, lateness: str = "1 day") -> DataFrame:
    """Replies of one stream without a record of another that has their station and epoch in time.

    In time is from ``requested_at`` to ``within_s`` seconds later.  Each
    reply comes out once, as soon as both streams are past its interval by
    ``lateness``; rows that come later than that are left out.
    """
    asked = reported_observations(replies).withWatermark("requested_at", lateness)
    sent = flatten_records(records, keep=("timestamp",), columns=["station_id", "epoch"]).select(
        F.col("station_id").alias("sent_id"), F.col("epoch").alias("sent_epoch"), F.col("timestamp").alias("sent_at"))
    sent = sent.where("sent_id is not null and sent_epoch is not null").withWatermark("sent_at", lateness)
    joined = asked.join(sent, F.expr(f"""station_id = sent_id AND epoch = sent_epoch AND sent_at >= requested_at
                                         AND sent_at <= requested_at + INTERVAL {int(within_s)} SECONDS"""), "leftOuter")
    return joined.where("sent_at is null").select("request_id", "station_id", "epoch", "requested_at")


def end_of_replies(replies: DataFrame) -> DataFrame:
    """One row for the stream ``replies`` after which every interval before is over; its own never is, so it does not come out."""
    return _end(replies, {"requested_at": "9999-12-30 00:00:00", "status": 200,
                          "body": f'{{"observations": [{{"stationID": "{_END}", "epoch": 0}}]}}'})


def end_of_records(records: DataFrame) -> DataFrame:
    """The same for the stream ``records``."""
    return _end(records, {"timestamp": "9999-12-30 00:00:00", "value": f'{{"observations": [{{"stationID": "{_END}", "epoch": 1}}]}}'})


def _end(like: DataFrame, values: dict) -> DataFrame:
    return like.sparkSession.range(1).select(*[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in like.schema])
