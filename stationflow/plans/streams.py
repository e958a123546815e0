"""Streaming jobs run over the recorded topic and poll log.

Each job replays the recording as a stream with ``availableNow`` (drain
what is there, then stop), keeps its checkpoint and tables in a fresh
folder under the session's work folder, and returns the table it filled.
Against a live broker the same library functions take ``read_topic``
and a processing-time trigger instead.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.session import new_work_dir
from stationflow.sinks.sliced import SlicedTable
from stationflow.sinks.tables import TableSink
from stationflow.sources.broker import read_recorded_stream, stream_path
from stationflow.sources.tables import read_table, table_path
from stationflow.streaming import alerts, delivery, ingest, poll, silence, upsert, windows

DRAIN = {"availableNow": True}


def _stream(spark: SparkSession, data_dir: str, topics: list[str] | None) -> DataFrame:
    return read_recorded_stream(spark, table_path(data_dir, "weather_messages"), topics)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _ingest(spark: SparkSession, data_dir: str, topic: str, subject: str, compat: bool = False) -> DataFrame:
    work = new_work_dir(spark, f"ingest-{subject}")
    sink = TableSink(subject, path=os.path.join(work, subject))
    _run(ingest.ingest_subject(_stream(spark, data_dir, [topic]), subject, sink,
                               os.path.join(work, "checkpoint"), DRAIN, compat))
    return ingest.read_sink(spark, sink)


def ingest_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature topic to the temperature table."""
    return _ingest(spark, data_dir, "temperature", "temperature")


def ingest_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Humidity topic to the humidity table."""
    return _ingest(spark, data_dir, "humidity", "humidity")


def ingest_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind topic to the wind table."""
    return _ingest(spark, data_dir, "wind", "wind")


def ingest_humidity_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Humidity topic to humidity_sample (with broker time)."""
    return _ingest(spark, data_dir, "humidity", "humidity_sample")


def ingest_wind_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind topic to wind_sample (with broker time, no coordinates)."""
    return _ingest(spark, data_dir, "wind", "wind_sample")


def ingest_temperature_celsius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature topic to temperature_sample in whole degrees Celsius."""
    return _ingest(spark, data_dir, "temperature", "temperature_sample")


def ingest_temperature_celsius_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """temperature_sample in its legacy layout: only temp converted."""
    return _ingest(spark, data_dir, "temperature", "temperature_sample", compat=True)


def ingest_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature topic to the wide table as headerless CSV files."""
    work = new_work_dir(spark, "ingest-wide")
    out = os.path.join(work, "observations_wide")
    _run(ingest.ingest_wide(_stream(spark, data_dir, ["temperature"]), out,
                            os.path.join(work, "checkpoint"), DRAIN))
    return ingest.read_wide_csv(spark, out)


def fan_out_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """One read of the temperature topic feeding three subject tables."""
    work = new_work_dir(spark, "fan-out")
    sinks = {name: TableSink(name, path=os.path.join(work, name))
             for name in ("temperature", "humidity", "wind")}
    _run(ingest.fan_out(_stream(spark, data_dir, ["temperature"]), sinks,
                        os.path.join(work, "checkpoint"), DRAIN))
    counts = [ingest.read_sink(spark, sink).select(F.lit(name).alias("table_name"))
              for name, sink in sinks.items()]
    union = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return union.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


def _fill_hourly(spark: SparkSession, data_dir: str, lateness: str = windows.DEFAULT_LATENESS) -> SlicedTable:
    work = new_work_dir(spark, "hourly")
    table = windows.hourly_table(os.path.join(work, "hourly_station_weather"))
    _run(windows.hourly_station_weather(_stream(spark, data_dir, None), table,
                                        os.path.join(work, "checkpoint"), lateness, DRAIN))
    return table


def _fill_sessions(spark: SparkSession, data_dir: str, gap_s: int = 1800) -> SlicedTable:
    work = new_work_dir(spark, "sessions")
    table = windows.sessions_table(os.path.join(work, "station_sessions"), gap_s)
    _run(windows.station_sessions(_stream(spark, data_dir, None), table,
                                  os.path.join(work, "checkpoint"), gap_s, trigger=DRAIN))
    return table


def _fill_latest(spark: SparkSession, data_dir: str) -> SlicedTable:
    work = new_work_dir(spark, "latest")
    table = upsert.latest_table(os.path.join(work, "latest_conditions"))
    _run(upsert.latest_conditions(_stream(spark, data_dir, None), table,
                                  os.path.join(work, "checkpoint"), DRAIN))
    return table


def hourly_station_weather(spark: SparkSession, data_dir: str, lateness: str = windows.DEFAULT_LATENESS) -> DataFrame:
    """Windowed hourly summaries of every station."""
    return windows.hourly_weather(spark, _fill_hourly(spark, data_dir, lateness))


def station_sessions(spark: SparkSession, data_dir: str, gap_s: int = 1800) -> DataFrame:
    """Sessions of continuous reporting per station."""
    return windows.sessions(spark, _fill_sessions(spark, data_dir, gap_s), gap_s)


def latest_conditions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-station current-conditions table after the whole topic."""
    return upsert.current_conditions(spark, _fill_latest(spark, data_dir))


def compact_stream_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and observations per station in the three keyed stream tables.

    Every batch leaves one row per key in the days that it touches, so the
    tables need no compaction of their own.
    """
    filled = {"hourly_station_weather": hourly_station_weather(spark, data_dir), "station_sessions": station_sessions(spark, data_dir),
              "latest_conditions_upsert": latest_conditions_upsert(spark, data_dir)}
    counts = []
    for name, rows in filled.items():
        n_obs = F.sum("n_obs") if "n_obs" in rows.columns else F.count(F.lit(1))
        counts.append(rows.groupBy(F.lit(name).alias("table_name"), "station_id").agg(
            F.count(F.lit(1)).alias("n_rows"), n_obs.alias("n_obs")))
    return reduce(DataFrame.unionByName, counts)


def weather_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frost, heat and gale alerts per station, kept up to date batch by batch."""
    work = new_work_dir(spark, "alerts")
    tables = alerts.AlertTables(os.path.join(work, "weather_alerts"))
    _run(alerts.weather_alerts(_stream(spark, data_dir, None), tables, os.path.join(work, "checkpoint"), trigger=DRAIN))
    return tables.alerts(spark)


def station_silence_alarms(spark: SparkSession, data_dir: str, quiet_s: int = 86_400) -> DataFrame:
    """Times in which a station sent nothing new for more than ``quiet_s`` seconds."""
    work = new_work_dir(spark, "silences")
    table = silence.SilenceTable(os.path.join(work, "silences"))
    _run(silence.silence_alarms(_stream(spark, data_dir, None), table, os.path.join(work, "checkpoint"), quiet_s, trigger=DRAIN))
    return table.alarms(spark, quiet_s)


def poll_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The poll log replayed as a stream into tagged messages."""
    work = new_work_dir(spark, "poll-stream")
    schema = read_table(spark, data_dir, "poll_responses").schema
    replies = spark.readStream.schema(schema).parquet(stream_path(table_path(data_dir, "poll_responses")))
    out = os.path.join(work, "topic-temperature")
    _run(poll.poll_stream(replies, os.path.join(work, "checkpoint"), path=out, trigger=DRAIN))
    return spark.read.parquet(out).select("request_id", "station_id", "city", "message")


def undelivered_replies(spark: SparkSession, replies_path: str, records_path: str, within_s: int = 3600) -> DataFrame:
    """Recorded poll replies that no record delivered within ``within_s`` seconds of the request.

    Both tables are replayed as streams from Parquet files.  Once they are
    drained, the query goes on from its checkpoint with rows that end both,
    so the last intervals are over too.
    """
    work = new_work_dir(spark, "undelivered")
    out, ends = os.path.join(work, "undelivered"), {}

    def stream(path: str, name: str) -> DataFrame:
        like = spark.read.parquet(path)
        ends[name] = os.path.join(work, f"{name}-end")
        like.limit(0).write.parquet(ends[name])
        read = lambda p: spark.readStream.schema(like.schema).parquet(p)
        return read(stream_path(path)).unionByName(read(ends[name]))

    replies, records = stream(replies_path, "replies"), stream(records_path, "records")
    late = delivery.undelivered(replies, records, within_s)
    run = lambda: _run(late.writeStream.format("parquet").option("checkpointLocation", os.path.join(work, "checkpoint"))
                       .trigger(**DRAIN).queryName("undelivered_replies").start(out))
    run()
    delivery.end_of_replies(replies).write.mode("append").parquet(ends["replies"])
    delivery.end_of_records(records).write.mode("append").parquet(ends["records"])
    run()
    return spark.read.schema(late.schema).parquet(out)
