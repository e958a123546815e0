"""End-to-end jobs against the live services.

Service calls are side effects: each job writes the raw replies once to
``work_path`` (a new folder for each run) and derives everything else from
that written table, so a recomputation or a task retry downstream never
calls the service again.
The recorded-reply jobs in ``stationflow.plans`` run the same operators
over recordings of these replies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators import responses as R
from stationflow.schemas import CATALOG_COLUMNS
from stationflow.sinks.files import append_archive, append_lines, write_stations
from stationflow.sources.files import read_stations
from stationflow.sinks.tables import TableSink
from stationflow.sources.services import HttpTransport, fetch_observations, search_locations


def _materialise(spark: SparkSession, replies: DataFrame, path: str, salt: str = "") -> DataFrame:
    """Write replies once with a request id and read them back."""
    rid = F.xxhash64(F.lit(salt), *[F.col(c) for c in replies.columns])
    replies.withColumn("request_id", rid).write.parquet(path)
    return spark.read.parquet(path)


def discover_stations(spark: SparkSession, names: DataFrame, url: str, catalog_path: str,
                      failure_log: str, work_path: str, api_key: str | None = None,
                      transport: HttpTransport | None = None,
                      catalog_mode: str = "errorifexists") -> DataFrame:
    """Place names ``(line_no, name)`` to a station catalog of exact matches.

    The catalog CSV is written to ``catalog_path`` (pass
    ``catalog_mode="overwrite"`` to replace an earlier catalog there); names
    whose search raised are appended to the failure log for a later retry.
    Returns the catalog as written.
    """
    searches = _materialise(spark, search_locations(names, url, api_key, transport),
                            os.path.join(work_path, "search_replies"))
    catalog = R.exact_city_matches(R.search_candidates(searches)).select(*CATALOG_COLUMNS)
    write_stations(catalog, catalog_path, catalog_mode)
    append_lines(R.failed_lookups(searches), "name", failure_log)
    return read_stations(spark, catalog_path)


def collect_observations(spark: SparkSession, stations: DataFrame, url: str, archive_path: str,
                         work_path: str, api_key: str | None = None,
                         transport: HttpTransport | None = None) -> DataFrame:
    """Poll every catalog row once and append the tagged replies to the archive.

    A failed request only leaves its own station out of this sweep.
    Returns the tagged messages appended.
    """
    replies = _materialise(spark, fetch_observations(stations, url, api_key, transport),
                           os.path.join(work_path, "poll_replies"))
    tagged = R.attach_address(R.successful_responses(replies))
    append_archive(tagged, archive_path)
    return tagged


def current_conditions(spark: SparkSession, names: DataFrame, search_url: str, observation_url: str,
                       work_path: str, api_key: str | None = None,
                       transport: HttpTransport | None = None) -> DataFrame:
    """Place names straight to the latest conditions of each exactly matching station."""
    searches = _materialise(spark, search_locations(names, search_url, api_key, transport),
                            os.path.join(work_path, "search_replies"))
    matches = R.exact_city_matches(R.search_candidates(searches))
    targets = matches.select("pwsId", "address").distinct()
    polls = _materialise(spark, fetch_observations(targets, observation_url, api_key, transport),
                         os.path.join(work_path, "poll_replies"))
    latest = R.latest_reports(R.successful_responses(polls)).withColumnRenamed("station_id", "pwsId")
    out = matches.join(latest, "pwsId", "left")
    return out.select("request_id", "position", "query", "pwsId", "address", "requested_at",
                      "obs_time_utc", "temp", "humidity", "wind_speed")


def load_stations(spark: SparkSession, csv_path: str, sink: TableSink, compat: bool = False) -> DataFrame:
    """Load a catalog CSV into the station table.

    Typed by default; ``compat`` loads the legacy way, eight text columns
    with the header line kept as a data row.  Returns the rows loaded.
    """
    from stationflow.sources.files import read_csv_raw

    rows = read_csv_raw(spark, csv_path) if compat else read_stations(spark, csv_path)
    sink.write(rows)
    return rows


def backfill(spark: SparkSession, archive_path: str, topics: list[str], servers: str | None = None) -> DataFrame:
    """Every message archived under ``archive_path`` as one unkeyed record per
    topic; published in bulk when ``servers`` names a broker."""
    from stationflow.operators.archive import archived_messages
    from stationflow.sources.files import read_archive_files

    messages = archived_messages(read_archive_files(spark, archive_path))
    records = messages.select(F.explode(F.array(*[F.lit(t) for t in topics])).alias("topic"),
                              F.col("value_text").alias("value"))
    if servers:
        from stationflow.sinks.broker import publish

        publish(records, servers)
    return records
