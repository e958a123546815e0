"""Jobs over the recorded broker records (``weather_messages``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.convert import city_name, event_date
from stationflow.operators import analogs, climate, forecast, history, periods, rain, regular, revisions
from stationflow.operators import messages as M
from stationflow.operators import observations as O
from stationflow.operators import subjects as S
from stationflow.operators import timeline
from stationflow.session import new_work_dir
from stationflow.sources.tables import read_records, read_table

ID = ["topic", "partition", "offset"]


def _records(spark: SparkSession, data_dir: str, topics: list[str] | None = None) -> DataFrame:
    return read_records(spark, data_dir, topics)


def _dedupe(spark: SparkSession, data_dir: str, *values: str) -> DataFrame:
    """Deduplicated observations with just the ``values`` a report reads."""
    return O.dedupe_observations(_records(spark, data_dir), values)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record as UTF-8 text with its broker time."""
    return M.decode_messages(_records(spark, data_dir))


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record parsed against the message schema, malformed ones flagged."""
    return M.parse_messages(_records(spark, data_dir))


def expand_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's observations, nested as they came, and its city."""
    return M.expand_message(_records(spark, data_dir))


def flat_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record flattened to the city and the first observation's fields."""
    return M.flat_observations(_records(spark, data_dir))


def flat_observations_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat rows with heat index and dew point copying the temperature, as
    legacy tables have them."""
    return M.flat_observations(_records(spark, data_dir), compat=True)


def observations_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 26-column wide table of the temperature topic."""
    flat = M.flatten_records(_records(spark, data_dir, ["temperature"]), keep=("timestamp",))
    return S.observations_wide(flat)


def observations_wide_timestamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table with the broker time as last column."""
    flat = M.flatten_records(_records(spark, data_dir, ["temperature"]), keep=("timestamp",))
    return S.observations_wide(flat, with_timestamp=True)


def to_celsius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and heat index of every record in whole degrees Celsius."""
    flat = M.flatten_records(_records(spark, data_dir), keep=tuple(ID), columns=["temp", "heat_index"])
    return S.to_celsius(flat)


def city_name_from_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """The short city name before the first ", " of each message's address."""
    flat = M.flatten_records(_records(spark, data_dir), keep=tuple(ID), columns=["city"])
    return flat.select(*ID, "city", city_name(F.col("city")).alias("city_name"))


def event_date_from_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The local date text before the first space of the local time."""
    flat = M.flatten_records(_records(spark, data_dir), keep=tuple(ID), columns=["obs_time_local"])
    return flat.select(*ID, "obs_time_local", event_date(F.col("obs_time_local")).alias("event_date"))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Celsius temperature rows with a value in every column."""
    return S.drop_incomplete(S.temperature_sample(_records(spark, data_dir, ["temperature"])))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature-topic messages re-serialised to JSON with nulls kept."""
    records = _records(spark, data_dir, ["temperature"])
    parsed = M.with_message(records)
    objects = parsed.where(M.is_object(F.col(M.TEXT), F.col(M.MESSAGE)))
    expanded = objects.select("partition", "offset",
                              F.col(f"{M.MESSAGE}.observations").alias("observations"),
                              F.col(f"{M.MESSAGE}.city").alias("city"))
    return M.encode_messages(expanded)


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct station observation, earliest arrival kept."""
    return O.dedupe_observations(_records(spark, data_dir))


def daily_temperature_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and local day: lowest and highest temperature and when the highest was seen."""
    return O.daily_temperature_extremes(_dedupe(spark, data_dir, "obs_time_local", "temp"))


def daily_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and local day: the day's precipitation total from the running totals."""
    return O.daily_precipitation(_dedupe(spark, data_dir, "obs_time_local", "precip_total"))


def daily_wind_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC day: strongest gust and highest sustained speed."""
    return O.daily_wind_peaks(_dedupe(spark, data_dir, "wind_gust", "wind_speed"))


def country_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations and mean temperature by country and UTC hour, with subtotals and a total."""
    return O.country_hourly_rollup(_dedupe(spark, data_dir, "country", "temp"))


def approx_distinct_stations_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of reporting stations per UTC hour (HyperLogLog)."""
    return O.approx_distinct_stations_hourly(O.keyed_observations(_records(spark, data_dir)))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile temperature per country."""
    return O.approx_temperature_quantiles(_dedupe(spark, data_dir, "country", "temp"))


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations far (over 4 deviations) from their station's usual temperature."""
    return O.temperature_outliers(_dedupe(spark, data_dir, "temp"))


def top_gusty_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stations with the strongest gust in each country."""
    return O.top_gusty_stations(_dedupe(spark, data_dir, "country", "wind_gust"))


def qc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: counts of each quality-control status and the failing share."""
    return O.qc_summary(_dedupe(spark, data_dir, "qc_status"))


def dewpoint_above_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physically inconsistent observations: dew point above air temperature."""
    return O.dewpoint_above_temperature(_dedupe(spark, data_dir, "temp", "dewpt"))


def station_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC day: raw records and distinct observations (load and re-sending)."""
    return O.station_daily_counts(O.keyed_observations(_records(spark, data_dir)))


def repeated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations received more than once: how often, on which topics, over what time."""
    return O.repeated_observations(O.keyed_observations(_records(spark, data_dir), keep_value=True))


def arrival_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC day: broker arrival delays, late and ahead-of-time counts."""
    return O.arrival_delay_stats(_dedupe(spark, data_dir))


def late_observations(spark: SparkSession, data_dir: str, lateness_s: int = 3600) -> DataFrame:
    """Records that reached the broker more than ``lateness_s`` after observation."""
    flat = M.flatten_records(_records(spark, data_dir), columns=["station_id", "epoch"])
    return O.late_observations(flat, lateness_s)


def reporting_gaps(spark: SparkSession, data_dir: str, gap_s: int = 3600) -> DataFrame:
    """Outages: silences longer than ``gap_s`` between consecutive observations of a station."""
    return timeline.reporting_gaps(_dedupe(spark, data_dir), gap_s)


def message_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic counts of empty, corrupt, non-object and odd-shaped records."""
    return M.message_outcome_counts(_records(spark, data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Split records into a quarantine table (with reasons) and a clean table
    holding the flat rows of every other record; returns the quarantine as
    written.

    Both tables are partitions (``kind=quarantine``, ``kind=clean``) of one
    output written in a single pass, so every record is parsed once;
    ``clean_observations`` reads the other partition.
    """
    from stationflow.session import new_work_dir

    path = path or new_work_dir(spark, "checked-records")
    M.split_records(_records(spark, data_dir)).write.partitionBy("kind").parquet(path)
    written = spark.read.parquet(path)
    return written.where(F.col("kind") == M.QUARANTINE).select(*ID, "timestamp", "reason", "value")


def clean_observations(spark: SparkSession, path: str) -> DataFrame:
    """The clean partition written by ``quarantine_bad_messages``: flat rows."""
    written = spark.read.parquet(path)
    return written.where(F.col("kind") == M.CLEAN).select(*ID, "timestamp", *M.WIDE_COLUMNS)


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records held and offsets missing in the recording."""
    return O.topic_offset_gaps(_records(spark, data_dir))


def station_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC day: temperature, humidity, gust, precipitation and QC at a glance."""
    return O.station_daily_summary(_dedupe(spark, data_dir, "temp", "humidity", "wind_gust", "precip_total", "qc_status"))


def station_pressure_tendency(spark: SparkSession, data_dir: str, tolerance_s: int = 1800) -> DataFrame:
    """Pressure change over three hours at each station observation."""
    return climate.pressure_tendency(_dedupe(spark, data_dir, "pressure"), tolerance_s)


def monthly_climate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month: temperatures, frost and degree days, precipitation."""
    return climate.monthly_report(daily_temperature_extremes(spark, data_dir), daily_precipitation(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and wind direction: how often and how strongly it blows."""
    return climate.wind_rose(_dedupe(spark, data_dir, "windir", "wind_speed", "wind_gust"))


def duplicate_payload_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations received with different payloads, with the fields that differ."""
    records = _records(spark, data_dir).unionByName(read_records(spark, data_dir, table="revised_messages"))
    return O.payload_variants(records)


def observation_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One history from broker records, poll replies and archive files, written to ``path`` and read back.

    A table already there is replaced; the same recordings give the same table.
    """
    path = path or os.path.join(new_work_dir(spark, "history"), "observation_history")
    found = history.observation_history(_records(spark, data_dir), read_table(spark, data_dir, "poll_responses"),
                                        read_table(spark, data_dir, "archive_files"))
    found.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def temperature_forecast(spark: SparkSession, data_dir: str, split: int = 1_709_251_200) -> DataFrame:
    """The temperature predicted for every observation from ``split`` on, by a model of those before it."""
    work = new_work_dir(spark, "forecast")
    seen, model = os.path.join(work, "observations"), os.path.join(work, "model")
    _dedupe(spark, data_dir, "lon", "temp").write.parquet(seen)
    obs = spark.read.parquet(seen)
    if not forecast.train(obs, split, model):
        return spark.createDataFrame([], "station_id string, epoch long, temp float, predicted_temp double")
    return forecast.predict(spark, obs, split, model)


def period_reports(spark: SparkSession, data_dir: str, periods_: list[tuple[str, str]] = periods.FIRST_QUARTER,
                   path: str | None = None) -> DataFrame:
    """Stations and typical temperatures per country and period, from daily summaries saved at ``path``."""
    path = path or os.path.join(new_work_dir(spark, "periods"), "daily_summaries")
    periods.save_daily_summaries(_dedupe(spark, data_dir, "country", "temp"), path)
    return periods.report(spark, path, periods_)


def ten_minute_series(spark: SparkSession, data_dir: str, max_gap_s: int = 10_800) -> DataFrame:
    """Temperature, humidity and pressure of each station at every full ten minutes, short gaps filled."""
    return regular.even_series(_dedupe(spark, data_dir, "temp", "humidity", "pressure"), max_gap_s=max_gap_s)


def rain_events(spark: SparkSession, data_dir: str, radius_km: float = 50.0, within_s: int = 3600) -> DataFrame:
    """Rain reports that are close in place and time, joined into events."""
    return rain.rain_events(_dedupe(spark, data_dir, "lat", "lon", "precip_rate"), radius_km, within_s)


def similar_past_days(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each station day, the ``k`` earlier days at any station whose temperature ran most alike."""
    return analogs.similar_past_days(_dedupe(spark, data_dir, "temp", "obs_time_local"), k)


def restate_daily_reports(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The station days whose temperatures or precipitation later revisions changed, before and after.

    The report stored at ``path`` is brought up to date; a new one starts with
    the days as first received.  Only days with other figures are written.
    """
    work = new_work_dir(spark, "restated")
    table = revisions.report_table(path or os.path.join(work, "daily_report"))
    figures = revisions.daily_figures(_records(spark, data_dir), read_records(spark, data_dir, table="revised_messages"))
    figures.write.parquet(os.path.join(work, "figures"))
    figures = spark.read.schema(figures.schema).parquet(os.path.join(work, "figures"))
    changed = revisions.restated(figures)
    if table.current(spark).isEmpty():
        revisions.update(table, figures, "old")
    revisions.update(table, figures)
    return changed.select("station_id", "local_date", *[f"{side}_{c}" for c in revisions.FIGURES for side in ("old", "new")])
