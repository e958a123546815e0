"""Observation-level reports over flat rows.

Most reports start from ``dedupe_observations``: one row per station and
observation time, so a message re-sent by a poller, retried by a producer
or copied to several topics counts once.  Groupings use built-in
aggregates, which combine partially before the shuffle; a hot station
therefore sends one partial row per task, not all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.convert import event_date, seconds_between, utc_date, utc_hour
from stationflow.operators.messages import WIDE_COLUMNS, flatten_records

#: Columns a deduplicated observation carries, after its key.
DEDUPE_COLUMNS = ["topic", "partition", "offset", "timestamp", "obs_time_local", "country",
                  "city", "lat", "lon", "qc_status", "temp", "heat_index", "dewpt", "humidity",
                  "pressure", "wind_speed", "wind_gust", "precip_total"]


def valued(c: str):
    """The column with NaN turned into NULL, so aggregates skip both."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def keyed_observations(records: DataFrame, keep_value: bool = False,
                       columns: tuple[str, ...] = ()) -> DataFrame:
    """Flat rows of all topics that carry a station id and an epoch, with
    the record identity, broker time and the wide ``columns`` asked for."""
    keep = ("topic", "partition", "offset", "timestamp") + (("value",) if keep_value else ())
    flat = flatten_records(records, keep=keep, columns=["station_id", "epoch", *columns])
    return flat.where(F.col("station_id").isNotNull() & F.col("epoch").isNotNull())


def dedupe_observations(records: DataFrame, values: tuple[str, ...] | None = None) -> DataFrame:
    """One row per distinct (station_id, epoch): the earliest arrival.

    The earliest is the least (timestamp, topic, partition, offset); all its
    columns are kept and ``n_copies`` counts the records with that key.  The
    result is the same whatever records are repeated or copied.

    A report that reads few columns names them as ``values``; only those are
    parsed and shuffled.  Which record is kept does not depend on them.
    """
    arrival = ["timestamp", "topic", "partition", "offset"]
    kept = DEDUPE_COLUMNS if values is None else ["topic", "partition", "offset", "timestamp", *values]
    flat = keyed_observations(records, columns=tuple(c for c in kept if c in WIDE_COLUMNS))
    ordered = arrival + [c for c in kept if c not in arrival]
    earliest = F.min(F.struct(*[F.col(c) for c in ordered])).alias("first")
    grouped = flat.groupBy("station_id", "epoch").agg(earliest, F.count(F.lit(1)).alias("n_copies"))
    return grouped.select("station_id", "epoch",
                          *[F.col(f"first.{c}").alias(c) for c in kept], "n_copies")


def daily_temperature_extremes(obs: DataFrame) -> DataFrame:
    """Per station and local day: lowest and highest temperature, and the
    earliest epoch at which the highest was seen."""
    rows = obs.where(F.col("temp").isNotNull() & ~F.isnan("temp")
                     & F.col("obs_time_local").isNotNull())
    rows = rows.withColumn("local_date", event_date(F.col("obs_time_local")))
    top = F.max(F.struct(F.col("temp"), (-F.col("epoch")).alias("neg_epoch")))
    out = rows.groupBy("station_id", "local_date").agg(
        F.min("temp").alias("min_temp"), top.alias("top"), F.count(F.lit(1)).alias("n_obs"))
    return out.select("station_id", "local_date", "min_temp",
                      F.col("top.temp").alias("max_temp"),
                      (-F.col("top.neg_epoch")).alias("max_temp_epoch"), "n_obs")


def daily_precipitation(obs: DataFrame) -> DataFrame:
    """Per station and local day, the day total: the greatest running total."""
    rows = obs.where(F.col("obs_time_local").isNotNull())
    rows = rows.withColumn("local_date", event_date(F.col("obs_time_local")))
    return rows.groupBy("station_id", "local_date").agg(
        F.max(valued("precip_total")).alias("precip_in"), F.count(F.lit(1)).alias("n_obs"))


def daily_wind_peaks(obs: DataFrame) -> DataFrame:
    """Per station and UTC day: strongest gust and highest sustained speed."""
    rows = obs.withColumn("obs_date", utc_date(F.col("epoch")))
    return rows.groupBy("station_id", "obs_date").agg(
        F.max(valued("wind_gust")).alias("max_gust"),
        F.max(valued("wind_speed")).alias("max_speed"),
        F.count(F.lit(1)).alias("n_obs"))


def country_hourly_rollup(obs: DataFrame) -> DataFrame:
    """Counts and mean temperature by (country, UTC hour), by country and
    overall; ``level`` is 2, 1 or 0 for the three groupings.

    Rows are first reduced to one per (country, hour, station), so the
    grouping-set expansion and the distinct station count work on that
    much smaller frame instead of on every observation.
    """
    rows = obs.select("country", utc_hour(F.col("epoch")).alias("hour_start"),
                      "station_id", valued("temp").cast("double").alias("temp"))
    per_station = rows.groupBy("country", "hour_start", "station_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("temp").alias("t_sum"), F.count("temp").alias("t_n"))
    out = per_station.rollup("country", "hour_start").agg(
        F.grouping_id().alias("gid"),
        F.sum("n").alias("n_obs"),
        F.countDistinct("station_id").alias("n_stations"),
        F.sum("t_sum").alias("t_sum"), F.sum("t_n").alias("t_n"))
    level = (F.lit(2) - F.col("gid").bitwiseAND(1) - F.shiftright(F.col("gid"), 1)).cast("int")
    avg_temp = F.when(F.col("t_n") > 0, F.col("t_sum") / F.col("t_n"))
    return out.select(level.alias("level"), "country", "hour_start", F.col("n_obs").cast("long"),
                      "n_stations", avg_temp.alias("avg_temp"))


def approx_distinct_stations_hourly(keyed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of reporting stations per UTC hour.

    The sketch has a fixed size per hour, so the partial aggregate shuffled
    per task is small no matter how many records a station sends.
    """
    rows = keyed.select(utc_hour(F.col("epoch")).alias("hour_start"), "station_id")
    return rows.groupBy("hour_start").agg(
        F.approx_count_distinct("station_id", rsd).alias("n_stations"))


def approx_temperature_quantiles(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of temperature per country from a
    mergeable quantile sketch (rank error about 1/accuracy)."""
    rows = obs.where(F.col("temp").isNotNull() & ~F.isnan("temp"))
    q = F.percentile_approx("temp", [0.5, 0.9], accuracy)
    out = rows.groupBy("country").agg(F.count(F.lit(1)).alias("n_obs"), q.alias("q"))
    return out.select("country", "n_obs", F.col("q")[0].cast("float").alias("p50"),
                      F.col("q")[1].cast("float").alias("p90"))


def temperature_outliers(obs: DataFrame, min_rows: int = 30, z_limit: float = 4.0) -> DataFrame:
    """Observations more than ``z_limit`` population deviations from their
    station's mean temperature, for stations with at least ``min_rows``.

    The station statistics are one small row per station; Spark joins them
    back by station id (broadcast when the runtime size allows, otherwise a
    shuffle join whose skewed partitions adaptive execution splits).
    """
    rows = obs.where(F.col("temp").isNotNull() & ~F.isnan("temp")).select("station_id", "epoch", "temp")
    t = F.col("temp").cast("double")
    stats = rows.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(t).alias("station_mean"),
        F.stddev_pop(t).alias("station_sd"))
    stats = stats.where((F.col("n") >= min_rows) & (F.col("station_sd") > 0)).drop("n")
    joined = rows.join(stats, "station_id")
    z = (F.col("temp").cast("double") - F.col("station_mean")) / F.col("station_sd")
    return (joined.withColumn("z", z).where(F.abs(F.col("z")) > z_limit)
            .select("station_id", "epoch", "temp", "station_mean", "station_sd", "z"))


def top_gusty_stations(obs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations with the strongest gust in each country.

    The ranking window sees one row per station, not one per observation.
    """
    rows = obs.where(F.col("wind_gust").isNotNull() & ~F.isnan("wind_gust"))
    per_station = rows.groupBy("country", "station_id").agg(F.max("wind_gust").alias("max_gust"))
    w = Window.partitionBy("country").orderBy(F.col("max_gust").desc(), F.col("station_id").asc())
    ranked = per_station.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("country", "rank", "station_id", "max_gust")


def qc_summary(obs: DataFrame) -> DataFrame:
    """Per station, the counts of each quality-control status and the failing share."""
    qc = F.col("qc_status")
    out = obs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.count(F.when(qc == 1, 1)).alias("n_pass"),
        F.count(F.when(qc == 0, 1)).alias("n_unchecked"),
        F.count(F.when(qc == -1, 1)).alias("n_fail"),
        F.count(F.when(qc.isNull(), 1)).alias("n_missing"))
    return out.withColumn("fail_share", F.col("n_fail") / F.col("n_obs"))


def dewpoint_above_temperature(obs: DataFrame) -> DataFrame:
    """Observations whose dew point exceeds the air temperature."""
    ok = (F.col("dewpt").isNotNull() & ~F.isnan("dewpt")
          & F.col("temp").isNotNull() & ~F.isnan("temp"))
    return obs.where(ok & (F.col("dewpt") > F.col("temp"))).select("station_id", "epoch", "temp", "dewpt")


def station_daily_counts(keyed: DataFrame) -> DataFrame:
    """Per station and UTC day: raw records and distinct observation times."""
    rows = keyed.withColumn("obs_date", utc_date(F.col("epoch")))
    return rows.groupBy("station_id", "obs_date").agg(
        F.count(F.lit(1)).alias("n_records"), F.countDistinct("epoch").alias("n_obs"))


def repeated_observations(keyed_with_value: DataFrame) -> DataFrame:
    """Observations received more than once: how often, on how many topics,
    in how many payload variants and over what broker time span."""
    # Digests stand for the payloads, which would otherwise cross the shuffle.
    rows = keyed_with_value.select("station_id", "epoch", "topic", "timestamp", F.sha2("value", 256).alias("payload"))
    out = rows.groupBy("station_id", "epoch").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("topic").alias("n_topics"),
        F.countDistinct("payload").alias("n_distinct_values"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))
    return out.where(F.col("n_records") >= 2)


def arrival_delay_stats(obs: DataFrame, late_s: int = 3600) -> DataFrame:
    """Per station and UTC day: how late observations reach the broker."""
    rows = obs.select("station_id", utc_date(F.col("epoch")).alias("obs_date"),
                      seconds_between(F.col("timestamp"), F.col("epoch")).alias("delay"))
    return rows.groupBy("station_id", "obs_date").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.count(F.when(F.col("delay") > late_s, 1)).alias("n_late"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("n_ahead"),
        F.max("delay").alias("max_delay_s"),
        F.min("delay").alias("min_delay_s"))


def late_observations(flat: DataFrame, lateness_s: int = 3600) -> DataFrame:
    """Records that reached the broker more than ``lateness_s`` after observation.

    ``delay_s`` is rounded down, so at the limit itself a fraction of a
    second in the broker time decides.
    """
    rows = flat.where(F.col("epoch").isNotNull()).select(
        "topic", "partition", "offset", "station_id", "epoch", "timestamp",
        seconds_between(F.col("timestamp"), F.col("epoch")).alias("delay_s"))
    fraction = F.pmod(F.unix_micros("timestamp"), F.lit(1_000_000)) > 0
    return rows.where((F.col("delay_s") > lateness_s) | ((F.col("delay_s") == lateness_s) & fraction))


def topic_offset_gaps(records: DataFrame) -> DataFrame:
    """Per topic partition: records held and offsets missing between the
    first and last one, a measure of records lost between broker and store.

    Offsets are counted once however often a record was stored.
    """
    out = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("offset").alias("n_offsets"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))
    span = F.col("last_offset") - F.col("first_offset") + F.lit(1)
    return out.withColumn("n_missing", span - F.col("n_offsets"))


def station_daily_summary(obs: DataFrame) -> DataFrame:
    """Per station and UTC day: one row with the day's weather at a glance.

    Temperature range and mean, mean humidity, strongest gust, the day's
    greatest running precipitation total and the share of observations
    that failed quality control.  NULL and NaN values are skipped.
    """
    rows = obs.withColumn("obs_date", utc_date(F.col("epoch")))
    return rows.groupBy("station_id", "obs_date").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.min(valued("temp")).alias("min_temp"),
        F.max(valued("temp")).alias("max_temp"),
        F.avg(valued("temp").cast("double")).alias("avg_temp"),
        F.avg(valued("humidity").cast("double")).alias("avg_humidity"),
        F.max(valued("wind_gust")).alias("max_gust"),
        F.max(valued("precip_total")).alias("max_precip_total"),
        (F.count(F.when(F.col("qc_status") == -1, 1)) / F.count(F.lit(1))).alias("fail_share"))


def payload_variants(records: DataFrame) -> DataFrame:
    """Station observations that came with at least two distinct payloads.

    ``differing_fields`` names the flat columns with more than one value
    among an observation's records, NULL being a value of its own; it is
    empty if the payloads differ in writing only.
    """
    fields = sorted(c for c in WIDE_COLUMNS if c not in ("station_id", "epoch"))
    flat = keyed_observations(records, keep_value=True, columns=tuple(fields))
    rows = flat.select("station_id", "epoch", *fields, F.sha2("value", 256).alias("payload"))
    sides = [f(c).alias(f"{side}_{c}") for c in fields for side, f in (("least", F.min), ("most", F.max), ("n", F.count))]
    per_key = rows.groupBy("station_id", "epoch").agg(
        F.count(F.lit(1)).alias("n_records"), F.countDistinct("payload").alias("n_payloads"), *sides)
    missing = lambda c: (F.col(f"n_{c}") > 0) & (F.col(f"n_{c}") < F.col("n_records"))
    differs = [F.when(missing(c) | (F.col(f"least_{c}") != F.col(f"most_{c}")), F.lit(c)) for c in fields]
    return per_key.where(F.col("n_payloads") >= 2).select(
        "station_id", "epoch", "n_records", "n_payloads", F.array_compact(F.array(*differs)).alias("differing_fields"))
