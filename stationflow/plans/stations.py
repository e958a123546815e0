"""Jobs over the station catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import stations as ST
from stationflow.operators.observations import dedupe_observations
from stationflow.operators import coverage, nearest, spelling
from stationflow.operators.names import clean_names
from stationflow.operators.responses import exact_city_matches, search_candidates
from stationflow.session import new_work_dir
from stationflow.sinks.files import write_stations
from stationflow.sinks.tables import TableSink
from stationflow.sources.files import read_csv_raw, read_stations
from stationflow.sources.tables import read_records, read_table


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_catalog")


def poll_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and address of every catalog row: the targets of one sweep."""
    return ST.poll_targets(_catalog(spark, data_dir))


def station_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids the catalog lists under more than one address."""
    return ST.station_id_conflicts(_catalog(spark, data_dir))


def address_city_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows whose address does not begin with their own city."""
    return ST.address_city_mismatch(_catalog(spark, data_dir))


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids linked through shared addresses or location ids, grouped."""
    return ST.station_identity_groups(spark, _catalog(spark, data_dir))


def station_neighbors(spark: SparkSession, data_dir: str, radius_km: float = 5.0) -> DataFrame:
    """Pairs of stations within ``radius_km`` of each other."""
    return ST.station_neighbors(_catalog(spark, data_dir), radius_km)


def station_csv_round_trip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the catalog as CSV with header, then read it back typed."""
    path = path or new_work_dir(spark, "station-catalog-csv")
    write_stations(_catalog(spark, data_dir), path, mode="overwrite")
    return read_stations(spark, path)


def load_stations(spark: SparkSession, data_dir: str, sink: TableSink | None = None) -> DataFrame:
    """Append the typed catalog to the ``station_sample`` table.

    Without a database sink the table is a file table in the work folder.
    Returns the table's rows as read back.
    """
    sink = sink or TableSink("station_sample", path=new_work_dir(spark, "station_sample"))
    sink.write(_catalog(spark, data_dir))
    return sink.read(spark)


def load_stations_compat(spark: SparkSession, data_dir: str, sink: TableSink | None = None) -> DataFrame:
    """Load the catalog CSV in the legacy layout: eight text columns,
    the header line kept as a data row."""
    path = new_work_dir(spark, "station-catalog-csv")
    write_stations(_catalog(spark, data_dir), path)
    sink = sink or TableSink("station_sample", path=new_work_dir(spark, "station_sample_raw"))
    sink.write(read_csv_raw(spark, path))
    return sink.read(spark)


def merge_station_catalog(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The catalog with newly found stations merged in, also written as CSV.

    An existing file is replaced only after the merge is complete.
    """
    found = exact_city_matches(search_candidates(read_table(spark, data_dir, "search_responses")))
    merged_path = new_work_dir(spark, "merged-catalog")
    ST.merge_catalog(_catalog(spark, data_dir), found).write.parquet(merged_path)
    merged = spark.read.parquet(merged_path)
    write_stations(merged, path or new_work_dir(spark, "station-catalog-csv"), mode="overwrite")
    return merged


def unknown_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting station ids missing from the catalog."""
    obs = dedupe_observations(read_records(spark, data_dir), ())
    return coverage.unknown_stations(obs, _catalog(spark, data_dir))


def silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog stations that never reported."""
    obs = dedupe_observations(read_records(spark, data_dir), ())
    return coverage.silent_stations(obs, _catalog(spark, data_dir))


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose reported country or position disagrees with the catalog."""
    obs = dedupe_observations(read_records(spark, data_dir), ("country", "lat", "lon"))
    return coverage.catalog_drift(obs, _catalog(spark, data_dir))


def country_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog country: stations listed, stations reporting, observations."""
    obs = dedupe_observations(read_records(spark, data_dir), ())
    return coverage.country_station_coverage(obs, _catalog(spark, data_dir))


def fetch_observations_live(spark: SparkSession, data_dir: str, partitions: int = 64) -> DataFrame:
    """Call the observation service once per catalog row, across the cluster.

    The endpoint and key come from the session settings
    ``stationflow.observations.url`` and ``stationflow.observations.key``;
    without an endpoint every row records that no call was made.  The calls
    are spread over ``partitions`` tasks.
    """
    from stationflow.sources.services import fetch_observations

    url = spark.conf.get("stationflow.observations.url", None)
    key = spark.conf.get("stationflow.observations.key", None)
    return fetch_observations(_catalog(spark, data_dir), url, key, partitions=partitions)


def neighbor_temperature_disagreement(spark: SparkSession, data_dir: str,
                                      max_diff_f: float = 10.0) -> DataFrame:
    """Neighbouring stations (within 5 km) whose same-hour mean temperatures
    differ by more than ``max_diff_f`` °F."""
    catalog = _catalog(spark, data_dir)
    obs = dedupe_observations(read_records(spark, data_dir), ("temp",))
    return coverage.neighbor_temperature_disagreement(obs, ST.station_neighbors(catalog), max_diff_f)


def temperature_at_places(spark: SparkSession, data_dir: str, at: int = 1_709_251_200, max_age_s: int = 86_400, k: int = 5) -> DataFrame:
    """The temperature at every catalog location at a time, from the ``k`` nearest other stations."""
    obs = dedupe_observations(read_records(spark, data_dir), ("temp", "lat", "lon"))
    return nearest.temperature_at_places(_catalog(spark, data_dir), obs, at, max_age_s, k)


def correct_place_names(spark: SparkSession, data_dir: str, max_edits: int = 2) -> DataFrame:
    """The catalog city probably meant by each listed name that matches none exactly."""
    return spelling.suggest_cities(clean_names(read_table(spark, data_dir, "city_names")), _catalog(spark, data_dir), max_edits)
