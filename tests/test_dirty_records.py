"""Records with one bad value: they must not harm the records around them.

All payloads are made up for the tests.
"""
import datetime
import json

from pyspark.sql import functions as F

from stationflow.functions.convert import date_prefix
from stationflow.functions.json import is_json_object
from stationflow.operators import messages as M
from stationflow.operators import observations as O
from stationflow.operators.responses import search_candidates
from stationflow.sources.broker import read_recorded_stream
from stationflow.streaming import upsert

from .conftest import records_frame

START = 1_704_067_200
DRAIN = {"availableNow": True}


def _message(station, epoch, temp=50.0):
    return json.dumps({"observations": [{"stationID": station, "epoch": epoch, "imperial": {"temp": temp}}], "city": "C"}).encode()


def _stream(spark, tmp_path, batches):
    for i, values in enumerate(batches):
        records_frame(spark, values, start_ts=START + 7200 * (i + 1)).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    return lambda: read_recorded_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)


def test_earliest_copy_stays_whatever_was_read_first(spark, tmp_path):
    table = upsert.latest_table(str(tmp_path / "latest"))
    for batch, start in enumerate((START + 500, START + 100)):
        rows = M.flatten_records(records_frame(spark, [_message("S", START)], start_ts=start), columns=[
            c for c in upsert.LATEST_COLUMNS if c != "timestamp"])
        table.put(upsert.in_slices(rows), batch)
    got = upsert.current_conditions(spark, table).select(F.unix_seconds("timestamp")).collect()
    assert [r[0] for r in got] == [START + 100]


def test_an_epoch_in_microseconds_stops_no_report(spark):
    good = [_message("S", START), _message("S", START + 90_000)]
    clean, dirty = (O.dedupe_observations(records_frame(spark, v)) for v in (good, [*good, _message("T", START * 1_000_000)]))
    for report in (O.daily_wind_peaks, O.arrival_delay_stats, O.station_daily_summary, O.country_hourly_rollup):
        rows = [set(map(repr, report(obs).where("true" if report is O.country_hourly_rollup else "station_id = 'S'").collect()))
                for obs in (clean, dirty)]
        assert report is O.country_hourly_rollup and len(rows[1]) >= len(rows[0]) or rows[0] == rows[1]


def test_a_fraction_of_a_second_decides_at_the_limit(spark):
    at = lambda micros: datetime.datetime.fromtimestamp(START + 3600, datetime.timezone.utc).replace(microsecond=micros)
    rows = spark.createDataFrame([("t", 0, i, "S", START, at(m)) for i, m in enumerate((0, 500_000))],
                                 "topic string, partition int, offset long, station_id string, epoch long, timestamp timestamp")
    assert [(r.offset, r.delay_s) for r in O.late_observations(rows).collect()] == [(1, 3600)]


def test_only_one_whole_object_is_a_message(spark):
    texts = ['{"a": 1}', ' {"a": {"b": 2}} \n', '{"a": 1}{"b": 2}', '{"a": 1} {"b": 2}', '{"a": 1}}', '{"a": 1} x }', "[1]", "{", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(is_json_object(F.col("t"))).collect()
    assert [r[0] for r in rows] == [True, True] + [False] * 7
    one = _message("S", 5)
    flat = M.flat_observations(records_frame(spark, [one, one + one, one + b"}", one[:-1] + b', "x": "}{"}'])).collect()
    assert [r.station_id for r in sorted(flat, key=lambda r: r.offset)] == ["S", None, None, "S"]


def test_partial_dates_are_no_dates(spark):
    rows = spark.createDataFrame([(t,) for t in ("2024-01-05T10:00:00Z", "2024-01", "2024", "2024-13-01", None)], "t string")
    assert [r[0] for r in rows.select(date_prefix(F.col("t"))).collect()] == [datetime.date(2024, 1, 5), None, None, None, None]


def test_a_mistyped_element_empties_only_its_slot(spark):
    body = json.dumps({"location": {"pwsId": ["A", 5, "C"], "latitude": [1.5, "x", 3], "city": ["q"]}})
    rows = spark.createDataFrame([(1, "q", 200, body), (2, "q", 200, body + " trailing"), (3, "q", 200, body + "{}")],
                                 "request_id long, query string, status int, body string")
    got = [(r.request_id, r.position, r.pwsId, r.latitude, r.city) for r in search_candidates(rows).collect()]
    assert sorted(got) == [(1, 0, "A", 1.5, "q"), (1, 1, None, None, None), (1, 2, "C", 3.0, None)]


def test_containers_in_text_fields_are_null_and_text_like_them_stays(spark):
    fields = {"stationID": "S", "epoch": 5, "neighborhood": {"a": 1}, "uv": [1], "softwareType": [1, 2], "country": '{"x": 1}',
              "solarRadiation": "[odd]", "obsTimeLocal": {}, "realtimeFrequency": 1.5}
    flat = M.flat_observations(records_frame(spark, [json.dumps({"observations": [fields], "city": '["C"]'}).encode(),
                                                     json.dumps({"observations": [{**fields, "stationID": ["S"]}], "city": {"C": 1}}).encode()]))
    first, second = flat.orderBy("offset").collect()
    assert [first[c] for c in ("station_id", "neighborhood", "uv", "software_type", "country", "solar_radiation", "obs_time_local",
                               "realtime_frequency", "city")] == ["S", None, None, None, '{"x": 1}', "[odd]", None, "1.5", '["C"]']
    assert second.station_id is None and second.city is None and second.country == '{"x": 1}'


def test_nothing_may_stand_behind_a_message(spark):
    one = _message("S", 5)
    values = [one + b" x }", one + b", }", one + b" 1 }", one + b" \n", one[:-1] + b', "x": "} x }"}']
    assert [r.station_id for r in M.flat_observations(records_frame(spark, values)).orderBy("offset").collect()] == [None] * 3 + ["S"] * 2
    assert [r.is_corrupt for r in M.parse_messages(records_frame(spark, values)).orderBy("offset").collect()] == [True] * 3 + [False] * 2
