import datetime
import json
import math

from pyspark.sql import functions as F

from stationflow.operators import forecast
from stationflow.operators.history import observation_history
from stationflow.plans import observations as jobs
from stationflow.plans import streams
from stationflow.schemas import BROKER_RECORD

SPLIT = 1_709_251_200


def _text(*elements):
    return json.dumps({"observations": [None if e is None else {"stationID": e[0], "epoch": e[1], "imperial": {"temp": e[2]}}
                                        for e in elements]})


def test_every_element_of_every_source_counts(spark):
    day = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    records = spark.createDataFrame([
        ("wind", 0, 5, day + datetime.timedelta(hours=1), None, _text(("A", 1, 11.0)).encode()),
        ("wind", 0, 6, day, None, _text(("B", 1, 20.0), ("A", 1, None), ("A", 1, 12.0)).encode()),
        ("wind", 0, 7, day, None, b"\xff"), ("wind", 0, 8, day, None, None)], BROKER_RECORD)
    replies = spark.createDataFrame([
        (9, 200, _text(("C", 1, 31.0), None)), (4, 200, _text(("C", 1, 32.0), ("A", 1, 33.0))), (1, 500, _text(("C", 1, 34.0))),
        (2, 200, None), (3, 200, "[1]")], "request_id long, status int, body string")
    files = spark.createDataFrame([
        ("b", _text(("D", 1, 41.0)) + _text(("D", 2, 42.0))), ("a", f'[{_text(("D", 1, 43.0))}, {_text(("C", 1, 44.0), (None, 1, 45.0))}]'),
        ("c", ""), ("d", None)], "path string, content string")
    got = {(r.station_id, r.epoch): (r.n_messages, r.n_polls, r.n_archived, r.temp)
           for r in observation_history(records, replies, files).collect()}
    # The first recording counts even where its reading is missing.
    assert got == {("A", 1): (3, 1, 0, None), ("B", 1): (1, 0, 0, 20.0), ("C", 1): (0, 2, 1, 32.0),
                   ("D", 1): (0, 0, 2, 43.0), ("D", 2): (0, 0, 1, 42.0)}


def test_history_of_a_second_run_is_the_same(spark, odd_dir, tmp_path):
    runs = [sorted(map(repr, jobs.observation_history(spark, odd_dir, str(tmp_path / "history")).collect())) for _ in range(2)]
    assert runs[0] == runs[1]
    counted = jobs.dedupe_observations(spark, odd_dir).select("station_id", "epoch")
    history = spark.read.parquet(str(tmp_path / "history"))
    assert counted.join(history.where("n_messages > 0"), ["station_id", "epoch"], "left_anti").isEmpty()


def test_forecast_beats_the_station_mean(spark, mid_dir):
    found = jobs.temperature_forecast(spark, mid_dir)
    obs = jobs.dedupe_observations(spark, mid_dir).where("temp is not null and not isnan(temp)")
    assert found.count() == obs.where(F.col("epoch") >= SPLIT).count()
    assert found.where("predicted_temp is null or isnan(predicted_temp)").isEmpty()
    old = obs.where(F.col("epoch") < SPLIT)
    overall = old.agg(F.avg("temp")).first()[0]
    both = found.join(old.groupBy("station_id").agg(F.avg("temp").alias("mean")), "station_id", "left")
    error = lambda c: F.sqrt(F.avg((F.col("temp") - c) ** 2))
    ours, base = both.agg(error(F.col("predicted_temp")), error(F.coalesce("mean", F.lit(overall)))).first()
    assert ours < 0.6 * base


def test_new_stations_and_broken_clocks_get_a_number(spark, tmp_path):
    schema = "station_id string, epoch long, lon float, temp float"
    old = [("A", SPLIT - 3600 * i, 10.0, 40.0 + i % 24) for i in range(1, 200)] + [("B", -10**15, None, 50.0)]
    new = [("A", SPLIT, None, 1.0), ("new", SPLIT + 5, float("nan"), 2.0), ("A", 4_070_908_800_000_000, 500.0, 3.0), ("A", SPLIT + 9, 1.0, None)]
    path = str(tmp_path / "model")
    assert forecast.train(spark.createDataFrame(old + new, schema), SPLIT, path)
    got = forecast.predict(spark, spark.createDataFrame(old + new, schema), SPLIT, path).collect()
    assert len(got) == 3 and all(math.isfinite(r.predicted_temp) and -50 < r.predicted_temp < 150 for r in got)
    assert not forecast.train(spark.createDataFrame(new, schema), SPLIT, str(tmp_path / "none"))


def test_compacted_stream_tables_hold_every_observation(spark, small_dir):
    rows = streams.compact_stream_tables(spark, small_dir)
    sums = {r.table_name: (r.n_rows, r.n_obs) for r in rows.groupBy("table_name").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_obs").alias("n_obs")).collect()}
    obs = jobs.dedupe_observations(spark, small_dir)
    n, stations = obs.count(), obs.select("station_id").distinct().count()
    assert sums["hourly_station_weather"][1] == sums["station_sessions"][1] == n
    assert sums["latest_conditions_upsert"] == (stations, stations)
