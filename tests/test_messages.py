import json
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stationflow.functions.convert import fahrenheit_to_celsius
from stationflow.operators import messages as M
from stationflow.plans import observations as P
from tests.conftest import records_frame
from tests.plain import WIDE, flat_row, same


def _check_flat(spark, data_dir, compat):
    rows = pq.read_table(os.path.join(data_dir, "weather_messages.parquet")).to_pylist()
    expected = {}
    for r in rows:
        expected[(r["topic"], r["partition"], r["offset"])] = flat_row(r["value"], compat)
    job = P.flat_observations_compat if compat else P.flat_observations
    got = job(spark, data_dir).collect()
    assert len(got) == len(rows)
    for g in got:
        e = expected[(g.topic, g.partition, g.offset)]
        for c in WIDE:
            assert same(e[c], g[c]), (g.topic, g.partition, g.offset, c, e[c], g[c])


@pytest.mark.parametrize("compat", [False, True])
def test_flat_observations_match_plain_parse_on_odd_rows(spark, odd_dir, compat):
    _check_flat(spark, odd_dir, compat)


def test_flat_observations_match_plain_parse(spark, small_dir):
    _check_flat(spark, small_dir, False)


# Payloads below are made up for the test.
EDGE = [
    b'{"observations": [{"stationID": "S1", "epoch": 10, "lat": "hot", "imperial": {"temp": 50, "heatIndex": "3.5"}}], "city": "A, B, C"}',
    b'{"observations": [], "city": "Only City"}',
    b'{"observations": [null], "city": "X"}',
    b'"No content weather"',
    b'{"observations": [{"stationID": "S2"',
    b'',
    None,
    b'{"observations": [{"stationID": "S3", "epoch": 11, "winddir": 90, "solarRadiation": 1.50}, {"stationID": "S4"}]}',
    b'{"observations": [{"StationId": "S5", "windir": 10, "winddir": 20, "imperial": {"temp": "NaN"}}]}',
    b'[{"city": "array"}]',
    b'   ',
    b'{"observations": [{"stationID": "S6", "metric": {"temp": 10}}], "city": null}',
    b'\xff\xfe{"x": 1}',
]


def test_parse_flags_and_shapes(spark):
    out = {r.offset: r for r in M.parse_messages(records_frame(spark, EDGE)).collect()}
    assert out[0].is_corrupt and out[0].n_observations == 1 and out[0].city == "A, B, C"
    assert not out[1].is_corrupt and out[1].n_observations == 0 and not out[1].has_second_observation
    assert not out[2].is_corrupt and out[2].n_observations == 1
    assert out[3].is_corrupt and out[3].n_observations is None
    assert out[4].is_corrupt
    assert out[5].is_corrupt is False and out[5].city is None
    assert out[6].is_corrupt is False
    assert out[7].has_second_observation
    assert out[8].is_corrupt is False
    assert out[9].is_corrupt
    assert out[10].is_corrupt
    assert out[12].is_corrupt


def test_flat_edge_rows(spark):
    df = M.flat_observations(records_frame(spark, EDGE))
    out = {r.offset: r for r in df.collect()}
    assert len(out) == len(EDGE)
    assert out[0].station_id == "S1" and out[0].lat is None and out[0].temp == 50.0
    assert out[0].heat_index is None
    assert out[1].city == "Only City" and out[1].station_id is None
    assert out[7].station_id == "S3" and out[7].windir == 90.0 and out[7].solar_radiation == "1.5"
    assert out[8].station_id is None and out[8].windir == 10.0 and math.isnan(out[8].temp)
    assert out[11].station_id == "S6" and out[11].temp is None and out[11].city is None
    for k in (3, 4, 5, 6, 9, 10):
        assert all(out[k][c] is None for c in WIDE)


@pytest.mark.parametrize("f,c", [(32, 0.0), (212, 100.0), (-40, -40.0), (98.6, 37.0), (50, 10.0),
                                 (36.5, 3.0), (27.5, -3.0), (31.5, 0.0), (32.9, 1.0)])
def test_celsius_rounds_half_away_from_zero_from_float(spark, f, c):
    df = spark.createDataFrame([(float(f),)], "t float")
    got = df.select(fahrenheit_to_celsius(F.col("t")).alias("c")).first().c
    assert got == c and math.copysign(1.0, got) == math.copysign(1.0, c)


def test_celsius_keeps_null_and_nan(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "t float")
    got = [r.c for r in df.select(fahrenheit_to_celsius(F.col("t")).alias("c")).collect()]
    assert got[0] is None and math.isnan(got[1])


def test_encode_round_trip(spark, odd_dir):
    from stationflow.schemas import MESSAGE

    enc = P.encode_messages(spark, odd_dir)
    back = enc.select("partition", "offset", F.from_json("value_text", MESSAGE).alias("m"))
    orig = M.with_message(P._records(spark, odd_dir, ["temperature"]))
    orig = orig.select("partition", "offset", F.col("message.observations").alias("o"),
                       F.col("message.city").alias("c"))
    joined = back.join(orig, ["partition", "offset"])
    assert joined.count() == enc.count() > 0
    diff = joined.where(~(F.col("m.observations").eqNullSafe(F.col("o")) & F.col("m.city").eqNullSafe(F.col("c"))))
    nan_free = diff.where(~F.to_json(F.col("o")).contains("NaN"))
    assert nan_free.count() == 0
    texts = [r.value_text for r in enc.limit(20).collect()]
    assert all(json.loads(t)["observations"] is None or "windir" in json.dumps(t) for t in texts)


def test_parse_happens_once_in_the_plan(spark, small_dir):
    df = P.drop_incomplete(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_outcome_counts_and_quarantine_match_plain_checks(spark, odd_dir):
    from collections import Counter

    from tests.plain import message_shape

    rows = pq.read_table(os.path.join(odd_dir, "weather_messages.parquet")).to_pylist()
    counts = {}
    reasons = {}
    for r in rows:
        s = message_shape(r["value"])
        c = counts.setdefault(r["topic"], Counter())
        c["n_records"] += 1
        c["n_empty"] += s["is_empty"]
        c["n_corrupt"] += s["is_corrupt"]
        c["n_not_object"] += (not s["is_empty"]) and not s["is_object"]
        c["n_without_observation"] += s["is_object"] and s["first"] is None
        c["n_multi_observation"] += (s["n_observations"] or 0) > 1
        f = s["first"] or {}
        reason = ("empty" if s["is_empty"] else "not_object" if not s["is_object"]
                  else "malformed" if s["is_corrupt"] else "no_observation" if s["first"] is None
                  else "no_station" if not isinstance(f.get("stationID"), str)
                  else "no_time" if not isinstance(f.get("epoch"), int) else None)
        if reason:
            reasons[(r["topic"], r["partition"], r["offset"])] = reason
    got = {r.topic: r for r in P.message_outcome_counts(spark, odd_dir).collect()}
    for topic, c in counts.items():
        for k, v in c.items():
            assert got[topic][k] == v, (topic, k)
        distinct = {r["value"] for r in rows if r["topic"] == topic and r["value"] is not None}
        assert got[topic].n_distinct_values == len(distinct)
    q = {(r.topic, r.partition, r.offset): r.reason for r in P.quarantine_bad_messages(spark, odd_dir).collect()}
    assert q == reasons


PLAN_JOBS = ["decode_messages", "parse_messages", "flat_observations", "flat_observations_compat",
             "observations_wide", "observations_wide_timestamped", "to_celsius", "drop_incomplete",
             "city_name_from_address", "event_date_from_local_time"]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_record_jobs_are_one_narrow_stage(spark, small_dir, name):
    plan = getattr(P, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == (0 if name == "decode_messages" else 1)
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_topic_filter_reaches_the_scan(spark, small_dir):
    plan = P.observations_wide(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(topic), In(topic, [temperature])]" in plan or \
        "EqualTo(topic,temperature)" in plan or "In(topic" in plan


def test_city_and_date_helpers_keep_null(spark):
    from stationflow.functions.convert import city_name, event_date

    df = spark.createDataFrame([("A, B, C", "2024-01-01 10:00:00"), ("A,B", "2024-01-01"), (None, None)],
                               "city string, local string")
    got = [(r.c, r.d) for r in df.select(city_name(F.col("city")).alias("c"),
                                         event_date(F.col("local")).alias("d")).collect()]
    assert got == [("A", "2024-01-01"), ("A,B", "2024-01-01"), (None, None)]


def test_id_polled_under_two_addresses_gives_two_messages(spark):
    import datetime

    from stationflow.operators.responses import attach_address, successful_responses
    # Made-up poll log: one station id listed under two catalog addresses.
    body = '{"observations": [{"stationID": "S1", "epoch": 1}]}'
    ts = datetime.datetime(2024, 1, 1)
    polls = spark.createDataFrame(
        [(1, "S1", "North A, X, Y", ts, 200, None, body), (2, "S1", "A, X, Y", ts, 200, None, body),
         (3, "S2", None, ts, 200, None, body), (4, "S3", "B, X, Y", ts, 204, None, None)],
        "request_id long, station_id string, address string, requested_at timestamp, status int, error string, body string")
    out = {r.request_id: json.loads(r.message)["city"] for r in attach_address(successful_responses(polls)).collect()}
    assert out == {1: "North A, X, Y", 2: "A, X, Y", 3: None}


def test_split_records_fills_both_tables_from_one_parse(spark, odd_dir, tmp_path):
    path = str(tmp_path / "checked")
    bad = P.quarantine_bad_messages(spark, odd_dir, path)
    clean = P.clean_observations(spark, path)
    recs = P._records(spark, odd_dir)
    assert bad.count() + clean.count() == recs.count()
    flat = P.flat_observations(spark, odd_dir).join(bad.select("topic", "partition", "offset"),
                                                    ["topic", "partition", "offset"], "left_anti")
    assert flat.exceptAll(clean).count() == 0 and clean.exceptAll(flat).count() == 0
    plan = M.split_records(recs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1


def test_objects_in_text_fields_are_wrong_kind(spark):
    # Made-up payloads: containers where text belongs, and text that only looks like one.
    values = [b'{"observations": [{"stationID": {"id": 1}, "epoch": 5, "uv": [1]}], "city": "C"}',
              b'{"observations": [{"stationID": "{not json", "epoch": 6}], "city": ["x"]}',
              b'{"observations": [{"stationID": "S"}, {"country": {"c": 1}}], "city": "{\\"a\\": 1}"}']
    recs = records_frame(spark, values)
    flat = {r.offset: r for r in M.flat_observations(recs).collect()}
    assert flat[0].station_id is None and flat[0].epoch == 5 and flat[0].city == "C"
    assert flat[1].station_id == "{not json"
    assert flat[1].city is None and flat[2].station_id == "S"
    corrupt = {r.offset: r.is_corrupt for r in M.parse_messages(recs).collect()}
    assert corrupt == {0: True, 1: True, 2: True}
    plain = records_frame(spark, [b'{"observations": [{"stationID": "{x"}], "city": "[y"}'])
    assert M.parse_messages(plain).first().is_corrupt is False


def test_text_after_an_object_is_not_a_message(spark):
    # Made-up payloads with trailing text.
    recs = records_frame(spark, [b'{"observations": [{"stationID": "S"}]} tail',
                                 b'{"observations": [{"stationID": "S"}]}\r\n  '])
    flags = {r.offset: r.is_corrupt for r in M.parse_messages(recs).collect()}
    flat = {r.offset: r.station_id for r in M.flat_observations(recs).collect()}
    assert flags == {0: True, 1: False} and flat == {0: None, 1: "S"}


def test_decode_replaces_invalid_utf8_like_a_plain_decode(spark, odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "weather_messages.parquet")).to_pylist()
    expected = {(r["topic"], r["partition"], r["offset"]):
                (None if r["value"] is None else r["value"].decode("utf-8", "replace")) for r in rows}
    got = {(r.topic, r.partition, r.offset): r.value_text for r in P.decode_messages(spark, odd_dir).collect()}
    assert got == expected
