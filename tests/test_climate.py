import math
from collections import defaultdict

from stationflow.operators import climate
from stationflow.operators.observations import payload_variants
from stationflow.operators.stations import merge_catalog
from stationflow.plans import observations as P
from stationflow.plans import stations

from .conftest import records_frame

OBS = "station_id string, epoch long, pressure float, windir float, wind_speed float, wind_gust float"


def test_pressure_tendency_equals_a_plain_search(spark, small_dir):
    made = [("A", 20_000, 30.0), ("A", 9_000, 29.5), ("A", 9_400, 29.0), ("A", 7_399, 28.0), ("A", 30_000, None), ("B", 9_200, 1.0),
            ("A", 19_800, float("nan"))]
    frame = spark.createDataFrame([(*r, None, None, None) for r in made], OBS)
    assert [tuple(r)[:5] for r in climate.pressure_tendency(frame).collect()] == [("A", 20_000, 30.0, 9_000, 29.5)]
    obs, by = P.dedupe_observations(spark, small_dir).select("station_id", "epoch", "pressure").collect(), defaultdict(list)
    for r in obs:
        if r.pressure is not None and not math.isnan(r.pressure):
            by[r.station_id].append(r.epoch)
    want = {}
    for station, epochs in by.items():
        for e in epochs:
            near = min((abs(p - e + 10_800), p) for p in epochs)
            if near[0] <= 1800:
                want[station, e] = near[1]
    assert {(r.station_id, r.epoch): r.past_epoch for r in P.station_pressure_tendency(spark, small_dir).collect()} == want and want


def test_wind_rose(spark):
    rows = [(11.25, 5.0), (11.0, 3.0), (348.75, 4.0), (360.0, 2.0), (200.0, 0.0), (None, 0.0), (None, 9.0), (400.0, 9.0), (180.0, 6.0)]
    frame = spark.createDataFrame([("S", i, None, d, s, s * 2) for i, (d, s) in enumerate(rows)], OBS)
    got = {r.sector: (r.n_obs, r.avg_speed, r.max_gust) for r in climate.wind_rose(frame).collect()}
    assert got == {"N": (3, 3.0, 8.0), "NNE": (1, 5.0, 10.0), "calm": (2, 0.0, 0.0), "S": (1, 6.0, 12.0)}
    assert abs(sum(r.share for r in climate.wind_rose(frame).collect()) - 1) < 1e-12


def test_monthly_report(spark):
    warm = spark.createDataFrame([("S", "2024-01-01", 30.0, 50.0), ("S", "2024-01-02", 60.0, 90.0)],
                                 "station_id string, local_date string, min_temp float, max_temp float")
    wet = spark.createDataFrame([("S", "2024-01-01", 0.5), ("S", "2024-01-03", None), ("S", "2024-02-01", 0.0)],
                                "station_id string, local_date string, precip_in float")
    got = {r.month: tuple(r)[2:] for r in climate.monthly_report(warm, wet).collect()}
    assert got == {"2024-01": (2, 57.5, 30.0, 90.0, 1, 25.0, 10.0, 0.5, 1), "2024-02": (0, None, None, None, 0, None, None, 0.0, 0)}


def test_payload_variants(spark):
    # Made-up messages: one rewritten only, one with a new city and no temperature, one merely repeated.
    a = b'{"observations": [{"stationID": "A", "epoch": 1, "imperial": {"temp": 5}}], "city": "x"}'
    b = a.replace(b'"A"', b'"B"')
    values = [a, a.replace(b": ", b":"), a, b, b.replace(b'"x"', b'"y"').replace(b"5", b"null"), b.replace(b'"B"', b'"C"'), b.replace(b'"B"', b'"C"')]
    got = {r.station_id: (r.n_records, r.n_payloads, r.differing_fields) for r in payload_variants(records_frame(spark, values)).collect()}
    assert got == {"A": (3, 2, []), "B": (2, 2, ["city", "temp"])}


def test_merging_keeps_every_station(spark, odd_dir):
    row = "pwsId string, longitude double, latitude double, countryCode string, country string, locId string, address string, city string"
    old = spark.createDataFrame([("A", 1.0, 1.0, "c", "n", "l", "x", "t"), ("A", 1.0, 1.0, "c", "n", "l", None, "t"), ("B", *[None] * 7)], row)
    found = spark.createDataFrame([(1, 0, "A", 2.0, 2.0, "c", "n", "l", "x", "t"), (2, 0, "A", 3.0, 2.0, "c", "n", "l", "x", "t"),
                                   (1, 1, "D", 2.0, 2.0, "c", "n", "l", "x", "t")], "request_id long, position int, " + row)
    got = {(r.pwsId, r.address): (r.longitude, r.status) for r in merge_catalog(old, found).collect()}
    assert got == {("A", "x"): (3.0, "confirmed"), ("A", None): (1.0, "kept"), ("B", None): (None, "kept"), ("D", "x"): (2.0, "new")}
    merged = stations.merge_station_catalog(spark, odd_dir)
    known = spark.read.parquet(f"{odd_dir}/station_catalog.parquet").select("pwsId", "address").distinct()
    assert known.exceptAll(merged.select("pwsId", "address")).count() == 0
