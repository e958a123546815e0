import math
import os
from collections import defaultdict

import pyarrow.parquet as pq

from stationflow.plans import observations as OP
from stationflow.plans import stations as SP
from tests.plain import flat_row
from tests.test_observations import _dedupe_expected


def _catalog(data_dir):
    return pq.read_table(os.path.join(data_dir, "station_catalog.parquet")).to_pylist()


def test_unknown_silent_and_coverage(spark, odd_dir):
    best, _ = _dedupe_expected(odd_dir)
    cat = _catalog(odd_dir)
    ids = {r["pwsId"] for r in cat}
    per = defaultdict(list)
    for (s, e) in best:
        per[s].append(e)
    unknown = {s: (len(v), min(v), max(v)) for s, v in per.items() if s not in ids}
    got = {r.station_id: (r.n_obs, r.first_epoch, r.last_epoch) for r in SP.unknown_stations(spark, odd_dir).collect()}
    assert got == unknown
    counts = defaultdict(int)
    for r in cat:
        counts[r["pwsId"]] += 1
    silent = {i: n for i, n in counts.items() if i not in per}
    assert {r.pwsId: r.n_catalog_rows for r in SP.silent_stations(spark, odd_dir).collect()} == silent
    by_code = defaultdict(set)
    for r in cat:
        by_code[r["countryCode"]].add(r["pwsId"])
    cov = {c: (len(s), sum(1 for i in s if i in per), sum(len(per[i]) for i in s if i in per))
           for c, s in by_code.items()}
    got = {r.countryCode: (r.n_catalog, r.n_reporting, r.n_obs)
           for r in SP.country_station_coverage(spark, odd_dir).collect()}
    assert got == cov


def test_catalog_drift(spark, odd_dir):
    best, _ = _dedupe_expected(odd_dir)
    cat = _catalog(odd_dir)
    epochs = defaultdict(set)
    for (s, e), (_, f) in best.items():
        for c in cat:
            if c["pwsId"] != s:
                continue
            country = f["country"] is not None and c["countryCode"] is not None and f["country"] != c["countryCode"]
            coords = None not in (f["lat"], f["lon"], c["latitude"], c["longitude"]) and (
                abs(f["lat"] - c["latitude"]) > 0.01 or abs(f["lon"] - c["longitude"]) > 0.01)
            if country or coords:
                epochs[s].add(e)
    got = {r.station_id: r.n_obs for r in SP.catalog_drift(spark, odd_dir).collect()}
    assert got == {s: len(v) for s, v in epochs.items()}


def test_repeated_observations_and_delays(spark, odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "weather_messages.parquet")).to_pylist()
    groups = defaultdict(list)
    for r in rows:
        f = flat_row(r["value"])
        if f["station_id"] is not None and f["epoch"] is not None:
            groups[(f["station_id"], f["epoch"])].append(r)
    expected = {k: (len(v), len({r["topic"] for r in v}), len({r["value"] for r in v}))
                for k, v in groups.items() if len(v) >= 2}
    got = {(r.station_id, r.epoch): (r.n_records, r.n_topics, r.n_distinct_values)
           for r in OP.repeated_observations(spark, odd_dir).collect()}
    assert got == expected
    late = set()
    for r in rows:
        epoch = flat_row(r["value"])["epoch"]
        if epoch is not None and math.floor(r["timestamp"].timestamp() - epoch) > 3600:
            late.add((r["topic"], r["partition"], r["offset"]))
    assert {(r.topic, r.partition, r.offset) for r in OP.late_observations(spark, odd_dir).collect()} == late


def test_station_daily_summary(spark, odd_dir):
    import datetime

    best, _ = _dedupe_expected(odd_dir)
    days = defaultdict(list)
    for (s, e), (_, f) in best.items():
        days[(s, datetime.date(1970, 1, 1) + datetime.timedelta(days=e // 86400))].append(f)

    def clean(vals):
        return [v for v in vals if v is not None and not math.isnan(v)]

    got = {(r.station_id, r.obs_date): r for r in OP.station_daily_summary(spark, odd_dir).collect()}
    assert set(got) == set(days)
    for k, fs in days.items():
        g = got[k]
        temps = clean([f["temp"] for f in fs])
        assert g.n_obs == len(fs)
        assert g.min_temp == (min(temps) if temps else None)
        assert g.max_gust == (max(clean([f["wind_gust"] for f in fs])) if clean([f["wind_gust"] for f in fs]) else None)
        assert abs(g.fail_share - sum(1 for f in fs if f["qc_status"] == -1) / len(fs)) < 1e-12


def test_neighbor_disagreement_on_made_up_hours(spark):
    from stationflow.operators.coverage import neighbor_temperature_disagreement
    # Made-up observations: A and B are neighbours; C has no neighbour.
    obs = spark.createDataFrame(
        [("A", 3600, 50.0), ("A", 3700, 52.0), ("B", 3650, 70.0), ("A", 7200, 60.0), ("B", 7300, 62.0),
         ("C", 3600, 99.0), ("B", 10800, float("nan"))],
        "station_id string, epoch long, temp float")
    pairs = spark.createDataFrame([("A", "B", 1.2)], "station_a string, station_b string, distance_km double")
    got = [(r.station_a, r.station_b, r.hour_start.hour, r.temp_a, r.temp_b, r.diff)
           for r in neighbor_temperature_disagreement(obs, pairs).collect()]
    assert got == [("A", "B", 1, 51.0, 70.0, 19.0)]
