import datetime
import math
import random

from stationflow.operators import periods
from stationflow.operators.asof import versions_at

START = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
T0 = int(START.timestamp())


def test_versions_equal_a_lookup_of_each_row(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c", None]), T0 + rng.randrange(0, 400_000), i) for i in range(300)]
    rows += [("a", -(1 << 63), 900), ("a", (1 << 63) - 1, 901), ("a", None, 902), ("z", T0, 903)]
    found = [(rng.choice("abd"), rng.choice([0.0, 0.5, 250_000.25, rng.randrange(400_000)]), i, rng.choice([None, f"v{i}"])) for i in range(60)]
    found += [("a", float(rows[0][1] - T0), 99, None)]
    versions = spark.createDataFrame([(k, START + datetime.timedelta(seconds=s), i, v) for k, s, i, v in found],
                                     "station_id string, since timestamp, n int, name string")
    obs = spark.createDataFrame(rows, "station_id string, epoch long, id int")
    for bucket in (86_400, 500, 10**9):
        got = {r.id: r.version and r.version.n for r in versions_at(obs, versions, "station_id", "epoch", "since", ["n"], bucket).collect()}
        assert len(got) == len(rows)
        for key, at, i in rows:
            held = [(s, n) for k, s, n, _ in found if at is not None and k == key and T0 + s <= at]
            assert got[i] == (max(held)[1] if held else None), (i, bucket)


def test_period_reports_from_saved_days(spark, tmp_path):
    rng = random.Random(8)
    rows = [(rng.choice(["DE", "FR", None]), f"s{rng.randrange(400)}", T0 + rng.randrange(0, 60 * 86_400),
             rng.choice([None, float("nan"), 20.0] + [float(rng.randrange(0, 90)) for _ in range(9)])) for _ in range(30_000)]
    rows += [("XX", "only", T0, 5.0), ("DE", "s1", 1 << 62, 5.0)]
    df, path = spark.createDataFrame(rows, "country string, station_id string, epoch long, temp float"), str(tmp_path / "days")
    periods.save_daily_summaries(df, path)
    periods.save_daily_summaries(df.where(f"epoch < {T0 + 86_400}"), path)  # once more: changes nothing
    asked = [("2024-01-01", "2024-01-01"), ("2024-01-01", "2024-02-29"), ("2024-01-20", "2024-02-10"), ("2030-01-01", "2030-01-02")]
    got = {(str(r.first_day), str(r.last_day), r.country): r for r in periods.report(spark, path, asked).collect()}
    want = {}
    for country, station, epoch, temp in rows:
        for first, last in asked:
            if temp is not None and not math.isnan(temp) and epoch < 1 << 60 and first <= str(datetime.date(2024, 1, 1) + datetime.timedelta((epoch - T0) // 86_400)) <= last:
                want.setdefault((first, last, country), []).append((temp, station))
    assert got.keys() == want.keys()
    for key, values in want.items():
        r, n, temps, stations = got[key], len(values), sorted(t for t, _ in values), len({s for _, s in values})
        assert r.n_obs == n and abs(r.n_stations - stations) <= 0.05 * stations + 1
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, t in enumerate(temps) if t == value]
            assert ranks and ranks[0] - 0.02 * n - 1 <= math.ceil(q * n) <= ranks[-1] + 0.02 * n + 1
