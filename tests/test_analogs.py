import datetime
import math
import random

import numpy as np

from stationflow.operators.analogs import day_profiles, similar_past_days
from stationflow.plans import observations as obs_jobs

ROWS = "station_id string, obs_time_local string, temp float"


def recall(profiles, found, k):
    """The share of sought matches found that are as near as the true ones; every row found must be right."""
    at = {(p.station_id, p.day): np.array([p.q0, p.q1, p.q2, p.q3]) for p in profiles}
    keys, all_ = list(at), np.array(list(at.values()))
    days = np.array([d.toordinal() for _, d in keys])
    got = {}
    for r in found:
        assert r.similar_day < r.day
        away = math.sqrt(((at[r.station_id, r.day] - at[r.similar_station_id, r.similar_day]) ** 2).mean())
        assert math.isclose(away, r.distance, abs_tol=1e-9)
        got.setdefault((r.station_id, r.day), []).append((r["rank"], r.distance, r.similar_station_id, r.similar_day))
    sought = hits = 0
    for key, own in zip(keys, days):
        true = np.sort(np.sqrt(((all_[days < own] - at[key]) ** 2).mean(axis=1)))[:k]
        mine = sorted(got.get(key, []))
        assert [m[0] for m in mine] == list(range(1, len(mine) + 1)) and len({m[2:] for m in mine}) == len(mine) <= k
        assert [m[1] for m in mine] == sorted(m[1] for m in mine)
        sought += len(true)
        hits += sum(m[1] <= true[-1] + 1e-9 for m in mine)
    return hits / max(sought, 1)


def readings(stations, days, seed):
    rng, rows = random.Random(seed), []
    for s in range(stations):
        for d in range(days):
            day = datetime.date(2024, 1, 1) + datetime.timedelta(d)
            base = 40 + s % 30 + rng.gauss(0, 8)
            rows += [(f"s{s}", f"{day} {h:02}:30:00", base + up + rng.gauss(0, 3)) for h, up in ((3, -5), (9, 0), (15, 9), (21, 2))]
    return rows


def test_most_true_matches_are_found_though_few_rows_are_compared(spark):
    df = spark.createDataFrame(readings(150, 40, 2), ROWS)
    found = similar_past_days(df, window=128).collect()
    assert recall(day_profiles(df).collect(), found, 5) >= 0.9


def test_all_earlier_days_where_they_are_few(spark, mid_dir):
    odd = [("a", "2024-01-01 25:00:00", 1.0), ("a", "2024-01-01", 1.0), ("a", None, 1.0), ("a", "2024-01-01 01:00:00", float("nan")),
           ("hot", "2024-01-02 01:00:00", 3e38), ("hot", "2024-01-02 07:00:00", 1.0), ("hot", "2024-01-02 13:00:00", 1.0), ("hot", "2024-01-02 19:00:00", 1.0)]
    df = spark.createDataFrame(readings(2, 4, 3) + odd, ROWS)
    found = similar_past_days(df).collect()
    assert recall(day_profiles(df).collect(), found, 5) == 1 and len(found) == 2 * 2 + 2 + 2 * 5 + 2 * 5
    assert similar_past_days(df.limit(0)).count() == 0
    obs = obs_jobs._dedupe(spark, mid_dir, "temp", "obs_time_local")
    assert recall(day_profiles(obs).collect(), obs_jobs.similar_past_days(spark, mid_dir).collect(), 5) >= 0.95
