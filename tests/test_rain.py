import math
import os
import random
from collections import defaultdict

from stationflow.operators.rain import rain_events
from stationflow.plans import observations as obs_jobs

ROWS = "station_id string, epoch long, lat float, lon float, precip_rate float"


def km(a, b):
    p, q = math.radians(a[2]), math.radians(b[2])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[3] - a[3]) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def plain_events(rows, radius, within):
    """Events by comparing every report with every other."""
    rows = [r for r in rows if None not in r and all(map(math.isfinite, r[2:])) and r[4] > 0]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(rows):
        for j in range(i):
            if abs(a[1] - rows[j][1]) <= within and km(a, rows[j]) <= radius:
                root[top(i)] = top(j)
    events = defaultdict(list)
    for i, r in enumerate(rows):
        events[top(i)].append(r)
    return sorted((*min((r[1], r[0]) for r in e), max(r[1] for r in e), len(e), len({r[0] for r in e}), max(r[4] for r in e))
                  for e in events.values())


def test_events_equal_comparing_all_reports(spark, mid_dir):
    rng = random.Random(5)
    rows = {}
    for i in range(500):
        where = rng.choice([(50.0, 8.0), (0.0, 179.9), (89.5, 10.0)])
        lon = where[1] + rng.uniform(-1.5, 1.5) * (40 if where[0] > 80 else 1)
        at = rng.randrange(-40_000, 40_000)
        rows[f"s{i % 90:02}", at] = (where[0] + rng.uniform(-0.5, 1.5) * 0.3, lon, rng.choice([0.0, 0.1, 0.5, 2.0]))
    rows |= {("end", t): (1.0, 1.0, 1.0) for t in (-(1 << 63), (1 << 63) - 1, (1 << 63) - 3601, 0, 3600, 7201)}
    rows |= {("odd", 0): (float("nan"), 1.0, 1.0), ("odd", 1): (1.0, None, 1.0), ("odd", 2): (1.0, 1.0, float("inf"))}
    df = spark.createDataFrame([(*k, *v) for k, v in rows.items()], ROWS)
    given = [tuple(r) for r in df.collect()]
    for radius, within in ((50.0, 3600), (15.0, 1200)):
        got = sorted(tuple(r) for r in rain_events(df, radius, within).collect())
        assert got == plain_events(given, radius, within)
    assert rain_events(df.limit(0)).count() == 0
    given = [tuple(r) for r in obs_jobs._dedupe(spark, mid_dir, "lat", "lon", "precip_rate").select(*df.columns).collect()]
    assert sorted(tuple(r) for r in obs_jobs.rain_events(spark, mid_dir).collect()) == plain_events(given, 50.0, 3600)


def test_events_go_on_across_distant_places_and_days(spark):
    rng = random.Random(8)
    rows = []
    for storm in range(6):
        lat, lon, at = rng.uniform(-60, 60), rng.uniform(-180, 180), rng.randrange(-100_000, 3_000_000)
        north, east = rng.choice((-1, 1)), rng.choice((-1, 1))
        for i in range(120):
            lat, lon, at = lat + north * rng.uniform(0, 0.27), (lon + east * rng.uniform(0, 0.27) + 180) % 360 - 180, at + rng.randrange(3500)
            rows.append((f"s{storm}-{i}", at, lat, lon, 1.0))
    df = spark.createDataFrame(rows, ROWS)
    want = plain_events([tuple(r) for r in df.collect()], 50.0, 3600)
    assert max(e[3] for e in want) > 60
    assert sorted(tuple(r) for r in rain_events(df).collect()) == want
