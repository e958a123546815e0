import json

from hypothesis import given, settings
from hypothesis import strategies as st

scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                    st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=8))
values = st.recursive(scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=5), inner, max_size=3)), max_leaves=8)
white = st.sampled_from(["", " ", "\n", "\r\n", "\t", "  \n"])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 20_000)), min_size=1, max_size=40),
       st.sampled_from([50, 300, 1000]), st.sampled_from([97, 1000, 86_400]))
def test_two_level_runs_match_a_sequential_scan(spark, rows, gap, bucket):
    from stationflow.operators.timeline import gap_segments
    from tests.plain import runs

    distinct = sorted(set(rows))
    df = spark.createDataFrame(distinct, "station_id string, epoch long")
    got = sorted((r.station_id, r.run_start, r.run_end, r.n_obs)
                 for r in gap_segments(df, gap, bucket_s=bucket).collect())
    expected = sorted((k, *run) for k in {k for k, _ in distinct}
                      for run in runs([t for s, t in distinct if s == k], gap))
    assert got == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(width=32, min_value=-150, max_value=250), min_size=1, max_size=60))
def test_celsius_rounds_like_decimal_half_up(spark, temps):
    from decimal import ROUND_HALF_UP, Decimal

    from pyspark.sql import functions as F

    from stationflow.functions.convert import fahrenheit_to_celsius

    df = spark.createDataFrame([(i, t) for i, t in enumerate(temps)], "i int, t float")
    got = {r.i: r.c for r in df.select("i", fahrenheit_to_celsius(F.col("t")).alias("c")).collect()}
    for i, t in enumerate(temps):
        c = (float(t) - 32.0) * 5.0 / 9.0
        expected = float(Decimal(repr(c)).quantize(Decimal(1), rounding=ROUND_HALF_UP)) + 0.0
        assert got[i] == expected, (t, got[i], expected)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.floats(-89.9, 89.9), st.floats(-179.9, 179.9)), min_size=1, max_size=4),
       st.lists(st.tuples(st.integers(0, 3), st.floats(-0.06, 0.06), st.floats(-0.06, 0.06)),
                min_size=2, max_size=25))
def test_neighbors_match_all_pairs(spark, centres, offsets):
    import math

    from stationflow.operators.stations import station_neighbors

    # Made-up stations scattered around a few centres, some across the date line.
    pts = []
    for i, (c, dlat, dlon) in enumerate(offsets):
        lat, lon = centres[c % len(centres)]
        lon = ((lon + dlon + 180.0) % 360.0) - 180.0
        pts.append((f"S{i:02d}", lon, max(-90.0, min(90.0, lat + dlat))))
    cat = spark.createDataFrame([(p, lo, la, None, None, None, None, None) for p, lo, la in pts],
                                "pwsId string, longitude double, latitude double, countryCode string, "
                                "country string, locId string, address string, city string")

    def dist(a, b):
        p1, p2 = math.radians(a[2]), math.radians(b[2])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))

    expected = {(a[0], b[0]) for a in pts for b in pts if a[0] < b[0] and dist(a, b) <= 5.0}
    got = {(r.station_a, r.station_b) for r in station_neighbors(cat).collect()}
    # Pairs within a hair of the limit may fall either way in floating point.
    edge = {(a[0], b[0]) for a in pts for b in pts if a[0] < b[0] and abs(dist(a, b) - 5.0) < 1e-9}
    assert got - edge == expected - edge


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 14), st.one_of(st.none(), st.integers(0, 6)),
                          st.one_of(st.none(), st.integers(0, 6))), min_size=1, max_size=30))
def test_identity_groups_match_union_find(spark, rows):
    from stationflow.operators.stations import station_identity_groups

    # Made-up catalog rows: (id, address number, location number).
    data = [(f"S{i:02d}", None, None, None, None, None if l is None else f"L{l}",
             None if a is None else f"A{a}", None) for i, a, l in rows]
    cat = spark.createDataFrame(data, "pwsId string, longitude double, latitude double, countryCode string, "
                                      "country string, locId string, address string, city string")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for key in (6, 5):
        first = {}
        for r in data:
            find(r[0])
            v = r[key]
            if v is None:
                continue
            if v in first:
                a, b = find(first[v]), find(r[0])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[v] = r[0]
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    expected = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {r.pwsId: (r.group_id, r.group_size) for r in station_identity_groups(spark, cat).collect()}
    assert got == expected
