import math
import os

import pyarrow.parquet as pq

from stationflow.functions.geo import EARTH_RADIUS_KM
from stationflow.plans import stations as P


def _catalog_rows(data_dir):
    return pq.read_table(os.path.join(data_dir, "station_catalog.parquet")).to_pylist()


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, a)))


def test_neighbors_match_all_pairs_scan(spark, mid_dir):
    pts = {(r["pwsId"], r["latitude"], r["longitude"]) for r in _catalog_rows(mid_dir)
           if r["latitude"] is not None and r["longitude"] is not None}
    best = {}
    for a in pts:
        for b in pts:
            if a[0] < b[0]:
                d = _haversine(a[1], a[2], b[1], b[2])
                if d <= 5.0:
                    best[(a[0], b[0])] = min(d, best.get((a[0], b[0]), d))
    got = {(r.station_a, r.station_b): r.distance_km for r in P.station_neighbors(spark, mid_dir).collect()}
    assert set(got) == set(best)
    assert all(abs(got[k] - best[k]) < 1e-9 for k in got)


def test_neighbors_on_made_up_close_points(spark):
    # Made-up stations: two 4 km apart near the pole and across the date line.
    rows = [("A", 89.99, 10.0), ("B", 89.99, -170.0), ("C", 0.0, 179.99), ("D", 0.0, -179.99), ("E", 45.0, 0.0)]
    cat = spark.createDataFrame([(i, lo, la, None, None, None, None, None) for i, la, lo in rows],
                                "pwsId string, longitude double, latitude double, countryCode string, country string, locId string, address string, city string")
    from stationflow.operators.stations import station_neighbors
    got = {(r.station_a, r.station_b) for r in station_neighbors(cat).collect()}
    assert got == {("A", "B"), ("C", "D")}


def test_identity_groups_match_union_find(spark, odd_dir):
    rows = _catalog_rows(odd_dir)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in rows:
        find(r["pwsId"])
    for key in ("address", "locId"):
        first = {}
        for r in rows:
            v = r[key]
            if v is None:
                continue
            if v in first:
                a, b = find(first[v]), find(r["pwsId"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[v] = r["pwsId"]
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    expected = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {r.pwsId: (r.group_id, r.group_size) for r in P.station_identity_groups(spark, odd_dir).collect()}
    assert got == expected


def test_identity_groups_follow_long_chains(spark):
    # Made-up catalog: a chain of 40 ids, each sharing an address with the next.
    rows = [(f"S{i:03d}", f"addr {i + k}") for i in range(40) for k in (0, 1)]
    rows = [(i, None, None, None, None, None, a, None) for i, a in rows]
    cat = spark.createDataFrame(rows, "pwsId string, longitude double, latitude double, countryCode string, country string, locId string, address string, city string")
    from stationflow.operators.stations import station_identity_groups
    got = {(r.group_id, r.group_size) for r in station_identity_groups(spark, cat).collect()}
    assert got == {("S000", 40)}


def test_csv_round_trip_is_exact(spark, odd_dir):
    cat = spark.read.parquet(os.path.join(odd_dir, "station_catalog.parquet"))
    back = P.station_csv_round_trip(spark, odd_dir)
    assert cat.exceptAll(back).count() == 0 and back.exceptAll(cat).count() == 0


def test_compat_load_keeps_header_row(spark, small_dir):
    out = P.load_stations_compat(spark, small_dir)
    n = spark.read.parquet(os.path.join(small_dir, "station_catalog.parquet")).count()
    assert out.count() == n + 1
    assert out.where("_c0 = 'pwsId' and _c7 = 'city'").count() == 1


def test_conflicts_and_mismatch(spark, odd_dir):
    rows = _catalog_rows(odd_dir)
    addrs = {}
    for r in rows:
        if r["address"] is not None:
            addrs.setdefault(r["pwsId"], set()).add(r["address"])
    expected = {k: sorted(v) for k, v in addrs.items() if len(v) >= 2}
    got = {r.pwsId: r.addresses for r in P.station_id_conflicts(spark, odd_dir).collect()}
    assert got == expected
    mism = [r for r in rows if r["address"] is not None and r["city"] is not None
            and not r["address"].startswith(r["city"] + ", ")]
    assert P.address_city_mismatch(spark, odd_dir).count() == len(mism)
