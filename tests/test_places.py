import os
import random
import unicodedata
from stationflow.operators.regular import even_series
from stationflow.operators.spelling import suggest_cities


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_suggestions(names, cities, most):
    norm = lambda s: unicodedata.normalize("NFC", s).lower().strip()
    out = set()
    for name in set(names) - set(cities):
        near = {c: edits(norm(name), norm(c)) for c in set(cities) if norm(c) and norm(name) and abs(len(norm(c)) - len(norm(name))) <= most}
        least = min(near.values(), default=99)
        out |= {(name, c, d, names.count(name)) for c, d in near.items() if d == least <= most}
    return out


def test_series_across_midnight_and_at_the_ends_of_time(spark):
    rows = [("a", 86_000, 10.0), ("a", 86_000 + 10_800, 46.0), ("a", 200_000, 5.0), ("a", 300_000, 7.0), ("a", 250_000, float("nan")),
            ("a", -(1 << 63), 1.0), ("a", (1 << 63) - 1, 1.0), ("b", -700, 1.0), ("b", -500, 3.0)]
    df = spark.createDataFrame(rows, "station_id string, epoch long, temp float")
    got = {(r.station_id, r.epoch): r.temp for r in even_series(df, ("temp",)).collect()}
    between = {("a", t): 10 + 36 * (t - 86_000) / 10_800 for t in range(86_400, 96_800, 600)}
    assert got.keys() == {*between, ("a", 300_000), ("b", -600)}
    assert all(abs(got[k] - v) < 1e-9 for k, v in (between | {("a", 300_000): 7.0, ("b", -600): 2.0}).items())
