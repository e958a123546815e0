import datetime
import json
import random

from stationflow.plans import streams
from stationflow.schemas import BROKER_RECORD

START = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
REPLY = "request_id long, station_id string, address string, requested_at timestamp, status int, error string, body string"


def _body(station, epoch):
    return json.dumps({"observations": [{"stationID": station, "epoch": epoch}]})


def test_equals_looking_for_each_reply(spark, tmp_path):
    rng = random.Random(9)
    after = lambda s: START + datetime.timedelta(seconds=s)
    replies = [(i, "asked", None, rng.randrange(0, 40_000), rng.choice([200, 200, 200, 204]), rng.choice("AB"), rng.randrange(20)) for i in range(120)]
    records = [(rng.randrange(0, 45_000), rng.choice("AB"), rng.randrange(20)) for _ in range(150)]
    records += [(replies[0][3] + 600, *replies[0][5:]), (replies[1][3], *replies[1][5:]), *records[:30]]  # both limits, repeats
    rows = [(i, s, a, after(t), status, None, _body(station, epoch)) for i, s, a, t, status, station, epoch in replies]
    rows += [(900, "x", None, after(5), 200, None, _body(None, 3)), (901, "x", None, after(5), 200, None, "{"), (902, "x", None, after(5), None, "timeout", None)]
    spark.createDataFrame(rows, REPLY).write.parquet(str(tmp_path / "replies"))
    spark.createDataFrame([("wind", 0, i, after(t), None, _body(s, e).encode()) for i, (t, s, e) in enumerate(records)]
                          + [("wind", 1, 0, after(7), None, None)], BROKER_RECORD).write.parquet(str(tmp_path / "records"))
    got = streams.undelivered_replies(spark, str(tmp_path / "replies"), str(tmp_path / "records"), 600)
    assert got.columns == ["request_id", "station_id", "epoch", "requested_at"]
    want = sorted(i for i, _, _, t, status, s, e in replies if status == 200
                  and not any(a == s and b == e and t <= at <= t + 600 for at, a, b in records))
    assert sorted(r.request_id for r in got.collect()) == want and want
