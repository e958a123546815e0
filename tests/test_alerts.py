import datetime
import json
import random

from stationflow.operators.alerts import AlertRule, alerts, rule_readings
from stationflow.schemas import BROKER_RECORD
from stationflow.sources.broker import read_recorded_stream
from stationflow.streaming.alerts import AlertTables, weather_alerts

RULES = (AlertRule("frost", "temp", 32.0, below=True), AlertRule("gale", "wind_gust", 39.0))


def plain_alerts(obs):
    """Alerts of {(station, epoch): (temp, gust)}, found by walking along the readings."""
    out = []
    for rule, at, bad, worst in (("frost", 0, lambda v: v <= 32, min), ("gale", 1, lambda v: v >= 39, max)):
        for station in {s for s, _ in obs}:
            line = sorted((e, v[at]) for (s, e), v in obs.items() if s == station and v[at] is not None)
            run = []
            for epoch, value in [*line, (None, None)]:
                if value is not None and bad(value):
                    run.append((epoch, value))
                elif run:
                    out.append((station, rule, run[0][0], epoch, len(run), worst(v for _, v in run)))
                    run = []
    return sorted(out, key=str)


def _rows(df):
    return sorted(map(tuple, df.select("station_id", "rule", "started", "ended", "n_obs", "peak").collect()), key=str)


def test_runs_across_days_with_missing_readings(spark):
    rng = random.Random(1)
    obs = {(rng.choice("AB"), rng.randrange(0, 400_000, 7000)): (rng.choice([None, 20.0, 32.0, 33.0]), rng.choice([39.0, 10.0]))
           for _ in range(150)}
    df = spark.createDataFrame([(*k, *v) for k, v in obs.items()] + [("A", 1, float("nan"), None)],
                               "station_id string, epoch long, temp float, wind_gust float")
    assert _rows(alerts(rule_readings(df, RULES), RULES)) == plain_alerts(obs)


def test_late_and_repeated_observations_split_and_join_alerts(spark, tmp_path):
    rng = random.Random(2)
    obs = {(s, 10_000 * i): (rng.choice([None, 20.0, 31.0, 50.0]), rng.choice([45.0, 5.0, None])) for s in "AB" for i in range(25)}
    sent = [*obs.items()] + rng.sample([*obs.items()], 10)
    rng.shuffle(sent)
    for n in range(4):
        rows = []
        for i, ((station, epoch), (temp, gust)) in list(enumerate(sent))[n::4]:
            value = {"observations": [{"stationID": station, "epoch": epoch, "imperial": {"temp": temp, "windGust": gust}}]}
            when = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(seconds=i)
            rows.append(("wind", 0, i, when, None, json.dumps(value).encode()))
        spark.createDataFrame(rows, BROKER_RECORD).coalesce(1).write.mode("append").parquet(str(tmp_path / "records"))
    tables = AlertTables(str(tmp_path / "alerts"), RULES)
    records = read_recorded_stream(spark, str(tmp_path / "records"), max_files_per_trigger=1)
    weather_alerts(records, tables, str(tmp_path / "c"), {"availableNow": True}).awaitTermination()
    assert _rows(tables.alerts(spark)) == plain_alerts(obs)
