import datetime
import json
import random

from stationflow.schemas import BROKER_RECORD
from stationflow.sources.broker import read_recorded_stream
from stationflow.streaming.silence import SilenceTable, silence_alarms

UTC, START = datetime.timezone.utc, datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)


def plain_alarms(sent, quiet):
    """Alarms by walking along the first arrivals of each station's observations; all times in seconds."""
    first = {}
    for at, station, epoch in sent:
        if station and epoch is not None:
            first[station, epoch] = min(at, first.get((station, epoch), at))
    now, out = max(at for at, *_ in sent), set()
    for station in {s for s, _ in first}:
        line = sorted(t for (s, _), t in first.items() if s == station)
        for t, after in zip(line, [*line[1:], None]):
            if (now if after is None else after) - t > quiet:
                out.add((station, t, t + quiet, after))
    return out


def _write(spark, sent, path):
    rows = []
    for i, (at, station, epoch) in enumerate(sent):
        value = json.dumps({"observations": [{"stationID": station, "epoch": epoch}]}).encode() if station else b"No content"
        rows.append(("wind", 0, i, START + datetime.timedelta(seconds=at), None, value))
    spark.createDataFrame(rows, BROKER_RECORD).coalesce(1).write.mode("append").parquet(path)


def _alarms(spark, table, quiet):
    seconds = lambda t: None if t is None else int((t.replace(tzinfo=t.tzinfo or UTC) - START).total_seconds())
    return {(r.station_id, *map(seconds, r[1:])) for r in table.alarms(spark, quiet).collect()}


def test_any_division_into_batches_and_restarts(spark, tmp_path):
    rng = random.Random(5)
    sent = [(rng.randrange(0, 60_000), rng.choice("ABC"), rng.randrange(30)) for _ in range(70)]
    sent += [(61_000, None, None), (100, "D", 5), (3000, "D", 5), (200, "E", None), (500, "F", -(1 << 63))]
    rng.shuffle(sent)
    for name, remember in (("all", 10**6), ("short", 1500)):
        quiet, table = 1200, SilenceTable(str(tmp_path / name))
        records = str(tmp_path / f"{name}-records")
        # Only records in order of time can do with a short memory, and only if repeats follow soon.
        order = sent if remember > 10**5 else sorted({(s, e): (at, s, e) for at, s, e in sorted(sent, reverse=True, key=str)}.values())
        for part in range(4):
            _write(spark, order[part * len(order) // 4:(part + 1) * len(order) // 4], records)
            if part % 2:  # two files, then a stop and a restart with two more
                silence_alarms(read_recorded_stream(spark, records, max_files_per_trigger=1), table, str(tmp_path / f"{name}-c"),
                               quiet, remember, {"availableNow": True}).awaitTermination()
        assert _alarms(spark, table, quiet) == plain_alarms(order, quiet)


def test_an_alarm_opens_without_a_message_of_its_station(spark, tmp_path):
    table, run = SilenceTable(str(tmp_path / "t")), lambda: silence_alarms(
        read_recorded_stream(spark, str(tmp_path / "r")), table, str(tmp_path / "c"), 1000, trigger={"availableNow": True}).awaitTermination()
    assert table.alarms(spark, 1000).collect() == []
    _write(spark, [(0, "A", 1), (10, "B", 1)], str(tmp_path / "r"))
    run()
    assert _alarms(spark, table, 1000) == set()
    _write(spark, [(1001, "B", 1)], str(tmp_path / "r"))  # a repeat is no news, but time goes on
    run()
    assert _alarms(spark, table, 1000) == {("A", 0, 1000, None)}
    _write(spark, [(5000, "A", 2)], str(tmp_path / "r"))
    run()
    assert _alarms(spark, table, 1000) == {("A", 0, 1000, 5000), ("B", 10, 1010, None)}
