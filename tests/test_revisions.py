import math
import os

import pytest

from stationflow.operators import revisions
from stationflow.operators.messages import flatten_records
from stationflow.plans import observations


def _flat(spark, folder, table):
    return flatten_records(spark.read.parquet(os.path.join(folder, f"{table}.parquet"))).where("station_id is not null and epoch is not null").collect()


def _report(seen):
    days = {}
    for (station, _), r in seen.items():
        if r.obs_time_local is not None:
            days.setdefault((station, r.obs_time_local.split(" ")[0]), []).append(r)
    some = lambda f, values: f(values) if (values := [v for v in values if v is not None and not math.isnan(v)]) else None
    return {d: (some(min, [r.temp for r in rows]), some(max, [r.temp for r in rows]), some(max, [r.precip_total for r in rows]))
            for d, rows in days.items()}


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_restated_days_equal_two_plain_reports(spark, data_root, name, tmp_path):
    folder = os.path.join(data_root, name)
    place, old, last = (lambda r: (r.timestamp, r.topic, r.partition, r.offset)), {}, {}
    for r in sorted(_flat(spark, folder, "weather_messages"), key=place):
        old.setdefault((r.station_id, r.epoch), r)
    for r in sorted(_flat(spark, folder, "revised_messages"), key=place):
        last[r.station_id, r.epoch] = r
    before, after = _report(old), _report(old | last)
    none = (None,) * 3
    want = {(*d, *(v for pair in zip(before.get(d, none), after.get(d, none)) for v in pair))
            for d in before.keys() | after.keys() if before.get(d, none) != after.get(d, none)}
    path = str(tmp_path / "report")
    got = observations.restate_daily_reports(spark, folder, path).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want and want
    table = revisions.report_table(path)
    stored = lambda: {(r.station_id, r.local_date): (r.min_temp, r.max_temp, r.precip_in) for r in table.current(spark).collect()}
    versions = lambda: sorted(r.version for r in table.current(spark).collect())
    full = lambda report: {d: v for d, v in report.items() if v != none}
    assert full(stored()) == full(after)
    first = versions()
    observations.restate_daily_reports(spark, folder, path)
    assert versions() == first and full(stored()) == full(after)
    # Taking all revisions back restores the report.
    back = spark.createDataFrame([(*d, *v, *v) for d, v in before.items()] + [(*d, *none, *none) for d in after.keys() - before.keys()],
                                 "station_id string, local_date string, " + ", ".join(f"{s}_{c} float" for s in ("old", "new") for c in revisions.FIGURES))
    revisions.update(table, back)
    assert full(stored()) == full(before)
