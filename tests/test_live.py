"""Live jobs driven by an in-process transport that replays recorded replies."""

import json
import os
import sys

import pyarrow.parquet as pq
from pyspark import cloudpickle

from stationflow import jobs
from stationflow.operators.names import clean_names


class ReplayTransport:
    """Answers each call from a recorded reply keyed by query or station id and
    address; made up for the test, no network is used."""

    def __init__(self, by_key):
        self.by_key = by_key

    def get(self, url, params):
        key = params.get("query") or params.get("stationId")
        status, body, error = self.by_key.get(key, (None, None, "no recording"))
        return status, body, error


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _search_recordings(data_dir):
    out = {}
    for r in pq.read_table(os.path.join(data_dir, "search_responses.parquet")).to_pylist():
        out.setdefault(r["query"], (r["status"], r["body"], r["error"]))
    return out


def test_discover_stations_live_matches_recorded_job(spark, small_dir, tmp_path):
    recordings = _search_recordings(small_dir)
    names = spark.createDataFrame([(i + 1, q) for i, q in enumerate(sorted(recordings))],
                                  "line_no long, value string")
    catalog = jobs.discover_stations(spark, clean_names(names), "http://search.test",
                                     str(tmp_path / "catalog"), str(tmp_path / "failed"),
                                     str(tmp_path / "work"), transport=ReplayTransport(recordings))
    searches = spark.createDataFrame(
        [(i, q, s, e, b) for i, (q, (s, b, e)) in enumerate(sorted(recordings.items()))],
        "request_id long, query string, status int, error string, body string")
    from stationflow.operators import responses as R
    expected = R.exact_city_matches(R.search_candidates(searches)).select(*catalog.columns)
    assert catalog.exceptAll(expected).count() == 0 and expected.exceptAll(catalog).count() == 0


def test_continuous_polling_writes_each_sweep(spark, small_dir, tmp_path):
    from stationflow.streaming.live import poll_continuously

    polls = pq.read_table(os.path.join(small_dir, "poll_responses.parquet")).to_pylist()
    latest = {r["station_id"]: (r["status"], r["body"], r["error"]) for r in polls}
    stations = spark.read.parquet(os.path.join(small_dir, "station_catalog.parquet"))
    q = poll_continuously(spark, stations, "http://obs.test", str(tmp_path / "out"), str(tmp_path / "ckpt"),
                          interval="1 second", transport=ReplayTransport(latest))
    import time

    deadline = time.time() + 120
    try:
        while time.time() < deadline and len(q.recentProgress) < 2:
            time.sleep(1)
    finally:
        q.stop()
    msgs = spark.read.parquet(str(tmp_path / "out" / "messages"))
    assert msgs.count() > 0
    per_sweep = {r.sweep: r["count"] for r in msgs.groupBy("sweep").count().collect()}
    assert len(set(per_sweep.values())) == 1


def _object(text):
    try:
        return isinstance(json.loads(text), dict)
    except (TypeError, ValueError):
        return False
