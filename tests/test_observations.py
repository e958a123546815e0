import os
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stationflow.operators import observations as O
from stationflow.operators import timeline
from stationflow.plans import observations as P
from stationflow.plans import streams
from stationflow.sources.tables import read_records
from tests.plain import flat_row, runs


def _dedupe_expected(data_dir):
    rows = pq.read_table(os.path.join(data_dir, "weather_messages.parquet")).to_pylist()
    best = {}
    count = defaultdict(int)
    for r in rows:
        f = flat_row(r["value"])
        if f["station_id"] is None or f["epoch"] is None:
            continue
        k = (f["station_id"], f["epoch"])
        count[k] += 1
        order = (r["timestamp"].replace(tzinfo=None), r["topic"], r["partition"], r["offset"])
        if k not in best or order < best[k][0]:
            best[k] = (order, f)
    return best, count


def test_dedupe_keeps_earliest_arrival(spark, odd_dir):
    best, count = _dedupe_expected(odd_dir)
    got = {(r.station_id, r.epoch): r for r in P.dedupe_observations(spark, odd_dir).collect()}
    assert set(got) == set(best)
    for k, (order, f) in best.items():
        g = got[k]
        assert (g.timestamp, g.topic, g.partition, g.offset) == order
        assert g.n_copies == count[k]
        assert g.city == f["city"]


def test_dedupe_ignores_repeats_and_topic_copies(spark, small_dir):
    recs = read_records(spark, small_dir)
    copies = recs.withColumn("topic", F.lit("wind")).withColumn("timestamp", F.col("timestamp") + F.expr("INTERVAL 1 DAY"))
    base = O.dedupe_observations(recs).drop("n_copies")
    more = O.dedupe_observations(recs.unionByName(recs).unionByName(copies)).drop("n_copies")
    assert base.exceptAll(more).count() == 0 and more.exceptAll(base).count() == 0


def _station_epochs(spark, data_dir):
    obs = P.dedupe_observations(spark, data_dir).select("station_id", "epoch").collect()
    per = defaultdict(list)
    for r in obs:
        per[r.station_id].append(r.epoch)
    return per


def test_sessions_and_gaps_match_sequential_scan(spark, mid_dir):
    per = _station_epochs(spark, mid_dir)
    exp_sessions = {(s, a): (b, n) for s, ts in per.items() for a, b, n in runs(ts, 1800)}
    exp_gaps = set()
    for s, ts in per.items():
        r = runs(ts, 3600)
        exp_gaps |= {(s, r[i][1], r[i + 1][0]) for i in range(len(r) - 1)}
    obs = P.dedupe_observations(spark, mid_dir)
    got = {(r.station_id, r.session_start): (r.session_end, r.n_obs)
           for r in timeline.station_sessions(obs).collect()}
    assert got == exp_sessions
    gaps = {(r.station_id, r.gap_start, r.gap_end) for r in timeline.reporting_gaps(obs).collect()}
    assert gaps == exp_gaps


def test_runs_cross_bucket_edges(spark):
    # Made-up epochs straddling day buckets and exact gap limits.
    times = [86_400 - 100, 86_400 + 1600, 86_400 * 2 - 1, 86_400 * 2 + 1799, 86_400 * 2 + 3600, 500_000]
    df = spark.createDataFrame([("s", t) for t in times], "station_id string, epoch long")
    got = sorted((r.run_start, r.run_end, r.n_obs) for r in timeline.gap_segments(df, 1800).collect())
    assert got == runs(times, 1800)


def test_streamed_sessions_equal_batch_sessions(spark, small_dir):
    batch = timeline.station_sessions(P.dedupe_observations(spark, small_dir))
    streamed = streams.station_sessions(spark, small_dir)
    assert batch.exceptAll(streamed).count() == 0 and streamed.exceptAll(batch).count() == 0


def test_streamed_hourly_weather_equals_batch(spark, small_dir):
    obs = P.dedupe_observations(spark, small_dir)
    v = O.valued
    batch = obs.groupBy("station_id", F.timestamp_seconds(F.col("epoch") - F.pmod("epoch", F.lit(3600))).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_obs"), F.min(v("temp")).alias("min_temp"), F.max(v("temp")).alias("max_temp"),
        F.avg(v("temp").cast("double")).alias("avg_temp"), F.avg(v("humidity").cast("double")).alias("avg_humidity"),
        F.max(v("wind_gust")).alias("max_gust"))
    streamed = streams.hourly_station_weather(spark, small_dir)
    cols = ["station_id", "hour_start", "n_obs", "min_temp", "max_temp", "max_gust"]
    assert batch.select(cols).exceptAll(streamed.select(cols)).count() == 0
    assert streamed.count() == batch.count()


def test_latest_conditions_upsert_takes_greatest_epoch(spark, small_dir):
    obs = P.dedupe_observations(spark, small_dir)
    top = obs.groupBy("station_id").agg(F.max("epoch").alias("epoch"))
    expected = obs.join(top, ["station_id", "epoch"]).select("station_id", "epoch", "timestamp", "temp")
    got = streams.latest_conditions_upsert(spark, small_dir).select("station_id", "epoch", "timestamp", "temp")
    assert expected.exceptAll(got).count() == 0 and got.count() == expected.count()


def test_rollup_levels_and_totals(spark, small_dir):
    out = P.country_hourly_rollup(spark, small_dir)
    total = out.where("level = 0").first()
    n = P.dedupe_observations(spark, small_dir).count()
    assert total.n_obs == n and total.country is None and total.hour_start is None
    per_country = out.where("level = 1").agg(F.sum("n_obs")).first()[0]
    assert per_country == n


def test_quantiles_within_rank_bound(spark, small_dir):
    obs = P.dedupe_observations(spark, small_dir).where("temp is not null and not isnan(temp)")
    temps = defaultdict(list)
    for r in obs.select("country", "temp").collect():
        temps[r.country].append(r.temp)
    for r in P.approx_temperature_quantiles(spark, small_dir).collect():
        vals = sorted(temps[r.country])
        n = len(vals)
        assert r.n_obs == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            import math
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == got]
            assert any(abs(k - target) <= 0.01 * n + 1e-9 for k in ranks)


def test_approx_distinct_within_error(spark, mid_dir):
    keyed = O.keyed_observations(read_records(spark, mid_dir))
    truth = keyed.groupBy(F.timestamp_seconds(F.col("epoch") - F.pmod("epoch", F.lit(3600))).alias("hour_start")).agg(
        F.countDistinct("station_id").alias("n"))
    est = P.approx_distinct_stations_hourly(spark, mid_dir)
    rows = truth.join(est, "hour_start", "full").collect()
    assert all(abs(r.n_stations - r.n) <= 0.05 * r.n + 1 for r in rows)


def test_reports_do_not_depend_on_the_session_time_zone(spark, small_dir, tmp_path):
    jobs = ["country_hourly_rollup", "daily_wind_peaks", "station_daily_counts", "arrival_delay_stats",
            "flat_observations"]
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    try:
        for name in jobs:
            getattr(P, name)(spark, small_dir).write.parquet(str(tmp_path / name))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for name in jobs:
        other = spark.read.parquet(str(tmp_path / name))
        here = getattr(P, name)(spark, small_dir)
        assert here.exceptAll(other).count() == 0 and other.exceptAll(here).count() == 0, name
