import os

import pyarrow.parquet as pq
from stationflow.plans import observations as P
from stationflow.plans import streams as S
from stationflow.sources.broker import read_recorded_stream


def _same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_wide_csv_stream_equals_batch_table(spark, odd_dir):
    streamed = S.ingest_wide(spark, odd_dir)
    batch = P.observations_wide(spark, odd_dir)
    assert streamed.columns == batch.columns
    # NaN compares equal to NaN in Spark's set operations.
    assert _same_multiset(streamed, batch)


def test_fan_out_counts_every_temperature_record(spark, small_dir):
    n = spark.read.parquet(os.path.join(small_dir, "weather_messages.parquet")).where("topic = 'temperature'").count()
    got = {r.table_name: r.row_count for r in S.fan_out_subjects(spark, small_dir).collect()}
    assert got == {"temperature": n, "humidity": n, "wind": n}


def test_run_stream_drains_and_resumes(spark, small_dir, tmp_path):
    from stationflow.streaming.runner import run_stream

    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def writer():
        records = read_recorded_stream(spark, os.path.join(small_dir, "weather_messages.parquet"), ["wind"])
        return records.select("topic", "partition", "offset").writeStream.format("parquet")

    run_stream(writer(), ckpt, {"availableNow": True}, path=out)
    run_stream(writer(), ckpt, {"availableNow": True}, path=out)
    n = spark.read.parquet(os.path.join(small_dir, "weather_messages.parquet")).where("topic = 'wind'").count()
    assert spark.read.parquet(out).count() == n
