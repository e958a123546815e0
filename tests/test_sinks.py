import os

from pyspark.sql import functions as F

from stationflow.operators import messages as M
from stationflow.plans import observations as P
from stationflow.sinks.console import preview
from stationflow.sinks.documents import stream_to_documents, write_documents
from stationflow.sources.broker import read_recorded_stream


def test_documents_keep_nested_messages(spark, small_dir, tmp_path):
    expanded = M.expand_message(P._records(spark, small_dir, ["temperature"]))
    out = str(tmp_path / "docs")
    write_documents(expanded, fmt="json", path=out)
    back = spark.read.schema(expanded.schema).json(out)
    assert back.count() == expanded.count()
    assert back.where(F.size("observations") > 1).count() == expanded.where(F.size("observations") > 1).count()


def test_streamed_documents_hold_every_record(spark, small_dir, tmp_path):
    records = read_recorded_stream(spark, os.path.join(small_dir, "weather_messages.parquet"), ["wind"])
    q = stream_to_documents(M.expand_message(records), str(tmp_path / "ckpt"), {"availableNow": True},
                            fmt="json", path=str(tmp_path / "docs"))
    q.awaitTermination()
    n = spark.read.parquet(os.path.join(small_dir, "weather_messages.parquet")).where("topic = 'wind'").count()
    assert spark.read.json(str(tmp_path / "docs")).count() == n


def test_preview_prints_a_batch_frame(spark, small_dir, capsys):
    assert preview(P.qc_summary(spark, small_dir), rows=3) is None
    assert "station_id" in capsys.readouterr().out
