import os

import corpus_pipeline
from stationflow.sources.tables import read_table


def test_stages_on_odd_documents(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    left = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, corpus_pipeline.settle(stage(spark, docs, odd_dir), "stage")
        assert docs.columns == columns
        left.append(docs.count())
    assert left[0] > left[1] > left[2] > left[3] > 0.8 * left[0] and left[4] > left[3]
    most = docs.groupBy("doc_id").count().selectExpr("max(count)").first()[0]
    assert most == 2


def test_empty_documents(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "documents").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    os.symlink(os.path.join(small_dir, "benchmark.parquet"), tmp_path / "benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
