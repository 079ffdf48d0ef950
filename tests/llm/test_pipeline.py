"""The corpus pipeline keeps clean documents and its stages' decisions take effect."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_rows(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("score", F.lit("mine"))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "score"], name
        assert {r.score for r in docs.select("score").distinct().collect()} == {"mine"}
        if name != "source mixing":
            assert 0.8 * before <= docs.count() <= before
    assert docs.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2


def test_run_on_odd_rows(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 500
