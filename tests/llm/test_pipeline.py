"""The corpus pipeline on the smallest tables: what it packs is a part of the documents."""

import os

import corpus_pipeline


def test_stages_keep_a_part_of_the_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    total = spark.read.parquet(f"{folder}/documents.parquet").count()
    packed = corpus_pipeline.run(spark, folder)
    assert total / 2 < packed.select("doc_id").distinct().count() < total
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").count() == 0
