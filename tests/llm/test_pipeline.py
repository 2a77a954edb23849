"""The corpus pipeline on stored tables: every stage keeps what it should."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_shrink_the_corpus(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, base), "test-stage")
        assert docs.columns == columns, name
        left = [r.doc_id for r in docs.select("doc_id").collect()]
        assert len(left) == len(set(left)) and set(left) <= ids, name
        ids = set(left)
    assert len(ids) > 100
    packed = corpus_pipeline.run(spark, base)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == ids
