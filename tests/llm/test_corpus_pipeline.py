"""The corpus pipeline on the small tables: every stage filters what the one before it kept."""

import os

import corpus_pipeline


def test_stages(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    result = corpus_pipeline.run(spark, small).collect()
    ids = [r.doc_id for r in result]
    assert len(set(ids)) == len(ids) and set(ids) < kept and len(ids) > 0.3 * len(kept)
    assert all(r.ids[-1] == 2 and len(r.ids) == len(r.begins) == len(r.ends) for r in result)
