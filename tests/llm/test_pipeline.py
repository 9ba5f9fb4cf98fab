"""The corpus pipeline on documents with awkward extra columns."""

from __future__ import annotations

import corpus_pipeline
from corpus import SCHEMA, make_documents


def test_stages_accept_any_extra_column(spark, scratch):
    docs = spark.createDataFrame(make_documents(40), SCHEMA)
    for name in ("_id", "_hash", "_leaked", "node", "copies"):
        docs = docs.withColumn(name, docs["doc_id"])
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, make_documents(40)[11][1])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[1:3]:
        before, docs = docs.columns, stage(spark, docs, scratch)
        assert docs.columns == before, name
    kept = [r["doc_id"] for r in docs.collect()]
    assert 11 not in kept and 12 in kept
