"""Columns that happen to have an operator's own names come back as they were."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_leave_columns_alone(spark, small, stage):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for name in ("text_hash", "strength", "fp", "size"):
        docs = docs.withColumn(name, F.concat(F.lit(name), "doc_id"))
    out = stage(spark, docs, small)
    assert out.columns[:len(docs.columns)] == docs.columns and not out.isEmpty()
    assert out.select(*docs.columns).exceptAll(docs).isEmpty()
