"""The pipeline's stages one after another, on odd rows and on the documents table."""

from __future__ import annotations

import os

import corpus_pipeline
from eventide.llm.near_duplicates import near_duplicates
from eventide.sources.tables import read_table


def test_every_stage_keeps_the_documents_columns(spark, root):
    docs = read_table(spark, root, "documents")
    odd = spark.createDataFrame([(None, None, None, None, None), (None, "", "en", "s", 0), (-5, None, None, None, None),
                                 (-6, "token = abcdefgh12345", "en", None, 21)] * 2, docs.schema)
    docs, columns = docs.unionByName(odd), docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = docs.count()
        docs = corpus_pipeline.save(stage(spark, docs, root), "stage")
        assert name == "tokens" or docs.columns == columns
        assert 0 < docs.count() <= before
        if name == "near duplicates":
            assert near_duplicates(docs).filter("not kept").count() == 0
    assert docs.columns == ["doc_id", "n_tokens", "ids"]


def test_empty_and_odd_tables(spark, root):
    docs = read_table(spark, root, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.save(stage(spark, docs, root), "stage")
        assert docs.count() == 0
    assert corpus_pipeline.run(spark, os.path.join(os.path.dirname(root), "odd")).count() > 100
