"""The corpus pipeline and the stored-table jobs, on odd and on empty tables."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
import sentencepiece

import corpus_pipeline

TABLES = ["documents", "labels", "pages", "benchmark", "embeddings"]


@pytest.fixture(scope="module")
def empty_dir(spark, small_dirs, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        spark.read.parquet(f"{small_dirs[-1]}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_pipeline_on_odd_documents(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, 1, 0) for k in range(0, 40, 3)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == odd_docs.columns
    # Prose stays, once for each group of copies; empty, repetitive and one-word texts go.
    found = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert set(range(4, 40)) <= found
    assert not found & {103, 104, 105, 106, 107, 108}
    assert len(found & {0, 100}) == len(found & {1, 101, 102}) == len(found & {3, None}) == 1
    # The mix may take a document of a light source not at all, but adds none.
    encoded = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()}
    assert encoded and encoded <= found


def test_pipeline_on_no_documents(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).count() == 0
