"""Every stage of the corpus pipeline on small tables made up for the test."""

from __future__ import annotations

import os

import pytest
from helpers import ODD, documents, prose

import corpus_pipeline


@pytest.fixture()
def tables(spark, scratch) -> str:
    passage, item = prose(60, 70), prose(61, 40)
    texts = [*ODD, *(prose(i, 120) for i in range(40)), f"{prose(200, 90)}\n{passage}", f"{passage}\n{prose(201, 90)}",
             prose(7, 120) + " more", f"{prose(202, 30)} {item} {prose(203, 30)}"]
    texts += [f"{prose(300 + i, 40)} you stupid idiot, I hate you, shut up {prose(400 + i, 10)}" for i in range(20)]
    docs = documents(spark, texts)
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    labels = [(i, 1, int(i >= len(texts) - 20)) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(scratch, "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        os.path.join(scratch, "benchmark.parquet"))
    return scratch


def test_stages_keep_clean_documents_and_their_columns(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    first = len(ODD)
    copy, leaked = first + 42, first + 43
    _, lines, near, benchmark, _ = (stage for _, stage in corpus_pipeline.STAGES)
    cut = lines(spark, docs, tables)
    assert cut.columns == docs.columns and cut.count() >= docs.count() - 2
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert len(texts[first + 41]) < len(docs.where(f"doc_id = {first + 41}").first().text)
    kept = near(spark, docs, tables)
    assert kept.columns == docs.columns
    assert copy not in {r.doc_id for r in kept.collect()} and kept.where(f"doc_id = {first + 7}").count() == 1
    clean = benchmark(spark, docs, tables)
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in clean.collect()} == {leaked}


def test_the_whole_run_places_every_kept_document(spark, tables):
    placed = corpus_pipeline.run(spark, tables).toPandas()
    assert set(range(len(ODD), len(ODD) + 40)) - {len(ODD) + 7} <= set(placed["doc_id"])
    assert len(ODD) + 43 not in set(placed["doc_id"])
    assert placed.groupby("sequence_id")["length"].sum().max() <= 2048
