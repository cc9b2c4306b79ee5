"""Clean a corpus of documents and pack it for training, stage by stage.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. All but the last return
the columns of ``documents``; each works on everything the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcycle.llm.decontamination import drop_contaminated
from rxcycle.llm.line_dedup import dedup_lines
from rxcycle.llm.pattern_packing import pack_documents
from rxcycle.llm.samples import fold
from rxcycle.llm.shingle_join import shingle_components
from rxcycle.llm.toxicity import drop_toxic, fit_toxicity_model
from rxcycle.sources.tables import read_table
from rxcycle.workspace import run_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a classifier fitted on the known labels calls toxic.

    The classifier learns from the whole table of documents, so that its labelled texts don't
    depend on what is being filtered.
    """
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return drop_toxic(docs, fit_toxicity_model(documents, labels.where(fold("doc_id", 5) != 0)))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of nothing else is dropped."""
    cut = dedup_lines(docs).where("n_removed = 0 or n_removed < n_lines")
    length = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return cut.withColumns(length).select(*docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    copies = shingle_components(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, in whatever order its passages come."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every piece of a document its place in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("repeated lines", remove_repeated_lines),
    ("near copies", remove_near_copies),
    ("benchmark", remove_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
