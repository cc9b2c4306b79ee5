"""The corpus operators as jobs over a folder of tables; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcycle.llm.byte_pairs import decode_ids, encode_texts
from rxcycle.llm.decontamination import find_contamination
from rxcycle.llm.language import fit_language_model, identify_language
from rxcycle.llm.line_dedup import dedup_lines
from rxcycle.llm.nearest import nearest_vectors
from rxcycle.llm.pattern_packing import pack_documents
from rxcycle.llm.samples import fold
from rxcycle.llm.sharding import mixed_shards
from rxcycle.llm.shingle_join import shingle_components
from rxcycle.llm.token_counts import token_counts
from rxcycle.llm.token_matrix import token_matrix
from rxcycle.llm.toxicity import fit_toxicity_model, score_toxicity
from rxcycle.llm.whitening import whiten
from rxcycle.sources.tables import read_table


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return token_counts(read_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return shingle_components(read_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return dedup_lines(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out of the fit."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = fit_toxicity_model(documents, labels.where(fold("doc_id", 5) != 0))
    return score_toxicity(documents, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a third of the documents is held out of the fit."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_language_model(documents.where(fold("doc_id", 3) != 1))
    return identify_language(documents, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of the item found."""
    return find_contamination(*(read_table(spark, tables_dir, t) for t in ("documents", "benchmark")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their place in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards of equal row counts and the same mixture of sources."""
    return mixed_shards(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_token_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed token-id matrices of all documents, one row per sequence of 2048 ids."""
    return token_matrix(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened coordinates of every vector."""
    return whiten(read_table(spark, tables_dir, "embeddings"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    encoded = decode_ids(encode_texts(read_table(spark, tables_dir, "documents")))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
