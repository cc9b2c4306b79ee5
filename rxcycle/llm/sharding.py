"""Deal documents to shards so that every shard has the corpus' mixture of sources.

Rows are shuffled by a seeded hash and ranked inside their source; the rank divided by the
source's size spreads each source evenly between 0 and 1. Sorting all rows by that fraction
interleaves the sources in proportion, and equal cuts of the order are the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxcycle.workspace import checkpoint_root

#: Orders are ranked in this many independent ranges, so a hot source never meets in one task.
RANGES = 4096
RANGE_BITS = 12


def _ranked(rows: DataFrame, group: list[str], span: str, order: list[str], rank: str) -> DataFrame:
    """Rank rows from 0 inside ``group`` by ``order``; ``span`` numbers ranges of that order."""
    counts = rows.groupBy(*group, span).agg(F.count("*").alias("n"))
    total = Window.partitionBy(*group)
    before = counts.select(*group, span, F.sum("n").over(total).alias("group_rows"), (
        F.sum("n").over(total.orderBy(span)) - F.col("n")).alias("before"))
    local = F.row_number().over(Window.partitionBy(*group, span).orderBy(*order))
    return (rows.withColumn("local", local).join(before, [*group, span])
            .withColumn(rank, F.col("before") + F.col("local") - 1).drop("before", "local", span))


def mixed_shards(documents: DataFrame, shards: int = 40, seed: int = 17,
                 size: Column | None = None) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    Shards have equal row counts, at most one apart, and ``slot`` numbers a shard's rows from 0.
    ``size`` is the text's UTF-8 bytes plus 16 unless given. A null text has no bytes and the
    checksum of an empty one; null sources form a source of their own. Repeated rows are dealt
    each, other columns are ignored, and an empty table gives an empty result.
    """
    checkpoint_root(documents.sparkSession)
    length = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    shuffled = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)
    rows = documents.select(
        "doc_id", (length if size is None else size).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("stratum"),
        shuffled.alias("shuffled")).withColumn(
            "span", F.shiftright("shuffled", 63 - RANGE_BITS))
    ties = ["shuffled", "doc_id", "text_crc32"]
    # Numbers only; kept in the shared folder so that both passes below see the same ranks.
    ranked = _ranked(rows, ["stratum"], "span", ties, "rank").checkpoint()
    middle = 2 * F.col("rank") + 1
    spread = (ranked.withColumn("fraction", middle / (2 * F.col("group_rows")))
              .withColumn("span", F.least(F.floor(F.col("fraction") * RANGES), F.lit(RANGES - 1)))
              .withColumn("everything", F.lit(0)).drop("group_rows"))
    placed = _ranked(spread, ["everything"], "span", ["fraction", *ties], "place")
    shard = F.expr(f"place * {shards} div group_rows")
    return placed.withColumn("shard", shard.cast("int")).select(
        "doc_id", "size", "text_crc32", "shard",
        F.expr(f"place - (shard * group_rows + {shards - 1}) div {shards}").alias("slot"))
