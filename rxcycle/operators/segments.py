"""Claims and prescriptions from line order.

A claim starts at an ``RE`` line and runs to the next ``RE`` of the same
file; a prescription starts at an ``SH`` line and runs to the next ``SH`` or
the end of its claim. There are no foreign keys: position is the only link.

Position is resolved with running window aggregates, but never over a whole
file in one task. Lines are grouped into blocks of ``lines_per_block``
consecutive line numbers and each ``(source_file, block)`` is one window
partition, so a file of any size spreads over many tasks. This is the one
shuffle of the claim lines. Inside a block the lines are sorted by number,
so the copies of a line delivered twice sit next to each other and are
dropped there (``lag``), without a separate de-duplication shuffle.

Only a file longer than one block needs anything carried from block to
block. One small job over the line numbers looks for such a file first and counts
the lines, which gives the number of tasks. With no such file, the lines are read
and shuffled once and nothing is joined.
Otherwise a per-block summary supplies what each block needs:

* a hash aggregate over the long files gives each block's last ``RE`` line and
  last ``SH`` line (numbers only, so copies do not matter and the map-side
  partial step reduces it to one row per block and task);
* a window over the blocks of a file carries them forward;
* the header fields of the carried lines (at most one ``RE`` and one ``SH``
  per block after the first) are joined back by file and line number.

Inside a block the last header is carried as a struct (line number and
fields): the struct of a header line is never NULL, so the running
``last(..., ignorenulls)`` picks the latest header and a NULL name or dosage
form can never be filled from an earlier claim.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ..sources.claims import (DEFAULT_LINES_PER_BLOCK, claim_records, line_block, strip_replacement,
                              without_copies)

# Fields the headers contribute: RE c04 (patient), RE c12 (hospital), SH c02 (form).
HEADER_FIELDS = ["c02", "c04", "c12"]

# Lines that one task sorts, unless a block has more: a larger table takes more tasks, not larger ones.
LINES_PER_TASK = 1 << 18


def _is(record: str) -> Column:
    return F.col("c00") == record


def extent(lines: DataFrame) -> Row:
    """How many ``lines`` there are, and the largest line number (``last``) in any file."""
    return lines.agg(F.count("*").alias("lines"), F.coalesce(F.max("line_no"), F.lit(0)).alias("last")).first()


def _carried_headers(lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Per block after a file's first: the claim and prescription carried into it."""
    long_files = (lines.where(F.col("line_no") > lines_per_block).select("source_file").distinct())
    heads = (lines.where(F.col("c00").isin("RE", "SH"))
             .select("source_file", "line_no", "c00", *HEADER_FIELDS)
             .join(long_files, "source_file", "left_semi").distinct())
    blocks = (lines.select("source_file", line_block(lines_per_block).alias("block"))
              .join(long_files, "source_file", "left_semi").distinct())
    summary = heads.groupBy("source_file", line_block(lines_per_block).alias("block")).agg(
        F.max(F.when(_is("RE"), F.col("line_no"))).alias("block_re_line"),
        F.max(F.when(_is("SH"), F.col("line_no"))).alias("block_sh_line"),
        F.count_if(_is("RE")).alias("block_claims"))
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = blocks.join(summary, ["source_file", "block"], "left").select(
        "source_file", "block",
        F.max("block_re_line").over(earlier).alias("carried_re_line"),
        F.max("block_sh_line").over(earlier).alias("carried_sh_line"),
        F.coalesce(F.sum("block_claims").over(earlier), F.lit(0)).alias("claims_before"))
    re_heads = heads.where(_is("RE")).select(
        "source_file", F.col("line_no").alias("carried_re_line"),
        F.col("c04").alias("carried_name"), F.col("c12").alias("carried_hospital"))
    sh_heads = heads.where(_is("SH")).select(
        "source_file", F.col("line_no").alias("carried_sh_line"), F.col("c02").alias("carried_form"))
    return (carried.where(F.col("block") > 0)
            .join(re_heads, ["source_file", "carried_re_line"], "left")
            .join(sh_heads, ["source_file", "carried_sh_line"], "left"))


def assign_claims(lines: DataFrame, fields: list[str],
                  lines_per_block: int = DEFAULT_LINES_PER_BLOCK, *,
                  clean: bool = True, number_claims: bool = False,
                  size: Row | None = None) -> DataFrame:
    """Distinct claim lines with their claim and prescription headers.

    ``lines`` is a claim-lines table (copies allowed); ``fields`` the claim
    columns to keep besides ``source_file``, ``line_no`` and ``c00``. Output
    adds

    * ``claim_line``, ``name``, ``hospital``: the line of the claim's ``RE``
      and its fields (NULL before the file's first ``RE``);
    * ``claim_no``: with ``number_claims``, the number of ``RE`` lines of the
      file up to this line (NULL otherwise);
    * ``rx_line``, ``form``: the line of the prescription's ``SH`` and its
      dosage form, NULL when the line is not inside a prescription of its
      claim (before the claim's first ``SH``);
    * ``block``: the block in which the claim begins. Where no file is longer than
      a block, the lines come partitioned by ``source_file`` and ``block``.

    ``size`` is the :func:`extent` of ``lines``, if the caller knows it.

    U+FFFD, left by bad bytes, is removed from patient names only; every other
    field stays as delivered. ``clean=False`` keeps it in names too.
    """
    keep = list(dict.fromkeys(["c00"] + fields + HEADER_FIELDS))
    records = (claim_records(lines, keep, distinct=False, clean=False)
               .withColumn("block", line_block(lines_per_block)))
    size = size or extent(lines)
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, size["lines"] // LINES_PER_TASK)
    records = records.repartition(tasks, "source_file", "block")
    once = without_copies(records)
    running = (Window.partitionBy("source_file", "block").orderBy("line_no")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    claim_head = F.when(_is("RE"), F.struct(
        F.col("line_no").alias("line"), F.col("c04").alias("name"),
        F.col("c12").alias("hospital")))
    rx_head = F.when(_is("SH"), F.struct(F.col("line_no").alias("line"),
                                          F.col("c02").alias("form")))
    counts = [F.count_if(_is("RE")).over(running).alias("local_claims")] if number_claims else []
    found = once.select(
        "*",
        F.last(claim_head, ignorenulls=True).over(running).alias("local_re"),
        F.last(rx_head, ignorenulls=True).over(running).alias("local_sh"),
        *counts)
    claim, rx = F.col("local_re"), F.col("local_sh")
    claim_no = F.col("local_claims") if number_claims else F.lit(None).cast("long")

    block = F.col("block")
    if size["last"] > lines_per_block:
        found = found.join(_carried_headers(lines, lines_per_block), ["source_file", "block"], "left")
        claim = F.coalesce(claim, F.when(F.col("carried_re_line").isNotNull(), F.struct(
            F.col("carried_re_line").alias("line"), F.col("carried_name").alias("name"),
            F.col("carried_hospital").alias("hospital"))))
        rx = F.coalesce(rx, F.when(F.col("carried_sh_line").isNotNull(), F.struct(
            F.col("carried_sh_line").alias("line"), F.col("carried_form").alias("form"))))
        if number_claims:
            claim_no = claim_no + F.coalesce(F.col("claims_before"), F.lit(0))
        block = F.floor((claim.getField("line") - 1) / F.lit(lines_per_block)).cast("long")

    inside = claim.isNotNull() & rx.isNotNull() & (rx.getField("line") > claim.getField("line"))
    name = claim.getField("name")
    out_fields = [c for c in dict.fromkeys(["c00"] + fields)]
    return found.select(
        "source_file", "line_no", *out_fields,
        claim.getField("line").alias("claim_line"),
        (strip_replacement(name) if clean else name).alias("name"),
        claim.getField("hospital").alias("hospital"),
        claim_no.alias("claim_no"),
        F.when(inside, rx.getField("line")).alias("rx_line"),
        F.when(inside, rx.getField("form")).alias("form"),
        block.alias("block"))


def claim_segments(lines: DataFrame, lines_per_block: int = DEFAULT_LINES_PER_BLOCK) -> DataFrame:
    """``(source_file, line_no, claim_no)`` for every line at or after its file's first ``RE``."""
    assigned = assign_claims(lines, [], lines_per_block, number_claims=True)
    return (assigned.where(F.col("claim_line").isNotNull())
            .select("source_file", "line_no", "claim_no"))


def prescription_segments(lines: DataFrame,
                          lines_per_block: int = DEFAULT_LINES_PER_BLOCK) -> DataFrame:
    """``(source_file, line_no, claim_no, rx_no)`` for every line inside a prescription.

    ``rx_no`` numbers the ``SH`` lines of a claim from 1: the rank of the
    prescription's ``SH`` among its claim's ``SH`` lines, from a window over
    ``SH`` lines only (partitioned by claim), joined back by ``SH`` line.
    """
    inside = (assign_claims(lines, [], lines_per_block, number_claims=True)
              .where(F.col("rx_line").isNotNull()))
    by_claim = Window.partitionBy("source_file", "claim_line").orderBy("line_no")
    ranks = (inside.where(_is("SH"))
             .select("source_file", F.col("line_no").alias("rx_line"),
                     F.row_number().over(by_claim).cast("long").alias("rx_no")))
    return (inside.join(ranks, ["source_file", "rx_line"])
            .select("source_file", "line_no", "claim_no", "rx_no"))
