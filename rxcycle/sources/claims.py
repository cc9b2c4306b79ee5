"""Claim files: ordered, ragged, all-text records in which position is the only link.

Two entry points give the same layout (``source_file, pharmacy_code, payer,
loaded_at, line_no, c00 .. c12, rest``):

* :func:`claim_records` cleans an ingested claim-lines table: a line
  delivered twice (same file and line number) counts once, and the U+FFFD
  replacement characters left by bad bytes are removed.
* :func:`read_claim_files` ingests the raw Shift-JIS files themselves,
  numbering lines in file order without funnelling a file through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schemas import CLAIM_TEXT_FIELDS
from ..sinks.csv import JAPANESE_WINDOWS
from .files import from_path, number_records, read_records

REPLACEMENT_CHARACTER = "\ufffd"

# Claim records are at most this many fields wide.
CLAIM_RECORD_WIDTH = 180

# Pharmacy and payer in a claim file's path.
CLAIM_FOLDERS = r"/(\d{10})/\d{4}-\d{2}/([^/]+)/"
# A claim file's path below the folder it was delivered to.
DELIVERED_PATH = r"/(\d{10}/\d{4}-\d{2}/[^/]+/.*)$"

RECORD_COLUMNS = ["source_file", "pharmacy_code", "payer", "line_no", "c00"] + CLAIM_TEXT_FIELDS

# Lines per window partition. A block is sorted inside one task, so it must
# fit comfortably in executor memory; ordinary claim files are one block.
DEFAULT_LINES_PER_BLOCK = 1 << 20


def strip_replacement(col: Column | str) -> Column:
    """Remove every U+FFFD from a text column; nothing else changes."""
    col = F.col(col) if isinstance(col, str) else col
    return F.replace(col, F.lit(REPLACEMENT_CHARACTER), F.lit(""))


def line_block(lines_per_block: int = DEFAULT_LINES_PER_BLOCK) -> Column:
    """The number of the block of consecutive lines, from 0, in which a line stands."""
    return F.floor((F.col("line_no") - 1) / F.lit(lines_per_block)).cast("long")


def without_copies(records: DataFrame) -> DataFrame:
    """Each line of ``records`` once; they have their ``block``.

    Lines are sorted by number inside their block, where copies of a line sit next to each other.
    """
    in_order = Window.partitionBy("source_file", "block").orderBy("line_no")
    return (records.withColumn("_prev_line", F.lag("line_no").over(in_order))
            .where(F.col("_prev_line").isNull() | (F.col("_prev_line") != F.col("line_no")))
            .drop("_prev_line"))


def claim_records(lines: DataFrame, columns: list[str] | None = None, *,
                  distinct: bool = True, clean: bool = True) -> DataFrame:
    """One row per distinct (source_file, line_no), text fields cleaned.

    Copies of a line are equal in every column, so any one of them may stay.
    They are dropped after a shuffle by file and block: a hash table of whole
    lines before it would hold all that a task reads. ``columns`` restricts
    the output (and so the Parquet scan) to what the caller needs; the key
    columns are always kept. ``distinct=False`` keeps copies;
    ``clean=False`` keeps the text exactly as delivered.
    """
    wanted = RECORD_COLUMNS if columns is None else list(dict.fromkeys(
        ["source_file", "line_no"] + columns))
    cleaned = lines.select(*[strip_replacement(c).alias(c) if clean and c in CLAIM_TEXT_FIELDS
                             else F.col(c) for c in wanted])
    return without_copies(cleaned.withColumn("block", line_block())).drop("block") if distinct else cleaned


def read_claim_files(spark: SparkSession, paths: list[str] | str, *, payer: str | None = None,
                     pharmacy_code: str | None = None, encoding: str = JAPANESE_WINDOWS,
                     width: int = CLAIM_RECORD_WIDTH) -> DataFrame:
    """Read raw claim files into the claim-lines layout.

    Pharmacy and payer come from the folders ``<pharmacy>/<YYYY-MM>/<payer>/`` above a file where
    they aren't given, so one call reads the files of many pharmacies; ``source_file`` is the path from
    the pharmacy's folder on, or the whole path outside such folders. Undecodable bytes become
    U+FFFD. ``rest`` joins the fields from the 13th to the last filled one with commas; empty
    fields between them keep their place.
    """
    lines = number_records(read_records(spark, paths, width, encoding=encoding))
    rest = F.rtrim(F.concat_ws(",", *[F.coalesce(F.col(f"f{i:03d}"), F.lit("")) for i in range(13, width)]),
                   F.lit(","))
    return lines.select(
        F.coalesce(from_path(DELIVERED_PATH), "source_file").alias("source_file"),
        (from_path(CLAIM_FOLDERS, 1) if pharmacy_code is None else F.lit(pharmacy_code)).alias("pharmacy_code"),
        (from_path(CLAIM_FOLDERS, 2) if payer is None else F.lit(payer)).alias("payer"),
        F.current_timestamp().cast("timestamp_ntz").alias("loaded_at"),
        "line_no",
        F.col("f000").alias("c00"),
        *[F.col(f"f{i:03d}").alias(f"c{i:02d}") for i in range(1, 13)],
        F.nullif(rest, F.lit("")).alias("rest"))
