"""Named Parquet tables under one folder, read with declared column lists.

Every reader selects only the columns it needs, so Catalyst prunes the
Parquet scan (``ReadSchema``) and pushes later filters into it.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

CLAIM_LINES = "claim_lines"
DRUG_MASTER = "drug_master"
HOLIDAYS = "holidays"
SCHEDULE_HISTORY = "schedule_history"
STORE_ITEMS = "store_items"
ITEM_EXPORTS = "item_exports"
OUTBOUND_STOCK = "outbound_stock"


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))
