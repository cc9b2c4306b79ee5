"""Loading the input tables of a run from one folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.dimensions import drug_dimension
from ..sources import tables as T


def claim_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.CLAIM_LINES)


def holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.HOLIDAYS)


def drugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drug master, checked for repeated codes."""
    return drug_dimension(T.read_table(spark, tables_dir, T.DRUG_MASTER))


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.SCHEDULE_HISTORY)


def store_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.STORE_ITEMS)


def item_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.ITEM_EXPORTS)


def outbound_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.OUTBOUND_STOCK)
