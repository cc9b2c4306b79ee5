"""Comparing store items with the schedule that the claims give today, and moving their due dates.

An item and a schedule row belong together when pharmacy and store key are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import format_sheet_date, store_date
from ..schemas import STORE_COLUMNS, STORE_KEY
from .history import table_key


def due_dates(schedule: DataFrame) -> DataFrame:
    """For each store key of the schedule: its due dates, the earliest (``due``) and the latest expiry on it."""
    key = table_key(*[F.col(c) for c in ("czDate", "name", "hospital", "medicine", "total_amount")])
    earliest = F.min(F.struct("nextDate", (-F.unix_date("exp")).alias("exp_backwards")))
    return (schedule.select("pharmacy_code", key.alias("tableKey"), "nextDate", "exp")
            .where(F.col("tableKey").isNotNull()).groupBy("pharmacy_code", "tableKey")
            .agg(F.collect_set("nextDate").alias("dates"), earliest.alias("first"))
            .select("pharmacy_code", "tableKey", "dates", F.col("first.nextDate").alias("due"),
                    F.date_from_unix_date(-F.col("first.exp_backwards")).alias("due_expiry")))


def moved_items(items: DataFrame, dates: DataFrame) -> DataFrame:
    """Keys of items whose due date no longer holds, with the new due date and expiry as store text."""
    holds = F.coalesce(F.array_contains("dates", store_date("nextDate")), F.lit(False))
    return (items.select(*STORE_KEY).join(dates, ["pharmacy_code", "tableKey"]).where(~holds)
            .select(*STORE_KEY, format_sheet_date("due").alias("new_date"),
                    format_sheet_date("due_expiry").alias("new_expiry")))


def move_items(items: DataFrame, moves: DataFrame) -> DataFrame:
    """Items with the moves applied, one for each key.

    Where a move meets an item that already has the new date, that item stays; of several moved to the
    same date, the one with the last old date.
    """
    joined = items.join(moves, STORE_KEY, "left")
    stayed = F.col("new_date").isNull()
    new = {"nextDate": F.coalesce("new_date", "nextDate"), "expiry": F.coalesce("new_expiry", "expiry")}
    rank = F.struct(stayed.alias("stayed"), F.col("nextDate").alias("old_date"))
    item = F.struct(*[new.get(c, F.col(c)).alias(c) for c in STORE_COLUMNS])
    keyed = joined.select("pharmacy_code", "tableKey", new["nextDate"].alias("date"), rank.alias("rank"),
                          item.alias("item"))
    return (keyed.groupBy("pharmacy_code", "tableKey", "date").agg(F.max_by("item", "rank").alias("item"))
            .select("item.*"))
