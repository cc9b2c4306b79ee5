"""The refill sheet history: typed dates, per-pharmacy day statistics and store keys.

The history is the sheet as exported, one row per sheet row (``row_no``
gives the sheet order). Its dates are hand-typed ``yyyy/M/d`` text; all
typing is NULL-safe, so a bad cell never stops a load.

Per-pharmacy statistics are hash aggregates (with map-side partial steps),
never windows over a pharmacy: one pharmacy may hold a large share of all
rows. They have one row per pharmacy and are broadcast back to the rows after
a size check, so the rows themselves are not shuffled by pharmacy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import format_sheet_date, sheet_date
from ..functions.numbers import amount_decimal, amount_text
from ..schemas import HISTORY_COLUMNS, STORE_COLUMNS, STORE_KEY
from .dimensions import sized_broadcast

MARK_COLUMNS = ["mark", "mark2", "standard"]


def typed_history(history: DataFrame) -> DataFrame:
    """History rows with ``nextDate``, ``exp`` and ``czDate`` as dates; all else as given."""
    return history.select(*[sheet_date(c).alias(c) if c in ("nextDate", "exp", "czDate")
                            else F.col(c) for c in HISTORY_COLUMNS])


def dispensing_days(history: DataFrame) -> DataFrame:
    """Distinct ``(pharmacy_code, czDate)`` with a readable day."""
    return (history.select("pharmacy_code", sheet_date("czDate").alias("czDate"))
            .where(F.col("czDate").isNotNull()).distinct())


def date_bounds(history: DataFrame) -> DataFrame:
    """Earliest and latest readable dispensing day of each pharmacy (NULL if none)."""
    return (history.select("pharmacy_code", sheet_date("czDate").alias("czDate"))
            .groupBy("pharmacy_code")
            .agg(F.min("czDate").alias("first_day"), F.max("czDate").alias("last_day")))


def previous_dispense_dates(history: DataFrame) -> DataFrame:
    """Second-latest distinct dispensing day per pharmacy: the cutoff for new rows.

    One aggregate whose map-side step already reduces each task's rows to
    distinct days, of which a pharmacy has at most a few thousand. A pharmacy
    with fewer than two distinct days gets a NULL cutoff.
    """
    latest_first = F.sort_array(F.collect_set(sheet_date("czDate")), asc=False)
    return history.groupBy("pharmacy_code").agg(F.try_element_at(latest_first, F.lit(2)).alias("cutoff"))


def earliest_days(history: DataFrame) -> DataFrame:
    """Per pharmacy, the least readable ``czDate`` (a small table, one row per pharmacy)."""
    return (history.select("pharmacy_code", sheet_date("czDate").alias("_day"))
            .groupBy("pharmacy_code").agg(F.min("_day").alias("_first_day")))


def with_filled_dispense_date(history: DataFrame, out_col: str = "filled_czDate") -> DataFrame:
    """Add the row's own readable ``czDate``, else its pharmacy's earliest one."""
    return (history.join(sized_broadcast(earliest_days(history)), "pharmacy_code", "left")
            .withColumn(out_col, F.coalesce(sheet_date("czDate"), F.col("_first_day")))
            .drop("_first_day"))


def fill_blank_marks(history: DataFrame) -> DataFrame:
    """NULL ``mark``, ``mark2`` and ``standard`` become empty text; nothing else changes."""
    return history.fillna("", subset=MARK_COLUMNS)


def exclude_hospital(df: DataFrame, pattern: str) -> DataFrame:
    """Drop rows whose hospital contains a match of ``pattern``; NULL hospitals stay."""
    return df.where(~F.coalesce(F.col("hospital").rlike(pattern), F.lit(False)))


def after_cutoff(history: DataFrame, cutoff: dt.date) -> DataFrame:
    """History rows whose readable ``czDate`` is later than ``cutoff``."""
    return history.where(sheet_date("czDate") > F.lit(cutoff))


def table_key(day: Column, name: Column, hospital: Column, medicine: Column,
              amount: Column) -> Column:
    """Store key text: day as ``yyyy/MM/dd``, name, hospital, medicine and two-decimal amount.

    Joined without separator or trimming; NULL when any part is NULL.
    """
    return F.concat(format_sheet_date(day), name, hospital, medicine, amount_text(amount))


def keyed_history(history: DataFrame) -> DataFrame:
    """History rows with their store attributes and a ``reason`` when they cannot be keyed.

    ``reason`` is the first that applies: a NULL ``name``, ``hospital``,
    ``medicine`` or ``total_amount``; an unreadable ``nextDate`` or ``exp``;
    no ``czDate`` of the row or its pharmacy.
    """
    filled = with_filled_dispense_date(history, "_cz")
    next_day, exp_day = sheet_date("nextDate"), sheet_date("exp")
    reason = (F.when(F.col("name").isNull(), F.lit("name"))
              .when(F.col("hospital").isNull(), F.lit("hospital"))
              .when(F.col("medicine").isNull(), F.lit("medicine"))
              .when(F.col("total_amount").isNull(), F.lit("total_amount"))
              .when(next_day.isNull(), F.lit("nextDate"))
              .when(exp_day.isNull(), F.lit("exp"))
              .when(F.col("_cz").isNull(), F.lit("czDate")))
    return filled.select(
        "row_no", "pharmacy_code", "name", "hospital", "medicine",
        table_key(F.col("_cz"), F.col("name"), F.col("hospital"), F.col("medicine"),
                  F.col("total_amount")).alias("tableKey"),
        format_sheet_date(next_day).alias("nextDate"),
        amount_decimal(amount_text("total_amount")).alias("total_amount"),
        format_sheet_date(exp_day).alias("expiry"),
        format_sheet_date("_cz").alias("czDate"),
        reason.alias("reason"))


def history_rejects(keyed: DataFrame) -> DataFrame:
    """``row_no, pharmacy_code, reason`` of rows that cannot be keyed."""
    return keyed.where(F.col("reason").isNotNull()).select("row_no", "pharmacy_code", "reason")


def history_items(keyed: DataFrame) -> DataFrame:
    """Accepted rows as store items, with ``row_no`` still attached."""
    return keyed.where(F.col("reason").isNull()).select("row_no", *STORE_COLUMNS)


def last_write_wins(items: DataFrame, order_cols: list[str]) -> DataFrame:
    """One item per store key: the one with the greatest ``order_cols``.

    A ``max`` over a struct led by the ordering columns: an aggregate with a
    map-side partial step, so even a key repeated across a large share of
    the load collapses before its shuffle.
    """
    values = [c for c in items.columns if c not in STORE_KEY]
    ordered = order_cols + [c for c in values if c not in order_cols]
    latest = (items.groupBy(*STORE_KEY)
              .agg(F.max(F.struct(*[F.col(c) for c in ordered])).alias("_latest")))
    return latest.select(*STORE_KEY, *[F.col("_latest").getField(c).alias(c) for c in values])


def sheet_position(history: DataFrame, index: int) -> DataFrame:
    """The history row at 0-based sheet position ``index`` (no row when shorter)."""
    return history.orderBy("row_no").offset(index).limit(1)


def first_rows(history: DataFrame, n: int) -> DataFrame:
    """The ``n`` history rows earliest in sheet order."""
    return history.orderBy("row_no").limit(n)

