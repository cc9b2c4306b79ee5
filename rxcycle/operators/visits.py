"""New schedule rows: visits and days the store does not cover yet, and the sheet format.

The store is probed with one keyed anti-join instead of one lookup per row.
Its side is first reduced to distinct keys (a hash aggregate with a
map-side partial step); adaptive execution broadcasts it when that result
is small and shuffle-joins it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import format_sheet_date, store_date
from ..functions.numbers import amount_text
from ..schemas import SCHEDULE_COLUMNS
from .history import exclude_hospital

# Hospitals whose rows never go to the sheet: branch clinics, "分院".
DEFAULT_EXCLUDE = "分院"

VISIT_KEY = ["pharmacy_code", "czDate", "name"]
DAY_KEY = ["pharmacy_code", "czDate"]


def stored_keys(store: DataFrame, key: list[str]) -> DataFrame:
    """Distinct ``key`` of store items, with the item's ``czDate`` read as a date."""
    cols = [store_date("czDate").alias("czDate") if c == "czDate" else F.col(c) for c in key]
    return store.select(*cols).where(F.col("czDate").isNotNull()).distinct()


def unstored_visits(schedule: DataFrame, store: DataFrame) -> DataFrame:
    """Schedule rows whose (pharmacy, dispensing day, patient name) has no store item.

    Names compare exactly; a NULL name matches nothing, so those rows stay.
    One stored item hides every row of that patient and day, from any hospital.
    """
    return (schedule.join(stored_keys(store, VISIT_KEY), VISIT_KEY, "left_anti")
            .select(*schedule.columns))


def unstored_days(schedule: DataFrame, store: DataFrame) -> DataFrame:
    """Schedule rows on days for which the pharmacy has no store item at all."""
    return (schedule.join(stored_keys(store, DAY_KEY), DAY_KEY, "left_anti")
            .select(*schedule.columns))


def stored_visit_items(store: DataFrame, schedule: DataFrame) -> DataFrame:
    """Store items that already cover a claim visit of ``schedule``."""
    visits = (schedule.where(F.col("name").isNotNull())
              .select(*VISIT_KEY).distinct())
    keyed = store.withColumn("_day", store_date("czDate"))
    return (keyed.join(visits.withColumnRenamed("czDate", "_day"),
                       ["pharmacy_code", "_day", "name"], "left_semi")
            .select(*store.columns))


def missing_day_counts(schedule: DataFrame, store: DataFrame,
                       exclude: str = DEFAULT_EXCLUDE) -> DataFrame:
    """Rows per (pharmacy, dispensing day) that the store does not cover at all."""
    new = unstored_days(exclude_hospital(schedule, exclude), store)
    return new.groupBy("pharmacy_code", "czDate").agg(F.count("*").alias("n"))


def sort_schedule(schedule: DataFrame) -> DataFrame:
    """By due date, then patient name (code-point order), NULLs last in both."""
    return schedule.orderBy(F.col("nextDate").asc_nulls_last(), F.col("name").asc_nulls_last())


def sheet_text(schedule: DataFrame) -> DataFrame:
    """Schedule rows as sheet text: ``yyyy/MM/dd`` dates, two-decimal amounts."""
    cols = {c: F.col(c) for c in SCHEDULE_COLUMNS}
    for c in ("nextDate", "exp", "czDate"):
        cols[c] = format_sheet_date(c)
    cols["total_amount"] = amount_text("total_amount")
    return schedule.select(*[cols[c].alias(c) for c in SCHEDULE_COLUMNS])


def sheet_rows(schedule: DataFrame) -> DataFrame:
    """Sorted sheet text. The sort runs on typed dates, which order as their text does."""
    return sheet_text(sort_schedule(schedule))
