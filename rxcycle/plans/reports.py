"""Reports for pharmacists and buyers, from the schedule: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators.demand import forecast_use, medicine_use
from ..operators.outbound import reconcile
from ..operators.supplies import covered_days, daily_supplies, overlapping_supplies
from ..workspace import checkpoint_root
from . import inputs
from .jobs import refill_schedule, schedule_parts


def double_prescriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients who get the same medicine from two hospitals for overlapping days, to ask the doctors."""
    rows = schedule_parts(spark, tables_dir).rows(extra=["daily", "days"])
    return overlapping_supplies(daily_supplies(rows, "hospital"))


def medication_adherence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On how many days each patient's supply of a medicine lasted, to find those who run out."""
    rows = schedule_parts(spark, tables_dir).rows(extra=["daily", "days"])
    return covered_days(daily_supplies(rows))


def reconcile_outbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medicines claimed against medicines handed out, for each pharmacy and day."""
    return reconcile(refill_schedule(spark, tables_dir), inputs.outbound_stock(spark, tables_dir))


FORECAST_MONTH = dt.date(2020, 12, 1)


def forecast_demand(spark: SparkSession, tables_dir: str, month: dt.date = FORECAST_MONTH) -> DataFrame:
    """What each pharmacy will dispense of each medicine in ``month``, beside what it did dispense.

    Forecasts use only what was dispensed before the month, so they can be made while it is ahead.
    """
    checkpoint_root(spark)
    month = month.replace(day=1)
    return forecast_use(medicine_use(refill_schedule(spark, tables_dir), month).checkpoint(), month)
