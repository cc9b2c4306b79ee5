"""Demand for medicines: what pharmacies dispense in a month, and a forecast of it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Months of history that a forecast looks back on.
HISTORY_MONTHS = 36
#: Dispensings after which a pharmacy's own use of a medicine weighs as much as what is usual elsewhere.
TRUSTED_DISPENSINGS = 12


def medicine_use(schedule: DataFrame, month: dt.date, history_months: int = HISTORY_MONTHS) -> DataFrame:
    """For each pharmacy and medicine dispensed before ``month``: past quantity, rows and months, and
    the quantity in the month itself (``actual``). ``month`` is its first day."""
    day, amount = F.col("czDate"), F.col("total_amount")
    first, after = F.lit(month), F.add_months(F.lit(month), 1)
    recent = (day < first) & (day >= F.add_months(first, -history_months))
    return (schedule.where(F.col("medicine").isNotNull() & amount.isNotNull() & (day < after))
            .groupBy("pharmacy_code", "medicine")
            .agg(F.coalesce(F.sum(F.when(recent, amount)), F.lit(0.0)).alias("quantity"),
                 F.count_if(recent).alias("dispensings"),
                 F.min(F.when(recent, F.trunc("czDate", "month"))).alias("since"),
                 F.coalesce(F.sum(F.when(day >= first, amount)), F.lit(0.0)).alias("actual"),
                 F.count_if(day < first).alias("earlier"))
            .where(F.col("earlier") > 0).drop("earlier"))


def forecast_use(use: DataFrame, month: dt.date, trusted: int = TRUSTED_DISPENSINGS) -> DataFrame:
    """The quantity each pharmacy is expected to dispense of each medicine in ``month``.

    Most pharmacies dispense most medicines now and then, so one month says little about the next.
    The forecast is the pharmacy's monthly mean of the medicine, drawn towards what a pharmacy of its
    size would use if its patients were like all others; the fewer dispensings, the closer. ``use`` is
    read twice and should be a stored table; it has one row for each pharmacy and medicine.
    """
    pharmacy, medicine = Window.partitionBy("pharmacy_code"), Window.partitionBy("medicine")
    months = F.months_between(F.lit(month), F.min("since").over(pharmacy))
    rates = use.withColumn("months", months).withColumn("share", F.sum("quantity").over(medicine))
    total = use.agg(F.sum("quantity")).first()[0] or 0.0
    own = F.col("quantity")
    usual = F.sum("quantity").over(pharmacy) * F.try_divide("share", F.lit(total))
    weight = F.col("dispensings") / (F.col("dispensings") + trusted)
    expected = F.try_divide(weight * own + (1 - weight) * usual, F.col("months"))
    # Sums of fractions differ in their last digits from run to run; rounding hides that.
    return rates.select("pharmacy_code", "medicine",
                        F.greatest(F.round(F.coalesce(expected, F.lit(0.0)), 4), F.lit(0.0)).alias("forecast"), "actual")
