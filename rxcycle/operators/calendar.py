"""Business days: a pharmacy is closed on Sundays and on listed holidays.

Rolling a date forward to the first open day is an as-of lookup. It is done
as an equi-join to a small calendar of ``day -> next_open``. The calendar
only has to cover the span of the holiday list: outside it the only closed
days are Sundays, so a date there rolls by the Sunday rule alone. Its size
is therefore bounded by the holiday list, not by the claims, and it is
broadcast after a row-count check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import holiday_date

SUNDAY = 1  # dayofweek(): 1 = Sunday ... 7 = Saturday; Saturday is open.

# Margins around the holiday span. Before the span a Sunday rolls to a
# Monday that is not yet a holiday; after it every run of closed days ends
# within a week.
LEAD_DAYS = 7
TAIL_DAYS = 14

# A calendar with more days than this is not broadcast.
MAX_CALENDAR_DAYS = 200_000


def closed_days(holidays: DataFrame) -> DataFrame:
    """Distinct closed days listed in a holidays table (``hdate`` text in either format)."""
    return (holidays.select(holiday_date("hdate").alias("hdate"))
            .where(F.col("hdate").isNotNull()).distinct())


def business_calendar(holidays: DataFrame, start: dt.date | None = None,
                      end: dt.date | None = None) -> DataFrame:
    """Calendar of open days from ``start`` to ``end``.

    ``next_open`` looks past ``end`` when needed: the calendar is computed
    over a range that also covers every listed holiday after ``end`` plus a
    tail, then cut back. Without ``start``/``end`` the holiday span plus
    margins is used (the lookup table of :func:`roll_forward`).
    """
    closed = closed_days(holidays)
    bounds = closed.agg(F.min("hdate").alias("lo"), F.max("hdate").alias("hi"))
    first = F.lit(start) if start is not None else F.date_sub("lo", LEAD_DAYS)
    last = F.greatest(F.lit(end), F.col("hi")) if end is not None else F.col("hi")
    days = bounds.select(
        F.explode(F.sequence(first, F.date_add(last, TAIL_DAYS))).alias("day"))
    flagged = (days.join(closed.withColumnRenamed("hdate", "day")
                         .withColumn("listed", F.lit(True)), "day", "left")
               .select("day", ((F.dayofweek("day") != SUNDAY) & F.col("listed").isNull())
                       .alias("open")))
    # Unpartitioned, but over a calendar bounded by the holiday list.
    ahead = Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cal = flagged.select("day", "open",
                         F.min(F.when(F.col("open"), F.col("day"))).over(ahead).alias("next_open"))
    if end is not None:
        cal = cal.where(F.col("day") <= F.lit(end))
    return cal


def sunday_rule(date: Column) -> Column:
    """Roll a date outside the holiday span: only Sundays are closed there."""
    return F.when(F.dayofweek(date) == SUNDAY, F.date_add(date, 1)).otherwise(date)


def holiday_span(holidays: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """First and last listed closed day (one small job over the holiday list)."""
    row = closed_days(holidays).agg(F.min("hdate").alias("lo"), F.max("hdate").alias("hi")).first()
    return row["lo"], row["hi"]


def roll_forward(df: DataFrame, date_col: str, out_col: str, holidays: DataFrame,
                 max_days: int = MAX_CALENDAR_DAYS) -> DataFrame:
    """Add ``out_col``: the first day on or after ``date_col`` that is open.

    Saturdays are open and an open day maps to itself. The lookup calendar
    spans the holiday list plus margins, so its row count is known from the
    list's first and last day; it is broadcast when that count is at most
    ``max_days`` and shuffle-joined otherwise.
    """
    lo, hi = holiday_span(holidays)
    if lo is None:
        rolled = sunday_rule(F.col(date_col))
        return df.withColumn(out_col, F.when(F.col(date_col).isNotNull(), rolled))
    start, end = lo - dt.timedelta(days=LEAD_DAYS), hi + dt.timedelta(days=TAIL_DAYS)
    cal = business_calendar(holidays, start, end).select(
        F.col("day").alias("_cal_day"), F.col("next_open").alias("_cal_next"))
    if (end - start).days + 1 <= max_days:
        cal = F.broadcast(cal)
    joined = df.join(cal, F.col(date_col) == F.col("_cal_day"), "left")
    rolled = F.coalesce(F.col("_cal_next"), sunday_rule(F.col(date_col)))
    return joined.withColumn(out_col, F.when(F.col(date_col).isNotNull(), rolled)).drop(
        "_cal_day", "_cal_next")
