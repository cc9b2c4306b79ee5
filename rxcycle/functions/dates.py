"""Date columns: Japanese era dates, sheet dates and their text forms.

Every function here returns a Spark ``Column`` built from built-in
expressions, so it runs inside whole-stage code generation and never raises
on bad input: unreadable text becomes ``NULL``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar year = era year + base year, keyed by the era digit of GYYMMDD:
# 2 Taisho, 3 Showa, 4 Heisei, 5 Reiwa.
ERA_BASE_YEARS = {"2": 1911, "3": 1925, "4": 1988, "5": 2018}

# Text layout of dates in the refill sheet and the store.
SHEET_DATE_FORMAT = "yyyy/MM/dd"

# Sheet dates are typed by hand: month and day may have one or two digits.
LOOSE_SLASH_FORMAT = "yyyy/M/d"
LOOSE_DASH_FORMAT = "yyyy-M-d"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def era_year_base(era_digit: Column) -> Column:
    """Base year for an era digit, NULL for an unknown era."""
    expr = None
    for digit, base in ERA_BASE_YEARS.items():
        expr = (F.when(era_digit == digit, F.lit(base)) if expr is None
                else expr.when(era_digit == digit, F.lit(base)))
    return expr


def era_to_date(col: Column | str) -> Column:
    """``GYYMMDD`` era text to a date.

    NULL unless the text is exactly seven ASCII digits with a known era and
    names a real day. Era ranges are not checked, so ``4310501`` and
    ``5010501`` are both 2019-05-01.
    """
    text = _as_column(col)
    base = era_year_base(F.substring(text, 1, 1))
    year = base + F.substring(text, 2, 2).cast("int")
    iso = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"),
                      F.substring(text, 4, 2), F.substring(text, 6, 2))
    return F.when(text.rlike("^[0-9]{7}$") & base.isNotNull(),
                  F.try_to_date(iso, "yyyy-MM-dd"))


def sheet_date(col: Column | str) -> Column:
    """Sheet date text ``yyyy/M/d`` (one- or two-digit month and day)."""
    return F.try_to_date(_as_column(col), LOOSE_SLASH_FORMAT)


def sheet_or_dash_date(col: Column | str) -> Column:
    """Date text as ``yyyy/M/d`` or ``yyyy-M-d``."""
    text = _as_column(col)
    return F.coalesce(F.try_to_date(text, LOOSE_SLASH_FORMAT),
                      F.try_to_date(text, LOOSE_DASH_FORMAT))


def store_date(col: Column | str) -> Column:
    """Store date text, always ``yyyy/MM/dd``."""
    return F.try_to_date(_as_column(col), SHEET_DATE_FORMAT)


def holiday_date(col: Column | str) -> Column:
    """Closed-day text as ``yyyy-MM-dd`` or ``yyyy/M/d``."""
    text = _as_column(col)
    return F.coalesce(F.try_to_date(text, "yyyy-MM-dd"),
                      F.try_to_date(text, LOOSE_SLASH_FORMAT))


def format_sheet_date(col: Column | str) -> Column:
    """Date to ``yyyy/MM/dd`` text; NULL stays NULL."""
    return F.date_format(_as_column(col), SHEET_DATE_FORMAT)
