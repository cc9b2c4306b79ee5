"""Number parsing and formatting for claim fields and store amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number of days: ASCII digits only.
WHOLE_NUMBER = r"^[0-9]+$"
# A plain decimal number: optional sign, ASCII digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def whole_number(col: Column | str, type_name: str = "int") -> Column:
    """Digits-only text as an integer; NULL for anything else or overflow."""
    text = _as_column(col)
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast(type_name))


def plain_number(col: Column | str) -> Column:
    """Plain decimal text as a double; NULL for anything else."""
    text = _as_column(col)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def amount_text(col: Column | str) -> Column:
    """A double printed with exactly two decimals.

    The double's exact binary value is rounded half-to-even, so 0.125 gives
    ``0.12`` and 2.675 gives ``2.67``; no grouping separators.
    """
    return F.call_function("format_number", _as_column(col), F.lit("0.00"))


def amount_decimal(col: Column | str) -> Column:
    """Two-decimal amount text as ``decimal(18,2)``."""
    return _as_column(col).try_cast("decimal(18,2)")
