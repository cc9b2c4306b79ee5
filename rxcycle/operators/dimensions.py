"""Dimension tables: size-checked broadcasts and the drug master.

A dimension is broadcast only after its row count has been measured and
found under a limit. Above the limit it is left to the planner, which
shuffles both sides (or broadcasts at run time if adaptive execution
measures it small), so a dimension that grows never overwhelms executors.
The business calendar is sized from the holiday list instead
(:func:`.calendar.roll_forward`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A drug master lists tens of thousands of products; far below this.
MAX_BROADCAST_ROWS = 2_000_000


def sized_broadcast(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for broadcast if it is counted small enough, else left to the planner."""
    return F.broadcast(table) if table.count() <= max_rows else table


class DuplicateKeyError(ValueError):
    """A dimension that must be keyed by a column repeats a value of it."""


def drug_dimension(master: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The drug master as a join dimension: ``densan_code, drugname, YJcode``.

    One small job counts rows and distinct codes. A repeated code fails
    with :class:`DuplicateKeyError` naming examples, instead of letting a
    join multiply drug lines; a master of at most ``max_rows`` rows comes
    back marked for broadcast.
    """
    dim = master.select(F.col("densan_code").cast("long").alias("densan_code"),
                        "drugname", "YJcode")
    sizes = dim.agg(F.count("*").alias("rows"),
                    F.count_distinct("densan_code").alias("codes"),
                    F.count("densan_code").alias("filled")).first()
    if sizes["codes"] != sizes["filled"]:
        repeated = (dim.groupBy("densan_code").count().where(F.col("count") > 1)
                    .orderBy("densan_code").limit(5).collect())
        codes = ", ".join(str(r["densan_code"]) for r in repeated)
        raise DuplicateKeyError(f"drug master repeats densan_code: {codes}")
    return F.broadcast(dim) if sizes["rows"] <= max_rows else dim
