"""Bounded, repeatable samples for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """The fold of a row: crc32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, bound: int) -> DataFrame:
    """About ``bound`` rows chosen by a hash of ``key``, or all rows if there are fewer."""
    count = rows.count()
    if count <= bound:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30))
                      < int((1 << 30) * bound / count))


def even_sample(rows: DataFrame, key: str, group: str, bound: int) -> DataFrame:
    """About ``bound`` rows chosen by a hash of ``key``, as evenly from all groups as they allow.

    Small groups are taken whole; the others share what is left. ``group`` must not be null.
    """
    counts = sorted((r["count"], r[group]) for r in rows.groupBy(group).count().collect())
    if sum(count for count, _ in counts) <= bound:
        return rows
    left, shares = bound, []
    for i, (count, name) in enumerate(counts):
        taken = min(count, left / (len(counts) - i))
        left -= taken
        shares.append((name, int((1 << 30) * taken / count)))
    shares = rows.sparkSession.createDataFrame(shares, f"{group} string, _share long")
    return (rows.join(F.broadcast(shares), group)
            .where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < F.col("_share")).drop("_share"))
