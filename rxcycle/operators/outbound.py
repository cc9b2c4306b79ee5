"""Outbound stock slips: the latest snapshot, the package standard, and a comparison with claims."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import sheet_date
from ..functions.numbers import amount_text

OUTBOUND_COLUMNS = ["pharmacy_code", "snapshot_file", "line_no", "c00", "czDate", "c02",
                    "standard", "total_amount", "medicine", "YJcode"]


def latest_outbound(outbound: DataFrame) -> DataFrame:
    """Rows of each pharmacy's last snapshot file (plain code-point order of its name).

    The last file per pharmacy is a hash aggregate over file names (one row
    per pharmacy); rows are kept with a semi-join on it. ``czDate`` is read
    as ``yyyy/M/d``.
    """
    last = outbound.groupBy("pharmacy_code").agg(F.max("snapshot_file").alias("snapshot_file"))
    rows = outbound.join(last, ["pharmacy_code", "snapshot_file"], "left_semi")
    return rows.select(*[sheet_date("czDate").alias("czDate") if c == "czDate" else F.col(c)
                         for c in OUTBOUND_COLUMNS])


def with_package_standard(schedule: DataFrame, latest: DataFrame) -> DataFrame:
    """Fill ``standard`` from matching outbound slips (left join; may multiply rows).

    Slips match on pharmacy, dispensing day, drug name and amount compared
    as two-decimal text. A row with no match keeps ``standard = ''``.
    """
    slips = latest.select(
        F.col("pharmacy_code").alias("_ph"), F.col("czDate").alias("_day"),
        F.col("medicine").alias("_drug"), amount_text("total_amount").alias("_amt"),
        F.col("standard").alias("_standard"), F.lit(True).alias("_matched"))
    cond = ((F.col("pharmacy_code") == F.col("_ph")) & (F.col("czDate") == F.col("_day"))
            & (F.col("medicine") == F.col("_drug"))
            & (amount_text("total_amount") == F.col("_amt")))
    joined = schedule.join(slips, cond, "left")
    cols = [F.when(F.col("_matched"), F.col("_standard")).otherwise(F.lit("")).alias(c)
            if c == "standard" else F.col(c) for c in schedule.columns]
    return joined.select(*cols)


#: The kind of slip for medicines handed out.
ISSUED = "出庫"
#: Sums that differ by less than this are equal.
SAME_AMOUNT = 0.005


def issued_slips(outbound: DataFrame) -> DataFrame:
    """Slips of medicines handed out, with the number of times that each counts (``copies``).

    Exports overlap: a slip found in several counts as often as in the one that holds most of it.
    """
    slip = [c for c in OUTBOUND_COLUMNS if c not in ("snapshot_file", "line_no")]
    in_export = (outbound.where(F.col("c02") == ISSUED).groupBy(*slip, "snapshot_file")
                 .agg(F.count("*").alias("copies")))
    return in_export.groupBy(*slip).agg(F.max("copies").alias("copies"))


def reconcile(schedule: DataFrame, outbound: DataFrame) -> DataFrame:
    """Quantities claimed and issued for each pharmacy, day and medicine, and whether they agree.

    Both sides are added up in one grouping. A side without any row gives NULL, a missing amount adds 0.
    """
    amount, none = F.coalesce("total_amount", F.lit(0.0)), F.lit(None).cast("double")
    claimed = schedule.select("pharmacy_code", "czDate", "medicine", amount.alias("claimed"), none.alias("issued"))
    issued = issued_slips(outbound).select("pharmacy_code", sheet_date("czDate").alias("czDate"), "medicine",
                                           none.alias("claimed"), (amount * F.col("copies")).alias("issued"))
    status = (F.when(F.col("issued").isNull(), "unissued").when(F.col("claimed").isNull(), "unclaimed")
              .when(F.abs(F.col("claimed") - F.col("issued")) < SAME_AMOUNT, "equal").otherwise("different"))
    return (claimed.unionByName(issued).dropna(subset=["czDate", "medicine"])
            .groupBy("pharmacy_code", "czDate", "medicine")
            .agg(F.sum("claimed").alias("claimed"), F.sum("issued").alias("issued"))
            .withColumn("status", status))
