"""Supplies: the days for which a patient was given a daily medicine.

A supply begins on its dispensing day and covers as many days as were dispensed. Only daily dosage
forms have days that say how long the medicine lasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Patients have no number: a name at a pharmacy stands for one.
PATIENT_MEDICINE = ["pharmacy_code", "name", "medicine"]
#: Length in days of the periods by which overlapping supplies are looked up.
PERIOD_DAYS = 30


def daily_supplies(rows: DataFrame, *more_keys: str) -> DataFrame:
    """One supply for each patient, medicine, dispensing day and value of ``more_keys``.

    ``rows`` are schedule rows with ``daily`` and ``days``. Of equal supplies the longest counts. Rows
    with a NULL in a key, or of less than a day, are left out. A patient's supplies of a medicine come
    in one partition, which windows over them need too.
    """
    keys = [*PATIENT_MEDICINE, *more_keys, "czDate"]
    return (rows.where(F.col("daily") & (F.col("days") >= 1)).dropna(subset=keys)
            .select(*keys, "days").repartition(*PATIENT_MEDICINE).groupBy(*keys).agg(F.max("days").cast("long").alias("days")))


def overlapping_supplies(supplies: DataFrame) -> DataFrame:
    """Pairs of supplies of one medicine from different hospitals that share a day.

    The later supply is looked up by the period it begins in, the earlier one by every period it
    covers, so a pair meets once and a patient with many supplies is spread over tasks. An earlier
    supply is followed no further than the patient's last one, however many days it claims. Patients
    who get the medicine from one hospital only are left out before that.
    """
    start = F.unix_date("czDate").cast("long")
    patient = Window.partitionBy(*PATIENT_MEDICINE)
    spans = (supplies.withColumn("start", start).withColumn("end", F.col("start") + F.col("days") - 1)
             .withColumns({"newest": F.max("start").over(patient), "one": F.min("hospital").over(patient),
                           "other": F.max("hospital").over(patient)})
             .where(F.col("one") != F.col("other")))

    def period(day):
        return F.floor(day / PERIOD_DAYS)

    def side(name: str, periods) -> DataFrame:
        return spans.select(*PATIENT_MEDICINE, F.col("hospital").alias(f"{name}_hospital"),
                            F.col("czDate").alias(f"{name}_date"), F.col("start").alias(f"{name}_start"),
                            F.col("end").alias(f"{name}_end"), periods.alias("period"))

    first = side("first", F.explode(F.sequence(period(F.col("start")), period(F.least("end", "newest")))))
    second = side("second", period(F.col("start")))
    begins_first = (F.struct("first_start", "first_hospital") < F.struct("second_start", "second_hospital"))
    shared = F.least("first_end", "second_end") - F.col("second_start") + 1
    return (first.join(second, [*PATIENT_MEDICINE, "period"])
            .where((F.col("first_hospital") != F.col("second_hospital")) & begins_first
                   & (F.col("second_start") <= F.col("first_end")))
            .select(*PATIENT_MEDICINE, "first_hospital", "first_date", "second_hospital", "second_date",
                    shared.cast("int").alias("overlap_days")))


def covered_days(supplies: DataFrame) -> DataFrame:
    """For each patient and medicine, the days from first to last supply on which some was left.

    What is left over when the next supply comes is used up after it. The stock last ran out (or began)
    just before some supply; up to then everything dispensed earlier was used, and every day since is
    covered. For any other supply that sum is no smaller, so the smallest over all supplies is the
    number of covered days, without going through the days one by one.
    """
    earlier = Window.partitionBy(*PATIENT_MEDICINE).orderBy("czDate").rowsBetween(Window.unboundedPreceding, -1)
    used = supplies.withColumn("dispensed_before", F.coalesce(F.sum("days").over(earlier), F.lit(0)))
    found = used.groupBy(*PATIENT_MEDICINE).agg(
        F.min("czDate").alias("first_date"), F.max("czDate").alias("last_date"), F.count("*").alias("supplies"),
        F.min(F.col("dispensed_before") - F.unix_date("czDate")).alias("least"))
    return (found.where(F.col("supplies") > 1)
            .withColumn("period_days", F.datediff("last_date", "first_date").cast("long"))
            .withColumn("covered_days", F.col("least") + F.unix_date("last_date"))
            .withColumn("adherence", F.col("covered_days") / F.col("period_days")).drop("least"))
