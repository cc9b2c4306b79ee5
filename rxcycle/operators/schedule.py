"""Claims to refill schedule rows.

For each dispensing (``CZ``) of a prescription and each drug line (``IY``)
of the same prescription there is one schedule row::

    daily    = dosage form in DAILY_FORMS
    due      = czDate + days supplied
    rolled   = first open day on or after due
    exp      = rolled + EXPIRY_DAYS              (before any inheritance)
    nextDate = rolled if daily, else the rolled date of the claim's first
               earlier daily dispensing on the same czDate, if any
    total    = days * amount if daily, else amount

Dispensings with an unreadable date or days are set aside as rejects; they
produce no rows and anchor nothing.

Physical shape: claim lines are read once and segmented with block windows
(see :mod:`.segments`). In the same partitions a window hands each dispensing
the drug lines of its prescription, a second one finds the inherited dates, and
exploding the drug lines gives the pairs, so the lines are never joined with
themselves. Only where a file is longer than a block, and a claim may lie in two
of them, is what lies inside a prescription shuffled once more, by claim. The
calendar and the drug master are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ..functions.dates import era_to_date
from ..functions.numbers import PLAIN_NUMBER, plain_number, whole_number
from ..schemas import SCHEDULE_COLUMNS
from .calendar import roll_forward
from .segments import DEFAULT_LINES_PER_BLOCK, assign_claims, extent

# Dosage forms dosed per day (internal medicine and its liquid form).
DAILY_FORMS = ("1", "3")
# Days a prescription stays collectable after its rolled due date.
EXPIRY_DAYS = 14

# The records a schedule is made of, with the claim fields it needs from each.
SCHEDULE_RECORDS = {"RE": ["c04", "c12"], "SH": ["c02"], "CZ": ["c03", "c05"], "IY": ["c02", "c03"]}
SCHEDULE_FIELDS = ["pharmacy_code", "payer", "c00", "c02", "c03", "c04", "c05", "c12"]


def schedule_lines(lines: DataFrame) -> DataFrame:
    """Claim lines of :data:`SCHEDULE_RECORDS` with the fields needed; others are NULL, so less is shuffled."""
    def needed(field: str) -> Column:
        records = [record for record, fields in SCHEDULE_RECORDS.items() if field in fields]
        return F.when(F.col("c00").isin(records), F.col(field)).alias(field)

    texts = sorted({field for fields in SCHEDULE_RECORDS.values() for field in fields})
    return (lines.where(F.col("c00").isin(*SCHEDULE_RECORDS))
            .select("source_file", "line_no", "pharmacy_code", "payer", "c00", *map(needed, texts)))


def prescription_lines(lines: DataFrame, lines_per_block: int = DEFAULT_LINES_PER_BLOCK,
                       size: Row | None = None) -> DataFrame:
    """Distinct ``CZ`` and ``IY`` lines that sit inside a prescription, with headers.

    Columns: the claim fields of :data:`SCHEDULE_FIELDS` plus ``claim_line``,
    ``claim_no``, ``name``, ``hospital``, ``rx_line``, ``form``, ``block``.
    """
    assigned = assign_claims(lines, SCHEDULE_FIELDS, lines_per_block, size=size)
    return assigned.where(F.col("c00").isin("CZ", "IY") & F.col("rx_line").isNotNull())


def with_drug_lines(rx_lines: DataFrame, long_files: bool = True) -> DataFrame:
    """Add ``drug_lines``: line number, code text and amount text of the prescription's drugs.

    A prescription has a few drug lines, so the array stays small. Lines of ``long_files`` are
    shuffled by claim, which also serves the inheritance window; others lie together already.
    """
    drug = F.when(F.col("c00") == "IY", F.struct(
        F.col("line_no").alias("iy_line"), F.col("c02").alias("code_text"),
        F.col("c03").alias("amount_text")))
    prescription = Window.partitionBy("source_file", "block", "claim_line", "rx_line")
    together = rx_lines.repartition("source_file", "claim_line") if long_files else rx_lines
    return together.withColumn("drug_lines", F.collect_list(drug).over(prescription))


def dispensing_reject(day: Column, days: Column) -> Column:
    """Why a dispensing cannot be scheduled; NULL if it can."""
    return F.when(day.isNull(), F.lit("date")).when(days.isNull(), F.lit("days"))


def dispensings(rx_lines: DataFrame, daily_forms=DAILY_FORMS) -> DataFrame:
    """``CZ`` lines with ``czDate``, ``days``, ``daily`` and a ``reject`` reason (NULL if good)."""
    cz_date = era_to_date("c03")
    days = whole_number("c05")
    return (rx_lines.where(F.col("c00") == "CZ")
            .select("source_file", "block", "line_no", "pharmacy_code", "payer", "claim_line",
                    "claim_no", "rx_line", "name", "hospital", "form", "drug_lines",
                    cz_date.alias("czDate"), days.alias("days"),
                    F.coalesce(F.col("form").isin(*daily_forms), F.lit(False)).alias("daily"))
            .withColumn("reject", dispensing_reject(F.col("czDate"), F.col("days"))))


def line_rejects(rx_lines: DataFrame) -> DataFrame:
    """Lines that cannot be scheduled: ``source_file, line_no, record, reason, value``.

    Dispensings with an unreadable date or days, and drug lines whose amount is not a plain number.
    """
    reason = (F.when(F.col("c00") == "CZ", dispensing_reject(era_to_date("c03"), whole_number("c05")))
              .when(~F.coalesce(F.col("c03").rlike(PLAIN_NUMBER), F.lit(False)), F.lit("amount")))
    return (rx_lines.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("source_file", "line_no", F.col("c00").alias("record"), "reason",
                    F.when(F.col("reason") == "days", F.col("c05")).otherwise(F.col("c03")).alias("value")))


def due_dates(cz: DataFrame, holidays: DataFrame) -> DataFrame:
    """Good dispensings with ``due``, ``rolled`` and ``exp``."""
    good = cz.where(F.col("reject").isNull()).withColumn("due", F.date_add("czDate", "days"))
    rolled = roll_forward(good, "due", "rolled", holidays)
    return rolled.withColumn("exp", F.date_add("rolled", EXPIRY_DAYS))


def inherit_next_date(dated: DataFrame) -> DataFrame:
    """Add ``nextDate``: a non-daily dispensing inherits the claim's first daily anchor.

    The anchor of ``(claim, czDate)`` is its daily dispensing with the
    smallest line number. A non-daily dispensing takes the anchor's rolled
    date when the anchor comes before it; a later daily one keeps its own.
    One window partition per claim and day, with no ordering needed.
    """
    claim_day = Window.partitionBy("source_file", "block", "claim_line", "czDate")
    anchor = F.min(F.when(F.col("daily"), F.struct(F.col("line_no").alias("line"),
                                                    F.col("rolled").alias("rolled")))).over(claim_day)
    with_anchor = dated.withColumn("_anchor", anchor)
    inherited = F.when(F.col("_anchor").getField("line") < F.col("line_no"),
                       F.col("_anchor").getField("rolled"))
    return (with_anchor
            .withColumn("nextDate", F.when(F.col("daily"), F.col("rolled"))
                        .otherwise(F.coalesce(inherited, F.col("rolled"))))
            .drop("_anchor"))


def pair_drug_lines(dispensed: DataFrame) -> DataFrame:
    """Every dispensing with every drug line of its prescription: adds ``iy_line``,
    ``densan_code`` and ``amount``, NULL where unreadable."""
    paired = dispensed.select("*", F.inline("drug_lines")).drop("drug_lines")
    return (paired.withColumns({"densan_code": whole_number("code_text", "long"),
                                "amount": plain_number("amount_text")})
            .drop("code_text", "amount_text"))


def with_drug_names(pairs: DataFrame, drugs: DataFrame) -> DataFrame:
    """Add ``medicine``; an unknown or unreadable code keeps a NULL name.

    ``drugs`` is the checked drug dimension (:func:`.dimensions.drug_dimension`),
    which carries its broadcast mark when its size allows.
    """
    return pairs.join(drugs.select("densan_code", F.col("drugname").alias("medicine")),
                      "densan_code", "left")


def quantity(daily, days, amount):
    """Days x amount for daily forms, the amount otherwise."""
    return F.when(daily, days * amount).otherwise(amount)


def schedule_columns(pairs: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Project pairs to the refill sheet layout (blank marks as empty text)."""
    cols = {
        "pharmacy_code": F.col("pharmacy_code"),
        "name": F.col("name"),
        "mark": F.lit(""),
        "hospital": F.col("hospital"),
        "medicine": F.col("medicine"),
        "nextDate": F.col("nextDate"),
        "total_amount": quantity(F.col("daily"), F.col("days"), F.col("amount")).cast("double"),
        "mark2": F.lit(""),
        "exp": F.col("exp"),
        "standard": F.lit(""),
        "czDate": F.col("czDate"),
    }
    return pairs.select(*[cols[c].alias(c) for c in SCHEDULE_COLUMNS], *(extra or []))


class ScheduleParts:
    """The intermediate tables of one schedule build, for jobs that need more than rows."""

    def __init__(self, lines: DataFrame, holidays: DataFrame, drugs: DataFrame,
                 lines_per_block: int = DEFAULT_LINES_PER_BLOCK,
                 daily_forms=DAILY_FORMS):
        lines = schedule_lines(lines)
        size = extent(lines)
        self.rx_lines = prescription_lines(lines, lines_per_block, size)
        self.dispensings = dispensings(with_drug_lines(self.rx_lines, size["last"] > lines_per_block), daily_forms)
        self.dated = due_dates(self.dispensings, holidays)
        self.next_dates = inherit_next_date(self.dated)
        self.pairs = with_drug_names(pair_drug_lines(self.next_dates), drugs)

    def rows(self, extra: list[str] | None = None) -> DataFrame:
        return schedule_columns(self.pairs, extra)

    def rejects(self) -> DataFrame:
        return line_rejects(self.rx_lines)


def refill_schedule(lines: DataFrame, holidays: DataFrame, drugs: DataFrame,
                    lines_per_block: int = DEFAULT_LINES_PER_BLOCK,
                    daily_forms=DAILY_FORMS) -> DataFrame:
    """Refill schedule rows from claim lines, a holiday list and the drug dimension."""
    return ScheduleParts(lines, holidays, drugs, lines_per_block, daily_forms).rows()
