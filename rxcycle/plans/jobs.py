"""Jobs over one folder of input tables: each takes ``(spark, tables_dir)``.

A job reads the tables it needs from ``tables_dir`` (``claim_lines``,
``drug_master``, ``holidays``, ``schedule_history``, ``store_items``,
``item_exports``, ``outbound_stock``, each ``<name>.parquet``) and returns a
lazy DataFrame; the caller decides when to run it. Jobs that change a table
or write a file do so in a fresh folder under the session's checkpoint
folder (see :mod:`rxcycle.workspace`) unless given one, and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import era_to_date, sheet_or_dash_date, format_sheet_date, store_date
from ..functions.names import plain_name
from ..functions.numbers import amount_decimal, amount_text, plain_number, whole_number
from ..operators import history as H
from ..operators import items as I
from ..operators import visits as V
from ..operators.calendar import business_calendar, closed_days, roll_forward
from ..operators.dimensions import sized_broadcast
from ..operators.outbound import latest_outbound, with_package_standard
from ..operators.repairs import due_dates, move_items, moved_items
from ..operators.schedule import ScheduleParts, pair_drug_lines, quantity
from ..operators.segments import (DEFAULT_LINES_PER_BLOCK, assign_claims, claim_segments,
                                  prescription_segments)
from ..schemas import HISTORY_COLUMNS, SCHEDULE, STORE_COLUMNS, STORE_KEY
from ..sinks.csv import blank_text, read_csv, read_text_csv, write_csv, write_text_csv
from ..sources.claims import claim_records
from ..sources.files import read_any_csv
from ..sources.tables import STORE_ITEMS, table_path
from ..store import ScheduleStore
from ..workspace import checkpoint_root, run_folder
from . import inputs

EXCLUDE = V.DEFAULT_EXCLUDE


# --- claim lines to schedule rows ------------------------------------------------------

def schedule_parts(spark: SparkSession, tables_dir: str,
                   lines_per_block: int = DEFAULT_LINES_PER_BLOCK) -> ScheduleParts:
    return ScheduleParts(inputs.claim_lines(spark, tables_dir), inputs.holidays(spark, tables_dir),
                         inputs.drugs(spark, tables_dir), lines_per_block)


def refill_schedule(spark: SparkSession, tables_dir: str,
                    lines_per_block: int = DEFAULT_LINES_PER_BLOCK) -> DataFrame:
    """Refill schedule rows: one per dispensing and drug line of a prescription."""
    return schedule_parts(spark, tables_dir, lines_per_block).rows()


def run_refill_schedule(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> dict:
    """Write the schedule (Japanese Windows CSV with header) and the quarantined lines.

    Returns the paths written. The rejects go to Parquet beside the CSV so a
    data team can inspect them with the file and line of each bad line.
    """
    out_dir = out_dir or run_folder(spark, "refill_schedule")
    parts = schedule_parts(spark, tables_dir)
    paths = {"schedule": posixpath.join(out_dir, "schedule_csv"),
             "rejects": posixpath.join(out_dir, "claim_rejects")}
    write_csv(parts.rows(), paths["schedule"])
    parts.rejects().write.mode("overwrite").parquet(paths["rejects"])
    return paths


def union_payers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule rows of both claim feeds, each tagged with the feed (``payer``) of its file."""
    return schedule_parts(spark, tables_dir).rows(extra=["payer"])


def claim_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines inside prescriptions that cannot be scheduled: bad date, days or amount."""
    return schedule_parts(spark, tables_dir).rejects()


def sort_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule rows by due date, then patient name, NULLs last."""
    return V.sort_schedule(refill_schedule(spark, tables_dir))


def scan_claim_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim lines as ordered all-text records, each line once, U+FFFD removed."""
    return claim_records(inputs.claim_lines(spark, tables_dir))


def segment_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's claim number within its file (lines before the first RE left out)."""
    return claim_segments(inputs.claim_lines(spark, tables_dir))


def segment_prescriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's claim and prescription numbers, for lines inside a prescription."""
    return prescription_segments(inputs.claim_lines(spark, tables_dir))


def carry_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient, hospital and dosage form copied down to dispensing and drug lines."""
    assigned = assign_claims(inputs.claim_lines(spark, tables_dir), [], clean=False)
    return (assigned.where(F.col("c00").isin("CZ", "IY") & F.col("rx_line").isNotNull())
            .select("source_file", "line_no", F.col("c00").alias("record"), "name",
                    "hospital", "form"))


def split_record_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RE, SH, CZ and IY records with their fields named and typed; others left out."""
    kind = F.col("c00")
    rec = claim_records(inputs.claim_lines(spark, tables_dir).where(kind.isin("RE", "SH", "CZ", "IY")),
                        ["c00", "c01", "c02", "c03", "c04", "c05", "c12"])

    def field(tag, col):
        return F.when(kind == tag, col)
    return rec.select("source_file", "line_no", kind.alias("record"),
                      field("RE", F.col("c01")).alias("claim_id"),
                      field("RE", F.col("c04")).alias("name"),
                      field("RE", F.col("c12")).alias("hospital"),
                      field("SH", F.col("c02")).alias("form"),
                      field("CZ", F.col("c02")).alias("rx_date"),
                      field("CZ", F.col("c03")).alias("cz_date"),
                      field("CZ", whole_number("c05")).alias("days"),
                      field("IY", whole_number("c02", "long")).alias("drug_code"),
                      field("IY", plain_number("c03")).alias("amount"))


def convert_era_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct dispensing-date text of CZ lines with its calendar date."""
    lines = inputs.claim_lines(spark, tables_dir)
    return (lines.where((F.col("c00") == "CZ") & F.col("c03").isNotNull())
            .select(F.col("c03").alias("era_text")).distinct()
            .select("era_text", era_to_date("era_text").alias("day")))


def due_and_expiry_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Due, rolled and expiry dates of each good dispensing line."""
    return schedule_parts(spark, tables_dir).dated.select(
        "source_file", "line_no", "czDate", "days", "due", "rolled", "exp")


def inherit_next_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return date of each good dispensing, with inheritance for non-daily forms."""
    return schedule_parts(spark, tables_dir).next_dates.select(
        "source_file", "line_no", "daily", "czDate", "rolled", "exp", "nextDate")


def pair_dispensings_drugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (dispensing line, drug line) pair of the same prescription."""
    return pair_drug_lines(schedule_parts(spark, tables_dir).dispensings).select(
        "source_file", F.col("line_no").alias("cz_line"), "iy_line")


def total_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity of each dispensing and drug line pair whose days are a whole number."""
    dispensed = schedule_parts(spark, tables_dir).dispensings.where(F.col("days").isNotNull())
    return pair_drug_lines(dispensed).select(
        "source_file", F.col("line_no").alias("cz_line"), "iy_line", "form",
        quantity(F.col("daily"), F.col("days"), F.col("amount")).cast("double").alias("total_amount"))


def enrich_drugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct drug line with its code, amount, drug name and second identifier."""
    iy = (claim_records(inputs.claim_lines(spark, tables_dir).where(F.col("c00") == "IY"), ["c02", "c03"],
                        clean=False)
          .select("source_file", "line_no", whole_number("c02", "long").alias("densan_code"),
                  plain_number("c03").alias("amount")))
    dim = inputs.drugs(spark, tables_dir).select(
        "densan_code", F.col("drugname").alias("medicine"), "YJcode")
    return iy.join(dim, "densan_code", "left").select(
        "source_file", "line_no", "densan_code", "amount", "medicine", "YJcode")


def _unmatched_drug_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    iy = (claim_records(inputs.claim_lines(spark, tables_dir).where(F.col("c00") == "IY"),
                        ["pharmacy_code", "c02"], clean=False)
          .withColumn("densan_code", whole_number("c02", "long")))
    codes = inputs.drugs(spark, tables_dir).select("densan_code")
    return iy.join(codes, "densan_code", "left_anti")


def count_unmatched_drugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct drug lines whose code is missing, unreadable or unknown."""
    return _unmatched_drug_lines(spark, tables_dir).agg(F.count("*").alias("n"))


def unmatched_drug_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown drug codes with their line count and number of pharmacies, for master upkeep."""
    return (_unmatched_drug_lines(spark, tables_dir)
            .groupBy(F.col("c02").alias("code"))
            .agg(F.count("*").alias("lines"),
                 F.countDistinct("pharmacy_code").alias("pharmacies")))


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim lines, schedule rows and store items of a run, counted over whole inputs."""
    lines = claim_records(inputs.claim_lines(spark, tables_dir), [])
    parts = [lines.agg(F.count("*").alias("n")).select(F.lit("claim_lines").alias("stage"), "n"),
             refill_schedule(spark, tables_dir).agg(F.count("*").alias("n"))
             .select(F.lit("schedule").alias("stage"), "n"),
             inputs.store_items(spark, tables_dir).agg(F.count("*").alias("n"))
             .select(F.lit("store").alias("stage"), "n")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- dimensions ---------------------------------------------------------------------------

def scan_drug_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drug master keyed by code; fails when a code repeats."""
    return inputs.drugs(spark, tables_dir)


def scan_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct closed days of the holiday list, in either text format."""
    return closed_days(inputs.holidays(spark, tables_dir))


CALENDAR_START = dt.date(2017, 1, 1)
CALENDAR_END = dt.date(2021, 12, 31)


def business_day_calendar(spark: SparkSession, tables_dir: str,
                          start: dt.date = CALENDAR_START,
                          end: dt.date = CALENDAR_END) -> DataFrame:
    """Each day from ``start`` to ``end``: open or not, and the first open day on or after it."""
    return business_calendar(inputs.holidays(spark, tables_dir), start, end)


def roll_to_business_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History due dates with the first open day on or after them."""
    hist = H.typed_history(inputs.history(spark, tables_dir)).where(F.col("nextDate").isNotNull())
    return roll_forward(hist.select("row_no", "nextDate"), "nextDate", "rolled",
                        inputs.holidays(spark, tables_dir))


# --- the sheet history --------------------------------------------------------------------

def scan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sheet history with typed dates."""
    return H.typed_history(inputs.history(spark, tables_dir))


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pharmacy's distinct dispensing days, ascending."""
    return (H.dispensing_days(inputs.history(spark, tables_dir))
            .orderBy("pharmacy_code", "czDate"))


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest dispensing day per pharmacy."""
    return H.date_bounds(inputs.history(spark, tables_dir))


def previous_dispense_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-latest distinct dispensing day per pharmacy: the cutoff for new rows."""
    return H.previous_dispense_dates(inputs.history(spark, tables_dir))


def fill_missing_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History dispensing days, an unreadable one replaced by the pharmacy's earliest."""
    hist = inputs.history(spark, tables_dir).select("row_no", "pharmacy_code", "czDate")
    return (H.with_filled_dispense_date(hist, "filled")
            .select("row_no", "pharmacy_code", F.col("filled").alias("czDate")))


def fill_blank_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History with missing annotation marks as empty text."""
    return H.fill_blank_marks(inputs.history(spark, tables_dir).select(*HISTORY_COLUMNS))


def exclude_hospital(spark: SparkSession, tables_dir: str, exclude: str = EXCLUDE) -> DataFrame:
    """History rows except those whose hospital matches ``exclude``."""
    return H.exclude_hospital(inputs.history(spark, tables_dir).select(*HISTORY_COLUMNS), exclude)


CUTOFF = dt.date(2019, 6, 30)


def filter_after_cutoff(spark: SparkSession, tables_dir: str,
                        cutoff: dt.date = CUTOFF) -> DataFrame:
    """History rows dispensed strictly after ``cutoff``."""
    return H.after_cutoff(inputs.history(spark, tables_dir).select(*HISTORY_COLUMNS), cutoff)


def parse_format_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History dates normalised to ``yyyy/MM/dd`` text."""
    hist = inputs.history(spark, tables_dir)
    return hist.select("row_no", *[format_sheet_date(sheet_or_dash_date(c)).alias(c)
                                   for c in ("nextDate", "exp", "czDate")])


def format_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History amounts as two-decimal text and as a decimal."""
    text = amount_text("total_amount")
    return inputs.history(spark, tables_dir).select(
        "row_no", text.alias("amount_text"), amount_decimal(text).alias("amount"))


def build_table_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each history row's store key text (its own dispensing day, no filling)."""
    hist = inputs.history(spark, tables_dir)
    return hist.select("row_no", H.table_key(
        F.try_to_date("czDate", "yyyy/M/d"), F.col("name"), F.col("hospital"),
        F.col("medicine"), F.col("total_amount")).alias("tableKey"))


def reject_unkeyable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows that cannot get a store key, with the first reason."""
    return H.history_rejects(H.keyed_history(inputs.history(spark, tables_dir)))


def to_store_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted history rows as store items, before last-write-wins."""
    return H.history_items(H.keyed_history(inputs.history(spark, tables_dir)))


def dedupe_last_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per store key among accepted history rows: the largest ``row_no``."""
    items = H.history_items(H.keyed_history(inputs.history(spark, tables_dir)))
    return items.groupBy(*STORE_KEY).agg(F.max("row_no").alias("row_no"))


LIMIT_ROWS = 10000
PROBE_INDEX = 10


def limit_rows(spark: SparkSession, tables_dir: str, n: int = LIMIT_ROWS) -> DataFrame:
    """The first ``n`` history rows in sheet order."""
    return H.first_rows(inputs.history(spark, tables_dir).select(*HISTORY_COLUMNS), n)


def nth_row(spark: SparkSession, tables_dir: str, index: int = PROBE_INDEX) -> DataFrame:
    """The history row at 0-based sheet position ``index``."""
    return H.sheet_position(inputs.history(spark, tables_dir).select(*HISTORY_COLUMNS), index)


# --- the store ------------------------------------------------------------------------------

def scan_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store item with typed dates."""
    store = inputs.store_items(spark, tables_dir)
    return store.select(*[store_date(c).alias(c) if c in ("nextDate", "expiry", "czDate")
                          else F.col(c) for c in STORE_COLUMNS])


def project_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store items in the refill sheet layout."""
    store = inputs.store_items(spark, tables_dir)
    return store.select(
        "pharmacy_code", "name", F.lit("").alias("mark"), "hospital", "medicine",
        store_date("nextDate").alias("nextDate"),
        F.col("total_amount").cast("double").alias("total_amount"),
        F.lit("").alias("mark2"), store_date("expiry").alias("exp"),
        F.lit("").alias("standard"), store_date("czDate").alias("czDate"))


def filter_store_attributes(spark: SparkSession, tables_dir: str, czDate: str | None = None,
                            name: str | None = None, hospital: str | None = None,
                            medicine: str | None = None) -> DataFrame:
    """Store items equal to every attribute value given.

    Without any value, the item with the smallest key is the probe, as a
    quick check that a known item is found.
    """
    store = inputs.store_items(spark, tables_dir).select(*STORE_COLUMNS)
    wanted = {"czDate": czDate, "name": name, "hospital": hospital, "medicine": medicine}
    if all(value is None for value in wanted.values()):
        probe = store.orderBy(*STORE_KEY).limit(1).collect()
        if not probe:
            return store.limit(0)
        wanted = {c: probe[0][c] for c in wanted}
    for column, value in wanted.items():
        if value is not None:
            store = store.where(F.col(column) == value)
    return store


def lookup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store items for the batch of keys named in the item exports."""
    keys = I.exported_keys(inputs.item_exports(spark, tables_dir))
    return (inputs.store_items(spark, tables_dir).select(*STORE_COLUMNS)
            .join(keys, STORE_KEY, "left_semi").select(*STORE_COLUMNS))


def lookup_by_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store items that already cover a claim visit (pharmacy, patient name, day)."""
    return V.stored_visit_items(inputs.store_items(spark, tables_dir).select(*STORE_COLUMNS),
                                refill_schedule(spark, tables_dir))


DUE_FIRST = dt.date(2019, 5, 1)
DUE_LAST = dt.date(2019, 5, 14)


def due_list(spark: SparkSession, tables_dir: str, first: dt.date = DUE_FIRST,
             last: dt.date = DUE_LAST) -> DataFrame:
    """Items each pharmacy must prepare for patients due back between ``first`` and ``last``."""
    # The text sorts like the date, and a filter on the text reaches the scan.
    window = F.col("nextDate").between(f"{first:%Y/%m/%d}", f"{last:%Y/%m/%d}")
    store = inputs.store_items(spark, tables_dir).where(window)
    typed = store.withColumns({c: store_date(c) for c in ("nextDate", "expiry", "czDate")})
    return (typed.where(F.col("nextDate").isNotNull())
            .select("pharmacy_code", "nextDate", "name", "hospital", "medicine",
                    "total_amount", "expiry", "czDate", "tableKey")
            .orderBy("pharmacy_code", "nextDate", "name"))


def scan_item_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported items parsed into ``<attribute>_S`` / ``<attribute>_N`` columns."""
    return I.flat_items(inputs.item_exports(spark, tables_dir))


def flatten_typed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per attribute of each parsed export line."""
    return I.item_attributes(inputs.item_exports(spark, tables_dir))


def export_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store items as JSON objects, whole amounts as integers."""
    return I.json_items(inputs.store_items(spark, tables_dir))


def export_item_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every store item as CSV of typed-attribute cells; return the cells written."""
    out = out_dir or run_folder(spark, "export_item_csv")
    write_text_csv(I.typed_cells(inputs.store_items(spark, tables_dir)), out)
    return read_text_csv(spark, out, STORE_COLUMNS)


def scan_item_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the store as typed-attribute CSV, then read the file back into store items."""
    out = out_dir or run_folder(spark, "item_csv")
    write_text_csv(I.typed_cells(inputs.store_items(spark, tables_dir)), out)
    return I.from_typed_cells(read_text_csv(spark, out, STORE_COLUMNS))


def _seeded_store(spark: SparkSession, tables_dir: str, root: str | None, job: str) -> ScheduleStore:
    """The store at ``root``; one that was never written starts from the ``store_items`` table.

    A dropped store stays dropped: reading or loading it fails as not found.
    """
    return ScheduleStore(spark, root or run_folder(spark, job), start=table_path(tables_dir, STORE_ITEMS))


def _merge(store: ScheduleStore, load: DataFrame, order_cols: list[str]) -> DataFrame:
    """Merge items into the store, rewriting only the months they belong to."""
    months = store.months(load)
    return store.publish(I.upsert(store.read(months), load, order_cols), months) if months else store.read()


def upsert_schedule(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge the exported items into the store, last write per key winning; other months stay as they are."""
    store = _seeded_store(spark, tables_dir, root, "upsert_schedule")
    load = I.exported_store_items(inputs.item_exports(spark, tables_dir))
    return _merge(store, load, ["export_file", "line_no"])


def load_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the sheet history into the store (last write wins) and return the new store.

    Only the months that the history has rows for are written. Rejected history rows are kept
    beside them (``rejects``); ``ScheduleStore.items`` counts the items after the load.
    """
    store = _seeded_store(spark, tables_dir, root, "load_history")
    keyed = H.keyed_history(inputs.history(spark, tables_dir))
    H.history_rejects(keyed).write.mode("overwrite").parquet(
        posixpath.join(store.root, f"rejects-{store.version() + 1:06d}"))
    return _merge(store, H.history_items(keyed), ["row_no"])


def truncate_store(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Empty the store but keep it, with its columns and types; return it read back."""
    return _seeded_store(spark, tables_dir, root, "truncate_store").truncate()


def drop_store(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Remove the store; report its name and whether it existed before.

    Without a ``root``, a new store made from the ``store_items`` table is dropped.
    """
    store = ScheduleStore(spark, root) if root else _seeded_store(spark, tables_dir, None, "drop_store")
    existed = store.drop()
    return spark.createDataFrame([(store.name, existed)], "table_name string, existed boolean")


def _repair(store: ScheduleStore, schedule: DataFrame) -> dict:
    """Move due dates in the store; only months with a moved item are written again."""
    path = posixpath.join(store.root, f"moves-{store.version() + 1:06d}-{uuid.uuid4().hex[:8]}")
    moved_items(store.read(), due_dates(schedule)).write.parquet(path)
    moves = store.spark.read.parquet(path)
    months = store.months(moves)
    before = store.read(months).count() if months else 0
    if months:
        store.publish(move_items(store.read(months), moves), months)
    after = store.read(months).count() if months else 0
    return {"moved": moves.count(), "merged": before - after, "moves": path}


def repair_store(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Bring moved due dates in the store up to date with the claims; return the whole store.

    An item whose due date the schedule no longer has takes the earliest one it has now. Items that then
    are the same become one, so that no medicine is prepared twice. Repairing again changes nothing.
    """
    store = _seeded_store(spark, tables_dir, root, "repair_store")
    _repair(store, refill_schedule(spark, tables_dir))
    return store.read()


def run_repair_store(spark: SparkSession, tables_dir: str, root: str) -> dict:
    """Repair the store at ``root`` and report on it.

    ``moved`` counts the items whose due date changed, ``merged`` those that went because another has
    their new date; ``moves`` is a Parquet table of the old and new dates.
    """
    return _repair(_seeded_store(spark, tables_dir, root, "repair_store"), refill_schedule(spark, tables_dir))


# --- incremental runs -------------------------------------------------------------------

def anti_join_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed schedule rows whose visit (pharmacy, day, name) has no store item."""
    return V.unstored_visits(refill_schedule(spark, tables_dir),
                             inputs.store_items(spark, tables_dir))


def anti_join_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed schedule rows on days for which the pharmacy has no store item."""
    return V.unstored_days(refill_schedule(spark, tables_dir),
                           inputs.store_items(spark, tables_dir))


def missing_date_counts(spark: SparkSession, tables_dir: str, exclude: str = EXCLUDE) -> DataFrame:
    """Schedule rows per (pharmacy, day) that the store does not cover at all."""
    return V.missing_day_counts(refill_schedule(spark, tables_dir),
                                inputs.store_items(spark, tables_dir), exclude)


def new_rows_by_visit(spark: SparkSession, tables_dir: str, exclude: str = EXCLUDE) -> DataFrame:
    """Sheet rows for visits the store does not hold yet, sorted by due date and name."""
    schedule = H.exclude_hospital(refill_schedule(spark, tables_dir), exclude)
    return V.sheet_rows(V.unstored_visits(schedule, inputs.store_items(spark, tables_dir)))


def new_rows_by_date(spark: SparkSession, tables_dir: str, exclude: str = EXCLUDE) -> DataFrame:
    """Sheet rows on days for which the pharmacy's store holds nothing."""
    schedule = H.exclude_hospital(refill_schedule(spark, tables_dir), exclude)
    return V.sheet_rows(V.unstored_days(schedule, inputs.store_items(spark, tables_dir)))


def rows_after_cutoff(spark: SparkSession, tables_dir: str, exclude: str = EXCLUDE) -> DataFrame:
    """Typed schedule rows dispensed after their pharmacy's history cutoff."""
    cutoffs = sized_broadcast(H.previous_dispense_dates(inputs.history(spark, tables_dir)))
    schedule = H.exclude_hospital(refill_schedule(spark, tables_dir), exclude)
    return (schedule.join(cutoffs, "pharmacy_code")
            .where(F.col("czDate") > F.col("cutoff")).drop("cutoff"))


def new_rows_by_cutoff(spark: SparkSession, tables_dir: str, exclude: str = EXCLUDE) -> DataFrame:
    """Sheet rows dispensed after the history's cutoff day, sorted."""
    return V.sheet_rows(rows_after_cutoff(spark, tables_dir, exclude))


def _appended_rows(hist: DataFrame, new_sheet: DataFrame) -> DataFrame:
    """Sheet rows as history rows numbered after the current last ``row_no``.

    Numbers are unique and larger than every existing one; they come from
    the row's partition and position, so no task sees all new rows.
    """
    top = hist.agg(F.coalesce(F.max("row_no"), F.lit(0)).alias("top")).first()["top"]
    return new_sheet.select(
        (F.lit(top) + 1 + F.monotonically_increasing_id()).cast("long").alias("row_no"),
        *[F.col(c).cast("double").alias(c) if c == "total_amount" else F.col(c)
          for c in HISTORY_COLUMNS[1:]])


def union_history(spark: SparkSession, tables_dir: str, exclude: str = EXCLUDE) -> DataFrame:
    """The history followed by the rows after its cutoff (duplicates kept), not written."""
    hist = inputs.history(spark, tables_dir).select(*HISTORY_COLUMNS)
    new = V.sheet_text(rows_after_cutoff(spark, tables_dir, exclude))
    return hist.unionByName(_appended_rows(hist, new))


def append_history(spark: SparkSession, tables_dir: str, exclude: str = EXCLUDE,
                   out_dir: str | None = None) -> DataFrame:
    """The history with the rows after the cutoff appended (duplicates kept).

    The new rows are computed once and checkpointed. When there are none,
    nothing is written and the history is returned as it is; otherwise the
    longer history is written to ``out_dir`` and returned read back.
    """
    checkpoint_root(spark)
    hist = inputs.history(spark, tables_dir).select(*HISTORY_COLUMNS)
    new = V.sheet_text(rows_after_cutoff(spark, tables_dir, exclude)).checkpoint()
    if new.isEmpty():
        return hist
    out = out_dir or run_folder(spark, "append_history")
    hist.unionByName(_appended_rows(hist, new)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def daily_sync(spark: SparkSession, tables_dir: str, root: str | None = None,
               exclude: str = EXCLUDE) -> DataFrame:
    """Load the history into the store, then emit the sheet rows still missing from it."""
    store = load_history(spark, tables_dir, root)
    schedule = H.exclude_hospital(refill_schedule(spark, tables_dir), exclude)
    return V.sheet_rows(V.unstored_visits(schedule, store))


def run_new_rows_by_visit(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          exclude: str = EXCLUDE) -> str:
    """Write the new sheet rows as Japanese Windows CSV with a header; return the folder."""
    out = out_dir or run_folder(spark, "new_rows_by_visit")
    write_csv(new_rows_by_visit(spark, tables_dir, exclude), out, date_format="yyyy/MM/dd")
    return out


def run_new_rows_by_date(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         exclude: str = EXCLUDE) -> dict:
    """Write the new sheet rows (CSV) and the row count of each new dispensing day (Parquet)."""
    out = out_dir or run_folder(spark, "new_rows_by_date")
    paths = {"rows": posixpath.join(out, "rows_csv"), "counts": posixpath.join(out, "day_counts")}
    write_csv(new_rows_by_date(spark, tables_dir, exclude), paths["rows"])
    missing_date_counts(spark, tables_dir, exclude).write.mode("overwrite").parquet(paths["counts"])
    return paths


def run_new_rows_by_cutoff(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           exclude: str = EXCLUDE) -> dict:
    """Write the rows after the cutoff (CSV) and the history with them appended.

    The rows are computed once (checkpointed). With no new rows nothing is
    written and the returned dict is empty.
    """
    out = out_dir or run_folder(spark, "new_rows_by_cutoff")
    checkpoint_root(spark)
    new = V.sheet_rows(rows_after_cutoff(spark, tables_dir, exclude)).checkpoint()
    if new.isEmpty():
        return {}
    hist = inputs.history(spark, tables_dir).select(*HISTORY_COLUMNS)
    paths = {"rows": posixpath.join(out, "rows_csv"), "history": posixpath.join(out, "history")}
    write_csv(new, paths["rows"])
    hist.unionByName(_appended_rows(hist, new)).write.mode("overwrite").parquet(paths["history"])
    return paths


def run_daily_sync(spark: SparkSession, tables_dir: str, root: str, out_dir: str,
                   exclude: str = EXCLUDE) -> str:
    """The daily run with its outputs: a new store snapshot under ``root``, then the CSV.

    Safe to restart at any point: the load is idempotent, so a rerun after
    the snapshot was committed leaves the store as it is and writes the same
    rows again.
    """
    write_csv(daily_sync(spark, tables_dir, root, exclude), out_dir)
    return out_dir


def write_schedule_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the schedule as Japanese Windows CSV with a header and read it back."""
    out = out_dir or run_folder(spark, "schedule_csv")
    write_csv(refill_schedule(spark, tables_dir), out)
    return blank_text(read_csv(spark, out, SCHEDULE))


def enrich_outbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule rows with the package standard from the latest outbound slips."""
    return with_package_standard(refill_schedule(spark, tables_dir),
                                 latest_outbound(inputs.outbound_stock(spark, tables_dir)))


def scan_latest_outbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pharmacy's latest outbound snapshot, dispensing date parsed."""
    return latest_outbound(inputs.outbound_stock(spark, tables_dir))


def scan_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ad hoc CSV read with header and inferred types, shown on the sheet history.

    The history is written as a plain CSV with a header, then read back the
    way an analyst opens an unknown file: header names, inferred types.
    """
    out = out_dir or run_folder(spark, "scan_csv")
    (inputs.history(spark, tables_dir).select(*HISTORY_COLUMNS)
     .write.mode("overwrite").option("header", "true").csv(out))
    return read_any_csv(spark, out)


# --- workload reports ---------------------------------------------------------------------

def refill_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pharmacy and due day: store items to prepare, patients and distinct drugs."""
    store = scan_store(spark, tables_dir).where(F.col("nextDate").isNotNull())
    return (store.groupBy("pharmacy_code", "nextDate")
            .agg(F.count("*").alias("items"), F.count_distinct("name").alias("patients"),
                 F.count_distinct("medicine").alias("medicines")))


LATE_AFTER_DAYS = 31


def late_claim_files(spark: SparkSession, tables_dir: str,
                     late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Claim files that arrived more than ``late_after_days`` after their service month.

    The service month is the ``YYYY-MM`` folder of the file's path; lateness
    counts from the month's last day to the day the file was loaded. These are
    the files whose rows reach the schedule late (see the schedule stream).
    """
    # A line number is a bit in a number that stands for 64 lines, so copies count once in little memory.
    file = ["source_file", "pharmacy_code", "payer"]
    marks = (inputs.claim_lines(spark, tables_dir).groupBy(*file, F.shiftright("line_no", 6).alias("group"))
             .agg(F.max("loaded_at").alias("loaded_at"),
                  F.expr("bit_or(shiftleft(1L, cast(line_no & 63 AS int)))").alias("seen")))
    files = marks.groupBy(*file).agg(F.max("loaded_at").alias("loaded_at"),
                                     F.sum(F.bit_count("seen").cast("long")).alias("lines"))
    month = F.try_to_date(F.regexp_extract("source_file", r"/(\d{4}-\d{2})/", 1), "yyyy-MM")
    late = F.datediff(F.to_date("loaded_at"), F.last_day(month))
    return (files.select("source_file", "pharmacy_code", "payer", month.alias("service_month"),
                         "loaded_at", late.alias("days_late"), "lines")
            .where(F.col("days_late") > late_after_days))


PAYERS = ("tokyo", "national")


def missing_claim_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim files that never arrived: their patients are missing from the schedule.

    Every pharmacy owes one file a month to each payer, from its own first service month to the
    latest one of all pharmacies. The service month is the ``YYYY-MM`` folder of the file's path.
    """
    month = F.try_element_at(F.split("source_file", "/"), F.lit(2))
    files = (inputs.claim_lines(spark, tables_dir).select("pharmacy_code", "payer", month.alias("service_month"))
             .where(F.col("service_month").rlike(r"^\d{4}-(0[1-9]|1[0-2])$")).distinct())
    latest = files.agg(F.max("service_month")).first()[0]
    first_day, last_day = F.to_date(F.min("service_month"), "yyyy-MM"), F.to_date(F.lit(latest), "yyyy-MM")
    months = files.groupBy("pharmacy_code").agg(
        F.sequence(first_day, last_day, F.expr("interval 1 month")).alias("months"))
    owed = (months.select("pharmacy_code", F.explode("months").alias("month"))
            .select("pharmacy_code", F.date_format("month", "yyyy-MM").alias("service_month"),
                    F.explode(F.array(*map(F.lit, PAYERS))).alias("payer")))
    return owed.join(files, owed.columns, "left_anti")


def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a patient was at a pharmacy, with the earliest due date given there."""
    named = refill_schedule(spark, tables_dir).where(F.col("name").isNotNull())
    return named.groupBy("pharmacy_code", "name", "czDate").agg(F.min("nextDate").alias("due"))


def patient_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visit's due date and the day the patient really came back, to judge the schedule."""
    patient = Window.partitionBy("pharmacy_code", "name").orderBy("czDate")
    return (_visits(spark, tables_dir).withColumn("returned", F.lead("czDate").over(patient))
            .withColumn("days_off", F.datediff("returned", "due")))


EXPIRY_FIRST, EXPIRY_LAST = dt.date(2020, 12, 1), dt.date(2020, 12, 31)


def expiring_items(spark: SparkSession, tables_dir: str, first: dt.date = EXPIRY_FIRST,
                   last: dt.date = EXPIRY_LAST) -> DataFrame:
    """Items to be collected by a day from ``first`` to ``last`` whose patient has no later visit."""
    # The text sorts like the date, and a filter on the text reaches the scan.
    window = F.col("expiry").between(f"{first:%Y/%m/%d}", f"{last:%Y/%m/%d}")
    store = inputs.store_items(spark, tables_dir).where(window)
    items = store.withColumns({c: store_date(c) for c in ("nextDate", "expiry", "czDate")})
    seen = _visits(spark, tables_dir).groupBy("pharmacy_code", "name").agg(F.max("czDate").alias("last_visit"))
    later = ((items["pharmacy_code"] == seen["pharmacy_code"]) & (items["name"] == seen["name"])
             & (seen["last_visit"] > items["czDate"]))
    return (items.where(F.col("expiry").isNotNull()).join(seen, later, "left_anti")
            .select("pharmacy_code", "tableKey", "nextDate", "name", "hospital", "medicine",
                    "total_amount", "expiry", "czDate"))


# --- checks of the store and of names ---------------------------------------------------------

def audit_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store item against the schedule that the claims give today.

    ``status`` is ``current`` if a schedule row of the item's key has its due date, ``moved`` if such
    rows all have others, and ``unclaimed`` without any; ``due`` is the earliest date they have.
    """
    dates = due_dates(refill_schedule(spark, tables_dir))
    store = inputs.store_items(spark, tables_dir).select("pharmacy_code", "tableKey", "nextDate")
    status = (F.when(F.col("dates").isNull(), "unclaimed")
              .when(F.array_contains("dates", store_date("nextDate")), "current").otherwise("moved"))
    return (store.join(dates, ["pharmacy_code", "tableKey"], "left")
            .select("pharmacy_code", "tableKey", "nextDate", status.alias("status"), "due"))


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names at one pharmacy that differ only in width or white space, with their visits and items.

    Such a patient's stored visits aren't recognised and come back as new rows.
    """
    visits = (refill_schedule(spark, tables_dir).groupBy("pharmacy_code", "name")
              .agg(F.count_distinct("czDate").alias("visits"), F.lit(0).cast("long").alias("items")))
    items = (inputs.store_items(spark, tables_dir).groupBy("pharmacy_code", "name")
             .agg(F.lit(0).cast("long").alias("visits"), F.count("*").alias("items")))
    names = (visits.unionByName(items).where(F.col("name").isNotNull()).groupBy("pharmacy_code", "name")
             .agg(F.sum("visits").alias("visits"), F.sum("items").alias("items")))
    spellings = F.count("*").over(Window.partitionBy("pharmacy_code", "patient"))
    return (names.withColumn("patient", plain_name("name")).where(F.col("patient") != "")
            .withColumn("spellings", spellings).where(F.col("spellings") > 1)
            .select("pharmacy_code", "patient", "name", "visits", "items"))
