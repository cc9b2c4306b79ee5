"""A small claim set with hand-derived schedule rows.

Every name, code and date here is made up for the tests. The two files
exercise era dates, the business-day roll over a long holiday run, daily
and non-daily forms, inheritance inside a claim, unknown drugs, a
prescription without drug lines, a claim without prescriptions and a
second feed.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from rxcycle.schemas import CLAIM_LINES

TOKYO = """YK,1,HEADER
RE,1,,,PATIENT_A,,,,,,,,CLINIC_X
HO,9,TEXT
SH,01,5
CZ,1,4310415,4310415,1,1
IY,1,660000003,10
SH,02,1
CZ,1,4310415,4310415,1,14
CZ,1,5010507,5010507,2,4
IY,1,610000001,3
IY,1,610000002,0.5
SH,03,3
CZ,1,4310415,4310415,1,6
IY,1,610000002,2
SH,04,5
CZ,1,4310415,4310415,1,1
IY,1,660000003,20
RE,2,,,PATIENT_B,,,,,,,,CLINIC_SKIP
SH,01,5
CZ,1,4310415,4310415,1,1
IY,1,699999999,7
SH,02,1
CZ,1,4310415,4310415,1,7
SH,03,5
CZ,1,4310415,4310415,1,1
IY,1,660000003,5
RE,3,,,PATIENT_C,,,,,,,,CLINIC_X
GO,3,0"""

NATIONAL = """RE,1,,,PATIENT_A,,,,,,,,CLINIC_Y
SH,01,1
CZ,1,5010508,5010508,1,28
IY,1,610000001,1.5"""

MASTER = [(610000001, "DRUG_A", "YJ_A", "T"), (610000002, "DRUG_B", "YJ_B", "T"),
          (660000003, "DRUG_C", None, "T")]
HOLIDAYS = ["2019-04-29", "2019/4/30", "2019-05-01", "2019-05-02", "2019/5/3", "2019-05-04",
            "2019-05-06", "2019-05-06"]

PHARMACY = "1300000001"

# name, hospital, medicine, nextDate, total_amount, exp, czDate: rows 1-10 in order.
EXPECTED = [
    ("PATIENT_A", "CLINIC_X", "DRUG_C", "2019-04-16", 10.0, "2019-04-30", "2019-04-15"),
    ("PATIENT_A", "CLINIC_X", "DRUG_A", "2019-05-07", 42.0, "2019-05-21", "2019-04-15"),
    ("PATIENT_A", "CLINIC_X", "DRUG_B", "2019-05-07", 7.0, "2019-05-21", "2019-04-15"),
    ("PATIENT_A", "CLINIC_X", "DRUG_A", "2019-05-11", 12.0, "2019-05-25", "2019-05-07"),
    ("PATIENT_A", "CLINIC_X", "DRUG_B", "2019-05-11", 2.0, "2019-05-25", "2019-05-07"),
    ("PATIENT_A", "CLINIC_X", "DRUG_B", "2019-04-22", 12.0, "2019-05-06", "2019-04-15"),
    ("PATIENT_A", "CLINIC_X", "DRUG_C", "2019-05-07", 20.0, "2019-04-30", "2019-04-15"),
    ("PATIENT_B", "CLINIC_SKIP", None, "2019-04-16", 7.0, "2019-04-30", "2019-04-15"),
    ("PATIENT_B", "CLINIC_SKIP", "DRUG_C", "2019-04-22", 5.0, "2019-04-30", "2019-04-15"),
    ("PATIENT_A", "CLINIC_Y", "DRUG_A", "2019-06-05", 42.0, "2019-06-19", "2019-05-08"),
]


def claim_rows(text: str, source_file: str, payer: str, copies: set[int] = frozenset()):
    """Claim-lines rows of one file; line numbers in ``copies`` are delivered twice."""
    loaded = dt.datetime(2019, 6, 10, 9, 0)
    rows = []
    for no, line in enumerate(text.split("\n"), start=1):
        fields = line.split(",")
        fields += [None] * (13 - len(fields))
        fields = [f if f != "" else None for f in fields]
        row = (source_file, PHARMACY, payer, loaded, no, fields[0], *fields[1:13], None)
        rows.extend([row] * (2 if no in copies else 1))
    return rows


def write_tables(spark: SparkSession, folder: str, *, store_rows=None, history_rows=None,
                 copies: set[int] = frozenset()) -> str:
    """Write the fixture tables into ``folder`` as ``<name>.parquet``; returns ``folder``."""
    lines = (claim_rows(TOKYO, f"{PHARMACY}/2019-04/tokyo/b0/CLAIMS.CYO", "tokyo", copies)
             + claim_rows(NATIONAL, f"{PHARMACY}/2019-05/national/b0/CLAIMS.CYO", "national"))
    spark.createDataFrame(lines, CLAIM_LINES).write.parquet(os.path.join(folder, "claim_lines.parquet"))
    spark.createDataFrame(MASTER, "densan_code long, drugname string, YJcode string, unit string") \
        .write.parquet(os.path.join(folder, "drug_master.parquet"))
    spark.createDataFrame([(h, None) for h in HOLIDAYS], "hdate string, hname string") \
        .write.parquet(os.path.join(folder, "holidays.parquet"))
    from rxcycle.schemas import HISTORY, STORE
    spark.createDataFrame(store_rows or [], STORE).write.parquet(
        os.path.join(folder, "store_items.parquet"))
    spark.createDataFrame(history_rows or [], HISTORY).write.parquet(
        os.path.join(folder, "schedule_history.parquet"))
    return folder


def slash(day: str) -> str:
    return day.replace("-", "/")


def store_item(row: tuple) -> tuple:
    """A store item for an expected schedule row (amount key with two decimals)."""
    from decimal import Decimal
    name, hospital, medicine, next_date, amount, exp, cz = row
    key = f"{slash(cz)}{name}{hospital}{medicine}{amount:.2f}"
    return (key, slash(next_date), PHARMACY, name, hospital, medicine,
            Decimal(f"{amount:.2f}"), slash(exp), slash(cz))


def history_row(row_no: int, row: tuple) -> tuple:
    name, hospital, medicine, next_date, amount, exp, cz = row
    return (row_no, PHARMACY, name, None, hospital, medicine, slash(next_date), amount, None,
            slash(exp), None, slash(cz))
