"""Jobs that write their results, start from files or check the store, on the small claim set."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fixture_claims import EXPECTED, HOLIDAYS, NATIONAL, PHARMACY, TOKYO, history_row, store_item, write_tables
from rxcycle.plans import jobs
from rxcycle.sources.claims import read_claim_files


def put(folder: str, name: str, text: str | bytes) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(text if isinstance(text, bytes) else text.replace("\n", "\r\n").encode("cp932"))


def amounts(rows) -> list[tuple]:
    return sorted((r["name"], str(r["czDate"]).replace("/", "-"), float(r["total_amount"])) for r in rows)


def expected_amounts(*numbers: int) -> list[tuple]:
    return sorted((EXPECTED[n - 1][0], EXPECTED[n - 1][6], EXPECTED[n - 1][4]) for n in numbers)


@pytest.fixture()
def delivered(scratch) -> str:
    """The claim set as files; a made-up broken byte stands in a name, and one dispensing has no days."""
    broken = TOKYO.replace("PATIENT_C", "PATIENT_C\nSH,01,1\nCZ,1,4310415,4310415,1,**").encode("cp932")
    put(scratch, f"claims/{PHARMACY}/2019-04/tokyo/b0/CLAIMS.CYO", broken.replace(b"PATIENT_B", b"PATIENT_B\xff"))
    put(scratch, f"claims/{PHARMACY}/2019-06/national/b0/CLAIMS.CYO", NATIONAL)
    master = [",".join(["", "", code, "", name, *[""] * 27]) for code, name in
              (("610000001", "DRUG_A"), ("610000002", "DRUG_B"), ("660000003", "DRUG_C"))]
    put(scratch, "y.csv", "\n".join(master))
    put(scratch, "holiday.csv", "\n".join(HOLIDAYS))
    return scratch


def test_missing_files_are_found_in_tables_made_from_files(spark, delivered):
    read_claim_files(spark, os.path.join(delivered, "claims")).write.parquet(
        os.path.join(delivered, "claim_lines.parquet"))
    missing = {(r["service_month"], r["payer"]) for r in jobs.missing_claim_files(spark, delivered).collect()}
    assert missing == {("2019-04", "national"), ("2019-05", "tokyo"), ("2019-05", "national"), ("2019-06", "tokyo")}


def test_store_audit(spark, scratch):
    moved, unclaimed = list(store_item(EXPECTED[1])), list(store_item(EXPECTED[2]))
    moved[1], unclaimed[0] = "2019/05/08", "2019/04/15PATIENT_A CLINIC_X"
    tables = write_tables(spark, scratch, store_rows=[store_item(EXPECTED[0]), tuple(moved), tuple(unclaimed)])
    found = {r["tableKey"]: (r["status"], r["due"]) for r in jobs.audit_store(spark, tables).collect()}
    assert found == {store_item(EXPECTED[0])[0]: ("current", dt.date(2019, 4, 16)),
                     moved[0]: ("moved", dt.date(2019, 5, 7)), unclaimed[0]: ("unclaimed", None)}


def test_name_variants(spark, scratch):
    items = [[*store_item(EXPECTED[0])] for _ in range(5)]
    for i, name in enumerate(["ＰＡＴＩＥＮＴ＿Ａ", "PATIENT _A", "patient_b", "　", "PATIENT_A"]):
        items[i][0], items[i][3] = f"key{i}", name
    items.append([*items[0]])
    items[5][0], items[5][2] = "other", "another pharmacy"
    tables = write_tables(spark, scratch, store_rows=[tuple(i) for i in items])
    found = {r["name"]: (r["pharmacy_code"], r["patient"], r["visits"], r["items"])
             for r in jobs.name_variants(spark, tables).collect()}
    assert found == {"ＰＡＴＩＥＮＴ＿Ａ": (PHARMACY, "PATIENT_A", 0, 1), "PATIENT _A": (PHARMACY, "PATIENT_A", 0, 1),
                     "PATIENT_A": (PHARMACY, "PATIENT_A", 3, 1)}


HISTORY = [history_row(1, EXPECTED[0]), history_row(5, EXPECTED[3]), history_row(9, EXPECTED[9])]


def test_union_history_numbers_new_rows_after_the_last(spark, scratch):
    tables = write_tables(spark, scratch, history_rows=HISTORY)
    rows = jobs.union_history(spark, tables).collect()
    old, new = ([r for r in rows if (r["row_no"] > 9) is late] for late in (False, True))
    assert sorted(r["row_no"] for r in old) == [1, 5, 9]
    # The second-latest day is 2019-05-07, so the latest day comes once more.
    assert amounts(new) == expected_amounts(10) and len({r["row_no"] for r in new}) == len(new)
