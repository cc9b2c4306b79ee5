"""Hand-derived results on the small fixture claim set."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixture_claims import EXPECTED, PHARMACY, history_row, store_item, write_tables
from rxcycle.functions.dates import era_to_date, sheet_date
from rxcycle.functions.numbers import amount_text
from rxcycle.operators.history import table_key
from rxcycle.operators.items import flat_items, json_items
from rxcycle.plans import jobs


def as_expected(rows):
    out = []
    for r in rows:
        out.append((r["name"], r["hospital"], r["medicine"], str(r["nextDate"]), r["total_amount"],
                    str(r["exp"]), str(r["czDate"])))
    return sorted(out, key=repr)


def sheet(rows):
    return sorted((r["name"], r["czDate"], r["nextDate"], r["total_amount"]) for r in rows)


def expected_sheet(numbers):
    out = []
    for n in numbers:
        name, _, _, next_date, amount, _, cz = EXPECTED[n - 1]
        out.append((name, cz.replace("-", "/"), next_date.replace("-", "/"), f"{amount:.2f}"))
    return sorted(out)


@pytest.fixture()
def tables(spark, scratch):
    return write_tables(spark, scratch)


def test_ten_golden_rows(spark, tables):
    rows = jobs.refill_schedule(spark, tables).collect()
    assert as_expected(rows) == sorted(EXPECTED, key=repr)
    assert {r["pharmacy_code"] for r in rows} == {PHARMACY}
    assert {(r["mark"], r["mark2"], r["standard"]) for r in rows} == {("", "", "")}


def test_golden_rows_survive_tiny_blocks(spark, tables):
    for block in (1, 2, 3, 5):
        rows = jobs.refill_schedule(spark, tables, lines_per_block=block).collect()
        assert as_expected(rows) == sorted(EXPECTED, key=repr), block


def test_repeated_lines_count_once(spark, scratch):
    # Lines 2 (RE), 7 (SH), 8 (CZ) and 10 (IY) are delivered twice.
    folder = write_tables(spark, scratch, copies={2, 7, 8, 10})
    rows = jobs.refill_schedule(spark, folder).collect()
    assert as_expected(rows) == sorted(EXPECTED, key=repr)


def test_payers_tagged(spark, tables):
    rows = jobs.union_payers(spark, tables).collect()
    assert sorted(r["payer"] for r in rows) == ["national"] + ["tokyo"] * 9


def test_new_rows_when_store_holds_row_one(spark, scratch):
    folder = write_tables(spark, scratch, store_rows=[store_item(EXPECTED[0])])
    rows = jobs.new_rows_by_visit(spark, folder, exclude="SKIP").collect()
    assert sheet(rows) == expected_sheet([4, 5, 10])


def test_new_rows_when_store_holds_row_nine(spark, scratch):
    folder = write_tables(spark, scratch, store_rows=[store_item(EXPECTED[8])])
    visit = jobs.new_rows_by_visit(spark, folder, exclude="SKIP").collect()
    assert sheet(visit) == expected_sheet([1, 2, 3, 4, 5, 6, 7, 10])
    by_date = jobs.new_rows_by_date(spark, folder, exclude="SKIP").collect()
    assert sheet(by_date) == expected_sheet([4, 5, 10])


def test_sheet_rows_sorted_by_due_date_then_name(spark, tables):
    rows = jobs.new_rows_by_visit(spark, tables, exclude="SKIP").collect()
    keys = [(r["nextDate"], r["name"]) for r in rows]
    assert keys == sorted(keys)


def test_cutoff_rows_and_append(spark, scratch):
    history = [history_row(i + 1, EXPECTED[i]) for i in range(7)]
    folder = write_tables(spark, scratch, history_rows=history)
    cutoff = jobs.previous_dispense_date(spark, folder).collect()
    assert [(r["pharmacy_code"], r["cutoff"]) for r in cutoff] == [(PHARMACY, dt.date(2019, 4, 15))]
    rows = jobs.new_rows_by_cutoff(spark, folder, exclude="SKIP").collect()
    assert sheet(rows) == expected_sheet([4, 5, 10])
    grown = jobs.append_history(spark, folder, exclude="SKIP", out_dir=scratch + "/grown").collect()
    assert len(grown) == 10
    assert min(r["row_no"] for r in grown if r["row_no"] > 7) > 7
    assert sorted(r["row_no"] for r in grown)[:7] == list(range(1, 8))


def test_load_history_twice_gives_nine_items(spark, scratch):
    history = [history_row(i + 1, EXPECTED[i]) for i in range(10)]
    folder = write_tables(spark, scratch, history_rows=history)
    rejects = jobs.reject_unkeyable(spark, folder).collect()
    assert [(r["row_no"], r["reason"]) for r in rejects] == [(8, "medicine")]
    root = scratch + "/store"
    first = jobs.load_history(spark, folder, root=root).collect()
    second = jobs.load_history(spark, folder, root=root).collect()
    assert len(first) == 9
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))


def test_last_write_wins_and_moved_due_date(spark, scratch):
    base = history_row(1, EXPECTED[1])
    later = list(base)
    later[0], later[9] = 2, "2019/05/30"
    moved = list(base)
    moved[0], moved[6] = 3, "2019/05/08"
    folder = write_tables(spark, scratch, history_rows=[base, tuple(later), tuple(moved)])
    items = jobs.load_history(spark, folder, root=scratch + "/store").collect()
    assert sorted((r["nextDate"], r["expiry"]) for r in items) == [
        ("2019/05/07", "2019/05/30"), ("2019/05/08", "2019/05/21")]


def test_table_key_text(spark):
    row = spark.createDataFrame([(dt.date(2019, 4, 15), "PATIENT_A", "CLINIC_X", "DRUG_A", 42.0)],
                                "d date, n string, h string, m string, a double")
    key = row.select(table_key(F.col("d"), F.col("n"), F.col("h"), F.col("m"), F.col("a"))).first()[0]
    assert key == "2019/04/15PATIENT_ACLINIC_XDRUG_A42.00"


def test_era_dates(spark):
    texts = ["2150101", "3640107", "4310430", "5010501", "4310501", "1450101", "4310230",
             "431043", "9010203", "43104a0", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(era_to_date("t")).collect()]
    assert got == [dt.date(1926, 1, 1), dt.date(1989, 1, 7), dt.date(2019, 4, 30),
                   dt.date(2019, 5, 1), dt.date(2019, 5, 1), None, None, None, None, None, None]


def test_sheet_dates(spark):
    df = spark.createDataFrame([("2019/5/7",), ("2019/05/07",), ("2019-05-07",), ("",), (None,)],
                               "t string")
    assert [r[0] for r in df.select(sheet_date("t")).collect()] == [
        dt.date(2019, 5, 7), dt.date(2019, 5, 7), None, None, None]


def test_amount_text_rounds_binary_value_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (2.675,), (1234.5,), (None,)], "x double")
    assert [r[0] for r in df.select(amount_text("x")).collect()] == [
        "0.12", "0.38", "2.67", "1234.50", None]


def test_typed_items_keep_apostrophes_and_numbers(spark):
    # A made-up exported item whose name holds an apostrophe, so it is double-quoted.
    body = """{'name': {'S': "O'Neil"}, 'total_amount': {'N': '28.00'}}"""
    df = spark.createDataFrame([("f", 1, body), ("f", 2, "{'name': {'S'"), ("f", 3, "")],
                               "export_file string, line_no long, body string")
    rows = flat_items(df).collect()
    assert [(r["name_S"], r["total_amount_N"]) for r in rows] == [("O'Neil", "28.00")]


def test_json_amounts(spark):
    from rxcycle.schemas import STORE
    items = spark.createDataFrame(
        [("k1", "2019/05/07", "p", "n", "h", "m", Decimal("28.00"), "2019/05/21", "2019/04/15"),
         ("k2", "2019/05/07", "p", "n", "h", "m", Decimal("-1.50"), "2019/05/21", "2019/04/15")],
        STORE)
    out = {r["tableKey"]: r["json"] for r in json_items(items).collect()}
    assert '"total_amount":28,' in out["k1"] and '"total_amount":-1.5,' in out["k2"]


def test_golden_rows_from_cp932_claim_files(spark, scratch):
    """The fixture claims written as Windows code page files, read raw, give the same rows."""
    import os

    from fixture_claims import MASTER, HOLIDAYS, NATIONAL, TOKYO
    from rxcycle.sources.claims import read_claim_files
    paths = {}
    for payer, text in (("tokyo", TOKYO), ("national", NATIONAL)):
        folder = os.path.join(scratch, "raw", payer)
        os.makedirs(folder)
        paths[payer] = os.path.join(folder, "CLAIMS.CYO")
        with open(paths[payer], "wb") as f:
            f.write((text.replace("\n", "\r\n") + "\r\n").encode("cp932"))
    lines = read_claim_files(spark, paths["tokyo"], payer="tokyo", pharmacy_code=PHARMACY) \
        .unionByName(read_claim_files(spark, paths["national"], payer="national",
                                      pharmacy_code=PHARMACY))
    tables = os.path.join(scratch, "tables")
    lines.write.parquet(os.path.join(tables, "claim_lines.parquet"))
    spark.createDataFrame(MASTER, "densan_code long, drugname string, YJcode string, unit string") \
        .write.parquet(os.path.join(tables, "drug_master.parquet"))
    spark.createDataFrame([(h, None) for h in HOLIDAYS], "hdate string, hname string") \
        .write.parquet(os.path.join(tables, "holidays.parquet"))
    rows = jobs.refill_schedule(spark, tables).collect()
    assert as_expected(rows) == sorted(EXPECTED, key=repr)
