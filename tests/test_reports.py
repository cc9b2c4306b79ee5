"""Reports on supplies, demand and outbound slips, and the repair of the store's due dates."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from fixture_claims import EXPECTED, store_item, write_tables
from rxcycle.operators.demand import forecast_use, medicine_use
from rxcycle.operators.outbound import reconcile
from rxcycle.operators.supplies import covered_days, daily_supplies, overlapping_supplies
from rxcycle.plans import inputs, jobs, reports
from rxcycle.schemas import STORE_COLUMNS
from rxcycle.store import ScheduleStore
from test_properties import plan_text

SUPPLY_ROWS = "pharmacy_code string, name string, medicine string, hospital string, czDate date, daily boolean, days int"
START = dt.date(2019, 1, 1)


def day(number: int) -> dt.date:
    return START + dt.timedelta(days=number)


@pytest.fixture(scope="module")
def supply_rows() -> list[tuple]:
    """Random made-up supplies of a few patients; some repeated, some too long for any calendar."""
    draw = random.Random(5)
    rows = [("1", f"P{draw.randrange(6)}", f"M{draw.randrange(2)}", f"H{draw.randrange(3)}", day(draw.randrange(300)),
             draw.random() < 0.9, draw.choice([0, 1, 7, 28, 28, 90, 2_000_000_000 if i % 50 == 0 else 5]))
            for i in range(400)]
    blank = [("1", None, "M0", "H0", START, True, 5), ("1", "P0", None, "H0", START, True, 5),
             ("1", "Q", "M0", None, START, True, 5), ("1", "Q", "M0", "H1", day(2), True, 5)]
    return rows + rows[:40] + blank


def longest(rows: list[tuple], *keys: int) -> dict[tuple, int]:
    found: dict[tuple, int] = {}
    for row in rows:
        key = tuple(row[k] for k in keys)
        if row[5] and row[6] >= 1 and None not in key:
            found[key] = max(found.get(key, 0), row[6])
    return found


def test_overlapping_supplies_are_all_pairs_that_share_a_day(spark, supply_rows):
    supplies = longest(supply_rows, 0, 1, 2, 3, 4)
    want = set()
    for (*patient, hospital, first), days in supplies.items():
        for (*other, other_hospital, second), other_days in supplies.items():
            if patient == other and hospital != other_hospital and (first, hospital) < (second, other_hospital):
                gap = (second - first).days
                if gap < days:
                    want.add((*patient, hospital, first, other_hospital, second, min(days - gap, other_days)))
    rows = daily_supplies(spark.createDataFrame(supply_rows, SUPPLY_ROWS), "hospital")
    got = [tuple(r) for r in overlapping_supplies(rows).collect()]
    assert len(got) == len(want) > 100 and set(got) == want


def test_supplies_from_one_hospital_are_not_paired(spark, supply_rows):
    """They are left out before the join, and supplies are shuffled by patient and medicine before that."""
    plan = plan_text(overlapping_supplies(daily_supplies(spark.createDataFrame(supply_rows, SUPPLY_ROWS), "hospital")))
    assert "NOT (one" in plan
    assert not [line for line in plan.split("\n") if "Exchange" in line and "hospital#" in line]


def test_covered_days_equal_a_stock_followed_day_by_day(spark, supply_rows):
    patients: dict[tuple, dict] = {}
    for (*patient, date), days in longest(supply_rows, 0, 1, 2, 4).items():
        patients.setdefault(tuple(patient), {})[date] = days
    want = {}
    for patient, supplies in patients.items():
        first, last, stock, covered = min(supplies), max(supplies), 0, 0
        for number in range((last - first).days):
            stock += supplies.get(first + dt.timedelta(days=number), 0)
            covered += stock > 0
            stock -= stock > 0
        if last > first:
            want[patient] = (first, last, len(supplies), (last - first).days, covered)
    got = covered_days(daily_supplies(spark.createDataFrame(supply_rows, SUPPLY_ROWS))).collect()
    assert {tuple(r)[:3]: tuple(r)[3:8] for r in got} == want and want
    assert all(r["adherence"] == r["covered_days"] / r["period_days"] for r in got)


def test_slips_found_in_several_exports_count_once(spark):
    slip = ("1", "n1", "2019/4/5", "出庫", "10", 2.0, "M", "Y")
    other = ("1", "n2", "2019/04/05", "出庫", "10", None, "M", "Y")
    returned, undated = (*slip[:3], "返品", *slip[4:]), (*slip[:2], "bad", *slip[3:])
    exports = {"a": [slip, slip, other], "b": [slip, returned, undated], "c": [(*slip[:6], "N", None)]}
    rows = [(file, i, *s) for file, slips in exports.items() for i, s in enumerate(slips)]
    outbound = spark.createDataFrame(rows, "snapshot_file string, line_no long, pharmacy_code string, c00 string, "
                                     "czDate string, c02 string, standard string, total_amount double, "
                                     "medicine string, YJcode string")
    on = dt.date(2019, 4, 5)
    schedule = spark.createDataFrame([("1", on, "M", 3.0), ("1", on, "M", 1.004), ("1", on, "O", None), ("1", on, None, 1.0)],
                                     "pharmacy_code string, czDate date, medicine string, total_amount double")
    got = {r["medicine"]: tuple(r)[3:] for r in reconcile(schedule, outbound).collect()}
    assert got == {"M": (4.004, 4.0, "equal"), "N": (None, 2.0, "unclaimed"), "O": (0.0, None, "unissued")}


def test_forecast_beats_last_month_and_ignores_later_rows(spark, data_root):
    schedule = jobs.refill_schedule(spark, os.path.join(data_root, "sf0.01"))
    schedule = schedule.select("pharmacy_code", "medicine", "czDate", "total_amount").checkpoint()
    month = dt.date(2020, 9, 1)

    def forecast(rows):
        return {tuple(r)[:2]: tuple(r)[2:] for r in forecast_use(medicine_use(rows, month), month).collect()}

    found = forecast(schedule)
    last = {tuple(r)[:2]: r["actual"] for r in medicine_use(schedule, dt.date(2020, 8, 1)).collect()}

    def error(guess):
        return sum((guess(key) - actual) ** 2 for key, (_, actual) in found.items())

    mine = error(lambda key: found[key][0])
    assert mine < error(lambda key: 0.0) and mine < error(lambda key: last.get(key, 0.0))
    assert all(guess >= 0 for guess, _ in found.values())
    before = forecast(schedule.where(schedule.czDate < month))
    assert {key: guess for key, (guess, _) in before.items()} == {key: guess for key, (guess, _) in found.items()}


def test_forecast_without_any_history(spark):
    empty = spark.createDataFrame([], "pharmacy_code string, medicine string, czDate date, total_amount double")
    assert forecast_use(medicine_use(empty, START), START).collect() == []
    only_returns = spark.createDataFrame([("1", "M", day(-5), -2.0), ("1", "N", day(3), 2.0)], empty.schema)
    assert [tuple(r) for r in forecast_use(medicine_use(only_returns, START), START).collect()] == [("1", "M", 0.0, 0.0)]


def test_repairing_the_store(spark, scratch):
    # Due dates in the order of the rows: 16 April for the first, 7 May for the second.
    current, second, other_month = (store_item(EXPECTED[n]) for n in (0, 1, 9))
    stale = [(second[0], text, *second[2:7], "2000/01/01", second[8]) for text in ("2019/05/01", "2019/05/03")]
    double = (current[0], "2019/04/30", *current[2:])
    unclaimed = ("2019/04/15 nobody", "2019/04/20", *current[2:])
    tables = write_tables(spark, scratch, store_rows=[current, double, *stale, unclaimed, other_month])
    root = os.path.join(scratch, "store")
    report = jobs.run_repair_store(spark, tables, root)
    assert (report["moved"], report["merged"]) == (3, 2)
    assert spark.read.parquet(report["moves"]).count() == 3
    store = ScheduleStore(spark, root, start=os.path.join(tables, "store_items.parquet"))
    got = {tuple(r[c] for c in STORE_COLUMNS) for r in store.read().collect()}
    assert got == {tuple(i) for i in (current, second, unclaimed, other_month)}
    assert "2019-04" in store.folders() and len(store.folders()) == 2  # the other month stays where it was
    again = jobs.run_repair_store(spark, tables, root)
    assert (again["moved"], again["merged"]) == (0, 0)
    assert ScheduleStore(spark, root).version() == store.version()


def test_reports_on_empty_tables(spark, scratch, data_root):
    small = os.path.join(data_root, "sf0.001")
    for name in ("claim_lines", "outbound_stock"):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).limit(0).write.parquet(
            os.path.join(scratch, f"{name}.parquet"))
    for name in ("drug_master", "holidays"):
        os.symlink(os.path.join(small, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    assert inputs.claim_lines(spark, scratch).isEmpty()
    for report in (reports.double_prescriptions, reports.medication_adherence, reports.reconcile_outbound,
                   reports.forecast_demand):
        assert report(spark, scratch).collect() == []
