"""Laws the jobs must keep, and the shape of their physical plans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

import oracle
from rxcycle.operators.calendar import business_calendar, roll_forward
from rxcycle.operators.items import upsert
from rxcycle.plans import inputs, jobs
from rxcycle.schemas import STORE_COLUMNS


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_schedule_does_not_depend_on_block_size(spark, small):
    whole = oracle.normalise(oracle.spark_rows(jobs.refill_schedule(spark, small)))
    for block in (17, 250):
        split = oracle.normalise(oracle.spark_rows(
            jobs.refill_schedule(spark, small, lines_per_block=block)))
        assert split == whole, block


def test_segments_do_not_depend_on_block_size(spark, small):
    from rxcycle.operators.segments import prescription_segments
    lines = inputs.claim_lines(spark, small)
    whole = sorted(map(tuple, prescription_segments(lines).collect()))
    assert sorted(map(tuple, prescription_segments(lines, 13).collect())) == whole


def test_schedule_does_not_depend_on_shuffle_partitions(spark, small):
    base = oracle.normalise(oracle.spark_rows(jobs.refill_schedule(spark, small)))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = oracle.normalise(oracle.spark_rows(jobs.refill_schedule(spark, small)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == base


def test_calendar_laws(spark, small):
    cal = business_calendar(inputs.holidays(spark, small), dt.date(2017, 1, 1),
                            dt.date(2021, 12, 31)).collect()
    by_day = {r["day"]: r for r in cal}
    assert len(cal) == (dt.date(2021, 12, 31) - dt.date(2017, 1, 1)).days + 1
    for r in cal:
        assert (r["next_open"] == r["day"]) == r["open"]
        nxt = by_day.get(r["next_open"])
        assert nxt is None or nxt["open"]
        assert r["next_open"] >= r["day"]
        if r["day"].isoweekday() == 7:
            assert not r["open"]


def test_roll_is_idempotent_and_minimal(spark, small):
    hol = inputs.holidays(spark, small)
    days = spark.range(0, 3000).select(F.date_add(F.lit(dt.date(2016, 6, 1)), F.col("id").cast("int"))
                                       .alias("d"))
    once = roll_forward(days, "d", "r", hol)
    twice = roll_forward(once.select("d", F.col("r").alias("r1")), "r1", "r2", hol)
    rows = twice.collect()
    cal = {r["day"]: r["open"] for r in business_calendar(hol).collect()}
    for r in rows:
        assert r["r2"] == r["r1"]
        assert r["r1"] >= r["d"] and r["r1"].isoweekday() != 7
        assert cal.get(r["r1"], True)
        step = r["d"]
        while step < r["r1"]:
            assert step.isoweekday() == 7 or not cal.get(step, True)
            step += dt.timedelta(days=1)


def test_upsert_is_idempotent(spark, small):
    from rxcycle.operators.items import exported_store_items
    store = inputs.store_items(spark, small).select(*STORE_COLUMNS)
    load = exported_store_items(inputs.item_exports(spark, small))
    once = upsert(store, load, ["export_file", "line_no"])
    twice = upsert(once, load, ["export_file", "line_no"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    keys = once.groupBy("pharmacy_code", "tableKey", "nextDate").count()
    assert keys.where("count > 1").count() == 0


def test_new_rows_vanish_once_loaded(spark, small, scratch):
    """Rows emitted for the sheet, once loaded into the store, are no longer new."""
    from rxcycle.operators import history as H
    from rxcycle.operators import visits as V
    store = inputs.store_items(spark, small).select(*STORE_COLUMNS)
    schedule = jobs.refill_schedule(spark, small)
    new = V.unstored_visits(H.exclude_hospital(schedule, "分院"), store)
    sheet = (V.sheet_text(new).withColumn("row_no", F.monotonically_increasing_id())
             .withColumn("total_amount", F.col("total_amount").cast("double")))
    keyed = H.keyed_history(sheet)
    loaded = upsert(store, H.history_items(keyed), ["row_no"])
    again = V.unstored_visits(H.exclude_hospital(schedule, "分院"), loaded)
    rejected = H.history_rejects(keyed).count()
    assert again.count() <= rejected


def plan_text(df, mode: str = "simple") -> str:
    """The plan Spark prints for ``df.explain(mode)``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_plans_stay_in_the_jvm_and_avoid_cartesian_products(spark, small, scratch):
    for name in ("refill_schedule", "new_rows_by_visit", "daily_sync",
                 "enrich_outbound", "lookup_by_visit", "missing_date_counts"):
        fn = getattr(jobs, name)
        df = fn(spark, small, root=scratch + "/" + name) if name == "daily_sync" else fn(spark, small)
        plan = plan_text(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_fact_windows_are_partitioned(spark, small):
    plan = plan_text(jobs.refill_schedule(spark, small))
    windows = [line for line in plan.split("\n") if "Window [" in line]
    assert windows
    # The only unpartitioned window is over the business calendar (its next_open).
    unpartitioned = [w for w in windows if "], [], [" in w or w.rstrip().endswith("[]")]
    assert all("next_open" in w for w in unpartitioned), unpartitioned


def test_scan_prunes_claim_columns(spark, small):
    plan = plan_text(jobs.refill_schedule(spark, small), "formatted")
    scans = [line for line in plan.split("\n") if line.startswith("ReadSchema")]
    assert scans and all("c06" not in s and "rest" not in s and "loaded_at" not in s for s in scans)


def test_claim_lines_are_read_and_segmented_once(spark, small):
    """One scan and one shuffle by file and block feed dispensings and drug lines."""
    plan = plan_text(jobs.refill_schedule(spark, small))
    assert sum("FileScan" in line and "claim_lines" in line for line in plan.split("\n")) == 1
    assert plan.count("Exchange hashpartitioning(source_file") == 1
    assert "SortMergeJoin" not in plan


def test_history_is_not_shuffled_by_pharmacy(spark, small):
    """Without automatic broadcasts, only the aggregate of pharmacies is dealt by pharmacy."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (jobs.fill_missing_dates, jobs.to_store_items, jobs.previous_dispense_date):
            assert "SortMergeJoin" not in plan_text(job(spark, small)), job.__name__
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_due_window_reaches_the_scan(spark, small):
    plan = plan_text(jobs.due_list(spark, small), "formatted")
    assert "GreaterThanOrEqual(nextDate,2019/05/01)" in plan


def test_only_needed_claim_fields_are_shuffled(spark, small):
    from rxcycle.operators.schedule import schedule_lines
    lines = schedule_lines(inputs.claim_lines(spark, small))
    filled = {r["c00"]: {c for c in ("c02", "c03", "c04", "c05", "c12") if r[c]} for r in
              lines.groupBy("c00").agg(*[F.count(c).alias(c) for c in ("c02", "c03", "c04", "c05", "c12")]).collect()}
    assert filled == {"RE": {"c04", "c12"}, "SH": {"c02"}, "CZ": {"c03", "c05"}, "IY": {"c02", "c03"}}
