"""The snapshot store, the claim-file reader and the CSV sinks."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rxcycle.commitlog import CommitConflictError
from rxcycle.operators.items import from_typed_cells, typed_cells
from rxcycle.plans import jobs
from rxcycle.schemas import STORE
from rxcycle.sources.claims import claim_records, read_claim_files
from rxcycle.store import ScheduleStore, StoreNotFoundError

ITEM = ("2019/04/15A", "2019/05/07", "p1", "A", "H", "M", Decimal("42.00"), "2019/05/21",
        "2019/04/15")


def test_store_publish_truncate_drop(spark, scratch):
    store = ScheduleStore(spark, os.path.join(scratch, "store"))
    assert not store.exists()
    with pytest.raises(StoreNotFoundError):
        store.read()
    store.publish(spark.createDataFrame([ITEM], STORE))
    first = store.read()
    assert first.count() == 1
    empty = store.truncate()
    assert empty.count() == 0 and empty.schema == STORE
    assert store.drop() is True
    with pytest.raises(StoreNotFoundError):
        store.read()
    assert store.drop() is False


def test_second_of_two_writers_fails_and_loses_nothing(spark, scratch):
    first, second = (ScheduleStore(spark, os.path.join(scratch, "store")) for _ in range(2))
    first.publish(spark.createDataFrame([ITEM], STORE))
    with pytest.raises(CommitConflictError):
        second.publish(spark.createDataFrame([], STORE))
    second.refresh()
    assert second.read().count() == 1 and second.version() == 0
    assert second.truncate().count() == 0 and second.version() == 1


def month_items(spark, *items):
    """Made-up store items: dispensing day, patient and due day."""
    return spark.createDataFrame([(f"{day}{name}", due, "p1", name, "H", "M", Decimal("1.00"), due, day)
                                  for day, name, due in items], STORE)


def test_a_load_rewrites_only_its_months(spark, scratch):
    start = os.path.join(scratch, "table")
    month_items(spark, ("2019/04/15", "A", "1"), ("2019/05/02", "B", "1"), ("2019/06/09", "C", "1")).write.parquet(start)
    store = ScheduleStore(spark, os.path.join(scratch, "store"), start=start)
    load = month_items(spark, ("2019/05/02", "B", "1"), ("2019/05/02", "B", "2"), ("no day", "D", "3"))
    jobs._merge(store, load.withColumn("row_no", F.monotonically_increasing_id()), ["row_no"])
    before = store.folders()
    assert set(before) == {None, "2019-05", "other"}
    late = month_items(spark, ("2019/04/15", "E", "4"), ("2019/06/09", "C", "5"))
    jobs._merge(store, late.withColumn("row_no", F.lit(1)), ["row_no"])
    # The starting table is gone with its last month; the other folders are the same ones.
    after = ScheduleStore(spark, os.path.join(scratch, "store")).folders()
    assert set(after) == {"2019-04", "2019-05", "2019-06", "other"}
    assert after["2019-05"] == before["2019-05"] and after["other"] == before["other"]
    found = sorted((r["name"], r["nextDate"]) for r in store.read().collect())
    assert found == [("A", "1"), ("B", "1"), ("B", "2"), ("C", "1"), ("C", "5"), ("D", "3"), ("E", "4")]
    assert sorted(r["name"] for r in store.read(["2019-04"]).collect()) == ["A", "E"]


def test_a_stop_before_the_commit_changes_nothing(spark, scratch, monkeypatch):
    root = os.path.join(scratch, "store")
    store = ScheduleStore(spark, root)
    store.publish(month_items(spark, ("2019/04/15", "A", "1")))

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(store, "_commit", stop)
    with pytest.raises(KeyboardInterrupt):
        store.publish(month_items(spark, ("2019/04/15", "B", "1")), ["2019-04"])
    assert [r["name"] for r in ScheduleStore(spark, root).read().collect()] == ["A"]


def test_jobs_truncate_and_drop(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    assert jobs.truncate_store(spark, tables, root=scratch + "/t").count() == 0
    out = jobs.drop_store(spark, tables).collect()
    assert [(r["table_name"], r["existed"]) for r in out] == [("schedule_store", True)]
    assert jobs.drop_store(spark, tables, root=scratch + "/t").first()["existed"] is True
    assert jobs.drop_store(spark, tables, root=scratch + "/t").first()["existed"] is False
    for job in (jobs.load_history, jobs.upsert_schedule, jobs.truncate_store):
        with pytest.raises(StoreNotFoundError):
            job(spark, tables, root=scratch + "/t")
    with pytest.raises(StoreNotFoundError):
        ScheduleStore(spark, scratch + "/t").read()


def test_load_reports_the_item_count(spark, data_root, scratch):
    loaded = jobs.load_history(spark, os.path.join(data_root, "sf0.001"), root=scratch + "/s")
    assert ScheduleStore(spark, scratch + "/s").items() == loaded.count()


def test_filter_uses_the_values_given(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    known = jobs.filter_store_attributes(spark, tables).first()
    found = jobs.filter_store_attributes(spark, tables, name=known["name"], czDate=known["czDate"])
    assert known in found.collect()
    assert jobs.filter_store_attributes(spark, tables, czDate="x", name="y", hospital="z").count() == 0


def test_claim_files_keep_line_order_across_splits(spark, scratch):
    # A made-up claim file of many lines in the Windows code page, read in small splits.
    lines = []
    for claim in range(400):
        lines += [f"RE,{claim},,,患者{claim}①,,,,,,,,病院{claim % 7}", "SH,01,1",
                  "CZ,1,4310415,4310415,1,14", f"IY,1,6100000{claim % 10:02d},1.5"]
    path = os.path.join(scratch, "CLAIMS.CYO")
    with open(path, "wb") as f:
        f.write(("\r\n".join(lines) + "\r\n").encode("cp932"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        read = read_claim_files(spark, path, payer="tokyo", pharmacy_code="p1")
        got = sorted((r["line_no"], r["c00"], r["c04"]) for r in read.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [g[0] for g in got] == list(range(1, len(lines) + 1))
    assert [g[1] for g in got] == [line.split(",")[0] for line in lines]
    assert got[0][2] == "患者0①"
    assert claim_records(read).count() == len(lines)
