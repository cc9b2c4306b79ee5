"""Claim lines on their way through the jobs: each counted once, moved as little as possible."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxcycle.plans import jobs
from rxcycle.schemas import CLAIM_LINES
from test_properties import plan_text

FILE = "1340000001/2019-04/tokyo/b0/CLAIMS.CYO"


@pytest.fixture()
def tables(spark, scratch):
    """A made-up claim file whose lines 1 to 130 all come twice; names hold the mark of bad bytes."""
    loaded = dt.datetime(2019, 7, 1)
    rows = [(FILE, "1340000001", "tokyo", loaded, no, "RE" if no % 2 else "KO", str(no), "1", None, f"A�B{no}",
             *[None] * 9) for no in range(1, 131)]
    spark.createDataFrame(rows + rows, CLAIM_LINES).repartition(3).write.parquet(scratch + "/claim_lines.parquet")
    return scratch


def test_late_files_count_lines_without_a_row_for_each(spark, tables):
    late = jobs.late_claim_files(spark, tables)
    assert [(r["source_file"], r["days_late"], r["lines"]) for r in late.collect()] == [(FILE, 62, 130)]
    keys = [line for line in plan_text(late).split("\n") if "HashAggregate(keys=[" in line]
    assert keys and not any("line_no" in line.split("functions=")[0].replace("shiftright(line_no", "") for line in keys)


def test_records_are_not_collected_before_their_shuffle(spark, tables):
    records = jobs.scan_claim_records(spark, tables)
    assert "Aggregate" not in plan_text(records)
    assert sorted((r["line_no"], r["c04"]) for r in records.collect()) == [(no, f"AB{no}") for no in range(1, 131)]


def test_record_types_are_clean_and_not_collected_before_their_shuffle(spark, tables):
    records = jobs.split_record_types(spark, tables)
    assert "Aggregate" not in plan_text(records)
    assert sorted((r["line_no"], r["name"]) for r in records.collect()) == [(no, f"AB{no}") for no in range(1, 131, 2)]
