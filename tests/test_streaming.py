"""The schedule streams: files arriving in any order, late ones, and stops mid-way."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

import oracle
from rxcycle.plans import inputs, jobs
from rxcycle.schemas import SCHEDULE, SHEET_TEXT
from rxcycle.streaming.claims import BatchTable, NewRowsStream, ScheduleStream, new_rows_stream, refill_schedule_stream
from test_properties import plan_text


class Stop(RuntimeError):
    """Raised inside a batch to stop the query as a crash would."""


def land_files(spark, tables, landing, groups=4):
    """Write the claim lines as arriving Parquet files, newest files first.

    Each landing file holds whole claim files; the order of landing is the
    reverse of ``loaded_at``, so late files come first and some months late.
    """
    lines = inputs.claim_lines(spark, tables)
    files = (lines.groupBy("source_file").agg(F.max("loaded_at").alias("t"))
             .orderBy(F.col("t").desc(), "source_file").collect())
    names = [r["source_file"] for r in files]
    for g in range(groups):
        chunk = names[g::groups]
        (lines.where(F.col("source_file").isin(chunk)).coalesce(1)
         .write.parquet(os.path.join(landing, f"arrival-{g:03d}")))
    return len(names)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("merge_after", [100, 2])
def test_schedule_stream_survives_a_stop(spark, small, scratch, merge_after):
    landing = os.path.join(scratch, "landing")
    land_files(spark, small, landing)
    root = os.path.join(scratch, "stream")
    holidays, drugs = inputs.holidays(spark, small), inputs.drugs(spark, small)

    class Flaky(ScheduleStream):
        calls = 0

        def handle(self, batch, batch_id):
            Flaky.calls += 1
            if Flaky.calls == 3:
                rows, _ = self.rows_for(batch)
                self.schedule.write(batch_id, rows)  # written but not yet acknowledged
                raise Stop("stopped after writing batch")
            super().handle(batch, batch_id)

    flaky = Flaky(spark, root, holidays, drugs, merge_after)
    with pytest.raises(Exception):
        flaky.run(landing + "/*", max_files_per_trigger=1)
    ScheduleStream(spark, root, holidays, drugs, merge_after).run(landing + "/*", max_files_per_trigger=1)
    got = ScheduleStream(spark, root, holidays, drugs, merge_after).result()
    want = jobs.refill_schedule(spark, small)
    assert oracle.normalise(oracle.spark_rows(got)) == oracle.normalise(oracle.spark_rows(want))


def test_new_rows_stream_equals_batch(spark, small, scratch):
    landing = os.path.join(scratch, "landing")
    land_files(spark, small, landing, groups=3)
    job = NewRowsStream(spark, os.path.join(scratch, "stream"), inputs.holidays(spark, small),
                        inputs.drugs(spark, small), inputs.store_items(spark, small))
    job.run(landing + "/*", max_files_per_trigger=2)
    got = oracle.normalise(oracle.spark_rows(job.result()))
    want = oracle.normalise(oracle.spark_rows(jobs.new_rows_by_visit(spark, small)))
    assert got == want
    assert job.result().schema == SHEET_TEXT


def test_claim_files_delivered_again_change_nothing(spark, small, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "stream")
    land_files(spark, small, landing, groups=2)
    job = ScheduleStream(spark, root, inputs.holidays(spark, small), inputs.drugs(spark, small))
    job.run(landing + "/*")
    before = oracle.normalise(oracle.spark_rows(job.result()))
    again = spark.read.parquet(os.path.join(landing, "arrival-000"))
    again.write.parquet(os.path.join(landing, "arrival-again"))
    job.run(landing + "/*")
    assert job.schedule.log("group-0").records().count() == 2
    assert oracle.normalise(oracle.spark_rows(job.result())) == before


def test_batches_are_merged_and_can_be_repeated(spark, scratch):
    schema = StructType([StructField("n", LongType())])

    def table():
        return BatchTable(spark, os.path.join(scratch, "t"), schema, merge_after=3)

    for batch in range(8):
        table().write(batch, spark.range(batch * 10, batch * 10 + 2).toDF("n"))
        assert table().read(before=batch).count() == 2 * batch
    table().write(7, spark.range(70, 73).toDF("n"))  # the last batch again, as after a stop
    table()._write("merged", 1, table()._read("group-1"))  # and a merge
    found = table().read()
    assert sorted(r["n"] for r in found.collect()) == sorted([b * 10 + i for b in range(8) for i in (0, 1)] + [72])
    folders = {os.path.dirname(path).split("/t/")[1].split("/attempt")[0] for path in found.inputFiles()
               if "/_commits/" not in path}
    assert folders == {"merged/rows/batch_id=0", "merged/rows/batch_id=1", "group-2/rows/batch_id=6",
                       "group-2/rows/batch_id=7"}


@pytest.mark.parametrize("stream, batch", [(refill_schedule_stream, jobs.refill_schedule),
                                           (new_rows_stream, jobs.new_rows_by_visit)])
def test_streams_read_a_table_of_several_part_files(spark, small, scratch, stream, batch):
    tables = os.path.join(scratch, "tables")
    os.makedirs(tables)
    for name in ("drug_master", "holidays", "store_items"):
        os.symlink(os.path.join(small, f"{name}.parquet"), os.path.join(tables, f"{name}.parquet"))
    lines = spark.read.parquet(os.path.join(small, "claim_lines.parquet"))
    lines.repartition(3).write.parquet(os.path.join(tables, "claim_lines.parquet"))
    got = stream(spark, tables, root=os.path.join(scratch, "stream"), max_files_per_trigger=1)
    want = oracle.normalise(oracle.spark_rows(batch(spark, small)))
    assert want and oracle.normalise(oracle.spark_rows(got)) == want


def test_schedule_table_schema(spark, small, scratch):
    job = ScheduleStream(spark, os.path.join(scratch, "s"), inputs.holidays(spark, small),
                         inputs.drugs(spark, small))
    assert job.result().schema == SCHEDULE


def test_lines_stay_in_place_while_known_files_are_left_out(spark, small, scratch):
    job = ScheduleStream(spark, scratch, inputs.holidays(spark, small), inputs.drugs(spark, small))
    lines = inputs.claim_lines(spark, small)
    first = lines.agg(F.min("source_file")).first()[0]
    job.files.write(0, lines.where(F.col("source_file") == first).select("source_file").distinct())
    fresh = job.fresh(lines, 1)
    assert "SortMergeJoin" not in plan_text(fresh)
    assert fresh.count() == lines.where(F.col("source_file") != first).count()
