"""Keeping the refill schedule current as claim files arrive.

Claim files arrive whole (all lines of a file together), in any order and
sometimes months late. A file's schedule rows depend only on its own lines
and the fixed dimensions (drug master, holidays), so each micro-batch is
scheduled on its own with the batch job, in ``foreachBatch``; lateness
needs no watermark or state because no result ever waits for another file.

Exactly once, across stops at any point:

* Spark's checkpoint tracks which source files each batch holds, and a
  restarted query replays an unfinished batch with the same ``batch_id``;
* each attempt writes its rows to a fresh folder and then appends one
  record ``(batch_id, attempt)`` to a commit log; readers take, per
  ``batch_id``, the last committed attempt, so a replayed batch replaces its
  earlier attempt instead of adding to it;
* the claim files of every batch are remembered, and a file delivered again
  in a later batch is skipped.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..commitlog import CommitLog
from ..operators import history as H
from ..operators import visits as V
from ..operators.dimensions import drug_dimension, sized_broadcast
from ..operators.schedule import ScheduleParts
from ..schemas import CLAIM_LINES, SCHEDULE, SHEET_TEXT
from ..sources import tables as T

BATCH_LOG_SCHEMA = "batch_id long, attempt string, rows long, committed_at string"
FILES = StructType([StructField("source_file", StringType())])
REJECTS = StructType([StructField("source_file", StringType()), StructField("line_no", LongType()),
                      *[StructField(c, StringType()) for c in ("record", "reason", "value")]])
#: Batches whose folders are merged into one.
MERGE_AFTER = 100


class BatchTable:
    """A table appended to once per micro-batch, replay-safe through a commit log.

    Every attempt at a batch has a folder of its own; the log names the one that counts. Batches are
    kept in groups of ``merge_after``, each with its own log. The first batch of a group merges the
    group before it into one folder, so a reader lists one folder for each merged group and those of the
    newest group, not those of every batch. A merge is a batch of the ``merged`` part, numbered by group,
    and as safe to repeat.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, merge_after: int = MERGE_AFTER):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.merge_after = merge_after
        self._open: int | None = None

    def log(self, part: str) -> CommitLog:
        return CommitLog(self.spark, posixpath.join(self.root, part), BATCH_LOG_SCHEMA)

    def open_group(self) -> int:
        """The number of the group that isn't merged yet."""
        last = self.log("merged").latest("batch_id")
        return 0 if last is None else last["batch_id"] + 1

    def write(self, batch_id: int, rows: DataFrame) -> None:
        if self._open is None:
            self._open = self.open_group()
        while self._open < batch_id // self.merge_after:
            self._write("merged", self._open, self._read(f"group-{self._open}"))
            self._open += 1
        self._write(f"group-{batch_id // self.merge_after}", batch_id, rows)

    def _write(self, part: str, number: int, rows: DataFrame) -> None:
        attempt = f"run-{uuid.uuid4().hex}"
        written = Observation()
        (rows.observe(written, F.count(F.lit(1)).alias("rows"))
         .write.parquet(posixpath.join(self.root, part, "rows", f"batch_id={number}", f"attempt={attempt}")))
        self.log(part).append((number, attempt, written.get["rows"], dt.datetime.now().isoformat()))

    def read(self, before: int | None = None) -> DataFrame:
        """The rows of all committed batches, or of those with a smaller id than ``before``."""
        return self._read("merged").unionByName(self._read(f"group-{self.open_group()}", before))

    def _read(self, part: str, before: int | None = None) -> DataFrame:
        log = self.log(part).records()
        if log is None:
            return self.spark.createDataFrame([], self.schema)
        if before is not None:
            log = log.where(F.col("batch_id") < before)
        last = log.groupBy("batch_id").agg(F.max_by("attempt", "committed_at").alias("attempt"))
        stored = StructType([*self.schema.fields, StructField("batch_id", LongType()),
                             StructField("attempt", StringType())])
        rows = self.spark.read.schema(stored).parquet(posixpath.join(self.root, part, "rows"))
        return rows.join(last, ["batch_id", "attempt"], "left_semi").select(*self.schema.fieldNames())


def claim_line_stream(spark: SparkSession, source: str, glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Claim lines read as a stream of Parquet files arriving under ``source``."""
    reader = spark.readStream.schema(CLAIM_LINES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def claim_table_source(tables_dir: str) -> str:
    """The ``claim_lines`` table as a stream's path, be it one file or a folder of part files.

    A stream's path must be a folder or a pattern; the brackets make the table's path a pattern.
    """
    return posixpath.join(tables_dir, f"{T.CLAIM_LINES}.parque[t]")


def _run(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool) -> None:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()


class ScheduleStream:
    """Refill schedule rows (and quarantined lines) appended per micro-batch."""

    def __init__(self, spark: SparkSession, root: str, holidays: DataFrame, drugs: DataFrame,
                 merge_after: int = MERGE_AFTER):
        self.spark = spark
        self.root = root.rstrip("/")
        self.holidays = holidays
        self.drugs = drugs
        self.merge_after = merge_after
        self.schedule = self.table("schedule", SCHEDULE)
        self.rejects = self.table("rejects", REJECTS)
        self.files = self.table("files", FILES)

    def table(self, name: str, schema: StructType) -> BatchTable:
        return BatchTable(self.spark, posixpath.join(self.root, name), schema, self.merge_after)

    def rows_for(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        parts = ScheduleParts(batch, self.holidays, self.drugs)
        return parts.rows(), parts.rejects()

    def fresh(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Lines of files that no earlier batch had. The list of those files is broadcast, so lines stay in place."""
        known = sized_broadcast(self.files.read(before=batch_id))
        return batch.join(known, "source_file", "left_anti").select(*batch.columns)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        fresh = self.fresh(batch, batch_id)
        rows, rejects = self.rows_for(fresh)
        self.rejects.write(batch_id, rejects)
        self.emit(rows, batch_id)
        self.files.write(batch_id, fresh.select("source_file").distinct())

    def emit(self, rows: DataFrame, batch_id: int) -> None:
        self.schedule.write(batch_id, rows)

    def run(self, source: str, glob: str | None = None, max_files_per_trigger: int | None = None,
            available_now: bool = True) -> None:
        stream = claim_line_stream(self.spark, source, glob, max_files_per_trigger)
        _run(stream, self.handle, posixpath.join(self.root, "checkpoint"), available_now)

    def result(self) -> DataFrame:
        return self.schedule.read()


class NewRowsStream(ScheduleStream):
    """Sheet rows for visits the (fixed) store does not hold, appended per micro-batch."""

    def __init__(self, spark: SparkSession, root: str, holidays: DataFrame, drugs: DataFrame,
                 store: DataFrame, exclude: str = V.DEFAULT_EXCLUDE, merge_after: int = MERGE_AFTER):
        super().__init__(spark, root, holidays, drugs, merge_after)
        self.store = store
        self.exclude = exclude
        self.new_rows = self.table("new_rows", SHEET_TEXT)

    def emit(self, rows: DataFrame, batch_id: int) -> None:
        new = V.unstored_visits(H.exclude_hospital(rows, self.exclude), self.store)
        self.new_rows.write(batch_id, V.sheet_text(new))

    def result(self) -> DataFrame:
        return self.new_rows.read()


def refill_schedule_stream(spark: SparkSession, tables_dir: str, root: str | None = None,
                           source: str | None = None, glob: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the schedule stream over all claim files available now; return the schedule table.

    ``source`` is the landing folder of claim-line Parquet files; by default
    the ``claim_lines`` table of ``tables_dir`` is read as the stream, in one
    batch, since its part files may split a claim file.
    """
    from ..workspace import run_folder
    root = root or run_folder(spark, "refill_schedule_stream")
    job = ScheduleStream(spark, root, T.read_table(spark, tables_dir, T.HOLIDAYS),
                         drug_dimension(T.read_table(spark, tables_dir, T.DRUG_MASTER)))
    if source is None:
        source, max_files_per_trigger = claim_table_source(tables_dir), None
    job.run(source, glob, max_files_per_trigger)
    return job.result()


def new_rows_stream(spark: SparkSession, tables_dir: str, root: str | None = None,
                    source: str | None = None, glob: str | None = None,
                    max_files_per_trigger: int | None = None,
                    exclude: str = V.DEFAULT_EXCLUDE) -> DataFrame:
    """Run the new-rows stream over all claim files available now; return the rows emitted."""
    from ..workspace import run_folder
    root = root or run_folder(spark, "new_rows_stream")
    job = NewRowsStream(spark, root, T.read_table(spark, tables_dir, T.HOLIDAYS),
                        drug_dimension(T.read_table(spark, tables_dir, T.DRUG_MASTER)),
                        T.read_table(spark, tables_dir, T.STORE_ITEMS), exclude)
    if source is None:
        source, max_files_per_trigger = claim_table_source(tables_dir), None
    job.run(source, glob, max_files_per_trigger)
    return job.result()
