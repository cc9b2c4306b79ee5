"""The keyed schedule store: immutable Parquet folders, one per month, under one root.

An item's month is that of its dispensing day, with which its key begins, so all writes of a key meet
in one month. A change writes new folders for the months it touches, then appends one record to the
store's commit log. The record names the folders of all months: those just written and those kept.

* A folder is never overwritten while it is read, and months that a load doesn't touch stay as they are.
* A write that stops half-way leaves unreferenced folders and the store unchanged; rerunning the job
  repeats the change.
* Of two writers that start from the same version, the second to commit fails with
  :class:`.commitlog.CommitConflictError`; it refreshes and runs again.
* A store that was never written may start from an existing table, which is read in place for the
  months that no load has touched.

Key uniqueness is kept by the writers (:func:`.operators.items.upsert`).
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .commitlog import CommitLog
from .schemas import STORE, STORE_COLUMNS

COMMIT_SCHEMA = ("version long, parts array<struct<month: string, path: string>>, dropped boolean, "
                 "committed_at string")
MONTH = r"^(\d{4})/(\d{2})"
#: The month of keys that don't begin with a day.
NO_MONTH = "other"


class StoreNotFoundError(LookupError):
    """The store has no items and no record: it was never written, or it was dropped."""


def item_month(key: Column | str = "tableKey") -> Column:
    """The month (``yyyy-MM``) of an item's dispensing day, from its key."""
    month = F.concat_ws("-", F.regexp_extract(key, MONTH, 1), F.regexp_extract(key, MONTH, 2))
    return F.when(F.col(key).rlike(MONTH), month).otherwise(F.lit(NO_MONTH))


class ScheduleStore:
    """A schedule store rooted at ``root`` (any path Spark can write).

    ``start`` is a Parquet table of store items that a store without any record begins with.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "schedule_store", start: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self._start = start
        self._log = CommitLog(spark, self.root, COMMIT_SCHEMA)
        self.refresh()

    def refresh(self) -> None:
        """Read the commit log again (after another writer may have committed)."""
        head = self._log.latest("version")
        self._version = -1 if head is None else head["version"]
        #: Month and folder of each part; the starting table has no month. None: there is no store.
        self._parts: list[tuple[str | None, str]] | None = None
        if head is None and self._start:
            self._parts = [(None, self._start)]
        elif head is not None and not head["dropped"]:
            self._parts = [(part["month"], part["path"]) for part in head["parts"]]

    def exists(self) -> bool:
        return self._parts is not None

    def version(self) -> int:
        """The number of the newest commit, from 0; -1 before the first."""
        return self._version

    def folders(self) -> dict[str | None, str]:
        """The folder of each month; that of the starting table, if still in use, under None."""
        return dict(self._parts or [])

    def items(self) -> int:
        """The number of items in the store."""
        return self.read().count()

    def _commit(self, parts: list[tuple[str | None, str]] | None) -> None:
        version = self._version + 1
        self._log.append_named(f"version-{version:09d}", {
            "version": version, "parts": [{"month": month, "path": path} for month, path in parts or []],
            "dropped": parts is None, "committed_at": dt.datetime.now().isoformat()})
        self._version, self._parts = version, parts

    def read(self, months: list[str] | None = None) -> DataFrame:
        """All items, or those of some months, whose folders alone are then read."""
        if self._parts is None:
            raise StoreNotFoundError(f"store {self.name} not found at {self.root}")
        paths = [path for month, path in self._parts if month and (months is None or month in months)]
        tables = [self.spark.read.schema(STORE).parquet(*paths)] if paths else []
        for month, path in self._parts:
            if month is None:
                table = self.spark.read.schema(STORE).parquet(path)
                replaced = [m for m, _ in self._parts if m]
                table = table.where(~item_month().isin(replaced)) if replaced else table
                tables.append(table if months is None else table.where(item_month().isin(months)))
        if not tables:
            return self.spark.createDataFrame([], STORE)
        out = tables[0].select(*STORE_COLUMNS)
        return out if len(tables) == 1 else out.unionByName(tables[1].select(*STORE_COLUMNS))

    def months(self, items: DataFrame) -> list[str]:
        """The months of some items; there are at most a few hundred."""
        return sorted(row["month"] for row in items.select(item_month().alias("month")).distinct().collect())

    def publish(self, items: DataFrame, months: list[str] | None = None) -> DataFrame:
        """Replace all items, or those of ``months``, by ``items``; return the store read back.

        With ``months`` given, ``items`` must hold items of these months only.
        """
        folder = posixpath.join(self.root, f"items-{self._version + 1:06d}-{uuid.uuid4().hex[:8]}")
        # Rows of a month come together in few files, but as many tasks write as a shuffle has.
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        part = F.pmod(F.xxhash64("pharmacy_code", "tableKey"), F.lit(max(1, tasks // max(1, len(months or [])))))
        (items.select(*STORE_COLUMNS, item_month().alias("month")).repartition("month", part)
         .write.partitionBy("month").parquet(folder))
        written = {name.split("=")[1]: posixpath.join(folder, name)
                   for name in self._log.folder_names(folder) if name.startswith("month=")}
        kept = [] if months is None else [(m, path) for m, path in self._parts or [] if m is None or m not in months]
        if months and any(m is None for m, _ in kept):
            # The starting table goes once every one of its months has been replaced.
            start = next(path for m, path in kept if m is None)
            left = set(self.months(self.spark.read.schema(STORE).parquet(start))) - {*written, *(m for m, _ in kept)}
            kept = kept if left else [part for part in kept if part[0]]
        self._commit(kept + sorted(written.items()))
        return self.read()

    def truncate(self) -> DataFrame:
        """Delete every item and keep the store, with its columns and types."""
        self.read()  # a store that doesn't exist can't be emptied
        self._commit([])
        return self.read()

    def drop(self) -> bool:
        """Remove the store; later reads fail with :class:`StoreNotFoundError`.

        Returns whether the store existed. Its folders stay on disk for recovery; nothing outside the
        store's own commit log is changed.
        """
        existed = self.exists()
        if existed:
            self._commit(None)
        return existed
