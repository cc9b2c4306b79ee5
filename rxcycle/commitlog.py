"""An append-only log of small commit records, written and read with Spark.

Outputs that must survive a stop at any point are written to a fresh
folder first; only then is one record appended to the log naming it.
A record appears whole or not at all, and readers trust only what the log
names. Nothing is ever deleted or overwritten. Writers that must not commit
the same thing twice give their record a name, which the log takes once.
"""

from __future__ import annotations

import json
import posixpath
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class CommitConflictError(RuntimeError):
    """Another writer has committed a record of the same name first."""


class CommitLog:
    """Records with a fixed DDL schema under ``<root>/_commits``."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.path = posixpath.join(root.rstrip("/"), "_commits")
        self.schema = schema

    def records(self) -> DataFrame | None:
        """All records, or None when nothing was committed yet."""
        try:
            return self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").json(self.path)
        except AnalysisException:
            return None

    def latest(self, order_col: str):
        """The record with the greatest ``order_col`` (a Row), or None."""
        log = self.records()
        if log is None:
            return None
        rows = log.orderBy(F.col(order_col).desc()).limit(1).collect()
        return rows[0] if rows else None

    def append(self, *rows: tuple) -> None:
        (self.spark.createDataFrame(list(rows), self.schema).coalesce(1)
         .write.mode("append").json(self.path))

    def _files(self, path: str):
        """A path's file system and the path as Hadoop has it."""
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        files = hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return files, files.makeQualified(hadoop_path)

    def folder_names(self, path: str) -> list[str]:
        """The names of everything directly inside a folder."""
        files, folder = self._files(path)
        return [status.getPath().getName() for status in files.listStatus(folder)]

    def append_named(self, name: str, record: dict) -> None:
        """Append ``record`` under ``name``; fails with :class:`CommitConflictError` if that exists.

        The record is written aside and moved into the log by a rename that never replaces. No Spark
        job runs.
        """
        files, source = self._files(posixpath.join(posixpath.dirname(self.path), "_pending", uuid.uuid4().hex))
        _, target = self._files(posixpath.join(self.path, name))
        out = files.create(source, False)
        out.write(bytearray(json.dumps(record).encode()))
        out.close()
        files.mkdirs(target.getParent())
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        never_replace = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
        try:
            hadoop.FileContext.getFileContext(target.toUri(), self.spark._jsc.hadoopConfiguration()).rename(
                source, target, never_replace)
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" in str(error.java_exception):
                raise CommitConflictError(f"{name} is already committed in {self.path}") from error
            raise
