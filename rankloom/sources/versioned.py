"""A table kept as immutable versions plus a commit log, written only through Spark.

Layout under ``root``::

    <root>/v-<uuid>/      one folder per written version (parquet)
    <root>/_commits/      commit log: (seq, tag, path); the latest seq is current

Writers never overwrite or delete: a new version goes to a fresh folder and becomes
current when its commit row is appended. A job that stops between the two leaves an
unreferenced folder and nothing else. ``tag`` lets a caller skip work it already
committed (for example a micro-batch id replayed after a restart).

The commit log is queried with filters and aggregates (is this tag committed, what is
the latest entry, which entries follow a sequence number), so a long-running stream
never pulls its whole history to the driver.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_LOG_SCHEMA = "seq BIGINT, tag STRING, path STRING"


class CommitLog:
    """Append-only ``(seq, tag, path)`` rows under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _frame(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def has(self, tag: str) -> bool:
        log = self._frame()
        return log is not None and log.where(F.col("tag") == tag).limit(1).count() > 0

    def tags(self) -> set[str]:
        log = self._frame()
        return set() if log is None else {r["tag"] for r in log.select("tag").distinct().collect()}

    def latest(self) -> Row | None:
        log = self._frame()
        return None if log is None else log.orderBy(F.col("seq").desc()).limit(1).first()

    def max_seq(self) -> int:
        log = self._frame()
        return 0 if log is None else int(log.agg(F.max("seq")).first()[0] or 0)

    def paths_after(self, seq: int) -> list[str]:
        log = self._frame()
        if log is None:
            return []
        return [r["path"] for r in log.where(F.col("seq") > seq).orderBy("seq").select("path").collect()]

    def append(self, tag: str, path: str) -> None:
        entry = self.spark.createDataFrame([(self.max_seq() + 1, tag, path)], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.path)


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/_commits")

    def tags(self) -> set[str]:
        return self.log.tags()

    def has_tag(self, tag: str) -> bool:
        return self.log.has(tag)

    def current_path(self) -> str | None:
        row = self.log.latest()
        return None if row is None else row["path"]

    def current_tag(self) -> str | None:
        row = self.log.latest()
        return None if row is None else row["tag"]

    def current(self) -> DataFrame | None:
        path = self.current_path()
        return None if path is None else self.spark.read.parquet(path)

    def commit(self, df: DataFrame, tag: str) -> DataFrame:
        """Write ``df`` as the new current version and return a plan reading it."""
        path = f"{self.root}/v-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        self.log.append(tag, path)
        return self.spark.read.parquet(path)


class CommittedAppends:
    """Append-only table whose appends are tagged and committed: a tag is appended once.

    Readers see only committed appends, so a folder written by a run that stopped before
    its commit is ignored, and the retried append goes to a new folder.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.log = CommitLog(spark, f"{self.root}/_commits")

    def tags(self) -> set[str]:
        return self.log.tags()

    def has_tag(self, tag: str) -> bool:
        return self.log.has(tag)

    def max_seq(self) -> int:
        return self.log.max_seq()

    def append(self, df: DataFrame, tag: str) -> bool:
        if self.log.has(tag):
            return False
        path = f"{self.root}/a-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        self.log.append(tag, path)
        return True

    def read(self, after: int = 0) -> DataFrame:
        """Every committed append, or only those with a sequence number above ``after``."""
        paths = self.log.paths_after(after)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
