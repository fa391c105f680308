"""A commit log for outputs that must appear all at once or not at all.

Parquet folders have no transactions, so restartable jobs write their data to a
fresh attempt folder first and then append small rows to a log folder saying
which data is committed. Readers consult the log and ignore everything else,
so a job stopped mid-way leaves nothing half-visible, and a rerun simply writes
a new attempt. Nothing is overwritten, and only streams remove anything: snapshots
that they wrote themselves and have replaced.

The log is itself a Parquet folder of tiny part files; one Spark write appends
one commit.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalstat.session import path_exists, remove_folder


def new_attempt_id() -> str:
    """A fresh attempt id; the leading letter keeps it a string in partition paths."""
    return "a" + uuid.uuid4().hex


class CommitLog:
    """Append-only log of committed rows under ``<root>/_commits``.

    The rows have a fixed ``schema``, so a log whose first commit was cut off
    (a folder holding only the writer's temporary files) reads as empty.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.path = f"{self.root}/_commits"
        self.schema = schema

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame | None:
        """All committed rows, or None before the first commit."""
        if not self.exists():
            return None
        log = self.spark.read.schema(self.schema).parquet(self.path)
        return log if log.limit(1).count() else None

    def latest(self) -> dict | None:
        """The committed row with the highest ``seq``, or None before the first commit."""
        if not self.exists():
            return None
        log = self.spark.read.schema(self.schema).parquet(self.path)
        rows = log.orderBy(F.col("seq").desc()).limit(1).collect()
        return rows[0].asDict() if rows else None

    def next_sequence(self) -> int:
        """One more than the highest committed ``seq`` (0 for an empty log)."""
        log = self.read()
        if log is None:
            return 0
        top = log.agg(F.max("seq").alias("top")).first()["top"]
        return 0 if top is None else int(top) + 1

    def append(self, rows: DataFrame) -> None:
        """Commit ``rows`` (which must carry a ``seq`` column) in one small write."""
        rows.coalesce(1).write.mode("append").parquet(self.path)


class BatchSink:
    """A ``foreachBatch`` sink whose batches become visible by one commit row each.

    The log is read once per run: a store has one writer, so the sink knows the latest
    commit from then on. Of the snapshots written in this run, the newest
    ``KEPT_SNAPSHOTS`` commits' stay, for readers still at work; older ones are removed.
    """

    KEPT_SNAPSHOTS = 10

    def __init__(self, root: str, schema: T.StructType | str):
        self.root = root.rstrip("/")
        self.schema = schema
        self._latest: dict | None = None
        self._snapshots: list[list[str]] = []

    def latest(self, spark: SparkSession) -> dict | None:
        """The latest commit row, or None before the first commit."""
        if self._latest is None:
            self._latest = CommitLog(spark, self.root, self.schema).latest()
        return self._latest

    def is_committed(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether a batch is a replay of one that was committed."""
        latest = self.latest(spark)
        return latest is not None and latest["batch_id"] >= batch_id

    def commit(self, spark: SparkSession, batch_id: int, staged: dict[str, str], snapshots: list[str]) -> None:
        """Make a staged batch visible; its ``snapshots`` replace those of the batch before."""
        latest = self.latest(spark)
        row = {"batch_id": batch_id, "seq": latest["seq"] + 1 if latest else 0, **staged}
        CommitLog(spark, self.root, self.schema).append(spark.createDataFrame([row], self.schema))
        self._latest = row
        self._snapshots.append(snapshots)
        if len(self._snapshots) > self.KEPT_SNAPSHOTS:
            for path in self._snapshots.pop(0):
                remove_folder(spark, path)
