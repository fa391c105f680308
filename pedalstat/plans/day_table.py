"""A stored table in which a load replaces whole days, and only those that it changes.

Each day lies in a folder of its own, and the commit log says which version of it is
current. A load writes new versions of its days, then commits them together with the files
that it read, in one append. A stop before that leaves the old versions current, and the
next run starts again from the same files. The files of all other days are neither written
nor moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.plans.incremental import Pending
from pedalstat.sources.committed import CommitLog, new_attempt_id

# One row per loaded file, and one per day that the commit replaced.
LOG_SCHEMA = "file_name string, day date, seq long, attempt string"


class DayTable:
    """The table under ``store`` with the given ``columns`` (as DDL) besides ``day``."""

    def __init__(self, spark: SparkSession, store: str, columns: str):
        self.spark = spark
        self.store = store.rstrip("/")
        self.columns = columns
        self.log = CommitLog(spark, store, LOG_SCHEMA)

    def read(self) -> DataFrame:
        """All committed rows. A filter on ``day`` reads only the folders of those days."""
        log = self.log.read()
        days = None if log is None else log.where("day is not null")
        if days is None or days.isEmpty():
            return self.spark.createDataFrame([], f"day date, {self.columns}")
        # One row per day of the whole history, so no size bound is needed to join them.
        current = days.groupBy("day").agg(F.max_by("attempt", "seq").alias("attempt"))
        stored = self.spark.read.schema(f"{self.columns}, attempt string, day date").parquet(f"{self.store}/days")
        rows = stored.join(current, ["day", "attempt"], "left_semi")
        return rows.select("day", *[c for c in rows.columns if c not in ("day", "attempt")])

    def replace(self, days: DataFrame, rows: DataFrame, pending: Pending) -> None:
        """Let ``rows`` be all rows of ``days``, and record the pending files as loaded."""
        attempt = new_attempt_id()
        # A day's rows come together first, so that each day becomes a few files, not one per task;
        # a day with very many rows is split again.
        rows.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(f"{self.store}/days/attempt={attempt}")
        commit = F.lit(self.log.next_sequence()).cast("long").alias("seq"), F.lit(attempt).alias("attempt")
        files = pending.files.select("file_name", F.lit(None).cast("date").alias("day"), *commit)
        self.log.append(files.unionByName(days.select(F.lit(None).cast("string").alias("file_name"), "day", *commit)))
