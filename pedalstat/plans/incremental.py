"""Restartable loads of delivered extract files, each file applied exactly once.

Two jobs share one scheme:

- :func:`update_start_station_counts` keeps a stored count table keyed by
  station id current by merging in the valid journeys of each delivered file
  (new ids inserted, known ids added to);
- :func:`load_extract_files` appends the typed valid journeys of each file to a
  journey table and its invalid lines to a reject table.

Files are applied in order of ``delivered_at``, then ``file_name``, grouped into
batches by delivery period (a day by default). A run:

1. finds the pending files: those in the manifest and not yet in the commit
   log (lines of files missing from the manifest are never loaded);
2. reads the journey lines of the pending files in one pass and writes the
   result to a fresh folder (a new count snapshot, or a new attempt of the
   journey and reject tables);
3. commits: one small append to the log records every file read and names the
   new data.

A stop before the commit leaves the new folder unreferenced and commits
nothing, so the next run starts again from the first uncommitted file; readers
only ever see committed data, so no file is lost, partly loaded or applied
twice. A run always applies every pending file. With ``periods_per_commit`` it
repeats the steps for so many delivery periods at a time, so a stop during a
large backlog loses little work.

The names of up to ``MAX_PUSHED_FILES`` pending files are pushed into the scan, so
a line table partitioned or sorted by file name is read only where they lie.

A store has one writer at a time: two runs started together against the same
store would both find the same pending files. Schedule the runs (one per
delivery period, say) rather than starting them concurrently.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalstat.operators.ingest import JOURNEY_COLUMNS, ingest
from pedalstat.session import new_work_folder
from pedalstat.sources import tables
from pedalstat.sources.committed import CommitLog, new_attempt_id

# A batch of files with at most this many names is broadcast to the line scan.
MAX_BROADCAST_FILES = 200_000

# So many pending files or fewer also become a filter that the scan can use.
MAX_PUSHED_FILES = 1_000

EPOCH = "1970-01-01 00:00:00"


def batch_key(delivered_at, period: str):
    """Integer batch key: minutes from the epoch to the start of the delivery period."""
    start = F.date_trunc(period, delivered_at)
    return F.timestamp_diff("MINUTE", F.lit(EPOCH).cast("timestamp_ntz"), start)


@dataclass(frozen=True)
class Pending:
    """Pending files with their batch key, and the batch keys to apply, in order."""

    files: DataFrame
    batches: list[int]
    count: int


def find_pending(log: CommitLog, manifest: DataFrame, period: str, periods: int | None) -> Pending:
    """Manifest files not yet committed, and the ordered batch keys to apply next.

    These are the first ``periods`` delivery periods, or all of them.

    Only the distinct batch keys and file counts reach the driver; the file
    names stay distributed, written once under the store so that the run
    loads and commits exactly that list.
    """
    files = manifest.select("file_name", "delivered_at", batch_key(F.col("delivered_at"), period).alias("batch"))
    committed = log.read()
    if committed is not None:
        files = files.join(committed.select("file_name"), "file_name", "left_anti")
    per_batch = files.groupBy("batch").agg(F.count(F.lit(1)).alias("n")).orderBy("batch").collect()
    if periods is not None:
        per_batch = per_batch[:periods]
    keys = [int(r["batch"]) for r in per_batch]
    if not keys:
        return Pending(files.limit(0), keys, 0)
    # Freeze the list: the load and the commit must name the same files even
    # if the manifest gains rows meanwhile.
    frozen = f"{log.root}/pending/{new_attempt_id()}"
    files.where(F.col("batch").isin(keys)).write.parquet(frozen)
    chosen = manifest.sparkSession.read.parquet(frozen)
    return Pending(chosen, keys, sum(int(r["n"]) for r in per_batch))


def pending_lines(lines: DataFrame, pending: Pending) -> DataFrame:
    """The journey lines of the pending files, tagged with their file's batch and delivery time."""
    files = pending.files.select("file_name", "batch", "delivered_at")
    if pending.count <= MAX_PUSHED_FILES:
        lines = lines.where(F.col("file_name").isin([r["file_name"] for r in files.select("file_name").collect()]))
    if pending.count <= MAX_BROADCAST_FILES:
        files = F.broadcast(files)
    return lines.join(files, "file_name", "inner")


def pending_groups(log: CommitLog, manifest: DataFrame, period: str, periods: int | None) -> Iterator[Pending]:
    """Groups of pending files until none is left; each must be committed before the next is taken."""
    if periods is not None and periods < 1:
        raise ValueError("a commit must take at least one delivery period")
    while (pending := find_pending(log, manifest, period, periods)).batches:
        yield pending
        if periods is None:
            return


def _log_schema(extra: str) -> T.StructType:
    """Commit rows: one per applied file, naming what the commit made visible."""
    return T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("batch", T.LongType()),
            T.StructField("seq", T.LongType()),
            T.StructField(extra, T.StringType()),
            T.StructField("committed_at", T.TimestampType()),
        ]
    )


COUNT_LOG_SCHEMA = _log_schema("snapshot")
FILE_LOG_SCHEMA = _log_schema("attempt")


def _commit_files(log: CommitLog, pending: Pending, seq: int, **extra: str) -> None:
    """Record every pending file of this run as applied, in one small append."""
    rows = pending.files.select(
        "file_name",
        F.col("batch").cast("bigint").alias("batch"),
        F.lit(seq).cast("bigint").alias("seq"),
        *[F.lit(v).cast("string").alias(k) for k, v in extra.items()],
        F.current_timestamp().alias("committed_at"),
    )
    log.append(rows)


# Stored start-station counts, merged once per run

COUNT_STATE_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.IntegerType()),
        T.StructField("journeys", T.LongType()),
        T.StructField(
            "last",
            T.StructType(
                [T.StructField("delivered_at", T.TimestampNTZType()), T.StructField("file_name", T.StringType())]
            ),
        ),
    ]
)


def _current_counts(spark: SparkSession, log: CommitLog) -> DataFrame:
    latest = log.latest()
    if latest is None:
        return spark.createDataFrame([], COUNT_STATE_SCHEMA)
    return spark.read.schema(COUNT_STATE_SCHEMA).parquet(latest["snapshot"])


def update_start_station_counts(
    lines: DataFrame,
    manifest: DataFrame,
    store: str,
    period: str = "day",
    periods_per_commit: int | None = None,
) -> DataFrame:
    """Merge the valid journeys of every pending file into the stored counts.

    ``store`` is the folder holding the table and its commit log. Returns the
    stored table after this run: ``station_id, journeys, last_file``, where
    ``last_file`` is the latest applied file (by delivery time, then name)
    holding a valid journey from the station. Files are committed
    ``periods_per_commit`` delivery periods at a time, or all at once.
    """
    spark = lines.sparkSession
    log = CommitLog(spark, store, COUNT_LOG_SCHEMA)
    for pending in pending_groups(log, manifest, period, periods_per_commit):
        tagged = ingest(pending_lines(lines, pending)).where(F.col("is_valid"))
        found = tagged.groupBy(F.col("start_station_id").alias("station_id")).agg(
            F.count(F.lit(1)).alias("journeys"),
            F.max(F.struct("delivered_at", "file_name")).alias("last"),
        )
        current = _current_counts(spark, log)
        merged = current.alias("old").join(found.alias("new"), "station_id", "full").select(
            "station_id",
            (F.coalesce(F.col("old.journeys"), F.lit(0)) + F.coalesce(F.col("new.journeys"), F.lit(0))).alias(
                "journeys"
            ),
            F.greatest(F.col("old.last"), F.col("new.last")).alias("last"),
        )
        snapshot = f"{store}/state/{uuid.uuid4().hex}"
        merged.write.parquet(snapshot)
        _commit_files(log, pending, log.next_sequence(), snapshot=snapshot)
    return _current_counts(spark, log).select(
        "station_id", "journeys", F.col("last.file_name").alias("last_file")
    )


# Typed journey and reject tables, appended once per run

JOURNEY_KIND = "journey"
REJECT_KIND = "reject"

# Rows of the loaded-data folder, partition columns included, so that reading
# works even when no attempt has written a file of some kind (or any file).
LOADED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("rental_id", T.StringType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("bike_id", T.IntegerType()),
        T.StructField("end_ts", T.TimestampNTZType()),
        T.StructField("end_station_id", T.IntegerType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("start_station_id", T.IntegerType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]
)


def _committed_data(spark: SparkSession, store: str, log: CommitLog, kind: str) -> DataFrame | None:
    committed = log.read()
    if committed is None:
        return None
    data = spark.read.schema(LOADED_SCHEMA).parquet(f"{store}/data")
    attempts = committed.select("attempt").distinct()
    # One attempt per run, so no size bound: adaptive execution broadcasts it
    # while small and shuffles it once it grows.
    return data.where(F.col("kind") == kind).join(attempts, "attempt", "left_semi")


def load_extract_files(
    lines: DataFrame,
    manifest: DataFrame,
    store: str,
    period: str = "day",
    periods_per_commit: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Append each pending file's valid journeys and rejected lines, once per file.

    Returns (journeys, rejects) as committed after this run: journeys carry
    ``line_id, file_name`` and the nine typed columns; rejects carry
    ``line_id, file_name, line``. One write produces both tables for all files
    of a commit, partitioned by kind.
    """
    spark = lines.sparkSession
    log = CommitLog(spark, store, FILE_LOG_SCHEMA)
    for pending in pending_groups(log, manifest, period, periods_per_commit):
        typed = ingest(pending_lines(lines, pending))
        kind = F.when(F.col("is_valid"), F.lit(JOURNEY_KIND)).otherwise(F.lit(REJECT_KIND))
        rows = typed.select(
            "line_id",
            "file_name",
            *JOURNEY_COLUMNS,
            F.when(~F.col("is_valid"), F.col("value")).alias("line"),
            kind.alias("kind"),
        )
        attempt = new_attempt_id()
        rows.write.partitionBy("kind").parquet(f"{store}/data/attempt={attempt}")
        _commit_files(log, pending, log.next_sequence(), attempt=attempt)
    journeys = _committed_data(spark, store, log, JOURNEY_KIND)
    rejects = _committed_data(spark, store, log, REJECT_KIND)
    if journeys is None:
        empty = ingest(lines.limit(0)).select("line_id", "file_name", *JOURNEY_COLUMNS)
        return empty, empty.select("line_id", "file_name", F.lit(None).cast("string").alias("line"))
    return (
        journeys.select("line_id", "file_name", *JOURNEY_COLUMNS),
        rejects.select("line_id", "file_name", "line"),
    )


def incremental_start_station_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stored start-station counts after applying every delivered file of a tables folder."""
    store = new_work_folder(spark, "incremental_start_station_counts")
    return update_start_station_counts(
        tables.journey_lines(spark, folder), tables.extract_files(spark, folder), store
    )


def restartable_file_ingest_query(spark: SparkSession, folder: str) -> DataFrame:
    """The typed journey table after loading every delivered file of a tables folder."""
    store = new_work_folder(spark, "restartable_file_ingest")
    journeys, _ = load_extract_files(tables.journey_lines(spark, folder), tables.extract_files(spark, folder), store)
    return journeys
