"""Each valid journey line passed on once, however often it is delivered.

Every micro-batch leaves out the lines that were passed on before, and appends the others to
a folder of Parquet files, from which other streams read. The folder is also the memory: a
batch is compared with the lines received within the repeat allowance before its own, and
older files aren't read again. So the rows don't depend on where batches begin and end.

A batch's folder appears by one rename, which also marks the batch as done. That needs a file
system on which renaming a folder is atomic, as on HDFS.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalstat.operators.ingest import ingest, valid_journeys
from pedalstat.session import new_work_folder, path_exists, publish_folder
from pedalstat.sources.lines import spread
from pedalstat.streaming.jobs import RUN_TO_END, checkpoint_of, journey_stream, start_into

PASSED = "line_id long, file_name string, received_at timestamp_ntz, value string"
ORIGIN = ("line_id", "file_name", "received_at")


class DistinctLineSink:
    """``foreachBatch`` sink that appends each text once, with the origin of its first line."""

    def __init__(self, root: str, repeat_days: int):
        self.root = root.rstrip("/")
        self.repeat_days = repeat_days

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = f"{self.root}/lines/batch={batch_id}"
        if path_exists(spark, done):
            return
        types = dict(column.split() for column in PASSED.split(", "))
        missing = {c: F.lit(None).cast(types[c]) for c in ORIGIN if c not in batch.columns}
        journeys = valid_journeys(ingest(spread(batch.withColumns(missing)))).select("value", F.struct(*ORIGIN).alias("origin"))
        # Lines without an id are told apart by their arrival.
        texts = journeys.groupBy("value").agg(F.min("origin").alias("first"), F.min("origin.received_at").alias("earliest"))
        texts = texts.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            earliest, undated = texts.agg(F.min("earliest"), F.count_if(F.col("earliest").isNull())).first()
            passed = passed_lines(spark, self.root)
            if earliest is not None and not undated:
                # As text, since a Python datetime would become an instant in the session's zone.
                since = F.lit(str(earliest - dt.timedelta(days=self.repeat_days))).cast("timestamp_ntz")
                passed = passed.where(F.col("received_at").isNull() | (F.col("received_at") >= since))
            staged = f"{self.root}/staged/{uuid.uuid4().hex}"
            texts.join(passed, "value", "left_anti").select("first.*", "value").write.parquet(staged)
        finally:
            texts.unpersist()
        publish_folder(spark, staged, done)


def start_distinct_lines(
    lines: DataFrame, root: str, checkpoint: str | None = None, trigger: dict | None = None, repeat_days: int = 30
) -> StreamingQuery:
    """Pass each valid journey's line on once, into ``root``.

    Texts compare exactly. Of equal texts in one batch, the one with the smallest line id is
    kept. A repeat that is received more than ``repeat_days`` days after the last line passed
    on with its text may be passed on again. Each batch reads the texts of so many days, so
    let a batch take a delivery or more, not a few lines.
    """
    if repeat_days < 0:
        raise ValueError("repeat_days can't be negative")
    writer = lines.writeStream.foreachBatch(DistinctLineSink(root, repeat_days))
    if trigger:
        writer = writer.trigger(**trigger)
    return start_into(writer, lines.sparkSession, root, checkpoint_of(root, checkpoint))


def passed_lines(spark: SparkSession, root: str) -> DataFrame:
    """All lines passed on so far."""
    path = f"{root.rstrip('/')}/lines"
    if not path_exists(spark, path):
        return spark.createDataFrame([], PASSED)
    return spark.read.schema(f"{PASSED}, batch long").parquet(path).drop("batch")


def passed_line_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines passed on, as a stream for other jobs; the first batch must be done."""
    reader = spark.readStream.schema(f"{PASSED}, batch long")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/lines").drop("batch")


def distinct_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all journey lines of a tables folder; return each valid line once."""
    root = new_work_folder(spark, "stream_distinct_lines")
    start_distinct_lines(journey_stream(spark, folder), root, trigger=RUN_TO_END).awaitTermination()
    return passed_lines(spark, root)
