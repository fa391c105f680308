"""Where each bike was last left, kept current while journey lines arrive.

Every micro-batch merges its last journey per bike into the stored table and sets
journeys apart that end after their own line arrived, since their times are mistyped.
Both become visible through one commit row, as in :mod:`pedalstat.streaming.jobs`.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalstat.operators.ingest import ingest, valid_journeys
from pedalstat.operators.stations import StationLookup, load_station_lookup
from pedalstat.session import new_work_folder
from pedalstat.sources import tables
from pedalstat.sources.committed import BatchSink, CommitLog
from pedalstat.sources.lines import spread
from pedalstat.streaming.jobs import RUN_TO_END, arrived_at, checkpoint_of, journey_stream, start_into

LOG_SCHEMA = "batch_id long, seq long, locations string, future string"
# Compared in this order, the greatest is a bike's last journey.
LAST = "last struct<end_ts: timestamp_ntz, start_ts: timestamp_ntz, line_id: long, end_station_id: int>"
FUTURE = "line_id long, value string, bike_id int, end_ts timestamp_ntz, end_station_id int"


def _log(spark: SparkSession, root: str) -> CommitLog:
    return CommitLog(spark, root, LOG_SCHEMA)


def _stored(spark: SparkSession, latest: dict | None) -> DataFrame:
    schema = f"bike_id int, {LAST}"
    return spark.read.schema(schema).parquet(latest["locations"]) if latest else spark.createDataFrame([], schema)


class BikeLocationSink(BatchSink):
    """``foreachBatch`` sink with one stored row per bike, replaced only by a later journey."""

    def __init__(self, root: str):
        super().__init__(root, LOG_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.is_committed(spark, batch_id):
            return
        lines = spread(batch)
        if "line_id" not in lines.columns:
            lines = lines.withColumn("line_id", F.lit(None).cast("long"))
        journeys = valid_journeys(ingest(lines))
        is_future = F.col("end_ts") > arrived_at(journeys)
        journeys = journeys.select(
            "line_id", "bike_id", "start_ts", "end_ts", "end_station_id",
            is_future.alias("is_future"), F.when(is_future, F.col("value")).alias("value"),
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            locations, future = (f"{self.root}/{kind}/{uuid.uuid4().hex}" for kind in ("locations", "future"))
            journeys.where("is_future").select("line_id", "value", "bike_id", "end_ts", "end_station_id").write.parquet(future)
            arrived = journeys.where("NOT is_future").select(
                "bike_id", F.struct("end_ts", "start_ts", "line_id", "end_station_id").alias("last")
            )
            merged = _stored(spark, self.latest(spark)).unionByName(arrived).groupBy("bike_id").agg(F.max("last").alias("last"))
            merged.write.parquet(locations)
        finally:
            journeys.unpersist()
        self.commit(spark, batch_id, {"locations": locations, "future": future}, [locations])


def start_bike_locations(
    lines: DataFrame, root: str, checkpoint: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Keep bike locations under ``root`` current over a line stream."""
    writer = lines.writeStream.foreachBatch(BikeLocationSink(root))
    if trigger:
        writer = writer.trigger(**trigger)
    return start_into(writer, lines.sparkSession, root, checkpoint_of(root, checkpoint))


def committed_locations(spark: SparkSession, root: str, lookup: StationLookup) -> DataFrame:
    """Each bike's station, since when, and the station's name and position (null if unknown)."""
    last = _stored(spark, _log(spark, root).latest()).select(
        "bike_id", F.col("last.end_station_id").alias("station_id"), F.col("last.end_ts").alias("since")
    )
    return last.join(lookup.join_side(), "station_id", "left").select(
        "bike_id", "station_id", "since", "station_name", "lat", "lon"
    )


def committed_future_journeys(spark: SparkSession, root: str) -> DataFrame:
    """Valid journeys that end after their own line arrived, from all committed batches."""
    log = _log(spark, root).read()
    if log is None:
        return spark.createDataFrame([], FUTURE)
    found = spark.read.schema(FUTURE).option("recursiveFileLookup", True).parquet(f"{root.rstrip('/')}/future")
    batches = log.select(F.substring_index("future", "/", -1).alias("batch")).distinct()
    held_in = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    return found.withColumn("batch", held_in).join(batches, "batch", "left_semi").drop("batch")


def live_bike_locations_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all journey lines; return where each bike was last left."""
    lookup = load_station_lookup(tables.station_lines(spark, folder))
    root = new_work_folder(spark, "live_bike_locations")
    start_bike_locations(journey_stream(spark, folder), root, trigger=RUN_TO_END).awaitTermination()
    return committed_locations(spark, root, lookup)
