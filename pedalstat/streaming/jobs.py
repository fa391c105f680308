"""Structured Streaming versions of the journey jobs.

Journey lines arrive as a stream (any streaming DataFrame with a ``value``
column; :func:`line_stream` reads Parquet or text files as they land). Each job
keeps a checkpoint so a restart loses and repeats nothing:

- audited counts and the station report run one ``foreachBatch`` query per
  stream. Every micro-batch types its lines once, appends its rejects, merges
  its per-station counts into the stored count table and, for the report,
  rewrites the report rows; all of it becomes visible through one commit row
  keyed by the batch id. A batch replayed after a failure finds its commit and
  is skipped, or, if it never committed, is written again under a new attempt
  that readers see instead of the abandoned one;
- the projection is a stateless append to a Parquet file sink, exactly once
  through the sink's own log;
- windowed departures are an event-time aggregation with a watermark, emitted
  to a Parquet file sink when each window closes.

The stored tables are read back with the ``committed_*`` functions.
"""

from __future__ import annotations

import json
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pedalstat.functions.dates import micros_between
from pedalstat.operators.ingest import ingest, valid_journeys
from pedalstat.operators.render import count_line
from pedalstat.operators.reports import report_from_counts
from pedalstat.operators.stations import StationLookup, load_station_lookup
from pedalstat.plans.jobs import projected_journeys
from pedalstat.session import new_work_folder, path_exists
from pedalstat.sources import tables
from pedalstat.sources.committed import BatchSink, CommitLog, new_attempt_id
from pedalstat.sources.lines import spread

EPOCH = "1970-01-01 00:00:00"

COUNT_SCHEMA = T.StructType(
    [T.StructField("station_id", T.IntegerType()), T.StructField("journeys", T.LongType())]
)

# One commit row per micro-batch: the reject attempt and the snapshots it made current.
BATCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("counts", T.StringType()),
        T.StructField("report", T.StringType()),
    ]
)


def stream_table_path(folder: str, name: str) -> str:
    """A glob naming exactly one table of a tables folder.

    The file stream source needs a folder or a glob; a glob on the table's own
    name accepts the table both as a single Parquet file and as a folder.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def line_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType | None = tables.JOURNEY_LINES_SCHEMA,
    max_files_per_trigger: int | None = None,
    zone: str | None = None,
) -> DataFrame:
    """Journey lines as a stream from files landing under ``path``.

    ``fmt='text'`` reads raw extract files: one ``value`` per line, with the time when its
    file was written as ``received_at``. That is a wall clock in ``zone``, which has to be
    the zone of the journeys' own times; by default it is the session's. Since it belongs
    to the file, all streams and restarts see the same. Parquet line tables carry
    ``line_id``, ``file_name`` and their own ``received_at``.
    """
    reader = spark.readStream.format(fmt)
    if fmt != "text" and schema is not None:
        reader = reader.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt != "text":
        return reader.load(path)
    written = instant_wall_clock(F.col("_metadata.file_modification_time"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone or spark.conf.get("spark.sql.session.timeZone")), written)
    return reader.load(path).select("value", local.alias("received_at"))


class AuditedCountSink(BatchSink):
    """``foreachBatch`` sink keeping per-station counts, rejects and, optionally, the report.

    Layout under ``root``: ``counts/<id>`` snapshots of the count table (a null
    station id holds the invalid lines), ``rejects/attempt=<id>`` Parquet
    folders of rejected lines (Parquet keeps every line exactly, a leading
    byte-order mark included),
    ``report/<id>`` snapshots of the report, and ``_commits`` naming, per batch,
    the snapshots and reject attempt that are current.
    """

    def __init__(self, root: str, lookup: StationLookup | None = None):
        super().__init__(root, BATCH_LOG_SCHEMA)
        self.lookup = lookup

    def stage(self, batch: DataFrame) -> dict[str, str]:
        """Write one batch's rejects and merged snapshots; nothing is visible yet."""
        spark = batch.sparkSession
        typed = ingest(spread(batch)).select(
            "is_valid",
            F.col("start_station_id").alias("station_id"),
            F.when(~F.col("is_valid"), F.col("value")).alias("value"),
        )
        typed = typed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            attempt = new_attempt_id()
            typed.where(~F.col("is_valid")).select(F.col("value").alias("line")).write.parquet(
                f"{self.root}/rejects/attempt={attempt}"
            )
            found = typed.groupBy("station_id").agg(F.count(F.lit(1)).alias("journeys"))
            current = _count_table(spark, self.latest(spark))
            merged = (
                current.alias("old")
                .join(found.alias("new"), F.col("old.station_id").eqNullSafe(F.col("new.station_id")), "full")
                .select(
                    F.coalesce(F.col("old.station_id"), F.col("new.station_id")).alias("station_id"),
                    (F.coalesce(F.col("old.journeys"), F.lit(0)) + F.coalesce(F.col("new.journeys"), F.lit(0)))
                    .cast("bigint")
                    .alias("journeys"),
                )
            )
            staged = {"attempt": attempt, "counts": f"{self.root}/counts/{uuid.uuid4().hex}", "report": ""}
            merged.write.parquet(staged["counts"])
            if self.lookup is not None:
                counts = spark.read.parquet(staged["counts"]).where(F.col("station_id").isNotNull())
                staged["report"] = f"{self.root}/report/{uuid.uuid4().hex}"
                report_from_counts(counts, self.lookup).write.parquet(staged["report"])
            return staged
        finally:
            typed.unpersist()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not self.is_committed(spark, batch_id):
            staged = self.stage(batch)
            self.commit(spark, batch_id, staged, [path for path in (staged["counts"], staged["report"]) if path])


def _latest(spark: SparkSession, root: str) -> dict | None:
    return CommitLog(spark, root, BATCH_LOG_SCHEMA).latest()


def _count_table(spark: SparkSession, latest: dict | None) -> DataFrame:
    if latest is None:
        return spark.createDataFrame([], COUNT_SCHEMA)
    return spark.read.schema(COUNT_SCHEMA).parquet(latest["counts"])


def committed_count_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored count table, invalid group (null station id) included."""
    return _count_table(spark, _latest(spark, root))


def committed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current counts per start station: ``station_id, journeys, line``."""
    counts = committed_count_table(spark, root).where(F.col("station_id").isNotNull())
    return counts.select("station_id", "journeys", count_line().alias("line"))


def committed_counters(spark: SparkSession, root: str) -> DataFrame:
    """The four ingest counters over everything committed so far, as one row."""
    table = committed_count_table(spark, root)
    total = F.coalesce(F.sum("journeys"), F.lit(0)).cast("bigint")
    bad = F.coalesce(F.sum(F.when(F.col("station_id").isNull(), F.col("journeys"))), F.lit(0)).cast("bigint")
    return table.agg(
        total.alias("total_elements"),
        total.alias("elements_added"),
        bad.alias("elements_discarded"),
        (total - bad).alias("elements_valid"),
    )


def committed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected line of every committed batch, as ``line``."""
    log = CommitLog(spark, root, BATCH_LOG_SCHEMA).read()
    if log is None:
        return spark.createDataFrame([], "line string")
    rejects = spark.read.schema("line string, attempt string").parquet(f"{root.rstrip('/')}/rejects")
    attempts = log.select("attempt").distinct()
    # One attempt per committed batch, so no size bound: adaptive execution
    # broadcasts it while small and shuffles it once it grows.
    return rejects.join(attempts, "attempt", "left_semi").select("line")


def committed_report(spark: SparkSession, root: str) -> DataFrame:
    """The current station report rows."""
    latest = _latest(spark, root)
    if latest is None or not latest["report"]:
        return spark.createDataFrame(
            [], "station_id int, station_name string, lat double, lon double, journeys bigint, line string"
        )
    return spark.read.parquet(latest["report"])


def checkpoint_of(root: str, checkpoint: str | None) -> str:
    """The checkpoint folder of a sink: the given one, or one inside the sink."""
    return checkpoint or f"{root.rstrip('/')}/_checkpoint"


def start_into(writer: DataStreamWriter, spark: SparkSession, root: str, checkpoint: str) -> StreamingQuery:
    """Start a stream into its own sink, and refuse the sink of another stream.

    Batches are numbered by checkpoint, so a new checkpoint's first batches would be
    taken for committed ones. The sink keeps the id that Spark stores in the checkpoint.
    """
    owner, metadata = f"{root.rstrip('/')}/_stream", f"{checkpoint.rstrip('/')}/metadata"
    known = spark.read.text(owner).first() if path_exists(spark, f"{owner}/_SUCCESS") else None
    if known is not None:
        line = spark.read.text(metadata).first() if path_exists(spark, metadata) else None
        if line is None or json.loads(line.value)["id"] != known.value:
            raise ValueError(f"{root} belongs to a stream with another checkpoint than {checkpoint}")
    query = writer.option("checkpointLocation", checkpoint).start()
    if known is None:
        spark.createDataFrame([(str(query.id),)], "value string").coalesce(1).write.mode("overwrite").text(owner)
    return query


def start_audited_counts(
    lines: DataFrame,
    root: str,
    checkpoint: str | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the audited start-station count over a line stream."""
    writer = lines.writeStream.foreachBatch(AuditedCountSink(root))
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return start_into(writer, lines.sparkSession, root, checkpoint_of(root, checkpoint))


def start_station_report(
    lines: DataFrame,
    stations: DataFrame | StationLookup,
    root: str,
    checkpoint: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the station report over a line stream; the station file is checked before the stream starts."""
    lookup = stations if isinstance(stations, StationLookup) else load_station_lookup(stations)
    writer = lines.writeStream.foreachBatch(AuditedCountSink(root, lookup))
    if trigger:
        writer = writer.trigger(**trigger)
    return start_into(writer, lines.sparkSession, root, checkpoint_of(root, checkpoint))


def start_journey_projection(
    lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append the projected row and seven-field line of each valid journey to a Parquet sink."""
    writer = (
        projected_journeys(lines)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def wall_clock_instant(ts):
    """A TIMESTAMP_NTZ wall clock as the TIMESTAMP of the same UTC clock reading.

    Event-time watermarks need TIMESTAMP; reading the wall clock as UTC keeps
    windows free of any session zone and daylight saving.
    """
    return F.timestamp_micros(micros_between(F.lit(EPOCH).cast("timestamp_ntz"), ts))


def instant_wall_clock(ts):
    """Inverse of :func:`wall_clock_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit(EPOCH).cast("timestamp_ntz"))


def arrived_at(lines: DataFrame) -> Column:
    """When each line arrived: its ``received_at``, or else the time of its micro-batch."""
    now = F.localtimestamp()
    return F.coalesce(F.col("received_at"), now) if "received_at" in lines.columns else now


def future_journeys(lines: DataFrame) -> DataFrame:
    """Valid journeys with a start or end after their own line arrived.

    Such times are mistyped. The windowed streams leave those events out, because one
    far in the future would close every window before it.
    """
    journeys = valid_journeys(ingest(lines))
    latest = F.greatest("start_ts", "end_ts")
    return journeys.where(latest > arrived_at(journeys)).select(
        "value", "rental_id", "start_ts", "start_station_id", "end_ts", "end_station_id"
    )


def start_future_journeys(
    lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write journeys dated after their line arrived to a Parquet sink."""
    writer = (
        future_journeys(lines)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def windowed_departures(lines: DataFrame, window: str = "1 hour", lateness: str = "30 days") -> DataFrame:
    """Departures per start station and event-time window, closed after ``lateness``.

    Journeys whose start falls behind the watermark (the latest start seen
    minus ``lateness``) when they arrive are too late for their window, which
    has already been emitted. Starts after the line's arrival are left to
    :func:`future_journeys`.
    """
    journeys = valid_journeys(ingest(lines))
    journeys = journeys.where(F.col("start_ts") <= arrived_at(journeys)).select(
        "start_station_id", wall_clock_instant(F.col("start_ts")).alias("event_time")
    )
    counts = (
        journeys.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", window), "start_station_id")
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    return counts.select(
        F.col("start_station_id").alias("station_id"),
        instant_wall_clock(F.col("window.start")).alias("window_start"),
        instant_wall_clock(F.col("window.end")).alias("window_end"),
        "departures",
    )


def start_windowed_departures(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    window: str = "1 hour",
    lateness: str = "30 days",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write each closed departures window to a Parquet sink."""
    writer = (
        windowed_departures(lines, window, lateness)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def windowed_station_flow(lines: DataFrame, window: str = "1 hour", lateness: str = "30 days") -> DataFrame:
    """Departures, arrivals and net flow per station and event-time window.

    Each valid journey is a departure at its start time from its start station
    and an arrival at its end time at its end station; both kinds of event go
    through one windowed aggregation with a watermark, and a window is emitted
    once the watermark (latest event time seen minus ``lateness``) passes its
    end. Events behind the watermark when they arrive are dropped, and those
    after their line's arrival are left to :func:`future_journeys`.
    """
    journeys = valid_journeys(ingest(lines))
    events = journeys.select(
        arrived_at(journeys).alias("arrived"),
        F.inline(
            F.array(
                F.struct(
                    F.col("start_station_id").alias("station_id"),
                    F.col("start_ts").alias("ts"),
                    F.lit(1).alias("departure"),
                    F.lit(0).alias("arrival"),
                ),
                F.struct(
                    F.col("end_station_id").alias("station_id"),
                    F.col("end_ts").alias("ts"),
                    F.lit(0).alias("departure"),
                    F.lit(1).alias("arrival"),
                ),
            )
        )
    )
    events = events.where("ts <= arrived").select(
        "station_id", wall_clock_instant(F.col("ts")).alias("event_time"), "departure", "arrival"
    )
    flows = (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", window), "station_id")
        .agg(F.sum("departure").alias("departures"), F.sum("arrival").alias("arrivals"))
    )
    return flows.select(
        "station_id",
        instant_wall_clock(F.col("window.start")).alias("window_start"),
        instant_wall_clock(F.col("window.end")).alias("window_end"),
        "departures",
        "arrivals",
        (F.col("arrivals") - F.col("departures")).alias("net_flow"),
    )


def start_station_flow(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    window: str = "1 hour",
    lateness: str = "30 days",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write each closed station-flow window to a Parquet sink."""
    writer = (
        windowed_station_flow(lines, window, lateness)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# Named queries over a tables folder: stream the journey lines to the end.

RUN_TO_END = {"availableNow": True}


def journey_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The journey lines of a tables folder as a stream."""
    return line_stream(spark, stream_table_path(folder, tables.JOURNEY_LINES))


def streaming_audited_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all journey lines through the audited count; return the stored counts."""
    root = new_work_folder(spark, "streaming_audited_counts")
    start_audited_counts(journey_stream(spark, folder), root, trigger=RUN_TO_END).awaitTermination()
    return committed_counts(spark, root)


def streaming_station_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all journey lines through the station report; return the stored report."""
    root = new_work_folder(spark, "streaming_station_report")
    stations = tables.station_lines(spark, folder)
    start_station_report(journey_stream(spark, folder), stations, root, trigger=RUN_TO_END).awaitTermination()
    return committed_report(spark, root)


def streaming_journey_projection_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all journey lines through the projection; return the appended rows."""
    root = new_work_folder(spark, "streaming_journey_projection")
    start_journey_projection(
        journey_stream(spark, folder), f"{root}/out", f"{root}/_checkpoint", trigger=RUN_TO_END
    ).awaitTermination()
    return spark.read.parquet(f"{root}/out")


def windowed_departures_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all journey lines through hourly departure windows; return the closed windows."""
    root = new_work_folder(spark, "windowed_departures_stream")
    start_windowed_departures(
        journey_stream(spark, folder), f"{root}/out", f"{root}/_checkpoint", trigger=RUN_TO_END
    ).awaitTermination()
    return spark.read.parquet(f"{root}/out")


def station_flow_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all journey lines through hourly station flows; return the closed windows."""
    root = new_work_folder(spark, "station_flow_stream")
    start_station_flow(
        journey_stream(spark, folder), f"{root}/out", f"{root}/_checkpoint", trigger=RUN_TO_END
    ).awaitTermination()
    return spark.read.parquet(f"{root}/out")
