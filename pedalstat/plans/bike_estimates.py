"""Daily summaries per station, from which distinct bikes over any days are estimated.

A summary is a sketch of at most a few kilobytes, however many bikes it covers. Sketches of
several days merge into the one that all their journeys together would have given, so no
journey has to be read again, and a bike that is seen twice counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.operators.ingest import ingest, valid_journeys
from pedalstat.plans.day_table import DayTable
from pedalstat.plans.incremental import pending_groups, pending_lines
from pedalstat.session import new_work_folder
from pedalstat.sources import tables
from pedalstat.sources.committed import new_attempt_id

SUMMARIES = "station_id int, bikes binary"
# The sketch has two to this power places of one byte. Its standard error is 1.04 divided by
# the root of their number: 1.2 % here.
SKETCH_BITS = 13


def bike_summaries(spark: SparkSession, store: str) -> DataFrame:
    """The stored summaries as committed: ``day``, ``station_id`` and the sketch ``bikes``."""
    return DayTable(spark, store, SUMMARIES).read()


def estimated_bikes(summaries: DataFrame, *keys: Column | str) -> DataFrame:
    """Distinct bikes per combination of ``keys``, from the summaries alone.

    Filter the summaries by ``day`` first for the bikes of any range of days.
    """
    together = F.hll_sketch_estimate(F.hll_union_agg("bikes"))
    return summaries.groupBy(*keys).agg(together.alias("bikes"))


def update_bike_summaries(
    lines: DataFrame, manifest: DataFrame, store: str, period: str = "day", periods_per_commit: int | None = None
) -> DataFrame:
    """Add the valid journeys of every pending file of the manifest to the summaries.

    A journey belongs to its start station and the day of its start. Each file is added once,
    and only the days on which its journeys start are written again. Lines of files that the
    manifest doesn't list are ignored. Returns the summaries after this run. A store has one
    writer at a time.
    """
    spark = lines.sparkSession
    table = DayTable(spark, store, SUMMARIES)
    for pending in pending_groups(table.log, manifest, period, periods_per_commit):
        journeys = valid_journeys(ingest(pending_lines(lines, pending)))
        found_at = f"{store}/found/{new_attempt_id()}"
        # A busy station's journeys become one sketch per task before they are shuffled.
        journeys.groupBy(F.to_date("start_ts").alias("day"), F.col("start_station_id").alias("station_id")).agg(
            F.hll_sketch_agg("bike_id", SKETCH_BITS).alias("bikes")
        ).write.parquet(found_at)
        found = spark.read.parquet(found_at)
        days = found.select("day").distinct()
        touched = table.read().join(days, "day", "left_semi").unionByName(found)
        merged = touched.groupBy("day", "station_id").agg(F.hll_union_agg("bikes").alias("bikes"))
        table.replace(days, merged, pending)
    return table.read()


def monthly_bike_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bikes per start station and month, after loading every delivered file of a tables folder."""
    store = new_work_folder(spark, "bike_summaries")
    summaries = update_bike_summaries(tables.journey_lines(spark, folder), tables.extract_files(spark, folder), store)
    return estimated_bikes(summaries, "station_id", F.trunc("day", "month").alias("month"))
