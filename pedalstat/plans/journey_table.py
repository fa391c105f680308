"""A journey table stored by day, in which a delivery rewrites only the days it touches.

The table holds one current record per rental: the line received last. A run compares the
pending files' records with the stored ones, and replaces the days on which a record is
added, changed or removed (see :mod:`pedalstat.plans.day_table`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.operators.fleet import deduplicated_journeys
from pedalstat.operators.ingest import ingest, valid_journeys
from pedalstat.plans.day_table import DayTable
from pedalstat.plans.incremental import pending_groups, pending_lines
from pedalstat.session import new_work_folder
from pedalstat.sources import tables
from pedalstat.sources.committed import new_attempt_id

RECORDS = """rental_id string, line_id long, received_at timestamp_ntz, duration int, bike_id int, end_ts timestamp_ntz,
    end_station_id int, end_station_name string, start_ts timestamp_ntz, start_station_id int, start_station_name string"""


def journey_table(spark: SparkSession, store: str) -> DataFrame:
    """The stored table as committed: ``day`` and the columns of each current record.

    A filter on ``day`` reads only the folders of those days.
    """
    return DayTable(spark, store, RECORDS).read()


def _changes(found: DataFrame, stored: DataFrame) -> DataFrame:
    """Records that are new or replace a stored one, with the day on which that one lies."""
    old = stored.select("rental_id", F.col("day").alias("old_day"), F.struct("received_at", "line_id").alias("old"))
    newer = F.col("old").isNull() | (F.struct("received_at", "line_id") > F.col("old"))
    return found.join(old, "rental_id", "left").where(newer).drop("old").withColumn("day", F.to_date("start_ts"))


def update_journey_table(
    lines: DataFrame, manifest: DataFrame, store: str, period: str = "day", periods_per_commit: int | None = None
) -> DataFrame:
    """Load every pending file of the manifest into the table under ``store``.

    Files are taken in order of delivery, each once, ``periods_per_commit`` delivery periods
    at a time or all at once. Lines of files that the manifest doesn't list aren't loaded.
    Returns the table after this run. A store has one writer at a time.
    """
    spark = lines.sparkSession
    table = DayTable(spark, store, RECORDS)
    for pending in pending_groups(table.log, manifest, period, periods_per_commit):
        stored = table.read()
        found = deduplicated_journeys(valid_journeys(ingest(pending_lines(lines, pending))))
        # The changes are read several times, and must not change when the table does.
        changed_at = f"{store}/changes/{new_attempt_id()}"
        _changes(found, stored).write.parquet(changed_at)
        changes = spark.read.parquet(changed_at)
        days = changes.select(F.explode(F.array("day", "old_day")).alias("day")).where("day is not null").distinct()
        kept = stored.join(days, "day", "left_semi").join(changes.select("rental_id"), "rental_id", "left_anti")
        table.replace(days, kept.unionByName(changes.drop("old_day")), pending)
    return journey_table(spark, store)


def partitioned_journey_table(spark: SparkSession, folder: str) -> DataFrame:
    """The journey table by day after loading every delivered file of a tables folder."""
    store = new_work_folder(spark, "partitioned_journey_table")
    return update_journey_table(tables.journey_lines(spark, folder), tables.extract_files(spark, folder), store)
