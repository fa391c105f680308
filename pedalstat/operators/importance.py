"""How much each station matters to the flow of bikes through the whole network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstat.operators.aggregates import route_counts

# Steps taken in one Spark job, between two stored states.
STEPS_PER_JOB = 8
# The summed error of all shares at which the steps end.
PRECISION = 1e-11


def _weighted_routes(journeys: DataFrame, work: str) -> DataFrame:
    """Each route's share of its start station's journeys, stored under ``work``.

    Every station also gets a route to itself without any share, so that stations where no
    journey starts or none ends stay in each step.
    """
    counts_at = f"{work}/counts"
    route_counts(journeys).write.parquet(counts_at)
    counts = journeys.sparkSession.read.parquet(counts_at)
    starts = counts.groupBy("start_station_id").agg(F.sum("journeys").alias("departures"))
    # A start station has one row per destination here, however many journeys it has.
    shares = counts.join(starts, "start_station_id").select(
        "start_station_id", "end_station_id", (F.col("journeys") / F.col("departures")).alias("share")
    )
    stations = counts.select(F.explode(F.array("start_station_id", "end_station_id")).alias("station_id")).distinct()
    itself = stations.select(
        F.col("station_id").alias("start_station_id"), F.col("station_id").alias("end_station_id"), F.lit(0.0).alias("share")
    )
    shares.unionByName(itself).write.parquet(f"{work}/routes")
    return journeys.sparkSession.read.parquet(f"{work}/routes")


def station_importance(journeys: DataFrame, work: str, follow: float = 0.85) -> DataFrame:
    """The share of time that an endless traveller spends at each station.

    At each step the traveller takes one of the journeys from their station with probability
    ``follow``, and otherwise goes to any station. Where no journey starts, they always go
    to any station. Repeated journeys and round trips count each time, and unknown station
    ids are stations too. Returns ``station_id`` and ``importance``, which sums to 1.

    Going anywhere adds the same to every station. So one visit per station is sent along the
    journeys again and again, and only the final sums are scaled to 1: no step needs a total
    over all stations. ``work`` is a new shared folder for the routes and for the state after
    every few steps, from which a lost executor's work is repeated.
    """
    if not 0 <= follow < 1:
        raise ValueError("follow must be at least 0 and below 1")
    spark = journeys.sparkSession
    routes = _weighted_routes(journeys, work)
    # If journeys start everywhere, the visits sum to this from the first step on.
    visits = routes.select(F.col("end_station_id").alias("station_id"), F.lit(1 / (1 - follow)).alias("visits")).distinct()
    shrinks = follow**STEPS_PER_JOB
    job = 0
    while True:
        before = visits
        for _ in range(STEPS_PER_JOB):
            moved = routes.join(visits, F.col("start_station_id") == F.col("station_id"))
            visits = moved.groupBy(F.col("end_station_id").alias("station_id")).agg(
                (1 + follow * F.sum(F.col("share") * F.col("visits"))).alias("visits")
            )
        visits.write.parquet(f"{work}/visits-{job}")
        visits = spark.read.schema("station_id int, visits double").parquet(f"{work}/visits-{job}")
        change, total = (
            visits.join(before.withColumnRenamed("visits", "old"), "station_id")
            .agg(F.sum(F.abs(F.col("visits") - F.col("old"))), F.sum("visits"))
            .first()
        )
        # Each job shrinks the error at least by this factor, which bounds what is left.
        if total is None or change * shrinks / (1 - shrinks) <= PRECISION * total:
            return visits.select("station_id", (F.col("visits") / F.lit(total)).alias("importance"))
        job += 1
