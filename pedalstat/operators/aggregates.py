"""Grouped counts over valid journeys.

All counts are exact, non-distinct row counts (a repeated line counts every
time) unless the name says distinct. Every grouping is an algebraic aggregate,
so Spark combines map-side before the shuffle: a station holding a large share
of all journeys reaches the exchange as one partial count per input partition,
not as its rows. Distinct counts are planned as a dedupe on (key, value)
followed by a count, which spreads a hot key across the shuffle by its values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalstat.operators.render import count_line


def count_by(journeys: DataFrame, *keys: Column, name: str = "journeys") -> DataFrame:
    """Row count per key combination, as BIGINT ``name``."""
    return journeys.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def start_station_keys(journeys: DataFrame) -> DataFrame:
    """Each journey reduced to its grouping key, duplicates kept."""
    return journeys.select(F.col("start_station_id").alias("station_id"))


def start_station_counts(journeys: DataFrame) -> DataFrame:
    """Valid journeys per start station: ``station_id, journeys, line``.

    Unknown station ids are kept; ``line`` is ``station_id,journeys``.
    """
    counts = count_by(start_station_keys(journeys), F.col("station_id"))
    return counts.select("station_id", "journeys", count_line().alias("line"))


def end_station_counts(journeys: DataFrame) -> DataFrame:
    """Valid journeys per end station: ``station_id, journeys, line``."""
    counts = count_by(journeys, F.col("end_station_id").alias("station_id"))
    return counts.select("station_id", "journeys", count_line().alias("line"))


def route_counts(journeys: DataFrame) -> DataFrame:
    """Valid journeys per ordered (start, end) station pair."""
    return count_by(journeys, F.col("start_station_id"), F.col("end_station_id"))


def daily_start_station_counts(journeys: DataFrame) -> DataFrame:
    """Valid journeys per start station and calendar day of the (wall-clock) start."""
    return count_by(
        journeys,
        F.col("start_station_id").alias("station_id"),
        F.col("start_ts").cast("date").alias("start_day"),
    )


def hourly_departure_profile(journeys: DataFrame) -> DataFrame:
    """Valid journeys per start station and wall-clock hour of day (0-23), all days together."""
    return count_by(
        journeys,
        F.col("start_station_id").alias("station_id"),
        F.hour("start_ts").alias("hour"),
    )


def bike_journey_counts(journeys: DataFrame) -> DataFrame:
    """Valid journeys per bike, a usage measure for fleet maintenance."""
    return count_by(journeys, F.col("bike_id"))


def round_trips(journeys: DataFrame) -> DataFrame:
    """Valid journeys that end where they started, per station."""
    same = journeys.where(F.col("start_station_id") == F.col("end_station_id"))
    return count_by(same, F.col("start_station_id").alias("station_id"))


def distinct_bikes_per_station(journeys: DataFrame) -> DataFrame:
    """Exact number of distinct bikes that started a valid journey at each start station."""
    return journeys.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.count_distinct("bike_id").alias("bikes")
    )


# Relative standard deviation of the distinct-bike sketch, which takes about 48 KB per
# station, whatever the data volume. A coarser one is further off at stations with few
# bikes, whose ids collide more often.
APPROX_BIKES_RSD = 0.005


def approx_bikes_per_station(journeys: DataFrame, rsd: float = APPROX_BIKES_RSD) -> DataFrame:
    """Estimated distinct bikes per start station, in bounded memory (HyperLogLog++).

    Repeated lines never change the estimate, and a station with a journey
    always gets at least 1.
    """
    return journeys.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.greatest(F.approx_count_distinct("bike_id", rsd), F.lit(1)).alias("bikes")
    )


# Accuracy of the duration percentiles: the rank error is at most 1/accuracy
# of a station's journeys, in a sketch of bounded size per station.
DURATION_ACCURACY = 10_000


def journey_duration_profile(journeys: DataFrame, accuracy: int = DURATION_ACCURACY) -> DataFrame:
    """Typical and long journey durations per start station, in seconds.

    ``median_duration`` and ``p90_duration`` are approximate percentiles of
    the stated durations of the station's valid journeys (negative durations
    included, as delivered); ``journeys`` counts them.
    """
    return journeys.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("journeys"),
        F.percentile_approx("duration", [0.5, 0.9], accuracy).alias("_p"),
    ).select(
        "station_id",
        "journeys",
        F.col("_p")[0].alias("median_duration"),
        F.col("_p")[1].alias("p90_duration"),
    )
