"""Stations near each other, found through cells of space instead of all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalstat.operators.stations import StationLookup

EARTH_METRES = 6_371_000
# Cells are halved so many times, from one that holds the whole earth to about 800 metres.
HALVINGS = 15


def great_circle_metres(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance between two positions in degrees, on a sphere."""
    across = F.pow(F.sin(F.radians(other_lat - lat) / 2), 2)
    along = F.pow(F.sin(F.radians(other_lon - lon) / 2), 2)
    squared = across + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * along
    return 2 * EARTH_METRES * F.asin(F.least(F.lit(1.0), F.sqrt(squared)))


def _cell(level: Column, at: Column) -> Column:
    """The number of a coordinate's cell on a level; level 0 has one cell for all."""
    return F.floor((at + 1) * F.pow(F.lit(2.0), level) / 4)


def nearby_stations(lookup: StationLookup, k: int = 5) -> DataFrame:
    """The ``k`` nearest other stations of each station, nearest first.

    Stations lie in cubic cells around the earth, so the 180th meridian and the poles are
    like any other place. If a station's cell holds more than ``k`` stations, the nearest
    ``k`` others are no further than the cell's diagonal, and so lie in the 27 cells of twice
    that width around it. Each station uses its smallest such cell. Stations without a
    possible position are left out.

    Returns ``station_id``, ``place`` from 1, ``nearby_id``, ``nearby_name`` and whole
    ``metres``; equal metres go by the smaller id.
    """
    placed = lookup.frame.where("abs(lat) <= 90 and abs(lon) <= 180")
    lat, lon = F.radians("lat"), F.radians("lon")
    around = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    levels = placed.select("*", *(v.alias(c) for c, v in around.items())).withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(HALVINGS)))
    )
    cells = levels.select(
        "station_id", "station_name", "lat", "lon", "level", *(_cell(F.col("level"), F.col(c)).alias(c) for c in "xyz")
    )
    held = cells.groupBy("level", "x", "y", "z").agg(F.count("*").alias("held")).where((F.col("held") > k) | (F.col("level") == 0))
    own = cells.join(held, ["level", "x", "y", "z"]).groupBy("station_id").agg(
        F.max_by(F.struct("lat", "lon", "level", "x", "y", "z"), "level").alias("own")
    )
    # One level up, cells are twice as wide.
    wide = own.select("station_id", "own.lat", "own.lon", F.greatest(F.col("own.level") - 1, F.lit(0)).alias("level"), "own")
    shift = F.when(F.col("own.level") > 0, 2).otherwise(1)
    for c in "xyz":
        middle = F.floor(F.col(f"own.{c}") / shift)
        wide = wide.withColumn(c, F.explode(F.array(*(middle + step for step in (-1, 0, 1)))))
    others = cells.select(
        F.col("station_id").alias("nearby_id"), F.col("station_name").alias("nearby_name"),
        F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), "level", "x", "y", "z",
    )
    metres = F.round(great_circle_metres(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))).cast("long")
    pairs = wide.join(others, ["level", "x", "y", "z"]).where("station_id <> nearby_id")
    nearest = Window.partitionBy("station_id").orderBy("metres", "nearby_id")
    return (
        pairs.select("station_id", "nearby_id", "nearby_name", metres.alias("metres"))
        .withColumn("place", F.row_number().over(nearest))
        .where(F.col("place") <= k)
        .select("station_id", "place", "nearby_id", "nearby_name", "metres")
    )
