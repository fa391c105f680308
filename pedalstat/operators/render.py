"""Text renderings of journeys, counts and station rows.

Output lines are joined with commas and never quoted, so a name holding a comma
yields a line with more pieces than columns, as the downstream consumers of
these files expect. Doubles print as Spark's cast prints them (``51.25``,
``-5.0E-4``, ``1.0E7``); timestamps as zero-padded ``dd/MM/yyyy HH:mm``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalstat.functions.dates import timestamp_text


def double_text(value: Column) -> Column:
    """A double in shortest round-trip form, E notation outside [0.001, 1e7)."""
    return value.cast("double").cast("string")


def journey_line() -> Column:
    """``rental_id,bike_id,start_station_id,start,end,end_station_id,duration``.

    Reads the journey columns of the current frame. Rows must be valid
    journeys: a null would be skipped by the join and shift the columns.
    """
    return F.concat_ws(
        ",",
        F.col("rental_id"),
        F.col("bike_id").cast("string"),
        F.col("start_station_id").cast("string"),
        timestamp_text(F.col("start_ts")),
        timestamp_text(F.col("end_ts")),
        F.col("end_station_id").cast("string"),
        F.col("duration").cast("string"),
    )


def count_line(key: str = "station_id", count: str = "journeys") -> Column:
    """``key,count`` with both in plain decimal, e.g. ``11,1``."""
    return F.concat_ws(",", F.col(key).cast("string"), F.col(count).cast("string"))


def station_line(stats: tuple[str, ...] = ("journeys",)) -> Column:
    """``id,name,lat,lon[,stat...]`` with each stat printed as a double, e.g. ``3.0``."""
    return F.concat_ws(
        ",",
        F.col("station_id").cast("string"),
        F.col("station_name"),
        double_text(F.col("lat")),
        double_text(F.col("lon")),
        *[double_text(F.col(s)) for s in stats],
    )
