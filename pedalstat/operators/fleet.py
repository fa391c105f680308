"""Bikes, stations and deliveries over time: current records, moves by van, quiet stations, gaps.

All functions take valid journeys (see :func:`pedalstat.operators.ingest.valid_journeys`).
Rows are reduced to one per key and period before any window runs over them, so a
placeholder bike id or a busy station never fills a single task with raw journeys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalstat.functions.dates import micros_between
from pedalstat.operators.aggregates import count_by
from pedalstat.operators.ingest import JOURNEY_COLUMNS
from pedalstat.operators.stations import StationLookup


def deduplicated_journeys(journeys: DataFrame) -> DataFrame:
    """One current record per rental id: the line received last, then the largest line id."""
    others = [c for c in JOURNEY_COLUMNS if c != "rental_id"]
    latest = F.max(F.struct("received_at", "line_id", *others)).alias("latest")
    return journeys.groupBy("rental_id").agg(latest).select(
        "rental_id", "latest.line_id", "latest.received_at", *[f"latest.{c}" for c in others]
    )


def bike_relocations(journeys: DataFrame) -> DataFrame:
    """Journeys per station and day whose bike was last left at another station.

    Such a bike was moved by van. Journeys equal in all fields count once, under
    their smallest line id; a bike's journeys follow each other by start, end and
    line id. Each bike's journeys are linked within a day first, then each day's
    first journey to the last one of the bike's previous active day.
    """
    order = ["start_ts", "end_ts", "line_id"]
    once = journeys.groupBy(*JOURNEY_COLUMNS).agg(F.min("line_id").alias("line_id"))
    daily = once.select("bike_id", F.to_date("start_ts").alias("day"), *order, "start_station_id", "end_station_id")
    in_day = Window.partitionBy("bike_id", "day").orderBy(*order)
    whole_day = in_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    linked = daily.select(
        "bike_id", "day", "start_station_id",
        F.lag("end_station_id").over(in_day).alias("left_at"),
        F.last("end_station_id").over(whole_day).alias("left_at_night"),
    )
    is_first = F.col("left_at").isNull()
    # Counted per day first, so that few rows of a placeholder bike id are left. Only a day's
    # first journey keeps where the bike was left at night.
    moved = count_by(
        linked.where(is_first | (F.col("start_station_id") != F.col("left_at"))),
        F.col("bike_id"), F.col("day"), F.col("start_station_id").alias("station_id"),
        F.when(is_first, F.col("left_at_night")).alias("left_at_night"),
        name="relocations",
    )
    # Moves within a day stay apart by day; only the first journeys meet those of other days.
    in_day_only = F.col("left_at_night").isNull()
    over_days = Window.partitionBy("bike_id", F.when(in_day_only, F.col("day"))).orderBy("day")
    moved = moved.select("*", F.lag("left_at_night").over(over_days).alias("left_at"))
    return moved.where(in_day_only | (F.col("station_id") != F.col("left_at"))).groupBy("station_id", "day").agg(
        F.sum("relocations").alias("relocations")
    )


def station_name_conflicts(journeys: DataFrame, lookup: StationLookup) -> DataFrame:
    """Names that journeys give a known station but the station file doesn't.

    Start and end each count as a mention; empty names are none. Mentions are
    counted per station and name before they meet the lookup.
    """
    mentions = journeys.select(
        "start_ts",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.col(f"{side}_station_id").alias("station_id"),
                        F.col(f"{side}_station_name").alias("journey_name"),
                    )
                    for side in ("start", "end")
                ]
            )
        ),
    )
    named = mentions.where(F.col("journey_name") != "").groupBy("station_id", "journey_name").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.min("start_ts").alias("first_start"),
        F.max("start_ts").alias("last_start"),
    )
    known = lookup.join_side().select("station_id", "station_name")
    return named.join(known, "station_id").where(F.col("journey_name") != F.col("station_name")).select(
        "station_id", "journey_name", "station_name", "mentions", "first_start", "last_start"
    )


def delivery_coverage(journeys: DataFrame, manifest: DataFrame) -> DataFrame:
    """Files and valid journeys per depot and day, over all days that any file covers.

    ``files`` 0 is a missing delivery, more than 1 an overlap. ``journeys`` counts those
    that start on the day, from any of the depot's files.
    """
    everywhere = Window.partitionBy()
    depots = manifest.groupBy("depot").agg(F.min("period_start").alias("start"), F.max("period_end").alias("end"))
    days = depots.select(
        "depot", F.min("start").over(everywhere).alias("start"), F.max("end").over(everywhere).alias("end")
    ).select("depot", F.explode(F.sequence("start", "end")).alias("day"))
    covered = manifest.where(F.col("period_start") <= F.col("period_end")).select(
        "depot", F.explode(F.sequence("period_start", "period_end")).alias("day")
    )
    per_file = count_by(journeys, F.col("file_name"), F.col("start_ts").cast("date").alias("day"))
    brought = per_file.join(manifest.select("file_name", "depot").distinct(), "file_name")
    brought = brought.groupBy("depot", "day").agg(F.sum("journeys").alias("journeys"))
    return (
        days.join(count_by(covered, F.col("depot"), F.col("day"), name="files"), ["depot", "day"], "left")
        .join(brought, ["depot", "day"], "left")
        .select("depot", "day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("files", "journeys")])
    )


def station_quiet_spells(journeys: DataFrame, manifest: DataFrame, min_days: int = 7) -> DataFrame:
    """Spells of ``min_days`` days or more in which a station in use saw no bike come or go.

    A spell that no later journey ends runs to the last day that any file covers, and
    ``is_open`` is true.
    """
    active = journeys.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.col(f"{side}_station_id").alias("station_id"), F.col(f"{side}_ts").cast("date").alias("day")
                    )
                    for side in ("start", "end")
                ]
            )
        )
    ).distinct()
    covered_to = manifest.agg(F.max("period_end")).first()[0]
    following = F.lead("day").over(Window.partitionBy("station_id").orderBy("day"))
    spells = active.select("station_id", "day", following.alias("next")).select(
        "station_id",
        F.date_add("day", 1).alias("first_day"),
        F.coalesce(F.date_sub("next", 1), F.lit(covered_to).cast("date")).alias("last_day"),
        F.col("next").isNull().alias("is_open"),
    )
    days = F.date_diff("last_day", "first_day") + 1
    return spells.select("station_id", "first_day", "last_day", days.alias("days"), "is_open").where(
        F.col("days") >= min_days
    )


def daily_fleet_peak(journeys: DataFrame) -> DataFrame:
    """The most bikes in use at one moment of each day on which a journey starts.

    A bike is in use from a journey's start until just before its end, once however many
    journeys overlap. Per bike and start only the latest end matters, so a placeholder
    bike id has at most one row per minute. Bikes taken on earlier days count from 00:00.
    """
    uses = journeys.groupBy("bike_id", "start_ts").agg(F.max("end_ts").alias("end_ts"))
    before = Window.partitionBy("bike_id").orderBy("start_ts").rowsBetween(Window.unboundedPreceding, -1)
    # Only the time that the bike's earlier journeys leave uncovered is new.
    new = uses.select("start_ts", "end_ts", F.greatest("start_ts", F.max("end_ts").over(before)).alias("new_from"))
    is_new = F.col("end_ts") > F.col("new_from")
    midnight = F.col("start_ts").cast("date").cast("timestamp_ntz")
    steps = (
        (midnight, F.lit(0), True),
        (F.col("new_from"), F.when(is_new, 1).otherwise(0), False),
        (F.col("end_ts"), F.when(is_new, -1).otherwise(0), False),
    )
    changes = new.select(
        F.inline(
            F.array(
                *[
                    F.struct(at.alias("at"), change.alias("change"), F.lit(has_start).alias("has_start"))
                    for at, change, has_start in steps
                ]
            )
        )
    )
    moments = changes.groupBy("at").agg(F.sum("change").alias("change"), F.max("has_start").alias("has_start"))
    moments = moments.withColumn("day", F.col("at").cast("date"))
    # One row per day, so the running total over all days is a small window.
    days = moments.groupBy("day").agg(F.sum("change").alias("change"), F.max("has_start").alias("has_start"))
    carried = F.sum("change").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("day", "has_start", F.coalesce(carried, F.lit(0)).alias("carried")).where("has_start")
    so_far = F.sum("change").over(Window.partitionBy("day").orderBy("at"))
    in_use = moments.select("day", "at", so_far.alias("gained")).join(days, "day")
    peak = F.min(F.struct((-F.col("carried") - F.col("gained")).alias("negated"), "at"))
    return in_use.groupBy("day").agg(peak.alias("peak")).select(
        "day", (-F.col("peak.negated")).alias("peak_bikes"), F.col("peak.at").alias("peak_at")
    )


def departure_forecast(journeys: DataFrame, first_day: dt.date | None, days: int = 28, weeks: int = 8) -> DataFrame:
    """Expected departures per station and day, for ``days`` days from ``first_day``.

    A station gets its share of all departures of the last ``weeks`` weeks, times the mean
    number of departures on that day of the week. Journeys from ``first_day`` on are left
    out. A station without a departure in those weeks gets 0, and one without any before
    ``first_day`` no row.
    """
    start = F.lit(first_day).cast("date")
    day = F.col("start_ts").cast("date")
    past = count_by(journeys.where(day < start), F.col("start_station_id").alias("station_id"), day.alias("day"))
    recent = F.when(F.col("day") >= F.date_sub(start, 7 * weeks), F.col("journeys"))
    shares = past.groupBy("station_id").agg(F.coalesce(F.sum(recent), F.lit(0)).alias("departures"))
    per_day = past.groupBy("day").agg(F.sum(recent).alias("departures")).where("departures > 0")
    weekdays = per_day.groupBy(F.weekday("day").alias("weekday")).agg(
        F.avg("departures").alias("usual"), F.sum("departures").alias("departures")
    )
    weekdays = weekdays.select("weekday", (F.col("usual") / F.sum("departures").over(Window.partitionBy())).alias("usual"))
    ahead = shares.select("station_id", "departures", F.explode(F.sequence(start, F.date_add(start, days - 1))).alias("day"))
    # There are seven weekdays at most.
    return ahead.withColumn("weekday", F.weekday("day")).join(F.broadcast(weekdays), "weekday", "left").select(
        "station_id", "day", F.coalesce(F.col("departures") * F.col("usual"), F.lit(0.0)).alias("forecast")
    )


def _joined_spells(spells: DataFrame, max_pause: int, *within: str) -> DataFrame:
    """Spells of a bike as one where they are less than ``max_pause`` minutes apart."""
    by_start = Window.partitionBy("bike_id", *within).orderBy("spell_start")
    earlier = by_start.rowsBetween(Window.unboundedPreceding, -1)
    every = by_start.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = spells.select(
        "bike_id", *within, "spell_start",
        F.max("spell_end").over(earlier).alias("end_before"), F.max("spell_end").over(every).alias("last_end"),
        F.sum("journeys").over(earlier).alias("journeys_before"), F.sum("journeys").over(every).alias("all_journeys"),
    )
    pause = F.make_dt_interval(mins=F.lit(max_pause))
    first = known.where(F.col("end_before").isNull() | (F.col("spell_start") >= F.col("end_before") + pause))
    # A joined spell takes in all that comes before the next one; the last takes in the rest.
    end = F.coalesce(F.lead("end_before").over(by_start), "last_end")
    journeys = F.coalesce(F.lead("journeys_before").over(by_start), "all_journeys") - F.coalesce("journeys_before", F.lit(0))
    return first.select("bike_id", *within, "spell_start", end.alias("spell_end"), journeys.alias("journeys"))


def bike_use_sessions(journeys: DataFrame, max_pause: int = 60) -> DataFrame:
    """Spells in which each bike was ridden without a pause of ``max_pause`` minutes.

    Repeated journeys count once, and those that end before they start are left out. Each
    day's journeys are joined first, so that a placeholder id with a large share of all
    journeys reaches the last step as a few spells per day.
    """
    each = journeys.where("end_ts >= start_ts").select(*JOURNEY_COLUMNS).distinct()
    spells = each.select(
        "bike_id", F.col("start_ts").alias("spell_start"), F.col("end_ts").alias("spell_end"), F.lit(1).alias("journeys"),
        F.to_date("start_ts").alias("day"),
    )
    daily = _joined_spells(spells, max_pause, "day")
    return _joined_spells(daily, max_pause).select("bike_id", "spell_start", "spell_end", "journeys")


def faulty_bikes(journeys: DataFrame, max_minutes: int = 5) -> DataFrame:
    """Bikes that riders brought straight back, since such bikes are probably broken.

    A false start ends at its own start station within ``max_minutes``; every other journey
    is a ride. Journeys equal in all fields count once, and a bike's journeys follow each
    other by start, end and line id. False starts without a ride between them are one run.
    Each day's journeys are summed up first, so that a placeholder bike id reaches the
    windows over its whole history as one row per day.
    """
    once = journeys.groupBy(*JOURNEY_COLUMNS).agg(F.min("line_id").alias("line_id"))
    came_back = F.col("start_station_id") == F.col("end_station_id")
    is_false = came_back & micros_between(F.col("start_ts"), F.col("end_ts")).between(0, max_minutes * 60_000_000)
    order = ["start_ts", "end_ts", "line_id"]
    daily = once.select("bike_id", F.to_date("start_ts").alias("day"), *order, "start_station_id", is_false.alias("is_false"))
    in_day = Window.partitionBy("bike_id", "day").orderBy(*order)
    so_far = in_day.rowsBetween(Window.unboundedPreceding, 0)
    placed = daily.select(
        "*", F.row_number().over(in_day).alias("place"), F.count_if("is_false").over(so_far).alias("false_so_far")
    )
    # The false starts since the last ride are the run up to here.
    placed = placed.withColumn("before_ride", F.when(~F.col("is_false"), F.col("false_so_far")))
    run = F.col("false_so_far") - F.coalesce(F.max("before_ride").over(so_far), F.lit(0))
    days = placed.withColumn("run", run).groupBy("bike_id", "day").agg(
        F.count("*").alias("journeys"),
        F.count_if("is_false").alias("false_starts"),
        F.max("run").alias("longest_run"),
        F.min("before_ride").alias("before_first_ride"),
        F.max("before_ride").alias("before_last_ride"),
        F.max(F.when(F.col("is_false"), F.struct("place", "start_ts", "start_station_id"))).alias("last"),
    )

    earlier = Window.partitionBy("bike_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "*", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"earlier_{c}") for c in ("journeys", "false_starts")]
    )
    # A day's first run goes on from the false starts since the last ride of earlier days.
    before_ride = F.max(F.col("earlier_false_starts") + F.col("before_last_ride")).over(earlier)
    carried = F.col("earlier_false_starts") - F.coalesce(before_ride, F.lit(0))
    days = days.withColumn("first_run", carried + F.coalesce("before_first_ride", "false_starts"))
    place = (F.col("earlier_journeys") + F.col("last.place")).alias("place")
    bikes = days.groupBy("bike_id").agg(
        F.sum("journeys").alias("journeys"),
        F.sum("false_starts").alias("false_starts"),
        F.max(F.greatest("longest_run", "first_run")).alias("longest_run"),
        F.max(F.when(F.col("false_starts") > 0, F.struct(place, "last.start_ts", "last.start_station_id"))).alias("last"),
    )
    return bikes.where("false_starts > 0").select(
        "bike_id", "journeys", "false_starts", "longest_run", F.col("last.start_ts").alias("last_at"),
        F.col("last.start_station_id").alias("last_station_id"), (F.col("journeys") - F.col("last.place")).alias("rides_since"),
    )
