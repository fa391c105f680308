"""Reports that combine journeys with the station lookup, and data-quality reports.

Joins always come after aggregation: journeys are first reduced to one row per
key, so the join sees at most one row per station whatever the skew of the raw
data. The station lookup is broadcast when its checked size allows
(:meth:`StationLookup.join_side`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalstat.functions.dates import micros_between, minutes_between
from pedalstat.operators.aggregates import count_by, route_counts
from pedalstat.operators.ingest import DROPPED, REJECTED, VALID
from pedalstat.operators.render import double_text, station_line
from pedalstat.operators.stations import StationLookup, stat, with_stat

DAY_MICROS = 86_400_000_000


def report_from_counts(counts: DataFrame, lookup: StationLookup) -> DataFrame:
    """Report rows from ready per-station counts (``station_id, journeys``).

    Inner join: counts for unknown station ids, and stations without
    journeys, are left out. ``line`` is ``id,name,lat,lon,count`` with the count
    printed as a double, read from the station's ``stats`` map.
    """
    joined = counts.join(lookup.join_side(), "station_id", "inner")
    with_count = with_stat(joined, "count", F.col("journeys"))
    line = F.concat_ws(",", station_line(stats=()), double_text(stat("count")))
    return with_count.select("station_id", "station_name", "lat", "lon", "journeys", line.alias("line"))


def station_report(journeys: DataFrame, lookup: StationLookup) -> DataFrame:
    """Valid-journey counts per start station joined to the station file."""
    counts = count_by(journeys, F.col("start_station_id").alias("station_id"))
    return report_from_counts(counts, lookup)


def station_flow_report(journeys: DataFrame, lookup: StationLookup) -> DataFrame:
    """Departures, arrivals and net flow per known station, from one scan.

    Each journey is emitted twice, once as a departure from its start and once
    as an arrival at its end, and both are summed in a single aggregation.
    """
    moves = journeys.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("start_station_id").alias("station_id"),
                    F.lit(1).alias("departure"),
                    F.lit(0).alias("arrival"),
                ),
                F.struct(
                    F.col("end_station_id").alias("station_id"),
                    F.lit(0).alias("departure"),
                    F.lit(1).alias("arrival"),
                ),
            )
        )
    )
    flows = moves.groupBy("station_id").agg(
        F.sum("departure").alias("departures"), F.sum("arrival").alias("arrivals")
    )
    joined = flows.join(lookup.join_side(), "station_id", "inner")
    return joined.select(
        "station_id",
        "station_name",
        "lat",
        "lon",
        "departures",
        "arrivals",
        (F.col("arrivals") - F.col("departures")).alias("net_flow"),
    )


def _top_k(rows: DataFrame, k: int, order: list) -> DataFrame:
    """The k first rows in ``order`` with a gapless 1-based ``rank``.

    The limit runs as a per-partition top-k merged once, and only those k
    rows reach the ranking window.
    """
    top = rows.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def busiest_start_stations(report: DataFrame, k: int = 10) -> DataFrame:
    """The k known stations with the most valid departures, ties to the smaller id."""
    ranked = _top_k(report, k, [F.col("journeys").desc(), F.col("station_id").asc()])
    return ranked.select("rank", "station_id", "station_name", "journeys")


def busiest_routes(journeys: DataFrame, k: int = 20) -> DataFrame:
    """The k ordered station pairs with the most valid journeys, unknown ids included."""
    order = [
        F.col("journeys").desc(),
        F.col("start_station_id").asc(),
        F.col("end_station_id").asc(),
    ]
    ranked = _top_k(route_counts(journeys), k, order)
    return ranked.select("rank", "start_station_id", "end_station_id", "journeys")


def unmatched_start_stations(journeys: DataFrame, lookup: StationLookup) -> DataFrame:
    """Start station ids of valid journeys that the station file lacks.

    Gives the journeys the report silently loses and the distinct start names
    seen with each id, sorted by code point. Known stations go before any name
    is gathered, and names are deduplicated per (id, name), so a hot id
    contributes one row per distinct name.
    """
    per_name = count_by(journeys, F.col("start_station_id").alias("station_id"), F.col("start_station_name"))
    known = lookup.join_side().select("station_id")
    return per_name.join(known, "station_id", "left_anti").groupBy("station_id").agg(
        F.sum("journeys").alias("journeys"),
        F.array_sort(F.collect_list("start_station_name")).alias("start_names"),
    )


def stations_without_departures(journeys: DataFrame, lookup: StationLookup) -> DataFrame:
    """Stations of the station file from which no valid journey starts."""
    departed = journeys.select(F.col("start_station_id").alias("station_id")).distinct()
    return lookup.frame.join(departed, "station_id", "left_anti").select(
        "station_id", "station_name", "lat", "lon"
    )


def ingest_reconciliation(classified: DataFrame, lookup: StationLookup) -> DataFrame:
    """One row accounting for every line as dropped, rejected, unmatched or reported.

    Lines are first counted per (status, start station); only those grouped
    counts meet the lookup.
    """
    groups = classified.groupBy("status", F.col("start_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("n")
    )
    known = lookup.join_side().select("station_id", F.lit(True).alias("_known"))
    joined = groups.join(known, "station_id", "left")
    status = F.col("status")
    known_flag = F.coalesce(F.col("_known"), F.lit(False))

    def total(cond=None):
        value = F.col("n") if cond is None else F.when(cond, F.col("n"))
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    return joined.agg(
        total().alias("input_lines"),
        total(status == DROPPED).alias("dropped_lines"),
        total(status == REJECTED).alias("rejected_lines"),
        total(status == VALID).alias("valid_journeys"),
        total((status == VALID) & known_flag).alias("reported_journeys"),
        total((status == VALID) & ~known_flag).alias("unmatched_journeys"),
    )


def file_quality_counts(classified: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per delivered file: lines, dropped lines, rejects and valid journeys.

    Every manifest file appears (zero counts when it has no lines), plus every
    file name found only among the lines (null depot).
    """
    status = F.col("status")
    per_file = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(status == DROPPED).alias("dropped_lines"),
        F.count_if(status == REJECTED).alias("rejected_lines"),
        F.count_if(status == VALID).alias("valid_journeys"),
    )
    files = manifest.select("file_name", "depot")
    joined = files.join(per_file, "file_name", "full")
    zero = F.lit(0).cast("bigint")
    counts = {c: F.coalesce(F.col(c), zero) for c in ("lines", "dropped_lines", "rejected_lines", "valid_journeys")}
    judged = counts["rejected_lines"] + counts["valid_journeys"]
    return joined.select(
        "file_name",
        "depot",
        *[v.alias(k) for k, v in counts.items()],
        F.when(judged > 0, counts["rejected_lines"] / judged).alias("reject_share"),
    )


def reject_reasons(typed: DataFrame) -> DataFrame:
    """Rejected lines counted by the first validation rule each one breaks."""
    reasons = count_by(typed.where(~F.col("is_valid")), F.col("reject_reason").alias("reason"), name="lines")
    return reasons.select(
        "reason", "lines", (F.col("lines") / F.sum("lines").over(Window.partitionBy())).alias("share")
    )


def repeated_rentals(journeys: DataFrame) -> DataFrame:
    """Rental ids carried by two or more valid journeys.

    ``distinct_lines`` 1 means exact repeats of one line; more means
    conflicting records under one id. Lines are compared by their 128-bit
    digests, so no line text is shuffled.
    """
    grouped = journeys.groupBy("rental_id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct(F.unhex(F.md5("value"))).alias("distinct_lines"),
        F.min("line_id").alias("first_line_id"),
    )
    return grouped.where(F.col("occurrences") >= 2)


def suspect_journeys(journeys: DataFrame) -> DataFrame:
    """Valid journeys with a negative duration or an end before the start.

    They stay valid and counted elsewhere; ``minutes`` is the signed whole
    minutes from start to end.
    """
    suspect = journeys.where((F.col("duration") < 0) | (F.col("end_ts") < F.col("start_ts")))
    return suspect.select(
        "line_id",
        "rental_id",
        "start_ts",
        "end_ts",
        "duration",
        minutes_between(F.col("start_ts"), F.col("end_ts")).alias("minutes"),
    )


def arrival_lateness(journeys: DataFrame) -> DataFrame:
    """How many whole days after a journey ends its line arrives, as a distribution.

    ``lateness_days`` is rounded down (negative when the line came before the
    end); ``cumulative_share`` is the share of valid journeys at most that late.
    The running share is taken over the per-day counts, one row per distinct
    day value.
    """
    micros = micros_between(F.col("end_ts"), F.col("received_at"))
    whole = micros - F.pmod(micros, F.lit(DAY_MICROS))
    days = F.call_function("div", whole, F.lit(DAY_MICROS)).cast("int")
    profile = count_by(journeys, days.alias("lateness_days"))
    running = Window.orderBy("lateness_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.sum("journeys").over(running) / F.sum("journeys").over(Window.partitionBy())
    return profile.select("lateness_days", "journeys", share.alias("cumulative_share"))


def duration_mismatches(journeys: DataFrame) -> DataFrame:
    """Valid journeys whose stated duration disagrees with their start and end times.

    Times carry whole minutes only, so a consistent duration lies within a
    minute either side of the clock difference; anything further off points
    to a clock or export error. ``gap_seconds`` is duration minus clock time.
    """
    minutes = minutes_between(F.col("start_ts"), F.col("end_ts"))
    gap = F.col("duration").cast("bigint") - minutes * 60
    with_gap = journeys.select(
        "line_id",
        "rental_id",
        "start_ts",
        "end_ts",
        "duration",
        minutes.alias("minutes"),
        gap.alias("gap_seconds"),
    )
    return with_gap.where(F.abs(F.col("gap_seconds")) >= 60)


def late_reported_journeys(journeys: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per delivered file: valid journeys that started before the file's period.

    Journeys are first counted per (file, start day), so the join with the
    manifest sees at most one row per file and day. Every manifest file
    appears; ``late_share`` is null for a file without valid journeys.
    """
    per_day = count_by(journeys, F.col("file_name"), F.col("start_ts").cast("date").alias("start_day"))
    files = manifest.select("file_name", "depot", "period_start")
    joined = files.join(per_day, "file_name", "left")
    late = F.col("start_day") < F.col("period_start")
    per_file = joined.groupBy("file_name", "depot", "period_start").agg(
        F.coalesce(F.sum("journeys"), F.lit(0)).cast("bigint").alias("valid_journeys"),
        F.coalesce(F.sum(F.when(late, F.col("journeys"))), F.lit(0)).cast("bigint").alias("late_journeys"),
        F.min("start_day").alias("earliest_start_day"),
    )
    share = F.when(F.col("valid_journeys") > 0, F.col("late_journeys") / F.col("valid_journeys"))
    return per_file.select(
        "file_name",
        "depot",
        "period_start",
        "valid_journeys",
        "late_journeys",
        share.alias("late_share"),
        "earliest_start_day",
    )


def route_imbalance(journeys: DataFrame) -> DataFrame:
    """Journeys each way between two different stations, for rebalancing bikes.

    One row per unordered pair of station ids (``station_a < station_b``) with
    at least one journey between them: ``a_to_b`` and ``b_to_a`` count each
    direction and ``imbalance`` is their difference (bikes drifting towards
    ``station_b`` when positive). Each journey is keyed by its pair and a
    direction flag, so a single aggregation does it; no self-join.
    """
    start, end = F.col("start_station_id"), F.col("end_station_id")
    forward = start < end
    keyed = journeys.where(start != end).select(
        F.least(start, end).alias("station_a"),
        F.greatest(start, end).alias("station_b"),
        forward.alias("_forward"),
    )
    pairs = keyed.groupBy("station_a", "station_b").agg(
        F.count_if(F.col("_forward")).alias("a_to_b"),
        F.count_if(~F.col("_forward")).alias("b_to_a"),
    )
    return pairs.select("*", (F.col("a_to_b") - F.col("b_to_a")).alias("imbalance"))


def hourly_station_balance(journeys: DataFrame) -> DataFrame:
    """Net flow of bikes per station and wall-clock hour, with the balance over the day.

    A departure counts in the hour it starts at its start station, an arrival
    in the hour it ends at its end station. ``running_balance`` sums
    ``net_flow`` from the first hour of the day up to this one, so a falling
    balance shows a station emptying. Counts are reduced to one row per
    (station, day, hour) before the running sum, so each window partition
    holds at most 24 rows however busy the station.
    """
    events = journeys.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("start_station_id").alias("station_id"),
                    F.col("start_ts").alias("at"),
                    F.lit(1).alias("departure"),
                    F.lit(0).alias("arrival"),
                ),
                F.struct(
                    F.col("end_station_id").alias("station_id"),
                    F.col("end_ts").alias("at"),
                    F.lit(0).alias("departure"),
                    F.lit(1).alias("arrival"),
                ),
            )
        )
    )
    hourly = events.groupBy(
        "station_id", F.col("at").cast("date").alias("day"), F.hour("at").alias("hour")
    ).agg(F.sum("departure").alias("departures"), F.sum("arrival").alias("arrivals"))
    net = F.col("arrivals") - F.col("departures")
    day_so_far = (
        Window.partitionBy("station_id", "day").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return hourly.select(
        "station_id",
        "day",
        "hour",
        "departures",
        "arrivals",
        net.alias("net_flow"),
        F.sum(net).over(day_so_far).alias("running_balance"),
    )
