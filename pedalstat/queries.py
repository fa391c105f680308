"""Named queries over a tables folder.

Each function takes ``(spark, folder)``, where ``folder`` holds the raw line
tables (see :mod:`pedalstat.sources.tables`), and returns a DataFrame. Queries
that are jobs with file outputs (copy, projection, counts, report, rejects,
typed table) run the job into a fresh work folder under the session's
checkpoint location and return what the job produced; the others are lazy
DataFrames. Queries that need the station lookup check the station file first
and fail on a bad or repeated station line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.operators import aggregates, fleet, importance, names, nearby, repair, reports
from pedalstat.operators.ingest import (
    JOURNEY_COLUMNS,
    classify_lines,
    drop_headers,
    ingest,
    invalid_lines,
    valid_journeys,
    with_fields,
)
from pedalstat.operators.ingest import ingest_counters as counters_of
from pedalstat.operators.stations import StationLookup, load_station_lookup
from pedalstat.operators.stations import station_line_check as line_problems
from pedalstat.plans import jobs
from pedalstat.session import new_work_folder
from pedalstat.sources import tables
from pedalstat.sources.lines import read_written_lines, write_rejects


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return valid_journeys(ingest(tables.journey_lines(spark, folder)))


def _lookup(spark: SparkSession, folder: str) -> StationLookup:
    return load_station_lookup(tables.station_lines(spark, folder))


def _count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read back ``station_id,count`` lines as (station_id, journeys, line)."""
    line = F.col("line")
    return read_written_lines(spark, path).select(
        F.substring_index(line, ",", 1).cast("int").alias("station_id"),
        F.substring_index(line, ",", -1).cast("bigint").alias("journeys"),
        line,
    )


def _report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read back ``id,name,lat,lon,count`` lines; the name may itself hold commas."""
    line = F.col("line")
    head = F.substring_index(line, ",", 1)
    tail = F.substring_index(line, ",", -3)
    name = F.expr("substring(line, length(substring_index(line, ',', 1)) + 2, "
                  "length(line) - length(substring_index(line, ',', 1)) - length(substring_index(line, ',', -3)) - 2)")
    return read_written_lines(spark, path).select(
        head.cast("int").alias("station_id"),
        name.alias("station_name"),
        F.substring_index(tail, ",", 1).cast("double").alias("lat"),
        F.substring_index(F.substring_index(tail, ",", 2), ",", -1).cast("double").alias("lon"),
        F.substring_index(line, ",", -1).cast("double").cast("bigint").alias("journeys"),
        line,
    )


# Ingestion and typing


def journey_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-dropped journey line split into its ordered fields."""
    lines = drop_headers(tables.journey_lines(spark, folder))
    return with_fields(lines).select("line_id", "fields")


def journey_typing(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-dropped journey line typed and validated, written as a Parquet table."""
    path = new_work_folder(spark, "journey_typing")
    jobs.run_typing(tables.journey_lines(spark, folder), path)
    return spark.read.parquet(path)


def journey_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid journey lines, verbatim, also written to a dead-letter text folder."""
    rejects = invalid_lines(ingest(tables.journey_lines(spark, folder)))
    write_rejects(rejects, new_work_folder(spark, "journey_rejects"))
    return rejects.select("line_id", F.col("value").alias("line"))


def ingest_counters(spark: SparkSession, folder: str) -> DataFrame:
    """One row: lines seen, added, discarded and valid."""
    return counters_of(ingest(tables.journey_lines(spark, folder)))


def reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per first broken rule, with their share of all rejects."""
    return reports.reject_reasons(ingest(tables.journey_lines(spark, folder)))


def file_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered extract file: lines, dropped, rejected and valid."""
    classified = classify_lines(tables.journey_lines(spark, folder))
    return reports.file_quality_counts(classified, tables.extract_files(spark, folder))


def repeated_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Rental ids carried by more than one valid journey."""
    return reports.repeated_rentals(_valid(spark, folder))


def suspect_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Valid journeys with a negative duration or an end before the start."""
    return reports.suspect_journeys(_valid(spark, folder))


def arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of whole days between a journey's end and its line's arrival."""
    return reports.arrival_lateness(_valid(spark, folder))


# The batch jobs, run into fresh work folders


def journey_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Copy every journey line to a text folder; return the copied lines.

    The lines are returned from the table rather than read back, because a
    text reader drops a byte-order mark that begins a file, and a copied line
    may begin with one.
    """
    lines = tables.read_table(spark, folder, tables.JOURNEY_LINES)
    jobs.run_copy(lines, new_work_folder(spark, "journey_copy"))
    return lines.select(F.col("value").alias("line"))


def journey_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Write the seven-field line of each valid journey; return the projected rows.

    The rows are stored as Parquet first, and the text is written from there, so
    the lines are parsed once and nothing stays cached.
    """
    rows = new_work_folder(spark, "journey_projection_rows")
    jobs.projected_journeys(tables.journey_lines(spark, folder)).write.parquet(rows)
    projected = spark.read.parquet(rows)
    jobs.write_projection(projected, new_work_folder(spark, "journey_projection"))
    return projected


def start_station_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``station_id,count`` lines per start station and read them back."""
    out = new_work_folder(spark, "start_station_counts")
    jobs.run_count(tables.journey_lines(spark, folder), out)
    return _count_lines(spark, out)


def audited_start_station_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, rejects and counters in one pass; returns the written count lines."""
    work = new_work_folder(spark, "audited_start_station_counts")
    jobs.run_audited_count(tables.journey_lines(spark, folder), f"{work}/counts", f"{work}/rejects")
    return _count_lines(spark, f"{work}/counts")


def station_report(spark: SparkSession, folder: str) -> DataFrame:
    """The station report job; returns the written report lines, parsed."""
    work = new_work_folder(spark, "station_report")
    jobs.run_station_report(
        tables.journey_lines(spark, folder),
        tables.station_lines(spark, folder),
        f"{work}/report",
        f"{work}/rejects",
    )
    return _report_lines(spark, f"{work}/report")


# Stations


def station_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The checked one-row-per-station lookup."""
    return _lookup(spark, folder).frame


def station_line_check(spark: SparkSession, folder: str) -> DataFrame:
    """Station lines that would stop the report, each with its first problem."""
    return line_problems(tables.station_lines(spark, folder)).select(
        "line_id", F.col("value").alias("line"), "problem"
    )


def station_flow_report(spark: SparkSession, folder: str) -> DataFrame:
    """Departures, arrivals and net flow per known station."""
    lookup = _lookup(spark, folder)
    return reports.station_flow_report(_valid(spark, folder), lookup)


def busiest_start_stations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k known stations with the most valid departures."""
    lookup = _lookup(spark, folder)
    return reports.busiest_start_stations(reports.station_report(_valid(spark, folder), lookup), k)


def unmatched_start_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Start station ids missing from the station file, with the journeys lost."""
    lookup = _lookup(spark, folder)
    return reports.unmatched_start_stations(_valid(spark, folder), lookup)


def stations_without_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Stations from which no valid journey starts."""
    lookup = _lookup(spark, folder)
    return reports.stations_without_departures(_valid(spark, folder), lookup)


def ingest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every journey line accounted as dropped, rejected, unmatched or reported."""
    lookup = _lookup(spark, folder)
    return reports.ingest_reconciliation(classify_lines(tables.journey_lines(spark, folder)), lookup)


# Journey counts


def end_station_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid journeys per end station, with ``station_id,count`` lines."""
    return aggregates.end_station_counts(_valid(spark, folder))


def route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid journeys per ordered (start, end) station pair."""
    return aggregates.route_counts(_valid(spark, folder))


def busiest_routes(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k busiest ordered station pairs."""
    return reports.busiest_routes(_valid(spark, folder), k)


def daily_start_station_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid journeys per start station and day."""
    return aggregates.daily_start_station_counts(_valid(spark, folder))


def hourly_departure_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Valid journeys per start station and hour of day."""
    return aggregates.hourly_departure_profile(_valid(spark, folder))


def bike_journey_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid journeys per bike."""
    return aggregates.bike_journey_counts(_valid(spark, folder))


def round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Valid journeys that return to their start station, per station."""
    return aggregates.round_trips(_valid(spark, folder))


def distinct_bikes_per_station(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct bikes per start station."""
    return aggregates.distinct_bikes_per_station(_valid(spark, folder))


def approx_bikes_per_station(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct bikes per start station, in bounded memory."""
    return aggregates.approx_bikes_per_station(_valid(spark, folder))


# Further data-quality checks of delivered extracts


def duration_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Valid journeys whose duration disagrees with their start and end times."""
    return reports.duration_mismatches(_valid(spark, folder))


def late_reported_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file, valid journeys that started before the file's period."""
    return reports.late_reported_journeys(_valid(spark, folder), tables.extract_files(spark, folder))


def route_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Journeys each way between every pair of stations, and the difference."""
    return reports.route_imbalance(_valid(spark, folder))


def journey_duration_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile journey duration per start station."""
    return aggregates.journey_duration_profile(_valid(spark, folder))


def hourly_station_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Net flow per station and hour, with the running balance over each day."""
    return reports.hourly_station_balance(_valid(spark, folder))


# Fleet, stations and deliveries over time


def deduplicated_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """One current record per rental, written as a Parquet table."""
    path = new_work_folder(spark, "deduplicated_journeys")
    fleet.deduplicated_journeys(_valid(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def bike_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """Journeys per station and day of bikes that a van must have brought there."""
    return fleet.bike_relocations(_valid(spark, folder))


def station_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Names in journeys that differ from the station file's name of the same station."""
    lookup = _lookup(spark, folder)
    return fleet.station_name_conflicts(_valid(spark, folder), lookup)


def delivery_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Files and journeys per depot and day, to find missing or doubled deliveries."""
    return fleet.delivery_coverage(_valid(spark, folder), tables.extract_files(spark, folder))


def station_quiet_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks or more in which a station that was in use saw no bike."""
    return fleet.station_quiet_spells(_valid(spark, folder), tables.extract_files(spark, folder))


def daily_fleet_peak(spark: SparkSession, folder: str) -> DataFrame:
    """The most bikes in use at the same time on each day, and when."""
    return fleet.daily_fleet_peak(_valid(spark, folder))


def departure_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Departures to expect per station and day, for the last 28 days that the files cover."""
    first_day = tables.extract_files(spark, folder).agg(F.date_sub(F.max("period_end"), 27)).first()[0]
    return fleet.departure_forecast(_valid(spark, folder), first_day)


def recovered_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Journeys of rejected lines that only needed repair, written as a Parquet table.

    Lines that stay invalid go verbatim to a text folder beside it.
    """
    path = new_work_folder(spark, "recovered_journeys")
    rejects = invalid_lines(ingest(tables.journey_lines(spark, folder))).select("line_id", "value")
    repair.repaired_journeys(rejects).write.parquet(f"{path}/repaired")
    repaired = spark.read.parquet(f"{path}/repaired")
    valid_journeys(repaired).select("line_id", *JOURNEY_COLUMNS).write.parquet(f"{path}/journeys")
    write_rejects(invalid_lines(repaired), f"{path}/rejects")
    return spark.read.parquet(f"{path}/journeys")


def bike_use_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Spells in which each bike was ridden without a pause of an hour."""
    return fleet.bike_use_sessions(_valid(spark, folder))


def nearby_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other stations of each station."""
    return nearby.nearby_stations(_lookup(spark, folder))


def station_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The share of time that an endless traveller along the journeys spends at each station."""
    return importance.station_importance(_valid(spark, folder), new_work_folder(spark, "station_importance"))


def station_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The station that each conflicting name most likely means.

    The conflicts are stored first, since matching reads them more than once.
    """
    lookup = _lookup(spark, folder)
    path = new_work_folder(spark, "station_name_matches")
    conflicts = fleet.station_name_conflicts(_valid(spark, folder), lookup)
    conflicts.select("station_id", "journey_name").write.parquet(path)
    return names.station_name_matches(spark.read.parquet(path), lookup)


def faulty_bikes(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes that riders brought straight back to the station they took them from."""
    return fleet.faulty_bikes(_valid(spark, folder))
