"""Every named query against a brute-force computation over the same tables.

Runs on the small table folder and on the odd one (nulls, repeated rows and
repeated keys). Results compare as multisets; doubles to 12 significant digits.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

import expected as ex
from pedalstat import queries as Q

EXACT_QUERIES = [
    "journey_copy",
    "journey_fields",
    "journey_typing",
    "journey_projection",
    "start_station_counts",
    "audited_start_station_counts",
    "end_station_counts",
    "journey_rejects",
    "ingest_counters",
    "reject_reasons",
    "route_counts",
    "daily_start_station_counts",
    "hourly_departure_profile",
    "bike_journey_counts",
    "round_trips",
    "distinct_bikes_per_station",
    "busiest_routes",
    "repeated_rentals",
    "suspect_journeys",
    "arrival_lateness",
    "file_quality_counts",
    "station_line_check",
    "station_lookup",
    "station_report",
    "busiest_start_stations",
    "station_flow_report",
    "unmatched_start_stations",
    "stations_without_departures",
    "ingest_reconciliation",
    "duration_mismatches",
    "late_reported_journeys",
    "route_imbalance",
    "hourly_station_balance",
]

FOLDERS = ["sf0.001", "odd"]


def _norm(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, data_dir):
    folder = data_dir / request.param
    return (
        str(folder),
        ex.Journeys(folder),
        ex.Stations(folder),
        ex.load(folder, "extract_files"),
    )


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_brute_force(spark, tables, name):
    folder, journeys, stations, manifest = tables
    want = ex.expected(name, journeys, stations, manifest)
    query = getattr(Q, name)
    if want is Exception:
        with pytest.raises(Exception):
            query(spark, folder).collect()
        return
    got = [tuple(r) for r in query(spark, folder).collect()]
    assert _multiset(got) == _multiset(want)


def test_approx_bikes_within_error(spark, tables):
    folder, journeys, stations, manifest = tables
    exact = dict(ex.expected("distinct_bikes_per_station", journeys, stations, manifest))
    approx = {r.station_id: r.bikes for r in Q.approx_bikes_per_station(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.10
    assert sum(errors) / len(errors) <= 0.05
    assert min(approx.values()) >= 1


def test_query_columns(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    schema = Q.journey_typing(spark, folder).schema
    assert [f.name for f in schema] == [
        "line_id", "rental_id", "duration", "bike_id", "end_ts", "end_station_id",
        "end_station_name", "start_ts", "start_station_id", "start_station_name", "is_valid",
    ]
    assert schema["end_ts"].dataType.typeName() == "timestamp_ntz"
    assert schema["duration"].dataType.typeName() == "integer"
    report = Q.station_report(spark, folder).schema
    assert [(f.name, f.dataType.simpleString()) for f in report] == [
        ("station_id", "int"), ("station_name", "string"), ("lat", "double"),
        ("lon", "double"), ("journeys", "bigint"), ("line", "string"),
    ]


def test_duration_profile_within_rank_error(spark, tables):
    folder, journeys, stations, manifest = tables
    durations = {}
    for _, t in journeys.valid:
        durations.setdefault(t["start_station_id"], []).append(t["duration"])
    got = {r.station_id: r for r in Q.journey_duration_profile(spark, folder).collect()}
    assert got.keys() == durations.keys()
    for station, values in durations.items():
        values.sort()
        row = got[station]
        assert row.journeys == len(values)
        for q, value in ((0.5, row.median_duration), (0.9, row.p90_duration)):
            # The estimate is a value of the station whose rank is within the
            # sketch's error (well under one journey at these sizes) of q.
            assert value in values
            below = sum(1 for v in values if v < value)
            at_most = sum(1 for v in values if v <= value)
            target = q * len(values)
            assert below - 1 <= target <= at_most + 1


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from pedalstat.operators import aggregates, reports
    from pedalstat.operators.ingest import classify_lines, ingest, valid_journeys
    from pedalstat.sources import tables as source_tables

    lines = source_tables.read_table(spark, str(data_dir / "odd"), source_tables.JOURNEY_LINES)
    layouts = [lines.coalesce(1), lines.repartition(7), lines.orderBy(F.rand(seed=3)).repartition(3)]

    def results(df):
        valid = valid_journeys(ingest(df))
        return (
            _multiset(aggregates.start_station_counts(valid).collect()),
            _multiset(aggregates.distinct_bikes_per_station(valid).collect()),
            _multiset(reports.repeated_rentals(valid).collect()),
            _multiset(classify_lines(df).groupBy("status").count().collect()),
        )

    first = results(layouts[0])
    for layout in layouts[1:]:
        assert results(layout) == first
