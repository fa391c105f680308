"""Physical plans: the properties that matter at scale.

- no Python evaluation anywhere in the journey path;
- the line split runs once per scanned line, even under a validity filter;
- header filter and column pruning reach the Parquet scan;
- counts aggregate partially before the exchange, and the station lookup is
  joined by broadcast after aggregation.
"""

from __future__ import annotations

import pytest

from pedalstat import queries
from pedalstat.functions.dates import LENIENT_DATE_PATTERN
from pedalstat.operators.aggregates import start_station_counts
from pedalstat.operators.ingest import JOURNEY_COLUMNS, ingest, valid_journeys
from pedalstat.operators.reports import station_report, station_flow_report
from pedalstat.operators.stations import load_station_lookup
from pedalstat.sources import tables


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def shuffled(df) -> list[set[str]]:
    """The columns that each shuffle of the plan passes on, last shuffle first."""
    nodes, found = [df._jdf.queryExecution().executedPlan().initialPlan()], []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            found.append({node.output().apply(i).name() for i in range(node.output().size())})
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return found


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def lines(spark, folder):
    return tables.read_table(spark, folder, tables.JOURNEY_LINES)


def test_no_python_in_journey_path(lines):
    plan = physical(start_station_counts(valid_journeys(ingest(lines))))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_split_runs_once_under_a_filter(lines):
    df = valid_journeys(ingest(lines)).select("start_station_id", "end_station_id")
    plan = optimized(df)
    assert plan.count("regexp_extract_all") == 1
    # Two date fields, each matched by the pattern exactly once.
    assert plan.count(LENIENT_DATE_PATTERN) == 2


def test_header_filter_and_pruning_reach_the_scan(lines):
    plan = physical(start_station_counts(valid_journeys(ingest(lines))))
    assert "StringStartsWith(value,Rental)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<value:string>" in scan


def test_partial_aggregation_before_exchange(lines):
    plan = physical(start_station_counts(valid_journeys(ingest(lines))))
    assert "partial_count" in plan
    assert plan.index("Exchange hashpartitioning") < plan.rindex("partial_count")


def test_report_joins_by_broadcast_after_aggregation(spark, folder, lines):
    lookup = load_station_lookup(tables.station_lines(spark, folder))
    for df in (station_report(valid_journeys(ingest(lines)), lookup),
               station_flow_report(valid_journeys(ingest(lines)), lookup)):
        df.collect()
        plan = physical(df)
        assert "BroadcastHashJoin" in plan
        assert "SortMergeJoin" not in plan
        assert plan.index("BroadcastHashJoin") < plan.index("HashAggregate")


def test_distinct_count_dedupes_before_counting(lines):
    from pedalstat.operators.aggregates import distinct_bikes_per_station

    plan = physical(distinct_bikes_per_station(valid_journeys(ingest(lines))))
    # A first aggregation keyed by (station, bike) spreads a hot station over
    # its bikes; only deduplicated pairs reach the per-station count.
    assert "partial_count(distinct" in plan
    assert plan.count("HashAggregate") >= 4


def test_broadcast_only_within_the_checked_size(spark, folder):
    from pedalstat.operators.stations import MAX_BROADCAST_STATIONS, StationLookup

    lookup = load_station_lookup(tables.station_lines(spark, folder))
    hinted = lookup.join_side()._jdf.queryExecution().logical().toString()
    assert "broadcast" in hinted.lower()
    too_big = StationLookup(lookup.frame, MAX_BROADCAST_STATIONS + 1).join_side()
    assert "broadcast" not in too_big._jdf.queryExecution().logical().toString().lower()


def test_pending_files_are_broadcast_to_the_line_scan(spark, folder, lines, tmp_path):
    from pedalstat.plans import incremental
    from pedalstat.sources.committed import CommitLog

    log = CommitLog(spark, str(tmp_path / "store"), incremental.FILE_LOG_SCHEMA)
    pending = incremental.find_pending(log, tables.extract_files(spark, folder), "day", None)
    assert pending.count <= incremental.MAX_BROADCAST_FILES
    hinted = incremental.pending_lines(lines, pending)._jdf.queryExecution().logical().toString()
    assert "broadcast" in hinted.lower()


def test_copying_does_not_shuffle(spark, folder):
    assert "Exchange" not in physical(queries.journey_copy(spark, folder))


def test_faulty_bikes_reads_the_lines_once(lines):
    from pedalstat.operators.fleet import faulty_bikes

    plan = physical(faulty_bikes(valid_journeys(ingest(lines))))
    assert plan.count("FileScan parquet") == 1
    # One shuffle of whole journeys, one of their times and stations, one of the sums per day.
    assert plan.count("Exchange hashpartitioning") == 3


def test_spells_are_shuffled_without_further_columns(lines):
    from pedalstat.operators.fleet import bike_use_sessions

    spell = {"bike_id", "spell_start", "spell_end"}
    assert shuffled(bike_use_sessions(valid_journeys(ingest(lines)))) == [
        spell | {"journeys"}, spell | {"day"}, set(JOURNEY_COLUMNS)
    ]


def test_bike_relocations_shuffles_times_once(lines):
    from pedalstat.operators.fleet import bike_relocations

    whole, *narrower = reversed(shuffled(bike_relocations(valid_journeys(ingest(lines)))))
    assert set(JOURNEY_COLUMNS) < whole
    assert ["start_ts" in columns for columns in narrower] == [True, False, False]
