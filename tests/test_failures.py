"""Station-file failures seen through the named queries, and input spreading."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pedalstat import queries as Q
from pedalstat.operators.stations import StationFileError
from pedalstat.sources import tables
from pedalstat.sources.lines import spread

STATION_QUERIES = [
    "station_lookup",
    "station_report",
    "busiest_start_stations",
    "station_flow_report",
    "unmatched_start_stations",
    "stations_without_departures",
    "ingest_reconciliation",
]


@pytest.fixture(scope="module")
def broken_folder(spark, data_dir, tmp_path_factory):
    """The small tables with one station line repeated under a new line id."""
    src = str(data_dir / "sf0.001")
    folder = tmp_path_factory.mktemp("broken")
    tables.read_table(spark, src, tables.JOURNEY_LINES).write.parquet(str(folder / "journey_lines.parquet"))
    stations = tables.station_lines(spark, src)
    repeat = stations.orderBy("line_id").limit(1).withColumn("line_id", F.col("line_id") + 1_000_000)
    stations.unionByName(repeat).write.parquet(str(folder / "station_lines.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", STATION_QUERIES)
def test_station_queries_fail_on_a_repeated_station(spark, broken_folder, name):
    with pytest.raises(StationFileError, match="repeated_id"):
        getattr(Q, name)(spark, broken_folder).collect()


def test_line_check_lists_both_copies(spark, broken_folder):
    rows = Q.station_line_check(spark, broken_folder).collect()
    assert len(rows) == 2
    assert {r.problem for r in rows} == {"repeated_id"}
    assert rows[0].line == rows[1].line


def test_journey_queries_do_not_need_the_station_file(spark, broken_folder):
    assert Q.ingest_counters(spark, broken_folder).first().total_elements > 0


def test_spread_only_reshuffles_small_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    small = spark.range(100).coalesce(1)
    assert spread(small).rdd.getNumPartitions() == cores
    large = spark.range(1000).repartition(cores)
    same = spread(large)
    assert same is large
