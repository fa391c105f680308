"""Each query against its DuckDB reference statement over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
import pytest

from pedalstat import queries as Q
from pedalstat.plans import incremental, journey_table
from pedalstat.sql import available, reference_sql
from pedalstat.streaming import distinct, locations

TABLES = ("journey_lines", "station_lines", "extract_files")

SPARK_QUERIES = {
    "incremental_start_station_counts": incremental.incremental_start_station_counts_query,
    "restartable_file_ingest": incremental.restartable_file_ingest_query,
    "partitioned_journey_table": journey_table.partitioned_journey_table,
    "live_bike_locations": locations.live_bike_locations_query,
    "stream_distinct_lines": distinct.distinct_lines_query,
}


def _norm(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duck_rows(folder: str, name: str):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con.execute(reference_sql(name)).fetchall()


def test_every_statement_has_a_query():
    names = available()
    assert len(names) >= 25
    for name in names:
        assert name in SPARK_QUERIES or hasattr(Q, name)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, data_dir, sf, name):
    folder = str(data_dir / sf)
    query = SPARK_QUERIES.get(name) or getattr(Q, name)
    got = [tuple(r) for r in query(spark, folder).collect()]
    assert _multiset(got) == _multiset(duck_rows(folder, name))
