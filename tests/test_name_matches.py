"""Matching of names by shared letter groups: misspellings, ties, and names that match nothing."""

from __future__ import annotations

from pedalstat.operators.names import station_name_matches
from pedalstat.operators.stations import load_station_lookup


def test_misspelt_tied_and_foreign_names(spark):
    stations = [(1, "Broad Street, Soho"), (2, "Broad Street, Soho"), (3, "High Street, Camden"), (4, "Ж-улица 7"), (5, "Ox")]
    lines = spark.createDataFrame([(n, f's_{i},"{name}",51.5,-0.1') for n, (i, name) in enumerate(stations)], "line_id long, value string")
    expected = {
        (3, "Broad Stret, Soho"): 1,
        (3, "BROAD STREET; soho!"): 1,
        (2, "..broad street soho"): 2,
        (1, "high  street camdem"): 3,
        (1, "ж улица"): 4,
        (1, "Street"): 1,
        (1, "Ox"): None,
        (1, "?!"): None,
        (2, "Kingsway, Holborn"): None,
    }
    conflicts = spark.createDataFrame(list(expected), "station_id int, journey_name string")
    found = station_name_matches(conflicts, load_station_lookup(lines)).collect()
    assert {(r.station_id, r.journey_name): r.likely_station_id for r in found} == expected
    names = dict(stations)
    assert all(r.likely_name == names.get(r.likely_station_id) for r in found)
    assert all((r.score is None) == (r.likely_station_id is None) for r in found)
