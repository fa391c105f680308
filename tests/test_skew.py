"""Skewed input: one line repeated for a third of all rows, one station taking another third.

The lines are made up for the test. Results must stay exact; the plans keep
hot keys from reaching a single task as raw rows (see test_plans).
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

import rules
from pedalstat.operators import aggregates, reports
from pedalstat.operators.ingest import ingest, valid_journeys


def _line(i: int, bike: int, start: int, end: int) -> str:
    return f"{i},300,{bike},05/03/2025 10:{i % 60:02d},{end},End {end},05/03/2025 09:{i % 60:02d},{start},Start {start}"


@pytest.fixture(scope="module")
def skewed(spark):
    hot_copy = _line(1, 42, 5, 6)
    values = [hot_copy] * 1000
    values += [_line(10_000 + i, i % 97, 213, i % 50) for i in range(1000)]
    values += [_line(20_000 + i, i % 300, i % 40, (i * 7) % 40) for i in range(1000)]
    values += ["junk line", ""] * 50
    rows = [(i, v) for i, v in enumerate(values)]
    return values, spark.createDataFrame(rows, "line_id long, value string").repartition(6)


def test_counts_on_skewed_lines(skewed):
    values, lines = skewed
    typed = [rules.type_journey(v) for v in values if not rules.is_dropped(v)]
    valid = [t for t in typed if t is not None]
    journeys = valid_journeys(ingest(lines))

    want = Counter(t["start_station_id"] for t in valid)
    got = {r.station_id: r.journeys for r in aggregates.start_station_counts(journeys).collect()}
    assert got == dict(want)

    bikes = defaultdict(set)
    for t in valid:
        bikes[t["start_station_id"]].add(t["bike_id"])
    got = {r.station_id: r.bikes for r in aggregates.distinct_bikes_per_station(journeys).collect()}
    assert got == {k: len(v) for k, v in bikes.items()}

    repeated = {r.rental_id: (r.occurrences, r.distinct_lines) for r in reports.repeated_rentals(journeys).collect()}
    assert repeated == {"1": (1000, 1)}

    pairs = Counter((min(t["start_station_id"], t["end_station_id"]), max(t["start_station_id"], t["end_station_id"]))
                    for t in valid if t["start_station_id"] != t["end_station_id"])
    got = {(r.station_a, r.station_b): r.a_to_b + r.b_to_a for r in reports.route_imbalance(journeys).collect()}
    assert got == dict(pairs)
