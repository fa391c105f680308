"""Station importance against the exact solution of its equations."""

from __future__ import annotations

import numpy as np
import pytest

from pedalstat import queries
from pedalstat.operators.importance import station_importance


def exact(routes: list[tuple[int, int]], follow: float = 0.85) -> dict[int, float]:
    ids = sorted({s for route in routes for s in route})
    moves = np.zeros((len(ids), len(ids)))
    for start, end in routes:
        moves[ids.index(start), ids.index(end)] += 1
    starts = moves.sum(axis=1, keepdims=True)
    moves = np.where(starts > 0, follow * moves / np.maximum(starts, 1) + (1 - follow) / len(ids), 1 / len(ids))
    # Shares that a step leaves as they are, and that sum to 1.
    equations = np.vstack([moves.T - np.eye(len(ids)), np.ones(len(ids))])
    shares = np.linalg.lstsq(equations, np.r_[np.zeros(len(ids)), 1], rcond=None)[0]
    return dict(zip(ids, shares, strict=True))


@pytest.mark.parametrize(
    "routes",
    [
        [(1, 1)],
        [(1, 2)],
        [(1, 2), (2, 1)] * 3 + [(3, 3)],
        # A ring that bikes leave for a station without departures, and one without arrivals.
        [(n, (n + 1) % 7) for n in range(7)] * 2 + [(3, -9), (50, 4), (50, 4), (50, 50)],
    ],
)
def test_matches_exact_shares(spark, scratch, routes):
    journeys = spark.createDataFrame(routes, "start_station_id int, end_station_id int")
    found = {r.station_id: r.importance for r in station_importance(journeys, str(scratch / "work")).collect()}
    assert found == pytest.approx(exact(routes), rel=1e-9)


def test_no_journeys(spark, scratch):
    journeys = spark.createDataFrame([], "start_station_id int, end_station_id int")
    assert station_importance(journeys, str(scratch / "work")).collect() == []


def test_whole_table(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    counts = queries.route_counts(spark, folder).collect()
    routes = [(r.start_station_id, r.end_station_id) for r in counts for _ in range(r.journeys)]
    found = {r.station_id: r.importance for r in queries.station_importance(spark, folder).collect()}
    assert found == pytest.approx(exact(routes), rel=1e-9)
    assert sum(found.values()) == pytest.approx(1)
