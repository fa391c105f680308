"""Moves by van against plain Python, with a placeholder bike, ties and repeated lines."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pedalstat.operators.fleet import bike_relocations
from pedalstat.operators.ingest import ingest, valid_journeys


def plain_relocations(journeys: dict[tuple, int]) -> list[tuple]:
    """From the smallest line id of each distinct (rental, bike, start, end, start station, end station)."""
    moved: Counter = Counter()
    left_at: dict[int, int] = {}
    in_order = sorted((start, end, line, bike, a, b) for (_, bike, start, end, a, b), line in journeys.items())
    for start, _, _, bike, a, b in in_order:
        if left_at.get(bike, a) != a:
            moved[a, start.date()] += 1
        left_at[bike] = b
    return sorted((station, day, n) for (station, day), n in moved.items())


def test_moves_match_plain_python(spark):
    rng = random.Random(3)
    first = dt.datetime(2025, 3, 28)
    day = "%d/%m/%Y %H:%M"
    journeys: dict[tuple, int] = {}
    # Lines without a journey change nothing.
    lines = [(-1, None), (-2, ""), (-3, "Rental Id,Duration"), (-4, "no journey"), (-5, ",,,,,,,,")]
    for n in range(2000):
        # A third of all journeys carry the placeholder id 0; few starts and rental ids make many ties and repeats.
        start = first + dt.timedelta(minutes=30 * rng.randrange(300))
        end = start + dt.timedelta(minutes=rng.choice([-1, 0, 20, 3000]))
        journey = (rng.choice(["", "a"]), rng.choice([0, 1 + n % 90, 1 + n % 7]), start, end, rng.choice([4, 4, 5]), rng.choice([4, 5]))
        line_id = rng.randrange(10**6) * 2000 + n
        journeys[journey] = min(line_id, journeys.get(journey, line_id))
        rental, bike, _, _, a, b = journey
        lines.append((line_id, f"{rental},60,{bike},{end:{day}},{b},End,{start:{day}},{a},Start"))
    frame = spark.createDataFrame(lines, "line_id long, value string")
    assert sorted(map(tuple, bike_relocations(valid_journeys(ingest(frame))).collect())) == plain_relocations(journeys)
    assert bike_relocations(valid_journeys(ingest(frame.where("line_id < 0")))).collect() == []
