"""False starts at the edges of the rule, and whole histories against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

from pedalstat.operators.fleet import faulty_bikes
from pedalstat.operators.ingest import ingest, valid_journeys


def test_runs_and_limits(spark):
    first = dt.datetime(2025, 3, 30, 0, 50)
    # Bike, minutes until the start, minutes of use, start and end station.
    journeys = [
        (1, 0, 5, 4, 4), (1, 8, 0, 4, 4), (1, 70, 3, 4, 4), (1, 80, 6, 4, 4), (1, 90, 1, 4, 4), (1, 200, 2, 4, 5), (1, 300, 20, 5, 5),
        (2, 0, 9, 4, 4), (2, 10, 2, 9, 9),
        (3, 0, 6, 4, 4), (3, 10, -1, 4, 4), (3, 20, 1, 4, 5),
    ]
    day = "%d/%m/%Y %H:%M"
    lines = []
    for n, (bike, at, used, start, end) in enumerate(journeys):
        began = first + dt.timedelta(minutes=at)
        lines.append((n, f"{n},60,{bike},{began + dt.timedelta(minutes=used):{day}},{end},End,{began:{day}},{start},Start"))
    repeated = [(100 + n, value) for n, value in lines]
    frame = spark.createDataFrame([*lines, *repeated], "line_id long, value string")
    found = sorted(map(tuple, faulty_bikes(valid_journeys(ingest(frame))).collect()))
    assert found == [
        (1, 7, 4, 3, first + dt.timedelta(minutes=90), 4, 2),
        (2, 2, 1, 1, first + dt.timedelta(minutes=10), 9, 0),
    ]


def plain_faulty(journeys: dict[tuple, int]) -> list[tuple]:
    """From the smallest line id of each distinct (rental, bike, start, end, start station, end station)."""
    found = []
    in_order = sorted((bike, start, end, line, a, b) for (_, bike, start, end, a, b), line in journeys.items())
    for bike, rows in groupby(in_order, key=lambda r: r[0]):
        rows = list(rows)
        false = [a == b and dt.timedelta(0) <= end - start <= dt.timedelta(minutes=5) for _, start, end, _, a, b in rows]
        if any(false):
            last = max(i for i, f in enumerate(false) if f)
            longest = max(len(list(run)) for f, run in groupby(false) if f)
            found.append((bike, len(rows), sum(false), longest, rows[last][1], rows[last][4], len(rows) - 1 - last))
    return found


def test_histories_match_plain_python(spark):
    rng = random.Random(5)
    first = dt.datetime(2025, 3, 28)
    day = "%d/%m/%Y %H:%M"
    journeys: dict[tuple, int] = {}
    # Lines without a journey change nothing.
    lines = [(-1, None), (-2, ""), (-3, "Rental Id,Duration"), (-4, "no journey"), (-5, ",,,,,,,,")]
    for n in range(2000):
        # A third of all journeys carry the placeholder id 0; few starts and rental ids make many ties and repeats.
        start = first + dt.timedelta(minutes=30 * rng.randrange(300))
        end = start + dt.timedelta(minutes=rng.choice([-1, 0, 5, 5, 6]))
        journey = (rng.choice(["", "a"]), rng.choice([0, 1 + n % 90, 1 + n % 7]), start, end, rng.choice([4, 4, 5]), 4)
        line_id = rng.randrange(10**6) * 2000 + n
        journeys[journey] = min(line_id, journeys.get(journey, line_id))
        rental, bike, _, _, a, b = journey
        lines.append((line_id, f"{rental},60,{bike},{end:{day}},{b},End,{start:{day}},{a},Start"))
    frame = spark.createDataFrame(lines, "line_id long, value string")
    found = faulty_bikes(valid_journeys(ingest(frame))).collect()
    assert sorted(map(tuple, found)) == plain_faulty(journeys)
    assert faulty_bikes(valid_journeys(ingest(frame.where("line_id < 0")))).collect() == []
