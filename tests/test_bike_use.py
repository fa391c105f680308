"""Spells of use against plain Python, with a placeholder bike and pauses of exactly an hour."""

from __future__ import annotations

import datetime as dt
import random

from pedalstat.operators.fleet import bike_use_sessions
from pedalstat.operators.ingest import ingest, valid_journeys


def plain_spells(journeys: set[tuple[int, dt.datetime, dt.datetime]]) -> list[tuple]:
    out: list[list] = []
    for bike, start, end in sorted(journeys):
        if out and out[-1][0] == bike and start < out[-1][2] + dt.timedelta(minutes=60):
            out[-1][2] = max(out[-1][2], end)
            out[-1][3] += 1
        else:
            out.append([bike, start, end, 1])
    return sorted(map(tuple, out))


def test_spells_match_plain_python(spark):
    rng = random.Random(2)
    first = dt.datetime(2025, 3, 29)
    journeys = set()
    for n in range(1500):
        # A third of all journeys carry the placeholder id 0.
        start = first + dt.timedelta(minutes=10 * rng.randrange(900))
        journeys.add((rng.choice([0, 1 + n % 30, 1 + n % 7]), start, start + dt.timedelta(minutes=rng.choice([0, 10, 60, 2000]))))
    day = "%d/%m/%Y %H:%M"
    lines = [f"{i},60,{bike},{end:{day}},6,End,{start:{day}},5,Start" for i, (bike, start, end) in enumerate(sorted(journeys))]
    backwards = f"x,60,1,{first:{day}},6,End,{first + dt.timedelta(days=1):{day}},5,Start"
    frame = spark.createDataFrame([(v,) for v in [*lines, *lines[:50], backwards]], "value string")
    found = bike_use_sessions(valid_journeys(ingest(frame))).collect()
    assert sorted(map(tuple, found)) == plain_spells(journeys)


def test_odd_lines_and_repeats(spark):
    # A journey that comes twice counts once; one that differs in a single text is another one.
    values = [
        None, "", "no journey",
        ",60,5,30/03/2025 01:10,6,End,30/03/2025 00:50,5,Start",
        ",60,5,30/03/2025 01:10,6,End,30/03/2025 00:50,5,Start",
        ",60,5,30/03/2025 01:10,6,,30/03/2025 00:50,5,Start",
        "x,60,5,30/03/2025 02:10,6,End,30/03/2025 02:10,5,Start",
        "y,60,5,30/03/2025 02:10,6,End,30/03/2025 02:10,5,Start",
        "z,60,7,30/03/2025 02:09,6,End,30/03/2025 02:10,5,Start",
    ]
    frame = spark.createDataFrame([(v,) for v in values], "value string")
    found = bike_use_sessions(valid_journeys(ingest(frame)))
    at = dt.datetime(2025, 3, 30)
    assert sorted(map(tuple, found.collect())) == [
        (5, at.replace(minute=50), at.replace(hour=1, minute=10), 2),
        (5, at.replace(hour=2, minute=10), at.replace(hour=2, minute=10), 2),
    ]
    assert bike_use_sessions(valid_journeys(ingest(frame.where("value is null")))).collect() == []
