"""The batch jobs end to end on small hand-traced extract and station files.

The journey and station lines below are made up for these tests; each line
exercises one rule (header variants, repeats, unpadded and rolled-over dates,
bad numbers, short rows, unknown stations).
"""

from __future__ import annotations

import gzip
from collections import Counter

import pytest

from pedalstat.operators.stations import StationFileError
from pedalstat.plans import jobs
from pedalstat.sources.lines import OutputExistsError

DIRTY_JOURNEYS = [
    "Rental Id,Duration,Bike Id",
    '1,300,10,05/03/2024 08:05,2,"Mill Lane, East",05/03/2024 08:00,1,"Oak Square, North"',
    "2,600,11,05/03/2024 09:10,3,Quay,05/03/2024 09:00,1,Oak",
    "2,600,11,05/03/2024 09:10,3,Quay,05/03/2024 09:00,1,Oak",
    "",
    "Rental9,60,12,05/03/2024 09:01,1,Oak,05/03/2024 09:00,2,Mill",
    "3,60,12,5/3/2024 9:01:59,1,Oak,5/3/2024 9:00:30,2,Mill,,",
    "x4,-60,+13,31/02/2024 10:00,1,,01/03/2024 24:60,002,",
    "5,120,14,05/03/2024 10:02,1,Oak,05/03/2024 10:00,99,Unknown",
    "6,120,15,05/03/2024 10:02,,,05/03/2024 10:00,1,Oak",
    "7, 120,15,05/03/2024 10:02,2,Mill,05/03/2024 10:00,1,Oak",
    "8,120.0,15,05/03/2024 10:02,2,Mill,05/03/2024 10:00,1,Oak",
    "9,120,2147483648,05/03/2024 10:02,2,Mill,05/03/2024 10:00,1,Oak",
    "10,120,15,2024-03-05 10:02,2,Mill,05/03/2024 10:00,1,Oak",
    "11,120,15,05/03/2024 10:02,2,Mill,05/03/2024 10:00,1",
    "12,120,15,05/03/2024 10:02,2,Mill Lane, East,05/03/2024 10:00,1,Oak",
    "rental id,duration",
]
REJECTED = DIRTY_JOURNEYS[9:]

STATIONS = [
    'Dock_1,"Oak Square, North",51.50,-0.125',
    "Dock_2_old,Mill Lane,51.25,-0.0005,ignored",
    "Dock_3,Quay,51,0",
]

BAD_STATION_LINES = [
    "id,name,lat,lon",
    "",
    "Dock_x,A,1,2",
    "Dock_4,A,north,2",
    "Dock_4,A,1",
    "Dock_3,Duplicate,1,2",
]


def write_text(path, lines, ending="\n", compress=False):
    data = ending.join(lines).encode("utf-8") + ending.encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    if compress:
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        path.write_bytes(data)
    return str(path)


def read_lines(spark, path) -> Counter:
    return Counter(r.value for r in spark.read.text(str(path)).collect())


@pytest.fixture(params=["lf", "crlf", "gz"])
def journey_source(request, scratch):
    if request.param == "lf":
        return write_text(scratch / "in" / "journeys.csv", DIRTY_JOURNEYS)
    if request.param == "crlf":
        return write_text(scratch / "in" / "journeys.csv", DIRTY_JOURNEYS, "\r\n")
    return write_text(scratch / "in" / "journeys.csv.gz", DIRTY_JOURNEYS, compress=True)


@pytest.fixture()
def station_source(scratch):
    return write_text(scratch / "stations" / "stations.csv", STATIONS)


def test_copy_keeps_every_line(spark, journey_source, scratch):
    jobs.copy_job(spark, journey_source, str(scratch / "copy"))
    assert read_lines(spark, scratch / "copy") == Counter(DIRTY_JOURNEYS)


def test_projection(spark, journey_source, scratch):
    jobs.projection_job(spark, journey_source, str(scratch / "proj"))
    assert read_lines(spark, scratch / "proj") == Counter(
        [
            "1,10,1,05/03/2024 08:00,05/03/2024 08:05,2,300",
            "2,11,1,05/03/2024 09:00,05/03/2024 09:10,3,600",
            "2,11,1,05/03/2024 09:00,05/03/2024 09:10,3,600",
            "3,12,2,05/03/2024 09:00,05/03/2024 09:01,1,60",
            "x4,13,2,02/03/2024 01:00,02/03/2024 10:00,1,-60",
            "5,14,99,05/03/2024 10:00,05/03/2024 10:02,1,120",
        ]
    )


def test_count_job(spark, journey_source, scratch):
    added = jobs.count_job(spark, journey_source, str(scratch / "counts"))
    assert read_lines(spark, scratch / "counts") == Counter(["1,3", "2,2", "99,1"])
    assert added == 14


def test_audited_count_job(spark, journey_source, scratch):
    counters = jobs.audited_count_job(spark, journey_source, str(scratch / "counts"), str(scratch / "rejects"))
    assert read_lines(spark, scratch / "counts") == Counter(["1,3", "2,2", "99,1"])
    assert read_lines(spark, scratch / "rejects") == Counter(REJECTED)
    assert counters.as_dict() == {
        "total_elements": 14,
        "elements_added": 14,
        "elements_discarded": 8,
        "elements_valid": 6,
    }


def test_station_report_job(spark, journey_source, station_source, scratch):
    counters = jobs.station_report_job(
        spark, journey_source, station_source, str(scratch / "report"), str(scratch / "rejects")
    )
    assert read_lines(spark, scratch / "report") == Counter(
        ["1,Oak Square, North,51.5,-0.125,3.0", "2,Mill Lane,51.25,-5.0E-4,2.0"]
    )
    assert read_lines(spark, scratch / "rejects") == Counter(REJECTED)
    assert counters.elements_valid == 6


@pytest.mark.parametrize("bad", BAD_STATION_LINES)
def test_bad_station_line_fails_before_output(spark, scratch, bad):
    journeys = write_text(scratch / "in" / "journeys.csv", DIRTY_JOURNEYS)
    stations = write_text(scratch / "stations" / "stations.csv", STATIONS + [bad])
    with pytest.raises(StationFileError):
        jobs.station_report_job(spark, journeys, stations, str(scratch / "report"), str(scratch / "rejects"))
    assert not (scratch / "report").exists()
    assert not (scratch / "rejects").exists()


def test_existing_output_is_refused_unless_overwriting(spark, scratch):
    journeys = write_text(scratch / "in" / "journeys.csv", DIRTY_JOURNEYS)
    out = scratch / "counts"
    jobs.count_job(spark, journeys, str(out))
    with pytest.raises(OutputExistsError):
        jobs.count_job(spark, journeys, str(out))
    jobs.count_job(spark, journeys, str(out), overwrite=True)
    assert read_lines(spark, out) == Counter(["1,3", "2,2", "99,1"])


def test_empty_and_all_invalid_inputs(spark, scratch, station_source):
    empty = write_text(scratch / "in" / "empty.csv", [])
    counters = jobs.audited_count_job(spark, empty, str(scratch / "c1"), str(scratch / "r1"))
    assert counters.as_dict() == dict.fromkeys(
        ["total_elements", "elements_added", "elements_discarded", "elements_valid"], 0
    )
    bad = write_text(scratch / "in" / "bad.csv", REJECTED)
    counters = jobs.station_report_job(spark, bad, station_source, str(scratch / "c2"), str(scratch / "r2"))
    assert read_lines(spark, scratch / "c2") == Counter()
    assert read_lines(spark, scratch / "r2") == Counter(REJECTED)
    assert counters.elements_discarded == len(REJECTED)


def test_globs_and_many_files(spark, scratch):
    write_text(scratch / "in" / "a.csv", DIRTY_JOURNEYS[:6])
    write_text(scratch / "in" / "b.csv", DIRTY_JOURNEYS[6:], compress=False)
    jobs.audited_count_job(spark, str(scratch / "in" / "*.csv"), str(scratch / "c"), str(scratch / "r"))
    assert read_lines(spark, scratch / "c") == Counter(["1,3", "2,2", "99,1"])


def test_typing_job_writes_a_table(spark, journey_source, scratch):
    jobs.typing_job(spark, journey_source, str(scratch / "typed"))
    typed = spark.read.parquet(str(scratch / "typed"))
    assert typed.count() == 14
    assert typed.where("is_valid").count() == 6
    assert typed.where("is_valid AND start_station_id = 99").first().end_station_id == 1


def test_written_lines_read_back_exactly(spark, scratch):
    from pedalstat.sources.lines import read_written_lines, write_lines

    # Made-up values with a carriage return, a tab and trailing blanks inside.
    values = ["a\rb", "tab\there", "  spaced  ", "", "Zoë,Ærø"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    write_lines(df, str(scratch / "out"))
    assert Counter(r.line for r in read_written_lines(spark, str(scratch / "out")).collect()) == Counter(values)
