"""The command line, driven in-process with the test session."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from zoneinfo import ZoneInfo

import pytest

from pedalstat.__main__ import run
from test_jobs import DIRTY_JOURNEYS, REJECTED, STATIONS, read_lines, write_text


def test_station_report_from_the_command_line(spark, scratch):
    source = write_text(scratch / "in" / "journeys.csv", DIRTY_JOURNEYS, "\r\n")
    stations = write_text(scratch / "stations.csv", STATIONS)
    out = run(spark, [
        "station-report", "--source", source, "--stations", stations,
        "--output", str(scratch / "report"), "--rejects", str(scratch / "rejects"),
    ])
    assert out == {"job": "station-report", "total_elements": 14, "elements_added": 14,
                   "elements_discarded": 8, "elements_valid": 6}
    assert read_lines(spark, scratch / "report") == Counter(
        ["1,Oak Square, North,51.5,-0.125,3.0", "2,Mill Lane,51.25,-5.0E-4,2.0"]
    )


def test_count_and_copy_from_the_command_line(spark, scratch):
    source = write_text(scratch / "in" / "journeys.csv", DIRTY_JOURNEYS)
    assert run(spark, ["count", "--source", source, "--output", str(scratch / "c")])["elements_added"] == 14
    run(spark, ["copy", "--source", source, "--output", str(scratch / "copy")])
    assert read_lines(spark, scratch / "copy") == Counter(DIRTY_JOURNEYS)


def test_stream_counts_from_the_command_line(spark, scratch):
    landing = scratch / "landing"
    write_text(landing / "a.csv", DIRTY_JOURNEYS[:8])
    write_text(landing / "b.csv", DIRTY_JOURNEYS[8:])
    out = run(spark, ["stream-counts", "--source", str(landing), "--sink", str(scratch / "sink"), "--once"])
    assert out["elements_valid"] == 6
    assert out["elements_discarded"] == len(REJECTED)
    out = run(spark, ["stream-projection", "--source", str(landing), "--output", str(scratch / "proj"),
                      "--checkpoint", str(scratch / "proj-ck"), "--once"])
    assert out["journeys"] == 6


def test_incremental_jobs_from_the_command_line(spark, data_dir, scratch):
    folder = data_dir / "odd"
    lines, manifest = str(folder / "journey_lines.parquet"), str(folder / "extract_files.parquet")
    store = str(scratch / "store")
    first = run(spark, ["update-counts", "--lines", lines, "--manifest", manifest, "--store", store, "--periods-per-commit", "2"])
    final = run(spark, ["update-counts", "--lines", lines, "--manifest", manifest, "--store", store])
    again = run(spark, ["update-counts", "--lines", lines, "--manifest", manifest, "--store", store])
    assert 0 < first["stations"] == final["stations"] == again["stations"]
    loaded = run(spark, ["load-files", "--lines", lines, "--manifest", manifest, "--store", str(scratch / "files")])
    assert loaded["journeys"] > 0 and loaded["rejects"] > 0


def test_windowed_streams_from_the_command_line(spark, scratch):
    landing = scratch / "landing"
    # Made-up journeys: two at 10:xx, then one at 13:00 that closes the 10:00 window.
    write_text(landing / "a.csv", [
        "1,60,7,05/03/2025 10:10,2,E,05/03/2025 10:05,1,S",
        "2,60,8,05/03/2025 10:40,1,E,05/03/2025 10:30,2,S",
        "3,60,9,05/03/2025 13:10,4,E,05/03/2025 13:00,3,S",
    ])
    for job in ("stream-departures", "stream-flow"):
        out = run(spark, [job, "--source", str(landing), "--output", str(scratch / job), "--checkpoint",
                          str(scratch / f"{job}-ck"), "--lateness", "1 hour", "--once"])
        assert out["windows"] == 2


def test_every_command_has_help(spark, capsys):
    commands = ["copy", "typing", "projection", "count", "audited-count", "station-report", "update-counts",
                "load-files", "stream-counts", "stream-report", "stream-projection", "stream-departures", "stream-flow"]
    for command in commands:
        with pytest.raises(SystemExit) as exit_info:
            run(spark, [command, "--help"])
        assert exit_info.value.code == 0
        assert "--" in capsys.readouterr().out


def test_text_extracts_load_once_and_alone(spark, scratch):
    extracts, manifest = scratch / "extracts", str(scratch / "manifest")
    extracts.mkdir()
    # Made-up journeys, and a broken archive that fails any job that opens it.
    line = "{},60,7,05/03/2025 10:10,{},End,05/03/2025 10:09,{},Start\n"
    (extracts / "a.csv").write_text(line.format(1, 5, 6) + "x\n")
    (extracts / "b.csv").write_text(line.format(2, 5, 6) + line.format(3, 6, 5))
    (extracts / "broken.csv.gz").write_bytes(b"no archive")

    def load(job: str, *names: str) -> dict:
        rows = [(name, dt.datetime(2025, 3, 6)) for name in names]
        spark.createDataFrame(rows, "file_name string, delivered_at timestamp_ntz").write.mode("overwrite").parquet(manifest)
        options = ["--lines", str(extracts), "--format", "text", "--manifest", manifest, "--store", str(scratch / job)]
        return run(spark, [job, *options])

    assert load("load-files", "a.csv") == {"job": "load-files", "journeys": 1, "rejects": 1}
    assert load("load-files", "a.csv", "b.csv") == {"job": "load-files", "journeys": 3, "rejects": 1}
    assert load("update-counts", "a.csv", "b.csv") == {"job": "update-counts", "stations": 2}


@pytest.mark.parametrize("fmt", ["stream-locations", "stream-departures"])
def test_recent_journeys_count_in_their_own_zone(spark, scratch, fmt):
    # Journeys that ended five minutes ago, on a clock hours ahead of the session's.
    zone = "Asia/Kolkata"
    now = dt.datetime.now(ZoneInfo(zone))
    start, end, later = (f"{now + dt.timedelta(minutes=m):%d/%m/%Y %H:%M}" for m in (-15, -5, 90))
    landing = scratch / "landing"
    landing.mkdir()
    (landing / "a.csv").write_text(f"1,60,7,{end},6,End,{start},5,Start\n2,60,8,{later},6,End,{later},5,Start\n")
    common = ["--source", str(landing), "--once", "--zone", zone, "--checkpoint", str(scratch / "ck")]
    if fmt == "stream-locations":
        assert run(spark, [fmt, *common, "--sink", str(scratch / "out")])["future_journeys"] == 1
    else:
        run(spark, [fmt, *common, "--output", str(scratch / "out")])
        future = spark.read.parquet(f"{scratch / 'out'}-future").collect()
        assert [r.rental_id for r in future] == ["2"]
