"""Stops, crashes and reruns of the incremental and streaming jobs.

A stop is simulated by making the n-th commit raise, the way a killed job
would leave its last batch written but unrecorded.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pedalstat import queries as Q
from pedalstat.operators.aggregates import start_station_counts
from pedalstat.operators.ingest import ingest, valid_journeys
from pedalstat.operators.stations import load_station_lookup
from pedalstat.plans import incremental
from pedalstat.sources import tables
from pedalstat.sources.committed import BatchSink, CommitLog
from pedalstat.streaming import jobs as streaming
from pedalstat.streaming import locations


class Stop(RuntimeError):
    pass


def fail_on_commit(monkeypatch, n: int):
    """Make the n-th commit (1-based) of this test raise before it is recorded."""
    calls = {"n": 0}
    original = CommitLog.append

    def append(self, rows):
        calls["n"] += 1
        if calls["n"] == n:
            raise Stop(f"stopped at commit {n}")
        return original(self, rows)

    monkeypatch.setattr(CommitLog, "append", append)


def delivered(manifest, n: int):
    """The manifest as it was when its first n files had arrived."""
    return manifest.orderBy("delivered_at", "file_name").limit(n)


def rows(df, *cols) -> Counter:
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


@pytest.fixture(scope="module")
def odd(data_dir):
    return str(data_dir / "odd")


def test_incremental_counts_survive_stop_and_rerun(spark, odd, scratch, monkeypatch):
    lines, manifest = tables.journey_lines(spark, odd), tables.extract_files(spark, odd)
    store = str(scratch / "store")
    first = incremental.update_start_station_counts(lines, delivered(manifest, 2), store)
    assert rows(CommitLog(spark, store, incremental.COUNT_LOG_SCHEMA).read(), "file_name").total() == 2
    incremental.update_start_station_counts(lines, delivered(manifest, 3), store)
    assert rows(CommitLog(spark, store, incremental.COUNT_LOG_SCHEMA).read(), "file_name").total() == 3
    fail_on_commit(monkeypatch, 1)
    with pytest.raises(Stop):
        incremental.update_start_station_counts(lines, manifest, store)
    monkeypatch.undo()
    final = incremental.update_start_station_counts(lines, manifest, store)
    again = incremental.update_start_station_counts(lines, manifest, store)
    want = rows(Q.start_station_counts(spark, odd), "station_id", "journeys")
    assert rows(final, "station_id", "journeys") == want
    assert rows(again) == rows(final)
    assert first.count() > 0
    log = CommitLog(spark, store, incremental.COUNT_LOG_SCHEMA).read()
    assert log.groupBy("file_name").count().where("count > 1").count() == 0
    assert log.select("file_name").distinct().count() == manifest.count()


def test_cut_off_first_commit_is_ignored(spark, odd, scratch):
    lines, manifest = tables.journey_lines(spark, odd), tables.extract_files(spark, odd)
    store = scratch / "store"
    # What a writer killed during the first commit leaves behind.
    (store / "_commits" / "_temporary" / "0").mkdir(parents=True)
    (store / "data" / "_temporary" / "0").mkdir(parents=True)
    counts = incremental.update_start_station_counts(lines, manifest, str(store))
    want = rows(Q.start_station_counts(spark, odd), "station_id", "journeys")
    assert rows(counts, "station_id", "journeys") == want
    journeys, _ = incremental.load_extract_files(lines, manifest, str(scratch / "files"))
    assert journeys.count() > 0
    live = scratch / "live"
    (live / "_commits" / "_temporary" / "0").mkdir(parents=True)
    sink = streaming.AuditedCountSink(str(live))
    sink(lines, 0)
    assert rows(streaming.committed_counts(spark, str(live))) == rows(Q.start_station_counts(spark, odd))


def test_incremental_last_file(spark, odd, scratch):
    lines, manifest = tables.journey_lines(spark, odd), tables.extract_files(spark, odd)
    got = incremental.update_start_station_counts(lines, manifest, str(scratch / "s"))
    valid = valid_journeys(ingest(lines)).join(manifest, "file_name")
    want = valid.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.max(F.struct("delivered_at", "file_name")).file_name.alias("last_file")
    )
    assert rows(got, "station_id", "last_file") == rows(want)


def test_unlisted_files_are_ignored(spark, odd, scratch):
    lines = tables.journey_lines(spark, odd)
    manifest = tables.extract_files(spark, odd)
    listed = manifest.orderBy("file_name").limit(3)
    got = incremental.update_start_station_counts(lines, listed, str(scratch / "s"))
    kept = lines.join(listed.select("file_name"), "file_name", "left_semi")
    expected = start_station_counts(valid_journeys(ingest(kept)))
    assert rows(got, "station_id", "journeys") == rows(expected, "station_id", "journeys")


def test_file_ingest_survives_stop_and_rerun(spark, odd, scratch, monkeypatch):
    lines, manifest = tables.journey_lines(spark, odd), tables.extract_files(spark, odd)
    store = str(scratch / "store")
    incremental.load_extract_files(lines, delivered(manifest, 1), store)
    incremental.load_extract_files(lines, delivered(manifest, 3), store)
    fail_on_commit(monkeypatch, 1)
    with pytest.raises(Stop):
        incremental.load_extract_files(lines, manifest, store)
    monkeypatch.undo()
    journeys, rejects = incremental.load_extract_files(lines, manifest, store)
    typed = Q.journey_typing(spark, odd)
    assert rows(journeys.drop("file_name")) == rows(typed.where("is_valid").drop("is_valid"))
    assert rows(rejects, "line_id", "line") == rows(Q.journey_rejects(spark, odd))
    assert journeys.groupBy("line_id").count().where("count > 1").count() == 0


@pytest.fixture()
def chunked_lines(spark, odd, scratch):
    """The odd journey lines as several Parquet files, split by line id ranges."""
    path = str(scratch / "landing")
    tables.journey_lines(spark, odd).repartitionByRange(4, "line_id").sortWithinPartitions("line_id").write.parquet(
        path
    )
    return path


def test_streaming_counts_survive_crash_and_restart(spark, odd, chunked_lines, scratch, monkeypatch):
    root = str(scratch / "sink")
    stream = streaming.line_stream(spark, chunked_lines, max_files_per_trigger=1)
    fail_on_commit(monkeypatch, 3)
    query = streaming.start_audited_counts(stream, root, trigger={"availableNow": True})
    with pytest.raises(Exception):
        query.awaitTermination()
    monkeypatch.undo()
    stream = streaming.line_stream(spark, chunked_lines, max_files_per_trigger=1)
    streaming.start_audited_counts(stream, root, trigger={"availableNow": True}).awaitTermination()
    assert rows(streaming.committed_counts(spark, root)) == rows(Q.start_station_counts(spark, odd))
    assert rows(streaming.committed_rejects(spark, root)) == rows(Q.journey_rejects(spark, odd), "line")
    assert rows(streaming.committed_counters(spark, root)) == rows(Q.ingest_counters(spark, odd))
    assert CommitLog(spark, root, streaming.BATCH_LOG_SCHEMA).read().count() >= 4


def test_replayed_batch_is_not_counted_twice(spark, odd, scratch):
    root = str(scratch / "sink")
    sink = streaming.AuditedCountSink(root)
    lines = tables.journey_lines(spark, odd)
    middle = lines.agg(F.percentile_approx("line_id", 0.5)).first()[0]
    first, second = lines.where(F.col("line_id") <= middle), lines.where(F.col("line_id") > middle)
    sink.stage(first)
    sink(first, 0)
    sink(first, 0)
    sink(second, 1)
    assert rows(streaming.committed_counts(spark, root)) == rows(Q.start_station_counts(spark, odd))
    assert rows(streaming.committed_rejects(spark, root)) == rows(Q.journey_rejects(spark, odd), "line")


def test_bike_locations_survive_crash_and_restart(spark, odd, chunked_lines, scratch, monkeypatch):
    root = str(scratch / "sink")
    monkeypatch.setattr(BatchSink, "KEPT_SNAPSHOTS", 1)

    def run():
        stream = streaming.line_stream(spark, chunked_lines, max_files_per_trigger=1)
        locations.start_bike_locations(stream, root, trigger={"availableNow": True}).awaitTermination()

    with monkeypatch.context() as stopped:
        fail_on_commit(stopped, 3)
        with pytest.raises(Exception):
            run()
    run()
    run()
    lookup = load_station_lookup(tables.station_lines(spark, odd))
    assert rows(locations.committed_locations(spark, root, lookup)) == rows(locations.live_bike_locations_query(spark, odd))
    future = valid_journeys(ingest(tables.journey_lines(spark, odd))).where("end_ts > received_at")
    assert rows(locations.committed_future_journeys(spark, root), "line_id", "value") == rows(future, "line_id", "value")
    # One snapshot stays of each run, and that of the batch that was never committed.
    assert len(list((scratch / "sink" / "locations").iterdir())) == 3


def test_streaming_report_and_projection(spark, odd, chunked_lines, scratch):
    root = str(scratch / "report")
    stations = tables.station_lines(spark, odd)
    stream = streaming.line_stream(spark, chunked_lines, max_files_per_trigger=2)
    streaming.start_station_report(stream, stations, root, trigger={"availableNow": True}).awaitTermination()
    assert rows(streaming.committed_report(spark, root)) == rows(Q.station_report(spark, odd))

    out, ck = str(scratch / "proj"), str(scratch / "proj_ck")
    stream = streaming.line_stream(spark, chunked_lines, max_files_per_trigger=1)
    streaming.start_journey_projection(stream, out, ck, trigger={"availableNow": True}).awaitTermination()
    stream = streaming.line_stream(spark, chunked_lines, max_files_per_trigger=1)
    streaming.start_journey_projection(stream, out, ck, trigger={"availableNow": True}).awaitTermination()
    assert rows(spark.read.parquet(out)) == rows(Q.journey_projection(spark, odd))


def test_windowed_departures_close_after_lateness(spark, odd, chunked_lines, scratch):
    out, ck = str(scratch / "win"), str(scratch / "win_ck")
    stream = streaming.line_stream(spark, chunked_lines, max_files_per_trigger=1)
    streaming.start_windowed_departures(stream, out, ck, lateness="1 day", trigger={"availableNow": True}).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() > 0
    hourly = Q.journey_typing(spark, odd).where("is_valid").groupBy(
        F.col("start_station_id").alias("station_id"), F.date_trunc("hour", "start_ts").alias("window_start")
    ).count()
    joined = got.join(hourly, ["station_id", "window_start"], "left")
    assert joined.where(F.col("departures") > F.col("count")).count() == 0
    assert joined.where(F.col("count").isNull()).count() == 0
    assert got.where(F.timestamp_diff("MINUTE", "window_start", "window_end") != 60).count() == 0


def _journey_row(line_id: int, start: str, end: str, station: int):
    """One valid journey line; the values are made up for the test."""
    value = f"{line_id},60,7,{end},{station},End,{start},{station},Start"
    return (line_id, "made_up.csv", line_id, value, None)


def test_windows_close_after_lateness_and_late_rows_are_dropped(spark, scratch):
    landing = scratch / "landing"
    out, ck = str(scratch / "win"), str(scratch / "win_ck")
    schema = tables.JOURNEY_LINES_SCHEMA

    def deliver(name, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(landing / name))

    def run():
        stream = streaming.line_stream(spark, str(landing / "*"))
        streaming.start_windowed_departures(
            stream, out, ck, lateness="1 hour", trigger={"availableNow": True}
        ).awaitTermination()

    deliver("a", [
        _journey_row(1, "05/03/2025 10:05", "05/03/2025 10:09", 1),
        _journey_row(2, "05/03/2025 10:20", "05/03/2025 10:29", 1),
        _journey_row(3, "05/03/2025 12:30", "05/03/2025 12:40", 2),
    ])
    run()
    deliver("b", [
        _journey_row(4, "05/03/2025 10:40", "05/03/2025 10:50", 1),
        _journey_row(5, "05/03/2025 14:10", "05/03/2025 14:20", 3),
    ])
    run()
    got = {(r.station_id, r.window_start.hour, r.departures) for r in spark.read.parquet(out).collect()}
    # 10:00-11:00 closed after the first delivery (watermark 11:30), so the
    # 10:40 journey arriving later is too late; 12:00-13:00 closed after the
    # second delivery (watermark 13:10); 14:00-15:00 is still open.
    assert got == {(1, 10, 2), (2, 12, 1)}


def test_station_flow_windows(spark, scratch):
    landing = scratch / "landing"
    out, ck = str(scratch / "flow"), str(scratch / "flow_ck")
    schema = tables.JOURNEY_LINES_SCHEMA

    def deliver(name, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(landing / name))

    def run():
        stream = streaming.line_stream(spark, str(landing / "*"))
        streaming.start_station_flow(stream, out, ck, lateness="1 hour", trigger={"availableNow": True}).awaitTermination()

    # Made-up journeys: station 1 to 2 at 10:05-10:50, a round trip at 2 at
    # 10:30-10:40, and one at 13:00 (station 3 to 4) whose arrival moves the
    # watermark to 12:10, closing the 10:00 window.
    deliver("a", [
        (1, "made_up.csv", 1, "1,2700,7,05/03/2025 10:50,2,End,05/03/2025 10:05,1,Start", None),
        _journey_row(2, "05/03/2025 10:30", "05/03/2025 10:40", 2),
    ])
    deliver("b", [
        (3, "made_up.csv", 3, "3,600,7,05/03/2025 13:10,4,End,05/03/2025 13:00,3,Start", None),
    ])
    run()
    got = {(r.station_id, r.window_start.hour, r.departures, r.arrivals, r.net_flow)
           for r in spark.read.parquet(out).collect()}
    assert got == {(1, 10, 1, 0, -1), (2, 10, 1, 2, 1)}


def test_files_without_lines_load_cleanly(spark, odd, scratch):
    import datetime as dt

    lines, manifest = tables.journey_lines(spark, odd), tables.extract_files(spark, odd)
    # A made-up delivered file with no lines, delivered before all the others.
    empty = spark.createDataFrame(
        [("extracts/none/empty.csv", "none", dt.date(2024, 1, 1), dt.date(2024, 1, 7), dt.datetime(2024, 1, 8))],
        manifest.schema,
    )
    listed = manifest.unionByName(empty)
    store = str(scratch / "store")
    journeys, rejects = incremental.load_extract_files(lines, delivered(listed, 1), store)
    assert journeys.count() == 0 and rejects.count() == 0
    journeys, rejects = incremental.load_extract_files(lines, listed, store)
    typed = Q.journey_typing(spark, odd)
    assert rows(journeys.drop("file_name")) == rows(typed.where("is_valid").drop("is_valid"))
    counts = incremental.update_start_station_counts(lines, delivered(listed, 1), str(scratch / "counts"))
    assert counts.count() == 0


def test_rejects_keep_a_leading_byte_order_mark(spark, scratch):
    root = str(scratch / "sink")
    # A made-up header carrying a byte-order mark: a reject, kept byte for byte.
    marked = "\ufeffRental Id,Duration"
    batch = spark.createDataFrame([(1, marked)], "line_id long, value string")
    streaming.AuditedCountSink(root)(batch, 0)
    assert [r.line for r in streaming.committed_rejects(spark, root).collect()] == [marked]


def test_run_loads_and_commits_one_frozen_file_list(spark, odd, scratch, monkeypatch):
    lines, manifest = tables.journey_lines(spark, odd), tables.extract_files(spark, odd)
    store = scratch / "store"
    log = CommitLog(spark, str(store), incremental.FILE_LOG_SCHEMA)
    pending = incremental.find_pending(log, manifest, "day", 2)
    frozen = list((store / "pending").iterdir())
    assert len(frozen) == 1
    assert pending.files.count() == spark.read.parquet(str(frozen[0])).count() == 2
    incremental.load_extract_files(lines, delivered(manifest, 2), str(store))
    committed = {r.file_name for r in log.read().collect()}
    first_two = {r.file_name for r in manifest.orderBy("delivered_at", "file_name").limit(2).collect()}
    assert committed == first_two


def test_a_start_far_in_the_future_closes_no_window(spark, scratch):
    # Made-up journeys; the first one's year is mistyped.
    landing, out, ck = scratch / "landing", str(scratch / "win"), str(scratch / "win_ck")
    deliveries = [
        [_journey_row(1, "05/03/2205 10:05", "05/03/2205 10:09", 1)],
        [_journey_row(2, "05/03/2025 10:20", "05/03/2025 10:29", 1)],
        [_journey_row(3, "05/03/2025 14:20", "05/03/2025 14:29", 1)],
    ]
    for n, rows_of_file in enumerate(deliveries):
        spark.createDataFrame(rows_of_file, tables.JOURNEY_LINES_SCHEMA).coalesce(1).write.parquet(str(landing / str(n)))
        for start, where in ((streaming.start_windowed_departures, ""), (streaming.start_station_flow, "_flow")):
            stream = streaming.line_stream(spark, str(landing / "*"))
            start(stream, out + where, ck + where, lateness="1 hour", trigger={"availableNow": True}).awaitTermination()
        stream = streaming.line_stream(spark, str(landing / "*"))
        streaming.start_future_journeys(stream, out + "_f", ck + "_f", {"availableNow": True}).awaitTermination()
    assert [(r.window_start.hour, r.departures) for r in spark.read.parquet(out).collect()] == [(10, 1)]
    assert [r.window_start.hour for r in spark.read.parquet(out + "_flow").collect()] == [10]
    assert [r.start_ts.year for r in spark.read.parquet(out + "_f").collect()] == [2205]


def test_a_sink_refuses_another_checkpoint(spark, scratch):
    landing, sink = scratch / "landing", str(scratch / "sink")

    def deliver_and_run(name, checkpoint):
        row = _journey_row(1, "05/03/2025 10:20", "05/03/2025 10:29", 1)
        spark.createDataFrame([row], tables.JOURNEY_LINES_SCHEMA).coalesce(1).write.parquet(str(landing / name))
        stream = streaming.line_stream(spark, str(landing / "*"))
        streaming.start_audited_counts(stream, sink, str(scratch / checkpoint), {"availableNow": True}).awaitTermination()

    deliver_and_run("a", "first")
    with pytest.raises(ValueError, match="another checkpoint"):
        deliver_and_run("b", "second")
    deliver_and_run("c", "first")
    assert [r.journeys for r in streaming.committed_counts(spark, sink).collect()] == [3]


def test_a_backlog_in_several_commits_is_complete_and_resumes(spark, odd, scratch, monkeypatch):
    lines, manifest = tables.journey_lines(spark, odd), tables.extract_files(spark, odd)
    store = str(scratch / "store")
    log = CommitLog(spark, store, incremental.COUNT_LOG_SCHEMA)
    fail_on_commit(monkeypatch, 2)
    with pytest.raises(Stop):
        incremental.update_start_station_counts(lines, manifest, store, periods_per_commit=2)
    monkeypatch.undo()
    assert log.read().count() == 2
    counts = incremental.update_start_station_counts(lines, manifest, store, periods_per_commit=2)
    assert rows(counts, "station_id", "journeys") == rows(Q.start_station_counts(spark, odd), "station_id", "journeys")
    assert log.read().select("seq").distinct().count() == 3
    with pytest.raises(ValueError, match="at least one"):
        incremental.update_start_station_counts(lines, manifest, store, periods_per_commit=0)


def test_only_pending_files_are_scanned(spark, odd, scratch, capsys):
    # Lines partitioned by file: the filter on pending names picks the folders to read.
    by_file = str(scratch / "lines")
    tables.journey_lines(spark, odd).write.partitionBy("file_name").parquet(by_file)
    manifest = tables.extract_files(spark, odd)
    pending = incremental.find_pending(
        CommitLog(spark, str(scratch / "store"), incremental.FILE_LOG_SCHEMA), manifest, "day", 1
    )
    incremental.pending_lines(spark.read.parquet(by_file), pending).explain()
    (name,) = (r.file_name for r in pending.files.collect())
    scan = next(line for line in capsys.readouterr().out.splitlines() if "FileScan" in line)
    assert "PartitionFilters: [isnotnull(file_name" in scan
    assert name[:20] in scan
