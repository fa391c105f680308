"""Command line for the jobs: ``python -m pedalstat <job> [options]``, or
``spark-submit --py-files pedalstat.zip pedalstat/__main__.py <job> [options]``.

Every job takes its input and output locations as options and prints a JSON
line with its counters (or the number of rows it produced). Examples::

    python -m pedalstat station-report --source 'extracts/*.csv.gz' \\
        --stations stations.csv --output out/report --rejects out/rejects
    python -m pedalstat count --source extracts/ --output out/counts
    python -m pedalstat stream-report --source landing/ --format text \\
        --stations stations.csv --sink out/live --once
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pedalstat.plans import incremental, jobs
from pedalstat.session import with_recommended_conf
from pedalstat.sources.lines import read_extracts, read_lines
from pedalstat.streaming import jobs as streaming
from pedalstat.streaming import locations


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pedalstat", description="Bike-hire journey jobs on Spark.")
    sub = parser.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str, *options: str) -> argparse.ArgumentParser:
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--source", required=True, nargs="+", help="journey extract files, folders or globs")
        for option in options:
            p.add_argument(f"--{option}", required=True)
        p.add_argument("--overwrite", action="store_true", help="replace existing output folders")
        return p

    job("copy", "copy every line verbatim", "output")
    job("typing", "write the typed lines as a Parquet table", "output")
    job("projection", "write seven fields of each valid journey", "output")
    job("count", "count valid journeys per start station", "output")
    job("audited-count", "counts plus rejects and ingest counters", "output", "rejects")
    job("station-report", "counts joined to the station file, plus rejects and counters", "stations", "output", "rejects")

    for name, help_text in (
        ("update-counts", "merge delivered extract files into the stored start-station counts"),
        ("load-files", "append delivered extract files to the typed journey and reject tables"),
    ):
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--lines", required=True, help="text extracts, or a Parquet table of journey lines with file_name")
        p.add_argument("--format", default="parquet", choices=("text", "parquet"))
        p.add_argument("--manifest", required=True, help="Parquet table of delivered extract files")
        p.add_argument("--store", required=True, help="folder holding the stored table and its commit log")
        p.add_argument("--period", default="day", help="delivery period that forms one batch")
        p.add_argument("--periods-per-commit", type=int, default=None, help="commit after so many periods (default: once)")

    for name, help_text, extra in (
        ("stream-counts", "audited start-station counts over arriving journey files", ()),
        ("stream-report", "station report over arriving journey files", ("stations",)),
        ("stream-locations", "the station where each bike was last left, over arriving journey files", ()),
    ):
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--source", required=True, help="folder or glob where journey files land")
        p.add_argument("--format", default="text", choices=("text", "parquet"))
        p.add_argument("--sink", required=True, help="folder of the stored results")
        p.add_argument("--checkpoint", default=None, help="checkpoint folder (default: inside the sink)")
        p.add_argument("--once", action="store_true", help="process what has landed, then stop")
        p.add_argument("--interval", default="1 minute", help="micro-batch interval when running continuously")
        p.add_argument("--files-per-batch", type=int, help="most new files that one micro-batch reads")
        p.add_argument("--zone", help="time zone of the journeys' times, such as Europe/London (default: the session's)")
        for option in extra:
            p.add_argument(f"--{option}", required=True)
    p = sub.add_parser("stream-projection", help="append the seven-field row of each arriving valid journey")
    p.add_argument("--source", required=True, help="folder or glob where journey files land")
    p.add_argument("--format", default="text", choices=("text", "parquet"))
    p.add_argument("--output", required=True, help="Parquet folder of projected journeys")
    p.add_argument("--checkpoint", required=True, help="checkpoint folder")
    p.add_argument("--once", action="store_true", help="process what has landed, then stop")
    p.add_argument("--interval", default="1 minute", help="micro-batch interval when running continuously")
    p.add_argument("--files-per-batch", type=int, help="most new files that one micro-batch reads")

    for name, help_text in (
        ("stream-departures", "departures per start station and hour, written as windows close"),
        ("stream-flow", "departures, arrivals and net flow per station and hour, written as windows close"),
    ):
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--source", required=True, help="folder or glob where journey files land")
        p.add_argument("--format", default="text", choices=("text", "parquet"))
        p.add_argument("--output", required=True, help="Parquet folder of closed windows; journeys dated after their arrival go to OUTPUT-future")
        p.add_argument("--checkpoint", required=True, help="checkpoint folder")
        p.add_argument("--window", default="1 hour")
        p.add_argument("--lateness", default="30 days", help="how long a window waits for late journeys")
        p.add_argument("--once", action="store_true", help="process what has landed, then stop")
        p.add_argument("--interval", default="1 minute", help="micro-batch interval when running continuously")
        p.add_argument("--files-per-batch", type=int, help="most new files that one micro-batch reads")
        p.add_argument("--zone", help="time zone of the journeys' times, such as Europe/London (default: the session's)")
    return parser


def run(spark: SparkSession, argv: Sequence[str]) -> dict:
    """Run one job described by command-line arguments; returns what it reports."""
    args = _parser().parse_args(list(argv))
    if args.job in ("copy", "typing", "projection", "count", "audited-count", "station-report"):
        lines = read_lines(spark, args.source, parsed=args.job != "copy")
        if args.job == "copy":
            jobs.run_copy(lines, args.output, args.overwrite)
            return {"job": args.job, "output": args.output}
        if args.job == "typing":
            jobs.run_typing(lines, args.output, args.overwrite)
            return {"job": args.job, "output": args.output}
        if args.job == "projection":
            jobs.run_projection(lines, args.output, args.overwrite)
            return {"job": args.job, "output": args.output}
        if args.job == "count":
            return {"job": args.job, "elements_added": jobs.run_count(lines, args.output, args.overwrite)}
        if args.job == "audited-count":
            counters = jobs.run_audited_count(lines, args.output, args.rejects, args.overwrite)
            return {"job": args.job, **counters.as_dict()}
        stations = read_lines(spark, args.stations)
        counters = jobs.run_station_report(lines, stations, args.output, args.rejects, args.overwrite)
        return {"job": args.job, **counters.as_dict()}
    if args.job in ("update-counts", "load-files"):
        lines = read_extracts(spark, args.lines) if args.format == "text" else spark.read.parquet(args.lines)
        manifest = spark.read.parquet(args.manifest)
        if args.job == "update-counts":
            table = incremental.update_start_station_counts(lines, manifest, args.store, args.period, args.periods_per_commit)
            return {"job": args.job, "stations": table.count()}
        journeys, rejects = incremental.load_extract_files(lines, manifest, args.store, args.period, args.periods_per_commit)
        return {"job": args.job, "journeys": journeys.count(), "rejects": rejects.count()}
    stream = streaming.line_stream(
        spark, args.source, fmt=args.format, max_files_per_trigger=args.files_per_batch, zone=getattr(args, "zone", None)
    )
    trigger = {"availableNow": True} if args.once else {"processingTime": args.interval}
    if args.job == "stream-projection":
        streaming.start_journey_projection(stream, args.output, args.checkpoint, trigger).awaitTermination()
        return {"job": args.job, "journeys": spark.read.parquet(args.output).count()}
    if args.job in ("stream-departures", "stream-flow"):
        start = streaming.start_windowed_departures if args.job == "stream-departures" else streaming.start_station_flow
        apart = args.output.rstrip("/") + "-future", args.checkpoint.rstrip("/") + "-future"
        future = streaming.start_future_journeys(stream, *apart, trigger)
        start(stream, args.output, args.checkpoint, args.window, args.lateness, trigger).awaitTermination()
        future.awaitTermination()
        return {"job": args.job, "windows": spark.read.parquet(args.output).count()}
    if args.job == "stream-locations":
        locations.start_bike_locations(stream, args.sink, args.checkpoint, trigger).awaitTermination()
        return {"job": args.job, "future_journeys": locations.committed_future_journeys(spark, args.sink).count()}
    if args.job == "stream-counts":
        query = streaming.start_audited_counts(stream, args.sink, args.checkpoint, trigger)
    else:
        query = streaming.start_station_report(stream, read_lines(spark, args.stations), args.sink, args.checkpoint, trigger)
    query.awaitTermination()
    counters = streaming.committed_counters(spark, args.sink).first().asDict()
    return {"job": args.job, **counters}


def main(argv: Sequence[str] | None = None) -> None:
    spark = with_recommended_conf(SparkSession.builder.appName("pedalstat")).getOrCreate()
    print(json.dumps(run(spark, sys.argv[1:] if argv is None else argv)))


if __name__ == "__main__":
    main()
