"""Distinct bikes from stored daily summaries, against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from pedalstat.operators.ingest import ingest, valid_journeys
from pedalstat.plans.bike_estimates import bike_summaries, estimated_bikes, update_bike_summaries
from pedalstat.sources import tables


def errors(found, exact) -> list[float]:
    """Each row's relative error; an error of one bike is none."""
    found, exact = ({tuple(r)[:-1]: r.bikes for r in frame.collect()} for frame in (found, exact))
    assert found.keys() == exact.keys()
    return [max(abs(found[k] - n) - 1, 0) / n for k, n in exact.items()]


def test_any_range_after_late_files_and_reruns(spark, data_dir, scratch):
    folder, store = str(data_dir / "sf0.01"), str(scratch / "store")
    lines, files = tables.journey_lines(spark, folder), tables.extract_files(spark, folder)
    late = F.crc32("file_name") % 4 == 0
    update_bike_summaries(lines, files.where(~late), store)
    update_bike_summaries(lines, files, store)
    stored = {p: p.stat().st_mtime_ns for p in (scratch / "store" / "days").rglob("*.parquet")}
    summaries = update_bike_summaries(lines, files, store)
    assert stored == {p: p.stat().st_mtime_ns for p in (scratch / "store" / "days").rglob("*.parquet")}
    assert summaries.groupBy("day", "station_id").count().where("count > 1").isEmpty()

    journeys = valid_journeys(ingest(lines)).join(files, "file_name", "left_semi").select(
        F.col("start_station_id").alias("station_id"), F.to_date("start_ts").alias("day"), "bike_id"
    ).cache()
    month = F.trunc("day", "month").alias("month")
    for days, keys in (("true", ["station_id", month]), ("day between '2025-02-10' and '2025-05-03'", ["station_id"]), ("true", [])):
        exact = journeys.where(days).groupBy(*keys).agg(F.count_distinct("bike_id").alias("bikes"))
        off = errors(estimated_bikes(summaries.where(days), *keys), exact)
        assert max(off, default=0) <= 0.1
        assert sum(off) <= 0.05 * len(off)


def test_late_file_rewrites_only_its_days(spark, scratch):
    rows = [("a", 1, 7), ("a", 2, 7), ("a", 2, 8), ("b", 2, 8), ("b", 2, 9), ("unlisted", 1, 5)]
    lines = spark.createDataFrame(
        [(f, f"r,60,{bike},{day}/03/2025 10:01,6,End,{day}/03/2025 10:00,5,Start") for f, day, bike in rows], "file_name string, value string"
    )
    files = spark.createDataFrame([("a",), ("b",)], "file_name string").withColumn("delivered_at", F.expr("timestamp_ntz'2025-04-01 00:00:00'"))
    store = scratch / "store"
    assert estimated_bikes(bike_summaries(spark, str(store)), "station_id").collect() == []
    update_bike_summaries(lines, files.where("file_name = 'a'"), str(store))
    first = set((store / "days").rglob("*.parquet"))
    update_bike_summaries(lines, files, str(store))
    new = set((store / "days").rglob("*.parquet")) - first
    assert {p.parent.name for p in new} == {"day=2025-03-02"}
    per_day = estimated_bikes(bike_summaries(spark, str(store)), "day").collect()
    assert {(r.day.day, r.bikes) for r in per_day} == {(1, 1), (2, 3)}
