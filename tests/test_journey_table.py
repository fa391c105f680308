"""The journey table by day: which files a load touches, and stops and reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pedalstat.plans.journey_table import journey_table, update_journey_table
from pedalstat.sources.committed import CommitLog

LINES = "file_name string, line_id long, value string, received_at timestamp_ntz"
FILES = "file_name string, delivered_at timestamp_ntz"


def line(rental: int, day: int, station: int = 5) -> str:
    return f"{rental},60,7,{day:02}/03/2025 10:01,6,End,{day:02}/03/2025 10:00,{station},Start"


@pytest.fixture()
def deliveries(spark):
    rows = [
        ("a", 1, line(1, 1), 1), ("a", 2, line(2, 2), 1), ("a", 3, line(3, 3), 1), ("a", 4, "Rental Id,junk", 1),
        ("b", 5, line(2, 4), 2), ("b", 6, line(4, 2), 2), ("b", 7, "bad", 2),
        ("unlisted", 8, line(9, 1), 3),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_id long, value string, day int")
    lines = lines.select("file_name", "line_id", "value", F.expr("timestamp_ntz'2025-04-01 00:00:00' + make_interval(0, 0, 0, day)").alias("received_at"))
    files = lines.where("file_name <> 'unlisted'").groupBy("file_name").agg(F.max("received_at").alias("delivered_at"))
    return lines, files


def day_files(store) -> dict:
    return {str(p.relative_to(store)): p.stat().st_mtime_ns for p in (store / "days").rglob("*.parquet")}


def found(spark, store) -> list:
    return sorted((r.rental_id, r.day.day, r.line_id) for r in journey_table(spark, str(store)).collect())


def test_late_file_rewrites_only_its_days(spark, deliveries, scratch, monkeypatch):
    lines, files = deliveries
    store = scratch / "store"
    assert journey_table(spark, str(store)).collect() == []
    update_journey_table(lines, files.where("file_name = 'a'"), str(store))
    assert found(spark, store) == [("1", 1, 1), ("2", 2, 2), ("3", 3, 3)]
    first = day_files(store)

    def stop(self, rows):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as stopped:
        stopped.setattr(CommitLog, "append", stop)
        with pytest.raises(RuntimeError):
            update_journey_table(lines, files, str(store))
    assert found(spark, store) == [("1", 1, 1), ("2", 2, 2), ("3", 3, 3)]

    update_journey_table(lines, files, str(store))
    # Rental 2 moved from the second to the fourth, where a new day begins.
    assert found(spark, store) == [("1", 1, 1), ("2", 4, 5), ("3", 3, 3), ("4", 2, 6)]
    second = day_files(store)
    assert first.items() <= second.items()
    assert {name.split("day=")[1][:10] for name in second.keys() - first.keys()} == {"2025-03-02", "2025-03-04"}
    update_journey_table(lines, files, str(store))
    assert day_files(store) == second


def test_one_period_per_commit_gives_the_same_table(spark, deliveries, scratch):
    lines, files = deliveries
    update_journey_table(lines, files, str(scratch / "one"), periods_per_commit=1)
    update_journey_table(lines, files, str(scratch / "all"))
    assert found(spark, scratch / "one") == found(spark, scratch / "all")
