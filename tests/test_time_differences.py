"""Time differences across hours that the session's time zone skips, and on old dates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pedalstat.operators.reports import arrival_lateness, duration_mismatches, suspect_journeys


@pytest.mark.parametrize("zone", ["UTC", "Europe/London"])
def test_differences_ignore_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Made-up journeys around 01:30 on the day that clocks go forward.
        times = [(1, "2025-03-30 02:10:00", "2025-03-30 01:50:00", -1200), (2, "2025-03-30 00:50:00", "2025-03-30 02:10:00", 4800)]
        journeys = spark.createDataFrame(times, "line_id long, s string, e string, duration int").select(
            "line_id", F.lit("r").alias("rental_id"), F.col("s").cast("timestamp_ntz").alias("start_ts"),
            F.col("e").cast("timestamp_ntz").alias("end_ts"), "duration",
        )
        assert [r.minutes for r in suspect_journeys(journeys).collect()] == [-20]
        assert duration_mismatches(journeys).collect() == []
        old = spark.sql("select timestamp_ntz'0017-01-01 00:00:01' end_ts, timestamp_ntz'2025-01-01 00:00:00.9' received_at")
        assert [r.lateness_days for r in arrival_lateness(old).collect()] == [733406]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
