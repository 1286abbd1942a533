"""Time differences in another session time zone."""

import datetime as dt

from pyspark.sql import functions as F

from driftwatch.operators.readings import local_day_hours, seconds_between


def test_differences_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    days = [dt.date(2024, 11, 2), dt.date(2024, 11, 3), dt.date(2025, 3, 8), dt.date(2025, 3, 9)]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Anchorage")
        hours = spark.createDataFrame([(d,) for d in days], "day date").select("day", local_day_hours(F.col("day")))
        assert [h for _, h in sorted(hours.collect())] == [24, 25, 24, 23]
        at = [F.lit(t).cast("timestamp_ntz") for t in ("2024-11-03 00:30:00", "2024-11-03 03:30:00.5")]
        assert spark.range(1).select(seconds_between(*at)).first()[0] == 10800.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
