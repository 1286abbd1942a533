import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from driftwatch.functions.parsing import cell_numbers, is_bad_cell, local_times, number_or_nan, to_local
from driftwatch.operators.daily_parts import daily_parts, in_large_batches
from driftwatch.operators.files import file_catalog
from driftwatch.operators.readings import daily_summary, reading_quarantine
from driftwatch.profiles import LOCAL_ZONE
from tests.builders import build_tables

DAY = dt.date(2025, 1, 5)


def _lines(cells, days):
    n = len(cells)
    return pa.RecordBatch.from_pydict({
        "path": pa.array(["a"] * n), "day": pa.array(days, pa.date32()),
        "day_time": pa.array([d and dt.datetime(2025, 1, 5, k % 24) for k, d in enumerate(days)], pa.timestamp("us")),
        "ts_bad": pa.array([d is None for d in days]), "cells": pa.array(cells, pa.list_(pa.string())),
        "probe_at": pa.array([[1, 2]] * n, pa.list_(pa.int32())),
        "lower_at": pa.array([[0]] * n, pa.list_(pa.int32())), "upper_at": pa.array([[1]] * n, pa.list_(pa.int32())),
    })


def test_lines_of_a_day_leave_a_task_as_one_row_per_measure():
    cells = [["t", "1", "4"], ["t", "3", "NA"], ["t", "ERR", "5"], ["t", "2"], None, ["t", "9", "9"]]
    (parts,) = daily_parts([_lines(cells * 500, [DAY, DAY, DAY, DAY, DAY, None] * 500)])
    rows = {(r["day"], r["place"]): r for r in parts.to_pylist()}
    assert len(rows) == parts.num_rows == 8
    low, high, pair = (rows[DAY, place] for place in (1, 2, 3))
    assert (low["n_rows"], low["n_values"], low["n_bad"], low["n_missing"]) == (2500, 1500, 500, 500)
    assert (low["t_mean"], low["t_min"], low["t_max"]) == (2.0, 1.0, 3.0)
    assert abs(low["t_var"] - 1000 / 1499) < 1e-12
    assert (high["n_values"], high["n_missing"], pair["n_values"], pair["t_mean"]) == (1000, 1500, 500, 3.0)
    assert rows[None, 0]["n_ts_bad"] == 500 and rows[None, 0]["first_local"] is None
    assert rows[DAY, 0]["n_values"] == 0 and rows[DAY, 0]["t_mean"] is None and rows[DAY, 0]["n_ts_bad"] == 0


def _tables(spark):
    return build_tables(spark, "c", {"site_1.csv": "timestamp,1 m,2 m\n2025-01-05 10:00:00,ERR,2\njunk,1,OVR"}, None)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_are_added_up_before_the_shuffle(spark):
    t = _tables(spark)
    plan = _plan(daily_summary(file_catalog(t.files), t.lines))
    assert "MapInArrow" in plan and "cells" not in plan[:plan.index("MapInArrow")]


def test_lists_of_places_are_not_sent_with_every_line(spark):
    t = _tables(spark)
    plan = _plan(daily_summary(file_catalog(t.files), t.lines))
    sent = plan[plan.index("MapInArrow"):].splitlines()[0]
    assert "places" in sent and "lower_at" not in sent


def test_lines_are_joined_to_large_batches():
    batches = [_lines([["t", str(k)]] * 3, [DAY] * 3) for k in range(5)]
    joined = list(in_large_batches(batches, 6))
    assert [b.num_rows for b in joined] == [6, 6, 3]
    assert [c for b in joined for c in b["cells"].to_pylist()] == [c for b in batches for c in b["cells"].to_pylist()]


def test_quarantine_reads_lines_once(spark):
    t = _tables(spark)
    quarantined = reading_quarantine(t.files, t.lines)
    # The listing and the lines.
    assert _plan(quarantined).count("Scan ExistingRDD") == 2
    assert sorted(tuple(r)[2:] for r in quarantined.collect()) == [
        (1, "1 m", "ERR", "bad_probe_value"), (2, "2 m", "OVR", "bad_probe_value"), (2, "timestamp", "junk", "bad_timestamp"),
    ]


def test_tasks_read_cells_and_times_as_spark_does(spark):
    texts = ["1", "+2.50", "-0.1e2", "1e400", "1.", ".5", " 1", "1\n", "ERR", "٣", "NaN", "NULL", "", None]
    numbers, bad = cell_numbers(pa.array(texts))
    read = spark.createDataFrame([(t,) for t in texts], "c string").select(number_or_nan(F.col("c")), is_bad_cell(F.col("c"))).collect()
    assert [None if np.isnan(x) and not b else str(x) for x, b in zip(numbers, bad)] == [None if x is None else str(x) for x, _ in read]
    assert bad.tolist() == [b for _, b in read]

    # Around both changes to and from daylight-saving time, before time zones, and far ahead.
    times = [
        "2024-11-03 09:59:59", "2024-11-03 10:00:00", "2025-03-09 10:59:59", "2025-03-09 11:00:00.5", "2060-07-01 00:00:00",
        "1967-04-01 12:00:00", "1900-08-20 21:59:35", "1900-08-20 21:59:36", "0001-03-01 00:00:00", None,
    ]
    utc = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    local = local_times(np.array([t or "NaT" for t in times], dtype="datetime64[us]"), LOCAL_ZONE)
    assert local.tolist() == [r[0] for r in utc.select(to_local(F.col("t"), LOCAL_ZONE)).collect()]


def test_timestamps_are_parsed_once(spark):
    t = _tables(spark)
    plan = _plan(daily_summary(file_catalog(t.files), t.lines))
    assert plan.count("as timestamp_ntz)") == 1 and "convert_timezone" not in plan
