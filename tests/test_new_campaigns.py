"""Depths for a campaign without a survey, and loggers whose clock is wrong."""

import numpy as np
import pytest

from driftwatch.operators.clocks import clock_check, hourly_temperatures
from driftwatch.operators.files import file_catalog
from driftwatch.sources.tables import SensorTables
from tests.builders import  build_tables


def _together(*tables):
    parts = zip(*[(t.files, t.lines, t.survey, t.reference) for t in tables])
    joined = [first.unionByName(second) for first, second in parts]
    return SensorTables(files=joined[0], lines=joined[1], survey=joined[2], reference=joined[3])


def _logger(course, ahead, cells=lambda t: f"{t:.3f}"):
    """A made-up logger whose clock is some hours ahead; its lower probe and an impossible reading don't count."""
    lines = ["timestamp,0 m,1.5 m", "2024-12-01 00:10:00,0,-999"]
    for hour, temp in enumerate(course):
        at = hour + ahead + 24
        lines.append(f"2024-12-{1 + at // 24:02d} {at % 24:02d}:30:00,{hour % 2},{cells(temp)}")
    return "\n".join(lines)


def test_clock_offsets_are_found(spark):
    course = 5 * np.sin(np.arange(200) / 24 * 2 * np.pi) + np.random.default_rng(1).normal(size=200).cumsum()
    files = {f"site_{i}.csv": _logger(course, 0) for i in range(4)}
    files |= {"site_8.csv": _logger(course, 8), "site_9.csv": _logger(course, -3), "site_10.csv": _logger(course, 0, lambda t: "1")}
    files["site_11.csv"] = _logger(course[:40], 0)
    tables = build_tables(spark, "c", files, None)
    hourly = hourly_temperatures(file_catalog(tables.files), tables.lines)
    found = {r.path.split("_")[-1]: r for r in clock_check(hourly).collect()}
    # A constant course and one of under 48 hours can't be compared.
    assert {name: r.lag_hours for name, r in found.items()} == {f"{i}.csv": lag for i, lag in [(0, 0), (1, 0), (2, 0), (3, 0), (8, 8), (9, -3)]}
    assert found["8.csv"].correlation > found["8.csv"].correlation_unshifted
    assert found["0.csv"].correlation == pytest.approx(found["0.csv"].correlation_unshifted)
    assert found["9.csv"].n_hours >= 190
    assert clock_check(hourly.where("path like '%site_1.csv'")).count() == 0
