"""Loggers whose clock or time zone is wrong, found by comparing their temperature course with the others'.

Air temperature rises and falls at the same time at all loggers of a campaign.
A logger whose course fits the others best when moved by some hours has a clock
that is off by as many hours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.parsing import parse_decimal
from driftwatch.operators.files import SENSOR_ROLE
from driftwatch.operators.readings import parsed_lines
from driftwatch.profiles import ABSOLUTE_ZERO_C

CLOCK_SCHEMA = "campaign string, path string, lag_hours int, correlation double, n_hours long, correlation_unshifted double"
# Correlations closer than this are equal, and a course that varies less is constant.
TOLERANCE = 1e-9


def hourly_temperatures(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """``campaign``, ``path``, ``hour`` since 1970 in UTC and ``temp``, the mean at each sensor file's highest probe.

    Of probes at equal heights the first in the header counts.  Readings below
    absolute zero are left out.
    """
    with_height = F.filter("probes", lambda p: p["height"].isNotNull())
    top = F.array_max(F.transform(with_height, lambda p: F.struct(p["height"].alias("height"), (-p["pos"]).alias("order"))))
    files = catalog.withColumn("top_pos", -top["order"]).where(F.col("top_pos").isNotNull())
    parsed = parsed_lines(files, lines, roles=(SENSOR_ROLE,), more=("top_pos",)).where(F.col("status") == "ok")
    readings = parsed.select(
        "campaign", "path", (F.unix_date(F.to_date("ts_utc")).cast("long") * 24 + F.hour("ts_utc")).alias("hour"),
        parse_decimal(F.get("cells", F.col("top_pos") - 1)).alias("temp"),
    )
    return readings.where(F.col("temp") >= ABSOLUTE_ZERO_C).groupBy("campaign", "path", "hour").agg(F.avg("temp").alias("temp"))


def _varies(values: np.ndarray) -> bool:
    return np.ptp(values) > TOLERANCE * max(1.0, np.abs(values).max())


def lag_correlations(
    hours: np.ndarray, own: np.ndarray, other_hours: np.ndarray, others: np.ndarray, max_lag: int, min_hours: int
) -> dict[int, tuple[float, int]]:
    """Lag -> correlation of the own value at an hour with the others' value ``lag`` hours before, and the hours compared."""
    found = {}
    for lag in range(-max_lag, max_lag + 1):
        _, mine, theirs = np.intersect1d(hours - lag, other_hours, assume_unique=True, return_indices=True)
        if len(mine) >= min_hours and _varies(own[mine]) and _varies(others[theirs]):
            found[lag] = float(np.corrcoef(own[mine], others[theirs])[0, 1]), len(mine)
    return found


def clock_check(hourly: DataFrame, max_lag: int = 12, min_hours: int = 48) -> DataFrame:
    """Per file, the lag at which its hourly temperatures follow the campaign's other files best.

    A positive ``lag_hours`` means that the clock is ahead.  Equal correlations
    go to the smallest shift, then to the negative one.  Lags with fewer than
    ``min_hours`` common hours or a constant side don't count; a file without
    any other lag has no row.
    """
    # One value per hour: a campaign's course is as long as its season, however many loggers it has.
    course = hourly.groupBy("campaign", "hour").agg(F.sum("temp").alias("total"), F.count(F.lit(1)).alias("n_files"))
    course = course.groupBy("campaign").agg(F.sort_array(F.collect_list(F.struct("hour", "total", "n_files"))).alias("course"))
    files = hourly.groupBy("campaign", "path").agg(F.sort_array(F.collect_list(F.struct("hour", "temp"))).alias("own"))
    both = files.join(course, "campaign").select(
        "campaign", "path", F.col("own.hour").alias("hours"), F.col("own.temp").alias("temps"),
        F.col("course.hour").alias("course_hours"), F.col("course.total").alias("totals"), F.col("course.n_files").alias("n_files"),
    )

    def check(group: pd.DataFrame) -> pd.DataFrame:
        row = group.iloc[0]
        totals, n_files = np.array(row["totals"], float), np.array(row["n_files"])
        mine = np.searchsorted(row["course_hours"], row["hours"])
        totals[mine] -= row["temps"]
        n_files[mine] -= 1
        known = n_files > 0
        lags = lag_correlations(
            row["hours"], row["temps"], row["course_hours"][known], totals[known] / n_files[known], max_lag, min_hours
        )
        if not lags:
            return group[["campaign", "path"]].assign(lag_hours=[None], correlation=[None], n_hours=[None], correlation_unshifted=[None])
        highest = max(correlation for correlation, _ in lags.values())
        lag = min((lag for lag, (c, _) in lags.items() if c >= highest - TOLERANCE), key=lambda lag: (abs(lag), lag))
        correlation, n_hours = lags[lag]
        return group[["campaign", "path"]].assign(
            lag_hours=lag, correlation=correlation, n_hours=n_hours, correlation_unshifted=[lags.get(0, (None,))[0]]
        )

    return both.groupBy("path").applyInPandas(check, CLOCK_SCHEMA).where(F.col("lag_hours").isNotNull())
