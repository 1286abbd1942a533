"""Sensor data lines: timestamps, probe cells and the daily roll-up.

``logger_lines`` is by far the largest table, so every job here reads it once,
joins the small per-file catalogue on ``path`` (AQE broadcasts it when its
runtime size allows, else a shuffle join with skew splitting), and then either
projects per line or aggregates with a map-side partial aggregation.

The daily roll-up (``daily_summary``) describes the lines of a file's day by
*measures*: one per probe, one per height-adjacent probe pair and one for the
line itself.  Tasks add up the lines they read by file, day and measure, and only
these parts are shuffled and merged (``merge_summaries``), as are summaries of
different lines.  File-level flags (any bad timestamp, any bad cell), day coverage
and the per-probe and gradient statistics all come from that one aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.functions.parsing import (
    is_bad_cell,
    number_or_nan,
    reading_time,
    to_local,
    written_clock,
)
from driftwatch.operators.daily_parts import PARTS_SCHEMA, at_local_time, daily_parts, in_large_batches, with_places
from driftwatch.operators.files import AUX_ROLE, SENSOR_ROLE, file_catalog
from driftwatch.profiles import EXTENDED, LOCAL_ZONE, Profile

META_COLUMNS = (
    "campaign", "path", "source_file", "role", "ts_pos", "probes", "pairs",
    "n_probes", "heights_ok", "site_key", "site_id",
)

# Lines of one file are cut into blocks of this many line numbers, so that
# order-dependent work (late-line detection) never needs a whole file in one task.
LINE_BLOCK = 4096

# Parts into which the lines of one input split are dealt when whole lines are compared.
PARTS_PER_SPLIT = 8


def parsed_lines(
    catalog: DataFrame,
    lines: DataFrame,
    roles: tuple[str, ...] = (SENSOR_ROLE, AUX_ROLE),
    zone: str = LOCAL_ZONE,
    more: tuple[str, ...] = (),
) -> DataFrame:
    """One row per data line of files (of ``roles``) whose header has ``timestamp``.

    Keeps the catalogue's ``META_COLUMNS`` and those named in ``more``.

    Adds ts_text, status (ok / missing / bad), ts_clock and clock_date (as
    written), ts_utc, ts_local and local_date (instant in ``zone``); times are
    null unless the status is ok.
    """
    meta = catalog.where(F.col("role").isin(*roles) & F.col("has_timestamp")).select(*META_COLUMNS, *more)
    joined = lines.join(meta, "path")
    texts = joined.select(*META_COLUMNS, *more, "line_no", "cells", F.get(F.col("cells"), F.col("ts_pos") - 1).alias("ts_text"))
    t = reading_time(F.col("ts_text"), F.col("ts_clock"))
    out = texts.withColumn("ts_clock", written_clock(F.col("ts_text"))).select(
        *texts.columns, t["status"].alias("status"), "ts_clock", t["utc"].alias("ts_utc")
    )
    return (
        out.withColumn("ts_local", to_local(F.col("ts_utc"), zone))
        .withColumn("local_date", F.to_date("ts_local"))
        .withColumn("clock_date", F.to_date("ts_clock"))
    )


def reading_times_extended(files: DataFrame, lines: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    p = parsed_lines(file_catalog(files), lines, zone=zone)
    return p.select("campaign", "path", "line_no", "ts_text", "ts_utc", "ts_local", "local_date", "status")


def reading_times_basic(files: DataFrame, lines: DataFrame) -> DataFrame:
    p = parsed_lines(file_catalog(files), lines)
    return p.select(
        "campaign", "path", "line_no", "ts_text", "ts_clock", "clock_date",
        (F.col("status") == "ok").alias("kept"),
    )


def probe_cells(parsed: DataFrame) -> DataFrame:
    """One row per line and probe field: the raw cell, its temperature and whether it is bad."""
    items = F.transform(
        "probes", lambda p: F.struct(p["probe"].alias("probe"), F.get(F.col("cells"), p["pos"] - 1).alias("cell"))
    )
    rows = parsed.select(
        "campaign", "path", "source_file", "line_no", "ts_text", "status", "ts_utc", "local_date", F.inline(items)
    )
    number = F.col("number")
    return rows.withColumn("number", number_or_nan(F.col("cell"))).select(
        *rows.columns, F.when(~F.isnan(number), number).alias("temp"), F.isnan(number).alias("is_bad")
    )


def sensor_readings_long(files: DataFrame, lines: DataFrame) -> DataFrame:
    cat = file_catalog(files).where(F.col("n_probes") > 0)
    cells = probe_cells(parsed_lines(cat, lines, roles=(SENSOR_ROLE,)))
    return cells.select("campaign", "path", "source_file", "line_no", "ts_text", "probe", "cell", "temp", "is_bad")


# What a summary row describes, and what it says about it.
SUMMARY_KEYS = ("path", "day", "kind", "measure", "height")
SUMMARY_SCHEMA = (
    "campaign string, path string, source_file string, role string, day date, kind string, measure string, height double, "
    "n_rows long, n_values long, t_mean double, t_min double, t_max double, t_var double, n_bad long, n_missing long, "
    "n_ts_bad long, first_local timestamp_ntz, last_local timestamp_ntz"
)
SUMMARY_COLUMNS = tuple(field.split()[0] for field in SUMMARY_SCHEMA.split(", "))


def _measures(catalog: DataFrame) -> DataFrame:
    """What each place of a file's daily parts stands for: the line itself, then its probes, then its probe pairs."""
    no_height = F.lit(None).cast("double").alias("height")
    line = F.array(F.struct(F.lit("line").alias("kind"), F.lit("").alias("measure"), no_height))
    probes = F.transform("probes", lambda p: F.struct(F.lit("probe").alias("kind"), p["probe"].alias("measure"), p["height"].alias("height")))
    pairs = F.transform("pairs", lambda q: F.struct(F.lit("pair").alias("kind"), q["feature"].alias("measure"), no_height))
    return catalog.select(
        "campaign", "path", "source_file", "role", F.posexplode(F.concat(line, probes, pairs)).alias("place", "named")
    ).select("campaign", "path", "source_file", "role", "place", "named.*")


def daily_summary(
    catalog: DataFrame, lines: DataFrame, profile: Profile = EXTENDED, roles: tuple[str, ...] = (SENSOR_ROLE, AUX_ROLE)
) -> DataFrame:
    """One aggregate over all lines: per (file, day, measure) counts and statistics, as in ``SUMMARY_SCHEMA``.

    ``day`` is the local date (extended) or clock date (basic) of status-ok
    lines and null for the others, so bad-timestamp and blank-timestamp lines
    still count toward the file's bad-cell and bad-timestamp totals.  Columns
    of one name are one measure.
    """
    pairs = F.col("pairs") if profile.variance_and_gradients else F.slice("pairs", 1, 0)
    places = {
        "probe_at": F.transform("probes", lambda p: p["pos"] - 1),
        "lower_at": F.transform(pairs, lambda q: q["lower_at"]),
        "upper_at": F.transform(pairs, lambda q: q["upper_at"]),
    }
    in_lines = F.to_json(F.struct(*[at.alias(name) for name, at in places.items()]))
    parsed = parsed_lines(catalog.withColumn("places", in_lines), lines, roles=roles, more=("places",))
    # Tasks shift the times to local ones, many at a time.
    day = F.lit(None).cast("date") if profile.local_days else F.col(profile.day_column)
    read = parsed.select(
        "path", day.alias("day"), F.col("ts_utc").alias("day_time"), (F.col("status") == "bad").alias("ts_bad"), "cells", "places"
    )
    local_days = profile.local_days

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return daily_parts(at_local_time(with_places(in_large_batches(batches)), LOCAL_ZONE, local_days))

    parts = read.mapInArrow(add_up, PARTS_SCHEMA)
    return merge_summaries(parts.join(_measures(catalog), ["path", "place"]))


def merge_summaries(parts: DataFrame) -> DataFrame:
    """One summary from summaries of different lines."""
    n, mean = F.col("n_values"), F.col("t_mean")
    merged = parts.groupBy("campaign", "path", "source_file", "role", "day", "kind", "measure", "height").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(n).alias("n_values"),
        F.count_if(n > 0).alias("n_parts"),
        F.max(mean).alias("one_mean"),
        F.max("t_var").alias("one_var"),
        F.sum(n * mean).alias("total"),
        F.sum(F.coalesce(F.col("t_var") * (n - 1), F.lit(0.0)) + n * mean * mean).alias("squares"),
        F.min("t_min").alias("t_min"),
        F.max("t_max").alias("t_max"),
        *[F.sum(c).alias(c) for c in ("n_bad", "n_missing", "n_ts_bad")],
        F.min("first_local").alias("first_local"),
        F.max("last_local").alias("last_local"),
    )
    # Most days lie in one part, whose statistics need no rounding.
    one, constant = F.col("n_parts") == 1, F.col("t_min") == F.col("t_max")
    spread = F.greatest(F.col("squares") - F.col("total") * F.col("total") / n, F.lit(0.0))
    merged = merged.withColumn("t_mean", F.when(one, F.col("one_mean")).when(n > 0, F.col("total") / n))
    variance = F.when(one, F.col("one_var")).when(constant, F.lit(0.0)).when(n > 1, spread / (n - 1))
    return merged.withColumn("t_var", variance).select(*SUMMARY_COLUMNS)


def file_flags(summary: DataFrame) -> DataFrame:
    """Per file: any bad timestamp line, any bad probe cell, and the number of lines seen."""
    line = F.col("kind") == "line"
    probe = F.col("kind") == "probe"
    return summary.groupBy("path").agg(
        (F.coalesce(F.sum(F.when(line, F.col("n_ts_bad"))), F.lit(0)) > 0).alias("any_bad_ts"),
        (F.coalesce(F.sum(F.when(probe, F.col("n_bad"))), F.lit(0)) > 0).alias("any_bad_cell"),
    )


def ok_days(summary: DataFrame) -> DataFrame:
    """(path, day) pairs having at least one status-ok line."""
    return summary.where((F.col("kind") == "line") & F.col("day").isNotNull()).select(
        "campaign", "path", "source_file", "role", "day", "n_rows", "first_local", "last_local"
    )


def reading_quarantine(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Unparsable timestamps and non-numeric probe cells of sensor files, one row per cell."""
    parsed = parsed_lines(file_catalog(files), lines, roles=(SENSOR_ROLE,))

    def entry(field: Column, cell: Column, reason: str) -> Column:
        return F.struct(field.alias("field"), cell.alias("cell"), F.lit(reason).alias("reason"))

    bad_ts = F.when(F.col("status") == "bad", entry(F.lit("timestamp"), F.col("ts_text"), "bad_timestamp"))
    bad_probes = F.filter("probes", lambda p: is_bad_cell(F.get("cells", p["pos"] - 1)))
    bad_cells = F.transform(bad_probes, lambda p: entry(p["probe"], F.get("cells", p["pos"] - 1), "bad_probe_value"))
    return parsed.select("campaign", "path", "line_no", F.inline(F.concat(F.array_compact(F.array(bad_ts)), bad_cells)))


def duplicate_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Sensor files holding lines repeated verbatim, with distinct and extra line counts."""
    cat = file_catalog(files).where(F.col("role") == SENSOR_ROLE).select("campaign", "path")
    # Dealt into more parts as lines grow, so that what one task holds does not grow.  Few lines
    # are equal, so counting them before the shuffle would hold nearly all of them for nothing.
    spark = lines.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), PARTS_PER_SPLIT * lines.rdd.getNumPartitions())
    copies = lines.select("path", "cells").repartition(parts, "path", "cells").groupBy("path", "cells").agg(F.count(F.lit(1)).alias("n"))
    per_file = copies.groupBy("path").agg(
        F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_distinct_lines")
    ).where(F.col("n_lines") > F.col("n_distinct_lines"))
    return per_file.join(cat, "path").select(
        "campaign", "path", "n_lines", "n_distinct_lines",
        (F.col("n_lines") - F.col("n_distinct_lines")).alias("n_extra_copies"),
    )


def late_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines whose time is earlier than some earlier line of the same file.

    The running maximum is computed in two levels so no task ever holds a
    whole file: the maximum of every earlier block of ``LINE_BLOCK`` lines
    (a small per-block table), then a running maximum within each block.
    """
    parsed = parsed_lines(file_catalog(files), lines, roles=(SENSOR_ROLE,)).where(F.col("status") == "ok")
    ok = parsed.select("campaign", "path", "line_no", "ts_utc", F.floor(F.col("line_no") / LINE_BLOCK).alias("block"))
    block_max = ok.groupBy("path", "block").agg(F.max("ts_utc").alias("block_max"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before_block = block_max.select("path", "block", F.max("block_max").over(earlier).alias("before_block"))
    within = Window.partitionBy("path", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    running = ok.withColumn("within_max", F.max("ts_utc").over(within)).join(before_block, ["path", "block"])
    prior = F.greatest(F.col("within_max"), F.col("before_block"))
    late = running.withColumn("prior_max_utc", prior).where(F.col("prior_max_utc") > F.col("ts_utc"))
    lag = seconds_between(F.col("ts_utc"), F.col("prior_max_utc")) / 60
    return late.select("campaign", "path", "line_no", "ts_utc", "prior_max_utc", lag.alias("lag_minutes"))


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from one time without zone to another, whatever the session's time zone is."""
    return (end - start).cast("interval second").cast("decimal(20, 6)").cast("double")


def reading_coverage_daily(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per sensor file and local day: lines, cells, missing and bad cells, first and last reading."""
    cat = file_catalog(files).where((F.col("role") == SENSOR_ROLE) & (F.col("n_probes") > 0))
    summary = daily_summary(cat, lines, EXTENDED, roles=(SENSOR_ROLE,))
    days = summary.where(F.col("day").isNotNull())
    per_day = days.groupBy("campaign", "path", "day").agg(
        F.sum(F.when(F.col("kind") == "line", F.col("n_rows"))).alias("n_lines"),
        F.coalesce(F.sum(F.when(F.col("kind") == "probe", F.col("n_rows"))), F.lit(0)).alias("n_cells"),
        F.coalesce(F.sum(F.when(F.col("kind") == "probe", F.col("n_missing"))), F.lit(0)).alias("n_missing"),
        F.coalesce(F.sum(F.when(F.col("kind") == "probe", F.col("n_bad"))), F.lit(0)).alias("n_bad"),
        F.min(F.when(F.col("kind") == "line", F.col("first_local"))).alias("first_local"),
        F.max(F.when(F.col("kind") == "line", F.col("last_local"))).alias("last_local"),
    )
    return per_day.select(
        "campaign", "path", F.col("day").alias("local_date"),
        F.col("n_lines").cast("bigint"), F.col("n_cells").cast("bigint"),
        F.col("n_missing").cast("bigint"), F.col("n_bad").cast("bigint"), "first_local", "last_local",
    )


# Local dates around the daylight-saving changes of the survey season.
DST_CHECK_DATES = ("2024-11-02", "2024-11-03", "2024-11-04", "2025-03-08", "2025-03-09", "2025-03-10")


def local_day_hours(day: Column, zone: str = LOCAL_ZONE) -> Column:
    """Length in hours of a local calendar day in ``zone`` (23 or 25 on change days)."""
    start = F.convert_timezone(F.lit(zone), F.lit("UTC"), day.cast("timestamp_ntz"))
    end = F.convert_timezone(F.lit(zone), F.lit("UTC"), F.date_add(day, 1).cast("timestamp_ntz"))
    return seconds_between(start, end) / 3600


def dst_day_lengths(files: DataFrame, lines: DataFrame, dates: tuple[str, ...] = DST_CHECK_DATES) -> DataFrame:
    parsed = parsed_lines(file_catalog(files), lines, roles=(SENSOR_ROLE,))
    wanted = [F.lit(d).cast("date") for d in dates]
    ok = parsed.where((F.col("status") == "ok") & F.col("local_date").isin(*wanted))
    per_day = ok.groupBy("campaign", "path", "local_date").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("ts_utc").alias("n_distinct_utc")
    )
    return per_day.select(
        "campaign", "path", "local_date", local_day_hours(F.col("local_date")).cast("int").alias("day_hours"),
        "n_lines", "n_distinct_utc",
    )


def profile_date_shift(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per sensor file, readings whose clock date differs from their local date."""
    parsed = parsed_lines(file_catalog(files), lines, roles=(SENSOR_ROLE,)).where(F.col("status") == "ok")
    return parsed.groupBy("campaign", "path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("clock_date") != F.col("local_date")).alias("n_shifted"),
        F.count_if(F.col("local_date") < F.col("clock_date")).alias("n_earlier"),
    )
