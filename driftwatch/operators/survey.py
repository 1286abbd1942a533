"""Survey sheets and reference depths: dated depth labels per site.

A sheet is a headerless crosstab: line 0 holds the survey dates at the depth
positions, later lines hold an area, a site name, the site key (position 2),
notes and a manual depth under each date.  The first line of a site key wins,
even when it yields no label.  Sheets are small next to the logger lines;
all work is keyed by campaign.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.parsing import is_decimal, parse_survey_date, strip_whitespace
from driftwatch.operators.files import file_site_keys
from driftwatch.profiles import AUX_SITE_ID, AUX_SOURCE, CM_PER_INCH, SURVEY_DEPTH_POSITIONS, SURVEY_KEY_POSITION


def _slots() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(len(SURVEY_DEPTH_POSITIONS) - 1))).alias("slot")


def _slot_cell(slot: Column, after: int = 0) -> Column:
    first, step = SURVEY_DEPTH_POSITIONS[0], SURVEY_DEPTH_POSITIONS[1] - SURVEY_DEPTH_POSITIONS[0]
    return F.get(F.col("cells"), slot * step + first + after)


def survey_dates(survey: DataFrame) -> DataFrame:
    """The seven survey dates of each campaign's line 0 (null when unreadable)."""
    slots = survey.where(F.col("line_no") == 0).select("campaign", "cells", _slots())
    return slots.select(
        "campaign", F.col("slot").cast("int").alias("slot"), _slot_cell(F.col("slot")).alias("cell")
    ).withColumn("survey_date", parse_survey_date(F.col("cell")))


def keyed_lines(survey: DataFrame) -> DataFrame:
    """Sheet lines after the date line with a non-empty trimmed site key."""
    key = strip_whitespace(F.get(F.col("cells"), SURVEY_KEY_POSITION))
    return (
        survey.where(F.col("line_no") >= 1)
        .select("campaign", "line_no", "cells", key.alias("site_key"))
        .where(F.col("site_key").isNotNull() & (F.col("site_key") != ""))
    )


def counting_lines(survey: DataFrame) -> DataFrame:
    """The first sheet line of each (campaign, site key): the one whose depths count."""
    first = keyed_lines(survey).groupBy("campaign", "site_key").agg(
        F.min_by(F.struct("line_no", "cells"), F.col("line_no")).alias("first")
    )
    return first.select("campaign", "site_key", F.col("first.line_no").alias("line_no"), F.col("first.cells").alias("cells"))


def _depth_cells(lines: DataFrame) -> DataFrame:
    slots = lines.select("campaign", "site_key", "line_no", "cells", _slots())
    cell = _slot_cell(F.col("slot"))
    return slots.select(
        "campaign", "site_key", "line_no", F.col("slot").cast("int").alias("slot"),
        cell.alias("cell"), strip_whitespace(cell).alias("trimmed"),
    )


def survey_labels(survey: DataFrame) -> DataFrame:
    """Dated depth labels: first line per key, a readable date and a numeric depth."""
    depths = _depth_cells(counting_lines(survey)).where(is_decimal(F.col("trimmed")))
    dates = survey_dates(survey).where(F.col("survey_date").isNotNull())
    return depths.join(dates.select("campaign", "slot", "survey_date"), ["campaign", "slot"]).select(
        "campaign", "site_key", "slot", F.col("survey_date").alias("date"),
        F.col("trimmed").cast("double").alias("true_snow_depth_cm"), "line_no",
    )


def recorded_depths(survey: DataFrame) -> DataFrame:
    """Sensor-recorded depths in centimetres, which stand right after the manual depth of the same date."""
    slots = counting_lines(survey).select("campaign", "site_key", "cells", _slots())
    cell = strip_whitespace(_slot_cell(F.col("slot"), after=1))
    return slots.select("campaign", "site_key", F.col("slot").cast("int").alias("slot"), cell.alias("cell")).where(
        is_decimal(F.col("cell"))
    ).select("campaign", "site_key", "slot", F.col("cell").cast("double").alias("recorded_cm"))


def survey_shadowed_rows(survey: DataFrame) -> DataFrame:
    """Sheet lines ignored because an earlier line has the same key, with their depth counts."""
    firsts = counting_lines(survey).select("campaign", "site_key", F.col("line_no").alias("first_line_no"))
    shadowed = keyed_lines(survey).join(firsts, ["campaign", "site_key"]).where(
        F.col("line_no") != F.col("first_line_no")
    )
    n_depths = sum(
        F.when(is_decimal(strip_whitespace(F.get(F.col("cells"), p))), 1).otherwise(0) for p in SURVEY_DEPTH_POSITIONS
    )
    return shadowed.select("campaign", "site_key", "line_no", "first_line_no", n_depths.cast("int").alias("n_depths"))


def survey_depth_quarantine(survey: DataFrame) -> DataFrame:
    """Depth cells of counting lines that are neither blank nor a number (trace marks, ``~35``)."""
    cells = _depth_cells(counting_lines(survey)).where(
        F.col("trimmed").isNotNull() & (F.col("trimmed") != "") & ~is_decimal(F.col("trimmed"))
    )
    dates = survey_dates(survey).select("campaign", "slot", "survey_date")
    return cells.join(dates, ["campaign", "slot"], "left").select(
        "campaign", "site_key", "line_no", "slot", "survey_date", "cell"
    )


def label_counts(labels: DataFrame) -> DataFrame:
    return labels.groupBy("campaign", "site_key").agg(F.count(F.lit(1)).alias("n_labels"))


def survey_site_match(files: DataFrame, survey: DataFrame) -> DataFrame:
    """Sensor files matched by exact key text to their site's counting sheet line."""
    keys = file_site_keys(files).where(F.col("site_key").isNotNull())
    lines = counting_lines(survey).select("campaign", "site_key", "line_no")
    matched = keys.join(lines, ["campaign", "site_key"]).join(label_counts(survey_labels(survey)), ["campaign", "site_key"], "left")
    return matched.select(
        "campaign", "path", "source_file", "site_key", "site_id", "line_no",
        F.coalesce(F.col("n_labels"), F.lit(0)).cast("bigint").alias("n_labels"),
    )


def unlogged_survey_sites(files: DataFrame, survey: DataFrame) -> DataFrame:
    """Sheet keys that no sensor file of the campaign carries."""
    keys = file_site_keys(files).where(F.col("site_key").isNotNull()).select("campaign", "site_key")
    lines = counting_lines(survey).select("campaign", "site_key", F.col("line_no").alias("first_line_no"))
    missing = lines.join(keys, ["campaign", "site_key"], "left_anti")
    return missing.join(label_counts(survey_labels(survey)), ["campaign", "site_key"], "left").select(
        "campaign", "site_key", "first_line_no", F.coalesce(F.col("n_labels"), F.lit(0)).cast("bigint").alias("n_labels")
    )


def reference_labels(reference: DataFrame) -> DataFrame:
    """Hand-entered reference depths in centimetres, tagged with the auxiliary site and source."""
    return reference.select(
        "campaign",
        F.col("obs_date").alias("date"),
        (F.col("depth_in") * CM_PER_INCH).alias("true_snow_depth_cm"),
        F.lit(AUX_SITE_ID).cast("bigint").alias("site_id"),
        F.lit(AUX_SOURCE).alias("source_file"),
    )
