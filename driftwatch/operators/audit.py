"""File audits: one status per sensor file (and per auxiliary logger) saying
whether a profile uses it and, if not, the first reason that applies.

The checks are per-file flags joined onto the small file catalogue; the only
line-level input is the daily summary aggregate, so an audit costs one pass
over the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.operators.files import AUX_ROLE, SENSOR_ROLE
from driftwatch.operators.readings import file_flags, ok_days
from driftwatch.profiles import Profile

OK = "ok"


def _label_overlap(catalog: DataFrame, summary: DataFrame, labels: DataFrame) -> DataFrame:
    """Paths having a status-ok day equal to a label date of their campaign and site key."""
    days = ok_days(summary).select("path", F.col("day").alias("date"))
    keyed = days.join(catalog.select("path", "campaign", "site_key"), "path")
    label_days = labels.select("campaign", "site_key", "date").distinct()
    return keyed.join(label_days, ["campaign", "site_key", "date"], "left_semi").select("path").distinct().withColumn(
        "has_overlap", F.lit(True)
    )


def file_audit(
    catalog: DataFrame, line_counts: DataFrame, summary: DataFrame, labels: DataFrame, profile: Profile
) -> DataFrame:
    """One status per sensor file under ``profile``, with its number of data lines."""
    sensors = catalog.where(F.col("role") == SENSOR_ROLE)
    label_keys = labels.select("campaign", "site_key").distinct().withColumn("has_labels", F.lit(True))
    joined = (
        sensors.join(line_counts, "path", "left")
        .join(file_flags(summary), "path", "left")
        .join(label_keys, ["campaign", "site_key"], "left")
        .join(_label_overlap(sensors, summary, labels), "path", "left")
    )
    has_labels = F.coalesce(F.col("has_labels"), F.lit(False))
    overlap = F.coalesce(F.col("has_overlap"), F.lit(False))
    bad_ts = F.coalesce(F.col("any_bad_ts"), F.lit(False))
    bad_cell = F.coalesce(F.col("any_bad_cell"), F.lit(False))
    status = F.when(F.col("site_key").isNull(), "no_site_id").when(~has_labels, "no_labels").when(
        ~F.col("has_timestamp"), "no_timestamp_column"
    )
    if profile.reject_bad_files:
        status = (
            status.when(bad_ts, "bad_timestamp")
            .when(F.col("n_probes") == 0, "no_probe_columns")
            .when(bad_cell, "bad_probe_value")
            .when(~F.col("heights_ok"), "bad_probe_name")
        )
    else:
        status = status.when(F.col("n_probes") == 0, "no_probe_columns")
    status = status.when(~overlap, "no_overlap").otherwise(OK)
    return joined.select(
        "campaign", "path", "source_file", "site_key", status.alias("status"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
    )


def parsable_files(catalog: DataFrame, summary: DataFrame) -> DataFrame:
    """Files whose every line and cell parses: timestamp field, probes, numeric heights, nothing bad."""
    flags = file_flags(summary)
    usable = catalog.where(F.col("has_timestamp") & (F.col("n_probes") > 0) & F.col("heights_ok"))
    return usable.join(flags, "path").where(~F.col("any_bad_ts") & ~F.col("any_bad_cell")).select("path")


def dropped_probe_columns(summary: DataFrame) -> DataFrame:
    """Probe columns holding any text that is neither a number nor a missing token."""
    probes = summary.where(F.col("kind") == "probe")
    per_probe = probes.groupBy("campaign", "path", "role", F.col("measure").alias("probe")).agg(
        F.sum("n_bad").cast("bigint").alias("n_bad_cells")
    )
    return per_probe.where((F.col("n_bad_cells") > 0) & (F.col("role") == SENSOR_ROLE)).drop("role")


def auxiliary_logger_status(catalog: DataFrame, summary: DataFrame, reference: DataFrame) -> DataFrame:
    """Whether each campaign's auxiliary logger and reference depths add training rows."""
    aux = catalog.where(F.col("role") == AUX_ROLE).select(
        "campaign", "path", "has_timestamp", "n_probes", "heights_ok", F.lit(True).alias("has_file")
    )
    ref_campaigns = reference.select("campaign").distinct().withColumn("has_refs", F.lit(True))
    campaigns = aux.select("campaign").unionByName(reference.select("campaign")).distinct()
    days = ok_days(summary).where(F.col("role") == AUX_ROLE).select("campaign", F.col("day").alias("obs_date"))
    matched = reference.join(days, ["campaign", "obs_date"], "left_semi").groupBy("campaign").agg(
        F.count(F.lit(1)).alias("n_matched")
    )
    joined = (
        campaigns.join(aux, "campaign", "left")
        .join(ref_campaigns, "campaign", "left")
        .join(file_flags(summary), "path", "left")
        .join(matched, "campaign", "left")
    )

    def flag(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(False))

    n_matched = F.coalesce(F.col("n_matched"), F.lit(0))
    status = (
        F.when(~flag("has_file"), "no_file")
        .when(~flag("has_refs"), "no_labels")
        .when(~F.col("has_timestamp"), "no_timestamp_column")
        .when(flag("any_bad_ts"), "bad_timestamp")
        .when(F.col("n_probes") == 0, "no_probe_columns")
        .when(flag("any_bad_cell"), "bad_probe_value")
        .when(~F.col("heights_ok"), "bad_probe_name")
        .when(n_matched == 0, "no_overlap")
        .otherwise(OK)
    )
    out = joined.select("campaign", status.alias("status"), n_matched.alias("n_matched"))
    return out.select(
        "campaign", "status", F.when(F.col("status") == OK, F.col("n_matched")).otherwise(0).cast("bigint").alias("n_rows")
    )
