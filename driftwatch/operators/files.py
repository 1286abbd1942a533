"""The logger folder listing: which files are sensor files, their sites and layouts.

Everything here works on ``logger_files`` (one row per file), which is small
next to the data lines.  The per-file catalogue built here carries each file's
parsed header (timestamp position, probes with heights, height-ordered probe
pairs) so that the line jobs can join it once on ``path``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.parsing import (
    PROBE_SUFFIX,
    TIMESTAMP_FIELD,
    base_name,
    probe_height,
    site_id_from_key,
    site_key_from_name,
)
from driftwatch.profiles import AUX_FILE_NAME

SENSOR_ROLE = "sensor"
AUX_ROLE = "auxiliary"


def _role(files: DataFrame) -> Column:
    name = base_name(F.col("path"))
    sensor = (
        (F.col("path") == F.concat(F.col("campaign"), F.lit("/sensor_csvs/"), name))
        & ~name.contains("/")
        & name.endswith(".csv")
    )
    aux = F.col("path") == F.concat(F.col("campaign"), F.lit("/" + AUX_FILE_NAME))
    return F.when(sensor, F.lit(SENSOR_ROLE)).when(aux, F.lit(AUX_ROLE))


def file_catalog(files: DataFrame) -> DataFrame:
    """Sensor and auxiliary files with their parsed headers.

    Columns: campaign, path, source_file, role, header, n_lines-free metadata:
    has_timestamp, ts_pos (1-based), probes (array of pos, probe, height and
    at, its place from 0, in header order), n_probes, bad_heights, heights_ok,
    pairs (height-ordered adjacent probes with their places and feature name),
    site_key, site_id.
    """
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    fields = F.transform(header, lambda name, i: F.struct((i + 1).alias("pos"), name.alias("name")))
    probes = F.transform(
        F.filter(fields, lambda f: f["name"].endswith(PROBE_SUFFIX)),
        lambda f, i: F.struct(
            f["pos"].alias("pos"), f["name"].alias("probe"), probe_height(f["name"]).alias("height"), i.alias("at")
        ),
    )
    out = (
        files.select("campaign", "path", "header")
        .withColumn("role", _role(files))
        .where(F.col("role").isNotNull())
        .withColumn("source_file", base_name(F.col("path")))
        .withColumn("has_timestamp", F.coalesce(F.array_contains("header", TIMESTAMP_FIELD), F.lit(False)))
        .withColumn("ts_pos", F.when(F.col("has_timestamp"), F.array_position("header", TIMESTAMP_FIELD).cast("int")))
        .withColumn("probes", probes)
        .withColumn("n_probes", F.size("probes"))
        .withColumn("bad_heights", F.transform(F.filter("probes", lambda p: p["height"].isNull()), lambda p: p["probe"]))
        .withColumn("heights_ok", F.size("bad_heights") == 0)
    )
    # Height order, equal heights kept in header order; only meaningful when all heights are numeric.
    ordered = F.array_sort(
        F.transform("probes", lambda p: F.struct(p["height"].alias("height"), p["at"].alias("at"), p["probe"].alias("probe")))
    )
    n_pairs = F.greatest(F.col("n_probes") - 1, F.lit(0))
    pairs = F.transform(
        F.arrays_zip(F.slice(ordered, 1, n_pairs).alias("lo"), F.slice(ordered, 2, n_pairs).alias("hi")),
        lambda z, i: F.struct(
            i.alias("pair_index"),
            z["lo"]["probe"].alias("lower"),
            z["hi"]["probe"].alias("upper"),
            z["lo"]["height"].alias("lower_height_m"),
            z["hi"]["height"].alias("upper_height_m"),
            z["lo"]["at"].alias("lower_at"),
            z["hi"]["at"].alias("upper_at"),
            F.concat(F.lit("grad_"), z["lo"]["probe"], F.lit("_to_"), z["hi"]["probe"]).alias("feature"),
        ),
    )
    out = out.withColumn(
        "pairs", F.when(F.col("heights_ok"), pairs).otherwise(F.array().cast(pairs_type()))
    )
    key = site_key_from_name(F.col("source_file"))
    return out.withColumn("site_key", F.when(F.col("role") == SENSOR_ROLE, key)).withColumn(
        "site_id", site_id_from_key(F.col("site_key"))
    )


def pairs_type() -> str:
    return (
        "array<struct<pair_index:int,lower:string,upper:string,lower_height_m:double,"
        "upper_height_m:double,lower_at:int,upper_at:int,feature:string>>"
    )


def sensor_files(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("role") == SENSOR_ROLE)


def sensor_file_discovery(files: DataFrame) -> DataFrame:
    """Sensor CSV files per campaign; campaigns without any are reported by ``campaigns_without_sensor_files``."""
    return sensor_files(file_catalog(files)).select("campaign", "source_file", "path")


def campaigns_without_sensor_files(files: DataFrame, survey: DataFrame | None = None) -> DataFrame:
    """Campaigns (from the listing, and the survey sheets when given) with no sensor CSV file."""
    campaigns = files.select("campaign")
    if survey is not None:
        campaigns = campaigns.unionByName(survey.select("campaign"))
    found = sensor_files(file_catalog(files)).select("campaign")
    return (
        campaigns.distinct()
        .join(found.distinct(), "campaign", "left_anti")
        .withColumn("reason", F.lit("no_sensor_files"))
    )


def file_site_keys(files: DataFrame) -> DataFrame:
    return sensor_files(file_catalog(files)).select("campaign", "path", "source_file", "site_key", "site_id")


def sensor_header_checks(files: DataFrame) -> DataFrame:
    return sensor_files(file_catalog(files)).select(
        "campaign",
        "path",
        "source_file",
        "has_timestamp",
        F.transform("probes", lambda p: p["probe"]).alias("probe_columns"),
        F.col("n_probes").cast("int").alias("n_probes"),
        "bad_heights",
    )


def lines_per_file(lines: DataFrame) -> DataFrame:
    """Data lines per path (partial aggregation before the shuffle)."""
    return lines.groupBy("path").agg(F.count(F.lit(1)).alias("n_lines"))


def header_layouts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct header layouts of sensor files with file, campaign and line counts."""
    sensors = sensor_files(file_catalog(files)).where(F.col("header").isNotNull())
    per_file = sensors.select("path", "campaign", "header").join(lines_per_file(lines), "path", "left")
    return per_file.groupBy("header").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_distinct("campaign").alias("n_campaigns"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
    )


def probe_order(files: DataFrame) -> DataFrame:
    """Height-adjacent probe pairs per file, the pairs behind the gradient features."""
    cat = file_catalog(files).where(F.col("heights_ok"))
    return cat.select("campaign", "path", F.inline("pairs")).select(
        "campaign", "path", "pair_index", "lower", "upper", "lower_height_m", "upper_height_m", "feature"
    )
