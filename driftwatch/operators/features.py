"""Daily features per file and day, in long form.

Features stay long (file, day, feature, value) so files with different probe
sets share one schema; they are pivoted only inside the per-campaign model
step.  Names are the probe names as written: ``<probe>_mean``, ``_min``,
``_max``, ``_var`` and ``grad_<lower>_to_<upper>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.parsing import to_local
from driftwatch.operators.audit import dropped_probe_columns, parsable_files
from driftwatch.operators.files import SENSOR_ROLE
from driftwatch.profiles import LOCAL_ZONE

EXTENDED_STATS = ("mean", "min", "max", "var")


def daily_stats_extended(catalog: DataFrame, summary: DataFrame) -> DataFrame:
    """Per parsable file, local day and probe: mean, min, max, sample variance and value count."""
    probes = summary.where((F.col("kind") == "probe") & F.col("day").isNotNull())
    return probes.join(parsable_files(catalog, summary), "path", "left_semi").select(
        "campaign", "path", "source_file", F.col("day").alias("local_date"), F.col("measure").alias("probe"),
        F.col("height").alias("height_m"), "t_mean", "t_min", "t_max", "t_var", "n_values",
    )


def daily_gradients(catalog: DataFrame, summary: DataFrame) -> DataFrame:
    """Per parsable file, local day and adjacent probe pair: mean of per-line differences."""
    pairs = summary.where((F.col("kind") == "pair") & F.col("day").isNotNull())
    names = catalog.select("path", F.inline("pairs")).select("path", "feature", "lower", "upper")
    return (
        pairs.join(parsable_files(catalog, summary), "path", "left_semi")
        .join(names, (pairs["path"] == names["path"]) & (pairs["measure"] == names["feature"]))
        .select(
            "campaign", pairs["path"], F.col("day").alias("local_date"), "feature", "lower", "upper",
            F.col("t_mean").alias("grad"), F.col("n_values").alias("n_pairs"),
        )
    )


def daily_stats_basic(catalog: DataFrame, summary: DataFrame) -> DataFrame:
    """Per sensor file, clock date and kept probe: mean, min, max and value count."""
    probes = summary.where((F.col("kind") == "probe") & F.col("day").isNotNull() & (F.col("role") == SENSOR_ROLE))
    dropped = dropped_probe_columns(summary).select("path", F.col("probe").alias("measure"))
    return probes.join(dropped, ["path", "measure"], "left_anti").select(
        "campaign", "path", "source_file", F.col("day").alias("clock_date"), F.col("measure").alias("probe"),
        "t_mean", "t_min", "t_max", "n_values",
    )


def _stat_features(stats: DataFrame, day: str, names: tuple[str, ...]) -> DataFrame:
    items = F.array(*[
        F.struct(F.concat(F.col("probe"), F.lit(f"_{n}")).alias("feature"), F.col(f"t_{n}").alias("value"))
        for n in names
    ])
    return stats.select("campaign", "path", "source_file", day, F.inline(items))


def daily_features_long_extended(catalog: DataFrame, summary: DataFrame) -> DataFrame:
    stats = daily_stats_extended(catalog, summary)
    long = _stat_features(stats, "local_date", EXTENDED_STATS)
    grads = daily_gradients(catalog, summary).join(catalog.select("path", "source_file"), "path").select(
        "campaign", "path", "source_file", "local_date", "feature", F.col("grad").alias("value")
    )
    return long.unionByName(grads)


def daily_features_long_basic(catalog: DataFrame, summary: DataFrame) -> DataFrame:
    return _stat_features(daily_stats_basic(catalog, summary), "clock_date", ("mean", "min", "max"))


def feature_heights(catalog: DataFrame) -> DataFrame:
    """Per campaign, the probe heights behind each extended feature; both are equal but for gradients."""
    probes = catalog.select("campaign", F.inline("probes"))
    names = F.explode(F.array(*[F.concat("probe", F.lit(f"_{n}")) for n in EXTENDED_STATS])).alias("feature")
    single = probes.select("campaign", names, F.col("height").alias("lower_height_m"), F.col("height").alias("upper_height_m"))
    pairs = catalog.select("campaign", F.inline("pairs")).select("campaign", "feature", "lower_height_m", "upper_height_m")
    return single.unionByName(pairs).dropDuplicates(["campaign", "feature"])


def daily_feature_matrix(features_long: DataFrame, day: str = "local_date") -> DataFrame:
    """Wide table: one row per file and day, one column per feature name.

    The pivot values are the distinct feature names, which grow with the
    number of distinct probe layouts, not with the data.
    """
    names = sorted(r[0] for r in features_long.select("feature").distinct().collect())
    return (
        features_long.groupBy("campaign", "path", "source_file", day)
        .pivot("feature", names)
        .agg(F.first("value"))
    )


def labelled_daily_stats(stats: DataFrame, audit: DataFrame, catalog: DataFrame, labels: DataFrame) -> DataFrame:
    """Daily mean, min and max per probe of accepted files on each labelled day."""
    ok = audit.where(F.col("status") == "ok").select("path", "site_key")
    ids = catalog.select("path", "site_id")
    keyed = stats.join(ok, "path").join(ids, "path")
    lab = labels.select("campaign", "site_key", F.col("date").alias("local_date"), "slot", "true_snow_depth_cm")
    return keyed.join(lab, ["campaign", "site_key", "local_date"]).select(
        "campaign", "path", "source_file", "site_id", F.col("local_date").alias("date"), "slot", "probe",
        "t_mean", "t_min", "t_max", "true_snow_depth_cm",
    )


def daily_height_stats(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Daily temperature statistics per site and probe height from UTC readings.

    ``readings``: site_id, ts_utc (timestamp_ntz, UTC), height_m, temp.
    """
    local = readings.withColumn("date", F.to_date(to_local(F.col("ts_utc"), zone)))
    return local.groupBy("site_id", "date", "height_m").agg(
        F.avg("temp").alias("t_mean"), F.min("temp").alias("t_min"), F.max("temp").alias("t_max"),
        F.var_samp("temp").alias("t_var"),
    )
