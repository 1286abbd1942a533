"""Named jobs: each takes a Spark session and the folder holding the tables
(``logger_files``, ``logger_lines``, ``survey_rows``, ``reference_depths`` as
``<folder>/<name>.parquet``) and returns a DataFrame.

They are thin compositions of the operators; the end-to-end runs live in
``driftwatch.plans.runs`` and write their tables and CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.operators import audit as audit_ops
from driftwatch.operators import clocks
from driftwatch.operators import features as feature_ops
from driftwatch.operators import files as file_ops
from driftwatch.operators import prediction_reports as reports
from driftwatch.operators import readings as reading_ops
from driftwatch.operators import survey as survey_ops
from driftwatch.operators import validation as val
from driftwatch.operators.datasets import ProfileData, campaign_run_report as _run_report, label_overlap_report as _overlap
from driftwatch.operators.repeats import repeated_files
from driftwatch.profiles import BASIC, EXTENDED, ForestParams, Profile
from driftwatch.session import configure
from driftwatch.sources.tables import load_tables, read_table

TRAINING_OUTPUT = ("campaign", "source_file", "site_id", "date", "slot", "true_snow_depth_cm")


def _tables(spark: SparkSession, folder: str):
    configure(spark)
    return load_tables(spark, folder)


def _data(spark: SparkSession, folder: str, profile: Profile) -> ProfileData:
    return ProfileData(_tables(spark, folder), profile)


# -- files and lines --------------------------------------------------------
def sensor_file_discovery(spark, folder):
    return file_ops.sensor_file_discovery(_tables(spark, folder).files)


def file_site_keys(spark, folder):
    return file_ops.file_site_keys(_tables(spark, folder).files)


def sensor_header_checks(spark, folder):
    return file_ops.sensor_header_checks(_tables(spark, folder).files)


def header_layouts(spark, folder):
    t = _tables(spark, folder)
    return file_ops.header_layouts(t.files, t.lines)


def logger_clock_check(spark, folder):
    """Loggers whose clock or time zone is wrong, by their hourly temperatures."""
    t = _tables(spark, folder)
    return clocks.clock_check(clocks.hourly_temperatures(file_ops.file_catalog(t.files), t.lines))


def probe_order(spark, folder):
    return file_ops.probe_order(_tables(spark, folder).files)


def sensor_readings_long(spark, folder):
    t = _tables(spark, folder)
    return reading_ops.sensor_readings_long(t.files, t.lines)


def reading_times_extended(spark, folder):
    t = _tables(spark, folder)
    return reading_ops.reading_times_extended(t.files, t.lines)


def reading_times_basic(spark, folder):
    t = _tables(spark, folder)
    return reading_ops.reading_times_basic(t.files, t.lines)


def reading_quarantine(spark, folder):
    t = _tables(spark, folder)
    return reading_ops.reading_quarantine(t.files, t.lines)


def duplicate_lines(spark, folder):
    t = _tables(spark, folder)
    return reading_ops.duplicate_lines(t.files, t.lines)


def late_lines(spark, folder):
    t = _tables(spark, folder)
    return reading_ops.late_lines(t.files, t.lines)


def reading_coverage_daily(spark, folder):
    t = _tables(spark, folder)
    return reading_ops.reading_coverage_daily(t.files, t.lines)


def dst_day_lengths(spark, folder):
    t = _tables(spark, folder)
    return reading_ops.dst_day_lengths(t.files, t.lines)


def profile_date_shift(spark, folder):
    t = _tables(spark, folder)
    return reading_ops.profile_date_shift(t.files, t.lines)


def repeated_logger_files(spark, folder):
    """Logger files and uploads, each with the earlier file that it repeats."""
    parts = []
    for prefix, arrived, is_upload in (("logger", "modified_at", False), ("upload", "uploaded_at", True)):
        files, lines = (read_table(configure(spark), folder, f"{prefix}_{t}") for t in ("files", "lines"))
        parts.append((
            files.select("campaign", "path", F.lit(is_upload).alias("is_upload"), "header", F.col(arrived).alias("arrived_at")),
            lines.select("path", F.lit(is_upload).alias("is_upload"), "line_no", "cells"),
        ))
    (files, lines), (more_files, more_lines) = parts
    return repeated_files(files.unionByName(more_files), lines.unionByName(more_lines))


# -- audits -----------------------------------------------------------------
def file_audit_extended(spark, folder):
    return _data(spark, folder, EXTENDED).audit


def file_audit_basic(spark, folder):
    return _data(spark, folder, BASIC).audit


def dropped_probe_columns(spark, folder):
    return audit_ops.dropped_probe_columns(_data(spark, folder, BASIC).summary)


def auxiliary_logger_status(spark, folder):
    return _data(spark, folder, EXTENDED).aux_status


def campaign_run_report(spark, folder):
    return _run_report(_data(spark, folder, EXTENDED))


def label_overlap_report(spark, folder):
    return _overlap(_data(spark, folder, EXTENDED))


# -- survey -----------------------------------------------------------------
def survey_dates(spark, folder):
    return survey_ops.survey_dates(_tables(spark, folder).survey)


def survey_labels(spark, folder):
    return survey_ops.survey_labels(_tables(spark, folder).survey)


def survey_shadowed_rows(spark, folder):
    return survey_ops.survey_shadowed_rows(_tables(spark, folder).survey)


def survey_depth_quarantine(spark, folder):
    return survey_ops.survey_depth_quarantine(_tables(spark, folder).survey)


def survey_site_match(spark, folder):
    t = _tables(spark, folder)
    return survey_ops.survey_site_match(t.files, t.survey)


def unlogged_survey_sites(spark, folder):
    t = _tables(spark, folder)
    return survey_ops.unlogged_survey_sites(t.files, t.survey)


def reference_labels(spark, folder):
    return survey_ops.reference_labels(_tables(spark, folder).reference)


# -- features ---------------------------------------------------------------
def daily_stats_extended(spark, folder):
    return _data(spark, folder, EXTENDED).daily_stats


def daily_stats_basic(spark, folder):
    return _data(spark, folder, BASIC).daily_stats


def daily_gradients(spark, folder):
    d = _data(spark, folder, EXTENDED)
    return feature_ops.daily_gradients(d.catalog, d.summary)


def daily_features_long_extended(spark, folder):
    d = _data(spark, folder, EXTENDED)
    return feature_ops.daily_features_long_extended(d.catalog, d.summary)


def daily_features_long_basic(spark, folder):
    d = _data(spark, folder, BASIC)
    return feature_ops.daily_features_long_basic(d.catalog, d.summary)


def daily_feature_matrix(spark, folder):
    d = _data(spark, folder, EXTENDED)
    return feature_ops.daily_feature_matrix(feature_ops.daily_features_long_extended(d.catalog, d.summary))


def labelled_daily_stats(spark, folder):
    d = _data(spark, folder, EXTENDED)
    return feature_ops.labelled_daily_stats(d.daily_stats, d.audit, d.catalog, d.labels)


def reference_training_rows(spark, folder):
    d = _data(spark, folder, EXTENDED)
    refs = d.training_rows.where(F.col("source_file") == "2024_reference")
    feats = d.features_long.select("path", "date", "feature", "value")
    return refs.join(feats, ["path", "date"]).select(
        "campaign", "site_id", "source_file", "date", "true_snow_depth_cm", "feature", "value"
    )


# -- training and scoring sets ----------------------------------------------
def training_rows_extended(spark, folder):
    return _data(spark, folder, EXTENDED).training_rows.select(*TRAINING_OUTPUT)


def training_rows_basic(spark, folder):
    return _data(spark, folder, BASIC).training_rows.select(*TRAINING_OUTPUT)


def scoring_rows_extended(spark, folder):
    return _data(spark, folder, EXTENDED).scoring_rows.select("campaign", "path", "source_file", "site_id", "date")


def scoring_rows_basic(spark, folder):
    return _data(spark, folder, BASIC).scoring_rows.select("campaign", "path", "source_file", "site_id", "date")


def training_summary(spark, folder):
    t = _tables(spark, folder)
    return ProfileData(t, BASIC).training_summary.unionByName(ProfileData(t, EXTENDED).training_summary)


def training_preview(spark, folder):
    return _data(spark, folder, BASIC).training_preview(20)


def _per_profile(spark, folder, attr: str, *cols: str) -> DataFrame:
    t = _tables(spark, folder)
    parts = []
    for profile in (BASIC, EXTENDED):
        df = getattr(ProfileData(t, profile), attr)
        parts.append(df.select(F.lit(profile.name).alias("profile"), *cols))
    return parts[0].unionByName(parts[1])


def model_feature_list(spark, folder):
    return _per_profile(spark, folder, "model_features", "campaign", "feature")


def feature_medians(spark, folder):
    return _per_profile(spark, folder, "feature_medians", "campaign", "feature", "median", "n_values")


def approx_feature_medians(spark, folder):
    t = _tables(spark, folder)
    parts = [
        ProfileData(t, p).approx_feature_medians().select(F.lit(p.name).alias("profile"), "campaign", "feature", "median", "n_values")
        for p in (BASIC, EXTENDED)
    ]
    return parts[0].unionByName(parts[1])


def imputed_training_features(spark, folder):
    return _data(spark, folder, EXTENDED).imputed_training_features.drop("true_snow_depth_cm")


# -- validation and prediction ----------------------------------------------
def forest_cross_validation(data: ProfileData, folds: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    rows = data.training_rows
    preds = val.out_of_fold_predictions(rows, data.training_features, folds, params)
    return val.with_row_details(preds, rows)


def forest_loo(data: ProfileData, params: ForestParams = ForestParams()) -> DataFrame:
    rows = data.training_rows
    return val.with_row_details(val.leave_one_out_predictions(rows, data.training_features, params), rows).drop("fold")


def fitted_models(data: ProfileData, params: ForestParams = ForestParams()) -> DataFrame:
    return val.fit_models(data.training_rows, data.training_features, params)


def predict_days(data: ProfileData, models: DataFrame, days: DataFrame) -> DataFrame:
    """Add a non-negative depth to file days of the campaigns that have a model."""
    keys = days.withColumn("row_key", F.concat_ws("|", "path", F.col("date").cast("string")))
    scored = val.score_days(models, data.scoring_features(keys), keys)
    p = F.col("prediction")
    return keys.join(scored, ["campaign", "row_key"]).select(
        "campaign", "path", "site_id", "date", "source_file",
        F.when(p < 0, F.lit(0.0)).otherwise(p).alias("predicted_snow_depth_cm"),
    )


def daily_predictions(data: ProfileData, params: ForestParams = ForestParams()) -> DataFrame:
    return predict_days(data, fitted_models(data, params), data.scoring_rows).drop("path")


def mean_baseline_loo(spark, folder):
    return val.mean_baseline_loo(_data(spark, folder, EXTENDED).training_rows)


def mean_baseline_metrics(spark, folder):
    return val.regression_metrics(mean_baseline_loo(spark, folder))


def forest_loo_extended(spark, folder):
    return forest_loo(_data(spark, folder, EXTENDED))


def forest_loo_basic(spark, folder):
    return forest_loo(_data(spark, folder, BASIC))


def validation_metrics_extended(spark, folder):
    return val.regression_metrics(forest_loo_extended(spark, folder))


def validation_metrics_basic(spark, folder):
    return val.regression_metrics(forest_loo_basic(spark, folder))


def predicted_vs_actual(spark, folder):
    return val.predicted_vs_actual(forest_loo_extended(spark, folder))


def site_validation_errors(spark, folder):
    return val.site_errors(forest_loo_extended(spark, folder))


def site_grouped_validation(spark, folder):
    d = _data(spark, folder, EXTENDED)
    return forest_cross_validation(d, val.site_folds(d.training_rows)).drop("fold")


def kfold_validation(spark, folder, k: int = 10):
    d = _data(spark, folder, EXTENDED)
    out = forest_cross_validation(d, val.k_folds(d.training_rows, k))
    return out.select("campaign", "site_id", "date", "true_snow_depth_cm", "source_file", "fold", "cv_predicted_cm")


def daily_predictions_extended(spark, folder):
    return daily_predictions(_data(spark, folder, EXTENDED))


def daily_predictions_basic(spark, folder):
    return daily_predictions(_data(spark, folder, BASIC))


def campaign_prediction_summary(spark, folder):
    return reports.campaign_prediction_summary(daily_predictions_extended(spark, folder))


def smoothed_daily_predictions(spark, folder, days: int = 3):
    return reports.smoothed_predictions(daily_predictions_extended(spark, folder), days)


def recorded_depth_comparison(spark, folder):
    """Whether the model's held-out predictions beat the depths that sensors recorded."""
    d = _data(spark, folder, EXTENDED)
    rows = d.training_rows
    predictions = val.leave_one_out_predictions(rows, d.training_features)
    held_out = predictions.join(rows, ["campaign", "row_key"]).join(d.catalog.select("path", "site_key"), "path")
    return reports.recorded_depth_comparison(held_out, survey_ops.recorded_depths(d.tables.survey))


def forest_feature_importance(spark, folder):
    d = _data(spark, folder, EXTENDED)
    importance = val.feature_importance(fitted_models(d))
    return importance.join(feature_ops.feature_heights(d.catalog), ["campaign", "feature"], "left").select(
        "campaign", "feature", "lower_height_m", "upper_height_m", "importance"
    )
