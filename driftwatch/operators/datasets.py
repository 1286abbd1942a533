"""Training and scoring sets of one profile, and the shared inputs behind them.

``ProfileData`` wires the operators together lazily: every attribute is a
DataFrame built on first use, so a query touches only what it needs and
queries built from one instance share the same plans.  The line summary and
the small training sets are persisted because several branches of one plan
read them.  All work stays in Spark; the only
values brought to the driver are distinct feature names for the optional
wide matrix.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.operators import audit as audit_ops
from driftwatch.operators import features as feature_ops
from driftwatch.operators.files import AUX_ROLE, SENSOR_ROLE, file_catalog, lines_per_file
from driftwatch.operators.readings import daily_summary, ok_days
from driftwatch.operators.survey import reference_labels, survey_labels
from driftwatch.profiles import AUX_SITE_ID, AUX_SOURCE, EXTENDED, MIN_VALIDATION_ROWS, Profile
from driftwatch.sources.tables import SensorTables

SITE_ID_FEATURE = "site_id"
TRAINING_COLUMNS = ("campaign", "source_file", "site_id", "date", "slot", "true_snow_depth_cm")


class ProfileData:
    """Lazily built DataFrames of one profile over one set of tables."""

    def __init__(self, tables: SensorTables, profile: Profile = EXTENDED):
        self.tables = tables
        self.profile = profile
        self._kept: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        self._kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return self._kept[-1]

    def release(self) -> None:
        """Free what the session keeps of these DataFrames; needed when many batches share a session."""
        while self._kept:
            self._kept.pop().unpersist()

    # -- inputs -------------------------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        return file_catalog(self.tables.files)

    @cached_property
    def summary(self) -> DataFrame:
        roles = (SENSOR_ROLE, AUX_ROLE) if self.profile.auxiliary_rows else (SENSOR_ROLE,)
        summary = daily_summary(self.catalog, self.tables.lines, self.profile, roles)
        # Audits, day lists and features all read this aggregate; keep one copy (spilling
        # to disk as needed, recomputed from lineage if an executor is lost).
        return self._keep(summary)

    @cached_property
    def labels(self) -> DataFrame:
        return survey_labels(self.tables.survey)

    @cached_property
    def line_counts(self) -> DataFrame:
        return lines_per_file(self.tables.lines)

    @cached_property
    def audit(self) -> DataFrame:
        return audit_ops.file_audit(self.catalog, self.line_counts, self.summary, self.labels, self.profile)

    @cached_property
    def aux_status(self) -> DataFrame:
        return audit_ops.auxiliary_logger_status(self.catalog, self.summary, self.tables.reference)

    # -- features -----------------------------------------------------------
    @cached_property
    def daily_stats(self) -> DataFrame:
        if self.profile.variance_and_gradients:
            return feature_ops.daily_stats_extended(self.catalog, self.summary)
        return feature_ops.daily_stats_basic(self.catalog, self.summary)

    @cached_property
    def features_long(self) -> DataFrame:
        """(campaign, path, source_file, date, feature, value) for every file day."""
        if self.profile.variance_and_gradients:
            long = feature_ops.daily_features_long_extended(self.catalog, self.summary)
        else:
            long = feature_ops.daily_features_long_basic(self.catalog, self.summary)
        return long.withColumnRenamed(self.profile.day_column, "date")

    # -- labelled rows ------------------------------------------------------
    @cached_property
    def file_days(self) -> DataFrame:
        return ok_days(self.summary).select("path", F.col("day").alias("date"))

    @cached_property
    def training_rows(self) -> DataFrame:
        """Training rows with their file path and a unique ``row_key``."""
        ok = self.audit.where(F.col("status") == audit_ops.OK).select("campaign", "path", "source_file", "site_key")
        ids = self.catalog.select("path", "site_id")
        survey_rows = (
            ok.join(self.labels.select("campaign", "site_key", "slot", "date", "true_snow_depth_cm"), ["campaign", "site_key"])
            .join(self.file_days, ["path", "date"], "left_semi")
            .join(ids, "path")
            .select(
                "campaign", "path", "source_file", "site_id", "date", "slot", "true_snow_depth_cm",
                F.concat_ws("|", F.col("path"), F.col("slot").cast("string")).alias("row_key"),
            )
        )
        if not self.profile.auxiliary_rows:
            return self._keep(survey_rows)
        ok_aux = self.aux_status.where(F.col("status") == audit_ops.OK).select("campaign")
        aux_paths = self.catalog.where(F.col("role") == AUX_ROLE).select("campaign", "path")
        refs = reference_labels(self.tables.reference).join(ok_aux, "campaign", "left_semi").join(aux_paths, "campaign")
        refs = refs.join(self.file_days, ["path", "date"], "left_semi")
        copy = F.row_number().over(Window.partitionBy("campaign", "date", "true_snow_depth_cm").orderBy("path"))
        aux_rows = refs.select(
            "campaign", "path", F.lit(AUX_SOURCE).alias("source_file"), F.lit(AUX_SITE_ID).cast("bigint").alias("site_id"),
            "date", F.lit(None).cast("int").alias("slot"), "true_snow_depth_cm",
            F.concat_ws("|", F.col("path"), F.col("date").cast("string"), F.col("true_snow_depth_cm").cast("string"),
                        copy.cast("string")).alias("row_key"),
        )
        return self._keep(survey_rows.unionByName(aux_rows))

    @cached_property
    def scoring_rows(self) -> DataFrame:
        """Every day of every sensor file that contributed a training row."""
        trained = self.training_rows.where(F.col("source_file") != AUX_SOURCE).select("path").distinct()
        files = self.catalog.where(F.col("role") == SENSOR_ROLE).join(trained, "path", "left_semi")
        return files.select("campaign", "path", "source_file", "site_id").join(self.file_days, "path")

    @cached_property
    def sensor_days(self) -> DataFrame:
        """Every day with statistics of every sensor file."""
        files = self.catalog.where(F.col("role") == SENSOR_ROLE)
        days = self.daily_stats.select("path", F.col(self.profile.day_column).alias("date")).distinct()
        return files.select("campaign", "path", "source_file", "site_id").join(days, "path")

    @cached_property
    def unlabelled_rows(self) -> DataFrame:
        """Every day with statistics of the sensor files that contributed no training row."""
        return self.sensor_days.join(self.training_rows, "path", "left_anti")

    # -- model inputs -------------------------------------------------------
    def _with_features(self, rows: DataFrame, key: str) -> DataFrame:
        feats = self.features_long.select("path", "date", "feature", "value")
        long = rows.select("campaign", key, "path", "date").join(feats, ["path", "date"]).select(
            "campaign", key, "feature", "value"
        )
        if self.profile.site_id_feature:
            long = long.unionByName(
                rows.select("campaign", key, F.lit(SITE_ID_FEATURE).alias("feature"), F.col("site_id").cast("double").alias("value"))
            )
        return long

    @cached_property
    def training_features(self) -> DataFrame:
        """(campaign, row_key, feature, value): every feature of every training row, values may be null."""
        return self._keep(self._with_features(self.training_rows, "row_key"))

    def scoring_features(self, days: DataFrame) -> DataFrame:
        """(campaign, row_key, feature, value) of file days given as campaign, row_key, path and date."""
        return self._with_features(days, "row_key")

    @cached_property
    def model_features(self) -> DataFrame:
        """Per campaign, the features with a non-null value in at least one training row."""
        return (
            self.training_features.groupBy("campaign", "feature")
            .agg(F.count("value").alias("n"))
            .where(F.col("n") > 0)
            .select("campaign", "feature")
        )

    @cached_property
    def feature_medians(self) -> DataFrame:
        """Exact median of each model feature over training rows (middle pair averaged)."""
        values = self.training_features.where(F.col("value").isNotNull())
        return values.groupBy("campaign", "feature").agg(
            F.median("value").alias("median"), F.count(F.lit(1)).alias("n_values")
        )

    def approx_feature_medians(self, relative_error: float = 0.001) -> DataFrame:
        """Medians from a bounded-memory quantile sketch, for very large training sets."""
        values = self.training_features.where(F.col("value").isNotNull())
        accuracy = max(1, int(round(1.0 / relative_error)))
        return values.groupBy("campaign", "feature").agg(
            F.percentile_approx("value", 0.5, accuracy).alias("median"), F.count(F.lit(1)).alias("n_values")
        )

    @cached_property
    def imputed_training_features(self) -> DataFrame:
        grid = self.training_rows.select(*TRAINING_COLUMNS, "row_key").join(self.model_features, "campaign")
        vals = self.training_features.select("row_key", "feature", "value")
        med = self.feature_medians.select("campaign", "feature", "median")
        return (
            grid.join(vals, ["row_key", "feature"], "left")
            .join(med, ["campaign", "feature"], "left")
            .select(*TRAINING_COLUMNS, "feature", F.coalesce(F.col("value"), F.col("median")).alias("value"))
        )

    # -- reports ------------------------------------------------------------
    @cached_property
    def training_summary(self) -> DataFrame:
        return self.training_rows.groupBy("campaign").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct("site_id").alias("n_sites")
        ).select(F.lit(self.profile.name).alias("profile"), "campaign", "n_rows", "n_sites")

    def training_preview(self, n: int = 20) -> DataFrame:
        """The first ``n`` training rows per campaign in file-name then survey-slot order."""
        order = Window.partitionBy("campaign").orderBy(F.col("source_file").cast("binary"), "slot")
        ranked = self.training_rows.withColumn("rank", F.row_number().over(order))
        return ranked.where(F.col("rank") <= n).select(
            "campaign", F.col("rank").cast("int"), "site_id", "date", "true_snow_depth_cm", "source_file"
        )

    def failed_campaigns(self) -> DataFrame:
        """Campaigns that end without a model: no sensor CSV file, or no training row."""
        campaigns = self.tables.files.select("campaign").unionByName(self.tables.survey.select("campaign")).distinct()
        with_files = self.catalog.where(F.col("role") == SENSOR_ROLE).select("campaign").distinct()
        trained = self.training_rows.select("campaign").distinct()
        no_files = campaigns.join(with_files, "campaign", "left_anti").withColumn("reason", F.lit("no_sensor_files"))
        no_rows = (
            campaigns.join(with_files, "campaign", "left_semi")
            .join(trained, "campaign", "left_anti")
            .withColumn("reason", F.lit("no_training_rows"))
        )
        return no_files.unionByName(no_rows).select(F.lit(self.profile.name).alias("profile"), "campaign", "reason")


def campaign_run_report(data: ProfileData) -> DataFrame:
    """Per campaign: files listed, accepted and rejected, labels, training rows, sites, validation."""
    t = data.tables
    campaigns = t.files.select("campaign").unionByName(t.survey.select("campaign")).distinct()
    files = data.audit.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("n_sensor_files"),
        F.count_if(F.col("status") == audit_ops.OK).alias("n_ok"),
        F.count_if(F.col("status") != audit_ops.OK).alias("n_rejected"),
    )
    labels = data.labels.groupBy("campaign").agg(F.count(F.lit(1)).alias("n_labels"))
    rows = data.training_rows.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("n_training_rows"),
        F.count_distinct("site_id").alias("n_sites"),
        F.bool_or(F.col("source_file") == AUX_SOURCE).alias("has_aux_rows"),
    )
    out = campaigns.join(files, "campaign", "left").join(labels, "campaign", "left").join(rows, "campaign", "left")

    def zero(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select(
        "campaign", zero("n_sensor_files"), zero("n_ok"), zero("n_rejected"), zero("n_labels"),
        zero("n_training_rows"), zero("n_sites"), F.coalesce(F.col("has_aux_rows"), F.lit(False)).alias("has_aux_rows"),
        (F.coalesce(F.col("n_training_rows"), F.lit(0)) >= MIN_VALIDATION_ROWS).alias("validates"),
    )


def label_overlap_report(data: ProfileData) -> DataFrame:
    """Per campaign survey slot: labelled sites, their files, and files with readings that day."""
    from driftwatch.operators.survey import survey_dates, survey_site_match

    t = data.tables
    dates = survey_dates(t.survey).where(F.col("survey_date").isNotNull()).select("campaign", "slot", "survey_date")
    labels = data.labels.select("campaign", "site_key", "slot")
    n_labels = labels.groupBy("campaign", "slot").agg(F.count(F.lit(1)).alias("n_labels"))
    matched = survey_site_match(t.files, t.survey).select("campaign", "site_key", "path")
    files = labels.join(matched, ["campaign", "site_key"]).join(dates, ["campaign", "slot"])
    days = ok_days(data.summary).select("path", F.col("day").alias("survey_date"), F.lit(True).alias("has_day"))
    per_slot = files.join(days, ["path", "survey_date"], "left").groupBy("campaign", "slot").agg(
        F.count_distinct("path").alias("n_files"),
        F.count_distinct(F.when(F.col("has_day"), F.col("path"))).alias("n_files_with_day"),
    )
    out = dates.join(n_labels, ["campaign", "slot"], "left").join(per_slot, ["campaign", "slot"], "left")
    return out.select(
        "campaign", "slot", "survey_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_labels", "n_files", "n_files_with_day")],
    )
