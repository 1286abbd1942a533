"""Model fitting, out-of-fold validation, metrics and daily predictions.

Every campaign gets its own model.  A training row travels as one packed row of
features.  Validation fits one forest per fold; a campaign's folds are dealt
into blocks and each (campaign, block) is one grouped pandas task holding the
campaign's training rows.  Leave-one-out validation deals trees into blocks
instead, as its folds share them.  The final forest is grown in blocks of trees, each by
a task of its own, and stored as one row per block.  A campaign's training set is
bounded by its survey sheet (at most seven labels per sensor file plus the
reference rows), so one task can hold it.

Metrics, the mean baseline and the plot table are plain Spark aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.operators.forest import Inputs, Table, fit_trees, pack_model, predict, unpack_model
from driftwatch.operators.held_out import leave_one_out_totals, predict_fold
from driftwatch.profiles import MIN_VALIDATION_ROWS, ForestParams

OUT_OF_FOLD_SCHEMA = "campaign string, row_key string, fold int, cv_predicted_cm double"
LEFT_OUT_SCHEMA = "campaign string, row_key string, fold int, block int, total double, low double, high double"
MODEL_SCHEMA = "campaign string, block int, n_trees int, model binary"
SCORE_SCHEMA = "campaign string, row_key string, prediction double"
VALIDATION_COLUMNS = ("campaign", "site_id", "date", "true_snow_depth_cm", "source_file", "cv_predicted_cm")

# Upper bound on parallel tasks per campaign during validation.
DEFAULT_BLOCKS_PER_CAMPAIGN = 256

# Trees of the final forest that one task grows.
TREES_PER_BLOCK = 20

# Trees of every left-out row that one task grows; rows share most of them.
LEFT_OUT_TREES_PER_BLOCK = 30

# File days that one task scores with a campaign's model.
DAYS_PER_BLOCK = 2000


def _spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal groups that are small to ship but long to compute over many tasks.

    Adaptive execution does not coalesce an explicit number of partitions.
    With several times as many as can run at once, few groups share a task.
    """
    spark = df.sparkSession
    slots = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(8 * slots, *keys).groupBy(*keys)


def pack_features(features: DataFrame) -> DataFrame:
    """(campaign, row_key, names, values): the features of a row that have a value, as two arrays."""
    known = features.where(F.col("value").isNotNull()).groupBy("campaign", "row_key").agg(
        F.sort_array(F.collect_list(F.struct("feature", "value"))).alias("entries")
    )
    return known.select("campaign", "row_key", F.col("entries.feature").alias("names"), F.col("entries.value").alias("values"))


def _with_packed(rows: DataFrame, features: DataFrame) -> DataFrame:
    """Add ``names`` and ``values`` to rows; both are empty for rows without features."""
    joined = rows.join(pack_features(features), ["campaign", "row_key"], "left")
    return joined.withColumn("names", F.coalesce("names", F.array().cast("array<string>"))).withColumn(
        "values", F.coalesce("values", F.array().cast("array<double>"))
    )


def _training_rows(rows: DataFrame, features: DataFrame) -> DataFrame:
    return _with_packed(rows.select("campaign", "row_key", F.col("true_snow_depth_cm").alias("label")), features)


def leave_one_out_folds(rows: DataFrame) -> DataFrame:
    """One fold per training row, for campaigns with enough rows to validate."""
    n = Window.partitionBy("campaign")
    counted = rows.withColumn("n", F.count(F.lit(1)).over(n)).where(F.col("n") >= MIN_VALIDATION_ROWS)
    return counted.select(
        "campaign", "row_key",
        (F.row_number().over(Window.partitionBy("campaign").orderBy("row_key")) - 1).cast("int").alias("fold"),
    )


def k_folds(rows: DataFrame, k: int = 10) -> DataFrame:
    """K folds of floor(N/K) or ceil(N/K) rows, dealt in a fixed pseudo-random row order."""
    n = Window.partitionBy("campaign")
    counted = rows.withColumn("n", F.count(F.lit(1)).over(n)).where(F.col("n") >= k)
    order = Window.partitionBy("campaign").orderBy(F.xxhash64("row_key"), "row_key")
    return counted.select("campaign", "row_key", ((F.row_number().over(order) - 1) % k).cast("int").alias("fold"))


def site_folds(rows: DataFrame) -> DataFrame:
    """One fold per site id, for campaigns with at least two sites."""
    n_sites = rows.groupBy("campaign").agg(F.count_distinct("site_id").alias("n_sites")).where(F.col("n_sites") >= 2)
    dense = Window.partitionBy("campaign").orderBy("site_id")
    return rows.join(n_sites, "campaign", "left_semi").select(
        "campaign", "row_key", (F.dense_rank().over(dense) - 1).cast("int").alias("fold")
    )


def out_of_fold_predictions(
    rows: DataFrame,
    features: DataFrame,
    folds: DataFrame,
    params: ForestParams = ForestParams(),
    blocks_per_campaign: int = DEFAULT_BLOCKS_PER_CAMPAIGN,
) -> DataFrame:
    """Predict each row with a forest fitted on the campaign's rows outside its fold.

    Features present in no training row of a fold are dropped for that fold,
    and gaps are filled with that fold's training medians.  Predictions are
    not floored.
    """
    n_folds = folds.groupBy("campaign").agg((F.max("fold") + 1).alias("n_folds"))
    n_blocks = F.least("n_folds", F.lit(blocks_per_campaign))
    blocks = n_folds.select("campaign", F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block"), n_blocks.alias("n_blocks"))
    data = _training_rows(rows, features).join(folds, ["campaign", "row_key"]).join(blocks, "campaign")
    n_trees, max_depth, seed = params.n_trees, params.max_depth, params.seed

    def fit_block(pdf: pd.DataFrame) -> pd.DataFrame:
        # Bootstrap draws go by position, so rows are put in a fixed order first.
        pdf = pdf.sort_values("row_key", ignore_index=True)
        table, label, fold = Table.of(pdf["names"], pdf["values"]), pdf["label"].to_numpy(), pdf["fold"].to_numpy()
        predicted = np.full(len(pdf), np.nan)
        for number in range(int(pdf["block"][0]), int(fold.max()) + 1, int(pdf["n_blocks"][0])):
            held = fold == number
            if held.any() and not held.all():
                predicted[held] = predict_fold(table.values, label, held, n_trees, max_depth, seed)
        pdf["cv_predicted_cm"] = predicted
        return pdf.loc[~np.isnan(predicted), ["campaign", "row_key", "fold", "cv_predicted_cm"]]

    return _spread(data, "campaign", "block").applyInPandas(fit_block, OUT_OF_FOLD_SCHEMA)


def leave_one_out_predictions(
    rows: DataFrame, features: DataFrame, params: ForestParams = ForestParams(), trees_per_block: int = LEFT_OUT_TREES_PER_BLOCK
) -> DataFrame:
    """Predict each row with a forest fitted on all other rows of its campaign.

    Features and medians are those of the other rows, as in
    ``out_of_fold_predictions``.  Each of a row's trees is grown on a bootstrap
    sample of the other rows; rows that a sample misses share its tree.
    """
    data = _training_rows(rows, features).join(leave_one_out_folds(rows), ["campaign", "row_key"])
    n_trees, max_depth, seed = params.n_trees, params.max_depth, params.seed

    def fit_block(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("row_key", ignore_index=True)
        table, label, block = Table.of(pdf["names"], pdf["values"]), pdf["label"].to_numpy(), int(pdf["block"][0])
        wanted = min(trees_per_block, n_trees - block * trees_per_block)
        pdf["total"] = leave_one_out_totals(table.values, label, wanted, max_depth, (seed, block))
        # The smallest and largest label of the other rows.
        place, ordered = np.argsort(np.argsort(label, kind="stable"), kind="stable"), np.sort(label)
        pdf["low"], pdf["high"] = np.where(place == 0, ordered[1], ordered[0]), np.where(place == len(label) - 1, ordered[-2], ordered[-1])
        return pdf[["campaign", "row_key", "fold", "block", "total", "low", "high"]]

    blocks = F.explode(F.sequence(F.lit(0), F.lit((n_trees - 1) // trees_per_block))).alias("block")
    totals = _spread(data.select("*", blocks), "campaign", "block").applyInPandas(fit_block, LEFT_OUT_SCHEMA)
    # Added up in the order of the blocks, so that reruns agree to the last digit.
    per_row = totals.groupBy("campaign", "row_key", "fold", "low", "high").agg(
        F.sort_array(F.collect_list(F.struct("block", "total"))).alias("blocks")
    )
    mean = F.aggregate("blocks", F.lit(0.0), lambda total, block: total + block["total"]) / n_trees
    # Averaging may round beyond the labels it averages.
    return per_row.select("campaign", "row_key", "fold", F.least(F.greatest(mean, "low"), "high").alias("cv_predicted_cm"))


def with_row_details(predictions: DataFrame, rows: DataFrame) -> DataFrame:
    return predictions.join(rows, ["campaign", "row_key"]).select(*VALIDATION_COLUMNS, "fold")


def training_rows_elsewhere(rows: DataFrame, features: DataFrame, campaigns: DataFrame) -> DataFrame:
    """For each of ``campaigns``, the packed training rows of all other campaigns, under its name."""
    targets = campaigns.select(F.col("campaign").alias("target")).distinct()
    others = _training_rows(rows, features).join(targets, F.col("campaign") != F.col("target"))
    return others.select(F.col("target").alias("campaign"), "row_key", "label", "names", "values")


def fit_models(
    rows: DataFrame, features: DataFrame, params: ForestParams = ForestParams(), trees_per_block: int = TREES_PER_BLOCK
) -> DataFrame:
    """One packed forest per campaign, fitted on all its training rows; see ``fit_packed_rows``."""
    return fit_packed_rows(_training_rows(rows, features), params, trees_per_block)


def fit_packed_rows(
    rows: DataFrame, params: ForestParams = ForestParams(), trees_per_block: int = TREES_PER_BLOCK
) -> DataFrame:
    """One packed forest per campaign, fitted on ``rows`` with packed features, in rows of ``trees_per_block`` trees.

    Columns: ``campaign``, ``block``, ``n_trees`` and ``model``.  Each block is
    grown by a task of its own; the trees are the same for every block size.
    """
    n_trees, max_depth, seed = params.n_trees, params.max_depth, params.seed

    def fit_block(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("row_key", ignore_index=True)
        table, block = Table.of(pdf["names"], pdf["values"]), int(pdf["block"][0])
        inputs = Inputs.learn(table)
        trees = range(block * trees_per_block, min((block + 1) * trees_per_block, n_trees))
        forest = fit_trees(inputs.matrix(table), pdf["label"].to_numpy(), trees, max_depth, seed)
        return pd.DataFrame({"campaign": pdf["campaign"][:1], "block": block, "n_trees": len(trees), "model": [pack_model(forest, inputs)]})

    blocks = F.explode(F.sequence(F.lit(0), F.lit((n_trees - 1) // trees_per_block))).alias("block")
    return _spread(rows.select("*", blocks), "campaign", "block").applyInPandas(fit_block, MODEL_SCHEMA)


def score_days(
    models: DataFrame, score_features: DataFrame, score_keys: DataFrame, days_per_block: int = DAYS_PER_BLOCK
) -> DataFrame:
    """Predict the scoring rows of every campaign that has a model, a limited number of days per task.

    Features that a row lacks are filled with the model's training medians;
    features that the model does not know are ignored.
    """
    blocks = score_keys.groupBy("campaign").agg(F.ceil(F.count(F.lit(1)) / days_per_block).alias("n_blocks"))
    keys = score_keys.select("campaign", "row_key").distinct().join(blocks, "campaign")
    keys = keys.select("campaign", "row_key", F.pmod(F.xxhash64("row_key"), "n_blocks").alias("day_block"))
    copies = models.join(blocks, "campaign").select(
        "campaign", "block", "model", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)).alias("day_block")
    )

    def score_block(days: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        if days.empty or model.empty:
            return pd.DataFrame({c: pd.Series(dtype=t) for c, t in (("campaign", object), ("row_key", object), ("prediction", float))})
        packed = model.sort_values("block")["model"]
        X = unpack_model(packed.iloc[0])[1].matrix(Table.of(days["names"], days["values"]))
        return days[["campaign", "row_key"]].assign(prediction=predict((unpack_model(block)[0] for block in packed), X))

    by_block = _with_packed(keys, score_features).groupBy("campaign", "day_block")
    return by_block.cogroup(copies.groupBy("campaign", "day_block")).applyInPandas(score_block, SCORE_SCHEMA)


def feature_importance(models: DataFrame) -> DataFrame:
    """``campaign``, ``feature``, ``importance``: its share of the forest's reductions of squared error."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for campaign, model in zip(batch["campaign"], batch["model"]):
                forest, inputs = unpack_model(model)
                yield pd.DataFrame({"campaign": campaign, "feature": inputs.names, "reduction": forest.reduction[: len(inputs.names)]})

    reductions = models.mapInPandas(unpack, "campaign string, feature string, reduction double")
    reductions = reductions.groupBy("campaign", "feature").agg(F.sum("reduction").alias("reduction"))
    total = F.sum("reduction").over(Window.partitionBy("campaign"))
    share = F.when(total > 0, F.col("reduction") / total).otherwise(0.0)
    return reductions.select("campaign", "feature", share.alias("importance"))


def mean_baseline_loo(rows: DataFrame) -> DataFrame:
    """Leave-one-out predictions of the mean of the other labels."""
    n = Window.partitionBy("campaign")
    stats = rows.withColumn("n", F.count(F.lit(1)).over(n)).withColumn("s", F.sum("true_snow_depth_cm").over(n))
    return stats.where(F.col("n") >= MIN_VALIDATION_ROWS).select(
        "campaign", "site_id", "date", "true_snow_depth_cm", "source_file",
        ((F.col("s") - F.col("true_snow_depth_cm")) / (F.col("n") - 1)).alias("cv_predicted_cm"),
    )


def regression_metrics(predictions: DataFrame, group: tuple[str, ...] = ("campaign",)) -> DataFrame:
    """Row count, mean absolute error and R-squared (1 or 0 when the labels are constant)."""
    y, p = F.col("true_snow_depth_cm"), F.col("cv_predicted_cm")
    agg = predictions.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.sum((y - p) * (y - p)).alias("sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("sst"),
    )
    r2 = F.when(F.col("sst") == 0, F.when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
        1 - F.col("sse") / F.col("sst")
    )
    return agg.select(*group, "n_rows", "mae", r2.alias("r2"))


def predicted_vs_actual(predictions: DataFrame) -> DataFrame:
    """Actual against predicted depth with the campaign-wide bounds of the identity line."""
    # A window, as a join to the bounds would fit all forests twice.
    campaign = Window.partitionBy("campaign")
    actual, predicted = F.col("true_snow_depth_cm"), F.col("cv_predicted_cm")
    return predictions.select(
        "campaign", actual.alias("actual"), predicted.alias("predicted"),
        F.min(F.least(actual, predicted)).over(campaign).alias("lo"),
        F.max(F.greatest(actual, predicted)).over(campaign).alias("hi"),
    )


def site_errors(predictions: DataFrame) -> DataFrame:
    err = F.col("cv_predicted_cm") - F.col("true_snow_depth_cm")
    return predictions.groupBy("campaign", "site_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias")
    )
