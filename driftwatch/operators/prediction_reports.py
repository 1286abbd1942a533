"""What predictions look like next to each other: by day, over time and against recorded depths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEPTH = "predicted_snow_depth_cm"


def campaign_prediction_summary(predictions: DataFrame) -> DataFrame:
    """Per campaign and day, the spread of depth across sites; a site's depth is the mean of its files."""
    sites = predictions.groupBy("campaign", "date", "site_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(DEPTH).alias("cm"), (F.max(DEPTH) - F.min(DEPTH)).alias("gap")
    )
    return sites.groupBy("campaign", "date").agg(
        F.sum("n").alias("n_files"), F.count(F.lit(1)).alias("n_sites"), F.min("cm").alias("min_cm"),
        F.avg("cm").alias("mean_cm"), F.max("cm").alias("max_cm"), F.stddev_samp("cm").alias("sd_cm"),
        F.max("gap").alias("max_site_gap_cm"),
    )


def smoothed_predictions(predictions: DataFrame, days: int = 3) -> DataFrame:
    """Each prediction with the median of its file's predictions up to ``days`` calendar days away."""
    near = Window.partitionBy("campaign", "source_file").orderBy(F.unix_date("date")).rangeBetween(-days, days)
    smooth = predictions.withColumn("smoothed_depth_cm", F.percentile(DEPTH, F.lit(0.5)).over(near))
    return smooth.select(
        "campaign", "site_id", "date", "source_file", DEPTH, "smoothed_depth_cm",
        (F.col(DEPTH) - F.col("smoothed_depth_cm")).alias("deviation_cm"),
    )


def recorded_depth_comparison(held_out: DataFrame, recorded: DataFrame) -> DataFrame:
    """Errors of recorded depths and of held-out predictions over the labels that have a recorded depth.

    ``held_out``: campaign, site_key, slot, true_snow_depth_cm, cv_predicted_cm;
    ``recorded``: campaign, site_key, slot, recorded_cm.
    """
    both = held_out.join(recorded, ["campaign", "site_key", "slot"])
    errors = {n: F.abs(F.col(c) - F.col("true_snow_depth_cm")) for n, c in (("recorded", "recorded_cm"), ("model", "cv_predicted_cm"))}
    return both.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[f(e).alias(f"{n}_{what}") for n, e in errors.items() for f, what in ((F.avg, "mae"), (F.max, "max_error"))],
    )
