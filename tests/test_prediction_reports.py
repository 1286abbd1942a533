"""Reports over predictions and the forest behind them, with values worked out by hand."""

import datetime as dt

import numpy as np
import pytest

from driftwatch.operators import validation as val
from driftwatch.operators.forest import fit_trees
from driftwatch.operators.prediction_reports import (
    campaign_prediction_summary,
    recorded_depth_comparison,
    smoothed_predictions,
)
from driftwatch.operators.survey import recorded_depths
from tests.builders import SURVEY_SCHEMA

PREDICTIONS = "campaign string, site_id bigint, date date, source_file string, predicted_snow_depth_cm double"


def _day(n):
    return dt.date(2024, 12, n)


def test_sites_count_once_in_the_daily_spread(spark):
    rows = [("c", 1, _day(1), "a.csv", 10.0), ("c", 1, _day(1), "b.csv", 20.0), ("c", 2, _day(1), "d.csv", 25.0),
            ("c", 2, _day(2), "d.csv", 7.0)]
    got = {r.date.day: r for r in campaign_prediction_summary(spark.createDataFrame(rows, PREDICTIONS)).collect()}
    first, second = got[1], got[2]
    assert (first.n_files, first.n_sites, first.min_cm, first.mean_cm, first.max_cm, first.max_site_gap_cm) == (3, 2, 15, 20, 25, 10)
    assert first.sd_cm == pytest.approx(50**0.5)
    assert second.sd_cm is None and second.max_site_gap_cm == 0


def test_smoothing_counts_calendar_days(spark):
    depths = {1: 30.0, 2: 31.0, 3: 90.0, 4: 32.0, 5: 33.0, 20: 8.0, 23: 10.0}
    rows = [("c", 1, _day(d), "a.csv", v) for d, v in depths.items()] + [("c", 1, _day(3), "b.csv", 1.0)]
    got = {(r.source_file, r.date.day): r for r in smoothed_predictions(spark.createDataFrame(rows, PREDICTIONS)).collect()}
    assert len(got) == len(rows)
    assert (got["a.csv", 3].smoothed_depth_cm, got["a.csv", 3].deviation_cm) == (32, 58)
    assert got["a.csv", 1].smoothed_depth_cm == 31.5
    assert got["a.csv", 20].smoothed_depth_cm == 9 and got["b.csv", 3].deviation_cm == 0


def test_recorded_depths_against_held_out_predictions(spark):
    sheet = [["", "", "", "", "12/1/2024", "", "12/2/2024"], ["A", "Ridge", " 7 ", "", "40", " 44 ", "50", "48"],
             ["A", "Creek", "8", "", "10", "n/a", "20"]]
    survey = spark.createDataFrame([("c", i, cells) for i, cells in enumerate(sheet)], SURVEY_SCHEMA)
    labels = [("c", "7", 0, 40.0, 41.0), ("c", "7", 1, 50.0, 43.0), ("c", "8", 0, 10.0, 99.0), ("c", "8", 1, 20.0, 99.0)]
    held_out = spark.createDataFrame(
        labels, "campaign string, site_key string, slot int, true_snow_depth_cm double, cv_predicted_cm double"
    )
    got = recorded_depth_comparison(held_out, recorded_depths(survey)).collect()
    assert [tuple(r) for r in got] == [("c", 2, 3.0, 4.0, 4.0, 7.0)]


def test_importance_follows_the_feature_that_splits(spark):
    rng = np.random.default_rng(3)
    depth = rng.normal(size=30)
    rows, feats = [], []
    for i, d in enumerate(depth):
        for campaign, label in (("c", 100 * d), ("flat", 123.456)):
            rows.append((campaign, f"r{i}", float(label)))
            feats += [(campaign, f"r{i}", "same", 1.0), (campaign, f"r{i}", "signal", float(d)), (campaign, f"r{i}", "absent", None)]
    models = val.fit_models(
        spark.createDataFrame(rows, "campaign string, row_key string, true_snow_depth_cm double"),
        spark.createDataFrame(feats, "campaign string, row_key string, feature string, value double"),
    )
    got = {(r.campaign, r.feature): r.importance for r in val.feature_importance(models).collect()}
    assert got == {("c", "same"): 0.0, ("c", "signal"): 1.0, ("flat", "same"): 0.0, ("flat", "signal"): 0.0}


def test_reduction_of_one_split_is_exact():
    forest = fit_trees(np.array([[0.0], [1.0]]), np.array([0.0, 10.0]), range(200), max_depth=1)
    # Two draws of two rows: half of the trees hold both rows once and reduce 50 to 0.
    assert forest.reduction[0] == pytest.approx(50 * (forest.feature[:, 0] == 0).sum())
