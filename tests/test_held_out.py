"""Held-out predictions against forests grown whole, one per fold."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftwatch.operators import validation as val
from driftwatch.operators.held_out import HeldOutTrees, leave_one_out_totals, medians_without_each_row, predict_fold
from tests.test_model import _features, _plain_tree, _rows


def _gappy(n=24, n_feat=4, seed=3):
    rng = np.random.default_rng(seed)
    values = rng.normal(size=(n, n_feat)).round(1)
    values[rng.random(values.shape) < 0.4] = np.nan
    return values, rng.integers(0, 200, size=n).astype(float)


def _whole_tree_prediction(values, y, drawn, held, depth):
    """What a tree grown whole on the drawn rows predicts for the first held-out row."""
    medians = np.nanmedian(np.delete(values, held, axis=0), axis=0)
    X = np.where(np.isnan(values), medians, values)
    used = np.unique(drawn)
    node = _plain_tree(X[used], y[used], np.bincount(drawn, minlength=len(y))[used].astype(float), depth)
    row = held if np.isscalar(held) else held[0]
    while isinstance(node, tuple):
        node = node[3] if X[row, node[0]] > node[1] else node[2]
    return node


def test_left_out_rows_match_trees_grown_whole():
    values, y = _gappy()
    n, n_trees = len(y), 6
    rng, expected, n_used = np.random.default_rng(7), np.zeros(n), np.zeros(n, dtype=int)
    while n_used.min() < n_trees:
        drawn = rng.integers(0, n, size=n - 1)
        for row in np.setdiff1d(np.arange(n), drawn):
            if n_used[row] < n_trees:
                expected[row] += _whole_tree_prediction(values, y, drawn, int(row), 4)
                n_used[row] += 1
    assert np.allclose(leave_one_out_totals(values, y, n_trees, 4, 7), expected)


def test_held_out_fold_matches_trees_grown_whole():
    values, y = _gappy()
    held = np.arange(len(y)) % 8 == 1
    rows, train = np.flatnonzero(held), np.flatnonzero(~held)
    draws = np.random.default_rng(5).integers(0, len(train), size=(10, len(train)))
    found = predict_fold(values, y, held, 10, 4, 5)
    for place in range(len(rows)):
        order = np.roll(rows, -place)
        expected = np.mean([_whole_tree_prediction(values, y, train[draw], order, 4) for draw in draws])
        assert found[place] == pytest.approx(expected)


def test_left_out_rows_share_trees(monkeypatch):
    grown, add_up = [], HeldOutTrees.add_up
    monkeypatch.setattr(HeldOutTrees, "add_up", lambda self, samples, *rest: (grown.append(len(samples)), add_up(self, samples, *rest)))
    monkeypatch.setattr("driftwatch.operators.held_out.VALUES_AT_ONCE", 1000)
    values, y = _gappy(n=80)
    leave_one_out_totals(values, y, 30, 3)
    # A forest for every row would need 2,400.
    assert sum(grown) < 150


def test_only_trees_that_a_row_needs_are_grown(monkeypatch):
    idle, add_up = [], HeldOutTrees.add_up

    def watched(self, samples, tree, row, total):
        idle.append(len(samples) - len(np.unique(tree)))
        add_up(self, samples, tree, row, total)

    monkeypatch.setattr(HeldOutTrees, "add_up", watched)
    leave_one_out_totals(*_gappy(), 5, 3)
    assert idle and sum(idle) == 0


def test_known_values_are_searched_once_for_all_medians():
    values, y = _gappy()
    trees = HeldOutTrees(values, y, medians_without_each_row(values), 4)
    assert len(trees.medians) > 2 and len(trees.x) == np.count_nonzero(~np.isnan(values))


def test_leave_one_out_laws(spark):
    labels = [0, 10, 20, 35, 12, 7, 50, 3]
    rows, feats = _rows(spark, labels), _features(spark, len(labels))
    changed = rows.withColumn("true_snow_depth_cm", F.when(F.col("row_key") == "r3", 999.0).otherwise(F.col("true_snow_depth_cm")))
    first, again = ({r.row_key: r.cv_predicted_cm for r in val.leave_one_out_predictions(x, feats).collect()} for x in (rows, changed))
    assert len(first) == len(labels) and again["r3"] == first["r3"]
    for i in range(len(labels)):
        others = labels[:i] + labels[i + 1:]
        assert min(others) <= first[f"r{i}"] <= max(others)
    assert val.leave_one_out_predictions(_rows(spark, [1, 2, 3, 4]), feats).count() == 0


def test_rows_without_features_get_a_mean(spark):
    rows = _rows(spark, [5, 5, 5, 5, 5, 5])
    found = val.leave_one_out_predictions(rows, _features(spark, 6).where("false")).collect()
    assert [r.cv_predicted_cm for r in found] == [5.0] * 6


def test_plot_table_fits_the_forests_once(spark):
    rows = _rows(spark, [0, 10, 20, 35, 12, 7])
    predictions = val.with_row_details(val.leave_one_out_predictions(rows, _features(spark, 6)), rows)
    plan = val.predicted_vs_actual(predictions)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("fit_block") == 1
