"""Validation, metrics and forest laws on small inputs built here."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from driftwatch.operators import validation as val
from driftwatch.operators import forest as forests
from driftwatch.operators.forest import fit_forest, fit_trees, predict

ROWS_SCHEMA = "campaign string, row_key string, site_id bigint, date date, true_snow_depth_cm double, source_file string"


def _rows(spark, labels, sites=None):
    sites = sites or [1] * len(labels)
    data = [("c1", f"r{i}", sites[i], dt.date(2024, 11, 1 + i), float(y), f"site_{sites[i]}.csv") for i, y in enumerate(labels)]
    return spark.createDataFrame(data, ROWS_SCHEMA)


def test_mean_baseline_and_metrics(spark):
    rows = _rows(spark, [0, 10, 20, 30, 40])
    loo = val.mean_baseline_loo(rows)
    got = sorted((r["true_snow_depth_cm"], r["cv_predicted_cm"]) for r in loo.collect())
    assert [p for _, p in got] == [25.0, 22.5, 20.0, 17.5, 15.0]
    m = val.regression_metrics(loo).first()
    assert m["n_rows"] == 5 and m["mae"] == 15.0 and abs(m["r2"] - (-0.5625)) < 1e-12


def test_baseline_needs_five_rows(spark):
    assert val.mean_baseline_loo(_rows(spark, [1, 2, 3, 4])).count() == 0


def test_r2_with_constant_labels(spark):
    exact = spark.createDataFrame([("c", 5.0, 5.0), ("c", 5.0, 5.0)], "campaign string, true_snow_depth_cm double, cv_predicted_cm double")
    off = spark.createDataFrame([("c", 5.0, 4.0), ("c", 5.0, 5.0)], "campaign string, true_snow_depth_cm double, cv_predicted_cm double")
    assert val.regression_metrics(exact).first()["r2"] == 1.0
    assert val.regression_metrics(off).first()["r2"] == 0.0


def _features(spark, n, seed=0):
    rng = np.random.default_rng(seed)
    vals = []
    for i in range(n):
        for f in range(3):
            v = None if (i + f) % 5 == 0 else float(rng.normal())
            vals.append(("c1", f"r{i}", f"f{f}", v))
    return spark.createDataFrame(vals, "campaign string, row_key string, feature string, value double")


def test_forest_leave_one_out_laws(spark):
    labels = [0, 10, 20, 35, 12, 7, 50, 3]
    rows = _rows(spark, labels, sites=[1, 1, 2, 2, 3, 3, 4, 4])
    feats = _features(spark, len(labels))
    first = {r["row_key"]: r["cv_predicted_cm"] for r in
             val.out_of_fold_predictions(rows, feats, val.leave_one_out_folds(rows)).collect()}
    assert len(first) == len(labels)
    for i, y in enumerate(labels):
        others = labels[:i] + labels[i + 1:]
        assert min(others) - 1e-9 <= first[f"r{i}"] <= max(others) + 1e-9
    # Changing a held-out label must not change its own prediction.
    changed = rows.withColumn("true_snow_depth_cm", F.when(F.col("row_key") == "r3", 999.0).otherwise(F.col("true_snow_depth_cm")))
    again = {r["row_key"]: r["cv_predicted_cm"] for r in
             val.out_of_fold_predictions(changed, feats, val.leave_one_out_folds(changed)).collect()}
    assert again["r3"] == first["r3"]


def test_site_folds_never_see_own_site(spark):
    labels = [0, 10, 20, 35, 12, 7]
    rows = _rows(spark, labels, sites=[1, 1, 2, 2, 3, 3])
    feats = _features(spark, len(labels))
    out = {r["row_key"]: r["cv_predicted_cm"] for r in
           val.out_of_fold_predictions(rows, feats, val.site_folds(rows)).collect()}
    for i, y in enumerate(labels):
        others = [v for j, v in enumerate(labels) if j // 2 != i // 2]
        assert min(others) - 1e-9 <= out[f"r{i}"] <= max(others) + 1e-9


def test_k_folds_are_balanced(spark):
    rows = _rows(spark, list(range(23)))
    sizes = sorted(r["count"] for r in val.k_folds(rows, 10).groupBy("fold").count().collect())
    assert sizes[0] >= 2 and sizes[-1] <= 3 and sum(sizes) == 23


def test_forest_fits_signal_and_stays_in_label_range():
    rng = np.random.default_rng(1)
    X = rng.normal(size=(120, 6))
    y = 3 * X[:, 0] + rng.normal(scale=0.1, size=120)
    Xt = rng.normal(size=(200, 6))
    pred = predict(fit_forest(X, y, n_trees=300, max_depth=8, seed=42), Xt)
    assert pred.min() >= y.min() and pred.max() <= y.max()
    yt = 3 * Xt[:, 0]
    assert 1 - ((yt - pred) ** 2).sum() / ((yt - yt.mean()) ** 2).sum() > 0.8
    assert np.array_equal(pred, predict(fit_forest(X, y, 300, 8, 42), Xt))


def test_forest_does_not_depend_on_row_order_or_partitions(spark):
    labels = [3, 9, 27, 14, 50, 8, 31]
    rows, feats = _rows(spark, labels), _features(spark, len(labels))
    found = []
    for parts, order in ((3, "value"), (5, "feature")):
        mixed = feats.orderBy(F.desc(order)).repartition(parts)
        got = val.out_of_fold_predictions(rows.orderBy(F.rand(parts)), mixed, val.leave_one_out_folds(rows))
        scored = val.score_days(val.fit_models(rows, mixed), mixed, rows)
        found.append((sorted((r.row_key, r.cv_predicted_cm) for r in got.collect()), sorted(tuple(r) for r in scored.collect())))
    assert found[0] == found[1] and len(found[0][0]) == len(labels)


def test_predictions_stay_within_the_labels():
    X = np.random.default_rng(1).normal(size=(20, 3))
    assert (predict(fit_forest(X, np.full(20, 0.1)), X) == 0.1).all()


def test_days_are_scored_in_blocks(spark):
    labels = [3, 9, 27, 14, 50]
    rows, feats = _rows(spark, labels), _features(spark, 40)
    keys = feats.select("campaign", "row_key").distinct()
    models = val.fit_models(rows, feats.where("row_key in ('r0', 'r1', 'r2', 'r3', 'r4')"))
    # One day lacks a feature, one has a feature that no training row has, one campaign has no model.
    odd = feats.where("not (row_key = 'r7' and feature = 'f1')")
    odd = odd.unionByName(spark.createDataFrame([("c1", "r8", "new", 1.0), ("c2", "r0", "f0", 1.0)], feats.schema))
    keys = keys.unionByName(spark.createDataFrame([("c2", "r0")], keys.schema))
    one, many = (sorted(tuple(r) for r in val.score_days(models, odd, keys, n).collect()) for n in (1000, 3))
    assert one == many and len(one) == 40 and {r[0] for r in one} == {"c1"}


def _plain_tree(X, y, w, depth):
    """One tree by plain recursion: a value, or (feature, threshold, left, right)."""
    mean = (w * y).sum() / w.sum()
    if depth == 0 or len(set(y)) < 2:
        return mean
    best = None
    for f in range(X.shape[1]):
        levels = np.unique(X[:, f])
        for low, high in zip(levels, levels[1:]):
            left = X[:, f] <= low
            error = sum((w[s] * (y[s] - (w[s] * y[s]).sum() / w[s].sum()) ** 2).sum() for s in (left, ~left))
            if best is None or error < best[0] - 1e-9:
                best = error, f, (low + high) / 2, left
    if best is None:
        return mean
    _, f, cut, left = best
    return f, cut, _plain_tree(X[left], y[left], w[left], depth - 1), _plain_tree(X[~left], y[~left], w[~left], depth - 1)


def test_trees_match_plain_recursion():
    rng = np.random.default_rng(8)
    X, y, n_trees = rng.normal(size=(30, 3)), rng.integers(-5000, 5000, size=30).astype(float), 20
    # Whole numbers around zero have exact sums, so that features splitting alike tie in both versions.
    y[0] -= y.sum()
    draws, expected = np.random.default_rng(5).integers(0, 30, size=(n_trees, 30)), np.zeros(30)
    for draw in draws:
        w = np.bincount(draw, minlength=30).astype(float)
        tree = _plain_tree(X[w > 0], y[w > 0], w[w > 0], 3)
        for i, x in enumerate(X):
            node = tree
            while isinstance(node, tuple):
                node = node[3] if x[node[0]] > node[1] else node[2]
            expected[i] += node / n_trees
    assert np.allclose(predict(fit_forest(X, y, n_trees, 3, 5), X), expected)


def test_blocks_of_trees_are_the_same_forest(monkeypatch):
    rng = np.random.default_rng(2)
    X, y = rng.normal(size=(40, 5)).round(1), rng.normal(size=40)
    whole = fit_trees(X, y, range(50), 6, 1)
    for cells in (1, 3 * X.size, 1 << 30):
        monkeypatch.setattr(forests, "BLOCK_CELLS", cells)
        blocks = list(fit_forest(X, y, 50, 6, 1))
        # What a block needs does not grow with the number of trees in the forest.
        assert max(len(b.feature) for b in blocks) == min(50, max(1, cells // X.size))
        for part in ("feature", "threshold", "value"):
            assert np.array_equal(np.concatenate([getattr(b, part) for b in blocks]), getattr(whole, part))
        assert np.array_equal(predict(blocks, X), predict([whole], X))


def test_one_campaign_is_fitted_by_several_tasks(spark):
    labels = [3, 9, 27, 14, 50, 8, 31]
    rows, feats = _rows(spark, labels), _features(spark, len(labels))
    scores = []
    for trees in (300, 45, 7):
        models = val.fit_models(rows, feats, trees_per_block=trees).withColumn("task", F.spark_partition_id()).cache()
        assert models.agg(F.sum("n_trees")).first()[0] == 300 and models.count() == -(-300 // trees)
        assert trees == 300 or models.select("task").distinct().count() > 3
        scores.append(sorted(tuple(r) for r in val.score_days(models.drop("task"), feats, rows).collect()))
        shares = val.feature_importance(models.drop("task")).agg(F.sum("importance")).first()[0]
        assert abs(shares - 1) < 1e-9
        models.unpersist()
    assert scores[0] == scores[1] == scores[2] and len(scores[0]) == len(labels)
