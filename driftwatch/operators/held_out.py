"""Forest predictions for training rows that are held out of the fit.

Validation needs a forest per fold, but of each tree only the branches that the
fold's held-out rows fall into, so only these are grown.  When one row is held out
at a time, folds also share trees: n - 1 draws from all n rows that happen to miss
a row are a bootstrap sample of the other n - 1 rows.  Every row is predicted by
trees whose samples miss it, with medians of the other rows filling the gaps.
"""

from __future__ import annotations

import numpy as np

from driftwatch.operators.forest import FEATURE_TOLERANCE, bootstrap

# Values that trees grown together look at; more are no faster, as they leave the processor's cache.
VALUES_AT_ONCE = 1 << 18


def medians_without_each_row(values: np.ndarray) -> np.ndarray:
    """Per row and feature, the median of the other rows' values; zero where there are none."""
    n_known = (~np.isnan(values)).sum(axis=0)
    ordered = np.sort(values, axis=0)
    rank = np.argsort(np.argsort(values, axis=0, kind="stable"), axis=0, kind="stable")
    others = n_known - (rank < n_known)
    middle = []
    for place in (np.maximum(others - 1, 0) // 2, others // 2):
        place = np.minimum(place + (place >= rank), len(values) - 1)
        middle.append(np.take_along_axis(ordered, place, axis=0))
    return np.where(others > 0, (middle[0] + middle[1]) / 2.0, 0.0)


class _Groups:
    """The drawn rows of every (node, feature), by value, and the scores of the splits between them.

    Rows with a gap stay together, so a split has them all on its left or all on its right.
    """

    def __init__(self, trees: HeldOutTrees, node, item, weight, label, gaps, gap_labels, totals, total_labels):
        self.trees, self.item, self.x = trees, item, trees.x.take(item)
        n_feat = trees.values.shape[1]
        key = node * n_feat + trees.feature.take(item)
        new = np.diff(key, prepend=-1) != 0
        self.first = np.flatnonzero(new)
        self.length = np.diff(np.append(self.first, len(key)))
        self.key = key.take(self.first)
        self.feature = self.key % n_feat
        self.gap, gap_label = gaps.take(self.key), gap_labels.take(self.key)
        node = self.key // n_feat
        total, total_label = totals.take(node), total_labels.take(node)

        left, left_label = np.cumsum(weight), np.cumsum(label)
        left -= np.repeat(left.take(self.first) - weight.take(self.first), self.length)
        left_label -= np.repeat(left_label.take(self.first) - label.take(self.first), self.length)
        apart = np.zeros(len(key), dtype=bool)
        np.greater(self.x[1:], self.x[:-1] + FEATURE_TOLERANCE, out=apart[:-1])
        apart[:-1] &= ~new[1:]
        every, every_label = np.repeat(total, self.length), np.repeat(total_label, self.length)
        # Splits after each row, first with the gaps on the right, then on the left.
        self.gaps_right = self._score(left, left_label, every, every_label)
        left += np.repeat(self.gap, self.length)
        left_label += np.repeat(gap_label, self.length)
        self.gaps_left = self._score(left, left_label, every, every_label)
        self.gaps_alone = self._score(self.gap, gap_label, total, total_label)
        self.right_apart, self.left_apart = (np.where(apart, v, -np.inf) for v in (self.gaps_right, self.gaps_left))

    @staticmethod
    def _score(left, left_label, total, total_label):
        right, right_label = total - left, total_label - left_label
        with np.errstate(invalid="ignore", divide="ignore"):
            return left_label * left_label / left + right_label * right_label / right

    def _beside_gaps(self, median: np.ndarray, group: np.ndarray, n_below: np.ndarray):
        """Scores of the splits just below and just above the gaps, when they have these medians."""
        first, length, gap = self.first[group], self.length[group], self.gap[group] > 0
        before = np.maximum(first + n_below - 1, 0)
        after = np.minimum(first + n_below, len(self.x) - 1)
        below = gap & (n_below > 0) & (median > self.x.take(before) + FEATURE_TOLERANCE)
        above = gap & (n_below < length) & (self.x.take(after) > median + FEATURE_TOLERANCE)
        left = np.where(n_below > 0, self.gaps_left.take(before), self.gaps_alone[group])
        return np.where(below, self.gaps_right.take(before), -np.inf), np.where(above, left, -np.inf)

    def best_scores(self, k: int) -> np.ndarray:
        """The score of every group's best split when its gaps have their feature's median number ``k``."""
        below = self.trees.below[k].take(self.item)
        score = np.where(below, self.right_apart, self.left_apart)
        n_below = np.add.reduceat(below, self.first, dtype=np.int64)
        between = (n_below > 0) & (self.gap > 0)
        score[(self.first + n_below - 1)[between]] = -np.inf
        beside = self._beside_gaps(self.trees.medians[k].take(self.feature), np.arange(len(self.first)), n_below)
        return np.maximum(np.maximum.reduceat(score, self.first), np.maximum(*beside))

    def cuts(self, k: np.ndarray, key: np.ndarray, best: np.ndarray) -> np.ndarray:
        """The lowest threshold with the ``best`` score in each group given by its key and median number."""
        group = np.searchsorted(self.key, key)
        length = self.length[group]
        start = np.cumsum(length) - length
        place = np.arange(length.sum()) + np.repeat(self.first[group] - start, length)
        below = self.trees.below[np.repeat(k, length), self.item.take(place)]
        n_below = np.add.reduceat(below, start, dtype=np.int64)
        score = np.where(below, self.right_apart.take(place), self.left_apart.take(place))
        between = (n_below > 0) & (self.gap[group] > 0)
        score[(start + n_below - 1)[between]] = -np.inf
        hit = np.minimum.reduceat(np.where(score == np.repeat(best, length), place, len(self.x)), start)
        median = self.trees.medians[k, self.feature[group]]
        under_gaps, over_gaps = self._beside_gaps(median, group, n_below)
        middle = self.first[group] + n_below
        low, high = (self.x.take(np.minimum(hit + i, len(self.x) - 1)) for i in (0, 1))
        later = hit >= middle - 1
        under = later & (under_gaps == best)
        over = later & ~under & (over_gaps == best)
        low = np.where(under, self.x.take(np.maximum(middle - 1, 0)), np.where(over, median, low))
        high = np.where(under, median, np.where(over, self.x.take(np.minimum(middle, len(self.x) - 1)), high))
        half = (low + high) / 2.0
        return np.where(half == high, low, half)


class HeldOutTrees:
    """Trees over rows with gaps; ``medians`` holds what fills the gaps when a row is held out."""

    def __init__(self, values: np.ndarray, y: np.ndarray, medians: np.ndarray, max_depth: int):
        if not values.shape[1]:
            # Without features every row is alike.
            values = medians = np.zeros((len(values), 1))
        self.values, self.max_depth = values, max_depth
        self.missing, self.y = np.isnan(values), y
        self.inputs = np.where(self.missing, medians, values)
        n, n_feat = values.shape
        # Leaving out one row gives a feature few different medians, numbered here.
        self.fill = np.zeros((n, n_feat), dtype=np.int64)
        columns = [np.unique(medians[:, f], return_inverse=True) if self.missing[:, f].any() else (np.zeros(1), 0) for f in range(n_feat)]
        self.medians = np.zeros((max((len(m) for m, _ in columns), default=1), n_feat))
        for f, (distinct, which) in enumerate(columns):
            self.medians[: len(distinct), f], self.fill[:, f] = distinct, which
        # All values by feature and size, and which of them are not above each median.
        feature, row = np.nonzero(~self.missing.T)
        order = np.lexsort((values[row, feature], feature))
        self.feature, self.row = feature[order], row[order]
        self.x = values[self.row, self.feature]
        self.below = self.x <= self.medians[:, self.feature]
        self.trees_at_once = max(1, VALUES_AT_ONCE // max(1, len(self.x)))

    def add_up(self, samples: np.ndarray, tree: np.ndarray, row: np.ndarray, total: np.ndarray) -> None:
        """Add to ``total`` what each ``tree`` predicts for a ``row`` that its sample misses.

        ``samples`` tells how often each tree draws each row.
        """
        n, n_feat = self.values.shape
        # All that a tree computes with comes from the rows it draws, so no label affects its own prediction.
        centre = (samples * self.y).sum(axis=1) / samples.sum(axis=1)
        y = np.where(samples > 0, self.y - centre[:, None], 0.0)
        # Splits are compared by sums of labels in steps of 2^-23 of the largest.  Such sums are
        # exact, so equal splits tie whatever the order of adding up.
        steps = np.rint(y * 2.0 ** (23 - np.ceil(np.log2(np.maximum(np.abs(y).max(axis=1), 1e-9))))[:, None])
        weights, tree_of, node = samples, np.arange(len(samples)), tree
        at_node, item = np.repeat(tree_of, len(self.x)), np.tile(np.arange(len(self.x)), len(samples))
        for depth in range(self.max_depth + 1):
            drawn = weights.sum(axis=1)
            mean = (weights * y[tree_of]).sum(axis=1) / drawn
            impurity = (weights * y[tree_of] ** 2).sum(axis=1) / drawn - mean * mean
            splittable = ((weights > 0).sum(axis=1) >= 2) & (impurity > np.finfo(np.float64).eps)
            goes_on = np.zeros(len(node), dtype=bool)
            if depth < self.max_depth and splittable.any():
                labels = weights * steps[tree_of]
                at = at_node * n + self.row.take(item)
                weight = np.where(splittable[:, None], weights, 0.0).take(at)
                there = np.flatnonzero(weight)
                at_node, item, weight = at_node.take(there), item.take(there), weight.take(there)
            if depth < self.max_depth and splittable.any() and len(item):
                gaps, gap_labels = weights @ self.missing, labels @ self.missing
                groups = _Groups(
                    self, at_node, item, weight, labels.take(at.take(there)), gaps, gap_labels, drawn, labels.sum(axis=1)
                )
                score = np.full((len(self.medians), len(weights) * n_feat), -np.inf)
                for k in range(len(self.medians)):
                    score[k, groups.key] = groups.best_scores(k)
                scores = score.reshape(-1, len(weights), n_feat)[self.fill[row], node[:, None], np.arange(n_feat)]
                feature = scores.argmax(axis=1)
                best = scores[np.arange(len(node)), feature]
                goes_on = np.isfinite(best)
            np.add.at(total, row[~goes_on], (mean + centre[tree_of])[node[~goes_on]])
            if not goes_on.any():
                return
            row, node, feature, best = row[goes_on], node[goes_on], feature[goes_on], best[goes_on]
            median = self.fill[row, feature]
            split, one, which = np.unique((node * n_feat + feature) * len(self.medians) + median, return_index=True, return_inverse=True)
            cut = groups.cuts(median[one], split // len(self.medians), best[one])
            right = self.inputs[row, feature] > cut[which]

            # Held-out rows that leave the same sampled rows of a tree on their side stay together.
            _, one, branch = np.unique(which * 2 + right, return_index=True, return_inverse=True)
            parent, f, m = node[one], feature[one], median[one]
            x = np.where(self.missing.T[f], self.medians[m, f][:, None], self.values.T[f])
            inside = ((x > cut[which[one]][:, None]) == right[one][:, None]) & (weights[parent] > 0)
            names = np.concatenate([tree_of[parent].astype(np.int32)[:, None].view(np.uint8), np.packbits(inside, axis=1)], axis=1)
            names = np.ascontiguousarray(names).view(f"V{names.shape[1]}").ravel()
            _, one, same = np.unique(names, return_index=True, return_inverse=True)
            parent, node = parent[one], same[branch]
            start = np.searchsorted(at_node, parent)
            length = np.searchsorted(at_node, parent, side="right") - start
            at_node = np.repeat(np.arange(len(parent)), length)
            item = item.take(np.arange(len(at_node)) + np.repeat(start - np.cumsum(length) + length, length))
            weights, tree_of = weights[parent] * inside[one], tree_of[parent]


def predict_fold(
    values: np.ndarray, y: np.ndarray, held: np.ndarray, n_trees: int = 300, max_depth: int = 8, seed: int = 42
) -> np.ndarray:
    """Predict the rows ``held`` by a forest fitted on all others."""
    train = np.flatnonzero(~held)
    known = ~np.isnan(values[train]).all(axis=0)
    values = values[:, known]
    medians = np.broadcast_to(np.nanmedian(values[train], axis=0), values.shape)
    trees = HeldOutTrees(values, y, medians, max_depth)
    samples = np.zeros((n_trees, len(y)))
    samples[:, train] = bootstrap(len(train), range(n_trees), seed)
    rows, total = np.flatnonzero(held), np.zeros(len(y))
    for first in range(0, n_trees, trees.trees_at_once):
        some = samples[first:first + trees.trees_at_once]
        trees.add_up(some, np.repeat(np.arange(len(some)), len(rows)), np.tile(rows, len(some)), total)
    return np.clip(total[rows] / n_trees, y[train].min(), y[train].max())


def leave_one_out_totals(
    values: np.ndarray, y: np.ndarray, n_trees: int, max_depth: int = 8, seed: int | tuple[int, ...] = 42
) -> np.ndarray:
    """For every row, the sum of the predictions of ``n_trees`` trees fitted on the other rows.

    Samples are drawn until each row has been missed ``n_trees`` times.
    """
    n = len(y)
    trees = HeldOutTrees(values, y, medians_without_each_row(values), max_depth)
    rng = np.random.default_rng(seed)
    total, n_used = np.zeros(n), np.zeros(n, dtype=np.int64)
    while n_used.min() < n_trees:
        samples = np.stack([np.bincount(rng.integers(0, n, size=n - 1), minlength=n) for _ in range(trees.trees_at_once)])
        missed = samples == 0
        needed = missed & (n_used + np.cumsum(missed, axis=0) <= n_trees)
        grown = needed.any(axis=1)
        trees.add_up(samples[grown].astype(np.float64), *np.nonzero(needed[grown]), total)
        n_used = np.minimum(n_used + missed.sum(axis=0), n_trees)
    return total
