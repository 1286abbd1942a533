"""Random-forest regression for one campaign's small training matrix.

Used inside grouped pandas tasks, so Spark spreads the many small fits over the
cluster.  Trees use bootstrap samples (as weights), try every feature at every
split, split on squared error at midpoints between distinct values, and grow to
a maximum depth.  A tree depends only on its number, the seed and the data: any
block of trees can be grown on its own, in a task of its own, and the blocks
together are the forest.  The trees of a block are grown level by level, with
array operations over (feature, tree, sample).
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

# Values closer than this are treated as equal when placing a threshold.
FEATURE_TOLERANCE = 1e-7

# (feature, tree, sample) cells of the arrays that grow a block of trees, a dozen of them with
# eight bytes a cell.  Larger blocks are no faster, as they leave the processor's cache.
BLOCK_CELLS = 1 << 18


class Forest:
    """Fitted trees in heap layout: node k has children 2k+1 and 2k+2.

    ``reduction`` holds, per feature, how much its splits reduce squared error in all trees.
    """

    def __init__(
        self, feature: np.ndarray, threshold: np.ndarray, value: np.ndarray, reduction: np.ndarray, max_depth: int,
        label_range: tuple[float, float],
    ):
        self.feature = feature
        self.threshold = threshold
        self.value = value
        self.reduction = reduction
        self.max_depth = max_depth
        self.label_range = label_range

    def add_up(self, X: np.ndarray, total: np.ndarray) -> int:
        """Add every tree's prediction to ``total``, one tree after another; returns the number of trees."""
        n_trees = self.feature.shape[0]
        node = np.zeros((n_trees, len(X)), dtype=np.int64)
        trees = np.arange(n_trees)[:, None]
        rows = np.arange(len(X))[None, :]
        for _ in range(self.max_depth):
            f = self.feature[trees, node]
            split = f >= 0
            x = X[rows, np.where(split, f, 0)]
            go_right = x > self.threshold[trees, node]
            node = np.where(split, 2 * node + 1 + go_right, node)
        for values in self.value[trees, node]:
            total += values
        return n_trees


def predict(blocks: Iterable[Forest], X: np.ndarray) -> np.ndarray:
    """The mean over all trees, the same however they are dealt into blocks."""
    X = np.asarray(X, dtype=np.float64)
    total, n_trees, label_range = np.zeros(len(X)), 0, (-np.inf, np.inf)
    for block in blocks:
        n_trees += block.add_up(X, total)
        label_range = block.label_range
    # Averaging may round beyond the labels it averages.
    return np.clip(total / max(n_trees, 1), *label_range)


def tree_blocks(n_trees: int, n_rows: int, n_features: int) -> list[range]:
    """The trees of a forest in blocks whose arrays have about ``BLOCK_CELLS`` cells."""
    size = max(1, BLOCK_CELLS // max(1, n_rows * n_features))
    return [range(first, min(first + size, n_trees)) for first in range(0, n_trees, size)]


def fit_forest(X: np.ndarray, y: np.ndarray, n_trees: int = 300, max_depth: int = 8, seed: int = 42) -> Iterator[Forest]:
    """The forest, one block of trees after another."""
    for trees in tree_blocks(n_trees, *X.shape):
        yield fit_trees(X, y, trees, max_depth, seed)


def bootstrap(n: int, trees: range, seed: int) -> np.ndarray:
    """How often each tree draws each sample; every tree has its own part of one random sequence."""
    rng = np.random.default_rng(seed)
    draws = [rng.integers(0, n, size=n) for _ in range(trees.stop)]
    return np.stack([np.bincount(draws[tree], minlength=n) for tree in trees]).astype(np.float64)


def fit_trees(X: np.ndarray, y: np.ndarray, trees: range, max_depth: int = 8, seed: int = 42) -> Forest:
    """The trees of a forest that have the numbers ``trees``."""
    X = np.asarray(X, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    label_range = (float(y.min()), float(y.max()))
    # Around zero, rounding cannot pass for a difference between equal labels.
    centre = y.mean()
    y = y - centre
    (n, n_feat), n_trees = X.shape, len(trees)
    W = bootstrap(n, trees, seed)
    WY, WYY = W * y, W * (y * y)

    n_nodes = 2 ** (max_depth + 1) - 1
    feature = np.full((n_trees, n_nodes), -1, dtype=np.int64)
    threshold = np.zeros((n_trees, n_nodes))
    value = np.zeros((n_trees, n_nodes))
    reduction = np.zeros(n_feat)
    node = np.where(W > 0, 0, -1).astype(np.int64)
    tree = np.arange(n_trees)[:, None]

    # Samples of every (feature, tree) row by node and value; a sample is its place in W.
    order = np.argsort(X, axis=0, kind="stable").T
    sample = order[:, None, :] + tree * n
    x_s = np.broadcast_to(np.take_along_axis(X.T, order, axis=1)[:, None, :], sample.shape)

    for depth in range(max_depth + 1):
        start, size = 2**depth - 1, 2**depth
        active = node >= 0
        if not active.any():
            break
        loc = np.where(active, node - start, size)  # sentinel bucket ``size`` for inactive samples
        flat = (tree * (size + 1) + loc).ravel()
        sw, swy, swyy, cnt = (
            np.bincount(flat, weights=v.ravel(), minlength=n_trees * (size + 1)).reshape(n_trees, size + 1)[:, :size]
            for v in (W, WY, WYY, active.astype(np.float64))
        )
        with np.errstate(invalid="ignore", divide="ignore"):
            mean = np.where(sw > 0, swy / sw, 0.0)
            impurity = np.where(sw > 0, swyy / sw - mean * mean, 0.0)
        value[:, start:start + size] = mean + centre
        if depth == max_depth:
            break
        splittable = (cnt >= 2) & (impurity > np.finfo(np.float64).eps)
        if not splittable.any():
            break

        # Sorting by node keeps the order by value.  Inactive samples come last; keep as many
        # positions as the busiest tree needs.
        width = int(active.sum(axis=1).max())
        keys = loc.astype(np.int16 if size < 32000 else np.int32).ravel().take(sample)
        perm = np.argsort(keys, axis=-1, kind="stable")[..., :width]
        perm += (np.arange(n_feat * n_trees) * sample.shape[-1]).reshape(n_feat, n_trees, 1)
        sample, x_s = sample.reshape(-1).take(perm), x_s.reshape(-1).take(perm)

        # Every feature has a tree's nodes at the same positions.
        loc_s = np.sort(loc, axis=1)[:, :width]
        none = np.zeros((n_trees, 1))
        # Exclusive prefix totals of earlier nodes, so cumulative sums restart at each node.
        base_w, base_wy = (np.concatenate([none, np.cumsum(v, axis=1)], axis=1)[tree, loc_s] for v in (sw, swy))
        tot_w, tot_wy = (np.concatenate([v, none], axis=1)[tree, loc_s] for v in (sw, swy))
        within = np.concatenate([splittable, none > 0], axis=1)[tree, loc_s]
        within[:, :-1] &= loc_s[:, 1:] == loc_s[:, :-1]
        within[:, -1] = False

        left_w = np.cumsum(W.ravel().take(sample), -1) - base_w
        left_wy = np.cumsum(WY.ravel().take(sample), -1) - base_wy
        right_w, right_wy = tot_w - left_w, tot_wy - left_wy
        valid = np.zeros(x_s.shape, dtype=bool)
        np.greater(x_s[..., 1:], x_s[..., :-1] + FEATURE_TOLERANCE, out=valid[..., :-1])
        valid &= within
        with np.errstate(invalid="ignore", divide="ignore"):
            score = np.where(valid, left_wy * left_wy / left_w + right_wy * right_wy / right_w, -np.inf).reshape(n_feat, -1)

        # The best feature of every node, the first among equal scores, then its first best position.
        flat_loc = (tree * (size + 1) + loc_s).ravel()
        starts = np.flatnonzero(np.diff(flat_loc, prepend=-1))
        best = np.maximum.reduceat(score, starts, axis=1)
        chosen_f = np.argmax(best, axis=0)
        segment = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, flat_loc.size)))
        place = np.arange(flat_loc.size)
        is_best = score[chosen_f[segment], place] == best[chosen_f, np.arange(len(starts))][segment]
        pos = np.minimum.reduceat(np.where(is_best, place, flat_loc.size), starts)
        found = np.isfinite(best[chosen_f, np.arange(len(starts))])
        starts, chosen_f, pos, found_score = starts[found], chosen_f[found], pos[found], best[:, found].max(axis=0)
        flat_x = x_s.reshape(n_feat, -1)
        below, above = flat_x[chosen_f, pos], flat_x[chosen_f, pos + 1]
        middle = (below + above) / 2.0
        at = np.divmod(flat_loc[starts], size + 1)

        do_split = np.zeros((n_trees, size), dtype=bool)
        chosen = np.full((n_trees, size), -1, dtype=np.int64)
        cut = np.zeros((n_trees, size))
        do_split[at], chosen[at], cut[at] = True, chosen_f, np.where(middle == above, below, middle)
        feature[:, start:start + size] = chosen
        threshold[:, start:start + size] = cut
        np.add.at(reduction, chosen_f, np.maximum(found_score - swy[at] ** 2 / sw[at], 0.0))

        # Route samples of split nodes to children; the rest stop here.
        safe_loc = np.minimum(loc, size - 1)
        splits_here = do_split[tree, safe_loc] & active
        right = X[np.arange(n)[None, :], chosen[tree, safe_loc]] > cut[tree, safe_loc]
        node = np.where(splits_here, 2 * node + 1 + right, -1)

    return Forest(feature, threshold, value, reduction, max_depth, label_range)


@dataclass
class Table:
    """Feature values of some rows, missing ones as NaN."""

    names: list[str]
    values: np.ndarray

    @classmethod
    def of(cls, names: Iterable[Iterable[str]], values: Iterable[Iterable[float]]) -> Table:
        """Rows packed as two lists each; features that no row has a value for are left out."""
        rows = [(np.asarray(n, dtype=object), np.asarray(v, dtype=np.float64)) for n, v in zip(names, values)]
        rows = [(n[~np.isnan(v)], v[~np.isnan(v)]) for n, v in rows]
        columns = {name: i for i, name in enumerate(sorted({name for n, _ in rows for name in n}))}
        table = np.full((len(rows), len(columns)), np.nan)
        for row, (n, v) in enumerate(rows):
            table[row, [columns[name] for name in n]] = v
        return cls(list(columns), table)


@dataclass
class Inputs:
    """The features of a model and the medians that fill their gaps."""

    names: list[str]
    medians: np.ndarray

    @classmethod
    def learn(cls, train: Table) -> Inputs:
        """Keep features with a value in some training row."""
        known = ~np.isnan(train.values).all(axis=0)
        names = [name for name, k in zip(train.names, known) if k]
        return cls(names, np.nanmedian(train.values[:, known], axis=0) if names else np.zeros(0))

    def matrix(self, rows: Table) -> np.ndarray:
        """Model inputs of any rows; without features every row is alike."""
        if not self.names:
            return np.zeros((len(rows.values), 1))
        place = {name: i for i, name in enumerate(rows.names)}
        missing = np.full(len(rows.values), np.nan)
        columns = [rows.values[:, place[name]] if name in place else missing for name in self.names]
        X = np.stack(columns, axis=1)
        return np.where(np.isnan(X), self.medians, X)


def pack_model(forest: Forest, inputs: Inputs) -> bytes:
    """A block of a fitted model as bytes, so that it can be a column of a table."""
    packed = io.BytesIO()
    np.savez_compressed(
        packed, feature=forest.feature, threshold=forest.threshold, value=forest.value, reduction=forest.reduction,
        max_depth=forest.max_depth, label_range=forest.label_range, names=np.array(inputs.names, dtype=str), medians=inputs.medians,
    )
    return packed.getvalue()


def unpack_model(packed: bytes) -> tuple[Forest, Inputs]:
    m = np.load(io.BytesIO(packed))
    forest = Forest(m["feature"], m["threshold"], m["value"], m["reduction"], int(m["max_depth"]), tuple(m["label_range"].tolist()))
    return forest, Inputs(m["names"].tolist(), m["medians"])
