"""Exact regression trees, grown level-wise in batches.

Trees are stored as flat arrays with one entry per node, so they fit in a table row. Each node stores its ``tree``,
``depth``, row count (``size``) and mean target (``value``). Rows whose ``feature`` is at most ``threshold`` go to
the left child at offset ``jump``, and the rest go to the right child at ``jump + 1``. Leaves have a ``jump`` of 0.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from monthwise.models.solvers.rough_search import (
    BLOCK_SIZE,
    QUANTIZATION_UNITS,
    QuantizedSplitSearch,
    SortedEntries,
    quantize_shares,
)
from monthwise.models.solvers.split_search import BatchedSplitSearch

Trees = dict[str, np.ndarray]

UNLIMITED_DEPTH = 0
NODE_FIELDS = ("tree", "depth", "size", "value", "feature", "threshold", "jump")
# A node is pure, and is not split further, if its targets deviate by less than this fraction of their mean.
PURITY_TOLERANCE = 1e-12


class TreeLimits(NamedTuple):
    """Stopping criteria: maximum depth, minimum rows to split a node, and minimum rows per leaf."""

    max_depth: int = UNLIMITED_DEPTH
    min_split: int = 2
    min_leaf: int = 1

    def allow_split(self, depth: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that may be split."""
        below_max_depth = (depth < self.max_depth) | (self.max_depth == UNLIMITED_DEPTH)
        return below_max_depth & (size >= max(self.min_split, 2 * self.min_leaf))


class TreeGrower:
    """Grows trees on one feature matrix, evaluating every feature and threshold at each split.

    Forest samples contain repeated rows and use :class:`BatchedSplitSearch`. In boosting, a split position has the
    same weights for all features, so its nodes use :class:`QuantizedSplitSearch`.
    """

    def __init__(self, x: np.ndarray, limits: TreeLimits):
        self.x = np.ascontiguousarray(x)
        self.limits = limits
        self.varying = np.flatnonzero((x != x[0]).any(axis=0))
        ranks = [np.sort(column).searchsorted(column) for column in x.T[self.varying]]
        self.ranks = np.array(ranks, np.uint32).reshape(-1, len(x))
        self.count_bits = len(x).bit_length()
        self._side_by_side = BatchedSplitSearch(self.ranks, limits.min_leaf)

    def grow(
        self,
        targets: np.ndarray,
        sample_counts: np.ndarray,
        priority: np.ndarray,
        guide: Trees | None = None,
        only_for: np.ndarray | None = None,
    ) -> Trees:
        """Grow one tree per row of the input arrays.

        ``sample_counts`` gives the number of times each row of ``x`` appears in a tree's sample, and must sum to at
        most ``len(x)`` per tree. Ties between features are broken by the tree's highest positive ``priority``.
        ``guide`` holds trees grown from the same arguments with a smaller ``min_leaf``. Their splits remain optimal
        wherever both children have enough rows, so the search starts only where they don't.
        ``only_for`` masks the query rows each tree must predict. Branches that no query row reaches are skipped,
        which leaves those predictions unchanged. A tree with no query rows is grown in full.

        Normalized residuals are summed as 64-bit fixed-point integers. These sums are exact, so a node's split
        doesn't depend on the other nodes in the batch.
        """
        node, row = np.nonzero(sample_counts)
        weight = sample_counts[node, row].astype(float)
        target = targets[node, row]
        tree = np.arange(len(sample_counts))
        priority = priority[:, self.varying]
        levels = []
        guide_node = tree
        query_node, query_row = np.nonzero(
            np.zeros_like(sample_counts, bool) if only_for is None else only_for
        )
        is_full_tree = np.bincount(query_node, minlength=len(tree)) == 0
        precedence = _rank_features(priority)
        target_ranks = _invert_permutations(targets.argsort(axis=1))
        # Rounding breaks ties between zero-gain splits, so out-of-sample rows must not affect a tree's precision.
        weight_bits = np.frexp(sample_counts.sum(axis=1))[1].astype(np.int64)
        while n_nodes := len(tree):
            depth = np.full(n_nodes, len(levels))
            size = np.bincount(node)
            total_weight = np.bincount(node, weight)
            value = np.bincount(node, weight * target) / total_weight
            residual = weight * (target - value[node])
            impurity = np.bincount(node, np.abs(residual))
            eligible = self.limits.allow_split(depth, size) & (
                impurity > PURITY_TOLERANCE * total_weight * np.abs(value)
            )
            eligible &= is_full_tree[tree] | (
                np.bincount(query_node, minlength=n_nodes) > 0
            )
            is_split, feature, threshold = (
                np.zeros(n_nodes, bool),
                np.zeros(n_nodes, int),
                np.zeros(n_nodes),
            )
            if guide:
                guide_child = guide_node + guide["jump"][guide_node]
                n_left = guide["size"][guide_child]
                is_split = (
                    eligible
                    & (guide_node >= 0)
                    & (np.minimum(n_left, size - n_left) >= self.limits.min_leaf)
                )
                feature, threshold = (
                    guide["feature"][guide_node] * is_split,
                    guide["threshold"][guide_node] * is_split,
                )
                eligible = eligible & ~is_split
                guide_child = np.where(is_split, guide_child, -2)
            if self.varying.size and eligible.any():
                entries = (
                    slice(None) if eligible.all() else np.flatnonzero(eligible[node])
                )
                entries = self._by_node_and_target(
                    node, target_ranks.take((tree * len(self.x))[node] + row), entries
                )
                sizes = size[eligible]
                bits = weight_bits[tree[eligible]]
                normalized = _to_fixed_point(
                    residual[entries] / impurity[node[entries]],
                    shifts := bits.repeat(sizes),
                )
                packed = (normalized << shifts) + weight[entries].astype(np.int64)
                best = self._side_by_side.best_splits(
                    sizes,
                    row[entries],
                    packed,
                    bits,
                    precedence.take(tree[eligible], 0),
                )
                is_split[eligible], best_feature, boundary_rows = best
                feature[eligible], threshold[eligible] = self._between(
                    boundary_rows, self.varying[best_feature]
                )
            first_child = 2 * is_split.cumsum() - 2
            jump = is_split * (n_nodes - np.arange(n_nodes) + first_child)
            levels.append((tree, depth, size, value, feature, threshold, jump))

            if not is_split.any():
                break
            if not is_split.all():
                active = np.flatnonzero(is_split[node])
                node, row, weight, target = (
                    node[active],
                    row[active],
                    weight[active],
                    target[active],
                )
                active = np.flatnonzero(is_split[query_node])
                query_node, query_row = query_node[active], query_row[active]
            node, query_node = (
                first_child[parent]
                + (
                    self.x.take(rows * self.x.shape[1] + feature[parent])
                    > threshold[parent]
                )
                for parent, rows in ((node, row), (query_node, query_row))
            )
            tree = tree[is_split].repeat(2)
            if guide:
                guide_node = np.add.outer([0, 1], guide_child[is_split]).T.ravel()
        return dict(
            zip(
                NODE_FIELDS, map(np.concatenate, zip(*levels, strict=True)), strict=True
            )
        )

    def boost(
        self,
        y: np.ndarray,
        samples: list[np.ndarray],
        base_scores: np.ndarray,
        spare_bits: np.ndarray,
        priorities: np.ndarray,
        learning_rate: float,
    ) -> Trees:
        """Run one boosting stage per row of ``priorities``, fitting a tree to each sample's current residuals.

        A sample's predictions start at its base score and are updated by ``learning_rate`` times each tree's output.
        Its fixed-point sums reserve ``spare_bits`` bits. A maximum depth is required. Each leaf is carried to the
        next level as its own only child, so that every level has the same entries.
        """
        row = np.concatenate(samples)
        sample = np.arange(len(samples)).repeat([len(rows) for rows in samples])
        offsets = sample.searchsorted(np.arange(len(samples) + 1))
        labels = y[row]
        predicted = base_scores[sample]
        bits = spare_bits[sample]
        row_start = row * self.x.shape[1]
        max_depth = self.limits.max_depth * bool(self.varying.size)
        levels = []
        if max_depth:
            keys = self._rank_keys(row)
            search = QuantizedSplitSearch(self.ranks, samples, self.limits.min_leaf)
            root_entries = self._sort_by_each_feature(
                keys, offsets, sample, np.arange(len(row))
            )
            root_order = root_entries.load.astype(np.intp)
        for precedence in _rank_features(priorities[:, self.varying]):
            node, target = sample, labels - predicted
            for depth in range(max_depth):
                size = np.bincount(node)
                value = np.bincount(node, target) / size
                residual = target - value[node]
                impurity = np.bincount(node, np.abs(residual))
                eligible = self.limits.allow_split(depth, size) & (
                    impurity > PURITY_TOLERANCE * size * np.abs(value)
                )
                normalized = residual / np.where(eligible, impurity, np.inf)[node]
                quantized, drift = quantize_shares(node, normalized)
                if depth:
                    entries = self._sort_by_each_feature(keys, offsets, node, quantized)
                else:
                    entries = root_entries._replace(
                        load=quantized.astype(root_entries.load.dtype).take(
                            root_order, mode="wrap"
                        )
                    )
                candidates = search.rivals(entries, size, eligible, drift)
                splits, best_feature, ranks = search.best_splits(
                    candidates, node, _to_fixed_point(normalized, bits), precedence
                )
                boundary_rows = self._side_by_side.row_by_rank[best_feature, ranks]
                n_children = np.ones_like(size)
                feature = np.zeros_like(size)
                threshold = np.full(len(size), np.inf)
                n_children[splits], (feature[splits], threshold[splits]) = (
                    2,
                    self._between(boundary_rows, self.varying[best_feature]),
                )
                levels.append((size, value, feature, threshold, n_children))
                goes_right = self.x.take(row_start + feature[node]) > threshold[node]
                node = (n_children.cumsum() - n_children)[node] + goes_right
            size = np.bincount(node)
            value = np.bincount(node, target) / size
            zeros = np.zeros_like(size)
            levels.append((size, value, zeros, zeros, zeros))
            predicted += (learning_rate * value)[node]
        return _drop_carried_leaves(levels, max_depth, sample)

    def _by_node_and_target(
        self, node: np.ndarray, target_ranks: np.ndarray, entries: np.ndarray | slice
    ) -> np.ndarray:
        """Return the indices of ``entries`` sorted by node, then by target rank within their tree."""
        entry_bits = len(node).bit_length()
        keys = (node << self.count_bits | target_ranks) << entry_bits | np.arange(
            len(node)
        )
        return np.sort(keys[entries]) & (1 << entry_bits) - 1

    def _between(
        self, boundary_rows: np.ndarray, feature: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature with a split threshold between its values in the two boundary rows."""
        low, high = self.x[boundary_rows, feature]
        midpoint = (low + high) / 2
        return feature, np.where(midpoint < high, midpoint, low)

    def _rank_keys(self, row: np.ndarray) -> np.ndarray:
        """Build per-feature sort keys with the rank in the upper half, zero-padded to the next block boundary."""
        fits_uint32 = (
            self.count_bits + self.limits.max_depth <= 16
            and len(row) <= QUANTIZATION_UNITS
        )
        keys = np.zeros(
            (self.varying.size, (len(row) // BLOCK_SIZE + 1) * BLOCK_SIZE),
            np.uint32 if fits_uint32 else np.uint64,
        )
        keys[:, : len(row)] = self.ranks.take(row, 1)
        return keys << 4 * keys.itemsize

    def _sort_by_each_feature(
        self,
        rank_keys: np.ndarray,
        offsets: np.ndarray,
        node: np.ndarray,
        payload: np.ndarray,
    ) -> SortedEntries:
        """Sort the entries by node and value for each feature. ``offsets`` gives the sample boundaries.

        ``payload`` is packed into the lower half of the keys because sorting integers is far faster than argsort.
        """
        half_bits = 4 * rank_keys.itemsize
        packed = np.zeros_like(rank_keys[0])
        local_node = node - np.minimum.reduceat(node, offsets[:-1]).repeat(
            offsets[1:] - offsets[:-1]
        )
        packed[: len(node)] = (local_node << self.count_bits + half_bits) | (
            payload & (1 << half_bits) - 1
        )
        keys = rank_keys + packed
        for start, stop in pairwise(offsets.tolist()):
            keys[:, start:stop].sort()
        return SortedEntries.from_keys(keys)


def predict_trees(trees: Trees, x: np.ndarray) -> np.ndarray:
    """Return each tree's predictions for ``x``, with shape ``(n_trees, n_rows)``."""
    return trees["value"][deque(_traverse_trees(trees, x), maxlen=1)[0]]


def predict_pruned_trees(
    trees: Trees, x: np.ndarray, all_limits: Iterable[TreeLimits]
) -> Iterator[np.ndarray]:
    """Yield :func:`predict_trees` after each :func:`prune_trees`, in one traversal as pruning only shortens paths."""
    path = np.stack(list(_traverse_trees(trees, x)))
    steps = {
        "depth": np.arange(len(path) - 1)[:, None, None],
        "jump": path[1:] != path[:-1],
    }
    steps["size"] = (
        trees["size"].astype(np.min_scalar_type(trees["size"].max())).take(path[:-1])
    )
    roots = np.arange(path[0].size).reshape(path[0].shape)
    for limits in all_limits:
        n_steps = (
            prune_trees(steps, limits)["jump"]
            .view(np.uint8)
            .sum(axis=0, dtype=np.min_scalar_type(len(path)))
        )
        yield trees["value"].take(path.take(roots + n_steps.astype(int) * roots.size))


def prune_trees(trees: Trees, limits: TreeLimits) -> Trees:
    """Prune trees as if grown with a lower ``max_depth`` or higher ``min_split`` and the same ``min_leaf``."""
    return trees | {
        "jump": trees["jump"] * limits.allow_split(trees["depth"], trees["size"])
    }


def slice_trees(trees: Trees, start: int, count: int) -> Trees:
    """Return ``count`` consecutive trees of a batch beginning at ``start``, renumbered from 0."""
    selected = np.flatnonzero(
        (trees["tree"] >= start) & (trees["tree"] < start + count)
    )
    subset = {name: trees[name][selected] for name in NODE_FIELDS}
    new_index = np.empty_like(trees["tree"])
    new_index[selected] = np.arange(len(selected))
    return subset | {
        "tree": subset["tree"] - start,
        "jump": new_index[selected + subset["jump"]] - new_index[selected],
    }


def _drop_carried_leaves(
    levels: list[tuple[np.ndarray, ...]], max_depth: int, sample: np.ndarray
) -> Trees:
    """Drop duplicate leaves from :meth:`TreeGrower.boost` levels. Trees are ordered by stage and numbered by sample."""
    size, value, feature, threshold, n_children = map(
        np.concatenate, zip(*levels, strict=True)
    )
    depth = (np.arange(len(levels)) % (max_depth + 1)).repeat(
        [len(level[0]) for level in levels]
    )
    tree = sample[(size.cumsum() - size) % len(sample)]
    jump = np.zeros(len(size), int)
    is_split = n_children == 2
    children = np.flatnonzero(depth)
    is_new = is_split.repeat(n_children)
    tree[children[~is_new]], jump[is_split] = -1, children[is_new][
        ::2
    ] - np.flatnonzero(is_split)
    fields = tree, depth, size, value, feature, np.where(is_split, threshold, 0.0), jump
    return slice_trees(dict(zip(NODE_FIELDS, fields, strict=True)), 0, sample[-1] + 1)


def _traverse_trees(trees: Trees, x: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the node that each row of ``x`` reaches at each level, with shape ``(n_trees, n_rows)``."""
    node = np.flatnonzero(trees["depth"] == 0)[:, None].repeat(len(x), axis=1)
    flat_x = x.ravel()
    row_start = np.arange(len(x)) * x.shape[1]
    threshold = np.where(trees["jump"] > 0, trees["threshold"], np.inf)
    yield node
    while (jump := trees["jump"].take(node)).any():
        node = (
            node
            + jump
            + (
                flat_x.take(row_start + trees["feature"].take(node))
                > threshold.take(node)
            )
        )
        yield node


def _to_fixed_point(fractions: np.ndarray, spare_bits: np.ndarray | int) -> np.ndarray:
    """Convert fractions to 64-bit fixed-point integers, leaving ``spare_bits`` bits of headroom."""
    return np.rint(fractions * (1 << 62 - spare_bits)).astype(np.int64)


def _rank_features(priority: np.ndarray) -> np.ndarray:
    """Rank each row's features from 1 by ascending ``priority``. On ties, the first feature ranks highest."""
    return 1 + _invert_permutations(
        np.argsort(-priority, axis=1, kind="stable")[:, ::-1]
    )


def _invert_permutations(permutations: np.ndarray) -> np.ndarray:
    """Return the inverse of each row of ``permutations``."""
    inverse = np.empty(permutations.shape, np.min_scalar_type(permutations.shape[1]))
    np.put_along_axis(
        inverse,
        permutations,
        np.arange(permutations.shape[1], dtype=inverse.dtype),
        axis=1,
    )
    return inverse
