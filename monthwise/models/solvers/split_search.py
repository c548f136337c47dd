"""Find the best split for many tree nodes at once by batching nodes of similar size.

Arrays have one row per position in a node and one column, or lane, per (node, feature) pair. Sorts and prefix sums
can then use SIMD operations on whole rows, whereas a sum along a single lane has to run sequentially.
"""

from collections.abc import Iterator

import numpy as np

# Number of elements (positions times lanes) per sort batch, and per 64-bit summation chunk.
SORTED_CELLS, SUMMED_CELLS = 200_000, 20_000
# Padding smaller nodes with this many elements costs as much as starting another batch.
PADDING_CELLS = 20_000
# With fewer features, too few nodes can be split in target order for that fast path to pay off.
IDEAL_MIN_WIDTH = 12
# Gains with this relative difference remain distinct in float32. Swapping rows across an ideal split of n rows loses
# at least 8 / n**2 of its gain, which safely exceeds that resolution up to this row limit.
RESOLUTION, IDEAL_MAX_ROWS = 2e-6, 1024


class BatchedSplitSearch:
    """Split search over nodes of weighted rows. ``ranks`` has one row per feature, and tied values share a rank.

    An entry is a row in a node. Its ``packed`` integer stores its share of the node's residuals in the high bits
    and its weight in the low ``weight_bits`` bits, a width that is set per node.
    """

    def __init__(self, ranks: np.ndarray, min_leaf: int):
        self.width, self.n_rows = ranks.shape
        self.count_bits = self.n_rows.bit_length()
        self.min_leaf = min_leaf
        # Append a sentinel row, ranked last and with zero weight, to pad the smaller nodes in a batch.
        padded = np.vstack([ranks.T, np.full(self.width, self.n_rows)])
        self.ranks = padded.astype(np.min_scalar_type(self.n_rows), order="C")
        self.row_by_rank = ranks.argsort(axis=1)
        self.products = np.promote_types(
            np.int16, np.min_scalar_type(-1 - self.n_rows**2 // 4)
        )

    def best_splits(
        self,
        size: np.ndarray,
        row: np.ndarray,
        packed: np.ndarray,
        weight_bits: np.ndarray,
        priority: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return, per node, whether it can be split, the best feature, and the rows on either side of the split.

        Entries must be sorted by node and target. Ties are broken by earliest position, then by highest
        ``priority``, which is a 1-based ranking of the features for each node.
        """
        start = size.cumsum() - size
        can_split = np.zeros(len(size), bool)
        feature = np.empty(len(size), int)
        split_rows = np.empty((2, len(size)), int)
        if (
            self.min_leaf == 1
            and self.width >= IDEAL_MIN_WIDTH
            and self.n_rows <= IDEAL_MAX_ROWS
        ):
            n_low, is_unambiguous = self._ideal_cuts(start, size, packed, weight_bits)
            can_split, feature, split_rows = self._features_that_cut(
                start, size, n_low, row, priority
            )
            can_split &= is_unambiguous
        remaining = np.flatnonzero(~can_split)
        row = np.append(row, self.n_rows)
        packed = np.append(packed, 0)
        for batch in _batch_nodes_by_size(size[remaining], self.width):
            nodes = remaining[batch]
            positions = np.arange(size[nodes[0]])[:, None]
            entries = np.where(positions < size[nodes], start[nodes] + positions, -1)
            best = self._search(
                row[entries],
                packed[entries],
                size[nodes],
                weight_bits[nodes],
                priority.take(nodes, 0),
            )
            can_split[nodes], feature[nodes], split_rows[:, nodes] = best
        return can_split, feature, split_rows * can_split

    def _ideal_cuts(
        self,
        start: np.ndarray,
        size: np.ndarray,
        packed: np.ndarray,
        weight_bits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry count below each node's best split in target order, and whether it is unambiguously best.

        No other partition of the rows has a higher gain (Fisher, 1958), so a feature that produces it ends the search.
        """
        prefix_sums = packed.cumsum()
        last = start + size - 1
        prefix_sums -= (prefix_sums[start] - packed[start]).repeat(size)
        share = prefix_sums >> weight_bits.repeat(size)
        weight = prefix_sums & ((1 << weight_bits) - 1).repeat(size)
        balance = weight * (weight[last].repeat(size) - weight)
        balance[last] = -1
        gain = split_gains(share, balance)
        best_gain = np.maximum.reduceat(gain, start)
        (candidates,) = (
            gain >= (best_gain * (1 - RESOLUTION * self.n_rows)).repeat(size)
        ).nonzero()
        first_candidate = candidates.searchsorted(start)
        split = candidates[first_candidate]
        is_unique = np.diff(first_candidate, append=len(candidates)) == 1
        # In a nearly pure node, rounding error in the mean can make the gain depend on which side is the left.
        return split + 1 - start, is_unique & (
            split_gains(share[last] - share[split], balance[split]) == best_gain
        )

    def _features_that_cut(
        self,
        start: np.ndarray,
        size: np.ndarray,
        n_low: np.ndarray,
        row: np.ndarray,
        priority: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute :meth:`best_splits` over splits that separate each node's first ``n_low`` entries from the rest."""
        n_small = np.minimum(n_low, size - n_low)
        small_start = start + n_low * (n_small < n_low)
        small_min, small_max = self._rank_ranges(row, small_start, n_small)
        large_min, large_max = self._rank_ranges(
            row, 2 * start + n_low - small_start, size - n_small
        )
        small_first = small_max < large_min
        large_first = large_max < small_min
        is_earliest = small_first | large_first & (2 * n_small == size)[:, None]
        bonus = np.min_scalar_type(2 * self.width).type(self.width)
        score = (small_first | large_first).view(
            np.uint8
        ) * priority + is_earliest.view(np.uint8) * bonus
        feature = score.argmax(axis=1)
        lane = np.arange(len(size)) * self.width + feature
        ranks = np.minimum(small_max.take(lane), large_max.take(lane)), np.maximum(
            small_min.take(lane), large_min.take(lane)
        )
        return (
            score.take(lane) > 0,
            feature,
            self.row_by_rank.take(feature * self.n_rows + ranks),
        )

    def _rank_ranges(
        self, row: np.ndarray, start: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's minimum and maximum rank within each segment of entries."""
        min_rank, max_rank = np.empty((2, len(size), self.width), self.ranks.dtype)
        result_idx, offset = np.empty(len(size), int), 0
        for segments in _batch_nodes_by_size(size, 1 + self.width // 8):
            entries = start[segments] + np.minimum(
                np.arange(size[segments[0]])[:, None], size[segments] - 1
            )
            ranks = self.ranks.take(row[entries], 0)
            stop = offset + len(segments)
            ranks.min(axis=0, out=min_rank[offset:stop])
            ranks.max(axis=0, out=max_rank[offset:stop])
            result_idx[segments], offset = np.arange(offset, stop), stop
        return min_rank.take(result_idx, 0), max_rank.take(result_idx, 0)

    def _search(
        self,
        row: np.ndarray,
        packed: np.ndarray,
        size: np.ndarray,
        weight_bits: np.ndarray,
        priority: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute :meth:`best_splits` for one batch, where ``row`` and ``packed`` have one column per node."""
        n_positions = len(row)
        nodes = np.arange(len(size))
        order, invalid = self._sort(row)
        n_left = np.arange(1, n_positions, dtype=np.min_scalar_type(n_positions))[
            :, None
        ]
        invalid |= n_left > (size - self.min_leaf).astype(n_left.dtype).repeat(
            self.width
        )
        invalid[: self.min_leaf - 1] = True
        gain = self._gains(order[:-1], packed, weight_bits, invalid)

        lane_gain = gain.max(axis=0)
        best_gain = lane_gain[
            nodes * self.width + lane_gain.reshape(-1, self.width).argmax(axis=1)
        ]
        position_score = (
            (gain == best_gain.repeat(self.width)).view(np.uint8) * n_left[::-1]
        ).max(axis=0)
        score = (
            position_score.astype(np.min_scalar_type(n_positions * self.width))
            * self.width
            + priority.ravel()
        )
        feature = score.reshape(-1, self.width).argmax(axis=1)
        lane = nodes * self.width + feature
        split = n_positions - 1 - position_score[lane]
        return best_gain > 0, feature, row.T.take(order[[split, split + 1], lane])

    def _sort(self, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each lane's node-major entry indices sorted by value, and a mask of entries tied with the next."""
        n_positions = len(row)
        position_bits = (n_positions - 1).bit_length()
        key_dtype = np.promote_types(
            np.uint16, np.min_scalar_type((1 << self.count_bits + position_bits) - 1)
        )
        keys, scratch = np.empty(
            (2, 1 << position_bits, row.shape[1] * self.width), key_dtype
        )
        ranks = self.ranks.astype(key_dtype) << position_bits
        ranks.take(
            row.ravel(), 0, out=keys[:n_positions].reshape(-1, self.width), mode="wrap"
        )
        keys[:n_positions] += np.arange(n_positions, dtype=key_dtype)[:, None]
        keys, scratch = _sort_columns(keys, scratch, n_positions)
        rank = np.right_shift(keys, position_bits, out=scratch)
        keys &= (1 << position_bits) - 1
        node_offsets = np.arange(
            0, row.size, n_positions, dtype=np.min_scalar_type(row.size)
        )
        return keys + node_offsets.repeat(self.width), rank[1:] == rank[:-1]

    def _gains(
        self,
        order: np.ndarray,
        packed: np.ndarray,
        weight_bits: np.ndarray,
        invalid: np.ndarray,
    ) -> np.ndarray:
        """Compute :func:`split_gains` for a split after each position. Invalid splits get a negative gain."""
        shift = weight_bits.repeat(self.width)
        flat_packed = packed.T.ravel()
        weight_mask = ((1 << weight_bits) - 1).astype(self.products).repeat(self.width)
        total_weight = (
            packed.sum(axis=0).astype(self.products).repeat(self.width) & weight_mask
        )
        gain = np.empty(order.shape, np.float32)
        step = 1 + SUMMED_CELLS // order.shape[1]
        acc = 0
        for offset in range(0, len(order), step):
            chunk = slice(offset, offset + step)
            prefix_sums = flat_packed.take(order[chunk].astype(np.intp), mode="wrap")
            for sums in prefix_sums:
                acc = np.add(sums, acc, sums)
            balance = prefix_sums.astype(self.products)
            balance &= weight_mask
            balance *= total_weight - balance
            balance |= -invalid[chunk].view(np.int8)
            split_gains(prefix_sums >> shift, balance, gain[chunk])
        return gain


def split_gains(
    left_share: np.ndarray, balance: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Compute a proxy for each split's error reduction, comparable within a node.

    ``balance`` is the product of the total weights on the left and right of the split.
    """
    gain = left_share.astype(np.float32)
    gain *= gain
    # Add 1 so that a valid zero-gain split ranks above invalid splits, whose gains are never positive.
    gain += 1
    return np.divide(gain, balance.astype(np.float32, copy=False), out=out)


def _sort_columns(
    keys: np.ndarray, scratch: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bitonic-sort each column (Batcher, 1968), returning the first ``n_rows`` of the keys and the scratch buffer.

    Both arrays must have a power-of-two row count, and both are overwritten.
    """
    keys[n_rows:] = scratch[n_rows:] = np.iinfo(keys.dtype).max
    for stage in range((n_rows - 1).bit_length()):
        for step in range(stage, -1, -1):
            n_padded = n_rows + -n_rows % (2 << step)
            shape = (-1, 2, 1 << step, keys.shape[1])
            source = keys[:n_padded].reshape(shape)
            target = scratch[:n_padded].reshape(shape)
            low = np.s_[:, 0]
            high = np.s_[:, 1, :: -1 if step == stage else 1]
            np.minimum(source[low], source[high], out=target[low])
            np.maximum(source[low], source[high], out=target[high])
            keys, scratch = scratch, keys
    return keys[:n_rows], scratch[:n_rows]


def _batch_nodes_by_size(size: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield batches of similarly sized nodes, with the largest node first in each batch."""
    # Downcast so that NumPy's stable sort can use radix sort.
    pending = size.astype(np.min_scalar_type(size.max(initial=0))).argsort(
        kind="stable"
    )[::-1]
    while len(pending):
        sizes = size[pending[: 1 + SORTED_CELLS // (size[pending[0]] * width)]]
        n_nodes = (
            (sizes[0] - sizes).cumsum().searchsorted(PADDING_CELLS // width, "right")
        )
        yield pending[:n_nodes]
        pending = pending[n_nodes:]
