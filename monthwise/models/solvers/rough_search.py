"""Find the best split for many tree nodes of unweighted rows, with the nodes stored contiguously.

Every split is first scored with a fast, low-precision quantised sum that has a known error bound. The few splits
that could still be the best in their node are then rescored exactly, so the result matches an exact search.
"""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from monthwise.models.solvers.split_search import split_gains

# Positions per prefix-sum block. The sums are vectorised across all blocks.
BLOCK_SIZE = 16
# Elements transposed or summed exactly per chunk, sized to roughly fit the CPU cache.
CACHED_CELLS = 32_000
# A node's absolute residuals are scaled to total this many units, which keeps quantised sums within 16 bits.
QUANTIZATION_UNITS = 1 << 14


class SortedEntries(NamedTuple):
    """Each feature's entries sorted by node and value, with axes (offset in block, feature, block).

    ``load`` is the entry's payload, and the low bits of ``rank`` hold the rank of its value. ``untied`` is 1 where
    the next position has a different value, and 0 otherwise.
    """

    load: np.ndarray
    rank: np.ndarray
    untied: np.ndarray

    @classmethod
    def from_keys(cls, keys: np.ndarray) -> Self:
        """Unpack sorted keys (one row of whole blocks per feature) into rank (high bits) and payload (low bits)."""
        blocks = keys.reshape(-1, BLOCK_SIZE)
        half_bytes = keys.itemsize // 2
        payload, rank = np.empty((2, BLOCK_SIZE, len(blocks)), f"i{half_bytes}")
        for chunk in _row_slices(len(blocks), BLOCK_SIZE):
            transposed = blocks[chunk].T.copy()
            payload[:, chunk], rank[:, chunk] = transposed, transposed >> 8 * half_bytes
        untied = np.zeros(rank.shape, bool)
        np.not_equal(rank[:-1], rank[1:], out=untied[:-1])
        np.not_equal(rank[-1, :-1], rank[0, 1:], out=untied[-1, :-1])
        return cls(
            *(
                array.reshape(BLOCK_SIZE, len(keys), -1)
                for array in (payload, rank, untied.view(np.int8))
            )
        )


class SplitCandidates(NamedTuple):
    """Splits that could be the best in their ``node``, sorted by position (``place``).

    ``ranks`` has one row for each side of a split, and ``balance`` is the product of the left and right row counts.
    """

    node: np.ndarray
    place: np.ndarray
    feature: np.ndarray
    ranks: np.ndarray
    balance: np.ndarray


class QuantizedSplitSearch:
    """Split search over one tree per sample. ``ranks`` has one row per feature, and tied values share a rank.

    An entry is a row in a sample. Every entry belongs to a node, and nodes are numbered in sample order.
    """

    def __init__(self, ranks: np.ndarray, samples: list[np.ndarray], min_leaf: int):
        (self.width, n_rows), sizes = ranks.shape, [len(rows) for rows in samples]
        self.rank_mask = (1 << n_rows.bit_length()) - 1
        self.min_leaf = min_leaf
        self.sample = np.arange(len(sizes)).repeat(sizes)
        self.in_sample = np.concatenate([*map(np.arange, sizes)])
        self.ranks = np.zeros(
            (len(sizes), self.width, max(sizes)), np.min_scalar_type(-n_rows)
        )
        for sample_ranks, rows in zip(self.ranks, samples, strict=True):
            sample_ranks[:, : len(rows)] = ranks[:, rows]

    def rivals(
        self,
        entries: SortedEntries,
        size: np.ndarray,
        is_active: np.ndarray,
        drift: np.ndarray,
    ) -> SplitCandidates:
        """Return candidate splits for the active nodes. Overwrites ``entries.load`` (from :func:`quantize_shares`).

        The error of a quantised sum is at most half a unit per row on its smaller side, plus the node's ``drift``.
        A split is pruned only if it scores below another even after allowing for that error.
        """
        sums = _absolute_prefix_sums(entries)
        start = size.cumsum() - size
        n_total = size.repeat(size)
        n_left = np.arange(1, len(n_total) + 1) - start.repeat(size)
        n_small = np.minimum(n_left, n_total - n_left)
        max_sum = sums.max(axis=1).T.ravel()[: len(n_total)]
        balance = n_small * (n_total - n_small)
        max_sum *= (n_small >= self.min_leaf) & is_active.repeat(size)
        # Allow two extra units: one for the offset that marks valid splits, one to keep splits that tie in float32.
        error = 0.5 * n_small + (drift + 2).repeat(size)
        scale = np.sqrt(np.maximum(balance, 1))
        lower_bound = np.maximum.reduceat((max_sum - error) / scale, start)
        cutoff = np.maximum(lower_bound.repeat(size) * scale - error, 1)
        (positions,) = (max_sum >= cutoff).nonzero()
        idx, feature = (
            sums[positions % BLOCK_SIZE, :, positions // BLOCK_SIZE]
            >= cutoff[positions, None]
        ).nonzero()
        position = positions[idx]
        block, offset = np.divmod([position, position + 1], BLOCK_SIZE)
        ranks = entries.rank[offset, feature, block] & self.rank_mask
        return SplitCandidates(
            start.searchsorted(position, "right") - 1,
            position,
            feature,
            ranks,
            balance[position],
        )

    def best_splits(
        self,
        candidates: SplitCandidates,
        node: np.ndarray,
        share: np.ndarray,
        priority: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nodes that have candidates, each one's highest-gain feature, and the ranks around its split.

        ``share`` holds each entry's exact share of its node's residuals. Ties are broken by earliest position, then
        by highest feature ``priority``.
        """
        by_node = np.zeros((node.max() + 1, self.ranks.shape[2]), np.int64)
        left_sum = np.empty(len(candidates.node), np.int64)
        by_node[node, self.in_sample] = share
        for chunk in _row_slices(len(left_sum), by_node.shape[1]):
            is_left = (
                self.ranks[
                    self.sample[candidates.place[chunk]], candidates.feature[chunk]
                ]
                <= candidates.ranks[0, chunk, None]
            )
            left_sum[chunk] = np.vecdot(
                by_node.take(candidates.node[chunk], 0), is_left
            )
        order = np.lexsort(
            (
                priority[candidates.feature],
                -candidates.place,
                split_gains(left_sum, candidates.balance),
                candidates.node,
            )
        )
        best = order[np.diff(candidates.node, append=-1) != 0]
        return (
            candidates.node[best],
            candidates.feature[best],
            candidates.ranks[:, best],
        )


def quantize_shares(
    node: np.ndarray, share: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return residual shares in ``QUANTIZATION_UNITS``, adjusted to sum to 0 per node, and the resulting drift."""
    quantized = np.rint(share * QUANTIZATION_UNITS).astype(np.int16).astype(np.int64)
    excess = np.bincount(node, quantized).astype(np.int64)
    adjust_idx = np.empty_like(excess)
    adjust_idx[node] = np.arange(len(node))
    quantized[adjust_idx] -= excess
    return (
        quantized,
        np.abs(excess) + np.abs(np.bincount(node, share)) * QUANTIZATION_UNITS,
    )


def _absolute_prefix_sums(entries: SortedEntries) -> np.ndarray:
    """Replace the payload in place with its absolute prefix sums plus 1, or 0 where tied values prevent a split."""
    prefix_sums = entries.load
    for previous, current in pairwise(prefix_sums):
        current += previous
    prefix_sums += (
        prefix_sums[-1].cumsum(axis=1, dtype=prefix_sums.dtype) - prefix_sums[-1]
    )
    np.abs(prefix_sums, out=prefix_sums)
    prefix_sums += 1
    prefix_sums *= entries.untied
    return prefix_sums


def _row_slices(n_rows: int, width: int) -> list[slice]:
    step = 1 + CACHED_CELLS // width
    return [slice(start, start + step) for start in range(0, n_rows, step)]
