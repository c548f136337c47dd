"""A hierarchical, Gray-code-ordered index for Hamming distance search over one task's 64-bit fingerprints."""

from collections.abc import Iterator

import numpy as np

PAIRS_PER_BATCH = 1 << 14


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned bit pattern in the reflected Gray code, where neighbours differ by one bit."""
    rank = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> shift
    return rank


class GrayIndex:
    """A binary tree over fingerprints sorted by Gray rank.

    Each node stores a mask of the bits shared by all fingerprints in its subtree, and the values of those bits.
    Masks only gain bits with depth, so the masked Hamming distance between two nodes is a lower bound for their
    descendants. Once it exceeds the maximum distance, that pair of subtrees is pruned.
    """

    def __init__(self, fingerprints: np.ndarray):
        self._order = np.argsort(gray_rank(fingerprints))
        pattern = fingerprints[self._order]
        mask = ~np.zeros_like(pattern)
        self._levels = [(mask, pattern)]
        while len(pattern) > 1:
            left = np.arange(0, len(pattern), 2)
            right = np.minimum(left + 1, len(pattern) - 1)
            mask = mask[left] & mask[right] & ~(pattern[left] ^ pattern[right])
            pattern = pattern[left] & mask
            self._levels.append((mask, pattern))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of all pairs within ``max_distance``, using a batched dual-tree traversal."""
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            level, left, right = stack.pop()
            if level == 0:
                yield self._order[left[left < right]], self._order[right[left < right]]
                continue
            mask, pattern = self._levels[level - 1]
            left = (2 * left[:, None] + [0, 0, 1, 1]).ravel()
            right = (2 * right[:, None] + [0, 1, 0, 1]).ravel()
            is_valid = (left <= right) & (right < len(mask))
            left, right = left[is_valid], right[is_valid]
            is_close = (
                np.bitwise_count(
                    (pattern[left] ^ pattern[right]) & mask[left] & mask[right]
                )
                <= max_distance
            )
            left, right = left[is_close], right[is_close]
            for start in range(0, len(left), PAIRS_PER_BATCH):
                stack.append(
                    (
                        level - 1,
                        left[start : start + PAIRS_PER_BATCH],
                        right[start : start + PAIRS_PER_BATCH],
                    )
                )

    def groups(self, max_distance: int) -> np.ndarray:
        """Return the smallest index in each fingerprint's connected component, using union-find over close pairs."""
        roots = np.arange(len(self._order))
        for left, right in self.close_pairs(max_distance):
            while (unmerged := roots[left] != roots[right]).any():
                left = roots[left[unmerged]]
                right = roots[right[unmerged]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while (roots[roots] != roots).any():
                    roots = roots[roots]
        return roots
