"""Exact nearest-neighbour search within a block of vectors, pruned using segment means and standard deviations.

Over a segment of n components, the squared distance between two vectors is at least
n * ((mean - mean')^2 + (std - std')^2). The sum over all segments is a lower bound that tightens as segments get
shorter. It also gives an upper bound on the inner product, because 2 q.x = |q|^2 + |x|^2 - |q - x|^2.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

QUERIES_AT_ONCE = 128
CANDIDATES_AT_ONCE = 2048
COMPONENTS_AT_ONCE = 1 << 17
ROUNDING_MARGIN = 1e-9
MAX_SCORE = np.iinfo(np.int64).max


class Hits(NamedTuple):
    """Query and candidate row indices with their scores. Higher scores are better."""

    query: np.ndarray
    candidate: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class VectorSummary:
    """Vectors with their squared norms and segment statistics for each segment length.

    The distance between two vectors' statistics is a lower bound on the distance between the vectors.
    """

    vectors: np.ndarray
    squares: np.ndarray
    statistics: list[np.ndarray]

    @classmethod
    def of(cls, vectors: np.ndarray, segment_lengths: Sequence[int]) -> Self:
        padded = np.pad(
            vectors.astype(float),
            [(0, 0), (0, -vectors.shape[1] % math.lcm(*segment_lengths))],
        )
        statistics = []
        for length in segment_lengths:
            segments = padded.reshape(len(padded), -1, length)
            statistics.append(
                math.sqrt(length)
                * np.hstack([segments.mean(axis=2), segments.std(axis=2)])
            )
        return cls(vectors, np.square(padded).sum(axis=1), statistics)


@dataclass(frozen=True)
class BlockSearch:
    """Top-k search over a candidate block, scored by inner product, or negated squared distance if ``by_distance``."""

    queries: VectorSummary
    candidates: VectorSummary
    by_distance: bool

    def best(self, k: int, excluded: np.ndarray, min_scores: np.ndarray) -> Hits:
        """Return each query's top ``k`` candidates, skipping its ``excluded`` one and breaking ties by lowest index.

        Candidates below a query's entry in ``min_scores`` are dropped. A NaN or clamped entry sets no minimum.
        """
        thresholds = np.where(abs(min_scores) < MAX_SCORE, min_scores, -np.inf)
        query_batches = np.array_split(
            np.arange(len(excluded)), math.ceil(len(excluded) / QUERIES_AT_ONCE)
        )
        return _concatenate(
            [self._best_for(batch, k, excluded, thresholds) for batch in query_batches]
        )

    def survivors(
        self, rows: np.ndarray, columns: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs whose upper bound meets the query's threshold at every resolution, from coarse to fine.

        Each bound expands to the dot product of the two vectors' statistics plus a multiple of their squared norms.
        """
        norm_weight = (ROUNDING_MARGIN - self.by_distance) / 2
        cutoffs = (
            thresholds[rows] / (2 if self.by_distance else 1)
            - norm_weight * self.queries.squares[rows]
        )
        pair_mask = np.ones((len(columns), len(rows)), bool)
        for query_stats, candidate_stats in zip(
            self.queries.statistics, self.candidates.statistics, strict=True
        ):
            bounds = candidate_stats[columns] @ query_stats[rows].T
            bounds += norm_weight * self.candidates.squares[columns, None]
            pair_mask &= bounds >= cutoffs
            candidate_mask = pair_mask.any(axis=1)
            columns = columns[candidate_mask]
            pair_mask = pair_mask[candidate_mask]
        column_idx, row_idx = np.divmod(np.flatnonzero(pair_mask), len(rows))
        return rows[row_idx], columns[column_idx]

    def _best_for(
        self, rows: np.ndarray, k: int, excluded: np.ndarray, thresholds: np.ndarray
    ) -> Hits:
        """Find the top ``k`` for a query batch. Candidate batches start small to set a pruning threshold early."""
        top_k = Hits(rows[:0], rows[:0], np.empty(0, self.queries.vectors.dtype))
        start = 0
        n_candidates = len(self.candidates.vectors)
        while start < n_candidates:
            stop = min(start + min(start + k, CANDIDATES_AT_ONCE), n_candidates)
            query_idx, candidate_idx = self.survivors(
                rows, np.arange(start, stop), thresholds
            )
            scores = self._exact_scores(query_idx, candidate_idx)
            is_eligible = (scores >= thresholds[query_idx]) & (
                candidate_idx != excluded[query_idx]
            )
            top_k = _concatenate(
                [
                    top_k,
                    Hits(
                        query_idx[is_eligible],
                        candidate_idx[is_eligible],
                        scores[is_eligible],
                    ),
                ]
            )
            order = np.lexsort((top_k.candidate, -top_k.score, top_k.query))
            ranks = np.arange(len(order)) - np.searchsorted(
                top_k.query[order], top_k.query[order]
            )
            kth_idx = order[ranks == k - 1]
            thresholds[top_k.query[kth_idx]] = top_k.score[kth_idx]
            top_k, start = Hits(*[values[order[ranks < k]] for values in top_k]), stop
        return top_k

    def _exact_scores(
        self, query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(query_idx), self.queries.vectors.dtype)
        batch_size = max(1, COMPONENTS_AT_ONCE // self.queries.vectors.shape[1])
        score_bound = 2 * (
            self.queries.squares[query_idx] + self.candidates.squares[candidate_idx]
        ).max(initial=0)
        for start in range(0, len(query_idx), batch_size):
            batch = slice(start, start + batch_size)
            left = self.queries.vectors[query_idx[batch]]
            right = self.candidates.vectors[candidate_idx[batch]]
            scores[batch] = self._score(left, right)
            if scores.dtype == np.int64 and score_bound >= MAX_SCORE:
                approx_scores = self._score(left.astype(float), right.astype(float))
                clamped = np.where(approx_scores > 0, MAX_SCORE, -MAX_SCORE)
                scores[batch] = np.where(
                    abs(approx_scores) < MAX_SCORE, scores[batch], clamped
                )
        return scores

    def _score(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self.by_distance:
            left, right = left - right, right - left
        return np.einsum("ij,ij->i", left, right)


def _concatenate(parts: Sequence[Hits]) -> Hits:
    return Hits(*map(np.concatenate, zip(*parts, strict=True)))
