"""Subword segmentation lattices, with forward-backward computation vectorised over a batch of words."""

import base64
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa

from monthwise.llm.batches import flatten_bytes


class Vocabulary:
    """Byte-level subword pieces stored in a trie. All single bytes are included, so any text can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = list(
            dict.fromkeys(
                [*filter(None, pieces), *(bytes([byte]) for byte in range(256))]
            )
        )
        nodes = {b"": 0}
        for piece in self.pieces:
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes))
        transitions = np.array(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix]
        )
        node_to_piece = np.full(len(nodes), -1, np.int32)
        node_to_piece[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        # Transition i, encoded as (parent node id << 8 | byte), leads to node i + 1.
        self.trie = (pd.Index(transitions), node_to_piece)

    @classmethod
    def from_rank_file(cls, path: str) -> Self:
        """Load a vocabulary from a ``.tiktoken`` file, which has one base64-encoded piece and its rank per line."""
        return cls(
            base64.b64decode(line.split()[0])
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )


class Lattice:
    """The graph of all segmentations of a batch of non-empty words.

    There is one state after each byte, and state 0 is the shared start state. Each edge is an occurrence of a piece.
    Edges are sorted by depth (end offset within the word), so each step of a pass advances all words by one byte.
    """

    def __init__(self, words: pa.Array, trie: tuple[pd.Index, np.ndarray]):
        data, offsets = flatten_bytes(words)
        self._final_states = offsets[1:]
        lengths = np.diff(offsets)
        depth = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
        first_pos, last_pos, piece_ids = _find_piece_occurrences(
            data, np.repeat(offsets[1:], lengths), *trie
        )
        order = np.argsort(depth[last_pos] * len(data) + last_pos, kind="stable")
        first_pos = first_pos[order]
        last_pos = last_pos[order]
        self._pieces = piece_ids[order]
        self._sources = np.where(depth[first_pos] > 0, first_pos, 0)
        self._targets = last_pos + 1
        self._first_edges = np.append(
            np.flatnonzero(np.diff(last_pos, prepend=-1)), len(last_pos)
        )
        self._first_states = np.append(0, np.cumsum(np.bincount(depth)))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the unigram log-likelihood of each word, marginalised over all of its segmentations.

        ``log_probabilities`` has shape ``(n_pieces,)`` or ``(n_pieces, n_models)``.
        """
        return self._forward(log_probabilities)[self._final_states]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under a single model, weighting words by ``word_counts``."""
        log_alpha = self._forward(log_probabilities)
        edge_counts = np.exp(
            log_alpha[self._sources]
            + log_probabilities[self._pieces]
            - log_alpha[self._targets]
        )
        state_counts = np.zeros(len(log_alpha))
        state_counts[self._final_states] = word_counts
        for edges, _ in reversed(list(self._steps())):
            edge_counts[edges] *= state_counts[self._targets[edges]]
            state_counts[self._sources[edges]] += edge_counts[edges]
        return np.bincount(self._pieces, edge_counts, len(log_probabilities))

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        log_alpha = np.zeros((self._first_states[-1] + 1, *log_probabilities.shape[1:]))
        for edges, first_edges in self._steps():
            path_scores = (
                log_alpha[self._sources[edges]] + log_probabilities[self._pieces[edges]]
            )
            log_alpha[self._targets[first_edges]] = np.logaddexp.reduceat(
                path_scores, first_edges - edges.start
            )
        return log_alpha

    def _steps(self) -> Iterator[tuple[slice, np.ndarray]]:
        """For each depth, yield the slice of edges ending there and the first incoming edge of each state."""
        for start, stop in pairwise(self._first_states.tolist()):
            yield slice(
                self._first_edges[start], self._first_edges[stop]
            ), self._first_edges[start:stop]


def _find_piece_occurrences(
    data: np.ndarray,
    word_ends: np.ndarray,
    transitions: pd.Index,
    node_to_piece: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return each match's first and last byte offsets and piece id, traversing the trie from all offsets at once."""
    first_pos = last_pos = np.arange(len(data))
    nodes, matches = np.zeros(len(data), np.int64), []
    while len(first_pos):
        nodes = transitions.get_indexer(nodes << 8 | data[last_pos]) + 1
        piece_ids = node_to_piece[nodes]
        terminal = np.flatnonzero(piece_ids >= 0)
        matches.append((first_pos[terminal], last_pos[terminal], piece_ids[terminal]))
        active = np.flatnonzero((nodes > 0) & (last_pos + 1 < word_ends[last_pos]))
        first_pos = first_pos[active]
        last_pos = last_pos[active] + 1
        nodes = nodes[active]
    return tuple(map(np.concatenate, zip(*matches, strict=True)))
