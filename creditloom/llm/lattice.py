"""Subword segmentation lattices, with the forward algorithm for summing over all segmentations."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from creditloom.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    positions_within_runs,
)

# Longer words are split into consecutive segments of this many bytes to bound the number of steps.
_SEGMENT_BYTES = 1024


@dataclass(frozen=True)
class PieceTrie:
    """Vocabulary trie in which node ``i + 1`` is the child of ``branches[i] // 256`` via byte ``branches[i] % 256``."""

    branches: pd.Index
    piece_at: np.ndarray
    piece_count: int

    @classmethod
    def of(cls, pieces: Iterable[bytes]) -> PieceTrie:
        nodes, terminals = {}, []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = nodes.setdefault(node * 256 + byte, len(nodes) + 1)
            terminals.append(node)
        piece_at = np.full(len(nodes) + 1, -1, np.int32)
        piece_at[terminals] = np.arange(len(terminals))
        return cls(pd.Index(list(nodes), dtype=np.int64), piece_at, len(terminals))


class Lattice:
    """Lattice of all vocabulary piece matches in a batch of words, each prefixed with a space.

    Words are processed in lockstep, one byte at a time. They are sorted by descending length, so the active
    words always form a prefix of the batch. A cell is a lattice node at a byte boundary of a word.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array) -> None:
        prefixed = pc.binary_join_element_wise(
            pa.scalar("", words.type), words, pa.scalar(" ", words.type)
        )
        data, word_lengths = flatten_bytes(prefixed)
        num_segments = -(-word_lengths // _SEGMENT_BYTES)
        word_ids = np.repeat(np.arange(len(words)), num_segments)
        offsets = positions_within_runs(num_segments) * _SEGMENT_BYTES
        segment_lengths = np.minimum(word_lengths[word_ids] - offsets, _SEGMENT_BYTES)
        order = np.argsort(-segment_lengths.astype(np.int16), kind="stable")
        starts = (lengths_to_offsets(word_lengths)[word_ids] + offsets)[order]

        self._word_count = len(words)
        self._word = word_ids[order]
        self._length = segment_lengths[order]
        # Number of segments with a cell at each depth, and the start offset of those cells.
        self._widths = np.cumsum(np.bincount(segment_lengths)[::-1])[::-1]
        self._cells = lengths_to_offsets(self._widths)
        self._steps = []

        segment = node = src = np.zeros(0, np.int64)
        for depth, width in enumerate(self._widths[1:]):
            is_active = segment < width
            active_segments = np.arange(width)
            segment = np.concatenate([segment[is_active], active_segments])
            src = np.concatenate([src[is_active], self._cells[depth] + active_segments])
            node = np.concatenate([node[is_active], np.zeros(width, np.int64)])
            node = (
                trie.branches.get_indexer(
                    node * 256 + data[starts[:width] + depth][segment]
                )
                + 1
            )
            segment = segment[node > 0]
            src = src[node > 0]
            node = node[node > 0]
            piece = trie.piece_at[node]
            self._steps.append(
                (segment[piece >= 0], src[piece >= 0], piece[piece >= 0])
            )

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood, marginalised over all its segmentations."""
        forward = self._forward(
            [log_probabilities[piece] for _, _, piece in self._steps]
        )
        return np.bincount(self._word, forward[self._last_cells()], self._word_count)

    def add_expected_uses(
        self,
        piece_counts: np.ndarray,
        log_probabilities: np.ndarray,
        lang_ids: np.ndarray,
        word_counts: np.ndarray,
    ) -> None:
        """Add each language's expected piece counts over all segmentations to ``piece_counts`` in place."""
        edge_langs = [lang_ids[self._word[segment]] for segment, _, _ in self._steps]
        weights = [
            log_probabilities[lang, piece]
            for lang, (_, _, piece) in zip(edge_langs, self._steps)
        ]
        forward = self._forward(weights)
        cell_counts = np.zeros_like(forward)
        cell_counts[self._last_cells()] = word_counts[self._word]
        for depth, (segment, src, piece) in reversed(list(enumerate(self._steps))):
            dst = self._cells[depth + 1] + segment
            edge_counts = cell_counts[dst] * np.exp(
                forward[src] + weights[depth] - forward[dst]
            )
            cell_counts[src] += edge_counts
            np.add.at(
                piece_counts.reshape(-1),
                edge_langs[depth] * piece_counts.shape[1] + piece,
                edge_counts,
            )

    def _forward(self, weights: list[np.ndarray]) -> np.ndarray:
        """Return the log probability of the prefix ending at each cell, summing relative to the previous cell."""
        forward = np.zeros(self._cells[-1])
        for depth, (segment, src, _) in enumerate(self._steps):
            width = self._widths[depth + 1]
            previous = forward[self._cells[depth] :][:width]
            ratio = np.bincount(
                segment,
                np.exp(forward[src] + weights[depth] - previous[segment]),
                width,
            )
            forward[self._cells[depth + 1] :][:width] = previous + np.log(ratio)
        return forward

    def _last_cells(self) -> np.ndarray:
        return self._cells[self._length] + np.arange(len(self._length))
