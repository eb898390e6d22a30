"""Vectorized byte-pair encoding (BPE) merges over contiguous rank arrays.

Each word is a row of tokens, with a parallel row holding the merge rank of each adjacent pair. Each step finds the
minimum rank, merges that pair and recomputes the ranks on either side of the new token. Words with the same token
count are processed together as one matrix, then batched with the words that are one token shorter.
"""

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from spinledger.llm.batches import lengths_to_offsets, ranges

# Scanning takes quadratic time, so longer words use a heap of ranks. Both paths apply merges in the same order.
SHORT_WORD_THRESHOLD = 96


class MergeTable:
    """Lookup table of BPE merges, given as ``(left id, right id, merged id)`` in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left, right, self._merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._pairs = pd.Index(left.astype(np.int64) << 32 | right)
        self._no_merge = np.iinfo(np.uint32).max

    def merge(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each word of a flat token array. On rank ties, the leftmost pair merges first."""
        tokens = tokens.copy()
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        counts = np.zeros_like(lengths)
        for word_indices, merged in self._merge_short(tokens, starts, lengths):
            counts[word_indices] = merged.shape[1]
            tokens[starts[word_indices, None] + np.arange(merged.shape[1])] = merged
        for word_index in np.flatnonzero(lengths > SHORT_WORD_THRESHOLD):
            merged = self._merge_long(
                tokens[offsets[word_index] : offsets[word_index + 1]]
            )
            counts[word_index] = len(merged)
            tokens[starts[word_index] : starts[word_index] + len(merged)] = merged
        return tokens[ranges(starts, counts)], lengths_to_offsets(counts)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return ranks.astype(np.uint32).reshape(left.shape)

    def _merge_short(
        self, flat_tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield ``(word indices, token matrix)`` for each batch of words once no more merges apply."""
        max_width = lengths[lengths <= SHORT_WORD_THRESHOLD].max(initial=1)
        word_indices = np.empty(0, int)
        tokens = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.uint32)
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_tokens = flat_tokens[starts[new_indices, None] + np.arange(width)]
            word_indices = np.concatenate([word_indices, new_indices])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )
            if width == 1:
                yield word_indices, tokens
                return
            positions = ranks.argmin(axis=1)
            done = ranks[np.arange(len(word_indices)), positions] == self._no_merge
            yield word_indices[done], tokens[done]
            word_indices, (tokens, ranks) = word_indices[~done], self._delete_boundary(
                tokens[~done], ranks[~done], positions[~done]
            )

    def _delete_boundary(
        self, tokens: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(tokens))
        width = ranks.shape[1]
        merged = self._merged[ranks[rows, positions]]
        prefix_mask = np.arange(width) < positions[:, None]
        tokens = np.where(prefix_mask, tokens[:, :-1], tokens[:, 1:])
        ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
        tokens[rows, positions] = merged
        for boundary in (positions - 1, positions):
            in_bounds = (boundary >= 0) & (boundary < width - 1)
            row, column = rows[in_bounds], boundary[in_bounds]
            ranks[row, column] = self._ranks(
                tokens[row, column], tokens[row, column + 1]
            )
        return tokens, ranks

    def _merge_long(self, word: np.ndarray) -> list[int]:
        tokens, end = word.tolist(), len(word)
        ranks = [*self._ranks(word[:-1], word[1:]).tolist(), self._no_merge]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != self._no_merge
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            tokens[pos], tokens[removed_pos] = int(self._merged[rank]), None
            ranks[pos] = ranks[removed_pos] = self._no_merge
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    pair = tokens[left] << 32 | tokens[next_pos[left]]
                    ranks[left] = (
                        self._pairs.get_loc(pair)
                        if pair in self._pairs
                        else self._no_merge
                    )
                    if ranks[left] != self._no_merge:
                        heapq.heappush(heap, (ranks[left], left))
        return [token for token in tokens if token is not None]
