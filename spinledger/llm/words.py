"""Vectorized tokenization of text batches into word byte ranges and hashes."""

import secrets
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spinledger.llm.batches import (
    bytes_to_texts,
    lengths_to_offsets,
    sum_segments,
    ranges,
    texts_to_bytes,
)

# Maximum number of distinct words whose results are cached per task.
REMEMBERED_WORDS = 500_000

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixer. Each output bit depends on every input bit."""
    bits = values.view(np.uint64) + _GOLDEN
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        bits ^= bits >> shift
        bits *= multiplier
    bits ^= bits >> 31
    return bits


def generate_hash_key() -> int:
    """Generate a secret hash key for one job. It is captured in the job's plan, so retried tasks use the same key."""
    return secrets.randbits(64)


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace.

    Words are indexed across the batch, and text ``t`` contains words ``offsets[t]:offsets[t + 1]``.
    Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` is ``data[borders[t]:borders[t + 1]]``.
    All hashes depend on ``key``. Use one from ``generate_hash_key`` to prevent crafted hash collisions.
    """

    def __init__(self, texts: pa.Array, key: int = 0):
        self._key = np.uint64(key)
        self.data, self.borders = texts_to_bytes(texts)
        self._solid = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._solid[:-1] & self._solid[1:]
        continues_word[self.borders] = False
        self.starts = np.flatnonzero(self._solid & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._solid & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.borders)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return bytes_to_texts(
            self.data[self._solid], lengths_to_offsets(self.ends - self.starts)
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words and return the distinct values and each word's index into them."""
        encoded = self.spelled().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over 8-byte blocks with a separate key for each block position."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        block_counts = (self.ends - self.starts + 7) >> 3
        block_starts = np.repeat(self.starts, block_counts) + 8 * ranges(
            np.zeros_like(block_counts), block_counts
        )
        remaining_bytes = (np.repeat(self.ends, block_counts) - block_starts).view(
            np.uint64
        )
        blocks = uint64_view[block_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
        block_hashes = mix_hash64(blocks ^ mix_hash64(remaining_bytes + self._key))
        return sum_segments(
            block_hashes.view(np.int64), lengths_to_offsets(block_counts)
        ).view(np.uint64)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of ``width`` words within a single text."""
        ngram_counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(ngram_counts)), ngram_counts), ranges(
            self.offsets[:-1], ngram_counts
        )

    def run_hashes(
        self, start_indices: np.ndarray, width: np.ndarray | int, seed: int = 0
    ) -> np.ndarray:
        """Return a rolling 64-bit hash of ``width`` words from each start index. Each seed gives independent hashes."""
        base = int(mix_hash64(np.array([seed], np.uint64) - self._key)[0]) & ~7 | 3
        powers, inverses = (
            np.cumprod(np.full(len(self), factor, np.uint64))
            for factor in (base, pow(base, -1, 1 << 64))
        )
        prefix_sums = lengths_to_offsets((self.hashes * powers).view(np.int64)).view(
            np.uint64
        )
        return mix_hash64(
            (prefix_sums[start_indices + width] - prefix_sums[start_indices])
            * inverses[start_indices]
        )


class WordCache:
    """Caches a function's results for the first words seen, without eviction. These soon cover the frequent words."""

    def __init__(
        self, function: Callable[[pa.Array], pa.Array], result_type: pa.DataType
    ):
        self._function = function
        self._words = pa.array([], pa.string())
        self._results = pa.array([], result_type)

    def __call__(self, words: pa.Array) -> pa.Array:
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(uncached_words))
        results = pa.concat_arrays([self._results, self._function(uncached_words)])
        if len(results) <= REMEMBERED_WORDS:
            self._words, self._results = (
                pa.concat_arrays([self._words, uncached_words]),
                results,
            )
        return results.take(indices)
