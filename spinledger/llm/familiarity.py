"""Score the surprisal of a text's words and byte trigrams, using hashed n-gram counts from trusted texts.

Trusted texts are split into two folds by content hash, and every text is scored against the opposite fold. This
prevents leakage: no text contributes to its own score, so trusted texts score no better than other good texts.
"""

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.llm.batches import split_batches, sum_segments
from spinledger.llm.words import TokenizedTexts
from spinledger.runtime.session import register_package_by_value

NGRAM_TYPES = ("byte_triples", "words")
SURPRISAL_FEATURES = ("triple_surprisal", "word_surprisal", "unheard_triples")

# Each fold and n-gram type has 2 ** HASH_BITS hash buckets, regardless of corpus size.
HASH_BITS = 17

_NUM_COUNTERS = 2 * len(NGRAM_TYPES) << HASH_BITS
_SMOOTHING = 0.05
# An n-gram is rare if it was never seen, or its relative frequency is below the reciprocal of this value.
_RARE_NGRAM_RATIO = 1_000_000
# Surprisals are quantized to one byte, with this many steps per nat.
_STEPS = 8
# The prime nearest to 2 ** 32 over the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(2654435761)


def fit_surprisals(texts: DataFrame) -> np.ndarray:
    """Count the n-grams of the ``text`` column in Spark, and return the surprisal of each hash bucket."""
    register_package_by_value()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_ngrams(chunk["text"]) for chunk in split_batches(batches, "text")),
            np.zeros(_NUM_COUNTERS, np.int64),
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "cell bigint, count bigint"
    )
    buckets, counts = (
        partial_counts.groupBy("cell").agg(F.sum("count")).toArrow().columns
    )
    return counts_to_surprisals(
        np.bincount(buckets.to_numpy(), counts.to_numpy(), _NUM_COUNTERS)
    )


def count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count n-grams per hash bucket, with each text contributing to its own fold."""
    return sum(
        np.bincount(buckets, minlength=_NUM_COUNTERS)
        for buckets, _ in _hash_ngrams(texts, own_half=True)
    )


def counts_to_surprisals(counts: np.ndarray) -> np.ndarray:
    """Return the quantized negative log of each bucket's smoothed probability within its fold and n-gram type."""
    smoothed = counts.reshape(-1, 1 << HASH_BITS) + _SMOOTHING
    steps = np.log(smoothed.sum(axis=1, keepdims=True) / smoothed) * _STEPS
    return np.minimum(steps.round(), 255).astype(np.uint8).ravel()


def no_surprisals() -> np.ndarray:
    """Return uniform surprisals, for use when there are no trusted texts."""
    return counts_to_surprisals(np.zeros(_NUM_COUNTERS))


def compute_surprisal_features(
    texts: pa.Array, surprisals: np.ndarray
) -> list[np.ndarray]:
    """Compute ``SURPRISAL_FEATURES`` per full text: mean surprisal by n-gram type, and the fraction of rare trigrams.

    Surprisal is normalized so that a uniformly random bucket scores 1, which puts all three on a similar scale.
    """

    def mean_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return sum_segments(values, offsets) / np.maximum(np.diff(offsets), 1)

    tables = surprisals.reshape(-1, 1 << HASH_BITS)
    is_rare = tables >= np.minimum(
        tables.max(axis=1, keepdims=True), round(log(_RARE_NGRAM_RATIO) * _STEPS)
    )
    ngrams = (trigrams, trigram_offsets), _ = list(_hash_ngrams(texts, own_half=False))
    mean_surprisals = [
        mean_per_text(surprisals.take(buckets), offsets)
        / (_STEPS * log(1 << HASH_BITS))
        for buckets, offsets in ngrams
    ]
    return [*mean_surprisals, mean_per_text(is_rare.take(trigrams), trigram_offsets)]


def _hash_ngrams(
    texts: pa.Array, own_half: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the hash bucket of every n-gram and the offsets of the text boundaries."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    folds = (sum_segments(words.hashes.view(np.int64), words.offsets) + own_half) & 1
    trigrams = words.data.astype(np.uint32)
    shifted = words.data
    for _ in range(2):
        shifted = np.roll(shifted, 1)
        shifted[words.borders[words.borders < len(shifted)]] = ord(" ")
        trigrams = trigrams << 8 | shifted
    ngrams = (trigrams * _HASH_MULTIPLIER, words.borders), (
        words.hashes.astype(np.uint32),
        words.offsets,
    )
    for ngram_type, (hashes, offsets) in enumerate(ngrams):
        table_starts = ((folds * len(NGRAM_TYPES) + ngram_type) << HASH_BITS).astype(
            np.uint32
        )
        yield np.repeat(table_starts, np.diff(offsets)) | hashes >> (
            32 - HASH_BITS
        ), offsets
