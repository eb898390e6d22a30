"""Features that measure how prose-like a text is. They use no word lists, so they suit any space-delimited language."""

import numpy as np
import pyarrow as pa

from spinledger.llm.batches import (
    to_list_array,
    offsets_to_segment_ids,
    sum_segments,
    flag_run_starts,
)
from spinledger.llm.familiarity import SURPRISAL_FEATURES, compute_surprisal_features
from spinledger.llm.words import TokenizedTexts

FEATURES = (
    "capitals",
    "digits",
    "symbols",
    "stops",
    "exclamations",
    "commas",
    "line_breaks",
    "white_space",
    "word_length",
    "short_words",
    "long_words",
    "words_without_letters",
    "capitalized_words",
    "doubled_words",
    "repeated_triples",
    "variety",
    *SURPRISAL_FEATURES,
)

_LOWER, _CAPITAL, _DIGIT, _STOP, _EXCLAMATION, _COMMA, _BREAK, _SPACE, _SYMBOL = range(
    9
)


def _build_byte_classes() -> np.ndarray:
    classes = np.full(256, _SYMBOL, np.uint8)
    for first, last, byte_class in (
        ("a", "z", _LOWER),
        ("\x80", "\xff", _LOWER),
        ("A", "Z", _CAPITAL),
        ("0", "9", _DIGIT),
    ):
        classes[ord(first) : ord(last) + 1] = byte_class
    delimiter_classes = {
        b".": _STOP,
        b"!?": _EXCLAMATION,
        b",;:'\"()-": _COMMA,
        b"\n": _BREAK,
        b" \t\v\f\r": _SPACE,
    }
    for characters, byte_class in delimiter_classes.items():
        classes[list(characters)] = byte_class
    return classes


_BYTE_CLASSES = _build_byte_classes()


def measure(texts: pa.Array, surprisals: np.ndarray) -> pa.Array:
    """Compute a feature vector over each full text: the ``FEATURES`` in order, followed by the word count."""
    words = TokenizedTexts(texts)
    byte_classes = _BYTE_CLASSES[words.data]
    class_counts = np.array(
        [
            np.bincount(text_classes, minlength=_SYMBOL + 1)
            for text_classes in np.split(byte_classes, words.borders[1:-1])
        ]
    ).T
    n_bytes = np.maximum(np.diff(words.borders), 1)
    n_words = np.maximum(words.counts, 1)
    word_lengths = words.ends - words.starts
    has_letter = np.logical_or.reduceat(byte_classes <= _CAPITAL, words.starts)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return sum_segments(values, words.offsets) / n_words

    text_idx, trigram_starts = words.windows(3)
    features = {
        "capitals": class_counts[_CAPITAL] / n_bytes,
        "digits": class_counts[_DIGIT] / n_bytes,
        "symbols": class_counts[_SYMBOL] / n_bytes,
        "stops": class_counts[_STOP] / n_words,
        "exclamations": class_counts[_EXCLAMATION] / n_words,
        "commas": class_counts[_COMMA] / n_words,
        "line_breaks": class_counts[_BREAK] / n_words,
        "white_space": class_counts[_SPACE] / n_bytes,
        "word_length": np.log1p(average_over_words(word_lengths)),
        "short_words": average_over_words((word_lengths <= 3) & has_letter),
        "long_words": average_over_words(word_lengths > 24),
        "words_without_letters": average_over_words(~has_letter),
        "capitalized_words": average_over_words(byte_classes[words.starts] == _CAPITAL),
        "doubled_words": average_over_words(
            ~(
                flag_run_starts(words.hashes)
                | flag_run_starts(offsets_to_segment_ids(words.offsets))
            )
        ),
        "repeated_triples": _count_duplicate_hashes(
            words.run_hashes(trigram_starts, 3), text_idx, len(texts)
        )
        / n_words,
        "variety": np.log1p(
            n_words
            - _count_duplicate_hashes(
                words.hashes, offsets_to_segment_ids(words.offsets), len(texts)
            )
        )
        / np.log1p(n_words),
        **dict(
            zip(
                SURPRISAL_FEATURES,
                compute_surprisal_features(texts, surprisals),
                strict=True,
            )
        ),
    }
    feature_matrix = np.column_stack(
        [*(features[name] for name in FEATURES), words.counts]
    )
    return to_list_array(
        feature_matrix.ravel(), np.arange(len(texts) + 1) * feature_matrix.shape[1]
    )


def _count_duplicate_hashes(
    hashes: np.ndarray, text_idx: np.ndarray, texts: int
) -> np.ndarray:
    """Count the hashes in each text that repeat an earlier one. The text index fills the sort key's top 24 bits."""
    sorted_keys = np.sort(text_idx << 40 | (hashes >> 24).view(np.int64))
    return np.bincount(
        sorted_keys[~flag_run_starts(sorted_keys)] >> 40, minlength=texts
    )
