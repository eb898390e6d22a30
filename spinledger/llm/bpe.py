"""Byte-pair encoding and decoding of full texts, using a pretrained tokenizer's vocabulary and merges.

Both run in a single pass with no shuffle. Each task applies merges about once per distinct word (see ``merges``).
"""

import json
import unicodedata
from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.llm.batches import (
    to_list_array,
    to_struct_array,
    apply_in_chunks,
    flatten_lists,
    lengths_to_offsets,
    ranges,
    texts_to_bytes,
)
from spinledger.llm.columns import sanitize_utf8, with_struct_fields
from spinledger.llm.merges import MergeTable
from spinledger.llm.vocabularies import BYTE_ALPHABET, read_tokenizer, token_bytes
from spinledger.llm.words import WordCache, TokenizedTexts

# Default byte-level pre-tokenization pattern, used unless the tokenizer file defines its own.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Python and the tokenizers library use different Unicode versions. They agree on Latin, Greek, Cyrillic and general
# punctuation, where Python pre-tokenizes several times faster. Any other text falls back to the library.
_UNSAFE_CHAR_PATTERN = regex.compile("[^\x00-\u052f\u1e00-\u205f]")


class Tokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix, loaded from a JSON file.

    Raises ``ValueError`` if the file uses unsupported options.
    """

    def __init__(self, path: str):
        config = read_tokenizer(path)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported_options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported_options += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ]
        unsupported_options += [
            token["normalized"] and config["normalizer"] for token in added_tokens
        ]
        if model["type"] != "BPE" or any(unsupported_options):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        self._normalizers = [
            _build_normalizer(step)
            for step in _get_config_steps(config["normalizer"], "normalizers")
        ]
        self._pattern = _build_pretokenizer_pattern(
            _get_config_steps(config["pre_tokenizer"], "pretokenizers")
        )
        pretokenizer_config = config | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._cutter = tokenizers.Tokenizer.from_str(json.dumps(pretokenizer_config))
        self._drops_space = bool(self._word_end) and not self._pattern.search(
            " \t\n\v\f\r"
        )
        self._inner = np.array(
            [vocab[character] for character in BYTE_ALPHABET], np.int32
        )
        self._final = np.array(
            [vocab[character + self._word_end] for character in BYTE_ALPHABET], np.int32
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._special = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )
        self._word_ids = WordCache(
            lambda words: to_list_array(*self._encode(words)), pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._drops_space:
            return to_list_array(*self._encode(texts))
        words = TokenizedTexts(texts)
        distinct_words, word_indices = words.distinct()
        return to_list_array(
            *_expand_word_ids(
                *flatten_lists(self._word_ids(distinct_words)),
                word_indices,
                words.offsets,
            )
        )

    def special_id(self, token: str) -> int:
        return self._special[token]

    def decoder(self, spelled_out: bool) -> Callable[[pa.Array], pa.Array]:
        if spelled_out:
            return partial(_join_tokens, tokens=self._tokens, separator=" ")
        id_to_bytes = pa.array(
            [token and self._content(token) for token in self._tokens.to_pylist()],
            pa.binary(),
        )

        def decode_ids(ids: pa.Array) -> pa.Array:
            texts = (
                text.decode(errors="replace")
                for text in _join_tokens(ids, id_to_bytes, b"").to_pylist()
            )
            return pa.array(
                [text.removesuffix(" ") if self._word_end else text for text in texts],
                pa.string(),
            )

        return decode_ids

    def _content(self, token: str) -> bytes:
        if token in self._special:
            return token.encode() + (b" " if self._word_end else b"")
        stem = token.removesuffix(self._word_end)
        return token_bytes(stem) + (b"" if stem == token else b" ")

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split on special tokens before normalization, then encode the segments between them separately."""
        strings = texts.to_numpy(zero_copy_only=False)
        if not self._special_pattern.search("\n".join(strings)):
            return self._encode_plain(strings)
        splits = [self._special_pattern.split(string) for string in strings]
        ids, offsets = self._encode_plain(
            [segment for parts in splits for segment in parts[::2]]
        )
        special_ids = np.array(
            [
                self._special.get(token, -1)
                for parts in splits
                for token in (*parts[1::2], None)
            ]
        )
        ids = np.insert(
            ids, offsets[1:][special_ids >= 0], special_ids[special_ids >= 0]
        )
        return (
            ids,
            (offsets + lengths_to_offsets(special_ids >= 0))[
                np.append(True, special_ids < 0)
            ],
        )

    def _encode_plain(self, strings) -> tuple[np.ndarray, np.ndarray]:
        words_per_text = list(map(self._cut, strings))
        words = pa.array(
            list(chain.from_iterable(words_per_text)), pa.string()
        ).dictionary_encode()
        data, byte_offsets = texts_to_bytes(words.dictionary)
        byte_ids = self._inner[data]
        byte_ids[byte_offsets[1:] - 1] = self._final[data[byte_offsets[1:] - 1]]
        text_offsets = lengths_to_offsets(
            np.fromiter(map(len, words_per_text), np.int64)
        )
        return _expand_word_ids(
            *self._merges.merge(byte_ids, byte_offsets),
            words.indices.to_numpy(),
            text_offsets,
        )

    def _cut(self, text: str) -> list[str]:
        """Normalize a text and pre-tokenize it into words."""
        if _UNSAFE_CHAR_PATTERN.search(text):
            normalized = (
                self._cutter.normalizer.normalize_str(text)
                if self._normalizers
                else text
            )
            return [
                token_bytes(word).decode()
                for word, _ in self._cutter.pre_tokenizer.pre_tokenize_str(normalized)
            ]
        for normalize in self._normalizers:
            text = normalize(text)
        return self._pattern.findall(text)


def encode(
    documents: DataFrame, tokenizer: Tokenizer, text: str = "text", output: str = "ids"
) -> DataFrame:
    """Add a column with each text's token ids. Special tokens in the text are recognized, but none are added.

    Null or empty text produces an empty array. There is no truncation or padding, and duplicate rows get the same ids.
    An existing ``output`` column is overwritten and all other columns are preserved, even for empty input.
    """
    return documents.withColumn(
        output, apply_in_chunks(tokenizer.encode, "array<int>", sanitize_utf8(text))
    )


def decode(
    documents: DataFrame,
    tokenizer: Tokenizer,
    ids: str = "ids",
    output: str = "decoded",
    spelled_out: bool = False,
) -> DataFrame:
    """Add a column with the decoded text, which matches the original up to case and whitespace normalization.

    With ``spelled_out``, the output is the raw vocabulary tokens joined by spaces, matching the behavior of a
    tokenizer file with no decoder. Null and unknown ids are skipped, and a null array produces an empty string.
    Long rows, duplicate rows, other columns and empty input are handled as in ``encode``.
    """
    return documents.withColumn(
        output, apply_in_chunks(tokenizer.decoder(spelled_out), "string", F.col(ids))
    )


def encode_and_decode(
    documents: DataFrame,
    tokenizer: Tokenizer,
    text: str = "text",
    spelled_out: bool = False,
) -> DataFrame:
    """Add the ``ids`` and ``decoded`` columns of ``encode`` and ``decode``, using one Python worker per task."""
    decode_ids = tokenizer.decoder(spelled_out)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return to_struct_array(ids=ids, decoded=decode_ids(ids))

    return with_struct_fields(
        documents,
        apply_in_chunks(
            round_trip, "ids array<int>, decoded string", sanitize_utf8(text)
        ),
    )


def _expand_word_ids(
    ids: np.ndarray,
    offsets: np.ndarray,
    word_indices: np.ndarray,
    text_offsets: np.ndarray,
) -> tuple:
    """Expand the token ids of dictionary-encoded words into per-text token ids and offsets."""
    token_counts = np.diff(offsets)[word_indices]
    return (
        ids[ranges(offsets[word_indices], token_counts)],
        lengths_to_offsets(token_counts)[text_offsets],
    )


def _join_tokens(ids: pa.Array, tokens: pa.Array, separator: str | bytes) -> pa.Array:
    flat_ids, offsets = flatten_lists(ids)
    in_range = (flat_ids >= 0) & (flat_ids < len(tokens))
    flat_tokens = tokens.take(pc.if_else(in_range, ids.flatten(), None))
    if flat_tokens.null_count:
        flat_tokens, offsets = (
            flat_tokens.drop_null(),
            lengths_to_offsets(flat_tokens.is_valid().to_numpy(False))[offsets],
        )
    return pc.binary_join(to_list_array(flat_tokens, offsets), separator)


def _get_config_steps(config: dict | None, steps_key: str) -> list[dict]:
    if config and config["type"] == "Sequence":
        return [
            step
            for child in config[steps_key]
            for step in _get_config_steps(child, steps_key)
        ]
    return [config] if config else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.compile(pattern).sub, content.replace("\\", r"\\"))
        case {"type": "Lowercase"}:
            # The tokenizers library lowercases each character independently, so it skips the final-sigma rule.
            return lambda text: text.replace("Σ", "σ").lower()
    raise ValueError(f"unsupported normalizer: {step}")


def _build_pretokenizer_pattern(steps: list[dict]) -> "regex.Pattern":
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
            "use_regex", True
        ):
            return regex.compile(BYTE_LEVEL_PATTERN)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return regex.compile(pattern)
    raise ValueError(f"unsupported pre-tokenizer: {steps}")
