"""Count greedy WordPiece tokens in linear time without materializing them.

Implements LinMaxMatch from Song et al., "Fast WordPiece Tokenization" (2021). The vocabulary is stored as a byte trie.
When the next byte has no transition, a failure link points to the node for the suffix left after popping the longest
matching pieces. Each node stores the number of pieces popped, so no byte is read twice.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.llm.batches import to_struct_array, apply_in_chunks, sum_segments
from spinledger.llm.columns import with_struct_fields
from spinledger.llm.vocabularies import read_tokenizer, token_bytes
from spinledger.llm.words import WordCache, TokenizedTexts

_ROOT, _DEAD = 0, -1
_SPACE = b" "


class PieceAutomaton:
    """Vocabulary trie in which word-initial pieces have a leading space and continuation pieces do not."""

    def __init__(self, pieces: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        terminal_nodes = set()
        for piece in pieces:
            node = _ROOT
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            terminal_nodes.add(node)
        self._children = children
        self._failure = [_DEAD] * len(children)
        self._popped = [0] * len(children)
        self._word_counts = WordCache(self._count_words, pa.int64())

        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                self._failure[node], self._popped[node] = (
                    (_ROOT, 1) if node in terminal_nodes else self._fall(parent, byte)
                )
                queue.append(node)

    @classmethod
    def from_file(cls, path: str) -> "PieceAutomaton":
        """Load a WordPiece or space-preserving byte-level vocabulary from a tokenizer JSON file."""
        model = read_tokenizer(path)["model"]
        if model["type"] == "WordPiece":
            prefix = model["continuing_subword_prefix"]
            pieces = (
                piece.removeprefix(prefix) if piece.startswith(prefix) else f" {piece}"
                for piece in model["vocab"]
            )
            return cls(map(str.encode, pieces))
        if model.get("end_of_word_suffix"):
            raise ValueError(
                f"{path} marks the ends of words, but word pieces need their beginnings marked"
            )
        return cls(map(token_bytes, model["vocab"]))

    def count(self, word: bytes) -> int:
        """Return a word's token count under longest-match-first tokenization, or 0 if it cannot be tokenized."""
        children = self._children
        failure_links = self._failure
        pop_counts = self._popped
        node, total = _ROOT, 0
        for byte in _SPACE + word:
            while byte not in children[node]:
                total = total + pop_counts[node]
                node = failure_links[node]
                if node == _DEAD:
                    return 0
            node = children[node][byte]
        while node > _ROOT:
            total = total + pop_counts[node]
            node = failure_links[node]
        return 0 if node == _DEAD else total

    def count_texts(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        unique_words, inverse_idx = words.distinct()
        token_counts = self._word_counts(unique_words).to_numpy()[inverse_idx]
        n_unknown = sum_segments(token_counts == 0, words.offsets)
        return to_struct_array(
            n_words=words.counts,
            n_tokens=sum_segments(token_counts, words.offsets) + n_unknown,
            n_unknown=n_unknown,
        )

    def _count_words(self, words: pa.Array) -> pa.Array:
        return pa.array(
            np.fromiter(
                map(self.count, words.cast(pa.binary()).to_numpy(zero_copy_only=False)),
                np.int64,
            )
        )

    def _fall(self, parent: int, byte: int) -> tuple[int, int]:
        """Compute a non-terminal child's failure link and pop count from those of shallower nodes."""
        node = self._failure[parent]
        total = self._popped[parent]
        while node != _DEAD and byte not in self._children[node]:
            node, total = self._failure[node], total + self._popped[node]
        return (_DEAD, 0) if node == _DEAD else (self._children[node][byte], total)


def count_tokens(
    documents: DataFrame, automaton: PieceAutomaton, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` (the number of words the vocabulary cannot tokenize).

    An unknown word counts as one token, and whitespace is not counted. Texts are neither normalized nor truncated, and
    word length is unlimited. Null and empty texts have counts of 0. Each row is processed independently, including
    duplicates, with no shuffle. Input columns with these three names are overwritten and all others are preserved,
    even for empty input.
    """
    counts = apply_in_chunks(
        automaton.count_texts,
        "n_words bigint, n_tokens bigint, n_unknown bigint",
        F.col(text),
    )
    return with_struct_fields(documents, counts)
