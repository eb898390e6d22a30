"""Test byte-pair encoding and WordPiece counts against the tokenizers library, using synthetic edge cases."""

import json

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from spinledger.llm import bpe
from spinledger.llm.token_counts import PieceAutomaton, count_tokens
from spinledger.llm.vocabularies import (
    read_tokenizer,
    token_bytes,
    resolve_tokenizer_path,
)
from spinledger.runtime.frames import create_literal_df
from tests.llm.corpus import BLANK_ROWS, documents, generate_text, split_words
from tests.support.rows import assert_rows, values

EUROPEAN_CHARS = "".join(map(chr, [*range(0x530), *range(0x1E00, 0x2060)]))
TEXTS = [
    "It's 12:30, isn't it?  WE'LL\tsee…\n\n",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> </w>",
    "ΟΔΟΣ İstanbul ß e\u0301 \u0301x 日本語 🙂\u200d🙂 a\u00a0b\u2028c\x1cd\x85e\0",
    "\u1c89a \ua7cb \U00010d50a \U000323b0a \U00011935\U00011930 a\u1df9\u0301\u0323",
    "ab" * 5000 + " " + "a" * 777 + "!" * 300,
    generate_text(0, 20_000),
]
ROWS = [
    *BLANK_ROWS,
    *enumerate(TEXTS),
    (0, TEXTS[0]),
    (None, "no id"),
    *((10 + n, generate_text(n, 90)) for n in range(40)),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = resolve_tokenizer_path(request.param)
    return bpe.Tokenizer(path), tokenizers.Tokenizer.from_file(path)


def count_longest_match_tokens(word, pieces):
    remaining, count = b" " + word, 0
    while remaining:
        length = next(
            (
                n
                for n in range(min(len(remaining), 200), 0, -1)
                if remaining[:n] in pieces
            ),
            0,
        )
        if not length:
            return 0
        remaining, count = remaining[length:], count + 1
    return count


def test_encoding_and_decoding_match_reference(spark, small_units, both):
    tokenizer, reference = both
    documents_df = documents(spark, ROWS)
    options = {"spelled_out": reference.decoder is None}
    encoded = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in ROWS
    ]
    expected = [
        (doc_id, ids, reference.decode(ids, skip_special_tokens=False), "mine")
        for doc_id, ids in encoded
    ]
    for result_df in (
        bpe.decode(bpe.encode(documents_df, tokenizer), tokenizer, **options),
        bpe.encode_and_decode(documents_df, tokenizer, **options),
    ):
        assert_rows(result_df.select("doc_id", "ids", "decoded", "id"), expected)
    assert (
        bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.text(EUROPEAN_CHARS) | st.text("ab's 1.\n", max_size=300),
        min_size=1,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(both, texts):
    tokenizer, reference = both
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        reference.encode(text, None, False, False).ids for text in texts
    ]


def test_encoding_matches_reference_for_european_characters(both):
    tokenizer, reference = both
    texts = [
        f"{char} a{char}\u0301\u0323b 1{char}{char}! '{char}" for char in EUROPEAN_CHARS
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        reference.encode(text, None, False, False).ids for text in texts
    ]


def test_decoding_restores_words_and_skips_unknown_ids(spark):
    tokenizer = bpe.Tokenizer(resolve_tokenizer_path("word_bpe_49k.json"))
    ids = tokenizer.encode(pa.array(["Ação  incomprehensible"]))[0].as_py()
    ids_df = create_literal_df(
        spark, [([-1, None, *ids, 10**6],), (None,), ([],)], "ids array<int>"
    )
    assert values(bpe.decode(ids_df, tokenizer), "decoded") == [
        "ação incomprehensible",
        "",
        "",
    ]


def test_rejects_tokenizer_with_unsupported_normalizer(tmp_path):
    config = read_tokenizer(resolve_tokenizer_path("word_bpe_49k.json")) | {
        "normalizer": {"type": "StripAccents"}
    }
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="StripAccents"):
        bpe.Tokenizer(tmp_path / "tokenizer.json")


def test_token_counts_equal_greedy_longest_match(spark, small_units):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    pieces = set(map(token_bytes, read_tokenizer(path)["model"]["vocab"]))
    automaton = PieceAutomaton.from_file(path)
    counts = [
        (
            doc_id,
            [
                count_longest_match_tokens(word.encode(), pieces)
                for word in split_words(text)
            ],
        )
        for doc_id, text in ROWS
    ]
    result_df = count_tokens(documents(spark, ROWS), automaton).select(
        "doc_id", "n_words", "n_tokens", "n_unknown", "id"
    )
    assert_rows(
        result_df,
        [
            (doc_id, len(tokens_per_word), sum(tokens_per_word), 0, "mine")
            for doc_id, tokens_per_word in counts
        ],
    )
    assert count_tokens(documents(spark, []), automaton).collect() == []


@settings(deadline=None, max_examples=300)
@given(
    st.sets(st.from_regex(" ?[ab]{1,4}", fullmatch=True), min_size=4),
    st.text("ab", min_size=1, max_size=12),
)
def test_failure_links_are_correct_for_arbitrary_vocabulary(vocabulary, word):
    pieces = {piece.encode() for piece in vocabulary}
    assert PieceAutomaton(pieces).count(word.encode()) == count_longest_match_tokens(
        word.encode(), pieces
    )


def test_wordpiece_counts_match_reference(tmp_path):
    pieces = ["[UNK]", "a", "abcdx", "é", "##b", "##c", "##cdy", "##dz"]
    reference = tokenizers.Tokenizer(
        tokenizers.models.WordPiece({piece: n for n, piece in enumerate(pieces)})
    )
    reference.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
    reference.save(str(tmp_path / "tokenizer.json"))
    text = "abcdz abcz abcd éb b"
    counts = PieceAutomaton.from_file(tmp_path / "tokenizer.json").count_texts(
        pa.array([text])
    )
    assert counts.to_pylist() == [
        {"n_words": 5, "n_tokens": len(reference.encode(text)), "n_unknown": 3}
    ]
