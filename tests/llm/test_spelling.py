"""Test spelling variant groups against a brute-force comparison of all word pairs."""

from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from spinledger.llm import spelling
from spinledger.llm.spelling import spelling_variants, extract_words
from spinledger.runtime.frames import create_literal_df
from tests.llm import by_hand
from tests.llm.corpus import BLANK_ROWS, documents
from tests.support.rows import assert_rows


def make_occurrences_df(spark, words):
    conflicting_columns = dict.fromkeys(
        ("n", "form", "root", "length", "block", "count"), F.lit("mine")
    )
    return create_literal_df(
        spark, [(word,) for word in words], "word string"
    ).withColumns(conflicting_columns)


def test_extracts_latin_words_and_lowercases_only_ascii(spark):
    words_df = extract_words(
        documents(spark, [(1, "ÉCOLE d'Été,x2Łódź"), (None, "No"), *BLANK_ROWS])
    )
    assert_rows(
        words_df,
        [(1, "École"), (1, "d"), (1, "Été"), (1, "x"), (1, "ód"), (None, "no")],
    )


def test_variant_chains_resolve_to_root(spark):
    counts = {
        "separate": 24,
        "seperate": 12,
        "seperat": 6,
        "seprat": 3,
        "separata": 24,
        "separat": 2,
        "rate": 9,
    }
    expected = [
        ("separate", None, "separate", 24, 2, None),
        ("separata", None, "separata", 24, 1, None),
        ("seperate", "separate", "separate", 12, 2, 24),
        ("seperat", "seperate", "separate", 6, 2, 12),
        ("seprat", "seperat", "separate", 3, 1, 6),
    ]
    assert_rows(
        spelling_variants(
            make_occurrences_df(spark, [w for w, n in counts.items() for _ in range(n)])
        ),
        expected,
    )


@pytest.mark.parametrize(("block_words", "min_length"), [(1024, 5), (3, 1)])
def test_variants_match_brute_force(
    spark, monkeypatch, configure, block_words, min_length
):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(spelling, "TILE_ROWS", 7)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rng = Random(block_words)
    words = [
        "".join(rng.choices("aaab\x00\uffff🙂", k=rng.randint(1, 8)))
        for _ in range(1200)
    ]
    occurrences = [
        word
        for word in [*words, None, ""]
        for _ in range(rng.choice([1, 3, 3, 6, 13, 30]))
    ]
    variants_df = spelling_variants(make_occurrences_df(spark, occurrences), min_length)
    assert_rows(
        variants_df, by_hand.expected_spelling_variants(occurrences, min_length)
    )


def test_compares_long_words_without_truncation(spark):
    long_word = "ab" * 20_000
    occurrences = [long_word] * 6 + [
        long_word + "c",
        long_word[1:],
        long_word[:-2] + "cc",
    ] * 3
    variants_df = spelling_variants(make_occurrences_df(spark, occurrences)).selectExpr(
        "length(word)", "n_near", "form_n"
    )
    assert_rows(
        variants_df,
        [(40_000, 2, None), (40_001, 1, 6), (39_999, 1, 6), (40_000, 0, None)],
    )


def test_common_prefix_does_not_skew_slices(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 64)
    words = [
        "identifier" + "".join(suffix) for suffix in product("abcdefghijkl", repeat=3)
    ]
    assignments_df = spelling._assign_slices(
        make_occurrences_df(spark, words).selectExpr("word", "3L AS n"), 5
    )
    assert (
        assignments_df.groupBy("block", "slice").count().agg(F.max("count")).first()[0]
        < 2 * 64
    )
    variants_df = spelling_variants(make_occurrences_df(spark, words), min_count=1)
    assert_rows(variants_df.groupBy("n_near").count(), [(33, len(words))])


def test_handles_empty_input_and_rejects_invalid_ratio(spark):
    assert spelling_variants(extract_words(documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="commoner"):
        spelling_variants(make_occurrences_df(spark, []), ratio=1)
