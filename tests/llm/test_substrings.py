"""Test passage deduplication against a brute-force search that compares the text of every window."""

from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spinledger.llm import buckets, substrings
from spinledger.llm.buckets import find_probe_hits
from spinledger.llm.substrings import remove_duplicate_passages
from spinledger.llm.words import TokenizedTexts
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    BLANK_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    split_words,
)
from tests.support.rows import assert_rows


def brute_force_deduplicate(rows, window):
    def get_windows(doc_id, text):
        words = split_words(text) if doc_id is not None else []
        return [
            (tuple(words[start : start + window]), (doc_id, start))
            for start in range(len(words) - window + 1)
        ]

    first_seen = {}
    for passage, position in sorted(
        (item for row in rows for item in get_windows(*row)), key=lambda item: item[1]
    ):
        first_seen.setdefault(passage, position)
    for doc_id, text in rows:
        removed = {
            position[1] + n
            for passage, position in get_windows(doc_id, text)
            if first_seen[passage] < position
            for n in range(window)
        }
        yield doc_id, len(split_words(text)), len(removed), [
            word for i, word in enumerate(split_words(text)) if i not in removed
        ]


@pytest.mark.parametrize("window", [20, 7])
def test_matches_brute_force(spark, small_units, window):
    rng = Random(0)
    passage = generate_text("shared", 60).split()
    rows = [
        (
            n,
            f"{generate_text(n, n % 23)} {' '.join(passage[n % 11 :][: 17 + n % 6])}\n{generate_text(-n, 5)}",
        )
        for n in range(80)
    ]
    rows += [
        (100 + n, apply_random_edits(generate_text("copied", 120), n % 4, n))
        for n in range(40)
    ]
    rows += [(200 + n, " ".join(rng.choices("ab", [9, 1], k=90))) for n in range(20)]
    rows += [
        *BLANK_ROWS,
        rows[5],
        rows[5],
        (None, rows[90][1]),
        (100, rows[7][1]),
        (-9, "a " * 30_000),
    ]
    result_df = remove_duplicate_passages(documents(spark, rows), window)
    remaining_words = F.regexp_extract_all(
        F.ifnull("text", F.lit("")), F.lit(r"\S+"), 0
    )
    assert_rows(
        result_df.select("doc_id", "n_words", "n_removed", remaining_words),
        list(brute_force_deduplicate(rows, window)),
    )


def test_preserves_whitespace_and_extra_columns(spark):
    rows = [
        (1, "a b c"),
        (2, " x\ty\na  b c z\n"),
        (3, "A b c"),
        (4, "a b c a b c"),
        (5, None),
    ]
    result_df = remove_duplicate_passages(documents(spark, rows), window=3)
    expected = [
        ("a b c", []),
        (" x\ty\nz\n", [(2, 5)]),
        ("A b c", []),
        ("", [(0, 6)]),
        (None, []),
    ]
    extra_columns = [name for name in CONFLICTING_COLUMNS if name != "n_words"]
    assert_rows(
        result_df.select("text", "repeats", *extra_columns),
        [(*row, *["mine"] * len(extra_columns)) for row in expected],
    )


def test_hash_collisions_do_not_remove_words(spark, monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts,
        "hashes",
        property(lambda words: (words.ends - words.starts).view(np.uint64)),
    )
    rows = [
        (1, "a bb ccc dddd eeeee"),
        (2, "a bb xxx dddd eeeee"),
        (3, "x bb ccc dddd xxxxx"),
    ]
    result_df = remove_duplicate_passages(documents(spark, rows), window=3)
    assert_rows(result_df.select("doc_id", "text"), [*rows[:2], (3, "x xxxxx")])


def test_periodic_text_is_compared_with_itself_once(spark):
    texts_df = documents(spark, [(1, "a b c " * 3000)]).selectExpr(
        "doc_id AS id", "text"
    )
    assert (
        substrings._align_spans(texts_df, 20).agg(F.sum("span.words")).first()[0]
        < 1.1 * 9000
    )


def test_packet_fan_out_is_bounded_with_many_buckets(spark, monkeypatch):
    def check_fan_out(records, targets, build_packets=buckets._packets):
        assert len(np.unique(targets)) <= 16
        return build_packets(records, targets)

    monkeypatch.setattr(buckets, "FAN_OUT", 16)
    monkeypatch.setattr(buckets, "_packets", check_fan_out)
    texts_df = spark.range(0, 1500, 1, 2).selectExpr("id", "string(id % 1000) AS text")
    hits_df = find_probe_hits(
        texts_df, 16**3, partial(substrings._build_probes, block=1)
    )
    assert_rows(hits_df, [(n, 0) for n in range(1500) if n % 1000 < 500])


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_duplicate_passages(documents(spark, []))
        .select("text", "n_removed")
        .collect()
        == []
    )


def test_block_shared_by_all_texts_does_not_skew_buckets(spark, monkeypatch):
    monkeypatch.setattr("spinledger.llm.buckets.task_count", lambda _: 4)
    texts_df = spark.range(0, 4000, 1, 2).withColumn("text", F.lit("the same block"))
    hits_df = find_probe_hits(texts_df, 4, partial(substrings._build_probes, block=3))
    partition_sizes = [
        size for _, size in hits_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1200


def test_hashes_match_only_for_equal_words():
    words = [
        "a" * n + suffix for n in range(20) for suffix in ("b", "\0", "\0\0", "é", "ba")
    ] + ["12345678abcdefgh"]
    words += [
        "abcdefgh12345678",
        f'A!v"5!!!{"m" * 152}"T!!!6O#',
        f'B!v"5!!!{"m" * 152}!T!!!6O#',
    ]
    hashes = TokenizedTexts(
        pa.array([" ".join(words), None, "\n".join(words)])
    ).hashes.reshape(2, -1)
    assert (hashes[0] == hashes[1]).all() and len(np.unique(hashes)) == len(words)
