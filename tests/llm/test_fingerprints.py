"""Tests for Merkle tree fingerprints, validated against a hashlib reference implementation."""

import re
from hashlib import sha256

from pyspark.sql import functions as F

from spinledger.llm.fingerprints import add_fingerprints, locate_edits, merkle_tree
from spinledger.runtime.frames import create_literal_df
from spinledger.runtime.scratch import materialize
from tests.llm.corpus import (
    BLANK_ROWS,
    assert_native_plan,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support.rows import assert_rows

PARAGRAPH = r"[^\n]+\n*|\n+"
SENTENCE = r"[^.!?。]{1,256}[.!?。]*\s*|[.!?。]+\s*"
LINES = [generate_text(n, 20) + "\n" for n in range(60)]


def compute_root_hash(text):
    def hash_node(kind, parts):
        return sha256(f"{kind}:{''.join(parts)}".encode()).hexdigest()

    sections = [[]]
    for paragraph in re.findall(PARAGRAPH, text or ""):
        sentences = re.findall(SENTENCE, paragraph, re.ASCII)
        assert "".join(sentences) == paragraph
        sections[-1].append(
            hash_node(
                "paragraph", [hash_node("sentence", sentence) for sentence in sentences]
            )
        )
        if paragraph.endswith("\n\n") or sections[-1][-1][0] in "01":
            sections.append([])
    return hash_node(
        "text", [hash_node("section", section) for section in sections if section]
    )


def test_root_hashes_match_only_for_identical_texts(spark):
    texts = [
        "a\nb",
        "b\na",
        "a\n\nb",
        "a\nb\n",
        "a b",
        "\n",
        "...",
        "é🙂. x",
        "x" * 100_000,
        "a\n" * 20_000,
    ]
    rows = [*BLANK_ROWS, *enumerate(texts), (0, texts[0]), (None, "".join(LINES))]
    result = add_fingerprints(
        documents(spark, rows).withColumn("fingerprint", F.lit(1))
    )
    assert_rows(
        result.select("doc_id", "fingerprint", "id"),
        [(doc_id, compute_root_hash(text), "mine") for doc_id, text in rows],
    )
    assert len({compute_root_hash(text) for _, text in rows}) == len(
        {text or "" for _, text in rows}
    )
    assert_native_plan(result)
    assert add_fingerprints(documents(spark, [])).collect() == []


def test_similarity_is_fraction_of_text_in_shared_leaves(spark):
    rows = [
        ("One. Two. ", "One. Six. ", 0.5),
        ("One", "One", 1.0),
        (None, "", 1.0),
        ("", "a", 0.0),
        ("a", "b", 0.0),
    ]
    pairs_df = create_literal_df(
        spark, [row[:2] for row in rows], "text string, old_text string"
    )
    assert_rows(
        add_fingerprints(pairs_df, against={"old": "old_text"}).select(
            "text", "old_text", "near_old"
        ),
        rows,
    )


def test_locate_edits_finds_inserted_and_changed_paragraphs(spark):
    def build_trees(*texts):
        return materialize(
            documents(spark, list(enumerate(texts))).select(
                "doc_id", merkle_tree("text").alias("tree")
            )
        )

    old = "".join(LINES)
    new = "".join(
        [*LINES[:10], "Inserted 🙂.\n", *LINES[10:40], "Changed.\n", *LINES[41:]]
    )
    edits = sorted(locate_edits(build_trees(old, old), build_trees(new, old)).collect())
    assert [(row.doc_id, new[row.start :][: row.length]) for row in edits] == [
        (0, "Inserted 🙂.\n"),
        (0, "Changed.\n"),
    ]


def test_locate_edits_handles_nulls_duplicates_and_empty_input(spark):
    def build_trees(*rows):
        tree = F.when(F.col("text").isNotNull(), merkle_tree("text"))
        return materialize(
            documents(spark, rows).withColumns(
                {"tree": tree, "node": F.lit(1), "hash": F.lit(1)}
            )
        )

    before_df = build_trees((1, None), (2, "Gone."), (None, "A."))
    after_df = build_trees((1, "New."), (1, "New."), (2, None), (None, "B."))
    assert_rows(locate_edits(before_df, after_df), [(1, 0, 0, 4)] * 2)
    assert locate_edits(before_df, build_trees()).collect() == []


def test_similarity_matches_weighted_dice_of_sentence_sets(spark):
    def extract_sentences(text):
        return {
            sentence
            for paragraph in re.findall(PARAGRAPH, text)
            for sentence in re.findall(SENTENCE, paragraph, re.ASCII)
        }

    def compute_weighted_dice(left, right):
        return 2 * sum(map(len, left & right)) / sum(map(len, [*left, *right]))

    pairs = [
        (text, apply_random_edits(text, n, n))
        for n in range(30)
        for text in ["".join(LINES[n : 2 * n + 1] * 2)]
    ]
    result = add_fingerprints(
        create_literal_df(spark, pairs, "text string, new string"),
        against={"new": "new"},
    )
    assert_rows(
        result.select("text", "near_new"),
        [
            (old, compute_weighted_dice(extract_sentences(old), extract_sentences(new)))
            for old, new in pairs
        ],
    )


def test_edits_between_columns_match_brute_force_paragraph_diff(spark):
    def find_edits(old, new):
        old_paragraphs = set(re.findall(PARAGRAPH, old or ""))
        return [
            (match.start(), len(match[0]))
            for match in re.finditer(PARAGRAPH, new or "")
            if match[0] not in old_paragraphs
        ]

    numbered_texts = [
        "".join(f"{n}\n" for n in range(0, 20_000, step)) for step in (2, 3)
    ]
    pairs = [
        (text, apply_random_edits(text, n, n))
        for n in range(30)
        for text in ["".join(LINES[n : 2 * n + 1] * 2)]
    ]
    pairs += [
        (None, "é🙂\nb\né🙂\n"),
        ("a", None),
        ("", ""),
        ("", ""),
        ("a\nb\n\n", "a\nb\n\na\nc"),
        tuple(numbered_texts),
    ]
    pairs_df = create_literal_df(spark, pairs, "text string, new string").withColumn(
        "new_edits", F.lit("mine")
    )
    result = add_fingerprints(pairs_df, against={"new": "new"}, locate=["new"])
    assert_rows(
        result.select("text", "new_edits"),
        [(old, find_edits(old, new)) for old, new in pairs],
    )
    assert_native_plan(result)
