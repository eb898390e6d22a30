"""Tests for the n-gram similarity join, validated against all-pairs Jaccard similarity."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinledger.llm import jaccard
from spinledger.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from spinledger.llm.linking import link_blocks
from spinledger.llm.prefix_tree import PrefixTree
from spinledger.operators.components import connected_components
from tests.llm.corpus import (
    BLANK_ROWS,
    find_connected_components,
    documents,
    apply_random_edits,
    generate_text,
    split_words,
)
from tests.support.rows import assert_rows


def brute_force_clusters(rows, width, percent):
    def extract_shingles(text):
        words = [word.encode().lower() for word in split_words(text)]
        return (
            {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
            if words
            else set()
        )

    def is_linked(a, b):
        is_valid = shingle_sets[a] and None not in (ids[a], ids[b])
        return is_valid and 100 * (
            overlap := len(shingle_sets[a] & shingle_sets[b])
        ) >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)

    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [extract_shingles(text) for _, text in rows]
    return [
        (doc_id, len(shingles), *component)
        for doc_id, shingles, component in zip(
            ids, shingle_sets, find_connected_components(ids, is_linked), strict=True
        )
    ]


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (1, 60)])
def test_clusters_match_brute_force(spark, small_units, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard, "WALK_BYTES", 2000)
    chain_words = generate_text("chain", 200).split()
    long_text = generate_text("long", 20_000)
    rows = [
        (n, apply_random_edits(generate_text("hot", 90), n % 4, n)) for n in range(120)
    ]
    rows += [
        (200 + n, apply_random_edits(generate_text(n // 4, 30 + n // 4), n % 3, n))
        for n in range(120)
    ]
    rows += [(500 - n, " ".join(chain_words[3 * n : 3 * n + 60])) for n in range(40)]
    rows += [
        (600, " ".join(chain_words[:23])),
        (601, " ".join(chain_words[:20])),
        (602, " ".join(chain_words[4:23])),
    ]
    rows += [
        (700, "Few É"),
        (701, "few\nÉ "),
        (702, "few é"),
        (800, long_text),
        (801, apply_random_edits(long_text, 100, 0)),
    ]
    rows += [
        *BLANK_ROWS,
        *BLANK_ROWS,
        rows[130],
        (None, rows[0][1]),
        (5, generate_text("other", 40)),
    ]
    result = cluster_by_jaccard(documents(spark, rows), width, percent / 100)
    assert_rows(result, brute_force_clusters(rows, width, percent))


def test_drop_near_duplicates_keeps_one_document_per_cluster(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    expected = [(3, text), (5, other_text), (None, text), *BLANK_ROWS]
    result = drop_near_duplicates(
        documents(
            spark,
            [
                (9, apply_random_edits(text, 1, 0)),
                (4, text),
                (5, other_text),
                *expected,
            ],
        )
    )
    assert_rows(result, documents(spark, expected).collect())


def test_disabling_link_counts_bounds_edges_and_preserves_components(
    spark, small_units
):
    def compare(tile, left_indices, right_indices):
        """Match all items below 1000 to each other, and each even item from 1000 up to the item 1000 below it."""
        a, b = np.meshgrid(
            *(
                tile["item"].to_numpy()[indices]
                for indices in (left_indices, right_indices)
            ),
            indexing="ij",
        )
        left, right = np.nonzero(
            (a != b) & (np.maximum(a, b) < 1000) | (abs(a - b) == 1000) & (a % 2 == 0)
        )
        return left_indices[left], right_indices[right]

    items_df = spark.range(1020).selectExpr("id AS item", "id AS node", "1L AS copies")
    links_df = link_blocks(
        items_df.selectExpr("item", "0L AS block", "1 AS weight"),
        items_df,
        compare,
        count_links=False,
    )
    expected = [(node, 0) for node in (*range(1, 1000), *range(1000, 1020, 2))]
    assert_rows(connected_components(links_df.select("node", "root")), expected)
    assert links_df.count() < 4 * 1020


def test_empty_input(spark):
    assert (
        cluster_by_jaccard(documents(spark, []))
        .select("doc_id", "component_id")
        .collect()
        == []
    )


@settings(deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=12),
    st.integers(1, 10),
)
def test_prefix_tree_search_matches_brute_force(sets, threshold_tenths):
    arrays = [np.array(sorted(members)) for members in sets]
    tree = PrefixTree(10)
    for set_id, elements in enumerate(arrays):
        tree.add(set_id, elements, len(elements))
    matches = tree.similar(
        arrays,
        np.array([len(members) for members in sets]),
        Fraction(threshold_tenths, 10),
        np.ones(10, bool),
    )
    assert {(a, b) for a, neighbours in matches for b in neighbours} == {
        (a, b)
        for a, x in enumerate(sets)
        for b, y in enumerate(sets)
        if 10 * len(x & y) >= threshold_tenths * len(x | y)
    }
