"""Tests for projection forest clustering, validated against all-pairs cosine similarity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spinledger.llm import embeddings
from spinledger.llm.embeddings import ForestConfig, cluster_embeddings
from spinledger.runtime.frames import create_literal_df
from tests.llm.corpus import find_connected_components
from tests.support.rows import assert_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def test_clusters_and_link_counts_match_brute_force(spark, small_units):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((200, 32))[
        np.r_[np.zeros(150, int), np.arange(450) % 200]
    ]
    vectors = (
        centres
        + 0.13 * rng.standard_normal(centres.shape) * (np.arange(600) % 7 > 0)[:, None]
    )
    labels = np.arange(600) // 500
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = find_connected_components(range(600), lambda a, b: adjacency[a, b])
    expected = [
        (vec_id, n_links, min_id, vec_id == min_id)
        for vec_id, (min_id, n_links) in enumerate(components)
    ]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    singletons = [(vector, 0) for vector in invalid_vectors] + [([1.0, 2.0], None)]
    invalid_rows = [(1000 + n, *row) for n, row in enumerate(singletons * 2)] + [
        (None, [1.0, 2.0], 0)
    ]
    extreme_rows = [
        (2000, [1e300, 2e300], 0),
        (2001, [1e-300, 2e-300], 0),
        (2001, [1e-300, 2e-300], 0),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id, *_ in invalid_rows] + [
        (vec_id, 2, 2000, vec_id == 2000) for vec_id, *_ in extreme_rows
    ]

    df = create_literal_df(
        spark,
        [
            *zip(range(600), vectors.tolist(), labels.tolist()),
            *invalid_rows,
            *extreme_rows,
        ],
        EMBEDDINGS_SCHEMA,
    )
    conflicting_df = df.withColumns(
        dict.fromkeys(("id", "vector", "digest", "kept"), F.lit("mine"))
    )
    assert_rows(
        cluster_embeddings(
            conflicting_df,
            within="label",
            forest=ForestConfig(leaf_size=24, levels_per_pass=3),
        ),
        expected,
    )


def test_deep_trees_have_small_leaves_and_high_recall_at_threshold(spark):
    rng = np.random.default_rng(1)
    base, orthogonal = np.linalg.qr(rng.standard_normal((1000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    vectors = np.concatenate([base, 0.98 * base + np.sqrt(1 - 0.98**2) * orthogonal])
    items_df = create_literal_df(
        spark, list(enumerate(vectors.tolist())), "item bigint, vector array<double>"
    )
    leaves_df = embeddings._assign_leaves(
        items_df.withColumn("family", F.lit(0)),
        0.98,
        ForestConfig(leaf_size=8, sample=256),
    )
    leaf_members = [
        set(row[1])
        for row in leaves_df.groupBy("block").agg(F.collect_list("item")).collect()
    ]
    colocated_items = {
        item for leaf in leaf_members for item in leaf if item + 1000 in leaf
    }
    assert (
        len(colocated_items) >= 990
        and np.mean([len(leaf) for leaf in leaf_members]) < 10
    )


def test_anisotropic_vectors_use_more_trees_instead_of_more_spills(spark):
    rng = np.random.default_rng(2)
    base = embeddings._l2_normalize(
        np.sqrt(0.85) * np.eye(64)[0]
        + np.sqrt(0.15 / 64) * rng.standard_normal((2000, 64))
    )
    orthogonal = rng.standard_normal(base.shape)
    orthogonal = embeddings._l2_normalize(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    vectors = np.concatenate([base, 0.98 * base + np.sqrt(1 - 0.98**2) * orthogonal])
    items_df = create_literal_df(
        spark, list(enumerate(vectors.tolist())), "item bigint, vector array<double>"
    )
    config = ForestConfig(trees=4, leaf_size=32, most_spills=1)
    leaves_df = embeddings._assign_leaves(
        items_df.withColumn("family", F.lit(0)), 0.98, config
    )
    leaf_members = [
        set(row[1])
        for row in leaves_df.groupBy("block").agg(F.collect_list("item")).collect()
    ]
    assert (
        len({item for leaf in leaf_members for item in leaf if item + 2000 in leaf})
        >= 0.97 * 2000
    )
    assert (
        2 * 4
        < leaves_df.groupBy("item").count().agg(F.max("count")).first()[0]
        <= 2 * 16
    )


def test_unsplittable_node_produces_single_block(spark):
    vectors = np.eye(16)[0] + 0.01 * np.random.default_rng(3).standard_normal((300, 16))
    items_df = create_literal_df(
        spark, list(enumerate(vectors.tolist())), "item bigint, vector array<double>"
    )
    leaves_df = embeddings._assign_leaves(
        items_df.withColumn("family", F.lit(0)), 0.98, ForestConfig(leaf_size=32)
    )
    assert_rows(leaves_df.groupBy("block").count().drop("block"), [(300,)])


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    threshold_slope = np.float32(np.sqrt(1 / 0.98**2 - 1))
    slopes = [
        float(threshold_slope + step * np.spacing(threshold_slope))
        for step in range(-3, 4)
    ]
    pairs = [
        (2 * n + side, [1.0, side * slope], n)
        for n, slope in enumerate(slopes)
        for side in (0, 1)
    ]
    expected = [
        (vec_id, int(1 / np.sqrt(1 + slopes[label] ** 2) >= 0.98))
        for vec_id, _, label in pairs
    ]
    assert {n_links for _, n_links in expected} == {0, 1}
    df = create_literal_df(spark, pairs, EMBEDDINGS_SCHEMA).withColumn(
        "embedding", F.col("embedding").cast("array<float>")
    )
    assert_rows(
        cluster_embeddings(df, within="label").select("vec_id", "n_links"), expected
    )


def test_empty_input(spark):
    assert (
        cluster_embeddings(create_literal_df(spark, [], EMBEDDINGS_SCHEMA))
        .select("vec_id", "kept")
        .collect()
        == []
    )


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        cluster_embeddings(create_literal_df(spark, [], EMBEDDINGS_SCHEMA), 98)
