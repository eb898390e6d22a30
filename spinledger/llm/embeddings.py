"""Find near-duplicate vectors with a forest of random-projection trees.

Each tree recursively splits a group of vectors at the median of a random projection. Vectors close to a split
spill to both sides, so near neighbours are seldom separated, and hardly ever in all trees. Vectors within a leaf are
compared exactly, and the verified links are merged into connected components. See Dasgupta and Sinha, "Randomized
partition trees for nearest neighbor search" (2015).

Spills are capped per vector and tree, so replication stays bounded at any depth. Recall is measured directly: sampled
vectors get a synthetic neighbour (a probe) right at the threshold, and trees are added until enough probes share a
leaf with their source vector.

A node that is too dense to split remains a leaf, regardless of size. It is then compared exactly, in tiles (see
``linking``), and only once if several trees contain the same leaf.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.llm.batches import (
    to_list_array,
    apply_in_chunks,
    flatten_lists,
    offsets_to_segment_ids,
)
from spinledger.llm.linking import deduplicate_by_digest, link_blocks, with_components
from spinledger.llm.steps import leaving_only_result
from spinledger.operators.lookups import find_hot_keys, lookup, salted_lookup
from spinledger.runtime.frames import union_by_name
from spinledger.runtime.scratch import materialize

# A split is rejected if more than this fraction of a node would spill. The next level then tries another direction.
MAX_SPILL = 0.4


@dataclass(frozen=True)
class ForestConfig:
    """Forest settings. The tree count doubles from ``trees`` until ``recall`` is reached on about ``twins`` probes.

    ``spill`` is the overlap on each side of a split, in standard deviations of the projected distance between two
    vectors at the threshold. A vector reaches at most ``2 ** most_spills`` leaves per tree. Trees grow by
    ``levels_per_pass`` levels at a time, with medians from about ``sample`` vectors per node; every vector is indexed.
    """

    trees: int = 8
    leaf_size: int = 256
    spill: float = 0.5
    levels_per_pass: int = 6
    sample: int = 2048
    seed: int = 0
    most_spills: int = 3
    recall: float = 0.99
    twins: int = 2000


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    key: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Cluster near-duplicates, returning one row per vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Vectors with the same dimension and ``within`` value are linked if their cosine similarity, in double precision, is
    at least ``threshold``. There are no false positives, but links can be missed. ``n_links`` counts directly linked
    rows, ``component_id`` is the smallest reachable key, and the vector with that key is ``kept``.

    A row has no links, and is kept, if its key or ``within`` is null, or its vector is null, empty, zero or has a null
    or non-finite element. Repeated rows are treated like any other duplicates and get the same result.
    Other columns are ignored, whatever their names, and an empty table gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    # Vectors are replicated to a leaf of every tree, so single-precision ones are upcast only where they are used.
    is_float32 = embeddings.select(vector).dtypes[0][1] == "array<float>"
    rows = embeddings.select(
        F.col(key).cast("bigint").alias("id"),
        F.col(vector)
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
        (F.col(within) if within else F.lit(0)).cast("string").alias("label"),
    )
    clusters = _cluster_vectors(rows, threshold, forest)
    return clusters.select(
        F.col("id").alias(key),
        "n_links",
        "component_id",
        F.expr("id <=> component_id AS kept"),
    )


@leaving_only_result
def _cluster_vectors(
    rows: DataFrame, threshold: float, forest: ForestConfig
) -> DataFrame:
    is_valid = F.expr(
        "id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0) "
        "AND forall(vector, x -> abs(x) < double('inf'))"
    )
    digest = F.when(
        is_valid,
        F.expr(
            "concat(hex(xxhash64(label, vector)), '-', hex(xxhash64(vector, label)))"
        ),
    )
    rows = rows.withColumns(
        {"digest": digest, "family": F.xxhash64("label", F.size("vector"))}
    )
    items = deduplicate_by_digest(rows, "family", "vector")
    leaves = _assign_leaves(items, threshold, forest)
    item_leaves = leaves.groupBy("item").agg(F.collect_list("block").alias("blocks"))
    members = items.select("item", "node", "copies", "vector").join(item_leaves, "item")
    links = link_blocks(leaves, members, partial(_find_leaf_pairs, threshold=threshold))
    return with_components(
        materialize(rows.select("id", "digest")), items, links, ["id"]
    ).drop("digest")


@leaving_only_result
def _assign_leaves(
    items: DataFrame, threshold: float, forest: ForestConfig
) -> DataFrame:
    """Map each ``item`` to every leaf (``block``) it reaches. Traversal uses only projections, not full vectors."""
    sizes = items.groupBy("family").count()
    max_size, total = (
        size or 1 for size in sizes.agg(F.max("count"), F.sum("count")).first()
    )
    depth = log(max_size / forest.leaf_size, 2 / (1 + MAX_SPILL / 2))
    passes = max(ceil(depth / forest.levels_per_pass), 1)

    # The probe for item i has ID -1 - i.
    source_id = F.greatest("item", -1 - F.col("item"))
    is_sampled = F.pmod(F.xxhash64(source_id), total) < forest.twins
    with_probes = items.union(
        items.where(is_sampled).withColumn("item", -1 - F.col("item"))
    )
    leaf_dfs = []
    trees = range(forest.trees)
    recall = -1.0
    while recall < forest.recall:
        leaf_dfs.append(_grow_trees(with_probes, trees, passes, threshold, forest))
        pair_counts = (
            union_by_name(leaf_dfs)
            .where(is_sampled)
            .groupBy(source_id.alias("pair"), "block")
            .count()
        )
        hits = pair_counts.groupBy("pair").agg((F.max("count") - 1).alias("met"))
        recall = hits.agg(F.expr("ifnull(avg(met), 1)")).first()[0]
        trees = range(trees.stop, 2 * trees.stop)

    assignments = union_by_name(leaf_dfs).where("item >= 0")
    signatures = assignments.groupBy("block").agg(
        F.min("item").alias("least"), F.bit_xor(F.xxhash64("item")).alias("members")
    )
    distinct_leaves = materialize(
        signatures.groupBy("least", "members")
        .agg(F.min("block").alias("block"))
        .select("block")
    )
    return salted_lookup(assignments, distinct_leaves, ["block"], ["item"], "left_semi")


def _grow_trees(
    items: DataFrame, trees: range, passes: int, threshold: float, forest: ForestConfig
) -> DataFrame:
    """Build the given trees and assign the items to their leaves."""
    depth = passes * forest.levels_per_pass
    project = partial(
        _project,
        count=len(trees) * depth,
        seed=(forest.seed, trees.start),
        threshold=threshold,
    )
    projections = apply_in_chunks(
        project, "array<float>", F.col("vector"), F.col("item")
    )
    assignments = items.withColumn("heights", projections).selectExpr(
        "*", f"explode(sequence(0, {len(trees) - 1})) AS no"
    )
    root_exprs = [
        f"xxhash64(family, no + {trees.start}) AS block",
        f"slice(heights, no * {depth} + 1, {depth}) AS heights",
    ]
    assignments = materialize(
        assignments.selectExpr(
            "item", "size(vector) AS weight", *root_exprs, "0 AS spills"
        )
    )
    for _ in range(passes):
        assignments = materialize(
            _split_oversized_nodes(
                assignments, forest.spill * sqrt(2 - 2 * threshold), forest
            )
        )
    return assignments.drop("heights", "spills")


def _split_oversized_nodes(
    assignments: DataFrame, overlap: float, forest: ForestConfig
) -> DataFrame:
    """Fit a subtree for every node that exceeds the leaf size, and route the node's items through it."""
    hot_keys = find_hot_keys(assignments, "block")
    oversized = (
        assignments.groupBy("block").count().where(F.col("count") > forest.leaf_size)
    )
    sample = lookup(
        assignments, oversized, ["block"], how="inner", spread_by=["item"], hot=hot_keys
    ).where(F.pmod(F.xxhash64("item", "block"), F.col("count")) < forest.sample)
    subtrees = sample.groupBy("block").applyInArrow(
        lambda node: _fit_subtree(node, overlap, forest),
        "block bigint, cuts array<double>",
    )
    routed = lookup(
        assignments, subtrees, ["block"], spread_by=["item"], hot=hot_keys
    ).withColumn("branch", F.lit(0))
    for level in range(forest.levels_per_pass):
        margin = F.col("heights")[level] - F.col("cuts")[F.col("branch")]
        lower = F.col("branch") * 2 + 1
        upper = F.col("branch") * 2 + 2
        should_spill = (F.abs(margin) <= overlap) & (
            F.col("spills") < forest.most_spills
        )
        children = (
            F.when(should_spill, F.array(lower, upper))
            .when(margin > 0, F.array(upper))
            .otherwise(F.array(lower))
        )
        updates = {
            "branch": F.explode_outer("children"),
            "spills": F.col("spills") + F.size("children") - 1,
        }
        routed = routed.withColumn("children", children).withColumns(updates)
    remaining_projections = (
        f"slice(heights, {forest.levels_per_pass + 1}, size(heights)) AS heights"
    )
    return routed.selectExpr(
        "item",
        "weight",
        "xxhash64(block, branch) AS block",
        remaining_projections,
        "spills",
    )


def _fit_subtree(sample: pa.Table, overlap: float, forest: ForestConfig) -> pa.Table:
    """Compute a subtree's split points in heap order. Null means no split: all items go to the lower child."""
    projections = flatten_lists(sample["heights"].combine_chunks())[0].reshape(
        len(sample), -1
    )
    weight = sample["count"][0].as_py() / len(sample)
    members = [(np.arange(len(sample)), sample["spills"].to_numpy())]
    splits = []
    for branch in range(2**forest.levels_per_pass - 1):
        indices, spills = members[branch]
        values = projections[indices, (branch + 1).bit_length() - 1]
        split = (
            float(np.median(values))
            if len(indices) * weight > forest.leaf_size
            else None
        )
        if split is None or np.mean(abs(values - split) <= overlap) > MAX_SPILL:
            splits.append(None)
            members += [(indices, spills), (indices[:0], spills[:0])]
        else:
            splits.append(split)
            should_spill = (abs(values - split) <= overlap) & (
                spills < forest.most_spills
            )
            child_masks = (values <= split) | should_spill, (
                values > split
            ) | should_spill
            members += [
                (indices[mask], (spills + should_spill)[mask]) for mask in child_masks
            ]
    return pa.table(
        {
            "block": sample["block"][:1],
            "cuts": pa.array([splits], pa.list_(pa.float64())),
        }
    )


def _project(
    vectors: pa.Array,
    items: pa.Array,
    count: int,
    seed: tuple[int, int],
    threshold: float,
) -> pa.Array:
    """Project each normalized vector onto ``count`` Gaussian directions, one per level of each tree.

    A probe adds a component orthogonal to its source vector, whose projections are independent Gaussians.
    """
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    projections = np.empty((len(vectors), count), np.float32)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        directions = np.random.default_rng([*seed, length]).standard_normal(
            (length, count)
        )
        projections[rows] = (
            _l2_normalize(values[offsets[rows, None] + np.arange(length)]) @ directions
        )
    for row in np.flatnonzero(items.to_numpy() < 0):
        noise = np.random.default_rng([*seed, 0, -items[row].as_py()]).standard_normal(
            count
        )
        projections[row] = threshold * projections[row] + sqrt(1 - threshold**2) * noise
    return to_list_array(projections.ravel(), np.arange(len(vectors) + 1) * count)


def _find_leaf_pairs(
    tile: pa.RecordBatch, lows: np.ndarray, highs: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that meet the similarity threshold and do not share a leaf with a lower ID."""
    vectors = _rescale_vectors(flatten_lists(tile["vector"])[0].reshape(len(tile), -1))
    sq_norms = (vectors * vectors).sum(axis=1)
    linked = (
        vectors[lows]
        @ vectors[highs].T
        / np.sqrt(np.outer(sq_norms[lows], sq_norms[highs]))
        >= threshold
    )
    linked &= lows[:, None] != highs
    if linked.any():
        leaves, offsets = flatten_lists(tile["blocks"])
        is_lower = leaves < tile["block"][0].as_py()
        distinct_leaves, columns = np.unique(leaves[is_lower], return_inverse=True)
        membership = np.zeros((len(tile), len(distinct_leaves)), np.float32)
        membership[offsets_to_segment_ids(offsets)[is_lower], columns] = 1
        linked &= membership[lows] @ membership[highs].T == 0
    left, right = np.nonzero(linked)
    return lows[left], highs[right]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast rows to double and scale them losslessly by a power of two, to avoid overflow or underflow when squaring."""
    vectors = vectors.astype(np.float64, copy=False)
    return np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
